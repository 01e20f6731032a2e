"""Partitioned tables that are updated only by overwriting whole partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from daybrief.storage.tables import read_or_empty, overwrite_partitions

_ROWS_AFFECTED = "rows_affected"


class PartitionedTable:
    """A table with schema ``ddl``, partitioned by ``partition_columns``.

    The partition count is bounded by the number of dates and deliveries. A rewritten partition
    also contains an audit row, whose data columns are null except for the number of rows affected.
    """

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, partition_columns: Sequence[str]
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(f"{ddl}, {_ROWS_AFFECTED} bigint")
        self.path = path
        self.parts = list(partition_columns)

    def read(self) -> DataFrame:
        df = read_or_empty(self._spark, self.path, self._schema)
        return df.filter(col(_ROWS_AFFECTED).isNull()).drop(_ROWS_AFFECTED)

    def read_parts(self, partition_counts: DataFrame) -> DataFrame:
        """Read the partitions listed in ``partition_counts``, pruning all others."""
        partition_key = concat_ws("/", *self.parts)
        return self.read().filter(
            partition_key.isin(
                [row[0] for row in partition_counts.select(partition_key).collect()]
            )
        )

    def count_by_part(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.parts).count()

    def put(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` with its rows."""
        overwrite_partitions(df, self.path, *self.parts)

    def rewrite(self, partition_counts: DataFrame, remaining: DataFrame) -> None:
        """Overwrite each listed partition with its ``remaining`` rows, if any, and an audit row."""
        audit_rows = partition_counts.withColumnRenamed("count", _ROWS_AFFECTED)
        self.put(remaining.unionByName(audit_rows, allowMissingColumns=True))
