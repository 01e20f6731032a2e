"""Store raw events partitioned by date, so that a report reads only the dates it covers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    xxhash64,
)

from daybrief.functions.dates import event_date
from daybrief.ingest.erasures import ErasureRegistry
from daybrief.sources.events import DELIVERED_EVENTS, has_user_and_time, get_table_path
from daybrief.sources.schemas import TableSchema
from daybrief.storage import files
from daybrief.storage.ownership import claim_folder
from daybrief.storage.parts import PartitionedTable
from daybrief.storage.tables import validate_name

_QUARANTINE_PARTITION_COLUMNS = ("delivery", "reason")


class EventStore:
    """One service's events in ``store_dir``, which reports can use as their data directory.

    Both the event table and the quarantine are partitioned by delivery, so one delivery can never
    overwrite another's rows. To rebuild a table from scratch, store it in a new directory.
    """

    def __init__(self, spark: SparkSession, store_dir: str, schema: TableSchema):
        self._spark = spark
        self._schema = schema
        self._erasures = ErasureRegistry(spark, store_dir)
        ddl = f"{schema.ddl}, date date, delivery string"
        self.table = PartitionedTable(
            spark, get_table_path(store_dir, schema), ddl, ["date", "delivery"]
        )
        quarantine_path = get_table_path(f"{store_dir}/quarantine", schema)
        self.quarantine = PartitionedTable(
            spark,
            quarantine_path,
            f"{ddl}, reason string",
            _QUARANTINE_PARTITION_COLUMNS,
        )

    def add(
        self,
        df: DataFrame,
        delivery: str | None = None,
        time_columns: Sequence[Column] = (),
    ) -> list[str | None]:
        """Store a delivery's rows, quarantining those with a null user or time.

        Rows are stored unchanged unless an erasure covers them. Re-adding a stored delivery is a
        no-op, and retrying an interrupted one completes it. Reusing a delivery name for different
        rows raises an error. The name defaults to a digest of the rows.

        Returns the maximum of each of ``time_columns`` over the events as delivered, as strings.
        """
        df = self._schema.conform(df)
        digest, max_times = _fingerprint_delivery(df, time_columns)
        delivery = validate_name(delivery or digest, "delivery")
        for table in (self.table, self.quarantine):
            claim_folder(self._spark, table.path, DELIVERED_EVENTS)
        digest_dir = f"{self.table.path}/_digests/{delivery}"
        if files.list_dir(self._spark, digest_dir) not in ([], [digest]):
            raise ValueError(
                f"other {self._schema.name} came as {delivery} before; use a new name"
            )
        if delivery in self.deliveries():
            return max_times
        files.mark(self._spark, f"{digest_dir}/{digest}")

        partition_columns = {"date": event_date(), "delivery": lit(delivery)}
        reason = when(col("user_id").isNull(), "null_user").otherwise("null_time")
        with self._erasures.scrub_and_split(df, has_user_and_time()) as (
            valid_rows,
            invalid_rows,
        ):
            self.quarantine.put(
                invalid_rows.withColumns({**partition_columns, "reason": reason})
            )
            self.table.put(valid_rows.withColumns(partition_columns))
        files.mark(self._spark, f"{self.table.path}/_deliveries/{delivery}")
        return max_times

    def deliveries(self) -> list[str]:
        return files.list_dir(self._spark, f"{self.table.path}/_deliveries")

    def events(self, delivery: str | None = None) -> DataFrame:
        """Return the events of one delivery, or of all. Filters on ``date`` prune partitions."""
        df = self.table.read()
        return (df.filter(col("delivery") == delivery) if delivery else df).drop(
            "delivery"
        )

    def quarantined(self) -> DataFrame:
        return self.quarantine.read()

    def inventory(self) -> DataFrame:
        """Summarize the store's contents by date. Rows with a null time have a null date."""
        stored_rows = self.events().select("date", "user_id", "time")
        quarantined_rows = self.quarantined().select("date", "reason")
        return (
            stored_rows.unionByName(quarantined_rows, allowMissingColumns=True)
            .groupBy("date")
            .agg(
                count("time").alias("stored"),
                count("reason").alias("quarantined"),
                count_distinct("user_id").alias("users"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
            )
        )


def _fingerprint_delivery(
    df: DataFrame, time_columns: Sequence[Column]
) -> tuple[str, list[str | None]]:
    """Compute a content digest that is independent of row order and file layout.

    The same scan also returns the maximum of each of ``time_columns`` over the valid events.
    """
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    digest_aggs = count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    max_time_aggs = (
        F.max(when(has_user_and_time(), column)).cast("string")
        for column in time_columns
    )
    row_count, hash_sum, *max_times = df.agg(*digest_aggs, *max_time_aggs).first()
    return f"rows-{row_count}-{int(hash_sum or 0) % 2**64:016x}", max_times
