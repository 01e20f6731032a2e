"""Load exported lines into an event table with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit
from pyspark.sql.types import StructType

from daybrief.functions.dates import event_date, slot_start
from daybrief.ingest.parsing import STATUS_OK, LineFormat, parse_lines
from daybrief.sources.events import LOADED_EVENTS, get_table_path
from daybrief.storage.ownership import claim_folder
from daybrief.storage.scratch import ScratchDir
from daybrief.storage.tables import DatePartitionedTable, read_or_empty

_QUARANTINE_SCHEMA = (
    "line_id bigint, reason string, payload string, loaded_at timestamp_ntz"
)


class LineLoader:
    """Writes an export's events to ``store_dir`` by date, and quarantines its rejected lines.

    Both tables store the line id, and a load skips ids that are already in either. Loads are
    therefore idempotent, and retrying a partially failed one adds only the missing lines.
    Reports can use ``store_dir`` as their data directory.
    """

    def __init__(self, spark: SparkSession, store_dir: str, line_format: LineFormat):
        self._spark = spark
        self._export = line_format
        self._quarantine = get_table_path(f"{store_dir}/quarantine", line_format.lines)
        self.events = DatePartitionedTable(
            spark,
            get_table_path(store_dir, line_format.events),
            f"line_id bigint, {line_format.events.ddl}, date date",
        )

    def load(self, lines: DataFrame) -> None:
        """Append the lines that have not been loaded yet."""
        claim_folder(self._spark, self.events.path, LOADED_EVENTS, adopt=True)
        parsed = parse_lines(lines, self._export).dropDuplicates(["line_id"])
        with ScratchDir(self._spark, "lines") as scratch:
            new_lines = scratch.keep(
                parsed.join(self._known_ids(lines), "line_id", "left_anti")
            )
            is_accepted = col("status") == STATUS_OK
            self.events.append(
                new_lines.filter(is_accepted).withColumn("date", event_date())
            )
            rejected = new_lines.filter(~is_accepted).select(
                "line_id", col("status").alias("reason"), "payload", "loaded_at"
            )
            rejected.hint("rebalance").write.mode("append").parquet(self._quarantine)

    def rejected(self) -> DataFrame:
        return read_or_empty(
            self._spark, self._quarantine, StructType.fromDDL(_QUARANTINE_SCHEMA)
        )

    def ledger(self) -> DataFrame:
        """Return every line loaded so far with its status, event fields and arrival time."""
        accepted = self.events.read().withColumn("status", lit(STATUS_OK))
        rejected = self.rejected().withColumnRenamed("reason", "status")
        return accepted.unionByName(rejected, allowMissingColumns=True).select(
            "line_id", "status", *self._export.fields, "loaded_at"
        )

    def _known_ids(self, lines: DataFrame) -> DataFrame:
        # Exporters number lines in order, so min/max file statistics skip most of the history.
        min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
        return (
            self.ledger()
            .select("line_id")
            .filter(col("line_id").between(min_id, max_id))
        )


def summarize_hourly_ingestion(ledger: DataFrame) -> DataFrame:
    """Return accepted and rejected counts, distinct users and oldest event time per load hour."""
    is_accepted = col("status") == STATUS_OK
    return ledger.groupBy(slot_start("loaded_at", 60).alias("load_hour")).agg(
        count_if(is_accepted).alias("accepted"),
        count_if(~is_accepted).alias("rejected"),
        count_distinct("user_id").alias("users"),
        F.min("time").alias("oldest_time"),
    )
