"""Task sizing based on row counts.

Spark sizes tasks by compressed bytes. An event compresses to about ten bytes but takes over a
hundred in a hash table or sort, so a stage that holds most rows in memory needs far more tasks.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daybrief.session import temporary_settings

# Session config key and default for the target number of rows per task.
TASK_ROWS_CONF = ("spark.daybrief.taskRows", "1000000")


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed for ``rows`` rows, with a minimum of one per core."""
    required_tasks = math.ceil(rows / int(spark.conf.get(*TASK_ROWS_CONF)))
    return max(required_tasks, spark.sparkContext.defaultParallelism)


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Count ``rows`` and scale scan and shuffle parallelism to match within a ``with`` block.

    Unlike a repartition, this preserves partial aggregation of hot keys before the shuffle. Scan
    parallelism is still limited by the number of row groups in the input files.
    """
    spark = rows.sparkSession
    num_tasks = task_count(spark, rows.count())
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    overrides = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(
        spark, overrides if num_tasks > spark.sparkContext.defaultParallelism else {}
    ):
        yield
