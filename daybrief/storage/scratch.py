"""Scratch directories on the cluster's shared storage.

Intermediate results are materialized there as Parquet. Unlike cached blocks, they survive executor
loss and give the optimizer accurate size statistics for planning downstream joins.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from daybrief.storage import files

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("enclosure", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybrief-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, the active scratch scope or the shared directory."""
    return f"{parent or _SCRATCH_SCOPE.get() or get_shared_dir(spark)}/{label}-{uuid4().hex}"


@contextmanager
def enclosure(spark: SparkSession, label: str) -> Iterator[None]:
    """Open a scratch scope: one new directory for all scratch data of a ``with`` block.

    The directory, including any results materialized by operators, is deleted on exit, even after
    a failure. Data that must outlive the block must be written to a path chosen outside it.
    """
    scratch = ScratchDir(spark, label)
    token = _SCRATCH_SCOPE.set(scratch.folder)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        scratch.remove()


def in_scratch_scope() -> bool:
    return _SCRATCH_SCOPE.get() is not None


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new path and read them back, truncating their lineage."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` to disk for the duration of a ``with`` block, without a scratch directory.

    Like shuffle files, the blocks are stored on the executors' disks and recomputed if lost.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist(blocking=True)


class ScratchDir:
    """A private directory for intermediate tables, deleted when its ``with`` block succeeds.

    After a failure the directory is retained for debugging or recovery. Inside a scratch scope
    (see ``enclosure``), cleanup is deferred until that scope exits.
    """

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        self._spark = spark
        self._folder = new_scratch_path(spark, label, parent)
        self._tables = 0

    @property
    def folder(self) -> str:
        return self._folder

    def keep(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Materialize ``rows`` and return a DataFrame that is readable until the block exits."""
        self._tables += 1
        path = f"{self._folder}/{name or self._tables}"
        rows.write.parquet(path)
        # Read with our session: a stateful stream's micro-batch has its own, with AQE disabled.
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_bucketed(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Materialize ``rows`` bucketed and sorted by ``keys``, one bucket per shuffle partition.

        Spark reads bucketed tables only through the catalog, so the table is registered there
        until the returned DataFrame is resolved.
        """
        spark = self._spark
        table_name = f"buckets_{uuid4().hex}"
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        fs, location = files.resolve(spark, f"{self._folder}/{table_name}")
        writer = (
            rows.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )
        try:
            writer.saveAsTable(
                table_name, "parquet", path=fs.makeQualified(location).toString()
            )
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def remove(self) -> None:
        fs, scratch_path = files.resolve(self._spark, self._folder)
        fs.delete(scratch_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None and not in_scratch_scope():
            self.remove()
