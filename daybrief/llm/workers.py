"""Helpers for running Python UDFs on size-bounded batches and materializing their results."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.util import find_spec
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from daybrief.session import temporary_settings
from daybrief.storage import files
from daybrief.storage.scratch import (
    in_scratch_scope,
    materialize,
    new_scratch_path,
    get_shared_dir,
)

_SLICE_BYTES = 4 << 20


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it is already installed there."""
    package_dir = Path(__file__).resolve().parents[1]
    package_name = package_dir.name

    @arrow_udf("boolean")
    def is_installed(_: pa.Array) -> pa.Array:
        return pa.array([find_spec(package_name) is not None])

    if spark.range(1, numPartitions=1).select(is_installed("id")).first()[0]:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    # Executors may join at any time, so the archive must outlive any scratch scope.
    fs, archive_path = files.resolve(
        spark, f"{new_scratch_path(spark, package_name, get_shared_dir(spark))}.zip"
    )
    stream = fs.create(archive_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(archive_path).toString())


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a Spark UDF.

    ``func`` receives a few megabytes of its first argument per call. Values are never split.
    """
    ship_library(spark)

    @arrow_udf(return_type)
    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _slice_by_size(arrays[0]):
                yield func(*(array[row_slice] for array in arrays))
            # Python workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop the optimizer from repeating the call at each use.
    return apply.asNondeterministic()


def make_scalar_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Like ``make_arrow_udf``, but for a function of Python values. Structs map to dicts."""
    arrow_type = ddl_to_arrow_type(return_type)

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(map(func, *map(python_values, arrays)), arrow_type)

    return make_arrow_udf(spark, apply_to_batch, return_type)


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def python_values(array: pa.Array) -> Iterator:
    """Convert values lazily, since Python objects use many times the memory of Arrow data."""
    return (value.as_py() for value in array)


def _slice_by_size(values: pa.Array) -> Iterator[slice]:
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_func(values).fill_null(0).to_numpy()) // _SLICE_BYTES
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory using zstd, which compresses text well."""
    spark = df.sparkSession
    with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        return materialize(df, new_scratch_path(spark, label))


def detach_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` so it stays valid after the scratch tables it reads are deleted.

    Inside a scratch scope this is unnecessary, so ``df`` is returned unchanged.
    """
    return df if in_scratch_scope() else materialize_result(df, label)
