"""Ownership markers that prevent a job from overwriting data it did not write."""

from pyspark.sql import DataFrame, SparkSession

from daybrief.storage import files

_MARKER_PREFIX = "_holds-"


def get_claimed_kind(spark: SparkSession, folder: str) -> str | None:
    """Return the kind of data that a folder was claimed for, or None if it is unclaimed."""
    markers = files.glob_file_names(spark, folder, f"{_MARKER_PREFIX}*")
    return markers[0].removeprefix(_MARKER_PREFIX) if markers else None


def claim_folder(
    spark: SparkSession, folder: str, kind: str, adopt: bool = False
) -> None:
    """Reserve a folder for one ``kind`` of data, or raise if it contains anything else.

    With ``adopt``, existing files in an unclaimed folder are assumed to be of that kind.
    """
    claimed_kind = get_claimed_kind(spark, folder)
    if claimed_kind == kind:
        return
    if claimed_kind or (not adopt and files.has_files(spark, folder)):
        raise ValueError(
            f"{folder} holds {claimed_kind or 'other data'}; use another folder for {kind}"
        )
    files.mark(spark, f"{folder}/{_MARKER_PREFIX}{kind}")


def overwrite_owned_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back. Only an earlier output of this function may be overwritten."""
    spark = df.sparkSession
    parent_dir, _, table_name = path.rpartition("/")
    marker = f"{parent_dir}/_wrote-{table_name}"
    input_dirs = {input_file.rpartition("/")[0] for input_file in df.inputFiles()}
    if any(files.is_same_path(spark, input_dir, path) for input_dir in input_dirs):
        raise ValueError(f"{path} is an input of the job that would replace it")
    if files.has_files(spark, path) and not files.exists(spark, marker):
        raise ValueError(f"{path} holds other data; use another folder")
    files.mark(spark, marker)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
