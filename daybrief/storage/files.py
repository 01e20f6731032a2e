"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    resolved = (resolve(spark, raw_path) for raw_path in (path, other))
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_file_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the files under a folder that match a glob pattern."""
    escaped_folder = re.sub(r"([][*?{}\\])", r"\\\1", folder)
    fs, hadoop_path = resolve(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def has_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a folder containing a file at any depth."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) and fs.listFiles(hadoop_path, True).hasNext()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or folder, or 0 if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder, in milliseconds since the epoch."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so readers never see a partial write."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)
