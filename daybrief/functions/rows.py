"""Reshaping helpers: explode a row into a fixed set of labelled rows, and union DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def record(**fields: Column | str | int | float | None) -> Column:
    """Build a struct with the given field names; plain Python values become literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(*records: Column) -> Column:
    """Explode the structs into one row each, with their fields as columns."""
    return inline(array(*records))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Apply ``union_all``, prepending a column that identifies each row's source DataFrame."""
    return union_all(
        *(
            df.select(lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        )
    )
