"""Sort-based exact deduplication on the full text, using only built-in Spark functions.

Normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes equal
texts adjacent within each range, and each row's full text is compared with the previous row's. The
partition key is salted with a hash of the row's id and input partition, so a heavily skewed
duplicate group is spread over many ranges even if its ids are identical. Runs at the range
boundaries are then compared, again on the full text, and merged.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    first,
    format_string,
    lag,
    min_by,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from daybrief.llm.columns import let, lower_ascii, text_or_empty
from daybrief.llm.ranges import RangeBoundaries
from daybrief.llm.workers import materialize_result

KeepPolicy = Literal["smallest", "largest"]

_KEEP_ORDERING = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
_KEY_PREFIX_BYTES = 16


def mark_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts are duplicates if they match after ASCII lower-casing; null is treated as empty. Exactly
    one row per group is kept, the one with the smallest or largest id according to ``keep``, even
    if that row is repeated. A null id is kept only if the group has no non-null id. Texts are never
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    position = col("position")
    range_window = Window.partitionBy("range").orderBy("position")
    run_window = Window.partitionBy("range", "run")
    runs_df = (
        _flag_group_starts(docs.select("doc_id", "text"), keep)
        .select(
            "doc_id",
            "range",
            "position",
            "opens",
            "edge",
            sha2("content", 256).alias("sha"),
        )
        .withColumn("run", F.max(when(col("opens"), position)).over(range_window))
        .withColumn("best", min_by("doc_id", position).over(run_window))
        .withColumn("size", count("*").over(run_window))
    )
    runs_df = materialize_result(runs_df, "exact-duplicates")

    # At most two boundary runs per range, so the broadcast is bounded by the number of partitions.
    group_window = Window.partitionBy("edge").orderBy(
        _KEEP_ORDERING[keep]("doc_id"), "range"
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_runs_df = runs_df.filter(col("edge").isNotNull()).select(
        "range",
        "run",
        first("doc_id").over(full_group_window).alias("group_best"),
        F.sum("size").over(full_group_window).alias("group_size"),
        (row_number().over(group_window) == 1).alias("leads"),
    )
    is_interior = col("leads").isNull()
    return runs_df.join(broadcast(boundary_runs_df), ["range", "run"], "left").select(
        "doc_id",
        when(is_interior, col("best")).otherwise(col("group_best")).alias("keep_id"),
        coalesce("group_size", "size").alias("group_size"),
        (col("opens") & (is_interior | col("leads"))).alias("kept"),
        col("sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged."""
    run_starts_df = (
        _flag_group_starts(docs, keep).filter("opens").select("doc_id", "edge", "row")
    )
    run_starts_df = materialize_result(run_starts_df, "distinct-documents")
    group_window = Window.partitionBy("edge").orderBy(_KEEP_ORDERING[keep]("doc_id"))
    boundary_df = (
        run_starts_df.filter(col("edge").isNotNull())
        .withColumn("place", row_number().over(group_window))
        .filter(col("place") == 1)
    )
    return (
        run_starts_df.filter(col("edge").isNull())
        .select("row.*")
        .union(boundary_df.select("row.*"))
    )


def _flag_group_starts(docs: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Sort each range and set ``opens`` on the first row of each run of equal texts.

    If the run may continue in another range, that row also stores its normalised text in ``edge``.
    """
    if keep not in _KEEP_ORDERING:
        raise ValueError(f"keep is one of {sorted(_KEEP_ORDERING)}, got {keep!r}")
    rows_df = docs.select("doc_id", struct("*").alias("row"))
    normalised = lower_ascii(text_or_empty("row.text")).cast("binary")
    salt = xxhash64("doc_id", spark_partition_id())
    salted_key = format_string("%s %016x", let(normalised, _text_partition_key), salt)
    boundaries = RangeBoundaries.sample(rows_df, salted_key, docs.count())
    partitioned_df = boundaries.deal(
        rows_df.withColumn("range", boundaries.range_of(salted_key))
    )

    content = col("content")
    text_key = _text_partition_key(content)
    range_window = Window.partitionBy("range").orderBy(
        content, _KEEP_ORDERING[keep]("doc_id")
    )
    full_range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_run_start = ~lag(content).over(range_window).eqNullSafe(content)
    is_boundary = text_key.isin(
        *(agg_fn(text_key).over(full_range_window) for agg_fn in (F.min, F.max))
    )
    return partitioned_df.withColumn("content", normalised).withColumns(
        {
            "position": row_number().over(range_window),
            "opens": is_run_start,
            "edge": when(is_run_start & is_boundary, content),
        }
    )


def _text_partition_key(content: Column) -> Column:
    """Build a short key to keep range boundaries small. It is never used to decide equality."""
    prefix = F.hex(substring(content, 1, _KEY_PREFIX_BYTES))
    return concat_ws(" ", prefix, F.hex(xxhash64(content)))
