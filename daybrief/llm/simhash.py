"""SimHash near-duplicate detection: group texts into connected components of similar fingerprints.

Fingerprints are deduplicated before the ``pigeonring`` search. The resulting groups are joined back
with salted joins, so neither heavily duplicated texts nor large groups skew a single task.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from daybrief.llm.columns import text_or_empty
from daybrief.llm.pigeonring import FINGERPRINT_BITS, cluster_fingerprints
from daybrief.llm.workers import make_arrow_udf, materialize_result
from daybrief.operators.skew import salted_join
from daybrief.storage.scratch import ScratchDir

_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_limit: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within a Hamming distance of ``max_distance`` are connected. ``component_id`` is
    the smallest id in the connected component, and is null only if all its ids are null. Texts
    with no words, including null texts, have fingerprint zero. Long texts are processed in full,
    duplicate rows share a component, other columns are ignored, and empty input produces empty
    output.

    ``bucket_limit`` bounds the work per task and does not affect the result.
    """
    with ScratchDir(docs.sparkSession, "simhash") as scratch:
        clustered_df = _with_representatives(
            docs, scratch, shingle_words, max_distance, bucket_limit
        )
        groups_df = clustered_df.select(
            "identity.doc_id",
            "fingerprint",
            col("representative.doc_id").alias("component_id"),
        )
        return materialize_result(groups_df, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_limit: int = 512,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with columns unchanged."""
    with ScratchDir(docs.sparkSession, "simhash") as scratch:
        clustered_df = _with_representatives(
            docs, scratch, shingle_words, max_distance, bucket_limit
        )
        representatives_df = clustered_df.filter(
            col("identity") == col("representative")
        )
        representatives_df = materialize_result(
            representatives_df.select(col("identity").cast("string")), "representatives"
        )
    # Casting the row key to a string lets the window and the join share one shuffle of the documents.
    dedup_window = Window.partitionBy("identity").orderBy("identity")
    return (
        docs.select(
            _row_key().cast("string").alias("identity"), struct("*").alias("row")
        )
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") == 1)
        .join(representatives_df, "identity", "left_semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash (bitwise majority of the shingle hashes) as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False
    )
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, FINGERPRINT_BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _row_key() -> Column:
    """Build a key that distinguishes different texts with the same id and sorts null ids last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("anonymous"), doc_id, xxhash64("text").alias("text_hash")
    ).alias("identity")


def _with_representatives(
    docs: DataFrame,
    scratch: ScratchDir,
    shingle_words: int,
    max_distance: int,
    bucket_limit: int,
) -> DataFrame:
    """Return each row's ``identity`` and fingerprint, and the smallest identity in its component."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(fingerprint, texts.to_pylist(), repeat(shingle_words)), pa.int64()
        )

    fingerprint_udf = make_arrow_udf(docs.sparkSession, compute_fingerprints, "long")
    hashed_df = docs.select(
        _row_key(), fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint")
    )
    hashed_df = scratch.keep(
        hashed_df.withColumn("number", monotonically_increasing_id())
    )
    distinct_df = scratch.keep(
        hashed_df.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    groups_df = cluster_fingerprints(distinct_df, scratch, max_distance, bucket_limit)
    members_df = distinct_df.join(groups_df, "fingerprint", "left")
    members_df = scratch.keep(
        members_df.withColumn("group", coalesce("group", "fingerprint"))
    )
    representatives_df = members_df.groupBy("group").agg(
        F.min("first").alias("representative")
    )
    labelled_df = salted_join(
        members_df.drop("first"), representatives_df, "group", by="fingerprint"
    )
    return salted_join(hashed_df, labelled_df.drop("group"), "fingerprint", by="number")
