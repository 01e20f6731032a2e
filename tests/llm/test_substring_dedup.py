from collections import Counter
from itertools import starmap
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from daybrief.llm import queries
from daybrief.llm.substring_dedup import (
    partition_into_shards,
    remove_repeated_passages,
    find_candidate_segments,
)
from tests.llm.corpora import (
    assert_query_matches_sql,
    make_documents_df,
    make_edge_case_rows,
    prose,
)


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    def get_ngrams(words: list[bytes]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    counts = Counter(
        ngram for _, words in tokenized_docs for ngram in get_ngrams(words)
    )
    results = Counter()
    for doc_id, words in tokenized_docs:
        starts = (
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        )
        removed_positions = frozenset(
            pos for start in starts for pos in range(start, start + window)
        )
        remaining_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[
            doc_id,
            len(words),
            len(removed_positions),
            remaining_text.decode(),
            removed_positions,
        ] += 1
    return results


def run_substring_dedup(spark, rows: list[tuple], **options) -> Counter:
    return Counter(
        (
            *row[:4],
            frozenset(pos for start, end in row.removed for pos in range(start, end)),
        )
        for row in remove_repeated_passages(
            make_documents_df(spark, rows), **options
        ).collect()
    )


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 8000, "frequent_anchor": 5}])
def test_injected_duplicate_passages_match_brute_force(spark, as_if_large, options):
    passages = {length: prose(length, length) for length in (34, 35, 36, 120)}
    rows = [
        (i, f"{prose(1000 + i, i)}\n{passage}\t{prose(2000 + i, 40)}")
        for i, passage in enumerate([*passages.values()] * 2 + [passages[120]] * 40)
    ]
    rows += [
        (500, f"{prose(5, 50)} between {prose(5, 50)}"),
        (501, passages[120].upper()),
    ]
    rows += make_edge_case_rows()
    assert run_substring_dedup(spark, rows, **options) == brute_force_dedup(rows, 35)


@pytest.mark.parametrize(("window", "alphabet"), [(1, 2000), (5, 6), (13, 2)])
def test_dense_random_repeats_match_brute_force(spark, settings, window, alphabet):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(window)
    rows = [
        (i, " ".join(str(rng.randrange(alphabet)) for _ in range(rng.randrange(60))))
        for i in range(80)
    ]
    actual = run_substring_dedup(
        spark, rows, window=window, shard_bytes=600, frequent_anchor=12
    )
    assert actual == brute_force_dedup(rows, window)


def test_frequent_passage_causes_no_key_skew_or_extra_shuffle(spark):
    def collect_segments(copies: int) -> pa.Table:
        """Return the candidate segments of 600 texts in which each passage occurs ``copies`` times."""
        doc_specs = (
            ((n, 60), (2000 + n // copies, 120), (1000 + n, 60)) for n in range(600)
        )
        rows = list(enumerate(" ".join(starmap(prose, spec)) for spec in doc_specs))
        assert run_substring_dedup(
            spark, rows, shard_bytes=4000, frequent_anchor=50
        ) == brute_force_dedup(rows, 35)
        texts_df = make_documents_df(spark, rows).select(
            "doc_id", col("text").cast("binary")
        )
        return find_candidate_segments(
            partition_into_shards(texts_df, 4000), 35, 50
        ).toArrow()

    frequent_segments = collect_segments(600)
    rare_segments = collect_segments(2)
    assert len(frequent_segments["shard"].unique()) > 150
    assert max(Counter(frequent_segments["key"].to_pylist()).values()) <= 50
    assert frequent_segments.nbytes <= rare_segments.nbytes


def test_duplicate_windows_with_frequent_anchor_are_matched_across_tasks(
    spark, as_if_large
):
    rows = [(n, f"{prose(1, 34)} word{n // 2}") for n in range(300)]
    rows += [(n, f"{prose(1, 34)} word{n}") for n in range(300, 400)]
    assert run_substring_dedup(
        spark, rows, shard_bytes=2000, frequent_anchor=10
    ) == brute_force_dedup(rows, 35)


def test_windows_evicted_from_task_cache_are_still_verified(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    rows = [(n, f"{prose(n % 30, 6000)} {prose(100 + n, 40)}") for n in range(60)]
    assert run_substring_dedup(
        spark, rows, shard_bytes=100_000, frequent_anchor=1
    ) == brute_force_dedup(rows, 35)


def test_many_identical_rows_match_brute_force(spark):
    passage = prose(1, 60)
    rows = (
        [(1, passage)] * 301
        + [(None, "too short to recur")] * 500
        + [(None, None)] * 700
    )
    rows += [
        (2, f"{prose(2, 40)} {passage}"),
        (3, prose(3, 80)),
        *[(4, prose(4, 900))] * 3,
    ]
    assert run_substring_dedup(spark, rows, shard_bytes=4000) == brute_force_dedup(
        rows, 35
    )


def test_identical_rows_do_not_cause_shard_skew(spark):
    doc_id = when(col("id") < 1000, col("id")).alias("doc_id")
    texts_df = spark.range(400_003).select(doc_id, lit(b"the same words").alias("text"))
    sharded_rows = partition_into_shards(texts_df, shard_bytes=2000).collect()
    assert sum(row.copies for row in sharded_rows) == 400_003
    assert max(row.copies for row in sharded_rows) <= 100_000
    assert max(Counter(row.shard for row in sharded_rows).values()) < 10


def test_windows_do_not_span_two_documents(spark):
    rows = [(1, "a b"), (2, "c d"), (3, "a b c d"), (4, "b c")]
    assert all(
        n_removed == 0
        for _, _, n_removed, *_ in run_substring_dedup(spark, rows, window=3)
    )


def test_empty_input(spark):
    assert not run_substring_dedup(spark, [])


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(queries.repeated_passages, spark, sample_dir)
