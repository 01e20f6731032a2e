from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, floor, lit

from daybrief.llm import queries
from daybrief.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from daybrief.llm.ranges import RangeBoundaries, with_running_total
from tests.llm.corpora import (
    assert_query_matches_sql,
    assert_same_documents,
    make_documents_df,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_tuples

# Skewed input: a third of the rows are duplicates of one text, and many others share a long prefix.
ROWS = [
    *((i, "Same TEXT" if i % 2 else "same text") for i in range(200)),
    *((200 + i, f"{prose(0, 20)} {i % 150}") for i in range(400)),
    *make_edge_case_rows(),
]


def get_sorted_duplicate_groups(keep: str) -> dict[bytes, list[tuple]]:
    sign = 1 if keep == "smallest" else -1
    groups = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda row: (row[0] is None, sign * (row[0] or 0))
    ):
        groups[(text or "").encode().lower()].append((doc_id, text))
    return groups


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_duplicate_groups_match_reference(spark, as_if_large, keep):
    expected = Counter(
        (doc_id, group[0][0], len(group), rank == 0, sha256(content).hexdigest())
        for content, group in get_sorted_duplicate_groups(keep).items()
        for rank, (doc_id, _) in enumerate(group)
    )
    assert (
        Counter(
            collect_tuples(mark_exact_duplicates(make_documents_df(spark, ROWS), keep))
        )
        == expected
    )


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    deduplicated_df = drop_exact_duplicates(make_documents_df(spark, ROWS), "largest")
    assert_same_documents(
        deduplicated_df,
        (group[0] for group in get_sorted_duplicate_groups("largest").values()),
    )


def test_identical_rows_span_range_partitions_and_form_one_group(spark):
    docs_df = spark.range(4000, numPartitions=40).select(
        lit(7).cast("long").alias("doc_id"), lit("same text").alias("text")
    )
    marked_df = mark_exact_duplicates(docs_df)
    row_counts = Counter(
        collect_tuples(marked_df.select("keep_id", "group_size", "kept"))
    )
    assert row_counts == {(7, 4000, True): 1, (7, 4000, False): 3999}
    assert len(marked_df.inputFiles()) > 4
    assert collect_tuples(drop_exact_duplicates(docs_df)) == [(7, "same text")]


def test_empty_input(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert_same_documents(drop_exact_duplicates(make_documents_df(spark, [])), [])


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(queries.exact_duplicates, spark, sample_dir)


def test_range_boundaries_produce_ordered_balanced_partitions(spark):
    df = spark.range(8000)
    boundaries = RangeBoundaries.sample(df, col("id"), 8000)
    range_ids = [row[0] for row in df.select(boundaries.range_of(col("id"))).collect()]
    assert range_ids == sorted(range_ids) and len(set(range_ids)) == 8
    assert max(Counter(range_ids).values()) < 2000


def test_running_total_resets_per_group_across_range_partitions(spark):
    df = spark.range(1000).withColumn("part", floor(col("id") / 300))
    totals_df = with_running_total(df, "id", "id", 1000, restart=["part"]).select(
        "id", "total"
    )
    assert dict(collect_tuples(totals_df)) == {
        n: sum(range(n // 300 * 300, n + 1)) for n in range(1000)
    }
