import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daybrief.llm import queries
from daybrief.llm.pigeonring import find_similarity_edges, reduce_candidates
from daybrief.llm.simhash import drop_near_duplicates, near_duplicate_groups
from daybrief.storage.scratch import ScratchDir
from tests.llm.corpora import (
    assert_same_documents,
    make_documents_df,
    make_edge_case_rows,
    prose,
    write_documents,
)
from tests.support import sum_task_metrics, collect_tuples

ROWS = [
    *((i, f"{prose(i % 3, 400)} edit {i}") for i in range(30)),
    *((i, prose(i, 60)) for i in range(30, 60)),
    *make_edge_case_rows(),
]


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_hamming_components(
    fingerprints, max_distance: int
) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return reference_components(fingerprints, edges)


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    """Return each row with its fingerprint and the first row of its connected component."""
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    components = reference_hamming_components(fingerprints, 4)
    sorted_rows = sorted(
        zip(ROWS, fingerprints, strict=True),
        key=lambda x: (x[0][0] is None, x[0][0] or 0),
    )
    return [
        (
            row,
            fp,
            next(
                candidate
                for candidate, other_fp in sorted_rows
                if other_fp in components[fp]
            ),
        )
        for row, fp in sorted_rows
    ]


def test_query_matches_brute_force(spark, tmp_path, expected):
    groups_df = queries.simhash_groups(spark, write_documents(tmp_path, ROWS))
    expected_groups = Counter(
        (row[0], f"{fp:016x}", canonical[0]) for row, fp, canonical in expected
    )
    assert Counter(collect_tuples(groups_df)) == expected_groups
    assert len({fp for _, fp, _ in expected}) > len(
        {canonical for _, _, canonical in expected}
    )


def test_deduplication_keeps_one_unchanged_row_per_component(
    spark, as_if_large, expected
):
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, ROWS))
    assert_same_documents(deduplicated_df, {canonical for _, _, canonical in expected})


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(4, 512), (4, 24), (2, 8), (7, 512)]
)
def test_pruning_and_bucket_splitting_preserve_components(
    spark, settings, distance, bucket_limit
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    rng = Random(distance)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    center, *isolated = (rng.getrandbits(64) for _ in range(400))
    fingerprints = {flip_bits(center, rng.randint(1, 7)) for _ in range(150)} | set(
        isolated
    )
    fingerprints |= {
        flip_bits(value, distance + i % 2) for i, value in enumerate(isolated)
    }
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with ScratchDir(spark, "links") as scratch:
        edges = collect_tuples(
            find_similarity_edges(fingerprints_df, scratch, distance, bucket_limit)
        )
    assert reference_components(fingerprints, edges) == reference_hamming_components(
        fingerprints, distance
    )


def make_near_duplicate_fingerprints(count: int) -> np.ndarray:
    """Simulate the distinct fingerprints of a 300-word template where 3 words (12 shingles) vary."""
    rng = np.random.default_rng(1)
    bit_counts = rng.binomial(285, 0.5, 64) + rng.binomial(12, 0.5, (count, 64))
    return np.unique(np.packbits(2 * bit_counts > 297, axis=1).view(np.int64))


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(int(value),) for value in fingerprints], "fingerprint long"
    )


def test_cost_per_fingerprint_stays_bounded_as_cluster_grows(spark):
    def measure_cost(n_docs: int) -> tuple[float, float]:
        fingerprints = make_near_duplicate_fingerprints(n_docs)
        pair_counts = []

        def count_candidate_pairs() -> None:
            with ScratchDir(spark, "links") as scratch:
                entries_df, _ = reduce_candidates(
                    make_fingerprints_df(spark, fingerprints), scratch, 4, 128
                )
                label_counts_df = entries_df.groupBy("bucket", "label").count()
                size = col("count")
                cross_label_pairs = (F.sum(size) ** 2 - F.sum(size**2)) / 2
                pair_counts.extend(
                    row[1]
                    for row in label_counts_df.groupBy("bucket")
                    .agg(cross_label_pairs)
                    .collect()
                )

        (shuffle_records,) = sum_task_metrics(
            spark, count_candidate_pairs, "shuffleWriteRecords"
        )
        return shuffle_records / len(fingerprints), sum(pair_counts) / len(fingerprints)

    assert len(make_near_duplicate_fingerprints(60_000)) > 4 * len(
        make_near_duplicate_fingerprints(5_000)
    )
    (small_shuffle, small_pairs), (large_shuffle, large_pairs) = measure_cost(
        5_000
    ), measure_cost(60_000)
    assert large_shuffle < 1.5 * small_shuffle and large_pairs < 1.5 * small_pairs + 1


def test_components_match_brute_force_for_outliers_near_cluster(spark, as_if_large):
    rng = Random(5)
    cluster = make_near_duplicate_fingerprints(1500).tolist()
    bit_masks = (
        sum(1 << bit for bit in rng.sample(range(63), 4 + n % 2)) for n in range(60)
    )
    fingerprints = list({*cluster, *(rng.choice(cluster) ^ mask for mask in bit_masks)})
    with ScratchDir(spark, "links") as scratch:
        edges = collect_tuples(
            find_similarity_edges(
                make_fingerprints_df(spark, fingerprints), scratch, 4, 40
            )
        )
    expected = reference_hamming_components(fingerprints, 4)
    assert (
        reference_components(fingerprints, edges) == expected
        and len(set(expected.values())) > 1
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
