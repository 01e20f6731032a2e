from collections import Counter
from fractions import Fraction
from itertools import combinations, cycle, product
from random import Random

import pytest

from daybrief.llm import queries
from daybrief.llm.flows import solve_min_cost_flow
from daybrief.llm.mixing import mix_sources, build_mixed_corpus
from tests.llm.corpora import make_edge_case_rows, prose, with_extra_columns
from tests.support import collect_tuples


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def table(spark, rows, source_type: str = "string"):
    schema = f"doc_id long, text string, source {source_type}"
    return with_extra_columns(spark.createDataFrame(rows, schema))


def reference_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([3, 1, 2])))
    targets = dict.fromkeys(sources, 0)
    remaining_budget = Fraction(3, 2) * sum(source_sizes.values())
    while remaining_budget:
        for source, weight in weights.items():
            targets[source] += remaining_budget * weight / sum(weights.values())
        capped_sources = [
            source for source in weights if targets[source] > 2 * source_sizes[source]
        ]
        remaining_budget = sum(
            targets[source] - 2 * source_sizes[source] for source in capped_sources
        )
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]
    return targets


def assert_meets_targets(mix_rows: list, input_rows: list[tuple]) -> None:
    source_sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for _, text, source in input_rows:
        source_sizes[source] += size(text)
    targets = reference_targets(source_sizes)
    actual = Counter(
        (row.doc_id, row.size, row.source, row.source_size) for row in mix_rows
    )
    assert actual == Counter(
        (i, size(text), source, source_sizes[source]) for i, text, source in input_rows
    )
    for row in mix_rows:
        assert row.target == pytest.approx(float(targets[row.source]))
        full_epochs = round(row.target) // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 2) * row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += row.taken % max(row.size, 1) > 0
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(truncated_docs.values()) <= 1


def test_query_meets_reference_targets(spark, sample_dir):
    rows = collect_tuples(
        queries.read_table(spark, sample_dir).select("doc_id", "text", "source")
    )
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)


def test_mix_of_edge_cases_and_skewed_source_is_independent_of_partitioning(
    spark, settings
):
    rows = [
        (*row, source)
        for row, source in zip(make_edge_case_rows(), cycle([None, "", "é", "Z"]))
    ]
    rows += [(n, prose(n, 900), "web") for n in range(60)] + [(70, None, "wordless")]
    mix_df = mix_sources(table(spark, rows), [3, 1, 2], 1.5)
    assert_meets_targets(mix_df.collect(), rows)
    corpus_rows = build_mixed_corpus(table(spark, rows), mix_df).collect()
    assert sum(size(row.text) for row in corpus_rows) == sum(
        row.taken for row in mix_df.collect()
    )
    for row in corpus_rows:
        assert any(
            i == row.doc_id and (text or "").startswith(row.text) for i, text, _ in rows
        )

    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    same_seed_df, other_seed_df = (
        mix_sources(table(spark, rows[::-1]), [3, 1, 2], 1.5, seed=n) for n in (0, 1)
    )
    assert (
        Counter(collect_tuples(same_seed_df))
        == Counter(collect_tuples(mix_df))
        != Counter(collect_tuples(other_seed_df))
    )


def test_shared_documents_are_allocated_to_source_without_exclusive_documents(
    spark, as_if_large
):
    memberships = (
        [["web"]] * 20 + [["web", "science", "web"]] * 10 + [["ads"], [], None]
    )
    rows = [(n, prose(n, 32), sources) for n, sources in enumerate(memberships)]
    docs_df = table(spark, rows, "array<string>")
    weights = {"web": 2, "science": 1}
    mix_rows = mix_sources(docs_df, weights, budget=30 / 33).collect()
    assert len(mix_rows) == 43
    allocations = {(row.doc_id, row.source): row.taken for row in mix_rows if row.taken}
    assert allocations == {(n, "web" if n < 20 else "science"): 32 for n in range(30)}
    with pytest.raises(ValueError, match="overlap in 3 ways"):
        mix_sources(docs_df, weights, max_arcs=2)


@pytest.mark.parametrize("seed", range(40))
def test_solver_finds_min_cost_max_flow(seed):
    rng, max_epochs, cost_steps = Random(seed), 2, 2
    pools = rng.sample([*map(tuple, ["a", "b", "c", "ab", "bc", "ac"])], 4)
    pool_sizes = {pool: rng.randint(0, 3) for pool in pools}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pool, source) for pool in pools for source in pool]
    marginal_costs = {
        pool: [
            k
            for k in range(1, 5)
            for _ in range(pool_size * (k - 1) // 2, pool_size * k // 2)
        ]
        for pool, pool_size in pool_sizes.items()
    }

    def score_flow(flows) -> tuple[int, int] | None:
        totals = Counter()
        for (pool, source), words in zip(arcs, flows, strict=True):
            totals[pool] += words
            totals[source] += words
        capacities = {
            **quotas,
            **{pool: max_epochs * pool_size for pool, pool_size in pool_sizes.items()},
        }
        if all(totals[node] <= capacity for node, capacity in capacities.items()):
            return sum(flows), -sum(
                sum(marginal_costs[pool][: totals[pool]]) for pool in pools
            )

    flow_ranges = (
        range(min(quotas[source], max_epochs * pool_sizes[pool]) + 1)
        for pool, source in arcs
    )
    flows = solve_min_cost_flow(pool_sizes, quotas, max_epochs, cost_steps)
    assert min(flows.values(), default=1) > 0
    best_score = max(filter(None, map(score_flow, product(*flow_ranges))))
    assert score_flow([flows.get(arc, 0) for arc in arcs]) == best_score


def reference_fair_shares(supplies: dict, quotas: dict) -> dict:
    """Compute the max-min fair share of each source by brute force.

    Repeatedly allocate to the set of sources with the lowest supply-to-quota ratio, then remove
    those sources and their pools.
    """
    shares = {}

    def compute_coverage(sources: tuple) -> Fraction:
        words = sum(
            words for pool, words in supplies.items() if set(pool) & set(sources)
        )
        return Fraction(words, sum(quotas[source] for source in sources))

    while remaining := [source for source in quotas if source not in shares]:
        bottleneck = min(
            (s for n in range(len(remaining)) for s in combinations(remaining, n + 1)),
            key=compute_coverage,
        )
        shares |= {
            source: min(compute_coverage(bottleneck), 1) * quotas[source]
            for source in bottleneck
        }
        supplies = {
            pool: words
            for pool, words in supplies.items()
            if not set(pool) & set(bottleneck)
        }
    return shares


@pytest.mark.parametrize("seed", range(60))
def test_shortfall_allocation_matches_reference_fair_shares(seed):
    rng = Random(seed)
    pools = (tuple(sorted(rng.sample("abcdef", rng.randint(1, 3)))) for _ in range(7))
    pool_sizes = {pool: rng.randint(0, 4000) for pool in pools}
    quotas = {source: rng.randint(1, 12_000) for source in "abcdef"}
    allocated = Counter()
    for (_, source), words in solve_min_cost_flow(pool_sizes, quotas, 2).items():
        allocated[source] += words
    expected = reference_fair_shares(
        {pool: 2 * pool_size for pool, pool_size in pool_sizes.items()}, quotas
    )
    assert allocated.total() == sum(expected.values())
    assert all(
        abs(allocated[source] - share) <= 1 for source, share in expected.items()
    )


def test_fully_overlapping_sources_are_allocated_by_weight(spark):
    docs_df = table(
        spark, [(n, prose(n, 30), ["news", "web"]) for n in range(10)], "array<string>"
    )
    mix_df = mix_sources(docs_df, {"news": 3, "web": 2}, budget=3)
    assert dict(collect_tuples(mix_df.groupBy("source").sum("taken"))) == {
        "news": 360,
        "web": 240,
    }


def test_empty_input(spark):
    assert mix_sources(table(spark, []), [1]).isEmpty()
    with pytest.raises(ValueError, match="needs weights"):
        mix_sources(table(spark, []), [])
