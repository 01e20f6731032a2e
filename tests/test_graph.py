"""Test graph jobs against brute-force references and on synthetic graphs with known results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from daybrief.graph import queries
from daybrief.graph.communities import detect_communities
from daybrief.graph.components import find_connected_components
from daybrief.graph.influence import compute_pagerank
from daybrief.storage.scratch import ScratchDir
from tests.support import assert_rows_equal, run_reference_sql, collect_tuples

EDGES_SQL = "SELECT user_id, receiver_id, count(*) FROM {{message_events}} WHERE user_id <> receiver_id"


def load_edges(data_dir: str) -> list[tuple]:
    return run_reference_sql(data_dir, f"{EDGES_SQL} GROUP BY ALL")


def network(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")


def flood_fill(edges) -> list[tuple]:
    neighbours = defaultdict(set)
    for src, dst, _ in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    rows, unvisited = [], set(neighbours)
    while unvisited:
        members = frontier = {unvisited.pop()}
        while frontier:
            frontier = set().union(*(neighbours[user] for user in frontier)) - members
            members = members | frontier
        unvisited -= members
        rows += [(user, min(members), len(members)) for user in members]
    return rows


def assert_matches_pagerank(scores_df, edges) -> None:
    """Check scores against a direct solution of the PageRank equations, including dangling nodes."""
    rows = sorted(collect_tuples(scores_df))
    node_index = {row[0]: position for position, row in enumerate(rows)}
    assert [row[0] for row in rows] == sorted(
        {user for edge in edges for user in edge[:2]}
    )
    if not rows:
        return
    num_nodes = len(rows)
    adjacency = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        adjacency[node_index[src], node_index[dst]] = weight
    assert [row[1] for row in rows] == adjacency.sum(axis=0).tolist()
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T, np.full(num_nodes, 0.15)
    )
    assert [row[2] for row in rows] == pytest.approx(
        expected_scores.tolist(), rel=0.001
    )


def test_components_match_flood_fill(spark, any_dir):
    assert_rows_equal(
        queries.messenger_components(spark, any_dir), flood_fill(load_edges(any_dir))
    )


@pytest.mark.usefixtures("as_if_large")
def test_components_of_long_chain_star_and_pair(spark):
    chain = [(user, user + 1, 1) for user in range(1000)]
    star = [(5000, leaf, 1) for leaf in range(2000, 2500)]
    edges = [*chain, *star, (-1, -2, 1)]
    assert_rows_equal(
        find_connected_components(network(spark, edges)), flood_fill(edges)
    )


def test_influence_matches_exact_pagerank(spark, any_dir):
    assert_matches_pagerank(
        queries.messenger_influence(spark, any_dir), load_edges(any_dir)
    )


def test_pagerank_converges_on_long_chain_with_cycle(spark):
    fan_in = [(src, 0, 1) for src in range(100, 900)]
    chain = [(user, user + 1, 3) for user in range(20)]
    edges = [*fan_in, *chain, (20, 14, 1), (5, -1, 1)]
    assert_matches_pagerank(compute_pagerank(network(spark, edges)), edges)


def test_communities_cover_all_users_with_correct_message_counts(spark, any_dir):
    edges = load_edges(any_dir)
    rows = queries.messenger_communities(spark, any_dir).collect()
    community_by_user = {row.user_id: row.community_id for row in rows}
    members = defaultdict(list)
    sent = Counter()
    sent_inside = Counter()
    for user in {user for edge in edges for user in edge[:2]}:
        members[community_by_user[user]].append(user)
    for src, dst, weight in edges:
        sent[src] += weight
        sent_inside[src] += weight * (community_by_user[src] == community_by_user[dst])
    assert sorted(rows) == sorted(
        (user, min(group), len(group), sent[user], sent_inside[user])
        for group in members.values()
        for user in group
    )
    assert sent_inside.total() >= 0.8 * sent.total()
    assert all(len(group) <= len(rows) / 5 for group in members.values())


def test_communities_recover_planted_partition_despite_hub_node(spark):
    rng = random.Random(1)
    user_ids, community_size = range(240), 8
    weights = Counter({(-1, user): 3 for user in user_ids})
    for user in user_ids:
        peers = [
            other
            for other in user_ids
            if other // community_size == user // community_size and other != user
        ]
        weights.update((user, rng.choice(peers)) for _ in range(25))
        weights[user, (user + rng.randrange(community_size, 100)) % len(user_ids)] += 1

    detected = defaultdict(set)
    for row in detect_communities(
        network(spark, [(*pair, n) for pair, n in weights.items()])
    ).collect():
        if row.user_id >= 0:
            detected[row.community_id].add(row.user_id)
    expected = [
        set(user_ids[start : start + community_size])
        for start in user_ids[::community_size]
    ]
    assert sum(community in detected.values() for community in expected) >= 0.9 * len(
        expected
    )


def test_tighter_tolerance_gives_negligible_modularity_gain(spark, sample_dir):
    edges = load_edges(sample_dir)
    total_weight = sum(weight for _, _, weight in edges)

    def compute_modularity(**options) -> float:
        rows = detect_communities(network(spark, edges), **options).collect()
        community_by_user = {row.user_id: row.community_id for row in rows}
        volumes = Counter()
        for src, dst, weight in edges:
            volumes[community_by_user[src]] += weight
            volumes[community_by_user[dst]] += weight
        null_model_fraction = sum(
            (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
        )
        return sum(row.sent_inside for row in rows) / total_weight - null_model_fraction

    assert compute_modularity(tolerance=1e-6) - compute_modularity() < 0.005


def capture_intermediate_plans(monkeypatch, column: str) -> list[str]:
    """Return a list that collects the physical plans of scratch tables containing the column."""
    plans, original_keep = [], ScratchDir.keep

    def keep_and_record_plan(scratch, df):
        if column in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchDir, "keep", keep_and_record_plan)
    return plans


def test_community_iterations_use_bucketed_edge_join(spark, monkeypatch):
    plans = capture_intermediate_plans(monkeypatch, "staying")
    detect_communities(network(spark, [(1, 2, 5), (3, 4, 5), (2, 3, 1)]))
    assert plans and all("Bucketed: true" in plan for plan in plans)


def test_pagerank_does_not_broadcast_user_tables(spark, monkeypatch):
    plans = capture_intermediate_plans(monkeypatch, "mass")
    compute_pagerank(network(spark, [(1, 2, 1), (2, 3, 1)]))
    assert plans and not any("Broadcast" in plan for plan in plans)
