"""Compare the graph jobs with Python reference implementations on the same edges."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from chatledger.operators.graphs.communities import find_communities
from chatledger.operators.graphs.components import connected_components
from chatledger.operators.graphs.page_rank import page_rank
from chatledger.operators.graphs.suggestions import suggest_links
from chatledger.plans.network import messaging
from chatledger.plans.network.accounts import duplicate_account_clusters
from chatledger.runtime.session import MIN_HOT_KEY_ROWS
from tests.support import (
    NO_BROADCAST_CONF,
    ask,
    collect_multiset,
    get_task_result_bytes,
    max_task_shuffle_records,
    rows,
    settings,
    stages_run,
    table,
    write_tables,
)

EDGES_SQL = "SELECT sender_id, receiver_id FROM messages WHERE sender_id <> receiver_id"

# Without a minimum row threshold, each hot-key probe would collect 2,000 keys to the driver.
DEFAULT_HOT_KEY_CONF = {MIN_HOT_KEY_ROWS: "20000"}


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    with settings(spark, request.param):
        yield


def make_edges_df(spark, edges):
    return table(
        spark, "src bigint, dst bigint", [*edges, (None, 1), (1, None), (-77, -77)]
    )


def build_adjacency(edges):
    weights = defaultdict(Counter)
    for src, dst in edges:
        weights[src][dst] += 1
        weights[dst][src] += 1
    return dict(weights)


def brute_force_components(edges):
    adjacency, labels = build_adjacency(edges), {}
    for start in sorted(adjacency):
        if start not in labels:
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = {
                    neighbor for node in frontier for neighbor in adjacency[node]
                } - component
            labels |= dict.fromkeys(component, (start, len(component)))
    return sorted((node, *label) for node, label in labels.items())


def assert_page_rank(result, edges):
    edges = set(edges)
    nodes = sorted({node for edge in edges for node in edge})
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    n = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((n, n))
    for src, dst in edges:
        transition_matrix[node_index[dst], node_index[src]] = 1 / out_degree[src]
    for node in set(nodes) - set(out_degree):
        transition_matrix[:, node_index[node]] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15) / n)
    assert sorted(result) == [
        (node, in_degree[node], out_degree[node], approx(score, rel=0.01))
        for node, score in zip(nodes, exact, strict=True)
    ]
    assert sum(row[3] for row in result) == approx(1 if nodes else 0)


def modularity(edges, community):
    internal_edge_fraction = sum(
        community[src] == community[dst] for src, dst in edges
    ) / len(edges)
    volumes = Counter(community[node] for edge in edges for node in edge)
    return internal_edge_fraction - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def test_components_of_long_chains_and_star_graph(spark, either_join):
    shuffled_nodes = random.Random(1).sample(range(-300, 300), 600)
    edges = [
        *itertools.pairwise(shuffled_nodes),
        *itertools.pairwise(range(1000, 3000)),
        *((2**63 - 1, leaf) for leaf in range(5000, 5100)),
    ]
    assert sorted(
        rows(connected_components(make_edges_df(spark, edges)))
    ) == brute_force_components(edges)


def test_message_components(spark, data_dir):
    result = rows(messaging.message_graph_components(spark, data_dir))
    assert sorted(result) == brute_force_components(ask(data_dir, EDGES_SQL))


def test_account_clusters_match_pairwise_comparison(spark, data_dir):
    def build_match_condition(column):
        return f"lower(trim(a.{column})) = nullif(lower(trim(b.{column})), '')"

    pairs_sql = f"""
        SELECT a.user_id, b.user_id FROM versions AS a JOIN versions AS b ON a.user_id < b.user_id
        WHERE {build_match_condition("email")} AND contains(a.email, '@')
            OR {build_match_condition("first_name")} AND {build_match_condition("last_name")}
            AND a.birth_date::DATE = b.birth_date::DATE"""
    result = rows(duplicate_account_clusters(spark, data_dir))
    assert sorted(result) == brute_force_components(ask(data_dir, pairs_sql))


def test_names_matching_only_when_concatenated_are_not_linked(spark, tmp_path):
    # Synthetic names.
    names = {1: ("An", "na"), 2: ("Ann", "a"), 3: (" ANN", "A ")}
    users = [
        {"id": i, "first_name": first, "last_name": last, "birth_date": "1990-01-01"}
        for i, (first, last) in names.items()
    ]
    result_df = duplicate_account_clusters(
        spark, write_tables(tmp_path, raw_users=users)
    )
    assert sorted(rows(result_df)) == [(2, 2, 2), (3, 2, 2)]


def test_page_rank_with_hub_feeding_long_chain(spark):
    edges = [
        *((src, 0) for src in range(100, 1100)),
        *itertools.pairwise(range(45)),
        (44, 43),
    ]
    assert_page_rank(rows(page_rank(make_edges_df(spark, edges * 2))), edges)


def test_page_rank_with_cycles_and_dangling_nodes(spark):
    cycles = [
        range(start, start + size) for start, size in [(10, 2), (20, 3), (30, 13)]
    ]
    edges = [
        pair for cycle in cycles for pair in itertools.pairwise([*cycle, cycle[0]])
    ]
    edges += [(src, 30) for src in range(100, 400)]
    for case_edges in (edges, [(1, 2)]):
        assert_page_rank(rows(page_rank(make_edges_df(spark, case_edges))), case_edges)


def test_page_rank_with_hub_and_no_broadcast(spark):
    edges = [(0, dst) for dst in range(1, 200)] + [(1, 0), (2, 1)]
    with settings(spark, NO_BROADCAST_CONF):
        assert_page_rank(rows(page_rank(make_edges_df(spark, edges))), edges)


def test_page_rank_does_not_collect_nodes_to_driver(spark):
    cycle = random.Random(4).sample(range(2, 2**62), 20_000)
    with settings(spark, DEFAULT_HOT_KEY_CONF), stages_run(spark) as stages:
        ranks_df = page_rank(
            make_edges_df(spark, itertools.pairwise([*cycle, cycle[0]]))
        )
    assert sorted(rows(ranks_df)) == [
        (node, 1, 1, approx(1 / 20_000)) for node in sorted(cycle)
    ]
    assert get_task_result_bytes(stages) < 100_000


def test_message_rank(spark, data_dir):
    assert_page_rank(
        rows(messaging.message_graph_rank(spark, data_dir)), ask(data_dir, EDGES_SQL)
    )


def test_detects_planted_communities_despite_shared_hub(spark, either_join):
    cliques = [range(start, start + 8) for start in range(10, 90, 10)]
    edges = [pair for clique in cliques for pair in itertools.permutations(clique, 2)]
    edges += [(0, member) for clique in cliques for member in clique]
    community = {
        node: label
        for node, label, _ in rows(find_communities(make_edges_df(spark, edges)))
    }
    labels = [{community[member] for member in clique} for clique in cliques]
    assert all(len(clique_labels) == 1 for clique_labels in labels)
    assert len(set.union(*labels)) == len(cliques)


def test_each_node_has_one_community_labeled_by_min_id(spark, data_dir):
    result = sorted(rows(messaging.message_communities(spark, data_dir)))
    assert [row[0] for row in result] == sorted(
        build_adjacency(ask(data_dir, EDGES_SQL))
    )
    members = defaultdict(list)
    for user_id, *label in result:
        members[tuple(label)].append(user_id)
    assert all(label == (ids[0], len(ids)) for label, ids in members.items())


def test_sample_communities_are_connected_with_high_modularity(spark, sample_dir):
    community = {
        row[0]: row[1] for row in rows(messaging.message_communities(spark, sample_dir))
    }
    edges = ask(sample_dir, EDGES_SQL)
    assert modularity(edges, community) > 0.7
    components = brute_force_components(
        [(src, dst) for src, dst in edges if community[src] == community[dst]]
    )
    assert {node: min_id for node, min_id, _ in components} == community


def test_community_detection_avoids_skew_on_star_graph(spark):
    star_df = spark.range(1, 40_000).selectExpr("0L AS src", "id AS dst")
    no_coalesce_conf = NO_BROADCAST_CONF | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with settings(spark, no_coalesce_conf), stages_run(spark) as stages:
        communities_df = find_communities(star_df)
    assert rows(communities_df.select("community", "size").distinct()) == [(0, 40_000)]
    # The largest join has four rows per node, which should be spread evenly across eight tasks.
    assert max_task_shuffle_records(spark, stages) < 35_000


@pytest.mark.parametrize("divide", [find_communities, connected_components])
def test_graph_clustering_does_not_collect_nodes_to_driver(spark, divide):
    leaves = random.Random(2).sample(range(1, 2**62), 40_000)
    with settings(spark, DEFAULT_HOT_KEY_CONF), stages_run(spark) as stages:
        clusters_df = divide(make_edges_df(spark, [(0, leaf) for leaf in leaves]))
    assert sorted(rows(clusters_df)) == [
        (node, 0, 40_001) for node in sorted([0, *leaves])
    ]
    assert get_task_result_bytes(stages) < 100_000


def test_suggestions_match_brute_force_two_hop_ranking(spark, either_join):
    rng = random.Random(3)
    edges = [(int(rng.paretovariate(0.7)) % 90, rng.randrange(90)) for _ in range(500)]
    edges = [(src, dst) for src, dst in edges if src != dst] + [(200, 201)]
    adjacency = build_adjacency(edges)
    total_degree = sum(map(len, adjacency.values()))

    def score(node, candidate):
        path_probabilities = (
            adjacency[node][via]
            / adjacency[node].total()
            * adjacency[via][candidate]
            / adjacency[via].total()
            for via in adjacency[node]
        )
        return max(len(adjacency[candidate]) / total_degree, *path_probabilities)

    expected = []
    for node in sorted(adjacency):
        scores = [
            score(node, candidate)
            for candidate in set(adjacency) - set(adjacency[node]) - {node}
        ]
        expected += [
            (node, rank, approx(s))
            for rank, s in enumerate(sorted(scores)[::-1][:3], 1)
        ]

    result = sorted(rows(suggest_links(make_edges_df(spark, edges), 3)))
    assert [
        (node, rank, score(node, candidate)) for node, rank, candidate, _ in result
    ] == expected
    assert not any(
        candidate == node or candidate in adjacency[node]
        for node, _, candidate, _ in result
    )


def test_ranking_parallelism_scales_with_path_count(spark):
    # 600 cliques of 20 nodes have only 228,000 edges, but over four million two-hop paths.
    edges_df = spark.range(240_000).selectExpr(
        "id DIV 20 AS src", "id DIV 400 * 20 + id % 20 AS dst"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}), stages_run(
        spark
    ) as stages:
        suggestions_df = suggest_links(edges_df, 2)
    assert collect_multiset(suggestions_df.select("rank_no")) == {
        (1,): 12_000,
        (2,): 12_000,
    }
    assert suggestions_df.filter("node DIV 20 = candidate DIV 20").isEmpty()
    assert max_task_shuffle_records(spark, stages) < 1_200_000


def test_suggestions_beat_popularity_baseline_on_holdout(spark, sample_dir):
    train_adjacency = build_adjacency(
        ask(sample_dir, f"{EDGES_SQL} AND created_at < '2024-03-18'")
    )
    holdout_adjacency = build_adjacency(
        ask(sample_dir, f"{EDGES_SQL} AND created_at >= '2024-03-18'")
    )
    nodes_by_degree = sorted(
        train_adjacency, key=lambda node: (-len(train_adjacency[node]), node)
    )
    baseline = [
        (node, candidate)
        for node in train_adjacency
        for candidate in [
            other
            for other in nodes_by_degree
            if other != node and other not in train_adjacency[node]
        ][:10]
    ]
    result = rows(messaging.contact_suggestions(spark, sample_dir))

    def count_hits(pairs):
        return sum(
            candidate in holdout_adjacency.get(node, ()) for node, candidate in pairs
        )

    assert sorted(row[:2] for row in result) == sorted(
        itertools.product(train_adjacency, range(1, 11))
    )
    assert count_hits(
        {(node, candidate) for node, _, candidate in result}
    ) > 1.5 * count_hits(baseline)
