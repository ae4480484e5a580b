"""Skew-resistant operators match brute-force reference implementations."""

import random
import time
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, zeroifnull

from tallyworks.operators import graph, ordered, overlap
from tallyworks.operators.ordered import (
    OrderedGroups,
    max_before,
    nulls_last,
    with_row_number,
    sum_before,
)
from tests.support import assert_same_rows, collect_sorted_rows

MEMBERSHIPS_SCHEMA = "set_id bigint, element bigint"
GRAPH_SCHEMA = "node bigint, hub bigint"


def generate_random_sets(seed):
    """Generate sets with a hot element, one very large set, duplicates and near-duplicates."""
    rng = random.Random(seed)
    sets = {i: {0, *rng.sample(range(1, 40), rng.randint(0, 6))} for i in range(80)}
    sets[80] = set(range(150))
    for i in range(81, 130):
        sets[-i] = sets[rng.randrange(8)] ^ set(
            rng.sample(range(40), rng.randint(0, 2))
        )
    return sets


def to_membership_rows(sets):
    return [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_native_window_with_bounded_slice_size(spark, keys):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 2000) AS key",
        "nullif(hash(id) % 3, 0) AS tied",
        "nullif(hash(id, 1) % 99, 5) AS value",
    )
    groups = OrderedGroups.of(df, keys, [*nulls_last("tied"), "id"])
    actual = groups.with_preceding(total=sum_before(col("value"))).with_preceding(
        peak=max_before(col("total"))
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(asc_nulls_last("tied"), "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn(
        "total", zeroifnull(F.sum("value").over(preceding_window))
    ).withColumn("peak", F.max("total").over(preceding_window))
    assert collect_sorted_rows(
        actual.rows.select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)
    assert (
        groups._sliced.groupBy(*keys, "_slice").count().agg(F.max("count")).first()[0]
        < 3000
    )


def test_row_numbering_is_exact_and_plans_quickly_at_high_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "task_count", lambda session: 5000)
    df = spark.range(500_000).selectExpr("id * 7919 % 500000 AS value")
    start_time = time.monotonic()
    assert (
        with_row_number(df, ["value"], "place").filter("place = value + 1").count()
        == 500_000
    )
    assert time.monotonic() - start_time < 120


def test_row_numbering_when_no_group_needs_splitting(spark):
    numbered_df = with_row_number(
        spark.range(6).selectExpr("id", "id % 2 AS key"), [-col("id")], "place", ["key"]
    )
    assert collect_sorted_rows(numbered_df.select("id", "place")) == [
        (0, 3),
        (1, 3),
        (2, 2),
        (3, 2),
        (4, 1),
        (5, 1),
    ]


@pytest.mark.parametrize("min_shared", [2, 3])
def test_overlapping_sets_match_brute_force_with_tiling(frame, monkeypatch, min_shared):
    monkeypatch.setattr(overlap, "TILE_SIDE", 4)
    sets = generate_random_sets(min_shared)
    weighted_df = frame(MEMBERSHIPS_SCHEMA, to_membership_rows(sets)).withColumn(
        "price", col("element") + 1
    )
    pairs = ((a, b, sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2))
    expected = [
        (a, b, len(shared), sum(shared) + len(shared))
        for a, b, shared in pairs
        if len(shared) >= min_shared
    ]
    assert_same_rows(
        collect_sorted_rows(overlap.overlapping_sets(weighted_df, min_shared, "price")),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_sets_match_brute_force_jaccard(frame, monkeypatch, threshold):
    monkeypatch.setattr(overlap, "TILE_SIDE", 4)
    sets = generate_random_sets(7)
    eligible_ids = sorted(set_id for set_id in sets if len(sets[set_id]) >= 2)
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible_ids, 2)
    )
    expected = [
        (a, b, overlap_size, overlap_size / union_size)
        for a, b, overlap_size, union_size in pairs
        if overlap_size / union_size >= threshold
    ]
    assert_same_rows(
        collect_sorted_rows(
            overlap.similar_sets(
                frame(MEMBERSHIPS_SCHEMA, to_membership_rows(sets)), threshold, 2
            )
        ),
        expected,
    )


def test_element_shared_by_all_sets_is_not_expanded_into_pairs(spark):
    # A self-join on element -1 would produce five billion pairs.
    memberships = spark.range(100_000).selectExpr(
        "id AS set_id", "explode(array(-1, id div 2, -2 - id)) AS element"
    )
    assert overlap.overlapping_sets(memberships).count() == 50_000
    assert overlap.similar_sets(memberships, 0.5).count() == 50_000
    duplicate_hub_df = memberships.filter("element = -1").withColumn(
        "element", lit(10**9)
    )
    ranks = graph.page_rank(
        memberships.union(duplicate_hub_df).toDF("node", "hub"), iterations=1
    )
    assert ranks.agg(F.min("neighbours"), F.max("score")).first() == (
        99_999,
        pytest.approx(1),
    )


def test_page_rank_handles_large_near_duplicate_hubs_without_pair_expansion(spark):
    size = 100_000
    memberships = spark.range(size).selectExpr(
        "stack(2, id, -1L, id + 1, -2L) AS (node, hub)"
    )
    both_hubs_rank = single_hub_rank = 1.0
    for _ in range(2):
        both_hubs_rank, single_hub_rank = (
            0.15
            + 0.85
            * ((size - 2) * both_hubs_rank / size + 2 * single_hub_rank / (size - 1)),
            0.15 + 0.85 * (size - 1) * both_hubs_rank / size,
        )
    ranks = (
        graph.page_rank(memberships, iterations=2)
        .groupBy("neighbours", "score")
        .count()
    )
    assert_same_rows(
        collect_sorted_rows(ranks),
        [(size - 1, single_hub_rank, 2), (size, both_hubs_rank, size - 1)],
    )


def test_shared_elements_below_threshold_yield_no_similar_sets(spark):
    elements_expr = "explode(array(-1, -2, id)) AS element"
    memberships = spark.range(100_000).selectExpr("id AS set_id", elements_expr)
    assert overlap.similar_sets(memberships, 0.6).count() == 0


def generate_random_graph():
    """Generate a graph with a randomly ordered 40-node chain, small clusters and isolated nodes."""
    rng = random.Random(3)
    chain = rng.sample(range(40), 40)
    hubs = {i: {chain[i], chain[i + 1]} for i in range(39)}
    hubs |= {
        i: set(rng.sample(range(40, 120), rng.randint(1, 3))) for i in range(100, 160)
    }
    hubs |= {200: hubs[101], 201: hubs[101] | hubs[102]}
    neighbours = defaultdict(set)
    for members in hubs.values():
        for node in members:
            neighbours[node] |= members - {node}
    return [(node, hub) for hub, node in to_membership_rows(hubs)], neighbours


def compute_bfs_distances(neighbours, source):
    distances, frontier = {source: 0}, [source]
    for node in frontier:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            frontier.append(neighbour)
    return distances


def test_connected_components_converge_on_long_chain(spark, frame):
    memberships, neighbours = generate_random_graph()
    components = graph.connected_components(
        spark.range(125).toDF("node"), frame(GRAPH_SCHEMA, memberships)
    )
    reachable_by_node = {
        node: compute_bfs_distances(neighbours, node) for node in range(125)
    }
    assert collect_sorted_rows(components) == [
        (node, min(reachable), len(reachable))
        for node, reachable in reachable_by_node.items()
    ]


def test_distances_have_no_depth_limit(frame):
    memberships, neighbours = generate_random_graph()
    source = max(
        range(40),
        key=lambda node: max(compute_bfs_distances(neighbours, node).values()),
    )
    distances = compute_bfs_distances(neighbours, source)
    predecessors = {
        node: [
            neighbour
            for neighbour in neighbours[node]
            if distances[neighbour] < distances[node]
        ]
        for node in distances
    }
    actual_df = graph.distances_from(
        frame("node bigint", [(source,)]), frame(GRAPH_SCHEMA, memberships)
    )
    assert max(distances.values()) == 39
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [
            (node, distances[node], min(predecessors[node], default=None))
            for node in distances
        ],
    )


def test_reachable_finds_shortest_paths_through_chains_and_cycles(frame):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(18)] + [(9, 3), (4, 4)]
    edges += [(rng.randrange(20, 50), rng.randrange(15, 50)) for _ in range(45)]
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    expected = [
        (source, *target_and_distance)
        for source in range(50)
        for target_and_distance in compute_bfs_distances(adjacency, source).items()
        if target_and_distance[1]
    ]
    assert_same_rows(
        collect_sorted_rows(graph.reachable(frame("source int, target int", edges))),
        expected,
    )
