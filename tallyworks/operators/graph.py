"""Graph algorithms implemented as iterative joins.

Undirected graphs are given in bipartite form as distinct ``(node, hub)`` rows: nodes are adjacent
if they share a hub, such as actors in the same film. Messages pass from nodes to hubs and back, so
a hub with n nodes takes n rows and its n² edges are never materialized. Intermediate results are
checkpointed to shared storage to keep query plans small and limit recomputation on executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from tallyworks.operators.joins import lookup, union_all
from tallyworks.operators.overlap import identical_sets, overlapping_sets
from tallyworks.sources.scratch import Scratch, materialize

# The routes never change, so iterations within one query plan reuse their shuffles.
RANK_CHECKPOINT_INTERVAL = 5
ROUTE_KEYS = ["route", "private"]


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` per node, labelling each component by its minimum node."""
    hub_min_nodes = memberships.groupBy("hub").agg(F.min("node").alias("low"))
    edges = (
        lookup(memberships, hub_min_nodes, "hub")
        .filter("node > low")
        .select(col("node").alias("high"), "low")
    )
    stars = contract_to_stars(edges).withColumnRenamed("high", "node")
    labels = nodes.join(stars, "node", "left").select(
        "node", coalesce("low", "node").alias("component")
    )
    sizes = stars.groupBy(col("low").alias("component")).agg(
        (count("*") + 1).alias("size")
    )
    return (
        lookup(labels, sizes, "component", "left")
        .fillna({"size": 1})
        .select("node", "component", "size")
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``(high, low)`` edges so that each node points to the minimum node of its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until convergence, which
    takes about log n iterations even on a long chain.
    """
    scratch = Scratch(edges.sparkSession, "components")
    edges, changed_count = scratch.save_counting(edges.distinct())
    while changed_count:
        edges, changed_count = scratch.save_counting(
            _small_star(_large_star(edges)), col("moved")
        )
        scratch.release_earlier()
    return edges.select("high", "low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum lower neighbour, if any."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    return lookup(edges, parents, "low", "left").select(
        "high",
        coalesce("parent", "low").alias("low"),
        isnotnull("parent").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and rewire its other lower neighbours there."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    rewired = lookup(edges, parents, "high").selectExpr(
        "if(low = parent, high, low) AS new_high",
        "parent",
        "moved OR low != parent AS moved",
    )
    return (
        rewired.groupBy("new_high", "parent")
        .agg(F.max("moved"))
        .toDF("high", "low", "moved")
    )


def distances_from(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return ``(node, distance, via)`` for each node reachable from ``sources``.

    Uses breadth-first search; ``via`` is the minimum neighbour that is one hop closer to a source.
    Visited nodes are pruned whenever they exceed half of the remaining graph, so the many small
    iterations at the end of a search scan little data.
    """
    level_scratch = Scratch(sources.sparkSession, "distances")
    unvisited_scratch = Scratch(sources.sparkSession, "unvisited")
    null_node = lit(None).cast(sources.schema["node"].dataType)
    initial_frontier = sources.select(
        "node", lit(0).alias("distance"), null_node.alias("via")
    )
    frontier, frontier_size = level_scratch.save_counting(initial_frontier)
    prev_frontier = frontier.limit(0)
    retained_count = remaining_count = memberships.select("node").distinct().count()
    while frontier_size:
        if remaining_count < retained_count / 2:
            visited = level_scratch.read_all().join(frontier, "node", "left_anti")
            memberships = unvisited_scratch.save(
                memberships.join(visited, "node", "left_anti")
            )
            unvisited_scratch.release_earlier()
            retained_count = remaining_count
        remaining_count -= frontier_size
        next_frontier, frontier_size = level_scratch.save_counting(
            _expand_frontier(memberships, frontier, prev_frontier)
        )
        prev_frontier, frontier = frontier, next_frontier
    return level_scratch.read_all()


def _expand_frontier(
    memberships: DataFrame, frontier: DataFrame, prev_frontier: DataFrame
) -> DataFrame:
    """Return the unvisited neighbours of ``frontier``.

    The graph is undirected, so any visited neighbour must be in one of the last two levels.
    """
    by_hub = memberships.join(frontier, "node").groupBy("hub")
    hub_distances = by_hub.agg(
        (F.min("distance") + 1).alias("distance"), F.min("node").alias("via")
    )
    visited = frontier.union(prev_frontier).select("node", lit(True).alias("seen"))
    by_node = union_all([lookup(memberships, hub_distances, "hub"), visited]).groupBy(
        "node"
    )
    nodes = by_node.agg(
        *(F.min(name).alias(name) for name in ("distance", "via", "seen"))
    )
    return nodes.filter("seen IS NULL").drop("seen")


def page_rank(
    memberships: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run unweighted PageRank and return ``(node, neighbours, score)`` for each non-isolated node.

    Scores start at 1. Nodes and hubs must have the same data type. Nodes with identical hub sets
    always have the same score, so each such group is collapsed into one representative whose
    contribution is multiplied by the group size.
    """
    spark = memberships.sparkSession
    memberships = _deduplicate_hubs(memberships)
    node_groups = identical_sets(
        memberships.selectExpr("node AS set_id", "hub AS element")
    )
    node_groups = materialize(
        node_groups.selectExpr("set_id AS twin", "original AS node"), "twin-nodes"
    )
    group_sizes = node_groups.groupBy("node").agg(count("*").alias("twins"))
    representatives = materialize(lookup(memberships, group_sizes, "node"), "stand-ins")
    routes = materialize(_neighbour_routes(representatives), "routes")
    receivers = routes.filter("NOT private OR route = node").drop("times")

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        totals = messages.groupBy(*ROUTE_KEYS).agg(F.sum("value").alias("value"))
        return (
            lookup(receivers, totals, ROUTE_KEYS)
            .groupBy("node")
            .agg(F.sum("value").alias("value"))
        )

    degrees = aggregate_messages(routes.withColumnRenamed("times", "value")).toDF(
        "node", "neighbours"
    )
    degrees = materialize(degrees.filter("neighbours > 0"), "degrees")
    weights = routes.join(degrees, "node").selectExpr(
        "node", *ROUTE_KEYS, "times / neighbours AS share"
    )
    weights = materialize(weights, "shares")

    scores = degrees.select("node", lit(1.0).alias("score"))
    scratch = Scratch(spark, "page-rank")
    for iteration in range(1, iterations + 1):
        messages = lookup(weights, scores, "node").withColumn(
            "value", col("score") * col("share")
        )
        score = (1 - damping) + damping * col("value")
        scores = aggregate_messages(messages).select("node", score.alias("score"))
        if iteration % RANK_CHECKPOINT_INTERVAL == 0:
            scores = scratch.save(scores)
            scratch.release_earlier()
    ranked = lookup(node_groups, degrees.join(scores, "node"), "node")
    return ranked.selectExpr("twin AS node", "neighbours", "score")


def _deduplicate_hubs(memberships: DataFrame) -> DataFrame:
    """Keep one hub per distinct set of two or more nodes.

    A duplicate hub adds no edges, but would make every pair of its nodes share multiple hubs.
    """
    hubs = identical_sets(
        memberships.selectExpr("hub AS set_id", "node AS element"), min_size=2
    )
    distinct_hubs = hubs.filter("set_id = original").selectExpr("set_id AS hub")
    return materialize(lookup(memberships, distinct_hubs, "hub"), "distinct-hubs")


def _neighbour_routes(memberships: DataFrame) -> DataFrame:
    """Build message routes, weighted by ``times`` so each neighbour is counted exactly once.

    Each hub is a route to all of its nodes. Summing over a node's hubs counts the node and its
    equivalent nodes (``twins``) once per hub, and each neighbour once per shared hub. A private
    route to each node subtracts the overcount, so the only pairs materialized are representatives
    that share multiple hubs.
    """
    overlapping_pairs = overlapping_sets(
        memberships.selectExpr("node AS set_id", "hub AS element")
    )
    symmetric_pairs = overlapping_pairs.selectExpr(
        "stack(2, set_a, set_b, set_b, set_a) AS (node, route)", "shared"
    )
    hub_counts = memberships.groupBy("node", "twins").agg(count("*").alias("hubs"))
    return union_all(
        [
            memberships.selectExpr(
                "node", "hub AS route", "false AS private", "twins AS times"
            ),
            lookup(symmetric_pairs, hub_counts, "node").selectExpr(
                "node", "route", "true AS private", "(1 - shared) * twins AS times"
            ),
            hub_counts.selectExpr(
                "node",
                "node AS route",
                "true AS private",
                "(1 - hubs) * twins - 1 AS times",
            ),
        ]
    )


def reachable(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of directed ``(source, target)`` edges.

    Returns ``(source, target, depth)``, where ``depth`` is the shortest path length. Self-pairs
    are excluded. Nodes may be of any type; they are mapped to integer ids for the search.
    """
    edges = materialize(edges.filter("source != target").distinct(), "edges")
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    node_ids = materialize(
        nodes.withColumn("id", monotonically_increasing_id()), "node-ids"
    )
    paths = _shortest_paths(_relabel_edges(edges, node_ids.select("node", "id")))
    return _relabel_edges(paths, node_ids.select("id", "node"))


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints using ``mapping``, whose columns are the old and new label, in order."""
    for endpoint in ("source", "target"):
        relabelled = edges.join(
            mapping.toDF(endpoint, "new_name"), endpoint
        ).withColumn(endpoint, col("new_name"))
        edges = relabelled.select(edges.columns)
    return edges


def _shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest path lengths by breadth-first search.

    Each iteration extends only the paths found in the previous one. The visited set is kept only
    for sources still on the frontier, so finished sources are never scanned again.
    """
    level_scratch = Scratch(edges.sparkSession, "reachable")
    frontier, frontier_size = level_scratch.save_counting(
        edges.withColumn("depth", lit(1))
    )
    next_hops = frontier.selectExpr("source AS target", "target AS next")
    visited = frontier
    with Scratch(edges.sparkSession, "open-paths") as visited_scratch:
        while frontier_size:
            extended_paths = frontier.join(next_hops, "target").selectExpr(
                "source", "next AS target", "depth + 1 AS depth"
            )
            new_paths = (
                extended_paths.filter("source != target")
                .distinct()
                .join(visited, ["source", "target"], "left_anti")
            )
            frontier, frontier_size = level_scratch.save_counting(new_paths)
            active_paths = lookup(
                visited, frontier.select("source").distinct(), "source", "left_semi"
            )
            visited = visited_scratch.save(active_paths.unionByName(frontier))
            visited_scratch.release_earlier()
    return level_scratch.read_all()
