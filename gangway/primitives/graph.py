"""Graph algorithms for records linked by shared tokens, such as accounts that share browsers.

A graph is given as `(node, token)` rows: two nodes are adjacent if they have a token in common. A
token's members are never self-joined, so cost stays linear in its rows even if a third of all nodes
share it. Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from gangway.primitives.joins import lookup_join
from gangway.sources.folders import (
    Workspace,
    compact_small_output,
    materialize,
    materialize_with_count,
    workspace,
)

# Without a cap, shortcut edge lengths would double indefinitely on a cycle.
_MAX_EDGE_LENGTH = 2**24
_MIN_LABEL_PASSES = 2


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node in `edges` a leader: the node with the lowest hash among itself and its neighbours.

    The first iterations use the minimum node ID instead, which merges all members of a token at once.
    """
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    ranks = [
        lit(0) if seed < _MIN_LABEL_PASSES else xxhash64(name, lit(seed))
        for name in adjacency.columns
    ]
    candidate = least(
        *[
            struct(rank, col(name).alias("id"))
            for rank, name in zip(ranks, adjacency.columns)
        ]
    )
    return adjacency.groupBy("node").agg(F.min(candidate)["id"].alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an edge list without self-loops with a `component`, the ID of a representative node.

    Each iteration relabels nodes to leaders chosen by a newly seeded hash. This merges a constant
    fraction of them, so the iteration count is logarithmic even for long chains. The algorithm is randomised
    contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    label_mappings = []
    for seed in count():
        edges = (
            edges.toDF("x", "y")
            .where("x != y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        )
        edges, edge_count = materialize_with_count(
            compact_small_output(edges.distinct()), "edges"
        )
        if not edge_count and label_mappings:
            break
        leaders = _elect_leaders(edges, seed)
        label_mappings.append(leaders)
        edges = lookup_join(edges, leaders.toDF("a", "new_a"), "a")
        edges = lookup_join(edges, leaders.toDF("b", "new_b"), "b").select(
            "new_a", "new_b"
        )

    # The mappings shrink with each iteration, so composing them in reverse processes the fewest rows.
    components = label_mappings.pop().toDF("node", "component")
    for leaders in reversed(label_mappings):
        joined = lookup_join(leaders, components.toDF("leader", "component"), "leader")
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def assign_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each distinct `node` with its component's minimum node (`first`) and `size`, including singletons."""
    hubs = memberships.groupBy("token").agg(F.min("node").alias("hub"))
    edges = lookup_join(memberships, hubs, "token", "inner").select("hub", "node")
    components = materialize(connected_components(edges), "components")
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    return nodes.join(
        lookup_join(components, component_stats, "component"), "node", "left"
    ).selectExpr("node", "coalesce(first, node) AS first", "coalesce(size, 1) AS size")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand weighted edges into distinct `(node, neighbour, length)` rows in both directions, without self-loops."""
    directed = edges.toDF("a", "b", "length").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "length"
    )
    return directed.where("node != neighbour").distinct()


def _build_shortcut_edges(steps: DataFrame) -> DataFrame:
    """Build shortcut edges that bypass each node of degree two. The result never has more edges than the input."""
    edge = struct("neighbour", "length")
    return _symmetrize_edges(
        steps.where(col("length") < _MAX_EDGE_LENGTH)
        .groupBy("node")
        .agg(
            F.count("*").alias("steps"),
            F.min(edge).alias("one"),
            F.max(edge).alias("other"),
        )
        .where("steps = 2")
        .selectExpr("one.neighbour", "other.neighbour", "one.length + other.length")
    )


def _advanced(reached: DataFrame, steps: DataFrame, crowds: DataFrame) -> DataFrame:
    """Extend the frontier paths (`is_new`) to neighbouring nodes and keep each node's shortest `path`."""

    def extend_path(hops_expr: str) -> str:
        return f"struct(path.hops + {hops_expr} AS hops, path.source AS source) AS path"

    frontier = reached.where("is_new")
    via_edges = lookup_join(steps, frontier, "node", "inner").selectExpr(
        "neighbour AS node", extend_path("length")
    )
    token_paths = (
        lookup_join(crowds, frontier, "node", "inner")
        .groupBy("token")
        .agg(F.min("path").alias("path"))
    )
    via_tokens = lookup_join(crowds, token_paths, "token", "inner").selectExpr(
        "node", extend_path("1")
    )
    candidates = via_edges.unionByName(via_tokens).withColumn("is_new", lit(True))
    # False sorts first, so a candidate that ties with the existing path is not marked as new.
    best = F.min(struct("path", "is_new")).alias("best")
    return (
        candidates.union(reached.withColumn("is_new", lit(False)))
        .groupBy("node")
        .agg(best)
        .select("node", "best.*")
    )


def _propagate_paths(
    scratch: Workspace, memberships: DataFrame, sources: DataFrame, node_count: int
) -> DataFrame:
    """Return the shortest `path` for each node reachable from the sources."""
    tokens = memberships.groupBy("token").agg(
        F.min("node"), F.max("node"), F.count("*").alias("members")
    )
    hyperedges = scratch.store(
        lookup_join(memberships, tokens.where("members > 2"), "token", "left_semi"),
        "crowds",
    )
    pairs = (
        tokens.where("members = 2")
        .drop("token", "members")
        .withColumn("length", lit(1))
    )
    edges, edge_count = scratch.store_counted(_symmetrize_edges(pairs), "steps")

    shortcuts, settled_dfs, iterations = edges, [], 0
    paths, frontier_size = scratch.store_counted(
        sources.selectExpr(
            "node", "(0L AS hops, node AS source) AS path", "true AS is_new"
        ),
        "paths",
    )
    while frontier_size:
        iterations += 1
        paths, frontier_size = scratch.store_counted(
            _advanced(paths, edges, hyperedges), "paths", where=col("is_new")
        )
        if frontier_size and edge_count:
            shortcuts, edge_count = scratch.store_counted(
                _build_shortcut_edges(shortcuts), "steps"
            )
            edges = edges.unionByName(shortcuts)

        # A path with fewer hops than the iteration count is final and has already propagated to its neighbours.
        is_settled = col("path.hops") < iterations
        if (
            frontier_size
            and 2 * (settled_count := paths.where(is_settled).count()) >= node_count
        ):
            settled = paths.where(is_settled)
            paths = paths.where(~is_settled)
            node_count = node_count - settled_count
            edges, shortcuts = (
                scratch.store(_exclude_nodes(df, settled), "steps")
                for df in (edges, shortcuts)
            )
            settled_tokens = (
                lookup_join(hyperedges, settled, "node", "left_semi")
                .select("token")
                .distinct()
            )
            hyperedges = scratch.store(
                lookup_join(hyperedges, settled_tokens, "token", "left_anti"), "crowds"
            )
            settled_dfs.append(settled)
    return reduce(DataFrame.union, settled_dfs, paths).drop("is_new")


def _exclude_nodes(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    remaining_edges = lookup_join(steps, nodes.select("node"), "node", "left_anti")
    return lookup_join(
        remaining_edges, nodes.selectExpr("node AS neighbour"), "neighbour", "left_anti"
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and distance in `hops`. Ties go to the smallest source.

    This multi-source search advances at least one hop per iteration. Leaves (nodes with only one shared
    token) cannot be intermediate nodes of a path, so they are resolved at the end. On chains where each
    token then links two nodes, shortcut edges double in length every iteration, so a thousand links take
    ten iterations. Whenever half of the remaining nodes are settled, they are pruned along with their edges.
    """
    with workspace(memberships.sparkSession, "distances") as scratch:
        memberships = scratch.store(memberships.distinct(), "memberships")
        sources = scratch.store(sources.distinct(), "sources")
        shared_tokens = memberships.groupBy("token").count().where("count > 1")
        memberships = scratch.store(
            lookup_join(memberships, shared_tokens, "token", "left_semi"), "shared"
        )
        core_nodes = (
            memberships.groupBy("node")
            .count()
            .where("count > 1")
            .select("node")
            .union(sources)
            .distinct()
        )
        core_nodes, core_node_count = scratch.store_counted(core_nodes, "inner")
        core_graph = scratch.store(
            lookup_join(memberships, core_nodes, "node", "left_semi"), "core"
        )

        paths = _propagate_paths(scratch, core_graph, sources, core_node_count)
        token_paths = (
            lookup_join(core_graph, paths, "node", "inner")
            .groupBy("token")
            .agg(F.min("path").alias("path"))
        )
        leaves = lookup_join(
            lookup_join(memberships, core_nodes, "node", "left_anti"),
            token_paths,
            "token",
            "inner",
        )
        distance_dfs = [
            df.selectExpr(
                "node", f"int(path.hops + {extra_hops}) AS hops", "path.source"
            )
            for extra_hops, df in enumerate((paths, leaves))
        ]
        return materialize(DataFrame.union(*distance_dfs), "distances")
