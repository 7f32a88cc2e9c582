"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Follows Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs", 2013,
with quotas measured in bytes. Every step is a DataFrame operation, and only one total per shard
is collected to the driver.
"""

import logging
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gangway.llm.offsets import add_cumulative_offsets
from gangway.primitives.joins import lookup_join
from gangway.sources.folders import (
    Workspace,
    compact_small_output,
    materialize,
    workspace,
)

_ROW_KEY_COLUMNS = ("doc_id", "size", "copy")
# Link counts are capped at this value when ranking nodes; the few nodes above it tie.
_MAX_LINK_PRIORITY = 8
# A group too large for any shard never stops proposing moves, so stop once at most this fraction of linked nodes moves.
_CONVERGENCE_THRESHOLD = 0.01

_log = logging.getLogger(__name__)


def build_group_links(docs: DataFrame, group_col: str) -> DataFrame:
    """Return links from each document (`a`) to the smallest `doc_id` in its group (`b`). Null groups are ignored."""
    members = docs.select("doc_id", col(group_col).alias("group")).dropna()
    representatives = (
        members.groupBy("group")
        .agg(F.min("doc_id").alias("b"), count("*").alias("members"))
        .where("members > 1")
    )
    return (
        lookup_join(members, representatives, "group", "inner")
        .selectExpr("doc_id AS a", "b")
        .where("a != b")
    )


def _random_sort_key(seed: int, step: str) -> Column:
    """Return a pseudorandom sort key for `step`, independent of the keys for other steps."""
    return xxhash64(lit(seed), lit(step), *_ROW_KEY_COLUMNS)


def _link_count_priority(count_col: str) -> Column:
    return -least(count_col, lit(_MAX_LINK_PRIORITY))


def _total_size(df: DataFrame) -> int:
    return df.agg(F.sum("size")).first()[0] or 0


def _remaining_capacity(
    assigned: DataFrame, num_shards: int, capacity: float
) -> list[float]:
    """Return the remaining capacity of each shard."""
    shard_sizes = dict(assigned.groupBy("shard").sum("size").collect())
    return [
        max(capacity - shard_sizes.get(shard, 0), 0.0) for shard in range(num_shards)
    ]


def _assign_proportionally(
    df: DataFrame, weights: list[float], sort_key: Column
) -> DataFrame:
    """Range-partition rows by cumulative size in proportion to `weights`. A row's midpoint determines its shard."""
    scale = _total_size(df) / (sum(weights) or 1)
    boundaries = lit([boundary * scale for boundary in accumulate(weights[:-1])]).cast(
        "array<double>"
    )
    shard = size(
        F.filter(
            boundaries, lambda boundary: boundary <= col("offset") + col("size") / 2
        )
    )
    return (
        add_cumulative_offsets(df, [], sort_key, ties=_ROW_KEY_COLUMNS)
        .withColumn("shard", shard)
        .drop("offset", "slot")
    )


def _propose_moves(labels: DataFrame, edges: DataFrame, sort_key: Column) -> DataFrame:
    """Add `target`, the shard with the most neighbours (null if the node is already there), and the `gain` in links.

    Ties are broken randomly on each pass, so evenly split groups do not get stuck.
    """
    neighbours = labels.selectExpr("doc_id AS neighbour", "shard AS target")
    votes = (
        lookup_join(edges, neighbours, "neighbour", "inner")
        .groupBy("doc_id", "target")
        .count()
    )
    gain = F.max("count") - F.sum(
        when(col("target") == col("shard"), col("count")).otherwise(0)
    )
    best_shard = max_by("target", struct("count", xxhash64(sort_key, "target")))
    votes_by_node = labels.join(votes, "doc_id", "left").groupBy(labels.columns)
    return votes_by_node.agg(
        when(best_shard != col("shard"), best_shard).alias("target"), gain.alias("gain")
    )


def _resolve_move_conflicts(
    nodes: DataFrame, edges: DataFrame, sort_key: Column
) -> DataFrame:
    """Defer the higher-degree node's move when a node would leave the shard that its neighbour is moving to."""
    ranked = nodes.withColumn(
        "precedence", struct("degree", sort_key.alias("draw"), "doc_id")
    )
    proposals = ranked.where("target IS NOT NULL").selectExpr(
        "doc_id AS neighbour",
        "shard AS leaves",
        "target AS enters",
        "precedence AS rival",
    )
    neighbour_moves = lookup_join(edges, proposals, "neighbour", "inner").groupBy(
        "doc_id", "leaves", "enters"
    )
    must_wait = expr(
        "any(rival < precedence AND (leaves = target OR enters = shard)) IS TRUE AS must_wait"
    )
    moves_by_node = ranked.join(
        neighbour_moves.agg(F.min("rival").alias("rival")), "doc_id", "left"
    ).groupBy(nodes.columns)
    return (
        moves_by_node.agg(must_wait)
        .withColumn("target", expr("IF(must_wait, NULL, target)"))
        .drop("must_wait")
    )


def _apply_moves(
    nodes: DataFrame, free_capacity: list[float], sort_key: Column
) -> DataFrame:
    """Apply the moves that fit the quotas, highest gain first, and flag the nodes that `moved`.

    Two shards can always swap equal amounts. Beyond that, a shard's free capacity is split among the
    sending shards in proportion to their net flow into it.
    """
    candidates = nodes.where("target IS NOT NULL").withColumn(
        "urgency", _link_count_priority("gain")
    )
    flows = candidates.selectExpr(
        "stack(2, shard, target, size, 0L, target, shard, 0L, size) AS (shard, target, out, back)"
    )
    flows = flows.groupBy("shard", "target").agg(
        F.sum("out").alias("out"), F.sum("back").alias("back")
    )
    net_flow = greatest(col("out") - col("back"), lit(0))
    share = coalesce(
        try_divide(net_flow, F.sum(net_flow).over(Window.partitionBy("target"))), lit(0)
    )
    quotas = flows.select(
        "shard",
        "target",
        (least("out", "back") + share * get(lit(free_capacity), "target")).alias(
            "quota"
        ),
    )

    with_offsets = add_cumulative_offsets(
        candidates, ["shard", "target"], sort_key, priority=["urgency"]
    )
    decisions = lookup_join(with_offsets, quotas, ["shard", "target"]).withColumn(
        "moved", expr("offset + size <= quota")
    )
    unchanged = nodes.where("target IS NULL").selectExpr(
        *_ROW_KEY_COLUMNS, "degree", "shard", "false AS moved"
    )
    return unchanged.union(
        decisions.selectExpr(
            *_ROW_KEY_COLUMNS, "degree", "IF(moved, target, shard)", "moved"
        )
    )


def _propagate_labels(
    ws: Workspace,
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int,
    capacity: float,
    passes: int,
    seed: int,
) -> DataFrame:
    """Assign a `shard` to each linked node. No move reduces a neighbour's gain, so the edge cut never increases."""
    edges = links.where("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, neighbour)"
    )
    edges = ws.store_small(edges.distinct(), "arcs")
    by_id = nodes.groupBy("doc_id").agg(
        count("*").alias("rows"),
        F.min("size").alias("size"),
        F.min("copy").alias("copy"),
    )
    linked = by_id.where("rows = 1").join(
        edges.groupBy("doc_id").agg(count("*").alias("degree")), "doc_id"
    )
    linked, linked_count = ws.store_counted(
        compact_small_output(linked.select(*_ROW_KEY_COLUMNS, "degree")), "linked"
    )
    labels = ws.store_small(
        _assign_proportionally(
            linked, [1.0] * num_shards, _random_sort_key(seed, "start")
        ),
        "labels",
    )

    for pass_index in range(passes):
        sort_key = _random_sort_key(seed, f"pass {pass_index}")
        proposals = compact_small_output(_propose_moves(labels, edges, sort_key))
        proposals, proposal_count = ws.store_counted(
            proposals, "wishes", where=isnotnull("target")
        )
        if not proposal_count:
            break
        updated = _apply_moves(
            ws.store_small(
                _resolve_move_conflicts(proposals, edges, sort_key), "turns"
            ),
            _remaining_capacity(labels, num_shards, capacity),
            sort_key,
        )
        updated, moved_count = ws.store_counted(
            compact_small_output(updated), "labels", where=col("moved")
        )
        labels = updated.drop("moved")
        _log.info(
            "pass %d: %d of %d documents that wished to have moved",
            pass_index,
            moved_count,
            proposal_count,
        )
        if moved_count <= _CONVERGENCE_THRESHOLD * linked_count:
            break
    return labels


def _rebalance_shards(
    ws: Workspace,
    nodes: DataFrame,
    labels: DataFrame,
    num_shards: int,
    share: float,
    seed: int,
) -> DataFrame:
    """Keep labels up to the target shard size `share`, highest degree first, then fill shards with the remaining nodes."""
    labels = labels.withColumn("urgency", _link_count_priority("degree"))
    with_offsets = add_cumulative_offsets(
        labels, ["shard"], _random_sort_key(seed, "stay"), priority=["urgency"]
    )
    retained_labels = with_offsets.where(expr("offset + size") <= share).select(
        "doc_id", "shard"
    )
    nodes = ws.store_small(lookup_join(nodes, retained_labels, "doc_id"), "kept")

    assigned = nodes.where("shard IS NOT NULL")
    unassigned = nodes.where("shard IS NULL")
    is_large = col("size") > (unassigned.agg(avg("size")).first()[0] or 0)
    # Assign small documents last, to even out the imbalance left by the large ones.
    for subset in (unassigned.where(is_large), unassigned.where(~is_large)):
        newly_assigned = _assign_proportionally(
            subset,
            _remaining_capacity(assigned, num_shards, share),
            _random_sort_key(seed, "fill"),
        )
        assigned = assigned.unionByName(ws.store_small(newly_assigned, "filling"))
    return assigned


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    passes: int = 8,
    slack: float = 0.03,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard`, and a contiguous zero-based `slot` within it, to rows of `doc_id` and `size`.

    `links` holds id pairs (`a`, `b`) that should be co-located. Linked documents start out evenly
    distributed. For up to `passes` passes, they move to the shard with most of their neighbours, as
    long as no shard exceeds the mean shard size by more than the fraction `slack`. Documents beyond the
    mean size are then reassigned along with the unlinked ones, filling every shard to within one
    document of the mean. Balance takes priority over locality: a group larger than a shard is split.
    The result is deterministic for a given input and seed.

    Links are undirected and deduplicated. Self-links and links with a null or unknown id are ignored.
    A null or negative size becomes 0. Every row gets its own slot; rows with a null or duplicate id are
    treated as unlinked. Other columns are preserved and included in the shuffles, so drop large ones
    first. Existing `shard` and `slot` columns are overwritten. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "slot").withColumn(
        "size", greatest(col("size").cast("long"), lit(0))
    )
    with workspace(docs.sparkSession, "sharding") as ws:
        # Disambiguate rows with the same id and size by hashing their content and their index among exact duplicates.
        row_counts = docs.select(struct("*").alias("row")).groupBy("row").count()
        numbered = row_counts.selectExpr("row", "explode(sequence(1, count)) AS number")
        nodes = numbered.selectExpr(
            "row.doc_id", "row.size", "xxhash64(to_json(row), number) AS copy", "row"
        )
        nodes = ws.store_small(nodes, "nodes")
        target_size = _total_size(nodes) / num_shards
        labels = _propagate_labels(
            ws, nodes, links, num_shards, target_size * (1 + slack), passes, seed
        )
        assigned = _rebalance_shards(ws, nodes, labels, num_shards, target_size, seed)
        assigned = add_cumulative_offsets(
            assigned, ["shard"], _random_sort_key(seed, "slots"), ties=_ROW_KEY_COLUMNS
        )
        return materialize(assigned.select("row.*", "shard", "slot"), "shards")
