"""Exact, size-aware Jaccard similarity join on word shingles.

The join uses prefix filtering: with shingles ordered by ascending frequency, two similar sets share
at least two shingles in their prefixes. Small sets enumerate all 2-subsets of their prefix and are
matched on equal subsets. Large sets would produce too many subsets, so they scan the inverted lists
of single shingles instead. The size boundary is chosen to minimize the estimated cost (after Deng,
Tao and Li, "Overlap set similarity joins with theoretical guarantees", 2018).

A *signature* is a 2-subset or a single shingle. Inverted lists are grouped by `home`, the smallest
set id on the list. Near-duplicates have almost all their lists in one group, so a set is shuffled
once or twice rather than once per signature or candidate, and candidate pairs are never
materialized as rows.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gangway.llm.list_scan import all_links, merged_labels
from gangway.llm.shingles import (
    shingle_digest_column,
    private_shingle_counts,
    shingles_column,
)
from gangway.llm.workers import row_key
from gangway.primitives.graph import connected_components
from gangway.primitives.joins import lookup_join
from gangway.sources.folders import (
    Workspace,
    compact_small_output,
    materialize,
    workspace,
)

_DIGEST_COLUMNS = ["owner", "check", "size"]
# Fraction of a set checked for private (unshared) shingles, on top of the fraction that may differ. A larger
# margin makes this prefilter more expensive but leaves fewer sets for the join, which costs far more per shingle.
_EXAMINED_MARGIN = Fraction(1, 3)
# Cost of shuffling one signature, measured in inverted list entries scanned.
_SIGNATURE_COST = 128
_SIZE_CLASSES_PER_OCTAVE = 4
# Fixed cost of a set in a block, added to its shingle count. This bounds the number of sets per block.
_PER_SET_OVERHEAD = 256
_BRIDGE_SET_COUNT = 8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Documents match if their `words`-word shingle sets have Jaccard similarity >= `threshold`.

    The other settings only affect performance. `boundary` is the largest set size treated as small;
    None selects it by estimated cost. A task holds two blocks of about `block_shingles` shingles at a time.
    """

    words: int = 5
    threshold: Fraction = Fraction(4, 5)
    boundary: int | None = None
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not isinstance(self.threshold, Fraction)
            or not 0.5 < self.threshold <= 1
        ):
            raise ValueError(
                "a shingle needs a word, and the threshold must be a Fraction above 1/2, up to 1"
            )

    def spare(self) -> Column:
        """Return the maximum number of a set's `size` shingles that can be missing from a similar set."""
        return expr(
            f"size * {(1 - self.threshold).numerator} DIV {(1 - self.threshold).denominator}"
        )


def _deduplicate_sets(
    ws: Workspace, docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and digest, and the distinct non-empty sets with their `set_id` and `first` row."""
    digests = docs.select(
        row_key().alias("key"),
        shingle_digest_column(docs.sparkSession, settings.words).alias("digest"),
    )
    row_digests = ws.store(digests.select("key", "digest.*"), "rows")
    first_row = F.min(struct(isnull("key.doc_id").alias("has_no_id"), "key")).alias(
        "first"
    )
    sets = ws.store_small(
        row_digests.where("size > 0").groupBy(_DIGEST_COLUMNS).agg(first_row),
        "distinct",
    )
    # Assign ids from materialized files so that they stay the same when a task is retried.
    return row_digests, ws.store(
        sets.withColumn("set_id", monotonically_increasing_id()), "sets"
    )


def _filter_candidate_sets(
    ws: Workspace, docs: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the `shingles` of each set, excluding sets with too many private shingles to reach the threshold.

    The texts are materialized rather than the shingle hashes, because they take half the space.
    """
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    examined_fraction = float(1 - settings.threshold + _EXAMINED_MARGIN)
    private_counts = private_shingle_counts(
        docs, settings.words, examined_fraction, total_shingles
    )
    is_sole_owner = count("*").over(Window.partitionBy("owner")) == 1
    is_unmatchable = is_sole_owner & (coalesce("private", lit(0)) > settings.spare())
    remaining = (
        sets.join(private_counts, "owner", "left")
        .withColumn("is_alone", is_unmatchable)
        .where("NOT is_alone AND size > 1")
    )
    remaining = ws.store_small(remaining.select("first.key", "set_id", "size"), "left")
    texts = (
        docs.select(row_key().alias("key"), "text").join(remaining, "key").drop("key")
    )
    texts, text_count = ws.store_counted(texts, "contenders")
    if text_count > remaining.count():
        texts = ws.store(texts.dropDuplicates(["set_id"]), "contenders")
    return texts.select(
        "set_id",
        "size",
        shingles_column(docs.sparkSession, settings.words).alias("shingles"),
    )


def _build_prefixes(
    ws: Workspace, candidate_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each set's prefixes of rarest shared shingles.

    For any similar pair, `first` contains their rarest common shingle and `first_two` their two rarest.
    """
    postings = candidate_sets.select(
        "set_id", "size", explode("shingles").alias("shingle")
    )
    frequencies = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    # Ranking from the most frequent shingle makes positions independent of private ones, so those can be dropped.
    position = col("size") - row_number().over(
        Window.partitionBy("set_id").orderBy(desc("holders"), "shingle")
    )
    in_prefix = col("place") <= settings.spare()
    return (
        postings.join(ws.store(frequencies, "holders"), "shingle")
        .withColumn("place", position)
        .where(col("place") <= settings.spare() + 1)
        .groupBy("set_id", "size")
        .agg(
            collect_list(when(in_prefix, col("shingle"))).alias("first"),
            sort_array(collect_list(struct("place", "shingle")))["shingle"].alias(
                "first_two"
            ),
            F.sum(when(in_prefix, col("holders"))).alias("list_entries"),
        )
        .where("size(first_two) > 1")
    )


def choose_size_boundary(prefixes: DataFrame, threshold: Fraction) -> int:
    """Return the set size up to which subset enumeration is cheapest, estimated over roughly 100 size classes.

    Subsets only help if they are more selective than single shingles, which is not the case among
    near-duplicates. The number of sets with the same first subset approximates the length of a
    subset's inverted list.
    """
    size_class = floor(log2("size") * _SIZE_CLASSES_PER_OCTAVE).alias("size_class")
    subset_stats = prefixes.groupBy(
        size_class, xxhash64(F.slice("first_two", 1, 2)).alias("subset")
    ).agg(
        count("*").alias("sets"),
        F.max("size").alias("largest"),
        expr("sum(size(first_two) * 0.5D * (size(first_two) - 1)) AS subsets"),
        expr("sum(double(size(first))) AS postings"),
        expr("sum(double(list_entries)) AS list_entries"),
    )
    subset_stats = subset_stats.withColumn(
        "sharers", F.sum("sets").over(Window.partitionBy("subset"))
    )
    class_costs = subset_stats.groupBy("size_class").agg(
        F.max("largest").alias("largest"),
        F.sum(col("subsets") * (_SIGNATURE_COST + col("sharers"))).alias("enumerating"),
        F.sum(col("postings") * _SIGNATURE_COST).alias("posting"),
        F.sum("list_entries").alias("scanning"),
    )
    costs = class_costs.collect()

    def estimate_cost(boundary: int) -> float:
        search_cost = sum(
            cost.enumerating if cost.largest <= boundary else cost.scanning
            for cost in costs
        )
        min_large_size = min(
            (cost.largest for cost in costs if cost.largest > boundary),
            default=float("inf"),
        )
        return search_cost + sum(
            cost.posting for cost in costs if cost.largest >= threshold * min_large_size
        )

    return min(sorted([0, *(cost.largest for cost in costs)]), key=estimate_cost)


def _generate_signatures(prefixes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one posting per set and `signature`, flagging whether the set also `scans` that inverted list."""
    boundary = (
        choose_size_boundary(prefixes, settings.threshold)
        if settings.boundary is None
        else settings.boundary
    )
    _log.info(
        "sets of up to %d shingles enumerate subsets, larger ones scan lists", boundary
    )
    subsets_sql = "transform(first_two, (one, place) -> transform(slice(first_two, 1, place), other -> xxhash64(other, one)))"
    is_large = col("size") > boundary
    subset_postings = prefixes.where(~is_large).select(
        "set_id", "size", explode(flatten(expr(subsets_sql))), lit(True)
    )
    # Small sets near the boundary must also be indexed by single shingles so that large sets can find them.
    indexed_sets = prefixes.where(col("size") > int(boundary * settings.threshold))
    shingle_postings = indexed_sets.select("set_id", "size", explode("first"), is_large)
    return subset_postings.union(shingle_postings).toDF(
        "set_id", "size", "signature", "scans"
    )


def _group_signatures_by_set(
    ws: Workspace, candidate_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """For each `home` and set, collect the signatures the set is indexed under (`posted`) and probes (`scanned`)."""
    signatures = _generate_signatures(
        ws.store_small(_build_prefixes(ws, candidate_sets, settings), "prefixes"),
        settings,
    )
    inverted_lists = signatures.groupBy("signature").agg(
        F.min("set_id").alias("home"), expr("count(*) > 1 AND any(scans) AS used")
    )
    members = lookup_join(
        signatures, inverted_lists.where("used"), "signature", "inner"
    ).groupBy("home", "set_id", "size")
    scanned = collect_list(when(col("scans"), col("signature"))).alias("scanned")
    return ws.store_small(
        members.agg(collect_list("signature").alias("posted"), scanned), "members"
    )


def _block_count(settings: JoinSettings, condition: Column) -> Column:
    return ceil(
        F.sum(when(condition, col("size") + _PER_SET_OVERHEAD).otherwise(0))
        / settings.block_shingles
    )


def _build_intra_block_cells(members: DataFrame, split_groups: DataFrame) -> DataFrame:
    """Build one cell per block. A few sets of each split group are replicated to all its blocks to bridge them."""
    set_hash = xxhash64("set_id")
    is_bridge = (col("set_id") == col("home")) | (
        pmod(xxhash64(set_hash), "sets") < _BRIDGE_SET_COUNT
    )
    blocks = when(is_bridge, expr("sequence(0, blocks - 1)")).otherwise(
        array(pmod(set_hash, "blocks"))
    )
    assigned = (
        lookup_join(members, split_groups, "home")
        .fillna({"blocks": 1, "sets": 1})
        .withColumn("block", explode(blocks))
    )
    return assigned.withColumns(
        {"cell": xxhash64("home", "block"), "label": col("set_id")}
    )


def _build_cross_block_cells(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build cells that pair every `is_open` member with all other members of its `home` group."""
    conditions = {"open_blocks": col("is_open"), "closed_blocks": ~col("is_open")}
    block_counts = members.groupBy("home").agg(
        *[
            _block_count(settings, condition).alias(name)
            for name, condition in conditions.items()
        ]
    )
    block_sql = "IF(is_open, pmod(xxhash64(set_id), open_blocks), open_blocks + pmod(xxhash64(set_id), closed_blocks))"
    return (
        lookup_join(members, block_counts, "home")
        .withColumn("block", expr(block_sql))
        .withColumn(
            "other",
            expr(
                "explode(sequence(0, open_blocks + IF(is_open, closed_blocks, 0) - 1))"
            ),
        )
        .withColumn(
            "cell", expr("xxhash64(home, least(block, other), greatest(block, other))")
        )
    )


def _scanned(
    cells: DataFrame,
    candidate_sets: DataFrame,
    scan_fn: Callable,
    settings: JoinSettings,
) -> DataFrame:
    cells = cells.select("cell", "block", "set_id", "label", "posted", "scanned")
    sorted_cells = (
        lookup_join(cells, candidate_sets, "set_id", "inner")
        .repartition("cell")
        .sortWithinPartitions("cell", "size", "set_id")
    )
    return sorted_cells.mapInArrow(
        partial(scan_fn, threshold=settings.threshold), "a long, b long"
    )


def _label_connected_components(
    ws: Workspace, docs: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return all sets with a `label` identifying their connected component in the similarity graph.

    Comparing within blocks, including the bridge sets, connects most of a large near-duplicate cluster
    at linear cost. Only sets left outside the largest component of their `home` group then need to be
    compared against all of its blocks.
    """
    candidate_sets = _filter_candidate_sets(ws, docs, sets, settings)
    members = _group_signatures_by_set(ws, candidate_sets, settings)
    group_sizes = members.groupBy("home").agg(
        count("*").alias("sets"), _block_count(settings, lit(True)).alias("blocks")
    )
    split_groups, split_count = ws.store_counted(
        group_sizes.where("blocks > 1"), "split"
    )
    edges = _scanned(
        _build_intra_block_cells(members, split_groups),
        candidate_sets,
        merged_labels,
        settings,
    )
    labels = ws.store_small(
        connected_components(edges).toDF("set_id", "label"), "labels"
    )

    def add_labels(df: DataFrame) -> DataFrame:
        return lookup_join(df, labels, "set_id").withColumn(
            "label", coalesce("label", "set_id")
        )

    if not split_count:
        return add_labels(sets)
    split_members = ws.store_small(
        add_labels(lookup_join(members, split_groups, "home", "left_semi")), "crowds"
    )
    largest_components = (
        split_members.groupBy("home", "label")
        .count()
        .groupBy("home")
        .agg(expr("max_by(label, (count, label)) AS main"))
    )
    split_members = ws.store_small(
        lookup_join(split_members, largest_components, "home").withColumn(
            "is_open", expr("label != main")
        ),
        "crowds",
    )
    edges = _scanned(
        _build_cross_block_cells(split_members, settings),
        candidate_sets,
        merged_labels,
        settings,
    )
    merged = lookup_join(
        add_labels(sets), connected_components(edges).toDF("label", "merged"), "label"
    )
    return merged.withColumn("label", coalesce("merged", "label"))


def _assign_row_components(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's `key` and `size`, and the key of the `first` row in its component."""
    with workspace(docs.sparkSession, "jaccard") as ws:
        row_digests, sets = _deduplicate_sets(ws, docs, settings)
        sets = ws.store_small(
            _label_connected_components(ws, docs, sets, settings), "labelled"
        )
        first_keys = sets.groupBy("label").agg(F.min("first")["key"].alias("first"))
        assignments = lookup_join(
            row_digests,
            lookup_join(sets.select(*_DIGEST_COLUMNS, "label"), first_keys, "label"),
            _DIGEST_COLUMNS,
        )
        assignments = assignments.selectExpr(
            "key", "size", "coalesce(first, key) AS first"
        )
        return materialize(compact_small_output(assignments), "classes")


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    `text` is split into words on ASCII whitespace, with A to Z lowercased, and shingles are compared
    by 64-bit hash. A text shorter than one shingle yields a single shingle of all its words. A null
    text or one without words has no shingles and matches nothing. The threshold is inclusive.

    Every row is a separate document, even if duplicated. Null ids are ignored when choosing the
    `component_id`, which is null only if the component has no other id. Each text must fit in a task's
    memory. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_row_components(docs, settings).selectExpr(
        "key.doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each cluster of `cluster_near_duplicates`.

    Rows without words are all kept, except that rows with the same id and text are always deduplicated.
    """
    first_keys = (
        _assign_row_components(docs, settings).where("key = first").select("key")
    )
    keyed_rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    # Deduplicate before the join so that heavily repeated rows are combined map-side.
    return (
        keyed_rows.dropDuplicates(["key"])
        .join(first_keys, "key", "left_semi")
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives (`a`, `b`), and each row's `doc_id` and `representative`.

    Documents with identical shingle sets are represented by their smallest id. A cluster of distinct
    near-duplicates can produce quadratically many pairs, which `cluster_near_duplicates` avoids. Edge
    cases are handled as in that function.
    """
    with workspace(docs.sparkSession, "jaccard") as ws:
        row_digests, sets = _deduplicate_sets(ws, docs, settings)
        candidate_sets = _filter_candidate_sets(ws, docs, sets, settings)
        members = _group_signatures_by_set(ws, candidate_sets, settings).withColumns(
            {"is_open": lit(True), "label": col("set_id")}
        )
        pairs = _scanned(
            _build_cross_block_cells(members, settings),
            candidate_sets,
            all_links,
            settings,
        ).distinct()
        for side in ("a", "b"):
            pairs = lookup_join(
                pairs,
                sets.select("set_id", "first.key.doc_id").toDF(side, f"{side}_id"),
                side,
            )
        membership = lookup_join(row_digests, sets, _DIGEST_COLUMNS).select(
            "key.doc_id", coalesce("first.key", "key")["doc_id"]
        )
        return (
            materialize(
                pairs.selectExpr("least(a_id, b_id) AS a", "greatest(a_id, b_id) AS b"),
                "links",
            ),
            materialize(membership.toDF("doc_id", "representative"), "membership"),
        )
