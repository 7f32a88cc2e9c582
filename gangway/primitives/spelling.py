"""Fuzzy matching of texts within a group, up to edit distance two, without comparing all pairs.

Two edits leave at least one of a text's three segments unchanged, so near matches share a bucket keyed
by that segment (Li, Deng, Wang and Feng, "Pass-Join", 2011). After removing the segment, the remainders
are still within two edits of each other. Oversized buckets are therefore split recursively in the same
way, until each text has only a few candidates to compare against.

Repetitive texts share many segments, so splitting only multiplies their rows. Each *root* bucket (texts of
one group and similar length) falls back to pairwise comparison as soon as that is cheaper. No match is missed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    least,
    left,
    levenshtein,
    reverse,
    split,
    substr,
    when,
    xxhash64,
    zip_with,
)

from gangway.primitives.joins import lookup_join
from gangway.sources.folders import materialize, workspace

MAX_EDITS = 2
BUCKET_SPLIT_THRESHOLD = 16

_NUM_SEGMENTS = MAX_EDITS + 1
# Cost of processing one entry for one iteration, measured in comparisons.
_ENTRY_COST = 4


def _bucket_by_length(texts: DataFrame) -> DataFrame:
    """Emit each text once as the shorter side of a match, and as the longer side per length difference (`growth`)."""
    roles = ", ".join(
        ["true, 0", *[f"false, {length_diff}" for length_diff in range(MAX_EDITS + 1)]]
    )
    return (
        texts.selectExpr(
            "group",
            "text",
            "text AS rest",
            f"stack({MAX_EDITS + 2}, {roles}) AS (is_shorter, growth)",
        )
        .where("length(text) >= growth")
        .withColumns(
            dict.fromkeys(
                ("root", "bucket"), expr("xxhash64(group, length(text) - growth)")
            )
        )
    )


def _bucket_by_segment(entries: DataFrame) -> DataFrame:
    """Assign each entry to one bucket per segment that a match may share, and remove that segment from `rest`.

    In the longer text, the first segment is unshifted and the last is shifted by the full length difference.
    The middle segment matters only if both outer segments have an edit, so it is shifted by at most one.
    """
    segment_shifts = "stack(5, 0, 0, 1, -1, 1, 0, 1, 1, 2, growth) AS (third, shift)"
    is_valid_shift = "IF(is_shorter, shift = 0, third != 1 OR abs(growth - shift) <= 1)"
    length = F.length("rest") - col("growth")
    segment = col("third")
    start, end = (
        (length * n / _NUM_SEGMENTS).cast("int") + col("shift")
        for n in (segment, segment + 1)
    )
    updates = {
        "bucket": xxhash64("bucket", segment, substr("rest", start + 1, end - start)),
        "rest": concat(left("rest", start), substr("rest", end + 1)),
    }
    return (
        entries.selectExpr("*", segment_shifts)
        .where(is_valid_shift)
        .withColumns(updates)
        .drop("third", "shift")
    )


def _flag_oversized_buckets(entries: DataFrame, split_threshold: int) -> DataFrame:
    """Count shorter-side entries per bucket (`rivals`), drop buckets with none, and flag oversized ones (`crowded`)."""
    # A remainder under three characters cannot be split, and the alphabet size bounds the bucket size.
    oversized = (count("*") > split_threshold) & (
        F.min(F.length("rest")) >= _NUM_SEGMENTS
    )
    buckets = (
        entries.where("is_shorter")
        .groupBy("bucket")
        .agg(count("*").alias("rivals"), oversized.alias("crowded"))
    )
    return lookup_join(entries, buckets, "bucket", "inner")


def _common_prefix_length(text_col: Column) -> Column:
    """Return an aggregate for the longest common prefix length. Only the minimum and maximum need comparing."""
    char_matches = zip_with(
        split(F.min(text_col), ""),
        split(F.max(text_col), ""),
        lambda x, y: x.eqNullSafe(y),
    )
    return least(
        array_position(array_append(char_matches, False), False) - 1,
        F.min(F.length(text_col)),
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`. This preserves edit distances within the bucket."""
    prefix_len = _common_prefix_length(col("rest"))
    suffix_len = least(
        _common_prefix_length(reverse("rest")), F.min(F.length("rest")) - prefix_len
    )
    affixes = entries.groupBy("bucket").agg(
        prefix_len.cast("int").alias("head"), suffix_len.cast("int").alias("tail")
    )
    trimmed = lookup_join(entries, affixes, "bucket").withColumn(
        "rest", expr("substr(rest, head + 1, length(rest) - head - tail)")
    )
    return trimmed.drop("head", "tail")


def _find_roots_not_worth_splitting(
    entries: DataFrame, unsplit: DataFrame
) -> DataFrame:
    """Return the roots for which processing this iteration's entries costs more than comparing all pairs."""
    cost = when(col("crowded") | col("is_shorter"), _ENTRY_COST).otherwise(
        col("rivals")
    )
    pairs = unsplit.groupBy("root").agg(
        (count_if("is_shorter") * count_if(~col("is_shorter"))).alias("pairs")
    )
    return (
        entries.groupBy("root")
        .agg(F.sum(cost).alias("cost"))
        .join(pairs, "root")
        .where("cost > pairs")
        .select("root")
    )


def _compare_candidates(entries: DataFrame) -> DataFrame:
    shorter = entries.where("is_shorter").selectExpr(
        "bucket", "group", "text AS shorter"
    )
    longer = entries.where("NOT is_shorter").selectExpr(
        "bucket", "group", "text AS longer"
    )
    return (
        longer.join(shorter, ["bucket", "group"])
        .where("shorter != longer")
        .select(
            "group",
            least("shorter", "longer").alias("text_a"),
            greatest("shorter", "longer").alias("text_b"),
            levenshtein("shorter", "longer", MAX_EDITS).alias("distance"),
        )
        .where("distance > 0")
        .distinct()
    )


def find_near_matches(
    texts: DataFrame, split_threshold: int = BUCKET_SPLIT_THRESHOLD
) -> DataFrame:
    """Return the `text` pairs (`text_a < text_b`) in each `group` that have a Levenshtein `distance` of 1 or 2."""
    with workspace(texts.sparkSession, "spelling") as scratch:
        unsplit = _bucket_by_length(
            scratch.store(texts.select("group", "text").distinct(), "texts")
        )
        entries, oversized_count = scratch.store_counted(
            _flag_oversized_buckets(_bucket_by_segment(unsplit), split_threshold),
            "buckets",
            col("crowded"),
        )
        candidate_dfs = [entries.where("NOT crowded")]
        while oversized_count:
            oversized = _strip_common_affixes(
                entries.where("crowded").select(unsplit.columns)
            )
            entries = scratch.store(
                _flag_oversized_buckets(
                    _bucket_by_segment(oversized).distinct(), split_threshold
                ),
                "buckets",
            )
            fallback_roots = scratch.store(
                _find_roots_not_worth_splitting(entries, unsplit), "futile"
            )
            entries = lookup_join(entries, fallback_roots, "root", "left_anti")
            candidate_dfs += [
                entries.where("NOT crowded"),
                lookup_join(unsplit, fallback_roots, "root", "left_semi"),
            ]
            oversized_count = entries.where("crowded").count()
        return materialize(
            _compare_candidates(
                reduce(
                    DataFrame.union,
                    (df.select(unsplit.columns) for df in candidate_dfs),
                )
            ),
            "matches",
        )
