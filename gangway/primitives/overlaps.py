"""Detect overlapping date ranges within a group without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    nullif,
    sequence,
)

from gangway.primitives.joins import lookup_join

# A range is assigned to a block of days in one of three roles, and matches ranges with the negated role.
_COVERS, _STARTS_IN, _STARTS_WITH = 1, -1, 0


def _explode_into_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each range into aligned blocks of 1, 2, 4, ... days (dyadic intervals).

    The days after the start date decompose exactly into at most two fully covered blocks per size. The
    start date falls in one block per size. Two ranges overlap if and only if they have the same start
    date or one covers a block in which the other starts, in which case they match in exactly one block.
    """
    conditions = {
        ("low", _COVERS): "low < high AND pmod(low, 2) = 1",
        ("high - 1", _COVERS): "low < high AND pmod(high, 2) = 1",
        ("low - 1", _STARTS_IN): "true",
        ("low - 1", _STARTS_WITH): "level = 0",
    }
    stack_args = ", ".join(
        f"IF({condition}, {block}, NULL), {role}"
        for (block, role), condition in conditions.items()
    )
    return (
        ranges.withColumn(
            "level", explode(sequence(lit(0), length(F.bin("longest")) - 1))
        )
        .withColumn("low", expr("shiftright(unix_date(start_date), level) + 1"))
        .withColumn("high", expr("shiftright(unix_date(end_date), level)"))
        .selectExpr(
            "group",
            "member",
            "level",
            f"stack({len(conditions)}, {stack_args}) AS (block, role)",
        )
        .where(isnotnull("block"))
    )


def find_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Return each member whose range overlaps others in its group, with their count and the smallest of them.

    `ranges` has one row per `group` and `member`, with a `start_date` before its exclusive `end_date`.
    The result has the columns `group`, `member`, `others` and `first_other`. The cost per range is
    logarithmic in the length of the group's longest range and independent of the group's size.
    """
    group_stats = (
        ranges.groupBy("group")
        .agg(
            count("*").alias("members"),
            F.max(datediff("end_date", "start_date")).alias("longest"),
        )
        .where("members > 1")
    )
    blocks = _explode_into_blocks(lookup_join(ranges, group_stats, "group", "inner"))
    opposite_role_stats = blocks.groupBy(
        "group", "level", "block", (-col("role")).alias("role")
    ).agg(count("*").alias("met"), F.min("member").alias("first_met"))
    # Ranges with the same start date also match themselves, so the smallest member is its own `first_met`.
    # Overlap is symmetric, so each member also emits a reverse row for its `first_met` to cover that case.
    matches = lookup_join(
        blocks, opposite_role_stats, ["group", "level", "block", "role"], "inner"
    ).selectExpr(
        "group",
        f"stack(2, member, met - int(role = {_STARTS_WITH}), first_met, first_met, 0L, member)"
        " AS (member, others, other)",
    )
    return (
        matches.groupBy("group", "member")
        .agg(
            F.sum("others").alias("others"),
            F.min(nullif("other", "member")).alias("first_other"),
        )
        .where("others > 0")
    )
