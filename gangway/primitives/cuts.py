"""Sample-based split points for range partitioning the rows of hot keys into slices.

Split points follow the data distribution, so slices are balanced whether a key's rows span a year or
share one timestamp. They affect only how work is distributed: any split points give the same results.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from gangway.functions.clock import JSON_TIMESTAMP_OPTIONS
from gangway.session import get_shuffle_partitions, get_slice_rows

MAX_SPLIT_POINTS = 16_383

# Slices are hash partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 32
_POSITION = "_position"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitPoints:
    """JSON-encoded split `points` for hot keys, in ascending order, to compare with each row's `position`."""

    is_busy: Column
    position: Column
    points: Sequence[str]

    @property
    def coincide(self) -> bool:
        """True if any split points are equal, meaning the duplicates of some row would exceed one slice."""
        return len(set(self.points)) < len(self.points)

    def with_slice(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a slice index column: the number of split points at or before each row.

        Uses a binary search, unrolled so that Spark can compile it. Each step includes only the
        split points it can probe, so each point appears in the query plan once.
        """
        rows = rows.withColumns({_POSITION: self.position, output_col: lit(0)})
        slice_index = col(output_col)
        points_schema = ArrayType(rows.schema[_POSITION].dataType)
        for power in reversed(range(len(self.points).bit_length())):
            step = 2**power
            candidates = from_json(
                lit(f"[{','.join(self.points[step - 1 :: 2 * step])}]"), points_schema
            )
            should_advance = get(candidates, shiftright(slice_index, power + 1)) <= col(
                _POSITION
            )
            rows = rows.withColumn(
                output_col, slice_index + when(should_advance, step).otherwise(0)
            )
        # The explode blocks predicate pushdown, which would double the size of a filter expression at each step.
        return rows.withColumn(output_col, explode(array(slice_index))).drop(_POSITION)


def find_cuts(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SplitPoints | None:
    """Count and sample `rows` to return up to `MAX_SPLIT_POINTS` split points, or None if no key needs splitting."""
    spark = rows.sparkSession
    total_rows = rows.count()
    max_splits = min(MAX_SPLIT_POINTS, _SLICES_PER_TASK * get_shuffle_partitions(spark))
    rows_per_slice = max(get_slice_rows(spark), total_rows // max_splits)
    if total_rows <= rows_per_slice:
        return None

    key_hash = f"xxhash64({', '.join(keys) or 0})"
    position = struct(expr(key_hash).alias("key_hash"), *order)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    splits = (
        rows.select(position.alias("position"))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("position.key_hash").orderBy("position")
            ),
        )
        .where(col("place") % samples_per_slice == 0)
        .select(
            "position.key_hash",
            "place",
            to_json("position", JSON_TIMESTAMP_OPTIONS).alias("point"),
        )
        .take(MAX_SPLIT_POINTS)
    )
    if not splits:
        return None
    hot_key_hashes = sorted({f"{split.key_hash}L" for split in splits})
    _log.info(
        "cutting %d busy histories by %s at %d points",
        len(hot_key_hashes),
        keys,
        len(splits),
    )
    return SplitPoints(
        expr(f"{key_hash} IN ({', '.join(hot_key_hashes)})"),
        position,
        [split.point for split in sorted(splits)],
    )
