"""Cumulative sums over arbitrarily large groups, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, row_number, shiftright, struct

from gangway.session import get_shuffle_partitions

_BUCKET_COLUMN = "_bucket"
# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
_BUCKETS_PER_TASK = 8


def add_cumulative_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_hash: Column,
    priority: Sequence[str] = (),
    ties: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Order each group's rows and add `offset` (total `size` of preceding rows) and `slot` (their count).

    Rows are ordered by `priority` (low-cardinality columns), then `order_hash` (a 64-bit hash), then
    `ties`. The top bits of the hash split every group into evenly sized buckets, and only the bucket
    totals are combined, so no task processes a large share of even the largest group. Null is a valid
    group key. `df` is scanned twice.
    """
    bucket_bits = (
        _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    df = df.withColumn(
        _BUCKET_COLUMN,
        struct(
            *group_cols,
            *priority,
            shiftright(order_hash, 64 - bucket_bits).alias("draw"),
        ),
    )

    # The constant field avoids Spark's unpartitioned window warning when there are no group columns.
    # A single partition is fine in that case, as there are few buckets.
    group_key = struct(
        isnull(_BUCKET_COLUMN), *[col(_BUCKET_COLUMN)[name] for name in group_cols]
    )
    group_window = Window.partitionBy(group_key).orderBy(_BUCKET_COLUMN)
    bucket_totals = df.groupBy(_BUCKET_COLUMN).agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    bucket_offsets = bucket_totals.select(
        _BUCKET_COLUMN,
        *[
            (F.sum(name).over(group_window) - col(name)).alias(f"_{name}_before")
            for name in ("size", "rows")
        ],
    )

    bucket_window = (
        Window.partitionBy(_BUCKET_COLUMN)
        .orderBy(order_hash, *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_cols = {
        "offset": col("_size_before") + F.sum("size").over(bucket_window) - col("size"),
        "slot": col("_rows_before") + row_number().over(bucket_window) - 1,
    }
    return (
        df.join(bucket_offsets, _BUCKET_COLUMN)
        .withColumns(offset_cols)
        .drop(_BUCKET_COLUMN, "_size_before", "_rows_before")
    )
