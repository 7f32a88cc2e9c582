"""Block-partitioned vector search: search each (row block, query block) cell, then merge the top-k results."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from gangway.llm.workers import prepare_workers
from gangway.session import get_shuffle_partitions

CellSearch = Callable[[pa.Table, pa.Table], pa.Table]

# Below this many rows, the overhead of transferring a cell exceeds the cost of searching it.
_MIN_ROWS = 1024


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null ids and null or non-finite embeddings, then deduplicate by `vec_id`, keeping the minimum embedding."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.select(col("vec_id").cast("long"), "embedding").where(
        isnotnull("vec_id") & is_finite
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top `k` scores along the last axis, using `np.partition`. Ties go to the lower index."""
    if scores.shape[-1] <= k:
        return np.ones(scores.shape, bool)
    kth_score = np.partition(scores, -k, axis=-1)[..., -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    return is_above | (
        is_tied
        & (
            is_tied.cumsum(axis=-1, dtype=np.int32)
            <= k - is_above.sum(axis=-1, keepdims=True)
        )
    )


def search_buckets(
    rows: DataFrame, queries: DataFrame, search_fn: CellSearch, k: int, score_type: str
) -> DataFrame:
    """Return each query's top `k` matches within its `bucket` as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs carry their bucket's block counts in `row_blocks` and `query_blocks`. Each side is
    replicated across the other's blocks, so no task has to hold either side in full. `search_fn`
    receives a cell's rows, sorted by `vec_id`, and its queries, and returns `query_id`, `vec_id` and
    `score`. Ties go to the smaller `vec_id`, and matches found in several buckets are deduplicated.
    """
    prepare_workers(rows.sparkSession)

    def group_by_cell(df: DataFrame, hash_col: str, replicate_col: str):
        df = df.withColumn(hash_col, pmod(xxhash64("vec_id"), col(f"{hash_col}s")))
        df = df.withColumn(
            replicate_col, expr(f"explode(sequence(0L, {replicate_col}s - 1))")
        )
        return df.drop("row_blocks", "query_blocks").groupBy(
            "bucket", "row_block", "query_block"
        )

    def search_cell(cell_rows: pa.Table, cell_queries: pa.Table) -> pa.Table:
        return (
            search_fn(cell_rows.sort_by("vec_id"), cell_queries)
            if len(cell_rows) and len(cell_queries)
            else pa.table({})
        )

    cells = group_by_cell(rows, "row_block", "query_block").cogroup(
        group_by_cell(queries, "query_block", "row_block")
    )
    candidates = cells.applyInArrow(
        search_cell, f"query_id long, vec_id long, score {score_type}"
    )
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


def search_all(
    rows: DataFrame,
    queries: DataFrame,
    search_fn: CellSearch,
    k: int,
    score_type: str,
    cell_shape: tuple[int, int],
) -> DataFrame:
    """Run an exhaustive search in cells of at most roughly `cell_shape` (rows, queries). See `search_buckets`."""
    row_count = rows.count()
    query_blocks = max(ceil(queries.count() / cell_shape[1]), 1)
    blocks_for_parallelism = min(
        get_shuffle_partitions(rows.sparkSession) // query_blocks,
        row_count // _MIN_ROWS,
    )
    row_blocks = max(ceil(row_count / cell_shape[0]), blocks_for_parallelism, 1)
    grid_cols = {
        "bucket": lit(0),
        "row_blocks": lit(row_blocks),
        "query_blocks": lit(query_blocks),
    }
    return search_buckets(
        rows.withColumns(grid_cols),
        queries.withColumns(grid_cols),
        search_fn,
        k,
        score_type,
    )
