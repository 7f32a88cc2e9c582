"""Approximate nearest neighbour search: cross-polytope LSH generates candidates, which are ranked by exact score."""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    xxhash64,
)

from gangway.llm.arrays import Ragged
from gangway.llm.cross_polytope import CrossPolytopeHash
from gangway.llm.vector_grid import (
    top_k_mask,
    search_all,
    search_buckets,
    clean_vectors,
)
from gangway.llm.workers import make_arrow_udf
from gangway.primitives.joins import lookup_join
from gangway.sources.folders import materialize, workspace

_PROBES_PER_BATCH = 2**15

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index: materialized `rows` of `vec_id`, `embedding` and `buckets`, one bucket per table of `hashing`."""

    rows: DataFrame
    hashing: CrossPolytopeHash


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return clean_vectors(vectors.where(exists("embedding", lambda value: value != 0)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix of doubles, zero-padded or truncated to `width`.

    Truncation is safe because components beyond `width` would only be multiplied by zeros.
    """
    rows = Ragged.of_lists(vectors)
    matrix = np.zeros((len(rows), rows.lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix[:, :width]


def _compute_probes(
    vectors: pa.Array | pa.ChunkedArray, hasher: CrossPolytopeHash, probe_count: int
) -> np.ndarray:
    matrix = _to_matrix(vectors, hasher.width)
    batch_size = max(_PROBES_PER_BATCH // probe_count, 1)
    # A query that is zero after truncation to the index width scores all rows equally, so any direction works.
    matrix[~matrix.any(axis=1), 0] = 1
    return np.concatenate(
        [
            hasher.probes(matrix[start : start + batch_size], probe_count)
            for start in range(0, len(matrix), batch_size)
        ]
    )


def _add_buckets(
    vectors: DataFrame, hasher: CrossPolytopeHash, probe_count: int
) -> DataFrame:
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        buckets = _compute_probes(embeddings, hasher, probe_count)
        return Ragged(
            buckets.ravel(), np.arange(len(buckets) + 1) * buckets[0].size
        ).to_lists()

    return vectors.withColumn(
        "buckets",
        make_arrow_udf(vectors.sparkSession, compute_buckets, "array<long>")(
            "embedding"
        ),
    )


def _top_k_in_cell(rows: pa.Table, queries: pa.Table, k: int, width: int) -> pa.Table:
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    row_matrix = _to_matrix(rows["embedding"], width)
    query_matrix = _to_matrix(queries["embedding"], width)
    # Rounding in a matrix product varies by column, so deduplicate vectors to make identical ones tie exactly.
    _, unique_idx, inverse_idx = np.unique(
        row_matrix.view(f"V{8 * width}").ravel(), return_index=True, return_inverse=True
    )
    scores = (query_matrix @ row_matrix[unique_idx].T).take(inverse_idx, axis=1)
    is_self_match = query_ids[:, None] == row_ids
    scores[is_self_match] = -np.inf
    query_idx, row_idx = np.nonzero(top_k_mask(scores, k) & ~is_self_match)
    # Recompute scores with a fixed summation order so that a pair has the same score in every cell.
    exact_scores = np.zeros(len(query_idx))
    for query_components, row_components in zip(query_matrix.T, row_matrix.T):
        exact_scores += query_components[query_idx] * row_components[row_idx]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": row_ids[row_idx],
            "score": exact_scores,
        }
    )


def build_index(
    vectors: DataFrame, *, tables: int = 8, bucket_rows: int = 1024, seed: int = 0
) -> VectorIndex:
    """Build an LSH index over rows of `vec_id` and `embedding`, averaging up to `bucket_rows` rows per bucket.

    Rows with a null id, a null, empty or zero vector, or a null or non-finite component are dropped.
    For duplicate ids, the smallest vector is kept. Shorter vectors are treated as zero-padded, and
    other columns are ignored.
    """
    vector_count, dimension = vectors.agg(
        count("embedding"), F.max(array_size("embedding"))
    ).first()
    hasher = CrossPolytopeHash.draw(
        dimension or 1, tables, vector_count // bucket_rows, seed
    )
    return VectorIndex(
        materialize(
            _add_buckets(_filter_nonzero_vectors(vectors), hasher, 1), "vector-index"
        ),
        hasher,
    )


def _brute_force_search(
    index: VectorIndex, queries: DataFrame, k: int, cell_shape: tuple[int, int]
) -> DataFrame:
    search_fn = partial(_top_k_in_cell, k=k, width=index.hashing.width)
    return search_all(
        index.rows.drop("buckets"), queries, search_fn, k, "double", cell_shape
    )


def _tune_probe_count(
    index: VectorIndex,
    sample: DataFrame,
    k: int,
    recall: float,
    cell_shape: tuple[int, int],
) -> int:
    """Return the minimum number of probes per table that achieves `recall` on a bounded sample of queries."""
    ground_truth = index.rows.join(
        broadcast(_brute_force_search(index, sample, k, cell_shape)), "vec_id"
    )
    neighbour_buckets = ground_truth.groupBy(col("query_id").alias("vec_id")).agg(
        collect_list("buckets").alias("wanted")
    )
    eval_queries = sample.join(neighbour_buckets, "vec_id").toArrow()
    probe_count = 1
    while len(eval_queries):
        probe_count = min(4 * probe_count, index.hashing.buckets)
        cumulative_hits = np.zeros(probe_count)
        total_neighbours = 0
        for probes, buckets in zip(
            _compute_probes(eval_queries["embedding"], index.hashing, probe_count),
            eval_queries["wanted"].to_pylist(),
        ):
            is_hit = (np.array(buckets)[:, :, None] == probes).any(axis=1)
            cumulative_hits = cumulative_hits + np.logical_or.accumulate(
                is_hit, axis=1
            ).sum(axis=0)
            total_neighbours = total_neighbours + len(buckets)
        if cumulative_hits[-1] >= recall * total_neighbours:
            probe_count = (
                int(np.argmax(cumulative_hits >= recall * total_neighbours)) + 1
            )
            _log.info(
                "%d probes per table reach %d of %d true neighbours",
                probe_count,
                cumulative_hits[probe_count - 1],
                total_neighbours,
            )
            break
    return probe_count


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    sample_size: int = 256,
    cell_shape: tuple[int, int] = (4096, 512),
) -> DataFrame:
    """Return each query's approximate top `k` by inner product, as `query_id`, one-based `rank`, `vec_id` and `score`.

    Up to `sample_size` queries are first searched by brute force to measure how many buckets per
    table must be probed to reach `recall`. Every query is then scored against the rows in its probed
    buckets, with large buckets split into cells of about `cell_shape` rows and queries. Scores are
    exact, in double precision.

    The row with the query's own id is excluded, and ties are broken by the smaller `vec_id`. A query
    with fewer than `k` candidates falls back to brute force, so it gets `k` results, or all available
    rows if there are fewer. Queries are cleaned like the rows in `build_index`. The result is empty if
    either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    with workspace(queries.sparkSession, "neighbours") as ws:
        queries = ws.store(_filter_nonzero_vectors(queries), "queries")
        sample = ws.store(
            queries.orderBy(xxhash64("vec_id")).limit(sample_size), "sample"
        )
        probe_count = _tune_probe_count(index, sample, k, recall, cell_shape)
        hashed_queries = ws.store(
            _add_buckets(queries, index.hashing, probe_count), "probing"
        )

        rows, probes = (
            df.withColumn("bucket", explode("buckets")).drop("buckets")
            for df in (index.rows, hashed_queries)
        )
        row_blocks = rows.groupBy("bucket").agg(
            ceil(count("*") / cell_shape[0]).alias("row_blocks")
        )
        query_blocks = probes.groupBy("bucket").agg(
            ceil(count("*") / cell_shape[1]).alias("query_blocks")
        )
        grid = ws.store(row_blocks.join(query_blocks, "bucket"), "grid")
        rows, probes = (
            lookup_join(df, grid, "bucket", "inner") for df in (rows, probes)
        )
        search_fn = partial(_top_k_in_cell, k=k, width=index.hashing.width)
        results = ws.store(
            search_buckets(rows, probes, search_fn, k, "double"), "found"
        )

        complete_query_ids = results.where(col("rank") == k).select("query_id")
        fallback_queries, fallback_count = ws.store_counted(
            queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "left_anti"),
            "short",
        )
        if fallback_count:
            results = results.join(
                complete_query_ids, "query_id", "left_semi"
            ).unionByName(_brute_force_search(index, fallback_queries, k, cell_shape))
        return materialize(results, "neighbours")
