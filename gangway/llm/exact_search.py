"""Exact top-k search over sparse integer vectors, using exhaustive term-at-a-time scoring."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    avg,
    floor,
    size,
    transform,
    when,
)

from gangway.llm.arrays import Ragged, lengths_to_row_indices
from gangway.llm.vector_grid import top_k_mask, search_all, clean_vectors
from gangway.sources.folders import materialize

_MAX_SCORE = np.iinfo(np.int64).max


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize (`vec_id`, `embedding`) rows and materialize them as sparse `terms` (indices) and nonzero `weights`.

    Each weight is `floor(component * scale)`, with the component cast to double. Rows with a null id, a
    null vector, or a null or non-finite component are dropped. Duplicate ids are resolved by keeping the
    smallest vector. An empty vector is treated as a zero vector, and other columns are ignored.
    """
    weights = transform("embedding", lambda value: floor(value.cast("double") * scale))
    dense_df = clean_vectors(vectors).select("vec_id", weights.alias("weights"))
    terms = array_compact(
        transform("weights", lambda weight, index: when(weight != 0, index))
    )
    return materialize(
        dense_df.select(
            "vec_id", terms.alias("terms"), array_remove("weights", 0).alias("weights")
        ),
        "sparse",
    )


def _top_k_in_cell(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    row_ids = rows["vec_id"].to_numpy()
    row_terms = Ragged.of_lists(rows["terms"])
    term_order = np.argsort(row_terms.values, kind="stable")
    posting_terms = row_terms.values[term_order]
    posting_rows = lengths_to_row_indices(row_terms.lengths)[term_order]
    posting_weights = (
        Ragged.of_lists(rows["weights"]).values[term_order].astype(np.int64)
    )
    max_row_norm = np.sqrt(
        np.bincount(posting_rows, np.square(posting_weights, dtype=float), 1).max()
    )

    query_terms = Ragged.of_lists(queries["terms"])
    query_weights = Ragged.of_lists(queries["weights"])
    results = []
    for query_index, query_id in enumerate(queries["vec_id"].to_numpy()):
        if max_row_norm * np.linalg.norm(query_weights[query_index]) >= _MAX_SCORE:
            raise OverflowError(
                f"the scores of query {query_id} may not fit into 64 bits; use smaller weights"
            )
        scores = np.zeros(len(row_ids), np.int64)
        starts, ends = (
            np.searchsorted(posting_terms, query_terms[query_index], side)
            for side in ("left", "right")
        )
        for start, end, weight in zip(starts, ends, query_weights[query_index]):
            np.add.at(
                scores, posting_rows[start:end], weight * posting_weights[start:end]
            )
        candidates = np.flatnonzero(row_ids != query_id)
        top_indices = candidates[top_k_mask(scores[candidates], k)]
        results.append(
            (
                np.full(len(top_indices), query_id),
                row_ids[top_indices],
                scores[top_indices],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def top_k(
    rows: DataFrame, queries: DataFrame, k: int, *, postings_per_block: int = 2**21
) -> DataFrame:
    """Return each query's top `k` rows by inner product, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must have one row per `vec_id`, with equal-length integer arrays `terms` and `weights`,
    as produced by `quantize`. They are partitioned into blocks of about `postings_per_block` terms. An
    inverted index is built for each block of rows, each query term's weighted postings are accumulated
    into a dense score array, and the per-block top-k results are merged.

    Every row except the one with the query's id is a candidate, even if its score is zero or negative.
    Ties are broken by ascending `vec_id`, and all candidates are returned if there are fewer than `k`.
    Rows with a null in any of the three columns are dropped, other columns are ignored, and the result is
    empty if either input is. Weights whose scores could overflow int64 raise an error rather than wrap around.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows, queries = (
        df.selectExpr("bigint(vec_id) AS vec_id", "terms", "weights").dropna()
        for df in (rows, queries)
    )
    mean_lengths = (
        df.agg(avg(size("terms") + 1)).first()[0] or 1 for df in (rows, queries)
    )
    cell_shape = tuple(
        max(int(postings_per_block / length), 1) for length in mean_lengths
    )
    return search_all(
        rows, queries, partial(_top_k_in_cell, k=k), k, "long", cell_shape
    )
