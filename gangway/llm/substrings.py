"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard's index with every document would be quadratic, so the data is partitioned by
content. A window's *anchor* is its minimizer: the word n-gram with the lowest hash, which is the same
for identical windows. Consecutive windows with the same anchor form a *piece*. Pieces are partitioned
by anchor, indexed, and then matched against their shard's index, which finds every repeat in the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from gangway.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from gangway.llm.fm_index import FmIndex, find_maximal_matches
from gangway.llm.words import Words
from gangway.llm.workers import (
    make_arrow_udf,
    prepare_workers,
    row_key,
    rebatch_by_text_size,
    text_bytes,
    rebatch_by_key,
)
from gangway.primitives.joins import lookup_join
from gangway.sources.folders import Workspace, materialize, workspace

# Long enough that chance repeats are rare, short enough that many consecutive windows share an anchor.
ANCHOR_WORDS = 8

_PIECE_KEY_COLUMNS = ["anchor", "content"]
_CLEANED_SCHEMA = "text binary, n_words long, n_removed long, removed array<struct<start long, end long>>"


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _locate_pieces(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's pieces as word ranges with their anchor and content hashes."""
    for batch in rebatch_by_text_size(batches):
        words = Words.of(Ragged.of_bytes(batch["text"]))
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
        )
        if not len(window_starts):
            continue
        hash_phrases = words.phrase_hasher()
        positions = np.arange(len(words) - anchor_words + 1)
        ngram_hashes = hash_phrases(positions, positions + anchor_words).view(np.int64)
        # Pack the position into the low 32 bits so that the sliding minimum also gives the argmin.
        anchor_positions = (
            _sliding_minimum(
                ngram_hashes >> 32 << 32 | positions, window - anchor_words + 1
            )[window_starts]
            & 0xFFFFFFFF
        )
        piece_offsets = run_offsets(anchor_positions)
        starts = window_starts[piece_offsets[:-1]]
        lengths = np.diff(piece_offsets) + window - 1
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "copies": batch["copies"].take(row_indices),
                "anchor": ngram_hashes[anchor_positions[piece_offsets[:-1]]],
                "content": hash_phrases(starts, starts + lengths).view(np.int64),
                "start": (starts - words.offsets[row_indices]).astype(np.int32),
                "length": lengths.astype(np.int32),
            }
        )


def _extract_piece_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the text of each piece in a row's `wanted` list. Duplicate rows, adjacent after the join, are skipped."""
    last_key = None
    for batch in rebatch_by_text_size(batches):
        keys = batch["key"].to_pylist()
        batch, last_key = (
            batch.filter(
                [key != prev_key for key, prev_key in zip(keys, [last_key, *keys])]
            ),
            keys[-1],
        )
        words, pieces = (
            Words.of(Ragged.of_bytes(batch["text"])),
            batch["wanted"].flatten(),
        )
        first_words = (
            words.offsets[
                lengths_to_row_indices(batch["wanted"].value_lengths().to_numpy())
            ]
            + pieces.field("start").to_numpy()
        )
        byte_lengths = (
            words.ends[first_words + pieces.field("length").to_numpy() - 1]
            - words.starts[first_words]
        )
        texts = Ragged(
            words.texts.values[concat_ranges(words.starts[first_words], byte_lengths)],
            lengths_to_offsets(byte_lengths),
        )
        columns = {name: pieces.field(name) for name in (*_PIECE_KEY_COLUMNS, "copies")}
        yield pa.record_batch({**columns, "text": texts.to_binary().cast(pa.binary())})


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard of complete anchor groups in turn, and yield its maximal matches of at least `window` words."""
    for shard in rebatch_by_key(batches, "anchor"):
        alphabet, pieces = Words.of(Ragged.of_bytes(shard["text"])).numbered()
        # Pieces are deduplicated before indexing, so a self-match counts as a repeat if the piece has several copies.
        min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
        row_indices, starts, ends = find_maximal_matches(
            FmIndex(pieces, len(alphabet)).matching_statistics(pieces, min_occurrences),
            window,
        )
        columns = {name: shard[name].take(row_indices) for name in _PIECE_KEY_COLUMNS}
        yield pa.record_batch(
            {
                **columns,
                "match_start": starts.astype(np.int32),
                "match_end": ends.astype(np.int32),
            }
        )


def _deduplicate_pieces(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return one row per distinct piece, with its number of `copies` and the `text` of its first occurrence."""
    first_occurrence = F.min(struct("key", "start", "length")).alias("use")
    pieces = (
        occurrences.groupBy(_PIECE_KEY_COLUMNS)
        .agg(F.sum("copies").alias("copies"), first_occurrence)
        .select(*_PIECE_KEY_COLUMNS, "copies", "use.*")
    )
    pieces_by_key = pieces.groupBy("key").agg(
        collect_list(struct(*_PIECE_KEY_COLUMNS, "copies", "start", "length")).alias(
            "wanted"
        )
    )
    source_texts = texts.select("key", "text").join(pieces_by_key.hint("merge"), "key")
    return source_texts.mapInArrow(
        _extract_piece_texts, "anchor long, content long, copies long, text binary"
    )


def _find_repeated_spans(
    ws: Workspace, texts: DataFrame, window: int, anchor_words: int, crowd: int
) -> DataFrame:
    """Return the repeated word spans (`key`, `start`, `end`) found in rows of `key`, `copies` and `text`."""
    schema = f"key {dict(texts.dtypes)['key']}, copies long, anchor long, content long, start int, length int"
    locations = texts.mapInArrow(
        partial(_locate_pieces, window=window, anchor_words=anchor_words), schema
    )
    locations = ws.store(locations, "located")
    # Most anchors occur only once, so their windows are unique. Shuffle text only for the repeated anchors.
    repeated_anchors = (
        locations.groupBy("anchor").agg(F.sum("copies").alias("uses")).where("uses > 1")
    )
    occurrences = ws.store(
        lookup_join(locations, repeated_anchors, "anchor", "left_semi"), "uses"
    )
    pieces = ws.store(_deduplicate_pieces(texts, occurrences), "pieces")

    skewed_anchors = (
        pieces.groupBy("anchor")
        .count()
        .where((col("count") > crowd) & lit(anchor_words < window))
    )
    skewed_anchors, skewed_count = ws.store_counted(
        skewed_anchors.select("anchor"), "crowded"
    )
    matches = (
        lookup_join(pieces, skewed_anchors, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, window=window),
            "anchor long, content long, match_start int, match_end int",
        )
    )
    if skewed_count:
        skewed_pieces = lookup_join(
            pieces, skewed_anchors, "anchor", "left_semi"
        ).select(struct(_PIECE_KEY_COLUMNS).alias("key"), "copies", "text")
        matches = matches.union(
            _find_repeated_spans(ws, skewed_pieces, window, window, crowd).select(
                "key.*", "start", "end"
            )
        )
    matched = lookup_join(occurrences, matches, _PIECE_KEY_COLUMNS, "inner")
    return matched.selectExpr(
        "key", "start + match_start AS start", "start + match_end AS end"
    )


def _ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by sorted, disjoint ranges."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(Ragged.of_bytes(texts))
    flat_spans = spans.flatten()
    row_indices = lengths_to_row_indices(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        words.offsets[row_indices] + flat_spans.field(name).to_numpy()
        for name in ("start", "end")
    )

    ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(row_indices) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_indices[1:] != row_indices[:-1])
    row_indices, starts, ends = (
        row_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )

    byte_ends = np.minimum(
        np.append(words.starts, len(words.texts.values))[ends],
        words.texts.offsets[row_indices + 1],
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    cleaned_bytes = words.texts.values[
        ~_ranges_to_mask(len(words.texts.values), words.starts[starts], byte_ends)
    ]
    cleaned_offsets = (
        words.texts.offsets
        - lengths_to_offsets(byte_ends - words.starts[starts])[span_offsets]
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - words.offsets[row_indices], ends - words.offsets[row_indices]],
        ["start", "end"],
    )
    columns = {
        "text": Ragged(cleaned_bytes, cleaned_offsets).to_binary().cast(pa.binary()),
        "n_words": words.counts,
        "n_removed": Ragged(ends - starts, span_offsets).sums(),
        "removed": pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), removed_spans
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def remove_repeats(docs: DataFrame, window: int = 50, *, crowd: int = 256) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs at another position in any `text`.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including repeats within a single text, and matching is done against the original input. Whitespace
    after a removed passage is also removed; the rest of the text is unchanged. The result has the cleaned
    `text`, the original `n_words`, `n_removed`, and the `removed` word index ranges as [`start`, `end`).

    An anchor with more than `crowd` distinct pieces, typical at the edges of boilerplate, would skew its
    shard. Its pieces are repartitioned using whole windows as anchors, which does not affect the result.
    Pieces with the same anchor are considered equal if their 64-bit hashes match.

    A null text stays null and has zero words; a text shorter than the window is unchanged. Every row is
    preserved and treated as a separate document, so duplicate rows count as repeats of each other.
    `doc_id` may be null or duplicated. Each text must fit in a task's memory. Other columns are preserved
    unless they share a name with an output column, which overwrites them. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        row_key().alias("key"),
        lit(1).cast("long").alias("copies"),
        text_bytes("text").alias("text"),
    )
    with workspace(spark, "substrings") as ws:
        repeats = _find_repeated_spans(
            ws, texts, window, min(ANCHOR_WORDS, window), crowd
        )
        spans = repeats.groupBy("key").agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans")
        )
        spans = materialize(spans, "repeats")

    remove_spans_udf = make_arrow_udf(spark, _remove_spans, _CLEANED_SCHEMA)
    rows = docs.select(struct("*").alias("row"), row_key().alias("key")).join(
        spans, "key", "left"
    )
    rows = rows.withColumn("cleaned", remove_spans_udf(text_bytes("row.text"), "spans"))
    row = col("row").withField(
        "text", when(isnotnull("row.text"), col("cleaned.text").cast("string"))
    )
    for name in ("n_words", "n_removed", "removed"):
        row = row.withField(name, col("cleaned")[name])
    return rows.select(row.alias("row")).select("row.*")
