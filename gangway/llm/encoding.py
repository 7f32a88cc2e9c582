"""Exact BPE encoding and decoding, with a precomputed lexicon of frequent words to speed up encoding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, length, log2

from gangway.llm.arrays import Ragged
from gangway.llm.byte_bpe import Vocabulary
from gangway.llm.pretokens import pre_tokenize
from gangway.llm.transducer import Transducer
from gangway.llm.workers import (
    make_arrow_udf,
    prepare_workers,
    distribute_file,
    rebatch_by_text_size,
    sanitize_text,
)
from gangway.sources.folders import workspace

MAX_ENTRY_LENGTH = 64

_COUNTS_PER_FLUSH = 1_000_000
_HISTOGRAM_BINS_PER_OCTAVE = 8


@dataclass(frozen=True)
class Lexicon:
    """A BPE vocabulary and a transducer that caches the token ids of selected pre-tokens."""

    vocabulary: Vocabulary
    transducer: Transducer


def _merge_counts(partial_counts: list[tuple[pa.Array, np.ndarray]]) -> pa.RecordBatch:
    words, counts = zip(*partial_counts)
    encoded = pa.concat_arrays(words).dictionary_encode()
    sums = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts)).astype(
        np.int64
    )
    return pa.record_batch(
        {"word": encoded.dictionary.cast(pa.binary()), "count": sums}
    )


def count_pre_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Return one row per distinct pre-token in the corpus, with a binary `word` and its `count`."""
    special_tokens = list(vocabulary.specials)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in rebatch_by_text_size(batches):
            pre_tokens = pre_tokenize(batch["text"], special_tokens)
            partial_counts.append(
                (pre_tokens.distinct, np.bincount(pre_tokens.texts.values))
            )
            if sum(len(words) for words, _ in partial_counts) >= _COUNTS_PER_FLUSH:
                yield _merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield _merge_counts(partial_counts)

    prepare_workers(docs.sparkSession)
    counts_df = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        count_partition, "word binary, count long"
    )
    return counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _most_frequent_words(counts_df: DataFrame, size: int) -> list[bytes]:
    """Return the `size` most frequent words.

    Prefilter with a histogram of the counts; otherwise every task would send its own top `size` rows.
    """
    count_bin, min_bin, running_total = (
        floor(log2("count") * _HISTOGRAM_BINS_PER_OCTAVE),
        0,
        0,
    )
    for min_bin, num_words in sorted(
        counts_df.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + num_words) >= size:
            break
    return [
        bytes(row.word)
        for row in counts_df.where(count_bin >= min_bin)
        .orderBy(desc("count"), "word")
        .take(size)
    ]


def compile_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, size: int = 50_000, text_col: str = "text"
) -> Lexicon:
    """Compile the `size` most frequent pre-tokens in the corpus and their token ids into a lexicon.

    Ties are broken by ascending byte order. Only pre-tokens that occur more than once and have at most
    `MAX_ENTRY_LENGTH` bytes are included, so the lexicon size is bounded for any corpus. The lexicon affects
    the speed of `encode` but never its output. An empty DataFrame produces a valid, empty lexicon.
    """
    counts_df = count_pre_tokens(docs, vocabulary, text_col).where(
        (col("count") > 1) & (length("word") <= MAX_ENTRY_LENGTH)
    )
    with workspace(docs.sparkSession, "lexicon") as scratch:
        words = _most_frequent_words(scratch.store(counts_df, "counts"), size)
    token_ids = (
        vocabulary.encode(pa.array(words, pa.large_binary())).to_lists().to_pylist()
    )
    return Lexicon(
        vocabulary, Transducer.compile(dict(zip(words, map(tuple, token_ids))))
    )


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, transducer: Transducer
) -> pa.Array:
    pre_tokens = pre_tokenize(texts, vocabulary.specials)
    is_cached, cached_ids = transducer.look_up(Ragged.of_bytes(pre_tokens.distinct))
    computed_ids = vocabulary.encode(pre_tokens.distinct.filter(~is_cached))
    token_ids = Ragged.assembled(
        [
            (np.flatnonzero(is_cached), cached_ids),
            (np.flatnonzero(~is_cached), computed_ids),
        ]
    )
    return (
        token_ids.take(pre_tokens.texts.values)
        .grouped(pre_tokens.texts.offsets)
        .to_lists()
    )


def encode(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Tokenize each text in full and add a `token_ids` column, without a shuffle.

    Workers memory-map the lexicon's transducer and fall back to BPE merges for pre-tokens not in it. No
    BOS or EOS tokens are added, and a special token inside a text maps to its own id. Null or empty text
    yields an empty array. All rows, including duplicates, and all other columns are preserved; an
    existing `token_ids` column is overwritten.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(lexicon.vocabulary)
    file_name = distribute_file(spark, "lexicon", lexicon.transducer.to_bytes())

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _encode_texts(
            texts, broadcast_vocab.value, Transducer.map_file(SparkFiles.get(file_name))
        )

    return docs.withColumn(
        "token_ids",
        make_arrow_udf(spark, encode_batch, "array<int>")(sanitize_text(text_col)),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids, including special tokens, into a `decoded` text column.

    A null or empty array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD. Rows and other columns are handled as in `encode`.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = make_arrow_udf(
        df.sparkSession,
        lambda ids: broadcast_vocab.value.decode(Ragged.of_lists(ids)),
        "string",
    )
    return df.withColumn("decoded", decode_udf(col(token_ids_col)))
