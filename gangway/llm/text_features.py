"""Feature extraction for text classification: words, character n-grams and sliding word windows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gangway.llm.arrays import (
    Ragged,
    iter_chunks,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from gangway.llm.words import Words, pack_bytes

# Lengths in UTF-8 bytes, with each word padded by a space on both sides. Up to eight bytes fit in one integer.
NGRAM_LENGTHS = (3, 5, 6, 7)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TEXT_BYTES_PER_BATCH = 2**22
_WORD_BYTES_PER_BATCH = 2**18


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct lowercased words, and each text as a row of indices into them.

    Every non-alphanumeric ASCII character is a word separator.
    """
    word_chunks = [pa.array([], pa.large_binary())]
    indices = [np.empty(0, np.int32)]
    counts = [np.empty(0, np.int64)]
    for rows in iter_chunks(Ragged.of_bytes(texts).offsets, _TEXT_BYTES_PER_BATCH):
        distinct_words, encoded = Words.of(
            Ragged.of_bytes(texts[rows]), _SEPARATORS
        ).numbered()
        indices.append(encoded.values + sum(map(len, word_chunks)))
        word_chunks.append(distinct_words)
        counts.append(encoded.lengths)
    lowercased = pc.utf8_lower(
        pa.concat_arrays(word_chunks).cast(pa.large_string())
    ).dictionary_encode()
    word_indices = lowercased.indices.to_numpy()[np.concatenate(indices)]
    return lowercased.dictionary, Ragged(
        word_indices, lengths_to_offsets(np.concatenate(counts))
    )


def character_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams of the given length packed as integers, and the index of the word each came from."""
    word_bytes = Ragged.of_bytes(words)
    padded = np.insert(word_bytes.values, word_bytes.offsets, ord(" "))
    counts = np.maximum(word_bytes.lengths + 3 - length, 0)
    starts = concat_ranges(word_bytes.offsets[:-1] + np.arange(len(word_bytes)), counts)
    return pack_bytes(padded, starts, length), lengths_to_row_indices(counts)


def iter_word_batches(words: pa.Array) -> Iterator[slice]:
    """Split words into batches to limit the memory used by their n-grams."""
    return iter_chunks(Ragged.of_bytes(words).offsets, _WORD_BYTES_PER_BATCH)


@dataclass(frozen=True)
class Features:
    """A model's feature vocabulary. Feature ids cover `words` first, then the character n-grams in `grams`."""

    words: pa.Array
    grams: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.grams)

    def of(self, words: pa.Array) -> Ragged:
        """Return the ids of each word's in-vocabulary features."""
        values = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for batch in (words[rows] for rows in iter_word_batches(words)):
            lookups = [(pc.index_in(batch, self.words), np.arange(len(batch)))]
            for length in NGRAM_LENGTHS:
                ngrams, word_indices = character_ngrams(batch, length)
                lookups.append(
                    (
                        pc.add(pc.index_in(ngrams, self.grams), len(self.words)),
                        word_indices,
                    )
                )
            feature_ids = np.concatenate(
                [ids.drop_null().to_numpy().astype(np.int32) for ids, _ in lookups]
            )
            word_indices = np.concatenate(
                [
                    word_indices.compress(np.asarray(ids.is_valid()))
                    for ids, word_indices in lookups
                ]
            )
            values.append(feature_ids[np.argsort(word_indices, kind="stable")])
            lengths.append(np.bincount(word_indices, minlength=len(batch)))
        return Ragged(
            np.concatenate(values), lengths_to_offsets(np.concatenate(lengths))
        )


@dataclass(frozen=True)
class Windows:
    """Sliding windows of `width` words covering whole texts, with their `starts` and per-text `offsets`."""

    texts: Ragged
    width: int
    starts: np.ndarray
    limits: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(cls, texts: Ragged, width: int, stride: int) -> "Windows":
        """Create a window every `stride` words, aligning the last with the end of the text. An empty text gets one."""
        last_starts = np.maximum(texts.lengths - width, 0)
        counts = (last_starts + stride - 1) // stride + 1
        text_indices = lengths_to_row_indices(counts)
        starts = texts.offsets[text_indices] + np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride,
            last_starts[text_indices],
        )
        return cls(
            texts,
            width,
            starts,
            texts.offsets[text_indices + 1],
            lengths_to_offsets(counts),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def words(self, selection: slice | np.ndarray) -> np.ndarray:
        """Return the word indices of the selected windows, one column per window, padded with -1."""
        positions = self.starts[selection] + np.arange(self.width)[:, None]
        is_word = positions < self.limits[selection]
        words = np.full(positions.shape, -1)
        words[is_word] = self.texts.values[positions[is_word]]
        return words
