"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gangway.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"

# 2**64 divided by the golden ratio. The base must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def pack_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a little-endian uint64."""
    sliding_windows = np.ndarray(
        len(data), "<u8", data.tobytes() + bytes(8), strides=(1,)
    )
    return sliding_windows[starts] & _LOW_BYTE_MASKS[lengths]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(values.view(np.int64)).view(np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans in `texts`: `starts` and `ends` are byte positions, and `offsets` delimits each text's words."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    separators: bytes

    @classmethod
    def of(cls, texts: Ragged, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts into words, defined as maximal runs of non-separator bytes."""
        separator_table = bytes(byte in separators for byte in range(256))
        is_separator = np.frombuffer(
            texts.values.tobytes().translate(separator_table), bool
        )
        is_boundary = np.zeros(len(is_separator) + 1, bool)
        is_boundary[1:-1] = is_separator[1:] | is_separator[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
        ends = np.flatnonzero(is_boundary[1:] & ~is_separator) + 1
        return cls(
            texts, starts, ends, np.searchsorted(starts, texts.offsets), separators
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def numbered(self) -> tuple[pa.Array, Ragged]:
        """Dictionary-encode the words. Return the vocabulary and one row of vocabulary indices per text."""
        word_bytes = np.frombuffer(
            self.texts.values.tobytes().translate(None, self.separators), np.uint8
        )
        encoded = (
            Ragged(word_bytes, lengths_to_offsets(self.ends - self.starts))
            .to_binary()
            .dictionary_encode()
        )
        return encoded.dictionary, Ragged(encoded.indices.to_numpy(), self.offsets)

    def phrase_hasher(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps word index ranges to 64-bit rolling hashes, ignoring separators."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = _prefix_sums(self._hashes() * powers)
        return lambda starts, ends: mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def _hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks, each mixed with its distance to the word's end."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        remaining_bytes = np.repeat(self.ends, chunk_counts) - chunk_starts
        chunks = pack_bytes(
            self.texts.values, chunk_starts, np.minimum(remaining_bytes, 8)
        )
        return np.diff(
            _prefix_sums(mix64(mix64(chunks) + remaining_bytes.view(np.uint64)))[
                lengths_to_offsets(chunk_counts)
            ]
        )
