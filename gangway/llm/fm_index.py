"""A compressed FM-index over one shard of texts, with search vectorized across documents.

Matching statistics are computed by backward search, falling back to the enclosing suffix interval on a
mismatch (Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact matches on
compressed full-text indexes", 2010).
"""

import numpy as np

from gangway.llm.arrays import Ragged, lengths_to_offsets


class WaveletTree:
    """A succinct representation of a symbol sequence, with the nodes of each level stored in one bit vector.

    Levels partition on the least significant bit first, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self._levels = []
        for bit in range(depth):
            is_one = symbols & (1 << bit) != 0
            bits = np.packbits(
                np.pad(is_one, (0, 64 - len(is_one) % 64)), bitorder="little"
            ).view("<u8")
            block_ranks = lengths_to_offsets(np.bitwise_count(bits)).astype(np.int32)
            self._levels.append(
                (bits, block_ranks, len(symbols) - int(block_ranks[-1]))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of all smaller symbols plus equal symbols before each position."""
        for bit, (bits, block_ranks, num_zeros) in enumerate(self._levels):
            block = positions >> 6
            low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
            rank1 = block_ranks.take(block) + np.bitwise_count(
                bits.take(block) & low_mask
            )
            rank0 = positions - rank1
            positions = rank0 + (symbols >> bit & 1) * (num_zeros + rank1 - rank0)
        return positions


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array of a text that ends in a unique sentinel.

    Uses generalized prefix doubling: each pass multiplies the prefix length by the number of ranks that fit in 63 bits.
    """
    size = len(text)
    bits_per_rank = max(size, int(text.max())).bit_length()
    ranks_per_key = 63 // bits_per_rank
    prefix_length = 1
    ranks = text.astype(np.int32)
    passes = []
    while True:
        passes.append((prefix_length, ranks))
        keys = np.zeros(size, np.int64)
        for shift in range(0, ranks_per_key * prefix_length, prefix_length):
            keys <<= bits_per_rank
            keys[: max(size - shift, 0)] |= ranks[shift:]
        suffixes = np.argsort(keys)
        ranks = np.empty(size, np.int32)
        ranks[suffixes] = lengths_to_offsets(np.diff(keys[suffixes]) != 0)
        if ranks[suffixes[-1]] == size - 1:
            break
        prefix_length *= ranks_per_key

    lcp = np.zeros(size - 1, np.int64)
    for prefix_length, ranks in reversed(passes):
        active = np.flatnonzero(ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp])
        while len(active):
            lcp[active] += prefix_length
            active = active[
                ranks[suffixes[active] + lcp[active]]
                == ranks[suffixes[active + 1] + lcp[active]]
            ]
    return suffixes, lcp


class RangeMinimumTree:
    """A segment tree in which each level stores the pairwise minima of the level below."""

    def __init__(self, values: np.ndarray):
        self.values, self._levels = values, [values]
        while len(level := self._levels[-1]) > 1:
            self._levels.append(np.minimum.reduceat(level, np.arange(0, len(level), 2)))

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, direction: int, height: int = 0
    ) -> np.ndarray:
        """For each position, find the nearest one in `direction` (1 or -1) with a value below its limit.

        Such a position must exist.
        """
        level = self._levels[height]
        result = positions + direction
        if len(unresolved := np.flatnonzero(level[result] >= limits)):
            limits = limits[unresolved]
            near_child = 2 * self.nearest_below(
                positions[unresolved] >> 1, limits, direction, height + 1
            ) + (direction < 0)
            result[unresolved] = np.where(
                level[near_child] < limits, near_child, near_child + direction
            )
        return result


class FmIndex:
    """An FM-index over texts whose symbols are in the range [0, `alphabet_size`).

    Neither the texts nor their suffix array are retained. The index stores only the Burrows-Wheeler
    transform in a wavelet tree and the LCP array, which takes one byte per entry for short texts.
    """

    def __init__(self, texts: Ragged, alphabet_size: int):
        # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
        num_sentinels = len(texts) + 1
        text = np.insert(
            texts.values.astype(np.int32) + num_sentinels,
            texts.offsets,
            np.arange(num_sentinels),
        )
        suffixes, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._alphabet = alphabet_size
        self._preceding = WaveletTree(
            np.maximum(text[suffixes - 1] - num_sentinels + 1, 0),
            (alphabet_size + 1).bit_length(),
        )
        lcp_dtype = np.min_scalar_type(-lcp.max(initial=0) - 1)
        self._common = RangeMinimumTree(np.pad(lcp, 1).astype(lcp_dtype))

    def _enclosing(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent of each suffix interval and the length of the prefix that its suffixes share."""
        boundary = np.where(
            self._common.values[start] >= self._common.values[end], start, end
        )
        lcp = self._common.values[boundary]
        interval = np.repeat([[0], [self._size]], len(start), axis=1)
        non_root = np.flatnonzero(lcp)
        interval[:, non_root] = [
            self._common.nearest_below(boundary[non_root], lcp[non_root], direction)
            for direction in (-1, 1)
        ]
        return interval, lcp

    def matching_statistics(
        self, documents: Ragged, min_occurrences: np.ndarray
    ) -> Ragged:
        """Return the length of the longest match starting at each position of each document.

        `min_occurrences` gives, per document, how many times a match must occur in the index. Use 2 for
        a document that is itself indexed, to exclude self-matches.
        """
        symbols = np.minimum(documents.values, self._alphabet).astype(np.int64) + 1
        statistics = np.zeros(len(symbols), np.int32)
        active_docs = np.flatnonzero(documents.lengths)
        position = documents.offsets[active_docs + 1] - 1
        match_length = np.zeros(len(active_docs), np.int64)
        interval = np.repeat([[0], [self._size]], len(active_docs), axis=1)
        while len(active_docs):
            extended = self._preceding.sorted_places(symbols[position], interval)
            matched = extended[1] - extended[0] >= min_occurrences[active_docs]
            retry = ~matched & (match_length > 0)
            interval = np.where(matched, extended, interval)
            match_length = match_length + matched
            statistics[position] = match_length
            position = position - ~retry

            retry_indices = np.flatnonzero(retry)
            interval[:, retry_indices], match_length[retry_indices] = self._enclosing(
                *interval[:, retry_indices]
            )

            unfinished = np.flatnonzero(position >= documents.offsets[active_docs])
            active_docs = active_docs[unfinished]
            position = position[unfinished]
            match_length = match_length[unfinished]
            interval = interval.take(unfinished, axis=1)
        return Ragged(statistics, documents.offsets)


def find_maximal_matches(
    statistics: Ragged, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start and end of each match of at least `threshold` symbols not nested in another."""
    starts = np.flatnonzero(statistics.values >= threshold)
    ends, first_indices = np.unique(
        starts + statistics.values[starts], return_index=True
    )
    doc_indices = (
        np.searchsorted(statistics.offsets, starts[first_indices], "right") - 1
    )
    return (
        doc_indices,
        starts[first_indices] - statistics.offsets[doc_indices],
        ends - statistics.offsets[doc_indices],
    )
