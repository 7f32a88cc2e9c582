"""Executor-side logic of the Jaccard join: scan the inverted lists of a cell and verify candidate pairs."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gangway.llm.arrays import (
    Ragged,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from gangway.llm.workers import rebatch_by_key


class _IntersectionCounter:
    """Computes exact intersection sizes, using bitmaps for frequent shingles and lists for other shared ones."""

    def __init__(self, sets: Ragged):
        shingle_ids = pa.array(sets.values).dictionary_encode().indices.to_numpy()
        frequencies = np.bincount(shingle_ids)
        is_dense = frequencies > max(len(sets) // 64, 1)
        dense = Ragged(np.cumsum(is_dense)[shingle_ids], sets.offsets).where(
            is_dense[shingle_ids]
        )
        matrix = np.zeros((len(sets), (is_dense.sum() // 64 + 1) * 64), bool)
        matrix[lengths_to_row_indices(dense.lengths), dense.values] = True
        self._bits = np.packbits(matrix, axis=1).view(np.uint64)
        self._sparse = Ragged(shingle_ids, sets.offsets).where(
            (~is_dense & (frequencies > 1))[shingle_ids]
        )
        self._marks = np.zeros(len(frequencies), bool)

    def between(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at `index` with each set in `other_indices`."""
        sparse = self._sparse.take(other_indices)
        self._marks[self._sparse[index]] = True
        sparse_counts = Ragged(self._marks[sparse.values], sparse.offsets).sums()
        self._marks[self._sparse[index]] = False
        return sparse_counts + np.bitwise_count(
            self._bits[other_indices] & self._bits[index]
        ).sum(axis=1, dtype=np.int64)


class Cell:
    """Sets sorted by ascending `size`, with the signatures each is indexed under (`posted`) and probes (`scanned`).

    If the sets come from two different blocks, only cross-block pairs are candidates.
    """

    def __init__(self, members: pa.RecordBatch, threshold: Fraction):
        self.ids, self._sizes, self._blocks = (
            members[name].to_numpy() for name in ("set_id", "size", "block")
        )
        self.labels = members["label"].to_numpy().copy()
        self._threshold = threshold
        self._is_one_block = self._blocks.min() == self._blocks.max()
        self._overlaps = _IntersectionCounter(Ragged.of_lists(members["shingles"]))

        posted = Ragged.of_lists(members["posted"])
        scanned = Ragged.of_lists(members["scanned"])
        signature_order = np.argsort(posted.values)
        self._entries = lengths_to_row_indices(posted.lengths)[signature_order]
        starts, ends = (
            np.searchsorted(posted.values[signature_order], scanned.values, side)
            for side in ("left", "right")
        )
        self._list_starts = Ragged(starts, scanned.offsets)
        self._list_lengths = Ragged(ends - starts, scanned.offsets)

    def candidates(self, index: int) -> np.ndarray:
        """Return earlier sets on the lists this set probes that pass the size filter, most shared signatures first."""
        counts = np.bincount(
            self._entries[
                concat_ranges(self._list_starts[index], self._list_lengths[index])
            ]
        )[:index]
        hits = np.flatnonzero(counts)
        passes_size_filter = (
            self._sizes[hits] * self._threshold.denominator
            >= self._sizes[index] * self._threshold.numerator
        )
        hits = hits[
            passes_size_filter
            & (self._is_one_block | (self._blocks[hits] != self._blocks[index]))
        ]
        return hits[np.argsort(-counts[hits], kind="stable")]

    def similar(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the `other_indices` whose Jaccard similarity with the set at `index` meets the threshold."""
        intersection = self._overlaps.between(index, other_indices)
        union = self._sizes[index] + self._sizes[other_indices] - intersection
        return other_indices[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]

    def connect(self) -> None:
        """Assign each connected component its smallest label. Pairs that already share a label skip verification."""
        for index in range(len(self.ids)):
            pending, batch_size = self.candidates(index), 4
            while len(pending := pending[self.labels[pending] != self.labels[index]]):
                if len(matches := self.similar(index, pending[:batch_size])):
                    labels_to_merge = self.labels[np.append(matches, index)]
                    self.labels[np.isin(self.labels, labels_to_merge)] = (
                        labels_to_merge.min()
                    )
                pending = pending[batch_size:]
                batch_size = 16 * batch_size


def _iter_cells(members: pa.RecordBatch, threshold: Fraction) -> Iterator[Cell]:
    return (
        Cell(members[start:end], threshold)
        for start, end in pairwise(run_offsets(members["cell"].to_numpy()))
    )


def merged_labels(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each label `b` to the smaller label `a` that it was merged into within a cell."""
    for members in rebatch_by_key(batches, "cell"):
        cell_labels = []
        old_labels = members["label"].to_numpy()
        for cell in _iter_cells(members, threshold):
            cell.connect()
            cell_labels.append(cell.labels)
        new_labels = np.concatenate(cell_labels)
        yield pa.record_batch({"a": new_labels, "b": old_labels}).filter(
            new_labels != old_labels
        )


def all_links(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield every similar pair in every cell as set ids `a` and `b`."""
    for members in rebatch_by_key(batches, "cell"):
        for cell in _iter_cells(members, threshold):
            matches = [
                cell.similar(index, cell.candidates(index))
                for index in range(len(cell.ids))
            ]
            left_ids = np.repeat(cell.ids, list(map(len, matches)))
            right_ids = cell.ids[np.concatenate(matches)]
            yield pa.record_batch(
                {
                    "a": np.minimum(left_ids, right_ids),
                    "b": np.maximum(left_ids, right_ids),
                }
            )
