"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance", 2015.
"""

from dataclasses import dataclass
from math import prod

import numpy as np

# Three rounds of sign flips and Hadamard transforms approximate a random rotation.
_ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the norm-preserving fast Hadamard transform to each column. Column length must be a power of two."""
    dimension, num_columns = columns.shape
    for level in range(dimension.bit_length() - 1):
        halves = columns.reshape(dimension >> (level + 1), 2, num_columns << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimension, num_columns) / np.sqrt(dimension)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH tables that hash a vector by its nearest signed axis under each of several pseudo-random rotations.

    `signs` is indexed by table, rotation, round and component. Rotation `i` uses the first `axes[i]` axes.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimension: int, tables: int, buckets: int, seed: int
    ) -> "CrossPolytopeHash":
        """Sample hash tables, each with one full cross-polytope plus enough others for at least `buckets` buckets."""
        bits_per_polytope = (max(dimension, 1) - 1).bit_length() + 1
        num_full, remaining_bits = divmod(
            max(bits_per_polytope, (max(buckets, 1) - 1).bit_length()),
            bits_per_polytope,
        )
        axes = tuple(
            2 ** (bits - 1)
            for bits in [*[bits_per_polytope] * num_full, remaining_bits]
            if bits
        )
        return cls(
            np.random.default_rng(seed).choice(
                [-1.0, 1.0], (tables, len(axes), _ROTATION_ROUNDS, axes[0])
            ),
            axes,
        )

    @property
    def width(self) -> int:
        """The dimension to which input vectors must be padded."""
        return self.axes[0]

    @property
    def buckets(self) -> int:
        """The number of buckets in each table."""
        return prod(2 * num_axes for num_axes in self.axes)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the `num_probes` buckets most likely to contain a vector's neighbors, per vector and table.

        The vector's own bucket comes first. Bucket ids are unique across tables. Vectors must be nonzero.
        """
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.ascontiguousarray(vectors.T) / np.linalg.norm(vectors, axis=1)
        return np.stack(
            [
                self._table_probes(unit_vectors, table, num_probes)
                for table in range(len(self.signs))
            ],
            axis=1,
        )

    def _table_probes(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        keys = np.full((unit_vectors.shape[1], 1), table)
        costs = np.zeros((unit_vectors.shape[1], 1))
        for rotation_signs, num_axes in zip(self.signs[table], self.axes):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(signs[:, None] * rotated)
            similarity = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            nearest = (
                similarity.argmax(axis=1)[:, None]
                if num_probes == 1
                else _lowest_cost_indices(-similarity, num_probes)
            )
            similarity = np.take_along_axis(similarity, nearest, axis=1)
            keys = (keys[:, :, None] * 2 * num_axes + nearest[:, None]).reshape(
                len(keys), -1
            )
            costs = (
                costs[:, :, None] + np.square(similarity[:, :1] - similarity)[:, None]
            ).reshape(len(keys), -1)
            top_indices = _lowest_cost_indices(costs, num_probes)
            keys = np.take_along_axis(keys, top_indices, axis=1)
            costs = np.take_along_axis(costs, top_indices, axis=1)
        return keys


def _lowest_cost_indices(costs: np.ndarray, count: int) -> np.ndarray:
    return np.argsort(costs, axis=1, kind="stable")[:, :count]
