"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as one memory-mappable array.

Each id is emitted on the first arc where it is common to all remaining candidate words. Equivalent
states are then merged, so words share suffixes as well as prefixes (Mihov and Maurel, "Direct
construction of minimal acyclic subsequential transducers", 2001).
"""

import io
from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np

from gangway.llm.arrays import Ragged, lengths_to_offsets, lengths_to_row_indices

# Appended to each word's bytes, so ids emitted at the end of a word are also stored on an arc.
_END_SYMBOL = 256
# Number of 32-bit words in the bitmask of a state's outgoing arc labels.
_BITMASK_WORDS = _END_SYMBOL // 32 + 1

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def _register(
    entries: list[_Entry], depth: int, emitted_count: int, states: dict[tuple, int]
) -> int:
    """Return the state id for sorted entries that share their first `depth` labels and `emitted_count` ids.

    Equivalent states are deduplicated through `states`.
    """
    arcs = []
    for label, group in groupby(entries, lambda entry: entry[0][depth]):
        branch = list(group)
        common_ids = (
            commonprefix([ids for _, ids in branch])
            if len(branch) > 1
            else branch[0][1]
        )
        target = _register(
            [] if label == _END_SYMBOL else branch, depth + 1, len(common_ids), states
        )
        arcs.append((label, target, common_ids[emitted_count:]))
    return states.setdefault(tuple(arcs), len(states))


@dataclass(frozen=True)
class Transducer:
    """An FST whose arcs are sorted by source state and label. The last state is the start state."""

    label_masks: np.ndarray
    arcs_before: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, tuple[int, ...]]) -> "Transducer":
        """Build the minimal FST mapping exactly these words (up to a few hundred bytes each) to their token ids."""
        states: dict[tuple, int] = {}
        _register(
            sorted(((*word, _END_SYMBOL), ids) for word, ids in ids_by_word.items()),
            0,
            0,
            states,
        )
        arcs = list(chain.from_iterable(states))
        labels = np.array([label for label, _, _ in arcs], np.int64)
        masks = np.zeros(len(states) * _BITMASK_WORDS, np.int64)
        np.bitwise_or.at(
            masks,
            lengths_to_row_indices(np.array(list(map(len, states)))) * _BITMASK_WORDS
            + labels // 32,
            1 << labels % 32,
        )
        arrays = (
            masks,
            lengths_to_offsets(np.bitwise_count(masks))[:-1],
            [target for _, target, _ in arcs],
            lengths_to_offsets([len(ids) for _, _, ids in arcs]),
            [token_id for _, _, ids in arcs for token_id in ids],
        )
        return cls(*(np.array(array, np.uint32) for array in arrays))

    def to_bytes(self) -> bytes:
        """Serialize for `map_file` as one NumPy array: the length of each field, followed by the fields."""
        buffer, arrays = io.BytesIO(), astuple(self)
        np.save(
            buffer,
            np.concatenate([np.array(list(map(len, arrays)), np.uint32), *arrays]),
        )
        return buffer.getvalue()

    @classmethod
    def map_file(cls, path: str) -> "Transducer":
        """Memory-map a serialized transducer, so all workers on a machine share one copy."""
        data = np.asarray(np.load(path, mmap_mode="r"))
        field_count = len(fields(cls))
        return cls(
            *np.split(data[field_count:], lengths_to_offsets(data[:field_count])[1:-1])
        )

    @property
    def state_count(self) -> int:
        """The number of states, including the final state."""
        return len(self.label_masks) // _BITMASK_WORDS

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Look up all words in one vectorized traversal. Return a mask of the words found and their token ids."""
        labels = np.insert(
            words.values.astype(np.uint32), words.offsets[1:], _END_SYMBOL
        )
        paths = Ragged(
            np.zeros(len(labels), np.int64), words.offsets + np.arange(len(words) + 1)
        )
        is_found = np.zeros(len(words), bool)
        active_words = np.arange(len(words))
        positions = paths.offsets[:-1]
        states = np.full(len(words), self.state_count - 1)
        while len(active_words):
            label = labels[positions]
            mask_index = states * _BITMASK_WORDS + (label >> 5)
            bit = np.uint32(1) << (label & 31)
            mask = self.label_masks[mask_index]
            has_arc = mask & bit != 0
            arcs = self.arcs_before[mask_index] + np.bitwise_count(mask & (bit - 1))
            paths.values[positions] = arcs
            is_found[active_words[has_arc & (label == _END_SYMBOL)]] = True
            still_active = np.flatnonzero(has_arc & (label != _END_SYMBOL))
            active_words = active_words[still_active]
            positions = positions[still_active] + 1
            states = self.targets[arcs[still_active]]
        paths = paths.take(np.flatnonzero(is_found))
        outputs = Ragged(
            self.outputs.view(np.int32), self.output_offsets.view(np.int32)
        )
        return is_found, outputs.take(paths.values).grouped(paths.offsets)
