"""Byte-level BPE vocabulary with vectorized encoding of pre-token batches."""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gangway.llm.arrays import Ragged, lengths_to_offsets

# Vectorized merging is quadratic in pre-token length, so longer pre-tokens are merged individually with a heap.
_MAX_VECTORIZED_LENGTH = 64
_NO_MERGE = np.iinfo(np.uint32).max
# Bytes that vocabulary files map to the code point of the same value. The rest map to code points from 256 up.
_PRINTABLE_BYTES = frozenset(
    (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
)


def _bytes_to_unicode() -> list[str]:
    extra_code_points = count(256)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, options))
        )
        and not any(
            token.get(flag) for token in config["added_tokens"] for flag in flags
        )
    )


def _delete_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the cell at `columns[i]` removed from each row `i`."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < columns[:, None], matrix[:, :-1], matrix[:, 1:]
    )


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `tokens` holds token bytes by id; `merges` holds (left, right, merged) id rows by rank."""

    tokens: Ragged
    merges: np.ndarray
    byte_ids: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a JSON file of the tokenizers library. Anything but plain byte-level BPE is refused."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} does not describe a plain byte-level BPE tokenizer"
            )
        ids = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {token_id: special for special, token_id in specials.items()}
        tokens |= {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in ids.items()
            if i not in tokens
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            Ragged.of_bytes(
                pa.array(
                    [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
                )
            ),
            np.array(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
                np.int32,
            ).reshape(-1, 3),
            np.array([ids[char] for char in byte_chars], np.int32),
            specials,
        )

    def encode(self, pre_tokens: pa.Array) -> Ragged:
        """Encode each pre-token as token ids by repeatedly merging its leftmost lowest-rank pair."""
        special_idx = (
            pc.index_in(pre_tokens, pa.array(self.specials, pre_tokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        special_rows = np.flatnonzero(special_idx >= 0)
        special_ids = np.array(list(self.specials.values()), np.int32)[
            special_idx[special_rows]
        ]
        parts = [(special_rows, Ragged(special_ids, np.arange(len(special_rows) + 1)))]

        words = Ragged.of_bytes(pre_tokens)
        lengths = np.where(special_idx < 0, words.lengths, 0)
        for row in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            ids = self._merge_with_heap(self.byte_ids[words[row]].tolist())
            parts.append(
                (
                    np.array([row]),
                    Ragged(np.array(ids, np.int32), lengths_to_offsets([len(ids)])),
                )
            )
        return Ragged.assembled(
            parts
            + self._merge_in_step(
                words, np.where(lengths > _MAX_VECTORIZED_LENGTH, 0, lengths)
            )
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.tokens)))
        texts = (
            self.tokens.take(ids.values.astype(np.int64))
            .grouped(ids.offsets)
            .to_binary()
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(
            self.merges[:, 0].astype(np.int64) * len(self.tokens) + self.merges[:, 1]
        )

    @cached_property
    def _merge_by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(self.merges.tolist())
        }

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each id pair. The -1 for a missing pair wraps to `_NO_MERGE` as uint32."""
        pair_keys = left.astype(np.int64) * len(self.tokens) + right
        return (
            self._pairs.get_indexer(pair_keys.ravel())
            .astype(np.uint32)
            .reshape(pair_keys.shape)
        )

    def _merge_in_step(
        self, words: Ragged, lengths: np.ndarray
    ) -> list[tuple[np.ndarray, Ragged]]:
        """Merge equal-length words as one matrix, longest first. Merged words move to the next shorter batch."""
        max_length = int(lengths.max(initial=1))
        parts = []
        rows = np.empty(0, np.int64)
        ids = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.uint32)
        for length in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            new_ids = self.byte_ids[
                words.values[words.offsets[new_rows, None] + np.arange(length)]
            ]
            rows = np.concatenate([rows, new_rows])
            ids = np.concatenate([ids, new_ids])
            ranks = np.concatenate(
                [ranks, self._ranks(new_ids[:, :-1], new_ids[:, 1:])]
            )
            done = ranks.min(axis=1, initial=_NO_MERGE) == _NO_MERGE
            parts.append(
                (
                    rows[done],
                    Ragged(ids[done].ravel(), np.arange(done.sum() + 1) * length),
                )
            )
            if length > 1:
                rows = rows[~done]
                ids, ranks = self._merged_once(ids[~done], ranks[~done])
        return parts

    def _merged_once(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        all_rows = np.arange(len(ids))
        merge_pos = ranks.argmin(axis=1)
        merged_ids = self.merges[ranks[all_rows, merge_pos], 2]
        ids = _delete_cell_per_row(ids, merge_pos)
        ranks = _delete_cell_per_row(ranks, merge_pos)
        ids[all_rows, merge_pos] = merged_ids
        for pair_pos in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < ranks.shape[1]))
            columns = pair_pos[rows]
            ranks[rows, columns] = self._ranks(
                ids[rows, columns], ids[rows, columns + 1]
            )
        return ids, ranks

    def _merge_with_heap(self, byte_ids: list[int]) -> list[int]:
        ids = [None, *byte_ids, None]
        get_merge = self._merge_by_pair.get
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (merge, pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if (merge := get_merge(pair))
        ]
        heapq.heapify(heap)
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_pos[left]
            if get_merge((ids[left], ids[right])) != merge:
                continue
            ids[left], ids[right] = merge[1], None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if merge := get_merge((ids[pos], ids[next_pos[pos]])):
                    heapq.heappush(heap, (merge, pos))
        return [token_id for token_id in ids if token_id is not None]
