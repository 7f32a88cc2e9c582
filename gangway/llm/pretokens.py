r"""Vectorized pre-tokenization for byte-level BPE, which applies merges within each pre-token.

The splits match those of the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each split depends only on a few surrounding characters, so a whole batch is processed at once.
"""

import re
import sys
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from gangway.llm.arrays import Ragged, concat_ranges

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_LOOKAHEAD = max(map(len, _CONTRACTIONS))
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)

_char_class_cache = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: the `distinct` values, and each of the `texts` as a row of indices into them."""

    distinct: pa.LargeBinaryArray
    texts: Ragged


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    matching_classes = (
        char_class
        for char_class, example in examples.items()
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1
    )
    return next(matching_classes, _SPACE)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    classes = _char_class_cache[code_points]
    cache_misses = np.flatnonzero(classes == _UNKNOWN)
    for code_point in np.unique(code_points[cache_misses]):
        _char_class_cache[code_point] = _classify_character(chr(code_point))
    classes[cache_misses] = _char_class_cache[code_points[cache_misses]]
    return classes


def _mark_pre_token_starts(
    code_points: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the code points that start a pre-token. Pre-tokens never cross a marked boundary."""
    classes = _classify_code_points(code_points)
    is_start = is_boundary.copy()
    is_start[1:] |= classes[1:] != classes[:-1]

    # Split the last whitespace character before a word from its run, and attach it to the word if it is a plain space.
    is_space_before_word = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:]
    )
    is_start[:-1] |= is_space_before_word
    is_start[1:] &= ~(is_space_before_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start


def _find_special_token_spans(
    content: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end byte offsets of each special token in the texts, using leftmost-longest matching."""
    spans = []
    if present_tokens := sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(content, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def pre_tokenize(texts: pa.Array, special_tokens: Collection[bytes]) -> PreTokens:
    """Split texts into pre-tokens. Each special token is a single pre-token, and matching restarts after it."""
    text_bytes = Ragged.of_bytes(texts)
    padded = text_bytes.values.tobytes() + bytes(_LOOKAHEAD)
    code_points = np.frombuffer(padded.decode().encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.frombuffer(padded, np.uint8) & 0xC0 != 0x80)
    special_spans = np.searchsorted(
        char_offsets,
        _find_special_token_spans(padded, text_bytes.offsets, special_tokens),
    )

    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[np.searchsorted(char_offsets, text_bytes.offsets)] = is_boundary[
        special_spans
    ] = True
    is_start = _mark_pre_token_starts(code_points, is_boundary)
    is_start[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False

    token_offsets = char_offsets[is_start]
    encoded = Ragged(text_bytes.values, token_offsets).to_binary().dictionary_encode()
    return PreTokens(
        encoded.dictionary,
        Ragged(
            encoded.indices.to_numpy(),
            np.searchsorted(token_offsets, text_bytes.offsets),
        ),
    )
