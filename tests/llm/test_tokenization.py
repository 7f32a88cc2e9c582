"""Tests that token counts, token IDs and decoded texts match the Hugging Face tokenizers library."""

import json
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gangway.llm import encoding, queries
from gangway.llm.arrays import Ragged
from gangway.llm.byte_bpe import Vocabulary
from gangway.llm.pretokens import pre_tokenize
from gangway.llm.token_counts import count_tokens, find_single_token_strings
from gangway.llm.transducer import Transducer
from tests.comparison import to_mapping, to_records, to_sorted_tuples
from tests.llm.corpus import documents, create_df, read_input_rows

VOCABULARY = queries.read_vocabulary()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
)

# Synthetic inputs that exercise each rule of the pre-tokenizer's split pattern.
FRAGMENTS = [
    *"ab sté1٣!'\n\t\0\x1c\x85\xa0 　世😀́",
    "  ",
    "'ll",
    "'re",
    "'S",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's we'll 'tis  don't\n'd !'s",
    "a <|endoftext|> b<|endoftext|><|endoftext|>'s <|end",
    "oftext|>",
    "a" * 50_001,
    "".join(random.Random(0).choices("etaoinshr", k=30_000)),
    "many words, and more. " * 200_000,
]


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_pre_tokenization_and_bpe_merges_match_reference_tokenizer(texts):
    pre_tokens = pre_tokenize(pa.array(texts), VOCABULARY.specials)
    ids = (
        VOCABULARY.encode(pre_tokens.distinct)
        .take(pre_tokens.texts.values)
        .grouped(pre_tokens.texts.offsets)
    )
    assert ids.to_lists().to_pylist() == list(map(library_ids, texts))
    assert VOCABULARY.decode(ids).to_pylist() == texts


def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_single_token(
    spark, tmp_path
):
    config = json.loads(REFERENCE_TOKENIZER.to_str())
    byte_tokens = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["added_tokens"] = []
    config["model"] |= {
        "vocab": byte_tokens | {"bc": 256, "ab": 257, "abc": 258},
        "merges": ["b c", "a b", "ab c"],
    }
    (tmp_path / "tiny.json").write_text(json.dumps(config))
    tiny_vocabulary = Vocabulary.read(tmp_path / "tiny.json")
    assert {
        token
        for token in find_single_token_strings(tiny_vocabulary).to_pylist()
        if len(token) > 1
    } == {b"ab", b"bc"}
    assert to_mapping(
        count_tokens(documents(spark, ["abc", "ab"]), tiny_vocabulary),
        "text",
        "n_tokens",
    ) == {"abc": 2, "ab": 1}


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_memory_mapped_transducer_shares_suffixes_and_matches_only_compiled_words(
    tmp_path,
):
    entries = {b"walk": (1,), b"walked": (1, 9), b"talk": (2,), b"talked": (2, 9)}
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries).to_bytes())
    transducer = Transducer.map_file(str(tmp_path / "lexicon"))
    assert transducer.state_count == len("walked") + 2

    is_known, ids = transducer.look_up(
        Ragged.of_bytes(pa.array([b"talked", b"wal", b"", b"walk", b"walks", b"\xff"]))
    )
    assert is_known.tolist() == [True, False, False, True, False, False]
    assert ids.to_lists().to_pylist() == [[2, 9], [1]]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=4).map(str.encode),
        st.lists(st.integers(0, 2), max_size=3).map(tuple),
    )
)
def test_transducer_lookup_returns_compiled_entries(entries):
    is_known, ids = Transducer.compile(entries).look_up(
        Ragged.of_bytes(pa.array([*entries, b"c"]))
    )
    assert np.flatnonzero(~is_known).tolist() == [len(entries)]
    assert list(map(tuple, ids.to_lists().to_pylist())) == list(entries.values())


def test_lexicon_contains_most_frequent_words(spark):
    lexicon = encoding.compile_lexicon(
        documents(spark, [" x y z once", " z y x z", None]), VOCABULARY, size=2
    )
    is_known, _ = lexicon.transducer.look_up(
        Ragged.of_bytes(pa.array([" z", " x", " y", " once"]))
    )
    assert is_known.tolist() == [True, True, False, False]


@pytest.mark.parametrize("lexicon_size", [0, 1000])
def test_counts_encodes_and_decodes_edge_case_texts_without_truncation(
    spark, lexicon_size
):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    encoded_df = encoding.encode(
        count_tokens(docs_df, VOCABULARY),
        encoding.compile_lexicon(docs_df, VOCABULARY, lexicon_size),
    )
    rows = to_records(encoding.decode(encoded_df, VOCABULARY))
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        expected = library_ids(row["text"])
        assert (row["token_ids"], row["n_tokens"], row["decoded"]) == (
            expected,
            len(expected),
            row["text"] or "",
        )


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(spark):
    partial_char_ids = library_ids("😀")[:1]
    encoded_df = create_df(
        spark,
        "n int, token_ids array<int>",
        [(0, None), (1, []), (2, [64, None, -1, 10**6, 65]), (3, partial_char_ids)],
    )
    assert to_mapping(encoding.decode(encoded_df, VOCABULARY), "n", "decoded") == {
        0: "",
        1: "",
        2: "ab",
        3: REFERENCE_TOKENIZER.decode(partial_char_ids),
    }


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    schema = "doc_id long, text string, n_tokens string, token_ids string, decoded int, word int, count int"
    docs_df = create_df(spark, schema, [(None, "a b", "old", "old", 1, 2, 3)] * 2)
    for input_df, expected_count in ((docs_df, 2), (docs_df.limit(0), 0)):
        encoded_df = encoding.encode(
            count_tokens(input_df, VOCABULARY),
            encoding.compile_lexicon(input_df, VOCABULARY),
        )
        assert (
            to_sorted_tuples(encoding.decode(encoded_df, VOCABULARY))
            == [(None, "a b", 2, [64, 275], "a b", 2, 3)] * expected_count
        )


def test_token_counts_and_encoding_digests_match_reference_on_sample_data(
    spark, sample_site
):
    expected_counts, expected_digests = [], []
    for doc in read_input_rows(sample_site, "documents"):
        ids = library_ids(doc["text"])
        text_bytes = (doc["text"] or "").encode()
        expected_counts.append(
            (doc["doc_id"], len(text_bytes), len(ids), len(ids) > 1024)
        )
        serialized_ids = ",".join(map(str, ids)).encode()
        expected_digests.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(serialized_ids).hexdigest(),
                sha256(text_bytes).hexdigest(),
            )
        )
    assert to_sorted_tuples(queries.token_counts(spark, sample_site)) == sorted(
        expected_counts
    )
    assert to_sorted_tuples(queries.encoding_digests(spark, sample_site)) == sorted(
        expected_digests
    )
