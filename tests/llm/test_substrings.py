"""Tests for the FM-index and substring deduplication against brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gangway.llm import queries
from gangway.llm.arrays import Ragged
from gangway.llm.fm_index import FmIndex, find_maximal_matches
from gangway.llm.substrings import remove_repeats
from tests.comparison import assert_same_rows, to_records, to_sorted_tuples
from tests.llm.corpus import (
    run_sql_definition,
    documents,
    apply_random_edits,
    create_df,
    words,
)


def to_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged.of_lists(pa.array(rows, pa.list_(pa.int32())))


def longest_match_length(
    texts: list[list[int]], suffix: list[int], min_occurrences: int
) -> int:
    def count_occurrences(length: int) -> int:
        return sum(
            text[start : start + length] == suffix[:length]
            for text in texts
            for start in range(len(text))
        )

    return max(
        (
            length
            for length in range(1, len(suffix) + 1)
            if count_occurrences(length) >= min_occurrences
        ),
        default=0,
    )


def remove_duplicate_spans(texts: list[str | None], window: int) -> list[list[bytes]]:
    word_lists = [(text or "").encode().split() for text in texts]
    ngram_lists = [
        [tuple(text[start : start + window]) for start in range(len(text) - window + 1)]
        for text in word_lists
    ]
    counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    deduplicated = []
    for text, ngrams in zip(word_lists, ngram_lists):
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(text)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), max_size=4),
    st.lists(st.lists(st.integers(0, 4), max_size=12), max_size=3),
    st.integers(1, 3),
)
def test_matching_statistics_for_indexed_and_unindexed_documents(
    indexed_docs, unindexed_docs, min_occurrences
):
    query_docs = indexed_docs + unindexed_docs
    actual = FmIndex(to_ragged(indexed_docs), 3).matching_statistics(
        to_ragged(query_docs), np.full(len(query_docs), min_occurrences)
    )
    expected = [
        [
            longest_match_length(indexed_docs, doc[start:], min_occurrences)
            for start in range(len(doc))
        ]
        for doc in query_docs
    ]
    assert actual.to_lists().to_pylist() == expected


def test_reports_only_maximal_matches_meeting_length_threshold():
    matches = find_maximal_matches(
        to_ragged([[4, 3, 3, 2, 1], [], [1, 3, 2, 1]]), threshold=3
    )
    assert list(zip(*matches)) == [(0, 0, 4), (0, 2, 5), (2, 1, 4)]


@pytest.mark.parametrize("window, crowd", [(35, 2048), (12, 2), (3, 2048)])
def test_remove_repeats_matches_brute_force(spark, window, crowd):
    rng = random.Random(window)
    boilerplate = words(rng, window + 3)
    original = words(rng, 300)
    word_lists = [
        *(
            words(rng, rng.randrange(30))
            + boilerplate[rng.randrange(6) :]
            + words(rng, rng.randrange(30))
            for _ in range(60)
        ),
        *(apply_random_edits(rng, original, 12) for _ in range(6)),
        *(words(rng, rng.randrange(150), vocabulary=2) for _ in range(20)),
        ["same"] * window,
        ["echo"] * (window + 1),
        ["tick", "tock", "é\xa0é"] * 40,
        words(rng, 500_000, vocabulary=10**6) + original[:100],
    ]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", "\t \r"]) for word in text)
        for text in word_lists
    ] + [None, "", " \n"]
    actual = sorted(
        to_records(remove_repeats(documents(spark, texts), window, crowd=crowd)),
        key=lambda row: row["doc_id"],
    )
    expected = remove_duplicate_spans(texts, window)
    assert [(row["text"] or "").encode().split() for row in actual] == expected
    assert [row["n_words"] - row["n_removed"] for row in actual] == list(
        map(len, expected)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" One\ta b  c d\n\ntwo  three a b c", "a b c d", "A b c ", None, ""]
    assert to_sorted_tuples(remove_repeats(documents(spark, texts), 3)) == [
        (
            0,
            " One\ttwo  three ",
            10,
            7,
            [{"start": 1, "end": 5}, {"start": 7, "end": 10}],
        ),
        (1, "", 4, 4, [{"start": 0, "end": 4}]),
        (2, "A b c ", 3, 0, []),
        (3, None, 0, 0, []),
        (4, "", 0, 0, []),
    ]


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [(None, "a b x"), (None, "y a b"), (1, "c d"), (1, "c d"), (1, "e f")]
    schema = "doc_id long, text string, key int, row int, spans int, n_words string"
    docs_df = create_df(spark, schema, [(*row, 7, 8, 9, "old") for row in rows])
    deduplicated_df = remove_repeats(docs_df, 2)
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed", "removed"]
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text", "n_words", "key") == [
        (None, "x", 3, 7),
        (None, "y ", 3, 7),
        (1, "", 2, 7),
        (1, "", 2, 7),
        (1, "e f", 2, 7),
    ]
    assert to_sorted_tuples(remove_repeats(docs_df.limit(0), 2)) == []


def test_repeat_removal_matches_reference_sql_on_sample_data(spark, sample_site):
    assert_same_rows(
        queries.repeat_removal(spark, sample_site),
        run_sql_definition("repeat_removal", sample_site),
    )
