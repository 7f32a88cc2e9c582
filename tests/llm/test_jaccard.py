"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from gangway.llm import queries
from gangway.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
    choose_size_boundary,
)
from gangway.session import overriding
from tests.comparison import assert_same_rows, to_mapping, to_sorted_tuples
from tests.llm.corpus import (
    run_sql_definition,
    documents,
    apply_random_edits,
    create_df,
    words,
)


def shingle_set(text: str | None, length: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, bool(tokens)))
    )


def all_links(sets: list[frozenset], threshold: Fraction) -> list[tuple[int, int]]:
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return a shuffled corpus for near-duplicate detection.

    It contains a tight and a loose cluster, a chain of successive edits, short texts with a small vocabulary,
    unrelated texts and edge cases.
    """
    rng = random.Random(3)
    tight_cluster_base = words(rng, 150)
    loose_cluster_base = words(rng, 90)
    edit_chain = [words(rng, 70)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    word_lists = [
        *(apply_random_edits(rng, tight_cluster_base, 1) for _ in range(50)),
        *(
            apply_random_edits(rng, loose_cluster_base, rng.randrange(1, 6))
            for _ in range(60)
        ),
        *edit_chain,
        *(words(rng, rng.randrange(16), vocabulary=2) for _ in range(70)),
        *(words(rng, 60) for _ in range(10)),
    ]
    texts = [*map(" ".join, word_lists), None, None, "", " ", "Éa B", "éa b", "Éa\tb "]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(3, Fraction(9, 10), boundary=0, block_shingles=2000),
        JoinSettings(3, Fraction(9, 10), boundary=88),
        JoinSettings(2, Fraction(3, 5), boundary=1000, block_shingles=5000),
    ],
)
def test_clusters_match_brute_force_across_boundaries_and_block_sizes(
    spark, texts, settings
):
    sets = [shingle_set(text, settings.words) for text in texts]
    components = label_connected_components(
        len(sets), all_links(sets, settings.threshold)
    )
    expected = list(zip(range(len(sets)), map(len, sets), components))
    assert (
        to_sorted_tuples(cluster_near_duplicates(documents(spark, texts), settings))
        == expected
    )


@pytest.mark.parametrize("boundary", [6, 88])
def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark, texts, boundary):
    settings = JoinSettings(3, Fraction(4, 5), boundary, block_shingles=4000)
    sets = [shingle_set(text, settings.words) for text in texts]
    representatives = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs_df, membership_df = find_similar_pairs(documents(spark, texts), settings)
    assert to_mapping(membership_df, "doc_id", "representative") == dict(
        enumerate(representatives)
    )
    assert to_sorted_tuples(pairs_df) == [
        (a, b)
        for a, b in all_links(sets, settings.threshold)
        if (representatives[a], representatives[b]) == (a, b)
    ]


def test_threshold_is_inclusive_for_very_long_texts(spark):
    tokens = list(map(str, range(100_000)))
    texts = [" ".join(part) for part in (tokens, tokens[:90_000], tokens[10_001:])]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), JoinSettings(1, Fraction(9, 10))
    )
    assert to_sorted_tuples(clusters_df) == [
        (0, 100_000, 0),
        (1, 90_000, 0),
        (2, 89_999, 2),
    ]


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(posting_list_length: int) -> int:
        rows = [
            (
                size,
                [0] * (size // 10),
                [0] * (size // 10 + 1),
                size // 10 * posting_list_length,
            )
            for size in (30, 300, 3000)
        ]
        schema = (
            "size long, first array<long>, first_two array<long>, list_entries long"
        )
        return choose_size_boundary(create_df(spark, schema, rows), Fraction(9, 10))

    assert [compute_boundary(length) for length in (2, 1000, 10_000, 100_000)] == [
        0,
        30,
        300,
        3000,
    ]


def test_size_boundary_is_zero_when_near_duplicates_share_a_prefix(spark):
    prefix_exprs = [
        "30L AS size",
        "sequence(1L, 3L) AS first",
        "sequence(1L, 4L) AS first_two",
        "3000L AS list_entries",
    ]
    assert (
        choose_size_boundary(
            spark.range(1000).selectExpr(*prefix_exprs), Fraction(9, 10)
        )
        == 0
    )


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [
        (None, "a b"),
        (5, "A b"),
        (5, "c"),
        (7, "a  b"),
        (8, "d"),
        (8, "d"),
        (None, "e"),
        (9, None),
        (10, None),
    ]
    docs_df = create_df(
        spark,
        "doc_id long, text string, key int, size int, row int",
        [(*row, 1, 2, 3) for row in rows],
    )
    assert to_sorted_tuples(
        cluster_near_duplicates(docs_df), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, 5), (5, 5), (5, 5), (7, 5)],
        *[(8, 8), (8, 8), (9, 9), (10, 10)],
    ]
    expected = [(None, "e"), (5, "A b"), (5, "c"), (8, "d"), (9, None), (10, None)]
    assert to_sorted_tuples(drop_near_duplicates(docs_df)) == [
        (*row, 1, 2, 3) for row in expected
    ]
    assert to_sorted_tuples(cluster_near_duplicates(docs_df.limit(0))) == []


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, capsys):
    docs_df = spark.range(3000, numPartitions=4).selectExpr(
        "1L + id DIV 2999 AS doc_id", "string(id DIV 2999) AS text"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df.explain()
        assert to_sorted_tuples(deduplicated_df) == [(1, "0"), (2, "1")]
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("Exchange") < plan.index("partial_first")


def test_near_duplicates_match_reference_sql_on_sample_data(spark, sample_site):
    assert_same_rows(
        queries.near_duplicates(spark, sample_site),
        run_sql_definition("near_duplicates", sample_site),
    )
