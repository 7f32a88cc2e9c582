"""Test the graph, fuzzy matching and range overlap primitives against brute-force implementations."""

from datetime import date, timedelta
from itertools import combinations, product
from random import Random
from unittest.mock import Mock

import pytest

from gangway.primitives import graph
from gangway.primitives.graph import assign_components, find_nearest_sources
from gangway.primitives.overlaps import find_overlapping_ranges
from gangway.primitives.spelling import find_near_matches
from gangway.sources.folders import Workspace
from tests import brute_force
from tests.comparison import to_sorted_tuples


def build_graph(spark, tokens: dict[int, set[str]]):
    memberships = [
        (node, token) for node, node_tokens in tokens.items() for token in node_tokens
    ]
    adjacency = brute_force.build_adjacency(tokens, lambda a, b: tokens[a] & tokens[b])
    return spark.createDataFrame(memberships * 2, "node long, token string"), adjacency


def test_connected_components_handle_long_chains_and_high_degree_tokens(spark):
    nodes = Random(1).sample(range(600), 600)
    chain = {node: {f"link{n}", f"link{n + 1}"} for n, node in enumerate(nodes[:300])}
    clique = {node: {"shared"} for node in nodes[300:500]}
    pairs = {node: {f"pair{n // 2}"} for n, node in enumerate(nodes[500:581])}
    memberships, adjacency = build_graph(
        spark, dict.fromkeys(nodes, frozenset()) | chain | clique | pairs
    )
    assert to_sorted_tuples(
        assign_components(spark.range(600).toDF("node"), memberships)
    ) == brute_force.find_components(adjacency)


def test_nearest_source_breaks_ties_by_smallest_id(spark):
    rng, sources = Random(2), [3, 40, 41, 77, 120]
    tokens = {node: {f"t{rng.randrange(100)}" for _ in range(2)} for node in range(120)}
    memberships, adjacency = build_graph(spark, tokens | {120: set()})
    nearest_df = find_nearest_sources(
        memberships, spark.createDataFrame([(node,) for node in sources], "node long")
    )
    assert to_sorted_tuples(
        nearest_df, "node", "hops", "source"
    ) == brute_force.nearest(adjacency, sources)


def test_long_chains_and_cycles_converge_to_shortest_paths_in_few_iterations(
    spark, monkeypatch
):
    chain = {node: {f"link{node}", f"link{node + 1}"} for node in range(700)}
    cycle = {
        700 + node: {f"ring{node}", f"ring{(node + 1) % 99}"} for node in range(99)
    }
    # The path through high-degree tokens takes more iterations to reach node 30 than the chain does, but fewer hops.
    alternate_path = {
        800 + node: {f"crowd{node // 2}", f"crowd{node // 2 + 1}"} for node in range(14)
    }
    chain[0].add("crowd0")
    chain[30].add("crowd7")
    memberships, adjacency = build_graph(spark, chain | cycle | alternate_path)

    iteration_spy = Mock(wraps=graph._advanced)
    monkeypatch.setattr(graph, "_advanced", iteration_spy)
    nearest_df = find_nearest_sources(
        memberships, spark.createDataFrame([(0,), (750,)], "node long")
    )
    assert to_sorted_tuples(nearest_df) == brute_force.nearest(adjacency, [0, 750])
    assert iteration_spy.call_count < 20


def test_chain_of_degree_three_tokens_converges_in_few_iterations(spark, monkeypatch):
    chain = {
        node: {f"link{node}", f"link{node + 1}", f"own{node}"} for node in range(201)
    }
    leaf_nodes = {1000 + node: {f"link{node}", f"private{node}"} for node in range(201)}
    memberships, adjacency = build_graph(spark, chain | leaf_nodes)
    iteration_spy = Mock(wraps=graph._advanced)
    monkeypatch.setattr(graph, "_advanced", iteration_spy)
    actual = to_sorted_tuples(
        find_nearest_sources(memberships, spark.range(1000, 1001).toDF("node"))
    )
    assert actual == brute_force.nearest(adjacency, [1000])
    assert iteration_spy.call_count < 12


@pytest.mark.parametrize("crowded_above", [2, 1000])
def test_near_matches_equal_brute_force_pairs(spark, crowded_above):
    rng = Random(3)
    short_texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("a🌊", repeat=length)
    ]
    shared_prefix_texts = [
        "travel agency " + "".join(rng.choices("abc", k=rng.randint(3, 6)))
        for _ in range(80)
    ]
    long_text = "".join(rng.choices("abcdef", k=400))
    long_texts = [
        long_text,
        "x" + long_text[:-1],
        long_text[:200] + long_text[202:],
        "xyz" + long_text[3:],
    ]
    groups = [short_texts, shared_prefix_texts, long_texts, ["a🌊a"]]
    texts = [(group, text) for group, members in enumerate(groups) for text in members]
    matches_df = find_near_matches(
        spark.createDataFrame(texts, "group int, text string"), crowded_above
    )
    assert to_sorted_tuples(matches_df) == brute_force.find_near_pairs(texts)


@pytest.mark.parametrize("step", [1, 50])
def test_splitting_long_repetitive_texts_is_bounded(spark, monkeypatch, step):
    texts = ["a" * (n * step) + "b" + "a" * (999 - n * step) for n in range(20)]
    original_store, row_counts = Workspace.store, []

    def store_and_count(workspace, df, purpose):
        stored_df = original_store(workspace, df, purpose)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_count)
    matches_df = find_near_matches(
        spark.createDataFrame([(0, text) for text in texts], "group int, text string")
    )
    assert to_sorted_tuples(matches_df) == [
        (0, *pair, 2) for pair in combinations(sorted(texts), 2)
    ]
    assert sum(row_counts) < 1000


def test_overlaps_are_counted_once_and_exclude_adjacent_ranges(spark):
    rng = Random(4)
    starts = (
        date(1969, 11, 1) + timedelta(days=rng.randrange(120)) for _ in range(200)
    )
    ranges = [
        (
            rng.choice([0] * 10 + list(range(40))),
            member,
            start,
            start + timedelta(days=rng.choice([1, 2, 7, 8, 999])),
        )
        for member, start in enumerate(starts)
    ]
    expected = []
    for group, member, start, end in ranges:
        if overlapping := [
            m
            for g, m, s, e in ranges
            if g == group and m != member and s < end and start < e
        ]:
            expected.append((group, member, len(overlapping), min(overlapping)))
    overlaps_df = find_overlapping_ranges(
        spark.createDataFrame(
            ranges, "group int, member int, start_date date, end_date date"
        )
    )
    assert to_sorted_tuples(overlaps_df) == sorted(expected)
