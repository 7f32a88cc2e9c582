"""Tests that shards are balanced with contiguous slots, and that label propagation reduces the edge cut."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from gangway.llm import queries
from gangway.llm.sharding import assign_shards, build_group_links
from tests.comparison import to_records, to_sorted_tuples
from tests.llm.corpus import create_df, read_input_rows

DOCS = "doc_id long, size long"
LINKS = "a long, b long"


def assert_shards_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    target_size = sum(row["size"] for row in rows) / num_shards
    max_doc_size = max(row["size"] for row in rows)
    assert {row["shard"] for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row["size"] for row in shard_rows) == pytest.approx(
            target_size, abs=max_doc_size
        )


def test_label_propagation_reduces_edge_cut_of_initial_assignment(spark):
    rng = random.Random(0)
    docs_df = create_df(
        spark, DOCS, [(doc_id, rng.randrange(50, 150)) for doc_id in range(600)]
    )
    edges = [
        (doc_id, doc_id // 6 * 6 + rng.randrange(doc_id % 6))
        for doc_id in range(600)
        if doc_id % 6
        for _ in range(2)
    ]

    def count_cut_edges(passes: int) -> int:
        rows = to_records(
            assign_shards(docs_df, create_df(spark, LINKS, edges), 4, passes=passes)
        )
        assert_shards_balanced_and_contiguous(rows, 4)
        shard_by_doc_id = {row["doc_id"]: row["shard"] for row in rows}
        return sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges)

    assert count_cut_edges(passes=5) < count_cut_edges(passes=0) / 3


def test_skewed_group_fills_a_shard_without_exceeding_capacity(spark):
    docs_df = create_df(
        spark,
        f"{DOCS}, text string",
        [(doc_id, 10, "hot" if doc_id % 3 == 0 else None) for doc_id in range(900)],
    )
    rows = to_records(
        assign_shards(docs_df, build_group_links(docs_df, "text"), 6, passes=3)
    )
    assert_shards_balanced_and_contiguous(rows, 6)
    assert max(Counter(row["shard"] for row in rows if row["text"]).values()) >= 145


def test_handles_nulls_duplicates_dangling_edges_column_collisions_and_empty_input(
    spark,
):
    rows = [
        (None, 5),
        (None, 5),
        (1, 5),
        (1, 5),
        (1, 6),
        (2, None),
        (3, -1),
        (4, 10**12),
        (5, 5),
    ]
    docs_df = create_df(
        spark,
        f"{DOCS}, shard string, offset int, row int",
        [(*row, "old", 1, 2) for row in rows],
    )
    edges_df = create_df(
        spark, LINKS, [(2, 3), (3, 2), (2, 2), (None, 5), (5, 99), (1, 5)]
    )
    sharded_df = assign_shards(docs_df, edges_df, 3)
    assert sharded_df.columns == ["doc_id", "size", "offset", "row", "shard", "slot"]
    assert to_sorted_tuples(sharded_df, "doc_id", "size") == [
        (doc_id, max(size or 0, 0)) for doc_id, size in rows
    ]
    assert_shards_balanced_and_contiguous(to_records(sharded_df), 3)
    assert to_sorted_tuples(
        assign_shards(docs_df.coalesce(1), edges_df, 3)
    ) == to_sorted_tuples(sharded_df)
    assert to_sorted_tuples(assign_shards(docs_df.limit(0), edges_df, 3)) == []


def test_shard_layout_is_balanced_and_colocates_duplicates_on_sample_data(
    spark, sample_site
):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_input_rows(sample_site, "documents")
    }
    rows = to_records(queries.shard_layout(spark, sample_site))
    shards_by_text = defaultdict(set)
    assert_shards_balanced_and_contiguous(rows, 24)
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (len(text) + 8, crc32(text))
        shards_by_text[text].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())
