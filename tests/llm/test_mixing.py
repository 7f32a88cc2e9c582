"""Tests for source mixing: target sizes, Sainte-Laguë quotas and block sampling."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from gangway.llm import queries
from gangway.llm.mixing import apportion_blocks, mix_sources, compute_source_targets
from gangway.session import overriding
from tests.comparison import to_mapping, to_records, to_sorted_tuples
from tests.llm.corpus import create_df, read_input_rows

DOCS = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def allocate_quotas_sequentially(
    targets: dict[str, int], num_blocks: int, blocks_per_shard: int
) -> list[tuple]:
    allocated, quotas = Counter(), Counter()
    for block in range(num_blocks):
        next_source = min(
            targets,
            key=lambda source: (
                -Fraction(targets[source], 2 * allocated[source] + 1),
                source,
            ),
        )
        allocated[next_source] += 1
        quotas[block // blocks_per_shard, next_source] += 1
    return sorted((*key, count) for key, count in quotas.items())


@pytest.mark.parametrize(
    "votes", [[53, 24, 23], [5, 5, 15, 1, 1], [1000, *[7] * 12, 1]]
)
def test_quotas_match_sequential_allocation(spark, votes):
    targets = {f"s{i:02}": count for i, count in enumerate(votes)}
    sources_df = create_df(
        spark,
        "source string, target double",
        [(name, float(count)) for name, count in targets.items()],
    )
    assert to_sorted_tuples(
        apportion_blocks(sources_df, 200, 7), "shard", "source", "blocks"
    ) == allocate_quotas_sequentially(targets, 200, 7)


def test_shortfall_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sources_df = create_df(
        spark,
        f"{WEIGHTS}, source_size long",
        [("a", 2.0, 10), ("b", 1.0, 90), ("c", 1.0, 900)],
    )
    assert to_mapping(
        compute_source_targets(sources_df, 1000, 3), "source", "target"
    ) == {"a": 30, "b": 270, "c": 700}
    assert to_mapping(
        compute_source_targets(sources_df, 9000, 3), "source", "target"
    ) == {"a": 30, "b": 270, "c": 2700}


def test_mix_fills_shard_quotas_with_full_blocks_and_is_deterministic(spark):
    rng = random.Random(0)
    docs_df = create_df(
        spark,
        DOCS,
        [(n, rng.choice("aaaaaaaaaabbbbc"), rng.randrange(60)) for n in range(600)],
    )
    weights_df = create_df(spark, WEIGHTS, [("a", 1.0), ("b", 2.0), ("c", 3.0)])
    mix = mix_sources(docs_df, weights_df, block_size=16, blocks_per_shard=100)

    sampled_by_doc = Counter()
    block_sizes = Counter()
    block_counts = Counter()
    for span in to_records(mix.spans):
        sampled_by_doc[span["doc_id"]] += span["end"] - span["start"]
        block_sizes[span["shard"], span["source"], span["block"]] += (
            span["end"] - span["start"]
        )
    block_counts.update(block[:2] for block in block_sizes)
    assert sampled_by_doc == to_mapping(
        mix.documents.where("taken > 0"), "doc_id", "taken"
    )
    assert sorted(
        (*key, count) for key, count in block_counts.items()
    ) == to_sorted_tuples(mix.quotas, "shard", "source", "blocks")
    assert [block[1] for block, size in block_sizes.items() if size != 16] == ["c"]
    assert all(
        abs(target - sampled_size) <= 16
        for target, sampled_size in to_sorted_tuples(
            mix.documents.groupBy("target").sum("taken")
        )
    )
    assert mix.documents.where("taken > 3 * size").isEmpty()

    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_rows = to_sorted_tuples(
            mix_sources(docs_df.coalesce(1), weights_df, block_size=16).documents
        )
    assert (
        to_sorted_tuples(mix.documents)
        == rerun_rows
        != to_sorted_tuples(
            mix_sources(docs_df, weights_df, block_size=16, seed=1).documents
        )
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (None, None, 4),
        (None, None, 4),
        (1, "a", None),
        (2, "a", -3),
        (3, "a", 4),
        (4, "unweighted", 12),
        (5, "empty", 0),
    ]
    docs_df = create_df(
        spark,
        f"{DOCS}, target int, offset int, weight int",
        [(*row, 1, 2, 3) for row in rows],
    )
    weights_df = create_df(
        spark,
        WEIGHTS,
        [
            (None, 1.0),
            (None, 1.0),
            ("a", 1.0),
            ("empty", 1.0),
            ("absent", 1.0),
            ("unweighted", None),
        ],
    )
    assert to_sorted_tuples(
        mix_sources(docs_df, weights_df, block_size=2).documents,
        "doc_id",
        "size",
        "target",
        "taken",
    ) == [
        *[(None, 4, 16, 8), (None, 4, 16, 8)],
        *[(1, 0, 8, 0), (2, 0, 8, 0), (3, 4, 8, 8), (4, 12, 0, 0), (5, 0, 0, 0)],
    ]
    for zero_size_df, expected_count in (
        (docs_df.limit(0), 0),
        (docs_df.where("size = 0"), 1),
    ):
        mix = mix_sources(zero_size_df, weights_df)
        assert (mix.documents.count(), to_sorted_tuples(mix.spans)) == (
            expected_count,
            [],
        )


def test_rows_differing_only_in_null_position_are_distinct_documents(spark):
    text = " ".join(["word"] * 384)
    rows = [(1, text, "a", None, None), (1, text, None, "a", None)]
    mixed_df = queries.mixed_documents(
        create_df(spark, queries.TABLE_SCHEMAS["documents"], rows)
    )
    assert to_sorted_tuples(mixed_df, "lang", "source") == [(None, "a"), ("a", None)]


def test_source_mix_meets_weighted_targets_on_sample_data(spark, sample_site):
    sizes = Counter()
    for doc in read_input_rows(sample_site, "documents"):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted(sizes))}
    totals = to_sorted_tuples(
        queries.source_mix(spark, sample_site)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    assert [row[:2] for row in totals] == sorted(sizes.items())
    for source, _, target, sampled_size in totals:
        assert target == pytest.approx(
            sizes.total() * weights[source] / sum(weights.values())
        )
        assert sampled_size == pytest.approx(target, rel=0.01)
