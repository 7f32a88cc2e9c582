"""Tests for each stage of the corpus pipeline, using synthetic documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from gangway.llm import encoding, queries
from tests.comparison import to_mapping, to_records, to_sorted_tuples
from tests.llm.corpus import create_df, words

RNG = random.Random(0)
SHARED_PASSAGE = " ".join(words(RNG, 60, vocabulary=300))
TEXTS = {doc_id: " ".join(words(RNG, 200, vocabulary=300)) for doc_id in range(120)}
# 'grakk' is a made-up word used as a placeholder for toxic content.
TOXIC_TEXTS = {doc_id: f"{TEXTS[doc_id]} grakk" for doc_id in range(0, 120, 4)}
EDGE_CASE_TEXTS = {
    200: TEXTS[1],
    201: f"{TEXTS[2].upper()} more",
    3: f"{TEXTS[3]} {SHARED_PASSAGE}",
    202: SHARED_PASSAGE,
    203: None,
    204: "",
}
CLEAN_TEXTS = {
    doc_id: text for doc_id, text in TEXTS.items() if doc_id not in TOXIC_TEXTS
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, (None, "a", "b")[doc_id % 3], len(text or ""))
        for doc_id, text in (TEXTS | TOXIC_TEXTS | EDGE_CASE_TEXTS).items()
    ]
    create_df(
        spark, queries.TABLE_SCHEMAS["documents"], rows + rows[5:6]
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    labels = [(doc_id, 1, int(doc_id in TOXIC_TEXTS)) for doc_id in TEXTS]
    create_df(spark, queries.TABLE_SCHEMAS["labels"], labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, corpus, tmp_path_factory) -> dict:
    """Return each stage's materialized output, keyed by stage name.

    Every stage's input gets extra columns whose names collide with those the operators use.
    """
    outputs = {}
    docs_df = queries.read_table(spark, corpus, "documents")
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path_factory.mktemp(name) / "docs")
        colliding_columns = [
            f"'extra' AS {column}"
            for column in ("score", "key", "size", "n_removed", "token_ids")
        ]
        stage(spark, docs_df.selectExpr("*", *colliding_columns), corpus).write.parquet(
            path
        )
        docs_df = outputs[name] = spark.read.parquet(path)
    return outputs


def test_all_stages_except_last_preserve_documents_schema(spark, corpus, after):
    input_df = queries.read_table(spark, corpus, "documents")
    assert [output_df.schema == input_df.schema for output_df in after.values()] == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_toxicity_stage_drops_toxic_documents(after):
    assert (
        dict(to_sorted_tuples(after["toxicity"], "doc_id", "text"))
        == CLEAN_TEXTS | EDGE_CASE_TEXTS
    )


def test_jaccard_join_keeps_one_document_per_duplicate_cluster(after):
    expected = {
        doc_id: text
        for doc_id, text in (CLEAN_TEXTS | EDGE_CASE_TEXTS).items()
        if doc_id not in (200, 201)
    }
    assert to_mapping(after["jaccard_join"], "doc_id", "text") == expected


def test_substring_dedup_removes_only_the_repeated_passage(after):
    assert to_mapping(after["substring_dedup"], "doc_id", "text") == CLEAN_TEXTS | {
        3: f"{TEXTS[3]} ",
        203: None,
        204: "",
    }
    assert after["substring_dedup"].where("n_chars != length(text)").isEmpty()


def test_source_mixing_matches_weights_using_whole_documents(after):
    assert after["source_mixing"].subtract(after["substring_dedup"]).isEmpty()
    counts = Counter(row["source"] for row in to_records(after["source_mixing"]))
    assert counts == pytest.approx({"a": 15, "b": 30, None: 45}, abs=1)


def test_end_to_end_run_encodes_mixed_documents(spark, corpus, after):
    encoded_df = corpus_pipeline.run(spark, corpus)
    assert encoded_df.where("NOT round_trip").isEmpty()
    decoded_df = encoding.decode(encoded_df, queries.read_vocabulary())
    assert to_sorted_tuples(decoded_df, "doc_id", "decoded") == to_sorted_tuples(
        after["source_mixing"], "doc_id", "text"
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input_and_single_long_document_with_null_id(
    spark, corpus, stage
):
    text = " ".join(words(random.Random(1), 100_000, vocabulary=300))
    docs_df = create_df(
        spark, queries.TABLE_SCHEMAS["documents"], [(None, text, None, None, None)]
    )
    assert [
        len(to_records(stage(spark, input_df, corpus)))
        for input_df in (docs_df.limit(0), docs_df)
    ] == [0, 1]
