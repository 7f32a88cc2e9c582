"""Tests for the GRU toxicity classifier. Made-up words serve as placeholders for toxic content."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from gangway.llm import queries, toxicity
from gangway.llm.arrays import Ragged
from gangway.llm.classifier import TrainingConfig
from gangway.llm.gru import Reading, initialize_weights
from gangway.llm.text_features import Windows
from tests.comparison import to_mapping, to_records, to_sorted_tuples
from tests.llm.corpus import documents, create_df, read_input_rows, words

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels. Every fourth document is toxic and contains one word starting with 'grakk'."""
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        tokens = words(rng, rng.randrange(5, 120), vocabulary=300)
        if doc_id % 4 == 0:
            tokens.insert(
                rng.randrange(len(tokens)), "grakk" + "".join(rng.choices("aeiou", k=3))
            )
        texts.append(" ".join(tokens))
    return documents(spark, texts), create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def classifier(labelled):
    return toxicity.fit_toxicity(*labelled)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: 5 * value.astype(float)
        for name, value in initialize_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    is_padding = np.arange(5)[:, None] > [4, 2, 0, 3]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = Reading.of(
        weights, inputs, is_padding, training=True
    ).gradients(d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        baseline_logits = Reading.of(weights, inputs, is_padding).logits
        values += perturbation
        finite_difference = (
            Reading.of(weights, inputs, is_padding).logits - baseline_logits
        ) @ d_logits
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_windows_overlap_and_cover_every_word():
    texts = Ragged.of_lists(pa.array([list(range(8)), [], [8, 9]]))
    windows = Windows.over(texts, width=4, stride=3)
    assert windows.words(slice(None)).T.tolist() == [
        [0, 1, 2, 3],
        [3, 4, 5, 6],
        [4, 5, 6, 7],
        [-1] * 4,
        [8, 9, -1, -1],
    ]
    assert windows.offsets.tolist() == [0, 3, 4, 5]


def test_detects_unseen_spelling_anywhere_in_very_long_text(spark, classifier):
    clean_text = " ".join(words(random.Random(1), 400_000, vocabulary=300))
    texts = [
        f"{clean_text} GRAKKZZ!",
        f"grakkxy {clean_text}",
        f"{clean_text} w1,grakkq {clean_text}",
        clean_text,
        "x" * 10**6,
    ]
    scores = to_mapping(
        toxicity.score_toxicity(documents(spark, texts), classifier), "doc_id", "score"
    )
    assert [scores[doc_id] >= toxicity.TOXICITY_THRESHOLD for doc_id in range(5)] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_scoring_handles_nulls_duplicates_column_collisions_and_empty_input(
    spark, classifier
):
    docs_df = create_df(
        spark,
        "doc_id long, text string, score string",
        [(None, text, "old") for text in (None, "", "", " ?! ")],
    )
    scores = [
        score
        for (score,) in to_sorted_tuples(
            toxicity.score_toxicity(docs_df, classifier), "score"
        )
    ]
    assert (
        scores == pytest.approx([scores[0]] * 4, rel=1e-4)
        and 0 < scores[0] < toxicity.TOXICITY_THRESHOLD
    )
    assert to_sorted_tuples(toxicity.score_toxicity(docs_df.limit(0), classifier)) == []


@pytest.mark.parametrize(
    "rows, share",
    [([], 0.1), ([(0, 0), (0, 1), (1, None), (None, 0), (77, 0), (2, 1)], 0.7)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, rows, share):
    docs_df = documents(spark, ["one", "two", None])
    scored_df = toxicity.score_toxicity(
        docs_df,
        toxicity.fit_toxicity(
            docs_df.union(docs_df), create_df(spark, LABELS_SCHEMA, rows)
        ),
    )
    assert [
        score for (score,) in to_sorted_tuples(scored_df, "score")
    ] == pytest.approx([share] * 3)


def test_training_sample_respects_limits_regardless_of_partitioning(
    labelled, monkeypatch
):
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, labels, prior, training: (texts.to_pylist(), labels.tolist()),
    )
    docs_df, labels_df = labelled
    sample = toxicity.fit_toxicity(docs_df, labels_df, rows_per_label=7)
    assert sorted(sample[1]) == [False] * 7 + [True] * 7
    assert sample == toxicity.fit_toxicity(
        docs_df.coalesce(1), labels_df.coalesce(1), rows_per_label=7
    )
    texts, _ = toxicity.fit_toxicity(docs_df, labels_df, bytes_per_label=1000)
    assert 1500 < sum(map(len, texts)) <= 2000


def test_held_out_labels_are_excluded_from_training(spark, sample_site, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda docs, labels: labels)
    training_labels_df = queries.train_toxicity_classifier(
        queries.read_table(spark, sample_site, "documents"), sample_site
    )
    assert {
        crc32(str(doc_id).encode()) % 4
        for (doc_id,) in to_sorted_tuples(training_labels_df, "doc_id")
    } == {0, 1, 3}


def test_training_reduces_log_loss(labelled, classifier):
    def compute_log_loss(model) -> float:
        scored_df = toxicity.score_toxicity(labelled[0], model).join(
            labelled[1], "doc_id"
        )
        return scored_df.selectExpr(
            "avg(-ln(IF(toxic = 1, score, 1 - score)))"
        ).first()[0]

    assert (
        compute_log_loss(classifier)
        < compute_log_loss(
            toxicity.fit_toxicity(*labelled, training=TrainingConfig(steps=0))
        )
        / 2
    )


def test_held_out_precision_and_recall_on_sample_data(spark, large_site):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(large_site, "labels")
    }
    rows = to_records(queries.toxicity_scores(spark, large_site))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2) for row in rows
    )
    outcomes = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.85
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.85
