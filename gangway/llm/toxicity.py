"""Document-level toxicity scoring with a recurrent network over word and character features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from gangway.llm.classifier import Classifier, TrainingConfig, train
from gangway.llm.workers import make_arrow_udf, sanitize_text
from gangway.sources.folders import Workspace, workspace

TOXICITY_THRESHOLD = 0.3

# Prior fraction of toxic documents, weighted as one label to smooth the observed rate.
_ASSUMED_SHARE = 0.1


def _labelled_ids(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each `doc_id` with both a document and a label, its `toxic` flag and a pseudorandom sort key, `draw`."""
    labels = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return labels.join(docs.select("doc_id").distinct(), "doc_id").withColumn(
        "draw", xxhash64("doc_id")
    )


def _sample_texts_by_label(
    ws: Workspace,
    docs: DataFrame,
    ids: DataFrame,
    label_counts: dict[bool, int],
    max_rows: int,
    size: int,
) -> pa.Table:
    """Sample full texts in `draw` order, up to `max_rows` rows and `size` bytes per label."""
    sampled_ids = ids.limit(0)
    for toxic, count in label_counts.items():
        # This pre-filter is only an optimization: it avoids sorting ids that will not make the limit.
        candidates = ids.where(
            (col("toxic") == toxic)
            & (col("draw") / 2.0**64 + 0.5 <= (2 * max_rows + 100) / count)
        )
        sampled_ids = sampled_ids.union(candidates.orderBy("draw").limit(max_rows))
    texts = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    texts = ws.store(
        texts.groupBy("toxic", "draw").agg(F.max(sanitize_text("text")).alias("text")),
        "texts",
    )

    text_sizes = texts.groupBy("toxic", xxhash64("text")).agg(
        F.min("draw").alias("draw"), F.max(octet_length("text")).alias("size")
    )
    remaining_bytes = dict.fromkeys(label_counts, size)
    selected_keys = []
    for text in sorted(text_sizes.collect(), key=lambda text: text.draw):
        if text.size <= remaining_bytes[text.toxic]:
            remaining_bytes[text.toxic] -= text.size
            selected_keys.append(f"{text.draw}L")
    return (
        texts.where(f"draw IN ({', '.join(selected_keys) or 'NULL'})")
        .toArrow()
        .sort_by("draw")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 3000,
    bytes_per_label: int = 10 * 2**20,
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train a classifier on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`).

    Training uses a stratified random sample of full texts, capped at `rows_per_label` rows and
    `bytes_per_label` total bytes per label. Features come from the text only. Training is deterministic.

    Null labels and null ids are ignored. An id with multiple labels is toxic if any of them is, and an id
    with multiple texts uses the lexicographically greatest. Exact duplicate texts count once, as do most
    near-duplicates. If either class has no texts, as with empty tables, every text gets the same score:
    approximately the fraction of toxic labels.
    """
    with workspace(docs.sparkSession, "toxicity") as ws:
        ids = ws.store(_labelled_ids(docs, labels), "ids")
        label_counts = dict(ids.groupBy("toxic").count().collect())
        sample = _sample_texts_by_label(
            ws, docs, ids, label_counts, rows_per_label, bytes_per_label
        )
    prior = (label_counts.get(True, 0) + _ASSUMED_SHARE) / (
        sum(label_counts.values()) + 1
    )
    return train(
        sample["text"].combine_chunks(),
        np.array(sample["toxic"].to_pylist(), bool),
        prior,
        training,
    )


def score_toxicity(
    docs: DataFrame, classifier: Classifier, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability that a text is toxic, without a shuffle.

    The score is the maximum over all sliding windows of the text, so a short toxic passage is not diluted
    by a long clean document. A null text is scored as an empty one. All rows, including duplicates, and
    all other columns are preserved; an existing `score` column is overwritten. The classifier is broadcast
    to the executors, and its size is independent of the corpus size.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)
    score_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_classifier.value.scores(texts)),
        "double",
    )
    return docs.withColumn("score", score_udf(sanitize_text(text)))
