"""Topic classification for contact messages, trained on messages labelled by staff.

Uses naive Bayes with the full vocabulary's counts stored in a table, so even rare terms can determine the topic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnotnull,
    log,
    min_by,
    struct,
)

from gangway.functions.text import extract_words
from gangway.primitives.joins import lookup_join
from gangway.sources.folders import materialize, materialize_with_count

# Sentinel term added to every message. Its counts give the class priors and make every topic a candidate.
_PRIOR_TERM = ""


def _extract_terms(messages: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per message and distinct term (unigram, bigram or `_PRIOR_TERM`)."""
    bigrams_sql = "zip_with(words, slice(words, 2, size(words)), (word, next) -> concat_ws(' ', word, next))"
    terms = expr(
        f"array_distinct(concat(array('{_PRIOR_TERM}'), words, {bigrams_sql}))"
    )
    return messages.select(*keep_cols, extract_words("message").alias("words")).select(
        *keep_cols, explode(terms).alias("term")
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log as a decimal, so sums do not depend on summation order."""
    return log(value).cast("decimal(12,9)")


def _compute_term_weights(term_counts: DataFrame) -> DataFrame:
    """Collect the `topics` each term occurs in, each with its log `weight` relative to an unseen term."""
    weight = _fixed_point_log(
        col("count") + (col("term") != _PRIOR_TERM).cast("int")
    ).alias("weight")
    return term_counts.groupBy("term").agg(
        collect_list(struct(col("topic").alias("candidate"), weight)).alias("topics")
    )


def route_messages(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict topics for messages at or after `cutoff`, training on earlier labelled ones. Ties break by topic name."""
    training_df = messages.where((col("ts") < cutoff) & isnotnull("topic"))
    term_counts = materialize(
        _extract_terms(training_df, "topic").groupBy("term", "topic").count(),
        "term-counts",
    )
    term_weights, vocab_size = materialize_with_count(
        _compute_term_weights(term_counts), "evidence"
    )
    log_normalizer = _fixed_point_log(F.sum("count") + vocab_size).alias(
        "cost_per_term"
    )
    topic_normalizers = term_counts.groupBy(col("topic").alias("candidate")).agg(
        log_normalizer
    )

    scoring_df = messages.where(col("ts") >= cutoff)
    if not vocab_size:
        return scoring_df.selectExpr(
            "message_id", "topic", "string(NULL) AS predicted_topic"
        )
    matched_terms = lookup_join(
        _extract_terms(scoring_df, "message_id", "topic"), term_weights, "term", "inner"
    )
    scores = (
        matched_terms.selectExpr(
            "*", "count(*) OVER (PARTITION BY message_id) AS known_terms"
        )
        .select("message_id", "topic", "known_terms", inline("topics"))
        .groupBy("message_id", "topic", "known_terms", "candidate")
        .agg(F.sum("weight").alias("weight"))
    )
    best_topic = min_by(
        "candidate", expr("struct(known_terms * cost_per_term - weight, candidate)")
    )
    return (
        lookup_join(scores, topic_normalizers, "candidate")
        .groupBy("message_id", "topic")
        .agg(best_topic.alias("predicted_topic"))
    )
