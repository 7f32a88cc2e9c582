"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

    python corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the input directory. All stages but the
last return only the `documents` columns; extra columns are dropped. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gangway.llm import encoding, jaccard, queries, substrings, toxicity
from gangway.session import get_session
from gangway.sources.folders import materialize, workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_REPEAT_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the stored labels. Null text is treated as empty."""
    scored_df = toxicity.score_toxicity(
        docs.select(COLUMNS), queries.train_toxicity_classifier(docs, sf_dir)
    )
    return scored_df.where(col("score") < toxicity.TOXICITY_THRESHOLD).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Clusters are linked transitively, at 80% Jaccard similarity of five-word shingles. Documents with no
    words never match and are kept. Duplicate rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least 50 words, and drop documents that this leaves with no words.

    All other documents, including null and empty ones, are unchanged.
    """
    cleaned_df = substrings.remove_repeats(
        docs.select(COLUMNS), MIN_REPEAT_WORDS
    ).where("n_removed = 0 OR n_removed < n_words")
    return cleaned_df.withColumn(
        "n_chars", expr("IF(n_removed = 0, n_chars, length(text))")
    ).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights by dropping whole documents or repeating them up to three times.

    Repeated documents keep their id. Documents with no words contribute nothing to the mix and are dropped.
    """
    return queries.mixed_documents(docs.select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids and flag whether they round-trip. Null text produces no tokens."""
    docs = docs.select(COLUMNS)
    vocabulary = queries.read_vocabulary()
    decoded_df = encoding.decode(
        encoding.encode(docs, encoding.compile_lexicon(docs, vocabulary)), vocabulary
    )
    check_exprs = [
        "size(token_ids) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trip",
    ]
    return decoded_df.selectExpr("doc_id", "lang", "source", "token_ids", *check_exprs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as staging:
        for name, stage in cleaning_stages:
            docs = staging.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(get_session(), args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
