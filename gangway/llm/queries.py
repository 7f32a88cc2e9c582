"""Queries over a directory of corpus tables. Each runs one operator with its production settings."""

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    row_number,
    sha2,
    size,
    struct,
    transform,
    trim,
    unhex,
    xxhash64,
)

from gangway.llm import (
    chat,
    encoding,
    exact_search,
    jaccard,
    mixing,
    neighbours,
    sharding,
    substrings,
    toxicity,
)
from gangway.llm.byte_bpe import Vocabulary
from gangway.llm.classifier import Classifier
from gangway.llm.token_counts import count_tokens
from gangway.sources.folders import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
NUM_SHARDS = 24
# Storage overhead per document in bytes, on top of its text.
RECORD_OVERHEAD = 8
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `<input_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_classifier(docs: DataFrame, input_dir: str) -> Classifier:
    """Train on the stored labels, excluding the 25% of documents held out for testing."""
    return toxicity.fit_toxicity(
        docs, read_table(docs.sparkSession, input_dir, "labels").where(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, input_dir, "documents")
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(docs, train_toxicity_classifier(docs, input_dir))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counted = count_tokens(
        read_table(spark, input_dir, "documents"), read_vocabulary(tokenizer_dir)
    )
    n_bytes = octet_length(_text_or_empty()).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def encoding_digests(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash its token ids and decoded text."""
    docs = read_table(spark, input_dir, "documents")
    vocabulary = read_vocabulary(tokenizer_dir)
    encoded = encoding.encode(docs, encoding.compile_lexicon(docs, vocabulary)).select(
        "doc_id", "token_ids"
    )
    return encoding.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.CHAT_ML
) -> DataFrame:
    """Format conversations, then hash the turns and the text included in the loss, as parsed back from the output.

    A digest needs its whole input at once, so each conversation is a single example regardless of length.
    """
    examples = chat.assemble_examples(
        chat.format_segments(turns, template), turns_per_example=None
    )
    loss_text = array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    parsed = examples.withColumns(
        {
            "turns": chat.parse_turns(col("text"), template),
            "learned": template.unescaped(loss_text),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        array_join("violations", ",").alias("violations"),
    )


def shard_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts where capacity allows."""
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (octet_length(_text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(_text_or_empty()).alias("text_crc32"),
        unhex(sha2(_text_or_empty(), 256)).alias("digest"),
    )
    docs = materialize(docs, "sizes")
    assigned = sharding.assign_shards(
        docs.drop("digest"), sharding.build_group_links(docs, "digest"), NUM_SHARDS
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def mix_by_rank(docs: DataFrame) -> mixing.Mix:
    """Mix documents by word count, assigning weights 1, 2, 3, 1, ... to the sources sorted by name."""
    word_counts = materialize(
        docs.select(
            "doc_id", "source", regexp_count("text", lit(WORD_PATTERN)).alias("size")
        ),
        "words",
    )
    rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return mixing.mix_sources(
        word_counts,
        word_counts.select("source")
        .distinct()
        .withColumn("weight", (rank - 1) % 3 + 1),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words the production mix samples from each document."""
    mix = mix_by_rank(read_table(spark, input_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Repeat each row as often as the production mix samples it. A partial copy counts if at least half is sampled."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    content_hash = xxhash64("*", *map(isnull, docs.columns)).alias("content")
    keyed = docs.select(
        struct("doc_id", content_hash).alias("doc_id"), struct("*").alias("row")
    )
    sampled = mix_by_rank(
        keyed.select("doc_id", "row.source", "row.text")
    ).documents.where("taken > 0")
    repeat_counts = sampled.groupBy("doc_id").agg(
        F.sum(expr("(2 * taken + size) DIV (2 * size)")).alias("times")
    )
    selected = keyed.dropDuplicates(["doc_id"]).join(
        repeat_counts.where("times > 0"), "doc_id"
    )
    return selected.select("row", expr("explode(sequence(1, times))")).select("row.*")


def repeat_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 35 words, and hash each document's remaining words."""
    cleaned = substrings.remove_repeats(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), window=35
    )
    # Skip single spaces: they are already normalized, and matching them would dominate the runtime.
    normalized_text = trim(
        regexp_replace(_text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transitively cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    settings = jaccard.JoinSettings(words=3, threshold=Fraction(90, 100))
    return jaccard.cluster_near_duplicates(
        read_table(spark, input_dir, "documents"), settings
    )


def exact_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every 100th vector by inner product, quantizing vectors to steps of 1/1024."""
    quantized = exact_search.quantize(
        read_table(spark, input_dir, "embeddings"), scale=1024
    )
    return exact_search.top_k(quantized, quantized.where("vec_id % 100 = 0"), k=10)


def approximate_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours of every 20th vector by inner product, using the index."""
    vectors = read_table(spark, input_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20
    )
