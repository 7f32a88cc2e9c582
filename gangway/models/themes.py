"""Unsupervised extraction of recurring themes from customer messages, with no preset number of themes.

A word is linked to a more frequent word that co-occurs nearby in at least half of its messages, as
'refused' is to 'card'. A theme is a connected component (a tree) of these links, so differently
worded sentences are grouped by the key word of their subject. Each sentence is assigned the theme
with the highest total word weight, and a message can have several themes.

Greetings and filler are detected as words that are common but rarely occur in a message's main
sentence, which is the one with the rarest words.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    log1p,
    min_by,
    nth_value,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    trunc,
)

from gangway.functions.clock import utc_day
from gangway.functions.text import extract_words
from gangway.primitives.graph import assign_components
from gangway.primitives.joins import lookup_join
from gangway.sources.folders import Workspace, materialize, workspace

MIN_MESSAGES = 3
WORDS_PER_THEME = 6
# Fallback for messages that match no theme. Words never contain parentheses, so it cannot collide with one.
NO_THEME = "(other)"

_MIN_WORD_LETTERS = 3
_SENTENCE_END_PATTERN = r"[.!?;:,]++(?:\s|\z)|[\r\n\t]++"
# Shorter sentences are treated as greetings or names, unless the message has nothing else.
_MIN_SENTENCE_WORDS = 3
_COOCCURRENCE_WINDOW = 4
_MIN_ASSOCIATION_STRENGTH = 0.5
# A word is filler if at least _COMMON_SHARE of all messages contain it, and less than
# _MIN_MAIN_SHARE of those have it in their main sentence.
_COMMON_SHARE, _MIN_MAIN_SHARE = 0.05, 0.2

_MESSAGE_COLUMNS = ["message_id", "topic", "week"]


def _extract_word_occurrences(messages: DataFrame) -> DataFrame:
    """Tokenize messages into one row per `word` occurrence, excluding stop words.

    Each row has its `sentence` index, whether that sentence `is_full`, and the following words in `near`.
    """
    sentences = messages.select(
        *_MESSAGE_COLUMNS,
        posexplode(split("message", _SENTENCE_END_PATTERN)).alias("sentence", "text"),
    )
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True, locale="en_US"
    )
    next_words_expr = f"slice(words, place + 2, {_COOCCURRENCE_WINDOW})"
    occurrences_expr = f"inline(transform(words, (word, place) -> struct(word AS word, place AS place, {next_words_expr} AS near)))"
    return (
        remover.transform(
            sentences.withColumn("all_words", extract_words("text", _MIN_WORD_LETTERS))
        )
        .withColumn("is_full", size(extract_words("text")) >= _MIN_SENTENCE_WORDS)
        .selectExpr(*_MESSAGE_COLUMNS, "sentence", "is_full", occurrences_expr)
    )


def _filter_full_or_main_sentences(occurrences: DataFrame) -> DataFrame:
    """Keep the word occurrences in full or main sentences, and add `is_main`.

    Sentences are ranked by their second-rarest word, so a single rare word such as a name cannot
    determine the main sentence.
    """
    with_frequency = lookup_join(
        occurrences,
        occurrences.groupBy("word").agg(count_distinct("message_id").alias("messages")),
        "word",
    )
    sentence_window = Window.partitionBy("message_id", "sentence").orderBy("messages")
    second_rarest = nth_value("messages", 2).over(
        sentence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    rarity_window = Window.partitionBy("message_id").orderBy(
        desc("is_full"), asc_nulls_last("second_rarest")
    )
    return (
        with_frequency.repartition("message_id")
        .withColumn("second_rarest", second_rarest)
        .withColumn("is_main", F.rank().over(rarity_window) == 1)
        .where("is_full OR is_main")
        .select(*_MESSAGE_COLUMNS, "sentence", "is_main", "word", "place", "near")
    )


def _find_frequent_words(
    occurrences: DataFrame, message_count: int, min_messages: int
) -> DataFrame:
    """Return the words found in at least `min_messages` messages, with that count, mean `place` and `is_filler`."""
    per_message = occurrences.groupBy("word", "message_id").agg(
        expr("max(is_main) AS is_main"), F.min("place").alias("place")
    )
    words = per_message.groupBy("word").agg(
        count("*").alias("messages"),
        avg("place").alias("place"),
        expr("avg(int(is_main)) AS main"),
    )
    is_filler = (col("messages") >= _COMMON_SHARE * message_count) & (
        col("main") < _MIN_MAIN_SHARE
    )
    return words.where(col("messages") >= min_messages).select(
        "word", "messages", "place", is_filler.alias("is_filler")
    )


def _cluster_words(
    ws: Workspace, words: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Label each non-filler word with its connected component (`tree`) in the co-occurrence graph."""
    content_words = words.where("NOT is_filler").select("word", "messages")
    cooccurrences = (
        occurrences.select("message_id", "word", explode("near").alias("other"))
        .selectExpr("message_id", "stack(2, word, other, other, word) AS (word, head)")
        .groupBy("word", "head")
        .agg(count_distinct("message_id").alias("together"))
        .where("together > 1")
    )
    edges = (
        lookup_join(
            lookup_join(cooccurrences, content_words, "word", "inner"),
            content_words.toDF("head", "head_messages"),
            "head",
            "inner",
        )
        .where(col("together") >= _MIN_ASSOCIATION_STRENGTH * col("messages"))
        .where("head_messages > messages OR (head_messages = messages AND head < word)")
        .groupBy("word")
        .agg(expr("min_by(head, struct(-together, -head_messages, head)) AS head"))
    )
    memberships = ws.store(edges, "ties").selectExpr(
        "explode(array(word, head)) AS node", "head AS token"
    )
    components = assign_components(
        content_words.selectExpr("word AS node"), memberships
    ).selectExpr("node AS word", "first AS tree")
    return words.join(components, "word", "left")


def _match_messages_to_themes(
    occurrences: DataFrame, words: DataFrame, message_count: int
) -> DataFrame:
    """Return the distinct (`message_id`, `tree`) pairs, using the highest-weighted theme of each sentence.

    Non-main sentences are ignored if at least half of their frequent words are filler.
    """
    idf_weight = log1p(message_count / col("messages")).cast("decimal(12,9)")
    sentence_keys = ["message_id", "sentence", "is_main"]
    theme_scores = (
        lookup_join(occurrences, words, "word", "inner")
        .repartition("message_id")
        .groupBy(*sentence_keys, "tree")
        .agg(F.sum(idf_weight).alias("weight"), count("*").alias("words"))
    )
    sentence_themes = theme_scores.groupBy(sentence_keys).agg(
        expr("min_by(tree, IF(tree IS NULL, NULL, struct(-weight, tree))) AS tree"),
        expr("sum(IF(tree IS NULL, -words, words)) > 0 AS is_telling"),
    )
    return (
        sentence_themes.where("tree IS NOT NULL AND (is_main OR is_telling)")
        .select("message_id", "tree")
        .distinct()
    )


def _describe_themes(words: DataFrame) -> DataFrame:
    """Return each `tree` with its most frequent word as `theme` and its top words as `typical_words`."""
    rank = row_number().over(
        Window.partitionBy("tree").orderBy(desc("messages"), "place", "word")
    )
    top_words = (
        words.where("tree IS NOT NULL")
        .withColumn("rank", rank)
        .where(col("rank") <= WORDS_PER_THEME)
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("tree").agg(
        ranked_words[0].alias("theme"),
        array_join(ranked_words, ", ").alias("typical_words"),
    )


def _find_closest_topics(counts: DataFrame) -> DataFrame:
    """Return each theme's most common staff-assigned topic and its share of the theme's labelled messages."""
    return (
        counts.where(isnotnull("topic"))
        .groupBy("theme", "topic")
        .agg(F.sum("messages").alias("messages"))
        .groupBy("theme")
        .agg(
            min_by("topic", struct(-col("messages"), "topic")).alias("closest_topic"),
            (F.max("messages") / F.sum("messages")).alias("topic_share"),
        )
    )


def extract_message_themes(
    messages: DataFrame, min_messages: int = MIN_MESSAGES
) -> DataFrame:
    """Count `messages` per `theme` and `week`, for themes with at least `min_messages` messages overall.

    Each theme includes its `typical_words`, the `closest_topic` assigned by staff and its `topic_share`.
    A low share indicates a theme that the staff topics do not capture. Every message is counted:
    those that match no theme fall under `NO_THEME`.
    """
    week = trunc(utc_day("ts"), "week").alias("week")
    with workspace(messages.sparkSession, "themes") as ws:
        messages, message_count = ws.store_counted(
            messages.select("message_id", "topic", week, "message"), "messages"
        )
        occurrences = ws.store(
            _filter_full_or_main_sentences(
                ws.store(_extract_word_occurrences(messages), "all-uses")
            ),
            "uses",
        )
        words = ws.store(
            _find_frequent_words(occurrences, message_count, min_messages), "words"
        )
        words = ws.store(_cluster_words(ws, words, occurrences), "themed-words")

        theme_matches = ws.store(
            _match_messages_to_themes(occurrences, words, message_count), "raised"
        )
        recurring_themes = (
            theme_matches.groupBy("tree")
            .count()
            .where(col("count") >= min_messages)
            .join(_describe_themes(words), "tree")
        )
        themed_messages = messages.join(
            lookup_join(theme_matches, recurring_themes, "tree", "inner"),
            "message_id",
            "left",
        )
        counts = themed_messages.fillna(
            {"theme": NO_THEME, "typical_words": ""}
        ).groupBy("theme", "typical_words", "week", "topic")
        counts = materialize(counts.agg(count("*").alias("messages")), "theme-counts")
    weekly_counts = counts.groupBy("theme", "typical_words", "week").agg(
        F.sum("messages").alias("messages")
    )
    return weekly_counts.join(_find_closest_topics(counts), "theme", "left")
