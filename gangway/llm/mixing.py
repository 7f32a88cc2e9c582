"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

Everything is implemented with DataFrame operations. Only the sources table, which has one row per
caller-supplied weight, is ever processed in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gangway.llm.offsets import add_cumulative_offsets
from gangway.sources.folders import materialize


@dataclass(frozen=True)
class Mix:
    """The result of mixing, from per-source targets down to the token spans in each shard.

    - `sources`: `source`, `weight`, `source_size`, `target`
    - `quotas`: `shard`, `source`, and the number of `blocks` allocated, starting at `first_block`
    - `documents`: `doc_id`, `source`, `size`, `source_size`, `target`, and the tokens `taken`, including repeats
    - `spans`: `shard`, `source`, `block`, `doc_id`, zero-based `epoch`, and the token range from `start` to `end`
    """

    sources: DataFrame
    quotas: DataFrame
    documents: DataFrame
    spans: DataFrame


def _join_on_source(
    left: DataFrame, right: DataFrame, *extra_keys: str, how: str = "inner"
) -> DataFrame:
    """Join on `source` with null-safe equality, and on any additional join keys."""
    null_safe_key = struct("source")
    right = right.withColumn("_source", null_safe_key).drop("source")
    return (
        left.withColumn("_source", null_safe_key)
        .join(right, ["_source", *extra_keys], how)
        .drop("_source")
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target`: its share of `budget` by `weight`, capped at `max_epochs` times its size.

    The shortfall of capped sources is redistributed among the others (water-filling). With sources
    sorted by size per unit of weight, treating each prefix as capped gives a candidate rate per unit of
    weight for the rest; the true rate is the maximum. If all sources are capped, the targets sum to
    less than the budget.
    """
    cap = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    scarcity_window = Window.orderBy(try_divide("source_size", "weight"), "source")
    capped_tokens = coalesce(
        F.sum(cap).over(scarcity_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    remaining_weight = F.sum("weight").over(
        scarcity_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    with_rates = sources.withColumn(
        "rate", try_divide(lit(float(budget)) - capped_tokens, remaining_weight)
    )
    max_rate = coalesce(F.max("rate").over(Window.partitionBy()), lit(0))
    return with_rates.withColumn(
        "target", least(cap.cast("double"), col("weight") * max_rate)
    ).drop("rate")


def apportion_blocks(
    sources: DataFrame, total_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate `total_blocks` one at a time to the source with the highest `target / (2 * allocated + 1)`.

    Shards are filled in that order, so every shard and every prefix of shards is mixed proportionally.
    The cumulative allocation after each shard is computed independently of earlier shards: rounding the
    shares of a slightly smaller total gives a lower bound, rounding those of a slightly larger total
    gives an upper bound, and only the few quotients between the two need to be ranked.
    """
    sources = sources.where("target > 0")
    source_count, total_target = sources.agg(count("*"), F.sum("target")).first()
    shard_count = -(-total_blocks // blocks_per_shard)

    def rounded_share(block_count: Column) -> Column:
        return floor(
            col("target") / lit(total_target) * greatest(block_count, lit(0)) + 0.5
        )

    cumulative_blocks = least((col("shard") + 1) * blocks_per_shard, lit(total_blocks))
    candidates = (
        sources.select(
            "source",
            "target",
            explode(sequence(lit(0), lit(shard_count))).alias("shard"),
        )
        .where(col("shard") < shard_count)
        .withColumn("shard", col("shard").cast("long"))
        .repartition("shard")
        .withColumn("certain", rounded_share(cumulative_blocks - source_count))
        .withColumn(
            "open",
            cumulative_blocks - F.sum("certain").over(Window.partitionBy("shard")),
        )
        .withColumn(
            "held",
            explode(
                sequence("certain", rounded_share(cumulative_blocks + source_count))
            ),
        )
    )
    quotient_window = Window.partitionBy("shard").orderBy(
        expr("target / (2 * held + 1)").desc(), asc_nulls_last("source")
    )
    cumulative_quotas = (
        candidates.withColumn("wins", row_number().over(quotient_window) <= col("open"))
        .groupBy("shard", "source")
        .agg((F.min("certain") + count_if("wins")).alias("so_far"))
    )
    first_block = lag("so_far", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    quotas = cumulative_quotas.select(
        "shard", "source", first_block.alias("first_block"), "so_far"
    )
    return quotas.selectExpr(
        "shard", "source", "first_block", "so_far - first_block AS blocks"
    ).where("blocks > 0")


def _split_into_block_spans(
    docs_with_offsets: DataFrame, quotas: DataFrame, block_size: int
) -> DataFrame:
    """Split each document's sampled tokens at block boundaries, and look up each block's shard."""
    block_shards = quotas.repartition("shard", "source").selectExpr(
        "shard",
        "source",
        "explode(sequence(first_block, first_block + blocks - 1)) AS block",
    )
    spans = (
        docs_with_offsets.where("taken > 0")
        .withColumn("epoch", expr("explode(sequence(0, (taken - 1) DIV size))"))
        .selectExpr(
            "*",
            "epoch * source_size + offset AS begin",
            "least(size, taken - epoch * size) AS length",
        )
        .withColumn(
            "block",
            expr(
                f"explode(sequence(begin DIV {block_size}, (begin + length - 1) DIV {block_size}))"
            ),
        )
    )
    return _join_on_source(spans, block_shards, "block").selectExpr(
        "shard",
        "source",
        "block",
        "doc_id",
        "epoch",
        f"greatest(block * {block_size} - begin, 0) AS start",
        f"least((block + 1) * {block_size} - begin, length) AS end",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 128,
    blocks_per_shard: int = 65_536,
    seed: int = 0,
) -> Mix:
    """Sample `budget_share` of all tokens in `docs` (`doc_id`, `source`, `size`) by `weights` (`source`, `weight`).

    Each source's documents are shuffled by `seed` into a token sequence, which is repeated up to
    `max_epochs` times and split into blocks of `block_size`. Every shard is allocated a whole number of
    blocks per source (see `apportion_blocks`) and takes the next blocks of that sequence. As a result,
    each source is within about one block of its target, no document repeats until all others in its
    source have been used, and only the last document sampled from a source is truncated. The result is
    deterministic for a given input and seed.

    A null source is treated like any other, and quotient ties are broken by source name, nulls last.
    Sources without a positive weight contribute nothing, and multiple weights for a source are summed.
    A null or negative size counts as 0. Every row is a separate document, even if its id is null or
    duplicated. Other columns are ignored, and empty input gives an empty mix.
    """
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    # Count and then number duplicate rows so that each gets a distinct, deterministic position.
    doc_sizes = docs.groupBy("doc_id", "source", size).agg(count("*").alias("copies"))
    doc_sizes = materialize(doc_sizes, "sizes").withColumn(
        "copy", expr("explode(sequence(1, copies))")
    )

    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = _join_on_source(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        how="left",
    )
    budget = budget_share * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
    unweighted = sources.where("weight IS NULL").withColumns(
        {"weight": lit(0.0), "target": lit(0.0)}
    )
    weighted = compute_source_targets(
        sources.where("weight IS NOT NULL"), budget, max_epochs
    )
    sources = materialize(weighted.unionByName(unweighted), "sources")

    total_blocks = round((sources.agg(F.sum("target")).first()[0] or 0) / block_size)
    quotas = materialize(
        apportion_blocks(sources, total_blocks, blocks_per_shard), "quotas"
    )
    allocations = quotas.groupBy("source").agg(
        (F.sum("blocks") * block_size).alias("granted")
    )
    sampled_tokens = least(coalesce("granted", lit(0)), col("source_size") * max_epochs)
    source_totals = _join_on_source(sources, allocations, how="left").withColumn(
        "drawn", sampled_tokens
    )

    order_hash = xxhash64(lit(seed), "doc_id", "size", "copy")
    docs_with_offsets = _join_on_source(
        add_cumulative_offsets(
            doc_sizes, ["source"], order_hash, ties=["doc_id", "size", "copy"]
        ),
        source_totals,
    )
    taken_sql = "drawn DIV source_size * size + least(size, greatest(drawn % source_size - offset, 0))"
    docs_with_offsets = docs_with_offsets.withColumn(
        "taken", expr(f"IF(size = 0, 0, {taken_sql})")
    )
    documents = docs_with_offsets.select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )
    return Mix(
        sources,
        quotas,
        documents,
        _split_into_block_spans(docs_with_offsets, quotas, block_size),
    )
