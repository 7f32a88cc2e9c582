"""Word shingle sets, and a cheap bound that rules out most of them as near-duplicate candidates."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from gangway.llm.arrays import (
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from gangway.llm.words import Words
from gangway.llm.workers import (
    make_arrow_udf,
    prepare_workers,
    rebatch_by_text_size,
    text_bytes,
    rebatch_by_key,
)
from gangway.session import get_shuffle_partitions

_MULTIPLE_OWNERS = 0
_SHINGLES_PER_BUCKET = 200_000
_BUCKETS_PER_TASK = 4


def shingle_sets(texts: pa.Array, length: int) -> Ragged:
    """Return each text's distinct `length`-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words. A text with no words yields none.
    """
    texts = Ragged.of_bytes(texts)
    words = Words.of(
        Ragged(np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets)
    )
    counts = np.maximum(words.counts - length + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    hashes = words.phrase_hasher()(
        starts, starts + np.repeat(np.minimum(words.counts, length), counts)
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[run_offsets(hashes)] = is_first[offsets] = True
    return Ragged(hashes.view(np.int64), offsets).where(is_first[:-1])


def shingles_column(spark: SparkSession, length: int) -> Column:
    """Return an array column with the shingle hashes of the `text` column."""
    shingles_udf = make_arrow_udf(
        spark, lambda texts: shingle_sets(texts, length).to_lists(), "array<long>"
    )
    return shingles_udf(text_bytes("text"))


def shingle_digest_column(spark: SparkSession, length: int) -> Column:
    """Return a struct column that fingerprints a shingle set by its `size` and two 64-bit hashes, `owner` and `check`."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, length)
        checksums = Ragged(
            mix64(sets.values.view(np.uint64)).view(np.int64), sets.offsets
        ).sums()
        return pa.record_batch(
            {"owner": sets.sums(), "check": checksums, "size": sets.lengths}
        ).to_struct_array()

    return make_arrow_udf(spark, compute_digests, "owner long, check long, size long")(
        text_bytes("text")
    )


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the owner of each, or `_MULTIPLE_OWNERS` if it has several."""
    order = np.argsort(shingles)
    run_starts = run_offsets(shingles[order])[:-1]
    min_owners, max_owners = (
        ufunc.reduceat(owners[order], run_starts) for ufunc in (np.minimum, np.maximum)
    )
    return shingles[order[run_starts]], np.where(
        min_owners == max_owners, min_owners, _MULTIPLE_OWNERS
    )


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch], length: int, share: float, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct sampled shingles, packed by bucket. The low 32 bits identify a shingle in its bucket."""
    hash_limit = int(share * (2**32 - 1)) + 1
    for batch in rebatch_by_text_size(batches):
        sets = shingle_sets(batch["text"], length)
        sampled = Ragged(sets.values.view(np.uint64), sets.offsets).where(
            sets.values.view(np.uint64) >> 32 < hash_limit
        )
        shingles, owners = _find_unique_owners(
            sampled.values, np.repeat(sets.sums(), sampled.lengths)
        )
        bucket_ids = (shingles >> 32).astype(np.int64) * buckets // hash_limit
        bucket_offsets = run_offsets(bucket_ids)
        packed = {"shingles": shingles.astype(np.uint32), "owners": owners}
        columns = {
            name: Ragged(values, bucket_offsets).to_binary().cast(pa.binary())
            for name, values in packed.items()
        }
        yield pa.record_batch({"bucket": bucket_ids[bucket_offsets[:-1]], **columns})


def _count_private_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        low_bits = Ragged.of_bytes(batch["shingles"])
        owners = Ragged.of_bytes(batch["owners"])
        shingles = np.repeat(
            batch["bucket"].to_numpy(), low_bits.lengths // 4
        ) << 32 | low_bits.values.view(np.uint32)
        _, owners = _find_unique_owners(shingles, owners.values.view(np.int64))
        yield pa.record_batch({"owner": owners[owners != _MULTIPLE_OWNERS]})


def private_shingle_counts(
    docs: DataFrame, length: int, share: float, total_shingles: int
) -> DataFrame:
    """Return `private`, a lower bound on the number of shingles unique to each `owner` (see `shingle_digest_column`).

    All documents are scanned, but only shingles in a fraction `share` of the hash range are counted.
    `total_shingles` is used to size the buckets. Shingles are deduplicated per batch before the shuffle,
    so each is emitted once per batch however frequent it is. Hash collisions can only lower the bound.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    buckets = max(
        _BUCKETS_PER_TASK * get_shuffle_partitions(spark),
        int(total_shingles * share / _SHINGLES_PER_BUCKET),
    )
    bucket_fn = partial(_bucket_shingles, length=length, share=share, buckets=buckets)
    bucketed = docs.select(text_bytes("text").alias("text")).mapInArrow(
        bucket_fn, "bucket long, shingles binary, owners binary"
    )
    owners = (
        bucketed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_count_private_shingles, "owner long")
    )
    return owners.groupBy("owner").agg(count("*").alias("private"))
