"""Utilities for distributing code, files and evenly sized Arrow batches to Python workers."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from gangway.llm.arrays import iter_chunks, lengths_to_offsets, run_offsets
from gangway.sources.folders import create_scratch_folder

# Keep batches small: NumPy processing needs roughly 50x the input text size in memory.
BATCH_BYTES = 2 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set the Arrow batch size limit unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    # If the package is not a directory, it was imported from an archive already submitted with the application.
    if spark.sparkContext not in _prepared_contexts and _PACKAGE_DIR.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(path.relative_to(_PACKAGE_DIR.parent)), path.read_bytes()
                )
        archive_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        spark.sparkContext.addPyFile(
            create_scratch_folder(spark, "code").write_file(
                archive_name, buffer.getvalue()
            )
        )
        _prepared_contexts.add(spark.sparkContext)


def distribute_file(spark: SparkSession, prefix: str, content: bytes) -> str:
    """Distribute a file to all current and future executors via shared storage. Return its `SparkFiles` name."""
    file_name = f"{prefix}-{uuid.uuid4().hex}"
    spark.sparkContext.addFile(
        create_scratch_folder(spark, prefix).write_file(file_name, content)
    )
    return file_name


def _split_oversized_batch(values: pa.Array) -> Iterator[slice]:
    """Return row slices of bounded size.

    Spark only closes a batch after it exceeds the limit, so only batches well over the limit are split.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return iter_chunks(
        lengths_to_offsets(length_fn(values).fill_null(0).to_numpy()),
        BATCH_BYTES * 3 // 2,
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most roughly `BATCH_BYTES` of `text`, or a single oversized row."""
    for batch in batches:
        for row_slice in _split_oversized_batch(batch["text"]):
            yield batch[row_slice]


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF, slicing batches to bound the size of its first argument (strings or lists)."""
    prepare_workers(spark)

    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _split_oversized_batch(arrays[0]):
                yield func(*[array[row_slice] for array in arrays])

    # The UDF is deterministic. The flag only stops the optimizer from re-evaluating it for each reference.
    return arrow_udf(apply_in_slices, result_type).asNondeterministic()


def sanitize_text(column: str) -> Column:
    """Make a text column safe to decode in Python: replace nulls with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_bytes(column: str) -> Column:
    """Cast a text column to its raw bytes, whether or not they are valid UTF-8."""
    return col(column).cast("string").cast("binary")


def row_key() -> Column:
    """Build a join key from `doc_id` and a hash of `text`, usable even when ids are null or duplicated."""
    return struct("doc_id", xxhash64(text_bytes("text")).alias("text_hash"))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the integer `key_col` to about `target_bytes`, never splitting a key across batches."""
    buffered, buffered_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        key_offsets = run_offsets(keys)
        for chunk in iter_chunks(
            key_offsets, int(np.ceil(target_bytes * len(batch) / batch.nbytes / 4))
        ):
            start = key_offsets[chunk.start]
            stop = key_offsets[chunk.stop]
            if buffered_bytes >= target_bytes and keys[start] != last_key:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
            buffered.append(batch[start:stop])
            buffered_bytes = buffered_bytes + buffered[-1].nbytes
            last_key = keys[stop - 1]
    if buffered:
        yield pa.concat_batches(buffered)
