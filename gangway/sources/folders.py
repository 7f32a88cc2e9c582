"""Folder operations and DataFrame materialization on the cluster's shared file system."""

import itertools
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from gangway.session import is_local, overriding, get_shuffle_partitions

# Without this, a finished query's shuffle files remain until its plan is garbage-collected.
_EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARTITIONS_PER_SMALL_FILE = 16

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can write to."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        """Return the Hadoop FileSystem and Path. PySpark has no native API for listing or renaming files."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        """Return True if the folder exists."""
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def create(self) -> "Folder":
        """Create the folder and any missing parents, and return it. The folder may already exist."""
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet files in the folder."""
        return self.spark.read.schema(schema).parquet(self.path)

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to the folder and return its fully qualified URI."""
        fs, hadoop_path = (self / name)._locate()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return fs.makeQualified(hadoop_path).toString()

    def rename(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not already exist."""
        (fs, source_path), (_, target_path) = self._locate(), target._locate()
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(
                f"cannot publish {target.path}; is another job writing there?"
            )

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging folder and rename it to `name` if the block succeeds.

        Readers never see partial output, provided that the file system renames folders atomically.
        """
        staging = self / f"_draft-{uuid.uuid4().hex}"
        yield staging
        staging.rename(self / name)
        _log.info("published %s", (self / name).path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gangway-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    return Folder(spark, _get_checkpoint_root(spark)) / f"{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder for a job's output tables: `output_dir` if given, otherwise a new scratch folder."""
    return (
        Folder(spark, str(output_dir))
        if output_dir
        else create_scratch_folder(spark, "output")
    )


def compact_small_output(df: DataFrame) -> DataFrame:
    """Repartition a table that is small relative to the job's input if it would otherwise produce many small files."""
    num_files = get_shuffle_partitions(df.sparkSession) // _PARTITIONS_PER_SMALL_FILE
    return (
        df.repartition(num_files)
        if num_files >= df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def _write(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.path)
    return folder.read(df.schema)


def _write_with_count(
    df: DataFrame, folder: Folder, where: Column | None
) -> tuple[DataFrame, int]:
    observation = Observation()
    count_expr = count("*") if where is None else count_if(where)
    stored_df = _write(df.observe(observation, count_expr.alias("rows")), folder)
    return stored_df, observation.get["rows"]


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to shared storage, which survives executor loss."""
    return _write(df, create_scratch_folder(df.sparkSession, purpose))


def materialize_with_count(
    df: DataFrame, purpose: str, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also count rows during the write. If `where` is given, count only matching rows."""
    return _write_with_count(df, create_scratch_folder(df.sparkSession, purpose), where)


class Workspace:
    """Temporary storage for the intermediate tables of one computation. See `workspace`."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._numbers = itertools.count()

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Like `materialize`, but scoped to the lifetime of the workspace."""
        return _write(df, self._folder / f"{next(self._numbers)}-{purpose}")

    def store_small(self, df: DataFrame, purpose: str) -> DataFrame:
        """Like `store`, but apply `compact_small_output` first."""
        return self.store(compact_small_output(df), purpose)

    def store_counted(
        self, df: DataFrame, purpose: str, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like `materialize_with_count`, but scoped to the lifetime of the workspace."""
        return _write_with_count(
            df, self._folder / f"{next(self._numbers)}-{purpose}", where
        )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Create a scratch folder for a multi-step computation and delete it on exit.

    Each step's shuffle files are cleaned up as soon as the step is stored. Any result needed after the
    block must be saved with `materialize`.
    """
    folder = create_scratch_folder(spark, purpose).create()
    try:
        with overriding(spark, _EAGER_SHUFFLE_CLEANUP):
            yield Workspace(folder)
    finally:
        fs, hadoop_path = folder._locate()
        fs.delete(hadoop_path, True)
