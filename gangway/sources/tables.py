"""Readers for the site's input tables, each stored as a Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from gangway.schemas import TABLES


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `<input_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{input_dir}/{name}.parquet")


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the order given."""
    return [read_table(spark, input_dir, name) for name in names]
