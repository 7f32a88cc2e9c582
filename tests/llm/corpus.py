"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gangway import definitions
from gangway.llm.queries import TABLE_SCHEMAS


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).repartition(3)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", list(enumerate(texts)))


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = words(
            rng, rng.randrange(2), vocabulary
        )
    return edited


def read_input_rows(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(input_dir, f"{name}.parquet")).to_pylist()


def run_sql_definition(name: str, input_dir: str) -> pa.Table:
    """Run one of the library's SQL definitions on the corpus tables with DuckDB."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(input_dir, f'{table}.parquet')}'"
            )
        return connection.sql(definitions.build_sql(name)).to_arrow_table()
