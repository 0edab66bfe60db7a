"""Readers of the input tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill import schemas
from threadmill.session import run_folder, table_path

DECLARED = {
    "bronze_posts": schemas.BRONZE,
    "feed_listing": schemas.LISTING,
    "checkpoints": schemas.CHECKPOINT,
    "post_vectors": schemas.POST_VECTORS,
    "search_requests": schemas.SEARCH_REQUESTS,
    "sentiment_words": schemas.SENTIMENT_WORDS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(DECLARED[name]).parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back, for jobs that read it more than once."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
