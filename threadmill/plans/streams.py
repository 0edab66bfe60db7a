"""Streaming jobs run over the input tables.

Each job streams its input table's files from where they lie until every file is
processed (``availableNow``), and returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.text import DEFAULT_AS_OF
from threadmill.operators.vectors import attach_embeddings
from threadmill.schemas import GOLD, SILVER
from threadmill.session import run_folder, table_path, use_utc
from threadmill.sources import bronze as bronze_layer
from threadmill.sources.tables import read_table
from threadmill.streaming import ingest as SI
from threadmill.streaming import layers as SL
from threadmill.streaming import requests as SR

#: Size of the files that a micro-batch reads, so that their number follows the data and not how it is cut into files.
BATCH_BYTES = 256 << 20


def table_files(tables_dir: str, name: str) -> str:
    """A table's files, whether it is a folder or a single file, which streams accept only as a pattern."""
    return table_path(tables_dir, name) + "*"


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def silver_stream(spark: SparkSession, tables_dir: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "silver_stream")
    query = SL.start_silver_stream(
        spark, table_files(tables_dir, "bronze_posts"), f"{root}/silver", f"{root}/_checkpoint", DEFAULT_AS_OF, max_bytes=max_bytes,
        source_format="parquet",
    )
    run_to_end(query)
    return spark.read.schema(SILVER).parquet(f"{root}/silver").select(*SILVER.fieldNames())


def gold_stream(spark: SparkSession, tables_dir: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "gold_stream")
    words = read_table(spark, tables_dir, "sentiment_words")
    query = SL.start_gold_stream(
        spark, table_files(tables_dir, "bronze_posts"), words, f"{root}/gold", f"{root}/_checkpoint", DEFAULT_AS_OF, max_bytes=max_bytes,
        source_format="parquet",
    )
    run_to_end(query)
    return spark.read.schema(GOLD).parquet(f"{root}/gold").select(*GOLD.fieldNames())


def ingest_stream(spark: SparkSession, tables_dir: str, max_files: int = 1000) -> DataFrame:
    """Stream the feed into a bronze folder of its own and return the bronze rows written.

    A micro-batch reads at most ``max_files`` files, which may hold the polls in any order.
    """
    use_utc(spark)
    root = run_folder(spark, "ingest_stream")
    checkpoints = read_table(spark, tables_dir, "checkpoints")
    query = SI.start_ingest_stream(
        spark, table_files(tables_dir, "feed_listing"), checkpoints, f"{root}/bronze", f"{root}/_checkpoint", max_files=max_files
    )
    run_to_end(query)
    return bronze_layer.bronze_scan(spark, f"{root}/bronze").drop("url")


def search_request_stream(spark: SparkSession, tables_dir: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    root = run_folder(spark, "search_request_stream")
    attached = attach_embeddings(read_table(spark, tables_dir, "post_vectors"), read_table(spark, tables_dir, "bronze_posts"))
    attached.write.mode("errorifexists").parquet(f"{root}/vectors")
    query = SR.start_request_stream(
        spark, table_files(tables_dir, "search_requests"), f"{root}/vectors", f"{root}/answers", f"{root}/_checkpoint", max_bytes=max_bytes
    )
    run_to_end(query)
    return SR.read_answers(spark, f"{root}/answers")
