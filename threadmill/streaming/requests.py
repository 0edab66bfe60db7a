"""Answer search requests as they arrive, against a fixed table of post vectors.

Ranking needs a shuffle and a window, which a streaming plan cannot hold, so
each micro-batch runs the batch search.  Answers of batch ``n`` are written to
``batch_id=n`` with an overwrite of that folder alone, so a batch replayed
after a failure replaces its own answers and nothing is repeated or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadmill.operators.vectors import search_stored
from threadmill.schemas import SEARCH_REQUESTS
from threadmill.streaming.layers import batch_limit


def request_stream(spark: SparkSession, requests_root: str, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    reader = batch_limit(spark.readStream.schema(SEARCH_REQUESTS), max_files, max_bytes)
    return reader.parquet(requests_root)


def start_request_stream(
    spark: SparkSession,
    requests_root: str,
    vectors_table: str,
    results_root: str,
    checkpoint: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Search each new batch of requests against the attached vectors stored at ``vectors_table``.

    Every batch reads all vectors, so few large batches cost less than many small ones.
    """

    def answer(batch: DataFrame, batch_id: int) -> None:
        attached = batch.sparkSession.read.parquet(vectors_table)
        hits = search_stored(batch, attached)
        hits.write.mode("overwrite").parquet(f"{results_root}/batch_id={batch_id}")

    return (
        request_stream(spark, requests_root, max_files, max_bytes)
        .writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName("search_request_stream")
        .start()
    )


def read_answers(spark: SparkSession, results_root: str) -> DataFrame:
    return spark.read.parquet(results_root).select("request_id", "rank", "post_id", "similarity")
