"""Silver and gold as Structured Streaming jobs over the bronze NDJSON layer.

The cleaning and enrichment are row-local, so the streaming jobs apply the same
DataFrame functions as the batch jobs to each micro-batch.  The Parquet file
sink records every committed batch in its metadata log, so a restart from the
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from threadmill.functions import sentiment as S
from threadmill.functions.text import DEFAULT_AS_OF, URL_PATTERN
from threadmill.operators.gold import gold_posts
from threadmill.operators.silver import silver_posts
from threadmill.schemas import BRONZE, DATE_PARTITIONS
from threadmill.session import use_utc


def batch_limit(reader: DataStreamReader, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    """Bound a micro-batch by its number of files or by their size, of which at most one may be given."""
    if max_files is not None:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)


def bronze_stream(
    spark: SparkSession, bronze_root: str, max_files: int | None = None, fmt: str = "json", max_bytes: int | None = None
) -> DataFrame:
    """The bronze layer as a stream with its declared schema; partition folders give subreddit and dt."""
    return batch_limit(spark.readStream.schema(BRONZE).format(fmt), max_files, max_bytes).load(bronze_root)


def _start(df: DataFrame, sink_root: str, checkpoint: str, name: str) -> StreamingQuery:
    # All rows of a day meet in one task, so a batch adds one file a day and not one for every task.
    return (
        df.repartition(*DATE_PARTITIONS).writeStream.format("parquet")
        .option("path", sink_root)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*DATE_PARTITIONS)
        .outputMode("append")
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


def start_silver_stream(
    spark: SparkSession,
    bronze_root: str,
    sink_root: str,
    checkpoint: str,
    as_of: _dt.date | str = DEFAULT_AS_OF,
    url_pattern: str = URL_PATTERN,
    max_files: int | None = None,
    source_format: str = "json",
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Clean every bronze batch not yet processed into the silver sink, then stop.

    ``source_format`` is ``json`` for the NDJSON layer or ``parquet`` for bronze
    kept as Parquet files.
    """
    use_utc(spark)
    bronze = bronze_stream(spark, bronze_root, max_files, source_format, max_bytes)
    rows = silver_posts(bronze, as_of=as_of, url_pattern=url_pattern)
    return _start(rows, sink_root, checkpoint, "silver_stream")


def start_gold_stream(
    spark: SparkSession,
    bronze_root: str,
    words: DataFrame | S.Lexicon,
    sink_root: str,
    checkpoint: str,
    as_of: _dt.date | str = DEFAULT_AS_OF,
    max_files: int | None = None,
    source_format: str = "json",
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Clean and enrich every new bronze batch into the gold sink, then stop.

    The word lists are read once, as a static table, when the query starts.
    """
    use_utc(spark)
    lexicon = words if isinstance(words, S.Lexicon) else S.load_lexicon(words)
    silver = silver_posts(bronze_stream(spark, bronze_root, max_files, source_format, max_bytes), as_of=as_of)
    return _start(gold_posts(silver, lexicon), sink_root, checkpoint, "gold_stream")
