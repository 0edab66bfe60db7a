"""Feed ingest as a restartable stream, with one high-water mark per community in state.

Three queries follow each other.  The first reads the listing files in bounded
micro-batches and sees only communities and times: each task reduces its rows to
the largest truncated creation second of every poll.  The second takes all of
these few rows at once, orders them by poll and, with each community's mark in
its state, writes the mark before each poll.  The third reads the listing again,
in bounded micro-batches, and keeps the rows above the mark before their poll.
So files may hold the polls of a run in any order, and the rows of a large
community stay spread over many tasks.

When a run stops within a poll, that poll's smallest written mark is the one
before its first row, and holds for the rest.  Across runs, polls must arrive in
time order.  Marks are seeded from the stored checkpoint table, joined onto the
stream as a static table.  All file sinks log every committed batch, so bronze
output is exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from threadmill.operators.ingest import DEFAULT_BASE_URL, bronze_record, truncated_seconds
from threadmill.schemas import LISTING
from threadmill.session import use_utc

_POLL_MAX = "subreddit string, poll long, newest long"
_POLL_MARK = "subreddit string, poll long, before long"


def _poll_maxima(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The largest second of each poll among the rows of a task."""
    found = pd.DataFrame()
    for rows in batches:
        found = pd.concat([found, rows]).groupby(["subreddit", "poll"], as_index=False, dropna=False)["newest"].max()
    if len(found):
        yield found


def _marks_before(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    newest = rows.groupby("poll", sort=True)["newest"].max()
    mark = state.get[0] if state.exists else int(rows["seed"].iloc[0])
    # marks[i] is the mark before poll i: the running maximum of the earlier polls, floored at the stored mark
    marks = np.maximum.accumulate(np.concatenate([[mark], newest.to_numpy(dtype=np.int64)]))
    state.update((int(marks[-1]),))
    yield pd.DataFrame({"subreddit": key[0], "poll": newest.index, "before": marks[:-1]})


def _written(stream: DataFrame, folder: str, progress: str, name: str) -> None:
    """Append all that ``stream`` has not yet delivered to ``folder``."""
    writer = stream.writeStream.format("parquet").option("path", folder).option("checkpointLocation", progress)
    writer.outputMode("append").trigger(availableNow=True).queryName(name).start().awaitTermination()


def listing_stream(spark: SparkSession, listing_root: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LISTING)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(listing_root)


def poll_maxima(stream: DataFrame) -> DataFrame:
    """``subreddit``, ``poll`` (microseconds) and its ``newest`` second, once for every task that shows the poll."""
    times = stream.select(
        "subreddit", F.unix_micros("fetched_at").alias("poll"), truncated_seconds("created_utc").alias("newest")
    )
    return times.where("poll is not null and newest is not null").mapInPandas(_poll_maxima, _POLL_MAX)


def poll_marks(maxima: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """``subreddit``, ``poll`` and the mark ``before`` it, once for every micro-batch of ``maxima`` that shows the poll."""
    seeds = checkpoints.select("subreddit", F.col("last_created_utc").alias("seed"))
    seeded = maxima.join(seeds, "subreddit", "left").withColumn("seed", F.coalesce("seed", F.lit(0).cast("long")))
    return seeded.groupBy("subreddit").applyInPandasWithState(
        _marks_before, _POLL_MARK, "mark long", "append", GroupStateTimeout.NoTimeout
    )


def kept_listing(stream: DataFrame, marks: DataFrame) -> DataFrame:
    """Listing rows of the stream strictly newer than their community's mark before their poll.

    A row whose poll has no mark yet stops the query before its batch is written.
    """
    marks = marks.groupBy(F.col("subreddit").alias("_community"), F.col("poll").alias("_poll")).agg(F.min("before").alias("_before"))
    same = F.col("subreddit").eqNullSafe(F.col("_community")) & (F.unix_micros("fetched_at") == F.col("_poll"))
    rows = stream.where("fetched_at is not null and created_utc is not null").join(marks, same, "left")
    missing = F.raise_error(F.lit("A listing file arrived after the marks were taken; start the ingest again to go on"))
    before = F.coalesce("_before", missing.cast("long"))
    return rows.where(truncated_seconds("created_utc") > before).select(*LISTING.fieldNames())


def start_ingest_stream(
    spark: SparkSession,
    listing_root: str,
    checkpoints: DataFrame,
    bronze_root: str,
    checkpoint: str,
    base_url: str = DEFAULT_BASE_URL,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest every listing file not yet processed into the bronze NDJSON layer, then stop.

    Returns once the marks are written, with the query that writes the bronze
    layer.  Files that arrive in between stop that query without loss: the next
    start goes on with them.

    Use a bronze folder of its own: once a folder has a streaming commit log,
    readers see only the files in that log.
    """
    use_utc(spark)
    marks_root = f"{checkpoint}/marks"
    _written(poll_maxima(listing_stream(spark, listing_root, max_files)), f"{marks_root}/newest", f"{marks_root}/newest-progress", "ingest_polls")
    maxima = spark.readStream.schema(_POLL_MAX).parquet(f"{marks_root}/newest")
    _written(poll_marks(maxima, checkpoints), f"{marks_root}/polls", f"{marks_root}/progress", "ingest_marks")
    marks = spark.read.schema(_POLL_MARK).parquet(f"{marks_root}/polls")
    records = bronze_record(kept_listing(listing_stream(spark, listing_root, max_files), marks), base_url)
    return (
        records.writeStream.format("json")
        .option("path", bronze_root)
        .option("checkpointLocation", checkpoint)
        .option("ignoreNullFields", False)
        .partitionBy("subreddit", "dt")
        .outputMode("append")
        .trigger(availableNow=True)
        .queryName("ingest_stream")
        .start()
    )
