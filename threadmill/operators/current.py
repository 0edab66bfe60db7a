"""The current state of every post, merged from all records of it in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The latest record has the largest values in this order, NULL below any.
LATEST_BY = ["ingested_at", "score", "num_comments", "created_utc", "title", "selftext", "author", "permalink", "subreddit"]
COLUMNS = [
    "id", "created_utc", "title", "selftext", "score", "num_comments", "author", "permalink", "subreddit", "ingested_at",
    "first_ingested",
]


def current_posts(records: DataFrame) -> DataFrame:
    """One row per ``id``: its latest record, and when it was first ingested.

    ``records`` may hold rows of an earlier result, whose ``first_ingested`` counts.  So results can be merged
    with new records in any order, and repeated records change nothing.
    """
    if "first_ingested" not in records.columns:
        records = records.withColumn("first_ingested", F.col("ingested_at"))
    latest = records.groupBy("id").agg(F.max(F.struct(*LATEST_BY)).alias("r"), F.min("first_ingested").alias("first_ingested"))
    return latest.select("id", "r.*", "first_ingested").select(*COLUMNS)
