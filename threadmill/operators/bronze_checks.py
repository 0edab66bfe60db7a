"""Checks over the raw bronze layer: junk counts and repeated ingests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.silver import is_junk


def junk_filter_report(bronze: DataFrame) -> DataFrame:
    """Per community: rows, rows the junk rule drops and keeps, and kept deleted or removed bodies."""
    junk = is_junk("selftext", "title")
    marker = F.lower("selftext").isin("[deleted]", "[removed]")
    out = bronze.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(junk, 1)).alias("dropped"),
        F.count(F.when(~junk & marker, 1)).alias("deleted_or_removed_kept"),
    )
    return out.select(
        "subreddit", "rows", "dropped", (F.col("rows") - F.col("dropped")).alias("kept"), "deleted_or_removed_kept"
    )


def duplicate_ingest_report(bronze: DataFrame) -> DataFrame:
    """Ids written more than once: copies, exact copies, ingest span and score change."""
    # Rows are told apart by the SHA-256 of their JSON form (NULL fields left out,
    # so NULLs compare equal): the distinct count shuffles 64-character digests
    # instead of whole rows with their bodies.
    whole_row = F.sha2(F.to_json(F.struct(*[F.col(c) for c in bronze.columns])), 256)
    out = bronze.groupBy("id").agg(
        F.min("subreddit").alias("subreddit"),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(whole_row).alias("_distinct"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        # rows tied on ingested_at give their largest score (NULL sorts lowest in a struct)
        F.max_by("score", F.struct("ingested_at", "score")).alias("_last_score"),
        F.min_by("score", F.struct("ingested_at", F.col("score").isNull(), -F.col("score"))).alias("_first_score"),
    )
    return out.filter(F.col("copies") > 1).select(
        "id",
        "subreddit",
        "copies",
        (F.col("copies") - F.col("_distinct")).alias("exact_copies"),
        "first_ingested",
        "last_ingested",
        (F.col("_last_score") - F.col("_first_score")).alias("score_change"),
    )
