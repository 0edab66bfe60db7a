"""Reports over the gold layer: topic counts, engagement, sentiment mix and activity.

All reports aggregate with partial (map-side) aggregation before their
shuffle; topic reports unpivot the eight flags into (topic, row) pairs first.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.schemas import FLAG_COLUMNS

DAY = ["subreddit", "year", "month", "day"]


def flagged_rows(gold: DataFrame, columns: list[str], flags: list[str] | None = None) -> DataFrame:
    """One row per (gold row, true flag), with the flag name in ``topic``."""
    flags = FLAG_COLUMNS if flags is None else flags
    topics = F.filter(
        F.array(*[F.when(F.col(f), F.lit(f)) for f in flags]),
        lambda t: t.isNotNull(),
    )
    return gold.select(*columns, F.explode(topics).alias("topic"))


def topic_daily_counts(gold: DataFrame) -> DataFrame:
    rows = flagged_rows(gold, DAY + ["post_id"])
    return rows.groupBy(*DAY, "topic").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("post_id").alias("distinct_posts")
    )


def engagement_by_topic(gold: DataFrame) -> DataFrame:
    rows = flagged_rows(gold, ["engagement_level", "score", "num_comments"])
    counts = rows.groupBy("topic", "engagement_level").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("score").alias("avg_score"),
        F.avg("num_comments").alias("avg_comments"),
    )
    per_topic = Window.partitionBy("topic")
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(per_topic))


def sentiment_by_subreddit_month(gold: DataFrame) -> DataFrame:
    counts = gold.groupBy("subreddit", "year", "month", "sentiment").agg(F.count(F.lit(1)).alias("posts"))
    per_month = Window.partitionBy("subreddit", "year", "month")
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(per_month))


def topic_cooccurrence(gold: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """Rows with both flags of each unordered pair, and their lift; one global aggregate."""
    flags = FLAG_COLUMNS if flags is None else flags
    pairs = list(itertools.combinations(flags, 2))
    sums = [F.count(F.lit(1)).alias("_n")]
    sums += [F.sum(F.col(f).cast("long")).alias(f"_c{i}") for i, f in enumerate(flags)]
    sums += [F.sum((F.col(a) & F.col(b)).cast("long")).alias(f"_p{j}") for j, (a, b) in enumerate(pairs)]
    totals = gold.agg(*sums)
    index = {f: i for i, f in enumerate(flags)}
    entries = [
        F.struct(
            F.lit(a).alias("topic_a"),
            F.lit(b).alias("topic_b"),
            F.coalesce(F.col(f"_p{j}"), F.lit(0)).alias("posts"),
            F.col(f"_c{index[a]}").alias("_ca"),
            F.col(f"_c{index[b]}").alias("_cb"),
        )
        for j, (a, b) in enumerate(pairs)
    ]
    out = totals.select("_n", F.explode(F.array(*entries)).alias("e")).select("_n", "e.*")
    lift = F.when(
        (F.coalesce(F.col("_ca"), F.lit(0)) > 0) & (F.coalesce(F.col("_cb"), F.lit(0)) > 0),
        F.col("posts").cast("double") * F.col("_n") / (F.col("_ca").cast("double") * F.col("_cb")),
    )
    return out.select("topic_a", "topic_b", F.col("posts").cast("long").alias("posts"), lift.alias("lift"))


def top_posts_by_topic(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best distinct posts per flag by score, then comments, then post id.

    The rank filter becomes a per-partition group limit before the shuffle, so
    each topic's final window sees at most ``k`` rows per partition.
    """
    rows = flagged_rows(gold.filter(F.col("score").isNotNull()), ["post_id", "subreddit", "score", "num_comments"])
    best = rows.groupBy("topic", "post_id").agg(
        F.max("score").alias("score"),
        F.max(F.coalesce(F.col("num_comments"), F.lit(0))).alias("num_comments"),
        F.min("subreddit").alias("subreddit"),
    )
    order = Window.partitionBy("topic").orderBy(F.desc("score"), F.desc("num_comments"), F.asc("post_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("topic", "rank", "post_id", "subreddit", "score", "num_comments")


def community_daily_activity(gold: DataFrame) -> DataFrame:
    return gold.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("post_id").alias("distinct_posts"),
        F.coalesce(F.sum("num_comments"), F.lit(0)).alias("comments"),
        F.count(F.when(F.col("engagement_level") == "high", 1)).alias("high"),
        F.count(F.when(F.col("author").isNull(), 1)).alias("deleted_authors"),
    )


def engagement_score_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th score percentiles per community (values that occur)."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    out = gold.filter(F.col("score").isNotNull()).groupBy("subreddit").agg(
        F.count("score").alias("rows"), q.alias("_q")
    )
    return out.select(
        "subreddit",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_authors(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL authors per community and month."""
    return gold.groupBy("subreddit", "year", "month").agg(
        F.approx_count_distinct("author", rsd).alias("authors"), F.count(F.lit(1)).alias("posts")
    )


def work_overwhelm_slice(gold: DataFrame) -> DataFrame:
    """Posts about work that mention being overwhelmed, with their engagement."""
    return gold.filter(F.col("is_work_related") & F.col("mentions_overwhelmed")).select(
        "post_id", "subreddit", "created_at", "score", "num_comments", "engagement_level"
    )
