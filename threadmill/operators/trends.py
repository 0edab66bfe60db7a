"""What changes over time: rising posts, topic spikes, emerging terms, and how well the keywords work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.keywords import TOPIC_KEYWORDS
from threadmill.operators.gold import COMBINED, add_combined
from threadmill.operators.reports import flagged_rows

BASELINE_DAYS = 28
LEAST_POSTS = 3


def rising_posts(listing: DataFrame, k: int = 10) -> DataFrame:
    """Per community and poll the ``k`` posts that gained votes fastest since the feed last showed them.

    Of rows that repeat a post within a poll the one with the largest score, comments and title counts.
    """
    seen = F.max(F.struct("score", "num_comments", "title")).alias("s")
    polls = listing.groupBy("subreddit", "fetched_at", "id").agg(seen).select("subreddit", "fetched_at", "id", "s.*")
    before = F.lag(F.struct("fetched_at", "score", "num_comments")).over(Window.partitionBy("subreddit", "id").orderBy("fetched_at"))
    gained = polls.withColumn("_before", before).where("score > _before.score").select(
        "subreddit", "fetched_at", "id", "title", "score",
        (F.col("score") - F.col("_before.score")).alias("gained_score"),
        (F.col("num_comments") - F.col("_before.num_comments")).alias("gained_comments"),
        ((F.unix_micros("fetched_at") - F.unix_micros("_before.fetched_at")) / 3_600_000_000).alias("hours"),
    )
    speed = F.round(F.col("gained_score") / F.col("hours"), 6)
    order = Window.partitionBy("subreddit", "fetched_at").orderBy(speed.desc(), "id")
    ranked = gained.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("subreddit", "fetched_at", "rank", "id", "title", "score", "gained_score", "gained_comments", "hours")


def topic_spikes(gold: DataFrame) -> DataFrame:
    """Days on which a community mentioned a topic far more often than in the four weeks before.

    Far more means more than three standard deviations above the mean, days without a mention included.  It is
    tested in whole numbers, so a day right on the limit is never reported.
    """
    dated = gold.where("created_at is not null").withColumn("day", F.to_date("created_at"))
    counts = flagged_rows(dated.select("subreddit", "day", "post_id", *_flags(gold)), ["subreddit", "day", "post_id"])
    counts = counts.groupBy("subreddit", "topic", "day").agg(F.count_distinct("post_id").alias("posts"))
    day_number = F.unix_date("day")
    baseline = Window.partitionBy("subreddit", "topic").orderBy(day_number).rangeBetween(-BASELINE_DAYS, -1)
    # Days without a mention have no row and add nothing to either sum.
    total = F.coalesce(F.sum("posts").over(baseline), F.lit(0))
    squares = F.coalesce(F.sum(F.col("posts") * F.col("posts")).over(baseline), F.lit(0))
    counts = counts.select("*", total.alias("_sum"), squares.alias("_squares"))
    first = dated.groupBy("subreddit").agg(F.min("day").alias("_first"))
    above = F.col("posts") * BASELINE_DAYS - F.col("_sum")
    spread = F.col("_squares") * BASELINE_DAYS - F.col("_sum") * F.col("_sum")
    spikes = counts.where((F.col("posts") >= LEAST_POSTS) & (above > 0) & (above * above > 9 * spread))
    spikes = spikes.join(first, "subreddit").where(F.date_sub("day", BASELINE_DAYS) >= F.col("_first"))
    return spikes.select(
        "subreddit", "topic", "day", "posts",
        (F.col("_sum") / BASELINE_DAYS).alias("usual"), (F.sqrt(spread.cast("double")) / BASELINE_DAYS).alias("spread"),
    )


def _flags(gold: DataFrame) -> list[str]:
    return [name for name in TOPIC_KEYWORDS if name in gold.columns]


def emerging_terms(silver: DataFrame, k: int = 20) -> DataFrame:
    """Per month the ``k`` words whose share of posts grew most surely against all months before (two-proportion z-score)."""
    dated = add_combined(silver.where("created_at is not null"))
    month = ["year", "month"]
    words = F.explode(F.array_distinct(F.regexp_extract_all(COMBINED, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))).alias("word")
    counts = dated.select(*month, words).groupBy(*month, "word").agg(F.count(F.lit(1)).alias("posts"))
    earlier = Window.orderBy(*month).rowsBetween(Window.unboundedPreceding, -1)
    # One row a month.
    months = dated.groupBy(*month).agg(F.count(F.lit(1)).alias("_n")).withColumn("_m", F.sum("_n").over(earlier))
    before = F.coalesce(F.sum("posts").over(earlier.partitionBy("word")), F.lit(0))
    rows = counts.withColumn("posts_before", before).join(F.broadcast(months), month)
    a, b = F.col("posts") / F.col("_n"), F.col("posts_before") / F.col("_m")
    p = (F.col("posts") + F.col("posts_before")) / (F.col("_n") + F.col("_m"))
    score = (a - b) / F.sqrt(p * (1 - p) * (1 / F.col("_n") + 1 / F.col("_m")))
    # A word of all posts so far has the same share, one, in both.
    rows = rows.where(a > b).withColumn("score", score)
    order = Window.partitionBy(*month).orderBy(F.round("score", 6).desc(), "word")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*month, "rank", "word", "posts", "posts_before", "score")


def keyword_audit(silver: DataFrame, keywords: dict[str, list[str]] | None = None) -> DataFrame:
    """For every keyword: rows that contain it, rows with it as a whole word, and rows that only it flags.

    One scan finds all keywords.  A whole word has no letter or digit beside it.
    """
    keywords = TOPIC_KEYWORDS if keywords is None else keywords
    text = F.col(COMBINED)
    found = F.array(*[
        F.struct(F.lit(topic).alias("topic"), F.filter(F.array(*map(F.lit, words)), lambda k: F.contains(text, k)).alias("found"))
        for topic, words in keywords.items()
    ])
    rows = add_combined(silver).select(COMBINED, F.inline(found)).select(
        COMBINED, "topic", (F.size("found") == 1).alias("sole"), F.explode("found").alias("keyword")
    )
    alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.col("keyword"), F.lit(r"\E(?![\p{L}\p{N}])"))
    counts = rows.groupBy("topic", "keyword").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.rlike(text, alone)).alias("whole_word"), F.count_if("sole").alias("sole")
    )
    known = silver.sparkSession.createDataFrame([(t, k) for t, words in keywords.items() for k in words], "topic string, keyword string")
    columns = ["posts", "whole_word", "sole"]
    return known.join(counts, ["topic", "keyword"], "left").fillna(0, columns).select("topic", "keyword", *columns)


def lag_report(kept: DataFrame) -> DataFrame:
    """Per community and poll of ingested rows, how long posts took to land: exact percentiles of the seconds.

    Spark counts each value before the shuffle, so a large poll never meets as rows in one task.
    """
    lag = kept.select("subreddit", "ingested_at", (F.col("ingested_at") - F.col("created_utc")).alias("lag"))
    percentiles = [
        F.expr(f"percentile_disc({p / 100}) within group (order by lag)").cast("long").alias(f"p{p}") for p in (50, 90, 99)
    ]
    return lag.groupBy("subreddit", "ingested_at").agg(F.count(F.lit(1)).alias("posts"), *percentiles)
