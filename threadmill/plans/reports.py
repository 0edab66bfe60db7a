"""Report jobs over gold computed from the bronze table and the word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import reports as R
from threadmill.plans.common import gold
from threadmill.plans.layers import GOLD_POSTS_SQL


def work_overwhelm_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.work_overwhelm_slice(gold(spark, tables_dir))


def topic_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.topic_daily_counts(gold(spark, tables_dir))


def engagement_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.engagement_by_topic(gold(spark, tables_dir))


def sentiment_by_subreddit_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_by_subreddit_month(gold(spark, tables_dir))


def topic_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.topic_cooccurrence(gold(spark, tables_dir))


def top_posts_by_topic(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_posts_by_topic(gold(spark, tables_dir), k)


def community_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.community_daily_activity(gold(spark, tables_dir))


def engagement_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.engagement_score_quantiles(gold(spark, tables_dir))


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_authors(gold(spark, tables_dir))


# --- reference SQL ----------------------------------------------------------
# DuckDB statements over the input tables (views named after them) that state
# what the reports above return; the tests compare each report with its statement.

# One row per row of a gold relation ``g`` and flag name that is true on it.
_TOPIC_ROWS_SQL = """
SELECT g.*, f.topic
FROM g,
     (SELECT unnest(['is_work_related', 'is_relationship_related', 'is_productivity_related',
                     'is_medication_related', 'is_study_related', 'mentions_overwhelmed',
                     'mentions_burnout', 'mentions_anxiety']) AS topic) f
WHERE CASE f.topic
        WHEN 'is_work_related' THEN g.is_work_related
        WHEN 'is_relationship_related' THEN g.is_relationship_related
        WHEN 'is_productivity_related' THEN g.is_productivity_related
        WHEN 'is_medication_related' THEN g.is_medication_related
        WHEN 'is_study_related' THEN g.is_study_related
        WHEN 'mentions_overwhelmed' THEN g.mentions_overwhelmed
        WHEN 'mentions_burnout' THEN g.mentions_burnout
        WHEN 'mentions_anxiety' THEN g.mentions_anxiety
      END
"""

WORK_OVERWHELM_SLICE_SQL = f"""
SELECT post_id, subreddit, created_at, score, num_comments, engagement_level
FROM ({GOLD_POSTS_SQL})
WHERE is_work_related AND mentions_overwhelmed
"""

TOPIC_DAILY_COUNTS_SQL = f"""
WITH g AS ({GOLD_POSTS_SQL}), t AS ({_TOPIC_ROWS_SQL})
SELECT subreddit, year, month, day, topic, count(*) AS posts, count(DISTINCT post_id) AS distinct_posts
FROM t
GROUP BY subreddit, year, month, day, topic
"""

ENGAGEMENT_BY_TOPIC_SQL = f"""
WITH g AS ({GOLD_POSTS_SQL}), t AS ({_TOPIC_ROWS_SQL})
SELECT topic, engagement_level, count(*) AS posts, avg(score) AS avg_score, avg(num_comments) AS avg_comments,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM t
GROUP BY topic, engagement_level
"""

SENTIMENT_BY_SUBREDDIT_MONTH_SQL = f"""
SELECT subreddit, year, month, sentiment, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY subreddit, year, month) AS share
FROM ({GOLD_POSTS_SQL})
GROUP BY subreddit, year, month, sentiment
"""

TOPIC_COOCCURRENCE_SQL = f"""
WITH g0 AS ({GOLD_POSTS_SQL}),
g AS (SELECT *, row_number() OVER () AS rid FROM g0),
flags AS (
  SELECT unnest(['is_work_related', 'is_relationship_related', 'is_productivity_related',
                 'is_medication_related', 'is_study_related', 'mentions_overwhelmed',
                 'mentions_burnout', 'mentions_anxiety']) AS topic,
         unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS ord
),
t AS ({_TOPIC_ROWS_SQL}),
counts AS (SELECT topic, count(*) AS n FROM t GROUP BY topic),
pairs AS (
  SELECT a.topic AS topic_a, b.topic AS topic_b FROM flags a JOIN flags b ON a.ord < b.ord
),
both_true AS (
  SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS posts
  FROM t a JOIN t b ON a.rid = b.rid AND a.topic <> b.topic
  GROUP BY a.topic, b.topic
)
SELECT p.topic_a, p.topic_b, coalesce(bt.posts, 0) AS posts,
       CASE WHEN coalesce(ca.n, 0) = 0 OR coalesce(cb.n, 0) = 0 THEN NULL
            ELSE coalesce(bt.posts, 0) * (SELECT count(*) FROM g) / (ca.n * cb.n) END AS lift
FROM pairs p
LEFT JOIN both_true bt ON bt.topic_a = p.topic_a AND bt.topic_b = p.topic_b
LEFT JOIN counts ca ON ca.topic = p.topic_a
LEFT JOIN counts cb ON cb.topic = p.topic_b
"""

TOP_POSTS_BY_TOPIC_SQL = f"""
WITH g AS ({GOLD_POSTS_SQL}), t AS ({_TOPIC_ROWS_SQL})
SELECT topic, CAST(rank AS INTEGER) AS rank, post_id, subreddit, score, num_comments
FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY score DESC, num_comments DESC, post_id) AS rank
  FROM (
    SELECT topic, post_id, min(subreddit) AS subreddit, max(score) AS score,
           max(coalesce(num_comments, 0)) AS num_comments
    FROM t WHERE score IS NOT NULL
    GROUP BY topic, post_id
  )
)
WHERE rank <= 10
"""

COMMUNITY_DAILY_ACTIVITY_SQL = f"""
SELECT subreddit, year, month, day, count(*) AS posts, count(DISTINCT post_id) AS distinct_posts,
       coalesce(sum(num_comments), 0) AS comments,
       count(*) FILTER (WHERE engagement_level = 'high') AS high,
       count(*) FILTER (WHERE author IS NULL) AS deleted_authors
FROM ({GOLD_POSTS_SQL})
GROUP BY subreddit, year, month, day
"""
