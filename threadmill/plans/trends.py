"""Jobs that follow posts and topics over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.keywords import TOPIC_KEYWORDS
from threadmill.operators import trends as T
from threadmill.operators.current import COLUMNS, LATEST_BY
from threadmill.operators.current import current_posts as latest_records
from threadmill.operators.ingest import bronze_record
from threadmill.plans.common import gold, silver
from threadmill.plans.ingest import BRONZE_RECORD_SQL, INGEST_STREAM_SQL
from threadmill.plans.layers import GOLD_POSTS_SQL, SILVER_POSTS_SQL
from threadmill.plans.streams import ingest_stream
from threadmill.schemas import CURRENT_POSTS
from threadmill.session import run_folder, use_utc
from threadmill.sources import layers as L
from threadmill.sources.tables import read_table


def merge_current(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Merge new ``records`` into the table of current posts at ``root``, published as a new version."""
    stored = L.read_folders(spark, root, list(L.current_version(spark, root).folders), CURRENT_POSTS)
    L.write_layer(latest_records(latest_records(records).unionByName(stored)), root)


def current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per post from everything landed or seen in the feed, written as a table and read back."""
    use_utc(spark)
    root = run_folder(spark, "current_posts")
    merge_current(spark, read_table(spark, tables_dir, "bronze_posts").drop("url", "dt"), root)
    merge_current(spark, bronze_record(read_table(spark, tables_dir, "feed_listing")).drop("dt"), root)
    return L.read_layer(spark, root, CURRENT_POSTS)


def rising_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    use_utc(spark)
    return T.rising_posts(read_table(spark, tables_dir, "feed_listing"), k)


def topic_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.topic_spikes(gold(spark, tables_dir))


def emerging_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return T.emerging_terms(silver(spark, tables_dir), k)


def keyword_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.keyword_audit(silver(spark, tables_dir))


def stream_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the posts of every poll took from creation to the bronze layer that the ingest stream writes."""
    return T.lag_report(ingest_stream(spark, tables_dir))


# --- reference SQL ----------------------------------------------------------
# DuckDB statements over the input tables (views named after them) that state
# what the jobs above return; the tests compare each job with its statement.

CURRENT_POSTS_SQL = f"""
WITH records AS (
  SELECT * EXCLUDE (url, dt) FROM bronze_posts UNION ALL BY NAME SELECT * EXCLUDE (dt) FROM ({BRONZE_RECORD_SQL})
)
SELECT {", ".join(COLUMNS)}
FROM (SELECT *, min(ingested_at) OVER (PARTITION BY id) AS first_ingested FROM records)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in LATEST_BY)}) = 1
"""

RISING_POSTS_SQL = """
WITH polls AS (
  SELECT * FROM feed_listing
  QUALIFY row_number() OVER (PARTITION BY subreddit, fetched_at, id ORDER BY score DESC, num_comments DESC, title DESC) = 1
),
gained AS (
  SELECT *, score - lag(score) OVER w AS gained_score, num_comments - lag(num_comments) OVER w AS gained_comments,
         (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 3600000000 AS hours
  FROM polls WINDOW w AS (PARTITION BY subreddit, id ORDER BY fetched_at)
)
SELECT subreddit, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       row_number() OVER (PARTITION BY subreddit, fetched_at ORDER BY round(gained_score / hours, 6) DESC, id) AS rank,
       id, title, score, gained_score, gained_comments, hours
FROM gained WHERE gained_score > 0
QUALIFY rank <= 10
"""

TOPIC_SPIKES_SQL = f"""
WITH g AS (SELECT *, CAST(created_at AS DATE) AS date FROM ({GOLD_POSTS_SQL}) WHERE created_at IS NOT NULL),
flags AS (UNPIVOT (SELECT subreddit, date, post_id, {", ".join(TOPIC_KEYWORDS)} FROM g) ON {", ".join(TOPIC_KEYWORDS)} INTO NAME topic VALUE flag),
counts AS (SELECT subreddit, topic, date, count(DISTINCT post_id) AS posts FROM flags WHERE flag GROUP BY ALL),
baseline AS (
  SELECT c.subreddit, c.topic, c.date, c.posts, sum(coalesce(b.posts, 0)) AS s, sum(coalesce(b.posts, 0) ** 2) AS q
  FROM counts c CROSS JOIN range(1, 29) r(i)
  LEFT JOIN counts b ON b.subreddit = c.subreddit AND b.topic = c.topic AND b.date = c.date - CAST(r.i AS INTEGER)
  GROUP BY ALL
)
SELECT subreddit, topic, date AS day, posts, s / 28 AS usual, sqrt(28 * q - s * s) / 28 AS spread
FROM baseline JOIN (SELECT subreddit, min(date) AS first FROM g GROUP BY subreddit) USING (subreddit)
WHERE posts >= 3 AND 28 * posts > s AND (28 * posts - s) ** 2 > 9 * (28 * q - s * s) AND date - 28 >= first
"""

EMERGING_TERMS_SQL = f"""
WITH s AS (SELECT year, month, title_lower || ' ' || body_lower AS text FROM ({SILVER_POSTS_SQL}) WHERE created_at IS NOT NULL),
counts AS (
  SELECT year, month, word, count(*) AS posts
  FROM (SELECT year, month, unnest(list_distinct(regexp_extract_all(text, '[\\pL\\pN]+'))) AS word FROM s) GROUP BY ALL
),
months AS (
  SELECT year, month, count(*) AS n, sum(count(*)) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM s GROUP BY year, month
),
rows AS (
  SELECT c.*, n, m, coalesce(sum(posts) OVER (PARTITION BY word ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM counts c JOIN months USING (year, month)
),
scored AS (
  SELECT *, (posts + before) / (n + m) AS p, (posts / n - before / m) / sqrt(p * (1 - p) * (1 / n + 1 / m)) AS score
  FROM rows WHERE posts / n > before / m
)
SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY round(score, 6) DESC, word) AS rank,
       word, posts, before AS posts_before, score
FROM scored QUALIFY rank <= 20
"""

_KEYWORD_ROWS = ", ".join(f"('{t}', '{k.replace(chr(39), chr(39) * 2)}')" for t, words in TOPIC_KEYWORDS.items() for k in words)

KEYWORD_AUDIT_SQL = f"""
WITH k(topic, keyword) AS (VALUES {_KEYWORD_ROWS}),
s AS (SELECT row_number() OVER () AS row, title_lower || ' ' || body_lower AS text FROM ({SILVER_POSTS_SQL})),
found AS (SELECT *, count(*) OVER (PARTITION BY row, topic) AS together FROM s JOIN k ON contains(text, keyword))
SELECT k.topic, k.keyword, count(row) AS posts,
       count(*) FILTER (regexp_matches(text, '(^|[^\\pL\\pN])' || k.keyword || '([^\\pL\\pN]|$)')) AS whole_word,
       count(*) FILTER (together = 1) AS sole
FROM k LEFT JOIN found f ON f.topic = k.topic AND f.keyword = k.keyword
GROUP BY k.topic, k.keyword
"""

STREAM_LAG_REPORT_SQL = f"""
SELECT subreddit, ingested_at, any_value(n) AS posts, min(lag) FILTER (place >= 0.5 * n) AS p50,
       min(lag) FILTER (place >= 0.9 * n) AS p90, min(lag) FILTER (place >= 0.99 * n) AS p99
FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit, ingested_at ORDER BY lag) AS place,
         count(*) OVER (PARTITION BY subreddit, ingested_at) AS n
  FROM (SELECT subreddit, ingested_at, ingested_at - created_utc AS lag FROM ({INGEST_STREAM_SQL}))
)
GROUP BY subreddit, ingested_at
"""
