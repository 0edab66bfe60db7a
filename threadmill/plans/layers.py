"""Jobs of the bronze, silver and gold layers, and the row-level features behind them.

Jobs that produce a layer write it as a table under a new folder of the
session's shared ``spark.checkpoint.dir`` and return what they read back, so
the result is the table a downstream reader sees.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.functions import text as T
from threadmill.functions.engagement import engagement_level as band
from threadmill.functions.keywords import contains_any
from threadmill.functions.keywords import topic_flags as flags
from threadmill.operators import bronze_checks as B
from threadmill.operators import gold as G
from threadmill.operators import silver as S
from threadmill.plans.common import bronze, gold, silver
from threadmill.schemas import FLAG_COLUMNS, SILVER
from threadmill.session import remove_own, run_folder, use_utc
from threadmill.sources import bronze as bronze_layer
from threadmill.sources import layers as L
from threadmill.sources.tables import read_table

DEFAULT_KEYWORDS = ["deadline", "cant start", "panic attack"]


def _silver_schema_of(df: DataFrame):
    names = set(df.columns)
    return StructType([f for f in SILVER.fields if f.name in names])


def write_silver(spark: SparkSession, silver_df: DataFrame, name: str) -> DataFrame:
    """Write ``silver_df`` as a whole new silver table and return the table read back."""
    root = run_folder(spark, name)
    L.silver_sink(silver_df, root)
    return L.silver_scan(spark, root, _silver_schema_of(silver_df))


# --- silver -----------------------------------------------------------------


def silver_posts(spark: SparkSession, tables_dir: str, as_of: _dt.date | str = T.DEFAULT_AS_OF) -> DataFrame:
    """Clean bronze into silver, write it partitioned by creation day, return the table."""
    return write_silver(spark, silver(spark, tables_dir, as_of), "silver_posts")


def silver_posts_legacy_urls(spark: SparkSession, tables_dir: str, as_of: _dt.date | str = T.DEFAULT_AS_OF) -> DataFrame:
    """Silver with the original URL pattern, which only removes text like ``http://\\SS``."""
    df = silver(spark, tables_dir, as_of, url_pattern=T.LEGACY_URL_PATTERN)
    return write_silver(spark, df, "silver_posts_legacy_urls")


def silver_from_batches(spark: SparkSession, batches: DataFrame, as_of: _dt.date | str = T.DEFAULT_AS_OF) -> DataFrame:
    """Silver of bronze batches of any schema: only the columns the cleaning uses are required.

    Unknown columns are dropped; without ``created_utc`` there are no date
    columns, so the table is written without partition folders.
    """
    use_utc(spark)
    return write_silver(spark, S.silver_posts(batches, as_of=as_of), "silver_from_batches")


def silver_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver, then read every date partition back with the declared schema."""
    root = run_folder(spark, "silver_scan")
    L.silver_sink(silver(spark, tables_dir), root)
    return L.silver_scan(spark, root)


def bronze_scan(spark: SparkSession, tables_dir: str, subreddit: str | None = None) -> DataFrame:
    """Land the bronze table as NDJSON batch folders and scan them back, optionally one community."""
    use_utc(spark)
    root = run_folder(spark, "bronze_layer")
    bronze_layer.bronze_sink(read_table(spark, tables_dir, "bronze_posts"), root)
    return bronze_layer.bronze_scan(spark, root, subreddit)


def bronze_compaction(spark: SparkSession, tables_dir: str, target_bytes: int = bronze_layer.TARGET_BYTES) -> DataFrame:
    """Land the bronze table in its many hourly folders, compact all of them, and read the layer back.

    The small files, which this run has written itself, are removed once the large ones are complete.
    """
    use_utc(spark)
    root, rows = run_folder(spark, "bronze_layer"), read_table(spark, tables_dir, "bronze_posts")
    bronze_layer.bronze_sink(rows, root)
    until = rows.agg(F.max(bronze_layer.hour("dt"))).first()[0]
    if until is not None:
        bronze_layer.compact_bronze(spark, root, until, target_bytes)
        remove_own(spark, f"{root}/subreddit=*")
    return bronze_layer.bronze_scan(spark, root)


def junk_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.junk_filter(bronze(spark, tables_dir))


def junk_filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.junk_filter_report(bronze(spark, tables_dir))


def duplicate_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.duplicate_ingest_report(bronze(spark, tables_dir))


def text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = S.add_text_features(bronze(spark, tables_dir).withColumnRenamed("id", "post_id"), body="selftext")
    return df.select("post_id", "title_length", "body_length", "body_word_count", "has_body")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = S.add_clean_text(bronze(spark, tables_dir).withColumnRenamed("id", "post_id"), body="selftext")
    return df.select("post_id", "clean_title", "clean_body", "title_lower", "body_lower")


def post_dates(spark: SparkSession, tables_dir: str, as_of: _dt.date | str = T.DEFAULT_AS_OF) -> DataFrame:
    df = S.add_dates(bronze(spark, tables_dir).withColumnRenamed("id", "post_id"), as_of)
    return df.select("post_id", "created_utc", "created_at", "year", "month", "day", "post_age_days")


# --- gold -------------------------------------------------------------------


def write_gold(spark: SparkSession, gold_df: DataFrame, name: str) -> DataFrame:
    root = run_folder(spark, name)
    L.gold_sink(gold_df, root)
    return L.gold_scan(spark, root)


def gold_posts(spark: SparkSession, tables_dir: str, as_of: _dt.date | str = T.DEFAULT_AS_OF) -> DataFrame:
    """Write silver, enrich what a reader finds there into gold, write it by creation day and return the table."""
    words = read_table(spark, tables_dir, "sentiment_words")
    return write_gold(spark, G.gold_posts(silver_posts(spark, tables_dir, as_of), words), "gold_posts")


def medallion_refresh(spark: SparkSession, tables_dir: str, as_of: _dt.date | str = T.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild silver from all of bronze, then gold from the silver just written.

    Each table is published as a new version only after its data is complete,
    so readers never see a mix of old and new partitions.
    """
    root = run_folder(spark, "medallion")
    silver_root, gold_root = f"{root}/silver", f"{root}/gold"
    L.silver_sink(silver(spark, tables_dir, as_of), silver_root)
    words = read_table(spark, tables_dir, "sentiment_words")
    L.gold_sink(G.gold_posts(L.silver_scan(spark, silver_root), words), gold_root)
    return L.gold_scan(spark, gold_root)


def gold_date_range_scan(
    spark: SparkSession, tables_dir: str, start: _dt.date | str = "2024-01-01", end: _dt.date | str = "2024-01-31"
) -> DataFrame:
    """Write gold, then read only the day partitions between ``start`` and ``end``."""
    root = run_folder(spark, "gold_range")
    L.gold_sink(gold(spark, tables_dir), root)
    return L.gold_date_range_scan(spark, root, start, end)


def engagement_level(spark: SparkSession, tables_dir: str, low: int = 1, medium: int = 10) -> DataFrame:
    return silver(spark, tables_dir).select("post_id", "score", band("score", low, medium).alias("engagement_level"))


def topic_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = G.add_combined(silver(spark, tables_dir))
    return df.withColumns(flags(G.COMBINED)).select("post_id", *FLAG_COLUMNS)


def sentiment_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    words = read_table(spark, tables_dir, "sentiment_words")
    df = G.add_sentiment(G.add_combined(silver(spark, tables_dir)), words)
    return df.select("post_id", "sentiment")


def text_for_embedding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver(spark, tables_dir).select(
        "post_id", T.text_for_embedding("clean_title", "clean_body").alias("text_for_embedding")
    )


def keyword_match(spark: SparkSession, tables_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Whether the combined lower-cased text contains any of ``keywords`` as they are given."""
    keywords = DEFAULT_KEYWORDS if keywords is None else keywords
    df = G.add_combined(silver(spark, tables_dir))
    return df.select("post_id", F.coalesce(contains_any(G.COMBINED, keywords), F.lit(False)).alias("matched"))



# --- reference SQL ----------------------------------------------------------
# DuckDB statements over the input tables (views named after them) that state
# what the jobs above return; the tests compare each job with its statement.

# Rows the junk rule keeps: a real body or a title, without trimming.
KEPT_BRONZE_SQL = """
SELECT * FROM bronze_posts
WHERE NOT ((selftext IS NULL OR lower(selftext) IN ('', '[deleted]', '[removed]'))
           AND (title IS NULL OR title = ''))
"""

JUNK_FILTER_SQL = KEPT_BRONZE_SQL

JUNK_FILTER_REPORT_SQL = """
SELECT subreddit,
       count(*) AS rows,
       count(*) FILTER (WHERE junk) AS dropped,
       count(*) FILTER (WHERE NOT junk) AS kept,
       count(*) FILTER (WHERE NOT junk AND lower(selftext) IN ('[deleted]', '[removed]')) AS deleted_or_removed_kept
FROM (
  SELECT subreddit, selftext,
         (selftext IS NULL OR lower(selftext) IN ('', '[deleted]', '[removed]'))
         AND (title IS NULL OR title = '') AS junk
  FROM bronze_posts
)
GROUP BY subreddit
"""

DUPLICATE_INGEST_REPORT_SQL = """
WITH groups AS (
  SELECT id, min(subreddit) AS subreddit, count(*) AS copies,
         min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
  FROM bronze_posts GROUP BY id HAVING count(*) > 1
),
distinct_rows AS (
  SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM bronze_posts) GROUP BY id
),
first_score AS (
  SELECT b.id, max(b.score) AS score
  FROM bronze_posts b JOIN groups g ON g.id = b.id AND b.ingested_at = g.first_ingested GROUP BY b.id
),
last_score AS (
  SELECT b.id, max(b.score) AS score
  FROM bronze_posts b JOIN groups g ON g.id = b.id AND b.ingested_at = g.last_ingested GROUP BY b.id
)
-- rows tied on ingested_at give their largest score
SELECT g.id, g.subreddit, g.copies, g.copies - d.n AS exact_copies, g.first_ingested, g.last_ingested,
       l.score - f.score AS score_change
FROM groups g
JOIN distinct_rows d USING (id)
JOIN first_score f USING (id)
JOIN last_score l USING (id)
"""

# Unicode lower case: the full mapping turns U+0130 into i and U+0307, which DuckDB's lower() does not.

# URL: http or https, '://', then characters other than space, tab, LF, VT, FF and CR.
_URL_RE = r"https?://[^ \t\n\x0B\f\r]+"
_WORD_SEPARATORS_RE = r"[ \t\n\x0B\f\r]+"

TEXT_FEATURES_SQL = f"""
SELECT id AS post_id,
       CAST(coalesce(length(title), 0) AS INTEGER) AS title_length,
       CAST(coalesce(length(selftext), 0) AS INTEGER) AS body_length,
       CAST(CASE WHEN selftext IS NULL THEN 0
                 ELSE len(regexp_split_to_array(selftext, '{_WORD_SEPARATORS_RE}')) END AS INTEGER)
         AS body_word_count,
       coalesce(selftext <> '', false) AS has_body
FROM bronze_posts
"""

POST_DATES_SQL = """
SELECT post_id, created_utc, created_at,
       CAST(year(created_at) AS INTEGER) AS year,
       CAST(month(created_at) AS INTEGER) AS month,
       CAST(day(created_at) AS INTEGER) AS day,
       CAST(date_diff('day', CAST(created_at AS DATE), DATE '2024-03-01') AS INTEGER) AS post_age_days
FROM (SELECT id AS post_id, created_utc, make_timestamp(created_utc * 1000000) AS created_at FROM bronze_posts)
"""

CLEAN_TEXT_SQL = f"""
SELECT post_id, clean_title, clean_body,
       coalesce(lower(replace(clean_title, chr(304), 'i' || chr(775))), '') AS title_lower,
       coalesce(lower(replace(clean_body, chr(304), 'i' || chr(775))), '') AS body_lower
FROM (
  SELECT id AS post_id,
         regexp_replace(title, '{_URL_RE}', '', 'g') AS clean_title,
         regexp_replace(selftext, '{_URL_RE}', '', 'g') AS clean_body
  FROM bronze_posts
)
"""

# The silver layer with the default URL pattern and as_of 2024-03-01.
SILVER_POSTS_SQL = f"""
SELECT post_id, subreddit, author, title, body, score, num_comments, created_utc, url, created_at,
       CAST(year(created_at) AS INTEGER) AS year,
       CAST(month(created_at) AS INTEGER) AS month,
       CAST(day(created_at) AS INTEGER) AS day,
       CAST(coalesce(length(title), 0) AS INTEGER) AS title_length,
       CAST(coalesce(length(body), 0) AS INTEGER) AS body_length,
       CAST(CASE WHEN body IS NULL THEN 0
                 ELSE len(regexp_split_to_array(body, '{_WORD_SEPARATORS_RE}')) END AS INTEGER)
         AS body_word_count,
       coalesce(body <> '', false) AS has_body,
       clean_body, clean_title,
       coalesce(lower(replace(clean_body, chr(304), 'i' || chr(775))), '') AS body_lower,
       coalesce(lower(replace(clean_title, chr(304), 'i' || chr(775))), '') AS title_lower,
       CAST(date_diff('day', CAST(created_at AS DATE), DATE '2024-03-01') AS INTEGER) AS post_age_days
FROM (
  SELECT id AS post_id, subreddit, author, title, selftext AS body, score, num_comments, created_utc, url,
         make_timestamp(created_utc * 1000000) AS created_at,
         regexp_replace(title, '{_URL_RE}', '', 'g') AS clean_title,
         regexp_replace(selftext, '{_URL_RE}', '', 'g') AS clean_body
  FROM ({KEPT_BRONZE_SQL})
)
"""

SILVER_SCAN_SQL = SILVER_POSTS_SQL

ENGAGEMENT_LEVEL_SQL = f"""
SELECT post_id, score,
       CASE WHEN score <= 1 THEN 'low' WHEN score <= 10 THEN 'medium' ELSE 'high' END AS engagement_level
FROM ({SILVER_POSTS_SQL})
"""

TEXT_FOR_EMBEDDING_SQL = f"""
SELECT post_id, coalesce(clean_title, '') || chr(10) || chr(10) || coalesce(clean_body, '') AS text_for_embedding
FROM ({SILVER_POSTS_SQL})
"""

KEYWORD_MATCH_SQL = f"""
SELECT post_id,
       contains(c, 'deadline') OR contains(c, 'cant start') OR contains(c, 'panic attack') AS matched
FROM (SELECT post_id, title_lower || ' ' || body_lower AS c FROM ({SILVER_POSTS_SQL}))
"""

# Unicode white space: tab to carriage return, U+0085, and the space, line and paragraph separators.
WHITE_SPACE_CLASS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Gold: silver plus engagement band, the eight keyword flags, sentiment and embedding text.
GOLD_POSTS_SQL = f"""
WITH s AS (
  SELECT *, title_lower || ' ' || body_lower AS combined, row_number() OVER () AS rid
  FROM ({SILVER_POSTS_SQL})
),
tokens AS (
  SELECT rid, unnest(regexp_extract_all(combined, '[\\pL\\pN]+')) AS word FROM s
),
polarity AS (
  SELECT t.rid,
         bool_or(w.polarity = 'positive') AS pos,
         bool_or(w.polarity = 'negative') AS neg
  FROM tokens t JOIN sentiment_words w ON w.word = t.word
  GROUP BY t.rid
)
SELECT post_id, subreddit, author, created_at, year, month, day, score, num_comments, post_age_days,
       CASE WHEN score <= 1 THEN 'low' WHEN score <= 10 THEN 'medium' ELSE 'high' END AS engagement_level,
       len(list_filter(['work', 'job', 'boss', 'coworker', 'coworkers', 'office', 'meeting', 'deadline'],
                       lambda k: contains(combined, k))) > 0 AS is_work_related,
       len(list_filter(['relationship', 'partner', 'girlfriend', 'boyfriend', 'wife', 'husband', 'spouse',
                        'dating', 'breakup'],
                       lambda k: contains(combined, k))) > 0 AS is_relationship_related,
       len(list_filter(['focus', 'procrastinate', 'procrastination', 'productive', 'productivity',
                        'motivation', 'distracted', 'can''t start', 'cant start', 'can''t finish',
                        'cant finish'],
                       lambda k: contains(combined, k))) > 0 AS is_productivity_related,
       len(list_filter(['meds', 'medication', 'ritalin', 'adderall', 'vyvanse', 'concerta', 'stimulant',
                        'dose', 'dosage', 'mg'],
                       lambda k: contains(combined, k))) > 0 AS is_medication_related,
       len(list_filter(['school', 'class', 'classes', 'exam', 'test', 'assignment', 'homework', 'university',
                        'college', 'professor', 'semester'],
                       lambda k: contains(combined, k))) > 0 AS is_study_related,
       len(list_filter(['overwhelmed', 'overwhelm'], lambda k: contains(combined, k))) > 0 AS mentions_overwhelmed,
       len(list_filter(['burnout', 'burnt out', 'burned out'], lambda k: contains(combined, k))) > 0
         AS mentions_burnout,
       len(list_filter(['anxiety', 'anxious', 'panic attack', 'panic attacks'], lambda k: contains(combined, k))) > 0
         AS mentions_anxiety,
       CASE WHEN NOT regexp_matches(combined, '[^{WHITE_SPACE_CLASS}]') THEN 'UNKNOWN'
            WHEN coalesce(p.pos, false) AND coalesce(p.neg, false) THEN 'MIXED'
            WHEN coalesce(p.pos, false) THEN 'POSITIVE'
            WHEN coalesce(p.neg, false) THEN 'NEGATIVE'
            ELSE 'NEUTRAL' END AS sentiment,
       title, body, clean_title, clean_body,
       coalesce(clean_title, '') || chr(10) || chr(10) || coalesce(clean_body, '') AS text_for_embedding
FROM s LEFT JOIN polarity p USING (rid)
"""

GOLD_DATE_RANGE_SCAN_SQL = f"""
SELECT * FROM ({GOLD_POSTS_SQL})
WHERE make_date(year, month, day) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
"""

TOPIC_FLAGS_SQL = f"""
SELECT post_id, is_work_related, is_relationship_related, is_productivity_related, is_medication_related,
       is_study_related, mentions_overwhelmed, mentions_burnout, mentions_anxiety
FROM ({GOLD_POSTS_SQL})
"""

SENTIMENT_LEXICON_SQL = f"SELECT post_id, sentiment FROM ({GOLD_POSTS_SQL})"

BRONZE_SCAN_SQL = "SELECT * FROM bronze_posts"

# Silver with the original pattern: scheme, '://', a backslash, then capital S letters.
SILVER_POSTS_LEGACY_URLS_SQL = SILVER_POSTS_SQL.replace(_URL_RE, r"https?://\\S+")
