"""Declared schemas and column orders of every layer.

Reading with a declared schema avoids an inference pass over the raw layer
and keeps types stable when a batch lacks a field.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One feed listing row as returned by a poll; created_utc may carry a fraction.
LISTING = _schema(
    [
        ("id", StringType()),
        ("created_utc", DoubleType()),
        ("title", StringType()),
        ("selftext", StringType()),
        ("score", LongType()),
        ("num_comments", LongType()),
        ("author", StringType()),
        ("permalink", StringType()),
        ("subreddit", StringType()),
        ("fetched_at", TimestampType()),
    ]
)

# The bronze record; subreddit and dt are also the batch folder names.
BRONZE = _schema(
    [
        ("id", StringType()),
        ("created_utc", LongType()),
        ("title", StringType()),
        ("selftext", StringType()),
        ("score", LongType()),
        ("num_comments", LongType()),
        ("author", StringType()),
        ("permalink", StringType()),
        ("subreddit", StringType()),
        ("ingested_at", LongType()),
        ("url", StringType()),
        ("dt", StringType()),
    ]
)

BRONZE_RECORD_COLUMNS = [
    "id",
    "created_utc",
    "title",
    "selftext",
    "score",
    "num_comments",
    "author",
    "permalink",
    "subreddit",
    "ingested_at",
    "dt",
]

# One row per post: its latest record and when it was first ingested.
CURRENT_POSTS = _schema(
    [(f.name, f.dataType) for f in BRONZE.fields if f.name not in ("url", "dt")] + [("first_ingested", LongType())]
)

CHECKPOINT = _schema(
    [
        ("subreddit", StringType()),
        ("last_created_utc", LongType()),
        ("updated_at", TimestampType()),
    ]
)

SILVER = _schema(
    [
        ("post_id", StringType()),
        ("subreddit", StringType()),
        ("author", StringType()),
        ("title", StringType()),
        ("body", StringType()),
        ("score", LongType()),
        ("num_comments", LongType()),
        ("created_utc", LongType()),
        ("url", StringType()),
        ("created_at", TimestampType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("day", IntegerType()),
        ("title_length", IntegerType()),
        ("body_length", IntegerType()),
        ("body_word_count", IntegerType()),
        ("has_body", BooleanType()),
        ("clean_body", StringType()),
        ("clean_title", StringType()),
        ("body_lower", StringType()),
        ("title_lower", StringType()),
        ("post_age_days", IntegerType()),
    ]
)
SILVER_COLUMNS = SILVER.fieldNames()

FLAG_COLUMNS = [
    "is_work_related",
    "is_relationship_related",
    "is_productivity_related",
    "is_medication_related",
    "is_study_related",
    "mentions_overwhelmed",
    "mentions_burnout",
    "mentions_anxiety",
]

GOLD = _schema(
    [
        ("post_id", StringType()),
        ("subreddit", StringType()),
        ("author", StringType()),
        ("created_at", TimestampType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("day", IntegerType()),
        ("score", LongType()),
        ("num_comments", LongType()),
        ("post_age_days", IntegerType()),
        ("engagement_level", StringType()),
    ]
    + [(name, BooleanType()) for name in FLAG_COLUMNS]
    + [
        ("sentiment", StringType()),
        ("title", StringType()),
        ("body", StringType()),
        ("clean_title", StringType()),
        ("clean_body", StringType()),
        ("text_for_embedding", StringType()),
    ]
)
GOLD_COLUMNS = GOLD.fieldNames()

DATE_PARTITIONS = ["year", "month", "day"]

POST_VECTORS = _schema(
    [
        ("vector_id", LongType()),
        ("post_id", StringType()),
        ("model", StringType()),
        ("embedding", ArrayType(FloatType())),
        ("embedded_at", TimestampType()),
    ]
)

# The search corpus with its vectors; the digest tells texts apart without reading them.
CORPUS_VECTORS = _schema(
    [
        ("post_id", StringType()),
        ("search_text", StringType()),
        ("embedding", ArrayType(FloatType())),
        ("text_digest", StringType()),
    ]
)

SEARCH_REQUESTS = _schema(
    [
        ("request_id", LongType()),
        ("query", StringType()),
        ("k", IntegerType()),
        ("model", StringType()),
        ("query_embedding", ArrayType(FloatType())),
        ("requested_at", TimestampType()),
    ]
)

# One row per text and run that sent it to a sentiment model; the digest stands for the text.
SENTIMENT_LABELS = _schema([("digest", StringType()), ("sentiment", StringType()), ("run", StringType())])

SENTIMENT_WORDS = _schema([("word", StringType()), ("polarity", StringType())])


def project(df, columns: list[str]):
    """Select the listed columns that ``df`` has, in the listed order."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])
