"""Bronze to silver: rename, drop junk, add timestamps, text features and clean text.

Every step is row-local, so the job has no shuffle and the same function
accepts a streaming DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions import text as T
from threadmill.schemas import SILVER_COLUMNS

# Bronze field -> silver column, in silver order; fields a batch lacks are skipped.
DEFAULT_MAPPING: dict[str, str] = {
    "id": "post_id",
    "subreddit": "subreddit",
    "author": "author",
    "title": "title",
    "selftext": "body",
    "score": "score",
    "num_comments": "num_comments",
    "created_utc": "created_utc",
    "url": "url",
}

JUNK_BODIES = ["", "[deleted]", "[removed]"]


def require(df: DataFrame, columns: list[str], job: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{job} needs column(s) {missing}; the input has {df.columns}")


def select_rename(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Keep the mapped columns that exist, renamed, in mapping order."""
    mapping = DEFAULT_MAPPING if mapping is None else mapping
    present = set(df.columns)
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items() if src in present])


def is_junk(body: Column | str, title: Column | str) -> Column:
    """Neither a real body (NULL, '', '[deleted]' or '[removed]', any case) nor a title (NULL or '').

    Nothing is trimmed: a body of ' [deleted]' or a title of ' ' is real.
    """
    body = F.col(body) if isinstance(body, str) else body
    title = F.col(title) if isinstance(title, str) else title
    junk_body = F.coalesce(F.lower(body).isin(*JUNK_BODIES), F.lit(True))
    no_title = F.coalesce(F.length(title) == 0, F.lit(True))
    return junk_body & no_title


def junk_filter(df: DataFrame, body: str = "selftext", title: str = "title") -> DataFrame:
    """Drop rows with neither a real body nor a title; other rows are kept unchanged."""
    require(df, [body, title], "junk_filter")
    return df.filter(~is_junk(body, title))


def add_dates(df: DataFrame, as_of: _dt.date | str | None = T.DEFAULT_AS_OF) -> DataFrame:
    """created_at, year, month, day and post_age_days; skipped when created_utc is absent."""
    if "created_utc" not in df.columns:
        return df
    df = df.withColumn("created_at", T.created_at("created_utc"))
    return df.withColumns({**T.date_parts("created_at"), "post_age_days": T.post_age_days("created_at", as_of)})


def add_text_features(df: DataFrame, title: str = "title", body: str = "body") -> DataFrame:
    return df.withColumns(
        {
            "title_length": T.text_length(title),
            "body_length": T.text_length(body),
            "body_word_count": T.body_word_count(body),
            "has_body": T.has_body(body),
        }
    )


def add_clean_text(df: DataFrame, pattern: str = T.URL_PATTERN, title: str = "title", body: str = "body") -> DataFrame:
    df = df.withColumns({"clean_body": T.strip_urls(body, pattern), "clean_title": T.strip_urls(title, pattern)})
    return df.withColumns({"body_lower": T.lower_text("clean_body"), "title_lower": T.lower_text("clean_title")})


def silver_posts(
    bronze: DataFrame,
    as_of: _dt.date | str | None = T.DEFAULT_AS_OF,
    url_pattern: str = T.URL_PATTERN,
    mapping: dict[str, str] | None = None,
) -> DataFrame:
    """The silver layer: one row per non-junk bronze row, repeats kept, in silver column order.

    ``as_of=None`` measures post age against the current date; the default pins
    it so a rebuild gives the same table.  The session should use UTC.
    """
    require(bronze, ["title", "selftext"], "silver_posts")
    kept = junk_filter(bronze)
    renamed = select_rename(kept, mapping)
    out = add_clean_text(add_text_features(add_dates(renamed, as_of)), url_pattern)
    return out.select(*[c for c in SILVER_COLUMNS if c in out.columns])
