"""Silver to gold: engagement band, keyword flags, sentiment and embedding text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions import sentiment as S
from threadmill.functions.engagement import engagement_level
from threadmill.functions.keywords import topic_flags
from threadmill.functions.text import combined_lower, text_for_embedding
from threadmill.operators.silver import require
from threadmill.schemas import GOLD_COLUMNS

COMBINED = "_combined"


def add_combined(df: DataFrame) -> DataFrame:
    require(df, ["title_lower", "body_lower"], "gold_posts")
    return df.withColumn(COMBINED, combined_lower("title_lower", "body_lower"))


def add_sentiment(df: DataFrame, words: DataFrame | S.Lexicon | None = None, scorer: Column | None = None) -> DataFrame:
    """Label the combined text: a caller's scorer column, else the word-list labeller."""
    if scorer is not None:
        return df.withColumn("sentiment", scorer)
    if isinstance(words, S.Lexicon):
        return df.withColumn("sentiment", S.lexicon_sentiment(COMBINED, words))
    if words is None:
        return df.withColumn("sentiment", S.lexicon_sentiment(COMBINED, S.Lexicon((), ())))
    return df.withColumn("sentiment", S.lexicon_sentiment(COMBINED, S.load_lexicon(words)))


def gold_posts(
    silver: DataFrame,
    words: DataFrame | S.Lexicon | None = None,
    scorer=None,
    low: int = 1,
    medium: int = 10,
    keywords: dict[str, list[str]] | None = None,
) -> DataFrame:
    """The gold layer: one row per silver row, repeats kept, in gold column order.

    ``scorer`` is an optional function of the combined-text column returning a
    label column (for example ``threadmill.operators.models.model_sentiment``).
    """
    df = add_combined(silver)
    df = df.withColumns(
        {
            "engagement_level": engagement_level("score", low, medium),
            **topic_flags(COMBINED, keywords),
            "text_for_embedding": text_for_embedding("clean_title", "clean_body"),
        }
    )
    df = add_sentiment(df, words, None if scorer is None else scorer(F.col(COMBINED)))
    return gold_project(df)


def gold_project(df: DataFrame) -> DataFrame:
    """The gold columns that exist, in gold order."""
    return df.select(*[c for c in GOLD_COLUMNS if c in df.columns])
