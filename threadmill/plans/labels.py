"""Sentiment labels from a costly model, kept between runs so that each text is sent once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.sentiment import ERROR
from threadmill.functions.text import is_usable
from threadmill.operators.gold import COMBINED, add_combined
from threadmill.operators.models import Scorer, model_sentiment
from threadmill.schemas import SENTIMENT_LABELS
from threadmill.sources import layers as L
from threadmill.sources.versions import current_version, new_name


def texts_to_label(silver: DataFrame) -> DataFrame:
    """``digest``, ``text`` and how many ``posts`` have it, for every distinct combined text that isn't blank."""
    texts = add_combined(silver).where(is_usable(COMBINED)).select(F.sha2(COMBINED, 256).alias("digest"), F.col(COMBINED).alias("text"))
    return texts.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("posts"))


def stored_labels(spark: SparkSession, root: str) -> DataFrame:
    """The newest label of every text in the table at ``root``, and how many runs sent it to the model."""
    sent = L.read_folders(spark, root, list(current_version(spark, root).folders), SENTIMENT_LABELS)
    newest = F.max_by("sentiment", "run").alias("sentiment")
    return sent.groupBy("digest").agg(newest, F.count(F.lit(1)).cast("int").alias("calls"))


def backfill_sentiment(spark: SparkSession, silver: DataFrame, root: str, make_scorer: Callable[[], Scorer]) -> None:
    """Label the texts of ``silver`` that the table at ``root`` lacks or for which the model failed before.

    A text whose call fails is stored as 'ERROR' and sent again by the next run; one without a reply is 'UNKNOWN'.
    """
    done = stored_labels(spark, root).where(F.col("sentiment") != ERROR)
    missing = texts_to_label(silver).join(done, "digest", "left_anti")
    run = new_name()
    L.add_batch(missing.select("digest", model_sentiment("text", make_scorer).alias("sentiment"), F.lit(run).alias("run")), root, run)


def labelled_texts(spark: SparkSession, silver: DataFrame, root: str) -> DataFrame:
    """Every text of ``silver`` with its stored label, how often it was sent and how many posts have it."""
    return texts_to_label(silver).join(stored_labels(spark, root), "digest").select("text", "sentiment", "calls", "posts")
