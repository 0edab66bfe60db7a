"""Shared steps of the jobs: read the inputs, build silver and gold lazily."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.text import DEFAULT_AS_OF, URL_PATTERN
from threadmill.operators.gold import gold_posts
from threadmill.operators.silver import silver_posts
from threadmill.session import use_utc
from threadmill.sources.tables import read_table


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Split a scan into at least the session's parallelism before text-heavy work.

    Inputs of many files already scan in parallel and are left alone; a single
    large file would otherwise be cleaned by one task.
    """
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, tables_dir, "bronze_posts"), spark)


def silver(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.date | str | None = DEFAULT_AS_OF,
    url_pattern: str = URL_PATTERN,
) -> DataFrame:
    return silver_posts(bronze(spark, tables_dir), as_of=as_of, url_pattern=url_pattern)


def gold(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    words = read_table(spark, tables_dir, "sentiment_words")
    return gold_posts(silver(spark, tables_dir, as_of), words)
