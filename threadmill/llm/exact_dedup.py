"""Exact duplicates: equal texts form a group, and the largest ``doc_id`` of a group stays.

Texts are grouped by a 128-bit digest together with their bytes, so two texts
that share a digest are never taken for copies.  Spark combines copies inside
each task before the shuffle, so a text that makes up a third of the corpus
costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.tables import read_corpus, saved


def digest128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def mark_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = digest128) -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows with the text), ``kept``
    and ``text_sha256``.  A null text counts as empty.  A null ``doc_id`` is kept
    only where no row of the group has an id.  Rows that repeat an id and a text
    are all returned and marked alike.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))

    def groups(of: DataFrame) -> DataFrame:
        return of.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))

    by_digest = saved(
        groups(rows).groupBy("digest").agg(
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.count(F.lit(1)).alias("texts"),
        ),
        "exact-groups",
    )
    members = rows.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256"))
    marked = members.join(by_digest.where("texts = 1").drop("texts"), "digest")
    shared = by_digest.where("texts > 1").select("digest")
    if not shared.isEmpty():
        # Different texts under one digest: their rows are told apart by the texts themselves.
        clashing = rows.join(shared, "digest", "left_semi")
        told_apart = clashing.join(groups(clashing), ["digest", "text"]).withColumn("text_sha256", F.sha2("text", 256))
        marked = marked.unionByName(told_apart.select(marked.columns))
    return marked.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns.

    A null text counts as empty.  Of rows with the same text the largest
    ``doc_id`` stays; of rows that repeat that id, any one.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"], F.col("text").isNull().alias("no text"))
    text = F.coalesce("text", F.lit(""))
    id_or_least = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"))
    kept = docs.groupBy(digest128(text).alias("digest"), text.alias("text")).agg(F.max_by(row, id_or_least).alias("row"))
    columns = {name: F.col("row").getField(name) for name in docs.columns if name != "text"}
    columns["text"] = F.when(~F.col("row").getField("no text"), F.col("text"))
    return kept.select(*[columns[name].alias(name) for name in docs.columns])


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_duplicates(read_corpus(spark, tables_dir))
