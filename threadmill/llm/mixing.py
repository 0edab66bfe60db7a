"""Mixing sources to target weights: how often each document is used, and in which order.

A source's weight is its share of the corpus raised to an exponent between 0
(all sources alike) and 1 (as the corpus is).  Shares are measured in UTF-8 bytes,
which stand in for tokens and also grow with texts written without spaces.  The exponent is bisected until
the mix meets a limit on repetition or a target entropy.  Each source's part of
the budget is then filled with whole passes over its documents, each pass in a
new order of blocks, and a last pass that stops where the budget ends.  A
position between 0 and 1 interleaves the sources: any stretch of positions
holds them by their weights.

Everything is DataFrame functions.  A source is cut into at most ``BLOCKS``
blocks, so running sums see that many rows however large the source is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.tables import read_corpus, saved

BLOCKS = 1024
SEED = 42
#: Exponents tried in one pass over the shares, and passes (16^-7 is below 1e-8).
STEPS = 16
PASSES = 7


def _block(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(BLOCKS)).cast("int")


def _bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, at least one, so that every document counts."""
    return F.greatest(F.octet_length(F.coalesce(text, F.lit(""))), F.lit(1)).cast("long")


def find_exponent(shares: DataFrame, repetition_limit: float | None, target_entropy: float | None) -> float:
    """The exponent for ``shares`` (column ``share``, summing to 1).

    With ``repetition_limit``, the smallest exponent at which no source is used
    more than that many times as often as any other.  With ``target_entropy``
    (natural logarithm), the exponent whose weights have that entropy, or the
    nearest end of the range.
    """

    def meets(power: float, total: float, weighted: float, least: float, most: float) -> bool:
        if repetition_limit is not None:
            return (1 - power) * (most - least) <= math.log(repetition_limit)
        return math.log(total) - power * weighted / total <= target_entropy

    low, high, log = 0.0, 1.0, F.log("share")
    for _ in range(PASSES):
        powers = [low + (high - low) * k / STEPS for k in range(STEPS + 1)]
        sums = [s for p in powers for s in (F.sum(F.exp(p * log)), F.sum(F.exp(p * log) * log))]
        least, most, *found = shares.agg(F.min(log), F.max(log), *sums).first()
        if least is None:
            return 1.0
        # Both measures fall as the exponent grows: the first that meets the target ends the bracket.
        k = next((k for k, p in enumerate(powers) if meets(p, found[2 * k], found[2 * k + 1], least, most)), STEPS)
        low, high = powers[max(k - 1, 0)], powers[k]
    return high


def mix_plan(
    docs: DataFrame,
    repetition_limit: float | None = 2.0,
    target_entropy: float | None = None,
    budget_bytes: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Which blocks of each source are used in which pass: ``source``, ``block``, ``epoch``, ``position``, ``weight``.

    Without ``budget_bytes`` the budget is the smallest that uses every document at least once.
    """
    source = F.coalesce("source", F.lit(""))
    blocks = docs.groupBy(source.alias("source"), _block(F.col("doc_id"), seed).alias("block"))
    blocks = saved(blocks.agg(F.sum(_bytes(F.col("text"))).alias("bytes")), "mix-blocks")
    total = blocks.agg(F.sum("bytes")).first()[0] or 0
    sources = blocks.groupBy("source").agg(F.sum("bytes").alias("source_bytes"))
    sources = saved(sources.withColumn("share", F.col("source_bytes") / F.lit(float(max(total, 1)))), "mix-shares")
    power = find_exponent(sources, repetition_limit, target_entropy)
    norm, largest = sources.agg(F.sum(F.pow("share", F.lit(power))), F.max("share")).first()
    budget = budget_bytes if budget_bytes is not None else total * (norm or 1.0) * (largest or 1.0) ** (1 - power)

    weight = F.pow("share", F.lit(power)) / F.lit(norm or 1.0)
    sources = sources.withColumn("weight", weight).withColumn("allotted", F.col("weight") * F.lit(float(budget)))
    passes = F.sequence(F.lit(0), F.ceil(F.col("allotted") / F.col("source_bytes")).cast("int") - 1)
    epochs = sources.where("allotted > 0").withColumn("epoch", F.explode(passes))
    order = F.xxhash64("source", "epoch", "block", F.lit(seed))
    before = Window.partitionBy("source", "epoch").orderBy(order, "block").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("epoch") * F.col("source_bytes") + F.sum("bytes").over(before) - F.col("bytes") / 2
    plan = epochs.join(blocks, "source").withColumn("position", middle / F.col("allotted")).where("position < 1")
    return saved(plan.select("source", "block", "epoch", "position", "weight"), "mix-plan")


def mix(docs: DataFrame, seed: int = SEED, **target: float | None) -> DataFrame:
    """``row`` (all columns of ``docs``), ``epoch``, ``position`` and ``weight`` for every use of a document.

    A null source counts as the empty one, an empty text as one byte.
    Rows that repeat an id, or have none, are used together.  See ``mix_plan`` for the target.
    """
    plan = mix_plan(docs, seed=seed, **target)
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        F.coalesce("source", F.lit("")).alias("source"),
        _block(F.col("doc_id"), seed).alias("block"),
    )
    return rows.join(plan, ["source", "block"]).select("row", "epoch", "position", "weight")


def mixed_order(docs: DataFrame, **target: float | None) -> DataFrame:
    """The mixed documents with the columns of ``docs``, in the order of the mix."""
    # Documents of a block share a position; the second key lets them spread over several tasks.
    order = ["position", F.xxhash64("row.doc_id")]
    uses = mix(docs, **target).repartitionByRange(*order).sortWithinPartitions(*order)
    return uses.select(*[F.col("row").getField(name).alias(name) for name in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every use of every document when no source is repeated more than twice as often as another."""
    uses = mix(read_corpus(spark, tables_dir).select("doc_id", "source", "text"), repetition_limit=2.0)
    return uses.select("row.doc_id", "row.source", "epoch", "position", "weight")
