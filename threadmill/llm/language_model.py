"""Katz backoff language model over words, learned from and applied to whole corpora as tables.

A word's probability after another comes from their count as neighbours, with
small counts discounted by Good-Turing (Katz, "Estimation of probabilities from
sparse data", 1987).  What the discounts free goes to the words never seen there,
in proportion to their own, likewise discounted probabilities; what those free
goes to unknown words.  Every history also has one imagined event more than were
counted, so something is always left for unseen words.  Each distribution adds
up to one exactly.

The model is three tables: counts of words, counts of neighbours and the weight of
each history's backoff.  Scoring joins the tokens to them.  Neighbours are joined by
a 64-bit hash.  Those of the texts held out from learning are listed along with the
counted ones, so that each is looked up and backs off once for all texts together.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.tables import read_corpus, saved, shuffles_removed
from threadmill.session import run_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Ends each text and, as a history, begins it.  No word is empty.
END = ""
#: Counts up to this are discounted; larger ones are taken as reliable.
DISCOUNTED = 5
#: A word with more than this share of all tokens is looked up in memory, so there are at most 2**18 of them.
FREQUENT_SHARE = 1 / (1 << 18)
#: Neighbours are counted, and documents learned from are scored, in so many portions, which bounds the disk that a shuffle takes.
PORTIONS = 2


@dataclass(frozen=True)
class KatzModel:
    words: DataFrame
    """``word`` and ``n``, its count."""
    pairs: DataFrame
    """``pair``, its ``history`` and ``word``, its count ``n``, zero if only held-out texts have it, and the
    partitions ``held_out``, whether any of these has it, and ``repeated``, whether n is above one."""
    histories: DataFrame | None
    """``history`` and ``backoff``, log10 of its backoff weight times its count plus one."""
    tokens: int
    types: int
    word_discounts: list[float]
    pair_discounts: list[float]
    unknown: float
    """Probability of all unknown words together."""
    scale: float
    """Makes the discounted word probabilities add up to the rest."""

    def pair_log(self) -> Column:
        """Log10 of the discounted count of a row of ``pairs``."""
        return F.log10(discounted(F.col("n"), self.pair_discounts))

    def word_probability(self, n: Column) -> Column:
        """Of a word with count ``n``; null stands for an unknown word."""
        known = discounted(n, self.word_discounts) * (self.scale / max(self.tokens, 1))
        return F.coalesce(known, F.lit(self.unknown))


def tokens(docs: DataFrame) -> Column:
    """The words of a text, A to Z lower-cased, and its end."""
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_append(F.filter(F.split(lowered, WHITE_SPACE), lambda w: w != ""), F.lit(END))


def neighbours(docs: DataFrame) -> DataFrame:
    """``docs`` with a row and its ``pair``, the word before and the word itself, for every token instead of the text."""
    kept = [c for c in docs.columns if c != "text"]
    listed = docs.select(*kept, tokens(docs).alias("word"))
    both = F.arrays_zip(F.concat(F.array(F.lit(END)), "word").alias("history"), F.col("word"))
    listed = listed.select(*kept, F.inline(both).alias("history", "word")).where("word is not null")
    # No word has a space.  One text takes less room in a shuffle than two.
    return listed.select(*kept, F.concat_ws(" ", "history", "word").alias("pair"))


def pair_key() -> Column:
    return F.xxhash64("pair")


def good_turing(number: dict[int, int]) -> list[float]:
    """Share of each count from 1 to ``DISCOUNTED`` that stays; ``number`` says how many events have a count.

    Where the numbers are too few or too uneven for Good-Turing, r / (r + 1) of a count r stays.
    """
    counts = range(1, DISCOUNTED + 1)
    if all(number.get(r, 0) for r in [*counts, DISCOUNTED + 1]):
        above = (DISCOUNTED + 1) * number[DISCOUNTED + 1] / number[1]
        if above < 1:
            kept = [((r + 1) * number[r + 1] / number[r] / r - above) / (1 - above) for r in counts]
            if all(0 < k < 1 for k in kept):
                return kept
    return [r / (r + 1) for r in counts]


def discounted(n: Column, kept: list[float]) -> Column:
    share = F.element_at(F.array(*[F.lit(k) for k in kept]), F.least(n, F.lit(DISCOUNTED)).cast("int"))
    return F.when(n <= DISCOUNTED, n * share).otherwise(n.cast("double"))


def count_numbers(counted: DataFrame) -> dict[int, int]:
    return {r.n: r["count"] for r in counted.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()}


def with_word_counts(rows: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """``rows`` with ``word_n``, the count of ``word``, null if unknown.  Frequent words don't meet in one task."""
    words = words.select("word", F.col("n").alias("word_n"))
    frequent = F.broadcast(words.where(F.col("word_n") > total * FREQUENT_SHARE))
    others = rows.join(frequent.select("word"), "word", "left_anti").join(words, "word", "left")
    return rows.join(frequent, "word").unionByName(others)


def fit(docs: DataFrame) -> KatzModel:
    """Learn from the texts of ``docs`` whose ``held_out`` is false; a null text counts as empty.  Without any every word is unknown."""
    folder = run_folder(docs.sparkSession, "lm-pairs")
    for i in range(PORTIONS):
        # All copies of a pair are in one portion.
        found = neighbours(docs.select("held_out", "text")).where(F.pmod(pair_key(), F.lit(PORTIONS)) == i)
        counted = found.groupBy("pair").agg(F.count_if(~F.col("held_out")).alias("n"), F.bool_or("held_out").alias("held_out"))
        counted = counted.withColumn("repeated", F.col("n") > 1)
        with shuffles_removed(docs.sparkSession):
            counted.write.mode("append").partitionBy("held_out", "repeated").parquet(folder)
    pairs = docs.sparkSession.read.schema(counted.schema).parquet(folder)
    pairs = pairs.withColumns({"history": F.substring_index("pair", " ", 1), "word": F.substring_index("pair", " ", -1)})
    learned = pairs.where("n > 0")
    pair_kept = good_turing(count_numbers(learned))

    words = saved(learned.groupBy("word").agg(F.sum("n").alias("n")), "lm-words")
    total, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    numbers = count_numbers(words)
    kept = good_turing(numbers)
    freed = sum((1 - k) * r * numbers.get(r, 0) for r, k in enumerate(kept, 1))
    unknown = max(freed, total / (total + 1)) / total if total else 1.0
    scale = (1 - unknown) * total / (total - freed) if total else 1.0
    model = KatzModel(words, pairs, None, total, types, kept, pair_kept, unknown, scale)

    seen = with_word_counts(learned.select("history", "word", "n"), words, total).groupBy("history").agg(
        F.sum("n").alias("n"),
        F.sum(discounted(F.col("n"), pair_kept)).alias("kept"),
        F.sum(model.word_probability(F.col("word_n"))).alias("known"),
    )
    # (1 - kept / (n + 1)) / (1 - known), times n + 1.  Unknown words are never seen, so known stays below one.
    backoff = F.log10((F.col("n") + 1 - F.col("kept")) / F.greatest(1 - F.col("known"), F.lit(unknown)))
    return replace(model, histories=saved(seen.select("history", backoff.alias("backoff")), "lm-histories"))


def word_sums(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Per ``doc_id``: ``n_tokens``, ``n_known`` and ``logs``, the sum of log10(count + 1) over its tokens."""
    found = with_word_counts(docs.select("doc_id", F.explode(tokens(docs)).alias("word")), model.words, model.tokens)
    return found.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.count("word_n").alias("n_known"),
        F.sum(F.log10(F.coalesce("word_n", F.lit(0)) + 1)).alias("logs"),
    )


def pair_sums_learned(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Per ``doc_id`` the sum of log10(discounted count) over its neighbours, for documents the model has learned from.

    All their neighbours have been counted, so those that aren't found among the repeated ones occurred once.
    """
    repeated = model.pairs.where("repeated").select(pair_key().alias("key"), model.pair_log().alias("log"))
    found = neighbours(docs.select("doc_id", "text")).select("doc_id", pair_key().alias("key")).join(repeated, "key", "left")
    once = F.lit(float(np.log10(model.pair_discounts[0])))
    return found.groupBy("doc_id").agg(F.sum(F.coalesce("log", once)).alias("pair_logs"))


def pair_sums_new(docs: DataFrame, model: KatzModel) -> DataFrame:
    """As ``pair_sums_learned`` for the held-out documents; unseen neighbours back off to the word's own probability.

    Each pair backs off once, however many documents have it.
    """
    asked = model.pairs.where("held_out")
    seen = asked.where("n > 0").select(pair_key().alias("key"), model.pair_log().alias("log"))
    unseen = with_word_counts(asked.where("n = 0").select("pair", "history", "word"), model.words, model.tokens)
    log = F.coalesce("backoff", F.lit(0.0)) + F.log10(model.word_probability(F.col("word_n")))
    unseen = unseen.join(model.histories, "history", "left").select(pair_key().alias("key"), log.alias("log"))
    found = neighbours(docs.select("doc_id", "text")).select("doc_id", pair_key().alias("key"))
    return found.join(seen.unionByName(unseen), "key").groupBy("doc_id").agg(F.sum("log").alias("pair_logs"))


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents where ``held_out`` is false and score all.

    Returns one row per ``doc_id``: ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in the learned texts), ``train_tokens``,
    ``base_score`` (log10 probability by word counts plus one) and ``score`` (by the
    model).  A null text counts as empty, a null ``held_out`` as false.  Rows that share an id, null
    included, are scored together, their texts one after the other.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned, new = docs.where("not held_out"), docs.where("held_out")
    model = fit(docs)
    portion = F.pmod(F.xxhash64("doc_id"), F.lit(PORTIONS))
    sums = saved(pair_sums_new(new, model), "lm-scores").withColumn("held_out", F.lit(True))
    for i in range(PORTIONS):
        part = saved(pair_sums_learned(learned.where(portion == i), model), "lm-scores")
        sums = sums.unionByName(part.withColumn("held_out", F.lit(False)))
    counts = word_sums(docs, model)
    # An id has one checksum, so it is held out or not as a whole.
    empty = [F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("logs")]
    rows = sums.select("doc_id", "held_out", *empty, "pair_logs").unionByName(
        counts.select("doc_id", F.lit(None).cast("boolean").alias("held_out"), "n_tokens", "n_known", "logs", F.lit(0.0).alias("pair_logs"))
    )
    rows = rows.groupBy("doc_id").agg(F.max("held_out").alias("held_out"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs", "pair_logs")])
    return rows.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))).alias("base_score"),
        (F.col("pair_logs") - F.col("logs")).alias("score"),
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from the six sevenths whose id's checksum isn't 2 modulo 7."""
    return score(read_corpus(spark, tables_dir), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
