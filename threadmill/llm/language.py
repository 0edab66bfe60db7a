"""Language of a text by the nearest centroid of character n-grams.

Letters are hashed in threes into buckets, and a text is the TF-IDF vector of
its buckets.  A bounded sample of labelled documents of each language is
clustered by cosine, so that a language can have several kinds of text.  A new
text gets the language of its nearest centroid, and is marked as rejected where
it is farther from it than nearly all of the sample was.

How many documents have a bucket is counted over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.tables import held_out, read_corpus

#: Labelled documents learned from, for each language and in all.
EXAMPLES_PER_LANGUAGE = 400
MAX_EXAMPLES = 20_000
CLUSTERS = 3
BUCKETS = 4096
#: Share of a language's examples that are nearer to their centroid than the limit.
ACCEPTED = 0.995
#: Characters that are counted at once.
CHARS_AT_ONCE = 1_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Rows of bucket counts for runs of texts; a text without letters has zeros only."""
    run, chars = [], 0
    for i, text in enumerate(texts):
        run.append((text or "").lower())
        chars += len(run[-1])
        if chars >= CHARS_AT_ONCE or len(run) == 256 or i == len(texts) - 1:
            # Two spaces part the texts, so no n-gram spans two of them.
            size = np.array([len(t) + 2 for t in run])
            code = np.frombuffer("".join(t + "  " for t in run).encode("utf-32-le", "surrogatepass"), np.uint32)
            code = np.where(letters()[code], code, np.uint32(32))
            before, after = np.r_[np.uint32(32), code[:-1]], np.r_[code[1:], np.uint32(32)]
            hashed = (before * np.uint32(0x9E3779B1) ^ code * np.uint32(0x85EBCA77)) * np.uint32(5) + after * np.uint32(0xC2B2AE3D)
            bucket = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
            cell = np.repeat(np.arange(len(run)) * BUCKETS, size) + bucket
            yield np.bincount(cell[code != 32], minlength=len(run) * BUCKETS).reshape(len(run), BUCKETS)
            run, chars = [], 0


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.sqrt(counts, dtype=np.float32) * idf
    return weights / np.maximum(np.sqrt(np.einsum("ij,ij->i", weights, weights)), 1e-9)[:, None]


def cluster(vectors: np.ndarray, clusters: int = CLUSTERS) -> np.ndarray:
    """Unit centroids by k-means on cosine, started from far-apart examples."""
    start = [int(np.argmax(vectors @ vectors.sum(axis=0)))]
    while len(start) < min(clusters, len(vectors)):
        start.append(int(np.argmin((vectors @ vectors[start].T).max(axis=1))))
    centroids = vectors[start]
    for _ in range(15):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.array([vectors[nearest == c].sum(axis=0) for c in range(len(centroids)) if (nearest == c).any()])
        moved = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
        if moved.shape == centroids.shape and np.allclose(moved, centroids):
            break
        centroids = moved
    return centroids


@dataclass
class LanguageModel:
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    #: Least cosine of each centroid's texts.
    least: np.ndarray


def fit(docs: DataFrame) -> LanguageModel | None:
    """A model from ``text`` and ``lang`` of the rows of ``docs`` where ``learn`` is true.

    Other rows teach nothing, not even how common n-grams are.  Rows without an id teach only that.  Of a
    language's documents those with the smallest hashes of their ids are examples, and all rows of a repeated
    id.  Among equally near languages the first one learned wins.  None if nothing can be learned.
    """
    docs = docs.where("learn and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = docs.where("doc_id is not null").select("doc_id", "lang")
    ids = ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= EXAMPLES_PER_LANGUAGE)
    # At most MAX_EXAMPLES ids; the first examples of every language come first.
    ids = ids.orderBy("place", "lang").limit(MAX_EXAMPLES).select("doc_id").distinct()

    def occurring(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for counts in gram_counts(batch["text"].tolist()):
                seen += (counts > 0).sum(axis=0)
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "docs": np.r_[rows, seen]})

    found = docs.select("text").mapInPandas(occurring, "bucket int, docs long").groupBy("bucket").agg(F.sum("docs"))
    frequency = dict(found.collect())
    if not frequency:
        return None
    idf = np.log((1 + frequency[-1]) / (1 + np.array([frequency[b] for b in range(BUCKETS)]))).astype(np.float32) + np.float32(0.01)

    def centroids(examples: pd.DataFrame) -> pd.DataFrame:
        vectors = np.concatenate([unit_vectors(c, idf) for c in gram_counts(examples["text"].tolist())])
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centres = cluster(vectors)
        near = vectors @ centres.T
        own = [near[np.argmax(near, axis=1) == c, c] for c in range(len(centres))]
        least = [float(np.quantile(o, 1 - ACCEPTED)) if len(o) else 1.0 for o in own]
        return pd.DataFrame({"lang": examples["lang"].iloc[0], "centroid": list(centres), "least": least})

    examples = docs.select("doc_id", "text", "lang").join(F.broadcast(ids), "doc_id")
    rows = examples.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, least double").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["least"]))
    return LanguageModel(
        idf, [r["lang"] for r in rows], np.array([r["centroid"] for r in rows], np.float32), np.array([r["least"] for r in rows])
    )


def language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang``, ``score`` (cosine to the nearest centroid) and ``rejected``.

    A null text or one without letters is ``und`` with score 0, and so is every text without a model.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            names, scores, far = [], [], []
            for counts in gram_counts(texts.tolist()) if model else ():
                near = unit_vectors(counts, model.idf) @ model.centroids.T
                best = np.argmax(near, axis=1)
                score = near[np.arange(len(near)), best]
                blank = ~counts.any(axis=1)
                names += [UNKNOWN if b else model.languages[i] for b, i in zip(blank, best, strict=True)]
                scores += np.where(blank, 0, np.clip(score, 0, 1)).tolist()
                far += (blank | (score < model.least[best])).tolist()
            if not model:
                names, scores, far = [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
            yield pd.DataFrame({"lang": names, "score": scores, "rejected": far})

    return F.pandas_udf(predict, "lang string, score double, rejected boolean")(text)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned without the held-out documents."""
    docs = read_corpus(spark, tables_dir)
    model = fit(docs.withColumn("learn", ~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
