"""Toxicity from the nearest labelled examples.

A bounded sample of labelled documents is turned into TF-IDF vectors over the
terms that occur unevenly in the two classes.  A document's nearest examples by
cosine are found exactly in an inverted index whose posting lists are cut into
blocks with their largest weight: blocks that cannot reach the best scores found
so far are never opened.  The examples vote by similarity, and a logistic curve
fitted to the examples' own votes turns the vote into a probability.

Term frequencies across documents are counted over the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.tables import held_out, read_corpus, saved

#: Labelled documents learned from, for each class, and terms kept: bounds on what the driver holds.
EXAMPLES_PER_CLASS = 2500
MAX_TERMS = 5000
#: A term must occur in so many examples, and in this share of the rarer class's number, so that a family of
#: near copies doesn't pass for a pattern; and it must be this unevenly spread (chi-square, 1 degree of freedom).
MIN_EXAMPLES, MIN_SHARE = 4, 0.01
MIN_CHI_SQUARE = 20.0
NEIGHBOURS = 15
BLOCK = 64
REJECT_AT = 0.7

WORD = re.compile(r"\w+")
#: Words whose terms a task remembers.
REMEMBERED = 500_000


def terms_of(word: str) -> tuple[str, ...]:
    """A lower-case word and its beginnings of 4 to 6 letters, which join inflected forms."""
    return (word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) > n))


class WordTerms(dict):
    """Numbers of the known terms of each word, worked out when it is first looked up."""

    def __init__(self, number: dict[str, int]):
        super().__init__()
        self.number = number

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self[word] = tuple(self.number[t] for t in terms_of(word) if t in self.number)
        return found


class Vectors:
    """Counts of known terms in texts."""

    def __init__(self, terms: list[str]):
        self.known = WordTerms({t: i for i, t in enumerate(terms)})

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the terms in a text, ascending, and how often each occurs."""
        if len(self.known) > REMEMBERED:
            self.known = WordTerms(self.known.number)
        found = Counter(chain.from_iterable(map(self.known.__getitem__, WORD.findall((text or "").lower()))))
        numbers = np.array(sorted(found), np.int64)
        return numbers, np.array([found[n] for n in numbers.tolist()], np.float64)


class BlockMaxIndex:
    """Exact nearest examples by dot product of unit vectors."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        example = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        term = np.concatenate([t for t, _ in vectors] or [np.empty(0, np.int64)])
        weight = np.concatenate([w for _, w in vectors] or [np.empty(0)])
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        blocks = max(1, -(-len(vectors) // BLOCK))
        cell = term[order] * blocks + self.example // BLOCK
        self.end = np.searchsorted(cell, np.arange(terms * blocks), side="right").reshape(terms, blocks)
        self.start = np.searchsorted(cell, np.arange(terms * blocks), side="left").reshape(terms, blocks)
        self.peak = np.zeros(terms * blocks)
        np.maximum.at(self.peak, cell, self.weight)
        self.peak = self.peak.reshape(terms, blocks)
        self.size = len(vectors)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples with a similarity above 0, best first; ties go to the smaller number."""
        bound = weights @ self.peak[terms]
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        best, score = np.empty(0, np.int64), np.empty(0)
        at, step = 0, 4
        while at < len(order) and not (len(best) == k and bound[order[at]] < score[-1] - 1e-12):
            opened = order[at : at + step]
            at, step = at + step, 2 * step
            start, count = self.start[terms][:, opened], (self.end[terms] - self.start[terms])[:, opened]
            each = count.ravel()
            place = np.repeat(start.ravel() - np.cumsum(each) + each, each) + np.arange(each.sum())
            sums = np.bincount(self.example[place], self.weight[place] * np.repeat(weights, count.sum(axis=1)), self.size)
            hit = np.flatnonzero(sums)
            best, score = np.r_[best, hit[hit != skip]], np.r_[score, sums[hit[hit != skip]]]
            top = np.lexsort((best, -score))[:k]
            best, score = best[top], score[top]
        return best, score


@dataclass
class ToxicityModel:
    terms: list[str]
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    class_weight: np.ndarray
    base_rate: float
    slope: float = 0.0
    offset: float = 0.0

    def unit(self, numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[numbers]
        return weights / max(float(np.sqrt(weights @ weights)), 1e-12)

    def vote(self, numbers: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[float, np.ndarray]:
        """Share of toxic examples among the nearest, weighted by squared similarity, and their numbers."""
        if len(numbers) == 0:
            return self.base_rate, np.empty(0, np.int64)
        near, score = self.index.nearest(numbers, weights, NEIGHBOURS, skip)
        power = score**2 * self.class_weight[self.toxic[near]]
        # The base rate votes like one perfect match, so that a few faint matches count little.
        return float((power @ self.toxic[near] + self.base_rate) / (power.sum() + 1)), near

    def probability(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope * vote + self.offset))))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty on the slope."""
    rows, beta = np.c_[x, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 0.01 * beta
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts they refer to.

    Labels with a null are ignored.  None if there are no labelled texts.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    ids = labels.where("toxic = 0").orderBy(*order).limit(EXAMPLES_PER_CLASS)
    ids = ids.unionByName(labels.where("toxic = 1").orderBy(*order).limit(EXAMPLES_PER_CLASS))
    # At most 2 * EXAMPLES_PER_CLASS pairs of numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    # Copies of one text would make all of its words look telling.
    sample = saved(sample.groupBy(F.md5("text").alias("digest"), "toxic").agg(
        F.min_by("text", "doc_id").alias("text"), F.min("doc_id").alias("doc_id")
    ), "toxicity-examples")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic].update({t for w in set(WORD.findall((text or "").lower())) for t in terms_of(w)})
            terms = list(seen[0] | seen[1])
            yield pd.DataFrame({"term": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})

    counts = sample.mapInPandas(spread, "term string, clean long, toxic long").groupBy("term")
    found = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n, m = found.get(0, 0), found.get(1, 0)
    if n + m == 0:
        return None
    all_rows = float(n + m)
    counts = counts.agg(F.sum("clean").alias("a"), F.sum("toxic").alias("b"))
    counts = counts.where(F.expr("a + b") >= max(MIN_EXAMPLES, MIN_SHARE * min(n, m)))
    chi = F.expr(f"{all_rows}D * pow(a * {m}D - b * {n}D, 2) / greatest({n}D * {m}D * (a + b) * ({all_rows}D - a - b), 1D)")
    terms = [r["term"] for r in counts.where(chi >= MIN_CHI_SQUARE).orderBy(chi.desc(), "term").limit(MAX_TERMS).collect()]

    def occurring(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, seen, rows = Vectors(terms), np.zeros(len(terms), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                seen[vectors.counts(text)[0]] += 1
        yield pd.DataFrame({"term": np.r_[-1, np.arange(len(terms))], "docs": np.r_[rows, seen]})

    frequency = dict(
        docs.select("text").mapInPandas(occurring, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect()
    )
    idf = np.log((1 + frequency[-1]) / (1 + np.array([frequency[t] for t in range(len(terms))], float))) + 1

    def example_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = Vectors(terms)
        for batch in batches:
            numbers, counts = zip(*(vectors.counts(t) for t in batch["text"]), strict=True) if len(batch) else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": numbers, "counts": counts})

    shape = "doc_id long, toxic int, terms array<long>, counts array<double>"
    rows = sorted(sample.mapInPandas(example_vectors, shape).collect(), key=lambda r: (r["doc_id"], r["toxic"]))
    toxic = np.array([r["toxic"] for r in rows], np.int64)
    base = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    # Votes count as if both classes had as many examples; the curve sees each class as often as it occurs.
    class_weight = all_rows / 2 / np.maximum([n, m], 1)
    true_weight = np.array([(1 - base) / max(n, 1), base / max(m, 1)]) * all_rows
    model = ToxicityModel(terms, idf, None, np.array([r["doc_id"] for r in rows]), toxic, class_weight, base)
    vectors = [(np.array(r["terms"], np.int64), np.array(r["counts"])) for r in rows]
    vectors = [(t, model.unit(t, c)) for t, c in vectors]
    model.index = BlockMaxIndex(vectors, max(len(terms), 1))
    votes = np.array([model.vote(t, w, skip=i)[0] for i, (t, w) in enumerate(vectors)])
    model.slope, model.offset = _logistic(votes, toxic.astype(float), true_weight[toxic])
    return model


def toxicity(docs_text: Column, model: ToxicityModel | None) -> Column:
    """A struct of ``score`` (0 to 1) and ``evidence`` (``doc_id`` of the nearest examples, best first).

    A null or empty text, or one without any known term, has the score of no
    evidence; without a model the score is 0.
    """
    if model is None:
        return F.struct(F.lit(0.0).alias("score"), F.array().cast("array<long>").alias("evidence"))
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        vectors = Vectors(model.terms)
        for texts in batches:
            scores, evidence = [], []
            for text in texts:
                numbers, counts = vectors.counts(text)
                vote, near = model.vote(numbers, model.unit(numbers, counts))
                scores.append(model.probability(vote))
                evidence.append(model.example_ids[near])
            yield pd.DataFrame({"score": scores, "evidence": evidence})

    return F.pandas_udf(score, "score double, evidence array<long>")(docs_text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below ``REJECT_AT``."""
    return docs.where(toxicity(F.col("text"), fit(docs, labels)).getField("score") < REJECT_AT)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned without the held-out documents."""
    docs, labels = read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= REJECT_AT).cast("int").alias("predicted"), "found.evidence"
    )
