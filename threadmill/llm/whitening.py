"""Embedding whitening: uncorrelated components of equal variance, fitted on the distinct vectors.

Entries are counted in whole steps of 1/64, so sums over any number of rows are
exact and equal vectors stay equal.  The covariance comes from one pass in which
every task multiplies its own centred vectors.  Its eigenvectors are found in
single precision first and then corrected by matrix products in extended
precision (Ogita and Aishima, "Iterative refinement for symmetric eigenvalue
decomposition", 2018 and 2019).  Eigenvalues that are too close to tell apart
form clusters, and a small eigenproblem of its own turns each cluster's vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.tables import read_corpus, saved

STEPS_PER_UNIT = 64
#: Added to every count of steps, so that usual entries give positive numbers.
ZERO_AT = 1_000_000
#: Entries beyond this can't be counted exactly and make a vector unusable, as infinite ones do.
LARGEST_ENTRY = float(1 << 40)
COMPONENTS = 16
REFINEMENTS = 20


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the fit list: vectors of length d and k components."""

    n: int
    sums: np.ndarray
    """Sum of each entry over the fit list, whole numbers."""
    components: np.ndarray
    """d x k, unit eigenvectors of the covariance."""
    variances: np.ndarray
    """The k eigenvalues, falling."""
    explained: np.ndarray
    """Each component's share of the total variance."""


def in_steps(vector: Column) -> Column:
    """The vector's entries in whole steps; null if it or an entry is null, not finite or too large to count."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False)))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + F.lit(ZERO_AT).cast("long"))
    return F.when(usable, steps)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    a = a.astype(np.longdouble)
    size, one = np.abs(a).max(initial=0) or np.longdouble(1), np.eye(len(a), dtype=np.longdouble)
    a = a / size
    x, before = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble), np.inf
    for _ in range(REFINEMENTS):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values)
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        # Values closer than the error of this step can't be told apart yet.
        error = 2 * (np.sqrt(((s - np.diag(values)) ** 2).sum()) + np.sqrt((a**2).sum() * (r**2).sum()))
        cluster = np.cumsum(np.r_[0, -np.diff(values) > error])
        together = cluster[:, None] == cluster
        gap = np.where(together, 1, values - values[:, None])
        # r / 2 makes the vectors orthogonal again, the other part turns them and is exactly antisymmetric.
        turns = np.where(together, 0, (s + r * (values + values[:, None]) / 2) / gap)
        x = x + x @ (r / 2 + turns)
        for k in np.flatnonzero(np.bincount(cluster) > 1):
            members = cluster == k
            part = x[:, members]
            inner = part.T @ (a - values[members].mean() * one) @ part
            # The shift leaves only the differences inside the cluster, scaled up so that none is lost.
            turn = np.linalg.eigh((inner / (np.abs(inner).max() or 1)).astype(np.float64))[1]
            x[:, members] = part @ turn[:, ::-1]
        if error > before / 2:
            break
        before = error
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x, values = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0)), values[order] * size
    # Either sign is right; the largest entry decides, so that a repeated run gives the same.
    return values, x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(x))])


def products(rows: DataFrame, centred: Callable[[pd.Series], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the outer product of ``centred(x)`` with itself.

    Each task adds up its own rows.  The sums of all tasks are then added row by
    row of the matrix, so no task and not the driver holds more than a few matrices.
    """

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                values = centred(batch["x"])
                total = total + values.T @ values
        if not np.isscalar(total):
            yield pd.DataFrame({"i": np.arange(len(total)), "row": list(total)})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch["i"], batch["row"], strict=True):
                totals[i] = totals.get(i, 0) + row
        if totals:
            yield pd.DataFrame({"i": list(totals), "row": list(totals.values())})

    schema = "i long, row array<double>"
    rows = rows.mapInPandas(multiply, schema).repartition("i").mapInPandas(add, schema).collect()
    return np.array([r.row for r in sorted(rows, key=lambda r: r.i)])


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on ``x``, distinct vectors of one length in whole steps; None without a component of positive variance.

    Components whose variance is zero up to rounding are left out, as nothing can scale them to one.
    """
    by_entry = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("sum"), F.count("x").alias("n"))
    totals = sorted(by_entry.collect(), key=lambda r: r.i)
    if not totals:
        return None
    n, sums = totals[0].n, np.array([r["sum"] for r in totals], dtype=np.int64)
    # Whole numbers next to the means: the products are whole numbers too, and their sums exact.
    middle = (2 * sums + n) // (2 * n)
    scatter = products(distinct, lambda x: (np.stack(x) - middle).astype(np.float64)).astype(np.longdouble)
    rest = (sums - n * middle).astype(np.longdouble) / n
    covariance = scatter / n - np.outer(rest, rest)
    values, vectors = eigenvectors(covariance)
    total = np.trace(covariance)
    kept = np.flatnonzero(values[:components] > max(total, 0) * len(values) * np.finfo(np.float64).eps)
    if not len(kept):
        return None
    values = values[kept]
    return Whitening(n, sums, vectors[:, kept].astype(np.float64), values.astype(np.float64), (values / total).astype(np.float64))


def whitened(x: pd.Series, model: Whitening) -> np.ndarray:
    """Row by row the coordinates along the components, each with mean 0 and variance 1 over the fit list."""
    middle = (2 * model.sums + model.n) // (2 * model.n)
    centred = (np.stack(x) - middle) - (model.sums - model.n * middle) / model.n
    return centred @ model.components / np.sqrt(model.variances)


def deviation(x: pd.Series, model: Whitening) -> pd.Series:
    """Squared distance of n * x from the sums, exact; null where it is too large for a long."""
    apart = model.n * np.stack(x) - model.sums
    fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
    return pd.Series((apart * apart).sum(axis=1), dtype="Int64").where(fits)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector of ``vec_id``, ``embedding`` and component, numbered from 1 by falling variance.

    Returns ``vec_id``, ``component``, ``n`` (distinct vectors fitted on),
    ``deviation``, ``whitened``, ``explained`` and ``identity_error`` (how far the
    covariance of the whitened fit list is from the identity, at most).  Vectors
    that are null or hold null, non-finite or uncountably large entries are left
    out, and so are those whose length isn't the most frequent one (of equally
    frequent ones the largest).  Repeated rows are returned as often as they
    occur and count once in the fit.  Without two distinct vectors there are no rows.
    """
    rows = vectors.select("vec_id", in_steps(F.col("embedding")).alias("x")).where("x is not null")
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    length = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usual = F.size("x") == (length.length if length else 0)
    distinct = distinct.where(usual)
    model = fit(distinct, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    covariance = products(distinct, lambda x: whitened(x, model)) / model.n
    error = float(np.abs(covariance - np.eye(len(covariance))).max())

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(model.variances)
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"].repeat(k).to_numpy(),
                    "component": np.tile(np.arange(1, k + 1), len(batch)),
                    "n": model.n,
                    "deviation": deviation(batch["x"], model).repeat(k).array,
                    "whitened": whitened(batch["x"], model).ravel(),
                    "explained": np.tile(model.explained, len(batch)),
                    "identity_error": error,
                })

    return rows.where(usual).mapInPandas(apply, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable row of ``embeddings`` along the sixteen strongest components."""
    return whiten(read_corpus(spark, tables_dir, "embeddings"))
