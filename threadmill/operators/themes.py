"""Themes: groups of posts with similar stored vectors, found by k-means from several starts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.vectors import DIMENSION, norm
from threadmill.sources.tables import stored

THEMES = 8
STARTS = 10
PASSES = 100
# A run has settled once no centre moves farther than this.
TOLERANCE = 1e-6
#: Different vectors that the runs draw their starting centres from.
SEED_VECTORS = 2048


def unit_vectors(attached: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """``post_id``, ``model`` and ``features``: usable vectors scaled to length 1, the others left out."""
    length = norm("embedding")
    usable = (F.size("embedding") == dimension) & (length > 0) & (length < float("inf"))
    # As an element of an array the length is computed once for a vector, not again for each of its numbers.
    scaled = F.transform(F.array(length), lambda whole: F.transform("embedding", lambda x: x.cast("double") / whole))[0]
    return attached.where(usable).select("post_id", "model", scaled.alias("features"))


def _starting_centres(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` different vectors of ``sample``, each drawn by its squared distance to those before it."""
    picked = [int(rng.integers(len(sample)))]
    apart = np.full(len(sample), np.inf)
    while len(picked) < k:
        apart = np.minimum(apart, ((sample - sample[picked[-1]]) ** 2).sum(axis=1))
        apart[picked] = 0
        picked.append(int(rng.choice(len(sample), p=apart / apart.sum())))
    return sample[picked]


def _packed(vectors: DataFrame) -> DataFrame:
    """The vectors in single precision, many to a row, which is quick to read again and again."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"block": [values.astype(np.float32).tobytes()]})

    return stored(vectors.select("features").mapInArrow(pack, "block binary"), "packed_vectors")


def _one_pass(blocks: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum and number of the vectors nearest to each centre, and the squared distances, of every run in ``centres``."""
    runs, k, dimension = centres.shape
    flat = centres.reshape(-1, dimension)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, costs = np.zeros_like(flat), np.zeros(runs * k), np.zeros(runs)
        for batch in batches:
            for block in batch.column(0):
                x = np.frombuffer(block.as_buffer(), np.float32).reshape(-1, dimension).astype(np.float64)
                apart = ((x**2).sum(axis=1)[:, None] + (flat**2).sum(axis=1) - 2 * (x @ flat.T)).reshape(-1, runs, k)
                own = np.zeros((len(x), runs * k))
                np.put_along_axis(own.reshape(-1, runs, k), apart.argmin(axis=2)[:, :, None], 1.0, axis=2)
                sums += own.T @ x
                counts += own.sum(axis=0)
                costs += apart.min(axis=2).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()], "counts": [counts.tobytes()], "costs": [costs.tobytes()]})

    parts = blocks.mapInArrow(add, "sums binary, counts binary, costs binary").toLocalIterator()
    totals = [np.zeros(flat.size), np.zeros(runs * k), np.zeros(runs)]
    for part in parts:
        for total, values in zip(totals, part, strict=True):
            total += np.frombuffer(values)
    return totals[0].reshape(centres.shape), totals[1].reshape(runs, k), totals[2]


def fit_centres(vectors: DataFrame, sample: np.ndarray, k: int, starts: int) -> np.ndarray:
    """Centres of the k-means run with the least squared distances among ``starts``.

    All runs advance together, so that a pass over the vectors serves every one of them.
    """
    blocks = _packed(vectors)
    centres = np.stack([_starting_centres(sample, k, np.random.default_rng(seed)) for seed in range(starts)])
    costs, empty, moving = np.full(starts, np.inf), np.zeros(starts, int), np.arange(starts)
    for _ in range(PASSES):
        sums, counts, costs[moving] = _one_pass(blocks, centres[moving])
        empty[moving] = (counts == 0).sum(axis=1)
        means = np.where(counts[:, :, None] > 0, sums / np.maximum(counts, 1)[:, :, None], centres[moving])
        moved = np.sqrt(((means - centres[moving]) ** 2).sum(axis=2)).max(axis=1)
        centres[moving] = means
        moving = moving[moved > TOLERANCE]
        if not len(moving):
            break
    return centres[np.lexsort((costs, empty))[0]]


def nearest_centre(vector: Column | str, centres: np.ndarray) -> Column:
    """The number of the nearest centre, the same for equal vectors wherever they are."""

    def number(vectors: pd.Series) -> pd.Series:
        x = np.stack(vectors.tolist())
        return pd.Series(np.argmin([((x - centre) ** 2).sum(axis=1) for centre in centres], axis=0).astype(np.int32))

    return F.pandas_udf(number, "int")(vector)


def find_themes(vectors: DataFrame, k: int = THEMES, starts: int = STARTS) -> DataFrame:
    """``vectors`` with ``theme``, a number: the grouping with the least squared distances of ``starts`` runs.

    The runs start from vectors drawn out of at most ``SEED_VECTORS`` different ones, and
    then go over all vectors.  With at most ``k`` different vectors each is a theme of its own.
    """
    digest = F.xxhash64("features").alias("_digest")
    drawn = vectors.select(digest).distinct().orderBy("_digest").limit(max(SEED_VECTORS, k + 1))
    different = vectors.withColumn("_digest", digest).join(F.broadcast(drawn), "_digest", "left_semi")
    different = different.groupBy("_digest").agg(F.first("features").alias("features")).orderBy("_digest").collect()
    if len(different) <= k:
        numbers = [(i, r.features) for i, r in enumerate(different)]
        known = vectors.sparkSession.createDataFrame(numbers, "theme int, features array<double>")
        return vectors.join(F.broadcast(known), "features")
    sample = np.array([r.features for r in different])
    return vectors.withColumn("theme", nearest_centre("features", fit_centres(vectors, sample, k, starts)))


def theme_centres(themed: DataFrame) -> DataFrame:
    """``model``, ``theme``, how many ``posts`` it has and its ``centre``, the mean of their vectors."""
    mean = vector_to_array(Summarizer.mean(array_to_vector("features"))).alias("centre")
    return themed.groupBy("model", "theme").agg(F.count(F.lit(1)).alias("posts"), mean)


def post_themes(attached: DataFrame, k: int = THEMES, starts: int = STARTS) -> tuple[DataFrame, DataFrame]:
    """Every post's theme and distance to its centre, and the table of centres.

    Each encoder's vectors are grouped by themselves.  Vectors of another length than
    usual, with a value that isn't finite, or all zero belong to no theme.
    """
    vectors = stored(unit_vectors(attached), "unit_vectors")
    themed = None
    for row in vectors.select("model").distinct().orderBy("model").collect():
        found = find_themes(vectors.where(F.col("model") == row.model), k, starts).select("post_id", "model", "features", "theme")
        themed = found if themed is None else themed.unionByName(found)
    themed = vectors.withColumn("theme", F.lit(0)) if themed is None else themed
    centres = stored(theme_centres(themed), "theme_centres")
    apart = F.zip_with("features", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, x: total + x))
    posts = themed.join(F.broadcast(centres), ["model", "theme"]).select("post_id", "model", "theme", distance.alias("distance"))
    return posts, centres
