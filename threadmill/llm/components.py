"""Distributed union-find: connected components of a table of links.

Alternates two steps until nothing changes (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  Each step hangs neighbours below
the smallest node they see, so long chains shrink quickly.  Every step is an
aggregate and a join; a node with very many links is combined inside each task
before the shuffle, and Spark splits its rows in the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.tables import saved


def _hang_larger(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours below its smallest neighbour (or below itself)."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours below the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    others = links.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return others.unionByName(least.select("node", F.col("least").alias("low")))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` for every node that has a link and isn't the smallest of its component.

    ``a`` and ``b`` name the two linked columns (any orderable type).  Links of a
    node to itself and links with a null end are ignored, repeated ones count once.
    """
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    links = saved(links.distinct(), "links")
    state = None
    while True:
        links = saved(_hang_smaller(_hang_larger(links).distinct()).distinct(), "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before or state[0] == 0:
            return links.select("node", F.col("low").alias("root"))


def union(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest member of each element's set) after joining the sets of each ``a`` and ``b``."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
