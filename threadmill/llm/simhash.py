"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Only distinct fingerprints are compared.  They are dealt out by every choice of
two out of five bit blocks: two fingerprints that differ in at most three bits
agree in at least two blocks, so each such pair meets.  Within a group the
fingerprints are sorted by Gray rank, which puts similar bit patterns side by
side, and an index is built bottom-up over them: an upper node holds the bits
that all fingerprints below it share.  The differences between the shared bits
of two nodes are a lower bound for everything below them, so whole groups are
dropped at once (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.components import components, union
from threadmill.llm.tables import read_corpus, saved, starts, whole_groups

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Children of an index node, and node pairs opened at once (which bounds memory).
FANOUT = 8
PAIRS_AT_ONCE = 8192
#: Shingles whose bits are unpacked at once.
BITS_AT_ONCE = 65536


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Every shingle counts as often as it occurs; a shorter text is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width)), strict=False) if len(words) >= width else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BITS_AT_ONCE):
        part = hashes[at : at + BITS_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return F.pandas_udf(of, "long")(text)


def gray_rank(code: Column) -> Column:
    """Place of a bit pattern in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def block_masks(max_distance: int) -> list[int]:
    """Signed masks of every two out of ``max_distance + 2`` bit blocks."""
    edges = np.linspace(0, 64, max_distance + 3).round().astype(int)
    blocks = [(1 << int(hi)) - (1 << int(lo)) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def _index(codes: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels from the codes up to one node per group: bits all set, bits all unset, first and end child."""
    ones, zeros = codes, ~codes
    levels = [(ones, zeros, np.empty(0, int), np.empty(0, int))]
    while True:
        opens = np.r_[True, group[1:] != group[:-1]]
        if opens.all():
            return levels
        place = np.arange(len(group))
        first = np.flatnonzero((place - np.maximum.accumulate(np.where(opens, place, 0))) % FANOUT == 0)
        end = np.r_[first[1:], len(group)]
        ones, zeros, group = np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first), group[first]
        levels.append((ones, zeros, first, end))


def _close_pairs(levels: list, depth: int, a: np.ndarray, b: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of codes within ``limit`` bits below the node pairs ``a``, ``b`` of a level."""
    if depth == 0:
        yield a[a < b], b[a < b]
        return
    _, _, first, end = levels[depth]
    ones, zeros, _, _ = levels[depth - 1]
    for at in range(0, len(a), PAIRS_AT_ONCE):
        x, y = a[at : at + PAIRS_AT_ONCE], b[at : at + PAIRS_AT_ONCE]
        wide, count = end[y] - first[y], (end[x] - first[x]) * (end[y] - first[y])
        pair = np.repeat(np.arange(len(x)), count)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        i, j = first[x][pair] + place // wide[pair], first[y][pair] + place % wide[pair]
        apart = np.bitwise_count((ones[i] & zeros[j]) | (zeros[i] & ones[j]))
        near = (i <= j) & (apart <= limit)
        yield from _close_pairs(levels, depth - 1, i[near], j[near], limit)


def link_codes(codes: np.ndarray, group: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (code, other code) that connect all codes of a group within ``limit`` bits, fewer than codes.

    ``codes`` (unsigned) are sorted by group and Gray rank.
    """
    levels = _index(codes, group)
    root, top = np.arange(len(codes)), np.arange(len(levels[-1][0]))
    for a, b in _close_pairs(levels, len(levels) - 1, top, top, limit):
        root = union(root, a, b)
    linked = np.flatnonzero(root != np.arange(len(codes)))
    return codes[linked], codes[root[linked]]


def _links(batches: Iterator[pd.DataFrame], limit: int) -> Iterator[pd.DataFrame]:
    """Links of a partition sorted by mask, key and Gray rank."""
    for rows in whole_groups(batches, ["mask", "key"]):
        group = np.cumsum(starts(rows, ["mask", "key"])) - 1
        shared = np.bincount(group)[group] > 1
        if shared.any():
            a, b = link_codes(rows["code"].to_numpy()[shared].view(np.uint64), group[shared], limit)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def close_codes(codes: DataFrame, column: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct codes within ``max_distance`` bits of each other."""
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in block_masks(max_distance)]))
    dealt = codes.select(F.col(column).alias("code"), masks.alias("mask")).withColumn("key", F.expr("code & mask"))
    dealt = dealt.repartition("mask", "key").sortWithinPartitions("mask", "key", gray_rank(F.col("code")))
    return dealt.mapInPandas(lambda batches: _links(batches, max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``code`` (fingerprint) and ``component_id`` for every row of ``docs``.

    Documents are linked where their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest ``doc_id`` that links
    lead to.  A null or blank text has fingerprint 0 and is linked like any other.
    A component whose ids are all null has a null ``component_id``.  Repeated rows
    are all returned.  Other columns of ``docs`` are ignored.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), width).alias("code")), "simhash")
    codes = saved(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")), "simhash-codes")
    roots = components(close_codes(codes, "code", max_distance), "a", "b").withColumnRenamed("node", "code")
    rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("code", "component_id"), "code").select("doc_id", "code", "component_id")


def keep_one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that are the smallest ``doc_id`` of their near-duplicate group.

    Rows without an id have nothing to be told apart by and are all kept.
    """
    groups = near_duplicates(docs, width, max_distance)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = near_duplicates(read_corpus(spark, tables_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
