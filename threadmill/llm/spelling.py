"""Spelling variants: words one edit apart, each led to its most frequent near word.

One inserted, deleted or replaced letter changes the letter counts of a word by
one or two in all, whatever their order.  So the near words of a word lie in a
small box around its letter counts.  The words of each length are dealt into the
cells of a k-d tree over these counts; a word is sent to all cells that its box
touches, and each cell searches a finer tree of its own.  What is close enough is
then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.tables import saved

LETTERS = r"([A-Za-zÀ-ÿ]+)"
MIN_LENGTH, MIN_COUNT = 5, 3
#: Words in a cell, which one task searches, and in a leaf of its tree.
CELL_WORDS, LEAF_WORDS = 16_384, 32
#: Words from which the cells' borders are chosen.  More of them would only even out the cells.
BORDER_WORDS = 1 << 18
#: Letters are counted in 32 classes, up to four each.  Fewer classes or counts can only make words look nearer.
CLASSES, COUNTED = 32, 4
ROWS_AT_ONCE = 8192


def words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters of the whole texts, A to Z lower-cased; none for a null text."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(1))).alias("word"))


def code_points(texts: pd.Series) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")


def letter_counts(texts: pd.Series) -> np.ndarray:
    """Two 64-bit numbers a word with one bit for each count reached, so differing bits add up to differing letters."""
    row = np.repeat(np.arange(len(texts)), texts.str.len())
    counts = np.bincount(row * CLASSES + code_points(texts) % CLASSES, minlength=len(texts) * CLASSES)
    reached = counts.reshape(-1, CLASSES, 1) > np.arange(COUNTED)
    return np.packbits(reached.reshape(len(texts), -1), axis=1).view(np.uint64)


def bits_apart(bits: np.ndarray) -> np.ndarray:
    counts = np.bitwise_count(bits)
    return counts[..., 0] + counts[..., 1]


@dataclass
class Node:
    """A box of letter counts: bits set in all of it, bits set in any of it, and its halves or its leaf's number."""

    always: np.ndarray
    ever: np.ndarray
    halves: list[Node] = field(default_factory=list)
    leaf: int = -1

    def touched(self, codes: np.ndarray, radius: int, rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``codes`` that are within ``radius`` of its box."""
        rows = np.arange(len(codes)) if rows is None else rows
        near = codes[rows]
        rows = rows[bits_apart((self.always & ~near) | (near & ~self.ever)) <= radius]
        if len(rows) and self.halves:
            for half in self.halves:
                yield from half.touched(codes, radius, rows)
        elif len(rows):
            yield self.leaf, rows


def build_tree(codes: np.ndarray, leaf_words: int, whole_space: bool = False) -> tuple[Node, list[np.ndarray]]:
    """K-d tree over ``codes`` and the rows of each leaf, always halved at the count nearest to the median.

    Boxes enclose just their own rows or, with ``whole_space``, divide all possible counts among them.
    """
    leaves: list[np.ndarray] = []

    def grow(rows: np.ndarray, always: np.ndarray, ever: np.ndarray) -> Node:
        if not whole_space and len(rows):
            always, ever = np.bitwise_and.reduce(codes[rows]), np.bitwise_or.reduce(codes[rows])
        node = Node(always, ever)
        if len(rows) > leaf_words:
            bits = np.unpackbits(codes[rows].view(np.uint8), axis=1)
            share = bits.mean(axis=0)
            at = np.abs(share - 0.5).argmin()
            if 0 < share[at] < 1:
                bit = np.packbits(np.arange(bits.shape[1]) == at).view(np.uint64)
                reached = bits[:, at] == 1
                node.halves = [grow(rows[~reached], always, ever & ~bit), grow(rows[reached], always | bit, ever)]
                return node
        node.leaf = len(leaves)
        leaves.append(rows)
        return node

    nothing = np.zeros(2, np.uint64)
    return grow(np.arange(len(codes)), nothing, ~nothing), leaves


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words in rows of letters differ by one replaced letter or, if ``b`` is longer by one, an inserted one."""
    if a.shape == b.shape:
        return (a != b).sum(axis=1) == 1
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= a.shape[1]


def search_cell(asking: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
    """Near words, in both directions where they differ in length, between ``asking`` and the words of a cell."""
    found = [pd.DataFrame({"word": [], "near": [], "near_n": []})]
    if len(asking) and len(cell):
        length = len(cell["word"].iloc[0])
        inside, letters = letter_counts(cell["word"]), code_points(cell["word"]).reshape(len(cell), length)
        tree, leaves = build_tree(inside, LEAF_WORDS)
        for size, group in asking.groupby(asking["word"].str.len()):
            codes, own = letter_counts(group["word"]), code_points(group["word"]).reshape(len(group), size)
            radius = 2 if size == length else 1
            for leaf, rows in tree.touched(codes, radius):
                for at in range(0, len(rows), ROWS_AT_ONCE):
                    part = rows[at : at + ROWS_AT_ONCE]
                    i, j = np.nonzero(bits_apart(codes[part][:, None] ^ inside[leaves[leaf]]) <= radius)
                    i, j = part[i], leaves[leaf][j]
                    near = one_edit(own[i], letters[j])
                    a, b = group.iloc[i[near]], cell.iloc[j[near]]
                    found.append(pd.DataFrame({"word": a["word"].array, "near": b["word"].array, "near_n": b["n"].array}))
                    if size != length:
                        found.append(pd.DataFrame({"word": b["word"].array, "near": a["word"].array, "near_n": a["n"].array}))
    return pd.concat(found, ignore_index=True)


def near_words(counts: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two different words of ``counts`` that are one edit apart."""
    sized = counts.select("word", "n", F.length("word").alias("length"))
    per_length = {r.length: r["count"] for r in sized.groupBy("length").count().collect()}
    sample = sized.orderBy(F.xxhash64("word")).limit(BORDER_WORDS).select("word", "length").toPandas()
    trees = {
        length: build_tree(letter_counts(of["word"]), max(1, len(of) * cell_words // per_length[length]), whole_space=True)[0]
        for length, of in sample.groupby("length")
    }

    def deal(batches: Iterator[pd.DataFrame], longer: int, radius: int) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby("length"):
                codes, target = letter_counts(group["word"]), size + longer
                cells = trees[target].touched(codes, radius) if target in trees else [(0, np.arange(len(codes)))]
                for cell, rows in cells if target in per_length else []:
                    yield group.iloc[rows].assign(length=target, cell=cell)

    schema = "word string, n long, length int, cell int"
    homes = sized.mapInPandas(lambda b: deal(b, 0, 0), schema)
    asking = sized.mapInPandas(lambda b: deal(b, 0, 2), schema).unionByName(sized.mapInPandas(lambda b: deal(b, 1, 1), schema))
    by_cell = ["length", "cell"]
    found = asking.groupBy(*by_cell).cogroup(homes.groupBy(*by_cell))
    return found.applyInPandas(search_cell, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends; each pass doubles the steps taken."""
    steps = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(steps.join(after, "root", "left"), "forms")
        steps = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where("next is not null").isEmpty():
            return steps


def spelling_variants(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, cell_words: int = CELL_WORDS
) -> DataFrame:
    """One row per distinct ``word`` that is long and frequent enough, with the spelling it probably stands for.

    Two words are near if one inserted, deleted or replaced code point turns one
    into the other.  ``form`` is the near word that occurs most often (of equally
    frequent ones the first in code-point order) if it occurs at least twice as
    often, else null; ``form_n`` is its count.  ``root`` is where the forms lead
    in the end, the word itself without a form.  ``n`` counts the word's rows and
    ``n_near`` its near words.  Null words are ignored; no words give no rows.
    """
    counts = occurrences.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = saved(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "word-counts")
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts, cell_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), most.alias("most"))
    leads = -F.col("most.less") >= 2 * F.col("n")
    rows = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(leads, F.col("most.near")).alias("form"), F.when(leads, -F.col("most.less")).alias("form_n"),
    )
    rows = saved(rows, "spelling-forms")
    roots = last_forms(rows.where("form is not null"))
    rows = rows.join(roots, "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
