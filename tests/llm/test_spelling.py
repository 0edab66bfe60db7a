"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from threadmill.llm import spelling


def near(a, b):
    """Whether one edit leads from a to b, by trying every place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(occurrences, min_length, min_count):
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= min_length and n >= min_count}
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), counts[w], len(close[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 20])
def test_variants_match_brute_force(spark, cell_words):
    rng = random.Random(5)
    pool = ["".join(rng.choices("abcé", k=rng.randint(2, 7))) for _ in range(250)] + ["a" * 3000, "a" * 3001, "\U0001f600aaa", "aaa"]
    occurrences = [w for w in pool for _ in range(int(rng.paretovariate(0.7)) % 200 + 1)]
    found = spelling.spelling_variants(
        spark.createDataFrame([(w, 1) for w in [*occurrences, None]], "word string, n int"), 3, 2, cell_words
    )
    assert {tuple(r) for r in found.collect()} == brute_force(occurrences, 3, 2)
    assert found.count() == len({r.word for r in found.collect()})


def test_words_of_texts(odd):
    found = Counter(r.word for r in spelling.words(odd).where("doc_id > 4 or doc_id is null").collect())
    assert found == {"no": 1, "id": 1, "word": 30_000, "é": 1, "ll": 1, "x": 1, "endoftext": 1}
    assert spelling.spelling_variants(spelling.words(odd.where(F.lit(False)))).count() == 0
