"""The Katz model against the same model in plain Python, whose distributions add up to one."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from threadmill.llm import language_model as lm


def tokens(text):
    return [w.lower() for w in re.split("[ \t-\r]+", text or "") if w] + [""]


class Plain:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for t in map(tokens, texts):
            self.words.update(t)
            self.pairs.update(zip(["", *t], t, strict=False))
        self.total = sum(self.words.values())
        self.keep_word, self.keep_pair = (lm.good_turing(Counter(c.values())) for c in (self.words, self.pairs))
        self.unknown = max(1 - sum(self.kept(c, self.keep_word) for c in self.words.values()) / self.total, 1 / (self.total + 1))

    @staticmethod
    def kept(n, keep):
        return n * keep[n - 1] if n <= len(keep) else n

    def word(self, w):
        everything = sum(self.kept(c, self.keep_word) for c in self.words.values())
        return (1 - self.unknown) * self.kept(self.words[w], self.keep_word) / everything if w in self.words else self.unknown

    def after(self, h, w):
        if (h, w) in self.pairs:
            return self.kept(self.pairs[h, w], self.keep_pair) / (self.words[h] + 1)
        seen = [v for g, v in self.pairs if g == h]
        left = 1 - sum(self.after(h, v) for v in seen)
        return left / (1 - sum(self.word(v) for v in seen)) * self.word(w)


@pytest.mark.parametrize("size", [6, 120])
def test_scores_match_the_plain_model(corpus, size):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=rng.randint(0, 30))) for _ in range(size)]
    texts += ["NEW w1\tw2\x0bnewer w1", "", None, "É é w1"]
    docs = corpus([(i, t, "en", "x") for i, t in enumerate(texts)])
    out = [i % 3 == 0 or i >= size for i in range(len(texts))]
    plain = Plain([t for t, o in zip(texts, out, strict=True) if not o])
    for history in ["", "w1", "w9", "never"]:
        assert math.isclose(sum(plain.after(history, w) for w in [*plain.words, "unknown"]), 1)
    found = lm.score(docs, (F.col("doc_id") % 3 == 0) | (F.col("doc_id") >= size)).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        t = tokens(texts[r.doc_id])
        base = sum(math.log10((plain.words[w] + 1) / (plain.total + len(plain.words) + 1)) for w in t)
        score = sum(math.log10(plain.after(h, w)) for h, w in zip(["", *t], t, strict=False))
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(t), sum(w in plain.words for w in t), plain.total)
        assert math.isclose(r.base_score, base, abs_tol=1e-9) and math.isclose(r.score, score, abs_tol=1e-9)


def test_good_turing_discounts():
    assert lm.good_turing({}) == [r / (r + 1) for r in range(1, 6)]
    kept = lm.good_turing({1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 43})
    assert math.isclose(kept[0], (2 * 300 / 1000 - 6 * 43 / 1000) / (1 - 6 * 43 / 1000))


def test_odd_and_missing_documents(odd):
    found = {r.doc_id: r for r in lm.score(odd, F.lit(None).cast("boolean")).collect()}
    assert set(found) == {None, 1, 2, 3, 4, 5, 6, 7} and found[4].n_tokens == 14
    assert [r.score for r in lm.score(odd.where("doc_id = 1"), F.lit(True)).collect()] == [0.0]
    assert lm.score(odd.limit(0), F.lit(False)).count() == 0


def test_held_out_rows_with_missing_and_repeated_ids(odd):
    rows = odd.collect()
    out = {None, 4, 5, 7}
    found = lm.score(odd, F.col("doc_id").isNull() | F.col("doc_id").isin(4, 5, 7)).collect()
    plain = Plain([r.text for r in rows if r.doc_id not in out])
    assert len(found) == len({r.doc_id for r in rows})
    for r in found:
        texts = [tokens(row.text) for row in rows if row.doc_id == r.doc_id]
        score = sum(math.log10(plain.after(h, w)) for t in texts for h, w in zip(["", *t], t, strict=False))
        known = sum(w in plain.words for t in texts for w in t)
        assert (r.held_out, r.n_tokens, r.n_known) == (r.doc_id in out, sum(map(len, texts)), known)
        assert math.isclose(r.score, score, abs_tol=1e-6)


def test_held_out_neighbours_are_listed_once_for_all_texts(corpus):
    texts = ["common " * 300_000 + "rare", "common new pair", "common new pair"]
    docs = corpus([(i, t, "en", "x") for i, t in enumerate(texts)]).withColumn("held_out", F.col("doc_id") > 0)
    model = lm.fit(docs)
    unseen = model.pairs.where("held_out and n = 0").collect()
    assert sorted((r.history, r.word) for r in unseen) == [("common", "new"), ("new", "pair"), ("pair", "")]
    # "common" is looked up in memory, the other words by a join.
    sums = {r.doc_id: (r.n_tokens, r.n_known) for r in lm.word_sums(docs, model).collect()}
    assert sums == {0: (300_002, 300_002), 1: (4, 2), 2: (4, 2)}
