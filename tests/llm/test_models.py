"""Toxicity, language, fingerprints and mixing on small rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from threadmill.llm import fingerprints, language, mixing, toxicity

WORDS = {"en": "the of and with from that this which house river".split(), "de": "der die und mit von dass dieses welche haus fluss".split()}


def prose(lang, words=40):
    return " ".join(random.choice(WORDS[lang]) for _ in range(words))


def test_block_max_index_finds_the_exact_nearest():
    rng = np.random.default_rng(1)
    vectors = []
    for _ in range(500):
        terms = np.sort(rng.choice(80, 6, replace=False))
        weights = rng.random(6)
        vectors.append((terms, weights / np.linalg.norm(weights)))
    dense = np.zeros((500, 80))
    for row, (terms, weights) in zip(dense, vectors, strict=True):
        row[terms] = weights
    index = toxicity.BlockMaxIndex(vectors, 80)
    for terms, weights in vectors[:50]:
        _, score = index.nearest(terms, weights, 10)
        assert np.allclose(score, np.sort(dense[:, terms] @ weights)[::-1][:10])


def test_toxicity_finds_insults_in_new_texts(spark, corpus, odd):
    random.seed(1)
    # Made-up insults.
    bad = [prose("en") + " blockhead " + random.choice(["nitwit", "dimwit"]) for _ in range(30)]
    docs = corpus([(i, t, "en", "x") for i, t in enumerate(bad + [prose("en") for _ in range(90)])])
    labels = docs.select("doc_id", (F.col("doc_id") < 30).cast("int").alias("toxic")).where("doc_id % 3 != 0")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.s.score for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert all((score >= 0.7) == (i < 30) for i, score in scores.items())
    assert toxicity.drop_toxic(docs, labels).count() == 90
    assert toxicity.drop_toxic(odd, labels.limit(0)).count() == odd.count()
    assert odd.select(toxicity.toxicity(F.col("text"), model).alias("s")).where("s.score < 0.7").count() == odd.count()


def test_language_of_new_texts(corpus, odd):
    random.seed(2)
    docs = corpus([(i, prose(lang), lang, "x") for i, lang in enumerate(["en", "de"] * 40)]).withColumn("learn", F.col("doc_id") < 50)
    model = language.fit(docs)
    found = docs.where("not learn").select("lang", language.language(F.col("text"), model).alias("found"))
    assert found.where("lang != found.lang").count() == 0
    blank = odd.where("doc_id in (2, 3, 5)").select(language.language(F.col("text"), model).alias("found"))
    assert {(r.found.lang, r.found.score) for r in blank.collect()} == {("und", 0.0)}
    assert language.fit(docs.limit(0)) is None


def test_language_is_learned_only_from_allowed_rows(corpus):
    random.seed(3)
    rows = [(i, prose(lang), lang, "x") for i, lang in enumerate(["en", "de"] * 20)]
    changed = [(i, t if i < 20 else "zzz qqq", lang, s) for i, t, lang, s in rows] + [(99, "zzz qqq", None, "x")]
    a, b = (language.fit(corpus(r).withColumn("learn", (F.col("doc_id") < 20) | (F.col("doc_id") == 99))) for r in (rows, changed))
    assert a.languages == b.languages and np.array_equal(a.idf, b.idf) and np.array_equal(a.centroids, b.centroids)


def test_fingerprints(corpus, odd):
    random.seed(4)
    words = [str(random.random()) for _ in range(4000)]
    docs = corpus([(1, " ".join(words), "", ""), (2, " ".join(words[:2000]), "", ""), (3, " ".join(words[2000:]), "", "")])
    a, b, c = (r.p for r in docs.orderBy("doc_id").select(fingerprints.fingerprint(F.col("text")).alias("p")).collect())
    assert abs(len(a) - 1000) < 150
    assert set(b) | set(c) <= set(a) and len(set(a) - set(b) - set(c)) <= 4
    pair = docs.sparkSession.createDataFrame([(a, b)], "a array<long>, b array<long>")
    near, inside = pair.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.containment(F.col("b"), F.col("a"))).first()
    assert abs(near - 0.5) < 0.06 and inside == 1
    prints = {r.doc_id: r.p for r in odd.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p")).collect()}
    assert prints[2] == prints[3] == prints[5] == []
    assert prints[1] == prints[4] != []


def test_mix_meets_the_repetition_limit(corpus, odd):
    docs = corpus([(i, "a b c d", "", "big" if i % 10 else "small") for i in range(5000)])
    uses = mixing.mix(docs, repetition_limit=2.0).select("row.doc_id", "row.source", "position").toPandas()
    per_source = uses.groupby("source").size() / docs.groupBy("source").count().toPandas().set_index("source")["count"]
    assert per_source["big"] == 1 and abs(per_source["small"] - 2) < 0.05
    assert uses.doc_id.nunique() == 5000
    first = uses[uses.position < 0.5]
    assert abs((first.source == "small").mean() - (uses.source == "small").mean()) < 0.02
    ordered = mixing.mixed_order(odd)
    assert ordered.columns == odd.columns and ordered.select("doc_id").distinct().count() == 8
    assert mixing.mixed_order(odd.limit(0)).count() == 0


def test_texts_without_spaces_weigh_by_their_length(corpus):
    docs = corpus([(i, "港の工事の報告書" * 10, "ja", "ja") if i % 2 else (i, "the harbour " * 20, "en", "en") for i in range(400)])
    weights = {r.source: r.weight for r in mixing.mix_plan(docs, repetition_limit=2.0).select("source", "weight").distinct().collect()}
    assert math.isclose(weights["ja"], 0.5, abs_tol=0.01)


def test_exponent_meets_an_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    power = mixing.find_exponent(shares, None, 1.0)
    weights = np.array([0.7, 0.2, 0.1]) ** power
    weights /= weights.sum()
    assert math.isclose(-(weights * np.log(weights)).sum(), 1.0, abs_tol=1e-6)
