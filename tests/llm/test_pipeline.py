"""The whole preparation of a small corpus, odd rows included, and of an empty one."""

import hashlib
import random

import corpus_pipeline


def test_each_stage_takes_effect(corpus, odd, tmp_path):
    rng = random.Random(8)
    words = "the of and with from that this which house river stone cloud bread lamp road".split()
    clean = [" ".join(rng.choices(words, k=40)) for _ in range(60)]
    # Made-up insults.
    bad = [" ".join(rng.choices(words, k=40)) + " blockhead " + rng.choice(["nitwit", "dimwit"]) for _ in range(30)]
    rows = [(100 + i, t, "en", "big" if i % 5 else "small") for i, t in enumerate(clean + clean[:10] + bad)]
    docs = corpus(rows).unionByName(odd)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.where("doc_id >= 100").selectExpr("doc_id", "1 as quality", "int(doc_id >= 170) as toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(docs.sparkSession, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    # Of each pair of copies the later one stays, and of the blank texts one.
    assert {i for i in ids if i and i >= 100} == set(range(110, 170))
    assert {None, 4, 6, 7} <= ids and 1 not in ids and len(ids & {2, 3, 5}) == 1
    texts = {i: t for i, t, *_ in rows}
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in found if r.doc_id in texts)


def test_an_empty_corpus_stays_empty(odd, tmp_path):
    odd.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    odd.limit(0).selectExpr("doc_id", "1 as quality", "1 as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(odd.sparkSession, str(tmp_path)).count() == 0
