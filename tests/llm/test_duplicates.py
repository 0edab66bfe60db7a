"""Exact copies, SimHash groups, similar lines and union-find, against brute force."""

import hashlib
import random
import uuid

import numpy as np
import xxhash
from pyspark.sql import functions as F

from threadmill.llm import exact_dedup, simhash
from threadmill.llm.components import components


def union_find(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_exact_copies_of_odd_rows(odd):
    rows = {(r.doc_id, r.text_sha256): r for r in exact_dedup.mark_duplicates(odd).collect()}
    sha = hashlib.sha256(b"a b c d e f").hexdigest()
    assert (rows[1, sha].keep_id, rows[1, sha].group_size, rows[1, sha].kept) == (4, 3, False)
    assert rows[4, sha].kept
    empty = hashlib.sha256(b"").hexdigest()
    assert rows[2, empty].keep_id == rows[3, empty].keep_id == 3
    assert exact_dedup.mark_duplicates(odd).count() == odd.count()


def test_texts_that_share_a_digest_are_told_apart(corpus):
    docs = corpus([(1, "ab", "", ""), (2, "cd", "", ""), (3, "ab", "", ""), (4, "long", "", "")])
    found = exact_dedup.mark_duplicates(docs, digest=F.length).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {1: (3, 2), 2: (2, 1), 3: (3, 2), 4: (4, 1)}


def test_dropping_copies_keeps_whole_rows(odd):
    kept = exact_dedup.drop_duplicates(odd)
    assert kept.columns == odd.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert sorted(rows, key=str) == [3, 4, 5, 6, 7, None]
    assert (rows[4].lang, rows[4].digest, rows[3].text) == ("de", "own", "")
    assert exact_dedup.drop_duplicates(odd.limit(0)).count() == exact_dedup.mark_duplicates(odd.limit(0)).count() == 0


def test_components_match_union_find(spark):
    random.seed(3)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = union_find({n for link in links for n in link}, links)
    assert {r.node: r.root for r in found} == {n: r for n, r in expected.items() if n != r}


def test_simhash_by_definition():
    text = "The Quick\tbrown fox É the quick brown fox"
    words = text.replace("T", "t").replace("Q", "q").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.simhash(text) % 2**64 == expected
    assert simhash.simhash("One two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_close_codes_match_brute_force(spark):
    random.seed(5)
    codes = [random.getrandbits(64) for _ in range(60)]
    for code in list(codes):
        codes += [code ^ sum(1 << b for b in random.sample(range(64), k)) for k in (1, 2, 3, 3, 4)]
    centre = random.getrandbits(64)
    codes += [centre ^ 1 << a ^ 1 << b for a in range(64) for b in range(0, a, 7)]
    codes = np.unique(np.array(codes, np.uint64))
    apart = np.bitwise_count(codes[:, None] ^ codes[None, :])
    signed = codes.view(np.int64).tolist()
    expected = union_find(signed, [(signed[a], signed[b]) for a, b in np.argwhere((apart <= 3) & (apart > 0))])
    table = spark.createDataFrame([(c,) for c in signed], "code long")
    found = {r.node: r.root for r in components(simhash.close_codes(table, "code"), "a", "b").collect()}
    assert {c: found.get(c, c) for c in signed} == expected


def test_near_duplicates_of_odd_rows(odd):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd).collect()}
    assert groups == {1: 1, 4: 1, 2: 2, 3: 2, 5: 2, 6: 6, 7: 7, None: None}
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 6, 7, None]
    assert simhash.near_duplicates(odd.limit(0)).count() == 0
