"""Row-level cleaning functions on hand-made rows that include the awkward cases."""

import datetime as dt


from threadmill.functions import text as T
from threadmill.functions.engagement import engagement_level
from threadmill.functions.keywords import TOPIC_KEYWORDS, contains_any, topic_flags
from threadmill.functions.sentiment import Lexicon, lexicon_sentiment
from threadmill.operators import gold as G
from threadmill.operators.silver import is_junk

BODIES = [
    None,
    "",
    " ",
    " a b ",
    "one\ttwo\x0bthree\x0cfour\r\nfive",
    "no break and zero​width",
    "[deleted]",
    "see https://example.com/x?y=1 now",
    "HTTPS://EXAMPLE.COM stays",
    "http://\\SSS legacy",
    "İstanbul ΣΟΦΙΑ",
]


def _rows(spark, values, name="t"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} string")


def test_body_word_count_splits_ascii_white_space_only(spark):
    got = dict(_rows(spark, BODIES).select("i", T.body_word_count("t")).collect())
    for i, body in enumerate(BODIES):
        want = 0 if body is None else len(__import__("re").split(r"[ \t\n\x0b\x0c\r]+", body))
        assert got[i] == want, body


def test_lengths_and_has_body(spark):
    df = _rows(spark, BODIES).select("i", T.text_length("t").alias("n"), T.has_body("t").alias("h"))
    for row in df.collect():
        body = BODIES[row.i]
        assert row.n == (0 if body is None else len(body))
        assert row.h == (body is not None and body != "")


def test_urls_are_removed_with_case_sensitive_scheme(spark):
    df = _rows(spark, BODIES).select("i", T.strip_urls("t").alias("c"), T.lower_text(T.strip_urls("t")).alias("l"))
    got = {r.i: (r.c, r.l) for r in df.collect()}
    assert got[7] == ("see  now", "see  now")
    assert got[8][0] == "HTTPS://EXAMPLE.COM stays"
    assert got[0] == (None, "")
    # full Unicode lower-casing, as Python's str.lower gives
    assert got[10][1] == "İstanbul ΣΟΦΙΑ".lower()


def test_legacy_pattern_only_removes_backslash_s(spark):
    df = _rows(spark, BODIES).select("i", T.strip_urls("t", T.LEGACY_URL_PATTERN).alias("c"))
    got = dict(df.collect())
    assert got[9] == " legacy"
    assert got[7] == BODIES[7]


def test_junk_rule_has_no_trimming(spark):
    rows = [
        (None, None, True),
        ("", "", True),
        ("[Removed]", "", True),
        (" [deleted]", "", False),
        ("[deleted]", " ", False),
        ("", "title", False),
    ]
    df = spark.createDataFrame(rows, "body string, title string, want boolean")
    for r in df.select(is_junk("body", "title").alias("got"), "want").collect():
        assert r.got == r.want


def test_dates_and_age(spark):
    df = spark.createDataFrame([(1704067199,), (None,), (1709424000,)], "s long")
    out = df.select(
        T.created_at("s").alias("ts"), T.post_age_days(T.created_at("s"), dt.date(2024, 3, 1)).alias("age")
    ).collect()
    assert out[0].ts == dt.datetime(2023, 12, 31, 23, 59, 59) and out[0].age == 61
    assert out[1].ts is None and out[1].age is None
    assert out[2].age == -2


def test_engagement_bands_null_score_is_high(spark):
    df = spark.createDataFrame([(-5,), (1,), (2,), (10,), (11,), (None,)], "score long")
    got = [r[0] for r in df.select(engagement_level("score")).collect()]
    assert got == ["low", "low", "medium", "medium", "high", "high"]


def test_keyword_flags_are_substrings(spark):
    df = spark.createDataFrame([("my homework is the latest",), ("i can’t start",), ("i can't start",)], "c string")
    flags = df.select(*[v.alias(k) for k, v in topic_flags("c").items()]).collect()
    assert flags[0].is_work_related and flags[0].is_study_related
    assert not flags[1].is_productivity_related
    assert flags[2].is_productivity_related
    assert set(TOPIC_KEYWORDS) == set(flags[0].asDict())
    none = df.select(contains_any("c", []).alias("m")).collect()
    assert not any(r.m for r in none)


def test_lexicon_sentiment_uses_whole_tokens(spark):
    lex = Lexicon(positive=("great", "grateful"), negative=("sad",))
    texts = [" ", "　 ", "greatest day", "great but sad", "so sad", "grateful", "nothing here"]
    got = [r[0] for r in _rows(spark, texts).select(lexicon_sentiment("t", lex)).collect()]
    assert got == ["UNKNOWN", "UNKNOWN", "NEUTRAL", "MIXED", "NEGATIVE", "POSITIVE", "NEUTRAL"]


def test_search_text_strips_unicode_white_space(spark):
    df = spark.createDataFrame([(None, None), (" Title ", " body　"), ("", "x")], "a string, b string")
    got = df.select(T.search_text("a", "b").alias("s"), T.is_usable(T.search_text("a", "b")).alias("u")).collect()
    assert (got[0].s, got[0].u) == ("\n\n", False)
    assert (got[1].s, got[1].u) == ("Title\n\nbody", True)
    assert (got[2].s, got[2].u) == ("\n\nx", True)


def test_long_word_lists_label_like_short_ones(spark):
    """25,000 made-up words beside the real ones change neither the labels nor the plan."""
    words = [("great", "positive"), ("sad", "negative")]
    words += [(f"filler{i}", "positive" if i % 2 else "negative") for i in range(25_000)]
    table = spark.createDataFrame(words, "word string, polarity string")
    rows = [("great day", "POSITIVE"), ("so sad", "NEGATIVE"), ("great but filler2", "MIXED"), ("plain", "NEUTRAL"), (" ", "UNKNOWN")]
    df = spark.createDataFrame(rows, f"{G.COMBINED} string, want string")
    assert [r.want for r in G.add_sentiment(df, table).collect() if r.want != r.sentiment] == []
