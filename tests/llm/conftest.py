import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, code int, row string"


@pytest.fixture
def corpus(spark):
    """Builds documents from (doc_id, text, lang, source); the last columns have names that operators use themselves."""

    def build(rows):
        full = [(i, t, lang, source, len(t or ""), "own", 1, None) for i, t, lang, source in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


#: Nulls, blank and repeated texts, a repeated row, a long text and one of odd characters.
ODD = [
    (1, "a b c d e f", "en", "x"),
    (2, None, None, None),
    (3, "", "en", "x"),
    (4, "a b c d e f", "de", "y"),
    (4, "a b c d e f", "de", "y"),
    (None, "no id", "en", None),
    (5, " \t\n ", "en", "x"),
    (6, "word " * 30_000, "en", "x"),
    (7, "é 漢字 \U0001f600  'll\r\n\x00x <|endoftext|>", "fr", "z"),
]


@pytest.fixture
def odd(corpus):
    return corpus(ODD)
