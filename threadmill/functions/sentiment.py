"""Default sentiment labeller: whole-token look-up in positive and negative word lists.

The word lists come from a fixed vocabulary table and become literal sets, so
labelling is one JVM-side expression per row with no join, whatever their size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import is_blank, tokens

UNKNOWN = "UNKNOWN"
ERROR = "ERROR"


@dataclass(frozen=True)
class Lexicon:
    positive: tuple[str, ...]
    negative: tuple[str, ...]


def load_lexicon(words: DataFrame) -> Lexicon:
    """The positive and the negative words of the vocabulary table."""
    rows = words.select(F.lower("word").alias("word"), F.lower("polarity").alias("polarity")).collect()
    positive = tuple(sorted({r.word for r in rows if r.polarity == "positive" and r.word}))
    negative = tuple(sorted({r.word for r in rows if r.polarity == "negative" and r.word}))
    return Lexicon(positive, negative)


def _has_word(toks: Column, words: tuple[str, ...]) -> Column:
    """Whether any token is one of ``words``; Spark looks each token up in a hash set."""
    return F.coalesce(F.exists(toks, lambda token: token.isin(list(words))), F.lit(False))


def label(text_blank: Column, has_positive: Column, has_negative: Column) -> Column:
    return (
        F.when(text_blank, F.lit(UNKNOWN))
        .when(has_positive & has_negative, F.lit("MIXED"))
        .when(has_positive, F.lit("POSITIVE"))
        .when(has_negative, F.lit("NEGATIVE"))
        .otherwise(F.lit("NEUTRAL"))
    )


def lexicon_sentiment(text: Column | str, lexicon: Lexicon) -> Column:
    """UNKNOWN for blank text; otherwise MIXED, POSITIVE, NEGATIVE or NEUTRAL by whole tokens."""
    text = F.col(text) if isinstance(text, str) else text
    toks = tokens(text)
    return label(is_blank(text), _has_word(toks, lexicon.positive), _has_word(toks, lexicon.negative))
