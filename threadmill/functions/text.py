"""Text and date expressions of the silver layer and the search text.

Every function maps columns to a column with built-in Spark functions, so the
whole cleaning step stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL: http or https, "://", then one or more characters that are not white space.
URL_PATTERN = r"https?://\S+"
# The original cleaning pattern: after "://" it expects a backslash and capital S letters.
LEGACY_URL_PATTERN = r"https?://\\S+"

# Separators of body words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SEPARATORS = r"[ \t\n\x0B\f\r]+"

# Unicode white space (Java's \s under UNICODE_CHARACTER_CLASS is the White_Space property).
_NON_SPACE = r"(?U)[^\s]"
_OUTER_SPACE = r"(?U)^\s+|\s+$"

DEFAULT_AS_OF = _dt.date(2024, 3, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def created_at(epoch: Column | str) -> Column:
    """Epoch seconds to a timestamp; NULL stays NULL."""
    return F.timestamp_seconds(_col(epoch))


def date_parts(ts: Column | str) -> dict[str, Column]:
    """UTC calendar year, month and day of month (the session must use UTC)."""
    ts = _col(ts)
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}


def post_age_days(ts: Column | str, as_of: _dt.date | str | None = None) -> Column:
    """Calendar days from the post's date to ``as_of``; negative for later posts."""
    reference = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.datediff(reference, F.to_date(_col(ts)))


def text_length(text: Column | str) -> Column:
    """Characters (code points) of the raw text, NULL counted as 0."""
    return F.coalesce(F.length(_col(text)), F.lit(0))


def body_word_count(body: Column | str) -> Column:
    """Pieces after splitting at runs of ASCII white space, empty pieces included; NULL gives 0."""
    body = _col(body)
    return F.when(body.isNull(), F.lit(0)).otherwise(F.size(F.split(body, WORD_SEPARATORS, -1)))


def has_body(body: Column | str) -> Column:
    """True when the body is neither NULL nor empty."""
    return F.coalesce(F.length(_col(body)), F.lit(0)) > 0


def strip_urls(text: Column | str, pattern: str = URL_PATTERN) -> Column:
    """Remove every match of ``pattern`` and leave the surrounding spaces; NULL stays NULL."""
    return F.regexp_replace(_col(text), pattern, "")


def lower_text(clean: Column | str) -> Column:
    """Lower-cased cleaned text, NULL as the empty string."""
    return F.coalesce(F.lower(_col(clean)), F.lit(""))


def combined_lower(title_lower: Column | str, body_lower: Column | str) -> Column:
    """Title, one space, body: the text that keyword flags and sentiment read."""
    return F.concat_ws(" ", _col(title_lower), _col(body_lower))


def text_for_embedding(clean_title: Column | str, clean_body: Column | str) -> Column:
    """Cleaned title and body joined by two line feeds, NULL sides as empty."""
    return F.concat(
        F.coalesce(_col(clean_title), F.lit("")),
        F.lit("\n\n"),
        F.coalesce(_col(clean_body), F.lit("")),
    )


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), _OUTER_SPACE, "")


def search_text(clean_title: Column | str, clean_body: Column | str) -> Column:
    """Each side NULL as empty and stripped of outer white space, joined by two line feeds."""
    return F.concat(
        strip_space(F.coalesce(_col(clean_title), F.lit(""))),
        F.lit("\n\n"),
        strip_space(F.coalesce(_col(clean_body), F.lit(""))),
    )


def is_usable(text: Column | str) -> Column:
    """Text that is not NULL and holds a character other than Unicode white space."""
    text = _col(text)
    return F.coalesce(text.rlike(_NON_SPACE), F.lit(False))


def is_blank(text: Column | str) -> Column:
    """NULL, or nothing but Unicode white space."""
    return ~is_usable(text)


def tokens(text: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits in the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"[\p{L}\p{N}]+"), 0)
