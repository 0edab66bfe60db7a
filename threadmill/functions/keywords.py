"""Keyword flags: literal, case-sensitive substring tests over the combined text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic and emotion keywords, one list per gold flag, in gold column order.
TOPIC_KEYWORDS: dict[str, list[str]] = {
    "is_work_related": ["work", "job", "boss", "coworker", "coworkers", "office", "meeting", "deadline"],
    "is_relationship_related": [
        "relationship", "partner", "girlfriend", "boyfriend", "wife", "husband", "spouse", "dating", "breakup",
    ],
    "is_productivity_related": [
        "focus", "procrastinate", "procrastination", "productive", "productivity", "motivation",
        "distracted", "can't start", "cant start", "can't finish", "cant finish",
    ],
    "is_medication_related": [
        "meds", "medication", "ritalin", "adderall", "vyvanse", "concerta", "stimulant", "dose", "dosage", "mg",
    ],
    "is_study_related": [
        "school", "class", "classes", "exam", "test", "assignment", "homework", "university", "college",
        "professor", "semester",
    ],
    "mentions_overwhelmed": ["overwhelmed", "overwhelm"],
    "mentions_burnout": ["burnout", "burnt out", "burned out"],
    "mentions_anxiety": ["anxiety", "anxious", "panic attack", "panic attacks"],
}


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """True when any keyword occurs as a literal substring; an empty list gives false.

    NULL text gives NULL for a non-empty list; callers that need a definite flag
    pass text that is never NULL, such as the combined lower-cased text.
    """
    text = F.col(text) if isinstance(text, str) else text
    result = F.lit(False)
    for word in keywords:
        result = result | text.contains(F.lit(word))
    return result


def topic_flags(text: Column | str, keywords: dict[str, list[str]] | None = None) -> dict[str, Column]:
    """All flags for one text, as a mapping ready for ``withColumns``."""
    keywords = TOPIC_KEYWORDS if keywords is None else keywords
    return {name: F.coalesce(contains_any(text, words), F.lit(False)) for name, words in keywords.items()}
