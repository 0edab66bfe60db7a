"""Engagement band of a post's score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def engagement_level(score: Column | str, low: int = 1, medium: int = 10) -> Column:
    """'low' up to ``low``, 'medium' up to ``medium``, otherwise 'high' (a NULL score included)."""
    score = F.col(score) if isinstance(score, str) else score
    return F.when(score <= low, "low").when(score <= medium, "medium").otherwise("high")
