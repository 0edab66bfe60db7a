"""Document fingerprints that stay comparable between short and very long texts.

A fingerprint holds every hash of a five-word shingle that falls below a fixed
fraction of the hash range.  Its size follows the text's, so the share of one
text in another can be estimated however unequal they are, and the fingerprint
of joined texts is the union of theirs (Irber et al., "Lightweight compositional
analysis of metagenomes with FracMinHash", 2022).

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 0.25


def fingerprint(text: Column, fraction: float = FRACTION, width: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct hashes of a text's shingles below ``fraction`` of the range.

    Words are runs without white space, in lower case; a text of fewer words is
    one shingle.  Where no hash is below the limit the smallest stands alone, so
    that short texts can be told apart.  A null or blank text has no hashes.
    """
    limit = int(-(2**63) + fraction * 2**64)

    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - width, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))

    def kept(hashed: Column) -> Column:
        low = F.filter(hashed, lambda h: h < F.lit(limit))
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(hashed)))

    def once(value: Column, then) -> Column:
        """``then(value)`` with ``value`` worked out a single time."""
        return F.element_at(F.transform(F.array(value), then), 1)

    clean = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))
    found = once(F.split(clean, " "), lambda words: once(hashes(words), kept))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\S"), found).otherwise(F.array().cast("array<long>"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common (Jaccard); 1 for two texts without words."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 where the first has none."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(prints, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
