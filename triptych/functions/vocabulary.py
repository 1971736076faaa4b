"""The language vocabulary.

Position in the vocabulary is significant: it is the tag index used for clustering
and the tie order of the per-term ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 15 programming-language names, in the order that sets each tag's index (0 to 14).
LANGUAGES: tuple[str, ...] = (
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
)


def checked_vocabulary(vocabulary: Sequence[str] | None) -> tuple[str, ...]:
    """Return the vocabulary as a tuple, rejecting empty or repeated terms.

    A repeated term would be counted twice by a union of per-term branches, and an
    empty term cannot be told apart from the empty tokens that double spaces produce.
    """
    terms = LANGUAGES if vocabulary is None else tuple(vocabulary)
    if any(t is None or t == "" for t in terms):
        raise ValueError("vocabulary terms must be non-empty strings")
    if len(set(terms)) != len(terms):
        raise ValueError(f"vocabulary has repeated terms: {terms}")
    return terms


def vocabulary_array(vocabulary: Sequence[str]) -> Column:
    """The vocabulary as an ``array<string>`` literal."""
    return F.array(*[F.lit(t) for t in vocabulary])


def tag_position(tag: Column, vocabulary: Sequence[str]) -> Column:
    """Zero-based position of the vocabulary entry equal to the whole tag; null if none."""
    return (F.nullif(F.array_position(vocabulary_array(vocabulary), tag), F.lit(0)) - 1).cast("int")
