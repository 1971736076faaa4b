"""Tokenisation and term-mention expressions.

A text mentions a term when splitting it on the single space character gives a token
exactly equal to the term: case-sensitive, no trimming, no Unicode folding. Tabs,
newlines and punctuation stay inside tokens, so ``Java,`` and ``Java\\tScala`` do not
mention ``Java``. Null text mentions nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from triptych.functions.vocabulary import vocabulary_array


def tokens(text: Column) -> Column:
    """Split on U+0020, keeping empty tokens from runs of spaces."""
    return F.split(text, " ", -1)


def mentions(text: Column, term: str) -> Column:
    """True when the text has a token equal to ``term``; null for null text."""
    return F.array_contains(tokens(text), F.lit(term))


def mentioned_terms(text: Column, vocabulary: Sequence[str]) -> Column:
    """Distinct vocabulary terms the text mentions, in vocabulary order; null for null text."""
    return F.array_intersect(vocabulary_array(vocabulary), tokens(text))


def term_mask(terms: Column, vocabulary: Sequence[str]) -> Column:
    """Bit mask of the mentioned terms: bit i is set when vocabulary[i] is mentioned."""
    bits = [F.when(F.array_contains(terms, F.lit(t)), F.lit(1 << i)).otherwise(F.lit(0))
            for i, t in enumerate(vocabulary)]
    out = F.lit(0)
    for b in bits:
        out = out.bitwiseOR(b)
    return out.cast("long")
