"""Building blocks of the SQL that states what each query returns.

The SQL is plain ANSI-style text over tables registered under their own names; it
runs in DuckDB, independently of Spark, and the tests compare each query with it.
"""

from __future__ import annotations

from triptych.functions.vocabulary import LANGUAGES

# The vocabulary as a VALUES list of (position, term).
VOCABULARY_CTE = "vocab(pos, term) AS (VALUES " + ", ".join(
    f"({i}, '{t}')" for i, t in enumerate(LANGUAGES)) + ")"

# The 45 fixed seed centroids: j -> (floor(j / 3) x 50000, [0, 3, 30][j mod 3]).
SEEDS_CTE = ("seeds AS (SELECT CAST(j AS INTEGER) AS cluster, CAST((j // 3) * {spread} AS BIGINT) AS cx, "
             "CAST([0, 3, 30][j % 3 + 1] AS BIGINT) AS cy FROM range(45) t(j))")


def mentions(text: str, term: str) -> str:
    """SQL predicate: ``text`` split on single spaces has a token equal to ``term``."""
    return f"list_contains(string_split({text}, ' '), {term})"
