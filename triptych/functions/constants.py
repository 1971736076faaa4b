"""Small constant tables built in the JVM.

``SparkSession.createDataFrame`` on a Python list ships the rows through Python worker
tasks. The tables here (the vocabulary, seed centroids, k-means results, column
classes, commit records) are instead written as one SQL ``VALUES`` clause, an inline
table that Spark plans as a local relation. Strings travel as hex byte literals, so
no character needs escaping.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def _literal(value, type_name: str) -> str:
    if value is None:
        return f"CAST(NULL AS {type_name})"
    if type_name == "string":
        return f"CAST(X'{str(value).encode('utf-8').hex()}' AS STRING)"
    if type_name == "double":
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    if type_name == "boolean":
        return "TRUE" if value else "FALSE"
    return f"CAST({int(value)} AS {type_name})"


def constant_table(spark: SparkSession, rows: Iterable[Sequence], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """A DataFrame of ``rows`` with ``columns`` given as (name, Spark SQL type) pairs."""
    rows = list(rows)
    names = ", ".join(f"`{n}`" for n, _ in columns)
    if not rows:
        ddl = ", ".join(f"`{n}` {t}" for n, t in columns)
        return spark.createDataFrame([], ddl)
    values = ", ".join("(" + ", ".join(_literal(v, t) for v, (_, t) in zip(row, columns)) + ")" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
