"""Run expected-result SQL in DuckDB over the same Parquet tables and compare it with Spark's results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("wiki_lines", "wiki_articles", "qa_lines", "qa_postings", "activity_survey")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql`` with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    """A hashable, engine-neutral form of one value; doubles are rounded to 9 places."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Columns and normalised rows of a Spark DataFrame."""
    return df.columns, [tuple(normalise(v) for v in r) for r in df.collect()]


def compare(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> str | None:
    """None when Spark and DuckDB return the same columns and rows; else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_raw = duckdb_rows(tables_dir, sql)
    d_rows = [tuple(normalise(v) for v in r) for r in d_raw]
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if ordered:
        if s_rows != d_rows:
            first = next((i for i, (a, b) in enumerate(zip(s_rows, d_rows)) if a != b), min(len(s_rows), len(d_rows)))
            return f"ordered rows differ at {first}: spark {s_rows[first:first + 2]} vs sql {d_rows[first:first + 2]} ({len(s_rows)} vs {len(d_rows)} rows)"
        return None
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs != cd:
        only_s, only_d = cs - cd, cd - cs
        return (f"{len(s_rows)} vs {len(d_rows)} rows; only in spark {list(only_s.items())[:3]}; "
                f"only in sql {list(only_d.items())[:3]}")
    return None
