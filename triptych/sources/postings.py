"""Comma-separated posting lines to typed postings.

A line is split on every comma, with no quoting, after removing one trailing carriage
return. Fields: 1 posting_type, 2 id, 3 accepted_answer, 4 parent_id, 5 score, 6 tag.
A line is malformed when it has fewer than five fields, when field 1, 2 or 5 is not an
integer, or when field 3 or 4 is neither empty nor an integer. Integers may carry
surrounding spaces. The tag is field 6 exactly as written, null when missing or empty;
later fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triptych.sources.strict import well_formed_rows

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"

POSTING_COLUMNS = ["posting_type", "id", "accepted_answer", "parent_id", "score", "tag"]


def _integer(field: Column, type_name: str) -> Column:
    """The field as an integer of ``type_name``; null when it is not one or overflows."""
    return F.when(field.rlike(INTEGER_PATTERN), F.trim(field).try_cast(type_name))


def parse_postings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``malformed`` and the six posting columns parsed from each line.

    Each step is a one-element array that is taken apart again, so that filters and later
    columns use the fields found and don't split the line anew.
    """
    line = F.col(line_col)
    body = F.when(line.endswith("\r"), F.expr(f"substring(`{line_col}`, 1, length(`{line_col}`) - 1)")).otherwise(line)
    parts = F.col("_parts")

    def field(n: int) -> Column:
        return F.get(parts, n - 1)

    accepted, parent = _integer(field(3), "bigint"), _integer(field(4), "bigint")
    fields = F.struct(
        (F.size(parts) >= 5).alias("enough"), _integer(field(1), "int").alias("posting_type"), _integer(field(2), "bigint").alias("id"),
        accepted.alias("accepted_answer"), parent.alias("parent_id"), _integer(field(5), "int").alias("score"), F.nullif(field(6), F.lit("")).alias("tag"),
        (((field(3) != "") & accepted.isNull()) | ((field(4) != "") & parent.isNull())).alias("wrong_reference"))
    parsed = (lines.select("*", F.explode_outer(F.array(F.split(body, ",", -1))).alias("_parts"))
              .select(*lines.columns, F.explode_outer(F.array(fields)).alias("_fields")))
    malformed = F.expr("NOT _fields.enough OR _fields.posting_type IS NULL OR _fields.id IS NULL OR _fields.score IS NULL OR _fields.wrong_reference")
    return parsed.select(*lines.columns, F.coalesce(malformed, F.lit(True)).alias("malformed"), *[f"_fields.{c}" for c in POSTING_COLUMNS])


def ingest_postings(lines: DataFrame, line_col: str = "line", on_error: str = "skip") -> DataFrame:
    """Typed postings of the well-formed lines, repeated lines included.

    ``on_error='raise'`` fails at a malformed line instead of skipping it.
    """
    parsed = parse_postings(lines, line_col)
    return well_formed_rows(parsed, F.col("malformed"), F.col(line_col), on_error).select(*POSTING_COLUMNS)


def posting_line_errors(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The malformed lines exactly as stored."""
    return parse_postings(lines, line_col).where("malformed").select(F.col(line_col).alias("line"))
