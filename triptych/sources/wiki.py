"""Encyclopedia dump lines to (title, text) articles.

A dump line looks like ``<page> <title>TITLE</title><text>TEXT</text>  </page>``: a fixed
number of characters (14) before the title and after the text (16). A line is well
formed when its first ``</title><text>`` marker starts at character ``lead + 1`` or
later and at least ``trail`` characters follow the marker. Positions are Unicode code
points; nothing is decoded or trimmed, so entities such as ``&amp;`` stay as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.sources.strict import well_formed_rows

MARKER = "</title><text>"


def scan_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """One row per text line, in a column named ``line``.

    ``fmt='text'`` reads plain text files split on ``\\n`` only, so a carriage return
    inside or at the end of a line stays part of it; ``fmt='parquet'`` reads a table
    that already has a ``line`` column.
    """
    if fmt == "text":
        return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return spark.read.format(fmt).load(path).select("line")


def _well_formed(line: Column, lead: int, trail: int) -> Column:
    pos = F.instr(line, MARKER)
    after = F.length(line) - (pos - 1) - F.lit(len(MARKER))
    return (pos >= lead + 1) & (after >= trail)


def parse_articles(lines: DataFrame, line_col: str = "line", lead: int = 14, trail: int = 16) -> DataFrame:
    """Add ``well_formed``, ``title`` and ``text`` columns parsed from each line.

    Title and text are null for a malformed line. The parse is a projection, so it
    runs inside whole-stage code generation with no shuffle.
    """
    line = F.col(line_col)
    pos = F.instr(line, MARKER)
    ok = _well_formed(line, lead, trail)
    title = F.substring(line, F.lit(lead + 1), pos - (lead + 1))
    text_start = pos + len(MARKER)
    text = F.substring(line, text_start, F.length(line) - text_start + 1 - trail)
    return lines.select(
        "*",
        F.coalesce(ok, F.lit(False)).alias("well_formed"),
        F.when(ok, title).alias("title"),
        F.when(ok, text).alias("text"),
    )


def ingest_articles(lines: DataFrame, line_col: str = "line", lead: int = 14, trail: int = 16,
                    on_error: str = "skip") -> DataFrame:
    """Articles (title, text) of the well-formed lines, repeated lines included.

    ``on_error='raise'`` fails at a malformed line instead of skipping it.
    """
    parsed = parse_articles(lines, line_col, lead, trail)
    return well_formed_rows(parsed, ~F.col("well_formed"), F.col(line_col), on_error).select("title", "text")


def article_line_errors(lines: DataFrame, line_col: str = "line", lead: int = 14, trail: int = 16) -> DataFrame:
    """The lines that cannot be parsed into an article, unchanged."""
    return (parse_articles(lines, line_col, lead, trail)
            .where(~F.col("well_formed")).select(F.col(line_col).alias("line")))


def write_lines(lines: DataFrame, path: str, line_col: str = "line") -> str:
    """Write one text line per row (``\\n``-terminated) to a new folder ``path``."""
    lines.select(F.col(line_col).alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path
