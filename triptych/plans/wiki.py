"""Table-level term-ranking queries over ``wiki_articles`` and ``wiki_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.operators import terms
from triptych.plans.result_sql import VOCABULARY_CTE, mentions
from triptych.sources import wiki
from triptych.sources.storage import fresh_path, quarantine, read_table, set_aside


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_articles").select("title", "text")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_lines").select("line")


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump lines written as plain text and scanned back, one row per line."""
    path = wiki.write_lines(_lines(spark, tables_dir), fresh_path(spark, "dump-text"))
    return wiki.scan_lines(spark, path)


def ingest_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Articles parsed from the well-formed dump lines; malformed lines are set aside and counted.

    Only the malformed lines are written. The articles are a projection of the dump.
    """
    lines = _lines(spark, tables_dir)
    set_aside(wiki.article_line_errors(lines), out_dir or fresh_path(spark, "ingest_articles"))
    return wiki.ingest_articles(lines)


def article_line_errors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump lines that are not well formed, written to a quarantine table and read back."""
    out = out_dir or fresh_path(spark, "article_line_errors")
    set_aside(wiki.article_line_errors(_lines(spark, tables_dir)), out)
    return quarantine(spark, out)


def filter_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles mentioning 'Java' as a whole token."""
    return terms.filter_mentions(_articles(spark, tables_dir), "Java")


def term_document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of articles mentioning 'Java'."""
    return terms.term_document_count(_articles(spark, tables_dir), "Java")


def term_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (term, article) mention."""
    return terms.term_postings(_articles(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term -> mentioning articles."""
    return terms.inverted_index(_articles(spark, tables_dir))


def rank_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All terms ranked by mentioning articles, zeros kept."""
    return terms.rank_terms(_articles(spark, tables_dir))


def rank_terms_from_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms ranked by the size of their inverted-index entries."""
    return terms.rank_terms_from_index(terms.term_postings(_articles(spark, tables_dir), payload=()))


def rank_terms_single_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentioned terms ranked in one scan."""
    return terms.rank_terms_single_pass(_articles(spark, tables_dir))


def rank_terms_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All terms ranked by distinct mentioning articles."""
    return terms.rank_terms_deduplicated(_articles(spark, tables_dir))


def term_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles mentioning both terms of each pair."""
    return terms.term_cooccurrence(_articles(spark, tables_dir))


def article_term_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms each mentioning article mentions."""
    return terms.article_term_profile(_articles(spark, tables_dir))


def duplicate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles occurring more than once."""
    return terms.duplicate_articles(_articles(spark, tables_dir))


# SQL stating the expected result of each query above (see ``result_sql``).

_MENTION = mentions("a.text", "v.term")

TERM_POSTINGS_SQL = f"""
WITH {VOCABULARY_CTE}
SELECT v.term, a.title, a.text FROM wiki_articles a JOIN vocab v ON {_MENTION}
"""

FILTER_MENTIONS_SQL = f"""
SELECT title, text FROM wiki_articles a WHERE {mentions("a.text", "'Java'")}
"""

TERM_DOCUMENT_COUNT_SQL = f"""
SELECT 'Java' AS term, count(*) FILTER (WHERE {mentions("a.text", "'Java'")}) AS n_docs FROM wiki_articles a
"""

RANK_TERMS_SQL = f"""
WITH {VOCABULARY_CTE},
counts AS (SELECT v.pos, v.term, (SELECT count(*) FROM wiki_articles a WHERE {_MENTION}) AS n_docs FROM vocab v)
SELECT CAST(row_number() OVER (ORDER BY n_docs DESC, pos) AS INTEGER) AS rank, term, n_docs
FROM counts ORDER BY rank
"""

RANK_TERMS_SINGLE_PASS_SQL = f"""
WITH {VOCABULARY_CTE},
counts AS (SELECT v.term, count(*) AS n_docs FROM wiki_articles a JOIN vocab v ON {_MENTION} GROUP BY v.term)
SELECT CAST(row_number() OVER (ORDER BY n_docs DESC, term) AS INTEGER) AS rank, term, n_docs
FROM counts ORDER BY rank
"""

RANK_TERMS_FROM_INDEX_SQL = RANK_TERMS_SINGLE_PASS_SQL

RANK_TERMS_DEDUPLICATED_SQL = f"""
WITH {VOCABULARY_CTE},
arts AS (SELECT DISTINCT title, text FROM wiki_articles),
counts AS (SELECT v.pos, v.term, (SELECT count(*) FROM arts a WHERE {_MENTION}) AS n_docs FROM vocab v)
SELECT CAST(row_number() OVER (ORDER BY n_docs DESC, pos) AS INTEGER) AS rank, term, n_docs
FROM counts ORDER BY rank
"""

INVERTED_INDEX_SQL = f"""
WITH {VOCABULARY_CTE}
SELECT v.term, count(*) AS n_articles,
       list({{'title': a.title, 'text': a.text}} ORDER BY a.title ASC NULLS FIRST, a.text ASC NULLS FIRST) AS articles
FROM wiki_articles a JOIN vocab v ON {_MENTION} GROUP BY v.term
"""

ARTICLE_TERM_PROFILE_SQL = f"""
WITH {VOCABULARY_CTE},
arts AS (SELECT row_number() OVER () AS rid, title, text FROM wiki_articles)
SELECT any_value(a.title) AS title, list(v.term ORDER BY v.pos) AS terms
FROM arts a JOIN vocab v ON {_MENTION} GROUP BY a.rid
"""

TERM_COOCCURRENCE_SQL = f"""
WITH {VOCABULARY_CTE},
arts AS (SELECT row_number() OVER () AS rid, text FROM wiki_articles),
hits AS (SELECT a.rid, v.pos, v.term FROM arts a JOIN vocab v ON {_MENTION})
SELECT x.term AS term_a, y.term AS term_b, count(*) AS n_docs
FROM hits x JOIN hits y ON x.rid = y.rid AND x.pos < y.pos
GROUP BY x.pos, y.pos, x.term, y.term ORDER BY x.pos, y.pos
"""

DUPLICATE_ARTICLES_SQL = """
SELECT title, text, count(*) AS copies FROM wiki_articles GROUP BY title, text HAVING count(*) >= 2
"""

TERM_INDEX_TABLE_SQL = f"""
WITH {VOCABULARY_CTE}
SELECT v.term, a.title, count(*) AS copies FROM wiki_articles a JOIN vocab v ON {_MENTION} GROUP BY v.term, a.title
"""

_PARSED_LINES = """
parsed AS (SELECT line, instr(line, '</title><text>') AS i, length(line) AS n FROM wiki_lines),
flagged AS (SELECT line, i, n, coalesce(i >= 15 AND n - (i - 1) - 14 >= 16, false) AS ok FROM parsed),
articles AS (SELECT substring(line, 15, i - 15) AS title, substring(line, i + 14, n - i - 29) AS text
             FROM flagged WHERE ok)
"""

INGEST_ARTICLES_SQL = f"WITH {_PARSED_LINES} SELECT title, text FROM articles"

ARTICLE_LINE_ERRORS_SQL = f"WITH {_PARSED_LINES} SELECT line FROM flagged WHERE NOT ok"

TERM_RANKING_JOB_SQL = f"""
WITH {_PARSED_LINES}, {VOCABULARY_CTE},
counts AS (SELECT v.pos, v.term, (SELECT count(*) FROM articles a WHERE {_MENTION}) AS n_docs FROM vocab v)
SELECT 'per_term' AS method, CAST(row_number() OVER (ORDER BY n_docs DESC, pos) AS INTEGER) AS rank, term, n_docs
FROM counts
UNION ALL
SELECT 'index', CAST(row_number() OVER (ORDER BY n_docs DESC, term) AS INTEGER), term, n_docs
FROM counts WHERE n_docs > 0
UNION ALL
SELECT 'single_pass', CAST(row_number() OVER (ORDER BY n_docs DESC, term) AS INTEGER), term, n_docs
FROM counts WHERE n_docs > 0
"""

TERM_COUNTS_STREAM_SQL = f"""
WITH {_PARSED_LINES}, {VOCABULARY_CTE}
SELECT v.term, count(*) AS n_docs FROM articles a JOIN vocab v ON {_MENTION} GROUP BY v.term
"""

SCAN_LINES_SQL = "SELECT line FROM wiki_lines"
