"""Loads that keep stored tables current, and reports over more than one feed."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triptych.functions.constants import constant_table
from triptych.functions.vocabulary import LANGUAGES
from triptych.operators import terms, threads
from triptych.operators.survey import activity_columns
from triptych.plans import qa, wiki
from triptych.plans.result_sql import VOCABULARY_CTE, mentions
from triptych.sources import postings as posting_lines
from triptych.sources import wiki as dump_lines
from triptych.sources.storage import commit_version, current_version, fresh_path, included, read_current, read_table, remove_superseded
from triptych.sources.strict import loads

DAY_MINUTES = 1440


def language_popularity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each language, the articles that mention it and the distinct questions tagged with it, both ranked."""
    docs = terms.term_counts(read_table(spark, tables_dir, "wiki_articles"))
    asked = (threads.questions(read_table(spark, tables_dir, "qa_postings")).where(F.col("tag").isin(*LANGUAGES))
             .groupBy(F.col("tag").alias("term")).agg(F.countDistinct("id").alias("n_questions")))
    counts = (constant_table(spark, [(term,) for term in LANGUAGES], [("term", "string")])
              .join(F.broadcast(docs), "term", "left").join(F.broadcast(asked), "term", "left").na.fill(0))
    rank = lambda name: F.rank().over(Window.orderBy(F.desc(name)))  # 15 rows
    return counts.select("term", "n_docs", "n_questions", rank("n_docs").alias("doc_rank"), rank("n_questions").alias("question_rank"))


def strict_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both raw feeds in strict mode; report which one loads, and its malformed lines."""
    feeds = {"wiki_lines": (dump_lines.ingest_articles, dump_lines.article_line_errors),
             "qa_lines": (posting_lines.ingest_postings, posting_lines.posting_line_errors)}
    rows = []
    for name, (ingest, errors) in feeds.items():
        lines = read_table(spark, tables_dir, name)
        rows.append((name, lines.count(), errors(lines).count(), loads(ingest(lines, on_error="raise"))))
    return constant_table(spark, rows, [("source", "string"), ("n_lines", "bigint"), ("n_malformed", "bigint"), ("loaded", "boolean")])


def load_survey(survey: DataFrame, root: str) -> None:
    """Store each respondent of ``survey`` once, under ``root``.

    Complete diaries (no null activity, 1440 minutes in all) are the clean table, by survey
    year; the others are the quarantine table. One commit replaces both.
    """
    minutes = [F.col(c) for c in activity_columns(survey.columns)]
    complete = F.coalesce(reduce(add, minutes) == DAY_MINUTES, F.lit(False))
    once = survey.dropDuplicates(["tucaseid"]).withColumns({"complete": complete, "year": F.col("tuyear")})
    commit_version(once, root, partition_by=["complete", "year"])


def loaded_survey(spark: SparkSession, root: str, complete: bool = True) -> DataFrame:
    """The clean table that :func:`load_survey` stored, or with ``complete=False`` the quarantine table."""
    return read_current(spark, root).where(F.col("complete") == complete).drop("complete", "year")


def survey_clean_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the survey into its clean and quarantine tables, and account for every row by year."""
    root = root or fresh_path(spark, "survey")
    survey = read_table(spark, tables_dir, "activity_survey")
    load_survey(survey, root)
    rows = survey.groupBy("tuyear").agg(F.count("*").alias("n_rows"))
    kept = read_current(spark, root).groupBy(F.col("tuyear").alias("year")).agg(
        F.count_if(~F.col("complete")).alias("n_quarantined"), F.count_if("complete").alias("n_clean"))
    return rows.join(kept, F.col("tuyear").eqNullSafe(F.col("year")), "left").na.fill(0, ["n_quarantined", "n_clean"]).select(
        "tuyear", "n_rows", (F.col("n_rows") - F.col("n_quarantined") - F.col("n_clean")).alias("n_repeats"), "n_quarantined", "n_clean")


def merge_dump(articles: DataFrame, root: str, dump: str) -> None:
    """Add the mentions of ``articles`` to the term index at ``root``, once for each name ``dump``."""
    spark = articles.sparkSession
    merged = included(spark, root)
    if dump in merged:
        return
    index = terms.term_index(articles)
    if current_version(spark, root) is not None:
        index = (index.unionByName(read_current(spark, root).select(*index.columns))
                 .groupBy("term", "title").agg(F.sum("copies").alias("copies")))
    commit_version(index, root, partition_by=["term"], includes=[*merged, dump])


def term_index_update_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Index one dump, merge a later one into the stored index, and rank the terms from the index alone."""
    root = root or fresh_path(spark, "term-index")
    merge_dump(read_table(spark, tables_dir, "wiki_articles"), root, "wiki_articles")
    merge_dump(dump_lines.ingest_articles(read_table(spark, tables_dir, "wiki_lines")), root, "wiki_lines")
    remove_superseded(spark, root)
    return terms.rank_terms_from_index(read_current(spark, root))


# SQL stating the expected result of each query above (see ``result_sql``).

LANGUAGE_POPULARITY_REPORT_SQL = f"""
WITH {VOCABULARY_CTE},
counts AS (SELECT v.term, (SELECT count(*) FROM wiki_articles a WHERE {mentions("a.text", "v.term")}) AS n_docs,
  (SELECT count(DISTINCT q.id) FROM qa_postings q WHERE q.posting_type = 1 AND q.tag = v.term) AS n_questions FROM vocab v)
SELECT *, CAST(rank() OVER (ORDER BY n_docs DESC) AS INTEGER) AS doc_rank,
  CAST(rank() OVER (ORDER BY n_questions DESC) AS INTEGER) AS question_rank FROM counts
"""

STRICT_LOAD_CHECK_SQL = f"""
SELECT *, n_malformed = 0 AS loaded FROM (
SELECT 'wiki_lines' AS source, (SELECT count(*) FROM wiki_lines) AS n_lines, (SELECT count(*) FROM ({wiki.ARTICLE_LINE_ERRORS_SQL})) AS n_malformed
UNION ALL
SELECT 'qa_lines', (SELECT count(*) FROM qa_lines), (SELECT count(*) FROM ({qa.POSTING_LINE_ERRORS_SQL})))
"""

SURVEY_CLEAN_LOAD_SQL = """
WITH cells AS (SELECT tuyear, tucaseid, [*COLUMNS('^t[0-9]{6}$')] AS minutes FROM activity_survey),
diaries AS (SELECT DISTINCT tuyear, tucaseid, len(minutes) = list_count(minutes) AND list_sum(minutes) = 1440 AS complete FROM cells),
kept AS (SELECT tuyear, count(*) FILTER (WHERE NOT complete) AS n_quarantined, count(*) FILTER (WHERE complete) AS n_clean FROM diaries GROUP BY tuyear),
total AS (SELECT tuyear, count(*) AS n_rows FROM activity_survey GROUP BY tuyear)
SELECT t.tuyear, n_rows, n_rows - n_quarantined - n_clean AS n_repeats, n_quarantined, n_clean
FROM total t JOIN kept k ON t.tuyear IS NOT DISTINCT FROM k.tuyear
"""

TERM_INDEX_UPDATE_JOB_SQL = f"""
WITH {VOCABULARY_CTE},
articles AS (SELECT text FROM wiki_articles UNION ALL SELECT text FROM ({wiki.INGEST_ARTICLES_SQL})),
counts AS (SELECT v.term, count(*) AS n_docs FROM articles a JOIN vocab v ON {mentions("a.text", "v.term")} GROUP BY v.term)
SELECT CAST(row_number() OVER (ORDER BY n_docs DESC, term) AS INTEGER) AS rank, term, n_docs FROM counts ORDER BY rank
"""
