"""Late files, unreadable logs, malformed integers and popular questions lose no rows."""

from __future__ import annotations

import os
import time

import pytest
from test_plans import final_plan

from triptych.operators import terms, threads
from triptych.plans import jobs, wiki
from triptych.sources import postings, storage
from triptych.streaming import jobs as streams

COLUMNS = "posting_type int, id bigint, accepted_answer bigint, parent_id bigint, score int, tag string, posted_at timestamp"


def test_a_file_older_than_a_week_still_counts(spark, tmp_path):
    source = str(tmp_path / "in")
    for text in ("Java", "Java Perl"):
        line = f"<page> <title>t</title><text>{text}</text>  </page>"
        spark.createDataFrame([(line,)], "line string").coalesce(1).write.mode("append").parquet(source)
    oldest = next(p for p in sorted(os.listdir(source)) if p.startswith("part-"))
    past = time.time() - 8 * 86400
    os.utime(f"{source}/{oldest}", (past, past))
    streams.term_counts_stream(spark, source, str(tmp_path / "checkpoint"), str(tmp_path / "table"), max_files_per_trigger=1)
    assert {tuple(r) for r in streams.read_term_counts(spark, str(tmp_path / "table")).collect()} == {("Java", 2), ("Perl", 1)}


def test_upsert_stops_if_its_log_cannot_be_read(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "state")
    rows = [(1, 10, None, None, 0, "Java", None), (2, 11, None, 10, 5, None, None)]
    first = spark.createDataFrame(rows, COLUMNS)
    jobs.upsert_best_answers(spark, first, root)

    def fail(*args):
        raise OSError("storage is away")

    with monkeypatch.context() as patched:
        patched.setattr(storage, "read_log", fail)
        with pytest.raises(OSError):
            jobs.upsert_best_answers(spark, spark.createDataFrame([(2, 12, None, 10, 9, None, None)], COLUMNS), root)
    # merging the same rows again changes nothing
    assert [tuple(r) for r in jobs.upsert_best_answers(spark, first, root).collect()] == [(10, 5)]


@pytest.mark.parametrize("line", ["2,1,,10,7\r\r", "2,2,,10,7\r,x", "2,5\r,,10,7", "2,5\n,,10,7"])
def test_line_breaks_are_no_part_of_integers(spark, line):
    assert postings.posting_line_errors(spark.createDataFrame([(line,)], "line string")).count() == 1


def test_pairs_are_the_same_however_a_popular_question_is_split(spark):
    rows = [(1, 1, None, None, 3, "Java", None), (1, 2, None, None, 4, "Perl", None)]
    rows += [(2, 100 + i, None, 1 if i % 5 else 2, i, None, None) for i in range(60)]
    table = spark.createDataFrame(rows, COLUMNS)
    results = [sorted(tuple(r) for r in threads.join_questions_answers(table, hot_rows=n).collect()) for n in (5, 20, 1000)]
    assert results[0] == results[1] == results[2] and len(results[0]) == 60


@pytest.mark.parametrize("query", [terms.term_postings, terms.rank_terms, terms.article_term_profile, terms.term_cooccurrence, terms.rank_terms_deduplicated])
def test_texts_are_split_once(spark, small, query):
    plan = query(storage.read_table(spark, small, "wiki_articles").select("title", "text"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_intersect") == 1


def test_ranking_from_the_index_collects_no_texts(spark, small):
    assert "collect_list" not in final_plan(wiki.rank_terms_from_index(spark, small))


def test_ingest_writes_malformed_lines_only(spark, small, tmp_path):
    out = str(tmp_path / "out")
    wiki.ingest_articles(spark, small, out)
    assert sorted(os.listdir(out)) == ["malformed_count", "malformed_lines"]
    written = spark.read.parquet(f"{out}/malformed_lines")
    assert written.columns == ["line"] and written.count() == spark.read.json(f"{out}/malformed_count").first()[0]
