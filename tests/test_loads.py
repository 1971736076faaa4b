"""Stored tables stay right on reruns, strict loads fail, and refits start where they stood."""

from __future__ import annotations

import os

import pytest
from sql_check import compare

from triptych.operators import clustering
from triptych.plans import loads, qa, refits
from triptych.sources import postings, storage, wiki
from triptych.sources.strict import loads as loads_fully

CASES = [
    (loads.language_popularity_report, loads.LANGUAGE_POPULARITY_REPORT_SQL),
    (loads.strict_load_check, loads.STRICT_LOAD_CHECK_SQL),
    (loads.survey_clean_load, loads.SURVEY_CLEAN_LOAD_SQL),
    (loads.term_index_update_job, loads.TERM_INDEX_UPDATE_JOB_SQL),
]


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, request, query, sql, tables):
    folder = request.getfixturevalue(tables)
    assert compare(query(spark, folder), folder, sql, False) is None


def test_strict_load_stops_at_a_malformed_line(spark):
    good, bad = "1,7,,,3,Java", "1,x,,,3,Java"
    lines = lambda *rows: spark.createDataFrame([(r,) for r in rows], "line string")
    assert loads_fully(postings.ingest_postings(lines(good, good), on_error="raise"))
    assert not loads_fully(postings.ingest_postings(lines(good, bad), on_error="raise"))
    assert not loads_fully(wiki.ingest_articles(lines(None), on_error="raise"))
    with pytest.raises(ValueError, match="on_error"):
        postings.ingest_postings(lines(good), on_error="ignore")


def test_a_dump_merged_twice_counts_once(spark, tmp_path):
    root = str(tmp_path / "index")
    dump = lambda *rows: spark.createDataFrame(list(rows), "title string, text string")
    loads.merge_dump(dump(("a", "Java"), (None, "Java Perl")), root, "first")
    for _ in range(2):
        loads.merge_dump(dump(("a", "Java"), ("b", "Perl")), root, "second")
    assert {tuple(r) for r in storage.read_current(spark, root).select("term", "title", "copies").collect()} == {
        ("Java", "a", 2), ("Java", None, 1), ("Perl", None, 1), ("Perl", "b", 1)}
    assert storage.remove_superseded(spark, root) == 1
    assert [name for name in os.listdir(root) if name.startswith("version=")] == [f"version={storage.current_version(spark, root)}"]


def test_survey_load_replaces_both_tables(spark, tmp_path):
    root = str(tmp_path / "survey")
    rows = [(1, 2003, 1440, 0), (1, 2003, 1440, 0), (2, 2003, 1439, 0), (3, 2004, 1440, None), (4, 2004, 40, 1400)]
    survey = spark.createDataFrame(rows, "tucaseid long, tuyear int, t010101 int, t050101 int")
    for _ in range(2):
        loads.load_survey(survey, root)
        assert {tuple(r) for r in loads.loaded_survey(spark, root).collect()} == {rows[0], rows[4]}
        assert {tuple(r) for r in loads.loaded_survey(spark, root, complete=False).collect()} == {rows[2], rows[3]}


def test_refit_and_choice_of_k(spark, small):
    vectors = qa.question_vectors(spark, small)
    final = {r["cluster"]: r for r in qa.kmeans(spark, small).collect()}
    refit = refits.cluster_refit_job(spark, small).collect()
    assert len(refit) == 45 and sum(r["new_size"] for r in refit) == vectors.count()
    by_k = {r["k"]: r for r in refits.kmeans_k_search(spark, small).collect()}
    points = [(r["x"], r["y"]) for r in vectors.collect()]
    assert sorted(by_k) == [15, 30, 45, 60, 75, 90] and by_k[45]["iterations"] == final[0]["iterations"]
    assert by_k[45]["distortion"] == sum(min((x - c["x"]) ** 2 + (y - c["y"]) ** 2 for c in final.values()) for x, y in points)


def test_drawn_seeds_ignore_the_row_order(spark):
    rows = [(q, x * 50000, q % 7) for x in range(15) for q in range(x * 10, x * 10 + 6)]
    vectors = lambda order: spark.createDataFrame(order, "question_id long, x long, y long")
    drawn = refits.drawn_seeds(vectors(rows), 42)
    assert drawn == refits.drawn_seeds(vectors(rows[::-1]).repartition(5), 42) and len(drawn) == 45
    assert clustering.kmeans(vectors(rows), drawn).iterations > 0
    with pytest.raises(ValueError, match="700000"):
        refits.drawn_seeds(vectors(rows[:-4]), 42)
