"""Question/answer pairing, best scores and vectors on a small posting set."""

from __future__ import annotations

import pytest

from triptych.operators import threads

SCHEMA = "posting_type int, id bigint, accepted_answer bigint, parent_id bigint, score int, tag string"

ROWS = [
    (1, 10, None, None, 5, "Java"),     # question with two answers
    (2, 11, None, 10, 7, None),
    (2, 12, None, 10, 3, None),
    (1, 20, 21, None, 0, "Scala"),      # only answer is negative
    (2, 21, None, 20, -4, None),
    (1, 30, None, None, 9, "Python"),   # unanswered
    (2, 41, None, 99, 50, None),        # orphan
    (2, 42, None, None, 8, None),       # no parent
    (3, 43, None, 10, 1, None),         # another post kind
]


@pytest.fixture
def postings(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_pairs(postings):
    pairs = sorted(tuple(r) for r in threads.join_questions_answers(postings).collect())
    assert pairs == [(10, 5, "Java", 11, 7), (10, 5, "Java", 12, 3), (20, 0, "Scala", 21, -4)]


def test_best_answer_score_never_below_zero(postings):
    got = {r["question_id"]: r["high_score"] for r in threads.best_answer_score(postings).collect()}
    assert got == {10: 7, 20: 0}


def test_vectors(postings):
    got = sorted(tuple(r) for r in threads.question_vectors(postings).collect())
    assert got == [(10, 50000, 7), (20, 500000, 0)]


def test_unknown_tag_drops_or_raises(spark):
    rows = ROWS + [(1, 50, None, None, 1, "Rust"), (2, 51, None, 50, 2, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert threads.question_vectors(df).count() == 2
    assert threads.dropped_vector_count(df).first()["unknown_tag"] == 1
    with pytest.raises(Exception, match="Rust"):
        threads.question_vectors(df, on_unknown="raise").collect()


def test_repeated_question_rows_pair_again(spark):
    df = spark.createDataFrame(ROWS + [ROWS[0]], SCHEMA)
    got = {r["question_id"]: (r["n_pairs"], r["answer_ids"]) for r in threads.group_threads(df).collect()}
    assert got[10] == (4, [11, 11, 12, 12])
    assert got[20] == (1, [21])
    # identical records merge in the best score
    assert threads.best_answer_score(df).where("question_id = 10").count() == 1


def test_records_sharing_only_the_id_stay_separate(spark):
    df = spark.createDataFrame(ROWS + [(1, 10, None, None, 6, "Java")], SCHEMA)
    assert threads.best_answer_score(df).where("question_id = 10").count() == 2


def test_tag_index(postings):
    got = {r["id"]: r["tag_index"] for r in threads.question_tag_index(postings).collect()}
    assert got == {10: 1, 20: 10, 30: 3}


def test_answers_unanswered_orphans(postings):
    apq = {r["question_id"]: r["n_answers"] for r in threads.answers_per_question(postings).collect()}
    assert apq == {10: 2, 20: 1, 30: 0}
    assert [r["question_id"] for r in threads.unanswered_questions(postings).collect()] == [30]
    assert [tuple(r) for r in threads.orphan_answers(postings).collect()] == [(41, 99, 50)]


def test_dangling_accepted_answers(spark):
    df = spark.createDataFrame(ROWS + [(1, 60, 61, None, 1, "Java"), (2, 61, None, 60, 1, None)], SCHEMA)
    got = [tuple(r) for r in threads.dangling_accepted_answers(df).collect()]
    assert got == []
    df2 = spark.createDataFrame(ROWS + [(1, 60, 62, None, 1, "Java")], SCHEMA)
    assert [tuple(r) for r in threads.dangling_accepted_answers(df2).collect()] == [(60, 62)]


def test_quality_report_has_every_check(spark):
    df = spark.createDataFrame(ROWS + [ROWS[0], (1, 70, None, 3, 1, None), (1, 71, None, None, 1, "java")], SCHEMA)
    got = {r["check"]: r["n"] for r in threads.posting_quality_report(df).collect()}
    assert got == {"other_type": 1, "answer_without_parent": 1, "orphan_answer": 1, "question_with_parent": 1,
                   "question_without_tag": 1, "question_unknown_tag": 1, "repeated_row": 1, "reused_id": 0}


def test_hot_question_is_aggregated_before_the_join(spark):
    rows = [(1, 77, None, None, 1, "Java")] + [(2, 1000 + i, None, 77, i % 50, None) for i in range(500)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert threads.best_answer_score(df).first()["high_score"] == 49
    plan = threads.best_answer_score(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_answer_latency(spark):
    import datetime as dt
    t0 = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, 10, None, None, 1, "Java", t0),
        (1, 10, None, None, 2, "Java", t0 + dt.timedelta(hours=1)),   # re-crawl, later
        (2, 11, None, 10, 1, None, t0 + dt.timedelta(hours=6)),
        (2, 12, None, 10, 1, None, t0 + dt.timedelta(hours=3)),
        (1, 20, None, None, 1, "Java", t0),
        (2, 21, None, 20, 1, None, t0 - dt.timedelta(hours=2)),       # clock skew: answer first
        (1, 30, None, None, 1, "Perl", t0),
        (2, 31, None, 30, 1, None, t0 + dt.timedelta(days=3)),
    ]
    df = spark.createDataFrame(rows, SCHEMA + ", posted_at timestamp")
    got = {r["tag"]: tuple(r)[1:] for r in threads.answer_latency_by_tag(df).collect()}
    assert got == {"Java": (2, 0.5, 1, 1), "Perl": (1, 72.0, 0, 0)}


def test_salted_pairs_equal_plain_pairs(spark):
    rows = ([(1, 77, None, None, 1, "Java"), (1, 77, None, None, 1, "Java"), (1, 5, None, None, 2, "PHP")]
            + [(2, 1000 + i, None, 77, i % 7, None) for i in range(300)]
            + [(2, 1000, None, 77, 0, None), (2, 2000, None, 5, 3, None)])
    df = spark.createDataFrame(rows, SCHEMA)
    plain = sorted(tuple(r) for r in threads.join_questions_answers(df).collect())
    salted = sorted(tuple(r) for r in threads.join_questions_answers(df, hot_rows=50).collect())
    assert salted == plain and len(plain) == 2 * 301 + 1
