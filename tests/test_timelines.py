"""Versions, open questions and bursts on small feeds worked out by hand; results don't depend on how time is cut."""

from __future__ import annotations

import datetime as dt

import pytest

from triptych.operators import timelines

SCHEMA = "posting_type int, id long, parent_id long, score int, tag string, posted_at timestamp"


def hour(h: float) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(hours=h)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(1, 1, None, 5, "Java", hour(0)), (1, 1, None, 9, "Java", hour(30)), (1, 1, None, 7, None, hour(30)), (1, 2, None, 0, "Java", hour(6)),
            (1, 3, None, 0, "Java", hour(12.5)), (1, 3, None, 0, "Java", hour(12.5)), (1, 4, None, 1, "PHP", hour(100)), (1, 5, None, 1, "cobol", hour(1)),
            (2, 10, 1, 1, None, hour(6)), (2, 11, 1, 1, None, hour(-1)), (2, 12, 1, 1, None, hour(30)), (2, 13, 1, 1, None, hour(400)),
            (2, 14, 99, 1, None, hour(1)), (2, 15, None, 1, None, hour(1)), (2, 16, 4, 1, None, hour(100))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("hours", [1, 24, 1000])
def test_answers_see_the_latest_version(feed, hours):
    out = {r.answer_id: (r.question_id, r.version_at, r.question_score) for r in timelines.questions_as_of_answer(feed, hours).collect()}
    assert out == {10: (1, hour(0), 5), 11: (1, None, None), 12: (1, hour(30), 9), 13: (1, hour(30), 9), 14: (99, None, None), 16: (4, hour(100), 1)}


@pytest.mark.parametrize("hours", [1, 24, 1000])
def test_most_open_questions(feed, hours):
    # question 1 was answered before it was asked, and question 4 at once
    assert [tuple(r) for r in timelines.open_questions_peak(feed, range_hours=hours).collect()] == [("Java", 2, hour(12.5))]


@pytest.mark.parametrize("hours", [1, 24, 1000])
def test_six_hours_join_a_burst_and_more_part_it(feed, hours):
    out = {tuple(r) for r in timelines.tag_posting_bursts(feed, range_hours=hours).collect()}
    assert out == {("Java", hour(0), hour(6), 2), ("Java", hour(12.5), hour(12.5), 1), ("PHP", hour(100), hour(100), 1)}
