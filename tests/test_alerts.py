"""Alerts for unanswered questions: raised by the clock alone, withdrawn by late answers, the same after a restart."""

from __future__ import annotations

import datetime as dt

from sql_check import compare

from triptych.sources.storage import fresh_path, read_table
from triptych.streaming import alerts
from triptych.streaming.jobs import POSTINGS_SCHEMA


def day(n: float) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def posting(kind: int, i: int, parent: int | None, at: float) -> tuple:
    return kind, i, None, parent, 0, None, day(at)


def test_alerts_follow_the_clock_and_late_answers(spark):
    work = fresh_path(spark, "alerts")

    def arrive(*rows: tuple) -> dict[int, dt.datetime]:
        spark.createDataFrame(rows, POSTINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        alerts.unanswered_alerts_stream(spark, f"{work}/landing", f"{work}/checkpoint", f"{work}/table")
        return {r.question_id: r.due_at for r in alerts.read_unanswered_alerts(spark, f"{work}/table").collect()}

    assert arrive(posting(1, 1, None, 0), posting(1, 2, None, 5), posting(2, 50, 2, 6)) == {}
    assert arrive(posting(1, 3, None, 29.9)) == {}
    assert arrive(posting(5, 60, None, 30)) == {1: day(30)}  # another kind of posting, at the very moment
    assert arrive(posting(2, 51, 1, 31)) == {1: day(30)}  # an answer that came too late
    assert arrive(posting(1, 3, None, 20), posting(2, 52, 4, 3), posting(1, 5, None, 90)) == {1: day(30), 3: day(50)}  # an earlier row of question 3
    assert arrive(posting(2, 53, 1, 30), posting(1, 4, None, 2)) == {3: day(50)}  # an answer just in time turns up, and an answered question
    assert arrive(posting(2, 54, 3, -1)) == {}


def test_alerts_over_many_batches_equal_sql(spark, small):
    work, postings = fresh_path(spark, "alerts"), read_table(spark, small, "qa_postings")
    columns = [c.split()[0] for c in POSTINGS_SCHEMA.split(", ")]
    # the feed in its own order of time, in files that arrive one by one
    postings.select(*columns).repartitionByRange(6, "posted_at").write.parquet(f"{work}/landing")
    alerts.unanswered_alerts_stream(spark, f"{work}/landing", f"{work}/checkpoint", f"{work}/table", max_files_per_trigger=1)
    assert compare(alerts.read_unanswered_alerts(spark, f"{work}/table"), small, alerts.UNANSWERED_ALERTS_SQL) is None
