"""Streaming jobs: results after a stop and restart equal one batch computation."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from triptych.operators import terms, threads
from triptych.sources import wiki
from triptych.sources.storage import fresh_path
from triptych.streaming import jobs

POSTINGS = ("posting_type int, id bigint, accepted_answer bigint, parent_id bigint, score int, "
            "tag string, posted_at timestamp")


def _drop_file(df, landing, i):
    """Write ``df`` as one Parquet file into ``landing`` with a modification time that orders it."""
    staging = f"{landing}-staging-{i}"
    df.coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging.removeprefix("file:")) if f.endswith(".parquet"))
    target = f"{landing.removeprefix('file:')}/part-{i:05d}.parquet"
    os.link(f"{staging.removeprefix('file:')}/{part}", target)
    os.utime(target, (1_000_000 + i, 1_000_000 + i))


def _folders(spark, name):
    work = fresh_path(spark, name)
    landing = f"{work}/landing"
    os.makedirs(landing.removeprefix("file:"))
    return landing, f"{work}/checkpoint", f"{work}/table"


def _t(day, hour=0):
    return dt.datetime(2010, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def test_best_answer_stream_survives_restart(spark):
    landing, checkpoint, table = _folders(spark, "stream-best")
    batches = [
        [(2, 11, None, 10, 5, None, _t(0)), (1, 20, None, None, 1, "Java", _t(0))],   # answer before its question
        [(1, 10, None, None, 1, "Java", _t(1)), (2, 12, None, 10, -3, None, _t(1)), (2, 21, None, 20, -1, None, _t(1))],
        [(2, 13, None, 10, 9, None, _t(-60)), (1, 10, None, None, 1, "Java", _t(1))],  # 60 days late; repeated question
    ]
    frames = [spark.createDataFrame(b, POSTINGS) for b in batches]
    _drop_file(frames[0], landing, 0)
    jobs.best_answer_score_stream(spark, landing, checkpoint, table)
    _drop_file(frames[1], landing, 1)
    _drop_file(frames[2], landing, 2)
    jobs.best_answer_score_stream(spark, landing, checkpoint, table)
    jobs.best_answer_score_stream(spark, landing, checkpoint, table)  # nothing new: no change
    got = {r["question_id"]: (r["high_score"], r["n_answer_rows"])
           for r in jobs.read_best_answer_scores(spark, table).collect()}
    assert got == {10: (9, 3), 20: (0, 1)}
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    batch = {r["question_id"]: r["high_score"] for r in threads.best_answer_score(everything).collect()}
    assert {k: v[0] for k, v in got.items()} == batch


def test_daily_questions_count_late_rows(spark):
    landing, checkpoint, table = _folders(spark, "stream-daily")
    first = spark.createDataFrame([(1, 1, None, None, 0, "Java", _t(50)), (1, 2, None, None, 0, "java", _t(50))],
                                  POSTINGS)
    late = spark.createDataFrame([(1, 3, None, None, 0, "Java", _t(5, 23)), (1, 4, None, None, 0, "Java", _t(50, 1))],
                                 POSTINGS)
    _drop_file(first, landing, 0)
    jobs.daily_tag_questions_stream(spark, landing, checkpoint, table)
    _drop_file(late, landing, 1)
    jobs.daily_tag_questions_stream(spark, landing, checkpoint, table)
    got = {(r["day"], r["tag"]): r["n_questions"] for r in jobs.read_daily_tag_questions(spark, table).collect()}
    assert got == {(dt.date(2010, 2, 20), "Java"): 2, (dt.date(2010, 1, 6), "Java"): 1}


def test_term_counts_stream(spark, small):
    landing, checkpoint, table = _folders(spark, "stream-terms")
    lines = spark.read.parquet(f"{small}/wiki_lines.parquet").select("line")
    halves = lines.randomSplit([0.5, 0.5], seed=7)
    _drop_file(halves[0], landing, 0)
    jobs.term_counts_stream(spark, landing, checkpoint, table)
    _drop_file(halves[1], landing, 1)
    jobs.term_counts_stream(spark, landing, checkpoint, table)
    got = {r["term"]: r["n_docs"] for r in jobs.read_term_counts(spark, table).collect()}
    expected = {r["term"]: r["n_docs"] for r in terms.term_counts(wiki.ingest_articles(lines)).collect()}
    assert got == expected and got


def test_backlog_is_taken_in_batches_by_size(spark, monkeypatch):
    landing, checkpoint, table = _folders(spark, "stream-backlog")
    for i in range(4):
        _drop_file(spark.createDataFrame([(2, 10 + i, None, 1, i, None, _t(i)), (1, 1, None, None, 0, "Java", _t(0))], POSTINGS), landing, i)
    monkeypatch.setattr(jobs, "BATCH_BYTES", 2 * os.path.getsize(f"{landing.removeprefix('file:')}/part-00003.parquet") + 100)
    jobs.best_answer_score_stream(spark, landing, checkpoint, table)
    assert [tuple(r) for r in jobs.read_best_answer_scores(spark, table).collect()] == [(1, 3, 4)]
    assert spark.read.json(f"{table}/_commits").count() == 2


def test_replayed_batch_is_not_counted_twice(spark):
    from triptych.streaming.keyed_table import read_keyed, write_batch
    root = fresh_path(spark, "keyed")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    write_batch(rows, 0, root)
    write_batch(rows.withColumn("n", F.col("n") + 10).where("k = 'a'"), 1, root)
    write_batch(rows.withColumn("n", F.col("n") + 10).where("k = 'a'"), 1, root)  # replay of batch 1
    got = {r["k"]: r["n"] for r in read_keyed(spark, root, ["k"]).collect()}
    assert got == {"a": 11, "b": 2}


def test_compaction_keeps_current_rows(spark):
    from triptych.streaming.keyed_table import compact, read_keyed, write_batch
    root = fresh_path(spark, "keyed-compact")
    write_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), 0, root)
    write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), 1, root)
    assert compact(spark, root, ["k"]) == 1
    write_batch(spark.createDataFrame([("b", 9), ("c", 3)], "k string, n long"), 2, root)
    got = {r["k"]: r["n"] for r in read_keyed(spark, root, ["k"]).collect()}
    assert got == {"a": 5, "b": 9, "c": 3}
