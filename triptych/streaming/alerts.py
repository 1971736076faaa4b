"""Alerts for questions that nobody has answered in time, kept true while postings arrive.

The clock is the latest ``posted_at`` seen. A question becomes due by the clock alone, so
questions that are not due yet are stored by the day on which they will be, and a batch
reads only the days that the clock has passed. Rows may be late by any span. A question's
first row and first answer can only move to earlier times, so the table of alerts is a log of
what was known of each due question, and its earliest times are what is true now. A batch
that is repeated after a failure adds nothing new to that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triptych.functions.constants import constant_table
from triptych.sources.storage import read_log
from triptych.streaming.jobs import POSTINGS_SCHEMA, _source

WAIT_HOURS = 720

_HOUR, _DAY = 3_600_000_000, 86_400_000_000  # microseconds
_KNOWN = "question_id bigint, asked_at timestamp, answered_at timestamp, due bigint"


def _due(wait_hours: int) -> Column:
    return F.unix_micros("asked_at") + wait_hours * _HOUR


def _alert_writer(root: str, wait_hours: int):
    """A ``foreachBatch`` function that logs the questions that have become due, and those due ones that have changed."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # stored once: each further pass over the batch itself would run a task for every partition of the state
        changes = f"{root}/_changes/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.parquet(changes)
        batch = spark.read.schema(batch.schema).parquet(changes)
        log = read_log(spark, f"{root}/_clock", "batch_id long, clock long")
        before = None if log is None else log.where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]
        clock = max(x for x in (before, batch.agg(F.max(F.unix_micros("latest"))).first()[0], 0) if x is not None)
        changed = batch.where("question_id IS NOT NULL AND asked_at IS NOT NULL").withColumn("due", _due(wait_hours)).drop("latest")
        day = F.floor(F.col("due") / _DAY).cast("int")
        (changed.where(F.col("due") > clock).withColumn("day", day).repartition("day")
         .write.mode("append").partitionBy("day").parquet(f"{root}/waiting"))
        alerts = changed.where(F.col("due") <= clock)
        if before is not None and before < clock:
            waiting = spark.read.schema(f"{_KNOWN}, day int").parquet(f"{root}/waiting")
            passed = waiting.where(F.col("day").between(before // _DAY, clock // _DAY) & (F.col("due") > before) & (F.col("due") <= clock))
            alerts = alerts.unionByName(passed.drop("day"))
        alerts.write.mode("append").parquet(f"{root}/alerts")
        constant_table(spark, [(batch_id, clock)], [("batch_id", "bigint"), ("clock", "bigint")]).coalesce(1).write.mode("append").json(f"{root}/_clock")
    return run


def unanswered_alerts_stream(spark: SparkSession, source_dir: str, checkpoint: str, table_root: str, wait_hours: int = WAIT_HOURS,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Alert to each question that had no answer ``wait_hours`` after its earliest row.

    The alert is raised when a posting of any kind shows that the time is over, and
    withdrawn if an answer from before then turns up later. The state holds one row per
    question id. Read the alerts with :func:`read_unanswered_alerts`, giving the same wait.
    """
    kind = F.col("posting_type")
    rows = _source(spark, source_dir, POSTINGS_SCHEMA, max_files_per_trigger).select(
        F.when(kind == 1, F.col("id")).when(kind == 2, F.col("parent_id")).alias("question_id"),  # null for others, which only tell the time
        F.when(kind == 1, F.col("posted_at")).alias("asked_at"), F.when(kind == 2, F.col("posted_at")).alias("answered_at"), "posted_at")
    known = rows.groupBy("question_id").agg(F.min("asked_at").alias("asked_at"), F.min("answered_at").alias("answered_at"), F.max("posted_at").alias("latest"))
    writer = (known.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_alert_writer(table_root, wait_hours)).queryName("unanswered_alerts_stream"))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_unanswered_alerts(spark: SparkSession, table_root: str, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """The alerts that stand: ``question_id, asked_at, due_at``."""
    known = (spark.read.schema(_KNOWN).parquet(f"{table_root}/alerts").groupBy("question_id")
             .agg(F.min("asked_at").alias("asked_at"), F.min("answered_at").alias("answered_at")))
    due = known.withColumn("due_at", F.timestamp_micros(_due(wait_hours)))
    return due.where("answered_at IS NULL OR answered_at > due_at").select("question_id", "asked_at", "due_at")


UNANSWERED_ALERTS_SQL = """
WITH asked AS (SELECT id, min(posted_at) AS asked_at FROM qa_postings WHERE posting_type = 1 GROUP BY id)
SELECT id AS question_id, asked_at, asked_at + INTERVAL 720 HOUR AS due_at FROM asked
WHERE asked_at + INTERVAL 720 HOUR <= (SELECT max(posted_at) FROM qa_postings)
AND NOT EXISTS (SELECT 1 FROM qa_postings a WHERE a.posting_type = 2 AND a.parent_id = asked.id AND a.posted_at <= asked.asked_at + INTERVAL 720 HOUR)
"""
