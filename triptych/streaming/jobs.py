"""Streaming jobs that keep batch results current as input files arrive.

Each job reads a folder of Parquet files as a stream (oldest files first), keeps its
progress and aggregation state in a checkpoint folder, and upserts the changed rows
of every micro-batch into a keyed table (``keyed_table``). Running a job again with
the same checkpoint resumes where it stopped, without losing or recounting input.
``available_now=True`` processes everything present and stops, which suits scheduled
runs; otherwise the query keeps running and is returned.

Files of any age count, so the checkpoint remembers every file name it has seen. Move
processed files out of the folder now and then, and start a new checkpoint from the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from triptych.functions.text import mentioned_terms
from triptych.functions.vocabulary import checked_vocabulary, tag_position
from triptych.sources import wiki
from triptych.streaming.keyed_table import read_keyed, upsert_writer


#: Bytes of files in a micro-batch, unless the caller sets a number of files. Every batch costs
#: the same few tasks per state partition again, so a backlog is taken in large batches.
BATCH_BYTES = 256 << 20


def _source(spark: SparkSession, source_dir: str, schema: StructType | str,
            max_files_per_trigger: int | None) -> DataFrame:
    # the default skips files a week older than the newest one seen; late files must count
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(source_dir)


def _run(agg: DataFrame, checkpoint: str, table_root: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_writer(table_root)).queryName(name))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def term_counts_stream(spark: SparkSession, source_dir: str, checkpoint: str, table_root: str,
                       vocabulary: Sequence[str] | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep (term, n_docs) over well-formed dump lines current as line files arrive.

    Every arriving line counts, repeats included; malformed lines count nowhere. The
    state holds one running count per term.
    """
    vocab = checked_vocabulary(vocabulary)
    lines = _source(spark, source_dir, "line string", max_files_per_trigger)
    articles = wiki.ingest_articles(lines)
    counts = (articles.select(F.explode_outer(mentioned_terms(F.col("text"), vocab)).alias("term")).where("term IS NOT NULL")
              .groupBy("term").agg(F.count("*").alias("n_docs")))
    return _run(counts, checkpoint, table_root, "term_counts_stream", available_now)


def read_term_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Current (term, n_docs) of :func:`term_counts_stream`."""
    return read_keyed(spark, table_root, ["term"]).select("term", "n_docs")


POSTINGS_SCHEMA = ("posting_type int, id bigint, accepted_answer bigint, parent_id bigint, "
                   "score int, tag string, posted_at timestamp")


def best_answer_score_stream(spark: SparkSession, source_dir: str, checkpoint: str, table_root: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Keep each question id's best answer score and answer-row count current.

    Question and answer rows are keyed by the question id (``id`` or ``parent_id``)
    and aggregated in streaming state, so an answer that arrives before its question,
    or days late, still counts; no watermark drops anything. The state holds one row
    per question id seen, which is what the result needs.
    """
    postings = _source(spark, source_dir, POSTINGS_SCHEMA, max_files_per_trigger)
    t = F.col("posting_type")
    keyed = postings.where((t == 1) | ((t == 2) & F.col("parent_id").isNotNull())).select(
        F.when(t == 1, F.col("id")).otherwise(F.col("parent_id")).alias("question_id"),
        (t == 1).alias("is_question"), F.when(t == 2, F.col("score")).alias("answer_score"))
    agg = keyed.groupBy("question_id").agg(
        F.max("is_question").alias("has_question"),
        F.max("answer_score").alias("max_answer_score"),
        F.count("answer_score").alias("n_answer_rows"))
    return _run(agg, checkpoint, table_root, "best_answer_score_stream", available_now)


def read_best_answer_scores(spark: SparkSession, table_root: str) -> DataFrame:
    """Current (question_id, high_score, n_answer_rows) of :func:`best_answer_score_stream`."""
    state = read_keyed(spark, table_root, ["question_id"])
    return (state.where(F.col("has_question") & (F.col("n_answer_rows") > 0))
            .select("question_id", F.greatest(F.col("max_answer_score"), F.lit(0)).alias("high_score"),
                    "n_answer_rows"))


def daily_tag_questions_stream(spark: SparkSession, source_dir: str, checkpoint: str, table_root: str,
                               lateness: str | None = None, vocabulary: Sequence[str] | None = None,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Count new questions per UTC day and vocabulary tag by event time (``posted_at``).

    By default no watermark is set, so a row of any lateness (45 days or more) still
    updates its day. The state holds one count per (day, tag), bounded by the calendar
    and the vocabulary rather than by the data. A feed whose repeated rows can appear
    far from their time (as in the postings export) would lose rows to a watermark;
    pass ``lateness`` (e.g. ``"46 days"``) only for feeds where rows are never early,
    to let Spark drop the state of closed days.
    """
    vocab = checked_vocabulary(vocabulary)
    postings = _source(spark, source_dir, POSTINGS_SCHEMA, max_files_per_trigger)
    questions = postings.where((F.col("posting_type") == 1) & tag_position(F.col("tag"), vocab).isNotNull())
    if lateness:
        questions = questions.withWatermark("posted_at", lateness)
    counts = (questions.groupBy(F.window("posted_at", "1 day").alias("w"), "tag")
              .agg(F.count("*").alias("n_questions"))
              .select(F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"),
                      "tag", "n_questions"))
    return _run(counts, checkpoint, table_root, "daily_tag_questions_stream", available_now)


def read_daily_tag_questions(spark: SparkSession, table_root: str) -> DataFrame:
    """Current (day, tag, n_questions) of :func:`daily_tag_questions_stream`."""
    return read_keyed(spark, table_root, ["day", "tag"]).select("day", "tag", "n_questions")
