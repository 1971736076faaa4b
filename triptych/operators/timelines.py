"""Questions over time: the version an answer saw, how many stood open at once, and bursts of new ones.

One question can hold a large share of all answers, and one tag a large share of all
questions. So time is cut into ranges, and each key's rows are sorted range by range. What
a range needs to know of the ones before it is a single row, made from one summary row per
key and range, and enters the range as its first event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triptych.functions.vocabulary import checked_vocabulary, tag_position
from triptych.operators.threads import answers, questions

HOUR = 3_600_000_000  # microseconds


def _range(time: Column, hours: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(hours * HOUR))


def _before(*keys: str):
    """All earlier ranges of a key; a key has at most as many rows as its feed has ranges."""
    return Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)


def _dated_questions(postings: DataFrame, vocabulary: Sequence[str] | None) -> DataFrame:
    """Each distinct (id, tag) of a vocabulary tag, with the earliest ``posted_at`` of its rows."""
    vocab = checked_vocabulary(vocabulary)
    return (questions(postings).where(tag_position(F.col("tag"), vocab).isNotNull())
            .groupBy("id", "tag").agg(F.min("posted_at").alias("asked_at")))


def questions_as_of_answer(postings: DataFrame, range_hours: int = 24) -> DataFrame:
    """Every answer row with the version of its question that stood when it was posted.

    The versions of a question are its rows. The latest that is not after the answer
    counts; of several posted at once, that with the highest score, then the highest tag.
    The version is null where the question is missing or was posted later.
    """
    version = F.struct(F.col("posted_at").alias("version_at"), F.col("score").alias("question_score"), F.col("tag").alias("question_tag"))
    versions = questions(postings).select(F.col("id").alias("question_id"), _range(F.col("posted_at"), range_hours).alias("range"), version.alias("version"))
    seen = answers(postings).select(
        F.col("parent_id").alias("question_id"), _range(F.col("posted_at"), range_hours).alias("range"), F.col("id").alias("answer_id"), F.col("posted_at").alias("answered_at"))
    # the last version of every range, and the ranges that have answers
    last = (versions.unionByName(seen.select("question_id", "range").distinct(), allowMissingColumns=True)
            .groupBy("question_id", "range").agg(F.max("version").alias("version")))
    opening = last.select("question_id", "range", F.last("version", ignorenulls=True).over(_before("question_id")).alias("version")).where("version IS NOT NULL")
    events = versions.unionByName(opening).unionByName(seen, allowMissingColumns=True)
    order = (Window.partitionBy("question_id", "range").orderBy(F.coalesce("answered_at", "version.version_at"), F.col("answered_at").isNotNull(), "version")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("version", F.last("version", ignorenulls=True).over(order)).where("answered_at IS NOT NULL")
            .select("answer_id", "answered_at", "question_id", "version.version_at", "version.question_score", "version.question_tag"))


def open_questions_peak(postings: DataFrame, vocabulary: Sequence[str] | None = None, range_hours: int = 24) -> DataFrame:
    """Per vocabulary tag the most questions that waited for a first answer at one moment, and the first such moment.

    A question is open from its earliest row until just before the earliest answer to it,
    or for ever. Those answered at or before that are never open.
    """
    first_answers = answers(postings).groupBy(F.col("parent_id").alias("id")).agg(F.min("posted_at").alias("answered_at"))
    spans = _dated_questions(postings, vocabulary).join(first_answers, "id", "left").where("answered_at IS NULL OR answered_at > asked_at")
    steps = (spans.selectExpr("tag", "inline(array(struct(asked_at AS at, 1 AS step), struct(answered_at AS at, -1 AS step)))")
             .where("at IS NOT NULL").groupBy("tag", "at").agg(F.sum("step").alias("step")).withColumn("range", _range(F.col("at"), range_hours)))
    ranges = steps.groupBy("tag", "range").agg(F.sum("step").alias("step"))
    opening = ranges.select("tag", "range", F.sum("step").over(_before("tag")).alias("step"))  # its time is null, so it comes first
    running = Window.partitionBy("tag", "range").orderBy(F.asc_nulls_first("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = steps.unionByName(opening, allowMissingColumns=True).withColumn("open", F.sum("step").over(running)).where("at IS NOT NULL")
    peak = F.max(F.struct("open", (-F.unix_micros("at")).alias("earliest")))
    return counts.groupBy("tag").agg(peak.alias("peak")).select(
        "tag", F.col("peak.open").alias("peak_open"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"))


def _bursts(spells: DataFrame, keys: Sequence[str], gap_hours: int) -> DataFrame:
    """Join spells ``(first_at, last_at, n_questions)`` of each key that are no more than the gap apart."""
    order = Window.partitionBy(*keys).orderBy("first_at")
    quiet = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(order))
    starts = spells.withColumn("starts", F.coalesce((quiet > gap_hours * HOUR).cast("int"), F.lit(0)))
    return (starts.withColumn("burst", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*keys, "burst").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n_questions").alias("n_questions")).drop("burst"))


def tag_posting_bursts(postings: DataFrame, vocabulary: Sequence[str] | None = None, gap_hours: int = 6, range_hours: int = 24) -> DataFrame:
    """Bursts of new questions per vocabulary tag, parted by more than ``gap_hours`` without one.

    Bursts are found within each range of time and then joined across ranges, where at
    most ``range_hours / gap_hours`` + 1 of each are left.
    """
    asked = (_dated_questions(postings, vocabulary).groupBy("tag", F.col("asked_at").alias("first_at")).agg(F.count("*").alias("n_questions"))
             .select("tag", _range(F.col("first_at"), range_hours).alias("range"), "first_at", F.col("first_at").alias("last_at"), "n_questions"))
    return _bursts(_bursts(asked, ["tag", "range"], gap_hours), ["tag"], gap_hours)


def language_trend(postings: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """New questions per month and vocabulary tag, with totals, shares and ranks over twelve months.

    A question counts in the UTC month of its earliest row. Every tag has a row for each
    month from the first to the last with any question. Once questions are counted, there
    is one row per month and tag.
    """
    vocab = checked_vocabulary(vocabulary)
    day = F.date_from_unix_date(F.floor(F.unix_micros("asked_at") / F.lit(24 * HOUR)).cast("int"))
    counts = _dated_questions(postings, vocab).where("asked_at IS NOT NULL").groupBy(F.trunc(day, "month").alias("month"), "tag").agg(F.count("*").alias("n_questions"))
    months = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL").select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    grid = months.select("month", F.explode(F.array(*map(F.lit, vocab))).alias("tag")).join(counts, ["month", "tag"], "left").na.fill(0, ["n_questions"])
    by_tag, by_month = Window.partitionBy("tag").orderBy("month"), Window.partitionBy("month")
    years = grid.withColumn("n_year", F.sum("n_questions").over(by_tag.rowsBetween(-11, 0)))
    ranked = years.withColumn("rank_year", F.rank().over(by_month.orderBy(F.desc("n_year"))))
    return ranked.select("month", "tag", "n_questions", "n_year", F.expr("n_year / nullif(sum(n_year) OVER (PARTITION BY month), 0)").alias("share_year"),
                         "rank_year", F.lag("rank_year", 12).over(by_tag).alias("rank_year_before"))
