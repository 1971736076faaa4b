"""Questions, answers and their threads.

Questions are postings of type 1; answers are postings of type 2 with a parent id. A
question row and an answer row pair when the answer's ``parent_id`` equals the
question's ``id``; ``accepted_answer`` plays no part. Repeated rows pair again.

One question can hold a large share of all answers. Operators that only need a
per-question summary therefore aggregate the answers by parent id first: partial
aggregation collapses the hot question inside each map task, and the join that
follows sees one answer row per question. Only :func:`join_questions_answers`, whose
output is the pairs themselves, joins row to row; it salts the hot question ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triptych.functions.vocabulary import checked_vocabulary, tag_position

QUESTION_RECORD = ["posting_type", "id", "accepted_answer", "parent_id", "score", "tag"]


def questions(postings: DataFrame) -> DataFrame:
    """Rows with posting_type 1."""
    return postings.where(F.col("posting_type") == 1)


def answers(postings: DataFrame) -> DataFrame:
    """Rows with posting_type 2 and a parent id."""
    return postings.where((F.col("posting_type") == 2) & F.col("parent_id").isNotNull())


def split_postings(postings: DataFrame) -> DataFrame:
    """Questions keyed by their id and answers keyed by their question id; others dropped."""
    cols = ["id", "accepted_answer", "parent_id", "score", "tag"]
    q = questions(postings).select(F.lit("question").alias("role"), F.col("id").alias("key_id"), *cols)
    a = answers(postings).select(F.lit("answer").alias("role"), F.col("parent_id").alias("key_id"), *cols)
    return q.unionByName(a)


def join_questions_answers(postings: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """One row per (question row, answer row) pair.

    Question ids with more than ``hot_rows`` answer rows are split: their answers are
    spread by a hash of the answer over as many salt values as give each about
    ``hot_rows`` rows, and their question rows are repeated once per salt value. Each pair
    still appears exactly once, and no task's share grows with the question. The hot ids come from a partially
    aggregated count; there are at most (answer rows / ``hot_rows``) of them, which
    bounds the broadcast that marks them.
    """
    q = questions(postings).select(F.col("id").alias("question_id"),
                                   F.col("score").alias("question_score"), "tag")
    a = answers(postings).select(F.col("parent_id").alias("question_id"),
                                 F.col("id").alias("answer_id"), F.col("score").alias("answer_score"))
    hot = (a.groupBy("question_id").agg(F.count("*").alias("n")).where(F.col("n") > hot_rows)
           .select("question_id", F.ceil(F.col("n") / hot_rows).cast("int").alias("buckets")))
    salted_a = (a.join(F.broadcast(hot), "question_id", "left")
                .withColumn("salt", F.coalesce(F.pmod(F.xxhash64("answer_id", "answer_score"), F.col("buckets")), F.lit(0)).cast("int"))
                .drop("buckets"))
    salted_q = (q.join(F.broadcast(hot), "question_id", "left")
                .withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce("buckets", F.lit(1)) - 1))).drop("buckets"))
    return (salted_q.join(salted_a, ["question_id", "salt"], "inner")
            .select("question_id", "question_score", "tag", "answer_id", "answer_score"))


def answer_stats(postings: DataFrame) -> DataFrame:
    """Per question id that answers point at: answer rows and their best score."""
    return (answers(postings).groupBy(F.col("parent_id").alias("question_id"))
            .agg(F.count("*").alias("n_answer_rows"), F.max("score").alias("max_answer_score")))


def group_threads(postings: DataFrame) -> DataFrame:
    """One row per answered question id: number of pairs and every pair's answer id, ascending.

    A question id with ``m`` question rows pairs each answer ``m`` times, so each answer
    id is repeated ``m`` times rather than joining rows to rows. The answer list of the
    most answered question is one row by definition; everything before it aggregates
    partially.
    """
    q = questions(postings).groupBy(F.col("id").alias("question_id")).agg(F.count("*").alias("m"))
    a = (answers(postings).groupBy(F.col("parent_id").alias("question_id"))
         .agg(F.sort_array(F.collect_list("id")).alias("ids")))
    repeated = F.when(F.col("m") == 1, F.col("ids")).otherwise(
        F.flatten(F.transform("ids", lambda x: F.array_repeat(x, F.col("m").cast("int")))))
    return (q.join(a, "question_id")
            .select("question_id", (F.size("ids") * F.col("m")).cast("long").alias("n_pairs"),
                    repeated.alias("answer_ids")))


def best_answer_score(postings: DataFrame) -> DataFrame:
    """Each distinct answered question record with its best answer score, never below 0."""
    # Partitioning by id satisfies both the de-duplication (id is one of its keys) and the
    # join on id, so question rows are shuffled once.
    records = questions(postings).select(*QUESTION_RECORD).repartition("id").distinct()
    stats = answer_stats(postings)
    return (records.join(stats, records["id"] == stats["question_id"], "inner")
            .select("question_id", "accepted_answer", "parent_id",
                    F.col("score").alias("question_score"), "tag",
                    F.greatest(F.col("max_answer_score"), F.lit(0)).alias("high_score")))


def question_tag_index(postings: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Every question row with the vocabulary position of its whole tag (null if none)."""
    vocab = checked_vocabulary(vocabulary)
    return questions(postings).select("id", "tag", tag_position(F.col("tag"), vocab).alias("tag_index"))


def scored_questions(postings: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """:func:`best_answer_score` plus ``tag_index``, the vocabulary position of the whole tag."""
    vocab = checked_vocabulary(vocabulary)
    return best_answer_score(postings).withColumn("tag_index", tag_position(F.col("tag"), vocab))


def vectors_from_scored(scored: DataFrame, spread: int = 50000, on_unknown: str = "drop") -> DataFrame:
    """(question_id, x, y) from :func:`scored_questions`: x = tag_index x spread, y = high score.

    Records whose tag is null or not exactly a vocabulary entry are dropped
    (``on_unknown='drop'``) or make the query fail (``'raise'``).
    """
    if spread <= 0:
        raise ValueError("spread must be positive")
    if on_unknown == "raise":
        scored = scored.withColumn(
            "tag_index",
            F.when(F.col("tag_index").isNotNull(), F.col("tag_index"))
            .otherwise(F.raise_error(F.concat(F.lit("question tag not in vocabulary: "),
                                              F.coalesce(F.col("tag"), F.lit("null"))))).cast("int"))
    elif on_unknown != "drop":
        raise ValueError("on_unknown must be 'drop' or 'raise'")
    return (scored.where(F.col("tag_index").isNotNull())
            .select("question_id", (F.col("tag_index").cast("long") * spread).alias("x"),
                    F.col("high_score").cast("long").alias("y")))


def dropped_from_scored(scored: DataFrame) -> DataFrame:
    """One row: records of :func:`scored_questions` with a null tag and with an unknown tag."""
    return scored.agg(F.count_if(F.col("tag").isNull()).alias("null_tag"),
                      F.count_if(F.col("tag").isNotNull() & F.col("tag_index").isNull()).alias("unknown_tag"))


def question_vectors(postings: DataFrame, spread: int = 50000,
                     vocabulary: Sequence[str] | None = None,
                     on_unknown: str = "drop") -> DataFrame:
    """(question_id, x, y) per answered question record: x = tag position x spread, y = high score.

    Records whose tag is null or not exactly a vocabulary entry are dropped
    (``on_unknown='drop'``) or make the query fail (``'raise'``); use
    :func:`dropped_vector_count` to count them.
    """
    return vectors_from_scored(scored_questions(postings, vocabulary), spread, on_unknown)


def dropped_vector_count(postings: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """One row: answered question records dropped for a null tag and for an unknown tag."""
    return dropped_from_scored(scored_questions(postings, vocabulary))


def _question_ids(postings: DataFrame) -> DataFrame:
    return questions(postings).select(F.col("id").alias("question_id")).distinct()


def answers_per_question(postings: DataFrame) -> DataFrame:
    """Answer rows per distinct question id, zero included."""
    counts = (postings.where(F.col("posting_type") == 2)
              .groupBy(F.col("parent_id").alias("question_id")).agg(F.count("*").alias("n_answers")))
    return (_question_ids(postings).join(counts, "question_id", "left")
            .select("question_id", F.coalesce("n_answers", F.lit(0)).alias("n_answers")))


def unanswered_questions(postings: DataFrame) -> DataFrame:
    """Distinct question ids that no answer row points at."""
    parents = (postings.where((F.col("posting_type") == 2) & F.col("parent_id").isNotNull())
               .select(F.col("parent_id").alias("question_id")).distinct())
    return _question_ids(postings).join(parents, "question_id", "left_anti")


def _orphan_counts(postings: DataFrame) -> DataFrame:
    """Parent ids of no question row, with the number of their answer rows ``n``."""
    parents = answers(postings).groupBy("parent_id").agg(F.count("*").alias("n"))
    return parents.join(_question_ids(postings).withColumnRenamed("question_id", "parent_id"), "parent_id", "left_anti")


def orphan_answers(postings: DataFrame) -> DataFrame:
    """Answer rows whose parent id is the id of no question row; repeats included.

    Distinct parent ids are compared with the questions first, so the answers of a popular
    question meet no question row.
    """
    a = answers(postings).select(F.col("id").alias("answer_id"), "parent_id", "score")
    missing = _orphan_counts(postings).select("parent_id")
    return a.join(missing, "parent_id", "left_semi").select("answer_id", "parent_id", "score")


def top_questions_by_answers(postings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` questions with most answer rows; ties by question id. A top-k report."""
    top = answers_per_question(postings).orderBy(F.desc("n_answers"), "question_id").limit(n)
    w = Window.orderBy(F.desc("n_answers"), "question_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "question_id", "n_answers").orderBy("rank")


def tag_answer_summary(postings: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Per vocabulary tag of answered question records: count, zero scores, max and mean high score."""
    vocab = checked_vocabulary(vocabulary)
    scored = best_answer_score(postings).where(tag_position(F.col("tag"), vocab).isNotNull())
    return (scored.groupBy("tag")
            .agg(F.count("*").alias("n_questions"),
                 F.count_if(F.col("high_score") == 0).alias("n_zero"),
                 F.max("high_score").alias("max_high_score"),
                 F.avg("high_score").alias("mean_high_score")))


def dangling_accepted_answers(postings: DataFrame) -> DataFrame:
    """Distinct (question_id, accepted_answer) whose accepted answer is not among its answers."""
    accepted = (questions(postings).where(F.col("accepted_answer").isNotNull())
                .select(F.col("id").alias("question_id"), "accepted_answer").distinct())
    answer_keys = (postings.where(F.col("posting_type") == 2)
                   .select(F.col("id").alias("accepted_answer"), F.col("parent_id").alias("question_id"))
                   .where(F.col("question_id").isNotNull()).distinct())
    return accepted.join(answer_keys, ["question_id", "accepted_answer"], "left_anti")


def posting_quality_report(postings: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Counts of the eight kinds of dirt in a postings feed, one row per check."""
    vocab = checked_vocabulary(vocabulary)
    t = F.col("posting_type")

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    row_checks = postings.agg(
        F.count_if(flag(~t.isin(1, 2))).alias("other_type"),
        F.count_if(flag((t == 2) & F.col("parent_id").isNull())).alias("answer_without_parent"),
        F.count_if(flag((t == 1) & F.col("parent_id").isNotNull())).alias("question_with_parent"),
        F.count_if(flag((t == 1) & F.col("tag").isNull())).alias("question_without_tag"),
        F.count_if(flag((t == 1) & F.col("tag").isNotNull() & tag_position(F.col("tag"), vocab).isNull()))
        .alias("question_unknown_tag"),
    ).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("n"))
        for name in ["other_type", "answer_without_parent", "question_with_parent",
                     "question_without_tag", "question_unknown_tag"]])))
    orphans = _orphan_counts(postings).agg(
        F.lit("orphan_answer").alias("check"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))
    distinct_rows = postings.groupBy(*postings.columns).agg(F.count("*").alias("copies"))
    repeats = (distinct_rows.groupBy("id").agg(F.count("*").alias("versions"), F.sum(F.col("copies") - 1).alias("extra"))
               .agg(F.coalesce(F.sum("extra"), F.lit(0)).cast("long").alias("repeated_row"), F.count_if(F.col("versions") >= 2).cast("long").alias("reused_id"))
               .select(F.inline(F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("n")) for name in ["repeated_row", "reused_id"]]))))
    return row_checks.unionByName(orphans).unionByName(repeats)


def distinct_questions_approx(postings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct question ids and distinct answered-question ids.

    Each estimate comes from a HyperLogLog sketch with 2^lg_config_k buckets (relative
    standard error about 1.04 / sqrt(2^k), 0.8% at k = 14). The sketches are built
    partially per task and merged, so the job holds one small sketch per task.
    """
    t = F.col("posting_type")
    return postings.agg(
        F.hll_sketch_agg(F.when(t == 1, F.col("id")), lg_config_k).alias("q"),
        F.hll_sketch_agg(F.when(t == 2, F.col("parent_id")), lg_config_k).alias("p"),
    ).select(F.hll_sketch_estimate("q").alias("n_question_ids"), F.hll_sketch_estimate("p").alias("n_parent_ids"))


def answer_latency_by_tag(postings: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Per vocabulary tag: how fast answered questions get their first answer.

    A question id's time is the earliest ``posted_at`` of its question rows (re-crawls and
    repeats collapse), its first answer the earliest ``posted_at`` of answer rows pointing
    at it. Both sides are aggregated per id before the join, so the most answered
    question costs one row. Columns: answered question ids, mean hours to the first
    answer, ids answered within a day, and ids whose first answer predates the question.
    """
    vocab = checked_vocabulary(vocabulary)
    q = (questions(postings).where(tag_position(F.col("tag"), vocab).isNotNull())
         .groupBy(F.col("id").alias("question_id"), "tag").agg(F.min("posted_at").alias("asked")))
    a = (answers(postings).groupBy(F.col("parent_id").alias("question_id"))
         .agg(F.min("posted_at").alias("first_answer")))
    hours = (F.unix_micros("first_answer") - F.unix_micros("asked")) / F.lit(3_600_000_000.0)
    return (q.join(a, "question_id").select("tag", hours.alias("h"))
            .groupBy("tag").agg(F.count("*").alias("n_questions"),
                                F.avg("h").alias("mean_hours_to_first_answer"),
                                F.count_if((F.col("h") >= 0) & (F.col("h") <= 24)).alias("n_within_day"),
                                F.count_if(F.col("h") < 0).alias("n_answer_first")))
