"""End-to-end jobs: raw input to written result tables.

Each job takes the folder of input tables and an output folder of its own (a fresh
folder under the session's shared checkpoint folder when none is given). Jobs write
new folders only; they never delete or overwrite a path they were given. Tables that
a rerun must replace are committed as new versions (see ``sources.storage``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.functions.constants import constant_table
from triptych.functions.vocabulary import LANGUAGES
from triptych.operators import clustering, terms, threads
from triptych.operators import survey as survey_ops
from triptych.sources import postings as posting_lines
from triptych.sources import survey_csv, wiki
from triptych.sources.storage import (commit_version, current_version, fresh_path, read_current, read_table,
                                      set_aside, shared_dir, split_once)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_path(spark, name)


def _write_summary(spark: SparkSession, path: str, summary: dict) -> None:
    constant_table(spark, [(json.dumps(summary, sort_keys=True),)], [("value", "string")]).coalesce(1).write.text(path)


def term_ranking_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump lines -> articles -> the three rankings, written as one table.

    Malformed lines are written to ``<out>/malformed_lines`` and counted; article texts are
    not written. The three
    methods all rank the same per-term counts, so they share one scan and one
    partial aggregation: the per-term counts are one DataFrame and the union of the
    three rankings reuses its exchange, so the corpus is scanned once. Returns the written table
    (method, rank, term, n_docs).
    """
    out = _out(spark, out_dir, "term_ranking_job")
    lines = read_table(spark, tables_dir, "wiki_lines").select("line")
    n_bad = set_aside(wiki.article_line_errors(lines), out)
    counts = terms.term_counts(wiki.ingest_articles(lines))
    per_term = terms.rank_counts(counts).select(F.lit("per_term").alias("method"), "*")
    index = terms.rank_mentioned(counts).select(F.lit("index").alias("method"), "*")
    single = terms.rank_mentioned(counts).select(F.lit("single_pass").alias("method"), "*")
    per_term.unionByName(index).unionByName(single).coalesce(1).write.parquet(f"{out}/rankings")
    _write_summary(spark, f"{out}/summary", {"malformed_lines": n_bad})
    return spark.read.parquet(f"{out}/rankings")


def qa_clustering_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      spread: int = 50000, k: int = 45, eta: float = 20.0, max_iterations: int = 120,
                      seed: int = 42) -> DataFrame:
    """Posting lines -> answered-question vectors -> k-means from sampled seeds -> cluster report.

    Lines are parsed once and written to ``<out>/split``, partitioned by ``malformed``
    (the quarantine table is ``malformed=true``); the run summary (malformed lines,
    records dropped for a null or unknown tag, vectors, iterations, final shift) goes
    to ``<out>/summary``; the report to ``<out>/cluster_report``. The scored question
    records are checkpointed once; the drop counts, the seed draw and the weighted
    points that every iteration reads all come from that checkpoint. A spread below 500 draws ``k`` seeds regardless of tag;
    otherwise ``k / 15`` per tag.
    """
    out = _out(spark, out_dir, "qa_clustering_job")
    lines = read_table(spark, tables_dir, "qa_lines").select("line")
    postings, _, n_bad = split_once(posting_lines.parse_postings(lines), "malformed", ["line"],
                                    posting_lines.POSTING_COLUMNS, out)
    shared_dir(spark)
    scored = threads.scored_questions(postings).checkpoint(eager=True)
    dropped = threads.dropped_from_scored(scored).first()
    vectors = threads.vectors_from_scored(scored, spread)
    n_vectors = vectors.count()
    if spread < 500:
        sample = clustering.sample_uniform(vectors, k, seed)
    else:
        if k % len(LANGUAGES):
            raise ValueError("k must be a multiple of the vocabulary size")
        sample = clustering.sample_stratified(vectors, k // len(LANGUAGES), seed,
                                              strata=[i * spread for i in range(len(LANGUAGES))])
    seeds = clustering.seeds_from_sample(sample, seed)
    points = clustering.weighted_points(vectors)
    result = clustering.kmeans(points, seeds, eta, max_iterations)
    clustering.cluster_report(result.points or points, result.centroids, spread).coalesce(1).write.parquet(f"{out}/cluster_report")
    _write_summary(spark, f"{out}/summary", {
        "malformed_lines": n_bad, "null_tag_dropped": dropped["null_tag"],
        "unknown_tag_dropped": dropped["unknown_tag"], "vectors": n_vectors,
        "iterations": result.iterations, "final_shift": result.shift})
    return spark.read.parquet(f"{out}/cluster_report").orderBy("mean_score", "cluster")


def survey_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Survey -> headed CSV -> read back with inferred types -> grouped hours, written."""
    out = _out(spark, out_dir, "survey_job")
    survey = read_table(spark, tables_dir, "activity_survey")
    path = survey_csv.write_survey_csv(survey, f"{out}/survey_csv")
    back = survey_csv.read_survey_csv(spark, path)
    grouped = survey_ops.survey_grouped(survey_ops.survey_summary(back, id_col=None))
    grouped.coalesce(1).write.parquet(f"{out}/grouped")
    return spark.read.parquet(f"{out}/grouped").orderBy("working", F.desc("sex"), F.desc("age"))


def write_term_index(articles: DataFrame, root: str) -> str:
    """Commit the flat (term, title, copies) index as a new version partitioned by term."""
    return commit_version(terms.term_index(articles), root, partition_by=["term"])


def term_index_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the flat index of ``wiki_articles`` partitioned by term and read back the current version.

    A rerun commits a new version that replaces the old one for readers; a lookup of one
    term reads only that term's partition.
    """
    root = _out(spark, root, "term_index")
    write_term_index(read_table(spark, tables_dir, "wiki_articles").select("title", "text"), root)
    return read_current(spark, root).select("term", "title", "copies")


def term_index_lookup(spark: SparkSession, root: str, term: str) -> DataFrame:
    """Titles (with copies) of the current index version for one term; reads only that term's partition."""
    return read_current(spark, root).where(F.col("term") == term).select("term", "title", "copies")


UPSERT_CUTOFF_MICROS = 1451606400 * 1_000_000  # 2016-01-01 00:00:00 UTC


def _answer_state(postings: DataFrame) -> DataFrame:
    """Per id: whether a question row has it, and the best score of answers pointing at it."""
    t = F.col("posting_type")
    keyed = postings.where((t == 1) | ((t == 2) & F.col("parent_id").isNotNull())).select(
        F.when(t == 1, F.col("id")).otherwise(F.col("parent_id")).alias("question_id"),
        (t == 1).alias("is_question"),
        F.when(t == 2, F.col("score")).alias("answer_score"))
    return keyed.groupBy("question_id").agg(F.max("is_question").alias("has_question"),
                                            F.max("answer_score").alias("max_answer_score"))


def merge_answer_state(state: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge two answer states by question id; OR and max make the merge idempotent."""
    s, i = state.alias("s"), increment.alias("i")
    return s.join(i, "question_id", "full").select(
        "question_id",
        (F.coalesce(F.col("s.has_question"), F.lit(False)) | F.coalesce(F.col("i.has_question"), F.lit(False)))
        .alias("has_question"),
        F.greatest(F.col("s.max_answer_score"), F.col("i.max_answer_score")).alias("max_answer_score"))


def best_scores(state: DataFrame) -> DataFrame:
    """The result table of an answer state: matched question ids and their best score (at least 0)."""
    return (state.where(F.col("has_question") & F.col("max_answer_score").isNotNull())
            .select("question_id", F.greatest(F.col("max_answer_score"), F.lit(0)).alias("high_score")))


def upsert_best_answers(spark: SparkSession, postings: DataFrame, state_root: str) -> DataFrame:
    """Merge ``postings`` into the answer state at ``state_root`` (created on first use).

    The state keeps questions without answers and answers without their question, so
    later postings can still match them. Returns the current best-score table.
    """
    increment = _answer_state(postings)
    if current_version(spark, state_root) is None:
        merged = increment
    else:
        merged = merge_answer_state(read_current(spark, state_root).drop("version"), increment)
    commit_version(merged, state_root)
    return best_scores(read_current(spark, state_root))


def best_answer_upsert(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Initial load of postings before 2016, then the later ones merged in by question id."""
    root = _out(spark, state_root, "best_answer_state")
    postings = read_table(spark, tables_dir, "qa_postings")
    early = F.unix_micros(F.col("posted_at")) < UPSERT_CUTOFF_MICROS
    upsert_best_answers(spark, postings.where(early), root)
    return upsert_best_answers(spark, postings.where(~early), root)
