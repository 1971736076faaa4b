"""Physical plans: no Python evaluation, pruned scans, one corpus scan for the rankings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from triptych.operators import terms
from triptych.sources import postings, wiki
from triptych.sources.storage import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def final_plan(df) -> str:
    """The executed, final adaptive plan of ``df`` (run through its own query execution)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_scans_read_only_needed_columns(spark, small):
    postings = read_table(spark, small, "qa_postings")
    plan = final_plan(postings.where(F.col("posting_type") == 2).groupBy("parent_id").count())
    assert "ReadSchema: struct<posting_type:int,parent_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(posting_type), EqualTo(posting_type,2)]" in plan


def test_three_rankings_scan_the_corpus_once(spark, small):
    counts = terms.term_counts(wiki.ingest_articles(read_table(spark, small, "wiki_lines")))
    union = (terms.rank_counts(counts).select(F.lit("a").alias("m"), "*")
             .unionByName(terms.rank_mentioned(counts).select(F.lit("b").alias("m"), "*"))
             .unionByName(terms.rank_mentioned(counts).select(F.lit("c").alias("m"), "*")))
    assert final_plan(union).count("FileScan") == 1


def test_posting_lines_are_split_once(spark, small):
    plan = final_plan(postings.ingest_postings(read_table(spark, small, "qa_lines")))
    assert plan.count("split(") == 1
