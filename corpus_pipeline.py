"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before it kept. Its result is written as
Parquet and read again, so a lost executor costs one stage at most.

A doc_id can be null or repeat with another text. The first stage therefore numbers the
rows it keeps in ``row_id``, and later stages decide by that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm.decontamination import find_benchmark_passages
from triptych.llm.mixing import mix_sources
from triptych.llm.near_duplicates import near_duplicates
from triptych.llm.quality import judge_documents
from triptych.llm.stored import stored
from triptych.llm.surrogates import replace_personal_data
from triptych.sources.storage import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Number the rows and store them, unless they have numbers already."""
    return docs if "row_id" in docs.columns else stored(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered")


def other_columns(docs: DataFrame) -> tuple[str, ...]:
    """The columns that an operator on ``doc_id`` and ``text`` has to hand on."""
    return tuple(name for name in docs.columns if name not in ("doc_id", "text"))


def accept_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of low quality and toxic ones, as learnt from the ``labels`` table."""
    return judge_documents(docs, read_table(spark, tables_dir, "labels"), keep=("n_chars",)).where("accepted").select(*COLUMNS, F.monotonically_increasing_id().alias("row_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest doc_id; null is the last.

    Rows with one doc_id and different texts are different documents. Texts without words
    have no duplicates and stay.
    """
    docs = with_row_ids(docs)
    groups = near_duplicates(docs.select(F.col("row_id").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_id"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    kept = groups.join(docs.select("row_id", "doc_id"), "row_id").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_id")
    return docs.join(kept, "row_id", "left_semi").select(*COLUMNS, "row_id")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the ``benchmark`` table out of the texts, and drop documents that were nothing else."""
    searched = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), clean=True, keep=other_columns(docs))
    cut = searched.where(F.col("cleaned").isNull() | (F.trim("cleaned") != ""))
    return cut.withColumns({"text": F.coalesce("cleaned", "text"), "n_chars": F.when(F.col("cleaned").isNull(), F.col("n_chars")).otherwise(F.length("cleaned")).cast(dict(docs.dtypes)["n_chars"])}).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    replaced = replace_personal_data(docs, key="corpus", keep=other_columns(docs))
    length = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return replaced.withColumn("n_chars", length.cast(dict(docs.dtypes)["n_chars"])).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each; those without a doc_id are drawn by their text."""
    docs = with_row_ids(docs)
    named = docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))
    taken = mix_sources(named, keep=("row_id",)).where("copies > 0").select("row_id", "copies")
    return docs.join(taken, "row_id").select(*COLUMNS, "copies")


STAGES = [
    ("quality", accept_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", hide_personal_data),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
