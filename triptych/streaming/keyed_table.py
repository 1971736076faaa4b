"""A table keyed by some columns that streaming micro-batches upsert into.

Each micro-batch writes the rows it changed into its own folder
(``batch_id=N/attempt=<uuid>``) and then appends a commit record. Readers take, per
batch id, one committed attempt, the same for all, and per key the row of the latest batch. A
batch replayed after a failure is written as a new attempt, so nothing is ever
overwritten or deleted, and because a replay of a stateful streaming batch yields the
same rows, the table is exactly-once. :func:`compact` writes the current rows as a
snapshot so that reads stop growing with the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.functions.constants import constant_table
from triptych.sources.storage import read_log


def write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch's changed rows and commit them."""
    attempt = "a" + uuid.uuid4().hex
    batch.write.mode("errorifexists").parquet(f"{root}/batch_id={batch_id}/attempt={attempt}")
    spark = batch.sparkSession
    (constant_table(spark, [(batch_id, attempt)], [("batch_id", "bigint"), ("attempt", "string")])
     .coalesce(1).write.mode("append").json(f"{root}/_commits"))


def upsert_writer(root: str):
    """A ``foreachBatch`` function that upserts each micro-batch into the table at ``root``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, root)
    return run


def _committed_batches(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.schema("batch_id long, attempt string").json(f"{root}/_commits")
            .groupBy("batch_id").agg(F.min("attempt").alias("attempt")))


def _latest_snapshot(spark: SparkSession, root: str):
    snaps = read_log(spark, f"{root}/_snapshot_commits", "upto long, path string")
    return None if snaps is None else snaps.orderBy(F.desc("upto")).first()


def read_keyed(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The current rows of the table: for each key, the row of its latest committed batch.

    When a snapshot exists (see :func:`compact`), it stands for every batch up to its
    own, and only later batches are read (partition pruning on ``batch_id``).
    """
    commits = _committed_batches(spark, root)
    data = spark.read.option("basePath", root).parquet(f"{root}/batch_id=*/attempt=*")
    committed = data.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")
    snapshot = _latest_snapshot(spark, root)
    if snapshot is not None:
        base = spark.read.parquet(snapshot["path"]).withColumn("batch_id", F.lit(snapshot["upto"]).cast("int"))
        committed = base.unionByName(committed.where(F.col("batch_id") > snapshot["upto"]), allowMissingColumns=True)
    values = [c for c in committed.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return committed.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, root: str, keys: Sequence[str]) -> int:
    """Write the current rows as a snapshot at the latest committed batch; return that batch id.

    Later reads start from the snapshot, so their cost follows the number of keys and
    the batches since, not the whole history. Nothing is deleted.
    """
    upto = _committed_batches(spark, root).agg(F.max("batch_id").alias("m")).first()["m"]
    path = f"{root}/_snapshots/upto={upto}/{uuid.uuid4().hex}"
    read_keyed(spark, root, keys).write.mode("errorifexists").parquet(path)
    (constant_table(spark, [(upto, path)], [("upto", "bigint"), ("path", "string")])
     .coalesce(1).write.mode("append").json(f"{root}/_snapshot_commits"))
    return int(upto)
