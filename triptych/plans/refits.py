"""K-means jobs that run more than once or from seeds of their own: refits, choice of k, drawn seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triptych.functions.constants import constant_table
from triptych.functions.vocabulary import LANGUAGES
from triptych.operators import clustering, threads
from triptych.sources import postings as posting_lines
from triptych.sources.storage import commit_version, fresh_path, read_current, read_table, shared_dir

SPREAD = 50000
#: y values of the seeds of one tag, in the order in which a larger k adds them.
SEED_SCORES = (0, 3, 30, 100, 300, 1000)
REFIT_CUTOFF_MICROS = 1451606400 * 1_000_000  # 2016-01-01 00:00:00 UTC


def cluster_refit_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Fit the postings before 2016, store the centroids, and refit all postings from the stored ones.

    Returns for each cluster both centroids, the vectors nearest to each, and the number
    of iterations that the refit took.
    """
    root = root or fresh_path(spark, "centroids")
    postings = read_table(spark, tables_dir, "qa_postings")
    early = postings.where(F.unix_micros("posted_at") < REFIT_CUTOFF_MICROS)
    first = clustering.kmeans(threads.question_vectors(early, SPREAD), clustering.fixed_seeds(SPREAD, 45))
    commit_version(clustering.kmeans_table(postings, first), root)

    stored = [(r["x"], r["y"]) for r in read_current(spark, root).orderBy("cluster").collect()]
    second = clustering.kmeans(threads.question_vectors(postings, SPREAD), stored)
    commit_version(clustering.kmeans_table(postings, second), root)

    moved = constant_table(spark, [(j, *old, *new, second.iterations) for j, (old, new) in enumerate(zip(stored, second.centroids, strict=True))],
                           [("cluster", "int"), ("old_x", "bigint"), ("old_y", "bigint"), ("new_x", "bigint"), ("new_y", "bigint"), ("iterations", "int")])
    sizes = lambda fit, centroids, name: clustering.centroid_means(fit.points, centroids).select("cluster", F.col("size").alias(name))
    return (moved.join(sizes(first, stored, "old_size"), "cluster", "left").join(sizes(second, second.centroids, "new_size"), "cluster", "left")
            .select("cluster", "old_x", "old_y", "new_x", "new_y", F.coalesce("old_size", F.lit(0)).cast("long").alias("old_size"),
                    F.coalesce("new_size", F.lit(0)).cast("long").alias("new_size"), "iterations"))


def kmeans_k_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly k-means fits the question vectors with one to six clusters for each tag.

    The vectors are reduced to weighted points once, and every k runs on those.
    """
    points = clustering.weighted_points(threads.question_vectors(read_table(spark, tables_dir, "qa_postings"), SPREAD))
    rows = []
    for per_tag in range(1, len(SEED_SCORES) + 1):
        seeds = [(tag * SPREAD, y) for tag in range(len(LANGUAGES)) for y in SEED_SCORES[:per_tag]]
        fit = clustering.kmeans(points, seeds)
        points = fit.points
        total = clustering.cluster_distortion(points, fit.centroids).agg(F.count("*").alias("used"), F.sum("sum_squared_distance").alias("distortion")).first()
        rows.append((len(seeds), fit.iterations, fit.shift < 20, len(seeds) - total["used"], total["distortion"] or 0))
    return constant_table(spark, rows, [("k", "int"), ("iterations", "int"), ("converged", "boolean"), ("empty_clusters", "int"), ("distortion", "double")])


def drawn_seeds(vectors: DataFrame, seed: int, per_tag: int = 3, spread: int = SPREAD) -> list[tuple[int, int]]:
    """``per_tag`` vectors of each tag: those whose ``seed:question_id`` has the smallest MD5.

    The draw depends on nothing but the seed and the vectors. A tag with too few vectors is
    an error that names its x. Each partition passes on only its first rows of a tag.
    """
    order = Window.partitionBy("x").orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col("question_id").cast("string"))), "question_id", "y")
    rows = vectors.select("x", "y", F.row_number().over(order).alias("draw")).where(F.col("draw") <= per_tag).orderBy("x", "draw").collect()
    drawn = [(r["x"], r["y"]) for r in rows]
    short = [x for x in range(0, len(LANGUAGES) * spread, spread) if sum(x == found for found, _ in drawn) < per_tag]
    if short:
        raise ValueError(f"too few vectors to draw {per_tag} for x = {short}")
    return drawn


def cluster_report_sampled_seeds(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Cluster report of the raw posting lines, from seeds that ``seed`` alone decides."""
    shared_dir(spark)
    postings = posting_lines.ingest_postings(read_table(spark, tables_dir, "qa_lines"))
    vectors = threads.question_vectors(postings, SPREAD).checkpoint(eager=True)
    fit = clustering.kmeans(vectors, drawn_seeds(vectors, seed))
    return clustering.cluster_report(fit.points, fit.centroids, SPREAD)
