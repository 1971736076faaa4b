"""K-means over question vectors (x = tag position x spread, y = best answer score).

Centroids are integer pairs; a point goes to the centroid with the smallest squared
distance ``dx*dx + dy*dy`` in 64-bit integers, the lowest cluster number on ties. A
cluster's new centroid is its truncated integer mean; an empty cluster keeps its
centroid. Iteration stops after the first update whose summed squared shift is below
``eta``, or after ``max_iterations`` (Lloyd, 1982, with the integer means and
convergence test on the sum of squared shifts).

Scale: the vectors are reduced once to weighted distinct points ``(x, y, w)``, whose
number is bounded by the number of tags times the score range, not by the number of
questions; those are checkpointed so an iteration never recomputes the join that made
them, and a lost executor does not lose them. Centroids travel as literals inside the
plan (one constant array scanned per point, no shuffle and no broadcast), and each
iteration brings only ``k`` aggregate rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triptych.functions.constants import constant_table
from triptych.functions.vocabulary import checked_vocabulary, vocabulary_array
from triptych.sources.storage import shared_dir

# y values of the three fixed seed centroids that each tag position starts with.
SEED_SCORES = (0, 3, 30)


def fixed_seeds(spread: int = 50000, k: int = 45) -> list[tuple[int, int]]:
    """Seed centroid j = (floor(j / 3) x spread, SEED_SCORES[j mod 3])."""
    per = len(SEED_SCORES)
    return [((j // per) * spread, SEED_SCORES[j % per]) for j in range(k)]


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Squared Euclidean distance of two integer points, in 64-bit arithmetic."""
    dx = x1.cast("long") - x2.cast("long")
    dy = y1.cast("long") - y2.cast("long")
    return dx * dx + dy * dy


def nearest(x: str, y: str, centroids: Sequence[tuple[int, int]]) -> Column:
    """Struct (d, cluster) of the nearest centroid to columns ``x``, ``y``: smallest squared
    distance, then lowest number.

    The centroids form one constant array written as a single SQL expression of integer
    literals, so building it costs one call however many centroids there are, and
    successive k-means iterations differ only in constants.
    """
    if not centroids:
        raise ValueError("at least one centroid is needed")
    table = ", ".join(f"named_struct('cx', {int(cx)}L, 'cy', {int(cy)}L, 'cluster', {j})"
                      for j, (cx, cy) in enumerate(centroids))
    px, py = f"CAST(`{x}` AS BIGINT)", f"CAST(`{y}` AS BIGINT)"
    return F.expr(f"array_min(transform(array({table}), c -> named_struct("
                  f"'d', ({px} - c.cx) * ({px} - c.cx) + ({py} - c.cy) * ({py} - c.cy), 'cluster', c.cluster)))")


def weighted_points(vectors: DataFrame) -> DataFrame:
    """Distinct (x, y) with their multiplicity ``w``; aggregated partially before the shuffle."""
    return vectors.groupBy("x", "y").agg(F.count("*").alias("w"))


def nearest_centroid(vectors: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """Every vector with its nearest centroid and that squared distance."""
    n = nearest("x", "y", centroids)
    return (vectors.select("question_id", "x", "y", n.alias("n"))
            .select("question_id", "x", "y", _cluster(F.col("n")), F.col("n.d").alias("squared_distance")))


def _cluster(n: Column) -> Column:
    """The cluster number of a :func:`nearest` struct as a non-nullable column.

    A nullable cluster key would let the optimizer infer ``cluster IS NOT NULL`` from a
    later join or grouping and push that filter, nearest-centroid search included,
    below the aggregations that made the points, where it would run once per input row.
    """
    return F.coalesce(n["cluster"], F.lit(-1)).alias("cluster")


def _assigned(points: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    weight = F.col("w") if "w" in points.columns else F.lit(1).cast("long")
    return points.select(_cluster(nearest("x", "y", centroids)), "x", "y", weight.alias("w"))


def centroid_means(points: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """Per non-empty cluster: truncated mean x, mean y and number of vectors.

    ``points`` are vectors or weighted points with a ``w`` column.
    """
    return (_assigned(points, centroids).groupBy("cluster")
            .agg(F.sum(F.col("x") * F.col("w")).alias("sx"), F.sum(F.col("y") * F.col("w")).alias("sy"),
                 F.sum("w").alias("size"))
            .select("cluster", F.expr("sx div size").alias("x"), F.expr("sy div size").alias("y"), "size"))


def kmeans_step(points: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """One update: old and new centroid, size and squared shift for every cluster."""
    spark = points.sparkSession
    old = constant_table(spark, [(j, cx, cy) for j, (cx, cy) in enumerate(centroids)],
                         [("cluster", "int"), ("old_x", "bigint"), ("old_y", "bigint")])
    means = centroid_means(points, centroids)
    new_x = F.coalesce(F.col("x"), F.col("old_x"))
    new_y = F.coalesce(F.col("y"), F.col("old_y"))
    return (old.join(F.broadcast(means), "cluster", "left")
            .select("cluster", "old_x", "old_y", new_x.alias("new_x"), new_y.alias("new_y"),
                    F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
                    squared_distance(F.col("old_x"), F.col("old_y"), new_x, new_y).alias("shift"))
            .orderBy("cluster"))


def centroid_shift(points: DataFrame, centroids: Sequence[tuple[int, int]], eta: float = 20.0) -> DataFrame:
    """One row: the summed squared shift of one update and whether it is below ``eta``."""
    return (kmeans_step(points, centroids)
            .agg(F.sum("shift").cast("double").alias("shift"))
            .select("shift", (F.col("shift") < eta).alias("converged")))


def _truncated_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


@dataclass
class KMeansResult:
    """Final centroids, number of iterations run and one trace row per iteration and cluster.

    ``points`` are the checkpointed weighted points that the iterations read, for reports
    on the result; they are None if no iteration was asked for.
    """

    centroids: list[tuple[int, int]]
    iterations: int
    shift: float
    trace: list[tuple[int, int, int, int, int, int, int, float]] = field(default_factory=list)
    points: DataFrame | None = None


def kmeans(points: DataFrame, seeds: Sequence[tuple[int, int]], eta: float = 20.0,
           max_iterations: int = 120) -> KMeansResult:
    """Lloyd iterations from ``seeds`` until the summed squared shift is below ``eta``.

    ``points`` are vectors, or weighted points with a ``w`` column. They are reduced to
    weighted points and checkpointed once (reliable checkpoint in the session's
    checkpoint folder); each iteration is then one aggregation job that returns ``k``
    rows. ``max_iterations=0`` returns the seeds unchanged.
    """
    centroids = [(int(x), int(y)) for x, y in seeds]
    if max_iterations <= 0:
        return KMeansResult(centroids, 0, 0.0, [])
    shared_dir(points.sparkSession)
    if "w" not in points.columns:
        points = weighted_points(points)
    cached = points.select("x", "y", "w").checkpoint(eager=True)
    trace: list[tuple[int, int, int, int, int, int, int, float]] = []
    iteration, shift = 0, 0.0
    while iteration < max_iterations:
        iteration += 1
        rows = (_assigned(cached, centroids).groupBy("cluster")
                .agg(F.sum(F.col("x") * F.col("w")).alias("sx"), F.sum(F.col("y") * F.col("w")).alias("sy"),
                     F.sum("w").alias("n")).collect())
        new = list(centroids)
        sizes = [0] * len(centroids)
        for r in rows:
            new[r["cluster"]] = (_truncated_div(r["sx"], r["n"]), _truncated_div(r["sy"], r["n"]))
            sizes[r["cluster"]] = r["n"]
        shifts = [(ox - nx) ** 2 + (oy - ny) ** 2 for (ox, oy), (nx, ny) in zip(centroids, new)]
        shift = float(sum(shifts))
        trace.extend((iteration, j, ox, oy, nx, ny, sizes[j], shift)
                     for j, ((ox, oy), (nx, ny)) in enumerate(zip(centroids, new)))
        centroids = new
        if shift < eta:
            break
    return KMeansResult(centroids, iteration, shift, trace, cached)


def kmeans_table(points: DataFrame, result: KMeansResult) -> DataFrame:
    """The final centroids as (cluster, x, y, iterations)."""
    return constant_table(points.sparkSession,
                          [(j, x, y, result.iterations) for j, (x, y) in enumerate(result.centroids)],
                          [("cluster", "int"), ("x", "bigint"), ("y", "bigint"), ("iterations", "int")])


def kmeans_trace_table(points: DataFrame, result: KMeansResult) -> DataFrame:
    """One row per iteration run and cluster: move, size and the iteration's total shift."""
    return constant_table(points.sparkSession, result.trace,
                          [("iteration", "int"), ("cluster", "int"), ("old_x", "bigint"), ("old_y", "bigint"),
                           ("new_x", "bigint"), ("new_y", "bigint"), ("size", "bigint"), ("total_shift", "double")])


def cluster_dominant_tag(points: DataFrame, centroids: Sequence[tuple[int, int]], spread: int = 50000,
                         vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Per non-empty cluster: the most common tag (lowest position on ties), its whole-percent share, size."""
    vocab = checked_vocabulary(vocabulary)
    by_tag = (_assigned(points, centroids).groupBy("cluster", "x").agg(F.sum("w").alias("n")))
    best = by_tag.groupBy("cluster").agg(F.sum("n").alias("size"),
                                         F.min(F.struct((-F.col("n")).alias("neg"), F.col("x").alias("x"))).alias("b"))
    tag = F.element_at(vocabulary_array(vocab), (F.col("b.x") / F.lit(spread)).cast("int") + 1)
    return best.select("cluster", tag.alias("tag"),
                       F.expr("(100 * (-b.neg)) div size").cast("double").alias("tag_pct"),
                       F.col("size").cast("long").alias("size"))


def cluster_score_stats(points: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """Per non-empty cluster: size, truncated mean score and floor of the exact median score.

    The median is Spark's exact ``percentile`` with the point weights as frequencies, so
    it buffers one count per distinct score, not one value per vector.
    """
    return (_assigned(points, centroids).groupBy("cluster")
            .agg(F.sum("w").alias("size"), F.sum(F.col("y") * F.col("w")).alias("sy"),
                 F.percentile(F.col("y"), F.lit(0.5), F.col("w")).alias("median"))
            .select("cluster", F.col("size").cast("long").alias("size"),
                    F.expr("sy div size").alias("mean_score"),
                    F.floor("median").cast("long").alias("median_score")))


def cluster_report(points: DataFrame, centroids: Sequence[tuple[int, int]], spread: int = 50000,
                   vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Dominant tag, share, size, mean and median score per non-empty cluster, lowest mean first."""
    tags = cluster_dominant_tag(points, centroids, spread, vocabulary)
    stats = cluster_score_stats(points, centroids).drop("size")
    return (tags.join(stats, "cluster")
            .select("cluster", "tag", "tag_pct", "size", "mean_score", "median_score")
            .orderBy("mean_score", "cluster"))


def cluster_distortion(points: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """Per non-empty cluster: size, the within-cluster sum of squared distances to its
    centroid, and the largest squared distance (how tight the cluster is).

    Works on vectors or weighted points; with weights each distinct point counts
    ``w`` times. One pass, partial aggregation, no join.
    """
    weight = F.col("w") if "w" in points.columns else F.lit(1).cast("long")
    n = nearest("x", "y", centroids)
    return (points.select(n.alias("n"), weight.alias("w"))
            .select(_cluster(F.col("n")), F.col("n.d").alias("d"), "w")
            .groupBy("cluster")
            .agg(F.sum("w").alias("size"), F.sum(F.col("d") * F.col("w")).alias("sum_squared_distance"),
                 F.max("d").alias("max_squared_distance")))


def cluster_assignments(vectors: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """Every vector labelled with the number of its nearest centroid."""
    return nearest_centroid(vectors, centroids).drop("squared_distance")


def _with_draw_key(vectors: DataFrame, seed: int) -> DataFrame:
    """Add ``key``, a seeded 64-bit hash that orders rows at random.

    Equal rows are numbered first (``occ``), so every input row, copies included, gets
    its own key and the same chance. The numbering window is keyed on the question id,
    which vectors are already partitioned by after their join, and equal rows are
    interchangeable, so the key set does not depend on partitioning or retries.
    """
    occ = F.row_number().over(Window.partitionBy("question_id", "x", "y").orderBy("question_id"))
    return (vectors.select("question_id", "x", "y", occ.alias("occ"))
            .withColumn("key", F.xxhash64(F.lit(seed), "question_id", "x", "y", "occ")))


_DRAW_ORDER = ["key", "question_id", "x", "y", "occ"]


def sample_stratified(vectors: DataFrame, per_stratum: int = 3, seed: int = 42,
                      strata: Sequence[int] | None = None) -> DataFrame:
    """Exactly ``per_stratum`` vectors per x, drawn without replacement, each row equally likely.

    The draw ranks rows by a seeded hash inside each x (see :func:`_with_draw_key`);
    Spark plans the filter on the row number as a per-partition group limit, so only
    ``per_stratum`` rows per x and partition are shuffled. Fails naming every x with too few vectors, including the
    expected ``strata`` that have none.
    """
    counts = {r["x"]: r["n"] for r in vectors.groupBy("x").agg(F.count("*").alias("n")).collect()}
    expected = set(strata) if strata is not None else set(counts)
    short = sorted(x for x in expected | set(counts) if counts.get(x, 0) < per_stratum)
    if short:
        raise ValueError(f"too few vectors to draw {per_stratum} for x = {short} "
                         f"(have {[counts.get(x, 0) for x in short]})")
    w = Window.partitionBy("x").orderBy(*_DRAW_ORDER)
    return (_with_draw_key(vectors, seed).select("question_id", "x", "y", F.row_number().over(w).alias("draw"))
            .where(F.col("draw") <= per_stratum).select("question_id", "x", "y"))


def sample_uniform(vectors: DataFrame, k: int = 45, seed: int = 42) -> DataFrame:
    """Exactly ``k`` vectors drawn without replacement regardless of tag (a top-k by seeded hash)."""
    n = vectors.count()
    if n < k:
        raise ValueError(f"too few vectors to draw {k}: have {n}")
    return _with_draw_key(vectors, seed).orderBy(*_DRAW_ORDER).limit(k).select("question_id", "x", "y")


def seeds_from_sample(sample: DataFrame, seed: int = 42) -> list[tuple[int, int]]:
    """Number drawn seed vectors by (x, draw order); the driver receives only those rows."""
    rows = sample.orderBy("x", F.xxhash64(F.lit(seed), "question_id", "x", "y"), "y").select("x", "y").collect()
    return [(int(r["x"]), int(r["y"])) for r in rows]


def tag_score_quantiles(vectors: DataFrame, spread: int = 50000, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                        accuracy: int = 10000, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Per tag position: exact vector count and approximate score quantiles ``p50``, ``p90``, ``p99``.

    ``percentile_approx`` keeps a mergeable summary per tag whose rank error is at most
    1 / ``accuracy`` of the count, so a tag holding a third of all rows costs a bounded
    buffer, not its values.
    """
    vocab = checked_vocabulary(vocabulary)
    q = F.percentile_approx("y", list(quantiles), accuracy)
    names = [f"p{round(v * 100)}" for v in quantiles]
    return (vectors.groupBy("x").agg(F.count("*").alias("n"), q.alias("q"))
            .select(F.element_at(vocabulary_array(vocab), (F.col("x") / F.lit(spread)).cast("int") + 1).alias("tag"),
                    "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]))
