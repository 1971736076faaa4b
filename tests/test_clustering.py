"""K-means pieces against worked examples and a pure-Python model."""

from __future__ import annotations

import pytest

from triptych.functions.vocabulary import LANGUAGES
from triptych.operators import clustering, threads
from triptych.sources.storage import read_table


def vectors(spark, points):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "question_id long, x long, y long")


def test_seeds():
    seeds = clustering.fixed_seeds(50000, 45)
    assert seeds[:4] == [(0, 0), (0, 3), (0, 30), (50000, 0)] and seeds[-1] == (700000, 30)


def test_lloyd_iterations_and_empty_cluster(spark):
    df = vectors(spark, [(0, 0), (0, 2), (0, 100), (0, 103)])
    seeds = [(0, 0), (0, 2), (50000, 0)]
    result = clustering.kmeans(df, seeds, eta=20.0, max_iterations=120)
    assert result.iterations == 3
    assert result.centroids == [(0, 1), (0, 101), (50000, 0)]
    shifts = sorted({(r[0], r[7]) for r in result.trace})
    assert shifts == [(1, 4356.0), (2, 1090.0), (3, 0.0)]
    assert clustering.kmeans(df, seeds, max_iterations=0).centroids == seeds


def test_step_and_shift(spark):
    df = vectors(spark, [(0, 0), (0, 2), (0, 100), (0, 103)])
    seeds = [(0, 0), (0, 2), (50000, 0)]
    step = [tuple(r) for r in clustering.kmeans_step(df, seeds).collect()]
    assert step == [(0, 0, 0, 0, 0, 1, 0), (1, 0, 2, 0, 68, 3, 4356), (2, 50000, 0, 50000, 0, 0, 0)]
    shift = clustering.centroid_shift(df, seeds).first()
    assert (shift["shift"], shift["converged"]) == (4356.0, False)


def test_nearest_prefers_lowest_cluster_on_ties(spark):
    df = vectors(spark, [(0, 5)])
    got = clustering.nearest_centroid(df, [(0, 10), (0, 0)]).first()
    assert (got["cluster"], got["squared_distance"]) == (0, 25)


def test_cluster_report_mixed_cluster(spark):
    df = vectors(spark, [(0, 1), (0, 2), (50000, 100)])
    got = [tuple(r) for r in clustering.cluster_report(df, [(0, 0)], 50000).collect()]
    assert got == [(0, "JavaScript", 66.0, 3, 34, 2)]


def test_median_of_even_count_is_floor_of_middle_mean(spark):
    df = vectors(spark, [(0, 1), (0, 2), (0, 4), (0, 9)])
    got = clustering.cluster_score_stats(df, [(0, 0)]).first()
    assert (got["size"], got["mean_score"], got["median_score"]) == (4, 4, 3)


def _nearest(x, y, centroids):
    return min(range(len(centroids)), key=lambda j: ((x - centroids[j][0]) ** 2 + (y - centroids[j][1]) ** 2, j))


def _python_report(points, centroids, spread, vocab):
    clusters = {}
    for x, y in points:
        clusters.setdefault(_nearest(x, y, centroids), []).append((x, y))
    rows = []
    for c, members in clusters.items():
        counts = {}
        for x, _ in members:
            counts[x] = counts.get(x, 0) + 1
        best = min(counts, key=lambda x: (-counts[x], x))
        ys = sorted(y for _, y in members)
        n = len(ys)
        median = ys[n // 2] if n % 2 else (ys[n // 2 - 1] + ys[n // 2]) // 2
        rows.append((c, vocab[best // spread], float(100 * counts[best] // n), n, sum(ys) // n, median))
    return sorted(rows, key=lambda r: (r[4], r[0]))


def _python_kmeans(points, seeds, eta=20.0, max_iterations=120):
    centroids = list(seeds)
    for it in range(1, max_iterations + 1):
        sums = {}
        for x, y in points:
            best = min(range(len(centroids)),
                       key=lambda j: ((x - centroids[j][0]) ** 2 + (y - centroids[j][1]) ** 2, j))
            sx, sy, n = sums.get(best, (0, 0, 0))
            sums[best] = (sx + x, sy + y, n + 1)
        new = [(sums[j][0] // sums[j][2], sums[j][1] // sums[j][2]) if j in sums else c
               for j, c in enumerate(centroids)]
        shift = sum((a - c) ** 2 + (b - d) ** 2 for (a, b), (c, d) in zip(centroids, new))
        centroids = new
        if shift < eta:
            return centroids, it
    return centroids, max_iterations


@pytest.mark.parametrize("spread", [50000, 10])
def test_kmeans_matches_python_model(spark, small, spread):
    vec = threads.question_vectors(read_table(spark, small, "qa_postings"), spread=spread)
    points = [(r["x"], r["y"]) for r in vec.collect()]
    seeds = clustering.fixed_seeds(spread, 45)
    expected, iterations = _python_kmeans(points, seeds)
    result = clustering.kmeans(vec, seeds)
    assert (result.centroids, result.iterations) == (expected, iterations)
    assert {r[0] for r in result.trace} == set(range(1, iterations + 1))
    report = clustering.cluster_report(clustering.weighted_points(vec), result.centroids, spread).collect()
    assert [tuple(r) for r in report] == _python_report(points, expected, spread, LANGUAGES)
    assigned = sorted((r["x"], r["y"], r["cluster"]) for r in clustering.cluster_assignments(vec, expected).collect())
    assert assigned == sorted((x, y, _nearest(x, y, expected)) for x, y in points)
    spread_of = {}
    for x, y in points:
        j = _nearest(x, y, expected)
        d = (x - expected[j][0]) ** 2 + (y - expected[j][1]) ** 2
        n, total, top = spread_of.get(j, (0, 0, 0))
        spread_of[j] = (n + 1, total + d, max(top, d))
    distortion = {r["cluster"]: (r["size"], r["sum_squared_distance"], r["max_squared_distance"])
                  for r in clustering.cluster_distortion(clustering.weighted_points(vec), expected).collect()}
    assert distortion == spread_of


def test_stratified_sample(spark, small):
    vec = threads.question_vectors(read_table(spark, small, "qa_postings"))
    sample = clustering.sample_stratified(vec, 3, 42).collect()
    by_x = {}
    for r in sample:
        by_x.setdefault(r["x"], []).append(r)
    assert len(sample) == 45 and all(len(v) == 3 for v in by_x.values())
    all_rows = [tuple(r) for r in vec.collect()]
    assert all(all_rows.count(tuple(r)) >= sample.count(r) for r in sample)
    again = clustering.sample_stratified(vec.repartition(3), 3, 42).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, sample))


def test_stratified_sample_names_the_short_stratum(spark):
    df = vectors(spark, [(0, 1), (0, 2), (0, 3), (50000, 1)])
    with pytest.raises(ValueError, match="50000"):
        clustering.sample_stratified(df, 3)


def test_uniform_sample(spark, small):
    vec = threads.question_vectors(read_table(spark, small, "qa_postings"), spread=10)
    sample = clustering.sample_uniform(vec, 45, 42).collect()
    assert len(sample) == 45
    with pytest.raises(ValueError):
        clustering.sample_uniform(vec.limit(10), 45)
