"""Search by a stored index, and frequent tokens within their allowed error."""

from __future__ import annotations

import random
from collections import Counter

from triptych.operators import search
from triptych.sources.storage import fresh_path


def test_common_words_change_scores_but_not_completeness(spark):
    draw = random.Random(1)
    rows = [(f"t{i}", " ".join(draw.choices(["the", "of", "x", "rare"], [50, 30, 19, 1], k=draw.randint(1, 60)))) for i in range(300)] + [("t1", None), (None, "rare the"), ("e", "")]
    articles = spark.createDataFrame(rows, "title string, text string")
    path = fresh_path(spark, "index")
    search.write_search_index(articles.union(articles), path)  # copies count once
    got = search.search_articles(spark, path, ["the rare", "of", "missing", ""], 5).collect()
    alone = {r.title: r.score for r in search.search_articles(spark, path, ["rare"], 400).collect()}
    common = {r.title: r.score for r in search.search_articles(spark, path, ["the"], 400).collect()}
    both = sorted(((-round(alone.get(t, 0) + common.get(t, 0), 6), t or "") for t in {*alone, *common}))[:5]
    assert [(-round(r.score, 6), r.title or "") for r in sorted(got, key=lambda r: r.rank) if r.query == "the rare"] == both
    assert {r.query for r in got} == {"the rare", "of"}


def test_frequent_tokens_within_error(spark):
    draw = random.Random(2)
    tokens = [f"w{int(draw.paretovariate(0.7))}" for _ in range(60_000)]
    rows = [(" ".join(tokens[i:i + 100]) + "  ",) for i in range(0, len(tokens), 100)] + [(None,), ("",)]
    got = {r.token: r for r in search.frequent_tokens_approx(spark.createDataFrame(rows, "text string").repartition(7), 0.005).collect()}
    counts = Counter(tokens)
    assert {w for w, n in counts.items() if n >= 0.005 * 60_000} <= set(got) <= {w for w, n in counts.items() if n >= 0.004 * 60_000}
    assert all(r.n_tokens == 60_000 and abs(r.n_estimated - counts[w]) <= 60 for w, r in got.items())
    assert search.frequent_tokens_approx(spark.createDataFrame([(None,)], "text string")).count() == 0
