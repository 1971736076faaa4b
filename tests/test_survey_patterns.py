"""Sets of activities and resampled intervals against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from triptych.operators import survey_patterns


def test_sets_of_more_activities_than_a_number_has_bits(spark):
    draw, names = random.Random(1), [f"t{i:06d}" for i in range(70)]
    days = [(i, *[draw.choice([0, 0, None, 5]) if j % 10 else draw.choice([1, 1, 1, 0]) for j in range(70)]) for i in range(40)]
    schema = "tucaseid long, " + ", ".join(f"{c} int" for c in names)
    done = [{c for c, m in zip(names, day[1:]) if m} for day in days]
    want, level = {}, [(c,) for c in names]
    for size in range(1, 71):
        sets = level if size == 1 else combinations(sorted({c for s in want for c in s}), size)
        found = {s: n for s in sets if (n := sum(d.issuperset(s) for d in done)) >= 0.25 * 40} if size < 5 else {}
        want |= found
    out = survey_patterns.activity_itemsets(spark.createDataFrame(days + days[:9], schema), 0.25).collect()
    assert {tuple(r.activities.split(",")): r.n_respondents for r in out if r.n_activities < 5} == want
    assert all(r.n_activities == r.activities.count(",") + 1 for r in out) and len(want) > 63
    assert survey_patterns.activity_itemsets(spark.createDataFrame([], schema)).count() == 0


def test_intervals_bound_the_middle_of_all_resamples(spark):
    draw = np.random.default_rng(3)
    groups = {"young": [3.5] * 4, "active": [1.0, 2.0, 9.0], "elder": (draw.integers(0, 600, 500) / 60).tolist()}
    rows = [("working", "male", age, h, None, h / 2) for age, hours in groups.items() for h in hours]
    schema = "working string, sex string, age string, primary_needs double, work double, other double"
    table = spark.createDataFrame(rows, schema)
    out = {(r.age, r.activity_class): r for r in survey_patterns.survey_grouped_intervals(table).collect()}
    assert set(out) == {(age, c) for age in groups for c in ("primary_needs", "other")}
    for age, hours in groups.items():
        r = out[age, "primary_needs"]
        means = draw.choice(hours, (20_000, len(hours))).mean(1)
        assert r.n == len(hours) and abs(r.average - np.mean(hours)) < 1e-9 and r.low <= r.average <= r.high
        assert (means < r.low - 1e-9).mean() <= 0.045 and (means > r.high + 1e-9).mean() <= 0.045
        assert (means <= r.low + 1e-9).mean() >= 0.003 and (means >= r.high - 1e-9).mean() >= 0.003
    again = survey_patterns.survey_grouped_intervals(spark.createDataFrame(rows[::-1], schema).repartition(3)).collect()
    assert sorted(again) == sorted(out.values())
