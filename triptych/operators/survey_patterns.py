"""What respondents combine in a day, and how sure the group averages are."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triptych.functions.constants import constant_table
from triptych.operators.survey import CATEGORIES, PARTS_OF_A_MINUTE, activity_columns, parts_sql
from triptych.sources.storage import shared_dir

#: Resamples behind an interval, and how many are drawn at a time.
RESAMPLES, BLOCK = 8000, 500


def _larger_sets(sets: set[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Sets with one activity more whose subsets with one less are all in ``sets``; sets are sorted."""
    by_start: dict[tuple[str, ...], list[str]] = {}
    for s in sorted(sets):
        by_start.setdefault(s[:-1], []).append(s[-1])
    joined = ((*start, a, b) for start, ends in by_start.items() for a, b in combinations(ends, 2))
    return [c for c in joined if all(c[:i] + c[i + 1:] in sets for i in range(len(c) - 2))]


def activity_itemsets(survey: DataFrame, support: float = 0.4, id_col: str = "tucaseid") -> DataFrame:
    """All sets of activities that at least ``support`` of all respondents combine in their day.

    Rows that share an id are one respondent. An activity is done if its minutes are above
    0. The days are reduced to the activities that are frequent by themselves and counted,
    so each later level reads one row per different day. A level's candidates are the sets
    whose smaller sets were all frequent; only these and their counts are on the driver.

    Returns ``activities`` (column names in order, joined by commas), ``n_activities`` and
    ``n_respondents``.
    """
    spark, names = survey.sparkSession, activity_columns(survey.columns)
    people = survey.select(id_col, *names).dropDuplicates([id_col])
    alone = people.agg(F.count("*").alias("people"), *[F.count_if(F.col(c) > 0).alias(c) for c in names]).first()
    least = support * alone["people"]
    found = {(c,): alone[c] for c in sorted(names) if alone[c] and alone[c] >= least}
    if found:
        # a day, like a set, is a bit for each of these activities, in as many numbers as they need
        bits = {c: divmod(i, 63) for i, (c,) in enumerate(found)}
        words = range((len(bits) + 62) // 63)
        day = [" + ".join(f"if(`{c}` > 0, {1 << bit}, 0L)" for c, (w, bit) in bits.items() if w == word) for word in words]
        shared_dir(spark)
        days = people.groupBy(*[F.expr(sql).cast("long").alias(f"day{w}") for w, sql in zip(words, day, strict=True)]).agg(F.count("*").alias("n"))
        days = days.repartition(spark.sparkContext.defaultParallelism).checkpoint()  # few rows, but much to compare them with
        inside = " AND ".join(f"(day{w} & s.set{w}) = s.set{w}" for w in words)
        level = set(found)
        while candidates := _larger_sets(level):
            masks = [(i, *[sum(1 << bits[c][1] for c in s if bits[c][0] == w) for w in words]) for i, s in enumerate(candidates)]
            table = constant_table(spark, masks, [("place", "int"), *[(f"set{w}", "bigint") for w in words]])
            held = days.withColumn("sets", table.agg(F.collect_list(F.struct("*"))).scalar()).select("n", F.explode(F.expr(f"transform(filter(sets, s -> {inside}), s -> s.place)")).alias("place"))
            counts = held.groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()
            level = {candidates[r["place"]] for r in counts}
            found |= {candidates[r["place"]]: r["n"] for r in counts}
    rows = [(",".join(s), len(s), n) for s, n in found.items()]
    return constant_table(spark, rows, [("activities", "string"), ("n_activities", "int"), ("n_respondents", "bigint")])


def survey_grouped_intervals(summary: DataFrame, seed: int = 42) -> DataFrame:
    """Per group and class the average of the hours with a 95% interval by resampling.

    Hours are whole parts of a minute, so a group is a count for each different total,
    which is all that is gathered in one place. A resample draws as many totals as the group
    has, with replacement, which is one multinomial draw of those counts. The seed and a
    group's rows alone decide its interval, not their order.

    Returns ``working, sex, age, activity_class, n, average, low, high``; null totals don't
    count, and a class without others has no row.
    """
    keys = ["working", "sex", "age", "activity_class"]
    totals = (summary.select("working", "sex", "age", *[F.expr(parts_sql(c)).alias(c) for c in CATEGORIES])
              .unpivot(["working", "sex", "age"], list(CATEGORIES), "activity_class", "total").where("total IS NOT NULL")
              .groupBy(*keys, "total").agg(F.count("*").alias("n")))

    def interval(key: tuple[str, ...], group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("total")
        total, counts = group["total"].to_numpy() / (60 * PARTS_OF_A_MINUTE), group["n"].to_numpy()
        n = int(counts.sum())
        average = float(total @ counts) / n
        low = high = average
        if len(total) > 1:
            draw = np.random.default_rng(int.from_bytes(hashlib.sha256(repr((seed, *key)).encode()).digest()[:8]))
            means = np.sort(np.concatenate([draw.multinomial(n, counts / n, BLOCK) @ total / n for _ in range(RESAMPLES // BLOCK)]))
            low, high = means[int(0.025 * RESAMPLES)], means[int(0.975 * RESAMPLES)]
        return pd.DataFrame([[*key, n, average, low, high]], columns=[*keys, "n", "average", "low", "high"])

    return totals.groupBy(*keys).applyInPandas(interval, ", ".join(f"{k} string" for k in keys) + ", n long, average double, low double, high double")
