"""Survey weights calibrated to the days of the week, and labour force status filled in from the diaries."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triptych.functions.constants import constant_table
from triptych.operators.survey import activity_columns, demographic_label_columns
from triptych.sources.storage import fresh_path

LABELS = ("working", "sex", "age")
#: Largest relative error of a calibrated total.
TOLERANCE = 1e-9


def _solvable(filled: np.ndarray, days: np.ndarray, groups: np.ndarray) -> bool:
    """Whether some table that is positive exactly where ``filled`` has these totals.

    Days whose respondents are all in some set of groups can't weigh more than those
    groups, and must weigh less if other days share the groups. There are at most twelve groups.
    """
    chosen = (np.arange(1 << len(groups))[:, None] >> np.arange(len(groups))) & 1 > 0
    inside = ~(~chosen[:, None, :] & filled[None]).any(2)
    shared = ((chosen[:, None, :] & filled[None]).any(2) & ~inside).any(1)
    room = chosen @ groups - inside @ days
    return bool((np.where(shared, room > TOLERANCE * days.sum(), room > -TOLERANCE * days.sum())).all())


def calibration_factors(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors for the rows and columns of ``cells`` that make all rows weigh the same and keep the column totals.

    They minimise a convex function, by Newton's method. Raises ValueError if there are none.
    """
    cells = cells / cells.sum()
    n, groups = len(cells), cells.sum(0)
    wanted = np.r_[np.full(n, 1 / n), groups]
    if not _solvable(cells > 0, wanted[:n], groups):
        raise ValueError("no factors give every diary day the same weight and keep the weight of each group")
    loss = lambda x: (cells * np.exp(x[:n, None] + x[n:])).sum() - wanted @ x
    x = np.zeros(len(wanted))
    for _ in range(500):
        now = cells * np.exp(x[:n, None] + x[n:])
        gap = wanted - np.r_[now.sum(1), now.sum(0)]
        if (np.abs(gap) <= 1e-12 * wanted).all():
            break
        step = np.linalg.lstsq(np.block([[np.diag(now.sum(1)), now], [now.T, np.diag(now.sum(0))]]), gap, rcond=1e-14)[0]
        step /= max(1.0, np.abs(step).max())
        size = 1.0
        while size > 1e-6 and loss(x + size * step) > loss(x) + 1e-15:
            size /= 2
        x = x + size * step
        x[:n] += np.log(wanted[:n] / (cells * np.exp(x[:n, None] + x[n:])).sum(1))
        x[n:] += np.log(groups / (cells * np.exp(x[:n, None] + x[n:])).sum(0))
    return np.exp(x[:n]), np.exp(x[n:])


def calibrated_weights(survey: DataFrame) -> DataFrame:
    """Weights by which every diary day counts the same and each demographic group keeps its population.

    Each respondent's ``tufnwgtp`` is multiplied by a factor for the diary day and one for
    the group. Rows that share a tucaseid are copies; respondents without a positive, finite
    weight are left out, and a missing diary day is a day of its own. Returns ``tucaseid,
    base_weight, weight``. Raises ValueError if no such factors exist.
    """
    spark = survey.sparkSession
    path = fresh_path(spark, "respondents")
    (survey.where("tufnwgtp > 0 AND tufnwgtp < double('Infinity')")
     .select("tucaseid", F.col("tufnwgtp").cast("double").alias("base_weight"), F.col("tudiaryday").cast("int").alias("day"),
             F.concat_ws("|", *[demographic_label_columns()[c] for c in LABELS]).alias("label"))
     .dropDuplicates(["tucaseid"]).write.parquet(path))
    respondents = spark.read.parquet(path)
    sums = respondents.groupBy("day", "label").agg(F.sum("base_weight").alias("weight")).collect()  # at most twelve rows a diary day
    if not sums:
        return respondents.select("tucaseid", "base_weight", F.col("base_weight").alias("weight"))
    days, labels = sorted({r["day"] for r in sums}, key=lambda d: (d is None, d)), sorted({r["label"] for r in sums})
    cells = np.zeros((len(days), len(labels)))
    for r in sums:
        cells[days.index(r["day"]), labels.index(r["label"])] = r["weight"]
    by_day, by_label = calibration_factors(cells)
    factors = constant_table(spark, [(d, g, x * y) for d, x in zip(days, by_day, strict=True) for g, y in zip(labels, by_label, strict=True)],
                             [("of_day", "int"), ("of_label", "string"), ("factor", "double")])
    weighted = (respondents.join(F.broadcast(factors), F.col("day").eqNullSafe(F.col("of_day")) & (F.col("label") == F.col("of_label")))
                .withColumn("weight", F.col("base_weight") * F.col("factor")))
    _check_totals(weighted, len(days))
    return weighted.select("tucaseid", "base_weight", "weight")


def _check_totals(weighted: DataFrame, n_days: int) -> None:
    """Raise ArithmeticError unless the weights meet both laws."""
    found = weighted.groupBy("day", "label").agg(F.sum("weight").alias("weight"), F.sum("base_weight").alias("base")).collect()
    total = sum(r["base"] for r in found)
    by_day, by_label = {r["day"]: 0.0 for r in found}, {r["label"]: [0.0, 0.0] for r in found}
    for r in found:
        by_day[r["day"]] += r["weight"]
        by_label[r["label"]][0] += r["weight"]
        by_label[r["label"]][1] += r["base"]
    errors = [abs(w * n_days / total - 1) for w in by_day.values()] + [abs(w / base - 1) for w, base in by_label.values()]
    if not max(errors) <= TOLERANCE:
        raise ArithmeticError(f"calibrated totals are off by up to {max(errors):.1e}")


#: Ages at which the share of people who work changes most.
AGES = (18, 23, 30, 55, 62, 66, 70, 75)


def imputed_status(survey: DataFrame, held_out: int = 5) -> DataFrame:
    """Estimate who works, for respondents without a labour force status and for a held-out share of the others.

    A logistic model learns from the minutes of every activity, age, sex, and children of
    respondents with a known status (``telfs`` 1 to 5) whose tucaseid isn't divisible by
    ``held_out``. Missing cells count as 0. Without anyone to learn from, every estimate is 0.5.
    Returns ``tucaseid, status, predicted, p_working`` with the known status or null.
    """
    minutes = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in activity_columns(survey.columns)]
    age, day = F.coalesce(F.col("teage"), F.lit(0)), F.coalesce(F.col("tudiaryday"), F.lit(0))
    work = reduce(lambda a, b: a + b, [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in activity_columns(survey.columns) if c.startswith("t05")], F.lit(0.0))
    features = [F.log1p(F.greatest(m, F.lit(0.0))) for m in minutes] + [(age >= a).cast("double") for a in AGES] + [
        (F.coalesce(F.col("tesex"), F.lit(0)) == 1).cast("double"), F.coalesce(F.col("trchildnum"), F.lit(0)).cast("double"),
        (work > 0).cast("double"), day.isin(1, 7).cast("double"), (day.isin(1, 7) & (work > 0)).cast("double")]
    names = [f"feature_{i}" for i in range(len(features))]
    status = F.when(F.col("telfs").isin(1, 2), "working").when(F.col("telfs").isin(3, 4, 5), "not working")
    rows = survey.dropDuplicates(["tucaseid"]).select("tucaseid", status.alias("status"), *[f.alias(n) for f, n in zip(features, names, strict=True)])
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("tucaseid", "status", "features")
    held = F.coalesce(F.col("tucaseid") % held_out == 0, F.lit(False))
    known = vectors.where(F.col("status").isNotNull() & ~held).withColumn("label", (F.col("status") == "working").cast("double"))
    asked = vectors.where(F.col("status").isNull() | held)
    if known.isEmpty():
        scored = asked.withColumn("p_working", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=0.01, maxIter=100, tol=1e-9).fit(known)
        # rounded, as sums of doubles differ in their last digits between runs
        scored = model.transform(asked).withColumn("p_working", F.round(vector_to_array("probability")[1], 6))
    return scored.select("tucaseid", "status", F.when(F.col("p_working") >= 0.5, "working").otherwise("not working").alias("predicted"), "p_working")
