"""Calibrated weights meet both laws or fail, and statuses are estimated from diaries."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from triptych.operators.survey import demographic_labels
from triptych.operators.survey_models import calibrated_weights, calibration_factors, imputed_status

SCHEMA = "tucaseid long, tudiaryday int, telfs int, tesex int, teage int, trchildnum int, tufnwgtp double, t050101 int, t120303 int"


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_both_laws_hold_and_weights_are_products_of_factors(spark, request, folder):
    survey = spark.read.parquet(f"{request.getfixturevalue(folder)}/activity_survey.parquet")
    days = survey.select("tucaseid", "tudiaryday").distinct()
    rows = calibrated_weights(survey).join(days, "tucaseid").join(demographic_labels(survey).distinct(), "tucaseid").toPandas()
    assert len(rows) == survey.where("tufnwgtp > 0").select("tucaseid").distinct().count()
    by_day = rows.groupby("tudiaryday").weight.sum()
    assert np.allclose(by_day, rows.base_weight.sum() / len(by_day), rtol=1e-9)
    groups = rows.groupby(["working", "sex", "age"])
    assert np.allclose(groups.weight.sum(), groups.base_weight.sum(), rtol=1e-9)
    rows["factor"] = np.log(rows.weight / rows.base_weight)
    table = rows.pivot_table(index="tudiaryday", columns=["working", "sex", "age"], values="factor").to_numpy()
    for a, b in itertools.combinations(range(table.shape[1]), 2):
        ratio = table[:, a] - table[:, b]
        assert np.nanmax(ratio) - np.nanmin(ratio) < 1e-8 if (~np.isnan(ratio)).any() else True


def test_factors_exist_only_where_days_can_weigh_the_same():
    cells = np.array([[1.0, 2.0, 0.0], [0.0, 3.0, 5.0]])
    weighted = cells * np.outer(*calibration_factors(cells))
    assert np.allclose(weighted.sum(1), 5.5) and np.allclose(weighted.sum(0), [1, 5, 5]) and (weighted[cells > 0] > 0).all()
    with pytest.raises(ValueError):  # the the first day would need more than the only group that it meets
        calibration_factors(np.array([[1.0, 0.0], [2.0, 4.0]]))
    with pytest.raises(ValueError):  # the first day needs all of the first group, which the second day shares
        calibration_factors(np.array([[3.0, 0.0], [1.0, 4.0]]))
    blocks = calibration_factors(np.array([[5.0, 0.0], [0.0, 5.0]]))
    assert np.allclose(np.outer(*blocks)[[0, 1], [0, 1]], 1)


def test_weights_without_rows_copies_and_unweighted_respondents(spark):
    rows = [(1, 1, 1, 1, 30, 0, 2.0, 0, 0)] * 3 + [(2, 2, 1, 1, 30, 0, 6.0, 0, 0), (3, 3, 1, 1, 30, 0, 0.0, 0, 0), (4, 3, 1, 1, 30, 0, None, 0, 0), (5, 3, 1, 1, 30, 0, float("nan"), 0, 0)]
    survey = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, calibrated_weights(survey).collect())) == [(1, 2.0, pytest.approx(4.0)), (2, 6.0, pytest.approx(4.0))]
    assert calibrated_weights(survey.where("false")).count() == 0


def test_status_is_learned_from_those_who_gave_it(spark):
    # made up for the test: those with odd ids work eight hours
    rows = [(i, 2, (1 if i % 2 else 5) if i % 7 else [None, 0, 9][i % 3], 1, 40, None, 1.0, 480 * (i % 2), None if i % 11 == 0 else 300) for i in range(400)]
    survey = spark.createDataFrame(rows, SCHEMA)
    out = imputed_status(survey.union(survey))
    found = {r.tucaseid: r for r in out.collect()}
    assert out.count() == len(found) == sum(i % 7 == 0 or i % 5 == 0 for i in range(400))
    assert all(r.predicted == ("working" if i % 2 else "not working") for i, r in found.items())
    assert all((r.status is None) == (i % 7 == 0) for i, r in found.items())
    nobody = imputed_status(survey.withColumn("telfs", F.lit(None).cast("int")))
    assert {(r.predicted, r.p_working) for r in nobody.collect()} == {("working", 0.5)}
