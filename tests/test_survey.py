"""Activity classes, labels, hours and the grouped averages on a hand-made survey."""

from __future__ import annotations

import pytest

from triptych.operators import survey

COLUMNS = ["tucaseid", "telfs", "tesex", "teage", "t010101", "t180101", "t050101", "t180501", "t120303", "t500101"]


def frame(spark, rows):
    schema = ", ".join(f"{c} {'bigint' if c == 'tucaseid' else 'int'}" for c in COLUMNS)
    return spark.createDataFrame(rows, schema)


ONE = (1, 1, 1, 22, 480, 30, 420, 60, 120, 15)


@pytest.mark.parametrize("rules,expected", [("as_coded", (8.5, 7.0, 3.5)), ("disjoint", (8.5, 8.0, 2.0))])
def test_rules(spark, rules, expected):
    row = survey.survey_summary(frame(spark, [ONE]), rules).first()
    assert (row["working"], row["sex"], row["age"]) == ("working", "male", "young")
    assert (row["primary_needs"], row["work"], row["other"]) == expected


def test_classes_overlap_as_coded_and_not_when_disjoint():
    cols = ["t010101", "t180101", "t180301", "t180501", "t050101", "t500101", "telfs"]
    coded = survey.classified_columns(cols, "as_coded")
    assert coded["primary_needs"] == ["t010101", "t180101", "t180301"]
    assert coded["other"] == ["t180101", "t180301", "t180501"]
    disjoint = survey.classified_columns(cols, "disjoint")
    assert disjoint == {"primary_needs": ["t010101", "t180101", "t180301"], "work": ["t180501", "t050101"],
                        "other": []}


@pytest.mark.parametrize("age,label", [(14, "elder"), (15, "young"), (22, "young"), (23, "active"),
                                       (55, "active"), (56, "elder"), (None, "elder"), (99, "elder")])
def test_age_labels(spark, age, label):
    row = survey.demographic_labels(frame(spark, [(1, 1, 1, age, 0, 0, 0, 0, 0, 0)])).first()
    assert row["age"] == label


@pytest.mark.parametrize("telfs,kept,label", [(0, True, "not working"), (2, True, "working"),
                                              (3, True, "not working"), (4, True, "not working"),
                                              (5, False, None), (None, False, None), (-1, True, "not working")])
def test_labour_force(spark, telfs, kept, label):
    rows = survey.survey_summary(frame(spark, [(1, telfs, None, 30, 0, 0, 0, 0, 0, 0)])).collect()
    assert len(rows) == (1 if kept else 0)
    if kept:
        assert rows[0]["working"] == label and rows[0]["sex"] == "female"


def test_null_minutes_skip_in_averages_but_count_as_zero_when_typed(spark):
    rows = [(1, 1, 1, 30, 480, 0, 0, 0, 0, 0), (2, 1, 1, 30, None, 0, 0, 0, 0, 0)]
    summary = survey.survey_summary(frame(spark, rows))
    assert survey.survey_grouped(summary).first()["primary_needs"] == 8.0
    assert survey.survey_grouped_sql(summary, "summary_view").first()["primary_needs"] == 8.0
    typed = survey.survey_grouped_typed(survey.survey_summary_typed(summary)).first()
    assert typed["primary_needs"] == 4.0


def test_average_rounds_exact_ties_up(spark):
    # totals 6.6 and 6.7 hours average to exactly 6.65
    rows = [(1, 1, 1, 30, 0, 0, 0, 0, 396, 0), (2, 1, 1, 30, 0, 0, 0, 0, 402, 0)]
    assert survey.survey_grouped(survey.survey_summary(frame(spark, rows))).first()["other"] == 6.7


def test_orders(spark):
    rows = [(i, telfs, sex, age, 60, 0, 0, 0, 0, 0) for i, (telfs, sex, age) in enumerate(
        [(1, 1, 20), (1, 2, 30), (3, 1, 60), (3, 2, 20), (1, 1, 60)])]
    summary = survey.survey_summary(frame(spark, rows))

    def keys(df):
        return [(r["working"], r["sex"], r["age"]) for r in df.collect()]

    asc_desc = keys(survey.survey_grouped(summary))
    assert asc_desc == sorted(asc_desc, key=lambda k: (k[0], [-ord(c) for c in k[1]], [-ord(c) for c in k[2]]))
    assert keys(survey.survey_grouped_sql(summary, "v")) == sorted(asc_desc, reverse=True)
    assert keys(survey.survey_grouped_typed(survey.survey_summary_typed(summary))) == sorted(asc_desc)


def test_day_check_and_long_form(spark):
    rows = [(1, 1, 1, 30, 1440, 0, 0, 0, 0, 0), (2, 1, 1, 30, 1400, 0, 0, 0, 0, 0),
            (2, 1, 1, 30, 1400, 0, 0, 0, 0, 0), (3, 1, 1, 30, None, 0, 1440, 0, 0, 0)]
    df = frame(spark, rows)
    got = sorted(tuple(r) for r in survey.survey_day_check(df).collect())
    assert got == [(2, 1400, 0), (3, 1440, 1)]
    assert survey.activity_minutes_long(df).count() == 4


def test_weighted_averages(spark):
    rows = [(1, 1, 1, 30, 600, 0, 0, 0, 0, 0, 3.0), (2, 1, 1, 30, 300, 0, 0, 0, 0, 0, 1.0),
            (3, 1, 1, 30, None, 0, 0, 0, 0, 0, 5.0)]
    schema = ", ".join(f"{c} {'bigint' if c == 'tucaseid' else 'int'}" for c in COLUMNS) + ", tufnwgtp double"
    df = spark.createDataFrame(rows, schema)
    row = survey.survey_weighted_grouped(survey.survey_summary(df, id_col="tufnwgtp")).first()
    assert (row["primary_needs"], row["weight"]) == (8.8, 9.0)


def test_fractions_of_minutes_count(spark):
    halves = frame(spark, [ONE]).selectExpr("tucaseid", "telfs", "tesex", "teage", "30.5D AS t010101", "30.5D AS t110101", "0.25D AS t050101", "1439D AS t120303")
    summary = survey.survey_summary(halves)
    assert summary.select("primary_needs", "work").first() == (61 / 60, 0.25 / 60)
    assert survey.survey_grouped(summary).select("primary_needs", "work", "other").first() == (1.0, 0.0, 24.0)
    assert {r["activity"]: r["minutes"] for r in survey.activity_minutes_long(halves).collect()}["t050101"] == 0.25
    assert survey.survey_day_check(halves).first()["total_minutes"] == 1500.25
