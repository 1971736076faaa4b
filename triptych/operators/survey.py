"""Activity-time survey: activity classes, demographic labels and daily hours per group.

The survey is wide: one row per respondent-day with one minutes column per activity
code (``t`` + six digits). Activity classes are prefix rules over column names, so
the plan depends on the schema; they are resolved on the driver from ``df.columns``
(metadata only) and everything else is column expressions over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from triptych.functions.constants import constant_table

CATEGORIES = ("primary_needs", "work", "other")

# Prefix rules as originally coded: a column joins every class one of
# whose prefixes it starts with (t1801 and t1803 count as primary needs and as other;
# t1805 only as other; t50 nowhere).
AS_CODED: dict[str, tuple[str, ...]] = {
    "primary_needs": ("t01", "t03", "t11", "t1801", "t1803"),
    "work": ("t05",),
    "other": ("t02", "t04", "t06", "t07", "t08", "t09", "t10",
              "t12", "t13", "t14", "t15", "t16", "t18"),
}

# The documented, disjoint rules: the longest matching prefix decides the one class.
DISJOINT: dict[str, tuple[str, ...]] = {
    "primary_needs": ("t01", "t03", "t11", "t1801", "t1803"),
    "work": ("t05", "t1805"),
    "other": ("t02", "t04", "t06", "t07", "t08", "t09", "t10",
              "t12", "t13", "t14", "t15", "t16", "t18"),
}

RULES = {"as_coded": AS_CODED, "disjoint": DISJOINT}


def _rules(rules: str | dict[str, Sequence[str]]) -> tuple[dict[str, Sequence[str]], bool]:
    if isinstance(rules, str):
        return RULES[rules], rules == "disjoint"
    return rules, False


def activity_columns(columns: Sequence[str]) -> list[str]:
    """Column names of the form ``t`` followed by six digits."""
    return [c for c in columns if len(c) == 7 and c[0] == "t" and c[1:].isdigit()]


def classified_columns(columns: Sequence[str], rules: str | dict[str, Sequence[str]] = "as_coded",
                       disjoint: bool | None = None) -> dict[str, list[str]]:
    """Columns of each class, in column order, by case-sensitive prefix match.

    With ``disjoint`` a column goes only to the class of its longest matching prefix;
    otherwise to every class with a matching prefix.
    """
    table, is_disjoint = _rules(rules)
    if disjoint is not None:
        is_disjoint = disjoint
    out: dict[str, list[str]] = {c: [] for c in table}
    for col in columns:
        hits = [(len(p), cat) for cat, prefixes in table.items() for p in prefixes if col.startswith(p)]
        if not hits:
            continue
        if is_disjoint:
            out[max(hits)[1]].append(col)
        else:
            for cat in table:
                if any(h[1] == cat for h in hits):
                    out[cat].append(col)
    return out


def classify_activities(survey: DataFrame, rules: str | dict[str, Sequence[str]] = "as_coded") -> DataFrame:
    """(activity, category) for every column of ``survey`` in a class."""
    classes = classified_columns(survey.columns, rules)
    rows = [(col, cat) for cat, cols in classes.items() for col in cols]
    return constant_table(survey.sparkSession, rows, [("activity", "string"), ("category", "string")])


def minutes_type(survey: DataFrame, whole: str = "BIGINT") -> str:
    """``whole`` if all activity columns hold whole minutes, else DOUBLE, so that fractions count."""
    types = {f.dataType.typeName() for f in survey.schema if f.name in activity_columns(survey.columns)}
    return whole if types <= {"byte", "short", "integer", "long"} else "DOUBLE"


def activity_minutes_long(survey: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """One row per respondent row and activity with minutes above 0 (an unpivot; no shuffle)."""
    acts, kind = activity_columns(survey.columns), minutes_type(survey, "INT")
    return (survey.selectExpr(_quoted(id_col), *[f"CAST({_quoted(c)} AS {kind}) AS {_quoted(c)}" for c in acts])
            .unpivot([id_col], acts, "activity", "minutes")
            .where(F.col("minutes") > 0))


def activity_minutes_by_category(survey: DataFrame, rules: str | dict[str, Sequence[str]] = "as_coded",
                                 id_col: str = "tucaseid") -> DataFrame:
    """Long minutes joined to the (activity, category) pairs of the rules (a broadcast of a
    table with one row per survey column)."""
    pairs = classify_activities(survey, rules)
    return activity_minutes_long(survey, id_col).join(F.broadcast(pairs), "activity")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sum_sql(terms: Sequence[str]) -> str:
    """Balanced SQL sum, so a class of many columns nests log2(n) levels, not n."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})"


def class_hours(cols: Sequence[str], kind: str = "BIGINT") -> Column:
    """Sum of the class's minutes, added as ``kind``, divided by 60; null if any is null; 0.0 for no columns.

    Written as one SQL expression, so a class of ninety columns costs one call to build.
    """
    if not cols:
        return F.lit(0.0)
    return F.expr(f"{_sum_sql([f'CAST({_quoted(c)} AS {kind})' for c in cols])} / CAST(60 AS DOUBLE)")


def category_hours(survey: DataFrame, rules: str | dict[str, Sequence[str]] = "as_coded",
                   id_col: str = "tucaseid") -> DataFrame:
    """Per respondent row: hours of primary needs, work and other."""
    classes = classified_columns(survey.columns, rules)
    return survey.select(id_col, *[class_hours(classes[c], minutes_type(survey)).alias(c) for c in CATEGORIES])


def demographic_label_columns() -> dict[str, Column]:
    """working/not working, male/female, young/active/elder; nulls and out-of-range codes take the last label."""
    telfs, tesex, teage = F.col("telfs"), F.col("tesex"), F.col("teage")
    return {
        "working": F.when((telfs >= 1) & (telfs < 3), "working").otherwise("not working"),
        "sex": F.when(tesex == 1, "male").otherwise("female"),
        "age": F.when(teage.between(15, 22), "young").when(teage.between(23, 55), "active").otherwise("elder"),
    }


def demographic_labels(survey: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """Per respondent row: the three demographic labels."""
    labels = demographic_label_columns()
    return survey.select(id_col, *[v.alias(k) for k, v in labels.items()])


def labor_force_filter(survey: DataFrame) -> DataFrame:
    """Rows with telfs at most 4 (null dropped; zero and negative codes kept)."""
    return survey.where(F.col("telfs") <= 4)


def survey_summary(survey: DataFrame, rules: str | dict[str, Sequence[str]] = "as_coded",
                   id_col: str | None = "tucaseid") -> DataFrame:
    """Per labour-force respondent row: labels and hours per class (a filter over a projection)."""
    classes = classified_columns(survey.columns, rules)
    labels = demographic_label_columns()
    keep = [id_col] if id_col else []
    return (labor_force_filter(survey)
            .select(*keep, *[v.alias(k) for k, v in labels.items()],
                    *[class_hours(classes[c], minutes_type(survey)).alias(c) for c in CATEGORIES]))


def survey_summary_typed(summary: DataFrame) -> DataFrame:
    """The summary bound to the six-field record (three labels, three doubles); null hours become 0.0."""
    keep = [c for c in summary.columns if c not in ("working", "sex", "age", *CATEGORIES)]
    record = StructType([StructField(n, StringType(), False) for n in ("working", "sex", "age")]
                        + [StructField(n, DoubleType(), False) for n in CATEGORIES])
    filled = summary.select(*keep, "working", "sex", "age",
                            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in CATEGORIES])
    return filled.select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in record.fields])


#: Minutes are added up in whole parts of this size, so that averages are exact.
PARTS_OF_A_MINUTE = 1000


def parts_sql(column: str) -> str:
    """SQL for an hours column as a whole number of parts of a minute."""
    return f"CAST(ROUND({column} * {60 * PARTS_OF_A_MINUTE}) AS BIGINT)"


def half_up_sql(total: str, n: str, integer_div: str = "DIV") -> str:
    """SQL for ``total`` parts of a minute over ``n`` rows as hours, rounded half up to one decimal; null for no rows.

    ``integer_div`` is the dialect's truncating integer division operator.
    """
    hour = 60 * PARTS_OF_A_MINUTE
    return f"CAST(SIGN({total}) * ((20 * ABS({total}) + {hour} * {n}) {integer_div} NULLIF({2 * hour} * {n}, 0)) / 10.0 AS DOUBLE)"


def rounded_average_hours(column: str) -> Column:
    """Average of an hours column rounded half up to one decimal, computed exactly.

    The totals are turned back into minutes and summed as integers; the half-up rounding
    of the average is then done in integer arithmetic. Averaging the doubles instead can
    land just below a tie such as 6.65 and round the wrong way. Null when no total is
    present.
    """
    return F.expr(rounded_average_sql(f"`{column}`"))


def rounded_average_sql(column: str, integer_div: str = "DIV") -> str:
    """SQL text of :func:`rounded_average_hours` for ``column``."""
    return half_up_sql(f"SUM({parts_sql(column)})", f"COUNT({column})", integer_div)


def _grouped(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summary.groupBy(*keys).agg(*[rounded_average_hours(c).alias(c) for c in CATEGORIES])


def survey_grouped(summary: DataFrame) -> DataFrame:
    """Average hours per (working, sex, age), one decimal, half up; working asc, sex and age desc."""
    return _grouped(summary, ["working", "sex", "age"]).orderBy("working", F.desc("sex"), F.desc("age"))


GROUPED_SQL_TEMPLATE = f"""
SELECT working, sex, age,
       {rounded_average_sql("primary_needs")} AS primary_needs,
       {rounded_average_sql("work")} AS work,
       {rounded_average_sql("other")} AS other
FROM {{view}}
GROUP BY working, sex, age
ORDER BY working DESC, sex DESC, age DESC
"""


def survey_grouped_sql_query(view_name: str) -> str:
    """The grouped aggregate as SQL text over a named view of the summary."""
    return GROUPED_SQL_TEMPLATE.format(view=view_name)


def survey_grouped_sql(summary: DataFrame, view_name: str = "survey_summary") -> DataFrame:
    """The grouped aggregate run as SQL over ``summary`` registered as a temporary view."""
    summary.createOrReplaceTempView(view_name)
    return summary.sparkSession.sql(survey_grouped_sql_query(view_name))


def survey_grouped_typed(typed: DataFrame) -> DataFrame:
    """The grouped aggregate over typed records (null hours already 0.0); all keys ascending."""
    return _grouped(typed, ["working", "sex", "age"]).orderBy("working", "sex", "age")


def survey_grouped_by_year(summary: DataFrame) -> DataFrame:
    """Average hours per (tuyear, working, sex, age)."""
    return _grouped(summary, ["tuyear", "working", "sex", "age"])


def survey_cube(summary: DataFrame) -> DataFrame:
    """Row counts and average hours at every level of the three labels; a label that a level leaves out is 'all'.

    The rows are added up once, by all three labels; the other levels add up those few sums.
    """
    labels = ("working", "sex", "age")
    parts = summary.select(*labels, *[F.expr(parts_sql(c)).alias(c) for c in CATEGORIES])
    groups = parts.groupBy(*labels).agg(F.count("*").alias("n_rows"), *[f(c).alias(f"{name}_{c}") for c in CATEGORIES for name, f in (("sum", F.sum), ("n", F.count))])
    levels = groups.cube(*labels).agg(
        F.sum("n_rows").alias("n_rows"), *[F.when(F.grouping(c) == 1, "all").otherwise(F.col(c)).alias(f"{c}_label") for c in labels],
        *[F.expr(half_up_sql(f"SUM(sum_{c})", f"SUM(n_{c})")).alias(c) for c in CATEGORIES])
    # without rows, the level of no labels would still have one
    return levels.where("n_rows > 0").select(*[F.col(f"{c}_label").alias(c) for c in labels], "n_rows", *CATEGORIES)


def survey_day_check(survey: DataFrame, id_col: str = "tucaseid", day_minutes: int = 1440) -> DataFrame:
    """Respondents whose activity minutes have null cells or do not add up to a full day.

    Rows sharing an id are exact copies, so the check runs per row and only failing
    rows are de-duplicated (shuffled).
    """
    acts = activity_columns(survey.columns)
    total = F.expr(_sum_sql([f"COALESCE(CAST({_quoted(c)} AS {minutes_type(survey)}), 0)" for c in acts]))
    nulls = F.expr(_sum_sql([f"CAST({_quoted(c)} IS NULL AS INT)" for c in acts]))
    return (survey.select(id_col, total.alias("total_minutes"), nulls.alias("null_cells"))
            .where((F.col("null_cells") > 0) | (F.col("total_minutes") != day_minutes))
            .dropDuplicates([id_col]))


def survey_hours_median_approx(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count and approximate medians (relative rank error 1/accuracy)."""
    return (summary.groupBy("working", "sex", "age")
            .agg(F.count("*").alias("n"),
                 *[F.percentile_approx(c, 0.5, accuracy).alias(f"{c}_median") for c in CATEGORIES]))


def survey_weighted_grouped(summary: DataFrame, weight: str = "tufnwgtp") -> DataFrame:
    """Average hours per (working, sex, age) weighted by the respondent weight.

    Each class's average is sum(weight x hours) / sum(weight) over the rows whose total
    is present, rounded half up to one decimal; ``weight`` is the summed weight of the
    group's rows. Survey weights make the averages represent the population rather than
    the sample.
    """
    w = F.col(weight)
    aggs = []
    for c in CATEGORIES:
        present = F.col(c).isNotNull()
        aggs.append(F.round(F.sum(F.when(present, w * F.col(c))) / F.sum(F.when(present, w)), 1).alias(c))
    return (summary.groupBy("working", "sex", "age").agg(*aggs, F.sum(w).alias("weight"))
            .orderBy("working", F.desc("sex"), F.desc("age")))


def survey_top_activities(survey: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` activity codes with the most mean daily minutes in each demographic group.

    Labour-force rows are labelled and unpivoted to (group, activity, minutes), a narrow
    expansion; the means aggregate partially, so at most groups x activity codes rows
    are shuffled, and the per-group top ``n`` (ties by code) is a window group limit.
    A mean is over the group's non-null cells of that code. A top-k report.
    """
    acts, kind = activity_columns(survey.columns), minutes_type(survey, "INT")
    labels = demographic_label_columns()
    kept = (labor_force_filter(survey)
            .select(*[v.alias(k) for k, v in labels.items()], *[F.col(c) for c in acts])
            .selectExpr("working", "sex", "age", *[f"CAST({_quoted(c)} AS {kind}) AS {_quoted(c)}" for c in acts]))
    means = (kept.unpivot(["working", "sex", "age"], acts, "activity", "minutes")
             .groupBy("working", "sex", "age", "activity").agg(F.avg("minutes").alias("mean_minutes")))
    w = Window.partitionBy("working", "sex", "age").orderBy(F.desc_nulls_last("mean_minutes"), "activity")
    return (means.select("working", "sex", "age", F.row_number().over(w).cast("int").alias("rank"),
                         "activity", "mean_minutes")
            .where(F.col("rank") <= n))
