"""Table-level survey queries over ``activity_survey``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.operators import survey as ops
from triptych.operators import survey_models, survey_patterns
from triptych.sources import survey_csv
from triptych.sources.storage import fresh_path, read_table


def _survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_survey")


def read_survey_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types inferred from the survey written as headed CSV."""
    path = survey_csv.write_survey_csv(_survey(spark, tables_dir), fresh_path(spark, "survey-csv"))
    return survey_csv.column_types(survey_csv.read_survey_csv(spark, path))


def coerce_survey_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey with its first column as text and every other column as a double."""
    return survey_csv.coerce_survey_rows(_survey(spark, tables_dir))


def activity_minutes_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per respondent row and reported activity."""
    return ops.activity_minutes_long(_survey(spark, tables_dir))


def classify_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey columns by class, as coded."""
    return ops.classify_activities(_survey(spark, tables_dir), "as_coded")


def classify_activities_disjoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey columns by class, disjoint rules."""
    return ops.classify_activities(_survey(spark, tables_dir), "disjoint")


def demographic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels per respondent row."""
    return ops.demographic_labels(_survey(spark, tables_dir))


def labor_force_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondent rows with telfs at most 4."""
    return ops.labor_force_filter(_survey(spark, tables_dir)).select("tucaseid", "telfs")


def category_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per class per respondent row."""
    return ops.category_hours(_survey(spark, tables_dir))


def survey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and hours per labour-force respondent row."""
    return ops.survey_summary(_survey(spark, tables_dir))


def survey_summary_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary as typed records, null hours as 0.0."""
    return ops.survey_summary_typed(ops.survey_summary(_survey(spark, tables_dir)))


def survey_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average hours per demographic group."""
    return ops.survey_grouped(ops.survey_summary(_survey(spark, tables_dir), id_col=None))


def survey_grouped_disjoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average hours per demographic group, disjoint classes."""
    return ops.survey_grouped(ops.survey_summary(_survey(spark, tables_dir), "disjoint", id_col=None))


def survey_grouped_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average hours per demographic group, as SQL over a view."""
    return ops.survey_grouped_sql(ops.survey_summary(_survey(spark, tables_dir), id_col=None))


def survey_grouped_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average hours per demographic group over typed records."""
    summary = ops.survey_summary(_survey(spark, tables_dir), id_col=None)
    return ops.survey_grouped_typed(ops.survey_summary_typed(summary))


def survey_grouped_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average hours per year and demographic group."""
    s = _survey(spark, tables_dir)
    return ops.survey_grouped_by_year(ops.survey_summary(s, id_col="tuyear"))


def survey_weighted_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average hours per demographic group weighted by the respondent weight."""
    return ops.survey_weighted_grouped(ops.survey_summary(_survey(spark, tables_dir), id_col="tufnwgtp"))


def survey_top_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five activities with the most mean daily minutes per demographic group."""
    return ops.survey_top_activities(_survey(spark, tables_dir), 5)


def survey_day_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents whose diary does not account for 1440 minutes."""
    return ops.survey_day_check(_survey(spark, tables_dir))


def survey_hours_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median hours per class and demographic group."""
    return ops.survey_hours_median_approx(ops.survey_summary(_survey(spark, tables_dir), id_col=None))


def survey_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average hours at every level of the three demographic labels."""
    return ops.survey_cube(ops.survey_summary(_survey(spark, tables_dir), id_col=None))


def survey_grouped_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average hours per demographic group and class, with intervals by resampling."""
    return survey_patterns.survey_grouped_intervals(ops.survey_summary(_survey(spark, tables_dir), id_col=None))


def activity_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of activities that at least 40% of respondents combine in one day."""
    return survey_patterns.activity_itemsets(_survey(spark, tables_dir))


def survey_weight_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondent weights by which every day of the week counts the same and groups keep their population."""
    return survey_models.calibrated_weights(_survey(spark, tables_dir))


def survey_status_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who works, estimated from the diaries, for respondents without a status and a held-out fifth of the others."""
    return survey_models.imputed_status(_survey(spark, tables_dir))


# SQL stating the expected result of each query above. It classifies columns by prefix from the table's
# column list, unpivots the minutes and sums them per row and class; a class total is
# null when fewer of its cells are present than it has columns.


def _prefix_test(prefixes: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"starts_with(activity, '{p}')" for p in prefixes) + ")"


_COLUMNS = ("cols AS (SELECT column_name AS activity FROM information_schema.columns "
            "WHERE table_name = 'activity_survey')")

CLASSIFY_ACTIVITIES_SQL = f"""
WITH {_COLUMNS}
SELECT activity, 'primary_needs' AS category FROM cols WHERE {_prefix_test(ops.AS_CODED['primary_needs'])}
UNION ALL SELECT activity, 'work' FROM cols WHERE {_prefix_test(ops.AS_CODED['work'])}
UNION ALL SELECT activity, 'other' FROM cols WHERE {_prefix_test(ops.AS_CODED['other'])}
"""

CLASSIFY_ACTIVITIES_DISJOINT_SQL = f"""
WITH {_COLUMNS}
SELECT activity, category FROM (
  SELECT activity, CASE
    WHEN {_prefix_test(('t1801', 't1803'))} THEN 'primary_needs'
    WHEN {_prefix_test(('t1805',))} THEN 'work'
    WHEN {_prefix_test(('t18',))} THEN 'other'
    WHEN {_prefix_test(('t01', 't03', 't11'))} THEN 'primary_needs'
    WHEN {_prefix_test(('t05',))} THEN 'work'
    WHEN {_prefix_test(tuple(p for p in ops.DISJOINT['other'] if p != 't18'))} THEN 'other'
  END AS category FROM cols) WHERE category IS NOT NULL
"""


def _summary_sql(classes_sql: str, extra: str = "") -> str:
    return f"""
classes AS ({classes_sql}),
rows AS (SELECT row_number() OVER () AS rid, * FROM activity_survey),
cells AS (UNPIVOT rows ON COLUMNS('^t[0-9]{{6}}$') INTO NAME activity VALUE minutes),
per_class AS (SELECT c.rid, k.category, sum(c.minutes) AS m, count(*) AS present
              FROM cells c JOIN classes k USING (activity) GROUP BY c.rid, k.category),
widths AS (SELECT category, count(*) AS width FROM classes GROUP BY category),
hours AS (SELECT r.rid,
  CASE WHEN (SELECT width FROM widths WHERE category = 'primary_needs') IS NULL THEN 0.0
       WHEN p.present = (SELECT width FROM widths WHERE category = 'primary_needs') THEN p.m / 60.0 END AS primary_needs,
  CASE WHEN (SELECT width FROM widths WHERE category = 'work') IS NULL THEN 0.0
       WHEN w.present = (SELECT width FROM widths WHERE category = 'work') THEN w.m / 60.0 END AS work,
  CASE WHEN (SELECT width FROM widths WHERE category = 'other') IS NULL THEN 0.0
       WHEN o.present = (SELECT width FROM widths WHERE category = 'other') THEN o.m / 60.0 END AS other
  FROM rows r
  LEFT JOIN per_class p ON p.rid = r.rid AND p.category = 'primary_needs'
  LEFT JOIN per_class w ON w.rid = r.rid AND w.category = 'work'
  LEFT JOIN per_class o ON o.rid = r.rid AND o.category = 'other'),
labelled AS (SELECT r.rid, r.tucaseid, r.tuyear, r.telfs,
  CASE WHEN r.telfs >= 1 AND r.telfs < 3 THEN 'working' ELSE 'not working' END AS working,
  CASE WHEN r.tesex = 1 THEN 'male' ELSE 'female' END AS sex,
  CASE WHEN r.teage BETWEEN 15 AND 22 THEN 'young' WHEN r.teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
  h.primary_needs, h.work, h.other
  FROM rows r JOIN hours h USING (rid)),
summary AS (SELECT * FROM labelled WHERE telfs <= 4){extra}"""


_AS_CODED_SUMMARY = _summary_sql(CLASSIFY_ACTIVITIES_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + ")")
_DISJOINT_SUMMARY = _summary_sql(CLASSIFY_ACTIVITIES_DISJOINT_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + ")")

CATEGORY_HOURS_SQL = f"WITH {_AS_CODED_SUMMARY} SELECT tucaseid, primary_needs, work, other FROM labelled"

DEMOGRAPHIC_LABELS_SQL = f"WITH {_AS_CODED_SUMMARY} SELECT tucaseid, working, sex, age FROM labelled"

LABOR_FORCE_FILTER_SQL = "SELECT tucaseid, telfs FROM activity_survey WHERE telfs <= 4"

SURVEY_SUMMARY_SQL = (f"WITH {_AS_CODED_SUMMARY} "
                      "SELECT tucaseid, working, sex, age, primary_needs, work, other FROM summary")

SURVEY_SUMMARY_TYPED_SQL = (f"WITH {_AS_CODED_SUMMARY} SELECT tucaseid, working, sex, age, "
                            "coalesce(primary_needs, 0.0) AS primary_needs, coalesce(work, 0.0) AS work, "
                            "coalesce(other, 0.0) AS other FROM summary")

_AVERAGES = ", ".join(f"{ops.rounded_average_sql(c, '//')} AS {c}" for c in ops.CATEGORIES)

SURVEY_GROUPED_SQL = (f"WITH {_AS_CODED_SUMMARY} SELECT working, sex, age, {_AVERAGES} FROM summary "
                      "GROUP BY working, sex, age ORDER BY working, sex DESC, age DESC")

SURVEY_GROUPED_DISJOINT_SQL = (f"WITH {_DISJOINT_SUMMARY} SELECT working, sex, age, {_AVERAGES} FROM summary "
                               "GROUP BY working, sex, age ORDER BY working, sex DESC, age DESC")

SURVEY_GROUPED_SQL_SQL = (f"WITH {_AS_CODED_SUMMARY} SELECT working, sex, age, {_AVERAGES} FROM summary "
                          "GROUP BY working, sex, age ORDER BY working DESC, sex DESC, age DESC")

SURVEY_GROUPED_TYPED_SQL = (
    f"WITH {_AS_CODED_SUMMARY} SELECT working, sex, age, "
    + ", ".join(f"{ops.rounded_average_sql(f'coalesce({c}, 0.0)', '//')} AS {c}" for c in ops.CATEGORIES)
    + " FROM summary GROUP BY working, sex, age ORDER BY working, sex, age")

SURVEY_GROUPED_BY_YEAR_SQL = (f"WITH {_AS_CODED_SUMMARY} SELECT tuyear, working, sex, age, {_AVERAGES} "
                              "FROM summary GROUP BY tuyear, working, sex, age")

SURVEY_JOB_SQL = SURVEY_GROUPED_SQL

_LABELS = ("working", "sex", "age")
SURVEY_CUBE_SQL = (f"WITH {_AS_CODED_SUMMARY} SELECT "
                   + ", ".join(f"CASE WHEN grouping({c}) = 1 THEN 'all' ELSE {c} END AS {c}" for c in _LABELS)
                   + ", count(*) AS n_rows, " + _AVERAGES.replace("(primary_needs", "(summary.primary_needs").replace("(work", "(summary.work").replace("(other", "(summary.other")
                   + " FROM summary GROUP BY CUBE (summary.working, summary.sex, summary.age) HAVING count(*) > 0")

# respondents of each set, by growing sets one activity at a time in order of names
ACTIVITY_ITEMSETS_SQL = """
WITH RECURSIVE people AS (SELECT * FROM activity_survey QUALIFY row_number() OVER (PARTITION BY tucaseid) = 1),
cells AS (UNPIVOT people ON COLUMNS('^t[0-9]{6}$') INTO NAME activity VALUE minutes),
least AS (SELECT 0.4 * count(*) AS n FROM people),
done AS (SELECT activity, list(tucaseid ORDER BY tucaseid) AS ids FROM cells WHERE minutes > 0 GROUP BY activity HAVING count(*) >= (SELECT n FROM least)),
sets AS (SELECT activity AS activities, activity AS last, 1 AS n_activities, ids FROM done
         UNION ALL
         SELECT s.activities || ',' || d.activity, d.activity, s.n_activities + 1, list_intersect(s.ids, d.ids)
         FROM sets s JOIN done d ON d.activity > s.last WHERE len(list_intersect(s.ids, d.ids)) >= (SELECT n FROM least))
SELECT activities, CAST(n_activities AS INTEGER) AS n_activities, len(ids) AS n_respondents FROM sets
"""

ACTIVITY_MINUTES_LONG_SQL = """
SELECT tucaseid, activity, CAST(minutes AS INTEGER) AS minutes
FROM (UNPIVOT activity_survey ON COLUMNS('^t[0-9]{6}$') INTO NAME activity VALUE minutes) WHERE minutes > 0
"""

SURVEY_DAY_CHECK_SQL = """
WITH rows AS (SELECT row_number() OVER () AS rid, * FROM activity_survey),
width AS (SELECT count(*) AS k FROM information_schema.columns
          WHERE table_name = 'activity_survey' AND regexp_full_match(column_name, 't[0-9]{6}')),
cells AS (UNPIVOT rows ON COLUMNS('^t[0-9]{6}$') INTO NAME activity VALUE minutes),
per_row AS (SELECT r.rid, r.tucaseid, coalesce(sum(c.minutes), 0) AS total, count(c.minutes) AS present
            FROM rows r LEFT JOIN cells c USING (rid) GROUP BY r.rid, r.tucaseid)
SELECT DISTINCT tucaseid, CAST(total AS BIGINT) AS total_minutes, CAST((SELECT k FROM width) - present AS INTEGER) AS null_cells
FROM per_row WHERE present < (SELECT k FROM width) OR total <> 1440
"""

READ_SURVEY_CSV_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      ELSE lower(data_type) END AS type
FROM information_schema.columns WHERE table_name = 'activity_survey'
"""

SURVEY_WEIGHTED_GROUPED_SQL = f"""
WITH {_AS_CODED_SUMMARY.replace("SELECT r.rid, r.tucaseid, r.tuyear, r.telfs,", "SELECT r.rid, r.tucaseid, r.tuyear, r.telfs, r.tufnwgtp,")}
SELECT working, sex, age,
       round(sum(tufnwgtp * primary_needs) / sum(CASE WHEN primary_needs IS NOT NULL THEN tufnwgtp END), 1) AS primary_needs,
       round(sum(tufnwgtp * work) / sum(CASE WHEN work IS NOT NULL THEN tufnwgtp END), 1) AS work,
       round(sum(tufnwgtp * other) / sum(CASE WHEN other IS NOT NULL THEN tufnwgtp END), 1) AS other,
       sum(tufnwgtp) AS weight
FROM summary GROUP BY working, sex, age ORDER BY working, sex DESC, age DESC
"""

COERCE_SURVEY_ROWS_SQL = """
SELECT CAST(tucaseid AS VARCHAR) AS tucaseid, CAST(COLUMNS(lambda c: c <> 'tucaseid') AS DOUBLE) FROM activity_survey
"""

SURVEY_TOP_ACTIVITIES_SQL = """
WITH kept AS (SELECT CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
                     CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
                     CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active'
                          ELSE 'elder' END AS age,
                     COLUMNS('^t[0-9]{6}$')
              FROM activity_survey WHERE telfs <= 4),
cells AS (UNPIVOT kept ON COLUMNS('^t[0-9]{6}$') INTO NAME activity VALUE minutes),
means AS (SELECT working, sex, age, activity, avg(minutes) AS mean_minutes FROM cells GROUP BY ALL)
SELECT working, sex, age,
       CAST(row_number() OVER (PARTITION BY working, sex, age ORDER BY mean_minutes DESC NULLS LAST, activity)
            AS INTEGER) AS rank, activity, mean_minutes
FROM means QUALIFY rank <= 5
"""
