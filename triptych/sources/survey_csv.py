"""The survey as headed CSV: write, read back with inferred types, and report the types.

Type inference reads the whole file once more before the query runs; pass an explicit
schema to :func:`read_survey_csv` to skip that pass on large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triptych.functions.constants import constant_table


def write_survey_csv(survey: DataFrame, path: str) -> str:
    """Write ``survey`` as CSV with a header row, columns in table order, nulls as empty fields."""
    (survey.write.mode("errorifexists").option("header", True).option("nullValue", "")
     .option("emptyValue", '""').csv(path))
    return path


def read_survey_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headed CSV with inferred column types (or ``schema``); empty fields are null."""
    reader = spark.read.option("header", True).option("nullValue", "")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def column_types(df: DataFrame) -> DataFrame:
    """(position, name, type) per column, positions from 1, types as Spark SQL names."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return constant_table(df.sparkSession, rows, [("position", "int"), ("name", "string"), ("type", "string")])


def coerce_survey_rows(df: DataFrame) -> DataFrame:
    """First column as a string, every other column as a double."""
    first, *rest = df.columns
    return df.select(F.col(first).cast("string").alias(first), *[F.col(c).cast("double").alias(c) for c in rest])
