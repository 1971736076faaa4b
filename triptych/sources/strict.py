"""Strict loading: a malformed line stops the load instead of being set aside."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR = ("skip", "raise")


def well_formed_rows(parsed: DataFrame, malformed: Column, line: Column, on_error: str = "skip") -> DataFrame:
    """The rows that are not ``malformed``.

    With ``on_error='raise'`` the first malformed row met fails the query and names the
    start of its line. The check is a filter, so no column choice can drop it.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    if on_error == "skip":
        return parsed.where(~malformed)
    message = F.concat(F.lit("malformed line: "), F.coalesce(F.substring(line, 1, 200), F.lit("null")))
    return parsed.where(F.when(malformed, F.raise_error(message).cast("boolean")).otherwise(True))


def loads(rows: DataFrame) -> bool:
    """Read all of ``rows``; False if a malformed line stopped it. Other errors are raised."""
    try:
        rows.write.format("noop").mode("overwrite").save()
    except PySparkException as error:
        if "malformed line: " in str(error):
            return False
        raise
    return True
