"""Where jobs keep their outputs, and tables that are replaced by committing versions.

Jobs never delete a path they were given. A table that must be replaced on a rerun is
written as a new version folder next to the old ones and becomes current once its
commit record is appended; readers always see the latest committed version.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.functions.constants import constant_table


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the cluster shares between executors.

    The folder comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    Only a local-mode session without one gets a fresh temporary folder; on a cluster a
    missing setting is an error, because a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="triptych-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Version folders that this process wrote; only these may be removed again.
_written: set[str] = set()


def commit_version(df: DataFrame, root: str, partition_by: list[str] | None = None, includes: Iterable[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current.

    ``includes`` names the inputs that the version holds, see :func:`included`.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _written.add(f"{root}/version={version}")
    writer.parquet(f"{root}/version={version}")
    spark = df.sparkSession
    (constant_table(spark, [(version, "\n".join(includes))], [("version", "string"), ("includes", "string")])
     .coalesce(1).write.mode("append").json(f"{root}/_commits"))
    return version


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The JSON records at ``path``, or None if there is no such path; other errors are raised."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest committed version of the table at ``root``, or None if there is none."""
    commits = read_log(spark, f"{root}/_commits", "version string")
    if commits is None:
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of a table written by :func:`commit_version`."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_version(spark, root, version)


def read_version(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Read one version of the table at ``root``."""
    return spark.read.option("basePath", f"{root}/version={version}").parquet(f"{root}/version={version}")


def live_versions(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """For a table made of several loads: the versions that are the latest to include some input, each with those inputs."""
    commits = read_log(spark, f"{root}/_commits", "version string, includes string")
    latest: dict[str, str] = {}
    for row in [] if commits is None else commits.orderBy("version").collect():
        latest |= dict.fromkeys(row["includes"].split("\n") if row["includes"] else [], row["version"])
    live: dict[str, list[str]] = {}
    for name, version in latest.items():
        live.setdefault(version, []).append(name)
    return live


def included(spark: SparkSession, root: str) -> list[str]:
    """Names of the inputs that the current version of the table at ``root`` holds."""
    commits = read_log(spark, f"{root}/_commits", "version string, includes string")
    row = None if commits is None else commits.agg(F.max_by("includes", "version").alias("names")).first()
    return row["names"].split("\n") if row and row["names"] else []


def superseded_versions(spark: SparkSession, root: str, keep: int = 0) -> list[str]:
    """Folders of the committed versions under ``root`` that are older than the current one and the ``keep`` before it."""
    commits = read_log(spark, f"{root}/_commits", "version string")
    versions = [] if commits is None else sorted(row["version"] for row in commits.collect())
    return [f"{root}/version={version}" for version in versions[:max(0, len(versions) - 1 - keep)]]


def remove_superseded(spark: SparkSession, root: str, keep: int = 0) -> int:
    """Remove the superseded versions under ``root`` that this process wrote; return their number.

    The current version and the ``keep`` before it stay, and so do versions that other
    processes wrote: :func:`superseded_versions` lists them for whoever owns the table.
    """
    old = [path for path in superseded_versions(spark, root, keep) if path in _written]
    for name in old:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _written.discard(name)
    return len(old)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that :func:`set_aside` wrote under ``out_dir``."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/malformed_lines")


def set_aside(rejected: DataFrame, out_dir: str) -> int:
    """Write rejected rows to ``<out_dir>/malformed_lines`` (a quarantine table) and return their count.

    The count is read back from the written table, so the rejected rows are computed once.
    """
    path = f"{out_dir.rstrip('/')}/malformed_lines"
    rejected.write.mode("errorifexists").parquet(path)
    spark = rejected.sparkSession
    n = spark.read.parquet(path).count()
    (constant_table(spark, [(n,)], [("malformed_lines", "bigint")]).coalesce(1)
     .write.mode("errorifexists").json(f"{out_dir.rstrip('/')}/malformed_count"))
    return n


def split_once(parsed: DataFrame, flag: str, rejected: list[str], accepted: list[str],
               out_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Write parsed rows once, partitioned by the boolean column ``flag``, and read both sides back.

    Rows where ``flag`` is true keep only the ``rejected`` columns (the quarantine table,
    ``<out_dir>/split/<flag>=true``), the others only the ``accepted`` columns, so the
    parse runs in one pass and nothing is stored twice. Returns the accepted rows, the
    rejected rows and the number of rejected rows (also written to ``<out_dir>/malformed_count``).
    """
    spark = parsed.sparkSession
    path = f"{out_dir.rstrip('/')}/split"
    is_bad = F.col(flag)
    (parsed.select(*[F.when(is_bad, F.col(c)).alias(c) for c in rejected],
                   *[F.when(~is_bad, F.col(c)).alias(c) for c in accepted], is_bad.alias(flag))
     .write.mode("errorifexists").partitionBy(flag).parquet(path))
    schema = parsed.select(*rejected, *accepted, flag).schema
    table = spark.read.schema(schema).parquet(path)
    bad = table.where(F.col(flag)).select(*rejected)
    good = table.where(~F.col(flag)).select(*accepted)
    n = bad.count()
    (constant_table(spark, [(n,)], [("malformed_lines", "bigint")]).coalesce(1)
     .write.mode("errorifexists").json(f"{out_dir.rstrip('/')}/malformed_count"))
    return good, bad, n
