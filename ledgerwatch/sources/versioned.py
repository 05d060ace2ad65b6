"""Versioned table sets: write a new version, then switch to it.

Each publish writes every table of a set into a fresh ``version=<id>`` folder
and then appends one commit record naming all of them. Readers follow the
latest commit, so a set of tables switches atomically, a failed run leaves
the previous version in place, and nothing is ever deleted or overwritten in
place. Version ids sort by creation time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"


def new_version() -> str:
    """A new, time-ordered version id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/version={version}"


def write_version(
    df: DataFrame,
    root: str,
    name: str,
    version: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as version ``version`` of table ``name``; returns its path."""
    path = table_path(root, name, version)
    writer = df.write.format(fmt).mode("errorifexists")
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_versions(spark: SparkSession, root: str, name: str, ddl: str, versions: Iterable[str]) -> DataFrame:
    """Several versions of table ``name`` as one table, with their ``version``."""
    found = spark.read.schema(f"{ddl}, version string").parquet(f"{root.rstrip('/')}/{name}")
    return found.where(F.col("version").isin(*versions))


def write_versions(df: DataFrame, root: str, name: str, ddl: str, versions: Iterable[str]) -> None:
    """Write the rows of ``df`` as the versions of table ``name`` that its column ``version`` tells.

    Versions without rows are written as empty tables.
    """
    spark, schema = df.sparkSession, T.StructType.fromDDL(ddl)
    rows = df.select("version", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    rows = rows.hint("rebalance", "version")  # few files per version, large versions in several
    rows.write.partitionBy("version").option("compression", "zstd").mode("append").parquet(f"{root.rstrip('/')}/{name}")
    filled = {r["version"] for r in read_versions(spark, root, name, ddl, versions).select("version").distinct().collect()}
    for version in versions:
        if version not in filled:
            write_version(spark.createDataFrame([], schema), root, name, version)


def commit(spark: SparkSession, root: str, tables: Mapping[str, str], tag: str = "") -> str:
    """Record ``{name: version}`` as the current set in one commit file."""
    commit_id = new_version()
    rows = [(commit_id, name, version, tag) for name, version in tables.items()]
    (
        spark.createDataFrame(rows, "commit_id string, name string, version string, tag string")
        .coalesce(1)
        .write.mode("append")
        .json(f"{root.rstrip('/')}/{COMMITS}")
    )
    return commit_id


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    """All commit records under ``root``, or None before the first commit."""
    path = f"{root.rstrip('/')}/{COMMITS}"
    try:
        return spark.read.schema("commit_id string, name string, version string, tag string").json(path)
    except Exception as exc:  # the folder does not exist before the first commit
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def current_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Latest committed version of every table (commit metadata only)."""
    log = commits(spark, root)
    if log is None:
        return {}
    latest = log.groupBy("name").agg(F.max_by("version", "commit_id").alias("version"))
    return {r["name"]: r["version"] for r in latest.collect()}


def last_tag(spark: SparkSession, root: str) -> str | None:
    """Tag of the most recent commit, used to resume a sequence of runs."""
    log = commits(spark, root)
    if log is None:
        return None
    row = log.agg(F.max_by("tag", "commit_id").alias("tag")).first()
    return row["tag"] if row else None


def read_current(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    """The current version of table ``name``, or None if it was never published."""
    version = current_versions(spark, root).get(name)
    if version is None:
        return None
    return spark.read.format(fmt).load(table_path(root, name, version))


def publish(
    spark: SparkSession,
    root: str,
    frames: Mapping[str, DataFrame],
    tag: str = "",
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Write all ``frames`` as new versions, commit them together and return
    DataFrames reading the published versions."""
    version = new_version()
    for name, df in frames.items():
        write_version(df, root, name, version, fmt=fmt)
    commit(spark, root, {name: version for name in frames}, tag=tag)
    return {name: spark.read.format(fmt).load(table_path(root, name, version)) for name in frames}


def latest_tagged(spark: SparkSession, root: str, name: str, tag: str) -> DataFrame | None:
    """The latest committed version of ``name`` whose commit carries ``tag``."""
    log = commits(spark, root)
    if log is None:
        return None
    rows = log.where((F.col("name") == name) & (F.col("tag") == tag)).agg(
        F.max_by("version", "commit_id").alias("version")
    ).collect()
    version = rows[0]["version"] if rows else None
    if version is None:
        return None
    return spark.read.parquet(table_path(root, name, version))
