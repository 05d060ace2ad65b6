"""Warehouse loads: full loads behind key checks, and type 1 upserts.

Tables live as versioned Parquet folders under a warehouse root. A load writes
new versions of every table, checks them, and only then commits them as the
current set (and re-registers catalog tables over them), so a failed check or
an interrupted run leaves the warehouse as it was.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.quality import check_foreign_keys, check_primary_keys
from ledgerwatch.plans.star_job import conform
from ledgerwatch.schemas import STAR_TABLES
from ledgerwatch.sources.scratch import dealt_out
from ledgerwatch.sources.versioned import commit, new_version, table_path, write_version


class KeyViolationError(RuntimeError):
    """Raised when incoming rows break a primary or foreign key."""


def validate_incoming_keys(incoming: DataFrame, key: str, size: int = 0) -> None:
    """Fail when an incoming key is null or repeated.

    ``size`` is the number of rows, if known. Many rows are dealt out before they are counted: hardly any
    key repeats, so a count within the files' parts would hold all their keys and save nothing."""
    bad = dealt_out(incoming.select(key), key, size).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col(key).isNull() | (F.col("_n") > 1)
    )
    if not bad.isEmpty():
        raise KeyViolationError(f"incoming {key} values are null or repeated")


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: str, size: int = 0) -> DataFrame:
    """Type 1 upsert: every incoming row, plus existing rows whose key is not
    incoming. Incoming values win, nulls included; applying it twice changes
    nothing. ``size`` is the number of rows, if known; more rows are compared in more parts."""
    known = dealt_out(incoming.select(key), key, size)
    survivors = dealt_out(existing, key, size).join(known, on=key, how="left_anti")
    return survivors.unionByName(incoming.select(*existing.columns))


def upsert(existing: DataFrame, incoming: DataFrame, key: str, validate: bool = True) -> DataFrame:
    """:func:`upsert_by_key` after rejecting null or repeated incoming keys."""
    size = existing.count() + incoming.count()
    if validate:
        validate_incoming_keys(incoming, key, size)
    return upsert_by_key(existing, incoming, key, size)


def create_warehouse(spark: SparkSession, database: str, location: str) -> None:
    """Create the warehouse database at ``location`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def register_tables(spark: SparkSession, database: str, root: str, versions: Mapping[str, str]) -> None:
    """Drop (fact first) and recreate the typed catalog tables over ``versions``.

    Tables are external: dropping one never deletes its data.
    """
    for name in reversed(list(STAR_TABLES)):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    for name, (ddl, _) in STAR_TABLES.items():
        path = table_path(root, name, versions[name])
        spark.sql(f"CREATE TABLE {database}.{name} ({ddl}) USING parquet LOCATION '{path}'")


def load_warehouse_full(
    spark: SparkSession,
    star: Mapping[str, DataFrame],
    root: str,
    database: str = "fraud_warehouse",
) -> DataFrame:
    """Full load of the six star tables, dimensions before fact.

    Values are coerced to the declared types by column name. The written
    versions must pass the primary- and foreign-key checks before they are
    committed and registered; otherwise nothing is published and the load
    fails. Returns ``table_name, row_count``.
    """
    version = new_version()
    for name, (ddl, _) in STAR_TABLES.items():
        write_version(conform(star[name], ddl), root, name, version)
    written = {name: spark.read.parquet(table_path(root, name, version)) for name in STAR_TABLES}
    report = check_primary_keys(written).unionByName(check_foreign_keys(written))
    failed = [r["check"] for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise KeyViolationError(f"load stopped, key checks failed: {', '.join(failed)}")
    commit(spark, root, {name: version for name in STAR_TABLES}, tag="full")
    create_warehouse(spark, database, f"{root.rstrip('/')}/_catalog")
    register_tables(spark, database, root, {name: version for name in STAR_TABLES})
    frames = [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in STAR_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
