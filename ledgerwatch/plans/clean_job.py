"""Cleaning job: raw exports to the cleaned flat table, written with its audit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.cleaning import clean_transactions
from ledgerwatch.sources import versioned


@dataclass
class CleanResult:
    table: DataFrame
    audit: DataFrame

    def count(self, stage: str) -> int:
        return self.audit.where(F.col("stage") == stage).first()["row_count"]

    @property
    def rows_in(self) -> int:
        return self.count("raw_rows")

    @property
    def rows_out(self) -> int:
        return self.count("clean_rows")


def clean_exports(
    spark: SparkSession, raw: DataFrame, out_root: str, tag: str = "clean", exact: bool = True
) -> CleanResult:
    """Clean every export and publish the flat table and its audit together.

    The audit holds rows in, duplicates removed and rows out. Rows out are
    observed while the table is written, so that count costs no extra pass.
    The returned table reads the written version, which cuts the lineage for
    everything built on top of it.
    """
    seen = Observation(f"clean_rows_{versioned.new_version()}")
    cleaned = clean_transactions(raw, exact=exact).observe(seen, F.count(F.lit(1)).alias("rows"))
    version = versioned.new_version()
    versioned.write_version(cleaned, out_root, "clean", version)
    rows_in, rows_out = raw.count(), seen.get["rows"]
    audit = spark.createDataFrame(
        [("raw_rows", rows_in), ("duplicates_removed", rows_in - rows_out), ("clean_rows", rows_out)],
        "stage string, row_count bigint",
    ).coalesce(1)
    versioned.write_version(audit, out_root, "clean_audit", version)
    versioned.commit(spark, out_root, {"clean": version, "clean_audit": version}, tag=tag)
    return load_clean(spark, out_root, version)


def load_clean(spark: SparkSession, out_root: str, version: str) -> CleanResult:
    return CleanResult(
        spark.read.parquet(versioned.table_path(out_root, "clean", version)),
        spark.read.parquet(versioned.table_path(out_root, "clean_audit", version)),
    )


def reuse_or_clean(spark: SparkSession, raw: DataFrame, out_root: str, tag: str) -> CleanResult:
    """The published cleaning for ``tag`` if there is one, else a new one."""
    table = versioned.latest_tagged(spark, out_root, "clean", tag)
    audit = versioned.latest_tagged(spark, out_root, "clean_audit", tag)
    if table is not None and audit is not None:
        return CleanResult(table, audit)
    return clean_exports(spark, raw, out_root, tag)
