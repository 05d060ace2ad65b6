"""The raw zone: daily exports kept as CSV text, one folder per export date.

Landing writes each export date to ``dt=<date>/landing=<id>/`` and then
records the landing in a small log; readers take the latest landing of every
date. Landing a date again therefore replaces that date only, and nothing is
deleted. Values round-trip byte for byte: surrounding whitespace is kept,
empty text stays empty text and null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.schemas import RAW_COLUMNS, RAW_SCHEMA, RAW_TEXT_COLUMNS
from ledgerwatch.sources.versioned import new_version

LANDINGS = "_landings"

# CSV options under which text round-trips exactly: no whitespace trimming,
# RFC 4180 quote escaping, null as an empty field and empty text as `""`.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
}
# The writer spells empty text as a quoted empty field. The reader maps a
# quoted empty field to a private-use character, the mark, so that it stays apart from
# null. Text that itself consists of marks is written with one more, so dropping one restores both.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
EMPTY_MARK = "\ue000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARK}


ONLY_MARKS = f"^{EMPTY_MARK}+$"


def mark_text(text: Column) -> Column:
    """Text as it is to be written."""
    return F.when(text.rlike(ONLY_MARKS), F.concat(F.lit(EMPTY_MARK), text)).otherwise(text)


def unmark_text(text: Column) -> Column:
    """Text as it was before it was written and read."""
    return F.when(text.rlike(ONLY_MARKS), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def restore_text(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: unmark_text(F.col(c)) for c in cols})


class ExportMissingError(RuntimeError):
    """Raised when the export of a requested date has not arrived."""


def land_raw_exports(raw: DataFrame, zone: str) -> str:
    """Land exports as CSV, one folder per export date; returns the landing id.

    The landed dates replace earlier landings of the same dates; other dates
    stay as they were.
    """
    landing = new_version()
    rows = raw.select(*[mark_text(F.col(c)).alias(c) for c in RAW_TEXT_COLUMNS], "dt", F.lit(landing).alias("landing"))
    rows.write.options(**CSV_WRITE_OPTIONS).partitionBy("dt", "landing").mode("append").csv(zone)
    (
        rows.select(F.date_format("dt", "yyyy-MM-dd").alias("dt"), "landing")
        .distinct()
        .coalesce(1)
        .write.mode("append")
        .json(f"{zone.rstrip('/')}/{LANDINGS}")
    )
    return landing


def landing_log(spark: SparkSession, zone: str) -> DataFrame:
    """Every completed landing: its export date and id."""
    return spark.read.schema("dt string, landing string").json(f"{zone.rstrip('/')}/{LANDINGS}")


def _latest_landings(spark: SparkSession, zone: str, ds: str | None = None) -> dict[str, str]:
    log = landing_log(spark, zone)
    if ds is not None:
        log = log.where(F.col("dt") == ds)
    latest = log.groupBy("dt").agg(F.max("landing").alias("landing"))
    return {r["dt"]: r["landing"] for r in latest.collect()}


def _read_paths(spark: SparkSession, zone: str, paths: list[str]) -> DataFrame:
    schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("landing", T.StringType(), True)])
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("basePath", zone).csv(paths)
    return restore_text(df.select(*RAW_COLUMNS), RAW_TEXT_COLUMNS)


def read_raw_exports(spark: SparkSession, zone: str) -> DataFrame:
    """Every daily export as one table of raw text plus its export date.

    The schema is declared (no inference); ``dt`` comes from the folder names.
    """
    latest = _latest_landings(spark, zone)
    if not latest:
        raise ExportMissingError(f"no export has been landed in {zone}")
    root = zone.rstrip("/")
    paths = [f"{root}/dt={d}/landing={landing}" for d, landing in sorted(latest.items())]
    return _read_paths(spark, zone, paths)


def read_export_day(spark: SparkSession, zone: str, ds: str) -> DataFrame:
    """The export of date ``ds`` only, reading only its folder; fails if it has
    not arrived."""
    latest = _latest_landings(spark, zone, ds)
    if ds not in latest:
        raise ExportMissingError(f"the export for {ds} has not arrived")
    return _read_paths(spark, zone, [f"{zone.rstrip('/')}/dt={ds}/landing={latest[ds]}"])


def require_export_day(raw: DataFrame, ds: str) -> None:
    """Fail unless ``raw`` holds at least one row exported on ``ds``."""
    if raw.where(F.col("dt") == F.to_date(F.lit(ds))).isEmpty():
        raise ExportMissingError(f"the export for {ds} has not arrived")
