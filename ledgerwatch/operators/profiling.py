"""Profiles of raw exports and cleaned tables: missingness, spellings, drift,
late arrivals, duplicates and unreadable values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import (
    is_null_token,
    parse_tenure,
    parse_timestamp,
    pct,
    standardize_text,
    trim_unicode,
)
from ledgerwatch.functions.parsing import DECIMAL_PATTERN
from ledgerwatch.schemas import CATEGORICAL_COLUMNS, RAW_TEXT_COLUMNS
from ledgerwatch.sources.scratch import stored


def null_profile(df: DataFrame) -> DataFrame:
    """Missing count and percentage per column, one row per column, in one scan."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)]
    )
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"), F.col("_rows").alias("rows"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*structs))).withColumn("missing_pct", pct("missing", "rows"))


def _long_form(raw: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column): ``column_name``, ``raw_value``."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols]
    return raw.select(*extra, F.inline(F.array(*structs)))


def profile_value_variants(raw: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Distinct raw spellings and rows behind each standardized value."""
    long = _long_form(raw, cols).withColumn("value", standardize_text("raw_value"))
    return long.groupBy("column_name", "value").agg(
        F.count_distinct("raw_value").alias("variants"), F.count(F.lit(1)).alias("rows")
    )


def profile_day_drift(raw: DataFrame, ds: str, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Standardized values present on export day ``ds`` but on no earlier day,
    plus the count of that day's unparseable timestamps."""
    day = F.to_date(F.lit(ds))
    long = (
        _long_form(raw.where(F.col("dt") <= day), cols, ["dt"])
        .withColumn("value", standardize_text("raw_value"))
        .where(F.col("value").isNotNull())
    )
    today = long.where(F.col("dt") == day).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    earlier = long.where(F.col("dt") < day).select("column_name", "value").distinct()
    new = today.join(earlier, on=["column_name", "value"], how="left_anti")
    text = F.col("transaction_datetime")
    bad_times = (
        raw.where(F.col("dt") == day)
        .agg(F.count_if(text.isNotNull() & parse_timestamp(text).isNull()).alias("rows"))
        .select(F.lit("transaction_datetime").alias("column_name"), F.lit(None).cast("string").alias("value"), "rows")
    )
    return new.unionByName(bad_times)


def missingness_by_group(raw: DataFrame, col: str = "amount", by: str = "channel") -> DataFrame:
    """Missing rate of ``col`` per standardized ``by`` value (null as a group)."""
    return (
        raw.groupBy(standardize_text(by).alias("group_value"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_null_token(col)).alias("missing"))
        .withColumn("missing_pct", pct("missing", "rows"))
    )


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """One row per (export row, reason) for unreadable time, amount or tenure."""
    ts, amount, tenure = F.col("transaction_datetime"), F.col("amount"), F.col("customer_tenure_months")
    bad_time = ts.isNotNull() & parse_timestamp(ts).isNull()
    bad_amount = ~is_null_token(amount) & ~trim_unicode(amount).rlike(DECIMAL_PATTERN)
    bad_tenure = ~is_null_token(tenure) & parse_tenure(tenure).isNull()
    reasons = F.array(
        F.when(bad_time, F.struct(F.lit("bad_datetime").alias("reason"), ts.alias("raw_value"))),
        F.when(bad_amount, F.struct(F.lit("bad_amount").alias("reason"), amount.alias("raw_value"))),
        F.when(bad_tenure, F.struct(F.lit("bad_tenure").alias("reason"), tenure.alias("raw_value"))),
    )
    present = F.filter(reasons, lambda r: r.isNotNull())
    return raw.select("transaction_id", "dt", F.inline(present))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Rows per (export date, days late) whose transaction date differs from it."""
    d = F.to_date(parse_timestamp("transaction_datetime"))
    return (
        raw.select("dt", d.alias("_d"))
        .where(F.col("_d").isNotNull() & (F.col("_d") != F.col("dt")))
        .groupBy("dt", F.datediff("dt", "_d").cast("int").alias("days_late"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_conflict_report(raw: DataFrame) -> DataFrame:
    """Ids exported more than once: copies, distinct versions, first and last dt."""
    version: Column = F.struct(*RAW_TEXT_COLUMNS)
    return (
        raw.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .where(F.col("copies") > 1)
    )


def reconcile_fact_to_export(fact: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows and cents per transaction date, cleaned exports against the fact.

    Export amounts are rounded to cents per row, as the fact stores them, so a
    mismatch means a real difference. Null dates form one group.
    """
    exp = clean.groupBy(F.date_format("transaction_datetime", "yyyyMMdd").alias("date_id")).agg(
        F.count(F.lit(1)).alias("export_rows"),
        F.sum(F.round("amount", 2).cast("decimal(12,2)")).cast("decimal(22,2)").alias("export_amount"),
    )
    fct = fact.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("amount").cast("decimal(22,2)").alias("fact_amount")
    )
    joined = exp.alias("e").join(fct.alias("f"), F.col("e.date_id").eqNullSafe(F.col("f.date_id")), "full")
    zero = F.lit(0).cast("decimal(22,2)")
    out = joined.select(
        F.coalesce("e.date_id", "f.date_id").alias("date_id"),
        F.coalesce("export_rows", F.lit(0)).cast("long").alias("export_rows"),
        F.coalesce("export_amount", zero).alias("export_amount"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce("fact_amount", zero).alias("fact_amount"),
    )
    return out.withColumn(
        "matched", (F.col("export_rows") == F.col("fact_rows")) & (F.col("export_amount") == F.col("fact_amount"))
    )


def warehouse_change_report(before: DataFrame, after: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Fact rows that are added, changed or absent when ``after`` replaces ``before``.

    Both are joined once by key; rows equal on both sides are left out.
    """
    columns = [c for c in after.columns if c != key]
    side = lambda df, name: df.select(F.col(key), F.struct(*columns).alias(name))
    both = side(before, "old").join(side(after, "new"), key, "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    changed = F.filter(F.array(*differs), lambda c: c.isNotNull())
    missing = F.col("old").isNull() | F.col("new").isNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "absent").otherwise("changed")
    return both.select(
        key,
        change.alias("change"),
        F.when(missing, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
        F.col("old.amount").alias("amount_before"),
        F.col("new.amount").alias("amount_after"),
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


DEPENDENCY_COLUMNS = (
    "customer_id", "merchant_id", "merchant_category", "merchant_risk_tier", "transaction_country",
    "channel", "account_type", "customer_home_country", "customer_tenure_months", "customer_risk_segment",
)


def attribute_dependencies(rows: DataFrame, cols: Sequence[str] = DEPENDENCY_COLUMNS) -> DataFrame:
    """How far each column fixes each other one, per ordered pair of columns.

    Only rows with both values count. ``exceptions`` is the fewest rows to remove so that no value of the determinant has
    two values of the dependent; ``strength_pct`` compares it with always guessing the dependent's most frequent value.

    Rows are counted once per unordered pair of columns and pair of values, with
    map-side combining; both directions are judged on these counts.
    """
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("string").alias("x"), F.col(b).cast("string").alias("y")) for a, b in combinations(cols, 2)]
    counts = rows.select(F.inline(F.array(*pairs))).where("x is not null and y is not null").groupBy("a", "b", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "value-pairs")
    both = counts.select(F.col("a").alias("determinant"), F.col("b").alias("dependent"), F.col("x").alias("key"), "n")
    both = both.unionByName(counts.select(F.col("b").alias("determinant"), F.col("a").alias("dependent"), F.col("y").alias("key"), "n"))
    names = ["determinant", "dependent"]
    keys = both.groupBy(*names, "key").agg(F.sum("n").alias("rows"), F.max("n").alias("most"), F.count("*").alias("values"))
    found = keys.groupBy(*names).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("keys"), F.count_if(F.col("values") > 1).alias("conflicting_keys"),
        F.sum(F.col("rows") - F.col("most")).alias("exceptions"), F.max("rows").alias("_most"),
    )
    every = rows.sparkSession.createDataFrame([(a, b) for a in cols for b in cols if a != b], "determinant string, dependent string")
    guess = found.select(F.col("determinant").alias("dependent"), F.col("dependent").alias("determinant"), F.col("_most").alias("_guessed"))
    joined = every.join(found.join(guess, names), names, "left").fillna(0, ["rows", "keys", "conflicting_keys", "exceptions", "_guessed"])
    others = F.col("rows") - F.col("_guessed")
    return joined.select(*names, "rows", "keys", "conflicting_keys", "exceptions", pct(others - F.col("exceptions"), others).alias("strength_pct"))
