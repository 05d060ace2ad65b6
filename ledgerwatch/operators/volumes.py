"""Usual numbers per weekday, learned from the weeks before each day.

Rows are counted per day first, so everything after that works on one row per calendar
day, whatever the number of transactions. Medians keep single odd days, such as a holiday or a
failed export, from shifting what is expected later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.quality import daily_counts

WEEKS = 8
FEWEST_DAYS = 3
MAD_TO_DEVIATION = 1.4826  # median absolute deviation to standard deviation, for normal values


def _median(values: Column) -> Column:
    """Median of a short array; null if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def with_usual_range(days: DataFrame, count: str, width: float, weeks: int = WEEKS) -> DataFrame:
    """Add ``expected``, ``low`` and ``high`` to a table with one row per calendar ``day``.

    A day is compared with the same weekday of the ``weeks`` weeks before it: their median is
    expected, and the range reaches ``width`` standard deviations to both sides. The deviation is
    never taken as smaller than that of a random count, the square root of the median. Days
    without a count are skipped; with fewer than ``FEWEST_DAYS`` days to compare, all three are null.
    """
    number = F.date_diff("day", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy(F.dayofweek("day")).orderBy(number).rangeBetween(-7 * weeks, -1)
    past = days.withColumn("_past", F.collect_list(count).over(before))
    past = past.withColumn("_middle", F.when(F.size("_past") >= FEWEST_DAYS, _median(F.col("_past"))))
    off = _median(F.transform("_past", lambda n: F.abs(n - F.col("_middle"))))
    reach = F.greatest(off * MAD_TO_DEVIATION, F.sqrt("_middle")) * width
    return past.withColumns({
        "expected": F.col("_middle").cast("decimal(20,1)"),
        "low": F.when(F.col("_middle").isNotNull(), F.greatest(F.ceil(F.col("_middle") - reach), F.lit(0))).cast("long"),
        "high": F.floor(F.col("_middle") + reach).cast("long"),
    }).drop("_past", "_middle")


def learned_volume_limits(fact: DataFrame, width: float = 4) -> DataFrame:
    """Each day's number of fact rows against limits learned from the same weekday before.

    One row per calendar date, days without rows included. A day without limits, since too
    little came before it, has passed only if it has rows.
    """
    days = daily_counts(fact).withColumn("day", F.to_date("date_id", "yyyyMMdd"))
    passed = F.coalesce(F.col("rows").between(F.col("low"), F.col("high")), F.col("rows") > 0)
    return with_usual_range(days, "rows", width).select("date_id", "rows", "expected", "low", "high", passed.alias("passed"))


def alert_workload_forecast(scored: DataFrame, threshold: int = 2, days: int = 7, width: float = 2) -> DataFrame:
    """Alerts to expect on each of the ``days`` days after the last transaction, with a range.

    Days on which nothing was flagged count as zero. Transactions without a time are left out.
    """
    day = F.to_date("transaction_datetime").alias("day")
    counts = scored.where("transaction_datetime is not null").groupBy(day).agg(F.count_if(F.col("risk_score") >= threshold).alias("alerts"))
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select("last", F.explode(F.sequence("first", F.date_add("last", days))).alias("day"))
    known = F.when(F.col("day") <= F.col("last"), F.coalesce("alerts", F.lit(0)))
    every = calendar.join(counts, "day", "left").withColumn("alerts", known)
    return with_usual_range(every, "alerts", width).where("day > last").select(F.col("day").alias("alert_date"), "expected", "low", "high")
