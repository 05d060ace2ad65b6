"""Per-key statistics that stay distributed when one key holds a large share of rows.

Medians and modes are the lookups that cleaning and scoring join back to the
rows. Each is computed from a pre-aggregated table (one row per key and
distinct value) so that the shuffle carries distinct values, never all rows,
and no task has to hold a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.sources.scratch import shuffle_parts

MEDIAN_SCALE_TYPE = "decimal(30,12)"


def value_bucket(v: Column, digits: int = 3) -> Column:
    """A coarse, order-preserving bucket of a number: sign, digit count and the
    leading ``digits``.

    Buckets are monotone in the value, so the k-th smallest value of a key lies
    in the bucket where the running bucket count first reaches k.
    """
    a = F.abs(v)
    size = F.length(F.floor(a).cast("string"))
    lead = F.floor(a.cast("double") * F.pow(F.lit(10.0), F.lit(digits) - size)).cast("long")
    small = F.floor(a.cast("double") * F.lit(10.0**digits)).cast("long")
    magnitude = F.when(a >= 1, size.cast("long") * 10**digits + lead).otherwise(small)
    return F.when(v < 0, -magnitude).otherwise(magnitude)


def _pick_middle(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """From rows with ``_v``, ``_vstart`` and ``_vcum`` (rank range of each
    distinct value) and the key's ``_total``, take the one or two middle values."""
    lo = F.floor((F.col("_total") + 1) / 2).cast("long")
    hi = F.floor(F.col("_total") / 2).cast("long") + 1

    def covers(r: Column) -> Column:
        return (F.col("_vstart") < r) & (r <= F.col("_vcum"))

    picked = ranked.where(covers(lo) | covers(hi)).select(
        *keys,
        F.when(covers(lo), F.col("_v")).alias("_vlo"),
        F.when(covers(hi), F.col("_v")).alias("_vhi"),
        "_total",
    )
    out = picked.groupBy(*keys).agg(
        F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"), F.max("_total").alias("n")
    )
    median = ((F.col("_vlo") + F.col("_vhi")) / F.lit(2)).cast(MEDIAN_SCALE_TYPE)
    return out.select(*keys, median.alias("median"), "n")


def exact_median(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Exact median of ``value`` per key: the middle value, or the mean of the
    two middle values for an even count. Nulls are ignored.

    Returns ``keys..., median (decimal(30,12)), n`` with one row per non-null
    key having at least one non-null value; with no ``keys``, one row in total
    (null median on empty input).

    Rows are first counted per (key, value), and these counts are summed into order-preserving buckets (:func:`value_bucket`). A running count over a key's
    buckets finds those that hold the middle, and only their distinct values
    are ranked. So no task ranks all amounts of a card that holds a third of all rows.
    """
    keys = list(keys)
    known = F.col(value).isNotNull()
    for key in keys:
        known &= F.col(key).isNotNull()
    rows = df.where(known).select(*keys, F.col(value).alias("_v")).withColumn("_b", value_bucket(F.col("_v"), 2 if keys else 3))
    if keys:
        # Dealt out once, for the counts of values, the counts of buckets and their join. The number of
        # parts is given, since such short rows would be put together by the million in one task.
        parts = shuffle_parts(df.sparkSession, df.count())
        rows = rows.where(F.col("_b").isNotNull()).repartition(parts, *keys, "_b")
    per_value = rows.groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*(keys or [F.lit(0)]))
    running = by_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (
        per_value.groupBy(*keys, "_b")
        .agg(F.sum("_n").alias("_bn"))
        .withColumns({"_cum": F.sum("_bn").over(running), "_total": F.sum("_bn").over(by_key)})
        .withColumn("_before", F.col("_cum") - F.col("_bn"))
    )
    lo = F.floor((F.col("_total") + 1) / 2).cast("long")
    hi = F.floor(F.col("_total") / 2).cast("long") + 1

    def holds(r: Column) -> Column:
        return (F.col("_before") < r) & (r <= F.col("_cum"))

    targets = cum.where(holds(lo) | holds(hi)).select(*keys, "_b", "_before", "_total")
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        per_value.join(targets, on=[*keys, "_b"], how="inner")
        .withColumn("_vcum", F.col("_before") + F.sum("_n").over(within))
        .withColumn("_vstart", F.col("_vcum") - F.col("_n"))
    )
    return _pick_middle(ranked, keys)


def approx_median(
    df: DataFrame, value: str, keys: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Approximate median per key from mergeable quantile sketches.

    The rank error is at most ``n / accuracy``, so the default stays well
    within 1% of each key's count. Returns ``keys..., middle, median, n, rows``: ``middle`` is one of the
    values, ``median`` the mean of the values just below and just above the middle, ``n`` counts the non-null values.
    """
    middle = F.percentile_approx(value, 0.5, accuracy)
    above = -F.percentile_approx(-F.col(value), 0.5, accuracy)  # sketches give the lower of two middle values
    return df.groupBy(*keys).agg(
        middle.alias("middle"), ((middle + above) / 2).alias("median"), F.count(value).alias("n"), F.count(F.lit(1)).alias("rows")
    )


def mode_per_key(
    df: DataFrame, key: str, value: str, exclude_value: str | None = None, name: str | None = None
) -> DataFrame:
    """Most frequent non-null ``value`` per non-null ``key``, ties to the smallest.

    One row per key that has at least one row; the mode is null when every
    value is null (or equal to ``exclude_value``). The aggregate keeps one
    counter per distinct value and combines map-side, so a hot key costs no
    more than its number of distinct values.
    """
    name = name or f"{value}_mode"
    v = F.col(value)
    if exclude_value is not None:
        v = F.when(v != F.lit(exclude_value), v)
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.mode(v, True).alias(name))


def first_by_order(
    df: DataFrame, key: str, value: str, order: Sequence[str | Column], name: str | None = None
) -> DataFrame:
    """Per non-null key, the non-null ``value`` of the row first in ``order``."""
    name = name or f"{value}_first"
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.col(value), F.struct(*order_cols)).alias(name))
    )


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row in a total ``order``, without a window that
    pulls every row into one partition.

    Rows are range-partitioned and sorted on ``order``, then checkpointed so
    the partitioning is fixed; each row's rank is its position within its
    partition plus the row count of all earlier partitions. ``order`` must be
    a total order (end it with a unique column) for the rank to be stable.
    """
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_p": F.spark_partition_id(), "_i": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    offsets = (
        ranged.groupBy("_p")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn(
            "_off",
            F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    local = F.col("_i") - F.shiftleft(F.col("_p").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), on="_p")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("int"))
        .drop("_p", "_i", "_c", "_off")
    )
