"""Behavioural risk signals and the risk score.

Every signal adds one non-null boolean to the rows of the star join. The
time-ordered signals (previous transaction, trailing count, first visit) never
use a window over all of a customer's rows, since one card may hold a large
share of all rows. Instead:

* rows are counted per (customer, instant) with map-side combining; windows
  over a customer's timeline run on these instants, whose number is bounded
  by the time resolution, not by the customer's row count;
* rows sharing an instant are ordered with a window keyed by (customer,
  instant), which is also the key of the single join back to the rows;
* the first row of each (customer, merchant) pair is an aggregate, listed per
  (customer, instant) so that its join needs no shuffle of the rows by another
  key, and the customer median is the bounded two-level exact median.

Rows are ordered by (transaction_datetime, transaction_id); rows without a
time or customer never take part in time-ordered signals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.stats import exact_median
from ledgerwatch.sources.scratch import shuffle_parts, stored

SIGNALS = (
    "geo_mismatch",
    "amount_anomaly",
    "odd_hour",
    "velocity",
    "new_merchant_high_value",
    "card_not_present",
)
DIAGNOSTIC_SIGNALS = ("foreign_country",)

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a `timestamp_ntz`, as a bigint."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col)


def day_start(t: str) -> Column:
    """Microseconds at the start of the day of a time in microseconds."""
    return F.col(t) - F.pmod(F.col(t), F.lit(MICROS_PER_DAY))


def medians_by_day(timed: DataFrame, dealt: Callable[[DataFrame, str], DataFrame] = lambda df, key: df) -> DataFrame:
    """Median amount per customer and day over that day and all before, as ``customer_id, _day, _median``.

    Rows are counted per customer, day and amount first. One running window then keeps a
    customer's counts per amount and takes the median once a day, so a very active card costs its
    distinct amounts per day. Amounts are counted in cents, for which the median is exact.
    ``dealt`` deals out rows by a key before the window sorts them.
    """
    cents = (F.col("amount") * 100).cast("long")
    counts = timed.where("amount is not null").groupBy("customer_id", day_start("_t").alias("_day"), cents.alias("_cents")).agg(F.count(F.lit(1)).alias("_n"))
    so_far = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.percentile("_cents", F.lit(0.5), F.col("_n")).over(so_far)
    days = dealt(counts, "customer_id").select("customer_id", "_day", middle.alias("_middle")).groupBy("customer_id", "_day").agg(F.max("_middle").alias("_middle"))
    return days.select("customer_id", "_day", (F.col("_middle").cast("decimal(20,1)") / 100).alias("_median"))


def _features(
    tx: DataFrame,
    *,
    geo: bool = False,
    velocity: bool = False,
    first: bool = False,
    median: bool = False,
    by_day: bool = False,
    velocity_minutes: int = 60,
) -> DataFrame:
    """Rows of ``tx`` with the per-customer features the signals need.

    Adds, as requested: ``_prev_t`` and ``_prev_country`` of the previous row;
    ``_win``, the customer's rows in the trailing window; ``_first``, whether
    the row opens its (customer, merchant) pair; ``_median``, the customer's
    median amount, with ``by_day`` over the rows up to and including the row's day.
    Feature columns are null where they do not apply.
    """
    base = tx.withColumn("_t", micros("transaction_datetime"))
    has_customer = F.col("customer_id").isNotNull()
    timed_cond = has_customer & F.col("_t").isNotNull()
    timed = base.where(timed_cond)
    keys = ["customer_id", "_t"]
    # The windows, the counts by instant and the joins by instant sort the rows as they are dealt out, so more rows need more parts.
    parts = shuffle_parts(tx.sparkSession, tx.count() if geo else 0)
    many = parts > shuffle_parts(tx.sparkSession, 0)
    dealt = lambda df, *by: df.repartition(parts, *by) if many else df

    inst_aggs = [F.count(F.lit(1)).alias("_n")]
    if geo:
        inst_aggs.append(F.max(F.struct("transaction_id", "country")).alias("_last"))
    inst = dealt(dealt(timed, *keys).groupBy(*keys).agg(*inst_aggs), "customer_id")
    timeline = Window.partitionBy("customer_id").orderBy("_t")
    if geo:
        inst = inst.withColumns(
            {
                "_prev_t_i": F.lag("_t").over(timeline),
                "_prev_country_i": F.lag(F.col("_last.country")).over(timeline),
            }
        ).drop("_last")
    if velocity:
        span = velocity_minutes * MICROS_PER_MINUTE
        inst = inst.withColumn("_win", F.sum("_n").over(timeline.rangeBetween(-(span - 1), 0)))
    med = None
    if median and by_day:
        medians = medians_by_day(timed, dealt)
        inst = inst.withColumn("_day", day_start("_t")).join(medians, on=["customer_id", "_day"], how="left").drop("_day")
    elif median:
        med = exact_median(base.where(has_customer), "amount", ["customer_id"]).select(
            "customer_id", F.col("median").alias("_median")
        )
        med = stored(med, "customer-medians")  # joined to timed and untimed rows
        inst = inst.join(med, on="customer_id", how="left")
    if first:
        visits = timed.groupBy("customer_id", "merchant_id").agg(F.min(F.struct("_t", "transaction_id")).alias("_f"))
        visits = visits.select("customer_id", "_f._t", F.struct("merchant_id", "_f.transaction_id").alias("_visit")).where("_visit.transaction_id is not null")
        visits = dealt(visits, *keys).groupBy(*keys).agg(F.collect_list("_visit").alias("_visits"))
    inst = inst.drop("_n")

    rows = timed
    if geo:
        rows = dealt(rows, *keys)
        instant = Window.partitionBy(*keys).orderBy("transaction_id")
        rows = rows.withColumns(
            {"_rn": F.row_number().over(instant), "_lag_country": F.lag("country").over(instant)}
        )
    rows = rows.join(inst, on=keys, how="left")
    if first:
        rows = rows.join(visits, on=keys, how="left")
    derived = {}
    if geo:
        opens = F.col("_rn") == 1
        derived["_prev_t"] = F.when(opens, F.col("_prev_t_i")).otherwise(F.col("_t"))
        derived["_prev_country"] = F.when(opens, F.col("_prev_country_i")).otherwise(F.col("_lag_country"))
    if first:
        derived["_first"] = F.coalesce(F.array_contains("_visits", F.struct("merchant_id", "transaction_id")), F.lit(False))
    rows = rows.withColumns(derived) if derived else rows
    rows = rows.drop("_rn", "_lag_country", "_prev_t_i", "_prev_country_i", "_visits")

    untimed = base.where(~timed_cond)
    if med is not None:
        untimed = untimed.join(med, on="customer_id", how="left")
    return rows.unionByName(untimed, allowMissingColumns=True)


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def geo_mismatch_expr(hours: float = 3) -> Column:
    """Country differs from the previous row's, at most ``hours`` earlier."""
    return _false_if_null(
        F.col("_prev_t").isNotNull()
        & (F.col("_t") - F.col("_prev_t") <= F.lit(int(hours * MICROS_PER_HOUR)))
        & (F.col("country") != F.col("_prev_country"))
    )


def amount_anomaly_expr(factor: float = 5) -> Column:
    """Amount strictly above ``factor`` times the customer's median."""
    return _false_if_null(F.col("amount") > F.col("_median") * F.lit(factor))


def odd_hour_expr(start: int = 0, end: int = 5) -> Column:
    """Time of day in [start:00, end:00)."""
    hour = F.hour("transaction_datetime")
    return _false_if_null((hour >= start) & (hour < end))


def velocity_expr(min_count: int = 4) -> Column:
    """At least ``min_count`` rows of the customer in the trailing window."""
    return _false_if_null(F.col("_win") >= min_count)


def new_merchant_high_value_expr(factor: float = 3) -> Column:
    """First row of its (customer, merchant) pair and above ``factor`` x median."""
    return _false_if_null(F.col("_first") & (F.col("amount") > F.col("_median") * F.lit(factor)))


def card_not_present_expr() -> Column:
    """Channel is exactly `Online`."""
    return _false_if_null(F.col("channel_type") == F.lit("Online"))


def foreign_country_expr() -> Column:
    """Country and home country both known and different (diagnostic only)."""
    return _false_if_null(F.col("country") != F.col("home_country"))


def _strip(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def signal_geo_mismatch(tx: DataFrame, hours: float = 3) -> DataFrame:
    return _strip(_features(tx, geo=True).withColumn("geo_mismatch", geo_mismatch_expr(hours)))


def signal_amount_anomaly(tx: DataFrame, factor: float = 5) -> DataFrame:
    return _strip(_features(tx, median=True).withColumn("amount_anomaly", amount_anomaly_expr(factor)))


def signal_odd_hour(tx: DataFrame, start: int = 0, end: int = 5) -> DataFrame:
    return tx.withColumn("odd_hour", odd_hour_expr(start, end))


def signal_velocity(tx: DataFrame, min_count: int = 4, minutes: int = 60) -> DataFrame:
    feats = _features(tx, velocity=True, velocity_minutes=minutes)
    return _strip(
        feats.withColumns(
            {"velocity": velocity_expr(min_count), "window_count": F.coalesce(F.col("_win"), F.lit(0))}
        )
    )


def signal_new_merchant_high_value(tx: DataFrame, factor: float = 3) -> DataFrame:
    feats = _features(tx, first=True, median=True)
    return _strip(feats.withColumn("new_merchant_high_value", new_merchant_high_value_expr(factor)))


def signal_card_not_present(tx: DataFrame) -> DataFrame:
    return tx.withColumn("card_not_present", card_not_present_expr())


def signal_foreign_country(tx: DataFrame) -> DataFrame:
    return tx.withColumn("foreign_country", foreign_country_expr())


def risk_score_expr(signals: Sequence[str] = SIGNALS) -> Column:
    """Unweighted count of the true signals."""
    total = F.lit(0)
    for s in signals:
        total = total + F.col(s).cast("int")
    return total.cast("int")


def score_signals(tx: DataFrame, with_diagnostics: bool = False, by_day: bool = False) -> DataFrame:
    """All six signals and the risk score in one pass over the star join.

    With ``by_day`` a row is scored without hindsight, only from rows up to and including its day.
    """
    feats = _features(tx, geo=True, velocity=True, first=True, median=True, by_day=by_day)
    exprs = {
        "geo_mismatch": geo_mismatch_expr(),
        "amount_anomaly": amount_anomaly_expr(),
        "odd_hour": odd_hour_expr(),
        "velocity": velocity_expr(),
        "new_merchant_high_value": new_merchant_high_value_expr(),
        "card_not_present": card_not_present_expr(),
    }
    if with_diagnostics:
        exprs["foreign_country"] = foreign_country_expr()
    scored = feats.withColumns(exprs).withColumn("risk_score", risk_score_expr())
    return _strip(scored)


def cutoffs_met(tx: DataFrame, cutoffs: Mapping[str, Sequence[int]]) -> DataFrame:
    """How many of its cut-offs each adjustable signal meets, as an int column per signal.

    ``cutoffs`` names hours for ``geo_mismatch``, medians for ``amount_anomaly`` and
    ``new_merchant_high_value``, and transactions for ``velocity``. A stricter cut-off never fires
    where a looser one doesn't, so the number tells which ones fire. ``fixed`` counts the other two signals.
    """
    fires = {
        "geo_mismatch": geo_mismatch_expr, "amount_anomaly": amount_anomaly_expr,
        "velocity": velocity_expr, "new_merchant_high_value": new_merchant_high_value_expr,
    }
    total = lambda signals: reduce(add, [s.cast("int") for s in signals])
    met = {name: total([fires[name](c) for c in values]) for name, values in cutoffs.items()}
    feats = _features(tx, geo=True, velocity=True, first=True, median=True)
    return feats.select("transaction_id", *[c.alias(name) for name, c in met.items()], total([odd_hour_expr(), card_not_present_expr()]).alias("fixed"))


SCORED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_datetime",
    "amount",
    "channel_type",
    "category",
    "country",
    *SIGNALS,
    "risk_score",
)


def score_transactions(tx: DataFrame) -> DataFrame:
    """Star attributes, the six signals and the risk score per transaction."""
    return score_signals(tx).select(*SCORED_COLUMNS)


def flag_transactions(scored: DataFrame, threshold: int = 2) -> DataFrame:
    """Transactions whose risk score reaches ``threshold``."""
    return scored.where(F.col("risk_score") >= threshold)


def signal_names(signals: Sequence[str] = SIGNALS) -> Column:
    """Names of the true signals, in the fixed signal order."""
    named = F.array(*[F.when(F.col(s), F.lit(s)) for s in signals])
    return F.filter(named, lambda x: x.isNotNull())


def signal_soft_geo(tx: DataFrame, days: int = 30) -> DataFrame:
    """Country differs from the customer's most frequent country in [t - days, t).

    Every instant of a customer adds its rows per country to the running counts and takes
    them out again ``days`` later, so one running window over a customer's instants gives
    all counts. They have a column per country, a small domain that is read once.
    """
    base = tx.withColumn("_t", micros("transaction_datetime"))
    timed = base.where(F.col("customer_id").isNotNull() & F.col("_t").isNotNull())
    countries = sorted(r[0] for r in timed.where("country is not null").select("country").distinct().collect())
    if not countries:
        return _strip(base.withColumn("soft_geo", F.lit(False)))
    counts = [f"_c{k}" for k in range(len(countries))]
    moments = timed.groupBy("customer_id", "_t").agg(*[F.count_if(F.col("country") == c).alias(n) for c, n in zip(countries, counts)])
    later = moments.select("customer_id", (F.col("_t") + days * MICROS_PER_DAY).alias("_t"), *[(-F.col(n)).alias(n) for n in counts], F.lit(False).alias("_own"))
    before = Window.partitionBy("customer_id").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    recent = moments.withColumn("_own", F.lit(True)).unionByName(later).select("customer_id", "_t", "_own", *[F.sum(n).over(before).alias(n) for n in counts])
    ranked = [F.when(F.col(n) > 0, F.struct((-F.col(n)).alias("order"), F.lit(c).alias("country"))) for c, n in zip(countries, counts)]
    usual = recent.where("_own").select("customer_id", "_t", F.array_min(F.array(*ranked))["country"].alias("_usual"))
    out = base.join(usual, on=["customer_id", "_t"], how="left")
    return _strip(out.withColumn("soft_geo", _false_if_null(F.col("country") != F.col("_usual"))))
