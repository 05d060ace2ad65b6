"""Grading and reporting of scored transactions against confirmed fraud labels.

Labels are attached only after scoring. Every report is a grouped aggregate
with map-side combining; the groups (thresholds, channels, categories, hours,
bands) are small domains, so the final windows over group rows stay tiny.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import pct, ratio, rounded_share
from ledgerwatch.operators.signals import DIAGNOSTIC_SIGNALS, MICROS_PER_MINUTE, SIGNALS, micros, signal_names
from ledgerwatch.operators.stats import exact_median, global_rank

AMOUNT_BANDS = ((10, "<10"), (50, "10-50"), (100, "50-100"), (250, "100-250"), (1000, "250-1000"))
TOP_BAND = "1000+"


def attach_labels(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join the answer key; rows without a label, or with a null one, are genuine."""
    key = labels.select(
        "transaction_id", F.col("is_fraud").alias("_is_fraud"), F.col("fraud_type").alias("_fraud_type")
    )
    fraud = F.coalesce(F.col("_is_fraud"), F.lit(False))
    return (
        scored.join(key, on="transaction_id", how="left")
        .withColumns({"is_fraud": fraud, "fraud_type": F.when(fraud, F.col("_fraud_type"))})
        .drop("_is_fraud", "_fraud_type")
    )


def _unpivot_rows(one_row: DataFrame, names: Sequence[str], fields: Sequence[str], name_col: str) -> DataFrame:
    """Turn one wide row with ``<name>__<field>`` columns into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(name_col), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names
    ]
    return one_row.select(F.inline(F.array(*structs)))


def threshold_sweep(labelled: DataFrame, thresholds: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Per threshold: flagged rows, caught fraud, detection and false-positive rates.

    One pass: a conditional count per threshold, then one row per threshold.
    """
    fraud = F.col("is_fraud")
    aggs = [F.count_if(fraud).alias("_fraud"), F.count_if(~fraud).alias("_genuine")]
    for t in thresholds:
        flagged = F.col("risk_score") >= t
        aggs += [F.count_if(flagged).alias(f"t{t}__flagged"), F.count_if(flagged & fraud).alias(f"t{t}__caught")]
    wide = labelled.agg(*aggs)
    structs = [
        F.struct(
            F.lit(t).alias("threshold"),
            F.col(f"t{t}__flagged").alias("flagged"),
            F.col(f"t{t}__caught").alias("caught"),
            (F.col(f"t{t}__flagged") - F.col(f"t{t}__caught")).alias("_fp"),
            F.col("_fraud").alias("_fraud"),
            F.col("_genuine").alias("_genuine"),
        )
        for t in thresholds
    ]
    rows = wide.select(F.inline(F.array(*structs)))
    return rows.select(
        F.col("threshold").cast("int"),
        "flagged",
        "caught",
        pct("caught", "_fraud").alias("detection_rate"),
        pct("_fp", "_genuine").alias("false_positive_rate"),
    )


def detection_by_fraud_type(labelled: DataFrame, threshold: int = 2) -> DataFrame:
    """Caught, total and detection rate per fraud type at ``threshold``."""
    return (
        labelled.where(F.col("is_fraud") & F.col("fraud_type").isNotNull())
        .groupBy("fraud_type")
        .agg(F.count_if(F.col("risk_score") >= threshold).alias("caught"), F.count(F.lit(1)).alias("total"))
        .select("fraud_type", "caught", "total", pct("caught", "total").alias("detection_rate"))
    )


def fraud_rate_by(labelled: DataFrame, by: str | Column, name: str) -> DataFrame:
    """Transactions, fraud rows and fraud rate per group; null is its own group."""
    group = F.col(by) if isinstance(by, str) else by
    return (
        labelled.groupBy(group.alias(name))
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_if("is_fraud").alias("fraud"))
        .withColumn("fraud_rate", pct("fraud", "transactions"))
    )


def with_ratio_to_lowest(rates: DataFrame) -> DataFrame:
    """Each unrounded rate divided by the smallest non-zero unrounded rate.

    The input has one row per group of a small domain, so a window over all
    of it runs on a handful of rows.
    """
    raw = ratio("fraud", "transactions")
    lowest = F.min(F.when(raw > 0, raw)).over(Window.partitionBy(F.lit(1)))
    return rates.withColumn("ratio_to_lowest", ratio(raw, lowest))


def fraud_rate_by_channel(labelled: DataFrame) -> DataFrame:
    out = with_ratio_to_lowest(fraud_rate_by(labelled, "channel_type", "channel_type"))
    return out.select("channel_type", "transactions", "fraud", "fraud_rate", "ratio_to_lowest")


def fraud_rate_by_category(labelled: DataFrame) -> DataFrame:
    out = with_ratio_to_lowest(fraud_rate_by(labelled, "category", "category"))
    return out.select("category", "transactions", "fraud", "fraud_rate", "ratio_to_lowest")


def overall_fraud_rate(labelled: DataFrame) -> DataFrame:
    """Total rows and overall labelled fraud share, one row."""
    return labelled.agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if("is_fraud").alias("fraud")
    ).withColumn("fraud_rate", pct("fraud", "transactions"))


def fraud_rate_by_hour(labelled: DataFrame) -> DataFrame:
    return fraud_rate_by(labelled, F.hour("transaction_datetime").cast("int"), "hour")


def fraud_rate_by_country(labelled: DataFrame) -> DataFrame:
    return fraud_rate_by(labelled, "country", "country")


def amount_band(amount: Column) -> Column:
    """Band label of an amount; null amount gives a null band."""
    expr = None
    for upper, label in AMOUNT_BANDS:
        expr = F.when(amount < upper, F.lit(label)) if expr is None else expr.when(amount < upper, F.lit(label))
    return F.when(amount.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(TOP_BAND)))


def fraud_rate_by_amount_band(labelled: DataFrame) -> DataFrame:
    return fraud_rate_by(labelled, amount_band(F.col("amount")), "amount_band")


def fraud_rate_by_risk_tier(labelled: DataFrame) -> DataFrame:
    """Fraud rate per merchant risk tier and per customer risk segment, in one pass."""
    dims = F.array(
        F.struct(F.lit("merchant_risk_tier").alias("dimension"), F.col("risk_tier").alias("value")),
        F.struct(F.lit("customer_risk_segment").alias("dimension"), F.col("risk_segment").alias("value")),
    )
    exploded = labelled.select(F.inline(dims), "is_fraud")
    return (
        exploded.groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_if("is_fraud").alias("fraud"))
        .withColumn("fraud_rate", pct("fraud", "transactions"))
    )


def signal_trigger_rates(scored: DataFrame, signals: Sequence[str] = SIGNALS + DIAGNOSTIC_SIGNALS) -> DataFrame:
    """Share of rows on which each signal fires, one row per signal."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(s).alias(f"{s}__fired") for s in signals]
    wide = scored.agg(*aggs)
    for s in signals:
        wide = wide.withColumn(f"{s}__rows", F.col("_rows"))
    rows = _unpivot_rows(wide, signals, ["fired", "rows"], "signal")
    return rows.withColumn("trigger_rate", pct("fired", "rows"))


def signal_lift(labelled: DataFrame, signals: Sequence[str] = SIGNALS) -> DataFrame:
    """Per signal: precision, recall and lift of its fraud rate when fired over
    its fraud rate when not fired."""
    fraud = F.col("is_fraud")
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(fraud).alias("_fraud")]
    for s in signals:
        aggs += [F.count_if(s).alias(f"{s}__fired"), F.count_if(F.col(s) & fraud).alias(f"{s}__fwf")]
    wide = labelled.agg(*aggs)
    for s in signals:
        wide = wide.withColumns({f"{s}__rows": F.col("_rows"), f"{s}__all_fraud": F.col("_fraud")})
    rows = _unpivot_rows(wide, signals, ["fired", "fwf", "rows", "all_fraud"], "signal")
    rate_fired = ratio("fwf", "fired")
    rate_not = ratio(F.col("all_fraud") - F.col("fwf"), F.col("rows") - F.col("fired"))
    return rows.select(
        "signal",
        "fired",
        F.col("fwf").alias("fraud_when_fired"),
        (rate_fired * 100).alias("precision_pct"),
        (ratio("fwf", "all_fraud") * 100).alias("recall_pct"),
        F.when(rate_not > 0, rate_fired / rate_not).alias("lift"),
    )


def missed_fraud_report(labelled: DataFrame, threshold: int = 2) -> DataFrame:
    """Fraud rows below ``threshold``, with the signals that did fire."""
    return labelled.where(F.col("is_fraud") & (F.col("risk_score") < threshold)).select(
        "transaction_id", "fraud_type", "risk_score", signal_names().alias("signals")
    )


def daily_alert_queue(scored: DataFrame, ds: str, threshold: int = 2) -> DataFrame:
    """Flagged rows of one day, ranked by score, then amount, then id.

    The rank is a distributed global rank (range partitioning plus per-partition
    offsets), so a large day never funnels through one task.
    """
    day = scored.where(
        (F.to_date("transaction_datetime") == F.to_date(F.lit(ds))) & (F.col("risk_score") >= threshold)
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_datetime",
        "amount",
        "risk_score",
        signal_names().alias("signals"),
    )
    order = [F.col("risk_score").desc(), F.col("amount").desc_nulls_last(), F.col("transaction_id").asc()]
    return global_rank(day, order, "rank")


def customer_risk_summary(scored: DataFrame, flag_threshold: int = 2) -> DataFrame:
    """Activity and risk profile per customer (null as one group)."""
    stats = scored.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.max("risk_score").alias("max_score"),
        F.count_if(F.col("risk_score") >= flag_threshold).alias("flagged"),
        F.min("transaction_datetime").alias("first_seen"),
        F.max("transaction_datetime").alias("last_seen"),
    )
    med = exact_median(scored, "amount", ["customer_id"]).select(
        "customer_id", F.col("median").cast("decimal(18,6)").alias("median_amount")
    )
    null_med = exact_median(scored.where(F.col("customer_id").isNull()), "amount").select(
        F.lit(None).cast("string").alias("customer_id"), F.col("median").cast("decimal(18,6)").alias("median_amount")
    )
    medians = med.unionByName(null_med)
    return stats.join(medians, stats["customer_id"].eqNullSafe(medians["customer_id"]), "left").select(
        stats["customer_id"],
        "transactions",
        "total_amount",
        "median_amount",
        "merchants",
        "max_score",
        "flagged",
        "first_seen",
        "last_seen",
    )


def merchant_fraud_exposure(labelled: DataFrame) -> DataFrame:
    """Per merchant: category, tier, transactions, fraud rows, fraud amount and rate."""
    return (
        labelled.groupBy("merchant_id")
        .agg(
            F.min("category").alias("category"),
            F.min("risk_tier").alias("risk_tier"),
            F.count(F.lit(1)).alias("transactions"),
            F.count_if("is_fraud").alias("fraud"),
            F.coalesce(F.sum(F.when(F.col("is_fraud"), F.col("amount"))), F.lit(0))
            .cast("decimal(22,2)")
            .alias("fraud_amount"),
        )
        .withColumn("fraud_rate", pct("fraud", "transactions"))
    )


def daily_kpi_summary(scored: DataFrame, flag_threshold: int = 2) -> DataFrame:
    """Per transaction date: rows, spend, flagged rows, online share, customers."""
    return (
        scored.groupBy(F.to_date("transaction_datetime").alias("txn_date"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
            F.count_if(F.col("risk_score") >= flag_threshold).alias("flagged"),
            F.count_if("card_not_present").alias("_online"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("online_pct", pct("_online", "transactions"))
        .select("txn_date", "transactions", "total_amount", "flagged", "online_pct", "customers")
    )


def fraud_pattern_ranking(labelled: DataFrame) -> DataFrame:
    """Each set of signals firing together with its fraud rate and rank.

    There are at most 64 patterns, so the totals and ranks over them are windows of
    a few rows. Equal unrounded rates share a rank.
    """
    pattern = F.coalesce(F.nullif(F.array_join(signal_names(), "+"), F.lit("")), F.lit("none"))
    counts = labelled.groupBy(pattern.alias("pattern"), F.size(signal_names()).alias("signal_count")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if("is_fraud").alias("fraud")
    )
    exact = F.col("fraud").cast("decimal(18,0)") / F.col("transactions").cast("decimal(18,0)")
    return counts.select(
        "pattern",
        "signal_count",
        "transactions",
        "fraud",
        pct("fraud", "transactions").alias("fraud_rate"),
        pct("fraud", F.sum("fraud").over(Window.partitionBy())).alias("fraud_share"),
        F.rank().over(Window.orderBy(exact.desc())).alias("rank"),
    )


def fraud_hotspots(labelled: DataFrame) -> DataFrame:
    """Pairs of channel, category, country, hour and amount band by excess fraud.

    Rows are counted once per combination of all five values and only these counts
    are spread over the ten pairs. Excess is what exceeds the overall fraud rate; comparing
    ``fraud * N - transactions * F`` as whole numbers ranks it without rounding.
    """
    dimensions = {
        "channel": F.col("channel_type"),
        "category": F.col("category"),
        "country": F.col("country"),
        "hour": F.hour("transaction_datetime").cast("string"),
        "amount_band": amount_band(F.col("amount")),
    }
    counts = labelled.groupBy(*[c.alias(n) for n, c in dimensions.items()]).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("f")
    )
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("dimension_1"), F.col(a).alias("value_1"), F.lit(b).alias("dimension_2"), F.col(b).alias("value_2"))
            for a, b in combinations(dimensions, 2)
        ]
    )
    keys = ["dimension_1", "value_1", "dimension_2", "value_2"]
    cells = counts.select(F.inline(pairs), "n", "f").groupBy(*keys).agg(F.sum("n").alias("transactions"), F.sum("f").alias("fraud"))
    total = labelled.agg(F.count(F.lit(1)).alias("_n"), F.count_if("is_fraud").alias("_f"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    scaled = whole("fraud") * whole("_n") - whole("transactions") * whole("_f")
    return cells.crossJoin(total).withColumn("_excess", scaled).select(
        *keys,
        "transactions",
        "fraud",
        pct("fraud", "transactions").alias("fraud_rate"),
        rounded_share("_excess", "_n").cast("decimal(22,2)").alias("excess_fraud"),
        F.rank().over(Window.orderBy(F.col("_excess").desc())).alias("rank"),
    )


def alert_outcomes_by_day(
    scored: DataFrame, labels: DataFrame, confirmed_on: DataFrame, as_of: str, threshold: int = 2
) -> DataFrame:
    """Alerts per day with the outcomes known on the date ``as_of``.

    An alert without a label counts as genuine; one whose label was confirmed later, or at
    an unknown date, is pending.
    """
    known = labels.select("transaction_id", "is_fraud").join(confirmed_on, "transaction_id", "left")
    alerts = scored.where((F.col("risk_score") >= threshold) & F.col("transaction_datetime").isNotNull())
    alerts = alerts.select("transaction_id", F.to_date("transaction_datetime").alias("alert_date"))
    decided = F.coalesce(F.col("confirmed_on") <= F.to_date(F.lit(as_of)), F.lit(False))
    pending = F.col("is_fraud").isNotNull() & ~decided
    days = alerts.join(known, "transaction_id", "left").groupBy("alert_date").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("is_fraud") & decided).alias("confirmed"),
        F.count_if(pending).alias("pending"),
    )
    return days.withColumn("precision_pct", pct("confirmed", F.col("alerts") - F.col("pending")))


def alert_incidents(scored: DataFrame, threshold: int = 2, gap_minutes: int = 60) -> DataFrame:
    """Alerts of a customer that follow one another within ``gap_minutes``, as one incident each, worst first.

    An alert without a customer or time is an incident of its own. Alerts are summed up per customer and
    instant before the window over time, and ranks are given across partitions.
    """
    alerts = scored.where(F.col("risk_score") >= threshold)
    alone = F.when(F.col("customer_id").isNull() | F.col("transaction_datetime").isNull(), F.col("transaction_id"))
    sums = [F.sum("alerts").alias("alerts"), F.sum("amount").alias("amount"), F.max("max_risk_score").alias("max_risk_score"), *[F.max(s).alias(s) for s in SIGNALS]]
    moments = alerts.withColumns({"alerts": F.lit(1), "max_risk_score": F.col("risk_score")}).groupBy("customer_id", "transaction_datetime", alone.alias("_alone")).agg(F.min("transaction_id").alias("_first"), *sums)
    in_time = Window.partitionBy("customer_id", "_alone").orderBy("transaction_datetime")
    t = micros("transaction_datetime")
    moments = moments.withColumn("_opens", F.coalesce(t - F.lag(t).over(in_time) > gap_minutes * MICROS_PER_MINUTE, F.lit(True)))
    incidents = moments.withColumn("_incident", F.count_if("_opens").over(in_time)).groupBy("customer_id", "_alone", "_incident").agg(
        F.min(F.struct("transaction_datetime", "_first"))["_first"].alias("first_alert_id"),
        F.min("transaction_datetime").alias("started_at"),
        F.max("transaction_datetime").alias("ended_at"),
        *sums,
    )
    listed = incidents.select(
        "first_alert_id", "customer_id", "started_at", "ended_at", "alerts", F.col("amount").cast("decimal(22,2)").alias("amount"), "max_risk_score", signal_names().alias("signals")
    )
    return global_rank(listed, [F.col("max_risk_score").desc(), F.col("amount").desc_nulls_last(), F.col("first_alert_id").asc()], "rank")


def daily_alert_record(labelled: DataFrame, threshold: int = 2) -> DataFrame:
    """Per transaction date: what was flagged, what was fraud and both rates."""
    flagged, fraud = F.col("risk_score") >= threshold, F.col("is_fraud")
    days = labelled.groupBy(F.to_date("transaction_datetime").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(flagged).alias("flagged"), F.count_if(fraud).alias("fraud"), F.count_if(flagged & fraud).alias("caught")
    )
    false_alarms, genuine = F.col("flagged") - F.col("caught"), F.col("transactions") - F.col("fraud")
    return days.withColumns({"detection_rate": pct("caught", "fraud"), "false_positive_rate": pct(false_alarms, genuine)})


# Names of the cut-offs in the report, and their values.
RULE_CUTOFFS = {
    "geo_mismatch": ("geo_hours", (1, 3, 6)),
    "amount_anomaly": ("amount_factor", (3, 5, 8)),
    "velocity": ("velocity_count", (3, 4, 5)),
    "new_merchant_high_value": ("new_merchant_factor", (2, 3, 5)),
}


def tune_alert_rule(met: DataFrame, thresholds: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Every combination of cut-offs and thresholds with what it flags, catches and wrongly flags.

    ``met`` has, per transaction, how many of each signal's cut-offs it meets, the number of ``fixed`` signals and
    ``is_fraud``. Transactions are counted once per combination of these few values; the rules
    are then graded on the counts. ``is_best`` marks rules that no other one beats.
    """
    counts = met.groupBy(*RULE_CUTOFFS, "fixed", "is_fraud").agg(F.count(F.lit(1)).alias("n"))
    graded, score = counts, F.col("fixed")
    for signal, (name, values) in RULE_CUTOFFS.items():
        # A larger number of hours is looser, of anything else stricter.
        loosest_first = sorted(values, reverse=signal == "geo_mismatch")
        graded = graded.select("*", F.posexplode(F.array(*map(F.lit, loosest_first))).alias(f"_{name}", name))
        score = score + (F.col(signal) > F.col(f"_{name}")).cast("int")
    names = [name for name, _ in RULE_CUTOFFS.values()]
    graded = graded.withColumn("_score", score).select("*", F.explode(F.array(*map(F.lit, thresholds))).alias("threshold"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    flagged, fraud = F.col("_score") >= F.col("threshold"), F.col("is_fraud")
    rules = graded.groupBy(*names, "threshold").agg(
        total(flagged).alias("flagged"), total(flagged & fraud).alias("caught"), total(flagged & ~fraud).alias("false_alarms"), total(fraud).alias("_fraud"), total(~fraud).alias("_genuine")
    )
    by_alarms = Window.orderBy("false_alarms")  # a few hundred rules
    most = lambda last: F.max("caught").over(by_alarms.rangeBetween(Window.unboundedPreceding, last))
    best = (F.col("caught") == most(0)) & (F.col("caught") > F.coalesce(most(-1), F.lit(-1)))
    return rules.select(
        *names, "threshold", "flagged", "caught", "false_alarms",
        pct("caught", "_fraud").alias("detection_rate"), pct("false_alarms", "_genuine").alias("false_positive_rate"), best.alias("is_best"),
    )
