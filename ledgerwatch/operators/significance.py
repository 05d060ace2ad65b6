"""Reports that say how far a finding may be due to chance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import is_null_token, standardize_text
from ledgerwatch.functions.distributions import chi_square_at_least, poisson_at_least
from ledgerwatch.sources.scratch import stored

NEGLIGIBLE = 1e-12  # smaller chances are given as 0
DRAWS = 4000
RATE = ["measure", "group_value"]


def _chance(c: Column) -> Column:
    return F.when(c >= NEGLIGIBLE, c).when(c < NEGLIGIBLE, 0.0)


def common_purchase_points(labelled: DataFrame, days: int = 30) -> DataFrame:
    """Merchants where more customers shopped shortly before their first fraud than would by chance.

    ``labelled`` has ``customer_id``, ``merchant_id``, ``transaction_datetime`` and ``is_fraud``; rows without one of the first three don't
    count. A customer's period is the ``days`` days before its first fraud. ``expected`` adds up, over all of these periods, the share of
    all customers who visited the merchant then.

    No visit is compared with another customer's period. A visit is on the books for ``days`` days, less those
    for which the customer's next visit counts; how many periods end in that time follows from a running count
    of first frauds per date.
    """
    rows = labelled.where("customer_id is not null and merchant_id is not null and transaction_datetime is not null")
    rows = rows.select("customer_id", "merchant_id", "is_fraud", F.to_date("transaction_datetime").alias("day"))
    rows = stored(rows, "purchases")  # read several times, joined with their labels once
    first = rows.where("is_fraud").groupBy("customer_id").agg(F.min("day").alias("first_fraud"))
    visits = rows.where("not is_fraud").select("merchant_id", "customer_id", "day").distinct()
    again = F.lead("day").over(Window.partitionBy("merchant_id", "customer_id").orderBy("day"))
    # A visit counts for periods that end (exclusively) after it, until the next visit takes over.
    visits = visits.withColumn("until", F.least(F.date_add("day", days), again))

    calendar = rows.agg(F.min("day").alias("a"), F.date_add(F.max("day"), days).alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("date"))
    ended = calendar.join(first.groupBy(F.col("first_fraud").alias("date")).agg(F.count("*").alias("n")), "date", "left")
    ended = ended.select("date", F.coalesce(F.sum("n").over(Window.orderBy("date")), F.lit(0)).alias("ended"))  # one row per date
    of = lambda date, name: ended.select(F.col("date").alias(date), F.col("ended").alias(name))
    counted = visits.join(of("day", "before"), "day").join(of("until", "then"), "until").join(first, "customer_id", "left")
    hit = (F.col("first_fraud") > F.col("day")) & (F.col("first_fraud") <= F.col("until"))
    merchants = counted.groupBy("merchant_id").agg(F.count_if(hit).alias("victims"), F.sum(F.col("then") - F.col("before")).alias("_periods"))
    customers = rows.agg(F.count_distinct("customer_id")).first()[0]
    merchants = merchants.select("merchant_id", "victims", (F.col("_periods") / F.lit(float(max(customers, 1)))).alias("expected"))
    return merchants.withColumn("p_value", _chance(poisson_at_least("victims", "expected")))


def _draw(draws: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for measure, group, hits, of, customers, seed in zip(*(c.to_pylist() for c in batch.columns)):
                times = np.random.default_rng(seed % 2**63).poisson(customers, draws)
                sums.setdefault((measure, group), np.zeros((2, draws), dtype=np.int64))[:] += np.stack([times * hits, times * of])
        for (measure, group), (hits, of) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([measure] * draws), pa.array([group] * draws), pa.array(np.arange(draws)), pa.array(hits), pa.array(of)], [*RATE, "draw", "hits", "of"]
            )

    return run


def detection_rate_intervals(labelled: DataFrame, thresholds: Sequence[int] = (1, 2, 3, 4), type_threshold: int = 2, draws: int = DRAWS) -> DataFrame:
    """Detection and false-positive rates with 95% intervals, since a few customers may stand behind them.

    Customers are drawn at random with all their rows, ``draws`` times over. How often a customer is drawn
    is a Poisson number, so no draw needs to see all customers at once. Customers with the same counts are drawn
    together, which makes the work grow with the number of different counts. A row without a customer is one of its own.
    """
    customer = ["customer_id", "_alone"]
    alone = F.when(F.col("customer_id").isNull(), F.col("transaction_id")).alias("_alone")
    labelled = stored(labelled.select("customer_id", alone, "is_fraud", "fraud_type", "risk_score"), "labelled-scores")  # read twice
    fraud, flagged = F.col("is_fraud"), {t: F.col("risk_score") >= t for t in thresholds}
    counts = {f"caught_{t}": F.count_if(f & fraud) for t, f in flagged.items()} | {f"false_{t}": F.count_if(f & ~fraud) for t, f in flagged.items()}
    each = labelled.groupBy(*customer).agg(F.count_if(fraud).alias("fraud"), F.count_if(~fraud).alias("genuine"), *[c.alias(n) for n, c in counts.items()])
    rate = lambda measure, group, hits, of: F.struct(F.lit(measure).alias("measure"), F.lit(group).alias("group_value"), F.col(hits).alias("hits"), F.col(of).alias("of"))
    rates = [rate(*x) for t in thresholds for x in (("detection_rate", str(t), f"caught_{t}", "fraud"), ("false_positive_rate", str(t), f"false_{t}", "genuine"))]
    types = labelled.where(fraud & F.col("fraud_type").isNotNull()).groupBy(*customer, "fraud_type").agg(F.count_if(F.col("risk_score") >= type_threshold).alias("hits"), F.count("*").alias("of"))
    each = each.select(F.inline(F.array(*rates))).unionByName(types.select(F.lit("type_detection_rate").alias("measure"), F.col("fraud_type").alias("group_value"), "hits", "of"))
    classes = each.groupBy(*RATE, "hits", "of").agg(F.count("*").alias("customers")).withColumn("seed", F.xxhash64(*RATE, "hits", "of"))
    classes = stored(classes, "customer-classes")

    drawn = classes.mapInArrow(_draw(draws), "measure string, group_value string, draw long, hits long, of long")
    drawn = drawn.groupBy(*RATE, "draw").agg(F.try_divide(F.sum("hits") * 100.0, F.sum("of")).alias("rate"))
    ends = drawn.groupBy(*RATE).agg(F.percentile("rate", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    whole = classes.groupBy(*RATE).agg(F.try_divide(F.sum(F.col("hits") * F.col("customers")) * 100.0, F.sum(F.col("of") * F.col("customers"))).alias("rate"))
    return whole.join(ends, RATE).select(*RATE, "rate", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))


FILLED_COLUMNS = ("amount", "transaction_country", "merchant_category", "customer_tenure_months")
ATTRIBUTES = ("merchant_category", "merchant_risk_tier", "transaction_country", "channel", "account_type", "customer_home_country", "customer_risk_segment", "dt")


def missing_at_random_test(raw: DataFrame, columns: Sequence[str] = FILLED_COLUMNS, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Chi-square test of whether values are missing equally often in all groups of an attribute.

    Rows are counted per combination of group and missing columns in one pass. With a single group, or if all or
    no values are missing, there is nothing to test and the results are null.
    """
    value = lambda a: F.col(a).cast("string") if a == "dt" else standardize_text(a)
    groups = F.array(*[F.struct(F.lit(a).alias("attribute"), value(a).alias("value")) for a in attributes])
    flags = raw.select(F.inline(groups), *[is_null_token(c).alias(f"_{c}") for c in columns])
    counts = flags.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(f"_{c}").alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("m")) for c in columns])
    pairs = counts.select("attribute", "n", F.inline(pairs)).where("column_name != attribute")
    keys = ["column_name", "attribute"]
    totals = Window.partitionBy(*keys)
    pairs = pairs.withColumns({"rows": F.sum("n").over(totals), "missing": F.sum("m").over(totals)})
    # Both terms of a group differ from what is expected by the same number of rows.
    expected = F.col("n") * F.col("missing") / F.col("rows")
    present = F.col("n") - expected
    term = (F.col("m") - expected) * (F.col("m") - expected) * (F.try_divide(F.lit(1.0), expected) + F.try_divide(F.lit(1.0), present))
    tested = pairs.withColumn("_term", term).groupBy(*keys, "rows", "missing").agg(F.sum("_term").alias("_chi"), (F.count("*") - 1).cast("int").alias("degrees"))
    valid = F.expr("degrees > 0 and missing > 0 and missing < rows")
    tested = tested.withColumn("chi_square", F.when(valid, F.col("_chi")))
    return tested.select(
        *keys, "rows", "missing", "chi_square", "degrees", _chance(chi_square_at_least("chi_square", "degrees")).alias("p_value"), F.sqrt(F.col("chi_square") / F.col("rows")).alias("strength")
    )
