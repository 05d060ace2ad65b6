"""Steps whose work must grow no faster than the tables: plans without avoidable shuffles and sorts, and rows read once."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import cleaning as C
from ledgerwatch.operators import signals as S
from ledgerwatch.operators import significance as G
from ledgerwatch.operators import star as D
from ledgerwatch.operators.stats import exact_median
from ledgerwatch.plans import warehouse as W
from ledgerwatch.sources import scratch
from tests.helpers import raw_rows

JOINED = (
    "transaction_id string, customer_id string, merchant_id string, transaction_datetime timestamp_ntz, amount decimal(12,2), country string, channel_type string, "
    "category string, risk_tier string, account_type string, home_country string, tenure_months int, risk_segment string"
)


def plan(df):
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def joined(spark, visits):
    """Rows of the star join from (transaction, merchant, minute, amount) of one customer."""
    rows = [(i, "C1", m, dt.datetime(2026, 3, 2, 10, t), Decimal(a), "UK", "POS", "Fuel", "Low", "Current", "UK", 5, "Low") for i, m, t, a in visits]
    return spark.createDataFrame(rows, JOINED)


def test_few_countries_and_channels_are_broadcast(spark):
    # Many rows of two countries: what is small is the number of countries, not the table they come from.
    clean = C.typed_exports(raw_rows(spark, [{}, {"transaction_country": "France"}])).crossJoin(spark.range(1000)).drop("id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        steps = plan(D.fact_transactions(clean, D.dim_location(clean), D.dim_channel(clean)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert steps.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in steps


def test_duplicates_are_dealt_out_before_they_are_sorted(spark):
    steps = plan(C.dedupe_transactions(raw_rows(spark, [{}, {}])))
    assert "Sort" in steps and "Sort" not in steps[steps.index("Exchange hashpartitioning(transaction_id"):]


def test_more_rows_are_dealt_out_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 2)
    rows = raw_rows(spark, [{}] * 90)
    assert "hashpartitioning(transaction_id, 45)" in plan(C.dedupe_by_key(rows, size=90))
    medians = exact_median(rows.selectExpr("customer_id", "cast(amount as decimal(18,6)) as amount"), "amount", ["customer_id"])
    assert re.search(r"hashpartitioning\(customer_id, _b, 45\)", plan(medians))


@pytest.mark.parametrize("keys, way", [(2, "BroadcastHashJoin"), (1, "ShuffledHashJoin")])
def test_lookups_join_without_sorting_the_rows(spark, monkeypatch, keys, way):
    monkeypatch.setattr(scratch, "BROADCAST_KEYS", keys)
    rows = spark.createDataFrame([("A", 1), ("A", 2), ("C", 3), (None, 4)], "k string, v int")
    out = scratch.join_lookup(rows, spark.createDataFrame([("A", 10), ("B", 20)], "k string, w int"), "k")
    assert way in plan(out) and "Sort" not in plan(out)
    assert sorted((r["v"], r["w"]) for r in out.collect()) == [(1, 10), (2, 10), (3, None), (4, None)]


@pytest.mark.parametrize("by_day", [False, True])
def test_more_rows_are_scored_in_more_parts(spark, monkeypatch, by_day):
    rows = joined(spark, [(f"T{k}", f"M{k % 3}", k, 5 + k) for k in range(40)])
    usual = S.score_signals(rows, by_day=by_day)
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 2)
    scored = S.score_signals(rows, by_day=by_day)
    shuffles = lambda df: plan(df).count("Exchange hashpartitioning")
    assert "hashpartitioning(customer_id, _t, 20)" in plan(scored) and shuffles(scored) == shuffles(usual)
    assert sorted(scored.collect()) == sorted(usual.collect())


@pytest.mark.parametrize("by_day, windows", [(False, 1), (True, 2)])
def test_timelines_of_more_rows_are_sorted_in_more_parts(spark, monkeypatch, by_day, windows):
    rows = joined(spark, [(f"T{k}", f"M{k % 3}", k, 5 + k) for k in range(40)])
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 2)
    steps = plan(S.score_signals(rows, by_day=by_day))
    assert steps.count("hashpartitioning(customer_id, 20)") == windows


def test_more_rows_are_upserted_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 2)
    existing = spark.createDataFrame([(f"T{k}", "old") for k in range(20)] + [(None, "old")], "k string, v string")
    merged = W.upsert(existing, existing.where("k > 'T5'").withColumn("v", F.lit("new")), "k")
    assert plan(merged).count("hashpartitioning(k, 13)") == 2
    assert sorted((r["k"] or "", r["v"]) for r in merged.collect()) == sorted([("", "old")] + [(f"T{k}", "new" if f"T{k}" > "T5" else "old") for k in range(20)])


def test_code_for_parsing_is_short_enough_to_be_compiled(spark, work):
    raw_rows(spark, [{}]).write.parquet(f"{work}/raw")
    typed = C.typed_exports(spark.read.parquet(f"{work}/raw"))
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(typed._jdf.queryExecution().executedPlan())
    assert max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)) < 8000  # the JVM only interprets longer methods


def test_first_visits_need_no_shuffle_of_the_rows_by_merchant(spark):
    # The id X stands at both merchants at 10:05; only M2 is visited for the first time then.
    rows = joined(spark, [("A", "M1", 0, 1), ("B", "M1", 1, 1), ("D", "M1", 2, 1), ("X", "M1", 5, 90), ("X", "M2", 5, 90), ("E", None, 6, 80), ("F", None, 7, 80), ("G", "M1", 8, 1), ("H", "M1", 9, 1)])
    scored = S.signal_new_merchant_high_value(rows)
    assert {(r["transaction_id"], r["merchant_id"]) for r in scored.where("new_merchant_high_value").collect()} == {("X", "M2"), ("E", None)}
    assert not re.search(r"hashpartitioning\(customer_id, .*merchant_id.* _t", plan(scored))


@pytest.mark.parametrize("report", [ G.common_purchase_points, G.detection_rate_intervals])
def test_labelled_rows_are_read_once(spark, report):
    rows = joined(spark, [(f"T{k}", f"M{k % 3}", k, 5 + k) for k in range(40)])
    read = spark.sparkContext.accumulator(0)

    def label(transaction_id):
        read.add(1)
        return transaction_id.endswith("3")

    labelled = rows.select("*", *[(F.length("transaction_id") == k).alias(s) for k, s in enumerate(S.SIGNALS)], F.lit(2).alias("risk_score"), F.lit("Takeover").alias("fraud_type"))
    labelled = labelled.withColumn("is_fraud", F.udf(label, "boolean").asNondeterministic()("transaction_id"))
    report(labelled).collect()
    assert read.value == 40
