"""Profiles of exports and rate reports, against values worked out by hand."""

import datetime as dt

from ledgerwatch.operators import cleaning, evaluation, profiling
from tests.helpers import raw_rows

DAY1, DAY2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def rows_of(df, *columns):
    return sorted((tuple(None if r[c] is None else float(r[c]) if "pct" in c or "rate" in c else r[c] for c in columns) for r in df.collect()), key=str)


def test_null_tokens_become_null_and_other_text_stays(spark):
    raw = raw_rows(spark, [{"channel": t} for t in ("nan", "N/A", "", "  ", None, " pos ", "Nanna")])
    found = cleaning.normalize_null_tokens(raw).orderBy("transaction_id").collect()
    assert [r["channel"] for r in found] == [None, None, None, None, None, " pos ", "Nanna"]


def test_null_profile_counts_each_column(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a int, b string")
    assert rows_of(profiling.null_profile(df), "column_name", "missing", "missing_pct") == [("a", 1, 33.33), ("b", 2, 66.67)]


def test_variants_count_the_spellings_of_a_value(spark):
    raw = raw_rows(spark, [{"channel": t} for t in ("POS", "pos", " pos", "POS", "Online")])
    found = profiling.profile_value_variants(raw, ["channel"])
    assert rows_of(found, "value", "variants", "rows") == [("Online", 1, 1), ("POS", 3, 4)]


def test_day_drift_lists_values_new_on_that_day(spark):
    raw = raw_rows(
        spark,
        [
            {"channel": "POS", "dt": DAY1},
            {"channel": "pos", "dt": DAY2, "transaction_datetime": "soon"},
            {"channel": "ATM", "dt": DAY2},
            {"channel": "Online", "dt": DAY2 + dt.timedelta(days=1)},
        ],
    )
    found = profiling.profile_day_drift(raw, "2026-03-03", ["channel"])
    assert rows_of(found, "column_name", "value", "rows") == [("channel", "ATM", 1), ("transaction_datetime", None, 1)]


def test_missingness_has_a_group_for_missing_values(spark):
    raw = raw_rows(spark, [{"channel": c, "amount": a} for c, a in (("POS", "1"), ("pos", "nan"), (None, None), ("POS", "2"))])
    found = profiling.missingness_by_group(raw)
    assert rows_of(found, "group_value", "rows", "missing", "missing_pct") == [("POS", 3, 1, 33.33), (None, 1, 1, 100.0)]


def test_unreadable_values_are_listed_with_their_reason(spark):
    raw = raw_rows(spark, [{}, {"amount": "ten", "customer_tenure_months": "long"}, {"transaction_datetime": "2026-02-30 10:00:00"}, {"amount": "nan"}])
    found = profiling.quarantine_reasons(raw)
    assert rows_of(found, "transaction_id", "reason", "raw_value") == [
        ("TXN0001", "bad_amount", "ten"),
        ("TXN0001", "bad_tenure", "long"),
        ("TXN0002", "bad_datetime", "2026-02-30 10:00:00"),
    ]


def test_rates_per_tier_and_per_signal(spark):
    labelled = spark.createDataFrame(
        [("Low", "High", True, True), ("Low", "Low", False, True), ("High", "Low", False, False)],
        "risk_tier string, risk_segment string, is_fraud boolean, odd_hour boolean",
    )
    assert rows_of(evaluation.fraud_rate_by_risk_tier(labelled), "dimension", "value", "transactions", "fraud", "fraud_rate") == [
        ("customer_risk_segment", "High", 1, 1, 100.0),
        ("customer_risk_segment", "Low", 2, 0, 0.0),
        ("merchant_risk_tier", "High", 1, 0, 0.0),
        ("merchant_risk_tier", "Low", 2, 1, 50.0),
    ]
    assert rows_of(evaluation.signal_trigger_rates(labelled, ["odd_hour"]), "signal", "fired", "trigger_rate") == [("odd_hour", 2, 66.67)]
