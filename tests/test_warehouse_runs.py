"""Loads, daily runs and reports with expected values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerwatch import jobs
from ledgerwatch.operators import cleaning as C
from ledgerwatch.operators import evaluation as E
from ledgerwatch.operators import profiling as P
from ledgerwatch.operators import signals as S
from ledgerwatch.operators import star as D
from ledgerwatch.plans import star_job, warehouse
from ledgerwatch.schemas import STAR_TABLES
from ledgerwatch.sources import raw_zone, versioned
from ledgerwatch.sources.tables import scan_catalog_table
from tests.helpers import raw_rows

DAY = dt.date(2026, 3, 2)
SCORED = "transaction_id string, customer_id string, transaction_datetime timestamp_ntz, amount decimal(12,2), channel_type string, category string, country string, risk_score int, is_fraud boolean"


def day(k):
    return DAY + dt.timedelta(days=k)


def conflicting(spark):
    """Two rows say UK and Savings, one says France and Current."""
    common = {"customer_id": "C1", "merchant_id": "M1"}
    rows = [{"customer_home_country": "UK", "account_type": "Savings"}, {"customer_home_country": "France"}, {"customer_home_country": "uk ", "account_type": "savings"}]
    return C.clean_transactions(raw_rows(spark, [common | r for r in rows]))


def test_star_join_settles_conflicting_customers_by_majority(spark):
    clean = conflicting(spark)
    rows = D.star_join(D.build_star(clean), D.resolve_customers(clean)).collect()
    assert [(r["home_country"], r["account_type"]) for r in rows] == [("UK", "Savings")] * 3


def test_full_load_publishes_or_refuses(spark, work):
    clean = conflicting(spark)
    star = star_job.build_star_files(spark, clean, f"{work}/star").tables
    with pytest.raises(warehouse.KeyViolationError, match="dim_customer"):
        warehouse.load_warehouse_full(spark, star, f"{work}/warehouse", "test_warehouse")
    assert versioned.current_versions(spark, f"{work}/warehouse") == {}
    star["dim_customer"] = D.resolve_customers(clean)
    for _ in range(2):  # a rerun gives the same
        counts = {r["table_name"]: r["row_count"] for r in warehouse.load_warehouse_full(spark, star, f"{work}/warehouse", "test_warehouse").collect()}
        assert counts == {"fact_transactions": 3, "dim_customer": 1, "dim_merchant": 1, "dim_location": 1, "dim_channel": 1, "dim_date": 1}
    fact = scan_catalog_table(spark, "test_warehouse.fact_transactions")
    assert dict(fact.dtypes)["amount"] == "decimal(12,2)" and fact.count() == 3


def seed(spark):
    empty = {name: spark.createDataFrame([], ddl) for name, (ddl, _) in STAR_TABLES.items()}
    old = [("OLD", "C0", "M0", None, None, "20260101", "10:00:00", Decimal("3.00"))]
    return empty | {"fact_transactions": spark.createDataFrame(old, STAR_TABLES["fact_transactions"][0])}


def test_approximate_repair_leaves_two_rows_alone(spark):
    rows = [("A", Decimal("1")), ("A", Decimal("1000")), ("B", Decimal("10")), ("B", Decimal("10")), ("B", Decimal("1000"))]
    table = spark.createDataFrame(rows, "customer_id string, amount decimal(18,6)")
    for exact in (True, False):
        found = sorted((r["customer_id"], int(r["amount"])) for r in C.repair_scale_errors(table, exact=exact).collect())
        assert found == [("A", 1), ("A", 1000), ("B", 10), ("B", 10), ("B", 10)]


def test_any_text_survives_the_raw_zone(spark, work):
    texts = ["", None, "\ue000", "\ue000\ue000", ' "a", \n b ', "x\ue000"]
    raw = raw_rows(spark, [{"merchant_category": t} for t in texts])
    raw_zone.land_raw_exports(raw, work)
    found = {r["transaction_id"]: r["merchant_category"] for r in raw_zone.read_raw_exports(spark, work).collect()}
    assert found == {f"TXN{k:04d}": t for k, t in enumerate(texts)}


def test_excess_of_hotspots_is_rounded_once(spark):
    # 1 fraud row of 200 at POS, none of 200 online: each side is 0.5 away from what is expected, which is exact.
    rows = [(f"T{k}", "C", dt.datetime(2026, 3, 2, 12), Decimal(5), "POS" if k < 200 else "Online", "Fuel", "UK", 0, k == 0) for k in range(400)]
    found = [r for r in E.fraud_hotspots(spark.createDataFrame(rows, SCORED)).collect() if r["dimension_1"] == "channel" and r["dimension_2"] == "hour"]
    assert sorted((r["value_1"], r["excess_fraud"], r["fraud_rate"]) for r in found) == [("Online", Decimal("-0.50"), Decimal(0)), ("POS", Decimal("0.50"), Decimal("0.50"))]


def test_outcomes_count_only_what_was_known(spark):
    t = lambda k: dt.datetime(2026, 3, 2 + k, 12)
    rows = [("A", t(0), 2), ("B", t(0), 3), ("C", t(0), 2), ("D", t(0), 1), ("E", t(1), 2), ("F", None, 4)]
    scored = spark.createDataFrame(rows, "transaction_id string, transaction_datetime timestamp_ntz, risk_score int")
    labels = spark.createDataFrame([("A", True), ("B", True), ("D", True), ("E", False)], "transaction_id string, is_fraud boolean")
    dates = spark.createDataFrame([("A", day(5)), ("B", day(9)), ("D", day(5)), ("E", day(5))], "transaction_id string, confirmed_on date")
    found = sorted(map(tuple, E.alert_outcomes_by_day(scored, labels, dates, "2026-03-08").collect()))
    assert found == [(day(0), 3, 1, 1, Decimal("50.00")), (day(1), 1, 0, 0, Decimal("0.00"))]


def test_change_report_names_changed_columns(spark):
    fact = lambda rows: spark.createDataFrame([(i, c, "M", None, None, "20260302", "10:00:00", Decimal(a)) for i, c, a in rows], STAR_TABLES["fact_transactions"][0])
    changes = P.warehouse_change_report(fact([("A", "C1", 1), ("B", "C1", 2), ("C", None, 3)]), fact([("B", "C2", 5), ("C", None, 3), ("D", "C1", 4)]))
    assert sorted(map(tuple, changes.collect())) == [("A", "absent", [], 1, None), ("B", "changed", ["customer_id", "amount"], 2, 5), ("D", "added", [], None, 4)]


def test_lift_patterns_and_flags(spark):
    # Signals that fire, and whether the row is fraud.
    rows = [({"velocity"}, True), ({"velocity"}, False), ({"velocity", "odd_hour"}, True), (set(), False), (set(), True), ({"odd_hour"}, False)]
    ddl = "transaction_id string, risk_score int, is_fraud boolean, " + ", ".join(f"{s} boolean" for s in S.SIGNALS)
    labelled = spark.createDataFrame([(f"T{k}", len(on), fraud, *(s in on for s in S.SIGNALS)) for k, (on, fraud) in enumerate(rows)], ddl)
    lift = {r["signal"]: tuple(r)[1:] for r in E.signal_lift(labelled).collect()}
    assert lift["velocity"] == pytest.approx((3, 2, 200 / 3, 200 / 3, 2)) and lift["odd_hour"][:2] == (2, 1) and lift["geo_mismatch"][:1] == (0,)
    patterns = {r["pattern"]: (r["transactions"], r["fraud"], r["fraud_rate"], r["rank"]) for r in E.fraud_pattern_ranking(labelled).collect()}
    assert patterns == {"odd_hour+velocity": (1, 1, 100, 1), "velocity": (2, 1, 50, 2), "none": (2, 1, 50, 2), "odd_hour": (1, 0, 0, 4)}
    assert [r["transaction_id"] for r in S.flag_transactions(labelled).collect()] == ["T2"]


def test_summaries_per_customer_and_merchant(spark):
    t = lambda h: dt.datetime(2026, 3, 2, h)
    rows = [("A", "C1", "M1", t(9), 10, 0, True), ("B", "C1", "M2", t(8), 30, 3, False), ("C", None, "M1", None, 5, 2, False), ("D", None, "M1", t(7), 6, 0, True)]
    table = spark.createDataFrame([(*r[:4], Decimal(r[4]), r[5], r[6], "Fuel", "Low") for r in rows],
        "transaction_id string, customer_id string, merchant_id string, transaction_datetime timestamp_ntz, amount decimal(12,2), risk_score int, is_fraud boolean, category string, risk_tier string")
    customers = {r["customer_id"]: tuple(r)[1:] for r in E.customer_risk_summary(table).collect()}
    assert customers == {"C1": (2, 40, 20, 2, 3, 1, t(8), t(9)), None: (2, 11, Decimal("5.5"), 1, 2, 1, t(7), t(7))}
    merchants = {r["merchant_id"]: tuple(r)[1:] for r in E.merchant_fraud_exposure(table).collect()}
    assert merchants == {"M1": ("Fuel", "Low", 3, 2, 16, Decimal("66.67")), "M2": ("Fuel", "Low", 1, 0, 0, 0)}


def test_audit_and_curated_tables_count_rows(spark, work):
    raw = raw_rows(spark, [{"transaction_id": "A"}, {"transaction_id": "A"}, {"transaction_id": "B", "transaction_country": "France"}])
    raw.write.parquet(f"{work}/txn_export.parquet")
    stars = {"fact_transactions": 2, "dim_customer": 1, "dim_merchant": 1, "dim_location": 2, "dim_channel": 1, "dim_date": 1}
    assert {r["stage"]: r["row_count"] for r in jobs.row_count_audit(spark, work).collect()} == {"raw_rows": 3, "duplicates_removed": 1, "clean_rows": 2} | stars
    assert {r["table_name"]: r["row_count"] for r in jobs.curate_star_parquet(spark, work).collect()} == {"raw_transactions": 3} | stars
