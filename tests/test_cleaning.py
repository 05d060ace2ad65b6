import datetime as dt
from decimal import Decimal

from ledgerwatch.operators import cleaning as C
from tests.helpers import raw_rows


def _by_id(df, col):
    return {r["transaction_id"]: r[col] for r in df.collect()}


def test_impute_median_sees_negatives(spark):
    raw = raw_rows(spark, [{"amount": a} for a in ["-10", "2", "4", "100", None]])
    got = _by_id(C.impute_amount_median(raw), "amount")
    assert got["TXN0004"] == Decimal("3.000000")
    assert got["TXN0000"] == Decimal("-10.000000")


def test_impute_all_missing_stays_null(spark):
    raw = raw_rows(spark, [{"amount": "nan"}, {"amount": None}])
    assert set(_by_id(C.impute_amount_median(raw), "amount").values()) == {None}


def test_fill_country_from_merchant_mode(spark):
    raw = raw_rows(
        spark,
        [
            {"transaction_country": "UK"},
            {"transaction_country": "Spain"},
            {"transaction_country": "Spain"},
            {"transaction_country": None},
            {"merchant_id": "MER2", "transaction_country": None},
            {"merchant_id": None, "transaction_country": None},
        ],
    )
    got = _by_id(C.fill_country_from_merchant(raw), "transaction_country")
    assert got == {"TXN0000": "UK", "TXN0001": "Spain", "TXN0002": "Spain", "TXN0003": "Spain",
                   "TXN0004": None, "TXN0005": None}


def test_mode_ties_take_smallest(spark):
    raw = raw_rows(spark, [{"transaction_country": c} for c in ["UK", "Spain", None]])
    assert _by_id(C.fill_country_from_merchant(raw), "transaction_country")["TXN0002"] == "Spain"


def test_fill_tenure_from_first_known(spark):
    raw = raw_rows(
        spark,
        [
            {"customer_tenure_months": None, "dt": dt.date(2026, 3, 1)},
            {"customer_tenure_months": "40.0", "dt": dt.date(2026, 3, 3)},
            {"customer_tenure_months": "38", "dt": dt.date(2026, 3, 2)},
            {"customer_id": "CUST2", "customer_tenure_months": None},
        ],
    )
    got = _by_id(C.fill_tenure_from_customer(raw), "customer_tenure_months")
    assert got == {"TXN0000": 38, "TXN0001": 40, "TXN0002": 38, "TXN0003": None}


def _repair(spark, amounts, customer="CUST1"):
    df = spark.createDataFrame(
        [(f"T{i}", customer, Decimal(a)) for i, a in enumerate(amounts)],
        "transaction_id string, customer_id string, amount decimal(18,6)",
    )
    return [r["amount"] for r in C.repair_scale_errors(df).orderBy("transaction_id").collect()]


def test_repair_scale_errors(spark):
    assert _repair(spark, ["10", "10", "10", "500", "501"]) == [
        Decimal("10"), Decimal("10"), Decimal("10"), Decimal("500"), Decimal("5.01"),
    ]
    assert _repair(spark, ["1", "1000"]) == [Decimal("1"), Decimal("1000")]
    assert _repair(spark, ["10", "10", "10", "600"], customer=None) == [
        Decimal("10"), Decimal("10"), Decimal("10"), Decimal("600"),
    ]


def test_dedupe_keeps_earliest_export(spark):
    raw = raw_rows(
        spark,
        [
            {"transaction_id": "A", "amount": "20", "dt": dt.date(2026, 3, 3)},
            {"transaction_id": "A", "amount": "10", "dt": dt.date(2026, 3, 2)},
            {"transaction_id": "B", "amount": None},
            {"transaction_id": "B", "amount": "5"},
        ],
    )
    got = _by_id(C.dedupe_transactions(raw), "amount")
    assert got == {"A": "10", "B": "5"}


def test_recover_category_ignores_unknown(spark):
    raw = raw_rows(
        spark,
        [
            {"merchant_category": "Unknown"},
            {"merchant_category": "Unknown"},
            {"merchant_category": "Fuel"},
            {"merchant_id": "MER2", "merchant_category": "Unknown"},
        ],
    )
    got = _by_id(C.recover_merchant_category(raw), "merchant_category")
    assert got == {"TXN0000": "Fuel", "TXN0001": "Fuel", "TXN0002": "Fuel", "TXN0003": "Unknown"}


def test_restore_acronyms_exact_only(spark):
    raw = raw_rows(spark, [{"transaction_country": "Usa", "channel": "Pos"}, {"transaction_country": "usa", "channel": "Atm"}])
    out = C.restore_acronyms(raw).orderBy("transaction_id").collect()
    assert [(r["transaction_country"], r["channel"]) for r in out] == [("USA", "POS"), ("usa", "ATM")]


def test_clean_transactions_one_row_per_id_and_typed(spark):
    raw = raw_rows(
        spark,
        [
            {"transaction_id": "A", "channel": " pos ", "transaction_country": " uk "},
            {"transaction_id": "A", "channel": " pos ", "transaction_country": " uk "},
            {"transaction_id": "B", "channel": "ONLINE", "transaction_datetime": "03/03/2026 09:05", "amount": "-4"},
            {"transaction_id": "C", "merchant_category": "nan", "merchant_id": "MER9"},
        ],
    )
    rows = {r["transaction_id"]: r for r in C.clean_transactions(raw).collect()}
    assert set(rows) == {"A", "B", "C"}
    assert rows["A"]["channel"] == "POS" and rows["A"]["transaction_country"] == "UK"
    assert rows["B"]["transaction_datetime"] == dt.datetime(2026, 3, 3, 9, 5)
    assert rows["B"]["amount"] == Decimal("4")
    assert rows["C"]["merchant_category"] == "Unknown"


def test_clean_does_not_depend_on_partitioning(spark):
    raw = raw_rows(spark, [{"customer_id": f"CUST{i % 3}", "amount": str(i % 17 + 1)} for i in range(60)])
    a = sorted(map(tuple, C.clean_transactions(raw.repartition(1)).collect()))
    b = sorted(map(tuple, C.clean_transactions(raw.repartition(7)).collect()))
    assert a == b


def test_joins_of_a_hot_card_are_split_without_stored_lookups(spark):
    rows = [{"customer_id": "HOT" if i % 3 else f"C{i}", "merchant_id": f"M{i % 40}", "amount": str(i % 90 + 1)} for i in range(6000)]
    typed = C.typed_exports(raw_rows(spark, rows)).repartition(6)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        clean = C.clean_typed(typed, materialize=False)
        assert len(clean.collect()) == len(rows)
        plan = clean._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert plan.count("skew=true") >= 2, plan  # the lookups by customer before and after removing duplicates
