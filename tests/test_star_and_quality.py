import datetime as dt
from decimal import Decimal

import pytest
from ledgerwatch.operators import star as D
from ledgerwatch.schemas import CLEAN_SCHEMA_DDL


def _clean(spark, rows):
    base = ("T", "C1", "M1", "Fuel", "Low", "France", "POS", dt.datetime(2025, 6, 1, 9, 30), Decimal("10.005"),
            "Current", "UK", 12, "Low", dt.date(2025, 6, 1))
    out = []
    for i, r in enumerate(rows):
        values = list(base)
        values[0] = f"T{i}"
        for idx, v in r.items():
            values[idx] = v
        out.append(tuple(values))
    return spark.createDataFrame(out, CLEAN_SCHEMA_DDL)


def test_dim_location_keeps_existing_ids(spark):
    clean = _clean(spark, [{5: "France"}, {5: "Austria"}, {5: None}])
    existing = spark.createDataFrame([("LOC001", "France")], "location_id string, country string")
    got = {r["country"]: r["location_id"] for r in D.dim_location(clean, existing).collect()}
    assert got == {"France": "LOC001", "Austria": "LOC002"}
    fresh = {r["country"]: r["location_id"] for r in D.dim_location(clean).collect()}
    assert fresh == {"Austria": "LOC001", "France": "LOC002"}


def test_ids_grow_past_width(spark):
    clean = _clean(spark, [{6: "Contactless"}])
    existing = spark.createDataFrame([("CH99", "ATM")], "channel_id string, channel_type string")
    got = {r["channel_type"]: r["channel_id"] for r in D.dim_channel(clean, existing).collect()}
    assert got == {"ATM": "CH99", "Contactless": "CH100"}


def test_dim_date_attributes(spark):
    row = D.dim_date(_clean(spark, [{}])).first()
    assert (row["date_id"], row["month"], row["quarter"], row["day_of_week"], row["is_weekend"]) == (
        "20250601", 6, 2, "Sunday", True,
    )


def test_fact_keeps_rows_without_location(spark):
    clean = _clean(spark, [{}, {5: None}])
    star = D.build_star(clean)
    fact = {r["transaction_id"]: r for r in star["fact_transactions"].collect()}
    assert fact["T1"]["location_id"] is None
    assert fact["T0"]["amount"] == Decimal("10.01")
    assert fact["T0"]["transaction_time"] == "09:30:00"


def test_star_join_one_row_per_fact_row(spark):
    clean = _clean(spark, [{9: "Current"}, {9: "Savings"}])
    joined = D.star_join(D.build_star(clean), D.resolve_customers(clean))
    assert joined.count() == 2
    assert joined.first()["transaction_datetime"] == dt.datetime(2025, 6, 1, 9, 30)
