import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwatch.plans import warehouse as W
from ledgerwatch.schemas import RAW_COLUMNS
from ledgerwatch.sources import raw_zone, versioned
from ledgerwatch.streaming import exports
from tests.helpers import raw_rows


def _sorted(df):
    return sorted((tuple(r) for r in df.select(*df.columns).collect()), key=repr)


def test_raw_zone_round_trip_keeps_bytes(spark, work):
    # Made-up export rows with awkward text: edge whitespace, quotes, commas,
    # backslashes, empty text next to real nulls, and a repeated row.
    odd = [
        {"merchant_category": " Fuel\t", "amount": ""},
        {"merchant_category": " Dining ", "amount": None, "channel": 'say "hi", ok'},
        {"merchant_category": "a\\b", "customer_tenure_months": "37.0", "dt": dt.date(2026, 3, 3)},
        {"merchant_category": "line\nbreak", "dt": dt.date(2026, 3, 3)},
    ]
    raw = raw_rows(spark, odd + odd[:1])
    zone = f"{work}/zone"
    raw_zone.land_raw_exports(raw, zone)
    assert _sorted(raw_zone.read_raw_exports(spark, zone)) == _sorted(raw)


def test_relanding_replaces_only_landed_dates(spark, work):
    zone = f"{work}/zone"
    day1 = raw_rows(spark, [{"transaction_id": "A", "dt": dt.date(2026, 3, 2)}])
    day2 = raw_rows(spark, [{"transaction_id": "B", "dt": dt.date(2026, 3, 3)}])
    raw_zone.land_raw_exports(day1.unionByName(day2), zone)
    again = raw_rows(spark, [{"transaction_id": "B2", "dt": dt.date(2026, 3, 3)}])
    raw_zone.land_raw_exports(again, zone)
    ids = sorted(r[0] for r in raw_zone.read_raw_exports(spark, zone).select("transaction_id").collect())
    assert ids == ["A", "B2"]
    day = raw_zone.read_export_day(spark, zone, "2026-03-02")
    assert [r[0] for r in day.select("transaction_id").collect()] == ["A"]
    with pytest.raises(raw_zone.ExportMissingError):
        raw_zone.read_export_day(spark, zone, "2026-03-09")


def test_upsert_is_idempotent_and_rejects_bad_keys(spark):
    existing = spark.createDataFrame([("A", "1"), ("B", "1")], "k string, v string")
    incoming = spark.createDataFrame([("B", "2"), ("C", "2")], "k string, v string")
    once = W.upsert(existing, incoming, "k")
    twice = W.upsert(once, incoming, "k")
    assert _sorted(once) == _sorted(twice) == [("A", "1"), ("B", "2"), ("C", "2")]
    with pytest.raises(W.KeyViolationError):
        W.upsert(existing, incoming.unionByName(incoming), "k")
    with pytest.raises(W.KeyViolationError):
        W.upsert(existing, spark.createDataFrame([(None, "x")], "k string, v string"), "k")


def test_versioned_publish_switches_atomically(spark, work):
    first = versioned.publish(spark, work, {"t": spark.range(3), "u": spark.range(1)})
    assert first["t"].count() == 3
    versioned.publish(spark, work, {"t": spark.range(5), "u": spark.range(2)})
    assert versioned.read_current(spark, work, "t").count() == 5
    assert versioned.read_current(spark, work, "u").count() == 2
    assert versioned.read_current(spark, work, "missing") is None


def test_stream_landing_resumes_without_repeats(spark, work):
    zone, table, ckpt = f"{work}/zone", f"{work}/table", f"{work}/ckpt"
    day1 = raw_rows(spark, [{"transaction_id": "A", "dt": dt.date(2026, 3, 2)},
                            {"transaction_id": "B", "dt": dt.date(2026, 3, 2)}])
    raw_zone.land_raw_exports(day1, zone)
    assert exports.run_landing(spark, zone, table, ckpt).count() == 2
    day2 = raw_rows(spark, [{"transaction_id": "A", "amount": "99", "dt": dt.date(2026, 3, 3)},
                            {"transaction_id": "C", "dt": dt.date(2026, 3, 3)}])
    raw_zone.land_raw_exports(day2, zone)
    landed = exports.run_landing(spark, zone, table, ckpt)
    assert landed.count() == 4
    once = {r["transaction_id"]: r for r in exports.landed_transactions(landed).collect()}
    assert sorted(once) == ["A", "B", "C"]
    assert once["A"]["dt"] == dt.date(2026, 3, 2) and once["A"]["amount"] == "10.00"
    assert landed.select(*RAW_COLUMNS).where(F.col("transaction_id") == "C").count() == 1
