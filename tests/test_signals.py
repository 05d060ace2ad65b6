import datetime as dt
from decimal import Decimal

from ledgerwatch.operators import signals as S

SCHEMA = (
    "transaction_id string, customer_id string, merchant_id string, transaction_datetime timestamp_ntz, "
    "amount decimal(12,2), country string, channel_type string, home_country string"
)
T0 = dt.datetime(2026, 3, 2, 10, 0)


def _tx(spark, rows):
    full = []
    for i, r in enumerate(rows):
        full.append(
            (
                r.get("id", f"T{i:03d}"),
                r.get("customer", "C1"),
                r.get("merchant", "M1"),
                r.get("ts", T0),
                Decimal(str(r.get("amount", 10))),
                r.get("country", "UK"),
                r.get("channel", "POS"),
                r.get("home", "UK"),
            )
        )
    return spark.createDataFrame(full, SCHEMA)


def _flags(df, col):
    return {r["transaction_id"]: r[col] for r in df.collect()}


def test_geo_mismatch_three_hour_boundary(spark):
    rows = [
        {"ts": T0, "country": "UK"},
        {"ts": T0 + dt.timedelta(hours=3), "country": "France"},
        {"ts": T0 + dt.timedelta(hours=6, minutes=1), "country": "Spain"},
        {"ts": None, "country": "Italy"},
        {"customer": None, "ts": T0, "country": "USA"},
    ]
    got = _flags(S.signal_geo_mismatch(_tx(spark, rows)), "geo_mismatch")
    assert got == {"T000": False, "T001": True, "T002": False, "T003": False, "T004": False}


def test_geo_mismatch_ties_order_by_id(spark):
    rows = [
        {"id": "A", "ts": T0, "country": "UK"},
        {"id": "B", "ts": T0, "country": "France"},
        {"id": "C", "ts": T0, "country": "France"},
        {"id": "D", "ts": T0 + dt.timedelta(minutes=1), "country": None},
        {"id": "E", "ts": T0 + dt.timedelta(minutes=2), "country": "UK"},
    ]
    got = _flags(S.signal_geo_mismatch(_tx(spark, rows)), "geo_mismatch")
    assert got == {"A": False, "B": True, "C": False, "D": False, "E": False}


def test_amount_anomaly_median(spark):
    rows = [{"amount": a} for a in [10, 10, 10, 50, 51]]
    got = _flags(S.signal_amount_anomaly(_tx(spark, rows)), "amount_anomaly")
    assert [got[f"T{i:03d}"] for i in range(5)] == [False, False, False, False, True]


def test_odd_hour_bounds(spark):
    day = dt.datetime(2026, 3, 2)
    times = [day, day + dt.timedelta(hours=4, minutes=59, seconds=59), day + dt.timedelta(hours=5), None]
    got = _flags(S.signal_odd_hour(_tx(spark, [{"ts": t} for t in times])), "odd_hour")
    assert [got[f"T{i:03d}"] for i in range(4)] == [True, True, False, False]


def test_velocity_trailing_hour(spark):
    fires = [{"ts": T0 + dt.timedelta(minutes=m)} for m in (0, 20, 40, 59)]
    got = _flags(S.signal_velocity(_tx(spark, fires)), "velocity")
    assert [got[f"T{i:03d}"] for i in range(4)] == [False, False, False, True]
    quiet = [{"ts": T0 + dt.timedelta(minutes=m)} for m in (0, 20, 40, 60)]
    assert not any(_flags(S.signal_velocity(_tx(spark, quiet)), "velocity").values())
    same_instant = [{"ts": T0} for _ in range(4)]
    assert all(_flags(S.signal_velocity(_tx(spark, same_instant)), "velocity").values())


def test_new_merchant_high_value(spark):
    rows = [
        {"merchant": "M1", "amount": 10, "ts": T0},
        {"merchant": "M1", "amount": 100, "ts": T0 + dt.timedelta(minutes=5)},
        {"merchant": "M2", "amount": 100, "ts": T0 + dt.timedelta(minutes=9)},
        {"merchant": "M3", "amount": 10, "ts": T0 + dt.timedelta(minutes=10)},
        {"merchant": "M3", "amount": 10, "ts": T0 + dt.timedelta(minutes=11)},
    ]
    got = _flags(S.signal_new_merchant_high_value(_tx(spark, rows)), "new_merchant_high_value")
    assert got == {"T000": False, "T001": False, "T002": True, "T003": False, "T004": False}


def test_score_counts_signals(spark):
    rows = [{"ts": T0 - dt.timedelta(hours=8), "channel": "Online", "amount": 500, "merchant": "M9", "country": "France"}]
    rows += [{"ts": T0 + dt.timedelta(minutes=m), "amount": 10} for m in range(5)]
    scored = {r["transaction_id"]: r for r in S.score_signals(_tx(spark, rows), with_diagnostics=True).collect()}
    first = scored["T000"]
    assert first["odd_hour"] and first["card_not_present"] and first["amount_anomaly"]
    assert first["new_merchant_high_value"] and first["foreign_country"]
    assert first["risk_score"] == 4
    for r in scored.values():
        assert r["risk_score"] == sum(int(r[s]) for s in S.SIGNALS)


def test_soft_geo_usual_country(spark):
    day = dt.timedelta(days=1)
    rows = [
        {"ts": T0, "country": "UK"},
        {"ts": T0 + day, "country": "UK"},
        {"ts": T0 + 2 * day, "country": "France"},
        {"ts": T0 + 3 * day, "country": "UK"},
        {"ts": T0 + 40 * day, "country": "Spain"},
    ]
    got = _flags(S.signal_soft_geo(_tx(spark, rows)), "soft_geo")
    assert got == {"T000": False, "T001": False, "T002": True, "T003": False, "T004": False}


def test_signals_do_not_depend_on_partitioning(spark):
    rows = [{"customer": f"C{i % 3}", "merchant": f"M{i % 5}", "amount": i % 13 + 1,
             "ts": T0 + dt.timedelta(minutes=7 * i), "country": ["UK", "France"][i % 2]} for i in range(80)]
    tx = _tx(spark, rows)
    a = sorted(map(tuple, S.score_signals(tx.repartition(1)).collect()))
    b = sorted(map(tuple, S.score_signals(tx.repartition(9)).collect()))
    assert a == b
