"""Backtests, rule tuning, incidents and tests of significance against plain versions."""

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from ledgerwatch.functions.distributions import gamma_shares
from ledgerwatch.operators import evaluation as E
from ledgerwatch.operators import profiling as P
from ledgerwatch.operators import signals as S
from ledgerwatch.operators import significance as G
from ledgerwatch.operators import star as D
from tests.helpers import raw_rows

RNG = np.random.default_rng(7)
START = dt.datetime(2026, 3, 2)
TX = (
    "transaction_id string, customer_id string, merchant_id string, transaction_datetime timestamp_ntz, "
    "amount decimal(12,2), country string, channel_type string, is_fraud boolean, fraud_type string"
)


def transactions(n=160):
    rows = []
    for k in range(n):
        minutes = int(RNG.integers(0, 6)) * 1440 + int(RNG.choice([5, 9, 10, 11])) * 60 + int(RNG.integers(0, 8)) * 15
        fraud = bool(RNG.random() < 0.25)
        rows.append(
            (
                f"T{k:03d}", None if k % 29 == 0 else f"C{RNG.integers(0, 6)}", f"M{RNG.integers(0, 5)}", None if k % 31 == 0 else START + dt.timedelta(minutes=minutes),
                Decimal(int(RNG.choice([500, 1000, 1250, 3800, 9000]))) / 100, str(RNG.choice(["UK", "France"])), str(RNG.choice(["Online", "POS"])),
                fraud, str(RNG.choice(["velocity", "odd_hour"])) if fraud else None,
            )
        )
    return rows


ROWS = transactions()


@pytest.fixture(scope="module")
def tx(spark):
    return spark.createDataFrame(ROWS, TX)


def plain_scores(rows, hours=3, factor=5, count=4, new_factor=3):
    """Risk score of every row, by comparing it with all others."""
    out = {}
    for r in rows:
        own = [x for x in rows if x[1] == r[1] is not None]
        timed = sorted((x[3], x[0], x) for x in own if x[3]) if r[3] else []
        median = statistics.median(x[4] for x in own) if own else Decimal("Infinity")
        before = [x for t, i, x in timed if (t, i) < (r[3], r[0])]
        last = before[-1] if before else None
        recent = [x for t, _, x in timed if r[3] - dt.timedelta(hours=1) < t <= r[3]]
        new = bool(timed) and not any(x[2] == r[2] for x in before)
        fired = [
            last is not None and r[3] - last[3] <= dt.timedelta(hours=hours) and last[5] != r[5], r[4] > factor * median, r[3] is not None and r[3].hour < 5,
            len(recent) >= count, new and r[4] > new_factor * median, r[6] == "Online",
        ]
        out[r[0]] = sum(fired)
    return out


def share(part, whole):
    return (Decimal(part * 100) / Decimal(whole)).quantize(Decimal("0.01"), "ROUND_HALF_UP") if whole else None


def test_backtest_equals_replaying_each_day(tx):
    scored = S.score_signals(tx.where("transaction_datetime is not null"), by_day=True)
    found = {r["txn_date"]: tuple(r)[1:] for r in E.daily_alert_record(scored).collect()}
    expected = {}
    for day in sorted({r[3].date() for r in ROWS if r[3]}):
        known = [r for r in ROWS if r[3] and r[3].date() <= day]
        scores = plain_scores(known)
        today = [(scores[r[0]] >= 2, r[7]) for r in known if r[3].date() == day]
        flagged, fraud, caught = sum(a for a, _ in today), sum(b for _, b in today), sum(a and b for a, b in today)
        expected[day] = (len(today), flagged, fraud, caught, share(caught, fraud), share(flagged - caught, len(today) - fraud))
    assert found == expected


def test_rules_are_graded_like_scoring_anew(tx):
    met = S.cutoffs_met(tx, {signal: values for signal, (_, values) in E.RULE_CUTOFFS.items()})
    rules = {tuple(r)[:5]: r for r in E.tune_alert_rule(met.join(tx.select("transaction_id", "is_fraud"), "transaction_id")).collect()}
    assert len(rules) == 324
    fraud = {r[0]: r[7] for r in ROWS}
    for rule in [(3, 5, 4, 3), (1, 8, 5, 5), (6, 3, 3, 2), (1, 3, 4, 5)]:
        scores = plain_scores(ROWS, *rule)
        for threshold in (1, 2, 3, 4):
            flagged = [i for i, s in scores.items() if s >= threshold]
            caught = sum(fraud[i] for i in flagged)
            row = rules[*rule, threshold]
            assert (row["flagged"], row["caught"], row["false_alarms"]) == (len(flagged), caught, len(flagged) - caught)
            assert row["detection_rate"] == share(caught, sum(fraud.values()))
    results = [(r["caught"], r["false_alarms"]) for r in rules.values()]
    for r in rules.values():
        own = (r["caught"], r["false_alarms"])
        assert r["is_best"] == (not any(c >= own[0] and f <= own[1] and (c, f) != own for c, f in results))


@pytest.mark.parametrize("gap", [0, 60, 900])
def test_incidents_equal_walking_through_alerts(tx, gap):
    scored = {r["transaction_id"]: r for r in S.score_signals(tx).collect()}
    alerts = sorted((r for r in scored.values() if r["risk_score"] >= 1), key=lambda r: (str(r["customer_id"]), r["transaction_datetime"] or START, r["transaction_id"]))
    incidents = []
    for r in alerts:
        last = incidents[-1][-1] if incidents else None
        alone = r["customer_id"] is None or r["transaction_datetime"] is None
        same = last is not None and not alone and last["transaction_datetime"] and last["customer_id"] == r["customer_id"]
        if same and r["transaction_datetime"] - last["transaction_datetime"] <= dt.timedelta(minutes=gap):
            incidents[-1].append(r)
        else:
            incidents.append([r])
    expected = [
        (x[0]["transaction_id"], x[0]["customer_id"], x[0]["transaction_datetime"], x[-1]["transaction_datetime"], len(x), sum(r["amount"] for r in x),
         max(r["risk_score"] for r in x), [s for s in S.SIGNALS if any(r[s] for r in x)])
        for x in incidents
    ]
    # A row without a time stands between others of its customer in this walk; it never joins them.
    expected.sort(key=lambda x: (-x[6], -x[5], x[0]))
    found = sorted(E.alert_incidents(S.score_signals(tx), 1, gap).collect(), key=lambda r: r["rank"])
    untimed = {r["customer_id"] for r in alerts if r["transaction_datetime"] is None}
    keep = lambda c: c not in untimed or c is None
    assert [tuple(r)[:8] for r in found if keep(r["customer_id"])] == [x for x in expected if keep(x[1])]
    assert [r["rank"] for r in found] == list(range(1, len(found) + 1)) and sum(r["alerts"] for r in found) == len(alerts)


def test_purchase_points_equal_checking_every_period(tx):
    days = 3
    rows = [(r[1], r[2], r[3].date(), r[7]) for r in ROWS if r[1] and r[3]]
    customers, first = {r[0] for r in rows}, {}
    for c, _, d, fraud in rows:
        if fraud:
            first[c] = min(d, first.get(c, d))
    visited = lambda c, m, end: any(r[0] == c and r[1] == m and not r[3] and end - dt.timedelta(days=days) <= r[2] < end for r in rows)
    found = {r["merchant_id"]: r for r in G.common_purchase_points(tx, days).collect()}
    assert found.keys() == {r[1] for r in rows if not r[3]}
    for m, r in found.items():
        victims = sum(visited(c, m, end) for c, end in first.items())
        expected = sum(visited(c, m, end) for end in first.values() for c in customers) / len(customers)
        chance = 1 - sum(math.exp(-expected) * expected**k / math.factorial(k) for k in range(victims))
        assert r["victims"] == victims and math.isclose(r["expected"], expected, abs_tol=1e-12) and math.isclose(r["p_value"], chance, abs_tol=1e-9)


def test_intervals_lie_where_drawing_customers_puts_them(spark):
    rates = [int(RNG.integers(0, 6)) for _ in range(60)]  # alerts of 5 fraud rows for each of 60 customers
    rows = [(f"T{c}-{k}", f"C{c}", 3 if k < hits else 0, k < 5, "velocity" if k < 5 else None) for c, hits in enumerate(rates) for k in range(8)]
    labelled = spark.createDataFrame(rows, "transaction_id string, customer_id string, risk_score int, is_fraud boolean, fraud_type string")
    found = {(r["measure"], r["group_value"]): r for r in G.detection_rate_intervals(labelled).collect()}
    drawn = np.sort(RNG.choice(rates, (40_000, 60)).mean(axis=1)) * 20
    for key in [("detection_rate", "2"), ("type_detection_rate", "velocity")]:
        r = found[key]
        assert math.isclose(r["rate"], sum(rates) / 3)
        assert drawn[400] <= r["low"] <= drawn[1600] and drawn[-1600] <= r["high"] <= drawn[-400]
    assert tuple(found["detection_rate", "4"])[2:] == (0, 0, 0) and tuple(found["false_positive_rate", "1"])[2:] == (0, 0, 0)
    assert len(found) == 9
    none = {r["measure"]: tuple(r)[2:] for r in G.detection_rate_intervals(labelled.where("not is_fraud")).collect()}
    assert none == {"detection_rate": (None, None, None), "false_positive_rate": (0, 0, 0)}


def test_chances_equal_adding_up_terms():
    shapes, x = np.array([1.0, 3, 8, 8, 40]), np.array([0.5, 7, 2, 30, 41])
    terms = [sum(math.exp(-z) * z**k / math.factorial(k) for k in range(int(a))) for a, z in zip(shapes, x)]
    lower, upper = gamma_shares(shapes, x)
    assert np.allclose(upper, terms, rtol=1e-12) and np.allclose(lower + upper, 1)


def test_missing_values_are_tested_per_group(spark):
    # Amounts are missing on 6 of 10 rows at one channel and on 1 of 10 at the other.
    rows = [{"channel": c, "amount": " NaN " if k < n else "5", "merchant_category": "fuel"} for c, n in ((" pos", 6), ("Online", 1)) for k in range(10)]
    found = {(r["column_name"], r["attribute"]): r for r in G.missing_at_random_test(raw_rows(spark, rows)).collect()}
    assert len(found) == 30
    r = found["amount", "channel"]
    chi = 2 * 2.5**2 / 3.5 + 2 * 2.5**2 / 6.5
    assert (r["rows"], r["missing"], r["degrees"]) == (20, 7, 1)
    assert math.isclose(r["chi_square"], chi) and math.isclose(r["p_value"], math.erfc(math.sqrt(chi / 2))) and math.isclose(r["strength"], math.sqrt(chi / 20))
    assert found["amount", "merchant_category"]["chi_square"] is None and found["transaction_country", "channel"]["p_value"] is None


def test_dependencies_equal_counting(spark):
    cols = ["a", "b", "c"]
    rows = [tuple(None if RNG.random() < 0.1 else f"{c}{RNG.integers(0, n)}" for c, n in zip(cols, (4, 3, 1))) for _ in range(60)]
    found = {(r["determinant"], r["dependent"]): tuple(r)[2:] for r in P.attribute_dependencies(spark.createDataFrame(rows, "a string, b string, c string"), cols).collect()}
    assert len(found) == 6
    for (x, y), result in found.items():
        pairs = [(r[cols.index(x)], r[cols.index(y)]) for r in rows if None not in (r[cols.index(x)], r[cols.index(y)])]
        by_key = defaultdict(Counter)
        for a, b in pairs:
            by_key[a][b] += 1
        exceptions = sum(sum(n.values()) - max(n.values()) for n in by_key.values())
        base = len(pairs) - max(Counter(b for _, b in pairs).values())
        assert result == (len(pairs), len(by_key), sum(len(n) > 1 for n in by_key.values()), exceptions, share(base - exceptions, base))


def test_merchant_history_follows_corrected_records(spark):
    week = lambda k: dt.date(2025, 1, 6) + dt.timedelta(weeks=k)
    records = [
        ("R1", "M1", "unknown", " low", None, week(0)), ("R2", "M1", None, "High", "uk", week(1)), ("R9", "M1", "fuel", "Low", "uk", week(1)),
        ("R4", "M1", None, None, " UK ", week(2)), ("R5", "M1", "Fuel", "medium", "UK", week(3)), ("R6", "M1", "Fuel", "Low", "UK", week(4)), ("R7", "M2", "n/a", None, None, week(2)),
    ]
    register = spark.createDataFrame(records, "record_id string, merchant_id string, category string, risk_tier string, country string, as_of date")
    before = lambda k: week(k) - dt.timedelta(days=1)
    assert sorted(map(tuple, D.merchant_history(register).collect())) == [
        ("M1", week(0), before(1), False, "Unknown", "Low", None), ("M1", week(1), before(3), False, "Fuel", "Low", "UK"),
        ("M1", week(3), before(4), False, "Fuel", "Medium", "UK"), ("M1", week(4), None, True, "Fuel", "Low", "UK"), ("M2", week(2), None, True, "Unknown", None, None),
    ]
