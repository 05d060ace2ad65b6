"""Limits and forecasts per weekday, worked out by hand or day by day in Python."""

import datetime as dt
import math
import statistics
from decimal import Decimal

from ledgerwatch.operators.volumes import alert_workload_forecast, learned_volume_limits

MONDAY = dt.date(2026, 3, 2)


def day(k):
    return MONDAY + dt.timedelta(days=k)


def usual_range(past, width):
    if len(past) < 3:
        return None, None, None
    middle = statistics.median(past)
    reach = width * max(1.4826 * statistics.median(abs(n - middle) for n in past), math.sqrt(middle))
    return Decimal(str(middle)), max(0, math.ceil(middle - reach)), math.floor(middle + reach)


def test_limits_follow_the_weekday_and_bear_odd_days(spark):
    counts = [(40 if k % 7 < 5 else 9) + k * 5 % 4 for k in range(80)]
    counts[30], counts[45], counts[51], counts[1] = 0, 120, 12, 0  # an empty day, a flood, half a day, an early gap
    ids = [(f"{day(k):%Y%m%d}",) for k, n in enumerate(counts) for _ in range(n)]
    fact = spark.createDataFrame([*ids, (None,)], "date_id string")
    found = {r["date_id"]: tuple(r)[1:] for r in learned_volume_limits(fact).collect()}
    expected = {}
    for k, n in enumerate(counts):
        middle, low, high = usual_range([counts[j] for j in range(k % 7, k, 7) if k - j <= 56], 4)
        expected[f"{day(k):%Y%m%d}"] = (n, middle, low, high, n > 0 if low is None else low <= n <= high)
    assert found == expected
    assert [k for k in range(80) if not found[f"{day(k):%Y%m%d}"][-1]] == [1, 30, 45, 51]


def test_no_rows_give_no_limits_and_no_forecast(spark):
    assert learned_volume_limits(spark.createDataFrame([], "date_id string")).count() == 0
    assert alert_workload_forecast(spark.createDataFrame([], "transaction_datetime timestamp_ntz, risk_score int")).count() == 0


def test_forecast_covers_the_coming_days(spark):
    # Four weeks: on Mondays 10, 12, 14 and 12 alerts, on Tuesdays one in the last week only, otherwise none.
    alerts = {0: 10, 7: 12, 14: 14, 21: 12, 22: 1}
    at = lambda k: dt.datetime.combine(day(k), dt.time(12))
    rows = [(at(k), 2) for k, n in alerts.items() for _ in range(n)] + [(at(k), 1) for k in (0, 27)] + [(None, 5)]
    found = [tuple(r) for r in alert_workload_forecast(spark.createDataFrame(rows, "transaction_datetime timestamp_ntz, risk_score int")).orderBy("alert_date").collect()]
    assert found[0] == (day(28), Decimal("12.0"), 6, 18)  # 12 and twice the square root of 12 to both sides
    assert found[1:] == [(day(28 + k), Decimal("0.0"), 0, 0) for k in range(1, 7)]
