"""Customer history and the exchange of tables as CSV."""

import datetime as dt
import decimal
import random
from collections import Counter

import pytest

from ledgerwatch.operators.star import customer_history
from ledgerwatch.sources.typed_csv import read_typed_csv, write_typed_csv
from tests.helpers import raw_rows

# Made up for the test: text that CSV readers tend to change.
ODD_TEXTS = [
    None, "", " ", "a,b", 'say "hi"', '"', '""', "back\\slash", "\\", "\\\"", "two\nlines", "cr\rlf\r\nend", "\r\n", " padded\t",
    "007", "\ue000", "\ue000\ue000", "a\ue000", "\u00a0é漢😀", "#not a comment", "null", "x\x00y",
]


def test_csv_round_trip_keeps_every_value(spark, work):
    schema = "id int, text string, at timestamp_ntz, amount decimal(18,6), day date, yes boolean, last string"
    at = dt.datetime(2026, 3, 2, 23, 59, 58)
    rows = [(i, t, at, decimal.Decimal("-0.000001"), at.date(), i % 2 == 0, t) for i, t in enumerate(ODD_TEXTS)]
    rows.append((None,) * 7)
    df = spark.createDataFrame(rows, schema)
    write_typed_csv(df, f"{work}/csv")
    back = read_typed_csv(spark, f"{work}/csv", df.schema)
    assert back.schema == df.schema
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_csv_values_that_do_not_fit_fail(spark, work):
    write_typed_csv(spark.createDataFrame([("12",), ("twelve",)], "months string"), f"{work}/csv")
    with pytest.raises(Exception, match="twelve"):
        read_typed_csv(spark, f"{work}/csv", spark.createDataFrame([], "months int").schema).collect()


def expected_history(rows):
    """Versions by replaying each customer's dates one by one."""
    out = set()
    for customer in {r["customer_id"] for r in rows} - {None}:
        own = [r for r in rows if r["customer_id"] == customer]
        versions = []
        for day in sorted({r["dt"] for r in own}):
            state = []
            for column in ("account_type", "customer_home_country", "customer_risk_segment"):
                counts = Counter(r[column] for r in own if r["dt"] <= day and r[column] is not None)
                state.append(min(counts, key=lambda v: (-counts[v], v)) if counts else None)
            if not versions or versions[-1][1] != state:
                versions.append((day, state))
        for (start, state), later in zip(versions, [*versions[1:], None]):
            out.add((customer, start, later and later[0] - dt.timedelta(days=1), later is None, *state))
    return out


def test_customer_history_equals_replay(spark):
    rng = random.Random(3)
    rows = [
        {
            "transaction_id": f"T{i}",
            "customer_id": rng.choice(["C1", "C1", "C2", "C3", None]),
            "account_type": rng.choice(["Current", "Savings", None]),
            "customer_home_country": rng.choice(["UK", "Spain"]),
            "customer_risk_segment": None if i % 5 else "Low",
            "dt": dt.date(2026, 3, 1) + dt.timedelta(days=rng.randrange(20)),
        }
        for i in range(120)
    ]
    found = [tuple(r) for r in customer_history(raw_rows(spark, rows)).collect()]
    assert len(found) == len(set(found)) > 6 and set(found) == expected_history(rows)
