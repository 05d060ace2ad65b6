import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwatch.functions import parse_amount, parse_tenure, parse_timestamp, pct, standardize_text


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_standardize_text(spark):
    values = [" uk ", "pos", "ONLINE retail", "nan", "   ", "\tNaN ", " usa ", "atm", None, "N/A"]
    assert _one_col(spark, values, standardize_text) == [
        "UK", "POS", "Online Retail", None, None, None, "USA", "ATM", None, None,
    ]


def test_standardize_ignores_case_and_whitespace(spark):
    variants = ["Groceries", "GROCERIES", " groceries\t", " gRoCeRiEs"]
    assert set(_one_col(spark, variants, standardize_text)) == {"Groceries"}


def test_parse_timestamp_formats(spark):
    values = [
        "05/06/2025 10:30",
        "5/6/2025 9:05",
        "2025-06-05 10:30:00",
        "2025-6-5 9:5:0",
        " 2025-06-05 10:30:00 ",
    ]
    got = _one_col(spark, values, parse_timestamp)
    assert got == [
        dt.datetime(2025, 6, 5, 10, 30),
        dt.datetime(2025, 6, 5, 9, 5),
        dt.datetime(2025, 6, 5, 10, 30),
        dt.datetime(2025, 6, 5, 9, 5),
        dt.datetime(2025, 6, 5, 10, 30),
    ]


def test_parse_timestamp_rejects(spark):
    values = [
        "31/02/2025 10:30",
        "2025-06-05 10:30:00.123",
        "05/06/2025 10:30:15",
        "2025-06-05T10:30:00",
        "2025-02-30 10:00:00",
        "2025-06-05 24:00:00",
        "2025-06-05 10:30:60",
        "nan",
        None,
    ]
    assert _one_col(spark, values, parse_timestamp) == [None] * len(values)


def test_parse_amount_and_tenure(spark):
    assert _one_col(spark, ["12.5", "-3", "nan", "", " 7.25 ", "1e3", None], parse_amount) == [
        Decimal("12.500000"), Decimal("-3.000000"), None, None, Decimal("7.250000"), None, None,
    ]
    assert _one_col(spark, ["37", "37.0", "37.5", "x", None, " 8.00 "], parse_tenure) == [37, 37, None, None, None, 8]


def test_pct_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), None, Decimal("66.67")]
