"""Builders of small export tables for tests."""

from __future__ import annotations

import datetime as dt

from ledgerwatch.schemas import RAW_SCHEMA, RAW_TEXT_COLUMNS

DEFAULTS = {
    "customer_id": "CUST1",
    "merchant_id": "MER1",
    "merchant_category": "Fuel",
    "merchant_risk_tier": "Low",
    "transaction_country": "UK",
    "channel": "POS",
    "transaction_datetime": "2026-03-02 10:00:00",
    "amount": "10.00",
    "account_type": "Current",
    "customer_home_country": "UK",
    "customer_tenure_months": "12",
    "customer_risk_segment": "Low",
}


def raw_rows(spark, rows):
    """Export rows from dicts; missing columns take DEFAULTS, `dt` defaults to 2026-03-02."""
    out = []
    for i, row in enumerate(rows):
        values = [row.get("transaction_id", f"TXN{i:04d}")]
        values += [row.get(c, DEFAULTS[c]) for c in RAW_TEXT_COLUMNS[1:]]
        values.append(row.get("dt", dt.date(2026, 3, 2)))
        out.append(tuple(values))
    return spark.createDataFrame(out, RAW_SCHEMA)
