"""Declared schemas and column lists of the raw exports and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen text columns of a raw export, in export order; `dt` is the
# export date and comes from the folder layout or the landed table.
RAW_TEXT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "merchant_id",
    "merchant_category",
    "merchant_risk_tier",
    "transaction_country",
    "channel",
    "transaction_datetime",
    "amount",
    "account_type",
    "customer_home_country",
    "customer_tenure_months",
    "customer_risk_segment",
]
RAW_COLUMNS = RAW_TEXT_COLUMNS + ["dt"]

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS])
RAW_SCHEMA = T.StructType(list(RAW_TEXT_SCHEMA.fields) + [T.StructField("dt", T.DateType(), True)])

# The seven categorical columns that cleaning standardizes.
CATEGORICAL_COLUMNS = [
    "channel",
    "merchant_category",
    "transaction_country",
    "customer_home_country",
    "account_type",
    "merchant_risk_tier",
    "customer_risk_segment",
]

# Working precision of amounts during cleaning; the warehouse stores cents.
AMOUNT_TYPE = T.DecimalType(18, 6)
STORED_AMOUNT_TYPE = T.DecimalType(12, 2)

CLEAN_SCHEMA_DDL = (
    "transaction_id string, customer_id string, merchant_id string, merchant_category string, "
    "merchant_risk_tier string, transaction_country string, channel string, "
    "transaction_datetime timestamp_ntz, amount decimal(18,6), account_type string, "
    "customer_home_country string, customer_tenure_months int, customer_risk_segment string, dt date"
)

FACT_DDL = (
    "transaction_id string, customer_id string, merchant_id string, location_id string, "
    "channel_id string, date_id string, transaction_time string, amount decimal(12,2)"
)
DIM_CUSTOMER_DDL = (
    "customer_id string, account_type string, home_country string, tenure_months int, risk_segment string"
)
DIM_MERCHANT_DDL = "merchant_id string, category string, risk_tier string, country string"
DIM_LOCATION_DDL = "location_id string, country string"
DIM_CHANNEL_DDL = "channel_id string, channel_type string"
DIM_DATE_DDL = (
    "date_id string, full_date date, month int, quarter int, day_of_week string, is_weekend boolean"
)

# Star tables with their declared schema and primary key, dimensions first so
# that loading in this order never leaves a fact row without its dimension.
STAR_TABLES = {
    "dim_customer": (DIM_CUSTOMER_DDL, "customer_id"),
    "dim_merchant": (DIM_MERCHANT_DDL, "merchant_id"),
    "dim_location": (DIM_LOCATION_DDL, "location_id"),
    "dim_channel": (DIM_CHANNEL_DDL, "channel_id"),
    "dim_date": (DIM_DATE_DDL, "date_id"),
    "fact_transactions": (FACT_DDL, "transaction_id"),
}

# Fact foreign keys and the dimension each one references.
FACT_FOREIGN_KEYS = {
    "customer_id": "dim_customer",
    "merchant_id": "dim_merchant",
    "location_id": "dim_location",
    "channel_id": "dim_channel",
    "date_id": "dim_date",
}
