"""Star-schema modelling: five dimensions and the fact from cleaned transactions.

Location and channel ids are stable: given the loaded dimension, existing
members keep their id and new members are numbered after the highest one, so
loading a new country never renumbers the fact. No dimension is assumed to be
small: adaptive execution broadcasts those that are, by their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import standardize_text
from ledgerwatch.schemas import STORED_AMOUNT_TYPE
from ledgerwatch.sources.scratch import join_lookup, stored

STAR_ORDER = ("fact_transactions", "dim_customer", "dim_merchant", "dim_location", "dim_channel", "dim_date")


def dim_customer(clean: DataFrame) -> DataFrame:
    """Distinct customer attributes; conflicting attributes give several rows,
    which the primary-key check reports."""
    return clean.select(
        "customer_id",
        "account_type",
        F.col("customer_home_country").alias("home_country"),
        F.col("customer_tenure_months").cast("int").alias("tenure_months"),
        F.col("customer_risk_segment").alias("risk_segment"),
    ).distinct()


def resolve_customers(clean: DataFrame) -> DataFrame:
    """One row per non-null customer: each attribute on its own is the customer's
    most frequent non-null value, ties taking the smallest."""
    return (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.mode("account_type", True).alias("account_type"),
            F.mode("customer_home_country", True).alias("home_country"),
            F.mode(F.col("customer_tenure_months").cast("int"), True).alias("tenure_months"),
            F.mode("customer_risk_segment", True).alias("risk_segment"),
        )
    )


def customer_history(exports: DataFrame) -> DataFrame:
    """Customer dimension with history, from export rows with one row per transaction.

    On every export date a customer's attributes are the most frequent values so far, ties to the
    smallest. A row covers the dates over which all of them stayed the same: ``valid_from`` to
    ``valid_to``, which is null for the current one. Rows without a customer are left out.

    Rows are counted per customer, date and value first, so the windows hold a few
    rows per customer and date, however active a customer is.
    """
    sources = {"account_type": "account_type", "home_country": "customer_home_country", "risk_segment": "customer_risk_segment"}
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(source).alias("value")) for name, source in sources.items()])
    daily = (
        exports.where("customer_id is not null")
        .select("customer_id", "dt", F.inline(pairs))
        .groupBy("customer_id", "attribute", "value", "dt")
        .agg(F.count("*").alias("n"))
    )
    so_far = F.sum("n").over(Window.partitionBy("customer_id", "attribute", "value").orderBy("dt"))
    # Counts only grow, so the leader on a date is the highest count seen up to then.
    lead_order = F.when(F.col("value").isNotNull(), F.struct((-F.col("so_far")).alias("order"), "value"))
    leader = F.min(lead_order).over(Window.partitionBy("customer_id", "attribute").orderBy("dt"))
    leaders = daily.withColumn("so_far", so_far).withColumn("leader", leader["value"])
    states = leaders.groupBy("customer_id", "dt").agg(
        *[F.max(F.when(F.col("attribute") == name, F.col("leader"))).alias(name) for name in sources]
    )
    return versions(states, "customer_id", "dt", list(sources))


def versions(states: DataFrame, key: str, date: str, attributes: list[str]) -> DataFrame:
    """Periods in which the attributes of a key stayed the same, from its state on each date.

    ``valid_to`` is the day before the next version starts, null for the current one. Two nulls are equal.
    """
    by_date = Window.partitionBy(key).orderBy(date)
    state = F.struct(*attributes)
    changed = F.lag(date).over(by_date).isNull() | ~state.eqNullSafe(F.lag(state).over(by_date))
    starts = states.withColumn("_changed", changed).where("_changed").withColumn("_next", F.lead(date).over(by_date))
    return starts.select(
        key, F.col(date).alias("valid_from"), F.date_sub("_next", 1).alias("valid_to"), F.col("_next").isNull().alias("is_current"), *attributes
    )


def merchant_history(register: DataFrame) -> DataFrame:
    """Merchant dimension with history, from dated records of merchant attributes.

    Of several records for one merchant and date the last one sent counts. On each
    date every attribute is the latest one known; a category never known is ``Unknown``.
    """
    attributes = ["category", "risk_tier", "country"]
    text = {c: standardize_text(c) for c in attributes}
    text["category"] = F.nullif(text["category"], F.lit("Unknown"))
    last = F.max(F.struct("record_id", *[c.alias(name) for name, c in text.items()])).alias("record")
    records = register.groupBy("merchant_id", "as_of").agg(last).select("merchant_id", "as_of", "record.*")
    so_far = Window.partitionBy("merchant_id").orderBy("as_of")
    states = records.select("merchant_id", "as_of", *[F.last(c, True).over(so_far).alias(c) for c in attributes])
    return versions(states.fillna({"category": "Unknown"}), "merchant_id", "as_of", attributes)


def dim_merchant(clean: DataFrame) -> DataFrame:
    """One row per (merchant, category, risk tier) with the modal transaction
    country, computed in the same aggregate."""
    return clean.groupBy(
        "merchant_id",
        F.col("merchant_category").alias("category"),
        F.col("merchant_risk_tier").alias("risk_tier"),
    ).agg(F.mode("transaction_country", True).alias("country"))


def number_members(
    values: DataFrame,
    value_col: str,
    id_col: str,
    prefix: str,
    width: int,
    existing: DataFrame | None = None,
    since: str | None = None,
) -> DataFrame:
    """Surrogate ids for the distinct non-null values of a small domain.

    Without ``existing`` the sorted values are numbered from 1. With it,
    existing members keep their ids, existing members absent from ``values``
    are kept, and new values are numbered in sorted order after the highest
    existing number. Ids are ``prefix`` plus at least ``width`` digits. With ``since``, a date column of
    ``values``, new values are numbered by their first date before their text, and keep that date.

    The few members are stored. Spark then knows how small they are and broadcasts them, instead of
    shuffling all transactions by a handful of countries or channels.
    """
    dated = [since] if since else []
    known = values.where(F.col(value_col).isNotNull())
    distinct = known.groupBy(value_col).agg(F.min(since).alias(since)) if since else known.select(value_col).distinct()
    fmt = f"{prefix}%0{width}d"
    if existing is None:
        ranked = distinct.withColumn("_n", F.row_number().over(Window.orderBy(*dated, value_col)))
        return stored(ranked.select(F.format_string(fmt, "_n").alias(id_col), value_col, *dated), "members")
    existing = existing.select(id_col, value_col)
    top = existing.agg(F.max(F.substring(id_col, len(prefix) + 1, 64).try_cast("int"))).first()[0] or 0
    new = distinct.join(existing, on=value_col, how="left_anti")
    # The new members of a small domain (countries, channels): numbering them
    # in one ordered window touches a handful of rows.
    ranked = new.withColumn("_n", F.lit(top) + F.row_number().over(Window.orderBy(*dated, value_col)))
    new = ranked.select(F.format_string(fmt, "_n").alias(id_col), value_col, *dated)
    return stored(existing.unionByName(new, allowMissingColumns=True), "members")


def dim_location(clean: DataFrame, existing: DataFrame | None = None, since: str | None = None) -> DataFrame:
    """Countries keyed `LOC001`, `LOC002`, ...; existing ids are kept."""
    values = clean.select(F.col("transaction_country").alias("country"), *([since] if since else []))
    return number_members(values, "country", "location_id", "LOC", 3, existing, since)


def dim_channel(clean: DataFrame, existing: DataFrame | None = None, since: str | None = None) -> DataFrame:
    """Channels keyed `CH01`, `CH02`, ...; existing ids are kept."""
    values = clean.select(F.col("channel").alias("channel_type"), *([since] if since else []))
    return number_members(values, "channel_type", "channel_id", "CH", 2, existing, since)


def date_attributes(d: Column) -> dict[str, Column]:
    """Calendar attributes of a date column."""
    return {
        "date_id": F.date_format(d, "yyyyMMdd"),
        "full_date": d,
        "month": F.month(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "day_of_week": F.date_format(d, "EEEE"),
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }


def dim_date(clean: DataFrame) -> DataFrame:
    """Observed calendar dates of the transactions, no gaps filled."""
    dates = clean.select(F.to_date("transaction_datetime").alias("d")).where(F.col("d").isNotNull()).distinct()
    attrs = date_attributes(F.col("d"))
    return dates.select(*[c.alias(name) for name, c in attrs.items()])


def fact_transactions(clean: DataFrame, locations: DataFrame, channels: DataFrame) -> DataFrame:
    """One row per cleaned transaction with dimension keys, date id, time of day
    and amount rounded half-up to cents. Unresolved keys stay null."""
    loc = locations.select("location_id", F.col("country").alias("_country"))
    ch = channels.select("channel_id", F.col("channel_type").alias("_channel"))
    ts = F.col("transaction_datetime")
    return (
        clean.join(loc, clean["transaction_country"] == loc["_country"], "left")
        .join(ch, clean["channel"] == ch["_channel"], "left")
        .select(
            "transaction_id",
            "customer_id",
            "merchant_id",
            "location_id",
            "channel_id",
            F.date_format(ts, "yyyyMMdd").alias("date_id"),
            F.date_format(ts, "HH:mm:ss").alias("transaction_time"),
            F.round(F.col("amount"), 2).cast(STORED_AMOUNT_TYPE).alias("amount"),
        )
    )


def build_star(
    clean: DataFrame,
    existing_locations: DataFrame | None = None,
    existing_channels: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The six star tables from one cleaned table, keyed by table name."""
    locations = dim_location(clean, existing_locations)
    channels = dim_channel(clean, existing_channels)
    return {
        "fact_transactions": fact_transactions(clean, locations, channels),
        "dim_customer": dim_customer(clean),
        "dim_merchant": dim_merchant(clean),
        "dim_location": locations,
        "dim_channel": channels,
        "dim_date": dim_date(clean),
    }


def timestamp_from_ids(date_id: Column, time_of_day: Column) -> Column:
    """Rebuild a `timestamp_ntz` from `yyyyMMdd` and `HH:mm:ss` text; null if either is null."""
    return F.try_make_timestamp_ntz(
        F.substring(date_id, 1, 4).try_cast("int"),
        F.substring(date_id, 5, 2).try_cast("int"),
        F.substring(date_id, 7, 2).try_cast("int"),
        F.substring(time_of_day, 1, 2).try_cast("int"),
        F.substring(time_of_day, 4, 2).try_cast("int"),
        F.substring(time_of_day, 7, 2).try_cast("int"),
    )


def star_join(star: dict[str, DataFrame], customers: DataFrame) -> DataFrame:
    """The fact joined to all dimensions, one row per fact row, with the
    transaction timestamp rebuilt from date id and time of day.

    ``customers`` has one row per customer, as :func:`resolve_customers` gives; the star's own customer
    dimension may have several, which would multiply fact rows."""
    fact = star["fact_transactions"]
    customers = stored(customers, "customers")
    merchants = (
        star["dim_merchant"]
        .where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.min(F.struct("category", "risk_tier", "country")).alias("_m"))
        .select(
            "merchant_id",
            F.col("_m.category").alias("category"),
            F.col("_m.risk_tier").alias("risk_tier"),
            F.col("_m.country").alias("merchant_country"),
        )
    )
    merchants = stored(merchants, "merchants")
    locations = star["dim_location"].select("location_id", "country")
    channels = star["dim_channel"].select("channel_id", "channel_type")
    rows = fact.join(locations, on="location_id", how="left").join(channels, on="channel_id", how="left")
    return (
        join_lookup(join_lookup(rows, merchants, "merchant_id"), customers, "customer_id")
        .select(
            "transaction_id",
            "customer_id",
            "merchant_id",
            timestamp_from_ids(F.col("date_id"), F.col("transaction_time")).alias("transaction_datetime"),
            "amount",
            "country",
            "merchant_country",
            "channel_type",
            "category",
            "risk_tier",
            "account_type",
            "home_country",
            "tenure_months",
            "risk_segment",
            "date_id",
        )
    )
