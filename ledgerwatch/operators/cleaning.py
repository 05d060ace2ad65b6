"""Cleaning operators for raw transaction exports.

Each operator takes and returns a DataFrame with the export's column names.
Lookups (medians, modes, first values) are aggregated once per key and joined
back, never computed with a window over a whole key, so a card holding a large
share of all rows never lands in a single task. Steps are listed in the order
:func:`clean_transactions` applies them; the order changes the result.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import (
    null_if_token,
    parse_amount,
    parse_tenure,
    parse_timestamp,
    standardize_text,
    trim_unicode,
)
from ledgerwatch.functions.parsing import timestamp_parts
from ledgerwatch.operators.stats import approx_median, exact_median, first_by_order, mode_per_key
from ledgerwatch.schemas import AMOUNT_TYPE, CATEGORICAL_COLUMNS, RAW_COLUMNS
from ledgerwatch.sources.scratch import join_lookup, shuffle_parts, stored

UNKNOWN = "Unknown"
COUNTRY_COLUMNS = ("transaction_country", "customer_home_country")
# Acronyms that title-casing turns into `Usa`, `Uk`, `Pos` and `Atm`.
COUNTRY_ACRONYMS = {"Usa": "USA", "Uk": "UK"}
CHANNEL_ACRONYMS = {"Pos": "POS", "Atm": "ATM"}


def standardize_categoricals(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Trim, title-case and null-normalize the categorical columns.

    The trimmed text is a helper column of its own projection, which the
    optimizer keeps apart because the next projection uses it twice, so each
    value is trimmed once.
    """
    helpers = {f"__trim_{c}": trim_unicode(c) for c in cols}
    out = df.withColumns(helpers)
    out = out.withColumns({c: standardize_text(c, F.col(f"__trim_{c}")) for c in cols})
    return out.drop(*helpers)


def trim_and_title(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Trim and title-case only: no acronym restoring, no null tokens."""
    return df.withColumns({c: F.initcap(trim_unicode(c)) for c in cols})


def normalize_null_tokens(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null-like text becomes null; every other value stays byte for byte."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        cols = [c for c in cols if c != "transaction_id"]
    return df.withColumns({c: null_if_token(c) for c in cols})


def parse_transaction_times(
    df: DataFrame, col: str = "transaction_datetime", out: str | None = None
) -> DataFrame:
    """Parse the two export time formats into `timestamp_ntz` (null when neither fits)."""
    return df.withColumn(out or col, parse_timestamp(col))


def restore_acronyms(
    df: DataFrame,
    country_cols: Sequence[str] = COUNTRY_COLUMNS,
    channel_col: str | None = "channel",
) -> DataFrame:
    """Exact, case-sensitive restore of acronyms broken by title-casing."""
    mapping = {c: dict(COUNTRY_ACRONYMS) for c in country_cols}
    if channel_col:
        mapping[channel_col] = dict(CHANNEL_ACRONYMS)
    return remap_values(df, mapping)


def remap_values(df: DataFrame, mapping: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Replace exact values per column; other values stay."""
    exprs = {}
    for col, values in mapping.items():
        lookup = F.create_map(*[F.lit(x) for kv in values.items() for x in kv])
        exprs[col] = F.coalesce(lookup[F.col(col)], F.col(col))
    return df.withColumns(exprs)


def impute_amount_median(
    df: DataFrame, col: str = "amount", exact: bool = True, parsed: bool = False
) -> DataFrame:
    """Fill missing amounts with the median of all present amounts.

    With ``parsed=False`` the column is raw text and is parsed first. The
    global median is a one-row aggregate joined by broadcast on a constant key.
    ``exact=False`` uses a quantile sketch with at most 0.01% rank error.
    """
    out = df if parsed else df.withColumn(col, parse_amount(col))
    fill = exact_median(out, col).first()["median"] if exact else approx_median(out, col).first()["middle"]
    if fill is None:
        return out
    return out.withColumn(col, F.coalesce(F.col(col), F.lit(fill).cast(AMOUNT_TYPE)))


def fix_amount_sign(df: DataFrame, col: str = "amount") -> DataFrame:
    """Negative amounts are sign errors: take the absolute value."""
    return df.withColumn(col, F.abs(F.col(col)))


def customer_medians(
    df: DataFrame, key: str = "customer_id", col: str = "amount", exact: bool = True
) -> DataFrame:
    """Median amount per non-null key as ``key, _median``."""
    stat = exact_median(df, col, [key]) if exact else approx_median(df, col, [key])
    return stat.where(F.col(key).isNotNull()).select(key, F.col("median").alias("_median"))


def _scale_repair(col: str, factor: float, divisor: int) -> Column:
    over = F.col(col) > F.col("_median") * F.lit(factor)
    repaired = (F.col(col) / F.lit(divisor)).cast(AMOUNT_TYPE)
    return F.when(F.col("_median").isNotNull() & over, repaired).otherwise(F.col(col))


def repair_scale_errors(
    df: DataFrame,
    key: str = "customer_id",
    col: str = "amount",
    factor: float = 50,
    divisor: int = 100,
    exact: bool = True,
) -> DataFrame:
    """Divide by ``divisor``, once, any amount strictly above ``factor`` times its
    key's median; rows with a null key are never changed."""
    med = customer_medians(df, key, col, exact)
    med = stored(med, "customer-medians")
    return join_lookup(df, med, key).withColumn(col, _scale_repair(col, factor, divisor)).drop(
        "_median"
    )


def merchant_modal_country(
    df: DataFrame, key: str = "merchant_id", col: str = "transaction_country"
) -> DataFrame:
    """Per non-null merchant: most frequent non-null country and rows having one."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.mode(col, True).alias("country_mode"), F.count(col).alias("n_rows"))
    )


def fill_from_key_mode(df: DataFrame, key: str, col: str) -> DataFrame:
    """A null ``col`` takes its key's most frequent non-null value; present values stay."""
    modes = stored(mode_per_key(df, key, col, name="_mode"), "modes")
    return join_lookup(df, modes, key).withColumn(
        col, F.coalesce(F.col(col), F.col("_mode"))
    ).drop("_mode")


def fill_country_from_merchant(
    df: DataFrame, key: str = "merchant_id", col: str = "transaction_country"
) -> DataFrame:
    """A missing transaction country takes the merchant's most frequent country."""
    return fill_from_key_mode(df, key, col)


def fill_missing_category(df: DataFrame, col: str = "merchant_category", value: str = UNKNOWN) -> DataFrame:
    """A missing category becomes the sentinel ``Unknown``."""
    return df.fillna({col: value})


def fill_tenure_from_customer(
    df: DataFrame,
    key: str = "customer_id",
    col: str = "customer_tenure_months",
    order: Sequence[str] = ("dt", "transaction_id"),
    parsed: bool = False,
) -> DataFrame:
    """Missing tenure takes the customer's value from its earliest row having one,
    earliest by ``order`` and then the value itself."""
    out = df if parsed else df.withColumn(col, parse_tenure(col))
    first = stored(first_by_order(out, key, col, [*order, col], name="_first"), "first-values")
    return join_lookup(out, first, key).withColumn(
        col, F.coalesce(F.col(col), F.col("_first"))
    ).drop("_first")


def dedupe_by_key(
    df: DataFrame, key: str = "transaction_id", order: Sequence[str] | None = None, size: int | None = None
) -> DataFrame:
    """One row per key: earliest ``dt``, then the smallest remaining columns in
    table order, nulls last. Rows that differ elsewhere still collapse and all
    null keys form one group.

    Rows are dealt out by key before they are ranked. Otherwise each task would first sort
    all rows of its part of the files, which takes more memory the larger the files are.
    ``size`` is the number of rows, if known; more rows are then dealt out in more parts.
    """
    if order is None:
        order = ["dt"] + [c for c in df.columns if c not in (key, "dt")]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    parts = shuffle_parts(df.sparkSession, size or 0)
    many = parts > shuffle_parts(df.sparkSession, 0)
    dealt = df.repartition(parts, key) if many else df.repartition(key)
    return dealt.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_transactions(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keep one row per transaction id, the earliest exported."""
    return dedupe_by_key(df, key)


def recover_merchant_category(
    df: DataFrame, key: str = "merchant_id", col: str = "merchant_category", sentinel: str = UNKNOWN
) -> DataFrame:
    """Every row of a merchant takes its most frequent known category, ignoring
    the sentinel; a merchant without one gets the sentinel, and so do rows with a null key."""
    modes = stored(mode_per_key(df, key, col, exclude_value=sentinel, name="_mode"), "modes")
    return join_lookup(df, modes, key).withColumn(col, F.coalesce("_mode", F.lit(sentinel))).drop("_mode")


def canonicalize_by_mode(df: DataFrame, key: str, col: str) -> DataFrame:
    """Every row takes its key's most frequent non-null value; rows with a null key get null."""
    modes = stored(mode_per_key(df, key, col, name="_mode"), "modes")
    return join_lookup(df, modes, key).withColumn(col, F.col("_mode")).drop("_mode")


def canonicalize_risk_fields(df: DataFrame) -> DataFrame:
    """Risk tier fixed per merchant, risk segment fixed per customer, by mode."""
    out = canonicalize_by_mode(df, "merchant_id", "merchant_risk_tier")
    return canonicalize_by_mode(out, "customer_id", "customer_risk_segment")


def parse_export_columns(df: DataFrame) -> DataFrame:
    """Typed view of standardized exports: time, amount and tenure parsed.

    Trimmed texts and the split time fields are helper columns computed once
    per row in their own projections.
    """
    trimmed = {
        "__t_ts": trim_unicode("transaction_datetime"),
        "__t_amount": trim_unicode("amount"),
        "__t_tenure": trim_unicode("customer_tenure_months"),
    }
    out = df.withColumns(trimmed).withColumn("__p_ts", timestamp_parts(F.col("__t_ts")))
    out = out.withColumns(
        {
            "transaction_datetime": parse_timestamp(
                "transaction_datetime", F.col("__t_ts"), F.col("__p_ts")
            ),
            "amount": parse_amount("amount", trimmed=F.col("__t_amount")),
            "customer_tenure_months": parse_tenure("customer_tenure_months", trimmed=F.col("__t_tenure")),
        }
    )
    return out.drop(*trimmed, "__p_ts")


def prepare_amounts(df: DataFrame, exact: bool = True) -> DataFrame:
    """Parsed amounts with the global median filled in and signs fixed."""
    return fix_amount_sign(impute_amount_median(df, "amount", exact=exact, parsed=True))


def typed_exports(raw: DataFrame) -> DataFrame:
    """Standardized and parsed export rows (a row-wise step, so a subset of
    rows can be cleaned from the typed rows of a larger set)."""
    return parse_export_columns(standardize_categoricals(raw.select(*RAW_COLUMNS)))


def clean_transactions(raw: DataFrame, exact: bool = True, materialize: bool = True) -> DataFrame:
    """The full cleaning sequence, from raw export text to one typed row per id.

    Lookups that the order requires to see every exported row (global and
    customer medians, merchant country, first tenure) are aggregated before
    the dedupe; the merchant and customer modes after it. The customer
    lookups share one aggregate table and one join, and both merchant modes
    share another.

    With ``materialize`` the parsed rows, the deduplicated rows and every
    lookup are stored as Parquet: the text is parsed once, each lookup reads
    only its own columns, and joins on a hot card or merchant can be split.
    """
    typed = typed_exports(raw)
    if materialize:
        typed = stored(typed, "typed-exports")
    return clean_typed(typed, exact=exact, materialize=materialize)


def clean_typed(typed: DataFrame, exact: bool = True, materialize: bool = True) -> DataFrame:
    """:func:`clean_transactions` from rows already standardized and parsed."""
    return clean_amounts(prepare_amounts(typed, exact=exact), exact=exact, materialize=materialize)


def clean_histories(typed: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
    """The exports up to each of ``dates``, each of these histories cleaned in full and on its own, in one pass.

    Customer, merchant and transaction ids become structs of the history's date ``run`` and the ``id``,
    which keeps the histories apart in every lookup.
    """
    later = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d >= F.col("dt"))
    rows = typed.withColumn("run", F.explode(later))
    fills = [x for r in exact_median(rows, "amount", ["run"]).collect() for x in (F.lit(r["run"]), F.lit(r["median"]).cast(AMOUNT_TYPE))]
    if fills:
        rows = rows.withColumn("amount", F.coalesce("amount", F.create_map(*fills)[F.col("run")]))
    own = {c: F.struct("run", F.col(c).alias("id")) for c in ("transaction_id", "customer_id", "merchant_id")}
    for c in ("customer_id", "merchant_id"):
        own[c] = F.when(F.col(c).isNotNull(), own[c])
    return clean_amounts(fix_amount_sign(rows.withColumns(own)))


def clean_amounts(amounts: DataFrame, exact: bool = True, materialize: bool = True) -> DataFrame:
    """:func:`clean_typed` from rows whose missing amounts are filled and signs fixed."""
    keep = stored if materialize else lambda df, _: df
    # A lookup that is not stored gets a shuffle of its own, since only then can its join be split at a hot key.
    lookup = stored if materialize else lambda df, _: df.hint("rebalance")
    joined = join_lookup if materialize else lambda df, found, key: df.join(found, on=key, how="left")

    per_customer = customer_medians(amounts, exact=exact).join(
        first_by_order(
            amounts,
            "customer_id",
            "customer_tenure_months",
            ["dt", "transaction_id", "customer_tenure_months"],
            name="_first",
        ),
        on="customer_id",
        how="full",
    )
    per_customer = lookup(per_customer, "customer-lookup")
    country = lookup(mode_per_key(amounts, "merchant_id", "transaction_country", name="_country"), "merchant-country")
    filled = (
        joined(joined(amounts, per_customer, "customer_id"), country, "merchant_id")
        .withColumns(
            {
                "amount": _scale_repair("amount", 50, 100),
                "customer_tenure_months": F.coalesce("customer_tenure_months", "_first"),
                "transaction_country": F.coalesce("transaction_country", "_country"),
            }
        )
        .select(*RAW_COLUMNS)
    )
    deduped = keep(dedupe_by_key(filled, "transaction_id", size=amounts.count()), "deduplicated")

    merchant_modes = (
        deduped.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.mode(
                F.when(F.col("merchant_category") != F.lit(UNKNOWN), F.col("merchant_category")), True
            ).alias("_category"),
            F.mode("merchant_risk_tier", True).alias("_tier"),
        )
    )
    merchant_modes = lookup(merchant_modes, "merchant-modes")
    segment = lookup(mode_per_key(deduped, "customer_id", "customer_risk_segment", name="_segment"), "customer-segment")
    return (
        joined(joined(deduped, merchant_modes, "merchant_id"), segment, "customer_id")
        .withColumns(
            {
                "merchant_category": F.coalesce("_category", F.lit(UNKNOWN)),
                "merchant_risk_tier": F.col("_tier"),
                "customer_risk_segment": F.col("_segment"),
            }
        )
        .select(*RAW_COLUMNS)
    )
