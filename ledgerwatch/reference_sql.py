"""Reference SQL (DuckDB dialect) stating what the core queries return.

Each constant is a complete query over views named after the input tables
(``txn_export``, ``fraud_key``, ``location_loaded``, ``channel_loaded``). The
SQL is a second, independent formulation written with plain windows and
joins; tests run it in DuckDB and compare it with the Spark jobs.
"""

from __future__ import annotations

# Unicode White_Space, as the Spark jobs trim it.
_WS = r"[\s\pZ\x{85}\x0b]"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _is_token(c: str) -> str:
    return f"({c} IS NULL OR lower({_trim(c)}) IN ('', 'nan', 'na', 'n/a', 'null', 'none'))"


def _title(c: str) -> str:
    words = f"string_split(lower({_trim(c)}), ' ')"
    titled = f"array_to_string(list_transform({words}, lambda w: upper(w[1:1]) || w[2:]), ' ')"
    return (
        f"(CASE {titled} WHEN 'Uk' THEN 'UK' WHEN 'Usa' THEN 'USA' WHEN 'Pos' THEN 'POS' "
        f"WHEN 'Atm' THEN 'ATM' ELSE {titled} END)"
    )


def _std(c: str) -> str:
    return f"(CASE WHEN {_is_token(c)} THEN NULL ELSE {_title(c)} END)"


_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$"


def _ts(c: str) -> str:
    t = _trim(c)

    def g(p: str, i: int) -> str:
        return f"CAST(regexp_extract({t}, '{p}', {i}) AS INTEGER)"

    iso = (
        f"CASE WHEN regexp_matches({t}, '{_ISO}') AND {g(_ISO, 6)} < 60 THEN "
        f"try(make_timestamp({g(_ISO, 1)}, {g(_ISO, 2)}, {g(_ISO, 3)}, {g(_ISO, 4)}, {g(_ISO, 5)}, {g(_ISO, 6)})) END"
    )
    day = (
        f"CASE WHEN regexp_matches({t}, '{_DAY_FIRST}') THEN "
        f"try(make_timestamp({g(_DAY_FIRST, 3)}, {g(_DAY_FIRST, 2)}, {g(_DAY_FIRST, 1)}, "
        f"{g(_DAY_FIRST, 4)}, {g(_DAY_FIRST, 5)}, 0)) END"
    )
    return f"coalesce({iso}, {day})"


def _amount(c: str) -> str:
    t = _trim(c)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST({t} AS DECIMAL(18,6)) END)"


def _tenure(c: str) -> str:
    t = _trim(c)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.0*)?$') "
        f"THEN TRY_CAST(regexp_replace({t}, '\\.0*$', '') AS INTEGER) END)"
    )


def _mode(table: str, key: str, val: str, extra: str = "") -> str:
    return (
        f"(SELECT {key}, v AS mode FROM (SELECT {key}, {val} AS v, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY count(*) DESC, {val}) AS rn FROM {table} "
        f"WHERE {key} IS NOT NULL AND {val} IS NOT NULL {extra} GROUP BY {key}, {val}) WHERE rn = 1)"
    )


_CATEGORICAL = (
    "merchant_category",
    "merchant_risk_tier",
    "transaction_country",
    "channel",
    "account_type",
    "customer_home_country",
    "customer_risk_segment",
)
_ORDER_AFTER_DT = (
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
)
_std_cols = ", ".join(f"{_std(c)} AS {c}" for c in _CATEGORICAL)
_dedupe_order = ", ".join(f"{c} NULLS LAST" for c in _ORDER_AFTER_DT)

# Cleaning chain: standardize, parse, impute, sign, repair, fill, dedupe, modes.
CLEAN_CTES = f"""
std AS (
  SELECT * REPLACE ({_std_cols}) FROM txn_export
),
typed AS (
  SELECT * REPLACE (
    {_ts('transaction_datetime')} AS transaction_datetime,
    {_amount('amount')} AS amount,
    {_tenure('customer_tenure_months')} AS customer_tenure_months)
  FROM std
),
gmed AS (SELECT CAST(quantile_cont(CAST(amount AS DOUBLE), 0.5) AS DECIMAL(18,6)) AS m FROM typed),
amounts AS (
  SELECT typed.* REPLACE (abs(coalesce(typed.amount, gmed.m)) AS amount) FROM typed CROSS JOIN gmed
),
cmed AS (
  SELECT customer_id, CAST(quantile_cont(CAST(amount AS DOUBLE), 0.5) AS DECIMAL(18,6)) AS m
  FROM amounts WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY customer_id
),
ctenure AS (
  SELECT customer_id, tenure FROM (
    SELECT customer_id, customer_tenure_months AS tenure,
      row_number() OVER (PARTITION BY customer_id ORDER BY dt, transaction_id, customer_tenure_months) AS rn
    FROM amounts WHERE customer_id IS NOT NULL AND customer_tenure_months IS NOT NULL) WHERE rn = 1
),
mcountry AS {_mode('amounts', 'merchant_id', 'transaction_country')},
filled AS (
  SELECT a.* REPLACE (
    CASE WHEN c.m IS NOT NULL AND a.amount > 50 * c.m THEN CAST(a.amount / 100 AS DECIMAL(18,6)) ELSE a.amount END AS amount,
    coalesce(a.customer_tenure_months, t.tenure) AS customer_tenure_months,
    coalesce(a.transaction_country, mc.mode) AS transaction_country)
  FROM amounts a
  LEFT JOIN cmed c ON a.customer_id = c.customer_id
  LEFT JOIN ctenure t ON a.customer_id = t.customer_id
  LEFT JOIN mcountry mc ON a.merchant_id = mc.merchant_id
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY dt, {_dedupe_order}) AS rn FROM filled)
  WHERE rn = 1
),
mcat AS {_mode('dedup', 'merchant_id', 'merchant_category', "AND merchant_category <> 'Unknown'")},
mtier AS {_mode('dedup', 'merchant_id', 'merchant_risk_tier')},
cseg AS {_mode('dedup', 'customer_id', 'customer_risk_segment')},
clean AS (
  SELECT d.transaction_id, d.customer_id, d.merchant_id,
    coalesce(mc.mode, 'Unknown') AS merchant_category,
    mt.mode AS merchant_risk_tier,
    d.transaction_country, d.channel, d.transaction_datetime, d.amount, d.account_type,
    d.customer_home_country, d.customer_tenure_months,
    s.mode AS customer_risk_segment,
    d.dt
  FROM dedup d
  LEFT JOIN mcat mc ON d.merchant_id = mc.merchant_id
  LEFT JOIN mtier mt ON d.merchant_id = mt.merchant_id
  LEFT JOIN cseg s ON d.customer_id = s.customer_id
)"""


def _numbered(loaded: str, id_col: str, value_col: str, source_col: str, prefix: str, width: int) -> str:
    return f"""(
  SELECT {id_col}, {value_col} FROM {loaded}
  UNION ALL
  SELECT printf('{prefix}%0{width}d', top + row_number() OVER (ORDER BY v)) AS {id_col}, v AS {value_col}
  FROM (SELECT DISTINCT {source_col} AS v FROM clean WHERE {source_col} IS NOT NULL
        AND {source_col} NOT IN (SELECT {value_col} FROM {loaded}))
  CROSS JOIN (SELECT coalesce(max(TRY_CAST(substr({id_col}, {len(prefix) + 1}) AS INTEGER)), 0) AS top FROM {loaded})
)"""


# Star built from the cleaned rows, keeping the loaded location and channel ids,
# and the star join used by every signal.
def _most_frequent(column: str) -> str:
    return f"""(SELECT {column} FROM clean c WHERE c.customer_id = k.customer_id AND {column} IS NOT NULL
      GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


STAR_CTES = f"""
dim_location AS {_numbered('location_loaded', 'location_id', 'country', 'transaction_country', 'LOC', 3)},
dim_channel AS {_numbered('channel_loaded', 'channel_id', 'channel_type', 'channel', 'CH', 2)},
fact AS (
  SELECT c.transaction_id, c.customer_id, c.merchant_id, l.location_id, ch.channel_id,
    strftime(c.transaction_datetime, '%Y%m%d') AS date_id,
    strftime(c.transaction_datetime, '%H:%M:%S') AS transaction_time,
    CAST(round(c.amount, 2) AS DECIMAL(12,2)) AS amount
  FROM clean c
  LEFT JOIN dim_location l ON c.transaction_country = l.country
  LEFT JOIN dim_channel ch ON c.channel = ch.channel_type
),
dim_customer AS (
  SELECT DISTINCT customer_id, account_type, customer_home_country AS home_country,
    customer_tenure_months AS tenure_months, customer_risk_segment AS risk_segment FROM clean
),
dim_merchant AS (
  SELECT g.merchant_id, g.category, g.risk_tier, m.v AS country FROM
    (SELECT DISTINCT merchant_id, merchant_category AS category, merchant_risk_tier AS risk_tier FROM clean) g
  LEFT JOIN (SELECT * FROM (SELECT merchant_id, merchant_category AS category, merchant_risk_tier AS risk_tier,
      transaction_country AS v, row_number() OVER (PARTITION BY merchant_id, merchant_category, merchant_risk_tier
      ORDER BY count(*) DESC, transaction_country) AS rn
      FROM clean WHERE transaction_country IS NOT NULL
      GROUP BY merchant_id, merchant_category, merchant_risk_tier, transaction_country) WHERE rn = 1) m
  ON g.merchant_id IS NOT DISTINCT FROM m.merchant_id AND g.category IS NOT DISTINCT FROM m.category
    AND g.risk_tier IS NOT DISTINCT FROM m.risk_tier
),
one_customer AS (
  SELECT customer_id, {_most_frequent('customer_home_country')} AS home_country, {_most_frequent('account_type')} AS account_type,
    {_most_frequent('customer_tenure_months')} AS tenure_months, {_most_frequent('customer_risk_segment')} AS risk_segment
  FROM (SELECT DISTINCT customer_id FROM clean WHERE customer_id IS NOT NULL) k
),
sj AS (
  SELECT f.transaction_id, f.customer_id, f.merchant_id,
    strptime(f.date_id || ' ' || f.transaction_time, '%Y%m%d %H:%M:%S') AS transaction_datetime,
    f.amount, l.country, m.country AS merchant_country, ch.channel_type, m.category, m.risk_tier,
    c.account_type, c.home_country, c.tenure_months, c.risk_segment, f.date_id
  FROM fact f
  LEFT JOIN dim_location l ON f.location_id = l.location_id
  LEFT JOIN dim_channel ch ON f.channel_id = ch.channel_id
  LEFT JOIN (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY
      category NULLS FIRST, risk_tier NULLS FIRST, country NULLS FIRST) AS rn FROM dim_merchant
      WHERE merchant_id IS NOT NULL) WHERE rn = 1) m ON f.merchant_id = m.merchant_id
  LEFT JOIN one_customer c ON f.customer_id = c.customer_id
)"""

# The six signals and the risk score over the star join.
SCORE_CTES = """
med AS (
  SELECT customer_id, CAST(quantile_cont(CAST(amount AS DOUBLE), 0.5) AS DECIMAL(18,6)) AS m
  FROM sj WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY customer_id
),
timed AS (
  SELECT transaction_id,
    lag(transaction_datetime) OVER w AS prev_t, lag(country) OVER w AS prev_c,
    count(*) OVER (PARTITION BY customer_id ORDER BY transaction_datetime
      RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS win,
    row_number() OVER (PARTITION BY customer_id, merchant_id ORDER BY transaction_datetime, transaction_id) AS pair_rn
  FROM sj WHERE customer_id IS NOT NULL AND transaction_datetime IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_datetime, transaction_id)
),
scored AS (
  SELECT sj.transaction_id, sj.customer_id, sj.transaction_datetime, sj.amount, sj.channel_type,
    sj.category, sj.country,
    coalesce(t.prev_t IS NOT NULL AND sj.transaction_datetime - t.prev_t <= INTERVAL 3 HOUR
      AND sj.country <> t.prev_c, false) AS geo_mismatch,
    coalesce(sj.amount > 5 * med.m, false) AS amount_anomaly,
    coalesce(hour(sj.transaction_datetime) < 5, false) AS odd_hour,
    coalesce(t.win >= 4, false) AS velocity,
    coalesce(t.pair_rn = 1 AND sj.amount > 3 * med.m, false) AS new_merchant_high_value,
    coalesce(sj.channel_type = 'Online', false) AS card_not_present
  FROM sj LEFT JOIN timed t ON sj.transaction_id = t.transaction_id
  LEFT JOIN med ON sj.customer_id = med.customer_id
),
scored_all AS (
  SELECT *, CAST(geo_mismatch AS INTEGER) + CAST(amount_anomaly AS INTEGER) + CAST(odd_hour AS INTEGER)
    + CAST(velocity AS INTEGER) + CAST(new_merchant_high_value AS INTEGER)
    + CAST(card_not_present AS INTEGER) AS risk_score
  FROM scored
),
labelled AS (
  SELECT s.*, coalesce(k.is_fraud, false) AS is_fraud,
    CASE WHEN coalesce(k.is_fraud, false) THEN k.fraud_type END AS fraud_type
  FROM scored_all s LEFT JOIN fraud_key k ON s.transaction_id = k.transaction_id
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def _pct(num: str, den: str) -> str:
    return f"CAST(round(CAST({num} AS DECIMAL(20,0)) * 100 / NULLIF({den}, 0), 2) AS DECIMAL(7,2))"


CLEAN_EXPORTS = _with(CLEAN_CTES) + "SELECT * FROM clean"

FACT_TRANSACTIONS = _with(CLEAN_CTES, STAR_CTES) + "SELECT * FROM fact"

STAR_JOIN = _with(CLEAN_CTES, STAR_CTES) + "SELECT * FROM sj"

SCORE_TRANSACTIONS = _with(CLEAN_CTES, STAR_CTES, SCORE_CTES) + "SELECT * FROM scored_all"

THRESHOLD_SWEEP = _with(CLEAN_CTES, STAR_CTES, SCORE_CTES) + f"""
SELECT t AS threshold,
  count(*) FILTER (WHERE risk_score >= t) AS flagged,
  count(*) FILTER (WHERE risk_score >= t AND is_fraud) AS caught,
  {_pct('count(*) FILTER (WHERE risk_score >= t AND is_fraud)', 'count(*) FILTER (WHERE is_fraud)')} AS detection_rate,
  {_pct('count(*) FILTER (WHERE risk_score >= t AND NOT is_fraud)', 'count(*) FILTER (WHERE NOT is_fraud)')}
    AS false_positive_rate
FROM labelled CROSS JOIN (VALUES (1), (2), (3), (4)) AS v(t)
GROUP BY t"""

DETECTION_BY_FRAUD_TYPE = _with(CLEAN_CTES, STAR_CTES, SCORE_CTES) + f"""
SELECT fraud_type, count(*) FILTER (WHERE risk_score >= 2) AS caught, count(*) AS total,
  {_pct('count(*) FILTER (WHERE risk_score >= 2)', 'count(*)')} AS detection_rate
FROM labelled WHERE is_fraud AND fraud_type IS NOT NULL GROUP BY fraud_type"""

FRAUD_RATE_BY_CHANNEL = _with(CLEAN_CTES, STAR_CTES, SCORE_CTES) + f"""
SELECT channel_type, count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS fraud,
  {_pct('count(*) FILTER (WHERE is_fraud)', 'count(*)')} AS fraud_rate,
  (count(*) FILTER (WHERE is_fraud) / count(*)) / min(CASE WHEN count(*) FILTER (WHERE is_fraud) > 0
    THEN count(*) FILTER (WHERE is_fraud) / count(*) END) OVER () AS ratio_to_lowest
FROM labelled GROUP BY channel_type"""

OVERALL_FRAUD_RATE = _with(CLEAN_CTES, STAR_CTES, SCORE_CTES) + f"""
SELECT count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS fraud,
  {_pct('count(*) FILTER (WHERE is_fraud)', 'count(*)')} AS fraud_rate
FROM labelled"""

DAILY_KPI_SUMMARY = _with(CLEAN_CTES, STAR_CTES, SCORE_CTES) + f"""
SELECT CAST(transaction_datetime AS DATE) AS txn_date, count(*) AS transactions,
  CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, count(*) FILTER (WHERE risk_score >= 2) AS flagged,
  {_pct('count(*) FILTER (WHERE card_not_present)', 'count(*)')} AS online_pct,
  count(DISTINCT customer_id) AS customers
FROM scored_all GROUP BY 1"""

IMPUTE_AMOUNT_MEDIAN = _with(
    f"typed AS (SELECT transaction_id, dt, {_amount('amount')} AS amount FROM txn_export)",
    "gmed AS (SELECT CAST(quantile_cont(CAST(amount AS DOUBLE), 0.5) AS DECIMAL(18,6)) AS m FROM typed)",
) + "SELECT transaction_id, dt, coalesce(amount, m) AS amount FROM typed CROSS JOIN gmed"

STANDARDIZE_CATEGORICALS = f"SELECT * REPLACE ({_std_cols}) FROM txn_export"

PARSE_TRANSACTION_TIMES = (
    "SELECT transaction_id, dt, transaction_datetime AS raw_datetime, "
    f"{_ts('transaction_datetime')} AS transaction_datetime FROM txn_export"
)

DEDUPE_TRANSACTIONS = _with(
    f"std AS (SELECT * REPLACE ({_std_cols}) FROM txn_export)"
) + f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY dt, {_dedupe_order}) AS rn FROM std)
WHERE rn = 1"""

MERCHANT_MODAL_COUNTRY = _with(
    f"std AS (SELECT * REPLACE ({_std_cols}) FROM txn_export)"
) + f"""SELECT g.merchant_id, m.mode AS country_mode, g.n_rows FROM (
  SELECT merchant_id, count(transaction_country) AS n_rows FROM std WHERE merchant_id IS NOT NULL GROUP BY 1) g
LEFT JOIN {_mode('std', 'merchant_id', 'transaction_country')} m ON g.merchant_id = m.merchant_id"""

LATE_ARRIVAL_REPORT = f"""
SELECT dt, CAST(date_diff('day', CAST(d AS DATE), dt) AS INTEGER) AS days_late, count(*) AS rows
FROM (SELECT dt, CAST({_ts('transaction_datetime')} AS DATE) AS d FROM txn_export)
WHERE d IS NOT NULL AND d <> dt GROUP BY ALL"""

DUPLICATE_CONFLICT_REPORT = """
SELECT transaction_id, count(*) AS copies,
  count(DISTINCT (customer_id, merchant_id, merchant_category, merchant_risk_tier, transaction_country, channel,
    transaction_datetime, amount, account_type, customer_home_country, customer_tenure_months,
    customer_risk_segment)) AS versions,
  min(dt) AS first_dt, max(dt) AS last_dt
FROM txn_export GROUP BY transaction_id HAVING count(*) > 1"""

def _rate_by(group: str, alias: str) -> str:
    return _with(CLEAN_CTES, STAR_CTES, SCORE_CTES) + f"""
SELECT {group} AS {alias}, count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS fraud,
  {_pct('count(*) FILTER (WHERE is_fraud)', 'count(*)')} AS fraud_rate
FROM labelled GROUP BY 1"""


FRAUD_RATE_BY_HOUR = _rate_by("CAST(hour(transaction_datetime) AS INTEGER)", "hour")

FRAUD_RATE_BY_COUNTRY = _rate_by("country", "country")

FRAUD_RATE_BY_AMOUNT_BAND = _rate_by(
    "CASE WHEN amount IS NULL THEN NULL WHEN amount < 10 THEN '<10' WHEN amount < 50 THEN '10-50' "
    "WHEN amount < 100 THEN '50-100' WHEN amount < 250 THEN '100-250' WHEN amount < 1000 THEN '250-1000' "
    "ELSE '1000+' END",
    "amount_band",
)

FRAUD_RATE_BY_CATEGORY = _with(CLEAN_CTES, STAR_CTES, SCORE_CTES) + f"""
SELECT category, count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS fraud,
  {_pct('count(*) FILTER (WHERE is_fraud)', 'count(*)')} AS fraud_rate,
  (count(*) FILTER (WHERE is_fraud) / count(*)) / min(CASE WHEN count(*) FILTER (WHERE is_fraud) > 0
    THEN count(*) FILTER (WHERE is_fraud) / count(*) END) OVER () AS ratio_to_lowest
FROM labelled GROUP BY category"""

MISSED_FRAUD_REPORT = _with(CLEAN_CTES, STAR_CTES, SCORE_CTES) + """
SELECT transaction_id, fraud_type, risk_score,
  list_filter([CASE WHEN geo_mismatch THEN 'geo_mismatch' END, CASE WHEN amount_anomaly THEN 'amount_anomaly' END,
    CASE WHEN odd_hour THEN 'odd_hour' END, CASE WHEN velocity THEN 'velocity' END,
    CASE WHEN new_merchant_high_value THEN 'new_merchant_high_value' END,
    CASE WHEN card_not_present THEN 'card_not_present' END], lambda x: x IS NOT NULL) AS signals
FROM labelled WHERE is_fraud AND risk_score < 2"""

REFERENCE_SQL = {
    "standardize_categoricals": STANDARDIZE_CATEGORICALS,
    "parse_transaction_times": PARSE_TRANSACTION_TIMES,
    "impute_amount_median": IMPUTE_AMOUNT_MEDIAN,
    "dedupe_transactions": DEDUPE_TRANSACTIONS,
    "merchant_modal_country": MERCHANT_MODAL_COUNTRY,
    "clean_exports": CLEAN_EXPORTS,
    "fact_transactions": FACT_TRANSACTIONS,
    "star_join": STAR_JOIN,
    "score_transactions": SCORE_TRANSACTIONS,
    "threshold_sweep": THRESHOLD_SWEEP,
    "detection_by_fraud_type": DETECTION_BY_FRAUD_TYPE,
    "fraud_rate_by_channel": FRAUD_RATE_BY_CHANNEL,
    "overall_fraud_rate": OVERALL_FRAUD_RATE,
    "fraud_rate_by_hour": FRAUD_RATE_BY_HOUR,
    "fraud_rate_by_country": FRAUD_RATE_BY_COUNTRY,
    "fraud_rate_by_amount_band": FRAUD_RATE_BY_AMOUNT_BAND,
    "fraud_rate_by_category": FRAUD_RATE_BY_CATEGORY,
    "missed_fraud_report": MISSED_FRAUD_REPORT,
    "daily_kpi_summary": DAILY_KPI_SUMMARY,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "duplicate_conflict_report": DUPLICATE_CONFLICT_REPORT,
}
