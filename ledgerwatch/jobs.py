"""Named jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs
from ``<tables_dir>/<name>.parquet`` and returns a DataFrame. Jobs that write
put their outputs below the session's checkpoint folder, in a subfolder per
input folder and job. Parameters that a daily operation needs (a run date,
a threshold) default to the latest export date and the chosen threshold.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import parse_tenure, parse_timestamp
from ledgerwatch.operators import cleaning as C
from ledgerwatch.operators import evaluation as E
from ledgerwatch.operators import profiling as P
from ledgerwatch.operators import quality as Q
from ledgerwatch.operators import signals as S
from ledgerwatch.operators import significance as G
from ledgerwatch.operators import star as D
from ledgerwatch.operators import volumes as V
from ledgerwatch.operators.models import fraud_classifier as train_fraud_classifier
from ledgerwatch.operators.models import signal_weight_model as train_signal_weights
from ledgerwatch.operators.stats import approx_median
from ledgerwatch.plans import clean_job, daily, exchange, star_job, warehouse
from ledgerwatch.schemas import CATEGORICAL_COLUMNS, RAW_COLUMNS
from ledgerwatch.session import job_root
from ledgerwatch.sources import raw_zone, versioned
from ledgerwatch.sources.fingerprint import derivation_tag, files_fingerprint
from ledgerwatch.sources.scratch import stored
from ledgerwatch.sources.tables import read_table, scan_catalog_table
from ledgerwatch.streaming import exports

DEFAULT_THRESHOLD = 2


class Run:
    """Lazily built stages of one job over one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = job_root(spark, tables_dir, job)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("txn_export").select(*RAW_COLUMNS)

    @cached_property
    def standardized(self) -> DataFrame:
        return C.standardize_categoricals(self.raw)

    @cached_property
    def clean_result(self) -> clean_job.CleanResult:
        """The cleaned table and its audit; reused when already published for
        the same exports and code."""
        return clean_job.reuse_or_clean(self.spark, self.raw, self.shared_root, self.clean_tag)

    @cached_property
    def clean_tag(self) -> str:
        return derivation_tag("clean", self.fingerprint("txn_export"))

    @cached_property
    def shared_root(self) -> str:
        """Folder of intermediates shared by all jobs over this input folder."""
        return job_root(self.spark, self.tables_dir, "shared")

    def fingerprint(self, name: str) -> str:
        return files_fingerprint(self.spark, f"{self.tables_dir.rstrip('/')}/{name}.parquet")

    def _reused(self, name: str, tag: str, build) -> DataFrame:
        """The published ``name`` built from the same inputs and code, or a
        newly built and published one."""
        found = versioned.latest_tagged(self.spark, self.shared_root, name, tag)
        if found is not None:
            return found
        return versioned.publish(self.spark, self.shared_root, {name: build()}, tag=tag)[name]

    @cached_property
    def clean(self) -> DataFrame:
        return self.clean_result.table

    @cached_property
    def star(self) -> dict[str, DataFrame]:
        """Star with the loaded location and channel ids kept."""
        return D.build_star(self.clean, self.table("location_loaded"), self.table("channel_loaded"))

    @cached_property
    def star_files(self) -> star_job.StarResult:
        """Star numbered from scratch and written as six tables."""
        return star_job.build_star_files(self.spark, self.clean, f"{self.root}/star")

    @cached_property
    def joined(self) -> DataFrame:
        """The star join; reused when already published for the same inputs."""
        return self._reused("star_join", self._star_tag("star-join"), lambda: D.star_join(self.star, D.resolve_customers(self.clean)))

    def _star_tag(self, name: str) -> str:
        return derivation_tag(name, *(self.fingerprint(t) for t in ("txn_export", "location_loaded", "channel_loaded")))

    @cached_property
    def scored(self) -> DataFrame:
        """Scored transactions (six signals, the foreign-country diagnostic and
        all star attributes); reused when already published for the same inputs."""
        return self._reused("scored", self._star_tag("scored"), lambda: S.score_signals(self.joined, with_diagnostics=True))

    @cached_property
    def labelled(self) -> DataFrame:
        return E.attach_labels(self.scored, self.table("fraud_key"))

    def latest_export_date(self) -> str:
        return self.raw.agg(F.date_format(F.max("dt"), "yyyy-MM-dd").alias("d")).first()["d"]

    SEEDS = {
        "fact_transactions": "fact_loaded",
        "dim_customer": "customer_loaded",
        "dim_merchant": "merchant_loaded",
        "dim_location": "location_loaded",
        "dim_channel": "channel_loaded",
    }

    def seed(self) -> dict[str, DataFrame]:
        """The warehouse as loaded earlier."""
        return {name: self.table(table) for name, table in self.SEEDS.items()}


def _scored_cols(run: Run, *cols: str) -> DataFrame:
    return run.scored.select("transaction_id", *cols)


# Cleaning steps over the raw exports.


def standardize_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven categorical columns trimmed, title-cased and null-normalized."""
    return Run(spark, tables_dir, "standardize").standardized


def normalize_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-like text in every text column but the id becomes null."""
    return C.normalize_null_tokens(Run(spark, tables_dir, "nulls").raw)


def parse_transaction_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw time text next to the parsed `timestamp_ntz`."""
    raw = Run(spark, tables_dir, "times").raw
    return raw.select(
        "transaction_id",
        "dt",
        F.col("transaction_datetime").alias("raw_datetime"),
        parse_timestamp("transaction_datetime").alias("transaction_datetime"),
    )


def _imputed(run: Run, exact: bool) -> DataFrame:
    return C.impute_amount_median(run.raw, "amount", exact=exact)


def impute_amount_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing amounts filled with the exact median of all numeric amounts."""
    return _imputed(Run(spark, tables_dir, "impute"), True).select("transaction_id", "dt", "amount")


def impute_amount_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing amounts filled with a sketch median of all numeric amounts."""
    return _imputed(Run(spark, tables_dir, "impute_approx"), False).select("transaction_id", "dt", "amount")


def fix_amount_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed amounts made non-negative."""
    out = C.fix_amount_sign(_imputed(Run(spark, tables_dir, "sign"), True))
    return out.select("transaction_id", "dt", "amount")


def _repaired(spark: SparkSession, tables_dir: str, exact: bool) -> DataFrame:
    run = Run(spark, tables_dir, "repair")
    amounts = C.fix_amount_sign(_imputed(run, True))
    out = C.repair_scale_errors(amounts, exact=exact)
    return out.select("transaction_id", "dt", "customer_id", "amount")


def repair_scale_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts above 50x the customer's exact median divided by 100."""
    return _repaired(spark, tables_dir, True)


def repair_scale_errors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale repair against a sketch median per customer."""
    return _repaired(spark, tables_dir, False)


def approx_customer_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median amount and row count per customer."""
    amounts = C.fix_amount_sign(_imputed(Run(spark, tables_dir, "approx_medians"), True))
    out = approx_median(amounts.where(F.col("customer_id").isNotNull()), "amount", ["customer_id"])
    return out.select("customer_id", "rows", F.col("middle").cast("decimal(18,6)").alias("approx_median"))


def fill_country_from_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing transaction country from the merchant's most frequent country."""
    out = C.fill_country_from_merchant(Run(spark, tables_dir, "country").standardized)
    return out.select("transaction_id", "dt", "merchant_id", "transaction_country")


def fill_missing_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing category becomes `Unknown`."""
    out = C.fill_missing_category(Run(spark, tables_dir, "category").standardized)
    return out.select("transaction_id", "dt", "merchant_id", "merchant_category")


def fill_tenure_from_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing tenure from the customer's earliest known value."""
    out = C.fill_tenure_from_customer(Run(spark, tables_dir, "tenure").raw)
    return out.select("transaction_id", "dt", "customer_id", "customer_tenure_months")


def restore_country_acronyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`Usa`, `Uk`, `Pos`, `Atm` restored after trimming and title-casing."""
    titled = C.trim_and_title(Run(spark, tables_dir, "acronyms").raw)
    out = C.restore_acronyms(titled)
    return out.select("transaction_id", "dt", "transaction_country", "customer_home_country", "channel")


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One standardized row per transaction id, the earliest exported."""
    return C.dedupe_transactions(Run(spark, tables_dir, "dedupe").standardized)


def _deduped(run: Run) -> DataFrame:
    return C.dedupe_transactions(run.standardized)


def recover_merchant_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's category replaced by the merchant's most frequent known one."""
    rows = C.fill_missing_category(_deduped(Run(spark, tables_dir, "recover_category")))
    out = C.recover_merchant_category(rows)
    return out.select("transaction_id", "merchant_id", "merchant_category")


def canonicalize_risk_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk tier per merchant and risk segment per customer fixed by mode."""
    out = C.canonicalize_risk_fields(_deduped(Run(spark, tables_dir, "risk_fields")))
    return out.select("transaction_id", "merchant_id", "merchant_risk_tier", "customer_id", "customer_risk_segment")


def merchant_modal_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent country per merchant and rows having a country."""
    return C.merchant_modal_country(Run(spark, tables_dir, "modal_country").standardized)


def clean_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned flat transaction table, written as a new version with the
    audit of rows in, duplicates removed and rows out."""
    run = Run(spark, tables_dir, "clean_exports")
    return clean_job.clean_exports(spark, run.raw, run.shared_root, run.clean_tag).table


# Star schema.


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dim_customer(Run(spark, tables_dir, "dim_customer").clean)


def customer_dim_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer, settling conflicting attributes by majority."""
    return D.resolve_customers(Run(spark, tables_dir, "customer_resolution").clean)


def customer_dim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer and period in which the attributes stayed the same."""
    return D.customer_history(_deduped(Run(spark, tables_dir, "customer_history")))


def merchant_dim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per merchant and period in which category, risk tier and country stayed the same."""
    return D.merchant_history(Run(spark, tables_dir, "merchant_history").table("merchant_register"))


def dim_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dim_merchant(Run(spark, tables_dir, "dim_merchant").clean)


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir, "dim_location")
    return D.dim_location(run.clean, run.table("location_loaded"))


def dim_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir, "dim_channel")
    return D.dim_channel(run.clean, run.table("channel_loaded"))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dim_date(Run(spark, tables_dir, "dim_date").clean)


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Run(spark, tables_dir, "fact").star["fact_transactions"]


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Run(spark, tables_dir, "star_join").joined


def build_star_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six star tables written from scratch; returns the written fact."""
    return Run(spark, tables_dir, "star_files").star_files.tables["fact_transactions"]


def exchange_star_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table and the star written as CSV and read back; returns the cleaned table.

    Shows three rows of the customer and merchant dimensions, for a quick look at what was handed over.
    """
    run = Run(spark, tables_dir, "exchange")
    read = exchange.exchange_csv(spark, {"transactions": run.clean, **run.star_files.tables}, f"{run.root}/csv")
    for name in ("dim_customer", "dim_merchant"):
        read[name].show(3, truncate=False)
    return read["transactions"]


def curate_star_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table read by catalog name to six curated Parquet tables, with counts."""
    run = Run(spark, tables_dir, "curate")
    view = "raw_transactions"
    run.raw.createOrReplaceTempView(view)
    raw = scan_catalog_table(spark, view)
    cleaned = clean_job.clean_exports(spark, raw, f"{run.root}/clean")
    written = star_job.build_star_files(spark, cleaned.table, f"{run.root}/star")
    rows = [("raw_transactions", cleaned.rows_in), *written.row_counts.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_warehouse_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of the star into typed warehouse tables behind key checks, with
    one row per customer and no row for a missing merchant."""
    run = Run(spark, tables_dir, "warehouse_full")
    merchants = run.star_files.tables["dim_merchant"].where(F.col("merchant_id").isNotNull())
    star = run.star_files.tables | {"dim_customer": D.resolve_customers(run.clean), "dim_merchant": merchants}
    return warehouse.load_warehouse_full(spark, star, f"{run.root}/warehouse")


# Signals and scores.


def signal_geo_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country differs from the customer's previous transaction at most 3 hours earlier."""
    return _scored_cols(Run(spark, tables_dir, "geo"), "geo_mismatch")


def signal_amount_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount above five times the customer's median."""
    return _scored_cols(Run(spark, tables_dir, "amount_anomaly"), "amount_anomaly")


def signal_odd_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction between midnight and 5am."""
    return _scored_cols(Run(spark, tables_dir, "odd_hour"), "odd_hour")


def signal_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four or more of the customer's transactions in a trailing 60 minutes."""
    return _scored_cols(Run(spark, tables_dir, "velocity"), "velocity")


def signal_new_merchant_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First visit to a merchant above three times the customer's median."""
    return _scored_cols(Run(spark, tables_dir, "new_merchant"), "new_merchant_high_value")


def signal_card_not_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online transaction."""
    return _scored_cols(Run(spark, tables_dir, "cnp"), "card_not_present")


def signal_foreign_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnostic: country differs from the home country; never part of the score."""
    return _scored_cols(Run(spark, tables_dir, "foreign"), "foreign_country")


def signal_soft_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = Run(spark, tables_dir, "soft_geo").joined
    return S.signal_soft_geo(joined).select("transaction_id", "soft_geo")


def risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_cols(Run(spark, tables_dir, "risk_score"), "risk_score")


def score_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Run(spark, tables_dir, "score").scored.select(*S.SCORED_COLUMNS)


def flag_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = Run(spark, tables_dir, "flag").scored.select(*S.SCORED_COLUMNS)
    return S.flag_transactions(scored, DEFAULT_THRESHOLD)


# Evaluation and reports.


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = Run(spark, tables_dir, "labels").labelled
    return labelled.select("transaction_id", "risk_score", "is_fraud", "fraud_type")


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.threshold_sweep(Run(spark, tables_dir, "sweep").labelled)


def detection_by_fraud_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.detection_by_fraud_type(Run(spark, tables_dir, "by_type").labelled, DEFAULT_THRESHOLD)


def fraud_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.fraud_rate_by_channel(Run(spark, tables_dir, "by_channel").labelled)


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.fraud_rate_by_category(Run(spark, tables_dir, "by_category").labelled)


def overall_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.overall_fraud_rate(Run(spark, tables_dir, "overall").labelled)


def fraud_pattern_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of signals ranked by the share of fraud among their transactions."""
    return E.fraud_pattern_ranking(Run(spark, tables_dir, "patterns").labelled)


def fraud_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of attributes with more fraud than the overall rate explains, worst first."""
    return E.fraud_hotspots(Run(spark, tables_dir, "hotspots").labelled)


def alert_outcomes_by_day(
    spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD, as_of: str | None = None
) -> DataFrame:
    """Per alert day, how many alerts were fraud by what was known on ``as_of``."""
    run = Run(spark, tables_dir, "outcomes")
    return E.alert_outcomes_by_day(
        run.scored, run.table("fraud_key"), run.table("fraud_key_dates"), as_of or run.latest_export_date(), threshold
    )


def alert_incidents(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD, gap_minutes: int = 60) -> DataFrame:
    """Alerts of a customer that follow closely on one another as one incident, worst first."""
    return E.alert_incidents(Run(spark, tables_dir, "incidents").scored, threshold, gap_minutes)


def backtest_daily_alerts(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """What the rule would have flagged, caught and wrongly flagged each day, scored without hindsight."""
    run = Run(spark, tables_dir, "backtest")
    scored = S.score_signals(run.joined.where("transaction_datetime is not null"), by_day=True)
    return E.daily_alert_record(E.attach_labels(scored, run.table("fraud_key")), threshold)


def tune_alert_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stricter and looser cut-offs of the signals, graded against the labels."""
    run = Run(spark, tables_dir, "tune")
    met = S.cutoffs_met(run.joined, {signal: values for signal, (_, values) in E.RULE_CUTOFFS.items()})
    return E.tune_alert_rule(E.attach_labels(met, run.table("fraud_key")))


def common_purchase_points(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Merchants where unusually many customers shopped shortly before their first fraud."""
    run = Run(spark, tables_dir, "purchase_points")
    return G.common_purchase_points(E.attach_labels(run.joined, run.table("fraud_key")), days)


def detection_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection and false-positive rates of the rule with 95% intervals."""
    return G.detection_rate_intervals(Run(spark, tables_dir, "intervals").labelled)


def fraud_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.fraud_rate_by_hour(Run(spark, tables_dir, "by_hour").labelled)


def fraud_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.fraud_rate_by_country(Run(spark, tables_dir, "by_country").labelled)


def fraud_rate_by_amount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.fraud_rate_by_amount_band(Run(spark, tables_dir, "by_band").labelled)


def fraud_rate_by_risk_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.fraud_rate_by_risk_tier(Run(spark, tables_dir, "by_risk").labelled)


def signal_trigger_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.signal_trigger_rates(Run(spark, tables_dir, "trigger_rates").scored)


def signal_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.signal_lift(Run(spark, tables_dir, "lift").labelled)


def missed_fraud_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.missed_fraud_report(Run(spark, tables_dir, "missed").labelled, DEFAULT_THRESHOLD)


def daily_alert_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir, "alerts")
    return E.daily_alert_queue(run.scored, run.latest_export_date(), DEFAULT_THRESHOLD)


def alert_workload_forecast(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Alerts to expect on each of the coming days, with a range."""
    return V.alert_workload_forecast(Run(spark, tables_dir, "workload").scored, DEFAULT_THRESHOLD, days)


def customer_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.customer_risk_summary(Run(spark, tables_dir, "customer_summary").scored)


def merchant_fraud_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.merchant_fraud_exposure(Run(spark, tables_dir, "merchant_exposure").labelled)


def daily_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.daily_kpi_summary(Run(spark, tables_dir, "kpi").scored)


# Data quality and profiling.


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.null_profile(Run(spark, tables_dir, "null_profile").clean)


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, duplicates removed, rows out and rows per written star table."""
    run = Run(spark, tables_dir, "audit")
    stars = spark.createDataFrame(list(run.star_files.row_counts.items()), "stage string, row_count bigint")
    return run.clean_result.audit.unionByName(stars)


def check_non_negative_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_non_negative_amount(Run(spark, tables_dir, "check_amount").star["fact_transactions"])


def check_customer_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_customer_not_null(Run(spark, tables_dir, "check_customer").star["fact_transactions"])


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_primary_keys(Run(spark, tables_dir, "check_pk").star_files.tables)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_foreign_keys(Run(spark, tables_dir, "check_fk").star_files.tables)


def check_daily_volume(spark: SparkSession, tables_dir: str, low: int | None = 1, high: int | None = None) -> DataFrame:
    return Q.check_daily_volume(Run(spark, tables_dir, "check_volume").star["fact_transactions"], low, high)


def learned_volume_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's fact rows against limits learned from the same weekday of earlier weeks."""
    return V.learned_volume_limits(Run(spark, tables_dir, "learned_limits").star["fact_transactions"])


def profile_value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_value_variants(Run(spark, tables_dir, "variants").raw, CATEGORICAL_COLUMNS)


def profile_day_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir, "drift")
    return P.profile_day_drift(run.raw, run.latest_export_date())


def missingness_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.missingness_by_group(Run(spark, tables_dir, "missingness").raw, "amount", "channel")


def missing_at_random_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether values are missing equally often in all groups of each attribute."""
    return G.missing_at_random_test(Run(spark, tables_dir, "missing_test").raw)


def attribute_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each export column fixes each other one."""
    rows = _deduped(Run(spark, tables_dir, "dependencies"))
    return P.attribute_dependencies(rows.withColumn("customer_tenure_months", parse_tenure("customer_tenure_months")))


def quarantine_unparseable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable rows with their reason, written to their own table."""
    run = Run(spark, tables_dir, "quarantine")
    rows = P.quarantine_reasons(run.raw)
    return versioned.publish(spark, run.root, {"quarantine": rows})["quarantine"]


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.late_arrival_report(Run(spark, tables_dir, "late").raw)


def duplicate_conflict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.duplicate_conflict_report(Run(spark, tables_dir, "duplicates").raw)


# Raw zone and warehouse maintenance.


def land_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every export in the raw zone and read the zone back."""
    run = Run(spark, tables_dir, "raw_zone")
    raw_zone.land_raw_exports(run.raw, run.root)
    return raw_zone.read_raw_exports(spark, run.root)


def _landed(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A new folder whose ``zone`` holds every export, as landed day by day."""
    run = Run(spark, tables_dir, job)
    folder = f"{run.root}/{versioned.new_version()}"
    raw_zone.land_raw_exports(run.raw, f"{folder}/zone")
    return folder


def read_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily export, read from the files of a raw zone."""
    return raw_zone.read_raw_exports(spark, f"{_landed(spark, tables_dir, 'read_exports')}/zone")


def read_export_day(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """The export of one date, by default the latest, read from its folder only."""
    ds = ds or Run(spark, tables_dir, "read_day").latest_export_date()
    return raw_zone.read_export_day(spark, f"{_landed(spark, tables_dir, 'read_day')}/zone", ds)


def _streamed(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    folder = _landed(spark, tables_dir, job)
    return exports.run_landing(spark, f"{folder}/zone", f"{folder}/raw_table", f"{folder}/checkpoint")


def stream_land_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports ingested as a stream of files, one row per transaction."""
    return exports.landed_transactions(_streamed(spark, tables_dir, "stream_land"))


def stream_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity alerts over the exports ingested as a stream."""
    return exports.velocity_alerts(_streamed(spark, tables_dir, "stream_velocity"))


def stream_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts and spend over the exports ingested as a stream."""
    return exports.daily_totals(_streamed(spark, tables_dir, "stream_totals"))


def _incoming_fact(run: Run) -> DataFrame:
    return run.star["fact_transactions"]


def upsert_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded fact with the newly built fact upserted, as a new version."""
    run = Run(spark, tables_dir, "upsert_fact")
    merged = warehouse.upsert(run.table("fact_loaded"), _incoming_fact(run), "transaction_id")
    return versioned.publish(spark, run.root, {"fact_transactions": merged})["fact_transactions"]


def warehouse_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading today's fact would add, correct or find missing."""
    run = Run(spark, tables_dir, "changes")
    return P.warehouse_change_report(run.table("fact_loaded"), _incoming_fact(run))


def upsert_customer_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir, "upsert_customer")
    merged = warehouse.upsert(run.table("customer_loaded"), stored(D.resolve_customers(run.clean), "customers"), "customer_id")
    return versioned.publish(spark, run.root, {"dim_customer": merged})["dim_customer"]


def upsert_merchant_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir, "upsert_merchant")
    merged = warehouse.upsert(run.table("merchant_loaded"), run.star["dim_merchant"], "merchant_id")
    return versioned.publish(spark, run.root, {"dim_merchant": merged})["dim_merchant"]


def reconcile_fact_to_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir, "reconcile")
    merged = warehouse.upsert(run.table("fact_loaded"), _incoming_fact(run), "transaction_id")
    return P.reconcile_fact_to_export(merged, run.clean)


def run_daily_load(
    spark: SparkSession, tables_dir: str, ds: str | None = None, low: int | None = None, high: int | None = None
) -> DataFrame:
    """Daily run for export date ``ds``, by default the latest; returns the check report."""
    run = Run(spark, tables_dir, "daily")
    ds = ds or run.latest_export_date()
    result = daily.run_daily_load(spark, run.raw, ds, f"{run.root}/warehouse", run.seed(), low, high)
    return result.report


def backfill_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export date replayed in order; returns the final fact.

    A stopped backfill goes on where it was. One over changed input files starts anew, in a
    warehouse of its own, since a changed export can change the load of every later date.
    """
    run = Run(spark, tables_dir, "backfill")
    inputs = [run.fingerprint(name) for name in ("txn_export", *run.SEEDS.values())]
    return daily.backfill_daily_loads(spark, run.raw, f"{run.root}/warehouse-{derivation_tag(*inputs)}", run.seed())


# Models.


def fraud_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud probability per transaction from a model trained on earlier days."""
    return train_fraud_classifier(Run(spark, tables_dir, "classifier").labelled)


def signal_weight_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned weight per signal replacing the unweighted count."""
    return train_signal_weights(Run(spark, tables_dir, "weights").labelled)

