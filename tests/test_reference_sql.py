"""The Spark jobs against the DuckDB reference SQL on the given tables."""

import pytest

from ledgerwatch import jobs
from ledgerwatch.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, data_dir

FAST = [
    "standardize_categoricals",
    "parse_transaction_times",
    "impute_amount_median",
    "dedupe_transactions",
    "merchant_modal_country",
    "late_arrival_report",
    "duplicate_conflict_report",
]
PIPELINE = [name for name in REFERENCE_SQL if name not in FAST]


@pytest.mark.parametrize("name", FAST)
def test_raw_queries_match_reference(spark, name):
    folder = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, folder), folder, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", PIPELINE)
def test_pipeline_queries_match_reference(spark, name):
    folder = data_dir("sf0.001")
    assert_same(getattr(jobs, name)(spark, folder), folder, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", ["clean_exports", "score_transactions", "threshold_sweep"])
def test_pipeline_on_odd_rows(spark, name):
    folder = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, folder), folder, REFERENCE_SQL[name])
