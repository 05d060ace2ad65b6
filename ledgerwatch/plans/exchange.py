"""Hand the cleaned table and the star to other tools as CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.sources.typed_csv import read_typed_csv, write_typed_csv
from ledgerwatch.sources.versioned import commit, new_version, table_path


def exchange_csv(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write every table as a new version in CSV, switch to them together and return them as read back."""
    version = new_version()
    for name, df in tables.items():
        write_typed_csv(df, table_path(root, name, version))
    commit(spark, root, {name: version for name in tables}, tag="csv")
    return {name: read_typed_csv(spark, table_path(root, name, version), df.schema) for name, df in tables.items()}
