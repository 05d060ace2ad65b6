"""Star job: cleaned transactions to six star tables, written as one version set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.operators.star import STAR_ORDER, build_star
from ledgerwatch.schemas import STAR_TABLES
from ledgerwatch.sources.versioned import commit, new_version, table_path, write_version


@dataclass
class StarResult:
    tables: dict[str, DataFrame]
    row_counts: dict[str, int]


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    schema = T.StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_star(spark: SparkSession, star: dict[str, DataFrame], out_root: str, tag: str = "star") -> StarResult:
    """Write the six tables as new versions (dimensions first), commit them
    together and count rows while writing."""
    version = new_version()
    counts: dict[str, int] = {}
    for name in STAR_TABLES:
        seen = Observation(f"rows_{name}_{version}")
        df = conform(star[name], STAR_TABLES[name][0]).observe(seen, F.count(F.lit(1)).alias("rows"))
        write_version(df, out_root, name, version)
        counts[name] = seen.get["rows"]
    commit(spark, out_root, {name: version for name in STAR_TABLES}, tag=tag)
    tables = {name: spark.read.parquet(table_path(out_root, name, version)) for name in STAR_ORDER}
    return StarResult(tables, counts)


def build_star_files(
    spark: SparkSession,
    clean: DataFrame,
    out_root: str,
    existing_locations: DataFrame | None = None,
    existing_channels: DataFrame | None = None,
) -> StarResult:
    """Model the cleaned rows as a star and write the six tables."""
    return write_star(spark, build_star(clean, existing_locations, existing_channels), out_root)
