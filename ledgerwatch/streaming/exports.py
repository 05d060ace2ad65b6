"""Streaming ingestion of the raw zone.

New export files are picked up by a file stream and appended, exactly once,
to a raw table partitioned by export date; the file sink's commit log and the
query checkpoint make a restart resume where it stopped, neither losing nor
repeating a file. Everything derived from the exports (one row per
transaction, daily totals, velocity alerts) depends on the whole history
through medians, modes and the dedupe, so it is recomputed from the committed
table after each run of the stream rather than kept as streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.operators.cleaning import clean_transactions, dedupe_by_key
from ledgerwatch.operators.signals import signal_velocity
from ledgerwatch.schemas import RAW_COLUMNS, RAW_SCHEMA, RAW_TEXT_COLUMNS
from ledgerwatch.sources.raw_zone import CSV_READ_OPTIONS, landing_log, restore_text


def export_stream(spark: SparkSession, zone: str, files_per_trigger: int = 64) -> DataFrame:
    """The raw zone as a stream of export rows with their export date."""
    schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("landing", T.StringType(), True)])
    stream = (
        spark.readStream.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .csv(zone)
        .select(*RAW_COLUMNS, "landing")
    )
    return restore_text(stream, RAW_TEXT_COLUMNS)


def start_landing(
    spark: SparkSession, zone: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append arriving export rows to the raw table at ``table``, partitioned by
    export date. With ``available_now`` the query stops once the zone is drained."""
    writer = (
        export_stream(spark, zone)
        .writeStream.format("parquet")
        .partitionBy("dt")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def run_landing(spark: SparkSession, zone: str, table: str, checkpoint: str) -> DataFrame:
    """Drain the zone into the raw table and return the committed table."""
    query = start_landing(spark, zone, table, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    # A date landed again replaces its earlier landings; unlogged ones were interrupted.
    latest = landing_log(spark, zone).groupBy(F.to_date("dt").alias("dt")).agg(F.max("landing").alias("landing"))
    return spark.read.parquet(table).join(latest, ["dt", "landing"], "left_semi").select(*RAW_COLUMNS)


def landed_transactions(landed: DataFrame) -> DataFrame:
    """One raw row per transaction id: earliest export, then smallest columns."""
    return dedupe_by_key(landed, "transaction_id")


def daily_totals(landed: DataFrame) -> DataFrame:
    """Transactions and spend per transaction date of the cleaned history."""
    clean = clean_transactions(landed)
    return (
        clean.where(F.col("transaction_datetime").isNotNull())
        .groupBy(F.to_date("transaction_datetime").alias("txn_date"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.round(F.sum("amount"), 2).cast("decimal(22,2)").alias("total_amount"),
        )
    )


def velocity_alerts(landed: DataFrame, min_count: int = 4, minutes: int = 60) -> DataFrame:
    """Transactions of the cleaned history on which the velocity signal fires,
    with the customer's trailing count."""
    joined = clean_transactions(landed)
    return (
        signal_velocity(joined, min_count, minutes)
        .where(F.col("velocity"))
        .select("transaction_id", "customer_id", F.col("window_count").cast("long"))
    )
