"""Intermediate tables on the session's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.session import checkpoint_root

# Keys of a lookup that every executor can hold, at about 150 bytes each.
BROADCAST_KEYS = 1_000_000

# Rows that one task holds on average when all rows are dealt out by key.
ROWS_PER_TASK = 250_000


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name on shared storage; nothing is created yet."""
    return f"{checkpoint_root(spark)}/ledgerwatch/scratch/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_parts(spark: SparkSession, rows: int) -> int:
    """Parts in which to deal out ``rows``: the session's number, or more so that a task's share doesn't grow with the table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def dealt_out(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` dealt out by ``key`` if ``rows`` need more parts than the session names, else as it is."""
    parts = shuffle_parts(df.sparkSession, rows)
    return df.repartition(parts, key) if parts > shuffle_parts(df.sparkSession, 0) else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back.

    This cuts the lineage, so a lost executor costs only the tasks that were
    running, and later readers take only the columns they use. An aggregate
    stored before it is joined has a shuffle of its own in the join, which
    adaptive execution can then split when one key is hot.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join with a stored lookup of one row per key.

    Up to ``BROADCAST_KEYS`` keys are broadcast, so that the rows stay where they are. Of more keys, each
    task hashes its share. Neither way sorts the rows, so a key with very many of them takes no more memory.
    """
    way = "broadcast" if lookup.count() <= BROADCAST_KEYS else "shuffle_hash"
    return rows.join(lookup.hint(way), on=key, how="left")
