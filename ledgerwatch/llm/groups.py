"""Comparing rows within groups of any size: large groups are cut into blocks, and every
pair of blocks is a group of its own, so no task holds more than two blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored


def by_group(key: str, work: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch | None]):
    """A function for ``mapInArrow`` over rows sorted by ``key``.

    ``work`` gets batches that hold whole groups only, and the offsets at which groups
    start, with the end of the last. Memory holds a batch and one group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            open_from = int(np.searchsorted(keys, keys[-1], side="left"))
            if open_from == 0 and held and held[-1].column(key)[-1].as_py() == keys[0]:
                held.append(batch)
                continue
            if held or open_from:
                yield from whole([*held, batch.slice(0, open_from)])
            held = [batch.slice(open_from)]
        if held:
            yield from whole(held)

    def whole(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).combine_chunks()
        for batch in table.to_batches():
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if keys[0] > -(2**63) else keys[0] + 1))
            out = work(batch, np.append(starts, len(keys)))
            if out is not None and out.num_rows:
                yield out

    return run


def in_blocks(members: DataFrame, key: str, row: str, most_rows: int, useful: str = "count(*) > 1") -> DataFrame:
    """Split the groups of ``key`` into blocks of about ``most_rows`` rows and pair them.

    Adds ``group``, ``block`` and ``same``. Rows of a group with ``same`` belong to one block; otherwise
    to two, of which only pairs across blocks are still to be compared. Groups that fail
    ``useful``, a condition on all their rows, are left out.
    """
    sizes = stored(members.groupBy(key).agg(F.count("*").alias("n"), F.expr(useful).alias("useful")).where("useful").drop("useful"), "group-sizes")
    split = members.join(sizes, key).withColumn("blocks", F.expr(f"(n - 1) div {most_rows} + 1"))
    split = split.withColumn("block", F.pmod(F.xxhash64(row), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    group = F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    return split.withColumns({"group": group, "same": F.col("block") == F.col("other")}).drop("n", "blocks", "other", key)
