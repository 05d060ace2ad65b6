"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms; its cell is the
nearest corner of a cross-polytope, which is the coordinate with the largest absolute
value and its sign. Two such corners make up a cell. Each of several tables uses its
own rotations. A vector is also sought in the next-best cells of every table. Whatever meets in
a cell is compared exactly. Equal vectors are put together first, so that copies cost nothing there.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.components import connected_components
from ledgerwatch.llm.groups import by_group, in_blocks
from ledgerwatch.llm.storage import stored

THRESHOLD = 0.93
TABLES = 8
PROBES = ((0, 0), (0, 1), (1, 0), (1, 1))  # which corner of the first and second rotation; the first is the home cell
BLOCK_ROWS = 1000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


@functools.cache
def _signs(width: int) -> np.ndarray:
    return np.random.default_rng(width).choice([-1.0, 1.0], size=(TABLES, 2, 3, width))


def cells(vectors: np.ndarray) -> np.ndarray:
    """Cells of each vector: an array of rows x tables x probes, home cells first."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    out = np.zeros((len(vectors), TABLES, len(PROBES)), dtype=np.int32)
    for table in range(TABLES):
        corners = []
        for signs in _signs(width)[table]:
            turned = padded
            for flip in signs:
                turned = hadamard(turned * flip)
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            corners.append(best * 2 + (np.take_along_axis(turned, best, axis=1) > 0))
        for k, (i, j) in enumerate(PROBES):
            out[:, table, k] = corners[0][:, i] * 2 * width + corners[1][:, j]
    return out


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("vector")
        widths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
        for width in np.unique(widths):
            rows = pa.array(np.flatnonzero(widths == width))
            given = column.take(rows).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)
            vectors = given.astype(np.float64)
            found = cells(vectors / np.abs(vectors).max(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(rows) for c in ("vec_id", "label")]
                + [pa.array([v.tobytes() for v in given], pa.binary()), pa.array([c.tobytes() for c in found], pa.binary())]
                + [pa.array(list(found.reshape(len(rows), -1)), pa.list_(pa.int32()))],
                ["vec_id", "label", "vector", "codes", "cells"],
            )


def _compare(batch: pa.RecordBatch, groups: np.ndarray, threshold: float, number: type) -> pa.RecordBatch | None:
    """Links within each group: how many each vector has, and a smaller vector it is connected to.

    ``number`` is the type in which vectors are stored; they are compared in double precision."""
    ids, tables, blocks, home, whole = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "at", "block", "home", "same"))
    vectors, codes, copies = batch.column("vector"), batch.column("codes"), batch.column("copies").to_numpy()
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start, end in zip(groups[:-1], groups[1:]):
        if end - start < 2:
            continue
        x = np.stack([np.frombuffer(v.as_buffer(), number) for v in vectors[start:end]]).astype(np.float64)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
        near = np.triu(x @ x.T >= threshold, 1)
        at_home = home[start:end]
        near &= at_home[:, None] | at_home[None, :]
        if not whole[start]:  # two blocks of a large cell: each is compared within itself elsewhere
            near &= blocks[start:end][:, None] != blocks[start:end][None, :]
        i, j = np.nonzero(near)
        if not len(i):
            continue
        # A pair counts in the first table in which it meets; if it meets there in the home
        # cells of both vectors, in the lower one.
        table = tables[start]
        c = np.stack([np.frombuffer(v.as_buffer(), np.int32) for v in codes[start:end]]).reshape(end - start, TABLES, -1)
        i_home, j_home = c[i][:, : table + 1, 0], c[j][:, : table + 1, 0]
        at_i, at_j = (i_home[:, :, None] == c[j][:, : table + 1]).any(axis=2), (j_home[:, :, None] == c[i][:, : table + 1]).any(axis=2)
        here = np.where(at_home[i], i_home[:, table], j_home[:, table])
        met = (at_i | at_j)[:, :table].any(axis=1) | (at_i & at_j)[:, table] & (here > np.minimum(i_home[:, table], j_home[:, table]))
        i, j = i[~met], j[~met]
        own, times = ids[start:end], copies[start:end]
        low = own.copy()
        while True:
            before = low.copy()
            np.minimum.at(low, i, before[j])
            np.minimum.at(low, j, before[i])
            if (before == low).all():
                break
        links = np.zeros(len(own), dtype=np.int64)
        np.add.at(links, i, times[j])
        np.add.at(links, j, times[i])
        some = links > 0
        out.append((own[some], links[some], low[some]))
    if not out:
        return None
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)], ["vec_id", "links", "low"])


def _links(distinct: DataFrame, threshold: float, number: type) -> DataFrame:
    """Compare the vectors that meet in a cell. Each pair counts once, wherever it meets."""
    probes = len(PROBES)
    found = distinct.select("vec_id", "label", F.length("vector").alias("bytes"), F.posexplode("cells").alias("k", "cell")).select(
        "vec_id",
        F.expr(f"k div {probes}").cast("int").alias("at"),
        F.expr(f"k % {probes} = 0").alias("home"),
        F.xxhash64("label", "bytes", F.expr(f"k div {probes}"), "cell").alias("key"),
    )
    members = in_blocks(found, "key", "vec_id", BLOCK_ROWS)
    ready = members.join(distinct.select("vec_id", "vector", "codes", "copies"), "vec_id")
    return ready.repartition("group").sortWithinPartitions("group").mapInArrow(
        by_group("group", functools.partial(_compare, threshold=threshold, number=number)), "vec_id long, links long, low long"
    )


def link_embeddings(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between vectors of equal label whose cosine reaches ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns a row per row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable, itself included) and ``kept``
    (whether that is its own). A null label, and a vector that is null, empty, zero or
    holds null or non-finite numbers, links with nothing; so do vectors of different
    length. Ids should be unique and not null: rows sharing an id share their links.

    Cells with many vectors are compared in blocks of about ``BLOCK_ROWS`` rows,
    all of them, by as many tasks as needed; only counts and one connection per vector
    leave a task, never all pairs.
    """
    fine = "embedding is not null and label is not null and vec_id is not null and size(embedding) > 0"
    numbers = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    values = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    usable = vectors.where(fine).where(numbers).select("vec_id", "label", values.alias("vector"))
    label = usable.schema["label"].dataType.simpleString()
    hashed = stored(usable.mapInArrow(_hash_vectors, f"vec_id long, label {label}, vector binary, codes binary, cells array<int>"), "vectors")
    hashed = hashed.withColumn("digest", F.md5("vector"))
    equal = stored(hashed.groupBy("label", "digest").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "equal-vectors")
    distinct = stored(hashed.join(equal, ["label", "digest", "vec_id"]), "distinct-vectors")
    links = stored(_links(distinct, threshold, np.float32 if single else np.float64), "vector-links")
    parts = connected_components(links.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    linked = equal.join(counts, "vec_id", "left").join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    linked = linked.select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    members = hashed.select("vec_id", "label", "digest").join(stored(linked, "linked-vectors"), ["label", "digest"])
    found = members.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(found, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )
