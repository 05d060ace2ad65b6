"""Near-duplicate documents by SetSketch.

A document is its set of word shingles. A sketch has ``REGISTERS`` small numbers; each
holds, on a logarithmic scale, the smallest of exponentially distributed values that
the shingles draw for it. The sketch of a union is the larger of both numbers in each
register, and two sets agree in a register about as often as their Jaccard similarity says.

Bands of registers give candidates, the likelihood of both sketches drops those far
below the threshold, and the full sets decide.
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
from ledgerwatch.llm.words import mix, shingle_hashes, text_bytes, text_slices, word_hashes

WIDTH = 5
PERCENT = 85
REGISTERS = 256
MISSED = 5e-5  # largest chance that two sets at the threshold share no band
BLOCK_SETS = 2000
BASE = 1.001
RATE = 20.0
TOP = 2**16 - 1
STREAM = np.uint64(0x9E3779B97F4A7C15)  # an element's values come from the splitmix64 series that starts at its hash
DRAWN_AT_ONCE = 1 << 14
SLACK = 0.13  # over five standard deviations of an estimate from 256 registers


def distinct_shingles(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in turn, and the offsets of the texts."""
    hashes, owner = shingle_hashes(*word_hashes(*text_bytes(texts)), width)
    order = np.argsort(owner, kind="stable")  # nearly in order already
    hashes, owner = hashes[order], owner[order]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    for start, end in zip(ends[:-1], ends[1:]):
        hashes[start:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sketches of many sets at once: an array of sets x registers.

    Each element draws an endless series of growing values, each for a random register;
    a register's smallest values then follow the exponential distribution that the sketch asks for.
    Values are drawn up to a limit that nearly always fills all registers; sets
    with registers still open are done again with twice the limit.
    """
    sizes = np.diff(offsets)
    lowest = np.full((len(sizes), REGISTERS), np.inf)
    todo, limit = np.flatnonzero(sizes > 0), np.log(REGISTERS) + 3
    while len(todo):
        rows = np.repeat(np.arange(len(todo)), sizes[todo])
        seeds = hashes[np.repeat(offsets[todo] - np.cumsum(sizes[todo]) + sizes[todo], sizes[todo]) + np.arange(len(rows))]
        most, value, drawn, step = (limit / sizes[todo])[rows], np.zeros(len(rows)), np.full(len(todo) * REGISTERS, np.inf), 0
        while len(rows):
            # Small sets need many values of few elements, which are drawn several at a time.
            steps = step + np.arange(max(1, min(64, DRAWN_AT_ONCE // len(rows))), dtype=np.uint64)
            state = mix(seeds[:, None] + steps * STREAM)
            values = (state >> np.uint64(11)).astype(np.float64)
            values += 0.5
            values *= 2.0**-53
            np.log(values, out=values)
            if len(steps) > 1:
                np.cumsum(values, axis=1, out=values)
            values /= REGISTERS
            np.subtract(value[:, None], values, out=values)
            at = (rows * REGISTERS)[:, None] + (state & np.uint64(REGISTERS - 1)).astype(np.int64)
            np.minimum.at(drawn, at.ravel(), values.ravel())
            go, step = np.flatnonzero(values[:, -1] <= most), step + len(steps)
            rows, seeds, value, most = rows[go], seeds[go], values[go, -1], most[go]
        # Past the limit, a smaller value may not have been drawn yet.
        drawn = drawn.reshape(-1, REGISTERS)
        lowest[todo] = np.where(drawn <= (limit / sizes[todo])[:, None], drawn, np.inf)
        todo, limit = todo[np.isinf(lowest[todo]).any(axis=1)], limit * 2
    with np.errstate(divide="ignore"):
        scaled = np.floor(1 - np.log(lowest / RATE) / np.log(BASE))
    return np.clip(np.where(np.isinf(lowest), 0, scaled), 0, TOP).astype("<u2")


def band_rows(percent: int) -> int:
    """Registers per band: as many as let sets with a similarity of ``percent`` still meet."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (REGISTERS // rows)
    return max((n for n in range(1, REGISTERS + 1) if missed(n) <= MISSED), default=1)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(left, right)


def similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Jaccard similarity with the greatest likelihood for each pair of sketches.

    With known set sizes, the similarity settles how often the left register, the right
    one or neither is the larger; it is found by halving the interval in which the
    likelihood's slope changes its sign.
    """
    more, less = (left > right).sum(axis=1), (left < right).sum(axis=1)
    same = left.shape[1] - more - less
    u = left_size / (left_size + right_size)
    v = 1 - u
    chance = lambda x: -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)
    slope = lambda x: 1 / (BASE * np.log(BASE) / (BASE - 1) * (1 - x * (BASE - 1) / BASE))
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        j = (low + high) / 2
        a, b = np.maximum(u - v * j, 1e-12), np.maximum(v - u * j, 1e-12)
        rest = np.maximum(1 - chance(a) - chance(b), 1e-12)
        rising = -more * v * slope(a) / chance(a) - less * u * slope(b) / chance(b) + same * (v * slope(a) + u * slope(b)) / rest
        low, high = np.where(rising > 0, j, low), np.where(rising > 0, high, j)
    return (low + high) / 2


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in text_slices(batch.column("text")):
            hashes, offsets = distinct_shingles(batch.column("text").slice(first, last - first))
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (hashes, mix(hashes ^ np.uint64(0x5DEECE66D)))]
            keys = [pa.array((x[offsets[1:]] - x[offsets[:-1]]).view(np.int64)) for x in sums]
            sketch = registers(hashes, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(np.diff(offsets), pa.int64()), *keys]
                + [pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * REGISTERS), last - first, [None, pa.py_buffer(sketch.tobytes())]).cast(pa.binary())],
                ["doc_id", "n_shingles", "key", "key_2", "sketch"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in text_slices(batch.column("text")):
            hashes, offsets = distinct_shingles(batch.column("text").slice(first, last - first))
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id").slice(first, last - first), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))],
                ["set_id", "shingles"],
            )


def _likely(percent: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                of = lambda c: np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                sizes = [batch.column(c).to_numpy().astype(np.float64) for c in ("n_a", "n_b")]
                good = similarity(of("sketch_a"), of("sketch_b"), *sizes) >= percent / 100 - SLACK
                yield batch.select(["a", "b"]).filter(pa.array(good))

    return keep


def _join_parts(batch: pa.RecordBatch, groups: np.ndarray, percent: int) -> pa.RecordBatch | None:
    """Links that connect parts of a bucket with each other, one for each connection."""
    ids, parts, blocks, same = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("set_id", "part", "block", "same"))
    shingles, out = batch.column("shingles"), []
    for start, end in zip(groups[:-1], groups[1:]):
        part = parts[start:end].copy()
        names, counts = np.unique(part, return_counts=True)
        if len(names) < 2:
            continue
        sets = shingles.slice(start, end - start)
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(sets).to_numpy())])
        known, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        sizes, marked = np.diff(offsets), np.zeros(len(known), dtype=np.uint8)
        for i in np.flatnonzero(part != names[counts.argmax()]):  # any pair of parts has a side outside the largest
            own = codes[offsets[i] : offsets[i + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[codes], offsets[:-1], dtype=np.int64)
            marked[own] = 0
            linked = 100 * common >= percent * (sizes + sizes[i] - common)
            if not same[start]:
                linked &= blocks[start:end] != blocks[start + i]
            for j in np.flatnonzero(linked & (part != part[i])):
                if part[j] != part[i]:
                    out.append((ids[start + i], ids[start + j]))
                    part[part == part[j]] = part[i]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["a", "b"]) if out else None


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a row per row:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable by links, itself
    included) and ``kept`` (whether that is its own). A text of fewer than five words
    counts as one shingle. Null texts and texts without words link with nothing, nor do rows
    with a null id. Rows that repeat an id are judged alike if their texts are equal.

    Documents with equal sets are one node from the start, so copies cost nothing
    further. Within a band's bucket every set is first compared with those of the smallest and
    the largest id; after that only sets not yet connected are compared with each
    other, all of them.
    """
    sketches = stored(docs.select("doc_id", "text").mapInArrow(_sketch, "doc_id long, n_shingles long, key long, key_2 long, sketch binary"), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = stored(filled.groupBy("key", "key_2").agg(F.min("doc_id").alias("set_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "shingle-sets")

    rows = band_rows(percent)
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // rows - 1)), lambda k: F.xxhash64(k, F.substring("sketch", k * 2 * rows + 1, F.lit(2 * rows))))
    placed = sets.select("set_id", F.explode(bands).alias("bucket"))
    # A bucket may hold a large share of all sets, so its ends are aggregated and joined rather than sorted out in one task.
    ends = placed.groupBy("bucket").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    met = stored(placed.join(stored(ends, "buckets"), "bucket"), "sets-in-buckets")

    # The sets themselves are made again for those documents only that met another.
    wanted = met.select("set_id").distinct()
    # Sorting both sides holds for any number of them, so the plan is the same at every size.
    texts = docs.select(F.col("doc_id").alias("set_id"), "text").join(wanted.hint("merge"), "set_id", "left_semi")
    texts = texts.mapInArrow(_shingle_sets, "set_id long, shingles array<long>").where("size(shingles) > 0")
    shingles = stored(texts, "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda name: sets.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
        likely = stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely(percent), "a long, b long"), "likely-pairs")
        full = lambda name: shingles.select(F.col("set_id").alias(name), F.col("shingles").alias(f"set_{name}"))
        both = likely.join(full("a"), "a").join(full("b"), "b").withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
        return stored(both.where(f"100 * common >= {percent} * (size(set_a) + size(set_b) - common)").select("a", "b"), "confirmed-pairs")

    near = met.select("set_id", F.explode(F.array("first", "last")).alias("end")).where("set_id != end")
    near = near.select(F.least("set_id", "end").alias("a"), F.greatest("set_id", "end").alias("b")).distinct()
    parts = connected_components(confirmed(stored(near, "near-pairs")))
    placed = met.select("bucket", "set_id").join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.select("bucket", "set_id", F.coalesce("component", "set_id").alias("part"))
    placed = in_blocks(placed, "bucket", "set_id", BLOCK_SETS, "min(part) < max(part)")
    placed = placed.join(shingles, "set_id").repartition("group").sortWithinPartitions("group")
    more = placed.mapInArrow(by_group("group", functools.partial(_join_parts, percent=percent)), "a long, b long")
    links = parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(stored(more, "joined-parts"))

    parts = stored(connected_components(links), "components").withColumnRenamed("node", "set_id")
    classes = stored(sets.select("key", "key_2", "set_id").join(parts, "set_id", "left").select("key", "key_2", F.coalesce("component", "set_id").alias("component")), "classes")
    result = sketches.select("doc_id", "n_shingles", "key", "key_2").join(classes, ["key", "key_2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, without those similar to a kept one.

    Of each group the document with the smallest ``doc_id`` stays.
    """
    extra = similar_documents(docs, percent).where("not kept").select(F.col("doc_id").alias("extra_doc_id")).distinct()
    return docs.join(extra.hint("merge"), docs["doc_id"] == extra["extra_doc_id"], "left_anti")
