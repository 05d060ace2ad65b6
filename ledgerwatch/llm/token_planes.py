"""Token ids in compressed byte planes.

A file holds the ids of many documents one after the other, cut into blocks of a
fixed number of ids. Each block is transposed into four planes, one per byte of
the 32-bit ids, and each plane is compressed with zstandard: high bytes repeat, so
they shrink far more apart from the low ones. Layout of a file:

    "TPLANES1" | planes of block 0, 1, ... | index | index length (8 bytes) | "TPLANES1"

The index is a compressed JSON object: ``block`` (ids per block), ``planes`` (offset and
length of every plane, by block), ``doc_id`` and ``tokens`` (by document, in file order).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import create, new_file, new_folder, open_for_ranges, stored
from ledgerwatch.llm.tokens import END_ID, encoded_slices

MAGIC = b"TPLANES1"
BLOCK_IDS = 1 << 16
WRITTEN = "part int, path string, documents long, tokens long"
READ = "doc_id long, start long, n_tokens long, ids binary"
BATCH_BYTES = 8 << 20


class PlaneWriter:
    """Writes one file; memory holds one slice of texts and the index."""

    def __init__(self, sink):
        self.sink, self.at = sink, len(MAGIC)
        sink.write(MAGIC)
        self.rest: list[np.ndarray] = []
        self.waiting = 0
        self.index: dict = {"block": BLOCK_IDS, "planes": [], "doc_id": [], "tokens": []}

    def add(self, doc_ids: list[int | None], tokens: list[int], ids: np.ndarray) -> None:
        """Add documents, whose ids follow each other."""
        self.index["doc_id"] += doc_ids
        self.index["tokens"] += tokens
        self.rest.append(ids)
        self.waiting += len(ids)
        if self.waiting >= BLOCK_IDS:
            ready = np.concatenate(self.rest)
            whole = len(ready) // BLOCK_IDS * BLOCK_IDS
            for k in range(0, whole, BLOCK_IDS):
                self._block(ready[k : k + BLOCK_IDS])
            self.rest, self.waiting = [ready[whole:].copy()], len(ready) - whole

    def _block(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
        spans = []
        for plane in planes:
            data = zstandard.ZstdCompressor(level=3).compress(plane.tobytes())
            self.sink.write(data)
            spans.append([self.at, len(data)])
            self.at += len(data)
        self.index["planes"].append(spans)

    def close(self) -> None:
        if self.waiting:
            self._block(np.concatenate(self.rest))
        data = zstandard.ZstdCompressor(level=3).compress(json.dumps(self.index).encode())
        self.sink.write(data + len(data).to_bytes(8, "little") + MAGIC)
        self.sink.close()


class PlaneReader:
    """Reads documents or single blocks of a file by ranges."""

    def __init__(self, source):
        self.source, size = source, source.size()
        tail = source.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token plane file, or an incomplete one")
        length = int.from_bytes(tail[:8], "little")
        self.index = json.loads(zstandard.ZstdDecompressor().decompress(source.read_at(length, size - 16 - length)))

    def block(self, number: int) -> np.ndarray:
        spans = self.index["planes"][number]
        data = self.source.read_at(sum(n for _, n in spans), spans[0][0])
        planes = [zstandard.ZstdDecompressor().decompress(data[at - spans[0][0] :][:n]) for at, n in spans]
        return np.ascontiguousarray(np.stack([np.frombuffer(x, np.uint8) for x in planes], axis=1)).view("<u4").ravel()

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, start in the file and token ids of each document, in file order."""
        held, first, block, start = np.zeros(0, "<u4"), 0, 0, 0
        for doc_id, n in zip(self.index["doc_id"], self.index["tokens"]):
            pieces = [held[start - first :]]
            while sum(map(len, pieces)) < n:
                pieces.append(self.block(block))
                block += 1
            held, first = (pieces[0] if len(pieces) == 1 else np.concatenate(pieces)), start
            yield doc_id, start, held[:n]
            start += n


def write_planes(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode every whole ``text`` and write the ids in ascending order of ``doc_id``.

    Each text is followed by ``end_id``; a null text counts as empty. Rows with
    equal ids follow each other in some order, rows with a null id come first.
    Other columns are ignored. Returns a row per file: ``part`` (the files'
    order), ``path``, ``documents`` and ``tokens``; an empty table gives no file.
    """
    folder = new_folder(docs.sparkSession, "token-planes")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            part = batch.column("part")[0].as_py() if len(ids) else 0
            for first, tokens, offsets in encoded_slices(batch.column("text"), tokenizer, end_id):
                if writer is None:
                    path = new_file(folder, f"part-{part:06d}", ".planes")
                    writer = PlaneWriter(create(path))
                writer.add(ids[first : first + len(offsets) - 1], np.diff(offsets).tolist(), tokens)
        if writer:
            writer.close()
            counts = writer.index["tokens"]
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "documents": [len(counts)], "tokens": [sum(counts)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(write, WRITTEN), "token-files")


def read_planes(files: DataFrame) -> DataFrame:
    """The documents of files written by :func:`write_planes`, read back: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    Only the table of files, one row each, is summed in one task; each file's sum goes with its path.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, path in zip(batch.column("base").to_pylist(), batch.column("path").to_pylist()):
                rows, size = [], 0
                with open_for_ranges(path) as source:
                    for doc_id, start, ids in PlaneReader(source).documents():
                        rows.append((doc_id, base + start, len(ids), ids.tobytes()))
                        size += ids.nbytes
                        if size > BATCH_BYTES:
                            yield _rows(rows)
                            rows, size = [], 0
                if rows:
                    yield _rows(rows)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, READ)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["doc_id", "start", "n_tokens", "ids"])


def crc32_of(ids: str) -> F.Column:
    """Unsigned CRC-32 of a column of id bytes."""
    return F.crc32(F.col(ids)).alias("ids_crc32")
