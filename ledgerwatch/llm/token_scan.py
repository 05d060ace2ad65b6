"""Token counts of documents in flat token files.

A flat file holds nothing but ids, documents ending with a separator id. There is
no index, so counting means searching for separators. Files are cut into blocks
that are searched in parallel; a document that crosses blocks is put together by a
prefix scan over the blocks' ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import create, new_file, new_folder, open_for_ranges, stored
from ledgerwatch.llm.tokens import encoded_slices

END_OF_TEXT = 49407  # <|endoftext|> of the word tokenizer
ID_BYTES = 2
BLOCK_IDS = 1 << 21
WRITTEN = "path string, tokens long, doc_ids array<long>"


def write_flat(docs: DataFrame, tokenizer: str, separator: int = END_OF_TEXT) -> DataFrame:
    """Encode every whole ``text`` into flat files of 16-bit ids, in row order.

    A null text counts as empty. Special tokens spelled out in a text stay ordinary
    text, so that the separator occurs between documents only. Returns a row per
    file: ``path``, ``tokens`` and ``doc_ids`` in file order.
    """
    folder = new_folder(docs.sparkSession, "flat-tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, tokens, doc_ids = None, 0, []
        for batch in batches:
            for _, ids, _ in encoded_slices(batch.column("text"), tokenizer, separator, special_text=False):
                if sink is None:
                    sink = create(path := new_file(folder, "tokens", ".bin"))
                if ids.max() >> (8 * ID_BYTES):
                    raise ValueError("ids of this tokenizer need more than 16 bits")
                sink.write(ids.astype("<u2").tobytes())
                tokens += len(ids)
            doc_ids.append(batch.column("doc_id"))
        if sink:
            sink.close()
            named = pa.chunked_array(doc_ids).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([tokens]), pa.ListArray.from_arrays([0, len(named)], named)],
                ["path", "tokens", "doc_ids"],
            )

    return stored(docs.select("doc_id", "text").mapInArrow(write, WRITTEN), "flat-files")


def scan_separators(files: DataFrame, separator: int = END_OF_TEXT, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Find every document in flat files of known length.

    ``files`` has ``path`` and ``tokens``. Returns a row per document: ``path``,
    ``ordinal`` (place in its file, from 0), ``start`` and ``n_tokens`` with its
    separator. Ids after the last separator of a file form a last document. An empty
    file has none.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, tokens in zip(*(batch.column(x).to_pylist() for x in ("path", "block", "tokens"))):
                first = block * block_ids
                with open_for_ranges(path) as source:
                    ids = np.frombuffer(source.read_at(min(block_ids, tokens - first) * ID_BYTES, first * ID_BYTES), "<u2")
                ends = np.flatnonzero(ids == separator) + (first + 1)
                if first + len(ids) == tokens and (not len(ends) or ends[-1] < tokens):
                    ends = np.append(ends, tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.ListArray.from_arrays([0, len(ends)], pa.array(ends, pa.int64()))],
                    ["path", "block", "ends"],
                )

    blocks = files.where("tokens > 0").select(
        "path", "tokens", F.explode(F.sequence(F.lit(0), F.expr(f"(tokens - 1) div {block_ids}"))).alias("block")
    )
    blocks = blocks.withColumn("block", F.col("block").cast("long"))
    blocks = blocks.repartition(max(1, blocks.count()))
    found = stored(blocks.mapInArrow(search, "path string, block long, ends array<long>"), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "path",
        "block",
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(0)).alias("open_since"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("ended"),
    )
    return (
        found.join(carried, ["path", "block"])
        .select("path", "ended", "open_since", "ends", F.posexplode("ends").alias("place", "end"))
        .withColumn("start", F.when(F.col("place") == 0, F.col("open_since")).otherwise(F.expr("ends[greatest(place - 1, 0)]")))
        .select("path", (F.col("ended") + F.col("place")).alias("ordinal"), "start", (F.col("end") - F.col("start")).alias("n_tokens"))
    )


def name_documents(counts: DataFrame, files: DataFrame) -> DataFrame:
    """Put the ``doc_id`` of each document beside its counts."""
    names = files.select("path", F.posexplode("doc_ids").alias("ordinal", "doc_id"))
    return counts.join(names, ["path", "ordinal"]).select("doc_id", "path", "ordinal", "start", "n_tokens")
