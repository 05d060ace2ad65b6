"""Training sequences without padding or mixed documents.

Each document is cut into pieces whose lengths are powers of two: as many pieces
of the full length as fit, then the binary digits of what is left. A piece is a
sequence of its own, so none crosses documents and none needs padding; training takes
batches from one length at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored
from ledgerwatch.llm.tokens import END_ID, encoded_slices, id_bytes

LONGEST = 2048
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
BATCH_IDS = 2 << 20


def power_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Piece lengths of a document, longest first; they add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def cut_documents(docs: DataFrame, tokenizer: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """Encode every whole ``text``, append ``end_id`` and cut it into pieces.

    A null text counts as empty and gives one piece with the end id. Returns per
    piece ``doc_id``, ``start`` (its document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit) and ``doc_tokens``. Other columns are ignored;
    rows with a repeated or null ``doc_id`` are cut like any other.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest piece must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, offsets in encoded_slices(batch.column("text"), tokenizer, end_id):
                tokens = np.diff(offsets)
                lengths = [power_lengths(n, longest) for n in tokens.tolist()]
                row = np.repeat(np.arange(len(tokens)), list(map(len, lengths)))
                length = np.fromiter(itertools.chain.from_iterable(lengths), np.int64, len(row))
                ends, at = np.cumsum(length), 0
                while at < len(row):
                    base = ends[at] - length[at]
                    to = max(at + 1, int(np.searchsorted(ends, base + BATCH_IDS, side="right")))
                    mine, end = row[at:to], ends[at:to]
                    columns = [end - length[at:to] - offsets[mine], length[at:to]]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(first + mine)), *map(pa.array, columns), id_bytes(ids[base : end[-1]], end - base), pa.array(tokens[mine])],
                        ["doc_id", "start", "length", "ids", "doc_tokens"],
                    )
                    at = to

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_sequences(docs: DataFrame, tokenizer: str, longest: int = LONGEST) -> DataFrame:
    """Write the pieces of all documents, those of equal length together in each
    file, and number them as sequences.

    Adds ``sequence_id``, unique but not gapless, and ``offset``, which is 0 since a
    sequence holds one piece. A filter on ``length`` reads one bucket only.
    """
    pieces = cut_documents(docs, tokenizer, longest).sortWithinPartitions("length")
    numbered = pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return stored(numbered, "sequences")
