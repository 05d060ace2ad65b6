"""Benchmark passages in training documents, found with spaced seeds.

A mask such as 11101 picks four of five neighbouring words and ignores the fourth. The
words it picks are hashed at every position of the benchmark items and of the
documents. Equal hashes point to an alignment of an item with a document, which is
then compared word by word, so that substituted words are tolerated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored
from ledgerwatch.llm.words import mix, text_bytes, text_slices, word_hashes

# Together the two masks hit every stretch of 8 to 25 words with a fifth of its words substituted.
MASKS = ("11101", "1111")
# Items of 5 and 6 words have too few places for these and need a third.
SHORT_MASK, SHORT_LENGTHS = "1011", (5, 6)
WINDOW = 25
SHARE = 0.8
VERBATIM = 13  # so many words in a row are a quotation, however long the item is
BLOCK_BYTES = 16 << 20
ITEM_BYTES = 100  # what an item takes besides its text
FILTER_BITS = 20
HITS = 1 << 21  # equal seeds, or words, that are compared at a time


def seed_hashes(words: np.ndarray, firsts: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the words that ``mask`` picks at each position, and those positions."""
    span = len(mask)
    if len(words) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = len(words) - span + 1
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    factors = mix(np.arange(1, span + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.full(whole, int(mask, 2), dtype=np.uint64)
    for k in range(span):
        if mask[k] == "1":
            sums += words[k : k + whole] * factors[k]
    at = np.flatnonzero(owner[:whole] == owner[span - 1 :])
    return mix(sums[at]), at


class Passages:
    """One block of benchmark items, ready to be sought in documents."""

    def __init__(self, item_ids: list[int], texts: list[str | None], window: int, share: float):
        self.item_ids, self.window, self.share = item_ids, window, share
        self.words, self.firsts = word_hashes(*text_bytes(pa.array(texts, pa.string())))
        lengths = np.diff(self.firsts)
        # Items shorter than every mask are sought as a whole.
        short = sorted({int(n) for n in lengths if 0 < n < min(map(len, MASKS))})
        only = {"1" * n: (n,) for n in short}
        if np.isin(lengths, SHORT_LENGTHS).any():
            only[SHORT_MASK] = SHORT_LENGTHS
        self.masks = [*MASKS, *only]
        self.seeds = []
        for mask in self.masks:
            hashes, at = seed_hashes(self.words, self.firsts, mask)
            if mask in only:
                mine = np.isin(lengths[np.searchsorted(self.firsts, at, side="right") - 1], only[mask])
                hashes, at = hashes[mine], at[mine]
            order = np.argsort(hashes, kind="stable")
            known = np.zeros(1 << FILTER_BITS, dtype=bool)
            known[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds.append((hashes[order], at[order], known))

    def _hits(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in the texts and in the items with equal seeds, in parts of about ``HITS``."""
        for mask, (seeds, places, known) in zip(self.masks, self.seeds):
            hashes, at = seed_hashes(words, firsts, mask)
            maybe = known[hashes >> np.uint64(64 - FILTER_BITS)]
            hashes, at = hashes[maybe], at[maybe]
            low, high = np.searchsorted(seeds, hashes, "left"), np.searchsorted(seeds, hashes, "right")
            total, start = np.cumsum(high - low), 0
            while start < len(at):
                before = total[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(total, before + HITS, side="right")))
                hits = high[start:end] - low[start:end]
                within = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
                yield np.repeat(at[start:end], hits), places[np.repeat(low[start:end], hits) + within]
                start = end

    def _compare(self, item: int, starts: np.ndarray, low: np.ndarray, high: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest share of equal words for each place at which an item could start in a text, and whether it is quoted there.

        The text's words are those from ``low`` up to before ``high``."""
        own = self.words[self.firsts[item] : self.firsts[item + 1]]
        window, best, quoted = min(len(own), self.window), [], []
        rows = max(1, HITS // len(own))
        for k in range(0, len(starts), rows):
            place = starts[k : k + rows, None] + np.arange(len(own))
            equal = (place >= low[k : k + rows, None]) & (place < high[k : k + rows, None])
            equal &= words[np.clip(place, 0, len(words) - 1)] == own
            total = np.pad(np.cumsum(equal, axis=1), ((0, 0), (1, 0)))
            best.append((total[:, window:] - total[:, :-window]).max(axis=1) / window)
            quoted.append((total[:, VERBATIM:] - total[:, :-VERBATIM]).max(axis=1) == VERBATIM if len(own) >= VERBATIM else np.zeros(len(place), bool))
        return np.concatenate(best), np.concatenate(quoted)

    def find(self, words: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, float]]:
        """Text number, item number and share of equal words of every passage found.

        In repetitive texts nearly every place may be worth a comparison. They are compared many at
        a time, and an item found word for word in a text is not sought there again.
        """
        found: dict[tuple[int, int], float] = {}
        items, parts, waiting = len(self.firsts) - 1, [], 0
        span = len(words) + int(np.diff(self.firsts).max(initial=0)) + 1
        whole = np.zeros(0, dtype=np.int64)

        def settle() -> None:
            nonlocal whole
            for pair_item, keys in _runs(np.unique(np.concatenate(parts)), span, items):
                text, start = keys // span // items, keys % span - (span - len(words))
                best, quoted = self._compare(pair_item, start, firsts[text], firsts[text + 1], words)
                good = (best >= self.share) | quoted
                for t, share in zip(text[good].tolist(), best[good].tolist()):
                    found[t, pair_item] = max(share, found.get((t, pair_item), 0.0))
            whole = np.array([t * items + i for (t, i), share in found.items() if share == 1.0], dtype=np.int64)

        for at, place in self._hits(words, firsts):
            item = np.searchsorted(self.firsts, place, side="right") - 1
            pair = (np.searchsorted(firsts, at, side="right") - 1) * items + item
            keys = pair * span + (at - (place - self.firsts[item])) + (span - len(words))
            keys = np.unique(keys[~np.isin(pair, whole)] if len(whole) else keys)
            parts.append(keys)
            waiting += len(keys)
            if waiting >= HITS // 8:
                settle()
                parts, waiting = [], 0
        if waiting:
            settle()
        return [(t, i, share) for (t, i), share in found.items()]


def _runs(keys: np.ndarray, span: int, items: int) -> Iterator[tuple[int, np.ndarray]]:
    """Keys by item."""
    item = keys // span % items
    order = np.argsort(item, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(item[order])) + 1):
        if len(part):
            yield int(item[part[0]]), keys[part]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, share: float = SHARE) -> DataFrame:
    """Benchmark items that occur in documents.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. An item occurs in a text if some stretch of ``window`` words of it
    (all of a shorter item) stands there with at least ``share`` of the words equal, place
    by place, or if ``VERBATIM`` words of it stand there in a row. Items of fewer than four words
    must occur in full. Returns ``doc_id``, ``item_id`` and ``overlap``, the largest share of equal
    words in such a stretch, which a quotation can leave below ``share``. Null and empty texts hold nothing.

    Items are taken to the executors in blocks of about ``BLOCK_BYTES``, each block with a
    pass over the documents, so memory is bounded for a benchmark of any size. Only a single
    item is never split.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text").cast("long") + ITEM_BYTES)).first()[0] or 0
    blocks, found = total // BLOCK_BYTES + 1, None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        passages = Passages(mine["item_id"].to_pylist(), mine["text"].to_pylist(), window, share)

        def search(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, last in text_slices(batch.column("text")):
                    hits = passages.find(*word_hashes(*text_bytes(batch.column("text").slice(first, last - first))))
                    if hits:
                        text, item, overlap = zip(*hits)
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("doc_id").take(pa.array([first + t for t in text])),
                                pa.array([passages.item_ids[i] for i in item], pa.int64()),
                                pa.array(overlap),
                            ],
                            ["doc_id", "item_id", "overlap"],
                        )

        hits = stored(docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, overlap double"), "passages")
        found = hits if found is None else found.unionByName(hits)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, in which no benchmark item occurs."""
    found = find_passages(docs, items).select(F.col("doc_id").alias("leaking_doc_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leaking_doc_id"]), "left_anti")
