"""Boilerplate lines, found as templates in a tree of fixed depth.

The tree sorts lines by their number of words, then by their leading words. Below that a
line is taken as it stands and, if long enough, also with one third of its remaining words
left open. Short lines have single words open instead, or any two if three others remain; they
must occur in more documents. Words with a digit are always open, so page numbers, dates and ids do not tell lines
apart. A template that occurs in several documents, near copies counted once, is boilerplate. For long lines, and for runs of lines that are long
together, the second document is enough.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.set_sketch import similar_documents
from ledgerwatch.llm.storage import stored
from ledgerwatch.llm.words import BASE, SLICE_BYTES, located_words, mix, powers, text_bytes, text_slices

LEADING = 3
OPEN_PARTS = 3
SHORTEST_OPEN = 9
SHORT_FACTOR = 2  # short lines with open words must occur in so many times the documents
DOCUMENTS = 3
LONG = 50  # words that no two documents share by chance
LONG_DOCUMENTS = 2
ALIKE = 80  # percent of shingles that near copies share
DIGIT = np.zeros(256, dtype=bool)
DIGIT[48:58] = True


def line_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offset of each line with the end of the last, and the number of the text of each."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.concatenate([breaks, offsets[:-1]])
    texts = np.concatenate([np.searchsorted(offsets[1:], breaks - 1, side="right"), np.arange(len(offsets) - 1)])
    order = np.lexsort((starts, texts))
    return np.append(starts[order], offsets[-1]), texts[order]


def short_templates(terms: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line number and hash of each template that leaves words of a short line open.

    Two words are open in lines of five words or more, which includes that only one varies, and one
    word in lines of three or four. Of two words, the one that remained would say too little.
    """
    counts, rows, hashes = np.diff(firsts), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for n in range(3, SHORTEST_OPEN):
        short = np.flatnonzero(counts == n)
        own = terms[firsts[short][:, None] + np.arange(n)]
        for opened in itertools.combinations(range(n), 2 if n > 4 else 1):
            fixed = [k for k in range(n) if k not in opened]
            rows.append(short)
            hashes.append(mix(own[:, fixed].sum(axis=1, dtype=np.uint64) + np.uint64(sum(1 << k for k in fixed) + (n << SHORTEST_OPEN))))
    return np.concatenate(rows), np.concatenate(hashes)


def templates(data: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Template hashes of each line (lines x ways to leave words open; 0: none), word counts, and
    the ``short_templates``."""
    starts, words = located_words(data, lines)
    firsts = np.searchsorted(starts, lines)
    counts = np.diff(firsts)
    words[np.searchsorted(starts, np.flatnonzero(DIGIT[data]), side="right") - 1] = 1
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - firsts[owner]
    terms = mix(words ^ mix(place.astype(np.uint64)))
    part = np.where(place < LEADING, -1, (place - LEADING) * OPEN_PARTS // np.maximum(counts[owner] - LEADING, 1))
    sums = np.zeros((len(counts), OPEN_PARTS + 1), dtype=np.uint64)
    for k in range(OPEN_PARTS + 1):
        total = np.concatenate([[np.uint64(0)], np.cumsum(np.where(part == k - 1, np.uint64(0), terms) if k else terms, dtype=np.uint64)])
        sums[:, k] = mix(total[firsts[1:]] - total[firsts[:-1]] + counts.astype(np.uint64) * np.uint64(2 * k + 1))
    sums[counts < SHORTEST_OPEN, 1:] = 0
    sums[counts == 0] = 0
    return sums, counts, short_templates(terms, firsts)


def long_runs(own: np.ndarray, counts: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, last line and hash of the shortest runs of several lines with ``LONG`` words.

    There is one from each line on and one up to each line, so that together they cover
    every longer passage to both its ends. Blank lines within a run do not count.
    """
    full = np.flatnonzero(counts)
    own, texts, ends = own[full], texts[full], np.cumsum(counts[full])
    starts, each = ends - counts[full], np.arange(len(full))
    first = np.concatenate([each, np.searchsorted(starts, ends - LONG, side="right") - 1])
    last = np.concatenate([np.searchsorted(ends, starts + LONG), each])
    inside = (first >= 0) & (last < len(full))
    first, last = first[inside], last[inside]
    several = (first < last) & (texts[first] == texts[last])
    first, last = np.unique(np.stack([first[several], last[several]]), axis=1)
    back = np.full(len(full) + 1, pow(int(BASE), -1, 2**64), dtype=np.uint64)
    back[0] = 1
    total = np.concatenate([[np.uint64(0)], np.cumsum(own * powers(len(full)), dtype=np.uint64)])
    hashes = (total[last + 1] - total[first]) * np.multiply.accumulate(back)[first]
    return full[first], full[last], mix(hashes + (last - first).astype(np.uint64))


def _line_rows(batches: Iterator[pa.RecordBatch], documents: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in text_slices(batch.column("text"), SLICE_BYTES):  # a line has many templates
            data, offsets = text_bytes(batch.column("text").slice(first, last - first))
            lines, texts = line_offsets(data, offsets)
            found, counts, (short, short_hash) = templates(data, lines)
            starts = np.searchsorted(texts, np.arange(last - first))
            row, way = np.nonzero(found)
            run, run_end, run_hash = long_runs(found[:, 0], counts, texts)
            needed = np.where(counts[row] < LONG, documents, LONG_DOCUMENTS)
            needed = np.concatenate([needed, np.full(len(short), SHORT_FACTOR * documents), np.full(len(run), LONG_DOCUMENTS)])
            template = np.concatenate([found[row, way], short_hash, run_hash])
            row, end = np.concatenate([row, short, run]), np.concatenate([row, short, run_end])
            again = np.ones(len(row), dtype=bool)
            again[np.unique(mix(template ^ mix(texts[row].astype(np.uint64))), return_index=True)[1]] = False
            rows = pa.array(first + texts[row])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(rows) for c in ("doc_id", "row_key")]
                + [pa.array((k - starts[texts[row]]).astype(np.int32)) for k in (row, end)]
                + [pa.array(template.view(np.int64)), pa.array(needed.astype(np.int32)), pa.array(again)],
                ["doc_id", "row_key", "line", "last_line", "template", "needed", "again"],
            )


def drop_recurring_lines(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """Remove from ``text`` the lines whose template recurs across documents.

    A template recurs if at least ``documents`` documents hold it, ``SHORT_FACTOR`` times as many
    for short lines with open words. Two are enough if it has ``LONG`` words or more, and for
    passages of several lines with that many words. Copies and near copies of a document count
    as one. A template stays where it first occurs in the document with the smallest ``doc_id``, and
    likewise in the copies of that document: copies stay alike and are thus left to
    near-duplicate removal. All columns are returned as they came, with ``lines`` and
    ``dropped_lines`` added or replaced.
    Null texts stay null and blank lines stay. A text that loses all its lines is empty.
    Rows with equal ids and texts are treated alike, a null id counts as the smallest.
    """
    row_key = F.xxhash64("doc_id", "text")
    keyed = docs.select(F.coalesce("doc_id", F.lit(-(2**63)).cast("long")).alias("doc_id"), row_key.alias("row_key"), "text")
    rows = functools.partial(_line_rows, documents=documents)
    lines = stored(keyed.mapInArrow(rows, "doc_id long, row_key long, line int, last_line int, template long, needed int, again boolean"), "lines")
    # Near copies can only lower the count, so most templates are out before those are known.
    common = lines.where("not again").groupBy("template").agg(F.count("*").alias("n"), F.min("needed").alias("needed")).where("n >= needed")
    lines = stored(lines.join(stored(common.select("template"), "common-templates"), "template"), "common-lines")
    copies = similar_documents(docs.select(row_key.alias("doc_id"), "text"), ALIKE)
    copies = stored(copies.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("original")).distinct(), "copies")
    lines = stored(lines.join(copies, "row_key"), "lines-of-originals")
    holders = lines.where("not again").groupBy("template", "original").agg(F.min("doc_id").alias("doc_id"), F.min("needed").alias("needed"))
    recurring = holders.groupBy("template").agg(F.count("*").alias("n"), F.min("needed").alias("needed"), F.min(F.struct("doc_id", "original")).alias("first"))
    recurring = stored(recurring.where("n >= needed").select("template", F.col("first.original").alias("first")), "templates")
    dropped = lines.join(recurring, "template").where("again or original != first")
    numbers = F.array_distinct(F.flatten(F.collect_set(F.sequence("line", "last_line"))))
    dropped = stored(dropped.groupBy(F.col("row_key").alias("key")).agg(numbers.alias("numbers")), "dropped-lines")
    # The other columns travel as one, so that none can clash with those used here.
    rows = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), row_key.alias("key"))
    rows = rows.join(dropped.hint("merge"), "key", "left").withColumn("split", F.split("text", "\n", -1))  # sorts both sides, whatever their sizes
    gone = F.filter("numbers", lambda k: F.btrim(F.get("split", k), F.lit(" \t\v\f\r")) != "")
    rows = rows.withColumn("left", F.array_except(F.sequence(F.lit(0), F.size("split") - 1), gone))
    kept = F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join(F.transform("left", lambda k: F.get("split", k)), "\n"))
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size("split"))
    less = F.when(F.col("left").isNull(), 0).otherwise(F.size("split") - F.size("left"))
    counts = {"lines": lines, "dropped_lines": less}
    names = [F.col("row")[c].alias(c) if c != "text" else kept.alias("text") for c in docs.columns if c not in counts]
    return rows.select(*names, *[c.alias(n) for n, c in counts.items()])
