"""Spelling variants: rare words one letter away from a much more frequent one.

The words of a block are indexed by position and letter: one bit set for each pair tells
which words have that letter there. Reading a word letter by letter, whole bit sets at a time, keeps
track of the words that agree so far and of those that differ by one letter put in, left out
or replaced, for which the positions are shifted by one.

Two such words agree in their first or in their second half, so only words that share a half
go into one block.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.groups import by_group, in_blocks
from ledgerwatch.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
SHORTEST = 6
LEAST = 5
FACTOR = 5
BLOCK_WORDS = 500
SLICE_WORDS = 1000  # words that are read at once; keeps the bit sets in the processor's cache
ONE = np.uint64(1)


class PositionIndex:
    """Bit sets over a list of words: which of them have a given letter at a given position."""

    def __init__(self, words: pa.Array):
        text = words.cast(pa.large_string())
        self.lengths = np.array([len(w) for w in text.to_pylist()], dtype=np.int64)
        letters = np.frombuffer("".join(text.to_pylist()).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        row = np.repeat(np.arange(len(words)), self.lengths)
        self.letters, place = letters, np.arange(len(letters)) - self.starts[row]
        self.known, at = np.unique(place << 21 | letters, return_inverse=True)
        self.width = -(-len(words) // 64)
        self.sets = np.zeros((len(self.known) + 1, self.width), dtype=np.uint64)  # the last stays empty
        np.bitwise_or.at(self.sets, (at, row >> 6), ONE << (row & 63).astype(np.uint64))

    def having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """For each letter the words that have it at ``place``."""
        wanted = place << 21 | letters
        at = np.minimum(np.searchsorted(self.known, wanted), len(self.known) - 1)
        return self.sets[np.where((self.known[at] == wanted) & (place >= 0), at, -1)]

    def of_length(self, lengths: np.ndarray) -> np.ndarray:
        return pack(lengths[:, None] == self.lengths[None, :])

    def near(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word, among those ``allowed`` for it: words with one letter replaced, one letter fewer and one more."""
        same, replaced = pack(allowed), np.zeros((len(self.lengths), self.width), dtype=np.uint64)
        fewer, more = replaced.copy(), replaced.copy()
        for k in range(int(self.lengths.max(initial=0))):
            on = np.flatnonzero(self.lengths > k)
            letter = self.letters[self.starts[on] + k]
            here, agreed = self.having(k, letter), same[on]
            replaced[on] = replaced[on] & here | agreed
            fewer[on] = fewer[on] & self.having(k - 1, letter) | agreed
            more[on] = (more[on] | agreed) & self.having(k + 1, letter)
            same[on] = agreed & here
        length = self.of_length(self.lengths)
        return (
            unpack(replaced & ~same & length, len(self.lengths)),
            unpack(fewer & self.of_length(self.lengths - 1), len(self.lengths)),
            unpack((more | same) & self.of_length(self.lengths + 1), len(self.lengths)),
        )


def pack(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def unpack(sets: np.ndarray, n: int) -> np.ndarray:
    return np.unpackbits(sets.view(np.uint8), axis=1, count=n, bitorder="little").astype(bool)


def _near_pairs(batch: pa.RecordBatch, groups: np.ndarray) -> pa.RecordBatch | None:
    """Near words within each group, several groups at a time."""
    found, first = [], 0
    while first < len(groups) - 1:
        last = max(first + 1, int(np.searchsorted(groups, groups[first] + SLICE_WORDS, side="right")) - 1)
        part = batch.slice(groups[first], groups[last] - groups[first])
        group = np.repeat(np.arange(last - first), np.diff(groups[first : last + 1]))
        block, same, shorter = (part.column(c).to_numpy(zero_copy_only=False) for c in ("block", "same", "shorter"))
        allowed = group[:, None] == group[None, :]
        allowed &= same[:, None] | (block[:, None] != block[None, :])
        replaced, fewer, more = PositionIndex(part.column("word")).near(allowed)
        # A half is that of the shorter word: its longer neighbours are here to be found from it and to find it.
        near = np.where(shorter[:, None], replaced & shorter[None, :] | more & ~shorter[None, :], fewer & shorter[None, :])
        i, j = np.nonzero(near)
        found.append(pa.RecordBatch.from_arrays([part.column("word").take(pa.array(i)), *(part.column(c).take(pa.array(j)) for c in ("word", "times"))], ["word", "near", "near_n"]))
        first = last
    return pa.Table.from_batches(found).combine_chunks().to_batches()[0] if sum(map(len, found)) else None


def count_words(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``word`` and ``n``, its occurrences in the whole ``text`` of all rows. Words are the longest runs
    of ``letters``, A-Z in lower case; null texts have none."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(letters), F.lit(0))).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return runs.groupBy(word.alias("word")).agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs, both ways round, of words that differ by one letter put in, left out or replaced.

    ``words`` has distinct ``word`` of two letters or more, and ``n``. Returns ``word``, ``near`` and ``near_n``.
    """
    halves = []
    for length, shorter in ((F.length("word"), True), (F.length("word") - 1, False)):
        half = F.expr("size div 2")
        sides = F.array(F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), half).alias("half")), F.struct(F.lit(1).alias("side"), F.right("word", F.col("size") - half).alias("half")))
        sized = words.select("word", F.col("n").alias("times"), length.alias("size"), F.lit(shorter).alias("shorter"))
        halves.append(sized.select("*", F.inline(sides)).withColumn("key", F.xxhash64("size", "side", "half")))
    members = in_blocks(halves[0].unionByName(halves[1]).select("word", "times", "shorter", "key"), "key", "word", BLOCK_WORDS)
    pairs = members.repartition("group").sortWithinPartitions("group").mapInArrow(by_group("group", _near_pairs), "word string, near string, near_n long")
    return pairs.distinct()  # doubled letters let a pair meet in both halves


def spelling_variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """The more frequent spelling of each word, if there is one.

    ``words`` has ``word``, unique, and ``n``. A word's ``form`` is the most frequent word near it, ties to the smallest in
    code-point order, if that occurs at least ``factor`` times as often. Returns ``word``, ``n``, ``form``, ``form_n``, ``n_near``
    (number of near words) and ``root``, which following the forms from word to word leads to; a word without a
    form is its own. An empty table gives no rows.
    """
    if factor < 2:
        raise ValueError("forms must be more frequent than their variants, or they could lead in circles")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = stored(near_words(words).groupBy("word").agg(best, F.count("*").alias("n_near")), "near-words")
    known = words.join(near, "word", "left").withColumn("found", F.expr(f"-best.order >= {factor} * n"))
    form = lambda c: F.when(F.col("found"), c)
    known = known.select("word", "n", form(F.col("best.near")).alias("form"), form(-F.col("best.order")).alias("form_n"), F.coalesce("n_near", F.lit(0)).alias("n_near"))
    known = stored(known, "word-forms")
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # every pass doubles the steps taken; counts grow with each, so there are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def frequent_words(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Words of ``shortest`` letters or more that occur ``least`` times or more."""
    return stored(count_words(docs).where((F.length("word") >= shortest) & (F.col("n") >= least)), "words")
