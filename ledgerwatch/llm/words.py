"""Hashes of words and word shingles, computed for whole batches of texts.

Words are maximal runs of bytes other than space and ``\\t\\n\\v\\f\\r``; the
letters A-Z count as a-z. Texts are read as UTF-8 bytes, so no other character
is touched.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
SLICE_BYTES = 1 << 20
U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: spreads every input bit over all 64 bits."""
    x = x + U64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


# One random 64-bit number for each byte, the same for both cases of A-Z.
BYTE_CODES = mix(np.arange(256, dtype=np.uint64))
BYTE_CODES[65:91] = BYTE_CODES[97:123]
LETTER_CODES = np.where(SPACE, U64(0), BYTE_CODES)
BASE = U64(0x5851F42D4C957F2D)


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offset at which each text
    starts, with the end of the last; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def text_slices(texts: pa.Array, most_bytes: int = 4 * SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``most_bytes`` of text, or one longer text."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


@functools.lru_cache(maxsize=1)
def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``powers`` and their inverses."""
    back = np.full(n, pow(int(BASE), -1, 2**64), dtype=np.uint64)
    back[:1] = 1
    return powers(n), np.multiply.accumulate(back)


def _hash_slice(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of each word; ``breaks`` are positions at which a
    new text starts.

    Each byte is weighted by a power for its position in the slice, and each word's sum
    is divided by the power for its start. So the hash doesn't depend on where a word stands.
    """
    inside = ~SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    at = breaks[(breaks > 0) & (breaks < len(data))]
    starts[at] = inside[at]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    last = inside
    last[:-1] &= ~inside[1:] | starts[1:]
    lengths = np.flatnonzero(last) + 1 - first
    power, back = _power_table(max(SLICE_BYTES, 1 << (len(data) - 1).bit_length()))
    codes = LETTER_CODES[data]
    codes *= power[: len(data)]
    return first, mix(np.add.reduceat(codes, first) * back[first] + lengths.astype(np.uint64))


def located_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and 64-bit hashes of all words in order."""
    positions, hashes, start = [], [], 0
    while start < len(data):
        end = min(start + SLICE_BYTES, len(data))
        while end < len(data):  # cut at white space, however long a word is
            gaps = np.flatnonzero(SPACE[data[max(start, end - SLICE_BYTES // 16) : end]])
            if len(gaps):
                end = max(start, end - SLICE_BYTES // 16) + int(gaps[-1]) + 1
                break
            end = min(end + SLICE_BYTES // 16, len(data))
        near = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end)]
        at, found = _hash_slice(data[start:end], near - start)
        positions.append(at + start)
        hashes.append(found)
        start = end
    if not positions:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(positions), np.concatenate(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and for each text the number of the
    first of its words, with the end of the last."""
    positions, hashes = located_words(data, offsets)
    return hashes, np.searchsorted(positions, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and the number of the
    text of each. A text with fewer words gives one run of all its words, a text
    without words none."""
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(len(counts)), counts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | U64(1)
    sums, texts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(words) >= width:
        whole = len(words) - width + 1
        sums = np.zeros(whole, dtype=np.uint64)
        for k in range(width):
            sums += words[k : k + whole] * factors[k]
        same = owner[:whole] == owner[width - 1 :]
        sums, texts = mix(sums[same]), owner[:whole][same]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        rest = [mix((words[firsts[i] : firsts[i + 1]] * factors[: counts[i]]).sum(keepdims=True) + U64(counts[i])) for i in short]
        sums, texts = np.concatenate([sums, *rest]), np.concatenate([texts, short])
    return sums, texts
