"""Token ids of whole texts with a public tokenizer file.

Tokenizers that drop white space encode each word by itself. Words repeat, so
their ids are remembered and only new words go through the tokenizer.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from ledgerwatch.llm.words import text_slices

END_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
REMEMBERED_WORDS = 300_000
LONGEST_REMEMBERED = 48
WORD_END = "</w>"


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class TextEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids.

    ``special_text`` tells whether a special token spelled out in a text becomes
    its id, as the tokenizers library does by default, or stays ordinary text.
    """

    def __init__(self, path: str, special_text: bool = True):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = not special_text
        ids = lambda text: self.whole.encode(text, add_special_tokens=False).ids
        self.by_word = ids(" ab \n cd.") == ids("ab") + ids("cd") + ids(".") and ids("AB") == ids("ab")
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.whole.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.word_end[[i for x, i in vocabulary.items() if x.endswith(WORD_END)]] = True
        self.by_word &= bool(self.word_end.any())
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _run(self, tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        return [array("I", x.ids).tobytes() for x in found]

    def _run_letters(self, words: list[str]) -> list[bytes]:
        """Encode many words of letters in one go; the last token of each carries the word end."""
        if not words:
            return []
        data = self._run(self.letters, [" ".join(words)])[0]
        ends = ((np.flatnonzero(self.word_end[np.frombuffer(data, dtype="<u4")]) + 1) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words not met before."""
        letters = [w for w in words if w.isalpha()]
        # Lower-case letters in composed form are what the normalizer leaves alone.
        composed = normalizers.NFC().normalize_str(" ".join(letters)).split(" ")
        plain = [w for w, c in zip(letters, composed) if w.isascii() or (w == c and w.lower() == w)]
        rest = list(words.difference(plain))
        return dict(zip(plain, self._run_letters(plain))) | dict(zip(rest, self._run(self.whole, rest)))

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Words met since the last two clearances are remembered."""
        new = {w for w in words if w not in self.recent}
        if new:
            again = new & self.older.keys()
            self.recent.update({w: self.older[w] for w in again})
            self.recent.update(self._learn(new - again))
        found = list(map(self.recent.__getitem__, words))
        for word in [w for w in new if len(w) > LONGEST_REMEMBERED]:
            del self.recent[word]
        if len(self.recent) > REMEMBERED_WORDS:
            self.older, self.recent = self.recent, {}
        return found

    def encode_array(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the offset of each text with the end of the last; null counts as empty.

        Arrow tells words apart and puts their ids together, so Python sees each different word once.
        """
        texts = pc.fill_null(texts, "") if texts.null_count else texts
        # Case may matter to combining marks (U+0300 to U+036F) and to the spelling of special tokens.
        apart = pc.match_substring_regex(texts, "[\u0300-\u037f]|<\\|").to_numpy(zero_copy_only=False) if self.by_word else np.ones(len(texts), bool)
        words = pc.split_pattern(pc.ascii_lower(pc.replace_substring(pc.if_else(pa.array(apart), "", texts), "\n", " ")), " ")
        coded = words.flatten().dictionary_encode()
        # A full stop or comma after a letter is a token of its own, so such words share the ids of their stem.
        different = coded.dictionary
        stopped = pc.match_substring_regex(different, r"\pL[.,]$")
        stems = pc.if_else(stopped, pc.utf8_slice_codeunits(different, 0, -1), different)
        pieces = self._ids_of(stems.to_numpy(zero_copy_only=False).tolist())  # several times as fast as to_pylist
        stops = dict(zip(".,", self._ids_of([".", ","])))
        places = np.flatnonzero(stopped.to_numpy(zero_copy_only=False))
        for k, word in zip(places.tolist(), different.take(pa.array(places)).to_numpy(zero_copy_only=False)):
            pieces[k] += stops[word[-1]]
        joined = pa.array(pieces, pa.large_binary()).take(coded.indices)
        _, ends, data = joined.buffers()
        ids = np.frombuffer(data, dtype="<u4") if data is not None else np.zeros(0, "<u4")
        offsets = (np.frombuffer(ends, dtype=np.int64)[: len(joined) + 1] // 4)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        ids = ids[: offsets[-1]]
        if not apart.any():
            return ids, offsets
        rows = np.flatnonzero(apart)
        whole = dict(zip(rows.tolist(), self._run(self.whole, texts.take(pa.array(rows)).to_pylist())))
        parts = [np.frombuffer(whole[k], "<u4") if k in whole else ids[offsets[k] : offsets[k + 1]] for k in range(len(texts))]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes; null counts as empty."""
        if not texts:
            return []
        ids, offsets = self.encode_array(pa.array(texts, pa.string()))
        return [ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]


@functools.cache
def encoder(path: str, special_text: bool = True) -> TextEncoder:
    """One encoder per Python worker, which keeps the words it has met."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path, special_text)


def encoded_slices(texts: pa.Array, path: str, end_id: int = END_ID, special_text: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in slices of bounded size: number of the first row, the ids of all rows, each
    with the end id appended, and the offset of each row with the end of the last."""
    for first, last in text_slices(texts):
        ids, offsets = encoder(path, special_text).encode_array(texts.slice(first, last - first))
        offsets = offsets + np.arange(last - first + 1)
        whole, own = np.full(offsets[-1], end_id, dtype="<u4"), np.ones(offsets[-1], dtype=bool)
        own[offsets[1:] - 1] = False
        whole[own] = ids
        yield first, whole, offsets


def encoded(texts: pa.Array, path: str, end_id: int = END_ID, special_text: bool = True) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and ids of each text in turn, with the end id appended."""
    for first, ids, offsets in encoded_slices(texts, path, end_id, special_text):
        for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            yield first + k, ids[start:end]


def id_bytes(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of ids that follow each other, each ending at one of ``ends``, as binary values without copying them."""
    offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids))])
