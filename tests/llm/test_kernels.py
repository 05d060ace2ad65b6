"""Word hashes, token encoding, sketches and the line model against plain versions."""

import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerwatch.llm import decontamination, embedding_links, line_quality, packing, set_sketch
from ledgerwatch.llm.tokens import default_tokenizer, encoded
from ledgerwatch.llm.words import located_words, shingle_hashes, text_bytes, word_hashes

# Texts made up for these tests; they hold the characters that normalizers treat in special ways.
TEXTS = [
    "", None, " \n\t ", "One two, three. One TWO three four five six", "a b\tc\x0bd\x1ce", "İstanbul Ǆ ß ΟΔΥΣΣΕΥΣ",
    "H̱a é Å ﬁ ①", "it's DON'T 'tis 12,000.50 x.,y ... !!!", "<|endoftext|> <|ENDOFTEXT|>x", "漢字 かな 가나다", "w" * 3000, "one\n\n\ntwo\n",
]


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def test_words_and_shingles_match_plain_splitting():
    hashes, firsts = word_hashes(*text_bytes(pa.array(TEXTS)))
    expected = [words(t) for t in TEXTS]
    assert np.diff(firsts).tolist() == [len(w) for w in expected]
    known = {}
    assert all(known.setdefault(w, h) == h for w, h in zip(itertools.chain(*expected), hashes.tolist()))
    assert len(set(known.values())) == len(known)
    found, owner = shingle_hashes(hashes, firsts, 5)
    counts = np.bincount(owner, minlength=len(TEXTS)).tolist()
    assert counts == [max(len(w) - 4, min(len(w), 1)) for w in expected]


def test_words_are_located_and_hash_alike_wherever_they_stand():
    text = "Fee  12a\tfee " * 100_000  # longer than what is hashed at once
    starts, hashes = located_words(*text_bytes(pa.array([text])))
    assert starts.tolist() == [m.start() for m in re.finditer(r"\S+", text)]
    assert len(set(hashes.tolist())) == 2 and hashes[0] == hashes[-1] != hashes[1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_tokenizer_on_whole_texts(name):
    path = os.path.join(os.path.dirname(default_tokenizer()), name)
    tokenizer = Tokenizer.from_file(path)
    for row, ids in encoded(pa.array(TEXTS * 2), path):
        text = (TEXTS * 2)[row] or ""
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], text


@pytest.mark.parametrize("tokens", [1, 2, 2047, 2048, 2049, 10_000])
def test_piece_lengths_are_powers_of_two_that_add_up(tokens):
    lengths = packing.power_lengths(tokens)
    assert sum(lengths) == tokens and all(n & (n - 1) == 0 and n <= 2048 for n in lengths)


def test_sketches_merge_and_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    left, right = pool[:2000], pool[500:2600]
    both = np.unique(np.concatenate([left, right]))
    offsets = np.cumsum([0, len(left), len(right), len(both)])
    a, b, union = set_sketch.registers(np.concatenate([left, right, both]), offsets)
    assert (set_sketch.merge(a, b) == union).all()
    estimate = set_sketch.similarity(a[None], b[None], np.array([2000.0]), np.array([2100.0]))[0]
    assert abs(estimate - 1500 / 2600) < 0.13
    assert set_sketch.similarity(a[None], a[None], np.array([2000.0]), np.array([2000.0]))[0] > 0.99


def test_sets_at_the_threshold_share_a_band():
    pairs = np.random.default_rng(3).integers(0, 2**63, (4000, 200)).astype(np.uint64)
    sets = np.concatenate([pairs[:, :180], pairs[:, 20:]])  # 160 of 200 elements in common
    left, right = set_sketch.registers(sets.ravel(), np.arange(len(sets) + 1) * 180).reshape(2, 4000, -1)
    rows = set_sketch.band_rows(80)
    bands = (left == right)[:, : set_sketch.REGISTERS // rows * rows].reshape(4000, -1, rows)
    assert bands.all(axis=2).any(axis=1).all()
    assert set_sketch.band_rows(85) == 8


def test_hadamard_transform_keeps_lengths_and_near_vectors_meet():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 64))
    assert np.allclose(np.linalg.norm(embedding_links.hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise = rng.normal(size=x.shape)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    a, b = embedding_links.cells(x), embedding_links.cells(0.93 * x + np.sqrt(1 - 0.93**2) * noise)
    met = ((a[:, :, :1] == b) | (b[:, :, :1] == a)).any(axis=(1, 2))
    assert met.mean() > 0.99


@pytest.mark.parametrize("length", [8, 9, 10, 12, 15, 16, 20])
def test_masks_hit_every_pattern_of_a_fifth_substituted(length):
    for changed in itertools.combinations(range(length), length // 5):
        same = [k not in changed for k in range(length)]
        spans = ([k for k, c in enumerate(mask) if c == "1"] for mask in decontamination.MASKS)
        assert any(all(same[i + k] for k in ones) for ones in spans for i in range(length - ones[-1])), changed


@pytest.mark.parametrize("length", [4, 5, 6, 7])
def test_short_items_are_found_with_any_word_substituted(length):
    item = [f"word{chr(97 + k)}" for k in range(length)]
    passages = decontamination.Passages([1], [" ".join(item)], decontamination.WINDOW, decontamination.SHARE)
    texts = [" ".join(["before", *item[:k], "other", *item[k + 1 :], "after"]) for k in range(length)]
    found = passages.find(*word_hashes(*text_bytes(pa.array(texts))))
    assert sorted(t for t, _, _ in found) == (list(range(length)) if length > 4 else [])


def test_quotations_from_long_items_are_found():
    item = [f"word{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60)]
    passages = decontamination.Passages([1], [" ".join(item)], decontamination.WINDOW, decontamination.SHARE)
    texts = [" ".join(["before", *item[k : k + n], "after"]) for n in (12, 13, 19) for k in (0, 20, 60 - n)]
    found = passages.find(*word_hashes(*text_bytes(pa.array(texts))))
    assert sorted((t, round(share * 25)) for t, _, share in found) == [(3, 13), (4, 13), (5, 13), (6, 19), (7, 19), (8, 19)]


def test_forward_backward_equals_summing_over_all_labellings():
    scores, firsts, step = np.array([0.3, -1.0, 2.0, 0.5]), np.array([0, 3, 4]), np.array([[0.5, -0.2], [0.1, 0.9]])
    good, _ = line_quality.marginals(scores, firsts, step)
    weights = {
        y: np.exp(sum(s * k for s, k in zip(scores, y)) + sum(step[a, b] for a, b in zip(y, y[1:])))
        for y in itertools.product((0, 1), repeat=3)
    }
    for k in range(3):
        assert np.isclose(good[k], sum(w for y, w in weights.items() if y[k]) / sum(weights.values()))
    assert np.isclose(good[3], 1 / (1 + np.exp(-0.5)))


def test_line_model_separates_made_up_junk_from_prose():
    prose, junk = "A quiet sentence with plain words.\nAnother one follows here.", "BUY!! NOW!! $$$ %%%\n### !!! WIN!! BIG!!"
    model = line_quality.fit_lines([prose, junk] * 20, [1, 0] * 20)
    good, bad, _, _ = model.score(pa.array([prose + " More.", junk + " $$$", "", None])).to_pylist()
    assert good > 0.7 > 0.3 > bad
