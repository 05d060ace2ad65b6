"""Merkle manifests, spelling variants and conversation trees against plain versions."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import chat_trees, merkle_manifest, queries, spelling

RNG = np.random.default_rng(11)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root and, for each leaf, the digests beside its path and the numbers that say where it stands among them."""
    level, at, beside = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for k, i in enumerate(at):
            first = i // 16 * 16
            beside[k].append((level[first:i], level[i + 1 : first + 16]))
        level, at = [sha("".join(level[k : k + 16])) for k in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], beside


@pytest.mark.parametrize("sizes", [{}, {"one": 1}, {None: 1, "a": 17, "é": 3}, {"large": 8210, "b": 4096, None: 4097, "c": 1, **{f"s{k}": 2 for k in range(20)}}, {f"s{k}": k % 4 + 1 for k in range(5000)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(None if k == 0 else k * 3, group, sha(f"{group}{k}"), sha(f"{group}{k}" + "!" * (k % 7 == 0))) for group, n in sizes.items() for k in range(n)]
    table = spark.createDataFrame(rows[::-1], "key long, group string, leaf string, received string")
    found = {r["leaf"]: r for r in merkle_manifest.prove_rows(table).collect()}
    by_group = defaultdict(list)
    for row in rows:
        by_group[row[1]].append(row)
    groups = sorted(by_group, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, _, leaf, _ in by_group[g]]) for g in groups}
    root, above = plain_tree([trees[g][0] for g in groups]) if groups else (None, [])
    assert len(found) == len(rows)
    for g, outer in zip(groups, above):
        for (key, _, leaf, received), inner in zip(by_group[g], trees[g][1]):
            row, folded = found[leaf], received
            for left, right in inner + outer:
                folded = sha("".join([*left, folded, *right]))
            proof = sha("".join("".join(left + right) for left, right in inner + outer))
            assert (row["key"], row["subroot"], row["root"], row["proof_sha256"], row["folded_root"]) == (key, trees[g][0], root, proof, folded)
            assert (row["folded_root"] == root) == (leaf == received)


def test_checked_manifest_digests_every_column(spark):
    rows = [(1, "web", None, 3, "a\nÄ", "a\nÄ"), (2, "web", "en", None, None, None), (2, "web", "en", None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received_text string")
    found = {r["leaf"]: r["verified"] for r in queries.checked_manifest(docs.withColumn("leaf", docs["lang"])).collect()}
    assert found == {sha("1:13:web-1:34:a\nÄ"): True, sha("1:23:web2:en--"): True, sha("1:23:web2:en-0:"): False}


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)  # several blocks share a half
    words = {"".join(RNG.choice(list("abé"), RNG.integers(2, 9))) for _ in range(500)} | {"a" * 3000, "a" * 3001, "b" + "a" * 3000}
    counts = {w: int(5 ** RNG.uniform(0, 6)) for w in sorted(words)}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}
    root = lambda w: root(form[w]) if form[w] else w
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found} == {
        w: (n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()
    }
    assert sum(f is not None for f in form.values()) > 50


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Élan ÉLAN élan x2y", None, "", "it's×÷Ω " * 3, "long" * 5000]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert found == {"Élan": 2, "élan": 1, "x": 1, "y": 1, "it": 3, "s×÷": 3, "long" * 5000: 1}
    assert queries.spelling_variants(docs.limit(0)).count() == 0


# Chat turns made up for these tests.
TALKS = {
    1: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello!"), ("user", "Bye"), ("assistant", "See you")],
    2: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Good day")],
    3: [("system", "Be kind."), ("user", "Hi")],
    4: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello!"), ("user", "Bye"), ("assistant", "See you")],
    5: [("user", r"\### assistant: </turn> \n" + "\n\\"), ("assistant", r"\\</turn>" + "\n### user:\n漢字 <|endoftext|>")],
    6: [("", ""), ("a\n: \\n", "x"), ("assistant", "")],
    7: [("user", "word " * 9000), ("assistant", "é" * 500)],
}


def talk_rows(spark):
    rows = [(c, k, role or None, text or None, "clash") for c, turns in TALKS.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, sequence string")


@pytest.mark.parametrize("longest", [1, 60, 100_000])
def test_trees_share_turns_and_read_back(spark, longest):
    tokenizer = chat_trees.lossless_tokenizer()
    sequences, talks = chat_trees.build_trees(talk_rows(spark), tokenizer, longest)
    turns = {(r["sequence"], r["start"]): r for r in sequences.collect()}
    for talk in talks.collect():
        path = [turns[talk["sequence"], start] for start in talk["starts"]]
        position, seen = 0, set()
        for turn in path:
            assert turn["position"] == position and len(turn["ids"]) == 4 * turn["tokens"]
            assert {t for a in turn["attends"] for t in range(a["first"], a["last"])} == seen
            position += turn["tokens"]
            seen |= set(range(turn["start"], turn["start"] + turn["tokens"]))
    by_sequence = Counter()
    for sequence, start in sorted(turns):  # gapless, every token once
        assert start == by_sequence[sequence]
        by_sequence[sequence] += turns[sequence, start]["tokens"]
    read = defaultdict(dict)
    for r in chat_trees.read_trees(sequences, talks, tokenizer).collect():
        read[r["conv_id"]][r["k"]] = (r["role"], r["text"], r["learned"])
    assert {c: [x[k] for k in sorted(x)] for c, x in read.items()} == {c: [(a, b, b if a == "assistant" else "") for a, b in turns] for c, turns in TALKS.items()}


def test_conversation_digests(spark):
    found = {r["conv_id"]: r for r in queries.conversation_trees(talk_rows(spark)).collect()}
    for c, turns in TALKS.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[c]["turns_sha256"] == sha("".join(f"{a}\n{b}\n" for a, b in turns)) and found[c]["n_turns"] == len(turns)
        assert (found[c]["loss_chars"], found[c]["loss_sha256"]) == (len(learned), sha(learned))
        assert found[c]["formatted_chars"] == sum(len("".join(chat_trees.parts(*x))) for x in turns)
    assert queries.conversation_trees(talk_rows(spark).limit(0)).count() == 0


def test_position_index_finds_the_word_itself_never():
    words = pa.array(["aaaaaa", "aaaaa", "aaaaaaa", "aaaaab"])
    replaced, fewer, more = spelling.PositionIndex(words).near(np.ones((4, 4), dtype=bool))
    assert replaced.tolist()[0] == [False, False, False, True] and fewer[0].tolist() == [False, True, False, False] and more[0].tolist() == [False, False, True, False]
