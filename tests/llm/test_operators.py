"""Corpus operators on small made-up tables with odd rows, against brute force."""

import base64
import hashlib
import re
import time
import zipfile
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerwatch.llm import (
    decontamination, embedding_links, hash_ring, line_templates, packing, set_sketch, token_planes, token_scan, web_archive,
)
from ledgerwatch.llm.components import connected_components
from ledgerwatch.llm.storage import open_for_ranges
from ledgerwatch.llm.tokens import default_tokenizer, encoded
from ledgerwatch.llm.words import text_bytes, word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
RNG = np.random.default_rng(5)
VOCABULARY = [f"w{''.join(chr(97 + int(c)) for c in str(k))}" for k in range(3000)]


def prose(n):
    return " ".join(RNG.choice(VOCABULARY, n))


def edited(text, changes):
    parts = text.split(" ")
    for k in RNG.choice(len(parts), changes, replace=False):
        parts[k] = "changed" + parts[k]
    return " ".join(parts)


@pytest.fixture(scope="module")
def corpus():
    """Ids and texts: prose, copies, near copies, nulls, empty, short and very long texts."""
    base = [prose(120) for _ in range(12)]
    texts = [*base, base[0], base[0], *(edited(base[1], n) for n in (1, 1, 2, 6, 20)), None, "", "  \n", "two words", "two words", prose(30_000)]
    return list(enumerate(texts))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in rows], DOCS)


def components(nodes, links):
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_token_files_round_trip(spark, corpus):
    expected, start = {}, 0
    for k, ids in encoded(pa.array([t for _, t in corpus]), default_tokenizer()):
        expected[k] = (start, ids.tobytes())
        start += len(ids)
    docs = frame(spark, corpus)
    found = token_planes.read_planes(token_planes.write_planes(docs, default_tokenizer())).collect()
    assert {r["doc_id"]: (r["start"], bytes(r["ids"])) for r in found} == expected
    files = token_scan.write_flat(docs, default_tokenizer())
    counts = token_scan.name_documents(token_scan.scan_separators(files, block_ids=97), files).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in counts} == {k: len(ids) // 4 for k, (_, ids) in expected.items()}
    pieces = packing.pack_sequences(docs, default_tokenizer()).orderBy("doc_id", "start").collect()
    joined = defaultdict(bytes)
    for r in pieces:
        assert r["start"] * 4 == len(joined[r["doc_id"]])
        joined[r["doc_id"]] += bytes(r["ids"])
    assert dict(joined) == {k: ids for k, (_, ids) in expected.items()}
    assert len({r["sequence_id"] for r in pieces}) == len(pieces)


def test_similar_documents_equal_brute_force(spark, corpus):
    split = {i: re.findall(r"\S+", (t or "").lower()) for i, t in corpus}
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) for i, w in split.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = set_sketch.similar_documents(frame(spark, corpus)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{k: 1 for k in range(2, 41)}, 101: 100}


@pytest.mark.parametrize("links", [
    [],
    [(5, 1), (1, 6), (9, 8)],  # settled from the start
    [(1, 5), (2, 5)],  # a node between two smaller ones
    [(k, (k * k + 3) % 97) for k in range(60)] + [(500, k) for k in range(200, 230)],
])
def test_components_equal_brute_force(spark, links):
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = components({n for pair in links for n in pair}, links)
    assert found == {n: low for n, low in expected.items() if n != low}


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    centres = RNG.normal(size=(6, 16))
    rows = [(k, (centres[k % 6] + RNG.normal(size=16) * 0.12).tolist(), k % 2 if k % 11 else None) for k in range(90)]
    rows += [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, [1.0, None], 1), (94, [], 1), *((k, rows[1][1], 1) for k in range(95, 110))]  # copies
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 7)  # several blocks in a cell
    found = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    good = {i: (np.array(v, np.float32).astype(float), y) for i, v, y in rows if y is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    links = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1] and cosine(good[a][0], good[b][0]) >= 0.93]
    counts = defaultdict(int)
    for pair in links:
        for k in pair:
            counts[k] += 1
    assert links and {r["vec_id"]: r["n_links"] for r in found} == {i: counts[i] for i, _, _ in rows}
    assert {r["vec_id"]: r["component_id"] for r in found} == components([i for i, _, _ in rows], links)


@pytest.mark.parametrize("rows", [0, 1, 5, 203])
def test_shards_are_equal_and_gapless(spark, rows):
    keys = [(None if k % 9 == 0 else k if k % 3 else 7, k) for k in range(rows)]  # one key holds a third of the rows
    table = spark.createDataFrame(keys, "key long, shard int")
    placed = hash_ring.assign_shards(table, ["key"], 8).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(8)]
    assert len(placed) == rows and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_most_rows_stay_when_a_shard_is_added(spark):
    table = spark.range(4000)
    before = {r["id"]: r["shard"] for r in hash_ring.assign_shards(table, ["id"], 8).collect()}
    after = {r["id"]: r["shard"] for r in hash_ring.assign_shards(table, ["id"], 9).collect()}
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.25, moved  # a ninth must move, dealing anew would move eight ninths


def test_overflow_stops_soon_and_all_around_the_ring(spark):
    homes = {r["cell"]: r["home"] for r in hash_ring.ring_places(spark, 16).collect()}
    placed = hash_ring.assign_shards(spark.range(20_000), ["id"], 16).selectExpr("shard", f"pmod(xxhash64(id), {hash_ring.CELLS}) cell").collect()
    stands = defaultdict(list)
    for r in hash_ring.ring_stands(spark, 16).collect():
        stands[r["home"]].append(r["cell"])
    sent = [r for r in placed if homes[r["cell"]] != r["shard"]]
    assert {r["cell"] * 4 // hash_ring.CELLS for r in sent} == {0, 1, 2, 3}
    way = [min((cell - r["cell"]) % hash_ring.CELLS for cell in stands[r["shard"]]) for r in sent]
    assert np.mean(way) < hash_ring.CELLS / 16


def test_archives_round_trip(spark):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c d", None), (4, "http://d", ""), (5, "http://e", "x\r\n\r\n" * 50_000), (None, "http://f", "<p>é</p>")]
    packages = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    found = {r["page_id"]: r for r in web_archive.read_archives(packages, range_bytes=100).collect()}
    html = {i: (h or "").encode() for i, _, h in pages}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None),
    }
    for i, r in found.items():
        assert r["payload_bytes"] == len(html[i]) and r["payload_digest"] == base64.b32encode(hashlib.sha1(html[i]).digest()).decode()
        assert r["payload"] is None if r["record_type"] == "revisit" else bytes(r["payload"]) == html[i]


def test_zip_directory_is_read_like_the_standard_library(tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("one.txt", b"first")
        with package.open("two.txt", "w", force_zip64=True) as member:
            member.write(b"second")
        package.comment = b"a comment"
    with open_for_ranges(str(path)) as source:
        members = web_archive.zip_members(source)
        read = {n: source.read_at(m.size, web_archive.stored_at(source, m)) for n, m in members.items()}
    assert read == {"one.txt": b"first", "two.txt": b"second"}


def test_passages_with_substituted_words_are_found(spark, corpus):
    item, short = prose(40), "alpha beta gamma"
    texts = {
        0: f"{prose(50)} {item} {prose(50)}", 1: f"{prose(30)} {edited(item, 4)}", 2: prose(200), 3: None, 4: "",
        5: f"{prose(9)} ALPHA\nbeta gamma", 6: "alpha beta other gamma", 7: " ".join(item.split()[:12]) + " " + prose(80),
    }
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.find_passages(frame(spark, texts.items()), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 1), (5, 2)}
    kept = decontamination.drop_contaminated(frame(spark, texts.items()), items)
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, 4, 6, 7}


def test_repetitive_texts_are_searched_in_seconds():
    same, mixed = " ".join(["la"] * 200), " ".join(["la", "la", "di"] * 70)
    passages = decontamination.Passages([1, 2], [same, mixed], decontamination.WINDOW, decontamination.SHARE)
    texts = [" ".join(["la"] * 100_000), " ".join(["la", "du"] * 50_000), "la " * 12]
    started = time.monotonic()
    found = passages.find(*word_hashes(*text_bytes(pa.array(texts))))
    assert {(t, i): round(share, 2) for t, i, share in found} == {(0, 0): 1.0} and time.monotonic() - started < 20


def test_long_benchmarks_are_sought_in_blocks_of_bounded_size(spark, monkeypatch):
    texts, sizes, passages = [prose(300) for _ in range(12)], [], decontamination.Passages

    def measured(item_ids, texts, *rest):
        sizes.append(sum(map(len, texts)))
        return passages(item_ids, texts, *rest)

    monkeypatch.setattr(decontamination, "Passages", measured)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", sum(map(len, texts)) // 3)
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    found = decontamination.find_passages(frame(spark, enumerate(texts)), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k in range(12)}
    assert len(sizes) > 2 and max(sizes) < sum(sizes)


def test_recurring_lines_are_dropped_after_their_first_document(spark):
    boiler = "Page {} of 90 was printed for the reader of this archive on request"
    rows = [(k, f"{prose(12)}\n{boiler.format(k)}\n\n{prose(12)}") for k in range(5)]
    rows += [(10, rows[0][1]), (11, None), (12, ""), (None, prose(5)), (13, boiler.format(7))]
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    texts = dict(rows)
    assert found[0]["text"] == texts[0] and found[11]["text"] is None and found[12]["text"] == "" and found[None]["text"] == texts[None]
    for k in range(1, 5):
        assert found[k]["text"] == "\n".join(x for x in texts[k].split("\n") if not x.startswith("Page")) and found[k]["dropped_lines"] == 1
    assert found[13]["text"] == ""


def test_columns_with_the_same_names_keep_their_values(spark):
    boiler = "All rights to these notes stay with the harbour office of the town"
    names = ["numbers", "dropped_numbers", "key", "row", "lines", "dropped_lines"]
    rows = [(k, f"{prose(12)}\n{boiler}", *[f"{n}{k}" for n in names]) for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    out = corpus_pipeline.own_lines(spark, docs, "")
    assert out.columns == docs.columns
    assert {tuple(r)[2:] for r in out.collect()} == {r[2:] for r in rows} and sum(boiler in r["text"] for r in out.collect()) == 1
    found = line_templates.drop_recurring_lines(docs).where("doc_id = 3").first()
    assert (found["lines"], found["dropped_lines"], found["key"]) == (2, 1, "key3")


def test_recurring_lines_are_found_among_the_same_neighbours(spark):
    header, block = ["The archive of the harbour town", "Open to all who can read"], ["First rule of the house", "Second rule is much like it", "Third rule ends the list"]
    own = [prose(90) for _ in range(4)]
    rows = [(k, "\n".join([*header, own[k], "", "A notice set off by blank lines", "", own[k][::-1], *block])) for k in range(4)]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    assert found == {0: rows[0][1], **{k: "\n".join([own[k], "", "", own[k][::-1]]) for k in range(1, 4)}}


def test_long_passages_are_dropped_from_the_second_document(spark):
    line, parts, short = prose(60), [prose(n) for n in (4, 45, 20, 30, 3)], prose(20)
    own = [prose(150) for _ in range(4)]
    rows = [(0, f"{own[0]}\n{line}\n{short}"), (1, f"{line}\n{own[1]}\n{short}")]
    rows += [(2, "\n".join([own[2], *parts])), (3, "\n".join([*parts[:2], "", *parts[2:], own[3]]))]
    found = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    assert found == {0: (rows[0][1], 0), 1: (f"{own[1]}\n{short}", 1), 2: (rows[2][1], 0), 3: (f"\n{own[3]}", 5)}


def test_short_lines_with_varying_words_are_dropped(spark):
    # Made-up bylines: in the first both fields vary from document to document, in the second one.
    names, sections = ["Anna", "Ben", "Cleo", "Dan", "Eve", "Finn", "Gus"], ["Politics", "Sports", "Travel", "Food", "Arts", "Science", "Money"]
    own = [prose(40) for _ in names]
    rows = [(k, f"Posted by {names[k]} in {sections[k]}\n{own[k]}\nPhoto: {names[k]} Smith") for k in range(7)]
    rows += [(10 + k, f"{prose(40)}\nA rare line by {names[k]}") for k in range(3)]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    assert found == {**dict(rows), **{k: own[k] for k in range(1, 7)}}


def test_copies_of_a_document_keep_their_lines(spark):
    parts = [prose(60) for _ in range(6)]
    text = "\n".join(parts)
    rows = [(0, text), (1, text), *((k, "\n".join([edited(parts[0], 1), *parts[1:]])) for k in range(2, 7)), (7, prose(60))]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    assert found == dict(rows)


def test_pipeline_stages_keep_columns_and_bear_odd_tables(spark, corpus, tmp_path):
    junk = [(100 + k, "BUY!! NOW!! $$$ %%%\n### !!! WIN!! BIG!!" * 3) for k in range(6)]
    item = prose(40)
    docs = frame(spark, [*corpus, *junk, (200, f"{prose(60)} {item}"), (None, prose(20))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, 0) for k in range(12)] + [(100 + k, 0, 0) for k in range(6)] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(12)) <= ids and not ids & {12, 13, 14, 15, 100, 105, 200}
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, empty, str(tmp_path))
        assert out.count() == 0 and (name == "packing" or out.columns == docs.columns)
