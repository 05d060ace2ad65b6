"""Conversations as prefix trees for training.

Every turn is written in a template and encoded. Conversations that begin with the same turns form a
tree, and a sequence holds such trees depth-first: tokens of shared turns stand there
once. Each turn comes with the position of its first token, counted from the start of
its conversation, and with the intervals of the sequence that it attends to besides itself: the
turns before it in its conversation, but no other branch.

Sorting conversations by their turns puts trees in depth-first order. What a conversation shares
with the one before it is already there, the rest follows.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored
from ledgerwatch.llm.tokens import encoder
from ledgerwatch.llm.words import text_slices

TOKENIZER = "byte_bpe_50k.json"  # gives any text back exactly
LONGEST = 32_768
OPEN, CLOSE = "### ", "</turn>\n"
CONTROL = re.compile(r"\\|### |</turn>")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
LEARNED = "assistant"
SPANS = "array<struct<first:long,last:long>>"
TURNS = "digest binary, ids binary, tokens long, learn_from long, learn_to long"
PLAN = f"talk binary, turns array<binary>, sequence long, starts array<long>, positions array<long>, fresh int, attends {SPANS}"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def lossless_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def escape(text: str) -> str:
    """Put a backslash before control strings and backslashes."""
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def parts(role: str, text: str) -> tuple[str, str, str]:
    """A turn in the template: its opening line, the text and the closing mark."""
    opening = escape(role).replace("\n", r"\n")
    return f"{OPEN}{opening}:\n", escape(text), CLOSE


def _encode_turns(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, frames = encoder(tokenizer, special_text=False).encode, {}
        for batch in batches:
            for first, last in text_slices(batch.column("text")):
                part = batch.slice(first, last - first)
                roles, rows = part.column("role").to_pylist(), []
                turns = [parts(*x) for x in zip(roles, part.column("text").to_pylist())]
                for frame in {x for opening, _, closing in turns for x in (opening, closing)} - frames.keys():
                    frames[frame] = encode([frame])[0]
                for role, (opening, _, closing), ids in zip(roles, turns, encode([x[1] for x in turns])):
                    start = len(frames[opening]) // 4
                    end = start + len(ids) // 4 if role == LEARNED else start
                    whole = frames[opening] + ids + frames[closing]
                    rows.append((whole, len(whole) // 4, start, end))
                ids, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest"), pa.array(ids, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)], ["digest", "ids", "tokens", "learn_from", "learn_to"]
                )

    return run


def _lay_out(longest: int):
    """Give the turns of sorted conversations their places in sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used, before, starts = -1, 0, [], []
        for batch in batches:
            rows = []
            for part, turns, sizes in zip(*(batch.column(c).to_pylist() for c in ("part", "turns", "tokens"))):
                shared = next((k for k, (a, b) in enumerate(zip(turns, before)) if a != b), min(len(turns), len(before)))
                if sequence < 0 or used and used + sum(sizes[shared:]) > longest:
                    sequence, used, shared = sequence + 1, 0, 0
                attends: list[list[int]] = []
                for start, size in zip(starts[:shared], sizes):
                    if attends and attends[-1][1] == start:
                        attends[-1][1] += size
                    else:
                        attends.append([start, start + size])
                starts = starts[:shared]
                for size in sizes[shared:]:
                    starts.append(used)
                    used += size
                before = turns
                positions = [0, *itertools.accumulate(sizes[:-1])]
                rows.append(((part << 32) + sequence, starts, positions, shared, [{"first": a, "last": b} for a, b in attends]))
            if rows:
                span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
                kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), span]
                made = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("talk"), batch.column("turns"), *made], ["talk", "turns", "sequence", "starts", "positions", "fresh", "attends"])

    return run


def _read_turns(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(tokenizer, special_text=False).whole.decode_batch
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column("ids")]
            spans = zip(ids, *(batch.column(c).to_pylist() for c in ("learn_from", "learn_to")))
            written = decode([x.tolist() for x in ids], skip_special_tokens=False)
            learned = decode([x[a:b].tolist() for x, a, b in spans], skip_special_tokens=False)
            rows = []
            for text, own in zip(written, learned):
                opening, _, rest = text.partition("\n")
                rows.append((unescape(opening[len(OPEN) : -1]), unescape(rest[: -len(CLOSE)]), unescape(own), len(text)))
            kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
            made = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("sequence"), batch.column("start"), *made], ["sequence", "start", "role", "text", "learned", "chars"])

    return run


def build_trees(conversations: DataFrame, tokenizer: str, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Write conversations as sequences of prefix trees.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, null roles and texts
    count as empty. Turns are put in order by ``turn``, nulls first, then by role and content. Returns two tables, both
    empty for an empty table:

    * a row per turn in a sequence: ``sequence``, ``start``, ``position``, ``tokens``, ``ids`` (little-endian unsigned 32-bit), ``learn_from`` and
      ``learn_to`` (places within ``ids`` under the loss mask: an assistant's text without its frame) and
      ``attends`` (intervals from ``first`` up to before ``last``);
    * a row per conversation: ``conv_id``, ``sequence`` and ``starts``, where in the sequence its turns start.

    A sequence has at most ``longest`` tokens, unless one conversation is longer. Where a tree goes on in the next
    sequence, shared turns are repeated. Texts are only ever handled one by one; of a
    whole conversation no more than a few bytes per turn come together.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = conversations.select("conv_id", "turn", filled("role"), filled("text"))
    turns = turns.withColumn("digest", F.unhex(F.md5(F.concat_ws("\n", F.length("role").cast("string"), "role", "text"))))
    distinct = turns.groupBy("digest").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    encoded = stored(distinct.mapInArrow(_encode_turns(tokenizer), TURNS), "encoded-turns")
    sized = turns.select("conv_id", "digest", F.struct(F.col("turn").isNotNull().alias("known"), "turn", "role", "digest").alias("order")).join(encoded.select("digest", "tokens"), "digest")
    talks = sized.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("order", "tokens"))).alias("all"))
    talks = talks.select("conv_id", F.col("all.order.digest").alias("turns"), F.col("all.tokens").alias("tokens"))
    talks = stored(talks.withColumn("talk", F.unhex(F.md5(F.array_join(F.transform("turns", F.hex), "")))), "conversations")
    once = stored(talks.groupBy("talk").agg(F.first("turns").alias("turns"), F.first("tokens").alias("tokens")), "distinct-conversations")
    in_order = once.repartitionByRange("turns").sortWithinPartitions("turns").withColumn("part", F.spark_partition_id().cast("long"))
    plan = stored(in_order.mapInArrow(_lay_out(longest), PLAN), "tree-plan")

    fresh = plan.withColumn("own", F.expr("get(starts, fresh)")).select("sequence", "fresh", "own", "attends", F.posexplode(F.arrays_zip("turns", "starts", "positions")).alias("k", "turn"))
    inner = F.when(F.col("k") > F.col("fresh"), F.array(F.struct(F.col("own").alias("first"), F.col("turn.starts").alias("last")))).otherwise(F.array().cast(SPANS))
    placed = fresh.where("k >= fresh").select(
        "sequence", F.col("turn.starts").alias("start"), F.col("turn.positions").alias("position"), F.concat("attends", inner).alias("attends"), F.col("turn.turns").alias("digest")
    )
    sequences = stored(placed.join(encoded, "digest").drop("digest").repartitionByRange("sequence", "start").sortWithinPartitions("sequence", "start"), "sequences")
    return sequences, talks.join(plan, "talk").select("conv_id", "sequence", "starts")


def read_trees(sequences: DataFrame, conversations: DataFrame, tokenizer: str) -> DataFrame:
    """The turns of all conversations, decoded from what :func:`build_trees` returned.

    Returns ``conv_id``, ``k`` (place of the turn, from 0), ``role``, ``text``, ``learned`` (the text under the loss mask) and
    ``chars`` (length of the turn in the template).
    """
    turns = sequences.select("sequence", "start", "ids", "learn_from", "learn_to").mapInArrow(_read_turns(tokenizer), "sequence long, start long, role string, text string, learned string, chars long")
    wanted = conversations.select("conv_id", "sequence", F.posexplode("starts").alias("k", "start"))
    return wanted.join(stored(turns, "decoded-turns"), ["sequence", "start"]).drop("sequence", "start")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`read_trees`: ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for each turn),
    ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask) and ``formatted_chars``.

    Turns stream through a task in order, so a conversation of any length takes no more memory than one turn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = [x.split(" ")[0] for x in DIGESTS.split(", ")], [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
        state = None
        finish = lambda s: (s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5])
        for batch in batches:
            done = []
            for conv_id, role, text, learned, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "learned", "chars"))):
                if state is None or state[0] != conv_id:
                    done += [finish(state)] if state else []
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += chars
            if done:
                yield pack(done)
        if state:
            yield pack([finish(state)])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "k").mapInArrow(run, DIGESTS)
