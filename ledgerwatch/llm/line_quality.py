"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are measures of the line and of
its two neighbours, and the label of the line before. The chance of each line being good
comes from the forward-backward algorithm; weighted by line length it gives the quality of
the document, which a logistic curve turns into the chance that its label is 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.words import SPACE, text_bytes, text_slices, word_hashes

TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.7
ROUNDS = 150


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=np.uint8)
    out[list(chars)] = 1
    return out


UPPER = _table(bytes(range(65, 91)))
LOWER = _table(bytes(range(97, 123)))
DIGITS = _table(b"0123456789")
STOPS = _table(b".,;:'\"-()?")
SYMBOLS = _table(b"!#$%&*+/<=>@[\\]^_`{|}~")
WIDE = _table(bytes(range(128, 256)))
BLANK = SPACE.astype(np.uint8)
FEATURES = 11


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line with text in it, its length in bytes, and for each text the
    number of its first line, with the end of the last. A text without any has one
    line of length 1, all measures 0."""
    data, offsets = text_bytes(texts)
    feeds = data == 10
    first = ~feeds
    first[1:] &= feeds[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = ~feeds[begins]
    starts = np.flatnonzero(first)
    firsts = np.searchsorted(starts, offsets)
    ends = np.append(starts, len(data))
    values = np.zeros((len(starts), FEATURES))
    lengths = np.diff(ends).astype(np.float64)
    if len(starts):
        share = lambda x: np.add.reduceat(x, starts, dtype=np.int64) / lengths
        repeated = np.zeros(len(data), dtype=np.uint8)
        repeated[1:] = (data[1:] == data[:-1]) & (SYMBOLS[data[1:]] > 0)
        for k, marks in enumerate((UPPER, LOWER, DIGITS, STOPS, SYMBOLS, WIDE, BLANK)):
            values[:, k] = share(marks[data])
        values[:, 7] = share(repeated)
        words, at = word_hashes(data, ends)
        counts = np.diff(at)
        again = np.concatenate([[0], np.cumsum(np.append(False, words[1:] == words[:-1]))]) if len(words) else np.zeros(1)
        values[:, 8] = (again[at[1:]] - again[np.minimum(at[:-1] + 1, at[1:])]) / np.maximum(counts, 1)
        values[:, 9] = np.log1p(lengths) / 10
        values[:, 10] = lengths / np.maximum(counts, 1) / (lengths / np.maximum(counts, 1) + 8)
    empty = np.flatnonzero(np.diff(firsts) == 0)
    if len(empty):
        values, lengths = np.insert(values, firsts[empty], 0.0, axis=0), np.insert(lengths, firsts[empty], 1.0)
        firsts = firsts + np.concatenate([[0], np.cumsum(np.diff(firsts) == 0)])
    return values, lengths, firsts


def with_neighbours(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Measures of each line, the line before and the line after it, and a constant."""
    before, after = np.zeros_like(values), np.zeros_like(values)
    before[1:], after[:-1] = values[:-1], values[1:]
    before[firsts[:-1]] = 0
    after[firsts[1:] - 1] = 0
    return np.concatenate([values, before, after, np.ones((len(values), 1))], axis=1)


def marginals(scores: np.ndarray, firsts: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line being good, and how often each pair of neighbouring labels is
    expected. ``scores`` are log-odds from the line's measures, ``step`` the log weights of label pairs."""
    counts = np.diff(firsts)
    order = np.argsort(-counts, kind="stable")
    begin, counts = firsts[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(1, counts[0] + 1), side="right") if len(counts) else []
    clipped = np.clip(scores, -30, 30)
    emit = np.stack([1 / (1 + np.exp(clipped)), 1 / (1 + np.exp(-clipped))], axis=1)
    weights = np.exp(step - step.max())
    forward, backward = emit.copy(), np.ones_like(emit)
    for k in range(1, len(active)):
        at = begin[: active[k]] + k
        forward[at] = emit[at] * (forward[at - 1] @ weights)
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for k in range(len(active) - 1, 0, -1):
        at = begin[: active[k]] + k
        backward[at - 1] = (emit[at] * backward[at]) @ weights.T
        backward[at - 1] /= backward[at - 1].sum(axis=1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(axis=1)
    inner = np.ones(len(scores), dtype=bool)
    inner[firsts[:-1]] = False
    later = np.flatnonzero(inner)
    pairs = forward[later - 1][:, :, None] * weights * (emit[later] * backward[later])[:, None, :]
    return good, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0) if len(later) else np.zeros((2, 2))


class LineModel(NamedTuple):
    """Weights of the line measures and label pairs, and the curve for documents."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    step: np.ndarray
    curve: tuple[float, float]

    def document_odds(self, values: np.ndarray, lengths: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Log-odds of the length-weighted share of good lines in each document."""
        scores = with_neighbours((values - self.centre) / self.spread, firsts) @ self.weights
        good, _ = marginals(scores, firsts, self.step)
        share = np.add.reduceat(good * lengths, firsts[:-1]) / np.add.reduceat(lengths, firsts[:-1])
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, texts: pa.Array) -> pa.Array:
        """Chance that each document's label is 1."""
        out = [np.zeros(0)]
        for first, last in text_slices(texts):
            odds = self.document_odds(*line_features(texts.slice(first, last - first)))
            out.append(1 / (1 + np.exp(-(self.curve[0] * odds + self.curve[1]))))
        return pa.array(np.concatenate(out), pa.float64())


def fit_lines(texts: list[str | None], labels: list[int]) -> LineModel:
    """Fit the field to documents with labels 0 or 1; a document's lines share its label.

    Both labels weigh the same in the field. The curve is then fitted to the documents as they are.
    """
    values, lengths, firsts = line_features(pa.array(texts, pa.string()))
    centre, spread = values.mean(axis=0), values.std(axis=0) + 1e-3
    inputs, label = with_neighbours((values - centre) / spread, firsts), np.array(labels, dtype=np.float64)
    counts = np.diff(firsts)
    balance = np.where(label == 1, 0.5 / max(label.mean(), 1e-3), 0.5 / max(1 - label.mean(), 1e-3))
    line_label, line_weight = np.repeat(label, counts), np.repeat(balance, counts)
    good, bad = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    seen = np.diag([(balance * (counts - 1))[bad].sum(), (balance * (counts - 1))[good].sum()])
    theta, first, second = np.zeros(inputs.shape[1] + 4), 0.0, 0.0
    for k in range(1, ROUNDS + 1):  # Adam on the likelihood's gradient
        weights, step = theta[:-4], theta[-4:].reshape(2, 2)
        chance, pairs = marginals(inputs @ weights, firsts, step)
        pairs *= seen.sum() / max(pairs.sum(), 1e-9)
        slope = np.concatenate([inputs.T @ (line_weight * (chance - line_label)), (pairs - seen).ravel()]) / len(inputs) + 1e-3 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta - 0.1 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    model = LineModel(centre, spread, theta[:-4], theta[-4:].reshape(2, 2), (1.0, 0.0))
    odds, curve = model.document_odds(values, lengths, firsts), np.zeros(2)
    design = np.stack([odds, np.ones_like(odds)], axis=1)
    for _ in range(25):  # Newton's method for a logistic curve
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2)
        curve = curve - np.linalg.solve(hessian, design.T @ (p - label) + curve)
    return model._replace(curve=(float(curve[0]), float(curve[1])))


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit a model to at most ``documents`` labelled documents, chosen by a hash of their id.

    Rows of ``labels`` without ``doc_id`` or ``quality`` are ignored, as are labels without a document.
    With one label only, or none, every document gets the same score.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return fit_lines(["", ""], [0, 1])
    return fit_lines(rows["text"].to_pylist(), rows["quality"].to_pylist())


def quality_score(model: LineModel, text: F.Column) -> F.Column:
    """Chance from 0 to 1 that a whole text is of good quality; null counts as empty."""
    return F.arrow_udf(lambda x: model.score(x), "double")(text)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose score reaches ``threshold``."""
    return docs.where(quality_score(train_quality(docs, labels), docs["text"]) >= threshold)
