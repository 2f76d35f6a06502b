"""Text quality by a factorisation machine.

A text is described by its hashed words, statistics of its structure (shares of
upper-case letters, digits, symbols, repeated words, line and word lengths) and its
size.  The machine adds a linear part and interactions between all pairs of features,
whose weights are products of short factor vectors.  For factors V and features x the
sum over pairs equals half of ``(x V)**2 - x**2 V**2``, so scoring takes time in
proportion to the features, as matrix products over many texts at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tutorlake.llm.samples import fit_on_sample
from tutorlake.llm.scoring import with_text_columns
from tutorlake.llm.textarrays import Chunk, chunks, words

WORD_FEATURES = 1024
FACTORS = 6
EPOCHS = 25
#: Bytes counted as shares of a text: upper case, lower case, digits, symbols, sentence marks, lines, other scripts.
KINDS = [range(65, 91), range(97, 123), range(48, 58), b"#*$%&|<>{}[]\\^~=+_@", b"!?", b".,;:", b"\n", range(128, 256)]
STATISTICS = len(KINDS) + 5


def features(chunk: Chunk) -> np.ndarray:
    """A row for each text: structure statistics, then hashed words at unit length."""
    rows = len(chunk.offsets) - 1
    size = np.diff(chunk.offsets)
    found = words(chunk, lower=True)
    count = np.diff(found.rows)
    row = np.repeat(np.arange(rows), count)
    out = np.zeros((rows, STATISTICS + WORD_FEATURES), np.float32)
    for i, kind in enumerate(KINDS):
        table = np.zeros(256, np.int64)
        table[list(kind)] = 1
        total = np.concatenate([[0], np.cumsum(table[chunk.data])])
        out[:, i] = (total[chunk.offsets[1:]] - total[chunk.offsets[:-1]]) / np.maximum(size, 1)
    distinct = np.unique((row.astype(np.uint64) << np.uint64(40)) | (found.hashes >> np.uint64(24)))
    kinds = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=rows)
    letters = np.bincount(row, found.ends - found.starts, rows)
    out[:, len(KINDS):STATISTICS] = np.stack([
        np.log1p(size), np.log1p(count), letters / np.maximum(count, 1),
        kinds / np.maximum(count, 1), kinds / np.sqrt(count + 1.0)], 1)
    bucket = row * WORD_FEATURES + (found.hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
    hashed = np.log1p(np.bincount(bucket, minlength=rows * WORD_FEATURES).reshape(rows, WORD_FEATURES))
    out[:, STATISTICS:] = hashed / np.maximum(np.linalg.norm(hashed, axis=1, keepdims=True), 1e-9)
    return out


@dataclass
class FactorisationMachine:
    """Weights of the machine; statistics are centred and scaled first."""

    middle: np.ndarray
    spread: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of features as ``features`` gives them, which are scaled in place."""
        self.scale(x)
        together = (x @ self.factors) ** 2 - (x ** 2) @ (self.factors ** 2)
        return self.bias + x @ self.linear + 0.5 * together.sum(1)

    def scale(self, x: np.ndarray) -> None:
        x[:, :STATISTICS] = np.clip((x[:, :STATISTICS] - self.middle) / self.spread, -5, 5)

    def scores(self, chunk: Chunk) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(features(chunk)).astype(np.float64), -30, 30)))


def fit(texts: pa.Array, good: np.ndarray) -> FactorisationMachine:
    """Fit by mini-batches with Adam steps, always with the same result.

    Without labelled texts every score is 0.5.
    """
    x = np.concatenate([np.zeros((0, STATISTICS + WORD_FEATURES), np.float32), *map(features, chunks(texts))])
    y = good.astype(np.float32)
    random = np.random.default_rng(11)
    weights = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32),
               random.normal(0, 0.01, (x.shape[1], FACTORS)).astype(np.float32)]
    if not len(x):
        return FactorisationMachine(np.zeros(STATISTICS), np.ones(STATISTICS), 0.0, weights[1], weights[2] * 0)
    model = FactorisationMachine(x[:, :STATISTICS].mean(0), x[:, :STATISTICS].std(0) + 1e-3, 0.0, weights[1], weights[2])
    model.scale(x)
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    epochs = max(EPOCHS, 20_000 // len(x))
    for epoch in range(epochs):
        rate = 0.02 * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(len(x)), max(1, len(x) // 128)):
            b, step = x[batch], step + 1
            bias, linear, factors = weights
            mixed = b @ factors
            margin = bias + b @ linear + 0.5 * (mixed ** 2 - (b ** 2) @ (factors ** 2)).sum(1)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[batch]) / len(batch)
            slopes = [error.sum(keepdims=True), b.T @ error + 1e-5 * linear,
                      b.T @ (error[:, None] * mixed) - factors * ((b ** 2).T @ error)[:, None] + 1e-5 * factors]
            for w, m, v, g in zip(weights, first, second, slopes, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g ** 2 - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    model.bias = float(weights[0][0])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                label: str = "quality", **bounds: int) -> FactorisationMachine:
    """Fit on a bounded sample of the labelled documents (see ``samples``)."""
    return fit_on_sample(fit, docs, labels, label, key=key, text=text, **bounds)


def score_quality(docs: DataFrame, model: FactorisationMachine, *, text: str = "text", score: str = "score",
                  keep: list[str] | None = None) -> DataFrame:
    """Add each text's score, 0 to 1.  Null texts are scored as empty ones."""
    return with_text_columns(docs, {score: "double"}, lambda chunk: {score: model.scores(chunk)}, text=text, keep=keep)
