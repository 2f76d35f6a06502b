"""Language identification with string kernels.

Two texts are alike by the byte sequences of length 1 to 4 that occur in both, over the
geometric mean of how many each has (a blended-spectrum presence kernel).  The kernel
matrix of the training texts is approximated from a few landmark texts (Nyström), and
kernel ridge regression learns one function per language against the rest.

A function is a weighted sum of kernels with the landmarks.  As the kernel is an inner
product of presence vectors, that sum folds into one weight per sequence and language;
a batch of texts is scored by one matrix product.  Sequences are hashed into 2**14
features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.llm.samples import fit_on_sample
from tutorlake.llm.scoring import with_text_columns
from tutorlake.llm.textarrays import Chunk, chunks

LENGTHS = (1, 2, 3, 4)
FEATURE_BITS = 14
LANDMARKS = 256
RIDGE = 1e-3
UNKNOWN = "und"
TRAINING_TEXTS = 4000

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[48:58] = 48


def presence(chunk: Chunk) -> np.ndarray:
    """A row for each text with ones for the sequences in it, scaled to unit length."""
    rows = len(chunk.offsets) - 1
    seen = np.zeros(rows << FEATURE_BITS, np.bool_)
    row = np.repeat(np.arange(rows, dtype=np.int64) << FEATURE_BITS, np.diff(chunk.offsets))
    data, code = _LOWER[chunk.data], np.zeros(0, np.uint32)
    for n in LENGTHS:
        code = data if n == 1 else (code[:-1] << np.uint32(8)) | data[n - 1:]
        at = row[:len(code)]
        whole = at == row[n - 1:]
        place = at + (((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS))
        seen[place[whole]] = True
    out = seen.reshape(rows, 1 << FEATURE_BITS).astype(np.float32)
    return out / np.sqrt(np.maximum(out.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Languages and one weight for each sequence and language."""

    languages: np.ndarray
    weights: np.ndarray

    def values(self, chunk: Chunk) -> np.ndarray:
        return presence(chunk) @ self.weights


def fit(texts: pa.Array, languages: np.ndarray) -> LanguageModel:
    """Kernel ridge regression over the landmarks; every text says 1 for its language, 0 for the others."""
    names, which = np.unique(languages.astype(str), return_inverse=True)
    if not len(names):
        return LanguageModel(names, np.zeros((1 << FEATURE_BITS, 0), np.float32))
    marks = np.random.default_rng(5).permutation(len(texts))[:LANDMARKS]
    landmarks = np.concatenate([presence(chunk) for chunk in chunks(texts.take(pa.array(marks)))])
    kernel = np.concatenate([presence(chunk) @ landmarks.T for chunk in chunks(texts)]).astype(np.float64)
    among = (landmarks @ landmarks.T).astype(np.float64)
    system = kernel.T @ kernel + RIDGE * len(texts) * among + 1e-6 * np.eye(len(marks))
    solved = np.linalg.solve(system, kernel.T @ np.eye(len(names))[which])
    return LanguageModel(names, (landmarks.T @ solved).astype(np.float32))


def fit_languages(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                  label: str = "lang", rows: int = TRAINING_TEXTS, **bounds: int) -> LanguageModel:
    """Fit on a bounded sample of the documents whose language ``labels`` gives."""
    return fit_on_sample(fit, docs, labels, label, key=key, text=text, rows=rows, **bounds)


def identify_languages(docs: DataFrame, model: LanguageModel, *, text: str = "text", language: str = "lang_pred",
                       score: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Add the likeliest language and its score, 0 to 1; ties go to the first name in order.

    A null text, or one without a letter of any script, is ``und`` with score 0, as is
    every text for a model without languages.
    """
    def compute(chunk: Chunk) -> dict[str, np.ndarray]:
        if not len(model.languages):
            rows = len(chunk.offsets) - 1
            return {language: np.full(rows, UNKNOWN), score: np.zeros(rows)}
        values = model.values(chunk).astype(np.float64)
        return {language: model.languages[values.argmax(1)], score: np.clip(values.max(1), 0, 1)}

    scored = with_text_columns(docs.withColumn("_letters", F.col(text).rlike(r"\p{L}")),
                               {language: "string", score: "double"}, compute, text=text,
                               keep=[*(docs.columns if keep is None else keep), "_letters"])
    known = F.coalesce("_letters", F.lit(False))
    return (scored.withColumn(language, F.when(known, F.col(language)).otherwise(UNKNOWN))
            .withColumn(score, F.when(known, F.col(score)).otherwise(0.0)).drop("_letters"))
