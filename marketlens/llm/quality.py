"""Text quality by positive-unlabelled learning.

Trusted good documents are the only examples; web text of unknown quality stands in for the rest. With an
estimate of how much of it is good, the risk of a classifier can be measured without any bad example. That
estimate of the risk may turn negative when the model overfits, so its second part is held at zero or more.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

POSITIVES, UNLABELLED = 4000, 8000
THRESHOLD = 0.7
CHUNK = 1 << 20

#: Kinds of bytes; features are how often one kind follows another.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?", "'\"()-", "<>/={}[]_\\", "#$%&*+@^~`", "|"]
_KIND = np.array([next((k for k, chars in enumerate(_KINDS) if chr(b) in chars), len(_KINDS) + (b >= 0x80)) for b in range(256)], dtype=np.uint8)
N = len(_KINDS) + 2
FEATURES = N * N + 6


def features(text: bytes) -> np.ndarray:
    """Numbers that describe a whole UTF-8 text, whatever its language."""
    pairs = np.zeros(N * N)
    for start in range(0, len(text), CHUNK):
        kinds = _KIND[np.frombuffer(text[start : start + CHUNK + 1], dtype=np.uint8)]
        pairs += np.bincount(kinds[:-1] * np.uint8(N) + kinds[1:], minlength=N * N)
    words, lines = text.split(), [line for line in text.split(b"\n") if line]
    n = max(1, len(words))
    return np.concatenate([
        np.sqrt(pairs / max(1, len(text))),
        [
            np.log1p(len(words)) / 10,
            min(30, sum(map(len, words)) / n) / 10,
            sum(map(eq, words, words[1:])) / n,
            len(set(words)) / n,
            np.log(len(set(words)) + 1) / np.log(len(words) + 2),
            len(set(lines)) / max(1, len(lines)),
        ],
    ])


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last is the bias


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """A logistic classifier of least non-negative unbiased risk; `prior` is the share of positives among the unlabelled."""
    every = np.concatenate([positive, unlabelled])
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-2
    p, u = ((np.column_stack([(x - mean) / scale, np.ones(len(x))])) for x in (positive, unlabelled))
    w, m, v = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        zp, zu = np.clip(p @ w, -30, 30), np.clip(u @ w, -30, 30)
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        as_negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        slope = su @ u / len(u) - prior * (sp @ p) / len(p)
        # Below zero the model has fitted unlabelled positives as negatives: only undo that.
        grad = -slope if as_negative < 0 else prior * ((sp - 1) @ p) / len(p) + slope
        grad = grad + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, w)


def score(text: Column, model: Model | None) -> Column:
    """How likely each text is a good one, 0 to 1; null counts as empty. 0.5 for all without a model."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        rows = np.array([features(t.as_py() or b"") for t in texts]).reshape(-1, FEATURES)
        z = (rows - model.mean) / model.scale @ model.weights[:-1] + model.weights[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return of(text.cast("binary"))


def _matrix(sample: DataFrame) -> np.ndarray:
    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))

    rows = sample.select(of(F.col("text").cast("binary")).alias("x")).toArrow().column(0).combine_chunks()
    return rows.flatten().to_numpy().reshape(-1, FEATURES)


def fit(documents: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> Model | None:
    """A model from `documents` (doc_id, text) and `labels` (doc_id, quality 0 or 1); None without a good document.

    The samples are bounded: about `positives` documents with label 1 and about `unlabelled` others of any
    quality, drawn by a hash of doc_id. The class prior is the share of label 1 among all labels. A document with
    both labels isn't trusted.
    """
    draw = (F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("quality")), F.lit(1 << 30)) / (1 << 30)).alias("draw")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good, all_ = known.agg(F.sum("quality"), F.count("*")).first()
    if not good:
        return None
    trusted = stored(known.where((F.col("quality") == 1) & (draw < positives / good)).select("doc_id"), "trusted-documents")
    count = documents.count()
    p = _matrix(documents.join(trusted, "doc_id", "left_semi"))
    u = _matrix(documents.where(draw < unlabelled / max(1, count)))
    return train(p, u, min(0.98, good / all_)) if len(p) and len(u) else None
