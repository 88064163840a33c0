"""Quality classifier: naive Bayes support vectors over n-gram indicators.

A text is the set of its n-grams: byte 1- to 3-grams, and runs of equal words.
Each indicator is scaled by the log ratio of its smoothed counts in both classes, and a
linear hinge-loss model is fitted to the scaled vectors by dual coordinate descent.
Margins become scores through a logistic curve fitted on rows kept aside.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.llm.words import slices, text_bytes, words_of

FEATURES = 1 << 16
TRAINING_ROWS = 8000  # at most, drawn by hash from the labelled rows; bounds what the driver holds
CUT = 0.3  # documents that score lower are rejected
RUNS = (2, 4, 8)  # equal words in a row that count as an n-gram of their own
COST, EPOCHS, SMOOTHING = 1.0, 15, 1.0
SEED = 7


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Feature numbers of each text, repeats included; none for a null or empty text."""
    for _, part in slices(column):
        words = words_of(part)
        raw = words.data.astype(np.uint32)
        grams = [raw, raw[:-1] << 8 | raw[1:] | 1 << 24, raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:] | 1 << 25]
        numbers = [(x * np.uint32(2654435761) >> np.uint32(16)).astype(np.uint16) for x in grams]
        same = np.concatenate([[0], np.cumsum(words.hashes[1:] != words.hashes[:-1])]) if len(words.hashes) else np.zeros(0)
        _, at = text_bytes(part)
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            found = [x[a : max(a, b - n)] for n, x in enumerate(numbers)]
            runs = same[words.first[i] : words.first[i + 1]]
            longest = int(np.bincount((runs - runs[0]).astype(np.int64)).max()) if len(runs) else 0
            found.append(np.array([n for n in RUNS if longest >= n], np.uint16))
            yield np.concatenate(found)


@dataclass
class QualityModel:
    """Per-feature weight and squared scale, the bias, and the logistic curve's slope and shift."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, texts: Iterator[np.ndarray]) -> np.ndarray:
        present, out = np.zeros(FEATURES, np.float32), []
        for numbers in texts:
            present[numbers] = 1
            norm = float(present @ self.squares) ** 0.5 or 1.0
            out.append(float(present @ self.weights) / norm + self.bias)
            present[numbers] = 0
        return np.array(out)

    def scores(self, texts: Iterator[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.full((2, FEATURES), SMOOTHING)
    for numbers, label in zip(rows, good):
        counts[int(label), numbers] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the likeliest logistic curve, by Newton steps on slightly smoothed labels."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit = fit + np.linalg.solve(hessian, x.T @ (aim - p) - 1e-3 * fit)
    return float(fit[0]), float(fit[1])


def fit_model(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on distinct feature numbers per row and labels; a quarter of the rows only sets the curve.

    With one class alone, every text gets that class's share of the labels, smoothed.
    """
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    order = np.random.default_rng(SEED).permutation(len(rows))
    aside = order[: len(rows) // 4] if len(rows) >= 40 else order
    used = order[len(rows) // 4 :] if len(rows) >= 40 else order
    ratios = log_count_ratios([rows[i] for i in used], good[used])
    signs = np.where(good, 1.0, -1.0)
    scaled = {i: ratios[rows[i]] / (np.linalg.norm(ratios[rows[i]]) or 1.0) for i in used.tolist()}
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(SEED)
    for _ in range(EPOCHS):
        for i in rng.permutation(used).tolist():
            x, numbers = scaled[i], rows[i]
            slope = signs[i] * (weights[numbers] @ x + bias) - 1
            new = min(max(dual[i] - slope / (x @ x + 1), 0.0), COST)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[numbers] += step * x
                bias += step
                dual[i] = new
    model = QualityModel((weights * ratios).astype(np.float32), (ratios**2).astype(np.float32), bias)
    model.slope, model.shift = _logistic(model.margins(rows[i] for i in aside), good[aside])
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, quality)``; null labels are left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(x).tobytes() for x in text_features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["quality", "features"])

    drawn = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("quality", "text")
    found = sample.mapInArrow(read, "quality int, features binary").toPandas()
    found = found.sort_values(["features", "quality"], ignore_index=True)
    return fit_model([np.frombuffer(x, np.uint16) for x in found["features"]], found["quality"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1, in place of any column of that name.

    A null or empty text scores by the bias alone; rows that repeat score alike.
    """
    docs = docs.drop("quality_score")
    schema = docs.withColumn("quality_score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(text_features(batch.column(batch.schema.get_field_index("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema.names)

    return docs.mapInArrow(score, schema)


def without_poor_texts(docs: DataFrame, model: QualityModel, cut: float = CUT) -> DataFrame:
    """``docs`` without the rows that score below ``cut``; all columns stay as they are, whatever their names."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(text_features(batch.column(batch.schema.get_field_index("text"))))
            yield batch.filter(pa.array(scores >= cut, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
