"""Text quality classifier: naive Bayes features under a linear support-vector machine.

A text is described by which byte pairs and (hashed) byte triples it has. Each of these
indicators is scaled by its log-count ratio between good and poor texts, and a linear model with
hinge loss is fitted on the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.texts import map_texts, sample_texts
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

PAIRS = 1 << 16
FEATURES = 2 * PAIRS
_TEXTS_AT_ONCE = 128


@dataclass
class QualityModel:
    """Weight of each indicator, and the line that turns a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    level: float

    def score(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        margin = sums / np.sqrt(np.maximum(counts, 1)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.level, -500, 500)))


def indicators(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which features each text has: feature ids, text by text, and the offset of each text."""
    ids, counts = [], []
    for at in range(0, len(offsets) - 1, _TEXTS_AT_ONCE):
        ends = offsets[at:at + _TEXTS_AT_ONCE + 1]
        part = data[ends[0]:ends[-1]].astype(np.int64)
        row = np.repeat(np.arange(len(ends) - 1) * FEATURES, np.diff(ends))
        present = np.zeros((len(ends) - 1) * FEATURES, bool)
        pair = part[:-1] << 8 | part[1:]
        whole = row[:-1] == row[1:]
        present[(row[:-1] + pair)[whole]] = True
        triple = ((pair[:-1] << 8 | part[2:]) * 40503 >> 7) % PAIRS + PAIRS
        present[(row[:-2] + triple)[whole[:-1] & whole[1:]]] = True
        found = np.flatnonzero(present)
        ids.append(found % FEATURES)
        counts.append(np.bincount(found // FEATURES, minlength=len(ends) - 1))
    if not ids:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def train_quality_model(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0,
                        epochs: int = 12, seed: int = 3) -> QualityModel:
    """Fits the model on the feature ids of each text. A fifth of the texts is kept back to turn
    margins into probabilities. With texts of one class only, or none, every score is the share
    of good texts (0.5 for none)."""
    if not len(good) or good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        share = min(max(share, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    fit, held = order[len(rows) // 5:], order[:len(rows) // 5]
    counts = np.ones((2, FEATURES))
    for i in fit:
        counts[int(good[i])][rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scales = [1 / np.sqrt(max(1, len(r))) for r in rows]
    size = [float(ratio[r] @ ratio[r]) * q * q + 1 for r, q in zip(rows, scales)]
    side = np.where(good, 1.0, -1.0)
    limit = np.where(good, cost * 0.5 / good.mean(), cost * 0.5 / (1 - good.mean()))
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    for _ in range(epochs):
        for i in rng.permutation(fit):
            x = ratio[rows[i]] * scales[i]
            slope = side[i] * (weights[rows[i]] @ x + bias) - 1
            new = min(max(dual[i] - slope / size[i], 0.0), limit[i])
            if new != dual[i]:
                change = (new - dual[i]) * side[i]
                weights[rows[i]] += change * x
                bias += change
                dual[i] = new
    weights *= ratio
    held = held if len(set(good[held])) == 2 else fit
    margins = np.array([weights[rows[i]].sum() * scales[i] + bias for i in held])
    slope, level = _logistic_line(margins, good[held].astype(float))
    return QualityModel(weights, bias, slope, level)


def _logistic_line(margins: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve through the held-back margins, by Newton's method."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - truth) + 0.01 * (line - [1.0, 0.0]))
        line -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return max(float(line[0]), 1e-3), float(line[1])


def fit_quality_model(labelled: DataFrame, max_texts: int = 6000) -> QualityModel:
    """Trains on columns `text` and `quality` (0 or 1) of at most `max_texts` distinct rows, chosen by
    a hash of the text. Rows without a label teach nothing."""
    sample = sample_texts(labelled.where("quality in (0, 1)").select("text", F.expr("quality = 1").alias("good")),
                          max_texts)

    def describe(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
        ids, ends = indicators(data, offsets)
        ids = ids.astype(np.int32)
        return [pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())]

    found = map_texts(sample, ["good"], "ids binary", describe).toArrow()
    return train_quality_model([np.frombuffer(x, np.int32) for x in found["ids"].to_pylist()],
                               np.array(found["good"].to_pylist(), bool))


PREDICTION = "score double, predicted int"


def quality_predictor(model: QualityModel, threshold: float = 0.3
                      ) -> Callable[[np.ndarray, np.ndarray, pa.RecordBatch], list]:
    """Predicts `score` (0 to 1, higher is better) and `predicted` (1 from `threshold` on) of a block of texts.
    Null and empty texts have no indicator and get the score of the model's bias."""

    def predict(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
        ids, ends = indicators(data, offsets)
        total = np.concatenate([[0.0], np.cumsum(model.weights[ids])])
        score = model.score(total[ends[1:]] - total[ends[:-1]], np.diff(ends))
        return [score, (score >= threshold).astype(np.int32)]

    return predict


def predict_quality(docs: DataFrame, model: QualityModel, keep: list[str],
                    threshold: float = 0.3) -> DataFrame:
    """Adds `score` and `predicted`, as `quality_predictor` tells them, to the columns in `keep`."""
    return map_texts(docs, keep, PREDICTION, quality_predictor(model, threshold))


def with_quality_labels(docs: DataFrame, labels: DataFrame, max_texts: int = 6000) -> DataFrame:
    """`text` and `quality` of at most `max_texts` distinct labelled texts, chosen by a hash of the text.

    Ids and hashes meet the labels; only the chosen rows, a bounded number, fetch their texts.
    """
    spread = F.xxhash64("text")
    known = docs.select("doc_id", spread.alias("spread")).join(
        labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    chosen = (known.groupBy("spread", "quality").agg(F.min("doc_id").alias("doc_id"))
              .orderBy("spread", "quality").limit(max_texts))
    texts = docs.select("doc_id", "text", spread.alias("spread")).join(F.broadcast(chosen), ["doc_id", "spread"])
    return materialize(texts.select("text", "quality").distinct(), "labelled_texts")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of the four fifths not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.expr("crc32(cast(doc_id as string)) % 5 = 0"))
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality_model(with_quality_labels(docs.where("not held_out"), labels))
    return predict_quality(docs, model, ["doc_id", "held_out"])
