"""Language identification with a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes, each filter keeps
its largest response in the window (max pooling), and a softmax turns the responses into
language probabilities. The network is trained in numpy on a bounded sample of labelled windows
and is then a few hundred kilobytes that every task gets with its code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.texts import map_texts, text_values
from cohortlens.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteNetwork:
    """Weights of a trained network; `languages` is empty if there was nothing to learn from."""

    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256 byte values, filters)
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def respond(self, windows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Where each filter responds most in each window, and how strongly."""
        where, most = [], []
        length = windows.shape[1] - max(WIDTHS) + 1
        for table in self.filters:
            total = table[0][windows[:, :length]]
            for i in range(1, len(table)):
                total += table[i][windows[:, i:i + length]]
            at = total.argmax(axis=1)
            where.append(at)
            most.append(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
        return where, np.concatenate(most, axis=1) + self.bias

    def strongest(self) -> Callable[[np.ndarray], np.ndarray]:
        """The responses alone, for many windows: the filters' tables are first added up for each
        pair of bytes, so that a place takes two look-ups instead of one for each byte and width."""
        pair = np.arange(65536)
        high, low = pair >> 8, pair & 255
        two, three, four = self.filters
        front = np.concatenate([f[0][high] + f[1][low] for f in self.filters], axis=1)
        rear = np.concatenate([three[2][high], four[2][high] + four[3][low]], axis=1)

        def responses(windows: np.ndarray) -> np.ndarray:
            pairs = windows[:, :-1] << 8 | windows[:, 1:]
            total = front.take(pairs[:, :-2], axis=0)
            total[:, :, FILTERS:] += rear.take(pairs[:, 2:], axis=0)
            return total.max(axis=1) + self.bias

        return responses

    def probabilities(self, responses: np.ndarray) -> np.ndarray:
        scores = np.maximum(responses, 0) @ self.dense + self.dense_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def byte_windows(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover every byte of every text, and the text of each; short ones end in zeros."""
    counts = np.maximum(1, -(-np.diff(offsets) // size))
    owner = np.repeat(np.arange(counts.size), counts)
    within = np.arange(owner.size) - np.repeat(np.cumsum(counts) - counts, counts)
    places = (offsets[owner] + within * size)[:, None] + np.arange(size)
    inside = places < offsets[owner + 1][:, None]
    padded = np.append(data, np.uint8(0))
    return np.where(inside, padded[np.minimum(places, data.size)], 0).astype(np.intp), owner


def train_network(windows: np.ndarray, labels: list[str], epochs: int = 5, rate: float = 0.003,
                  seed: int = 7) -> ByteNetwork:
    """Fits the network with Adam on cross-entropy; rare languages weigh as much as common ones."""
    languages = sorted(set(labels))
    truth = np.searchsorted(languages, labels) if languages else np.zeros(0, int)
    rng = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages,
                      [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      np.zeros(total, np.float32),
                      rng.normal(0, 0.3, (total, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    if not languages:
        return net
    weight = (len(truth) / len(languages) / np.bincount(truth, minlength=len(languages)))
    values = [*net.filters, net.bias, net.dense, net.dense_bias]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(truth))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            x, y = windows[rows], truth[rows]
            where, responses = net.respond(x)
            error = net.probabilities(responses)
            error[np.arange(len(y)), y] -= 1
            error *= (weight[y] / len(y))[:, None]
            back = (error @ net.dense.T) * (responses > 0)
            slopes = []
            for k, (table, at) in enumerate(zip(net.filters, where)):
                slope = np.zeros_like(table)
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(len(table)):
                    byte = np.take_along_axis(x, at + i, axis=1)
                    np.add.at(slope[i], (byte, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes += [back.sum(0), np.maximum(responses, 0).T @ error, error.sum(0)]
            step += 1
            for v, s, m, q in zip(values, slopes, first, second):
                m += 0.1 * (s - m)
                q += 0.001 * (s * s - q)
                v -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.999**step)) + 1e-8)
                      ).astype(v.dtype)
    return net


def fit_language_network(labelled: DataFrame, max_texts: int = 3000) -> ByteNetwork:
    """Trains on columns `text` and `lang` of at most `max_texts` rows, spread over the table by a
    hash of the text. Each gives up to three windows, taken from its start, middle and end.
    Rows without a language or text teach nothing."""
    sample = (labelled.where("lang is not null and text is not null and text != ''")
              .select("lang", "text", F.xxhash64("text").alias("spread")))
    piece = F.explode(F.array(*[
        F.expr(f"substring(text, 1 + cast((length(text) - least(length(text), {WINDOW})) * {part} as int), {WINDOW})")
        for part in (0, 0.5, 1)])).alias("text")
    rows = (sample.select("lang", "spread", piece).distinct()
            .orderBy("spread", "text").limit(3 * max_texts).toArrow())
    if not rows.num_rows:
        return train_network(np.zeros((0, WINDOW), np.intp), [])
    texts = [x.encode()[:WINDOW] for x in rows["text"].to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
    windows, _ = byte_windows(np.frombuffer(b"".join(texts), np.uint8), offsets)
    return train_network(windows, rows["lang"].to_pylist())


PREDICTION = "lang_pred string, score double"


def language_predictor(network: ByteNetwork) -> Callable[[np.ndarray, np.ndarray, pa.RecordBatch], list]:
    """Predicts `lang_pred` and `score` (0 to 1) of a block of texts.

    Every byte of a text is in one window; the windows' log probabilities are averaged. A text
    that is null or has no letter is `und` with score 0, as is every text if the network has
    learned no language.
    """
    names = np.array([*network.languages, UNDETERMINED], object)

    def predict(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
        letters = np.array([bool(x and _LETTER.search(x)) for x in rows.column("text").to_pylist()])
        if not network.languages:
            letters[:] = False
        if not letters.any():
            return [pa.array([UNDETERMINED] * rows.num_rows, pa.string()), np.zeros(rows.num_rows)]
        total = np.zeros((rows.num_rows, len(network.languages)))
        windows, owner = byte_windows(data, offsets)
        responses = network.strongest()
        for at in range(0, len(windows), 64):
            part = network.probabilities(responses(windows[at:at + 64]))
            np.add.at(total, owner[at:at + 64], np.log(part + 1e-9))
        mean = np.exp(total / np.bincount(owner, minlength=rows.num_rows)[:, None])
        mean /= mean.sum(axis=1, keepdims=True)
        best = np.where(letters, mean.argmax(axis=1), len(network.languages))
        return [pa.array(names[best], pa.string()), np.where(letters, mean.max(axis=1), 0.0)]

    return predict


def predict_language(docs: DataFrame, network: ByteNetwork, keep: list[str]) -> DataFrame:
    """Adds `lang_pred` and `score`, as `language_predictor` tells them, to the columns in `keep`."""
    return map_texts(docs, keep, PREDICTION, language_predictor(network))


def least_score(labelled: DataFrame, network: ByteNetwork) -> float:
    """The score from which on a text counts as written in one of the network's languages: two thirds of
    what 99 of 100 texts reach whose language (`lang`) the network tells rightly. The distance keeps short
    and unusual texts in. All such texts count, copies once; it is 0 if there are none.

    Only hashes and scores are compared over the whole table, and only counts of scores, in steps of 0.0001, are
    collected. Texts told wrongly count under no step: a filter on what the network tells would have it read each
    text twice, in a Python worker of its own.
    """
    told = text_values(PREDICTION, language_predictor(network))("text")
    step = F.when(F.col("lang") == told["lang_pred"], F.floor(told["score"] * 10_000))
    known = labelled.where("lang is not null and text != ''").select("lang", F.xxhash64("text").alias("text"), step.alias("step"))
    steps = known.distinct().groupBy("step").count().orderBy("step").toArrow().drop_null()
    if not steps.num_rows:
        return 0.0
    below = np.cumsum(steps["count"].to_numpy())
    return float(steps["step"].to_numpy()[np.searchsorted(below, below[-1] / 100, "right")]) / 10_000 * 2 / 3


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds of them that are not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.expr("crc32(cast(doc_id as string)) % 3 = 1"))
    network = fit_language_network(docs.where("not held_out"))
    return predict_language(docs, network, ["doc_id", "held_out"])
