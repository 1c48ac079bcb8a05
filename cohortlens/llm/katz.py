"""Katz backoff language model: trained on part of a corpus, scoring all of it.

The model has Good-Turing discounted counts of words and word pairs, and for each context the backoff
weight that makes its probabilities sum to one. Its tables are partitioned by key and never gathered in
one place: the corpus is cut into blocks, each block asks the partitions for the entries that its own
texts need, each entry once, and every token is then scored from the answers, backing off from the pair
to the word to the unknown word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import bucketed
from cohortlens.llm.texts import mix, text_blocks, word_keys
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

BLOCK_TOKENS = 500_000
PAIR_BITS = 56
DISCOUNTED = 5
START, END = np.uint64(2**64 - 1), np.uint64(2**64 - 2)
DOC = np.dtype([("doc_id", "<i8"), ("tokens", "<i8"), ("train", "<i8")])


def pack(values: np.ndarray) -> bytes:
    """An array compressed by byte planes, so that small numbers take little room."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: bytes, kind: np.dtype | type) -> np.ndarray:
    kind = np.dtype(kind)
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).reshape(-1).view(kind)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the gaps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing factor for counts 0 .. 5 (more often seen entries keep their counts).

    Where the counts of counts are too thin for a factor between 0 and 1, half a count is taken off.
    """
    n, k = counts_of_counts.astype(float), DISCOUNTED
    factor = np.ones(k + 1)
    for r in range(1, k + 1):
        common = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
        value = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common != 1 else 0.0
        factor[r] = value if 0 < value < 1 else (r - 0.5) / r
    return factor


def discounted(counts: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return np.where(counts <= DISCOUNTED, factor[np.minimum(counts, DISCOUNTED)], 1.0) * counts


class Block:
    """The words of some texts as places in a sorted vocabulary, with the distinct pairs in them."""

    def __init__(self, docs: bytes, vocabulary: bytes, sequence: bytes):
        self.docs, self.words = unpack(docs, DOC), unpack_keys(vocabulary)
        self.sequence = unpack(sequence, np.uint32).astype(np.int64)
        self.owner = np.repeat(np.arange(len(self.docs)), self.docs["tokens"])
        self.learned = self.docs["train"][self.owner] == 1

    def find_pairs(self) -> None:
        """Sets each distinct pair's `context`, `word` and `keys` (sorted), and the pair of each token."""
        size = len(self.words)
        context = np.concatenate([[size - 1], self.sequence[:-1]])  # the last word is the text's start
        context[np.cumsum(self.docs["tokens"])[:-1]] = size - 1
        codes, pair = np.unique(context * size + self.sequence, return_inverse=True)
        context, word = codes // size, codes % size
        keys = mix(self.words[context] * np.uint64(0x9E3779B97F4A7C15) + self.words[word])
        keys >>= np.uint64(64 - PAIR_BITS)
        order = np.argsort(keys, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.keys, self.context, self.word, self.pair = keys[order], context[order], word[order], place[pair]


def corpus_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of about half a million tokens from `doc_id`, `text` and `train`, as a table bucketed by block,
    so that later joins with answers leave it where it is."""

    def run(batches):
        task, number = TaskContext.get().partitionId(), 0
        words, info, size = [], [], 0

        def row():
            words.append(np.array([START], np.uint64))
            vocabulary, sequence = np.unique(np.concatenate(words), return_inverse=True)
            return pa.RecordBatch.from_pylist(
                [{"block": task << 24 | number, "docs": pack(np.concatenate(info)),
                  "vocabulary": pack_keys(vocabulary), "sequence": pack(sequence[:-1].astype(np.uint32))}])

        for rows, data, offsets in text_blocks(batches):
            keys, ends = word_keys(data, offsets)
            keys = np.minimum(keys, END - np.uint64(1))
            own = np.zeros(rows.num_rows, DOC)
            own["doc_id"], own["train"] = rows.column("doc_id"), rows.column("train")
            own["tokens"] = np.diff(ends) + 1
            words.append(np.insert(keys, ends[1:], END))
            info.append(own)
            size += len(words[-1])
            if size >= BLOCK_TOKENS:
                yield row()
                words, info, size, number = [], [], 0, number + 1
        if info:
            yield row()

    return bucketed(docs.select("doc_id", "text", F.col("train").cast("long").alias("train")).mapInArrow(
        run, "block long, docs binary, vocabulary binary, sequence binary"), "corpus_blocks", "block")


def ask(blocks: DataFrame, question: Callable[[dict], tuple[np.ndarray, list[np.ndarray]]],
        answer: Callable[[np.ndarray, np.ndarray, list[np.ndarray]], tuple[list[np.ndarray], np.ndarray]],
        fields: list[type], bits: int = 64) -> DataFrame:
    """Lets every block look up sorted keys in tables partitioned by key.

    `question` gives a block's keys (of `bits` bits) and values to add up (one array for each of `fields`). In each
    partition `answer` gets the distinct keys, each request's place among them and the values, and
    returns the reply to each request and statistics. Returns `block`, `bucket`, `reply`, `statistics`.
    """
    buckets = 2 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = np.arange(1, buckets).astype(np.uint64) * np.uint64(2**bits // buckets)

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys, values = question(row)
                bounds = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(buckets, row["block"])), pa.array(np.arange(buckets)),
                     pa.array([pack_keys(keys[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()),
                     pa.array([[pack(v[a:b]) for v in values] for a, b in zip(bounds, bounds[1:])],
                              pa.list_(pa.binary()))],
                    names=["block", "bucket", "keys", "adds"])

    def look_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        keys = [unpack_keys(x) for x in rows["keys"]]
        values = [np.concatenate([unpack(x[i], kind) for x in rows["adds"]]) for i, kind in enumerate(fields)]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        reply, statistics = answer(distinct, place, values)
        parts = np.split(reply, np.cumsum([len(k) for k in keys])[:-1])
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "reply": [pack(p) for p in parts],
                             "statistics": [statistics.tolist()] + [None] * (len(rows) - 1)})

    return materialize(
        blocks.mapInArrow(send, "block long, bucket long, keys binary, adds array<binary>").groupBy("bucket")
        .applyInPandas(look_up, "block long, bucket long, reply binary, statistics array<long>"), "answers")


def total_statistics(answers: DataFrame) -> np.ndarray:
    """Sum of the partitions' statistics (a few numbers each)."""
    each = answers.where("statistics is not null").select(F.posexplode("statistics").alias("i", "n"))
    return np.array([row["n"] for row in each.groupBy("i").agg(F.sum("n").alias("n")).orderBy("i").collect()]
                    or [0] * (DISCOUNTED + 4), np.int64)


def with_answers(blocks: DataFrame, **answers: DataFrame) -> DataFrame:
    """Blocks joined with the replies to each question."""
    for name, table in answers.items():
        own = table.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "reply"))).alias(name))
        blocks = blocks.hint("merge").join(own, "block")
    return blocks


def replies(row: dict, name: str, kind: type) -> np.ndarray:
    return np.concatenate([unpack(x["reply"], kind) for x in row[name]])


def _block(row: dict) -> Block:
    return Block(row["docs"], row["vocabulary"], row["sequence"])


def _ask_words(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
    block = _block(row)
    counts = np.bincount(block.sequence[block.learned], minlength=len(block.words))
    counts[-1] = block.docs["train"].sum()
    return block.words, [counts]


def _ask_pairs(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
    block = _block(row)
    block.find_pairs()
    return block.keys, [np.bincount(block.pair[block.learned], minlength=len(block.keys))]


def _answer_counts(keys: np.ndarray, place: np.ndarray, values: list[np.ndarray]
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Twice the total count of each key, plus one for the request that is the key's first."""
    totals = np.bincount(place, weights=values[0], minlength=len(keys)).astype(np.int64)
    first = np.zeros(len(place), np.int64)
    first[np.unique(place, return_index=True)[1]] = 1
    seen = totals[keys != START]
    few = np.bincount(seen[seen <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)
    return 2 * totals[place] + first, np.array([seen.sum(), (seen > 0).sum(), *few])


def _answer_sums(keys: np.ndarray, place: np.ndarray, values: list[np.ndarray]
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Backoff weight of each context from the mass left over and the seen words' lower probability."""
    left, lower, count = (np.bincount(place, weights=v, minlength=len(keys)) for v in values)
    weight = (left + 1) / (count + 1) / np.maximum(1 - lower, 1e-12)
    return weight[place], np.zeros(1, np.int64)


def katz_scores(docs: DataFrame) -> DataFrame:
    """Scores every text of `docs` (`doc_id`, `text`, `train`) by a model of those marked `train`.

    A text's tokens are its words and one end, which a null or empty text has alone. Returns `doc_id`,
    `train`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
    probability under add-one word frequencies) and `score` (log10 probability under the model).
    One count is always left over for unseen words, so every text has a probability; without training
    texts each token is the unknown word, with probability one. Rows without an id are left out.
    """
    docs = docs.where("doc_id is not null")
    blocks = corpus_blocks(docs)
    words = ask(blocks, _ask_words, _answer_counts, [np.int64])
    pairs = ask(blocks, _ask_pairs, _answer_counts, [np.int64], bits=PAIR_BITS)
    total, distinct, *few = total_statistics(words).tolist()
    word_factor = discounts(np.array(few))
    pair_factor = discounts(total_statistics(pairs)[2:])
    left = 1 + sum(r * n * (1 - f) for r, (n, f) in enumerate(zip(few[:-1], word_factor)))

    def word_probability(counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, word_factor), left) / (total + 1)

    def ask_weights(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        block = _block(row)
        block.find_pairs()
        reply, word_reply = replies(row, "pairs", np.int64), replies(row, "words", np.int64)
        own = np.flatnonzero((reply % 2 == 1) & (reply > 1))  # each pair counts once in the corpus
        count, context = reply[own] // 2, block.context[own]
        lower = word_probability(word_reply // 2)[block.word[own]]
        size = len(block.words)
        return block.words, [
            np.bincount(context, weights=count - discounted(count, pair_factor), minlength=size),
            np.bincount(context, weights=lower, minlength=size),
            np.where(word_reply % 2 == 1, word_reply // 2, 0).astype(float)]

    both = with_answers(blocks, words=words, pairs=pairs)
    weights = ask(both, ask_weights, _answer_sums, [np.float64] * 3)

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = _block(row)
                block.find_pairs()
                counts = replies(row, "words", np.int64) // 2
                seen = replies(row, "pairs", np.int64) // 2
                weight = replies(row, "weights", np.float64)
                probability = np.where(
                    seen > 0, discounted(seen, pair_factor) / (counts[block.context] + 1),
                    weight[block.context] * word_probability(counts)[block.word])
                size = len(block.docs)
                count = counts[block.sequence]
                base = np.log10((count + 1) / (total + distinct + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (
                        block.docs["doc_id"], block.docs["train"] == 1, block.docs["tokens"],
                        np.bincount(block.owner[count > 0], minlength=size), np.full(size, total),
                        np.bincount(block.owner, weights=base, minlength=size),
                        np.bincount(block.owner, weights=np.log10(probability)[block.pair], minlength=size))],
                    names=["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return with_answers(blocks, words=words, pairs=pairs, weights=weights).mapInArrow(
        score, "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from the six sevenths that are not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "train", F.expr("crc32(cast(doc_id as string)) % 7 != 2"))
    return katz_scores(docs).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")
