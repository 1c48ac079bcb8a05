"""Removal of passages of many words that occur earlier in the corpus, found by phrase automata.

The documents are cut into blocks. Phrases of half a passage's length, picked by their hash so that equal passages
pick the same one, are counted over the corpus, and only passages around a recurring phrase are looked up: the answer
tells a block which of them an earlier document holds. From these confirmed passages each block
compiles its own Aho-Corasick automaton, a shard of bounded size, and streams its documents through it
to locate every occurrence. However often a passage occurs, it travels once per block.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.katz import ask, replies, with_answers
from cohortlens.llm.repeats import sliding
from cohortlens.llm.texts import mix, text_blocks, word_keys
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

LETTERS = 128  # characters for each digit of a phrase's number in an automaton
LAST_ID = 2**63 - 1  # a document without an id comes after all others


class Block:
    """Some documents as words, with the phrases and passages that start at each word."""

    def __init__(self, row: dict, length: int):
        self.half = length // 2
        self.ids = row["ids"]
        self.text = zstandard.ZstdDecompressor().decompress(row["text"], max_output_size=sum(row["sizes"]) or 1)
        self.offsets = np.cumsum([0, *row["sizes"]])
        words, self.ends = word_keys(np.frombuffer(self.text, np.uint8), self.offsets, lower=False)
        count = max(len(words) - self.half + 1, 0)
        phrases = np.zeros(count, np.uint64)
        for i in range(self.half):
            phrases = phrases * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
        self.phrases = mix(phrases)
        self.owner = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))
        self.order = np.array([LAST_ID if i is None else i for i in self.ids], np.int64)
        count = max(len(words) - length + 1, 0)
        self.fits = np.arange(count) + length <= self.ends[self.owner[:count] + 1]
        #: The smallest phrase in each passage, 0 for those that would run into the next document.
        self.least = np.where(self.fits, sliding(self.phrases, self.half + 1, np.minimum), 0) if count else (
            np.zeros(0, np.uint64))

    def picked(self) -> tuple[np.ndarray, np.ndarray]:
        """The phrases that are the smallest of some passage, and how often each stands in the block."""
        if not len(self.least):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        pad = np.zeros(self.half, np.uint64)
        best = sliding(np.concatenate([pad, self.least, pad]), self.half + 1, np.maximum)
        return np.unique(self.phrases[(best == self.phrases) & (best > 0)], return_counts=True)

    def candidates(self, recurring: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct passages around recurring phrases: key, one place, the lowest document id and the number of
        occurrences in the block."""
        known = self.picked()[0][recurring == 1]
        at = np.flatnonzero(np.isin(self.least, known) & self.fits)
        keys = mix(self.phrases[at] * np.uint64(0x9E3779B97F4A7C15) + self.phrases[at + self.half])
        order = np.lexsort((self.order[self.owner[at]], keys))
        keys, at = keys[order], at[order]
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        return keys, at[first], self.order[self.owner[at[first]]], counts

    def occurrences(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence in the block of the passages that start at `places`: which one, and its first word.

        A phrase is written as a few characters, so a passage is two phrases in a row of every half-length-th word.
        """
        known = np.unique(self.phrases[np.concatenate([places, places + self.half])])
        number = np.searchsorted(known, self.phrases)
        number[known[np.minimum(number, len(known) - 1)] != self.phrases] = len(known)
        digits = 1
        while LETTERS**digits <= len(known):
            digits += 1
        codes = np.stack([number // LETTERS**i % LETTERS + i * LETTERS for i in range(digits)], 1).astype("<u4")

        def written(chosen: np.ndarray) -> str:
            return chosen.tobytes().decode("utf-32-le")

        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, place in enumerate(places.tolist()):
            automaton.add_word(written(codes[[place, place + self.half]]), i)
        automaton.make_automaton()
        found = []
        for start, end in zip(self.ends.tolist(), self.ends[1:].tolist()):
            for first in range(start, min(start + self.half, end - 2 * self.half + 1)):
                line = written(codes[first:end - self.half + 1:self.half])
                found += [(i, first + (at // digits - 1) * self.half) for at, i in automaton.iter(line)]
        table = np.array(found, np.int64).reshape(-1, 2)
        return table[:, 0], table[:, 1]


def document_blocks(docs: DataFrame) -> DataFrame:
    """The documents in blocks of about two megabytes of text, or one longer text, as a written table."""

    def run(batches):
        task, number = TaskContext.get().partitionId(), 0
        for rows, data, offsets in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([task << 32 | number]), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.diff(offsets).tolist()], pa.list_(pa.int64())),
                 pa.array([zstandard.ZstdCompressor(level=1).compress(data.tobytes())])],
                names=["block", "ids", "sizes", "text"])
            number += 1

    return materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "block long, ids array<long>, sizes array<long>, text binary"), "passage_blocks")


def _recurring(keys: np.ndarray, place: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(place, weights=values[0], minlength=len(keys))
    return (counts > 1).astype(np.uint8)[place], np.zeros(1, np.int64)


def _held_earlier(keys: np.ndarray, place: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """1 for each request whose passage another block holds in a document with a lower id."""
    order = np.lexsort((values[0], place))
    reply = np.ones(len(place), np.uint8)
    reply[order[np.unique(place[order], return_index=True)[1]]] = 0
    return reply, np.zeros(1, np.int64)


def without_earlier_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Every document without the passages of `length` words (an even number) that also start earlier.

    Earlier means in a document with a lower `doc_id`, or before in the same one; passages are judged on the
    given texts. Returns `doc_id`, `n_words`, `removed` (spans of word numbers, end exclusive) and `kept`, the
    words left, joined by single spaces. Words are runs of anything but white space in ASCII. A null text has no words; a text of any
    length is taken whole. Of rows that repeat an id one counts as the earlier, and rows without an id as the last. Other
    columns are not read.
    """
    if length < 2 or length % 2:
        raise ValueError("a passage has an even number of words")
    blocks = document_blocks(docs)

    def ask_phrases(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, counts = Block(row, length).picked()
        return keys, [counts.astype(np.int64)]

    def ask_passages(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, _, lowest, _ = Block(row, length).candidates(replies(row, "phrases", np.uint8))
        return keys, [lowest]

    phrases = ask(blocks, ask_phrases, _recurring, [np.int64])
    passages = ask(with_answers(blocks, phrases=phrases), ask_passages, _held_earlier, [np.int64])

    def locate(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, length)
                _, places, _, counts = block.candidates(replies(row, "phrases", np.uint8))
                earlier = replies(row, "passages", np.uint8) == 1
                wanted = earlier | (counts > 1)
                change = np.zeros(block.ends[-1] + 1, np.int64)
                if wanted.any():
                    which, start = block.occurrences(places[wanted])
                    order = np.lexsort((start, block.order[block.owner[start]], which))
                    which, start = which[order], start[order]
                    goes = earlier[wanted][which]
                    goes[1:] |= which[1:] == which[:-1]  # all but the first occurrence in the corpus
                    np.add.at(change, start[goes], 1)
                    np.add.at(change, start[goes] + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                yield pa.RecordBatch.from_arrays(_results(block, gone), names=["doc_id", "n_words", "removed", "kept"])

    return with_answers(blocks, phrases=phrases, passages=passages).mapInArrow(
        locate, "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept string")


def _results(block: Block, gone: np.ndarray) -> list[pa.Array]:
    spans, kept = [], []
    for start, end, a, b in zip(block.ends.tolist(), block.ends[1:].tolist(),
                                block.offsets.tolist(), block.offsets[1:].tolist()):
        words, out = block.text[a:b].split(), gone[start:end]
        edges = np.flatnonzero(np.diff(out.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        spans.append([{"start": s, "end": e} for s, e in edges.tolist()])
        if len(edges):
            words = [w for w, x in zip(words, out.tolist()) if not x]
        kept.append(b" ".join(words).decode("utf-8"))
    return [pa.array(block.ids, pa.int64()), pa.array(np.diff(block.ends)),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string())]


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of words in passages of 20 words that occur earlier, and the digest of the rest."""
    found = without_earlier_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)")
                        .alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
