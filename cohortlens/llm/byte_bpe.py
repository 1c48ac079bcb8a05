"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by the vocabulary's split pattern. In each piece the adjacent pair with the
lowest rank, the leftmost of several, is merged until no pair is in the vocabulary. The ranks of a
piece's pairs are the leaves of a segment tree over its byte positions; each node holds the leftmost
minimum below it, so a merge reads the root and updates the leaves of the live neighbours, in
logarithmic time. Each process remembers the pieces it has encoded.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.texts import map_texts
from cohortlens.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = 2**62


class ByteBPE:
    """Encoder and decoder for a file of ranks (lines of a base64 token and its rank).

    Encoded pieces and words are remembered; either memory is emptied when it holds `remembered` entries.
    """

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN, remembered: int = 700_000):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank)
                          for token, rank in (line.split() for line in lines if line.strip())}
        self.split = regex.compile(pattern).findall
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.tokens = {rank: token for token, rank in self.ranks.items()}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        rank_of, count = self.ranks.get, len(piece)
        size = 1 << max(count - 1, 0).bit_length()
        # A node holds rank * size + position, so the smaller value is the leftmost minimum.
        tree = [_NONE] * (2 * size)
        for i in range(count - 1):
            rank = rank_of(piece[i:i + 2])
            if rank is not None:
                tree[size + i] = rank * size + i
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after = list(range(1, count + 2))
        before = list(range(-1, count))

        def update(at: int, rank: int | None) -> None:
            node = size + at
            value = tree[node] = _NONE if rank is None else rank * size + at
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

        while size > 1 and tree[1] < _NONE:
            left = tree[1] & (size - 1)
            gone = after[left]
            end = after[gone]
            after[left] = end
            update(gone, None)
            if end < count:
                before[end] = left
                update(left, rank_of(piece[left:after[end]]))
            else:
                update(left, None)
            if left:
                start = before[left]
                update(start, rank_of(piece[start:end]))
        ids, at = [], 0
        while at < count:
            ids.append(self.ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers.

        A single space between two other characters always begins a piece. So the text is cut there,
        and each word is looked up with its space. A text with other white space beside a
        space goes through the split pattern as a whole.
        """
        first, *words = text.split(" ")
        known = self.words
        new = [word for word in set(words) if word not in known]
        if len(known) + len(new) > self.remembered:
            known.clear()
            new = set(words)
        for word in new:
            if not word or word[0].isspace() or word[-1].isspace():
                return np.frombuffer(self._encode_pieces(text), "<u4")
            known[word] = self._encode_pieces(" " + word)
        if first and first[-1].isspace():
            return np.frombuffer(self._encode_pieces(text), "<u4")
        return np.frombuffer(self._encode_pieces(first) + b"".join(map(known.__getitem__, words)), "<u4")

    def _encode_pieces(self, text: str) -> bytes:
        known, found = self.known, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                data = piece.encode()
                rank = self.ranks.get(data)
                ids = array("I", self.merge(data) if rank is None else [rank]).tobytes()
                if len(known) >= self.remembered:
                    known.clear()
                known[piece] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load_byte_bpe(path: str, pattern: str = SPLIT_PATTERN) -> ByteBPE:
    """The vocabulary at `path`, read once in each Python process."""
    return ByteBPE(path, pattern)


def encode_texts(docs: DataFrame, ranks_path: str, keep: list[str]) -> DataFrame:
    """Adds the token ids of each whole text (`ids`, an array of int) to the columns in `keep`.
    A null or empty text has no ids. `ranks_path` must be readable on every worker."""

    def encode(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
        vocabulary = load_byte_bpe(ranks_path)
        found = [vocabulary.encode(x or "") for x in rows.column("text").to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        flat = np.concatenate(found).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]

    return map_texts(docs, keep, "ids array<int>", encode)


def round_trip_digests(docs: DataFrame, ranks_path: str, keep: list[str]) -> DataFrame:
    """Encodes each whole text, decodes the ids again, and adds the digests of both: `n_tokens`,
    `ids_sha256` (of the ids as little-endian unsigned 32-bit integers) and `decoded_sha256`."""

    def digest(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
        vocabulary = load_byte_bpe(ranks_path)
        texts = [x or "" for x in rows.column("text").to_pylist()]
        found = [vocabulary.encode(x) for x in texts]
        return [np.array([len(ids) for ids in found], np.int64),
                pa.array([hashlib.sha256(ids.tobytes()).hexdigest() for ids in found], pa.string()),
                pa.array([hashlib.sha256(vocabulary.decode(ids)).hexdigest() for ids in found],
                         pa.string())]

    return map_texts(docs, keep, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def document_byte_tokens(spark: SparkSession, data_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and round-trip digests of every document in the multilingual vocabulary of the
    folder `tokenizer_dir` (by default the one that TOKENIZER_DIR names)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip_digests(read_table(spark, data_dir, "documents"), path, ["doc_id"])
