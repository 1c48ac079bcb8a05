"""Packing documents' tokens into training sequences of one length.

Every document is cut into full windows and one rest. The rests are packed online by the
sum-of-squares rule: a level array counts the partly filled windows at each fill level, and a rest
goes where the sum of the squared counts afterwards is smallest, which keeps all levels in use and so
finds a fitting gap for most later rests. Each task packs the rows it reads; nothing is shuffled.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.texts import text_blocks
from cohortlens.llm.word_bpe import REMEMBERED, load_word_tokenizer, vocabulary_path
from cohortlens.sources.tables import read_table

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class SumOfSquares:
    """Places rests of 1 to `size` - 1 tokens into windows of `size` tokens."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(size)]
        self.windows = 0

    def new_window(self) -> int:
        self.windows += 1
        return self.windows - 1

    def place(self, length: int) -> tuple[int, int]:
        """The window that a rest goes to, and its offset there."""
        # Moving a window from level h to h + length changes the sum of squares by
        # 2 * (levels[h + length] - levels[h]) + 2; filling it up by 1 - 2 * levels[h].
        left = self.size - length
        change = 2 * (self.levels[length:] - self.levels[:left + 1]) + 2
        change[left] = 1 - 2 * self.levels[left]
        change[0] = 2 * self.levels[length] + 1
        change[1:][self.levels[1:left + 1] == 0] = np.iinfo(np.int64).max
        level = left - int(np.argmin(change[::-1]))
        if level:
            window = self.open[level].pop()
            self.levels[level] -= 1
        else:
            window = self.new_window()
        if level < left:
            self.open[level + length].append(window)
            self.levels[level + length] += 1
        return window, level


def pack(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1,
         remembered: int = REMEMBERED) -> DataFrame:
    """Cuts and packs all rows of `docs` (`doc_id`, `text`); one row per piece.

    A document's tokens are those of its text and then `end_id`; a null or empty text has that one
    alone. `start` is the piece's place in its document, `offset` its place in the sequence.
    Sequence ids are unique and name the task (upper bits) and the window (lower 32 bits).
    Rows without an id keep a null id. Each task remembers the tokens of at most `remembered` parts of words, about 160 MB for
    half a million; fewer take less memory and more time.
    """

    def run(batches):
        tokenizer = load_word_tokenizer(vocabulary, remembered)
        packer = SumOfSquares(length)
        base = TaskContext.get().partitionId() << 32
        for rows, _, _ in text_blocks(batches):
            out = []
            texts = [x or "" for x in rows.column("text").to_pylist()]
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), tokenizer.encode_all(texts)):
                ids = np.append(ids.astype("<u4"), np.uint32(end_id))
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    window, offset = ((packer.new_window(), 0) if len(piece) == length
                                      else packer.place(len(piece)))
                    out.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids),
                                base + window, offset))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in zip(*out)],
                names=[field.split()[0] for field in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), vocabulary_path(tokenizer_dir))
