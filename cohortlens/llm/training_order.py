"""Token sequences written in the order in which training reads them.

A keyed Feistel network permutes the sequence numbers: each sequence gets one slot of a global random
order, computed from its number and the key alone. Sequences are then range-partitioned by slot and
laid end to end in shards of one size, so slot `s` lies in shard `s // per_shard` at byte
`s % per_shard * stride`. A reader goes through the shards in turn and resumes at any slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.texts import mix, text_blocks
from cohortlens.llm.word_bpe import load_word_tokenizer, vocabulary_path
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

ROUNDS = 6


def feistel_slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A permutation of 0 .. `count` - 1 that depends on `key`.

    The network permutes the next larger power of four; a result beyond `count` is permuted again
    until it falls inside (cycle-walking), which keeps the whole a permutation.
    """
    half = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               ^ np.uint64(key % 2**64))
    slots = numbers.astype(np.uint64)
    walking = np.arange(slots.size)
    while walking.size:
        left, right = slots[walking] >> half, slots[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & mask)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= count]
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, vocabulary: str, length: int, end_id: int = 1) -> DataFrame:
    """The token streams of the rows each task reads, cut every `length` tokens.

    Columns: `task`, `number` (within the task) and `ids`, `length` little-endian unsigned 16-bit
    integers. Each document ends with `end_id`, which also fills the task's last sequence.
    """

    def run(batches):
        tokenizer, task = load_word_tokenizer(vocabulary), TaskContext.get().partitionId()
        rest, number = np.zeros(0, np.uint16), 0
        end = np.array([end_id], np.uint16)

        def rows(stream):
            parts = stream.reshape(-1, length)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(parts), task)),
                 pa.array(np.arange(number, number + len(parts))),
                 pa.array([p.astype("<u2").tobytes() for p in parts], pa.binary())],
                names=["task", "number", "ids"])

        for block, _, _ in text_blocks(batches):
            texts = [x or "" for x in block.column("text").to_pylist()]
            stream = [rest]
            for ids in tokenizer.encode_all(texts):
                stream += [ids, end]
            stream = np.concatenate(stream)
            full = len(stream) // length * length
            if full:
                yield rows(stream[:full])
            number += full // length
            rest = stream[full:]
        if len(rest):
            yield rows(np.append(rest, np.full(length - len(rest), end_id, np.uint16)))

    return docs.select("text").mapInArrow(run, "task long, number long, ids binary")


def in_training_order(sequences: DataFrame, length: int, key: int, per_shard: int = 256,
                      shards_at_once: int = 64) -> DataFrame:
    """Shards of `per_shard` sequences in the order that `key` gives; the last may hold fewer.

    `sequences` must be a written table, as its rows are counted first and then read. Returns
    `shard`, `first_slot`, `sequences`, `stride` (bytes of a sequence) and `data`. Each task writes a range of
    about `shards_at_once` shards.
    """
    counts = sequences.groupBy("task").count().orderBy("task").collect()
    ends = np.cumsum([row["count"] for row in counts], dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    first = {row["task"]: int(end - row["count"]) for row, end in zip(counts, ends)}
    stride = 2 * length
    shards = max(1, -(-total // per_shard))
    ranges = -(-shards // shards_at_once)

    def place(batches):
        for batch in batches:
            tasks = np.asarray(batch.column("task"))
            offsets = np.array([first[t] for t in tasks.tolist()], np.int64)
            slots = feistel_slots(offsets + np.asarray(batch.column("number")), total, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots // per_shard), pa.array(slots), batch.column("ids")],
                names=["shard", "slot", "ids"])

    def join_up(batches):
        shard, start, parts = None, 0, []

        def row():
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "first_slot": start, "sequences": len(parts), "stride": stride,
                  "data": b"".join(parts)}], schema=layout)

        for batch in batches:
            for at, slot, ids in zip(*(batch.column(c).to_pylist() for c in ("shard", "slot", "ids"))):
                if at != shard:
                    if parts:
                        yield row()
                    shard, start, parts = at, slot, []
                parts.append(ids)
        if parts:
            yield row()

    layout = pa.schema([("shard", pa.int64()), ("first_slot", pa.int64()), ("sequences", pa.int64()),
                        ("stride", pa.int64()), ("data", pa.binary())])
    return (sequences.mapInArrow(place, "shard long, slot long, ids binary")
            .repartitionById(ranges, F.expr(f"cast(shard * {ranges} div {shards} as int)")).sortWithinPartitions("slot")
            .mapInArrow(join_up, "shard long, first_slot long, sequences long, stride long, data binary"))


def sequences_from(shards: DataFrame, slot: int, per_shard: int = 256) -> DataFrame:
    """The sequences from `slot` on, with their slots, to resume reading a written table of shards.
    Earlier shards are skipped by the scan's filter."""
    piece = F.expr("substring(data, cast(at * stride + 1 as int), cast(stride as int))")
    return (shards.where(F.col("shard") >= slot // per_shard)
            .withColumn("at", F.explode(F.expr("sequence(0, sequences - 1)")))
            .select((F.col("first_slot") + F.col("at")).alias("slot"), piece.alias("ids"))
            .where(F.col("slot") >= slot).orderBy("slot"))


def documents_in_training_order(spark: SparkSession, data_dir: str,
                                tokenizer_dir: str | None = None, length: int = 2048,
                                key: int = 20240611) -> DataFrame:
    """Shards of all documents' tokens in training order."""
    docs = read_table(spark, data_dir, "documents")
    sequences = materialize(token_sequences(docs, vocabulary_path(tokenizer_dir), length), "sequences")
    return in_training_order(sequences, length, key)
