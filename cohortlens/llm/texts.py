"""Texts as byte arrays inside Arrow tasks: batches, words, 64-bit keys.

The operators of this package read texts as UTF-8 bytes straight from Arrow buffers and work on
a few megabytes at a time, so a task's memory does not grow with its share of the table.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 2 << 20

SOLID = np.ones(256, bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C17
_CODES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column, end to end, and the offset of each text."""
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with at most `max_bytes` of text (or one longer text) each."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield (batch.slice(at, to - at), data[offsets[at]:offsets[to]],
                   offsets[at:to + 1] - offsets[at])
            at = to


def map_texts(docs: DataFrame, keep: Sequence[str], outputs: str,
              fn: Callable[[np.ndarray, np.ndarray, pa.RecordBatch], list], inputs: Sequence[str] = ()) -> DataFrame:
    """Adds columns computed from whole texts, without a shuffle.

    `fn` gets the bytes of a block of texts, their offsets and the rows, and returns one array
    for each column of the schema text `outputs`. The columns in `keep` are carried along and those in
    `inputs` only read; an output takes the place of a carried column of its name.
    """
    added = T._parse_datatype_string(outputs).fields
    carried = [c for c in keep if c not in {f.name for f in added}]
    schema = T.StructType([docs.schema[c] for c in carried] + added)

    def run(batches):
        for rows, data, offsets in text_blocks(batches):
            columns = [rows.column(c) for c in carried]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(x) for x in fn(data, offsets, rows)], names=schema.names)

    read = list(dict.fromkeys([*carried, *inputs, "text"]))
    return docs.select(*read).mapInArrow(run, schema)


def text_values(outputs: str, fn: Callable[[np.ndarray, np.ndarray, pa.RecordBatch], list]
                ) -> Callable[[str], Column]:
    """A function of a column of texts that returns a struct of `outputs`, computed by `fn` as in `map_texts`.

    Only the texts go to Python and only the struct comes back, so rows with long texts stay where they are.
    """
    fields = T._parse_datatype_string(outputs)

    def values(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], names=["text"])
            yield pa.concat_arrays([
                pa.StructArray.from_arrays([pa.array(x) for x in fn(data, offsets, rows)], names=fields.names)
                for rows, data, offsets in text_blocks([batch])])

    return F.arrow_udf(values, fields)


def sample_texts(rows: DataFrame, most: int) -> DataFrame:
    """At most `most` distinct rows, chosen by a hash of their `text`. Copies count once. Only hashes are
    compared over the whole table."""
    spread = F.xxhash64("text")
    others = [c for c in rows.columns if c != "text"]
    last = (rows.select(spread.alias("spread"), *others).distinct().orderBy("spread").limit(most)
            .agg(F.max("spread")).first()[0])
    near = rows.where(spread <= last) if last is not None else rows.limit(0)
    return near.distinct().orderBy(spread, "text", *others).limit(most)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spreads 64-bit keys evenly over their range (the finaliser of splitmix64)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers[0].size < size:
        size = max(size, BLOCK_BYTES + 1)
        for i, step in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            table = np.full(size, step, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; `slice_keys` takes the key of any slice from it."""
    total = np.zeros(data.size + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_tables(data.size + 1)[0][:data.size], out=total[1:])
    return total


def slice_keys(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit keys of the byte slices `[start, end)`, equal for equal bytes."""
    return mix((total[end] - total[start]) * _power_tables(total.size)[1][start])


def word_keys(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of every text, in order, and the number of words before each text.

    Words are runs of bytes other than space, tab, LF, VT, FF and CR, with A-Z lower-cased unless `lower` is off.
    """
    solid = SOLID[data]
    edge = np.zeros(data.size + 1, bool)
    edge[offsets] = True
    first, last = solid.copy(), solid.copy()
    if data.size > 1:
        first[1:] &= ~solid[:-1] | edge[1:-1]
        last[:-1] &= ~solid[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return slice_keys(prefix_hash(LOWER[data] if lower else data), start, end), np.searchsorted(start, offsets)


DEALT = "bucket long, entries binary"


def dealt(entries: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Structured entries dealt out by their field `key`: one packed row for each bucket, which shuffles
    at a fraction of the cost of a row for each entry."""
    bucket = (entries["key"] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, start = np.unique(bucket[order], return_index=True)
    packed = [part.tobytes() for part in np.split(entries[order], start[1:])] if len(used) else []
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(packed, pa.binary())],
                                      names=["bucket", "entries"])
