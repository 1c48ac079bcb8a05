"""Removal of long byte strings that occur more than once in the corpus.

Every string of `length` bytes contains an anchor: a half as long string picked by its hash, the same
wherever the string occurs. Anchors meet by hash. Where occurrences of an anchor have equal
surroundings these are repeated as a whole; only where surroundings differ are the texts around the
anchor brought together, and a run-length compressed Burrows-Wheeler index tells how far they match.
The texts around an anchor with very many different surroundings stay apart: there the strings of
`length` bytes are counted by their hashes, each task sending every hash once for each block of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.katz import ask, replies, with_answers
from cohortlens.llm.texts import BLOCK_BYTES, DEALT, dealt, map_texts, prefix_hash, slice_keys, text_blocks
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

ANCHOR = np.dtype([("key", "<u8"), ("around", "<u8"), ("doc_id", "<i8"), ("at", "<i4"),
                   ("left", "<i4"), ("right", "<i4")])
SPAN = np.dtype([("start", "<i4"), ("end", "<i4")])
PIECE = np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("size", "<i8")])
GROUP_BYTES = 1 << 19  # of text around the anchors that are compared in one task
GROUPS = 1 << 24  # most groups of one bucket
CROWDED = -1  # stands for the bucket of places whose anchor has too many different surroundings


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """`best` (minimum or maximum) of each `width` values in a row, in log(width) passes."""
    done = 1
    while 2 * done <= width:
        values = best(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return best(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int) -> np.ndarray:
    """The anchors of each text of at least `length` bytes, with a hash of what lies around them."""
    size, width = length // 2, length - length // 2 + 1
    if data.size < length:
        return np.zeros(0, ANCHOR)
    total = prefix_hash(data)
    start = np.arange(data.size - size + 1)
    keys = slice_keys(total, start, start + size)
    least = sliding(keys, width, np.minimum)
    for end in offsets[1:].tolist():  # strings that would run into the next text
        least[max(end - length + 1, 0):end] = 0
    pad = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero((sliding(np.concatenate([pad, least, pad]), width, np.maximum) == keys)
                            & (keys > 0))
    owner = np.searchsorted(offsets, chosen, "right") - 1
    found = np.empty(len(chosen), ANCHOR)
    found["key"], found["doc_id"] = keys[chosen], doc_ids[owner]
    found["at"] = chosen - offsets[owner]
    found["left"] = np.minimum(found["at"], length - size)
    found["right"] = np.minimum(offsets[owner + 1] - chosen, length)
    around = slice_keys(total, chosen - found["left"], chosen + found["right"])
    found["around"] = around + found["left"].astype(np.uint64)
    return found


def merged(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The union of half-open spans, as sorted spans with gaps between them."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > reach[:-1]
    first = np.flatnonzero(new)
    spans = np.empty(len(first), SPAN)
    spans["start"] = start[first]
    spans["end"] = reach[np.append(first[1:], len(start)) - 1] if len(first) else []
    return spans


def longest_repeats(text: np.ndarray) -> np.ndarray:
    """For each place in `text`, the length of the longest string there that also starts elsewhere.

    The suffixes are sorted by prefix doubling. A match is measured only at the ends of runs of the
    Burrows-Wheeler transform; inside a run it is one byte shorter than at the place before, so the
    sampled values are carried on along the text.
    """
    count = len(text)
    ranks = [np.unique(text, return_inverse=True)[1].astype(np.int64)]
    while True:
        step = 1 << (len(ranks) - 1)
        after = np.zeros(count, np.int64)
        after[:-step] = ranks[-1][step:] + 1
        both = ranks[-1] * (count + 1) + after
        order = np.argsort(both, kind="stable")
        new = np.ones(count, bool)
        new[1:] = both[order[1:]] != both[order[:-1]]
        rank = np.empty(count, np.int64)
        rank[order] = np.cumsum(new) - 1
        if new.all() or step >= count:
            break
        ranks.append(rank)
    before = np.where(order > 0, text[order - 1], -1)
    ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0)) + 1
    one, two = order[ends - 1], order[ends]
    match, a, b = np.zeros(len(ends), np.int64), one.copy(), two.copy()
    for level in range(len(ranks) - 1, -1, -1):
        known = ranks[level]
        inside = np.flatnonzero((a < count) & (b < count))
        same = inside[known[a[inside]] == known[b[inside]]]
        for side in (a, b, match):
            side[same] += 1 << level
    longest = np.zeros(count, np.int64)
    places = np.arange(count)
    for side in (one, two):
        reach = np.zeros(count, np.int64)
        np.maximum.at(reach, side, match + side)
        longest = np.maximum(longest, np.maximum.accumulate(reach) - places)
    return np.minimum(longest, count - places)


def _meet(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Anchors of one bucket: spans that are repeated as a whole, and places to look at closely. Those of
    an anchor with more than `most` different surroundings are `CROWDED`."""
    found = np.frombuffer(b"".join(rows["entries"]), ANCHOR)
    found = found[np.lexsort((found["at"], found["doc_id"], found["around"], found["key"]))]
    new_key = np.ones(len(found), bool)
    new_key[1:] = found["key"][1:] != found["key"][:-1]
    new = new_key.copy()
    new[1:] |= found["around"][1:] != found["around"][:-1]
    kind = np.cumsum(new) - 1
    copies = np.bincount(kind)[kind]
    kinds = np.bincount(np.cumsum(new_key) - 1, weights=new)[np.cumsum(new_key) - 1]
    whole, close = copies > 1, new & (kinds > 1)
    few = close & (kinds <= most)
    # The places of one anchor stay together, and anchors fill up groups of bounded size.
    reach = np.cumsum(np.where(few, found["left"] + found["right"], 0))
    group = rows["bucket"].iloc[0] * GROUPS + reach[np.flatnonzero(new_key)[np.cumsum(new_key) - 1]] // GROUP_BYTES
    parts = []
    for chosen, bucket in ((whole, None), (few, group), (close & (kinds > most), CROWDED)):
        part = found[chosen]
        own = group[chosen] if bucket is group else [bucket] * len(part)
        parts.append(pd.DataFrame({
            "doc_id": part["doc_id"], "start": part["at"] - part["left"], "end": part["at"] + part["right"],
            "bucket": pd.array(own, "Int64")}))
    return pd.concat(parts)


def _compare(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated spans among the pieces of text of one bucket; no byte of a document is in two pieces."""
    pieces = [np.frombuffer(x, np.uint8) for x in rows["piece"]]
    lengths = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(lengths)
    text = np.full(ends[-1], 256, np.int64)  # 256 parts the pieces
    for piece, end in zip(pieces, ends):
        text[end - 1 - len(piece):end - 1] = piece
    owner = np.repeat(np.arange(len(pieces)), lengths)
    places = np.arange(len(text))
    fits = places + length < ends[owner]
    at = np.flatnonzero(fits & (longest_repeats(text) >= length))
    within = at - (ends - lengths)[owner[at]] + rows["start"].to_numpy()[owner[at]]
    new = np.ones(len(at), bool)
    new[1:] = np.diff(at) > 1
    last = np.append(new[1:], True) if len(at) else new
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owner[at[new]]], "start": within[new],
                         "end": within[last] + length})


def _crowded_spans(places: DataFrame, cut: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                   length: int) -> DataFrame:
    """Repeated spans among the pieces (`doc_id`, `start`, `piece`) that `cut` takes from the rows of `places`, however many
    there are. No byte of a document is in two pieces."""

    def gather(batches):
        task, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def row():
            info = np.array([(doc_id, start, len(piece)) for doc_id, start, piece in held], PIECE)
            return pa.RecordBatch.from_pylist([{"block": task << 24 | number, "pieces": info.tobytes(),
                                                "text": b"".join(piece for _, _, piece in held)}])

        for batch in cut(batches):  # in the same Python worker; a step of its own would take another one
            for one in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "piece"))):
                held.append(one)
                size += len(one[2])
                if size >= BLOCK_BYTES:
                    yield row()
                    number, held, size = number + 1, [], 0
        if held:
            yield row()

    def strings(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start of each string of `length` bytes in the block, its piece and its key."""
        sizes = np.frombuffer(row["pieces"], PIECE)["size"]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        start = np.arange(len(owner))
        fits = start + length <= np.cumsum(sizes)[owner]
        start, owner = start[fits], owner[fits]
        total = prefix_hash(np.frombuffer(row["text"], np.uint8))
        return start, owner, slice_keys(total, start, start + length)

    def question(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, counts = np.unique(strings(row)[2], return_counts=True)
        return keys, [counts.astype(np.int64)]

    def answer(keys: np.ndarray, place: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        count = np.bincount(place, weights=values[0], minlength=len(keys))
        return (count > 1).astype(np.uint8)[place], np.zeros(1, np.int64)

    def mark(batches):
        for batch in batches:
            for row in batch.to_pylist():
                start, owner, keys = strings(row)
                hit = replies(row, "seen", np.uint8)[np.unique(keys, return_inverse=True)[1]] == 1
                start, owner = start[hit], owner[hit]
                new = np.ones(len(start), bool)
                new[1:] = (np.diff(start) > 1) | (np.diff(owner) > 0)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(start))[:len(first)] - 1
                info = np.frombuffer(row["pieces"], PIECE)
                shift = (info["start"] - np.cumsum(info["size"]) + info["size"])[owner[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(info["doc_id"][owner[first]]), pa.array((start[first] + shift).astype(np.int32)),
                     pa.array((start[last] + shift + length).astype(np.int32))], names=["doc_id", "start", "end"])

    blocks = materialize(places.mapInArrow(gather, "block long, pieces binary, text binary"), "pieces")
    return with_answers(blocks, seen=ask(blocks, question, answer, [np.int64])).mapInArrow(
        mark, "doc_id long, start int, end int")


def repeated_spans(docs: DataFrame, length: int, most_surroundings: int = 1000) -> DataFrame:
    """`doc_id` and packed, sorted `spans` of the bytes covered by a string of `length` bytes that also
    starts elsewhere, in the same or another document. Documents without such bytes have no row, and
    neither have those without an id. A repeated row counts as another document. Texts around an anchor
    are compared in one task unless it has more than `most_surroundings` different ones."""
    docs = docs.where("doc_id is not null")
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def emit(batches):
        for rows, data, offsets in text_blocks(batches):
            yield dealt(anchors(data, offsets, np.asarray(rows.column("doc_id")), length), buckets)

    met = materialize(
        docs.select("doc_id", "text").mapInArrow(emit, DEALT).groupBy("bucket").applyInPandas(
            lambda rows: _meet(rows, most_surroundings), "doc_id long, start int, end int, bucket long"), "anchors")

    def cut(batches):
        for rows, data, offsets in text_blocks(batches):
            out = []
            for doc_id, places, begin in zip(rows.column("doc_id").to_pylist(),
                                             rows.column("places").to_pylist(), offsets.tolist()):
                table = np.array([(p["bucket"], p["start"], p["end"]) for p in places], np.int64)
                for bucket in np.unique(table[:, 0]).tolist():
                    own = table[table[:, 0] == bucket]
                    for start, end in merged(own[:, 1], own[:, 2]).tolist():
                        out.append((bucket, doc_id, start, data[begin + start:begin + end].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                names=["bucket", "doc_id", "start", "piece"])

    def with_texts(places: DataFrame) -> DataFrame:
        close = places.groupBy("doc_id").agg(F.collect_list(F.struct("bucket", "start", "end")).alias("places"))
        return docs.select("doc_id", "text").join(close, "doc_id")

    pieces = with_texts(met.where(F.col("bucket") != CROWDED)).mapInArrow(
        cut, "bucket long, doc_id long, start int, piece binary")
    compared = pieces.groupBy("bucket").applyInPandas(
        lambda rows: _compare(rows, length), "doc_id long, start int, end int")
    spans = met.where("bucket is null").select("doc_id", "start", "end").union(compared)
    crowded = met.where(F.col("bucket") == CROWDED)
    if not crowded.isEmpty():
        spans = spans.union(_crowded_spans(with_texts(crowded), cut, length))
    ranges = (spans.where(F.col("end") - F.col("start") >= length).groupBy("doc_id")
              .agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def join_up(batches):
        for batch in batches:
            out = []
            for spans in batch.column("spans").to_pylist():
                table = np.array([(s["start"], s["end"]) for s in spans], np.int64)
                out.append(merged(table[:, 0], table[:, 1]).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.binary())],
                                             names=["doc_id", "spans"])

    return ranges.mapInArrow(join_up, "doc_id long, spans binary")


def kept_bytes(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[bytes]:
    """What is left of each text without its `spans`."""
    kept = []
    for start, end, packed in zip(offsets.tolist(), offsets[1:].tolist(), rows.column("spans").to_pylist()):
        text = data[start:end]
        if packed:
            keep = np.ones(len(text), bool)
            for a, b in np.frombuffer(packed, SPAN).tolist():
                keep[a:b] = False
            text = text[keep]
        kept.append(text.tobytes())
    return kept


def without_repeats(docs: DataFrame, length: int) -> DataFrame:
    """`docs` with the repeated bytes cut out of `text`; a character that is cut in two is dropped.
    Null texts stay null."""
    others = [c for c in docs.columns if c != "text"]
    whole = docs.select(F.struct(*others).alias("document"), "doc_id", "text")
    marked = whole.join(repeated_spans(docs, length), "doc_id", "left")

    def clean(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
        texts = [x.decode("utf-8", "ignore") for x in kept_bytes(data, offsets, rows)]
        return [pa.array(texts, pa.string(), mask=np.asarray(rows.column("text").is_null()))]

    return map_texts(marked, ["document"], "kept string", clean, ["spans"]).select(*[
        F.col("kept").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def repeated_bytes(spark: SparkSession, data_dir: str, length: int = 400) -> DataFrame:
    """For every document, how much of it is strings of 400 bytes found elsewhere too, and the
    digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = docs.join(repeated_spans(docs, length), "doc_id", "left")

    def digest(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
        kept = kept_bytes(data, offsets, rows)
        sizes = np.diff(offsets)
        return [sizes, sizes - np.array([len(x) for x in kept], np.int64),
                np.array([len(x or b"") // SPAN.itemsize for x in rows.column("spans").to_pylist()], np.int64),
                pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())]

    return map_texts(marked, ["doc_id", "spans"],
                     "n_bytes long, n_removed long, n_spans long, kept_sha256 string", digest).drop("spans")
