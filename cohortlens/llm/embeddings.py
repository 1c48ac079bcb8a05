"""Near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a string of random-hyperplane bits and the vectors are sorted by it, so
that close vectors tend to stand near each other. Each vector is compared with a bounded number of
neighbours in that order, and the pairs found in all passes are joined into classes. The larger the table,
the more passes are made. Equal vectors are put together first, so a vector repeated any number of times takes
one place in the order. The links of each vector are then counted over its whole class, which may be much
larger than the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

BITS = 62
PASSES_AT_ONCE = 16
BLOCK_VALUES = 1 << 20  # vector components in one block of a class


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix in double precision."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _unit_rows(column: pa.Array) -> np.ndarray:
    rows = _rows(column)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_needed(vectors: int, threshold: float, window: int, missed: float = 0.01) -> int:
    """Passes after which a pair at cosine `threshold` stays unfound with a chance of about `missed`.

    Two vectors at an angle agree in each random bit with a chance of one minus angle / pi. They stand within
    the window if they agree in so many leading bits that about `window` vectors share them.
    """
    agree = 1 - math.acos(threshold) / math.pi
    near = agree ** math.log2(max(vectors / window, 2))
    return math.ceil(math.log(missed) / math.log1p(-near))


def neighbour_links(vectors: DataFrame, threshold: float, turns: Sequence[int], window: int,
                    seed: int = 11) -> DataFrame:
    """Pairs `a` > `b` of `vec_id` with cosine of at least `threshold`, found among `window` neighbours
    to either side in the passes numbered `turns`. A pair whose two vectors are linked through a third one of the
    same window is left out, which keeps the classes as they are. Vectors of different lengths are never compared.
    Neighbours parted by the edge of a range partition are left to the other passes."""

    def project(batches):
        for batch in batches:
            for size in np.unique(np.asarray(batch.column("size"))).tolist():
                part = batch.filter(pa.compute.equal(batch.column("size"), size))
                rows = _rows(part.column("embedding"))
                for turn in turns:
                    planes = np.random.default_rng([seed, turn, size]).normal(size=(size, BITS))
                    keys = (rows @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), size << 20 | turn)), pa.array(keys),
                         part.column("vec_id"), part.column("embedding")],
                        names=["turn", "key", "vec_id", "embedding"])

    def compare(batches):
        last = None
        for batch in batches:
            turns = np.asarray(batch.column("turn"))
            edges = np.flatnonzero(np.diff(turns)) + 1
            for part in np.split(np.arange(len(turns)), edges):
                if not len(part):
                    continue
                turn = turns[part[0]]
                ids = np.asarray(batch.column("vec_id"))[part]
                rows = _unit_rows(batch.column("embedding").slice(part[0], len(part)))
                old = 0
                if last and last[0] == turn:
                    ids, rows, old = np.concatenate([last[1], ids]), np.concatenate([last[2], rows]), len(last[1])
                for at in range(old, len(ids), window):
                    low, high = max(0, at - window), min(len(ids), at + window)
                    i, j = np.arange(at, high)[:, None], np.arange(low, high)
                    close = rows[low:high] @ rows[low:high].T >= threshold
                    linked = close[at - low:] & (j < i) & (i - j <= window)
                    first = linked.argmax(axis=1)
                    kept = linked & (~close[first] | (j - low == first[:, None]))
                    one, two = np.nonzero(kept)
                    one, two = ids[one + at], ids[two + low]
                    if len(one):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.maximum(one, two)), pa.array(np.minimum(one, two))],
                            names=["a", "b"])
                last = (turn, ids[-window:], rows[-window:])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return (vectors.select("vec_id", "embedding", F.size("embedding").alias("size"))
            .mapInArrow(project, f"turn long, key long, vec_id long, embedding {kind}")
            .repartitionByRange("turn", "key").sortWithinPartitions("turn", "key", "vec_id")
            .mapInArrow(compare, "a long, b long").distinct())


def _runs(batches: Iterator[pa.RecordBatch], columns: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches in runs with equal values in `columns`."""
    held, label = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([np.asarray(batch.column(c)) for c in columns], axis=1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            if held and label != keys[start].tolist():
                yield pa.Table.from_batches(held)
                held = []
            label = keys[start].tolist()
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def class_links(members: DataFrame, threshold: float, block_values: int = BLOCK_VALUES) -> DataFrame:
    """How many vectors of its class each of `members` (`first_id`, `embedding`, `copies`, `component`) links
    with: `first_id` and `near`, which counts copies and the vector itself.

    A class is dealt into blocks of about `block_values` vector components. Every two blocks meet in one task,
    which returns only counts.
    """

    def count(batches):
        for run in _runs(batches, ["component", "low", "high"]):
            ids, copies, part = (np.asarray(run.column(c)) for c in ("first_id", "copies", "part"))
            rows = np.concatenate([_unit_rows(c) for c in run.column("embedding").chunks])
            one = part == run.column("low")[0].as_py()
            two = one if one.all() and run.column("high")[0] == run.column("low")[0] else ~one
            near = np.zeros(len(ids), np.int64)
            left, right = np.flatnonzero(one), np.flatnonzero(two)
            for at in range(0, len(left), 256):
                some = left[at:at + 256]
                close = rows[some] @ rows[right].T >= threshold
                near[some] += close @ copies[right]
                if two is not one:
                    near[right] += copies[some] @ close
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near)], names=["first_id", "near"])

    values = F.sum(F.size("embedding").cast("long"))
    blocks = (members.groupBy("component").agg(F.ceil(values / block_values).alias("blocks"))
              .where("blocks > 1"))
    part = F.pmod(F.xxhash64("first_id"), F.col("blocks"))
    return (members.join(blocks, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                    "part", "first_id", "copies", "embedding")
            .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
            .mapInArrow(count, "first_id long, near long").groupBy("first_id").agg(F.sum("near").alias("near")))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, passes: int | None = None,
                           window: int = 128, block_values: int = BLOCK_VALUES) -> DataFrame:
    """One row per row of `vectors` (`vec_id`, `embedding`) with its links and class.

    `n_links` counts the other vectors of its class linked directly, `component_id` is the smallest `vec_id`
    reachable by links, and `kept` marks that one. Without `passes` their number follows from the number of
    different vectors. A vector that is null, empty, all zeros or has a null or non-finite component links with
    nothing. Repeated rows link with each other. Rows without an id are left out, and other columns are not read.
    """
    vectors = vectors.where("vec_id is not null")
    value = "cast(x as double)"
    sound = F.expr(f"size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x)"
                   f" and abs({value}) < double('infinity')) and exists(embedding, x -> x != 0)")
    rows = vectors.select("vec_id", "embedding")
    groups = materialize(rows.where(sound).groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    if passes is None:
        passes = passes_needed(groups.count(), threshold, window)
    distinct = groups.select(F.col("first_id").alias("vec_id"), "embedding")
    links = [materialize(neighbour_links(distinct, threshold, range(at, min(at + PASSES_AT_ONCE, passes)), window),
                         "links") for at in range(0, passes, PASSES_AT_ONCE)]
    classes = connected_components(reduce(DataFrame.union, links))
    members = materialize(groups.join(classes, F.col("first_id") == F.col("node"))
                          .select("first_id", "embedding", "copies", "component"), "members")
    near = class_links(members, threshold, block_values).join(members.select("first_id", "component"), "first_id")
    known = (groups.join(near, "first_id", "left")
             .select("embedding", F.coalesce("component", "first_id").alias("component"),
                     (F.coalesce("near", "copies") - 1).alias("links")))
    component = F.coalesce("component", "vec_id")
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole table of embeddings at cosine 0.9."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
