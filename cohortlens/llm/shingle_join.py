"""Exact Jaccard self-join of documents on word shingles, with a token-group matrix.

Documents with equal shingle sets are one node. Two nodes can only be similar if they share one of their
first few shingles in a common order, so only those are shuffled, rarest first. Nodes that share one are
hung on a common leader if similar to it, which partitions similar documents into groups. Shingles differ
in how they pick their leader, so a node in a large crowd of near copies meets several. For each group
the union of its members' shingles is stored; a node from elsewhere that shares a first shingle with a
group is held against this union, and only if the overlap could suffice is the group opened and its
members compared one by one. Nodes and members that small counts already show to be too unlike stay out of both steps. Every link between different groups is found; links inside a group need
not be, as its members are connected already.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.components import connected_components
from cohortlens.llm.tables import bucketed
from cohortlens.llm.texts import DEALT, dealt, mix, text_blocks, word_keys
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

SKETCH_BITS = 20
SKETCH_PARTS = 64
GROUP_MEMBERS = 64
GROUP_VISITORS = 256
BUCKET_VISITORS = 4096
LEADER_ORDERS = 16
MAP_BITS = 27  # of the largest map of wanted documents, 16 MB
GROUP = ["linked", "members", "component", "part"]
GROUP_TYPES = "linked boolean, members long, component long, part long"
_ODD = mix(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted 64-bit keys of each text's distinct shingles of `words` words. A shorter text is one
    shingle; a text without words has none."""
    keys, ends = word_keys(data, offsets)
    count = max(len(keys) - words + 1, 0)
    joined = np.zeros(count, np.uint64)
    for i in range(words):
        joined += keys[i:i + count] * _ODD[i]
    joined = mix(joined)
    sets = []
    for start, end in zip(ends.tolist(), ends[1:].tolist()):
        if end - start >= words:
            sets.append(np.unique(joined[start:end - words + 1]))
        else:
            own = keys[start:end]
            short = (own * _ODD[:len(own)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(own))
            sets.append(mix(short) if len(own) else own)
    return sets


def set_id(keys: np.ndarray) -> int:
    """Equal for equal sets (64 bits); the node that stands for them."""
    total = mix(keys ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True, dtype=np.uint64)
    return int((total + np.uint64(len(keys) * 0x14057B7EF767814F % 2**64)).view(np.int64)[0])


def first_keys(keys: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The keys of which a similar set must share at least one: all but the number that two similar
    sets have in common, plus one, in the order of frequency and then key."""
    count = len(keys) - -(-len(keys) * percent // 100) + 1
    order = np.lexsort((keys, frequency[keys >> np.uint64(64 - SKETCH_BITS)]))
    return keys[order[:count]]


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """One row per document (`doc_id`, `n_shingles`, `node`), and rows with parts of a sketch of
    fixed size (`part`, `counts`) that counts how often shingles occur."""
    names = ["doc_id", "n_shingles", "node", "part", "counts"]

    def run(batches):
        sketch = np.zeros(1 << SKETCH_BITS, np.uint32)
        for rows, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets, words)
            cells = np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS)
            sketch += np.bincount(cells.astype(np.int64), minlength=sketch.size).astype(np.uint32)
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) for s in sets], pa.int64()),
                 none.cast(pa.int64()), none.cast(pa.binary())], names=names)
        none = pa.nulls(SKETCH_PARTS).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array(range(SKETCH_PARTS), pa.int64()),
             pa.array([x.tobytes() for x in np.split(sketch, SKETCH_PARTS)], pa.binary())], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, node long, part long, counts binary")


def add_sketches(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' sketches (a few megabytes however large the table)."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in rows["counts"])
        return pd.DataFrame({"part": rows["part"][:1], "counts": [total.tobytes()]})

    rows = parts.groupBy("part").applyInPandas(add, "part long, counts binary").collect()
    total = np.zeros(1 << SKETCH_BITS, np.int64)
    for row in rows:
        part = np.frombuffer(row["counts"], np.int64)
        total[row["part"] * len(part):][:len(part)] = part
    return total


def shared_keys(docs: DataFrame, frequency: np.ndarray, words: int, percent: int) -> DataFrame:
    """`key`, `node` and `size` of the first keys that several nodes of similar size have, each pair once, with the
    node of the key that comes first in one of `LEADER_ORDERS` shuffled orders as its `leader`."""
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(frequency)
    entry = np.dtype([("key", "<u8"), ("node", "<i8"), ("size", "<i4")])

    def emit(batches):
        for _, data, offsets in text_blocks(batches):
            sets = [s for s in shingle_sets(data, offsets, words) if len(s)]
            if not sets:
                continue
            keys = [first_keys(s, shared.value, percent) for s in sets]
            rows = np.empty(sum(map(len, keys)), entry)
            rows["key"] = np.concatenate(keys)
            lengths = [len(k) for k in keys]
            rows["node"] = np.repeat(np.array([set_id(s) for s in sets], np.int64), lengths)
            rows["size"] = np.repeat(np.array([len(s) for s in sets]), lengths)
            yield dealt(rows, buckets)

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(rows["entries"]), entry)
        place = mix(found["node"].view(np.uint64) ^ mix(found["key"] % np.uint64(LEADER_ORDERS)))
        found = found[np.lexsort((place, found["key"]))]
        new = np.ones(len(found), bool)
        new[1:] = (found["key"][1:] != found["key"][:-1]) | (found["node"][1:] != found["node"][:-1])
        found = found[new]
        # Where no other node with the key has a size close enough, the key can lead to no link.
        own, size = np.unique(found["key"], return_inverse=True)[1] << 32, found["size"].astype(np.int64)
        known = np.sort(own + size)
        least, most = -(-size * percent // 100), size * 100 // percent
        found = found[np.searchsorted(known, own + most, "right") - np.searchsorted(known, own + least) > 1]
        _, start, count = np.unique(found["key"], return_index=True, return_counts=True)
        leader = np.repeat(found["node"][start], count)
        several = np.repeat(count, count) > 1
        return pd.DataFrame({"key": found["key"].astype(np.int64)[several], "node": found["node"][several],
                             "size": found["size"][several], "leader": leader[several]})

    return docs.select("text").mapInArrow(emit, DEALT).groupBy("bucket").applyInPandas(
        match, "key long, node long, size int, leader long")


def cell_counts(keys: np.ndarray) -> bytes:
    """How many of a set's keys fall into each of about an eighth as many cells, by their upper bits."""
    bits = max(4, (len(keys) // 8).bit_length())
    cells = (keys >> np.uint64(64 - bits)).astype(np.int64)
    return np.bincount(cells, minlength=1 << bits).astype(np.uint16).tobytes()


def wanted_sets(docs: DataFrame, wanted: DataFrame, words: int, field: str) -> DataFrame:
    """`node`, `size` and `field` (`keys` or `cells`) of the shingle sets of the nodes in `wanted`, and of a few others.

    `wanted` names a document (`doc_id`) for each node. The tasks that read the texts know the wanted documents by a bit map
    with about 16 bits for each, so no text is shuffled, and of the sets only the wanted ones.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = min(MAP_BITS, max(15, (16 * wanted.count()).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << bits)) + 1
    rows = (wanted.select(place.alias("place")).groupBy(F.expr("bitmap_bucket_number(place)").alias("part"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")).collect())
    marks = np.zeros((1 << bits - 15, 4096), np.uint8)
    for row in rows:
        marks[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(marks.ravel())

    def chosen(batches):
        for batch in batches:
            at = np.asarray(batch.column("place")) - 1
            yield batch.filter(pa.array((shared.value[at >> 3] >> (at & 7)) & 1 == 1))

    def run(batches):
        for _, data, offsets in text_blocks(chosen(batches)):
            sets = [s for s in shingle_sets(data, offsets, words) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([cell_counts(s) if field == "cells" else s.tobytes() for s in sets], pa.binary())],
                names=["node", "size", field])

    found = docs.select("text", place.alias("place")).mapInArrow(run, f"node long, size long, {field} binary")
    # Later steps join on the node; sets are shuffled to it once.
    return bucketed(found.repartition(partitions, "node").dropDuplicates(["node"]), field, "node")


def shared_count(one: np.ndarray, two: np.ndarray) -> int:
    """How many keys two sorted sets, neither of them empty, have in common."""
    one, two = (one, two) if len(one) < len(two) else (two, one)
    at = np.minimum(np.searchsorted(two, one), len(two) - 1)
    return int((two[at] == one).sum())


@F.pandas_udf(T.LongType())
def most_overlap(one: pd.Series, two: pd.Series) -> pd.Series:
    """The most keys that two sets can share, going by their cell counts."""
    bounds = []
    for a, b in zip(one, two):
        a, b = np.frombuffer(a, np.uint16).astype(np.int64), np.frombuffer(b, np.uint16).astype(np.int64)
        size = min(len(a), len(b))
        bounds.append(int(np.minimum(a.reshape(size, -1).sum(1), b.reshape(size, -1).sum(1)).sum()))
    return pd.Series(bounds)


@F.pandas_udf(T.LongType())
def overlap(one: pd.Series, two: pd.Series) -> pd.Series:
    """How many keys two sorted sets share."""
    return pd.Series([shared_count(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
                      for a, b in zip(one, two)])


def similar(shared: Column, one: Column, two: Column, percent: int) -> Column:
    """Whether the Jaccard similarity reaches `percent`, in whole numbers."""
    return 100 * shared >= percent * (one + two - shared)


def similar_links(pairs: DataFrame, cells: DataFrame, whole_sets: Callable[[DataFrame], DataFrame],
                  percent: int) -> DataFrame:
    """The pairs (`a`, `b`) of nodes whose sets are similar. The small cell counts rule most others out,
    so that few whole sets are fetched."""
    for field, test in (("cells", most_overlap), ("keys", overlap)):
        sets = cells if field == "cells" else whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")))
        one, two = (sets.select(F.col("node").alias(side), F.col(field).alias(f"{field}_{side}"),
                                F.col("size").alias(f"size_{side}")) for side in "ab")
        pairs = (pairs.join(one, "a").join(two, "b")
                 .where(similar(test(f"{field}_a", f"{field}_b"), F.col("size_a"), F.col("size_b"), percent))
                 .select("a", "b"))
        pairs = materialize(pairs, "pairs")  # its size is then known, and a small one is broadcast
    return pairs


def in_chunks(visitors: DataFrame, members: DataFrame, sets: DataFrame, fields: list[str]) -> list[DataFrame]:
    """Both sides as `group`, `chunk`, `node` and `fields` of its set. A group's visitors are dealt out to chunks of
    bounded size, and its members go to each."""
    chunks = visitors.groupBy("group").agg(F.ceil(F.count("*") / GROUP_VISITORS).alias("chunks"))
    dealt_out = visitors.join(chunks, "group").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")))
    in_each = members.join(chunks, "group").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    # New aliases keep the two sides apart, which read the same sets.
    return [side.join(sets.select("node", *fields), "node").select(
        *[F.col(c).alias(c) for c in ["group", "chunk", "node", *fields]]) for side in (dealt_out, in_each)]


def close_rows(probes: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The visitors, and the members (`inside`), whose cell counts allow a link between the two.

    Cell counts take a small part of the room of whole sets, so that only sets with a likely partner travel
    later. A task takes the chunks of many groups at once, about `BUCKET_VISITORS` visitors.
    """
    buckets = probes.count() // BUCKET_VISITORS + 1
    meeting = F.xxhash64("group", "chunk")
    visitors, inside = (
        side.select(F.pmod(meeting, F.lit(buckets)).alias("bucket"), meeting.alias("meeting"), "group.*", "node", "size",
                    "cells") for side in in_chunks(probes, members, sets, ["size", "cells"]))

    def compare(visitors: pd.DataFrame, inside: pd.DataFrame) -> pd.DataFrame:
        cells, nodes, sizes = (inside[c].to_numpy() for c in ("cells", "node", "size"))
        met = {}
        for (place, width), rows in inside.groupby(["meeting", inside["cells"].map(len)]).indices.items():
            counts = np.frombuffer(b"".join(cells[rows]), np.uint16).reshape(len(rows), -1)
            met.setdefault(place, []).append((rows, counts.astype(np.int64)))
        stays, wanted = np.zeros(len(visitors), bool), np.zeros(len(inside), bool)
        for i, (place, node, size, own) in enumerate(zip(*(visitors[c] for c in ("meeting", "node", "size", "cells")))):
            own = np.frombuffer(own, np.uint16).astype(np.int64)
            for rows, counts in met.get(place, ()):
                width = min(len(own), counts.shape[1])
                most = np.minimum(own.reshape(width, -1).sum(1), counts.reshape(len(rows), width, -1).sum(2)).sum(1)
                close = rows[(100 * most >= percent * (size + sizes[rows] - most)) & (nodes[rows] != node)]
                stays[i] |= len(close) > 0
                wanted[close] = True
        return pd.concat([visitors.loc[stays, [*GROUP, "node"]].assign(inside=False),
                          inside.loc[wanted, [*GROUP, "node"]].assign(inside=True)])

    return visitors.groupBy("bucket").cogroup(inside.groupBy("bucket")).applyInPandas(
        compare, f"{GROUP_TYPES}, node long, inside boolean")


def group_links(keys: DataFrame, groups: DataFrame, cells: DataFrame, whole_sets: Callable[[DataFrame], DataFrame],
                percent: int) -> DataFrame:
    """Links that join up the components further, found by way of the groups' unions.

    `groups` gives the `group` of each node: (`linked`, `members`, `component`, `part`). Nodes of one component
    are `linked` already; the others are grouped by what they share. A part has few members, so its union
    is of bounded size. The nodes of the smaller group visit the larger one.
    """
    placed = materialize(keys.join(groups, "node"), "keys")
    whole = F.struct(*[F.col(f"group.{c}").alias(c) for c in ("linked", "members", "component")])
    mixed = placed.groupBy("key").agg(F.min(whole).alias("low"), F.max(whole).alias("high"))
    placed = placed.join(mixed.where("low != high or not high.linked"), "key")
    targets = placed.groupBy("key", F.col("group").alias("host")).agg(
        F.min("size").alias("least"), F.max("size").alias("most"))
    probes = (placed.where((whole < F.col("high")) | ~F.col("high.linked"))
              .select("key", "node", "size", "group").join(targets, "key")
              .where("group < host and not (group.linked and group.component = host.component)"
                     " or group = host and not host.linked")
              .where((100 * F.col("size") >= percent * F.col("least"))
                     & (100 * F.col("most") >= percent * F.col("size")))
              .select("node", F.col("host").alias("group")).distinct())
    probes = materialize(probes, "probes")
    members = groups.join(probes.select("group").distinct(), "group")
    close = materialize(close_rows(probes, members, cells, percent), "close")
    sets = whole_sets(close.select("node"))
    probes, members = (close.where(F.col("inside") == side).select("node", F.struct(*GROUP).alias("group")).distinct()
                       for side in (False, True))

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        union = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in rows["keys"]]))
        return rows[GROUP].head(1).assign(union_keys=[union.tobytes()])

    unions = (members.join(sets.select("node", "keys"), "node").select("group.*", "keys").groupBy(*GROUP)
              .applyInPandas(unite, f"{GROUP_TYPES}, union_keys binary")
              .select(F.struct(*GROUP).alias("group"), "union_keys"))
    opened = materialize(
        probes.join(sets.select("node", "keys", "size"), "node").join(unions, "group")
        .where(100 * overlap("keys", "union_keys") >= percent * F.col("size")).select("node", "group"), "opened")

    def visit(visitors: pd.DataFrame, inside: pd.DataFrame) -> pd.DataFrame:
        """Links of the visitors to members, without those between what is joined up already."""
        if not len(visitors) or not len(inside):
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        sets = [np.frombuffer(x, np.uint64) for x in inside["keys"]]
        sizes, nodes = np.array([len(x) for x in sets]), inside["node"].to_numpy()
        known, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(known, kind="stable")
        known, owner = known[order], owner[order]
        joined = np.zeros(len(sets), int) if inside["linked"].iloc[0] else np.arange(len(sets))
        found = []
        for node, keys in zip(visitors["node"], visitors["keys"]):
            keys = np.frombuffer(keys, np.uint64)
            start, end = np.searchsorted(known, keys), np.searchsorted(known, keys, "right")
            count = end - start
            places = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            shared = np.bincount(owner[places], minlength=len(sets))
            close = np.flatnonzero(100 * shared >= percent * (len(keys) + sizes - shared))
            classes, first = np.unique(joined[close], return_index=True)
            found += [(node, other) for other in nodes[close[first]] if other != node]
            if len(classes) > 1:
                joined[np.isin(joined, classes)] = classes[0]
        return pd.DataFrame(found, columns=["a", "b"])

    by = [*GROUP, "chunk"]
    visitors, inside = (side.select("group.*", "chunk", "node", "keys")
                        for side in in_chunks(opened, members, sets, ["keys"]))
    return visitors.groupBy(*by).cogroup(inside.groupBy(*by)).applyInPandas(visit, "a long, b long")


def shingle_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` (the smallest `doc_id` reachable) of every document.

    Two documents link when their sets of `words`-word shingles have a Jaccard similarity of at least
    `percent`. A null text or one without words has no shingles and links with nothing; a text
    of fewer words is one shingle. Rows without an id are left out; rows that repeat an id are
    returned as often, with one class. `docs` is read several times.
    """
    docs = docs.where("doc_id is not null")
    described = materialize(describe_sets(docs, words), "shingles")
    nodes = described.where("doc_id is not null").select("doc_id", "n_shingles", "node")
    frequency = add_sketches(described.where("part is not null").select("part", "counts"))
    keys = materialize(shared_keys(docs, frequency, words, percent), "keys")
    wanted = materialize(keys.select("node").distinct().join(
        nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "node"), "wanted")

    def whole_sets(some: DataFrame) -> DataFrame:
        return wanted_sets(docs, wanted.join(some.distinct(), "node", "left_semi"), words, "keys")

    cells = wanted_sets(docs, wanted, words, "cells")
    sizes = keys.select("node", "size").distinct()
    pairs = (keys.where("node != leader").select("node", "size", "leader").distinct()
             .join(sizes.select(F.col("node").alias("leader"), F.col("size").alias("other")), "leader")
             .where((100 * F.col("size") >= percent * F.col("other"))
                    & (100 * F.col("other") >= percent * F.col("size"))))
    links = materialize(similar_links(
        pairs.select(F.col("node").alias("a"), F.col("leader").alias("b")), cells, whole_sets, percent), "links")
    components = materialize(connected_components(links), "components")
    placed = (keys.groupBy("node").agg(F.min("leader").alias("near")).join(components, "node", "left")
              .select("node", F.col("component").isNotNull().alias("linked"),
                      F.coalesce("component", "near").alias("component")))
    sized = placed.groupBy("linked", "component").agg(F.count("*").alias("members"))
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / GROUP_MEMBERS)).cast("long").alias("part")
    groups = materialize(placed.join(sized, ["linked", "component"]).select(
        "node", F.struct("linked", "members", "component", part).alias("group")), "groups")
    components = materialize(connected_components(
        links.unionByName(group_links(keys.drop("leader"), groups, cells, whole_sets, percent))), "components")
    named = (nodes.where("n_shingles > 0").join(components, "node", "left")
             .select("doc_id", F.coalesce("component", "node").alias("component")))
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(lowest, "component").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return nodes.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share 85% of their four-word shingles."""
    return shingle_components(read_table(spark, data_dir, "documents"), words=4, percent=85)
