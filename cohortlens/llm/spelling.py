"""Grouping of spelling variants: words one edit apart, each led to its most frequent form.

Candidates come from asymmetric chunks. The shorter word of a pair (either, if equally long) gives two disjoint chunks, its halves;
the other word gives all its grams of that length with their positions. One edit leaves one of the halves whole and
moves it by one place at most, so every pair meets in a join on the gram, and the edit distance is verified there.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import text_blocks
from cohortlens.session import materialize

RUN = re.compile("[a-zÀ-ÿ]+")
COUNTED_AT_ONCE = 500_000


def word_counts(docs: DataFrame) -> DataFrame:
    """`word` and `n`, its occurrences in all texts. Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF,
    with A-Z lower-cased. Each task adds up its own counts first, a bounded number of words at a time."""

    def count(batches):
        def rows():
            return pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array(list(found.values()))], names=["word", "n"])

        found = Counter()
        for _, data, _ in text_blocks(_parted(batches)):
            found.update(RUN.findall(data.tobytes().lower().decode("utf-8")))
            if len(found) > COUNTED_AT_ONCE:
                yield rows()
                found.clear()
        if found:
            yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _parted(batches):
    """Batches whose texts end in a space, so that words of neighbouring texts stay apart."""
    for batch in batches:
        text = batch.column("text").fill_null("")
        yield pa.RecordBatch.from_arrays(
            [pa.compute.binary_join_element_wise(text, pa.scalar("", text.type), pa.scalar(" ", text.type))], names=["text"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (`word`, `n`, `other`, `other_n`), both ways round, of words that differ by exactly one inserted, deleted or
    replaced character. `words` has distinct words of at least two characters."""
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    chunks = words.select("word", "n", size.alias("size"), F.explode(F.array(
        F.struct(F.lit(1).alias("place"), F.substring("word", F.lit(1), half).alias("gram")),
        F.struct((half + 1).alias("place"), F.substring("word", half + 1, half).alias("gram")))).alias("chunk"))
    # A partner is as long as the chunked word or one longer.
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(
        F.array(size, size - 1)).alias("size")).withColumn("half", F.floor(F.col("size") / 2).cast("int"))
    grams = grams.where("half > 0").select("other", "other_n", "size", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("other") - F.col("half") + 1),
        lambda i: F.struct(i.alias("place"), F.substring("other", i, F.col("half")).alias("gram")))).alias("found"))
    one_edit = F.levenshtein("word", "other", 1) == 1
    in_order = (F.length("other") > F.col("size")) | (F.col("word") < F.col("other"))
    shift = F.col("found.place") - F.col("chunk.place")
    pairs = (chunks.withColumn("gram", F.col("chunk.gram"))
             .join(grams.withColumn("gram", F.col("found.gram")), ["size", "gram"])
             .where(shift.between(-1, 1) & in_order & one_edit)
             .select("word", "n", "other", "other_n").distinct())
    return pairs.select(F.inline(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                 F.col("n").alias("other_n")))))


def spelling_groups(docs: DataFrame, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """The words of `docs` with at least `shortest` characters and `fewest` occurrences, grouped by spelling.

    `form` is a word's most frequent near word (of equals the first in code-point order) if it is at least `times` as
    frequent as the word, else NULL; `form_n` is its count. `root` is where the forms lead in the end, the word itself without a form.
    `n` counts the word and `n_near` its near words. Null and empty texts have no words; texts are read whole, repeated rows each
    count, and columns other than `text` are not read.
    """
    words = materialize(word_counts(docs).where((F.length("word") >= shortest) & (F.col("n") >= fewest)), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    strong = -F.col("best.less") >= times * F.col("n")
    known = materialize(words.join(best, "word", "left").select(
        "word", F.when(strong, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(strong, -F.col("best.less")).alias("form_n")), "forms")
    # Each step doubles the way that a root lies ahead; counts rise on the way, so it ends.
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                     F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")
