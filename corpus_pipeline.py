"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir). Its result is written as Parquet and read again
as the next stage's documents, so the loss of an executor costs no finished stage. Each stage leaves the session
with small Arrow batches, as its result is computed only when it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import language, packing, quality, repeats, shingle_join
from cohortlens.llm.texts import text_values
from cohortlens.llm.word_bpe import vocabulary_path
from cohortlens.session import limit_arrow_batches, materialize
from cohortlens.sources.tables import read_table

# Python workers outlive a stage, so packing finds little room beside what earlier stages left.
REMEMBERED = 200_000


def _folded(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and, in `document`, all columns but the text, whose names then clash with none added."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("document"), "doc_id", "text")


def _restored(folded: DataFrame, columns: list[str]) -> DataFrame:
    return folded.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told: those without a letter, and those that the network
    scores clearly lower than texts of a known language."""
    limit_arrow_batches(spark)
    network = language.fit_language_network(docs)
    least = language.least_score(docs, network)
    told = text_values(language.PREDICTION, language.language_predictor(network))("text")
    return docs.where((told["lang_pred"] != language.UNDETERMINED) & (told["score"] >= least))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, taught by the table of labels, scores below 0.3."""
    limit_arrow_batches(spark)
    labels = read_table(spark, data_dir, "labels")
    model = quality.fit_quality_model(quality.with_quality_labels(docs, labels))
    return docs.where(text_values(quality.PREDICTION, quality.quality_predictor(model))("text")["predicted"] == 1)


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """One row for each pair of id and text, folded, with a `doc_id` that no other row has.

    Only rows without an id, and further texts under one id, get a new id. It is made from the row's content
    and lies above 2**62, so that documents with an id of their own come first.
    """
    given = _folded(docs)
    spread = F.xxhash64("text")
    shared = materialize(given.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min(spread).alias("first"))
                         .where("rows > 1 or doc_id is null").select("doc_id", "first"), "shared_ids")
    if shared.isEmpty():
        return given
    made = F.xxhash64("document.doc_id", "text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    marked = given.join(shared, "doc_id", "left")
    alone = F.col("doc_id").isNotNull() & F.col("first").isNull()
    others = marked.where(~alone).withColumn("doc_id", F.when(F.col("first") == spread, F.col("doc_id")))
    others = others.withColumn("doc_id", F.coalesce("doc_id", made)).dropDuplicates(["doc_id"])
    return materialize(marked.where(alone).unionByName(others).drop("first"), "own_ids")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class that shares 80% of its five-word shingles.
    Of rows that repeat an id and text one stays; a row without an id is a document like any other."""
    limit_arrow_batches(spark)
    own = _with_own_ids(docs)
    kept = shingle_join.shingle_components(own).where("doc_id = component_id").select("doc_id").distinct()
    return _restored(own.join(kept, "doc_id", "left_semi"), docs.columns)


def repeats_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts strings of 240 bytes or more that occur more than once out of all texts."""
    limit_arrow_batches(spark)
    return _restored(repeats.without_repeats(_with_own_ids(docs), length=240), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the tokens of the documents that are left into sequences of 2048."""
    limit_arrow_batches(spark)
    return packing.pack(docs, vocabulary_path(None), remembered=REMEMBERED)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("repeats", repeats_removed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
