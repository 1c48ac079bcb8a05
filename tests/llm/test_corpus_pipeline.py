"""Stages of the corpus pipeline on small tables. All texts here are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cohortlens.llm import language
from cohortlens.session import ARROW_BATCH

SOUNDS = {"aa": "tion ing the of sh", "bb": "keit ung sch der zu", "cc": "eaux ère oui le qu"}
SCHEMA = "doc_id long, text string, lang string"


def spoken(rng, lang, words=60):
    return " ".join("".join(rng.choices(SOUNDS[lang].split(), k=2)) for _ in range(words))


def test_language_stage_drops_gibberish_and_keeps_clean_texts(spark):
    rng = random.Random(1)
    clean = [(i, spoken(rng, k), k) for i, k in enumerate(sorted(SOUNDS) * 80)]
    gibberish = [(900 + i, "".join(rng.choices("0123456789!?#$%&/()", k=300)) + "a", None) for i in range(10)]
    docs = spark.createDataFrame([*clean, *gibberish, (990, "12 !?", None)], SCHEMA)
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {i for i, _, _ in clean}


def test_least_score_comes_from_all_labelled_texts(spark):
    rng = random.Random(4)
    rows = [(i, spoken(rng, k, rng.randint(3, 6)), k) for i, k in enumerate(sorted(SOUNDS) * 1500)]
    docs = spark.createDataFrame([*rows, *rows[:500], (None, None, "aa"), (None, "", "aa")], SCHEMA).repartition(3)
    network = language.fit_language_network(docs, max_texts=100)
    told = language.predict_language(docs, network, ["text", "lang"]).where("lang = lang_pred and text != ''").distinct()
    scores = np.sort([r["score"] for r in told.collect()])
    assert len(scores) > 3000
    least = language.least_score(docs, network)
    assert abs(least - scores[len(scores) // 100] * 2 / 3) <= 1e-4
    assert language.least_score(docs.where("lang is null"), network) == 0


def test_least_score_reads_each_text_once(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def predictor(network):
        def predict(data, offsets, rows):
            read.add(rows.num_rows)
            return [pa.array(["en"] * rows.num_rows), np.full(rows.num_rows, 0.9)]
        return predict

    monkeypatch.setattr(language, "language_predictor", predictor)
    rows = [(f"text {i}", "en" if i % 3 else "de") for i in range(30)]
    assert language.least_score(spark.createDataFrame(rows, "text string, lang string"), None) == pytest.approx(0.6)
    assert read.value == len(rows)


def test_repeated_and_missing_ids_lose_no_text(spark):
    rng = random.Random(2)
    one, two, three, four, five = (spoken(rng, "aa") for _ in range(5))
    rows = [(1, one), (1, one), (1, one), (2, two), (2, three), (3, three), (None, four), (None, four),
            (None, one), (None, five), (4, None)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r["text"] for r in kept.collect()) == Counter([one, two, three, four, five, None])
    assert {r["doc_id"] for r in kept.where(kept["text"] == one).collect()} == {1}
    cut = corpus_pipeline.repeats_removed(spark, kept, "")
    assert Counter(map(tuple, cut.collect())) == Counter(map(tuple, kept.collect()))


def test_quality_stage_keeps_rows_that_score_well_with_all_their_columns(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, spoken(rng, "aa" if i % 2 else "bb"), "x") for i in range(120)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, score string")
    spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.good_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.where("doc_id is not null").collect()} == {r for r in rows if r[0] % 2}
    assert corpus_pipeline.good_quality(spark, docs.limit(0), str(tmp_path)).isEmpty()


def test_every_stage_sends_long_texts_to_python_in_small_batches(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "some text", "aa")], SCHEMA)
    long_texts = spark.range(0, 400, 1, 1).selectExpr("repeat('word ', 20000) as text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    before = spark.conf.get(ARROW_BATCH)
    try:
        for name, stage in corpus_pipeline.STAGES:
            spark.conf.set(ARROW_BATCH, before)
            stage(spark, docs, str(tmp_path))
            got = [r["size"] for r in long_texts.mapInArrow(sizes, "size long").collect()]
            assert sum(got) > 39e6 and max(got) < 5e6, name
    finally:
        spark.conf.set(ARROW_BATCH, before)
