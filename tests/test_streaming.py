"""Streaming jobs, stopped and restarted half way, end where the batch views end."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.prepare import prepare
from cohortlens.plans import exam_views, quality_views
from cohortlens.streaming import jobs


def _land_in_two_halves(spark, data_dir, table, time_col, landing, start):
    source = spark.read.parquet(f"{data_dir}/{table}.parquet")
    cut = source.agg(F.percentile_approx(time_col, 0.5)).first()[0]
    halves = [source.where(F.col(time_col) <= cut), source.where(F.col(time_col) > cut)]
    for k, half in enumerate(halves):
        half.write.parquet(os.path.join(landing, f"arrival-{k}"))
        query = start(source.schema)
        query.awaitTermination()
        assert query.exception() is None
    return source


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def run(tmp_path):
    return str(tmp_path)


def test_prepared_stream(spark, sf001, run):
    landing = os.path.join(run, "landing")
    source = _land_in_two_halves(
        spark, sf001, "exam_records", "loaded_at", landing,
        lambda schema: jobs.prepared_exams_stream(spark, landing, schema,
                                                  os.path.join(run, "table"),
                                                  os.path.join(run, "ckpt"),
                                                  max_files_per_trigger=1))
    assert _same(spark.read.parquet(os.path.join(run, "table")), prepare(source))


def test_quality_counters_stream(spark, sf001, run):
    landing = os.path.join(run, "landing")
    _land_in_two_halves(
        spark, sf001, "exam_records", "loaded_at", landing,
        lambda schema: jobs.quality_counters_stream(spark, landing, schema,
                                                    os.path.join(run, "report"),
                                                    os.path.join(run, "ckpt"),
                                                    max_files_per_trigger=1))
    assert _same(jobs.latest_report(spark, os.path.join(run, "report")),
                 quality_views.quality_report(spark, sf001))


def test_status_rate_stream(spark, sf001, run):
    landing = os.path.join(run, "landing")
    _land_in_two_halves(
        spark, sf001, "exam_records", "loaded_at", landing,
        lambda schema: jobs.status_rate_stream(spark, landing, schema,
                                               os.path.join(run, "rates"),
                                               os.path.join(run, "ckpt"),
                                               max_files_per_trigger=1))
    assert _same(jobs.latest_report(spark, os.path.join(run, "rates")),
                 exam_views.status_rate_by_age(spark, sf001))


def test_export_files_stream(spark, sf001, run):
    from cohortlens.plans import export_job
    landing = os.path.join(run, "landing")
    _land_in_two_halves(
        spark, sf001, "exam_export_lines", "arrived_at", landing,
        lambda schema: jobs.export_files_stream(spark, landing, schema,
                                                os.path.join(run, "out"),
                                                os.path.join(run, "ckpt"),
                                                max_files_per_trigger=1))
    assert _same(jobs.parsed_batches(spark, os.path.join(run, "out")),
                 export_job.load_exam_export(spark, sf001))


def _exams(spark):
    """Made-up exams: copies, and rows that differ only in which value is missing."""
    rows = [(1, 20000, 1, 1, 1, None, 5), (1, 20000, 1, 1, 1, 5, None), (1, 20000, 1, 1, 1, None, 5),
            (2, 20000, 1, 1, 1, 5, 5), (None, 20000, 1, 1, 1, 5, 5), (None, 20000, 1, 1, 1, 5, 5)]
    return spark.createDataFrame(rows, "id long, age long, gender int, cholesterol int, gluc int, a int, b int")


def test_quality_counters_keep_small_state_on_disk(spark, run):
    landing = os.path.join(run, "landing")
    for k in range(2):
        _exams(spark).write.parquet(os.path.join(landing, f"arrival-{k}"))
        query = jobs.quality_counters_stream(spark, landing, _exams(spark).schema, os.path.join(run, "report"),
                                             os.path.join(run, "ckpt"), max_bytes_per_trigger=1 << 30)
        query.awaitTermination()
        metrics = [s["customMetrics"] for s in query.lastProgress["stateOperators"]]
        assert all(any(m.startswith("rocksdb") for m in found) for found in metrics)
    report = jobs.latest_report(spark, os.path.join(run, "report")).where("section = 'duplicates'")
    assert {r["item"]: r["value"] for r in report.collect()} == {"rows": 12 - 4, "id": 12 - 3}
    assert spark.conf.get(jobs.STATE_STORE) != jobs.ROCKSDB


def test_a_trigger_takes_many_small_files(spark, run):
    landing = os.path.join(run, "landing")
    lines = [("a.csv", 1, "id,age")] + [("a.csv", i, f"{i},20000") for i in range(2, 40)]
    source = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    source.repartition(12).write.parquet(os.path.join(landing, "arrival-0"))
    query = jobs.export_files_stream(spark, landing, source.schema, os.path.join(run, "out"),
                                     os.path.join(run, "ckpt"), max_bytes_per_trigger=1 << 30)
    query.awaitTermination()
    assert os.listdir(os.path.join(run, "out", "lines")) == ["batch_id=0"]
    assert jobs.parsed_batches(spark, os.path.join(run, "out")).count() == 38
