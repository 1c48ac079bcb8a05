"""The dashboard snapshot writes every view, and each written view equals the view itself."""

import os

from cohortlens.plans import category_views as cv
from cohortlens.plans import exam_views as ev
from cohortlens.plans import quality_views as qv
from cohortlens.plans import snapshot


def test_snapshot_writes_every_view(spark, sf001, tmp_path):
    out = str(tmp_path / "snapshot")
    index = {r["view"]: r for r in snapshot.write_snapshot(spark, sf001, out).collect()}
    exams = ev.prepared_exams(spark, sf001)
    coded = ev.prepared_exams(spark, sf001, ev.CODED_EXAMS)
    raw = spark.read.parquet(os.path.join(sf001, "exam_records.parquet"))
    expected = snapshot.snapshot_views(exams, coded, raw)
    assert set(index) == set(expected)
    for name, row in index.items():
        assert row["n_rows"] == spark.read.parquet(row["path"]).count(), name

    direct = {
        "status_breakdown_cardio": ev.status_breakdown_cardio(spark, sf001),
        "category_options_bp_text": cv.category_options_bp_text(spark, sf001),
        "category_rate_by_age_all_options": cv.category_rate_by_age_all_options(spark, sf001),
        "quality_report": qv.quality_report(spark, sf001),
    }
    for name, view in direct.items():
        written = spark.read.parquet(index[name]["path"])
        assert sorted(written.collect()) == sorted(view.select(*written.columns).collect()), name
