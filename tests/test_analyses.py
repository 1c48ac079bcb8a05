"""Cleaned exams and the analyses of disease: reference SQL, and plain computations on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.prepare import prepare
from cohortlens.operators.ranks import exact_quantiles, roc_areas, running_totals
from cohortlens.plans import analysis_sql, clean_exams, disease_views, exam_views, quality_views, risk_model
from tests.compare import assert_same_rows

CASES = [
    (clean_exams.clean_exams, analysis_sql.CLEAN_EXAMS),
    (clean_exams.exam_profile_by_disease, analysis_sql.EXAM_PROFILE_BY_DISEASE),
    (clean_exams.exam_field_correlations, analysis_sql.EXAM_FIELD_CORRELATIONS),
    (disease_views.risk_factor_odds_ratios, analysis_sql.RISK_FACTOR_ODDS_RATIOS),
    (disease_views.disease_ratio_by_clinic, analysis_sql.DISEASE_RATIO_BY_CLINIC),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("view,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_reference_sql(spark, request, folder, view, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(view(spark, data_dir), sql, data_dir, ["exam_records", "coded_exams"])


def test_clean_rows_and_rejects_cover_every_distinct_row(spark, odd, tmp_path):
    prepared = exam_views.prepared_exams(spark, odd)
    tables = clean_exams.clean_to_tables(prepared.union(prepared), str(tmp_path / "out"))
    assert tables["clean"].count() + tables["rejects"].count() == (
        prepared.count() - quality_views.duplicate_rows(spark, odd).first()[0])
    assert tables["rejects"].where("size(broken_rules) = 0").isEmpty()
    broken = {r[0]: r[1] for r in tables["rejects"].select(F.explode("broken_rules").alias("rule")).groupBy("rule").count().collect()}
    want = quality_views.quality.rule_violations(prepared.distinct())
    assert broken == {r["rule"]: r["n_violations"] for r in want.collect() if r["n_violations"]}


def test_analyses_of_no_exams(spark, odd):
    none = exam_views.prepared_exams(spark, odd).where("false")
    assert [r["n"] for r in clean_exams.profile_by_disease(none).collect()] == [0] * 12
    assert [tuple(r)[2:] for r in clean_exams.field_correlations(none).collect()] == [(0, None)] * 66
    assert [tuple(r)[2:] for r in disease_views.odds_ratios(none).collect()] == [(0, 0, None)] * 11


def _groups(spark):
    """Made-up scores: a group with most rows, many ties, a group of one row and one of a single kind."""
    chance = random.Random(5)
    rows = [("large", chance.randrange(40) / 8, chance.random() < 0.4) for _ in range(3000)]
    rows += [("small", chance.random(), chance.random() < 0.5) for _ in range(200)]
    rows += [("one", 2.0, True), ("sick", 1.0, True), ("sick", 3.0, True)]
    return rows, spark.createDataFrame(rows, "g string, v double, hit boolean").repartition(7)


def test_quantiles_equal_numpy(spark):
    rows, df = _groups(spark)
    df = df.union(spark.createDataFrame([("large", None, True)], df.schema))
    shares = {"low": 0.0, "q1": 0.25, "odd": 0.37, "high": 1.0}
    got = {r["g"]: [r[c] for c in shares] for r in exact_quantiles(df, ["g"], "v", shares).collect()}
    for g in {r[0] for r in rows}:
        assert np.allclose(got[g], np.quantile([r[1] for r in rows if r[0] == g], list(shares.values())))


def test_roc_areas_equal_all_pairs(spark):
    rows, df = _groups(spark)
    got = {r["g"]: r for r in roc_areas(df, ["g"], "v", F.col("hit")).collect()}
    for g in {r[0] for r in rows}:
        one = np.array([v for k, v, hit in rows if k == g and hit])
        two = np.array([v for k, v, hit in rows if k == g and not hit])
        assert (got[g]["n_positive"], got[g]["n_negative"]) == (len(one), len(two))
        if len(one) and len(two):
            pairs = np.sign(one[:, None] - two)
            assert abs(got[g]["auc"] - (pairs.mean() + 1) / 2) < 1e-12
        else:
            assert got[g]["auc"] is None


def test_no_task_sorts_a_whole_group(spark):
    df = spark.range(5000).select(F.lit(1).alias("g"), F.col("id").alias("v"))
    totals = running_totals(df, ["g"], "v", {"n": F.lit(1)})
    assert totals.where("n_before != v").isEmpty()
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(g" in plan and all(
        "_range" in line for line in plan.splitlines() if "windowspecdefinition(g" in line)


def test_an_exam_has_no_influence_on_its_own_risk(spark, sf001):
    exams = spark.read.parquet(f"{sf001}/exam_records.parquet").where("cardio is not null").limit(4000)
    turned = exams.withColumn("cardio", F.when(F.col("id") % 2 == 0, 1 - F.col("cardio")).otherwise(F.col("cardio")))
    fold = F.pmod(F.xxhash64("id"), F.lit(2))
    # Only the labels of one fold change, so only the risks of the other may.
    mixed = exams.where(fold == 0).union(turned.where(fold == 1))

    def risks(rows):
        frame = risk_model.model_frame(prepare(rows)).coalesce(1).orderBy("id", *risk_model.FEATURES)
        scored = risk_model.cross_fitted(frame).where(fold == 1).orderBy("id", "probability")
        return np.array([r[0] for r in scored.select("probability").collect()])

    assert np.allclose(risks(exams), risks(mixed))


def test_roc_area_of_every_clinic(spark, sf001):
    areas = risk_model.cardio_risk_model_auc_by_clinic(spark, sf001).toPandas()
    exams = exam_views.prepared_exams(spark, sf001)
    assert sorted(areas["clinic_id"]) == sorted(r[0] for r in exams.select("clinic_id").distinct().collect())
    assert areas["n_positive"].sum() + areas["n_negative"].sum() == exams.where("cardio is not null").count()
    plain = roc_areas(exams.where("cardio is not null").withColumn("ap", F.coalesce("ap_hi", F.lit(-1 << 40))),
                      ["clinic_id"], "ap", F.col("cardio") == 1).toPandas()
    mean = lambda a: (a["auc"].fillna(0) * a["n_positive"] * a["n_negative"]).sum() / (a["n_positive"] * a["n_negative"]).sum()
    assert mean(areas) > mean(plain)
