"""The disease model on held-out rows, and the shape of the physical plans."""

from cohortlens.plans import category_views, exam_views, quality_views, risk_model


def test_model_beats_chance_on_held_out_rows(spark, sf001):
    scored = risk_model.cardio_risk_model(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/exam_records.parquet").count()
    assert risk_model.held_out_auc(scored) > 0.69


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_plans(spark, sf001):
    for view in (exam_views.status_rate_by_age, exam_views.status_breakdown_cardio,
                 quality_views.quality_by_clinic, category_views.category_rate_by_age_bp_text):
        plan = _plan(view(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rate_view_scans_only_its_columns(spark, sf001):
    plan = _plan(exam_views.status_rate_by_age(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<age:bigint,gender:int,cardio:int>" in plan


def test_rule_report_is_one_scan(spark, sf001):
    plan = _plan(quality_views.rule_violations(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "Exchange hashpartitioning" not in plan


def test_held_out_quality_matches_python(spark):
    import math
    # Made-up scored rows: certain and wrong predictions, a missing label, training rows,
    # and a clinic with a single held-out row.
    rows = [(1, 10, 1, True, 0.9, 1), (2, 10, 0, True, 0.2, 0), (3, 10, 1, True, 0.4, 0),
            (4, 10, 0, True, 1.0, 1), (5, 10, None, True, 0.5, 1), (6, 10, 1, False, 0.1, 0),
            (7, 20, 1, True, 0.0, 0), (8, 30, 0, False, 0.3, 0)]
    scored = spark.createDataFrame(
        rows, "id long, clinic_id long, cardio int, held_out boolean, probability double, "
              "prediction int")
    got = {r["clinic_id"]: r.asDict() for r in risk_model.held_out_quality_by(scored).collect()}
    eps = risk_model.LOG_LOSS_EPSILON
    expected = {}
    for clinic in {r[1] for r in rows}:
        kept = [r for r in rows if r[1] == clinic and r[3] and r[2] is not None]
        if not kept:
            continue
        n = len(kept)
        clipped = [min(max(r[4], eps), 1 - eps) for r in kept]
        expected[clinic] = {
            "n_held_out": n, "n_positive": sum(r[2] for r in kept),
            "observed_rate": sum(r[2] for r in kept) / n,
            "mean_probability": sum(r[4] for r in kept) / n,
            "accuracy": sum(r[5] == r[2] for r in kept) / n,
            "brier_score": sum((r[4] - r[2]) ** 2 for r in kept) / n,
            "log_loss": -sum(r[2] * math.log(q) + (1 - r[2]) * math.log(1 - q)
                             for r, q in zip(kept, clipped)) / n}
    assert got.keys() == expected.keys()
    for clinic, want in expected.items():
        for name, value in want.items():
            assert math.isclose(got[clinic][name], value, rel_tol=1e-12), (clinic, name)


def test_held_out_quality_weights_add_up(spark, sf001):
    by_clinic = risk_model.cardio_risk_model_by_clinic(spark, sf001)
    totals = by_clinic.selectExpr("sum(n_held_out) AS n", "sum(accuracy * n_held_out) AS hits")
    row = totals.first()
    assert row["n"] > 0 and 0.5 < row["hits"] / row["n"] <= 1.0
