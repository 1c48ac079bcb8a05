"""Laws that tie the views together, checked on the generated tables."""

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import category_views as cv
from cohortlens.plans import exam_views as ev
from cohortlens.plans import quality_views as qv


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_all_metrics_statuses_partition_the_total(spark, data_dir):
    rows = ev.status_rate_by_age_all_metrics(spark, data_dir)
    per_cell = rows.groupBy("metric", "age_band", "gender_label").agg(
        F.countDistinct("n_total").alias("totals"), F.sum("n_match").alias("matches"),
        F.max("n_total").alias("n_total"), F.count("*").alias("statuses"))
    bad = per_cell.where((F.col("totals") != 1) | (F.col("matches") != F.col("n_total"))
                         | (F.col("statuses") != 2))
    assert bad.count() == 0
    single = ev.status_rate_by_age(spark, data_dir).select(
        "age_band", "gender_label", "n_total", "n_match")
    tagged = rows.where((F.col("metric") == "cardio") & (F.col("status") == 1)).select(
        "age_band", "gender_label", "n_total", "n_match")
    assert single.exceptAll(tagged).count() == 0 and tagged.exceptAll(single).count() == 0


def test_all_options_partition_the_total(spark, data_dir):
    rows = cv.category_rate_by_age_all_options(spark, data_dir)
    per_cell = rows.groupBy("category_var", "age_band", "gender_label").agg(
        F.countDistinct("n_total").alias("totals"), F.sum("n_match").alias("matches"),
        F.max("n_total").alias("n_total"))
    bad = per_cell.where((F.col("totals") != 1) | (F.col("matches") != F.col("n_total")))
    assert bad.count() == 0
    options = cv.category_options_bp_text(spark, data_dir).count()
    bands_by_genders = ev.status_rate_by_age(spark, data_dir).count()
    assert rows.where(F.col("category_var") == "bp_text").count() == options * bands_by_genders


def test_per_clinic_rates_sum_to_the_whole(spark, data_dir):
    per_clinic = ev.status_rate_by_age_per_clinic(spark, data_dir).groupBy(
        "age_band", "gender_label").agg(F.sum("n_total").alias("n_total"),
                                         F.sum("n_match").alias("n_match"))
    whole = ev.status_rate_by_age(spark, data_dir).select(
        "age_band", "gender_label", "n_total", "n_match")
    assert per_clinic.exceptAll(whole).count() == 0 and whole.exceptAll(per_clinic).count() == 0


def test_totals_match_breakdowns(spark, data_dir):
    totals = {(r["metric"], r["status"]): r["total"]
              for r in ev.status_totals(spark, data_dir).collect()}
    for metric in ("smoke", "alco", "active", "cardio"):
        view = getattr(ev, f"status_breakdown_{metric}")(spark, data_dir).collect()
        for r in view:
            assert r["total"] == totals[(metric, r["status"])]
        for status in (1, 0):
            shares = [r["share"] for r in view if r["status"] == status]
            if totals[(metric, status)] > 0:
                assert sum(shares) == pytest.approx(1.0)


def test_clinic_quality_sums_to_rule_counts(spark, data_dir):
    rules = [r["n_violations"] for r in qv.rule_violations(spark, data_dir)
             .orderBy("position").collect()]
    sums = qv.quality_by_clinic(spark, data_dir).agg(
        *[F.sum(c) for c in ("n_hi_below_lo", "n_ap_hi_out", "n_ap_lo_out", "n_height_out",
                             "n_weight_out")]).first()
    assert list(sums) == rules


def test_missing_and_present_add_up(spark, data_dir):
    n_rows = qv.table_shape(spark, data_dir).first()["n_rows"]
    missing = {r["column_name"]: r["n_missing"]
               for r in qv.missing_counts(spark, data_dir).collect()}
    present = {r["column_name"]: r["n_non_null"]
               for r in qv.column_info(spark, data_dir).collect()}
    assert all(missing[c] + present[c] == n_rows for c in missing)
    by_clinic = {r["column_name"]: r["n"] for r in qv.missing_counts_by_clinic(spark, data_dir)
                 .groupBy("column_name").agg(F.sum("n_missing").alias("n")).collect()}
    assert by_clinic == missing


def test_duplicate_groups_explain_duplicate_ids(spark, data_dir):
    groups = qv.duplicate_id_groups(spark, data_dir)
    surplus = groups.agg(F.sum(F.col("n_rows") - 1)).first()[0] or 0
    assert surplus == qv.duplicate_ids(spark, data_dir).first()[0]
    assert groups.where((F.col("n_versions") < 1)
                        | (F.col("n_versions") > F.col("n_rows"))).count() == 0


def test_flag_audit_partitions_rows(spark, data_dir):
    for r in qv.flag_coercion_audit(spark, data_dir).collect():
        parts = (r["n_null_raw"] + r["n_not_number"] + r["n_clipped_low"] + r["n_clipped_high"]
                 + r["n_fractional"] + r["n_zero"] + r["n_one"])
        assert parts == r["n_rows"]


def test_review_flags_match_rule_counts(spark, data_dir):
    flagged = qv.flag_rule_violations(spark, data_dir)
    counts = [flagged.where(c).count() for c in ("hi_below_lo", "ap_hi_out", "ap_lo_out",
                                                 "height_out", "weight_out")]
    rules = [r["n_violations"] for r in qv.rule_violations(spark, data_dir)
             .orderBy("position").collect()]
    assert counts == rules


def test_approximate_distinct_ids(spark, data_dir):
    exams = spark.read.parquet(f"{data_dir}/exam_records.parquet")
    exact = exams.select("id").distinct().count()
    est = qv.approx_distinct_ids(spark, data_dir).first()
    assert est["n_rows"] == exams.count()
    assert abs(est["approx_distinct_ids"] - exact) <= 0.02 * exact
    per = qv.approx_distinct_ids_by_clinic(spark, data_dir).join(
        exams.groupBy("clinic_id").agg(F.countDistinct("id").alias("exact")), "clinic_id")
    rows = per.collect()
    close = [abs(r["approx_distinct_ids"] - r["exact"]) <= 0.05 * r["exact"] for r in rows]
    assert sum(close) >= 0.95 * len(rows)
    assert all(r["approx_distinct_ids"] <= r["n_rows"] for r in rows)


def test_prepare_keeps_every_row(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/exam_records.parquet")
    prepared = ev.prepare_exams(spark, data_dir)
    assert prepared.count() == raw.count()
    assert prepared.columns == raw.columns + ["age_years", "gender_label", "chol_label",
                                              "gluc_label"]
    flags = prepared.agg(*[F.count_if((F.col(c) < 0) | (F.col(c) > 1)).alias(c)
                           for c in ("smoke", "alco", "active", "cardio")]).first()
    assert list(flags) == [0, 0, 0, 0]


def test_pressure_key_follows_the_column_type(spark, data_dir):
    exams = ev.prepared_exams(spark, data_dir, ev.EXAMS)
    coded = ev.prepared_exams(spark, data_dir, ev.CODED_EXAMS)
    for table, fixed in ((exams, "bp_text"), (coded, "bp_code")):
        for view in (cv.category_options_view, cv.category_distribution_view,
                     cv.category_rate_by_age_view):
            assert sorted(view(table, "bp").collect()) == sorted(view(table, fixed).collect())
    with pytest.raises(ValueError, match="bp"):
        cv.category_options_view(exams, "pressure")


@pytest.mark.parametrize("key", ["chol", "gluc", "bp_text", "bp_code"])
def test_per_clinic_category_rates_sum_to_the_whole(spark, data_dir, key):
    table = ev.CODED_EXAMS if key == "bp_code" else ev.EXAMS
    prepared = ev.prepared_exams(spark, data_dir, table)
    per_clinic = cv.category_rate_by_age_per_clinic_view(prepared, key)
    whole = cv.category_rate_by_age_view(prepared, key)
    summed = {(r["age_band"], r["gender_label"]): (r["t"], r["m"]) for r in per_clinic.groupBy(
        "age_band", "gender_label").agg(F.sum("n_total").alias("t"), F.sum("n_match").alias("m"))
        .collect()}
    expected = {(r["age_band"], r["gender_label"]): (r["n_total"], r["n_match"])
                for r in whole.collect()}
    assert summed == expected
    default = cv.category_options_view(prepared, key).where("position = 1").collect()
    values = {r["value"] for r in per_clinic.select("value").distinct().collect()}
    assert values == ({default[0]["value"]} if default else set())


def test_load_day_quality_adds_up(spark, data_dir):
    by_day = qv.quality_by_load_day(spark, data_dir)
    totals = by_day.agg(*[F.sum(c).alias(c) for c in by_day.columns if c.startswith("n_")]).first()
    rules = {r["rule"]: r["n_violations"] for r in qv.rule_violations(spark, data_dir).collect()}
    rows = spark.read.parquet(f"{data_dir}/exam_records.parquet").count()
    assert totals["n_rows"] == rows
    assert totals["n_hi_below_lo"] + totals["n_ap_hi_out"] + totals["n_ap_lo_out"] \
        + totals["n_height_out"] + totals["n_weight_out"] == sum(v or 0 for v in rules.values())


def test_ordinals_follow_the_order_however_the_rows_lie(spark, data_dir):
    from cohortlens.operators.categories import pressure_label_category, with_ordinal
    cat = pressure_label_category()
    raw = spark.read.parquet(f"{data_dir}/exam_records.parquet")
    labels = raw.select(cat.expr.alias("category")).where("category IS NOT NULL").distinct()
    order = list(cat.order)
    small = with_ordinal(labels, order, "position")
    spread = with_ordinal(labels.repartition(7), order, "position")
    got_small = sorted((r["position"], r["category"]) for r in small.collect())
    got_spread = sorted((r["position"], r["category"]) for r in spread.collect())
    assert got_small == got_spread
    assert [p for p, _ in got_small] == list(range(1, len(got_small) + 1))
