"""Each view against reference SQL run by DuckDB over the same Parquet files."""

import pytest

from cohortlens.plans import category_views, exam_views, oracle_sql, quality_views
from tests.compare import assert_same_rows

TABLES = ["exam_records", "coded_exams", "clinics", "events", "lineitem", "documents"]

CASES = [
    (exam_views.status_rate_by_age_per_clinic, oracle_sql.STATUS_RATE_BY_AGE_PER_CLINIC),
    (category_views.category_rate_by_age_per_clinic, oracle_sql.CATEGORY_RATE_BY_AGE_PER_CLINIC),
    (exam_views.status_breakdown_by_region, oracle_sql.STATUS_BREAKDOWN_BY_REGION),
    (quality_views.table_shape, oracle_sql.TABLE_SHAPE),
    (quality_views.column_info, oracle_sql.COLUMN_INFO),
    (quality_views.missing_counts, oracle_sql.MISSING_COUNTS),
    (quality_views.missing_counts_by_clinic, oracle_sql.MISSING_COUNTS_BY_CLINIC),
    (quality_views.duplicate_rows, oracle_sql.DUPLICATE_ROWS),
    (quality_views.duplicate_ids, oracle_sql.DUPLICATE_IDS),
    (quality_views.duplicate_id_groups, oracle_sql.DUPLICATE_ID_GROUPS),
    (quality_views.rule_violations, oracle_sql.RULE_VIOLATIONS),
    (quality_views.rule_violations_without_ap_lo, oracle_sql.RULE_VIOLATIONS_WITHOUT_AP_LO),
    (quality_views.quality_by_clinic, oracle_sql.QUALITY_BY_CLINIC),
    (quality_views.quality_by_source_file, oracle_sql.QUALITY_BY_SOURCE_FILE),
    (quality_views.quality_by_load_day, oracle_sql.QUALITY_BY_LOAD_DAY),
    (quality_views.flag_coercion_audit, oracle_sql.FLAG_COERCION_AUDIT),
    (quality_views.bmi_values, oracle_sql.BMI_VALUES),
    (quality_views.age_band_assignment, oracle_sql.AGE_BAND_ASSIGNMENT),
    (quality_views.lineitem_duplicate_keys, oracle_sql.LINEITEM_DUPLICATE_KEYS),
    (quality_views.documents_duplicate_texts, oracle_sql.DOCUMENTS_DUPLICATE_TEXTS),
    (quality_views.quality_report, oracle_sql.QUALITY_REPORT),
    (quality_views.quality_report_coded_exams, oracle_sql.QUALITY_REPORT_CODED_EXAMS),
    (category_views.category_options_chol, oracle_sql.CATEGORY_OPTIONS_CHOL),
    (category_views.category_options_gluc, oracle_sql.CATEGORY_OPTIONS_GLUC),
    (category_views.category_options_bp_text, oracle_sql.CATEGORY_OPTIONS_BP_TEXT),
    (category_views.category_options_bp_code, oracle_sql.CATEGORY_OPTIONS_BP_CODE),
    (category_views.category_distribution_bp_text, oracle_sql.CATEGORY_DISTRIBUTION_BP_TEXT),
    (category_views.category_distribution_bp_code, oracle_sql.CATEGORY_DISTRIBUTION_BP_CODE),
    (category_views.category_rate_by_age_chol, oracle_sql.CATEGORY_RATE_BY_AGE_CHOL),
    (category_views.category_rate_by_age_gluc, oracle_sql.CATEGORY_RATE_BY_AGE_GLUC),
    (category_views.category_rate_by_age_bp_text, oracle_sql.CATEGORY_RATE_BY_AGE_BP_TEXT),
    (category_views.category_rate_by_age_bp_code, oracle_sql.CATEGORY_RATE_BY_AGE_BP_CODE),
    (category_views.bp_label_catalog, oracle_sql.BP_LABEL_CATALOG),
    (category_views.events_purchase_rate_by_value_band,
     oracle_sql.EVENTS_PURCHASE_RATE_BY_VALUE_BAND),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("view,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_reference_sql(spark, request, folder, view, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(view(spark, data_dir), sql, data_dir, TABLES)
