import pytest

from cohortlens.plans import exam_views, oracle_sql
from tests.compare import assert_same_rows

CASES = [
    ("status_rate_by_age", oracle_sql.STATUS_RATE_BY_AGE),
    ("status_rate_by_age_negative", oracle_sql.STATUS_RATE_BY_AGE_NEGATIVE),
    ("status_breakdown_smoke", oracle_sql.STATUS_BREAKDOWN_SMOKE),
    ("status_breakdown_alco", oracle_sql.STATUS_BREAKDOWN_ALCO),
    ("status_breakdown_active", oracle_sql.STATUS_BREAKDOWN_ACTIVE),
    ("status_breakdown_cardio", oracle_sql.STATUS_BREAKDOWN_CARDIO),
    ("status_totals", oracle_sql.STATUS_TOTALS),
    ("category_distribution_chol", oracle_sql.CATEGORY_DISTRIBUTION_CHOL),
    ("category_distribution_gluc", oracle_sql.CATEGORY_DISTRIBUTION_GLUC),
    ("category_by_status_crosstab", oracle_sql.CATEGORY_BY_STATUS_CROSSTAB),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_view_matches_reference_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    df = getattr(exam_views, name)(spark, data_dir)
    assert_same_rows(df, sql, data_dir, ["exam_records", "coded_exams", "clinics"])
