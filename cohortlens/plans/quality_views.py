"""Quality views over the exam tables: profile, duplicates, rules and their breakdowns.

Views whose job is to leave a table behind (the report, the review list) write it
under the session's shared folder and return a scan of the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.functions import utc_day
from cohortlens.operators import quality
from cohortlens.operators.measures import with_age_band, with_bmi
from cohortlens.plans.exam_views import CODED_EXAMS, EXAMS, prepared_exams
from cohortlens.session import fresh_output_dir
from cohortlens.sources import read_table, write_table

REVIEW_COLUMNS = ("id", "clinic_id", "source_file", "loaded_at", "ap_hi", "ap_lo", "height",
                  "weight")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shape(prepared_exams(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_info(prepared_exams(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_counts(prepared_exams(spark, data_dir))


def missing_counts_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_counts_by(prepared_exams(spark, data_dir), "clinic_id")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(prepared_exams(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(read_table(spark, data_dir, EXAMS), [presets.ID_COLUMN])


def duplicate_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_groups(prepared_exams(spark, data_dir), presets.ID_COLUMN)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_violations(read_table(spark, data_dir, EXAMS))


def rule_violations_without_ap_lo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule report on an export that lacks the diastolic pressure column."""
    return quality.rule_violations(read_table(spark, data_dir, EXAMS).drop("ap_lo"))


def flag_rule_violations(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Writes the rows breaking at least one rule as a review table and returns it."""
    flagged = quality.flag_rule_violations(read_table(spark, data_dir, EXAMS), REVIEW_COLUMNS)
    return write_table(flagged, out_dir or fresh_output_dir(spark, "rule_review"))


def quality_report_of(spark: SparkSession, data_dir: str, table: str,
                      out_dir: str | None = None) -> DataFrame:
    """Prepares `table`, writes its quality report as a table and returns the report."""
    report = quality.quality_report(prepared_exams(spark, data_dir, table))
    return write_table(report, out_dir or fresh_output_dir(spark, f"quality_report_{table}"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report_of(spark, data_dir, EXAMS)


def quality_report_coded_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report_of(spark, data_dir, CODED_EXAMS)


def quality_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_by(prepared_exams(spark, data_dir), "clinic_id")


def quality_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_by(prepared_exams(spark, data_dir), "source_file")


def quality_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures per UTC day of loading, to see when exports start to degrade."""
    exams = prepared_exams(spark, data_dir)
    return quality.quality_by(exams.withColumn("load_day", utc_day("loaded_at")), "load_day")


def flag_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_coercion_audit(read_table(spark, data_dir, EXAMS))


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_keys(read_table(spark, data_dir, EXAMS))


def approx_distinct_ids_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_keys(read_table(spark, data_dir, EXAMS), by="clinic_id")


def bmi_values(spark: SparkSession, data_dir: str) -> DataFrame:
    exams = read_table(spark, data_dir, EXAMS).select("id", "height", "weight")
    return with_bmi(exams)


def age_band_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    exams = read_table(spark, data_dir, EXAMS).select("id", "age")
    return with_age_band(exams).select("id", "age", "age_years", "age_band", "age_band_order")


def lineitem_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate count on the composite key (l_orderkey, l_linenumber)."""
    return quality.duplicate_keys(read_table(spark, data_dir, "lineitem"),
                                  ["l_orderkey", "l_linenumber"])


def documents_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate count on the full text of each document, compared exactly."""
    return quality.duplicate_keys(read_table(spark, data_dir, "documents"), ["text"])


