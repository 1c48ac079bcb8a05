"""Dashboard views over the prepared exam records: breakdowns and rates by age.

Each view is a function of (spark, data_dir) that reads the tables under `data_dir`
and returns a lazy DataFrame; the `*_view` functions take a prepared DataFrame so
that the same logic runs on any table with the preset's columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.functions import to_status
from cohortlens.operators.axes import age_band_axis, gender_axis, level_axis, status_axis
from cohortlens.operators.cohorts import (Measure, axis, band_rates, crosstab,
                                          crosstab_counts, crosstab_rows, sum_wide)
from cohortlens.operators.prepare import prepare
from cohortlens.sources import read_table

EXAMS = "exam_records"
CODED_EXAMS = "coded_exams"
CLINICS = "clinics"


def prepared_exams(spark: SparkSession, data_dir: str, table: str = EXAMS) -> DataFrame:
    """The exam table with flags coerced and clipped and the four derived columns."""
    return prepare(read_table(spark, data_dir, table))


def _check_flag(df: DataFrame, metric: str) -> None:
    if metric not in df.columns:
        raise ValueError(f"no flag column {metric!r}; the table has {df.columns}")


# ---------------------------------------------------------------------------
# Positives and negatives of a flag by gender
# ---------------------------------------------------------------------------

def status_breakdown_view(prepared: DataFrame, metric: str) -> DataFrame:
    """Four rows: status 1 and 0 by gender, with each gender's share of the status."""
    _check_flag(prepared, metric)
    return crosstab(prepared, status_axis(metric), gender_axis(),
                    counted=F.col(metric).isNotNull())


def status_breakdown_smoke(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_breakdown_view(prepared_exams(spark, data_dir), "smoke")


def status_breakdown_alco(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_breakdown_view(prepared_exams(spark, data_dir), "alco")


def status_breakdown_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_breakdown_view(prepared_exams(spark, data_dir), "active")


def status_breakdown_cardio(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_breakdown_view(prepared_exams(spark, data_dir), "cardio")


def status_totals_view(prepared: DataFrame,
                       metrics: Sequence[str] = presets.FLAG_COLUMNS) -> DataFrame:
    """Rows per status of each flag among rows with a known gender: the bar totals."""
    known = F.col("gender_label").isin(*presets.GENDERS.values)
    aggs, structs = [], []
    for metric in metrics:
        _check_flag(prepared, metric)
        for status in presets.STATUS_LABELS:
            name = f"_{metric}_{status}"
            hit = known & F.col(metric).isNotNull() & (to_status(metric) == status)
            aggs.append(F.count_if(F.coalesce(hit, F.lit(False))).alias(name))
            structs.append(F.struct(F.lit(metric).alias("metric"),
                                    F.lit(status).alias("status"),
                                    F.col(name).cast("bigint").alias("total")))
    return prepared.agg(*aggs).select(F.inline(F.array(*structs)))


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_totals_view(prepared_exams(spark, data_dir))


def status_breakdown_by_region_view(prepared: DataFrame, clinics: DataFrame,
                                    metric: str = "cardio") -> DataFrame:
    """The breakdown within each clinic region.

    Counts are aggregated per clinic first, so only one small row per clinic meets
    the clinics table in the join; the region totals are sums of those rows.
    """
    _check_flag(prepared, metric)
    status = axis(to_status(F.col(metric)), tuple(presets.STATUS_LABELS), "status",
                  label_name="status_label", labels=tuple(presets.STATUS_LABELS.values()))
    gender = axis(F.col("gender_label"), presets.GENDERS.values, "gender_label")
    per_clinic = crosstab_counts(prepared, status, gender, F.col(metric).isNotNull(),
                                 by=["clinic_id"])
    regions = clinics.select("clinic_id", "region")
    with_region = per_clinic.join(regions, "clinic_id", "left")
    per_region = sum_wide(with_region.drop("clinic_id"), ["region"])
    return crosstab_rows(per_region, status, gender, by=["region"])


def status_breakdown_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_breakdown_by_region_view(prepared_exams(spark, data_dir),
                                           read_table(spark, data_dir, CLINICS))


# ---------------------------------------------------------------------------
# Rate of a flag status by age band and gender
# ---------------------------------------------------------------------------

def status_measure(metric: str, status: int, tagged: bool = False) -> Measure:
    tags = (("metric", metric, None), ("status", status, "int")) if tagged else ()
    flag = F.col(metric)
    return Measure(flag.isNotNull(), to_status(flag) == status, tags)


def status_rate_by_age_view(prepared: DataFrame, metric: str = "cardio",
                            status: int = 1) -> DataFrame:
    """Share of each age band and gender that has the chosen status of a flag."""
    _check_flag(prepared, metric)
    return band_rates(prepared, age_band_axis(), gender_axis(),
                      [status_measure(metric, status)])


def status_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default view: share of exams with cardiovascular disease by age and gender."""
    return status_rate_by_age_view(prepared_exams(spark, data_dir), "cardio", 1)


def status_rate_by_age_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_rate_by_age_view(prepared_exams(spark, data_dir), "cardio", 0)


def status_rate_by_age_all_metrics_view(
        prepared: DataFrame, metrics: Sequence[str] = presets.FLAG_COLUMNS) -> DataFrame:
    """Every flag and both statuses from one aggregate, tagged with metric and status."""
    for metric in metrics:
        _check_flag(prepared, metric)
    measures = [status_measure(m, s, tagged=True)
                for m in metrics for s in presets.STATUS_LABELS]
    return band_rates(prepared, age_band_axis(), gender_axis(), measures)


def status_rate_by_age_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_rate_by_age_all_metrics_view(prepared_exams(spark, data_dir))


def status_rate_by_age_per_clinic_view(prepared: DataFrame, metric: str = "cardio",
                                       status: int = 1) -> DataFrame:
    """The rate view per clinic, on the grid of genders seen in the whole table."""
    _check_flag(prepared, metric)
    return band_rates(prepared, age_band_axis(), gender_axis(),
                      [status_measure(metric, status)], by=["clinic_id"])


def status_rate_by_age_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_rate_by_age_per_clinic_view(prepared_exams(spark, data_dir))


# ---------------------------------------------------------------------------
# Declared levels (cholesterol, glucose): distribution by gender, status crosstab
# ---------------------------------------------------------------------------

def level_distribution_view(prepared: DataFrame, label_col: str) -> DataFrame:
    """Six rows: each level by gender, with each gender's share of the level."""
    return crosstab(prepared, level_axis(label_col), gender_axis())


def category_distribution_chol(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_distribution_view(prepared_exams(spark, data_dir), "chol_label")


def category_distribution_gluc(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_distribution_view(prepared_exams(spark, data_dir), "gluc_label")


def level_by_status_view(prepared: DataFrame, label_col: str = "chol_label",
                         metric: str = "cardio") -> DataFrame:
    """Each level against status 1 and 0, with each status's share within the level."""
    _check_flag(prepared, metric)
    status = axis(to_status(F.col(metric)), tuple(presets.STATUS_LABELS), "status",
                  "status_order")
    return crosstab(prepared, level_axis(label_col), status,
                    counted=F.col(metric).isNotNull())


def category_by_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_by_status_view(prepared_exams(spark, data_dir))


# ---------------------------------------------------------------------------
# The prepared tables themselves
# ---------------------------------------------------------------------------

def write_prepared(spark: SparkSession, data_dir: str, table: str,
                   out_dir: str | None = None) -> DataFrame:
    """Prepares `table`, writes it as a Parquet table and returns a scan of it."""
    from cohortlens.session import fresh_output_dir
    from cohortlens.sources import write_table
    target = out_dir or fresh_output_dir(spark, f"prepared_{table}")
    return write_table(prepared_exams(spark, data_dir, table), target)


def prepare_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exam record with coerced flags, age in years and labels, as a written table."""
    return write_prepared(spark, data_dir, EXAMS)


def prepare_coded_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same preparation for the exports with numeric pressure codes."""
    return write_prepared(spark, data_dir, CODED_EXAMS)
