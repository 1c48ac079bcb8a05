"""Category views: options, distributions by gender and rates by age band.

Cholesterol and glucose have declared levels. The pressure category is observed:
exam_records carries it as a hand-written label, coded_exams as a numeric code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import presets
from cohortlens.functions import band_order
from cohortlens.operators.axes import age_band_axis, gender_axis
from cohortlens.operators.categories import (declared_options, declared_rates,
                                             observed_distribution, observed_options,
                                             observed_rates,
                                             pressure_code_category, pressure_label_category,
                                             with_ordinal)
from cohortlens.operators.cohorts import Measure, axis, band_axis, band_rates
from cohortlens.plans.exam_views import CODED_EXAMS, EXAMS, prepared_exams
from cohortlens.sources import read_table

# Category variables: key -> (table, kind, column holding the category).
CATEGORY_VARIABLES = {
    "chol": (EXAMS, "declared", "chol_label"),
    "gluc": (EXAMS, "declared", "gluc_label"),
    "bp_text": (EXAMS, "label", "bp_category_encoded"),
    "bp_code": (CODED_EXAMS, "code", "bp_category_encoded"),
}
# The pressure category of any table: a numeric column holds codes, any other labels.
PRESSURE_KEY = "bp"
PRESSURE_COLUMN = "bp_category_encoded"


def _variable(key: str):
    if key not in CATEGORY_VARIABLES:
        raise ValueError(f"unknown category variable {key!r}; use one of "
                         f"{sorted([*CATEGORY_VARIABLES, PRESSURE_KEY])}")
    return CATEGORY_VARIABLES[key]


def _resolve(prepared: DataFrame, key: str) -> tuple[str, str]:
    """The kind and column of a variable; `bp` takes its kind from the column's type."""
    if key == PRESSURE_KEY:
        numeric = (PRESSURE_COLUMN in prepared.columns
                   and isinstance(prepared.schema[PRESSURE_COLUMN].dataType, T.NumericType))
        return ("code" if numeric else "label"), PRESSURE_COLUMN
    _, kind, column = _variable(key)
    return kind, column


def _observed(kind: str, column: str):
    return pressure_label_category(column) if kind == "label" else pressure_code_category(column)


def _empty_like(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


OPTIONS_SCHEMA = "position int, value string, label string, is_default boolean"
DISTRIBUTION_SCHEMA = ("category string, category_order int, gender_label string, "
                       "gender_order int, n bigint, total bigint, share double")
RATE_SCHEMA = ("age_band string, age_band_order int, gender_label string, gender_order int, "
               "n_total bigint, n_match bigint, proportion double")
PER_CLINIC_RATE_SCHEMA = "clinic_id bigint, category_var string, value string, " + RATE_SCHEMA


def category_options_view(prepared: DataFrame, key: str) -> DataFrame:
    """Ordered options of a category variable and the default (position 1)."""
    kind, column = _resolve(prepared, key)
    if column not in prepared.columns:
        return _empty_like(prepared, OPTIONS_SCHEMA)
    if kind == "declared":
        return declared_options(prepared, column)
    return observed_options(prepared, _observed(kind, column))


def category_distribution_view(prepared: DataFrame, key: str) -> DataFrame:
    """Rows per category and gender with each gender's share of the category."""
    kind, column = _resolve(prepared, key)
    if kind == "declared":
        from cohortlens.plans.exam_views import level_distribution_view
        return level_distribution_view(prepared, column)
    if column not in prepared.columns:
        return _empty_like(prepared, DISTRIBUTION_SCHEMA)
    return observed_distribution(prepared, _observed(kind, column), gender_axis())


def category_rate_by_age_view(prepared: DataFrame, key: str, value: str | None = None) -> DataFrame:
    """Share of each age band and gender in the category `value` of the variable, by default its
    first option. A value that never occurs has no matches."""
    kind, column = _resolve(prepared, key)
    if column not in prepared.columns:
        return _empty_like(prepared, RATE_SCHEMA)
    if value is not None:
        category = F.col(column) if kind == "declared" else _observed(kind, column).expr
        known = category.isin(*presets.LEVELS.values) if kind == "declared" else category.isNotNull()
        return band_rates(prepared, age_band_axis(), gender_axis(), [Measure(known, category == F.lit(value))])
    if kind == "declared":
        return declared_rates(prepared, column, age_band_axis(), gender_axis())
    return observed_rates(prepared, _observed(kind, column), age_band_axis(), gender_axis())


def category_rate_by_age_per_clinic_view(prepared: DataFrame, key: str = "chol",
                                         value: str | None = None) -> DataFrame:
    """The rate of one option by age band and gender, computed separately for every clinic.

    The option is `value`, or else the default option of the whole table, read by a
    scalar subquery, so every clinic is measured against the same choice. Genders
    shown are those present in the whole table. One scan with partial aggregation per
    (clinic, band, gender) cell: a clinic with a third of the rows still leaves every
    task as a few cell counters.
    """
    kind, column = _resolve(prepared, key)
    if column not in prepared.columns:
        return _empty_like(prepared, PER_CLINIC_RATE_SCHEMA)
    if kind == "declared":
        category = F.col(column)
        known = category.isin(*presets.LEVELS.values)
    else:
        category = _observed(kind, column).expr
        known = category.isNotNull()
    if value is not None:
        chosen = F.lit(value)
    else:
        options = category_options_view(prepared, key)
        chosen = options.where(F.col("position") == 1).select("value").scalar()
    rows = band_rates(prepared, age_band_axis(), gender_axis(),
                      [Measure(known, category == chosen)], by=["clinic_id"])
    return rows.where(chosen.isNotNull()).select(
        "clinic_id", F.lit(key).alias("category_var"), chosen.alias("value"),
        *[c for c in rows.columns if c != "clinic_id"])


def category_rate_by_age_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rate_by_age_per_clinic_view(_prepared_for(spark, data_dir, "chol"), "chol")


def category_rate_all_options_view(prepared: DataFrame, key: str) -> DataFrame:
    """Rates for every option of the variable, tagged with category_var and value."""
    kind, column = _resolve(prepared, key)
    if column not in prepared.columns:
        return _empty_like(prepared, "category_var string, value string, " + RATE_SCHEMA)
    if kind == "declared":
        rows = declared_rates(prepared, column, age_band_axis(), gender_axis(),
                              default_only=False)
    else:
        rows = observed_rates(prepared, _observed(kind, column), age_band_axis(),
                              gender_axis(), default_only=False)
    return rows.select(F.lit(key).alias("category_var"), *rows.columns)


def _prepared_for(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    table, _, _ = _variable(key)
    return prepared_exams(spark, data_dir, table)


def category_options_chol(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_options_view(_prepared_for(spark, data_dir, "chol"), "chol")


def category_options_gluc(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_options_view(_prepared_for(spark, data_dir, "gluc"), "gluc")


def category_options_bp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_options_view(read_table(spark, data_dir, EXAMS), "bp_text")


def category_options_bp_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_options_view(read_table(spark, data_dir, CODED_EXAMS), "bp_code")


def category_distribution_bp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_distribution_view(_prepared_for(spark, data_dir, "bp_text"), "bp_text")


def category_distribution_bp_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_distribution_view(_prepared_for(spark, data_dir, "bp_code"), "bp_code")


def category_rate_by_age_chol(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rate_by_age_view(_prepared_for(spark, data_dir, "chol"), "chol")


def category_rate_by_age_gluc(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rate_by_age_view(_prepared_for(spark, data_dir, "gluc"), "gluc")


def category_rate_by_age_bp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rate_by_age_view(_prepared_for(spark, data_dir, "bp_text"), "bp_text")


def category_rate_by_age_bp_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rate_by_age_view(_prepared_for(spark, data_dir, "bp_code"), "bp_code")


def category_rate_by_age_all_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every option of every category variable in one table."""
    parts = [category_rate_all_options_view(_prepared_for(spark, data_dir, key), key)
             for key in CATEGORY_VARIABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def bp_label_catalog_view(exams: DataFrame, column: str = "bp_category_encoded") -> DataFrame:
    """Pressure labels after stripping: rank, order, rows and distinct raw spellings.

    Raw spellings are counted first (one small row per spelling), then folded into
    their stripped category, so the text is shuffled once and only as distinct values.
    """
    cat = pressure_label_category(column)
    raw = exams.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("_n"))
    per_cat = raw.select(cat.expr.alias("category"), "_n").groupBy("category").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_raw_forms"))
    numbered = with_ordinal(per_cat, list(cat.order), "category_order")
    return numbered.select("category", cat.order[0].alias("rank"), "category_order",
                           "n_rows", "n_raw_forms")


def bp_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return bp_label_catalog_view(read_table(spark, data_dir, EXAMS))


def value_band_rate_view(events: DataFrame, value: str = "value", group: str = "user_id",
                         category: str = "event_type", match: str = "purchase") -> DataFrame:
    """Share of rows whose `category` is exactly `match`, by band of `value` and key parity.

    The bands are the age preset's edges and labels; the group is `group` modulo 2 with
    the sign of the key, so its levels are -1, 0 and 1. The rate kernel is the same as
    for exams: one aggregate and zero-filled cells.
    """
    band = band_axis(band_order(value, presets.AGE_BANDS), presets.AGE_BANDS.labels,
                     "value_band", "band_order")
    parity = axis(F.col(group) % 2, (-1, 0, 1), "user_parity", dtype="bigint")
    cat = F.col(category)
    rows = band_rates(events, band, parity,
                      [Measure(cat.isNotNull(), cat == F.lit(match))])
    return rows.select("value_band", "band_order", "user_parity", "n_total", "n_match",
                       "proportion")


def events_purchase_rate_by_value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_band_rate_view(read_table(spark, data_dir, "events"))
