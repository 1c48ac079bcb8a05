"""The axes of the exam preset: age bands, genders, statuses and levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.functions import band_order, to_status
from cohortlens.operators.cohorts import Axis, axis, band_axis


def age_band_axis(age_years: str = "age_years",
                  bands: presets.Bands = presets.AGE_BANDS) -> Axis:
    return band_axis(band_order(age_years, bands), bands.labels, "age_band", "age_band_order")


def gender_axis(gender_label: str = "gender_label",
                genders: presets.Levels = presets.GENDERS) -> Axis:
    return axis(F.col(gender_label), genders.values, "gender_label", "gender_order")


def status_axis(flag: str, statuses: dict = presets.STATUS_LABELS) -> Axis:
    return axis(to_status(F.col(flag)), tuple(statuses), "status", "status_order",
                label_name="status_label", labels=tuple(statuses.values()))


def level_axis(label_col: str, levels: presets.Levels = presets.LEVELS,
               name: str = "category", order_name: str = "category_order") -> Axis:
    return axis(F.col(label_col), levels.values, name, order_name)
