"""Row-level measures: body mass index and age band of each exam row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.functions import band_label, band_order, null_nan


def with_bmi(df: DataFrame, weight: str = "weight", height: str = "height",
             name: str = "bmi") -> DataFrame:
    """Adds weight / (height / 100)^2, unrounded.

    NULL when either value is missing, the weight is NaN or the height is not positive;
    implausible values are kept as computed.
    """
    w = null_nan(F.col(weight).cast("double"))
    h = F.col(height).cast("double")
    metres = h / F.lit(100.0)
    bmi = F.when(h > 0, w / (metres * metres))
    return df.withColumn(name, bmi)


def with_age_band(df: DataFrame, age: str = "age",
                  days_per_year: int = presets.DAYS_PER_YEAR,
                  bands: presets.Bands = presets.AGE_BANDS) -> DataFrame:
    """Adds age_years, age_band and age_band_order; rows in no band get NULL bands."""
    years = F.col(age) / F.lit(days_per_year)
    with_years = df.withColumn("age_years", years)
    order = band_order("age_years", bands)
    return with_years.withColumn("age_band_order", order).withColumn(
        "age_band", band_label(F.col("age_band_order"), bands))
