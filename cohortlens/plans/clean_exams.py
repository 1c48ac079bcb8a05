"""The cleaned exam table, and the statistics an exploratory analysis starts with."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import null_nan, to_status
from cohortlens.operators.clean import BROKEN_RULES, merged_and_checked
from cohortlens.operators.measures import with_bmi
from cohortlens.operators.ranks import exact_quantiles
from cohortlens.plans.exam_views import prepared_exams
from cohortlens.session import fresh_output_dir, materialize
from cohortlens.sources import write_table

MEASUREMENTS = ("age_years", "height", "weight", "ap_hi", "ap_lo", "bmi")
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Exam fields in report order; a coded field counts as missing where its code has no label.
FIELDS = ("age_years", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
          "smoke", "alco", "active", "cardio")
CODE_LABELS = {"gender": "gender_label", "cholesterol": "chol_label", "gluc": "gluc_label"}


def clean_to_tables(prepared: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Merges repeats, writes every distinct row once and returns scans of the two parts.

    `clean` has the rows that break no rule, `rejects` the others with `broken_rules`. Both come from one pass and
    one write, partitioned by the outcome.
    """
    checked = merged_and_checked(prepared).withColumn("rejected", F.size(BROKEN_RULES) > 0)
    written = write_table(checked, os.path.join(out_dir, "exams"), ["rejected"])
    return {"clean": written.where(~F.col("rejected")).select(*prepared.columns),
            "rejects": written.where("rejected").select(*prepared.columns, BROKEN_RULES)}


def clean_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned exam records; the rejects are written beside them."""
    return clean_to_tables(prepared_exams(spark, data_dir), fresh_output_dir(spark, "clean_exams"))["clean"]


def profile_by_disease(clean: DataFrame) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of every measurement for exams with and without disease.

    Always a row for each measurement and status. Moments come from one aggregate; the quartiles are exact
    and come from the sorted distinct values.
    """
    known = with_bmi(clean).where(F.col("cardio").isNotNull())
    values = materialize(known.select(to_status("cardio").alias("status"), *[
        null_nan(F.col(c).cast("double")).alias(c) for c in MEASUREMENTS]), "measurements")
    statistics = {"n": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    wide = values.groupBy().agg(*[
        function(F.when(F.col("status") == status, F.col(c))).alias(f"{name}_{status}_{c}")
        for c in MEASUREMENTS for status in (1, 0) for name, function in statistics.items()])
    moments = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.lit(status).alias("status"),
                 *[F.col(f"{name}_{status}_{c}").alias(name) for name in statistics])
        for c in MEASUREMENTS for status in (1, 0)])))
    long = values.select("status", F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in MEASUREMENTS])))
    quartiles = exact_quantiles(long, ["field", "status"], "value", QUARTILES)
    return moments.join(F.broadcast(quartiles), ["field", "status"], "left").select(
        "field", "status", "n", "mean", "std", "min", *QUARTILES, "max")


def exam_profile_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_by_disease(clean_exams(spark, data_dir))


def field_correlations(clean: DataFrame) -> DataFrame:
    """Pearson correlation of each pair of fields over the rows where both are present, with their number.

    NULL when fewer than two rows have both fields or one of them has a single value there. Every row becomes one
    row per pair, and central co-moments per pair are combined in each task, so only the pairs are shuffled.
    """
    fields = clean.select(*[
        (F.when(F.col(CODE_LABELS[c]).isNotNull(), F.col(c).cast("double")) if c in CODE_LABELS
         else null_nan(F.col(c).cast("double"))).alias(c) for c in FIELDS])
    pairs = [(a, b) for i, a in enumerate(FIELDS) for b in FIELDS[i + 1:]]
    values = fields.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b")) for i, (a, b) in enumerate(pairs)])))
    known = values.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    sums = known.groupBy("pair").agg(
        F.count("*").alias("n"), F.covar_pop("a", "b").alias("covariance"),
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("a", "b") for f in (F.stddev_pop, F.min, F.max)])
    varied = (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))
    found = sums.select("pair", "n", F.when(varied, F.col("covariance") / (
        F.col("stddev_pop_a") * F.col("stddev_pop_b"))).alias("correlation"))
    names = clean.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.lit(a).alias("field_a"), F.lit(b).alias("field_b"))
        for i, (a, b) in enumerate(pairs)])))
    return names.join(F.broadcast(found), "pair", "left").select(
        "field_a", "field_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "correlation")


def exam_field_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_correlations(clean_exams(spark, data_dir))
