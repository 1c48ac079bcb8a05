"""Disease against its risk factors and across clinics, adjusted for age and gender."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.functions import band_order, category_rank, text_category, to_status
from cohortlens.plans.exam_views import CODED_EXAMS, EXAMS, prepared_exams

# Each factor with its levels and the reference they are compared with.
LEVELS = presets.LEVELS.values
FACTORS = {
    "smoke": (("1",), "0"), "alco": (("1",), "0"), "active": (("1",), "0"),
    "chol": (LEVELS[1:], LEVELS[0]), "gluc": (LEVELS[1:], LEVELS[0]),
    "bp": (("1", "2", "3", "4"), "0"),
}


def with_strata(prepared: DataFrame) -> DataFrame:
    """Adds `band`, the number of the exam's age band, and `status`, the disease flag truncated to 0 or 1."""
    return prepared.withColumns({"band": band_order("age_years", presets.AGE_BANDS), "status": to_status("cardio")})


def odds_ratios(prepared: DataFrame) -> DataFrame:
    """Mantel-Haenszel odds ratio of disease for every level of every risk factor.

    The strata are age band by gender. Exams are counted once per combination of stratum, status and all factors; the
    ratios are sums over that small table, whose size depends on the levels alone.
    """
    known = with_strata(prepared).withColumn("_label", text_category("bp_category_encoded")).select(
        "band", "gender_label", "status",
        *[to_status(c).cast("string").alias(c) for c in ("smoke", "alco", "active")],
        F.col("chol_label").alias("chol"), F.col("gluc_label").alias("gluc"),
        F.when(F.col("_label").isNotNull(), category_rank("_label")).cast("string").alias("bp"))
    cells = (known.dropna(subset=["band", "gender_label", "status"])
             .groupBy(*known.columns).agg(F.count("*").alias("n")))

    compared = [(factor, level, reference) for factor, (levels, reference) in FACTORS.items() for level in levels]
    counts = cells.select("band", "gender_label", "status", "n", F.inline(F.array(*[
        F.struct(F.lit(factor).alias("factor"), F.lit(level).alias("level"), (F.col(factor) == level).alias("exposed"),
                 F.col(factor).isin(level, reference).alias("counts")) for factor, level, reference in compared])))
    positive = F.col("status") == 1
    names = {"a": F.col("exposed") & positive, "b": F.col("exposed") & ~positive,
             "c": ~F.col("exposed") & positive, "d": ~F.col("exposed") & ~positive}
    strata = counts.where("counts").groupBy("factor", "level", "band", "gender_label").agg(
        *[F.sum(F.when(test, F.col("n")).otherwise(0)).cast("double").alias(name) for name, test in names.items()])
    size = F.col("a") + F.col("b") + F.col("c") + F.col("d")
    ratios = strata.groupBy("factor", "level").agg(
        F.sum(F.col("a") + F.col("b")).alias("n_exposed"), F.sum(F.col("c") + F.col("d")).alias("n_reference"),
        F.try_divide(F.sum(F.col("a") * F.col("d") / size), F.sum(F.col("b") * F.col("c") / size)).alias("odds_ratio"))
    every = prepared.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(factor).alias("factor"), F.lit(level).alias("level")) for factor, level, _ in compared])))
    return every.join(F.broadcast(ratios), ["factor", "level"], "left").select(
        "factor", "level", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_exposed", "n_reference")],
        "odds_ratio")


def risk_factor_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds_ratios(prepared_exams(spark, data_dir))


def disease_ratios(exams: DataFrame, by: str = "clinic_id") -> DataFrame:
    """Exams with disease in each group of `by` against the number its age and gender mix leads one to expect.

    Expected numbers use the rates of all exams together in each age band and gender. Exams are first counted per
    group, band, gender and status, so what is joined is a few small rows per group with at most one rate per cell.
    """
    known = F.col("band").isNotNull() & F.col("gender_label").isNotNull() & F.col("status").isNotNull()
    cell = {c: F.when(known, F.col(c)).alias(c) for c in ("band", "gender_label")}
    counts = with_strata(exams).select(by, known.alias("known"), *cell.values(), "status").groupBy(
        by, "band", "gender_label").agg(F.count_if("known").alias("n"), F.count_if(
            F.col("known") & (F.col("status") == 1)).alias("positive"))
    rates = (counts.dropna(subset=list(cell)).groupBy(*cell)
             .agg((F.sum("positive") / F.sum("n").cast("double")).alias("rate")))
    sums = counts.join(F.broadcast(rates), list(cell), "left").groupBy(by).agg(
        F.sum("n").alias("n_exams"), F.sum("positive").alias("n_positive"),
        F.coalesce(F.sum(F.col("n") * F.col("rate")), F.lit(0.0)).alias("expected"))
    return sums.withColumn("ratio", F.when(F.col("expected") > 0, F.col("n_positive") / F.col("expected")))


def all_exams(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """`columns` of the prepared exams of both kinds of clinic."""
    tables = [prepared_exams(spark, data_dir, t).select(*columns) for t in (EXAMS, CODED_EXAMS)]
    return reduce(DataFrame.unionByName, tables)


def disease_ratio_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    return disease_ratios(all_exams(spark, data_dir, ["clinic_id", "age_years", "gender_label", "cardio"]))
