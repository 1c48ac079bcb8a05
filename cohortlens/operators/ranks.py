"""Running totals, exact quantiles and ROC areas over sorted values, with no group in one task.

Equal values are merged into one row with their counts, and these rows are spread over tasks by ranges of
the sort order. Each task adds up its own range, and what lies before a range comes from the
totals of the ranges. So a group that holds a third of all rows is sorted by many tasks like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize


def running_totals(df: DataFrame, by: Sequence[str], value: str, counts: Mapping[str, Column]) -> DataFrame:
    """One row per distinct (`by`, `value`): each count's sum there, and in `<name>_before` its sum over lower
    values of the same `by`. The columns of `by` are never NULL."""
    merged = df.groupBy(*by, value).agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    placed = materialize(merged.repartitionByRange(*by, value).withColumn("_range", F.spark_partition_id()),
                         "running_totals")
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*by, "_range").agg(*[F.sum(name).alias(name) for name in counts])
    starts = ranges.select(*by, "_range", *[F.sum(name).over(earlier).alias(f"_start_{name}") for name in counts])
    lower = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return placed.join(starts, [*by, "_range"]).select(*by, value, *counts, *[
        (F.coalesce(F.col(f"_start_{name}"), zero) + F.coalesce(F.sum(name).over(lower), zero))
        .alias(f"{name}_before") for name in counts])


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, shares: Mapping[str, float]) -> DataFrame:
    """One row per `by` with the exact quantile of `value` for each name and share.

    With the n values of a group sorted and numbered from 0, a quantile is the value at position share * (n - 1),
    interpolated linearly between neighbours. NULL values are left out.
    """
    ranked = running_totals(df.where(F.col(value).isNotNull()), by, value, {"n": F.lit(1)})
    sizes = ranked.groupBy(*by).agg(F.sum("n").alias("size"))
    placed = ranked.join(sizes, list(by))

    def at(place: Column) -> Column:
        """The value at a whole position: the one row whose run of equal values covers it."""
        return F.max(F.when((F.col("n_before") <= place) & (place < F.col("n_before") + F.col("n")), F.col(value)))

    place = {name: F.lit(share) * (F.col("size") - 1) for name, share in shares.items()}
    found = placed.groupBy(*by, "size").agg(*[c for name, p in place.items() for c in (
        at(F.floor(p)).alias(f"_low_{name}"), at(F.ceil(p)).alias(f"_high_{name}"))])
    return found.select(*by, *[
        (F.col(f"_low_{name}") + (F.col(f"_high_{name}") - F.col(f"_low_{name}")) * (p - F.floor(p))).alias(name)
        for name, p in place.items()])


def roc_areas(df: DataFrame, by: Sequence[str], score: str, positive: Column) -> DataFrame:
    """One row per `by`: `n_positive`, `n_negative` and the exact ROC area `auc` of ranking by `score`.

    The area is the share of pairs of a positive and a negative row in which the positive one has the higher
    score, ties counting half; NULL when either kind is absent.
    """
    ranked = running_totals(df, by, score, {"positives": positive.cast("long"), "negatives": (~positive).cast("long")})
    won = F.col("positives") * (F.col("negatives_before") + F.col("negatives") / F.lit(2.0))
    sums = ranked.groupBy(*by).agg(F.sum("positives").alias("n_positive"), F.sum("negatives").alias("n_negative"),
                                   F.sum(won).alias("won"))
    pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return sums.select(*by, "n_positive", "n_negative", F.when(pairs > 0, F.col("won") / pairs).alias("auc"))
