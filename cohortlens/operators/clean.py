"""Cleaning: exact repeats merged, implausible rows set aside with the rules they break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.operators.quality import ROW_COUNT, distinct_rows, rule_applies, rule_violation

BROKEN_RULES = "broken_rules"


def merged_and_checked(df: DataFrame, rules: Sequence = presets.PLAUSIBILITY_RULES) -> DataFrame:
    """The distinct rows of `df` with the names of the rules they break, none for a sound row.

    NULL equals NULL and NaN equals NaN. Copies are merged in every task before the shuffle, so any number of
    them travels as one row.
    """
    names = [F.when(rule_violation(df, r), F.lit(r.name)) for r in rules if rule_applies(df, r)]
    broken = F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")
    return distinct_rows(df).drop(ROW_COUNT).withColumn(BROKEN_RULES, broken)
