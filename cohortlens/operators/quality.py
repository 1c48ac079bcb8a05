"""Data-quality operators: shape, column profile, missing values, duplicates, rules.

Global figures come from one aggregate each, which Spark runs as a partial aggregate
per task plus one tiny final step. Exact duplicate counts need the rows themselves in
the shuffle: rows are grouped on every column with map-side combining, so a group of
identical rows, however large, leaves each task as a single row with its count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.functions import is_missing, to_number
from cohortlens.presets import LessThanRule, RangeRule

ROW_COUNT = "__rows"


def _schema_types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def shape(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_cols."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).alias("n_cols"))


def column_info(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name and non-missing count."""
    types = _schema_types(df)
    aggs = [F.count_if(~is_missing(c, types[c])).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                     F.lit(types[c].simpleString()).alias("data_type"),
                     F.col(f"_c{i}").cast("bigint").alias("n_non_null"))
            for i, c in enumerate(df.columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column: position, name and rows where it is NULL (or NaN)."""
    types = _schema_types(df)
    aggs = [F.count_if(is_missing(c, types[c])).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                     F.col(f"_c{i}").cast("bigint").alias("n_missing"))
            for i, c in enumerate(df.columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def missing_counts_by(df: DataFrame, key: str) -> DataFrame:
    """Missing values of every column per value of `key`, with the key's row count."""
    types = _schema_types(df)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(c, types[c])).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                     F.col("_rows").cast("bigint").alias("n_rows"),
                     F.col(f"_c{i}").cast("bigint").alias("n_missing"))
            for i, c in enumerate(df.columns)]
    return df.groupBy(key).agg(*aggs).select(key, F.inline(F.array(*rows)))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows with their multiplicity in `__rows`; NULL equals NULL, NaN equals NaN."""
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(ROW_COUNT))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first of each set of identical rows."""
    grouped = distinct_rows(df)
    return grouped.agg((F.coalesce(F.sum(ROW_COUNT), F.lit(0)) - F.count(F.lit(1)))
                       .cast("bigint").alias("n_duplicates"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows beyond the first of each key value; NULL when a key column is absent.

    NULL is a key value like any other. Only the key columns are shuffled, after
    map-side combining, so a hot key leaves each task as one row.
    """
    if any(k not in df.columns for k in keys):
        return df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("n_duplicates"))
    return duplicate_rows(df.select(*keys))


def duplicate_key_groups(df: DataFrame, key: str) -> DataFrame:
    """Each key value on two or more rows, with its row count and distinct versions.

    The rows are first grouped on every column (exact copies become one version with a
    count), then per key; both steps combine map-side, so a hot key is pre-aggregated.
    """
    versions = distinct_rows(df)
    per_key = versions.groupBy(key).agg(F.sum(ROW_COUNT).cast("bigint").alias("n_rows"),
                                        F.count(F.lit(1)).cast("bigint").alias("n_versions"))
    return per_key.where(F.col("n_rows") >= 2)


# ---------------------------------------------------------------------------
# Plausibility rules
# ---------------------------------------------------------------------------

def rule_applies(df: DataFrame, rule) -> bool:
    return all(c in df.columns for c in rule.columns)


def rule_violation(df: DataFrame, rule) -> Column:
    """Boolean, never NULL: the row breaks the rule (a missing value breaks none)."""
    types = _schema_types(df)
    if isinstance(rule, LessThanRule):
        cond = to_number(rule.left, types[rule.left]) < to_number(rule.right, types[rule.right])
    elif isinstance(rule, RangeRule):
        v = to_number(rule.column, types[rule.column])
        cond = (v < rule.low) | (v > rule.high)
    else:
        raise TypeError(f"unknown rule {rule!r}")
    return F.coalesce(cond, F.lit(False))


def rule_violations(df: DataFrame,
                    rules: Sequence = presets.PLAUSIBILITY_RULES) -> DataFrame:
    """One row per rule: position, name, status and count of violating rows.

    A rule whose columns are absent has status 'missing_column' and a NULL count.
    All rules are counted in one aggregate.
    """
    aggs, rows = [], []
    for i, rule in enumerate(rules):
        if rule_applies(df, rule):
            aggs.append(F.count_if(rule_violation(df, rule)).alias(f"_r{i}"))
            status, value = F.lit("ok"), F.col(f"_r{i}").cast("bigint")
        else:
            status, value = F.lit("missing_column"), F.lit(None).cast("bigint")
        rows.append(F.struct(F.lit(i + 1).alias("position"), F.lit(rule.name).alias("rule"),
                             status.alias("status"), value.alias("n_violations")))
    base = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*rows)))


def flag_rule_violations(df: DataFrame, keep: Sequence[str],
                         rules: Sequence = presets.PLAUSIBILITY_RULES,
                         flag_names: Sequence[str] = presets.RULE_FLAG_NAMES) -> DataFrame:
    """The rows that break at least one rule, with one boolean per rule; a narrow filter."""
    flags = {name: (rule_violation(df, r) if rule_applies(df, r) else F.lit(False))
             for name, r in zip(flag_names, rules)}
    flagged = df.select(*keep, *[v.alias(k) for k, v in flags.items()])
    any_broken = None
    for name in flags:
        any_broken = F.col(name) if any_broken is None else any_broken | F.col(name)
    return flagged.where(any_broken)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def _report_row(section: str, position: int, item: str, value: Column,
                status: str = "ok") -> Column:
    return F.struct(F.lit(section).alias("section"), F.lit(position).alias("position"),
                    F.lit(item).alias("item"), F.lit(status).alias("status"),
                    value.cast("bigint").alias("value"))


def quality_report(df: DataFrame, key: str = presets.ID_COLUMN,
                   rules: Sequence = presets.PLAUSIBILITY_RULES) -> DataFrame:
    """The start-up report: shape, missing values, duplicate rows and keys, rule counts.

    The table is grouped once on every column; missing values and rule violations are
    counted on the distinct rows weighted by their multiplicity, so one shuffle serves
    the whole report. Distinct keys come from a scalar subquery over the key column.
    """
    types = _schema_types(df)
    cols = df.columns
    grouped = distinct_rows(df)
    n = F.col(ROW_COUNT)
    aggs = [F.coalesce(F.sum(n), F.lit(0)).alias("_rows"), F.count(F.lit(1)).alias("_distinct")]
    aggs += [F.coalesce(F.sum(F.when(is_missing(c, types[c]), n)), F.lit(0)).alias(f"_m{i}")
             for i, c in enumerate(cols)]
    applicable = [rule_applies(df, r) for r in rules]
    aggs += [F.coalesce(F.sum(F.when(rule_violation(df, r), n)), F.lit(0)).alias(f"_r{i}")
             for i, r in enumerate(rules) if applicable[i]]
    stats = grouped.agg(*aggs)

    if key in cols:
        distinct_keys = df.select(key).distinct().agg(F.count(F.lit(1))).scalar()
        key_row = _report_row("duplicates", 2, key, F.col("_rows") - distinct_keys)
    else:
        key_row = _report_row("duplicates", 2, key, F.lit(None), "missing_column")

    rows = [_report_row("shape", 1, "n_rows", F.col("_rows")),
            _report_row("shape", 2, "n_cols", F.lit(len(cols)))]
    rows += [_report_row("missing", i + 1, c, F.col(f"_m{i}")) for i, c in enumerate(cols)]
    rows += [_report_row("duplicates", 1, "rows", F.col("_rows") - F.col("_distinct")), key_row]
    for i, r in enumerate(rules):
        if applicable[i]:
            rows.append(_report_row("rules", i + 1, r.name, F.col(f"_r{i}")))
        else:
            rows.append(_report_row("rules", i + 1, r.name, F.lit(None), "missing_column"))
    return stats.select(F.inline(F.array(*rows)))


def quality_by(df: DataFrame, group: str, key: str = presets.ID_COLUMN,
               rules: Sequence = presets.PLAUSIBILITY_RULES,
               flag_names: Sequence[str] = presets.RULE_FLAG_NAMES) -> DataFrame:
    """Per value of `group`: rows, duplicate rows and keys, and each rule's violations.

    Rows are grouped on every column first (combining map-side), then per group; the
    distinct keys per group come from a (group, key) aggregate. The two per-group
    results hold one row per group and are joined on it.
    """
    grouped = distinct_rows(df)
    n = F.col(ROW_COUNT)
    aggs = [F.sum(n).alias("n_rows"), F.count(F.lit(1)).alias("_distinct")]
    for name, r in zip(flag_names, rules):
        hit = F.when(rule_violation(df, r), n) if rule_applies(df, r) else F.lit(None)
        aggs.append(F.coalesce(F.sum(hit), F.lit(0)).cast("bigint").alias(f"n_{name}"))
    stats = grouped.groupBy(group).agg(*aggs)
    keys = (df.select(group, key).distinct().groupBy(group)
            .agg(F.count(F.lit(1)).alias("_keys")))
    keys = keys.withColumnRenamed(group, "_group")
    joined = stats.join(keys, stats[group].eqNullSafe(keys["_group"]))
    return joined.select(
        group, F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_duplicate_rows"),
        (F.col("n_rows") - F.col("_keys")).cast("bigint").alias("n_duplicate_ids"),
        *[f"n_{name}" for name in flag_names])


def flag_coercion_audit(df: DataFrame, flags: Sequence[str] = presets.FLAG_COLUMNS) -> DataFrame:
    """Per raw 0/1 flag: how its values read as numbers and how clipping will treat them."""
    types = _schema_types(df)
    aggs, rows = [], []
    for i, c in enumerate(flags):
        raw = F.col(c)
        num = to_number(c, types[c])
        tests = {
            "n_null_raw": raw.isNull(),
            "n_not_number": raw.isNotNull() & num.isNull(),
            "n_clipped_low": num < 0,
            "n_clipped_high": num > 1,
            "n_fractional": (num > 0) & (num < 1),
            "n_zero": num == 0,
            "n_one": num == 1,
        }
        aggs.append(F.count(F.lit(1)).alias(f"_{i}_n_rows"))
        aggs += [F.count_if(F.coalesce(t, F.lit(False))).alias(f"_{i}_{k}") for k, t in tests.items()]
        rows.append(F.struct(F.lit(c).alias("flag"),
                             *[F.col(f"_{i}_{k}").cast("bigint").alias(k)
                               for k in ["n_rows", *tests]]))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def approx_distinct_keys(df: DataFrame, key: str = presets.ID_COLUMN,
                         by: str | None = None, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct keys (NULL is one value).

    The sketch state is a fixed few kilobytes per group, whatever the number of rows,
    so the estimate costs one pass and no shuffle of the keys themselves.
    """
    k = F.col(key)
    null_key = F.coalesce(F.max(k.isNull().cast("int")), F.lit(0))
    estimate = (F.approx_count_distinct(k, rsd) + null_key).cast("double")
    n_rows = F.count(F.lit(1)).cast("bigint")
    if by is None:
        return df.agg(n_rows.alias("n_rows"), estimate.alias("approx_distinct_ids"))
    agged = df.groupBy(by).agg(n_rows.alias("n_rows"), estimate.alias("_estimate"))
    return agged.select(by, "n_rows",
                        F.least(F.col("_estimate"), F.col("n_rows").cast("double"))
                        .alias("approx_distinct_ids"))
