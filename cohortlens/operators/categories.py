"""Category variables: declared levels and observed labels or codes.

A declared variable (cholesterol, glucose) has a fixed, ordered list of levels, so
its views are conditional counts of one aggregate. An observed variable (a pressure
label written by hand, a numeric code) has only the values that occur: they are
grouped per category, ordered by a key, and numbered by `with_ordinal`, whose numbering
is spread over tasks however many categories there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.session import materialize
from cohortlens.functions import category_rank, code_category, position_of, text_category
from cohortlens.operators.cohorts import (CELL_STRIDE, Axis, Measure, band_rates, crosstab_rows,
                                          fold_cells, rate_cells, rate_rows)

_LOW_BITS = (1 << 33) - 1


def with_ordinal(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Adds the 1-based position of each row in the order of `order` (keys unique).

    The rows are range-partitioned and sorted, and each row takes its partition index and its
    offset within the partition from `monotonically_increasing_id`. That result is written once
    to the session's shared folder, so both uses below see the same numbering. Partition sizes
    (one row per partition) give each partition's start.
    """
    ids = df.orderBy(*order).withColumn("_ordinal_id", F.monotonically_increasing_id())
    fixed = materialize(ids, "ordinal")
    local = fixed.withColumns({
        "_part": F.shiftright(F.col("_ordinal_id"), 33),
        "_row": F.col("_ordinal_id").bitwiseAND(F.lit(_LOW_BITS)),
    })
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                          .alias("_start"))
    numbered = local.join(F.broadcast(starts), "_part")
    return numbered.withColumn(name, (F.col("_start") + F.col("_row") + 1).cast("int")).drop(
        "_part", "_row", "_start", "_ordinal_id")


@dataclass(frozen=True)
class ObservedCategory:
    """How to read a category from a column and how its categories are ordered."""

    expr: Column
    order: tuple[Column, ...]
    label: Column | None = None


def pressure_label_category(column: str = "bp_category_encoded") -> ObservedCategory:
    """Labels stripped of outer white space, ordered by severity rank, then text."""
    return ObservedCategory(text_category(column),
                            (category_rank("category"), F.col("category")))


def pressure_code_category(column: str = "bp_category_encoded",
                           prefix: str = presets.CODE_LABEL_PREFIX) -> ObservedCategory:
    """Whole numeric codes as decimal integers, ordered numerically, labelled with a prefix."""
    return ObservedCategory(code_category(column),
                            (F.col("category").cast("long"),),
                            F.concat(F.lit(prefix), F.col("category")))


def observed_options(df: DataFrame, cat: ObservedCategory) -> DataFrame:
    """The categories that occur, in order: position, value, label, is_default."""
    values = df.select(cat.expr.alias("category")).where(F.col("category").isNotNull()).distinct()
    numbered = with_ordinal(values, list(cat.order), "position")
    label = cat.label if cat.label is not None else F.col("category")
    return numbered.select("position", F.col("category").alias("value"),
                           label.alias("label"), (F.col("position") == 1).alias("is_default"))


def declared_options(df: DataFrame, label_col: str,
                     levels: presets.Levels = presets.LEVELS) -> DataFrame:
    """The declared levels that occur, in declared order: position, value, label, default."""
    values = levels.values
    occurs = [F.count_if(F.coalesce(F.col(label_col) == v, F.lit(False))) > 0 for v in values]
    agged = df.agg(*[o.alias(f"_o{i}") for i, o in enumerate(occurs)])
    structs = []
    for i, v in enumerate(values):
        position = sum((F.col(f"_o{j}").cast("int") for j in range(i)), F.lit(1))
        structs.append(F.struct(F.col(f"_o{i}").alias("_occurs"), position.alias("position"),
                                F.lit(v).alias("value"), F.lit(v).alias("label"),
                                (position == 1).alias("is_default")))
    rows = agged.select(F.inline(F.array(*structs)))
    return rows.where("_occurs").drop("_occurs")


def observed_distribution(df: DataFrame, cat: ObservedCategory, gender: Axis) -> DataFrame:
    """Rows per category that occurs x gender level, zeros included, with shares.

    One row per category carries its gender counts; positions come from `with_ordinal`.
    A category seen only with an unknown gender still appears, with zero counts.
    """
    base = df.select(cat.expr.alias("category"), gender.expr.alias("_i"))
    aggs = [F.count_if(F.coalesce(F.col("_i") == F.lit(g), F.lit(False))).alias(f"_x_0_{j}")
            for j, g in enumerate(gender.levels)]
    per_cat = base.where(F.col("category").isNotNull()).groupBy("category").agg(*aggs)
    numbered = with_ordinal(per_cat, list(cat.order), "category_order")
    one_level = Axis(F.lit(None), (None,), ())
    rows = crosstab_rows(numbered, one_level, gender, by=["category", "category_order"])
    return rows.select("category", "category_order", *[c for c in rows.columns
                                                       if c not in ("category", "category_order")])


# ---------------------------------------------------------------------------
# Rate of one category value by band and group
# ---------------------------------------------------------------------------

def declared_rates(df: DataFrame, label_col: str, band: Axis, group: Axis,
                   levels: presets.Levels = presets.LEVELS, default_only: bool = True) -> DataFrame:
    """Rates of declared levels by band and group from one scan.

    Every level is a measure of the rate kernel: rows with any level form n_total and
    rows at the level n_match. The default is the first level that occurs anywhere;
    `default_only=False` returns every level that occurs, tagged with `value`.
    """
    cat = F.col(label_col)
    values = levels.values
    known = cat.isin(*values)
    measures = [Measure(known, cat == F.lit(v), (("value", v, None),)) for v in values]

    def keep(wide: DataFrame) -> list[Column]:
        conditions = []
        for k in range(len(values)):
            cond = F.col(f"_o{k}") > 0
            if default_only:
                for j in range(k):
                    cond = cond & (F.col(f"_o{j}") == 0)
            conditions.append(cond)
        return conditions

    rows = band_rates(df, band, group, measures, keep=keep)
    return rows.drop("value") if default_only else rows


def _cell_vector_aggs(band: Axis, group: Axis) -> list[Column]:
    """Per-category counts of every (band, group) cell and of every group level."""
    aggs = []
    for i in range(len(band.levels)):
        for j in range(len(group.levels)):
            cell = (F.col("_b") == F.lit(i + 1)) & (F.col("_g") == F.lit(j + 1))
            aggs.append(F.count_if(F.coalesce(cell, F.lit(False))).alias(f"_n_{i}_{j}"))
    aggs += [F.count_if(F.coalesce(F.col("_g") == F.lit(j + 1), F.lit(False))).alias(f"_p_{j}")
             for j in range(len(group.levels))]
    return aggs


def _as_cell_map(band: Axis, group: Axis, values: Column, matches: bool) -> Column:
    """A cell map for `rate_rows` from an array of per-cell counts in grid order.

    As totals the entries are [n, 0]; as matches they are [n, n], so that `rate_rows`
    reads n_total from the totals and n_match from the row's own cells.
    """
    keys = [(i + 1) * CELL_STRIDE + j + 1 for i in range(len(band.levels))
            for j in range(len(group.levels))]
    entries = [F.array(F.element_at(values, k + 1),
                       F.element_at(values, k + 1) if matches else F.lit(0).cast("bigint"))
               for k in range(len(keys))]
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*entries))


def observed_rates(df: DataFrame, cat: ObservedCategory, band: Axis, group: Axis,
                   default_only: bool = True) -> DataFrame:
    """Rates of observed categories by band and group.

    One aggregate per category (NULL included) counts its rows in every grid cell and
    every group level. A single global aggregate over those rows then sums the known
    categories' cells (the denominators), the group levels (the grid) and, with
    `min_by` on the order key, picks the cells of the default category: one scan and
    two small aggregation steps. With `default_only=False` every category that occurs
    gets its rows, tagged with `value`, against the same global row read by a scalar
    subquery.
    """
    one = [Measure(F.lit(True), F.lit(True))]
    band_index = position_of(band.expr, band.levels)
    group_index = position_of(group.expr, group.levels)
    base = df.select(cat.expr.alias("category"), band_index.alias("_b"),
                     group_index.alias("_g"))
    per_cat = base.groupBy("category").agg(*_cell_vector_aggs(band, group))
    names = [f"_n_{i}_{j}" for i in range(len(band.levels)) for j in range(len(group.levels))]
    known = F.col("category").isNotNull()
    order_key = F.when(known, F.struct(*cat.order))
    vector = F.array(*[F.col(n) for n in names])
    totals = F.array(*[F.coalesce(F.sum(F.when(known, F.col(n))), F.lit(0)) for n in names])
    presence = F.array(*[F.sum(f"_p_{j}") for j in range(len(group.levels))])
    summary = per_cat.agg(totals.alias("_totals"), presence.alias("_presence"),
                          F.min_by(vector, order_key).alias("_default"),
                          F.count(order_key).alias("_n_known"))
    if default_only:
        chosen = summary.where(F.col("_n_known") > 0).select(
            _as_cell_map(band, group, F.col("_default"), True).alias("_cells"),
            _as_cell_map(band, group, F.col("_totals"), False).alias("_all"),
            F.col("_presence"))
        return rate_rows(chosen, band, group, one, presence=F.col("_presence"),
                         totals=F.col("_all"))
    glob = summary.select(F.struct("_totals", "_presence").alias("_glob")).scalar()
    rows = per_cat.where(known).select(
        F.col("category").alias("value"), _as_cell_map(band, group, vector, True).alias("_cells"),
        glob.alias("_glob"))
    rows = rows.withColumn("_all", _as_cell_map(band, group, F.col("_glob._totals"), False))
    return rate_rows(rows, band, group, one, by=["value"], presence=F.col("_glob._presence"),
                     totals=F.col("_all"))
