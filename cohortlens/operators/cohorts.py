"""Cohort kernels: zero-filled cross-tabulations and rates by band and group.

Both kernels make one pass over the table. The cells of a declared grid (bands,
genders, statuses, levels) are conditional counts of a single aggregate, so Spark
runs a partial aggregate in every task and ships one small row per task and group
key through the shuffle. The long result rows are then generated with `inline`
from that aggregate: empty cells appear as zeros without a grid table, a cross
join or a second scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import position_of, safe_ratio


@dataclass(frozen=True)
class Axis:
    """A declared, ordered dimension of a result grid.

    `expr` computes a row's value and `levels` are the values it is compared with, in
    display order. `columns` are the output columns of the axis: a name, one value per
    level and an optional Spark type, e.g. the label and the 1-based order of a level.
    """

    expr: Column
    levels: Sequence
    columns: tuple[tuple[str, Sequence, str | None], ...]


def axis(expr: Column, levels: Sequence, name: str, order_name: str | None = None,
         label_name: str | None = None, labels: Sequence | None = None,
         dtype: str | None = None) -> Axis:
    """An axis whose output is the level itself, its optional label and its order."""
    columns = [(name, tuple(levels), dtype)]
    if label_name:
        columns.append((label_name, tuple(labels), None))
    if order_name:
        columns.append((order_name, tuple(range(1, len(levels) + 1)), "int"))
    return Axis(expr, tuple(levels), tuple(columns))


def band_axis(order_expr: Column, labels: Sequence[str], name: str,
              order_name: str) -> Axis:
    """Bands compared by their 1-based order; the output is the label and the order."""
    orders = tuple(range(1, len(labels) + 1))
    return Axis(order_expr, orders, ((name, tuple(labels), None), (order_name, orders, "int")))


def _lit(v, dtype: str | None = None) -> Column:
    c = F.lit(v)
    return c.cast(dtype) if dtype else c


def _axis_columns(ax: Axis, i: int) -> list[Column]:
    return [_lit(values[i], dtype).alias(name) for name, values, dtype in ax.columns]


# ---------------------------------------------------------------------------
# Cross-tabulation: n per (outer, inner) cell, total per outer value, share.
# ---------------------------------------------------------------------------

def crosstab_counts(df: DataFrame, outer: Axis, inner: Axis, counted: Column | None = None,
                    by: Sequence[str] = ()) -> DataFrame:
    """Wide counts: one column `_x_<i>_<j>` per cell, one row per `by` key (or one row).

    The axis values are projected once per row, so each cell test is a cheap equality.
    """
    keep = counted if counted is not None else F.lit(True)
    base = df.select(*by, outer.expr.alias("_o"), inner.expr.alias("_i"),
                     F.coalesce(keep, F.lit(False)).alias("_keep"))
    aggs = []
    for i, o in enumerate(outer.levels):
        for j, g in enumerate(inner.levels):
            cond = (F.col("_o") == F.lit(o)) & (F.col("_i") == F.lit(g)) & F.col("_keep")
            aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_x_{i}_{j}"))
    grouped = base.groupBy(*by) if by else base.groupBy()
    return grouped.agg(*aggs)


def crosstab_rows(wide: DataFrame, outer: Axis, inner: Axis, by: Sequence[str] = (),
                  n_name: str = "n", total_name: str = "total",
                  share_name: str = "share") -> DataFrame:
    """Long rows of a cross-tabulation from its wide counts, zeros included."""
    structs = []
    for i in range(len(outer.levels)):
        total = sum((F.col(f"_x_{i}_{j}") for j in range(len(inner.levels))), F.lit(0))
        for j in range(len(inner.levels)):
            n = F.col(f"_x_{i}_{j}")
            structs.append(F.struct(
                *_axis_columns(outer, i), *_axis_columns(inner, j),
                n.cast("bigint").alias(n_name), total.cast("bigint").alias(total_name),
                safe_ratio(n, total).alias(share_name)))
    return wide.select(*by, F.inline(F.array(*structs)))


def crosstab(df: DataFrame, outer: Axis, inner: Axis, counted: Column | None = None,
             by: Sequence[str] = (), **names) -> DataFrame:
    """Zero-filled counts of `outer` x `inner` with each cell's share of its outer total."""
    wide = crosstab_counts(df, outer, inner, counted, by)
    return crosstab_rows(wide, outer, inner, by, **names)


def sum_wide(wide: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Re-aggregates wide counts to coarser keys (for aggregate-before-join plans)."""
    counts = [c for c in wide.columns if c.startswith("_")]
    grouped = wide.groupBy(*by) if by else wide.groupBy()
    return grouped.agg(*[F.sum(c).alias(c) for c in counts])


# ---------------------------------------------------------------------------
# Rates by band and group: n_total and n_match per (band, group) cell.
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Measure:
    """One rate: rows where `counted` holds form n_total, those also `matched` n_match.

    `tags` are constant output columns naming the measure (metric, status, value, ...).
    """

    counted: Column
    matched: Column
    tags: tuple[tuple[str, object, str | None], ...] = ()


# Cells are numbered by band times this plus group, so a grid may have a million groups.
CELL_STRIDE = 1_000_000


def _cell_key(band_order: Column, group_index: Column) -> Column:
    return band_order.cast("long") * F.lit(CELL_STRIDE) + group_index


def rate_cells(df: DataFrame, band: Axis, group: Axis, measures: Sequence[Measure],
               by: Sequence[str] = ()) -> DataFrame:
    """Counts per (key, band, group) cell: rows, and n_total / n_match of every measure.

    A handful of counters per measure, pre-aggregated in every task; band and group
    are 1-based indexes (NULL outside the grid), so there are at most
    (bands + 1) x (groups + 1) cells per key.
    """
    band_index = position_of(band.expr, band.levels)
    group_index = position_of(group.expr, group.levels)
    base = df.select(
        *by, band_index.alias("_b"), group_index.alias("_g"),
        *[F.coalesce(m.counted, F.lit(False)).alias(f"_c{k}") for k, m in enumerate(measures)],
        *[F.coalesce(m.counted & m.matched, F.lit(False)).alias(f"_k{k}")
          for k, m in enumerate(measures)])
    counters = [F.count(F.lit(1)).alias("_rows")]
    for k in range(len(measures)):
        counters += [F.count_if(F.col(f"_c{k}")).alias(f"_t{k}"),
                     F.count_if(F.col(f"_k{k}")).alias(f"_m{k}")]
    return base.groupBy(*by, "_b", "_g").agg(*counters)


def fold_cells(cells: DataFrame, n_groups: int, n_measures: int,
               by: Sequence[str] = ()) -> DataFrame:
    """One row per key: a map from cell to its counters, group presence, measure matches.

    A cell's value is the array [n_total of measure 0, n_match of measure 0, ...].
    `_p_<j>` counts the rows of group level j anywhere (whatever their band) and
    `_o<m>` the rows matching measure m anywhere. The map holds at most one entry per
    grid cell, so collecting it is bounded by the grid, not by the data.
    """
    in_grid = F.col("_b").isNotNull() & F.col("_g").isNotNull()
    entry = F.struct(_cell_key(F.col("_b"), F.col("_g")).alias("key"), F.array(
        *[F.col(f"_{x}{k}").cast("bigint") for k in range(n_measures) for x in ("t", "m")])
        .alias("value"))
    aggs = [F.map_from_entries(F.collect_list(F.when(in_grid, entry))).alias("_cells")]
    aggs += [F.coalesce(F.sum(F.when(F.col("_g") == j + 1, F.col("_rows"))), F.lit(0))
             .alias(f"_p_{j}") for j in range(n_groups)]
    aggs += [F.sum(f"_m{k}").alias(f"_o{k}") for k in range(n_measures)]
    grouped = cells.groupBy(*by) if by else cells.groupBy()
    return grouped.agg(*aggs)


def rate_counts(df: DataFrame, band: Axis, group: Axis, measures: Sequence[Measure],
                by: Sequence[str] = ()) -> DataFrame:
    """Per `by` key, the folded cell counts of every measure (see `fold_cells`)."""
    cells = rate_cells(df, band, group, measures, by)
    return fold_cells(cells, len(group.levels), len(measures), by)


def _sql_literal(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _typed_literal(v, dtype: str | None) -> str:
    return f"CAST({_sql_literal(v)} AS {dtype})" if dtype else _sql_literal(v)


def rate_rows(wide: DataFrame, band: Axis, group: Axis, measures: Sequence[Measure],
              by: Sequence[str] = (), presence: Column | None = None,
              keep: Sequence[Column] | None = None,
              totals: Column | None = None) -> DataFrame:
    """Long rows (band x present group) for every measure, empty cells as zeros.

    `presence` is an array of group-level row counts; by default the row's own `_p_<j>`.
    Pass a global array when `by` splits the table but the grid must be the same for all.
    `keep` optionally gives, per measure, a condition on the wide row for emitting it.
    `totals` optionally gives a global cell map whose totals are the denominators,
    while the row's own map gives the matches (one row per category, say).

    The grid is a constant array of cells, turned into rows by one `transform`, so the
    size of the expression does not grow with the number of measures.
    """
    if presence is None:
        presence = F.array(*[F.col(f"_p_{j}") for j in range(len(group.levels))])
    keep_arr = F.array(*(keep if keep is not None else [F.lit(True)] * len(measures)))
    staged = wide.select(*by, F.col("_cells"), presence.alias("_presence"),
                         keep_arr.alias("_keep"),
                         (totals if totals is not None else F.col("_cells")).alias("_totals"))
    out_names = ([name for name, _, _ in measures[0].tags] if measures else []) + [
        name for name, _, _ in band.columns] + [name for name, _, _ in group.columns]
    cells = []
    for m, measure in enumerate(measures):
        for i in range(len(band.levels)):
            for j in range(len(group.levels)):
                fields = [f"'_m', {m}", f"'_g', {j + 1}", f"'_key', {(i + 1) * CELL_STRIDE + j + 1}L"]
                fields += [f"'{name}', {_typed_literal(v, dtype)}"
                           for name, v, dtype in measure.tags]
                fields += [f"'{name}', {_typed_literal(values[i], dtype)}"
                           for name, values, dtype in band.columns]
                fields += [f"'{name}', {_typed_literal(values[j], dtype)}"
                           for name, values, dtype in group.columns]
                cells.append("named_struct(" + ", ".join(fields) + ")")
    copies = ", ".join(f"'{n}', c.`{n}`" for n in out_names)
    lam = ("c -> named_struct('_g', c._g, '_emit', element_at(`_keep`, c._m + 1), "
           f"{copies}, "
           "'n_total', CAST(coalesce(element_at(try_element_at(`_totals`, c._key), "
           "2 * c._m + 1), 0) AS BIGINT), "
           "'n_match', CAST(coalesce(element_at(try_element_at(`_cells`, c._key), "
           "2 * c._m + 2), 0) AS BIGINT))")
    generated = F.expr(f"inline(transform(array({', '.join(cells)}), {lam}))")
    rows = staged.select(*by, "_presence", generated)
    present = F.element_at(F.col("_presence"), F.col("_g")) > 0
    rows = rows.where(present & F.col("_emit"))
    return rows.select(*by, *out_names, "n_total", "n_match",
                       safe_ratio(F.col("n_match"), F.col("n_total")).alias("proportion"))


def group_presence(df: DataFrame, group: Axis) -> Column:
    """Scalar subquery: rows per group level in the whole table (reads one column)."""
    counts = [F.count_if(F.coalesce(group.expr == F.lit(g), F.lit(False)))
              for g in group.levels]
    return df.agg(F.array(*counts)).scalar()


def band_rates(df: DataFrame, band: Axis, group: Axis, measures: Sequence[Measure],
               by: Sequence[str] = (), global_grid: bool = True,
               keep=None) -> DataFrame:
    """Rates of each measure in every band x group cell.

    With `by`, each key gets its own rows; when `global_grid` is set the groups shown
    are those present in the whole table, taken by a scalar subquery that reads only
    the group column and needs no shuffle. `keep(wide)` may return one condition per
    measure on the wide row, to emit only some measures (e.g. the default option).
    """
    wide = rate_counts(df, band, group, measures, by)
    presence = group_presence(df, group) if by and global_grid else None
    conditions = keep(wide) if keep is not None else None
    return rate_rows(wide, band, group, measures, by, presence, conditions)
