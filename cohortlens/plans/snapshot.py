"""Every dashboard view for every parameter value, written as a folder of tables.

The prepared exam tables are written once and every view reads them, so the raw
tables are scanned and prepared once for the whole snapshot. The views are small
jobs, written a few at a time from driver threads.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.operators import quality
from cohortlens.operators.prepare import prepare
from cohortlens.plans import category_views as cv
from cohortlens.plans import exam_views as ev
from cohortlens.session import fresh_output_dir
from cohortlens.sources import read_table, write_table


def snapshot_views(exams: DataFrame, coded: DataFrame, raw_exams: DataFrame) -> dict[str, DataFrame]:
    """The views of the dashboard by name, over prepared exams and coded exams."""
    views: dict[str, DataFrame] = {
        "table_shape": quality.shape(exams),
        "column_info": quality.column_info(exams),
        "missing_counts": quality.missing_counts(exams),
        "quality_report": quality.quality_report(exams),
        "quality_report_coded_exams": quality.quality_report(coded),
        "status_totals": ev.status_totals_view(exams),
        "status_rate_by_age_all_metrics": ev.status_rate_by_age_all_metrics_view(exams),
    }
    for metric in presets.FLAG_COLUMNS:
        views[f"status_breakdown_{metric}"] = ev.status_breakdown_view(exams, metric)
    for key, (table, _, _) in cv.CATEGORY_VARIABLES.items():
        source = coded if table == ev.CODED_EXAMS else exams
        views[f"category_distribution_{key}"] = cv.category_distribution_view(source, key)
        views[f"category_options_{key}"] = cv.category_options_view(source, key)
    parts = [cv.category_rate_all_options_view(coded if t == ev.CODED_EXAMS else exams, key)
             for key, (t, _, _) in cv.CATEGORY_VARIABLES.items()]
    all_options = parts[0]
    for part in parts[1:]:
        all_options = all_options.unionByName(part)
    views["category_rate_by_age_all_options"] = all_options
    views["bp_label_catalog"] = cv.bp_label_catalog_view(raw_exams)
    return views


def _write_all(jobs: dict[str, tuple[DataFrame, str]], parallel: int) -> dict[str, DataFrame]:
    """Writes every (DataFrame, path) with up to `parallel` Spark jobs running at once.

    Each view is a small job; submitting several from driver threads lets the
    scheduler fill the executors instead of running them one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_table, df, path) for name, (df, path) in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def write_snapshot(spark: SparkSession, data_dir: str, out_dir: str,
                   parallel: int = 8) -> DataFrame:
    """Writes the prepared tables and every view under `out_dir`; returns an index.

    The index has one row per view: its name, the folder it was written to and its
    row count, read back from the written table.
    """
    prepared = _write_all({
        table: (prepare(read_table(spark, data_dir, table)),
                os.path.join(out_dir, "prepared", table))
        for table in (ev.EXAMS, ev.CODED_EXAMS)}, parallel)
    raw = read_table(spark, data_dir, ev.EXAMS)
    views = snapshot_views(prepared[ev.EXAMS], prepared[ev.CODED_EXAMS], raw)
    paths = {name: os.path.join(out_dir, "views", name) for name in views}
    written = _write_all({name: (view, paths[name]) for name, view in views.items()}, parallel)
    index = None
    for name, table in written.items():
        row = table.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("view"), F.lit(paths[name]).alias("path"), "n_rows")
        index = row if index is None else index.unionByName(row)
    return index


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_snapshot(spark, data_dir, fresh_output_dir(spark, "dashboard_snapshot"))
