"""The start-up job over raw CSV exports: parse, quarantine, prepare, report, preview.

The lines are classified and typed in one pass and written once, partitioned by kind:
the `kind=row` partition is the parsed table and the repeated-header and field-count
partitions are the quarantine, so one job parses the export and later steps read only
the partitions they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


from cohortlens.operators.prepare import prepare
from cohortlens.operators.quality import quality_report
from cohortlens.session import fresh_output_dir
from cohortlens.sources import read_table, write_table
from cohortlens.sources.export_lines import (classify, file_audit, parsed_rows,
                                             quarantined_lines, typed_lines)

EXPORT_LINES = "exam_export_lines"
PREVIEW_ROWS = 200


def classify_to_table(lines: DataFrame, out_dir: str) -> DataFrame:
    """Writes every typed line once, partitioned by kind, and returns a scan of it."""
    return write_table(typed_lines(classify(lines)), os.path.join(out_dir, "lines"), ["kind"])


def preview(prepared: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first `n` rows in file order (file name in code-point order, then line)."""
    return prepared.orderBy("file_name", "line_no").limit(n)


def run_export_job(lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Parses the export lines and writes parsed, quarantine, prepared, report, preview.

    Returns scans of the written tables by name.
    """
    classified = classify_to_table(lines, out_dir)
    parsed = parsed_rows(classified)
    quarantine = quarantined_lines(classified)
    prepared = write_table(prepare(parsed), os.path.join(out_dir, "prepared"))
    report = write_table(quality_report(prepared.drop("file_name", "line_no")),
                         os.path.join(out_dir, "report"))
    first_rows = write_table(preview(prepared), os.path.join(out_dir, "preview"))
    return {"classified": classified, "parsed": parsed, "quarantine": quarantine,
            "prepared": prepared, "report": report, "preview": first_rows}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_LINES)


def load_exam_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed exam rows parsed by each file's own header, from the written line table.

    The same write holds the quarantine, in the partitions of the malformed kinds.
    """
    classified = classify_to_table(_lines(spark, data_dir), fresh_output_dir(spark, "export_load"))
    return parsed_rows(classified)


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines that cannot be parsed, with the reason, from the written line table."""
    out_dir = fresh_output_dir(spark, "export_quarantine")
    return quarantined_lines(classify_to_table(_lines(spark, data_dir), out_dir))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, parsed rows, quarantined and blank lines, header checks."""
    return file_audit(classify(_lines(spark, data_dir)))


def preview_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 200 prepared rows of the parsed export, in file order."""
    lines = _lines(spark, data_dir)
    return preview(prepare(parsed_rows(classify(lines))))


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole start-up job; returns the written quality report."""
    tables = run_export_job(_lines(spark, data_dir), fresh_output_dir(spark, "export_job"))
    return tables["report"]


