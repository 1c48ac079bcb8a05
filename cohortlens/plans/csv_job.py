"""Loading a folder of CSV exports: typed exam rows, the quarantine, and the types of undeclared columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.session import fresh_output_dir
from cohortlens.sources import write_table
from cohortlens.sources.csv_files import column_types, csv_records, typed_records
from cohortlens.sources.export_lines import KIND_ROW


def run_csv_job(spark: SparkSession, folder: str, out_dir: str) -> dict[str, DataFrame]:
    """Reads all files under `folder` once and writes one table, partitioned by the kind of record.

    Returns scans of its parts: `exams`, the typed rows, and `quarantine`, the records that repeat a header
    or have a different number of fields, with their text and the reason.
    """
    written = write_table(typed_records(csv_records(spark, folder)), os.path.join(out_dir, "records"), ["kind"])
    is_row = F.col("kind") == KIND_ROW
    return {"exams": written.where(is_row).select("file_name", *presets.EXPORT_TYPES),
            "quarantine": written.where(~is_row).select("file_name", "record_no", "record",
                                                        F.col("kind").alias("reason"))}


def load_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The typed exam rows of all CSV files under `folder`; malformed records are written beside them."""
    return run_csv_job(spark, folder, fresh_output_dir(spark, "csv_load"))["exams"]


def csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type of every column in any CSV file under `folder`, inferred from all its values."""
    return column_types(csv_records(spark, folder))
