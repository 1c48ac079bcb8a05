"""Reading the Parquet tables the jobs work on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` under `data_dir`: a `<name>.parquet` file or folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one Parquet table; Catalyst prunes its columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes `df` as a new Parquet table at `path` and returns a scan of what was written.

    The path must not exist yet; reading the written files back cuts the lineage, so
    later steps never recompute the job that produced them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
