"""Written tables that later joins on one column read in place."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cohortlens.session import fresh_output_dir, shuffles_removed


def bucketed(df: DataFrame, name: str, column: str) -> DataFrame:
    """Writes `df` once, bucketed by `column`, and returns a scan of it.

    Joins on the column leave the table where it is and shuffle only their other side. The catalog holds the
    table just long enough to open the scan.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), column)
         .option("path", fresh_output_dir(spark, name)).saveAsTable(table))
    scan = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return scan
