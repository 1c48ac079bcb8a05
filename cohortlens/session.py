"""Session helpers: building a session and finding the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "cohortlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and RocksDB streaming state.

    On a cluster leave `master` unset and let spark-submit supply it; there
    `spark.checkpoint.dir` must name a shared folder (HDFS, S3, ...). The running
    quality report remembers every distinct row and id it has seen, so its state grows
    with the data; RocksDB keeps that state on local disk rather than on the heap and
    checkpoints it with the query.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in `spark.checkpoint.dir`.

    Written tables and checkpoints go there so that they survive the loss of an
    executor. Only a local session without the setting gets a fresh temporary
    folder of its own; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cohortlens-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for the tables of one run of job `name`."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Lets Spark delete the shuffle files of each query inside as soon as the query has ended.

    For queries whose result is written: nothing reads their shuffles again, and a job of many steps would
    otherwise hold the shuffles of all of them on the executors' disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession, most: str = "4m") -> None:
    """From here on, the session sends rows to Python in batches of about `most` bytes.

    By default a batch holds up to 10,000 rows. With long texts that is tens of megabytes, which each task holds several
    times over, in the executor and in its Python worker. Results do not depend on the size.
    """
    spark.conf.set(ARROW_BATCH, most)


def materialize(df, name: str):
    """Writes `df` once to a fresh folder under the shared folder and returns a scan of it.

    This cuts the lineage in one job (an RDD checkpoint would compute the plan twice),
    and the written files survive the loss of the executors that produced them.
    """
    path = fresh_output_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
