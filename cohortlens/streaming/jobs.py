"""Structured Streaming jobs over files landing in a folder.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts where
it left off: files already processed are not read again and none is skipped.

* `prepared_exams_stream` prepares rows as they land and appends them to a Parquet
  table through the file sink, whose commit log makes each row appear exactly once.
* `export_files_stream` parses landed export files with the batch parser, writing each micro-batch under its batch id, so a replayed
  batch overwrites its own output instead of adding to it.
* `quality_counters_stream` and `status_rate_stream` keep running aggregates in the
  streaming state store and publish the current report after every trigger.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens import presets
from cohortlens.functions import is_missing
from cohortlens.operators import quality
from cohortlens.operators.axes import age_band_axis, gender_axis
from cohortlens.operators.cohorts import fold_cells, rate_cells, rate_rows
from cohortlens.operators.prepare import prepare
from cohortlens.plans.exam_views import status_measure
from cohortlens.sources.export_lines import (KIND_FIELD_COUNT, classify, headers, parsed_rows,
                                             quarantined_lines, typed_lines)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_files(spark: SparkSession, landing: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in the sub-folders of `landing`.

    A trigger takes at most so many files, or so many bytes of them, but not both. Each trigger has
    a fixed cost, so where data land in many small files a limit in bytes keeps the number of triggers down.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(os.path.join(landing, "*"))


def _start(df: DataFrame, checkpoint: str, available_now: bool, **kwargs) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    for k, v in kwargs.items():
        writer = getattr(writer, k)(*v) if isinstance(v, tuple) else getattr(writer, k)(v)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def prepared_exams_stream(spark: SparkSession, landing: str, schema: T.StructType,
                          table: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None,
                          max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Prepares landed exam rows and appends them to the Parquet table at `table`."""
    prepared = prepare(landed_files(spark, landing, schema, max_files_per_trigger, max_bytes_per_trigger))
    return _start(prepared, checkpoint, available_now, format="parquet",
                  outputMode="append", option=("path", table))


def _batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    def folder(name: str, batch_id: int) -> str:
        return os.path.join(out_dir, name, f"batch_id={batch_id}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, lines = batch.sparkSession, batch
        new = headers(batch)
        new.write.mode("overwrite").parquet(folder("headers", batch_id))
        if batch_id:
            lines = lines.unionByName(
                spark.read.schema(batch.schema).parquet(folder("waiting", batch_id - 1)))
        known = (spark.read.schema(new.schema.add("batch_id", "long"))
                 .parquet(os.path.join(out_dir, "headers"))
                 .where(F.col("batch_id") <= batch_id).drop("batch_id"))
        lines.join(known, "file_name", "left_anti").write.mode("overwrite").parquet(
            folder("waiting", batch_id))
        ready = lines.join(known.select("file_name"), "file_name", "left_semi")
        typed_lines(classify(ready, head=known)).write.mode("overwrite").partitionBy("kind").parquet(
            folder("lines", batch_id))
    return write_batch


def export_files_stream(spark: SparkSession, landing: str, schema: T.StructType,
                        out_dir: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Parses landed export files into `out_dir/lines`, one folder per micro-batch.

    The lines of one export file may land in several batches: the headers seen so far are kept in
    `out_dir/headers`, and lines whose header has not landed yet wait in `out_dir/waiting` for the
    batch that brings it. Each batch reads only what earlier ones wrote, so a replay repeats it.

    Each folder is partitioned by kind: `parsed_batches` and `quarantined_batches` read
    the data rows and the quarantine from it.
    """
    lines = landed_files(spark, landing, schema, max_files_per_trigger, max_bytes_per_trigger)
    return _start(lines, checkpoint, available_now, foreachBatch=_batch_writer(out_dir))


def parsed_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The parsed rows written by every micro-batch of `export_files_stream`."""
    return parsed_rows(spark.read.parquet(os.path.join(out_dir, "lines")))


def quarantined_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines written by every micro-batch of `export_files_stream`, with the lines
    that still wait for their file's header."""
    written = quarantined_lines(spark.read.parquet(os.path.join(out_dir, "lines")))
    waiting = (spark.read.parquet(os.path.join(out_dir, "waiting")).drop("batch_id").distinct()
               .join(spark.read.parquet(os.path.join(out_dir, "headers")), "file_name", "left_anti"))
    return written.unionByName(waiting.where("line != ''").select(
        "file_name", "line_no", "line", F.lit(KIND_FIELD_COUNT).alias("reason")))


def _publisher(out_dir: str, to_report: Callable[[DataFrame], DataFrame]):
    def publish(batch: DataFrame, batch_id: int) -> None:
        to_report(batch).write.mode("overwrite").parquet(
            os.path.join(out_dir, f"batch_id={batch_id}"))
    return publish


def latest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report published by the most recent trigger."""
    published = spark.read.parquet(out_dir)
    newest = published.agg(F.max("batch_id")).scalar()
    return published.where(F.col("batch_id") == newest).drop("batch_id")


def _normalised(df: DataFrame) -> DataFrame:
    """Doubles with one NaN and one zero, so equal rows have equal bytes in the state store."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
        out.append(c.alias(f.name))
    return df.select(*out)


def _fingerprints(df: DataFrame) -> DataFrame:
    """Two 64-bit hashes of each row, which tell rows apart as their values do. A hash passes over NULLs, so
    where they stand is hashed too."""
    values = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    return df.select(*[F.xxhash64(F.lit(i), *values).alias(f"_hash{i}") for i in range(2)])


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB. A stream takes over the setting when it starts."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def quality_counters_stream(spark: SparkSession, landing: str, schema: T.StructType,
                            out_dir: str, checkpoint: str, key: str = presets.ID_COLUMN,
                            rules: Sequence = presets.PLAUSIBILITY_RULES,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None,
                            max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the quality report of landed exam rows current.

    Row, missing-value and rule counts are sums of per-row indicators. Distinct rows and
    distinct keys are counted as the first occurrences passed by streaming deduplication,
    whose state store remembers every key and a 128-bit fingerprint of every row already seen,
    across restarts too. That state grows with the distinct rows, so it is kept in RocksDB,
    on the executors' disks, whatever state store the session uses.
    """
    prepared = _normalised(prepare(landed_files(spark, landing, schema, max_files_per_trigger, max_bytes_per_trigger)))
    cols = prepared.columns
    types = {f.name: f.dataType for f in prepared.schema.fields}
    applicable = [quality.rule_applies(prepared, r) for r in rules]
    measures = (["_rows"] + [f"_m{i}" for i in range(len(cols))]
                + [f"_r{i}" for i, a in enumerate(applicable) if a] + ["_distinct", "_keys"])

    def pick(**values) -> list:
        return [values.get(m, F.lit(0)).cast("long").alias(m) for m in measures]

    per_row = prepared.select(*pick(
        _rows=F.lit(1),
        **{f"_m{i}": is_missing(c, types[c]).cast("long") for i, c in enumerate(cols)},
        **{f"_r{i}": quality.rule_violation(prepared, r).cast("long")
           for i, r in enumerate(rules) if applicable[i]}))
    first_rows = _fingerprints(prepared).dropDuplicates().select(*pick(_distinct=F.lit(1)))
    parts = [per_row, first_rows]
    if key in cols:
        parts.append(prepared.select(key).dropDuplicates().select(*pick(_keys=F.lit(1))))
    counters = parts[0]
    for part in parts[1:]:
        counters = counters.unionByName(part)
    totals = counters.groupBy().agg(*[F.sum(m).alias(m) for m in measures])

    def to_report(batch: DataFrame) -> DataFrame:
        rows = [quality._report_row("shape", 1, "n_rows", F.col("_rows")),
                quality._report_row("shape", 2, "n_cols", F.lit(len(cols)))]
        rows += [quality._report_row("missing", i + 1, c, F.col(f"_m{i}"))
                 for i, c in enumerate(cols)]
        rows.append(quality._report_row("duplicates", 1, "rows",
                                        F.col("_rows") - F.col("_distinct")))
        if key in cols:
            rows.append(quality._report_row("duplicates", 2, key,
                                            F.col("_rows") - F.col("_keys")))
        else:
            rows.append(quality._report_row("duplicates", 2, key, F.lit(None), "missing_column"))
        for i, r in enumerate(rules):
            rows.append(quality._report_row("rules", i + 1, r.name, F.col(f"_r{i}"))
                        if applicable[i] else
                        quality._report_row("rules", i + 1, r.name, F.lit(None),
                                            "missing_column"))
        return batch.select(F.inline(F.array(*rows)))

    with _state_on_disk(spark):
        return _start(totals, checkpoint, available_now, outputMode="complete",
                      foreachBatch=_publisher(out_dir, to_report))


def status_rate_stream(spark: SparkSession, landing: str, schema: T.StructType,
                       out_dir: str, checkpoint: str, metric: str = "cardio", status: int = 1,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the rate of a flag status by age band and gender current.

    The state is the cell counts of the batch view (one row per band x group cell), so
    it does not grow with the data; each trigger folds the cells and publishes the rows.
    """
    prepared = prepare(landed_files(spark, landing, schema, max_files_per_trigger, max_bytes_per_trigger))
    band, group = age_band_axis(), gender_axis()
    measures = [status_measure(metric, status)]
    cells = rate_cells(prepared, band, group, measures)

    def to_rows(batch: DataFrame) -> DataFrame:
        return rate_rows(fold_cells(batch, len(group.levels), len(measures)), band, group,
                         measures)

    return _start(cells, checkpoint, available_now, outputMode="complete",
                  foreachBatch=_publisher(out_dir, to_rows))
