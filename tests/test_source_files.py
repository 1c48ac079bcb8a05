"""Files with unlike headers, long quoted fields, and lines that land out of order."""

import os

from pyspark.sql import functions as F

from cohortlens.functions.columns import sql_literal
from cohortlens.operators.quality import approx_distinct_keys, quality_by
from cohortlens.plans import category_views, csv_job
from cohortlens.plans.exam_views import prepared_exams
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.export_lines import classify, headers, parsed_rows, quarantined_lines, split_fields
from cohortlens.sources.tables import write_table
from cohortlens.streaming import jobs


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,age,height\n1,20000,170\n2,NA,"16\n5"\n3,1\n5,6,7,8\nid,age,height\n')
    (tmp_path / "b.csv").write_text("﻿height,id\r\n180,4\r\n")
    rows = read_csv(spark, str(tmp_path)).select("id", "age", "height").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 20000, 170), (2, None, None), (4, None, 180)]


def _write(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())


def test_malformed_records_go_to_the_quarantine(spark, tmp_path):
    _write(tmp_path / "in", {
        "north 1+/a%20.csv": "\ufeff\r\nid,smoke,bp_category_encoded,obs\r\n"
                             "1,x,\"two\r\nlines, \"\"quoted\"\"\",\r\n\r\n2,0\r\n3,1,NA,a,b\r\n3,1,NA,,\r\n"
                             "\"id\",smoke,bp_category_encoded,obs\r\n4.0, 1,n/a,z",
        "south.csv": "\ufeffbp_category_encoded,id\nCrisis,5\nCrisis,5\n", "only_header.csv": "id,age\n", "empty.csv": ""})
    tables = csv_job.run_csv_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = tables["exams"].select("file_name", "id", "smoke", "bp_category_encoded").collect()
    assert sorted(map(tuple, got), key=str) == [
        ("north 1+/a%20.csv", 1, "x", 'two\r\nlines, "quoted"'), ("north 1+/a%20.csv", 4, " 1", None),
        ("south.csv", 5, None, "Crisis"), ("south.csv", 5, None, "Crisis")]
    bad = [tuple(r) for r in tables["quarantine"].select("record_no", "record", "reason").orderBy("record_no").collect()]
    assert bad == [(5, "2,0", "field_count"), (6, "3,1,NA,a,b", "field_count"), (7, "3,1,NA,,", "field_count"),
                   (8, '"id",smoke,bp_category_encoded,obs', "header_repeat")]


def test_files_may_have_any_number_of_columns(spark, tmp_path):
    names = [f"c{i}" for i in range(300)]
    _write(tmp_path, {"wide.csv": ",".join(names) + "\n" + ",".join(map(str, range(300))) + "\n"})
    row = read_csv(spark, str(tmp_path)).first()
    assert len(row) == 300 and row["c299"] == "299"


def test_column_types_are_inferred_over_all_files(spark, tmp_path):
    _write(tmp_path, {"a.csv": "whole,mixed,big,text,none,late\n+1,1, 9223372036854775807 ,1,NA,1\n-2,1.0,1,2,,\n",
                      "b.csv": "late,big,text,text\nx,9223372036854775808,1e5,y\n", "c.csv": "extra,whole\n",
                      "d.csv": "point\n.5\n7.\n1e-3\n"})
    got = {r[0]: tuple(r)[1:] for r in csv_job.csv_column_types(spark, str(tmp_path)).collect()}
    assert got == {"whole": ("bigint", 2, 2), "mixed": ("double", 1, 2), "big": ("double", 2, 3),
                   "text": ("double", 2, 3), "none": ("double", 1, 0), "late": ("string", 2, 2),
                   "extra": ("double", 1, 0), "point": ("double", 1, 3)}


def test_long_quoted_fields_and_line_ends(spark):
    long = "x,\"\"" * 25_000
    df = spark.createDataFrame([(f'1,"{long}",2',), ('"a"b,c',)], "line string")
    one, two = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert one == ["1", long.replace('""', '"'), "2"] and two == ["ab", "c"]
    lines = spark.createDataFrame(
        [("f", 1, "id,age"), ("f", 2, "1.0000000001,5.0000000000\r\r"), ("f", 3, "2.00,7\r")],
        "file_name string, line_no long, line string")
    rows = parsed_rows(classify(lines, ["id", "age"]), {"id": "bigint", "age": "string"}).orderBy("line_no")
    assert [(r["id"], r["age"]) for r in rows.collect()] == [(None, "5.0000000000\r"), (2, "7")]


def test_a_table_without_rows_can_be_written_and_read(spark, tmp_path):
    assert write_table(spark.createDataFrame([], "id long"), str(tmp_path / "t")).columns == ["id"]


def test_lines_of_a_file_may_land_in_any_batch(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/exam_export_lines.parquet")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    parts = lines.withColumn("part", F.pmod(F.xxhash64("file_name", "line_no"), F.lit(4)))
    for half in ((0, 1), (2, 3)):
        for k in half:
            parts.where(F.col("part") == k).drop("part").coalesce(1).write.parquet(
                os.path.join(landing, f"part-{k}"))
        query = jobs.export_files_stream(spark, landing, lines.schema, out, str(tmp_path / "checkpoint"),
                                         max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
    for got, want in ((jobs.parsed_batches(spark, out), parsed_rows(classify(lines))),
                      (jobs.quarantined_batches(spark, out), quarantined_lines(classify(lines)))):
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert headers(lines).count() == spark.read.parquet(os.path.join(out, "headers")).count()


def test_groups_without_a_value_are_reported(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "x")], "id long, clinic string")
    got = {r["clinic"]: (r["n_rows"], r["n_duplicate_ids"]) for r in quality_by(rows, "clinic").collect()}
    assert got == {None: (2, 1), "x": (1, 0)}
    assert approx_distinct_keys(rows.limit(0), "id").first()[1] == 0


def test_labels_outside_the_basic_plane(spark):
    label = "alta \U0001F9E0"
    assert spark.sql("SELECT " + sql_literal(label)).first()[0] == label


def test_the_rate_of_any_category_value(spark, sf001):
    for key in ("chol", "bp_text"):
        prepared = prepared_exams(spark, sf001)
        every = category_views.category_rate_all_options_view(prepared, key)
        value = every.agg(F.max("value")).first()[0]
        want = every.where(F.col("value") == value).drop("category_var", "value")
        got = category_views.category_rate_by_age_view(prepared, key, value)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))
        none = category_views.category_rate_by_age_view(prepared, key, "no such value")
        assert none.agg(F.sum("n_match")).first()[0] == 0
