"""The export-line parser against a plain Python parser of the same files."""

import csv
import re

import pytest
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.plans import export_job
from cohortlens.sources.export_lines import (classify, parse_fields, parsed_rows, quarantined_lines,
                                             split_fields)

DECIMAL = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$")


def _number(field, dtype):
    if field is None:
        return None
    text = field.strip(" ")
    if not DECIMAL.match(text):
        return None
    if dtype == "double":
        return float(text)
    from decimal import Decimal
    value = Decimal(text)
    return int(value) if value == value.to_integral_value() else None


def brute_force(lines):
    """Parses (file_name, line_no, line) tuples file by file with the csv module."""
    rows, quarantine = {}, {}
    by_file = {}
    for name, no, line in lines:
        by_file.setdefault(name, []).append((no, line))
    for name, numbered in by_file.items():
        numbered.sort()
        header_line = dict(numbered).get(1)
        header_text = header_line.removesuffix("\r").removeprefix("\ufeff")
        header = next(csv.reader([header_text]))
        for no, line in numbered:
            if no == 1:
                continue
            text = line.removesuffix("\r")
            if text == "":
                continue
            if text == header_text:
                quarantine[(name, no)] = "header_repeat"
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                quarantine[(name, no)] = "field_count"
                continue
            record = dict(zip(header, fields))
            out = []
            for c, dtype in presets.EXPORT_TYPES.items():
                v = record.get(c)
                if v == "" or v in presets.MISSING_TOKENS:
                    v = None
                out.append(v if dtype == "string" else _number(v, dtype))
            rows[(name, no)] = tuple(out)
    return rows, quarantine


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parser_matches_python_csv(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{data_dir}/exam_export_lines.parquet")
    expected_rows, expected_quarantine = brute_force(
        [tuple(r) for r in lines.select("file_name", "line_no", "line").collect()])
    classified = classify(lines)
    got_rows = {(r[0], r[1]): tuple(r[2:]) for r in parsed_rows(classified).collect()}
    assert got_rows.keys() == expected_rows.keys()
    mismatched = [k for k in got_rows if got_rows[k] != expected_rows[k]]
    assert not mismatched, [(k, got_rows[k], expected_rows[k]) for k in mismatched[:3]]
    got_quarantine = {(r["file_name"], r["line_no"]): r["reason"]
                      for r in quarantined_lines(classified).collect()}
    assert got_quarantine == expected_quarantine


def test_every_line_is_accounted_for_once(spark, sf001):
    audit = export_job.export_file_audit(spark, sf001)
    bad = audit.where(F.col("n_lines") != 1 + F.col("n_rows") + F.col("n_quarantined")
                      + F.col("n_blank"))
    assert bad.count() == 0
    lines = spark.read.parquet(f"{sf001}/exam_export_lines.parquet")
    assert audit.agg(F.sum("n_lines")).first()[0] == lines.count()


def test_split_fields_quoting(spark):
    # Made-up lines: quoted commas, doubled quotes, empty fields at both ends.
    cases = {'a,"b,c",d': ["a", "b,c", "d"], '"say ""hi""",x': ['say "hi"', "x"],
             ",,": ["", "", ""], "": [""], '"",1': ["", "1"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["f"] for r in df.select("line", split_fields(F.col("line")).alias("f"))
           .collect()}
    assert got == cases


def test_number_fields_match_python(spark):
    # Made-up fields: signs, bare points, padding, exponents, tokens, nine decimals.
    fields = ["12", " 12 ", "+7", "-0", "1.", ".0", "+.0", "1.50", "1.5", "1.000000001",
              "1.000000000", "1e3", "0x10", "NaN", "nan", "NA", "", "12 5", "\t3",
              "99999999999999999999", "9223372036854775807", "2147483648", "-2147483648", None]
    types = {"as_long": "bigint", "as_int": "int", "as_double": "double", "as_text": "string"}
    df = spark.createDataFrame([(f,) for f in fields], "f string")
    got = parse_fields(df, ["f"], {c: F.col("f") for c in types}, types).collect()

    def expected(field, dtype):
        if field is None or field == "" or field in presets.MISSING_TOKENS:
            return None
        if dtype == "string":
            return field
        value = _number(field, "double" if dtype == "double" else "bigint")
        if dtype == "int" and value is not None and not -2**31 <= value < 2**31:
            return None
        if dtype == "bigint" and value is not None and not -2**63 <= value < 2**63:
            return None
        return value

    for row in got:
        for c, dtype in types.items():
            assert row[c] == expected(row["f"], dtype), (row["f"], c, row[c])


def test_export_job_writes_every_table(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/exam_export_lines.parquet")
    tables = export_job.run_export_job(lines, str(tmp_path / "job"))
    n_rows = tables["parsed"].count()
    report = {(r["section"], r["item"]): r["value"] for r in tables["report"].collect()}
    assert report[("shape", "n_rows")] == n_rows and report[("shape", "n_cols")] == 18
    preview = tables["preview"].orderBy("file_name", "line_no").collect()
    first = tables["prepared"].orderBy("file_name", "line_no").limit(200).collect()
    assert preview == first
