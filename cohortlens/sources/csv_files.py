"""Reading exam exports delivered as CSV files in a folder.

Quoted fields may hold line breaks, so a file cannot be cut at line ends: each file is one row of the scan
and is cut into records by one pattern, which knows where a quoted field ends. Many files are read side by
side; a single file must stay below 2 GB. The first record of a file is its header, found in the same row,
so no join brings header and records together, and columns may stand in any order or be absent. Every record
keeps its own number of fields, and one with more or fewer than its header goes to the quarantine.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.sources.export_lines import (BOM, KIND_BLANK, KIND_FIELD_COUNT, KIND_HEADER,
                                             KIND_HEADER_REPEAT, KIND_ROW, null_missing, parse_fields,
                                             split_fields)

# One field: quoted with doubled quotes inside (text after the closing quote belongs to it), or plain text.
# Possessive quantifiers keep long fields off the matcher's stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'
RECORD_PATTERN = rf"{_FIELD}(?:,{_FIELD})*+(?:\n|\z)"

# Types from narrow to wide; a column gets the first one that all its values fit.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _plain_path(path: str) -> str:
    """A path without scheme and authority."""
    return posixpath.normpath("/" + re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path).lstrip("/"))


def _name_within(folder: str) -> Column:
    """The path of the scanned file relative to `folder`, as text without URL escapes."""
    address = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    path = F.regexp_replace(F.url_decode(address), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/*", "/")
    inside = F.lit(_plain_path(folder).rstrip("/") + "/")
    return F.when(path.startswith(inside), F.substring(path, F.length(inside) + 1, F.length(path))).otherwise(path)


def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of all files under `folder`, with its file's header and what kind of record it is.

    `kind` is 'header', 'row', 'blank', 'header_repeat' (its fields equal the header's) or 'field_count'
    (more or fewer fields than the header). Blank lines before the header are skipped. Records end at LF or
    CR LF, and a leading byte-order mark is ignored.
    """
    files = (spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
             .select(_name_within(folder).alias("file_name"),
                     F.regexp_replace("value", f"^{BOM}", "").alias("text")))
    records = F.transform(F.regexp_extract_all("text", F.lit(RECORD_PATTERN), F.lit(0)),
                          lambda r: F.regexp_replace(r, r"\r?\n\z", ""))
    cut = files.select("file_name", records.alias("records"))
    first = F.get(F.filter("records", lambda r: r != ""), F.lit(0))
    cut = cut.select("file_name", "records", split_fields(first).alias("header"),
                     F.array_position("records", first).alias("header_no"))
    each = cut.select("file_name", "header", "header_no", F.posexplode("records").alias("place", "record"))
    fields = each.withColumn("fields", split_fields(F.col("record")))
    kind = (F.when(F.col("record") == "", KIND_BLANK)
            .when(F.col("place") + 1 == F.col("header_no"), KIND_HEADER)
            .when(F.col("fields") == F.col("header"), KIND_HEADER_REPEAT)
            .when(F.size("fields") != F.size("header"), KIND_FIELD_COUNT)
            .otherwise(KIND_ROW))
    return fields.select("file_name", (F.col("place") + 1).cast("long").alias("record_no"), "record", "header",
                         "fields", kind.alias("kind"))


def _named_field(name: Column) -> Column:
    """The record's field under the header's first column of that name, NULL where the header lacks it."""
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def typed_records(records: DataFrame, types: Mapping[str, str] = presets.EXPORT_TYPES,
                  na_values: Sequence[str] = presets.MISSING_TOKENS) -> DataFrame:
    """Data rows and malformed records: the rows with typed columns, the others with their text in `record`.

    Written once and partitioned by `kind`, this one table holds the exam rows and the quarantine.
    """
    kept = records.where(F.col("kind").isin(KIND_ROW, KIND_HEADER_REPEAT, KIND_FIELD_COUNT))
    is_row = F.col("kind") == KIND_ROW
    kept = kept.withColumn("record", F.when(~is_row, F.col("record")))
    fields = {c: F.when(is_row, _named_field(F.lit(c))) for c in types}
    return parse_fields(kept, ["file_name", "record_no", "record", "kind"], fields, dict(types), na_values)


def read_csv(spark: SparkSession, folder: str, types: Mapping[str, str] = presets.EXPORT_TYPES,
             na_values: Sequence[str] = presets.MISSING_TOKENS) -> DataFrame:
    """The data rows of all CSV files under `folder`, with every column that some header names.

    Columns not named in `types` stay text. Malformed records are left out; `csv_records` shows them.
    """
    records = csv_records(spark, folder)
    named = records.where(F.col("kind") == KIND_HEADER).select(F.explode("header")).distinct()
    found = {row[0] for row in named.collect()}
    names = [c for c in types if c in found] + sorted(found - set(types))
    return parse_fields(records.where(F.col("kind") == KIND_ROW), [], {c: _named_field(F.lit(c)) for c in names},
                        {c: types.get(c, "string") for c in names}, na_values)


def column_types(records: DataFrame, na_values: Sequence[str] = presets.MISSING_TOKENS) -> DataFrame:
    """The narrowest type that holds all values of each column, over all files of `csv_records`.

    One row per column name in any header: `inferred_type` is 'bigint', 'double' or 'string', `n_files` counts
    the files that have the column and `n_non_null` its values that are not missing. A column without values
    is 'double'. One aggregate covers all columns, whatever they are called. Of a name that a header repeats,
    the first column counts.
    """
    is_header = F.col("kind") == KIND_HEADER
    cells = records.where(F.col("kind").isin(KIND_HEADER, KIND_ROW)).select(
        is_header.alias("is_header"), F.explode(F.transform(F.array_distinct("header"), lambda name: F.struct(
            name.alias("column_name"), F.when(~is_header, _named_field(name)).alias("value")))).alias("cell"))
    value = cells.select("is_header", "cell.column_name", F.btrim(
        null_missing(F.col("cell.value"), na_values), F.lit(" ")).alias("value"))
    whole = F.when(F.col("value").isNotNull(), F.col("value").rlike(WHOLE_PATTERN)
                   & F.col("value").try_cast("bigint").isNotNull())
    seen = value.groupBy("column_name").agg(
        F.count_if("is_header").alias("n_files"), F.count("value").alias("n_non_null"),
        F.bool_and(whole).alias("all_whole"), F.bool_and(F.col("value").rlike(NUMBER_PATTERN)).alias("all_numbers"))
    inferred = F.when(F.col("all_whole"), "bigint").when(F.coalesce("all_numbers", F.lit(True)), "double")
    return seen.select("column_name", inferred.otherwise("string").alias("inferred_type"), "n_files", "n_non_null")
