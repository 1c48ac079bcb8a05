"""Raw CSV export files stored one physical line per row: parse, quarantine, audit.

Each file has its own header (line 1) that names the columns in any order. Every
line is split into fields with a regular expression that honours double-quote
quoting, and is joined to its file's header on `file_name`: one header row per file
meets all of that file's lines, so Spark broadcasts the headers when they are small
and otherwise runs a shuffle join whose skewed partitions adaptive execution splits.
One pass then classifies every line as a row, a blank line, a repeated header or a
line with the wrong number of fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets

# A field after a leading comma: a quoted field with doubled quotes inside, or plain text.
# The possessive quantifier keeps a long quoted field from exhausting the matcher's stack. Text after the
# closing quote belongs to the field.
FIELD_PATTERN = r',("(?:[^"]|"")*+"[^,]*|[^,]*)'
QUOTED_PATTERN = r'(?s)^"((?:[^"]|"")*+)"(.*)$'
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
BOM = "\ufeff"

KIND_HEADER = "header"
KIND_ROW = "row"
KIND_BLANK = "blank"
KIND_HEADER_REPEAT = "header_repeat"
KIND_FIELD_COUNT = "field_count"


def clean_line(line: Column, first: Column) -> Column:
    """Drops one trailing carriage return, and a leading byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(first & no_cr.startswith(BOM), F.substring(no_cr, 2, 1 << 30)).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """Comma-separated fields; double quotes enclose commas and a doubled quote is one quote.

    A line without a double quote is split on commas directly; only quoted lines go
    through the quote-aware pattern, whose per-field unquoting runs interpreted.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    quoted = F.transform(raw, lambda f: F.when(
        f.rlike(QUOTED_PATTERN),
        F.concat(F.replace(F.regexp_extract(f, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"')),
                 F.regexp_extract(f, QUOTED_PATTERN, 2)),
    ).otherwise(f))
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def null_missing(field: Column, tokens: Sequence[str] = presets.MISSING_TOKENS) -> Column:
    """NULL for an empty field or one of the missing-value tokens, else the field."""
    return F.when((field == "") | field.isin(*tokens), F.lit(None)).otherwise(field)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its cleaned header text, field names and byte-order mark."""
    first = lines.where(F.col("line_no") == 1)
    text = clean_line(F.col("line"), F.lit(True))
    return first.select(
        "file_name",
        text.alias("_header_text"),
        split_fields(text).alias("_header_fields"),
        F.col("line").startswith(BOM).alias("has_bom"))


def classify(lines: DataFrame, columns: Sequence[str] = presets.EXPORT_COLUMNS,
             head: DataFrame | None = None) -> DataFrame:
    """Every line with its kind, its fields and each column's position in its file's header.

    `head` holds the files' headers if they are not all among `lines`.
    """
    head = headers(lines) if head is None else head
    joined = lines.join(head, "file_name", "left")
    first = F.col("line_no") == 1
    text = clean_line(F.col("line"), first)
    fields = split_fields(text)
    kind = (F.when(first, F.lit(KIND_HEADER))
            .when(text == "", F.lit(KIND_BLANK))
            .when(text == F.col("_header_text"), F.lit(KIND_HEADER_REPEAT))
            .when(F.col("_header_fields").isNull()
                  | (F.size(fields) != F.size("_header_fields")), F.lit(KIND_FIELD_COUNT))
            .otherwise(F.lit(KIND_ROW)))
    positions = {c: F.array_position(F.col("_header_fields"), F.lit(c)) for c in columns}
    return joined.select(
        "file_name", "line_no", "line", "has_bom",
        (F.col("_header_fields") != F.array(*[F.lit(c) for c in columns]))
        .alias("header_reordered"),
        kind.alias("kind"), fields.alias("_fields"),
        *[p.alias(f"_pos_{c}") for c, p in positions.items()])


def parse_fields(df: DataFrame, keep: Sequence[str], fields: dict[str, Column],
                 types: dict[str, str],
                 tokens: Sequence[str] = presets.MISSING_TOKENS) -> DataFrame:
    """`keep` plus one typed column per entry of `types`, read from the text `fields`.

    Missing tokens are NULL; a number is trimmed of spaces, and text that is no number, or not whole in
    an integer column, is NULL. The rules are applied in steps that each compute a value once: the field, then its trimmed text, then the parsed number. Written as
    one nested expression, every CASE branch would look the field up again.
    """
    keep = list(keep)
    numeric = {c for c, dtype in types.items() if dtype != "string"}
    step = df.select(*keep, *[fields[c].alias(f"_f_{c}") for c in types])
    text = {c: null_missing(F.col(f"_f_{c}"), tokens) for c in types}
    step = step.select(*keep, *[
        (F.btrim(t, F.lit(" ")) if c in numeric else t).alias(f"_t_{c}") for c, t in text.items()])
    parsed = []
    for c, dtype in types.items():
        t = F.col(f"_t_{c}")
        if dtype == "string":
            parsed.append(t.alias(f"_v_{c}"))
        elif dtype in ("double", "float"):
            parsed.append(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).alias(f"_v_{c}"))
        else:
            # Whole if the text has only zeros after the point, however many digits it has.
            whole = F.regexp_replace(t, r"[.]0*\z", "")
            parsed.append(F.when(t.rlike(DECIMAL_PATTERN) & ~whole.contains("."), F.when(
                whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)).alias(f"_v_{c}"))
    step = step.select(*keep, *parsed)
    out = []
    for c, dtype in types.items():
        v = F.col(f"_v_{c}")
        if c in numeric and dtype not in ("double", "float"):
            v = v.try_cast(dtype)
        out.append(v.cast(dtype).alias(c))
    return step.select(*keep, *out)


def _export_fields(types: dict[str, str]) -> dict[str, Column]:
    is_row = F.col("kind") == KIND_ROW
    return {c: F.when(is_row & (F.col(f"_pos_{c}") > 0),
                      F.try_element_at(F.col("_fields"), F.col(f"_pos_{c}").cast("int")))
            for c in types}


def typed_lines(classified: DataFrame,
                types: dict[str, str] = presets.EXPORT_TYPES) -> DataFrame:
    """Every classified line with its typed values (NULL unless the line is a data row).

    Written once and partitioned by kind, this one table holds the parsed rows, the
    quarantine and what the per-file audit needs.
    """
    return parse_fields(classified, ["file_name", "line_no", "line", "has_bom",
                                     "header_reordered", "kind"], _export_fields(types), types)


def parsed_rows(classified: DataFrame,
                types: dict[str, str] = presets.EXPORT_TYPES) -> DataFrame:
    """The data rows of classified or typed lines: numbers parsed, text kept, tokens NULL."""
    rows = classified.where(F.col("kind") == KIND_ROW)
    if "_fields" in classified.columns:
        return parse_fields(rows, ["file_name", "line_no"], _export_fields(types), types)
    return rows.select("file_name", "line_no", *types)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Repeated headers and lines with the wrong field count, with the original text."""
    bad = classified.where(F.col("kind").isin(KIND_HEADER_REPEAT, KIND_FIELD_COUNT))
    return bad.select("file_name", "line_no", "line", F.col("kind").alias("reason"))


def file_audit(classified: DataFrame) -> DataFrame:
    """Per file: lines, parsed rows, quarantined and blank lines, header order and BOM."""
    kind = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(kind == KIND_ROW).cast("bigint").alias("n_rows"),
        F.count_if(kind.isin(KIND_HEADER_REPEAT, KIND_FIELD_COUNT)).cast("bigint")
        .alias("n_quarantined"),
        F.count_if(kind == KIND_BLANK).cast("bigint").alias("n_blank"),
        F.coalesce(F.bool_or(F.col("header_reordered")), F.lit(True)).alias("header_reordered"),
        F.coalesce(F.bool_or(F.col("has_bom")), F.lit(False)).alias("has_bom"))
