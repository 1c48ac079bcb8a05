"""Column -> Column helpers built from Spark's own expressions.

All of them stay inside whole-stage code generation: no Python runs per row. Each
helper writes its expression as SQL text and parses it once, so that building a plan
costs one call into the JVM per helper rather than one per sub-expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import presets

# A decimal number as text: optional sign, digits with an optional fraction, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def sql_literal(v) -> str:
    """A Spark SQL literal for a Python value (str, int, float, bool or None)."""
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return f"CAST({v!r} AS DOUBLE)"
    out = []
    for ch in str(v):
        if ch in "'\\" or ord(ch) < 0x20 or ord(ch) > 0x7e:
            out.append(f"\\u{ord(ch):04x}" if ord(ch) <= 0xffff else f"\\U{ord(ch):08x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def sql_of(c: str) -> str:
    """SQL text naming a column."""
    return "`" + c.replace("`", "``") + "`"


def expr(text: str) -> Column:
    return F.expr(text)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _case(value_sql: str, pairs: Sequence[tuple[object, object]], default: object = None) -> str:
    arms = " ".join(f"WHEN {value_sql} = {sql_literal(k)} THEN {sql_literal(v)}" for k, v in pairs)
    tail = f" ELSE {sql_literal(default)}" if default is not None else ""
    return f"CASE {arms}{tail} END"


def null_nan(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    if isinstance(c, str):
        return expr(f"nanvl({sql_of(c)}, CAST(NULL AS DOUBLE))")
    return F.nanvl(c, F.lit(None).cast("double"))


def strip_chars(c: str | Column, chars: str = presets.WHITESPACE) -> Column:
    """Removes leading and trailing characters of `chars` (white space by default)."""
    if isinstance(c, str):
        return expr(f"btrim({sql_of(c)}, {sql_literal(chars)})")
    return F.btrim(c, F.lit(chars))


def is_numeric(dtype: T.DataType | None) -> bool:
    return dtype is not None and isinstance(dtype, T.NumericType)


def _stripped_sql(c: str | Column) -> str:
    return f"btrim(CAST({sql_of(c)} AS STRING), {sql_literal(presets.WHITESPACE)})"


def _parsed_text_sql(text: str) -> str:
    return (f"CASE WHEN {text} RLIKE {sql_literal(DECIMAL_PATTERN)} "
            f"THEN TRY_CAST({text} AS DOUBLE) END")


def _number_sql(c: str | Column, dtype: T.DataType | None) -> str:
    if is_numeric(dtype):
        return f"nanvl(CAST({sql_of(c)} AS DOUBLE), CAST(NULL AS DOUBLE))"
    return _parsed_text_sql(_stripped_sql(c))


def stripped_text(c: str | Column) -> Column:
    """The value as text without outer white space (the first step of `to_number`)."""
    return expr(_stripped_sql(c))


def parsed_text(stripped: str) -> Column:
    """The number in a column made by `stripped_text`, NULL when it is no decimal number."""
    return expr(_parsed_text_sql(sql_of(stripped)))


def to_number(c: str, dtype: T.DataType | None = None) -> Column:
    """Reads a column as a double; anything that is no decimal number becomes NULL.

    Numeric input is cast, with NaN turned into NULL. Text is stripped of white space
    and must look like a decimal number, so 'x', 'NA', 'nan', '1d' and '' are NULL.
    """
    return expr(_number_sql(c, dtype))


def _clip_sql(value_sql: str, low: float, high: float) -> str:
    return (f"CAST(CASE WHEN {value_sql} < {low} THEN {float(low)!r} "
            f"WHEN {value_sql} > {high} THEN {float(high)!r} ELSE {value_sql} END AS DOUBLE)")


def clip(c: str | Column, low: float, high: float) -> Column:
    """Clips to [low, high]; NULL stays NULL and values inside stay as they are."""
    if isinstance(c, str):
        return expr(_clip_sql(sql_of(c), low, high))
    return F.when(c < low, F.lit(float(low))).when(c > high, F.lit(float(high))).otherwise(
        c).cast("double")


def _when_chain(c: Column, pairs: Sequence[tuple[object, object]]) -> Column:
    out = None
    for k, v in pairs:
        out = F.when(c == F.lit(k), F.lit(v)) if out is None else out.when(c == F.lit(k), F.lit(v))
    return out


def decode(c: str | Column, mapping: Mapping) -> Column:
    """Maps codes to labels; an unlisted code or NULL gives NULL."""
    if isinstance(c, str):
        return expr(_case(sql_of(c), list(mapping.items())))
    return _when_chain(c, list(mapping.items()))


def position_of(c: str | Column, values: Sequence) -> Column:
    """1-based position of the value in a declared list; NULL when absent."""
    pairs = [(v, i) for i, v in enumerate(values, start=1)]
    if isinstance(c, str):
        return expr(_case(sql_of(c), pairs))
    return _when_chain(c, pairs)


def to_status(c: str | Column) -> Column:
    """Truncates a prepared flag toward zero, so 0.7 is status 0."""
    return col(c).cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, and 0.0 when the denominator is 0 or NULL."""
    if isinstance(num, str) and isinstance(den, str):
        return expr(f"coalesce(try_divide(CAST({sql_of(num)} AS DOUBLE), {sql_of(den)}), 0.0D)")
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den)), F.lit(0.0))


def band_order_sql(value_sql: str, bands: presets.Bands) -> str:
    """SQL text of the 1-based left-closed band of a value given as SQL text."""
    arms = " ".join(f"WHEN {value_sql} >= {lo} AND {value_sql} < {hi} THEN {i}"
                    for i, (lo, hi) in enumerate(zip(bands.edges[:-1], bands.edges[1:]), start=1))
    return f"CASE {arms} END"


def band_order(value: str, bands: presets.Bands) -> Column:
    """1-based band of a column's value in left-closed bands; NULL outside every band."""
    return expr(band_order_sql(sql_of(value), bands))


def band_label(order: str | Column, bands: presets.Bands) -> Column:
    """Label of a band given its 1-based order."""
    return decode(order, dict(enumerate(bands.labels, start=1)))


def is_missing(c: str, dtype: T.DataType) -> Column:
    """NULL, or NaN in a floating-point column."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return expr(f"({sql_of(c)} IS NULL OR isnan({sql_of(c)}))")
    return expr(f"({sql_of(c)} IS NULL)")


def text_category(c: str) -> Column:
    """A label as a category: text stripped of outer white space, case kept."""
    return expr(f"btrim(CAST({sql_of(c)} AS STRING), {sql_literal(presets.WHITESPACE)})")


def code_category(c: str) -> Column:
    """A numeric code as a category: whole numbers as decimal integers, else NULL."""
    v = f"nanvl(CAST({sql_of(c)} AS DOUBLE), CAST(NULL AS DOUBLE))"
    return expr(f"CASE WHEN {v} % 1 = 0 THEN CAST(TRY_CAST({v} AS BIGINT) AS STRING) END")


def category_rank(label: str, ranks: Mapping[str, int] = presets.PRESSURE_RANKS,
                  default: int = presets.UNRANKED) -> Column:
    """Severity rank of a label looked up in lower case; unknown labels get `default`."""
    lowered = f"lower({sql_of(label)})"
    return expr(f"CAST({_case(lowered, list(ranks.items()), default)} AS INT)")


def utc_day(c: str | Column) -> Column:
    """The calendar day in UTC of a timestamp, whatever the session's time zone."""
    return expr(f"date_from_unix_date(CAST(floor(unix_micros({sql_of(c)}) / 86400000000) AS INT))")
