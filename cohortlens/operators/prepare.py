"""Preparing raw exam records: coerced flags, age in years and readable labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortlens import presets
from cohortlens.functions.columns import (_case, clip, expr, is_numeric, parsed_text, sql_of,
                                         stripped_text, to_number)

# Columns added by prepare, in the order they are appended.
DERIVED_COLUMNS = ("age_years", "gender_label", "chol_label", "gluc_label")


def prepare(df: DataFrame,
            flags: Sequence[str] = presets.FLAG_COLUMNS,
            gender_labels: Mapping = presets.GENDER_LABELS,
            level_labels: Mapping = presets.LEVEL_LABELS,
            days_per_year: int = presets.DAYS_PER_YEAR) -> DataFrame:
    """Adds age_years and three labels, and coerces and clips the flags that exist.

    One projection over the input: no row is dropped, every other column passes through
    unchanged, and flags become doubles in [0, 1] with NULL kept and fractions kept.
    Absent `age`, `gender`, `cholesterol` or `gluc` columns are an error.
    """
    missing = [c for c in ("age", "gender", "cholesterol", "gluc") if c not in df.columns]
    if missing:
        raise ValueError(f"prepare needs the columns {missing}")
    types = {f.name: f.dataType for f in df.schema.fields}
    present_flags = [c for c in flags if c in types]
    # Each value is read as a number once, in its own column, before the clip and the
    # labels use it several times: written as one nested expression, every CASE branch
    # would strip and parse the text again.
    numbers = [*present_flags, "cholesterol", "gluc"]
    texts = {c: f"__text_{c}" for c in numbers if not is_numeric(types[c])}
    parsed = {c: f"__number_{c}" for c in numbers}
    staged = df.withColumns({texts[c]: stripped_text(c) for c in texts})
    staged = staged.withColumns({
        parsed[c]: parsed_text(texts[c]) if c in texts else to_number(c, types[c])
        for c in numbers})
    return staged.withColumns({
        **{c: clip(parsed[c], 0, 1) for c in present_flags},
        "age_years": expr(f"{sql_of('age')} / {int(days_per_year)}"),
        "gender_label": expr(_case(sql_of("gender"), list(gender_labels.items()))),
        "chol_label": expr(_case(sql_of(parsed["cholesterol"]), list(level_labels.items()))),
        "gluc_label": expr(_case(sql_of(parsed["gluc"]), list(level_labels.items()))),
    }).drop(*texts.values(), *parsed.values())
