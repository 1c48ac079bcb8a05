"""Column expressions shared by the operators."""

from cohortlens.functions.columns import (
    band_label,
    band_order,
    category_rank,
    clip,
    code_category,
    decode,
    is_missing,
    null_nan,
    position_of,
    safe_ratio,
    strip_chars,
    text_category,
    to_number,
    to_status,
    utc_day,
)

__all__ = [
    "band_label", "band_order", "category_rank", "clip", "code_category", "decode",
    "is_missing", "null_nan", "position_of", "safe_ratio", "strip_chars", "text_category",
    "to_number", "to_status", "utc_day",
]
