"""Column expressions used inside the jobs; all are built-in Spark expressions."""

from rosterforge.functions.columns import (
    blank_to_null,
    case_label,
    ceil_divide,
    concat_fields,
    has_suffix,
    is_blank,
    is_valid_term,
    strip_text,
)

__all__ = [
    "blank_to_null",
    "case_label",
    "ceil_divide",
    "concat_fields",
    "has_suffix",
    "is_blank",
    "is_valid_term",
    "strip_text",
]
