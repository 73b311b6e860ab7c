"""Scalar column expressions.

Each function returns a ``Column`` made of Spark built-ins, so it stays inside whole-stage code
generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterforge.rules import TERM_SUFFIXES, WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The source's convention: an empty string is NULL."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or exactly ''; white space alone is a value."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def concat_fields(columns: Sequence[Column | str], sep: str = "") -> Column:
    """Concatenate with ``sep``, treating NULL parts as empty text.

    Plain ``concat`` returns NULL when any part is NULL and ``concat_ws`` drops the separator
    next to a NULL part; both would change the packed contact format.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns])


def case_label(condition: Column, yes: Column | str, no: Column | str | None = None) -> Column:
    """Searched CASE with an optional ELSE; string arguments are literals."""
    yes_c = F.lit(yes) if isinstance(yes, str) else yes
    label = F.when(condition, yes_c)
    if no is not None:
        label = label.otherwise(F.lit(no) if isinstance(no, str) else no)
    return label


def ceil_divide(c: Column | str, n: int = 2) -> Column:
    """Integer division rounded up as a bigint; NULL stays NULL (cycle -> year level)."""
    return F.ceil(_col(c) / F.lit(n)).cast("bigint")


def strip_text(c: Column | str) -> Column:
    """Default a missing value to '' and strip every Unicode space character from both ends."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WHITESPACE))


def is_unset(c: Column | str) -> Column:
    """True for NULL and '', for filters on stored values."""
    return _col(c).isNull() | (_col(c) == "")


def has_suffix(c: Column | str, suffix: str) -> Column:
    """Case-sensitive suffix test."""
    return _col(c).endswith(F.lit(suffix))


def is_valid_term(c: Column | str) -> Column:
    """True for a six-character term: four digits followed by a known term suffix."""
    c = _col(c)
    suffixes = "|".join(TERM_SUFFIXES)
    return c.rlike(f"^[0-9]{{4}}({suffixes})\\z")
