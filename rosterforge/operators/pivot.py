"""Pivot coded rows into one column per category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_codes(code: str, categories: Mapping[str, Sequence[str] | None]) -> dict[str, Column]:
    """For each category the code of a row that belongs to it, else NULL.

    A category mapped to ``None`` collects every non-NULL code that no other category lists.
    """
    listed = [c for codes in categories.values() if codes for c in codes]
    code_col = F.col(code)
    codes_of = {}
    for name, codes in categories.items():
        if codes is None:
            member = code_col.isNotNull() & ~code_col.isin(*listed) if listed else code_col.isNotNull()
        else:
            member = code_col.isin(*codes)
        codes_of[name] = F.when(member, code_col)
    return codes_of


def category_columns(code: str, categories: Mapping[str, Sequence[str] | None]) -> list[Column]:
    """Aggregate expressions: the greatest code of each category, else NULL."""
    return [F.max(c).alias(name) for name, c in category_codes(code, categories).items()]


def pivot_categories(df: DataFrame, keys: Sequence[str], code: str,
                     categories: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Group by ``keys`` and keep the greatest code in each category.

    Rows are combined map-side before the shuffle, so a key holding a large share of the rows
    reaches the reducer as one partial row per map task.
    """
    return df.groupBy(*keys).agg(*category_columns(code, categories))


def pivot_latest(df: DataFrame, keys: Sequence[str], term: str, code: str,
                 categories: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """``pivot_categories`` of each key's latest ``term`` alone, where NULL counts as latest.

    The greatest (term, code) pair has the latest term, and no code if none of that term belongs to the
    category. So one aggregation finds both, and map tasks send one row per key instead of one per term.
    """
    latest = lambda *code: F.max(F.struct(F.col(term).isNull(), F.col(term).alias("term"), *code))
    return df.groupBy(*keys).agg(latest()["term"].alias(term), *[
        latest(c.alias("code"))["code"].alias(name) for name, c in category_codes(code, categories).items()])
