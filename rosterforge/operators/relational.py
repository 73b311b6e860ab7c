"""Small relational operators: cohort restriction, distinct keys, sorts and limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``cohort``; never multiplies rows.

    A left semi join: Spark broadcasts the cohort when its measured size is small and
    shuffle-joins it otherwise, so the cohort need not have a known bound.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(cohort.select(*keys), keys, "left_semi")


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (partial de-duplication before the shuffle)."""
    return df.select(*columns).distinct()


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort with stated NULL placement."""
    return df.orderBy(*order)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` rows, any of them."""
    return df.limit(n)


def first_match(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row under ``order``, or no row; plans as a top-1 without a full sort."""
    return df.orderBy(*order).limit(1)
