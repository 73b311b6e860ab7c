"""Carry values of a history forward to later points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_per_point(pieces: Sequence[DataFrame], point: Sequence[str]) -> DataFrame:
    """Rows of several histories joined on ``point``, where each history has one row at most. The
    histories share no other column, and those without a row at a point leave their columns NULL."""
    rows = pieces[0]
    for piece in pieces[1:]:
        rows = rows.unionByName(piece, allowMissingColumns=True)
    return rows.groupBy(*point).agg(*[F.first(c, ignorenulls=True).alias(c)
                                      for c in rows.columns if c not in point])


def carry_forward(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with NULLs in ``columns`` replaced by the latest value of the same key before."""
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in columns})
