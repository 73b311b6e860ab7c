"""Ordered string aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_list(df: DataFrame, keys: Sequence[str], item: str, order_sql: Sequence[str],
                 sep: str, name: str) -> DataFrame:
    """One row per ``keys`` with the ``item`` values joined by ``sep`` in the stated order.

    ``order_sql`` holds SQL sort items with explicit NULL placement, e.g.
    ``"main_ind DESC NULLS FIRST"``. Repeated items are kept. Uses ``listagg ... WITHIN
    GROUP``, a partial-then-final aggregate, because the Python ``Column`` API has no ordered
    form of it.
    """
    escaped = sep.replace("'", "''")
    order = ", ".join(order_sql)
    agg: Column = F.expr(f"listagg({item}, '{escaped}') WITHIN GROUP (ORDER BY {order})")
    return df.groupBy(*keys).agg(agg.alias(name))
