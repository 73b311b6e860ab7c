"""Keep the latest row per key of a history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    ``order`` lists sort expressions with their NULL placement stated, for example
    ``[F.col("term").desc_nulls_first(), F.col("cycle").asc_nulls_last()]``; later entries
    break ties of earlier ones. NULL keys form one group, as in GROUP BY.

    Written as ``row_number() = 1`` so that Spark plans a group limit on both sides of the
    shuffle: each map task already keeps one row per key, and a hot key arrives at its reducer
    as one row per map task instead of all its rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)
