"""Number the rows of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, keys: Sequence[str], ids: Sequence[str], name: str = "number") -> DataFrame:
    """``df`` with a number from 0 on for each row of its group, in a fixed but arbitrary order.

    ``ids`` tell the rows of a group apart. Each group is cut into as many parts as there are
    shuffle partitions, by a hash of ``ids``, and a part's rows follow those of the parts before.
    Rows with a NULL key get no number and are left out.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.withColumn("__part", F.pmod(F.xxhash64(*ids), F.lit(parts)))
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*keys, "__part").agg(F.count("*").alias("__n")) \
        .select(*keys, "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy(*keys, "__part").orderBy(*ids))
    return cut.withColumn("__place", place).join(starts, [*keys, "__part"]) \
        .withColumn(name, F.col("__start") + F.col("__place") - 1).drop("__part", "__place", "__start")
