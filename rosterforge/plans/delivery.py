"""Deliver every advisor's roster as JSON records, in one job instead of one call per advisor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.plans import roster
from rosterforge.session import job_folder
from rosterforge.sources.tables import SourceTables


def roster_json_delivery(t: SourceTables, output: str) -> DataFrame:
    """Write the rosters as JSON files to the new folder ``output`` and return them read back.

    Each advisor with a primary link has a summary at ``position`` 0 with the column list and the
    total, 0 for an empty roster. Its roster rows follow as JSON objects from position 1, in the
    order of ``advisor_roster`` and with NULL fields kept. A rerun writes a whole new delivery.

    Rows are numbered by their place in one sort over all advisors, so that an advisor with a large
    share of all rows is spread over several tasks.
    """
    cohorts = roster.advisor_cohorts(t)
    spark = cohorts.sparkSession
    order = [F.col(c).asc_nulls_last() for c in ("advisor_id", *roster.ROSTER_ORDER)]
    record = F.to_json(F.struct(*roster.ROSTER_COLUMNS), {"ignoreNullFields": "false"})
    staged = job_folder(spark, "roster-delivery")
    # Written once: a second computation could draw other borders between partitions.
    roster.all_advisor_rosters(t, cohorts=cohorts).repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("advisor_id", F.monotonically_increasing_id().alias("place"), record.alias("record")) \
        .write.parquet(staged)
    records = spark.read.parquet(staged).withColumn("part", F.shiftright("place", 33))

    earlier = Window.partitionBy("advisor_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = records.groupBy("advisor_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    starts = runs.select("advisor_id", "part", (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    columns = F.array(*map(F.lit, roster.ROSTER_COLUMNS))
    summaries = cohorts.select("advisor_id").distinct() \
        .join(runs.groupBy("advisor_id").agg(F.sum("n").alias("total")), "advisor_id", "left") \
        .select("advisor_id", F.lit(0).cast("long").alias("position"), F.lit(None).cast("string").alias("record"),
                columns.alias("columns"), F.coalesce("total", F.lit(0)).alias("total"))
    delivery = summaries.unionByName(
        records.join(starts, ["advisor_id", "part"]).select(
            "advisor_id", (F.col("place") + F.col("shift")).alias("position"), "record"),
        allowMissingColumns=True)
    delivery.write.option("ignoreNullFields", "false").json(output)
    return spark.read.schema(delivery.schema).json(output)
