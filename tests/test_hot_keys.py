"""Results stay whole and exact when one person holds a large share of the history rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rosterforge import jobs
from rosterforge.plans import roster_sql
from rosterforge.sources.schemas import TABLE_NAMES
from rosterforge.sources.tables import SourceTables
from tests.compare import assert_same_rows
from tests.conftest import snapshot


def test_hot_person_keeps_rosters_exact(spark, scratch_dir):
    t = SourceTables.from_parquet(spark, snapshot("sf0.001"))
    hot = t.raw("advisor_assignment").where(F.col("primary_ind") == "Y") \
        .select("person_id").first()[0]
    spread = spark.range(3000).select(F.col("id"))
    terms = F.concat((F.lit(2012) + F.col("id") % 15).cast("string"),
                     F.element_at(F.array(F.lit("10"), F.lit("20"), F.lit("00")),
                                  (F.col("id") % 3 + 1).cast("int")))
    extra = {
        "attribute": spread.select(
            F.lit(hot).alias("person_id"), (F.col("id") % 2 + 1).cast("int").alias("path_no"),
            terms.alias("term"),
            F.element_at(F.array(*[F.lit(c) for c in ("TSUP", "PROB", "BEC1", "AUED", "PREP")]),
                         (F.col("id") % 5 + 1).cast("int")).alias("code"),
            F.lit(None).cast("timestamp_ntz").alias("activity_ts")),
        "study_path": spread.select(
            F.lit(hot).alias("person_id"), (F.col("id") % 2 + 1).cast("int").alias("path_no"),
            terms.alias("term"), F.lit("AS").alias("status")),
        "enrolment": spread.select(
            F.lit(hot).alias("person_id"), (F.col("id") % 2 + 1).cast("int").alias("path_no"),
            terms.alias("term"), (F.col("id") % 14 + 1).cast("int").alias("cycle"),
            F.lit(None).cast("int").alias("merit_rank"), F.lit(None).cast("int").alias("merit_total")),
    }
    folder = os.path.join(scratch_dir, "hot")
    for name in TABLE_NAMES:
        df = t.raw(name)
        if name in extra:
            df = df.unionByName(extra[name])
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert_same_rows(jobs.current_attributes(spark, folder), roster_sql.CURRENT_ATTRIBUTES_SQL, folder)
    assert_same_rows(jobs.all_advisor_rosters(spark, folder), roster_sql.ALL_ADVISOR_ROSTERS_SQL,
                     folder)
