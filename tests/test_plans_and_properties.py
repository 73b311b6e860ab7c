"""Plan shape and result properties of the main jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rosterforge import jobs
from rosterforge.plans import quality, roster
from rosterforge.sinks.text import describe_columns, row_total
from rosterforge.sources.jdbc import bound_query
from rosterforge.sources.tables import SourceTables
from tests.conftest import snapshot

PLANNED = ["advisor_roster", "all_advisor_rosters", "student_profiles", "screen_identities",
           "table_quality_report", "orphan_references", "roster_exclusions", "gpa_by_program"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm_without_pair_explosions(spark, name):
    folder = snapshot("sf0.001")
    # Two jobs return what they have written, so the plan that makes it is looked at.
    written = {"all_advisor_rosters": roster.all_advisor_rosters,
               "advisor_roster": lambda t: roster.advisor_roster(t, jobs.DEFAULT_ADVISOR_ID)}
    plan = _plan(written[name](jobs.tables(spark, folder)) if name in written
                 else getattr(jobs, name)(spark, folder))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
    windows = [line for line in plan.splitlines() if line.strip().startswith(("+- Window [", "Window ["))
               or ":- Window [" in line or "+- Window [" in line]
    for line in windows:
        partition_spec = re.search(r"\], \[([^\]]*)\], \[", line)
        assert partition_spec and partition_spec.group(1).strip(), line
    if "roster" in name or name == "student_profiles":
        assert windows


def test_references_of_all_tables_are_counted_in_one_aggregate(spark):
    plan = _plan(jobs.orphan_references(spark, snapshot("sf0.001")))
    assert 0 < plan.count("HashAggregate") < 2 * len(quality.PERSON_REFERENCES)


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.advisee_cohort(spark, snapshot("sf0.001")))
    assert "PushedFilters: [IsNotNull(primary_ind), IsNotNull(advisor_id), EqualTo(primary_ind,Y)" \
        in plan or "EqualTo(primary_ind,Y)" in plan
    assert "ReadSchema: struct<person_id:bigint,advisor_id:bigint,primary_ind:string>" in plan


def test_cohort_restriction_sits_below_each_window(spark):
    plan = _plan(roster.advisor_roster(jobs.tables(spark, snapshot("sf0.001")), jobs.DEFAULT_ADVISOR_ID))
    assert plan.count("LeftSemi") >= 6


def test_all_advisor_rosters_filtered_to_one_advisor_equal_its_roster(spark):
    folder = snapshot("sf0.01")
    one = jobs.advisor_roster(spark, folder)
    every = jobs.all_advisor_rosters(spark, folder) \
        .where(F.col("advisor_id") == jobs.DEFAULT_ADVISOR_ID).drop("advisor_id")
    assert one.exceptAll(every).isEmpty() and every.exceptAll(one).isEmpty()
    assert one.count() > 0


def test_rosters_do_not_depend_on_input_partitioning(spark):
    t = SourceTables.from_parquet(spark, snapshot("odd"))
    shuffled = t.replace(**{name: t.raw(name).repartition(5, F.rand(1))
                            for name in ("study_path", "curriculum", "enrolment", "contact")})
    a, b = roster.all_advisor_rosters(t), roster.all_advisor_rosters(shuffled)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_row_total_columns_and_bound_query(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n long, s string")
    assert row_total(df).collect()[0].total == 2
    assert describe_columns(df) == [(1, "n"), (2, "s")]
    df.createOrReplaceTempView("bound_rows")
    assert bound_query(spark, "SELECT n FROM bound_rows WHERE n = :n", {"n": 2}).collect()[0].n == 2
