"""The JSON delivery holds what each advisor's roster holds, in order."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rosterforge import jobs
from rosterforge.plans.delivery import roster_json_delivery
from rosterforge.plans.roster import ROSTER_COLUMNS
from tests.conftest import snapshot


@pytest.mark.parametrize("snap", ["sf0.001", "odd"])
def test_delivery_holds_every_roster(spark, snap):
    folder = snapshot(snap)
    rows = jobs.roster_json_delivery(spark, folder).collect()
    summaries = {r.advisor_id: r for r in rows if r.position == 0}
    assert set(summaries) == {r.advisor_id for r in jobs.advisor_cohorts(spark, folder).collect()}
    assert all(r.columns == list(ROSTER_COLUMNS) and r.record is None for r in summaries.values())
    for advisor, summary in summaries.items():
        places = sorted(r.position for r in rows if r.advisor_id == advisor)
        assert places == list(range(summary.total + 1))
    records = sorted((r.position, r.record) for r in rows
                     if r.advisor_id == jobs.DEFAULT_ADVISOR_ID and r.position)
    assert [json.loads(text) for _, text in records] == [
        r.asDict() for r in jobs.advisor_roster(spark, folder).collect()]


def test_an_advisor_without_students_gets_a_total_of_zero(spark, scratch_dir):
    t = jobs.tables(spark, snapshot("sf0.001"))
    links = t.raw("advisor_assignment")
    alone = links.limit(1).withColumns({
        "advisor_id": F.lit(-1).cast("long"), "person_id": F.lit(-1).cast("long"), "primary_ind": F.lit("Y")})
    rows = roster_json_delivery(t.replace(advisor_assignment=links.unionByName(alone)), scratch_dir + "/out")
    assert [(r.position, r.record, r.columns, r.total) for r in rows.where("advisor_id = -1").collect()] == [
        (0, None, list(ROSTER_COLUMNS), 0)]


@pytest.mark.parametrize("advisor, empty", [(jobs.DEFAULT_ADVISOR_ID, False), (-5, True)])
def test_one_roster_is_written_with_its_columns_and_total(spark, scratch_dir, advisor, empty):
    rows = jobs.advisor_roster(spark, snapshot("sf0.001"), advisor, scratch_dir + "/out").collect()
    records = [json.loads(r.value) for r in spark.read.text(scratch_dir + "/out/records").collect()]
    summary = spark.read.json(scratch_dir + "/out/summary").first()
    assert summary["columns"] == list(ROSTER_COLUMNS) and summary["total"] == len(rows) == len(records)
    assert (not rows) == empty and all(list(r) == list(ROSTER_COLUMNS) for r in records)
    assert sorted(map(str, records)) == sorted(str(r.asDict()) for r in rows)
