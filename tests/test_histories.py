"""Timelines, answers to requests and cohorts equal the SQL that works out every single term."""

from __future__ import annotations

import pytest

from rosterforge import jobs
from rosterforge.plans import histories, histories_sql
from rosterforge.sources.tables import SourceTables
from tests.compare import assert_same_rows
from tests.conftest import snapshot

CASES = {
    "study_path_timeline": (jobs.study_path_timeline, histories_sql.STUDY_PATH_TIMELINE_SQL),
    "roster_at_requests": (jobs.roster_at_requests, histories_sql.ROSTER_AT_REQUESTS_SQL),
    "cohort_retention": (jobs.cohort_retention, histories_sql.COHORT_RETENTION_SQL),
}


@pytest.mark.parametrize("snap", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, snap):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, snapshot(snap)), sql, snapshot(snap)) > 0


def _tables(spark, **rows):
    columns = {
        "study_path": "person_id long, path_no int, term string, status string",
        "student_status": "person_id long, term string, status string",
        "enrolment": "person_id long, path_no int, term string, cycle int, merit_rank int, merit_total int",
        "attribute": "person_id long, path_no int, term string, code string, activity_ts timestamp",
        "advisor_assignment": "person_id long, advisor_id long, term string, primary_ind string, "
                              "activity_ts timestamp"}
    return SourceTables.from_frames(spark, {
        name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in columns.items()})


def test_a_small_timeline(spark):
    t = _tables(
        spark,
        study_path=[(1, 1, "202010", "AS"), (1, 1, "202020", "AS"), (1, 1, "202110", "GR"), (1, None, "201910", "AS"),
                    (2, 1, "", "AS")],
        student_status=[(1, "201910", "AD"), (1, "202210", "GR"), (3, "202010", "AS")],
        enrolment=[(1, 1, "202010", 2, None, None), (1, 1, "202010", 1, None, None)],
        advisor_assignment=[(1, 9, "202020", "Y", None), (1, 8, "202020", "Y", None), (1, 9, "202110", "Y", None),
                            (1, 7, "202010", "N", None)])
    timeline = histories.study_path_timeline(t)
    rows = [(r.from_term, r.to_term, r.path_statuses, r.student_statuses, r.cycle, r.advisor_ids)
            for r in timeline.orderBy("from_term").collect()]
    assert rows == [("202010", "202020", ["AS"], ["AD"], 1, None),
                    ("202020", "202110", ["AS"], ["AD"], 1, [8, 9]),
                    ("202110", "202210", ["GR"], ["AD"], 1, [8, 9]),
                    ("202210", None, ["GR"], ["GR"], 1, [8, 9])]
    at = {term: histories.states_at(timeline, term).count() for term in ("201920", "202010", "202200", "209910")}
    assert at == {"201920": 0, "202010": 1, "202200": 1, "209910": 1}


def test_requests_see_nothing_of_later_terms(spark):
    t = _tables(spark, enrolment=[(1, 1, "202010", 3, None, None), (1, 2, "202110", 1, None, None)],
                attribute=[(1, 1, "202020", "BEC1", None)])
    asked = spark.createDataFrame([(1, "201920"), (1, "202010"), (1, "202010"), (1, "202110"), (2, "202110"),
                                   (1, None)], "person_id long, term string")
    got = histories.roster_at_requests(t, asked).collect()
    assert sorted((r.person_id, str(r.request_term), r.path_no or 0, r.cycle or 0, r.scholarship or "") for r in got) == [
        (1, "201920", 0, 0, ""), (1, "202010", 1, 3, ""), (1, "202110", 1, 3, "BEC1"), (1, "202110", 2, 1, ""),
        (1, "None", 0, 0, ""), (2, "202110", 0, 0, "")]
