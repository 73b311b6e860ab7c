"""The roster jobs give the rows their SQL statements state, on several snapshots."""

from __future__ import annotations

import pytest

from rosterforge import jobs
from rosterforge.plans import roster_sql
from tests.compare import assert_same_rows
from tests.conftest import snapshot

CASES = {
    "advisee_cohort": (jobs.advisee_cohort, roster_sql.ADVISEE_COHORT_SQL),
    "advisor_cohorts": (jobs.advisor_cohorts, roster_sql.ADVISOR_COHORTS_SQL),
    "active_students": (jobs.active_students, roster_sql.ACTIVE_STUDENTS_SQL),
    "current_audit": (jobs.current_audit, roster_sql.CURRENT_AUDIT_SQL),
    "current_cycle": (jobs.current_cycle, roster_sql.CURRENT_CYCLE_SQL),
    "current_attributes": (jobs.current_attributes, roster_sql.CURRENT_ATTRIBUTES_SQL),
    "attribute_category_history": (jobs.attribute_category_history,
                                   roster_sql.ATTRIBUTE_CATEGORY_HISTORY_SQL),
    "email_rollup": (jobs.email_rollup, roster_sql.EMAIL_ROLLUP_SQL),
    "phone_rollup": (jobs.phone_rollup, roster_sql.PHONE_ROLLUP_SQL),
    "latest_phone_versions": (jobs.latest_phone_versions, roster_sql.LATEST_PHONE_VERSIONS_SQL),
    "advisor_roster": (jobs.advisor_roster, roster_sql.ADVISOR_ROSTER_SQL),
    "all_advisor_rosters": (jobs.all_advisor_rosters, roster_sql.ALL_ADVISOR_ROSTERS_SQL),
    "student_profiles": (jobs.student_profiles, roster_sql.STUDENT_PROFILES_SQL),
    "additional_programs": (jobs.additional_programs, roster_sql.ADDITIONAL_PROGRAMS_SQL),
    "first_admission": (jobs.first_admission, roster_sql.FIRST_ADMISSION_SQL),
    "active_curriculum_only": (jobs.active_curriculum_only, roster_sql.ACTIVE_CURRICULUM_ONLY_SQL),
    "merit_standing": (jobs.merit_standing, roster_sql.MERIT_STANDING_SQL),
    "primary_phones_only": (jobs.primary_phones_only, roster_sql.PRIMARY_PHONES_ONLY_SQL),
}

ORDERED = {"advisor_roster", "additional_programs", "first_admission", "active_curriculum_only",
           "merit_standing", "primary_phones_only"}


@pytest.mark.parametrize("snap", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, snap):
    job, sql = CASES[name]
    folder = snapshot(snap)
    assert_same_rows(job(spark, folder), sql, folder, ordered=name in ORDERED)
