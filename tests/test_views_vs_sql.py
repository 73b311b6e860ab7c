"""Identity, source-check, summary and advising jobs give the rows their SQL states."""

from __future__ import annotations

import pytest

from rosterforge import jobs
from rosterforge.plans import advising_sql, identity_sql, quality_sql, summaries_sql
from tests.compare import assert_same_rows
from tests.conftest import snapshot

CASES = {
    "resolve_identity": (jobs.resolve_identity, identity_sql.RESOLVE_IDENTITY_SQL),
    "identity_directory": (jobs.identity_directory, identity_sql.IDENTITY_DIRECTORY_SQL),
    "screen_identities": (jobs.screen_identities, identity_sql.SCREEN_IDENTITIES_SQL),
    "preferred_address_conflicts": (jobs.preferred_address_conflicts,
                                    identity_sql.PREFERRED_ADDRESS_CONFLICTS_SQL),
    "advisor_directory": (jobs.advisor_directory, identity_sql.ADVISOR_DIRECTORY_SQL),
    "missing_fields": (jobs.missing_fields, quality_sql.MISSING_FIELDS_SQL),
    "table_quality_report": (jobs.table_quality_report, quality_sql.TABLE_QUALITY_REPORT_SQL),
    "quarantine_bad_rows": (jobs.quarantine_bad_rows, quality_sql.QUARANTINE_BAD_ROWS_SQL),
    "orphan_references": (jobs.orphan_references, quality_sql.ORPHAN_REFERENCES_SQL),
    "grade_duplicates": (jobs.grade_duplicates, quality_sql.GRADE_DUPLICATES_SQL),
    "contact_type_misses": (jobs.contact_type_misses, quality_sql.CONTACT_TYPE_MISSES_SQL),
    "shared_advisees": (jobs.shared_advisees, summaries_sql.SHARED_ADVISEES_SQL),
    "shared_student_ids": (jobs.shared_student_ids, summaries_sql.SHARED_STUDENT_IDS_SQL),
    "current_person_names": (jobs.current_person_names, summaries_sql.CURRENT_PERSON_NAMES_SQL),
    "name_change_history": (jobs.name_change_history, summaries_sql.NAME_CHANGE_HISTORY_SQL),
    "advisor_change_history": (jobs.advisor_change_history,
                               summaries_sql.ADVISOR_CHANGE_HISTORY_SQL),
    "current_path_status": (jobs.current_path_status, summaries_sql.CURRENT_PATH_STATUS_SQL),
    "latest_student_status": (jobs.latest_student_status, summaries_sql.LATEST_STUDENT_STATUS_SQL),
    "cycle_progression": (jobs.cycle_progression, summaries_sql.CYCLE_PROGRESSION_SQL),
    "enrolment_by_term": (jobs.enrolment_by_term, summaries_sql.ENROLMENT_BY_TERM_SQL),
    "program_changes": (jobs.program_changes, summaries_sql.PROGRAM_CHANGES_SQL),
    "admission_cohort_sizes": (jobs.admission_cohort_sizes,
                               summaries_sql.ADMISSION_COHORT_SIZES_SQL),
    "gpa_by_program": (jobs.gpa_by_program, summaries_sql.GPA_BY_PROGRAM_SQL),
    "attribute_category_counts": (jobs.attribute_category_counts,
                                  summaries_sql.ATTRIBUTE_CATEGORY_COUNTS_SQL),
    "repeated_email_items": (jobs.repeated_email_items, summaries_sql.REPEATED_EMAIL_ITEMS_SQL),
    "advisor_caseload_by_term": (jobs.advisor_caseload_by_term,
                                 summaries_sql.ADVISOR_CASELOAD_BY_TERM_SQL),
    "year_level_distribution": (jobs.year_level_distribution,
                                summaries_sql.YEAR_LEVEL_DISTRIBUTION_SQL),
    "advisor_load": (jobs.advisor_load, advising_sql.ADVISOR_LOAD_SQL),
    "students_without_advisor": (jobs.students_without_advisor,
                                 advising_sql.STUDENTS_WITHOUT_ADVISOR_SQL),
    "contact_coverage": (jobs.contact_coverage, advising_sql.CONTACT_COVERAGE_SQL),
    "inactive_path_advisees": (jobs.inactive_path_advisees,
                               advising_sql.INACTIVE_PATH_ADVISEES_SQL),
    "roster_as_of_term": (jobs.roster_as_of_term, advising_sql.ROSTER_AS_OF_TERM_SQL),
    "advisor_roster_changes": (jobs.advisor_roster_changes,
                               advising_sql.ADVISOR_ROSTER_CHANGES_SQL),
    "roster_exclusions": (jobs.roster_exclusions, advising_sql.ROSTER_EXCLUSIONS_SQL),
}


@pytest.mark.parametrize("snap", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, snap):
    job, sql = CASES[name]
    folder = snapshot(snap)
    assert_same_rows(job(spark, folder), sql, folder)
