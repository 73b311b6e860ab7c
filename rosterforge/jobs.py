"""Runnable jobs: each takes a Spark session and the folder of a registrar snapshot.

A snapshot folder holds one Parquet file per source table (``<name>.parquet``). Each job reads
the tables it needs with their declared schemas and returns its result as a lazy DataFrame;
nothing is collected to the driver. Parameters have defaults so that every job can run on a
snapshot as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge import rules
from rosterforge.operators.relational import sort_rows
from rosterforge.plans import (
    advising,
    assignment,
    clusters,
    delivery,
    histories,
    identity,
    maintenance,
    quality,
    risk,
    roster,
    summaries,
)
from rosterforge.rules import RosterOptions
from rosterforge.session import job_folder
from rosterforge.sinks.text import json_records, print_delimited
from rosterforge.sources.tables import SourceTables
from rosterforge.streaming import jobs as streaming

#: Advisor and sign-in address used when none is given: the general advising office.
DEFAULT_ADVISOR_ID = 4000000002
DEFAULT_ADDRESS = "asesoria.general@uni.example.edu"


def tables(spark: SparkSession, folder: str) -> SourceTables:
    """The source tables stored under ``folder``."""
    return SourceTables.from_parquet(spark, folder)


# --------------------------------------------------------------------------- roster and branches

def advisee_cohort(spark: SparkSession, folder: str,
                   advisor_id: int = DEFAULT_ADVISOR_ID) -> DataFrame:
    """Distinct students with a primary link to one advisor."""
    return roster.advisee_cohort(tables(spark, folder), advisor_id)


def advisor_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Every (advisor, student) pair joined by a primary link."""
    return roster.advisor_cohorts(tables(spark, folder))


def active_students(spark: SparkSession, folder: str) -> DataFrame:
    """Current programme and campus of every active student."""
    return roster.active_students(tables(spark, folder))


def current_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Newest degree-audit request per person and programme."""
    return roster.current_audit(tables(spark, folder))


def current_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Latest enrolment term, cycle and year level per study path."""
    return roster.current_cycle(tables(spark, folder))


def current_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute categories of each study path's latest attribute term."""
    return roster.current_attributes(tables(spark, folder))


def attribute_category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute categories of every study path and term."""
    return roster.attribute_history(tables(spark, folder))


def email_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Packed e-mail string per person."""
    return roster.email_rollup(tables(spark, folder))


def phone_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Packed phone string per person."""
    return roster.phone_rollup(tables(spark, folder))


def latest_phone_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Newest current version of each phone number and type."""
    phones = roster.latest_phone_versions(tables(spark, folder))
    return phones.select("person_id", phones["value"].alias("number"), "type_code", "seq_no",
                         "main_ind")


def advisor_roster(spark: SparkSession, folder: str, advisor_id: int = DEFAULT_ADVISOR_ID,
                   output: str | None = None) -> DataFrame:
    """One advisor's roster, sorted by name, as written to the new folder ``output``.

    ``output``/records gets one JSON record per row, NULL fields kept, and ``output``/summary the
    column list and the total, 0 for an empty roster.
    """
    out = output or job_folder(spark, "advisor_roster")
    rows = roster.advisor_roster(tables(spark, folder), advisor_id)
    json_records(rows, f"{out}/records").write.json(f"{out}/summary")
    return sort_rows(spark.read.schema(rows.schema).json(f"{out}/records"),
                     [F.col(c).asc_nulls_last() for c in roster.ROSTER_ORDER])


def all_advisor_rosters(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write every advisor's roster as one table to the new folder ``output``; return the table."""
    out = output or job_folder(spark, "all_advisor_rosters")
    roster.all_advisor_rosters(tables(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def roster_json_delivery(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every advisor's roster as JSON records with a summary, written to the new folder ``output``."""
    out = output or job_folder(spark, "roster_json_delivery")
    return delivery.roster_json_delivery(tables(spark, folder), out)


def student_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Roster row of every active student, independent of advisors."""
    return roster.student_profiles(tables(spark, folder))


def additional_programs(spark: SparkSession, folder: str,
                        advisor_id: int = DEFAULT_ADVISOR_ID) -> DataFrame:
    """An advisor's roster rows for second and further programmes only."""
    return roster.advisor_roster(tables(spark, folder), advisor_id,
                                 RosterOptions(additional_programs_only=True))


def first_admission(spark: SparkSession, folder: str,
                    advisor_id: int = DEFAULT_ADVISOR_ID) -> DataFrame:
    """An advisor's roster built from each path's earliest curriculum version."""
    return roster.advisor_roster(tables(spark, folder), advisor_id,
                                 RosterOptions(earliest_curriculum=True))


def active_curriculum_only(spark: SparkSession, folder: str,
                           advisor_id: int = DEFAULT_ADVISOR_ID) -> DataFrame:
    """An advisor's roster counting only ACTIVE curriculum versions."""
    return roster.advisor_roster(tables(spark, folder), advisor_id,
                                 RosterOptions(active_curriculum_only=True))


def merit_standing(spark: SparkSession, folder: str,
                   advisor_id: int = DEFAULT_ADVISOR_ID) -> DataFrame:
    """An advisor's roster with class rank and class size."""
    return roster.advisor_roster(tables(spark, folder), advisor_id, RosterOptions(merit=True))


def primary_phones_only(spark: SparkSession, folder: str,
                        advisor_id: int = DEFAULT_ADVISOR_ID) -> DataFrame:
    """An advisor's roster whose phone strings list primary numbers only."""
    return roster.advisor_roster(tables(spark, folder), advisor_id,
                                 RosterOptions(primary_phones_only=True))


# --------------------------------------------------------------------------- identities

def resolve_identity(spark: SparkSession, folder: str, address: str = DEFAULT_ADDRESS) -> DataFrame:
    """Person and legal name behind a typed sign-in address."""
    return identity.resolve_identity(tables(spark, folder), address)


def screen_identities(spark: SparkSession, folder: str,
                      suffix: str = rules.INSTITUTIONAL_SUFFIX) -> DataFrame:
    """Screen every stored e-mail address as a sign-in request."""
    return identity.screen_identities(tables(spark, folder), suffix=suffix)


def identity_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The identity sign-in gives each stored preferred address."""
    return identity.identity_directory(tables(spark, folder))


def preferred_address_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Preferred addresses claimed by two or more persons."""
    return identity.preferred_address_conflicts(tables(spark, folder))


def advisor_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every advisor with legal name and institutional address."""
    return identity.advisor_directory(tables(spark, folder))


# --------------------------------------------------------------------------- source checks

def missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows missing a required text field."""
    return quality.missing_fields(tables(spark, folder))


def table_preview(spark: SparkSession, folder: str, name: str = "person") -> DataFrame:
    """Print up to five rows of a table with a header and the row count; return the rows."""
    rows = quality.table_preview(tables(spark, folder), name)
    print_delimited(rows)
    return rows


def table_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, empty strings and repeated rows per column of every source table."""
    return quality.table_quality_report(tables(spark, folder))


def quarantine_bad_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Split validated tables into clean and quarantined rows under ``output``; return the
    bad-row counts per table and reason."""
    out = output or job_folder(spark, "quarantine_bad_rows")
    return quality.quarantine_bad_rows(tables(spark, folder), f"{out}/clean", f"{out}/quarantine")


def grade_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Audit requests with two or more grade rows."""
    return quality.grade_duplicates(tables(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Rows pointing to a missing person or audit request."""
    return quality.orphan_references(tables(spark, folder))


def contact_type_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Contact rows whose type code is unknown."""
    return quality.contact_type_misses(tables(spark, folder))


# --------------------------------------------------------------------------- summaries

def shared_advisees(spark: SparkSession, folder: str) -> DataFrame:
    """Students with primary links to two or more advisors."""
    return summaries.shared_advisees(tables(spark, folder))


def shared_student_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Student ids carried by two or more persons."""
    return summaries.shared_student_ids(tables(spark, folder))


def current_person_names(spark: SparkSession, folder: str) -> DataFrame:
    """Current identification rows of every person."""
    return summaries.current_person_names(tables(spark, folder))


def name_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Former ids and names per person."""
    return summaries.name_change_history(tables(spark, folder))


def advisor_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Primary advisors per student and term."""
    return summaries.advisor_change_history(tables(spark, folder))


def current_path_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status codes of each study path's latest status term."""
    return summaries.current_path_status(tables(spark, folder))


def latest_student_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status codes of each person's latest status term."""
    return summaries.latest_student_status(tables(spark, folder))


def cycle_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Terms enrolled and cycle span per study path."""
    return summaries.cycle_progression(tables(spark, folder))


def enrolment_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolled paths and persons per term and programme."""
    return summaries.enrolment_by_term(tables(spark, folder))


def program_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Study paths whose programme changed."""
    return summaries.program_changes(tables(spark, folder))


def admission_cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Students admitted per term and programme."""
    return summaries.admission_cohort_sizes(tables(spark, folder))


def gpa_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Grade-average summary per programme."""
    return summaries.gpa_by_program(tables(spark, folder))


def approx_gpa_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile grade per programme."""
    return summaries.approx_gpa_quantiles(tables(spark, folder))


def approx_advisees_per_advisor(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct advisees per advisor."""
    return summaries.approx_advisees_per_advisor(tables(spark, folder))


def attribute_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Study paths per category code of their latest attribute term."""
    return summaries.attribute_category_counts(tables(spark, folder))


def repeated_email_items(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses repeated in a person's e-mail string."""
    return summaries.repeated_email_items(tables(spark, folder))


def advisor_caseload_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct primary advisees per advisor and term."""
    return summaries.advisor_caseload_by_term(tables(spark, folder))


def year_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Active students per programme, campus and year level."""
    return summaries.year_level_distribution(tables(spark, folder))


# --------------------------------------------------------------------------- advising views

DEFAULT_AS_OF = "202220"
DEFAULT_FROM_TERM, DEFAULT_TO_TERM = "202120", "202220"


def advisor_load(spark: SparkSession, folder: str) -> DataFrame:
    """Advisees, roster students and roster rows per advisor."""
    return advising.advisor_load(tables(spark, folder))


def students_without_advisor(spark: SparkSession, folder: str) -> DataFrame:
    """Active students without any primary advisor link."""
    return advising.students_without_advisor(tables(spark, folder))


def contact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Roster students without e-mail or phone, per advisor."""
    return advising.contact_coverage(tables(spark, folder))


def inactive_path_advisees(spark: SparkSession, folder: str) -> DataFrame:
    """Roster paths that later became inactive."""
    return advising.inactive_path_advisees(tables(spark, folder))


def advisee_sample(spark: SparkSession, folder: str, fraction: float = 0.1,
                   seed: int = 42) -> DataFrame:
    """Reproducible sample of roster (advisor, student) pairs."""
    return advising.advisee_sample(tables(spark, folder), fraction, seed)


def roster_as_of_term(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All advisors' rosters as they stood at a past term."""
    return advising.roster_as_of_term(tables(spark, folder), as_of)


def advisor_roster_changes(spark: SparkSession, folder: str, from_term: str = DEFAULT_FROM_TERM,
                           to_term: str = DEFAULT_TO_TERM) -> DataFrame:
    """Roster entries gained or lost between two terms."""
    return advising.advisor_roster_changes(tables(spark, folder), from_term, to_term)


def roster_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Why each missing advisee dropped out of the roster."""
    return advising.roster_exclusions(tables(spark, folder))


# --------------------------------------------------------------------------- lake maintenance

def source_snapshot_ingest(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Copy the snapshot's source tables into ``lake`` with declared schemas and '' as NULL;
    return rows written per table. The snapshot folder plays the source; a database is read
    the same way through ``rosterforge.sources.jdbc.jdbc_table_reader``."""
    out = lake or job_folder(spark, "source_snapshot_ingest")
    source = SourceTables.from_parquet(spark, folder)
    return maintenance.ingest_snapshot(spark, source.loader, out)


# --------------------------------------------------------------------------- streams

def contact_stream_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the contact extracts of ``folder`` into the per-person contact table."""
    run = job_folder(spark, "contact_stream_rollup")
    contacts = streaming.read_extract_stream(spark, folder, "contact")
    types = tables(spark, folder).raw("contact_type")
    return streaming.contact_stream_rollup(spark, contacts, types, f"{run}/output",
                                           f"{run}/history", f"{run}/checkpoint").read()


def attribute_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the attribute extracts of ``folder`` into current categories per path."""
    run = job_folder(spark, "attribute_stream_latest")
    attributes = streaming.read_extract_stream(spark, folder, "attribute")
    return streaming.attribute_stream_latest(spark, attributes, f"{run}/output",
                                             f"{run}/checkpoint").read()


def assignment_stream_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the assignment extracts of ``folder`` into advisee counts per advisor."""
    run = job_folder(spark, "assignment_stream_cohorts")
    links = streaming.read_extract_stream(spark, folder, "advisor_assignment")
    return streaming.assignment_stream_cohorts(spark, links, f"{run}/output",
                                               f"{run}/checkpoint").read()


def contact_changes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the contact extracts of ``folder`` into change counts per day and kind."""
    run = job_folder(spark, "contact_changes_per_day")
    contacts = streaming.read_extract_stream(spark, folder, "contact")
    return streaming.contact_changes_per_day(spark, contacts, f"{run}/output",
                                             f"{run}/checkpoint").read()


def roster_stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every input table's extracts of ``folder`` into the all-advisor roster table."""
    run = job_folder(spark, "roster_stream_refresh")
    streams = {name: streaming.read_extract_stream(spark, folder, name)
               for name in roster_inputs()}
    return streaming.roster_stream_refresh(spark, streams, f"{run}/output", f"{run}/history",
                                           f"{run}/checkpoint").read()


def roster_inputs() -> list[str]:
    """The tables a roster reads."""
    return ["advisor_assignment", "person", "student_status", "study_path", "curriculum",
            "audit_request", "audit_gpa", "enrolment", "attribute", "contact", "contact_type"]


# --------------------------------------------------------------------------- histories and planning

def study_path_timeline(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write every study path's states with validity intervals to the new folder ``output``; return
    the table. ``histories.states_at`` looks a term up in it."""
    out = output or job_folder(spark, "study_path_timeline")
    histories.study_path_timeline(tables(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def roster_at_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle and attribute categories as they stood at the student and term of every advisor link."""
    return histories.roster_at_requests(tables(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Students of each admission cohort still enrolled or graduated, by term."""
    return histories.cohort_retention(tables(spark, folder))


def advisor_assignment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """A primary advisor for every active student without one, with even loads."""
    return assignment.advisor_assignment_plan(tables(spark, folder))


# --------------------------------------------------------------------------- models

def person_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Persons linked through shared student ids, addresses or phone numbers, transitively."""
    return clusters.person_identity_clusters(tables(spark, folder))


def academic_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Risk score and band of every active study path."""
    return risk.academic_risk_model(tables(spark, folder))


def risk_band_outcomes(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of paths per risk band (scored at ``as_of``) that later left active status."""
    return risk.risk_band_outcomes(tables(spark, folder), as_of)


# --------------------------------------------------------------------------- exports

def advisor_roster_export(spark: SparkSession, folder: str, advisor_id: int = DEFAULT_ADVISOR_ID,
                          output: str | None = None) -> DataFrame:
    """Write one advisor's roster as JSON records (NULL fields kept) under ``output``; return
    one row with the column list and the total written (0 for an empty roster)."""
    out = output or job_folder(spark, "advisor_roster_export")
    return json_records(roster.advisor_roster(tables(spark, folder), advisor_id), out)
