"""The advising roster and its branches.

A roster row is one active study programme of an advisee: who the student is, which programme
and campus, the current cycle and year level, the grade average of the newest degree audit, the
attribute categories of the latest attribute term, and packed e-mail and phone strings.

Each branch reduces a history table to its current state with a top-1 window or a grouped
aggregate, and the roster joins the branches. For one advisor every branch is first restricted
to the advisor's cohort; for all advisors the branches run once over all persons and only the
programme de-duplication (step 4 of ``active_students``) runs per advisor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterforge import rules
from rosterforge.functions.columns import case_label, ceil_divide, concat_fields, is_unset
from rosterforge.operators.latest import latest_per_key
from rosterforge.operators.lists import ordered_list
from rosterforge.operators.pivot import pivot_categories, pivot_latest
from rosterforge.operators.relational import restrict_to_cohort
from rosterforge.rules import RosterOptions
from rosterforge.sources.tables import SourceTables

ROSTER_COLUMNS = (
    "person_id", "student_id", "first_name", "last_name", "admit_term", "path_no", "program",
    "campus", "seq_no", "request_no", "enrolment_term", "enrolment_path_no", "gpa", "cycle",
    "year_level", "attribute_term", "scholarship", "standing", "grant_code", "accounting",
    "grant_shortlist", "emails", "phones",
)
MERIT_COLUMNS = ("merit_rank", "merit_total")
ACTIVE_STUDENT_COLUMNS = ROSTER_COLUMNS[:9]
ROSTER_ORDER = ("last_name", "first_name", "student_id", "program", "campus", "gpa")


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


# --------------------------------------------------------------------------- cohorts

def advisor_cohorts(t: SourceTables) -> DataFrame:
    """Distinct (advisor_id, person_id) pairs joined by a primary link, any term."""
    links = t.read("advisor_assignment", ["advisor_id", "person_id"],
                   where=F.col("primary_ind") == rules.YES)
    return links.distinct()


def advisee_cohort(t: SourceTables, advisor_id: int) -> DataFrame:
    """Distinct persons with a primary link to ``advisor_id``."""
    links = t.read("advisor_assignment", ["person_id"],
                   where=(F.col("primary_ind") == rules.YES)
                   & (F.col("advisor_id") == F.lit(advisor_id)))
    return links.distinct()


# --------------------------------------------------------------------------- active students

def current_paths(t: SourceTables, persons: DataFrame | None = None) -> DataFrame:
    """Steps 1 and 2: active path rows of persons with a current id row and an active status,
    keeping the latest term per (student_id, person_id, path_no).

    Every current person row of a person pairs with the same path rows, so the latest active
    term is first taken per (person_id, path_no), before the join; that window limits each
    key to one row on the map side, so a person holding a large share of the path rows never
    reaches the join as one huge group. The second window only breaks ties between several
    current name rows of one student id.
    """
    paths = t.read("study_path", ["person_id", "path_no", "term"],
                   where=F.col("status") == rules.ACTIVE_STATUS)
    people = t.read("person", ["person_id", "student_id", "first_name", "last_name"],
                    where=is_unset("change_ind")
                    & F.col("student_id").isNotNull() & (F.col("student_id") != ""))
    active = t.read("student_status", ["person_id"],
                    where=F.col("status") == rules.ACTIVE_STATUS)
    if persons is not None:
        paths = restrict_to_cohort(paths, persons, "person_id")
        people = restrict_to_cohort(people, persons, "person_id")
        active = restrict_to_cohort(active, persons, "person_id")
    latest = latest_per_key(paths, ["person_id", "path_no"], [F.col("term").desc_nulls_first()])
    rows = latest.join(people, "person_id").join(active.distinct(), "person_id", "left_semi")
    return latest_per_key(
        rows, ["student_id", "person_id", "path_no"],
        [F.col("term").desc_nulls_first(), *_asc("last_name", "first_name")])


def ranked_curricula(t: SourceTables, paths: DataFrame, options: RosterOptions) -> DataFrame:
    """Step 3 before its level check: the latest (or earliest) rolled learner curriculum
    version of each path kept by step 2, with its level.

    The version order does not depend on the student id, so the version is chosen per
    (person_id, path_no) on the curriculum rows alone, before they meet the paths.
    """
    where = (F.col("roll_ind") == rules.YES) & (F.col("module") == rules.LEARNER_MODULE)
    if options.active_curriculum_only:
        where = where & (F.col("activity") == rules.ACTIVE_CURRICULUM)
    curricula = t.read("curriculum", ["person_id", "path_no", "seq_no", "admit_term", "program",
                                      "campus", "level"], where=where)
    seq = F.col("seq_no").asc_nulls_last() if options.earliest_curriculum \
        else F.col("seq_no").desc_nulls_first()
    chosen = latest_per_key(curricula, ["person_id", "path_no"],
                            [seq, *_asc("program", "campus", "level", "admit_term")])
    return paths.select("student_id", "person_id", "path_no", "first_name", "last_name") \
        .join(chosen, ["person_id", "path_no"])


def _path_curricula(t: SourceTables, paths: DataFrame, options: RosterOptions) -> DataFrame:
    """Step 3: the counted curriculum version of each path, kept only at a roster level."""
    return ranked_curricula(t, paths, options) \
        .where(F.col("level").isin(*rules.ROSTER_LEVELS)).drop("level")


def _one_row_per_programme(rows: DataFrame, scope: list[str], options: RosterOptions) -> DataFrame:
    """Step 4: per (student_id, program, campus) within ``scope`` keep the newest version."""
    order = [F.col("seq_no").desc_nulls_first(), F.col("path_no").desc_nulls_first(),
             F.col("person_id").asc_nulls_last()]
    per_programme = Window.partitionBy(*scope, "student_id", "program", "campus").orderBy(*order)
    ranked = rows.withColumn("__rank", F.row_number().over(per_programme))
    if options.additional_programs_only:
        by_programme = Window.partitionBy(*scope, "student_id", "person_id").orderBy(
            F.col("program").desc_nulls_first(), F.col("seq_no").desc_nulls_first(),
            F.col("path_no").desc_nulls_first())
        ranked = ranked.withColumn("__programme_rank", F.row_number().over(by_programme)) \
            .where((F.col("__rank") == 1) & (F.col("__programme_rank") != 1)) \
            .drop("__programme_rank")
    else:
        ranked = ranked.where(F.col("__rank") == 1)
    return ranked.drop("__rank")


def student_paths(t: SourceTables, persons: DataFrame | None = None,
                  options: RosterOptions = RosterOptions()) -> DataFrame:
    """Steps 1 to 3 of ``active_students``: one row per (student_id, person_id, path_no) with
    its names and the curriculum version that counts. Independent of any advisor."""
    return _path_curricula(t, current_paths(t, persons), options)


def active_students(t: SourceTables, persons: DataFrame | None = None,
                    options: RosterOptions = RosterOptions(),
                    scope_frame: DataFrame | None = None) -> DataFrame:
    """Each active student's current programme and campus.

    ``persons`` restricts the computation to a cohort. ``scope_frame`` holds
    (advisor_id, person_id) pairs: the programme de-duplication then runs separately within
    each advisor's cohort and the result carries ``advisor_id``.
    """
    paths = student_paths(t, persons, options)
    scope: list[str] = []
    if scope_frame is not None:
        paths = paths.join(scope_frame.select("advisor_id", "person_id"), "person_id")
        scope = ["advisor_id"]
    kept = _one_row_per_programme(paths, scope, options)
    return kept.select(*scope, *ACTIVE_STUDENT_COLUMNS)


# --------------------------------------------------------------------------- branches

def current_audit(t: SourceTables, persons: DataFrame | None = None) -> DataFrame:
    """The newest degree-audit request per (person_id, program)."""
    requests = t.read("audit_request", ["person_id", "program", "request_no"])
    if persons is not None:
        requests = restrict_to_cohort(requests, persons, "person_id")
    return latest_per_key(requests, ["person_id", "program"],
                          [F.col("request_no").desc_nulls_first()])


def current_cycle(t: SourceTables, persons: DataFrame | None = None,
                  merit: bool = False) -> DataFrame:
    """Each path's latest enrolment term with its cycle and year level."""
    enrolments = t.read("enrolment", ["person_id", "path_no", "term", "cycle", *MERIT_COLUMNS])
    if persons is not None:
        enrolments = restrict_to_cohort(enrolments, persons, "person_id")
    latest = latest_per_key(
        enrolments, ["person_id", "path_no"],
        [F.col("term").desc_nulls_first(), *_asc("cycle", *MERIT_COLUMNS)])
    return latest.select("person_id", "path_no", "term", "cycle",
                         ceil_divide("cycle", 2).alias("year_level"),
                         *(MERIT_COLUMNS if merit else ()))


def attribute_history(t: SourceTables, persons: DataFrame | None = None,
                      categories=rules.ATTRIBUTE_CATEGORIES) -> DataFrame:
    """The five attribute categories of every (person_id, path_no, term) group."""
    attributes = t.read("attribute", ["person_id", "path_no", "term", "code"])
    if persons is not None:
        attributes = restrict_to_cohort(attributes, persons, "person_id")
    return pivot_categories(attributes, ["person_id", "path_no", "term"], "code", categories)


def current_attributes(t: SourceTables, persons: DataFrame | None = None,
                       categories=rules.ATTRIBUTE_CATEGORIES) -> DataFrame:
    """The categories of each path's latest attribute term; older terms never carry forward."""
    attributes = t.read("attribute", ["person_id", "path_no", "term", "code"])
    if persons is not None:
        attributes = restrict_to_cohort(attributes, persons, "person_id")
    return pivot_latest(attributes, ["person_id", "path_no"], "term", "code", categories)


def _typed_contacts(t: SourceTables, contacts: DataFrame, kind: str) -> DataFrame:
    """Contacts of ``kind`` with a known type, with the type's description; the code table is
    broadcast behind a row-count bound."""
    types = t.read("contact_type").where(F.col("kind") == kind) \
        .select("kind", "type_code", "description")
    return contacts.join(types, ["kind", "type_code"])


def _pack(rows: DataFrame, main_label: str, order_sql: list[str], name: str) -> DataFrame:
    label = case_label(F.col("main_ind") == rules.YES, main_label, rules.OTHER_LABEL)
    items = rows.withColumn(
        "item", concat_fields([F.col("value"), F.col("description"), label], rules.PART_SEPARATOR))
    return ordered_list(items, ["person_id"], "item", order_sql, rules.ITEM_SEPARATOR, name)


def email_items(t: SourceTables, persons: DataFrame | None = None) -> DataFrame:
    """Active e-mail rows with a known type, as the e-mail string uses them."""
    emails = t.read("contact", ["person_id", "kind", "type_code", "value", "main_ind"],
                    where=(F.col("kind") == rules.EMAIL)
                    & (F.col("status_ind") == rules.ACTIVE_EMAIL_STATUS))
    if persons is not None:
        emails = restrict_to_cohort(emails, persons, "person_id")
    return _typed_contacts(t, emails, rules.EMAIL)


def email_rollup(t: SourceTables, persons: DataFrame | None = None) -> DataFrame:
    """One packed e-mail string per person: preferred flag descending with NULL first, then
    address, then item text. Repeated rows repeat their item."""
    return _pack(email_items(t, persons), rules.EMAIL_MAIN_LABEL,
                 ["main_ind DESC NULLS FIRST", "value ASC NULLS LAST", "item ASC"], "emails")


def latest_phone_versions(t: SourceTables, persons: DataFrame | None = None,
                          primary_only: bool = False) -> DataFrame:
    """The newest current version of each (person_id, number, type_code)."""
    where = (F.col("kind") == rules.PHONE) & (F.col("status_ind").isNull()
                                              | (F.col("status_ind") == ""))
    if primary_only:
        where = where & (F.col("main_ind") == rules.YES)
    phones = t.read("contact", ["person_id", "kind", "value", "type_code", "seq_no", "main_ind"],
                    where=where)
    if persons is not None:
        phones = restrict_to_cohort(phones, persons, "person_id")
    return latest_per_key(phones, ["person_id", "value", "type_code"],
                          [F.col("seq_no").desc_nulls_first(), F.col("main_ind").asc_nulls_last()])


def phone_rollup(t: SourceTables, persons: DataFrame | None = None,
                 primary_only: bool = False) -> DataFrame:
    """One packed phone string per person: primary flag ascending with NULL last, then type
    description, then item text."""
    phones = _typed_contacts(t, latest_phone_versions(t, persons, primary_only), rules.PHONE)
    return _pack(phones, rules.PHONE_MAIN_LABEL,
                 ["main_ind ASC NULLS LAST", "description ASC NULLS LAST", "item ASC"], "phones")


def contact_strings(t: SourceTables, persons: DataFrame | None = None,
                    primary_phones_only: bool = False) -> DataFrame:
    """Both packed strings of each person in one aggregation: ``emails`` and ``phones``.

    E-mail items and the newest phone versions are unioned and grouped by person once, each
    string an ordered ``listagg`` filtered to its kind, so the contact rows cross one shuffle
    for both strings instead of one each plus a join. A person with items of only one kind
    gets NULL for the other.
    """
    emails = email_items(t, persons).select("person_id", "kind", "value", "description",
                                            "main_ind")
    phones = _typed_contacts(t, latest_phone_versions(t, persons, primary_phones_only),
                             rules.PHONE).select("person_id", "kind", "value", "description",
                                                 "main_ind")
    main = F.when(F.col("kind") == rules.EMAIL, F.lit(rules.EMAIL_MAIN_LABEL)) \
        .otherwise(F.lit(rules.PHONE_MAIN_LABEL))
    label = F.when(F.col("main_ind") == rules.YES, main).otherwise(F.lit(rules.OTHER_LABEL))
    items = emails.unionByName(phones).withColumn(
        "item", concat_fields([F.col("value"), F.col("description"), label], rules.PART_SEPARATOR))
    sep = rules.ITEM_SEPARATOR
    return items.groupBy("person_id").agg(
        F.expr(f"listagg(item, '{sep}') WITHIN GROUP (ORDER BY main_ind DESC NULLS FIRST, "
               f"value ASC NULLS LAST, item ASC) FILTER (WHERE kind = '{rules.EMAIL}')")
        .alias("emails"),
        F.expr(f"listagg(item, '{sep}') WITHIN GROUP (ORDER BY main_ind ASC NULLS LAST, "
               f"description ASC NULLS LAST, item ASC) FILTER (WHERE kind = '{rules.PHONE}')")
        .alias("phones"))


# --------------------------------------------------------------------------- roster

def _join_branches(t: SourceTables, students: DataFrame, persons: DataFrame | None,
                   options: RosterOptions) -> DataFrame:
    """Attach the per-path, per-programme and per-person branches to the student rows.

    Branches that share a key are joined with each other first: cycle and attributes are both
    one row per (person_id, path_no) and come out of windows partitioned that way, the e-mail
    and phone strings are both one row per person, and the grade rows hang off the audit
    request. The student rows then take three joins instead of six, and the branch-to-branch
    joins reuse the partitioning their windows already produced; both contact strings come
    from one aggregation.
    """
    cycle = current_cycle(t, persons, merit=options.merit).withColumnsRenamed(
        {"term": "enrolment_term"})
    attributes = current_attributes(t, persons, options.categories) \
        .withColumnsRenamed({"term": "attribute_term"})
    per_path = cycle.join(attributes, ["person_id", "path_no"], "left")

    grade_rows = t.read("audit_gpa", ["person_id", "request_no", "gpa"])
    if persons is not None:
        grade_rows = restrict_to_cohort(grade_rows, persons, "person_id")
    grades = current_audit(t, persons).join(grade_rows, ["person_id", "request_no"], "left")

    contacts = contact_strings(t, persons, options.primary_phones_only)

    return students.join(per_path, ["person_id", "path_no"]) \
        .withColumn("enrolment_path_no", F.col("path_no")) \
        .join(grades, ["person_id", "program"], "left") \
        .join(contacts, "person_id", "left")


def _roster_columns(options: RosterOptions) -> list[str]:
    return [*ROSTER_COLUMNS, *(MERIT_COLUMNS if options.merit else ())]


def advisor_roster(t: SourceTables, advisor_id: int,
                   options: RosterOptions = RosterOptions()) -> DataFrame:
    """One advisor's roster, sorted by name with stated tie-breaks.

    Every branch starts with a semi join to the advisor's cohort, so the windows and
    aggregates only see the advisees' rows. An advisor without advisees gives an empty result
    with all columns.
    """
    cohort = advisee_cohort(t, advisor_id)
    students = active_students(t, cohort, options)
    rows = _join_branches(t, students, cohort, options)
    return rows.select(*_roster_columns(options)).orderBy(*_asc(*ROSTER_ORDER))


def all_advisor_rosters(t: SourceTables, options: RosterOptions = RosterOptions(),
                        cohorts: DataFrame | None = None,
                        persons: DataFrame | None = None) -> DataFrame:
    """Every advisor's roster in one job, each row tagged with ``advisor_id``.

    Per-person work (paths, curricula, cycle, audit, attributes, contacts) runs once over all
    persons; (advisor, person) pairs are attached just before the programme de-duplication,
    which must not let students of different advisors displace each other. Row order is free.
    ``persons`` restricts every branch; it must hold all persons of ``cohorts``.
    """
    pairs = advisor_cohorts(t) if cohorts is None else cohorts
    students = active_students(t, persons, options, scope_frame=pairs)
    rows = _join_branches(t, students, persons, options)
    return rows.select("advisor_id", *_roster_columns(options))


def roster_members(t: SourceTables, cohorts: DataFrame | None = None) -> DataFrame:
    """The students and programmes on every advisor's roster, without cycle, grades, attributes and
    contacts: what counts and samples of the roster need. Grade rows don't repeat a programme here.
    """
    pairs = advisor_cohorts(t) if cohorts is None else cohorts
    enrolled = t.read("enrolment", ["person_id", "path_no"])
    return active_students(t, scope_frame=pairs).join(enrolled, ["person_id", "path_no"], "left_semi")


def student_profiles(t: SourceTables, options: RosterOptions = RosterOptions()) -> DataFrame:
    """The roster row of every active student, independent of advisors: the programme
    de-duplication compares all persons sharing a student id."""
    students = active_students(t, None, options)
    return _join_branches(t, students, None, options).select(*_roster_columns(options))
