"""Advising views built on the all-advisor roster: loads, coverage gaps, exclusions, samples,
and rosters as they stood at a past term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.columns import is_unset
from rosterforge import rules
from rosterforge.plans import roster
from rosterforge.rules import RosterOptions
from rosterforge.sources.tables import SourceTables

#: Tables whose rows carry an effective term, and so are cut by an as-of term.
TERMED_TABLES = ("advisor_assignment", "student_status", "study_path", "enrolment", "attribute")

ROSTER_KEY = ("advisor_id", "person_id", "program", "campus")


def advisor_load(t: SourceTables) -> DataFrame:
    """Per advisor: advisees linked, distinct students on the roster and roster rows."""
    cohorts = roster.advisor_cohorts(t)
    linked = cohorts.groupBy("advisor_id").agg(F.count("person_id").alias("advisees"))
    # A programme has one roster row for each grade row of its newest audit, and at least one.
    grades = t.read("audit_gpa", ["person_id", "request_no"]) \
        .groupBy("person_id", "request_no").agg(F.count(F.lit(1)).alias("grades"))
    audits = roster.current_audit(t).join(grades, ["person_id", "request_no"]).drop("request_no")
    rows = roster.roster_members(t, cohorts).join(audits, ["person_id", "program"], "left") \
        .groupBy("advisor_id").agg(F.countDistinct("person_id").alias("students"),
                                   F.sum(F.coalesce("grades", F.lit(1))).alias("roster_rows"))
    return linked.join(rows, "advisor_id", "left").select(
        "advisor_id", "advisees",
        F.coalesce("students", F.lit(0)).alias("students"),
        F.coalesce("roster_rows", F.lit(0)).alias("roster_rows"))


def students_without_advisor(t: SourceTables) -> DataFrame:
    """Active students with no primary advisor link at all."""
    linked = t.read("advisor_assignment", ["person_id"], where=F.col("primary_ind") == rules.YES)
    return roster.active_students(t).select("person_id", "student_id") \
        .join(linked, "person_id", "left_anti").distinct()


def contact_coverage(t: SourceTables) -> DataFrame:
    """Per advisor: roster students, and those without an e-mail or a phone string."""
    members = roster.roster_members(t).select("advisor_id", "person_id").distinct()
    return members.join(roster.contact_strings(t), "person_id", "left").groupBy("advisor_id").agg(
        F.count("person_id").alias("students"),
        F.count_if(F.col("emails").isNull()).alias("without_email"),
        F.count_if(F.col("phones").isNull()).alias("without_phone"))


def inactive_path_advisees(t: SourceTables) -> DataFrame:
    """Roster paths that later received a non-active status, with the latest such term."""
    paths = t.read("study_path", ["person_id", "path_no", "term", "status"])
    active = F.col("status") == rules.ACTIVE_STATUS
    later = paths.groupBy("person_id", "path_no").agg(
        F.max(F.when(active, F.col("term"))).alias("last_active"),
        F.max(F.when(~active, F.col("term"))).alias("latest_status_term")) \
        .where("latest_status_term > last_active")
    keys = roster.roster_members(t).select("advisor_id", "person_id", "path_no").distinct()
    return keys.join(later, ["person_id", "path_no"]) \
        .select("advisor_id", "person_id", "path_no", "latest_status_term")


def advisee_sample(t: SourceTables, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of (advisor, student) pairs of the roster.

    Each pair is kept when a seeded hash of the pair falls below ``fraction``, so the sample
    depends only on the pair and the seed, not on partitioning or task order.
    """
    pairs = roster.roster_members(t).select("advisor_id", "person_id").distinct()
    scale = float(1 << 53)
    draw = F.pmod(F.xxhash64(F.lit(seed), "advisor_id", "person_id"), F.lit(1 << 53)) / F.lit(scale)
    return pairs.where(draw < F.lit(fraction))


def as_of_term(t: SourceTables, as_of: str) -> SourceTables:
    """The snapshot as it stood at ``as_of``: termed rows after it are left out."""
    cut = {name: t.raw(name).where(F.col("term").isNull() | (F.col("term") <= F.lit(as_of)))
           for name in TERMED_TABLES}
    return t.replace(**cut)


def roster_as_of_term(t: SourceTables, as_of: str) -> DataFrame:
    """Every advisor's roster as it stood at a past term."""
    return roster.all_advisor_rosters(as_of_term(t, as_of))


def advisor_roster_changes(t: SourceTables, from_term: str, to_term: str) -> DataFrame:
    """Roster entries each advisor gained or lost between two terms.

    Keys are compared as sets (NULL programme or campus equal to itself).
    """
    def entries(term: str, later: bool) -> DataFrame:
        return roster.roster_members(as_of_term(t, term)).select(*ROSTER_KEY, F.lit(later).alias("later"))

    return entries(from_term, False).unionByName(entries(to_term, True)).groupBy(*ROSTER_KEY) \
        .agg(F.min("later").alias("first"), F.max("later").alias("last")).where("first = last") \
        .select(*ROSTER_KEY, F.when(F.col("last"), "added").otherwise("removed").alias("change"))


def roster_exclusions(t: SourceTables, options: RosterOptions = RosterOptions()) -> DataFrame:
    """For each advisee missing from its advisor's roster, the first stage that dropped it."""
    cohorts = roster.advisor_cohorts(t)
    enrolled = t.read("enrolment", ["person_id", "path_no"]).distinct().withColumn("enrolled", F.lit(True))
    placed = roster.active_students(t, None, options, scope_frame=cohorts) \
        .join(enrolled, ["person_id", "path_no"], "left").groupBy("advisor_id", "person_id") \
        .agg((F.count("enrolled") > 0).alias("on_roster"))
    missing = cohorts.join(placed, ["advisor_id", "person_id"], "left") \
        .where("on_roster is null or not on_roster")

    def persons(df: DataFrame, flag: str) -> DataFrame:
        return df.select("person_id").distinct().withColumn(flag, F.lit(True))

    active_path = persons(t.read("study_path", ["person_id"],
                                 where=F.col("status") == rules.ACTIVE_STATUS), "active_path")
    current_person = persons(t.read("person", ["person_id"],
                                    where=is_unset("change_ind")
                                    & F.col("student_id").isNotNull()
                                    & (F.col("student_id") != "")), "current_person")
    active_status = persons(t.read("student_status", ["person_id"],
                                   where=F.col("status") == rules.ACTIVE_STATUS), "active_status")
    # NULL for persons without a learner curriculum.
    at_level = F.coalesce(F.col("level").isin(*rules.ROSTER_LEVELS), F.lit(False))
    level = roster.ranked_curricula(t, roster.current_paths(t), options) \
        .groupBy("person_id").agg(F.max(at_level).alias("level_ok"))

    flags = missing
    for frame in (active_path, current_person, active_status, level):
        flags = flags.join(frame, "person_id", "left")
    reason = (F.when(F.col("active_path").isNull(), "no_active_path")
              .when(F.col("current_person").isNull(), "no_current_person")
              .when(F.col("active_status").isNull(), "no_active_status")
              .when(F.col("level_ok").isNull(), "no_learner_curriculum")
              .when(~F.col("level_ok"), "level")
              .when(F.col("on_roster").isNull(), "displaced")
              .otherwise("no_enrolment"))
    return flags.select("advisor_id", "person_id", reason.alias("reason"))
