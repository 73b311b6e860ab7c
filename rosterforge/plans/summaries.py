"""Summaries and histories over the current-state views: counts per programme, term and
advisor, status and name histories, and shared keys.

All of them are grouped aggregates that combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.functions.columns import is_unset
from rosterforge import rules
from rosterforge.operators.latest import latest_per_key
from rosterforge.plans import roster
from rosterforge.sources.tables import SourceTables


def _distinct_ids(df: DataFrame, key: str, ids: str, count_name: str, list_name: str) -> DataFrame:
    """Keys holding two or more distinct ids, with their number and the ids ascending.

    Pairs are de-duplicated first, shuffled on (key, id), so a key with many repeated rows
    reaches the final grouping as one row per distinct id.
    """
    pairs = df.select(key, ids).where(F.col(ids).isNotNull()).distinct()
    return pairs.groupBy(key).agg(
        F.count(ids).alias(count_name),
        F.array_sort(F.collect_list(ids)).alias(list_name)).where(F.col(count_name) >= 2)


def shared_advisees(t: SourceTables) -> DataFrame:
    """Students with primary links to two or more advisors."""
    return _distinct_ids(roster.advisor_cohorts(t), "person_id", "advisor_id",
                         "advisors", "advisor_ids")


def shared_student_ids(t: SourceTables) -> DataFrame:
    """Student ids carried by the current rows of two or more persons."""
    current = t.read("person", ["student_id", "person_id"], where=is_unset("change_ind")) \
        .where(F.col("student_id").isNotNull())
    return _distinct_ids(current, "student_id", "person_id", "persons", "person_ids")


def current_person_names(t: SourceTables) -> DataFrame:
    """Distinct current identification rows per person."""
    return t.read("person", ["person_id", "student_id", "first_name", "last_name"],
                  where=is_unset("change_ind")).distinct()


def name_change_history(t: SourceTables) -> DataFrame:
    """Per person: distinct current rows, former student ids and former names."""
    rows = t.read("person").distinct()
    change = F.col("change_ind")
    summary = rows.groupBy("person_id").agg(
        F.count_if(change.isNull()).alias("current_rows"),
        F.countDistinct(F.when(change == "I", F.col("student_id"))).alias("former_ids"),
        F.countDistinct(F.when(change == "N", F.col("first_name")),
                        F.when(change == "N", F.col("last_name"))).alias("former_names"),
        F.count_if(change.isNotNull()).alias("former_rows"))
    return summary.where((F.col("former_rows") > 0) | (F.col("current_rows") > 1)) \
        .select("person_id", F.col("current_rows").cast("bigint"), "former_ids", "former_names")


def advisor_change_history(t: SourceTables) -> DataFrame:
    """Per student and term, each primary advisor with when the link was first seen."""
    links = t.read("advisor_assignment", ["person_id", "term", "advisor_id", "activity_ts"],
                   where=F.col("primary_ind") == rules.YES)
    per_advisor = links.groupBy("person_id", "term", "advisor_id").agg(
        F.min("activity_ts").alias("first_seen"))
    in_term = Window.partitionBy("person_id", "term")
    return per_advisor.select(
        "person_id", "term", "advisor_id",
        F.count("advisor_id").over(in_term).alias("advisors_in_term"),
        F.col("first_seen").cast("timestamp").alias("first_seen"))


def _statuses_of_latest_term(df: DataFrame, keys: list[str]) -> DataFrame:
    grouped = df.groupBy(*keys, "term").agg(F.array_sort(F.collect_set("status")).alias("statuses"))
    return latest_per_key(grouped, keys, [F.col("term").desc_nulls_first()])


def current_path_status(t: SourceTables) -> DataFrame:
    """Each study path's status codes in its latest status term, active or not."""
    return _statuses_of_latest_term(t.read("study_path"), ["person_id", "path_no"]) \
        .select("person_id", "path_no", "term", "statuses")


def latest_student_status(t: SourceTables) -> DataFrame:
    """Each person's student status codes in their latest status term."""
    return _statuses_of_latest_term(t.read("student_status"), ["person_id"]) \
        .select("person_id", "term", "statuses")


def cycle_progression(t: SourceTables) -> DataFrame:
    """Per study path: distinct enrolled terms, first and last term, cycle span."""
    return t.read("enrolment").groupBy("person_id", "path_no").agg(
        F.countDistinct("term").alias("terms"),
        F.min("term").alias("first_term"), F.max("term").alias("last_term"),
        F.min("cycle").alias("min_cycle"), F.max("cycle").alias("max_cycle"))


def path_programmes(t: SourceTables) -> DataFrame:
    """The programme of each path's newest curriculum version (ties: smallest programme)."""
    versions = t.read("curriculum", ["person_id", "path_no", "seq_no", "program"])
    return latest_per_key(versions, ["person_id", "path_no"],
                          [F.col("seq_no").desc_nulls_first(), F.col("program").asc_nulls_last()]) \
        .select("person_id", "path_no", "program")


def enrolment_by_term(t: SourceTables) -> DataFrame:
    """Enrolled paths, persons and mean cycle per (term, programme)."""
    enrolments = t.read("enrolment", ["person_id", "path_no", "term", "cycle"]) \
        .where(F.col("term").isNotNull())
    rows = enrolments.join(path_programmes(t), ["person_id", "path_no"], "left")
    return rows.groupBy("term", "program").agg(
        F.countDistinct("person_id", "path_no").alias("paths"),
        F.countDistinct("person_id").alias("persons"),
        F.avg("cycle").alias("mean_cycle"))


def program_changes(t: SourceTables) -> DataFrame:
    """Study paths whose programme changed across curriculum versions."""
    versions = t.read("curriculum", ["person_id", "path_no", "seq_no", "program"])
    seq, program = F.col("seq_no"), F.col("program")

    def program_of_least(*order) -> Column:
        return F.min(F.struct(*order, program.isNull().alias("unnamed"), program))["program"]

    # A NULL version counts as the newest; equal versions give the smallest programme.
    return versions.groupBy("person_id", "path_no").agg(
        F.countDistinct("program").alias("programs"),
        program_of_least(seq.isNull().alias("newest"), seq).alias("first_program"),
        program_of_least(seq.isNotNull().alias("older"), (-seq).alias("age")).alias("last_program")) \
        .where("programs >= 2")


def path_cohorts(t: SourceTables) -> DataFrame:
    """The admission term and programme of each path's first curriculum version."""
    versions = t.read("curriculum", ["person_id", "path_no", "seq_no", "program", "admit_term"])
    return latest_per_key(versions, ["person_id", "path_no"],
                          [F.col("seq_no").asc_nulls_last(), F.col("program").asc_nulls_last(),
                           F.col("admit_term").asc_nulls_last()]).drop("seq_no")


def admission_cohort_sizes(t: SourceTables) -> DataFrame:
    """Students admitted per (admit_term, programme), from each path's first version."""
    return path_cohorts(t).groupBy("admit_term", "program").agg(
        F.countDistinct("person_id").alias("students"))


def current_grades(t: SourceTables) -> DataFrame:
    """Non-NULL grade rows of every person's newest audit request per programme."""
    grades = t.read("audit_gpa").where(F.col("gpa").isNotNull())
    return roster.current_audit(t).join(grades, ["person_id", "request_no"])


def gpa_by_program(t: SourceTables) -> DataFrame:
    """Grade-average summary per programme of the newest audit requests."""
    return current_grades(t).groupBy("program").agg(
        F.countDistinct("person_id").alias("students"),
        F.count("gpa").alias("grades"),
        F.avg("gpa").alias("mean_gpa"), F.min("gpa").alias("min_gpa"),
        F.max("gpa").alias("max_gpa"))


def approx_gpa_quantiles(t: SourceTables, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of current grades per programme from a mergeable quantile
    sketch; the rank error is at most 1/``accuracy`` of the group size."""
    q = F.percentile_approx("gpa", [0.5, 0.9], accuracy)
    return current_grades(t).groupBy("program").agg(q.alias("q")) \
        .select("program", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_advisees_per_advisor(t: SourceTables, log_size: int = 14) -> DataFrame:
    """Distinct primary advisees per advisor from one pass with theta sketches of up to
    2**``log_size`` entries: exact below about that number, within about 1% above."""
    links = t.read("advisor_assignment", ["advisor_id", "person_id"],
                   where=F.col("primary_ind") == rules.YES)
    return links.groupBy("advisor_id").agg(F.theta_sketch_estimate(F.theta_sketch_agg(
        "person_id", log_size)).cast("double").alias("approx_advisees"))


def attribute_category_counts(t: SourceTables) -> DataFrame:
    """Study paths per (category, code) held in their latest attribute term."""
    current = roster.current_attributes(t)
    names = list(rules.ATTRIBUTE_CATEGORIES)
    stacked = F.expr("stack({n}, {items}) AS (category, code)".format(
        n=len(names), items=", ".join(f"'{c}', {c}" for c in names)))
    return current.select(stacked).where(F.col("code").isNotNull()) \
        .groupBy("category", "code").agg(F.count(F.lit(1)).alias("paths"))


def repeated_email_items(t: SourceTables) -> DataFrame:
    """Addresses that appear twice or more in a person's packed e-mail string."""
    return roster.email_items(t).where(F.col("value").isNotNull()) \
        .groupBy("person_id", F.col("value").alias("address")) \
        .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def year_level_distribution(t: SourceTables) -> DataFrame:
    """Active students per (programme, campus, year level) of the student profiles."""
    return roster.active_students(t).join(roster.current_cycle(t), ["person_id", "path_no"]) \
        .groupBy("program", "campus", "year_level").agg(F.countDistinct("person_id").alias("students"))


def advisor_caseload_by_term(t: SourceTables) -> DataFrame:
    """Distinct primary advisees per advisor and effective term, to follow caseloads over
    time."""
    links = t.read("advisor_assignment", ["advisor_id", "term", "person_id"],
                   where=F.col("primary_ind") == rules.YES)
    return links.groupBy("advisor_id", "term").agg(F.countDistinct("person_id").alias("advisees"))
