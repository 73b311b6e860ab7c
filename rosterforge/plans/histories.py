"""The state of study paths at any term, and how admission cohorts go on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterforge import rules
from rosterforge.functions.columns import ceil_divide
from rosterforge.operators.history import carry_forward, one_per_point
from rosterforge.plans import roster, summaries
from rosterforge.sources.tables import SourceTables

PATH = ["person_id", "path_no"]
POINT = [*PATH, "term"]
CATEGORIES = list(rules.ATTRIBUTE_CATEGORIES)
STATE = ["path_statuses", "student_statuses", "cycle", *CATEGORIES, "advisor_ids"]


def _dated(df: DataFrame) -> DataFrame:
    """Rows that name their term and, where there is one, their path."""
    return df.dropna(subset=[c for c in POINT if c in df.columns])


def enrolment_states(t: SourceTables) -> DataFrame:
    """``enrolled`` (``term``, ``cycle``) for each path and enrolment term."""
    return _dated(t.read("enrolment", [*POINT, "cycle"])).groupBy(*POINT).agg(F.min("cycle").alias("cycle")) \
        .select(*POINT, F.struct("term", "cycle").alias("enrolled"))


def attribute_states(t: SourceTables) -> DataFrame:
    """``attributes`` (``term`` and the categories) for each path and attribute term."""
    return _dated(roster.attribute_history(t)).select(*POINT, F.struct("term", *CATEGORIES).alias("attributes"))


def person_states(t: SourceTables) -> DataFrame:
    """``student_statuses`` and ``advisor_ids`` from each term on in which a person's change.

    Advisors add up over the terms, so each one is kept at the first term only before they are
    gathered.
    """
    statuses = _dated(t.read("student_status")).groupBy("person_id", "term").agg(
        F.array_sort(F.collect_set("status")).alias("student_statuses"))
    links = t.read("advisor_assignment", ["person_id", "term", "advisor_id"],
                   where=F.col("primary_ind") == rules.YES)
    joined = _dated(links).groupBy("person_id", "advisor_id").agg(F.min("term").alias("term")) \
        .groupBy("person_id", "term").agg(F.collect_list("advisor_id").alias("joined"))
    so_far = Window.partitionBy("person_id").orderBy("term").rowsBetween(Window.unboundedPreceding, 0)
    points = carry_forward(one_per_point([statuses, joined], ["person_id", "term"]), ["person_id"], "term",
                           ["student_statuses"])
    advisors = F.array_sort(F.flatten(F.collect_list("joined").over(so_far)))
    return points.select("person_id", "term", "student_statuses",
                         F.when(F.size(advisors) > 0, advisors).alias("advisor_ids"))


def study_path_timeline(t: SourceTables) -> DataFrame:
    """Every study path's states, each from ``from_term`` up to but without ``to_term``.

    A state holds the latest statuses, cycle and attribute categories known at a term and all
    advisors so far. A path starts with its first row in any table of paths, its last state has no
    ``to_term``, and neighbouring states differ. Histories are first reduced to one row per path and
    term, so no path has more rows than there are terms.
    """
    statuses = _dated(t.read("study_path")).groupBy(*POINT).agg(
        F.array_sort(F.collect_set("status")).alias("path_statuses"))
    own = one_per_point([statuses, enrolment_states(t), attribute_states(t)], POINT) \
        .withColumn("begun", F.lit(True))
    persons = person_states(t).join(own.select(*PATH).distinct(), "person_id")
    known = ["path_statuses", "enrolled", "attributes", "student_statuses", "advisor_ids", "begun"]
    points = carry_forward(one_per_point([own, persons], POINT), PATH, "term", known).where("begun")
    states = points.select(*POINT, "path_statuses", "student_statuses", "enrolled.cycle",
                           *[F.col(f"attributes.{c}") for c in CATEGORIES], "advisor_ids")
    by_term = Window.partitionBy(*PATH).orderBy("term")
    before = F.lag(F.struct(*STATE)).over(by_term)
    changes = states.withColumn("before", before) \
        .where(F.col("before").isNull() | ~F.struct(*STATE).eqNullSafe(F.col("before")))
    return changes.select(*PATH, F.col("term").alias("from_term"), F.lead("term").over(by_term).alias("to_term"),
                          *STATE)


def states_at(timeline: DataFrame, term: str) -> DataFrame:
    """The rows of a timeline that hold at ``term``: one for each path begun by then."""
    return timeline.where((F.col("from_term") <= term) & (F.col("to_term").isNull() | (F.col("to_term") > term)))


def roster_at_requests(t: SourceTables, requests: DataFrame | None = None) -> DataFrame:
    """Cycle and attribute categories of each path of a person as they stood at a term.

    ``requests`` holds ``person_id`` and ``term``; by default every advisor link asks for its
    student and term. Requests are sorted in among the changes, and each takes what it finds before
    it. A request that finds nothing gives one row without a path.
    """
    if requests is None:
        requests = t.read("advisor_assignment", ["person_id", "term"])
    requests = requests.select("person_id", "term").distinct()
    changes = one_per_point([enrolment_states(t), attribute_states(t)], POINT)
    asked = requests.join(changes.select(*PATH).distinct(), "person_id").withColumn("asked", F.lit(True))
    found = carry_forward(one_per_point([changes, asked], POINT), PATH, "term", ["enrolled", "attributes"]) \
        .where("asked AND (enrolled IS NOT NULL OR attributes IS NOT NULL)").drop("asked")
    return requests.join(found, ["person_id", "term"], "left").select(
        "person_id", F.col("term").alias("request_term"), "path_no",
        F.col("enrolled.term").alias("enrolment_term"), "enrolled.cycle",
        ceil_divide("enrolled.cycle", 2).alias("year_level"), F.col("attributes.term").alias("attribute_term"),
        *[F.col(f"attributes.{c}") for c in CATEGORIES])


def cohort_retention(t: SourceTables) -> DataFrame:
    """How many students of each admission cohort are enrolled or have graduated, term by term.

    Rows are counted, never made for each student and term: entries by enrolment term, and
    graduates by the term of their first degree, which then add up over the terms. The terms
    themselves are a calendar of two a year, which the driver reads.
    """
    group = ["admit_term", "program"]
    paths = summaries.path_cohorts(t).where("admit_term IS NOT NULL")
    members = paths.select(*group, "person_id").distinct()
    enrolments = t.read("enrolment", POINT).where(F.col("term").endswith("10") | F.col("term").endswith("20"))
    terms = sorted(r.term for r in enrolments.select("term").distinct().collect())
    degrees = t.read("student_status", ["person_id", "term"], where=F.col("status") == rules.GRADUATED_STATUS) \
        .groupBy("person_id").agg(F.min("term").alias("degree_term"))

    calendar = F.array(*map(F.lit, terms)).cast("array<string>")
    grid = members.groupBy(*group).agg(F.count("*").alias("students")).select(
        *group, "students", F.posexplode(F.filter(calendar, lambda x: x >= F.col("admit_term")))
        .alias("semester", "term"))
    graduates = members.join(degrees, "person_id").groupBy(*group, F.col("degree_term").alias("term")) \
        .agg(F.count("*").alias("degrees"))
    enrolled = enrolments.join(paths, PATH).select(*group, "term", "person_id").distinct() \
        .join(degrees, "person_id", "left").groupBy(*group, "term") \
        .agg(F.count("*").alias("enrolled"), F.count_if(F.col("degree_term") <= F.col("term")).alias("both"))

    so_far = Window.partitionBy(*group).orderBy("term").rowsBetween(Window.unboundedPreceding, 0)
    count = lambda c: F.coalesce(c, F.lit(0))
    return one_per_point([grid, graduates, enrolled], [*group, "term"]) \
        .withColumn("graduated", count(F.sum("degrees").over(so_far)) - count(F.col("both"))) \
        .where("students IS NOT NULL").select(
            *group, "term", F.col("semester").cast("long").alias("semester"), "students",
            count(F.col("enrolled")).alias("enrolled"), "graduated",
            (count(F.col("enrolled")) / F.col("students")).alias("retention"))
