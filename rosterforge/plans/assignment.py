"""Propose advisors for students who have none.

Only counts are balanced: how many new advisees each advisor takes from each programme. Students
are dealt out by number at the end. Programmes share advisors, so every round levels all programmes
at once, each among the advisors who give it their turn, until no load in any programme is off its
level. The sum of squared loads falls with every round that moves a student, so the rounds end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.operators.latest import latest_per_key
from rosterforge.operators.numbering import numbered
from rosterforge.plans import advising, roster
from rosterforge.session import stored
from rosterforge.sources.tables import SourceTables


def main_programmes(t: SourceTables) -> DataFrame:
    """Each active student's programme: that of the newest curriculum version."""
    return latest_per_key(roster.active_students(t).select("person_id", "seq_no", "program"), ["person_id"],
                          [F.col("seq_no").desc_nulls_last(), F.col("program").asc_nulls_last()]) \
        .select("person_id", "program")


def _levels(shares: DataFrame) -> DataFrame:
    """For each programme the ``level`` to which its new advisees, ``given``, fill up the loads that
    its advisors have without them, and how many advisors get one ``more``.

    Loads are counted before they are added up, so a programme's rows are as few as its advisors'
    different loads.
    """
    loads = shares.groupBy("program", (F.col("load") - F.col("given")).alias("base")) \
        .agg(F.count("*").alias("n"), F.sum("given").alias("given"))
    up_to = Window.partitionBy("program").orderBy("base").rowsBetween(Window.unboundedPreceding, 0)
    summed = loads.select("program", "base", F.sum("n").over(up_to).alias("n"),
                          F.sum(F.col("base") * F.col("n")).over(up_to).alias("below"),
                          F.sum("given").over(Window.partitionBy("program")).alias("given"))
    reached = summed.where("base * n - below <= given").groupBy("program").agg(
        F.max_by(F.struct((F.col("given") + F.col("below")).alias("water"), "n"), "base").alias("top"))
    return reached.selectExpr("program", "top.water div top.n AS level", "top.water % top.n AS more")


def _levelled(shares: DataFrame) -> DataFrame:
    """``shares`` with ``given`` dealt anew within each programme."""
    wet = shares.join(_levels(shares), "program").withColumn("base", F.col("load") - F.col("given"))
    low = numbered(wet.where("base <= level"), ["program"], ["advisor_id"]) \
        .withColumn("given", F.col("level") - F.col("base") + (F.col("number") < F.col("more")).cast("long"))
    return low.unionByName(wet.where("base > level").withColumn("given", F.lit(0).cast("long")),
                           allowMissingColumns=True).select("program", "advisor_id", "given")


def balanced_shares(shares: DataFrame) -> DataFrame:
    """Deal new advisees out evenly.

    ``shares`` has a row for each programme and advisor who knows it: ``program``, ``advisor_id``,
    ``own`` (the advisor's advisees so far) and ``given`` (new ones, in any split). The result has
    another split of each programme's sum and the ``load`` that follows. No advisor who gets someone
    from a programme ends more than 1 above any other advisor of that programme.
    """
    turn = 0
    while True:
        whole = F.sum("given").over(Window.partitionBy("advisor_id"))
        loads = shares.withColumn("load", F.col("own") + whole)
        off = ((F.col("given") > 0) & (F.col("load") > F.col("level") + 1)) | (F.col("load") < F.col("level"))
        judged = stored(loads.join(_levels(loads), "program").withColumn("off", off), "advisor-shares")
        uneven = judged.where("off").select("program").distinct()
        if uneven.isEmpty():
            return judged.select("program", "advisor_id", "given", "load")
        # An advisor takes part in one programme a round, best in one where the own load is off.
        chosen = latest_per_key(judged.join(uneven, "program", "left_semi"), ["advisor_id"],
                                [F.desc("off"), F.xxhash64(F.lit(turn), "program", "advisor_id").asc()])
        moved = _levelled(chosen.select("program", "advisor_id", "load", "given"))
        shares = judged.select("program", "advisor_id", "own", F.col("given").alias("before")) \
            .join(moved, ["program", "advisor_id"], "left") \
            .select("program", "advisor_id", "own", F.coalesce("given", "before").alias("given"))
        turn += 1


def advisor_assignment_plan(t: SourceTables) -> DataFrame:
    """A primary advisor for every active student without one, from those who know the programme.

    An advisor knows the programmes of the own advisees. ``load`` counts these and all students given
    by the plan. Students whose programme is unknown, or known to no advisor, get none.
    """
    programmes = main_programmes(t)
    cohorts = roster.advisor_cohorts(t)
    waiting = stored(advising.students_without_advisor(t).select("person_id").distinct()
                     .join(programmes, "person_id"), "students-without-advisor")
    own = cohorts.groupBy("advisor_id").agg(F.count("*").alias("own"))
    known = stored(
        cohorts.join(programmes, "person_id").select("program", "advisor_id").distinct()
        .join(waiting.groupBy("program").agg(F.count("*").alias("new")), "program").join(own, "advisor_id"),
        "known-programmes")
    # At first every programme is dealt out as if it had its advisors to itself.
    dealt = numbered(known, ["program"], ["advisor_id"]) \
        .withColumn("given", F.when(F.col("number") == 0, F.col("new")).otherwise(0)) \
        .select("program", "advisor_id", "own", "given", (F.col("own") + F.col("given")).alias("load"))
    alone = _levelled(dealt.drop("own")).join(dealt.select("program", "advisor_id", "own"), ["program", "advisor_id"])
    shares = balanced_shares(alone)

    seats = shares.where("given > 0").select("program", "advisor_id", "load", F.explode(
        F.sequence(F.lit(1).cast("long"), "given")).alias("seat"))
    places = numbered(waiting, ["program"], ["person_id"]).join(
        numbered(seats, ["program"], ["advisor_id", "seat"]), ["program", "number"])
    return waiting.join(places.select("person_id", "advisor_id", "load"), "person_id", "left") \
        .select("person_id", "program", "advisor_id", "load")
