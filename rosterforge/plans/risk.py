"""Academic risk scores of active study paths, to decide whom to advise first.

The score is a transparent weighted sum of four signals, each scaled to [0, 1]:

- ``grade_risk``: how far the newest audit grade average of the path's programme lies below a
  comfortable grade (``comfort_gpa`` on the 0-20 scale), 0 at or above it;
- ``pace_risk``: the share of enrolled terms that did not advance the cycle (repeated or
  stalled terms), from the path's enrolment history;
- ``interruption_risk``: 1 when the path had a non-active status term before its latest
  active term, else 0;
- ``standing_relief``: 1 when the path's latest attribute term holds a standing code
  (upper-third, upper-fifth and similar merit standings), which lowers the score.

``risk_score = 0.45 grade + 0.30 pace + 0.25 interruption - 0.20 standing``, clipped to
[0, 1]; unknown signals count as 0. Bands: ``high`` from 0.5, ``medium`` from 0.25, else ``low``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge import rules
from rosterforge.plans import roster
from rosterforge.plans.advising import as_of_term
from rosterforge.plans.summaries import path_programmes
from rosterforge.sources.tables import SourceTables

WEIGHTS = {"grade_risk": 0.45, "pace_risk": 0.30, "interruption_risk": 0.25,
           "standing_relief": -0.20}
COMFORT_GPA = 14.0
HIGH, MEDIUM = 0.5, 0.25


def _clip(c):
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def path_signals(t: SourceTables, comfort_gpa: float = COMFORT_GPA) -> DataFrame:
    """The four risk signals of every active study path."""
    paths = t.read("study_path", ["person_id", "path_no", "term", "status"]) \
        .where(F.col("path_no").isNotNull())
    per_path = paths.groupBy("person_id", "path_no").agg(
        F.max(F.when(F.col("status") == rules.ACTIVE_STATUS, F.col("term"))).alias("last_active"),
        F.min(F.when(F.col("status") == rules.ACTIVE_STATUS, F.col("term"))).alias("first_active"))
    active = per_path.where(F.col("last_active").isNotNull())
    interrupted = paths.join(active, ["person_id", "path_no"]) \
        .where((F.col("status") != rules.ACTIVE_STATUS) & (F.col("term") > F.col("first_active"))
               & (F.col("term") < F.col("last_active"))) \
        .select("person_id", "path_no").distinct().withColumn("interruption_risk", F.lit(1.0))

    enrolment = t.read("enrolment", ["person_id", "path_no", "term", "cycle"]) \
        .where(F.col("term").isNotNull())
    pace = enrolment.groupBy("person_id", "path_no").agg(
        F.countDistinct("term").alias("terms"),
        (F.max("cycle") - F.min("cycle") + 1).alias("cycles")) \
        .select("person_id", "path_no",
                _clip((F.col("terms") - F.col("cycles")) / F.col("terms")).alias("pace_risk"))

    grades = roster.current_audit(t).join(t.read("audit_gpa"), ["person_id", "request_no"]) \
        .groupBy("person_id", "program").agg(F.avg("gpa").alias("gpa"))
    grade = path_programmes(t).join(grades, ["person_id", "program"]) \
        .select("person_id", "path_no",
                _clip((F.lit(comfort_gpa) - F.col("gpa")) / F.lit(comfort_gpa)).alias("grade_risk"))

    standing = roster.current_attributes(t).where(F.col("standing").isNotNull()) \
        .select("person_id", "path_no", F.lit(1.0).alias("standing_relief"))

    keys = ["person_id", "path_no"]
    signals = active.select(*keys)
    for frame in (grade, pace, interrupted, standing):
        signals = signals.join(frame, keys, "left")
    return signals.fillna(0.0, subset=list(WEIGHTS))


def academic_risk_model(t: SourceTables) -> DataFrame:
    """Risk score and band of every active study path, highest risk first."""
    signals = path_signals(t)
    score = sum((F.col(name) * F.lit(w) for name, w in WEIGHTS.items()), F.lit(0.0))
    scored = signals.withColumn("risk_score", F.round(_clip(score), 6))
    band = F.when(F.col("risk_score") >= HIGH, "high") \
        .when(F.col("risk_score") >= MEDIUM, "medium").otherwise("low")
    return scored.withColumn("risk_band", band).select(
        "person_id", "path_no", *WEIGHTS, "risk_score", "risk_band")


def risk_band_outcomes(t: SourceTables, as_of: str) -> DataFrame:
    """How the risk bands scored at a past term bore out: per band, the paths scored and the
    share of them that later received a non-active status.

    Scores use only termed rows up to ``as_of`` (as the rosters of that term saw them); the
    outcome looks at study-path rows after it, so the check never sees its own future.
    """
    scored = academic_risk_model(as_of_term(t, as_of)).select("person_id", "path_no", "risk_band")
    later = t.read("study_path", ["person_id", "path_no", "term", "status"]) \
        .where((F.col("term") > F.lit(as_of)) & (F.col("status") != rules.ACTIVE_STATUS)) \
        .select("person_id", "path_no").distinct().withColumn("left_active", F.lit(1))
    outcomes = scored.join(later, ["person_id", "path_no"], "left") \
        .fillna(0, subset=["left_active"])
    return outcomes.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("paths"),
        F.sum("left_active").cast("bigint").alias("later_inactive"),
        F.avg("left_active").alias("later_inactive_share"))
