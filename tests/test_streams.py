"""Streaming jobs reach the batch result whatever the arrival order, batch size or stops."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rosterforge.plans import roster
from rosterforge.sources.tables import SourceTables
from rosterforge.streaming import jobs as streaming
from tests.conftest import snapshot


def _split(t: SourceTables, name: str, folder: str, parts: int, seed: int) -> list[str]:
    """Write ``name`` as ``parts`` extract files in shuffled row order; return their paths."""
    shuffled = t.raw(name).withColumn("_part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for i in range(parts):
        written = os.path.join(folder, f"_{name}-{i:03d}")
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(written)
        part = next(f for f in os.listdir(written) if f.endswith(".parquet"))
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        os.rename(os.path.join(written, part), path)
        paths.append(path)
    return paths


def _same(a, b):
    cols = b.columns
    return a.select(*cols).exceptAll(b).isEmpty() and b.exceptAll(a.select(*cols)).isEmpty()


def test_contact_stream_survives_a_stop_and_matches_batch(spark, scratch_dir):
    t = SourceTables.from_parquet(spark, snapshot("odd"))
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    paths = _split(t, "contact", staged, 4, seed=3)
    out, hist, cp = (os.path.join(scratch_dir, x) for x in ("out", "hist", "cp"))
    types = t.raw("contact_type")
    for step in (paths[:2], paths[2:]):          # a stop after two extracts, then a restart
        for p in step:
            os.rename(p, os.path.join(incoming, os.path.basename(p)))
        stream = streaming.read_extract_stream(spark, incoming, "contact", max_files_per_trigger=1)
        table = streaming.contact_stream_rollup(spark, stream, types, out, hist, cp)
    expected = roster.email_rollup(t).join(roster.phone_rollup(t), "person_id", "full_outer")
    assert _same(table.read(), expected)


def test_attribute_and_assignment_streams_match_batch(spark, scratch_dir):
    t = SourceTables.from_parquet(spark, snapshot("odd"))
    folder = os.path.join(scratch_dir, "extracts")
    os.makedirs(folder)
    _split(t, "attribute", folder, 3, seed=5)
    _split(t, "advisor_assignment", folder, 3, seed=6)
    attrs = streaming.attribute_stream_latest(
        spark, streaming.read_extract_stream(spark, folder, "attribute", 1),
        os.path.join(scratch_dir, "attr"), os.path.join(scratch_dir, "attr_cp"))
    assert _same(attrs.read(), roster.current_attributes(t))
    counts = streaming.assignment_stream_cohorts(
        spark, streaming.read_extract_stream(spark, folder, "advisor_assignment", 1),
        os.path.join(scratch_dir, "adv"), os.path.join(scratch_dir, "adv_cp"))
    expected = roster.advisor_cohorts(t).groupBy("advisor_id").agg(
        F.count("person_id").alias("advisees"))
    assert _same(counts.read(), expected)


def test_roster_stream_matches_all_advisor_rosters(spark, scratch_dir):
    t = SourceTables.from_parquet(spark, snapshot("sf0.001"))
    folder = os.path.join(scratch_dir, "extracts")
    os.makedirs(folder)
    names = ["advisor_assignment", "person", "student_status", "study_path", "curriculum",
             "audit_request", "audit_gpa", "enrolment", "attribute", "contact", "contact_type"]
    for name in names:
        _split(t, name, folder, 2, seed=len(name))
    streams = {name: streaming.read_extract_stream(spark, folder, name, 1) for name in names}
    order = list(reversed(names))                 # rows arrive in an unhelpful order
    table = streaming.roster_stream_refresh(
        spark, streams, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "hist"),
        os.path.join(scratch_dir, "cp"), order)
    assert _same(table.read(), roster.all_advisor_rosters(t))
