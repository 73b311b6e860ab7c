"""Operators and jobs without a SQL statement, checked against brute-force versions, exact
round trips and stated bounds."""

from __future__ import annotations

import json
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterforge import jobs
from rosterforge.operators.components import connected_components
from rosterforge.plans import advising, clusters, maintenance, risk, roster, summaries
from rosterforge.sinks.tables import KeyedTable
from rosterforge.sinks.text import delimited_lines, json_records
from rosterforge.sources.tables import SourceTables
from tests.conftest import snapshot


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_connected_components_match_union_find_on_long_chains(spark):
    rng = random.Random(7)
    edges = [(i, i + 1) for i in range(0, 60)]              # one long chain
    edges += [(100 + rng.randrange(40), 100 + rng.randrange(40)) for _ in range(60)]
    edges += [(500, 501), (501, 500), (502, 502)]            # repeats and a self-loop
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = {k: v for k, v in _union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == expected


def test_identity_clusters_match_brute_force(spark):
    t = SourceTables.from_parquet(spark, snapshot("odd"))
    got = {r.person_id: (r.cluster_id, r.size) for r in clusters.person_identity_clusters(t).collect()}
    person = t.read("person").where(F.col("change_ind").isNull() & F.col("student_id").isNotNull())
    contact = t.read("contact").where(F.col("value").isNotNull())
    holders = defaultdict(set)
    for r in person.collect():
        holders[("id", r.student_id)].add(r.person_id)
    for r in contact.collect():
        holders[(r.kind, r.value)].add(r.person_id)
    edges = []
    for people in holders.values():
        people = sorted(people)
        edges += [(people[0], p) for p in people[1:]]
    comp = _union_find(edges)
    sizes = defaultdict(int)
    for root in comp.values():
        sizes[root] += 1
    expected = {p: (root, sizes[root]) for p, root in comp.items() if sizes[root] >= 2}
    assert got == expected and got


def test_risk_scores_match_a_direct_computation(spark):
    t = SourceTables.from_parquet(spark, snapshot("sf0.001"))
    scored = {(r.person_id, r.path_no): r for r in risk.academic_risk_model(t).collect()}
    assert scored
    for r in scored.values():
        raw = sum(getattr(r, k) * w for k, w in risk.WEIGHTS.items())
        assert math.isclose(r.risk_score, round(min(max(raw, 0.0), 1.0), 6), abs_tol=1e-9)
        assert r.risk_band == ("high" if r.risk_score >= 0.5 else
                               "medium" if r.risk_score >= 0.25 else "low")
    paths = t.read("study_path").collect()
    active = {(p.person_id, p.path_no) for p in paths if p.status == "AS" and p.path_no is not None}
    assert set(scored) == active


def test_approx_advisees_are_exact_for_small_and_close_for_large(spark):
    t = SourceTables.from_parquet(spark, snapshot("sf0.01"))
    approx = {r.advisor_id: r.approx_advisees
              for r in summaries.approx_advisees_per_advisor(t).collect()}
    exact = {r.advisor_id: r.n for r in roster.advisor_cohorts(t).groupBy("advisor_id")
             .agg(F.count("person_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_tolerance(spark):
    t = SourceTables.from_parquet(spark, snapshot("sf0.01"))
    values = defaultdict(list)
    for r in summaries.current_grades(t).collect():
        values[r.program].append(r.gpa)
    got = {r.program: (r.p50, r.p90) for r in summaries.approx_gpa_quantiles(t).collect()}
    assert set(got) == set(values)
    for program, vs in values.items():
        vs.sort()
        for q, value in zip((0.5, 0.9), got[program]):
            rank = math.ceil(q * len(vs))
            if len(vs) <= 100:
                assert value == vs[rank - 1]
            else:
                ranks = [i + 1 for i, v in enumerate(vs) if v == value]
                assert any(abs(x - rank) <= 0.01 * len(vs) for x in ranks)


def test_advisee_sample_is_reproducible_and_near_its_fraction(spark):
    t = SourceTables.from_parquet(spark, snapshot("sf0.01"))
    a = sorted(tuple(r) for r in advising.advisee_sample(t, 0.3, 11).collect())
    b = sorted(tuple(r) for r in advising.advisee_sample(
        t.replace(advisor_assignment=t.raw("advisor_assignment").repartition(5)), 0.3, 11).collect())
    assert a == b
    pairs = roster.all_advisor_rosters(t).select("advisor_id", "person_id").distinct().count()
    sd = math.sqrt(pairs * 0.3 * 0.7)
    assert abs(len(a) - 0.3 * pairs) <= 4 * sd


def test_keyed_table_replace_and_merge_round_trip(spark, scratch_dir):
    t = SourceTables.from_parquet(spark, snapshot("sf0.001"))
    path = os.path.join(scratch_dir, "roster")
    before = advising.roster_as_of_term(t, "202120")
    now = roster.all_advisor_rosters(t)
    KeyedTable(spark, path, maintenance.ROSTER_KEY, 4).overwrite(before)
    maintenance.merge_roster(spark, now, path, 4)
    table = KeyedTable(spark, path, maintenance.ROSTER_KEY, 4)
    assert table.read().select(*now.columns).exceptAll(now).isEmpty()
    assert now.exceptAll(table.read().select(*now.columns)).isEmpty()
    maintenance.merge_roster(spark, now, path, 4)
    assert table.read().count() == now.count()


def test_json_records_keep_nulls_and_count(spark, scratch_dir):
    df = spark.createDataFrame([(1, None), (2, "x")], "a long, b string")
    path = os.path.join(scratch_dir, "records")
    summary = json_records(df, path).collect()[0]
    assert summary.total == 2 and summary.columns == ["a", "b"]
    lines = [json.loads(x) for f in sorted(os.listdir(path)) if f.endswith(".json")
             for x in open(os.path.join(path, f))]
    assert sorted(lines, key=lambda d: d["a"]) == [{"a": 1, "b": None}, {"a": 2, "b": "x"}]


def test_delimited_lines_print_nulls_as_none(spark):
    df = spark.createDataFrame([(1, None, 2.5)], "a long, b string, c double")
    assert [r.line for r in delimited_lines(df).collect()] == ["1 | None | 2.5"]


def test_table_preview_prints_header_lines_and_count(spark, capsys):
    rows = jobs.table_preview(spark, snapshot("sf0.001"))
    out = capsys.readouterr().out.splitlines()
    assert out[0] == " | ".join(rows.columns)
    assert out[-1] == "5 row(s)" and len(out) == 7


@pytest.mark.parametrize("snap", ["odd"])
def test_source_snapshot_ingest_keeps_every_row(spark, scratch_dir, snap):
    counts = {r.table_name: r.rows
              for r in jobs.source_snapshot_ingest(spark, snapshot(snap), scratch_dir).collect()}
    t = SourceTables.from_parquet(spark, snapshot(snap))
    assert counts == {name: t.raw(name).count() for name in counts}
    lake = maintenance.lake_tables(spark, scratch_dir)
    assert lake.raw("person").where(F.col("student_id") == "").count() == 0


def test_risk_band_outcomes_count_every_scored_path(spark):
    t = SourceTables.from_parquet(spark, snapshot("sf0.01"))
    bands = {r.risk_band: r for r in risk.risk_band_outcomes(t, "202220").collect()}
    scored = risk.academic_risk_model(advising.as_of_term(t, "202220"))
    assert sum(r.paths for r in bands.values()) == scored.count()
    for r in bands.values():
        assert 0 <= r.later_inactive <= r.paths
        assert math.isclose(r.later_inactive_share, r.later_inactive / r.paths)
