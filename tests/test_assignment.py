"""Advisor plans are complete and even, on the stored tables and on built overlapping programmes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from rosterforge import jobs
from rosterforge.operators.numbering import numbered
from rosterforge.plans import advising_sql, assignment, roster_sql
from tests.compare import duck_connection
from tests.conftest import snapshot


@pytest.mark.parametrize("snap", ["odd", "sf0.01"])
def test_plan_is_complete_and_even(spark, snap):
    con = duck_connection(snapshot(snap))
    programme = dict(con.execute(f"""
        SELECT person_id, program FROM (
          SELECT person_id, program, row_number() OVER (PARTITION BY person_id
                 ORDER BY seq_no DESC, program ASC NULLS LAST) AS rn
          FROM ({roster_sql.ACTIVE_STUDENTS_SQL})) WHERE rn = 1""").fetchall())
    waiting = {p for p, _ in con.execute(advising_sql.STUDENTS_WITHOUT_ADVISOR_SQL).fetchall()}
    cohorts = con.execute(roster_sql.ADVISOR_COHORTS_SQL).fetchall()
    plan = jobs.advisor_assignment_plan(spark, snapshot(snap)).collect()

    assert sorted(r.person_id for r in plan) == sorted(waiting)
    assert all(r.program == programme[r.person_id] for r in plan)
    load = Counter(a for a, _ in cohorts) + Counter(r.advisor_id for r in plan if r.advisor_id is not None)
    candidates = defaultdict(set)
    for advisor, person in cohorts:
        if programme.get(person) is not None:
            candidates[programme[person]].add(advisor)
    for r in plan:
        if r.program is None or not candidates[r.program]:
            assert r.advisor_id is None and r.load is None
        else:
            assert r.advisor_id in candidates[r.program] and r.load == load[r.advisor_id]
            assert r.load <= min(load[a] for a in candidates[r.program]) + 1


@pytest.mark.parametrize("seed", range(2))
def test_overlapping_programmes_come_to_even_loads(spark, seed):
    rng = random.Random(seed)
    own = {a: rng.randint(1, 30) for a in range(40)}
    rows = []
    for program in range(9):
        known = rng.sample(range(40), rng.randint(1, 12))
        rows += [(str(program), a, own[a], 0) for a in known[1:]]
        rows.append((str(program), known[0], own[known[0]], rng.choice([0, 1, 7, 150])))
    shares = spark.createDataFrame(rows, "program string, advisor_id long, own long, given long")
    got = assignment.balanced_shares(shares).collect()
    new, loads = Counter(), Counter(own)
    for r in got:
        new[r.program] += r.given
        loads[r.advisor_id] += r.given
    assert len(got) == len(rows) and new == Counter({p: sum(r[3] for r in rows if r[0] == p) for p, *_ in rows})
    for r in got:
        assert r.load == loads[r.advisor_id] and r.given >= 0
        if r.given:
            assert r.load <= min(loads[x.advisor_id] for x in got if x.program == r.program) + 1


def test_rows_of_a_large_group_are_numbered_once(spark):
    df = spark.createDataFrame([("a", i) for i in range(1000)] + [("b", 1), (None, 2)], "k string, i long")
    rows = numbered(df.repartition(7), ["k"], ["i"]).collect()
    assert sorted(r.number for r in rows if r.k == "a") == list(range(1000))
    assert [r.number for r in rows if r.k == "b"] == [0] and len(rows) == 1001
