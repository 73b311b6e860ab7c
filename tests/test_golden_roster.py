"""A small hand-worked registrar snapshot and the rosters derived from it by hand.

All names, ids and addresses below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterforge.plans import identity, roster
from rosterforge.rules import RosterOptions
from rosterforge.sources.schemas import REQUEST_SCHEMA, SCHEMAS
from rosterforge.sources.tables import SourceTables


def _frame(spark, name, rows, columns):
    schema = SCHEMAS[name]
    full = [{**{c: None for c in schema.fieldNames()}, **dict(zip(columns, r))} for r in rows]
    return spark.createDataFrame([tuple(d[c] for c in schema.fieldNames()) for d in full], schema)


@pytest.fixture(scope="module")
def golden(spark):
    n = None
    frames = {
        "advisor_assignment": _frame(spark, "advisor_assignment", [
            (1, 900, "Y"), (1, 900, "Y"), (2, 900, "Y"), (3, 900, "Y"), (4, 900, "Y"),
            (5, 900, "N"), (6, 900, "Y"), (2, 901, "Y"), (5, 901, "Y")],
            ["person_id", "advisor_id", "primary_ind"]),
        "person": _frame(spark, "person", [
            (1, "S1", "Ana", "Vega", n), (1, "S0", "Ana", "Old", "N"), (2, "S2", "Luis", "Arce", n),
            (3, "S3", "Eva", "Cruz", n), (4, "S4", "Noa", "Diaz", n), (5, "S1", "Sol", "Paz", n),
            (6, "S6", "Teo", "Rey", n)],
            ["person_id", "student_id", "first_name", "last_name", "change_ind"]),
        "person_bio": _frame(spark, "person_bio", [(900, "Alex Mora")], ["person_id", "legal_name"]),
        "student_status": _frame(spark, "student_status", [
            (1, "AS"), (1, "AS"), (2, "AS"), (2, "IS"), (3, "AS"), (4, "AS"), (5, "AS"), (6, "IS")],
            ["person_id", "status"]),
        "study_path": _frame(spark, "study_path", [
            (1, 1, "202410", "AS"), (1, 1, "202420", "AS"), (1, 2, "202420", "AS"),
            (2, 1, "202410", "AS"), (2, 1, "202420", "IS"), (3, 1, "202410", "AS"),
            (4, 1, "202410", "AS"), (4, 2, "202420", "AS"), (5, 1, "202410", "AS"),
            (6, 1, "202410", "AS")], ["person_id", "path_no", "term", "status"]),
        "curriculum": _frame(spark, "curriculum", [
            (1, 1, 1, "202310", "ENG", "C1", "PR", "Y", "LEARNER", "ACTIVE"),
            (1, 1, 2, "202410", "ENG", "C1", "PR", "Y", "LEARNER", "ACTIVE"),
            (1, 1, 3, "202420", "MED", "C1", "PR", "N", "LEARNER", "ACTIVE"),
            (1, 2, 4, "202420", "LAW", "C1", "PP", "Y", "LEARNER", "ACTIVE"),
            (2, 1, 1, "202410", "ECO", "C2", "PR", "Y", "LEARNER", "INACTIVE"),
            (2, 1, 2, "202420", "MED", "C2", "PR", "Y", "OTHER", "ACTIVE"),
            (3, 1, 1, "202310", "ENG", "C1", "PR", "Y", "LEARNER", "ACTIVE"),
            (3, 1, 2, "202410", "MBA", "C1", "PG", "Y", "LEARNER", "ACTIVE"),
            (4, 1, 1, "202410", "ENG", "C1", "PR", "Y", "LEARNER", "ACTIVE"),
            (4, 2, 2, "202420", "ENG", "C1", "PR", "Y", "LEARNER", "ACTIVE"),
            (5, 1, 1, "202410", "ENG", "C1", "PR", "Y", "LEARNER", "ACTIVE"),
            (6, 1, 1, "202410", "ENG", "C1", "PR", "Y", "LEARNER", "ACTIVE")],
            ["person_id", "path_no", "seq_no", "admit_term", "program", "campus", "level",
             "roll_ind", "module", "activity"]),
        "audit_request": _frame(spark, "audit_request", [
            (1, 10, "ENG"), (1, 11, "ENG"), (2, 20, "ECO"), (2, 21, "ECO")],
            ["person_id", "request_no", "program"]),
        "audit_gpa": _frame(spark, "audit_gpa", [(1, 10, 12.0), (1, 11, 15.5), (2, 20, 14.0)],
                            ["person_id", "request_no", "gpa"]),
        "enrolment": _frame(spark, "enrolment", [
            (1, 1, "202410", 4, 9, 40), (1, 1, "202420", 5, 3, 40), (1, 2, "202420", 1, n, n),
            (2, 1, "202410", n, n, n), (3, 1, "202410", 2, n, n), (4, 1, "202410", 2, n, n),
            (5, 1, "202410", 2, n, n), (6, 1, "202410", 2, n, n)],
            ["person_id", "path_no", "term", "cycle", "merit_rank", "merit_total"]),
        "attribute": _frame(spark, "attribute", [
            (1, 1, "202410", "PROB"), (1, 1, "202420", "BEC1"), (1, 1, "202420", "BEC2"),
            (1, 1, "202420", "DSUP"), (1, 1, "202420", "TSUP"), (1, 2, "202420", "PROB"),
            (1, 2, "202420", "AEXT"), (1, 2, "202420", "AUED"), (1, 2, "202420", "PREP"),
            (1, 2, "202420", n), (2, n, "202410", "BEC1")],
            ["person_id", "path_no", "term", "code"]),
        "contact": _frame(spark, "contact", [
            (1, 1, "EMAIL", n, "b@example.edu", "T0", "Y", "A"),
            (2, 1, "EMAIL", n, "a@example.org", "T1", "N", "A"),
            (3, 1, "EMAIL", n, "z@example.org", "T2", n, "A"),
            (4, 1, "EMAIL", n, "old@example.org", "T1", "N", "I"),
            (5, 2, "EMAIL", n, "x@example.org", "T9", "Y", "A"),
            (6, 900, "EMAIL", n, "adv@example.edu", "T0", "Y", "I"),
            (7, 1, "PHONE", 1, "111", "T0", "Y", n), (8, 1, "PHONE", 2, "111", "T0", n, n),
            (9, 1, "PHONE", 3, "222", "T1", "Y", n), (10, 1, "PHONE", 4, "333", "T0", "N", n),
            (11, 1, "PHONE", 5, "222", "T1", "Y", "I")],
            ["contact_id", "person_id", "kind", "seq_no", "value", "type_code", "main_ind",
             "status_ind"]),
        "contact_type": _frame(spark, "contact_type", [
            ("EMAIL", "T0", "Campus"), ("EMAIL", "T1", "Home"), ("EMAIL", "T2", n),
            ("PHONE", "T0", "Mobile"), ("PHONE", "T1", "Home")],
            ["kind", "type_code", "description"]),
    }
    return SourceTables.from_frames(spark, frames)


EMAILS = ("z@example.org ||  || OTROS // b@example.edu || Campus || PREFERIDO"
          " // a@example.org || Home || OTROS")
PHONES = "333 || Mobile || OTROS // 222 || Home || PRIMARIO // 111 || Mobile || OTROS"
N = None
EXPECTED_ROSTER = [
    (2, "S2", "Luis", "Arce", "202410", 1, "ECO", "C2", 1, 21, "202410", 1, N, N, N, N,
     N, N, N, N, N, N, N),
    (1, "S1", "Ana", "Vega", "202410", 1, "ENG", "C1", 2, 11, "202420", 1, 15.5, 5, 3, "202420",
     "BEC2", "TSUP", N, N, N, EMAILS, PHONES),
    (1, "S1", "Ana", "Vega", "202420", 2, "LAW", "C1", 4, N, "202420", 2, N, 1, 1, "202420",
     N, N, "PROB", "AUED", "PREP", EMAILS, PHONES),
]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_advisor_roster_matches_hand_derivation(golden):
    df = roster.advisor_roster(golden, 900)
    assert df.columns == list(roster.ROSTER_COLUMNS)
    assert _rows(df) == EXPECTED_ROSTER


def test_advisor_without_advisees_gives_empty_roster(golden):
    df = roster.advisor_roster(golden, 999)
    assert df.count() == 0 and len(df.columns) == 23


def test_all_advisor_rosters_keep_shared_student_ids_apart(golden):
    rows = roster.all_advisor_rosters(golden)
    mine = sorted(_rows(rows.where(F.col("advisor_id") == 900).drop("advisor_id")),
                  key=lambda r: (r[0], r[5]))
    assert mine == sorted(EXPECTED_ROSTER, key=lambda r: (r[0], r[5]))
    other = sorted((r.person_id, r.program) for r in rows.where(F.col("advisor_id") == 901).collect())
    assert other == [(2, "ECO"), (5, "ENG")]


def test_roster_variants(golden):
    extra = _rows(roster.advisor_roster(golden, 900, RosterOptions(additional_programs_only=True)))
    assert [(r[0], r[6]) for r in extra] == [(1, "ENG")]

    first = roster.advisor_roster(golden, 900, RosterOptions(earliest_curriculum=True))
    got = {(r.person_id, r.program): (r.admit_term, r.seq_no) for r in first.collect()}
    assert got[(1, "ENG")] == ("202310", 1) and (3, "ENG") in got

    active = roster.advisor_roster(golden, 900, RosterOptions(active_curriculum_only=True))
    assert 2 not in {r.person_id for r in active.collect()}

    merit = roster.advisor_roster(golden, 900, RosterOptions(merit=True))
    ranks = {(r.person_id, r.program): (r.merit_rank, r.merit_total) for r in merit.collect()}
    assert ranks == {(1, "ENG"): (3, 40), (1, "LAW"): (N, N), (2, "ECO"): (N, N)}

    primary = roster.advisor_roster(golden, 900, RosterOptions(primary_phones_only=True))
    phones = {r.phones for r in primary.collect() if r.person_id == 1}
    assert phones == {"222 || Home || PRIMARIO // 111 || Mobile || PRIMARIO"}


def test_identity_ignores_status_and_strips_typed_address(golden):
    assert _rows(identity.resolve_identity(golden, "\tadv@example.edu  ")) == [(900, "Alex Mora")]
    assert _rows(identity.resolve_identity(golden, "b@example.edu")) == []


def test_screening_labels_each_request(golden, spark):
    # Sign-in addresses made up for the test, with padding, blanks and a wrong-case domain.
    requests = spark.createDataFrame(
        [(1, "\tadv@example.edu\t"), (2, None), (3, "   "), (4, "adv@EXAMPLE.EDU"),
         (5, "b@example.edu")], REQUEST_SCHEMA)
    got = {r.request_id: (r.status, r.person_id)
           for r in identity.screen_identities(golden, requests, "@example.edu").collect()}
    assert got == {1: ("ok", 900), 2: ("blank", N), 3: ("blank", N), 4: ("wrong_domain", N),
                   5: ("not_found", N)}


def test_latest_per_key_is_idempotent_and_partition_independent(golden):
    a = roster.current_cycle(golden)
    b = roster.current_cycle(golden.replace(enrolment=golden.raw("enrolment").repartition(7)))
    assert sorted(_rows(a)) == sorted(_rows(b))
