"""Suggested addresses equal those that comparing all pairs gives."""

from __future__ import annotations

import random

from rosterforge.plans import suggestions
from rosterforge.plans.suggestions import address_suggestions
from rosterforge.sources.tables import SourceTables

SUFFIX = "@school.edu"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é", "𝄞", text[at:at + 1] + "b"]) + text[at + 1:]
    return text


def test_equals_all_pairs_by_edit_distance(spark):
    """All addresses are made up: short, long and empty stems, and stored ones with faults in the suffix."""
    rng = random.Random(11)
    stems = ["".join(rng.choices("abcé", k=k)) for k in [0, 1, 2, 3, 5, 8, 8, 12, 27, 28, 29, 30, 31, 32, 33, 60, 400]]
    stored = [stem + SUFFIX for stem in stems]
    stored += [edited(rng, address, 1 + n % 3) for n, address in enumerate(stored * 2)]
    stored += [stored[5] + " ", "someone@elsewhere.org", "", None, stored[7]]
    typed = [edited(rng, stem, n % 4) + SUFFIX for n, stem in enumerate(stems * 6)]
    typed += [" " + typed[9] + "\t", typed[9], None, "", "x@elsewhere.org"]
    contacts = [{"contact_id": i, "person_id": i % 40, "kind": "EMAIL", "main_ind": "Y", "value": value}
                for i, value in enumerate(stored)]
    rows = {"contact": contacts, "person_bio": [{"person_id": i, "legal_name": f"n{i}"} for i in range(40)]}
    source = SourceTables(spark, lambda name, schema: spark.createDataFrame(rows[name], schema))
    requests = spark.createDataFrame(list(enumerate(typed)), "request_id long, address string")

    known: dict[str, int] = {}
    for row in contacts:
        if row["value"]:
            known[row["value"]] = min(row["person_id"], known.get(row["value"], row["person_id"]))
    missing = {a.strip() for a in typed if a and a.strip().endswith(SUFFIX)} - {*known}
    expected = sorted((a, s, distance(a, s), person) for a in missing for s, person in known.items()
                      if distance(a, s) <= 2)
    found = address_suggestions(source, requests, SUFFIX)
    assert found.columns == ["address", "suggestion", "edits", "person_id"]
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 40


def test_long_addresses_have_no_more_keys_than_short_ones(spark):
    """The stems are made up."""
    stems = spark.createDataFrame([("ana.li7", 2), ("maria.fernandez40516", 2), ("m" * 300, 2)], "stem string, edits int")
    for keys, most in ((suggestions._filed(stems.withColumn("suggestion", stems.stem)), 6),
                       (suggestions._looked_up(stems.withColumn("suggestion", stems.stem)), 42)):
        counts = [row["count"] for row in keys.groupBy("suggestion").count().collect()]
        assert len(counts) == 3 and max(counts) <= most
