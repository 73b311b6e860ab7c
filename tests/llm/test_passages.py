"""Leaked benchmark items and license notices in built documents."""

from __future__ import annotations

import random

import numpy as np

from rosterforge.llm.contamination import drop_leaks, find_leaks
from rosterforge.llm.licenses import HEADERS, TEXTS, find_all_licenses, find_licenses, notices
from rosterforge.llm.passages import align


def full_alignment(a, b):
    """Best local score by the textbook recurrence."""
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if x == y else -1),
                              table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_score_matches_the_recurrence():
    rng = np.random.default_rng(5)
    for _ in range(60):
        a, b = (rng.integers(0, 6, rng.integers(1, 25)) for _ in range(2))
        assert align(a, b)[0] == full_alignment(a, b)


def test_finds_exact_and_edited_leaks_only(spark, documents, prose):
    rng = random.Random(1)
    items = [(i, prose(40)) for i in range(12)] + [(98, None), (99, "")]
    edited = items[3][1].split()
    for at in range(5, 40, 8):
        edited[at] = "changed"
    del edited[20]
    rows = [(i, prose(rng.randint(0, 300))) for i in range(60)]
    rows += [(100, prose(50) + "\n" + items[2][1] + " " + prose(9)), (101, " ".join(edited)),
             (102, items[4][1] + " " + prose(700) + " " + items[5][1]), (103, None), (104, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(documents(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100, 2), (101, 3), (102, 4), (102, 5)]
    exact = next(r for r in found if r.doc_id == 100)
    assert (exact.start, exact.end, exact.score, exact.coverage) == (50, 90, 1.0, 1.0)
    left = drop_leaks(documents(rows), benchmark)
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in left.collect()} == {i for i, _ in rows} - {100, 101, 102}
    assert find_leaks(documents(rows), benchmark.limit(0)).count() == 0
    assert find_leaks(documents([]), benchmark).count() == 0


def test_long_items_have_no_short_rest(spark, documents, prose):
    item = prose(400) + " at the end of the"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, prose(60) + " at the end of the " + prose(60)), (2, prose(9) + " " + item)]
    assert {(r.doc_id, r.coverage) for r in find_leaks(documents(rows), benchmark).collect()} == {(2, 1.0)}


def test_finds_what_aligning_every_text_with_every_item_finds(spark, documents, prose):
    """Items open alike, and documents hold edited copies, openings alone or neither."""
    rng = random.Random(3)
    opening = prose(12)
    items = [f"{opening} {prose(rng.randint(16, 30))}" for _ in range(40)]
    rows = [(i, f"{prose(40)} {opening} {prose(40)}") for i in range(30)]
    for i, item in enumerate(items, 100):
        words = [w if rng.random() > 0.12 else "edited" for w in item.split()]
        rows.append((i, f"{prose(30)} {' '.join(words)} {prose(30)}"))
    numbers: dict[str, int] = {}
    number = lambda text: np.array([numbers.setdefault(w, len(numbers)) for w in text.split()])
    expected = {(i, k) for i, text in rows for k, item in enumerate(items)
                if 2 * align(number(item), number(text))[1] >= len(item.split())}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(rows), benchmark).collect()}
    assert {(i, i - 100) for i in range(100, 140)} <= expected
    assert found == expected


def test_finds_license_notices(spark, documents, prose):
    rows = [(1, prose(30) + "\nReleased under the MIT License."), (2, prose(80)), (3, None),
            (4, "licensed under the apache license, version 2.0. " + prose(5))]
    found = find_licenses(documents(rows), notices(spark)).collect()
    assert sorted((r.doc_id, r.license, r.start, r.end) for r in found) == [
        (1, "MIT", 30, 35), (4, "Apache-2.0", 0, 7)]


def test_finds_full_texts_and_tells_versions_apart(documents, prose):
    names = [path.stem for path in sorted(TEXTS.glob("*.txt"))]
    rows = [(i, prose(20) + "\n" + (TEXTS / f"{name}.txt").read_text("utf-8")) for i, name in enumerate(names)]
    rows += [(100 + i, "This program is free software; " + text) for i, text in enumerate(HEADERS.values())]
    rows += [(200, prose(300)), (201, "Released under the MIT License.")]
    found = {(r.doc_id, r.license) for r in find_all_licenses(documents(rows)).collect()}
    assert found >= {*enumerate(names), (201, "MIT")}
    assert {f for f in found if f[0] >= 100} == {(201, "MIT"), *((100 + i, n) for i, n in enumerate(HEADERS))}
    assert {n for i, n in found if i == names.index("BSD-2-Clause")} == {"BSD-2-Clause"}
