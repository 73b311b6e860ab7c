"""Near-duplicate classes against all pairs compared by exact five-word shingles."""

from __future__ import annotations

import random
from collections import Counter

from rosterforge.llm.near_duplicates import keep_one_of_each, near_duplicates


def shingles(text):
    words = text.split()
    seen = Counter()
    out = set()
    for i in range(len(words) - 4):
        run = tuple(words[i:i + 5])
        out.add((run, seen[run]))
        seen[run] += 1
    return out


def expected(rows):
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    sets = [(i, t, shingles(t or "")) for i, t in rows]
    for k, (i, text, a) in enumerate(sets):
        for j, other, b in sets[:k]:
            alike = a and len(a & b) >= 0.8 * len(a | b) or text == other and (text or "").strip()
            if alike and root(i) != root(j):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i, _ in rows}


def test_classes_match_all_pairs(documents, prose):
    rng = random.Random(2)
    rows = [(i, prose(rng.randint(1, 200))) for i in range(10, 60)]
    for i in range(60, 160):
        words = rng.choice(rows)[1].split()
        for _ in range(rng.randint(0, 1 + len(words) // 60)):
            words[rng.randrange(len(words))] = "new"
        rows.append((i, " ".join(words)))
    rows += [(1, None), (2, None), (3, ""), (4, " "), (5, "a b"), (6, "a b"), (7, "a b  "),
             (8, "x " * 500), (9, "x " * 505), (200, "x " * 800)]
    rng.shuffle(rows)
    assert {r.doc_id: r.class_id for r in near_duplicates(documents(rows)).collect()} == expected(rows)


def test_a_repeated_line_keeps_the_class(documents, prose):
    rows = []
    for i in range(0, 20, 2):
        lines = [prose(10) for _ in range(12)]
        rows += [(i, "\n".join(lines)), (i + 1, "\n".join([*lines[:5], lines[4], *lines[5:]]))]
    assert {r.doc_id: r.class_id for r in near_duplicates(documents(rows)).collect()} == expected(rows) \
        == {i: i - i % 2 for i in range(20)}


def test_close_pairs_within_a_template_are_found(documents, prose):
    template = prose(320).split()
    rows = []
    for i in range(0, 400, 2):
        own = prose(46).split()
        rows += [(i, " ".join(template + own)),
                 (i + 1, " ".join(template + own[:22] + prose(24).split()))]
    template_only = len(template) / (len(template) + 2 * 46)
    assert template_only < 0.8
    found = {r.doc_id: r.class_id for r in near_duplicates(documents(rows)).collect()}
    assert found == expected(rows) == {i: i - i % 2 for i in range(400)}


def test_texts_that_share_only_a_template_are_found_in_a_large_group(documents, prose):
    template = prose(320)
    rows = [(i, f"{template} {prose(10 if i in (70, 71) else 90)}") for i in range(500)]
    found = {r.doc_id: r.class_id for r in near_duplicates(documents(rows)).collect()}
    assert found == expected(rows) == {i: 70 if i == 71 else i for i in range(500)}


def test_one_of_each_group_stays(documents, prose):
    text = prose(100)
    rows = [(3, text), (1, text + " end"), (2, prose(50)), (None, text), (4, None)]
    kept = keep_one_of_each(documents(rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in kept.collect()} == {1, 2, None, 4}
    assert keep_one_of_each(documents([])).count() == 0
