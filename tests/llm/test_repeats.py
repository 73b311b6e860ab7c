"""Repeated passages against a direct search over all windows."""

from __future__ import annotations

import random
import re

from rosterforge.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    first = {}
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in texts:
        drop = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                drop.update(range(k, k + window))
        out.append((i, len(words), len(drop),
                    " ".join(w for k, w in enumerate(words) if k not in drop)))
    return sorted(out)


def answer(docs, **options):
    return sorted(tuple(r) for r in remove_repeats(docs, **options)
                  .select("doc_id", "n_words", "n_removed", "kept").collect())


def test_matches_direct_search_in_one_and_many_parts(documents, prose):
    rng = random.Random(3)
    shared = [prose(n) for n in (12, 13, 14, 25, 60)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "é " * 40), (4, "é " * 20), (5, "one")]
    for i in range(6, 120):
        pieces = [prose(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            pieces += [rng.choice(shared), prose(rng.randint(0, 9))]
        rows.append((i * 7919 % 1009 + 10, rng.choice([" ", "\n", "  \t"]).join(pieces)))
    rows += [(5000, rows[30][1]), (5001, rows[30][1]), (5002, prose(20000) + " " + shared[2])]
    want = expected(rows, 13)
    assert sum(r[2] for r in want) > 1000
    assert answer(documents(rows)) == want
    assert answer(documents(rows), part_bytes=4000) == want
    assert answer(documents(rows), window=6, part_bytes=4000) == expected(rows, 6)


def test_spans_are_maximal_repeats(documents, prose):
    passage = prose(30)
    rows = [(1, prose(5) + " " + passage), (2, "x y " + passage + " z " + passage)]
    spans = {r.doc_id: [tuple(s) for s in r.removed] for r in remove_repeats(documents(rows)).collect()}
    assert spans == {1: [], 2: [(2, 32), (33, 63)]}


def test_repeated_ids_null_ids_and_empty_table(documents, prose):
    passage = prose(20)
    rows = [(1, passage), (1, passage), (None, passage)]
    got = [(r.doc_id, r.n_removed) for r in remove_repeats(documents(rows)).collect()]
    assert sorted(got, key=str) == [(1, 0), (1, 0), (None, 20)]
    assert remove_repeats(documents([])).count() == 0
