"""Importance resampling against a plain computation, feature by feature."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rosterforge.llm.resampling import resample, summed_gains

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text, order):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = WORD.findall(text)
    runs = [" ".join(words[i:i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) for run in runs]


def plain(docs, target, percent, least_words, buckets, order):
    held = [(i, *features(text, order)) for i, text in docs]
    s = Counter(f % buckets for _, _, found in held for f in found)
    t = Counter(f % buckets for text in target for f in features(text, order)[1])
    total, wanted = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * wanted)))
    rows = []
    for i, words, found in held:
        weight = sum(gain(f % buckets) for f in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, len(found), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-score, i) for i, words, _, _, score in rows if words >= least_words)
    drawn = {i: k + 1 for k, (_, i) in enumerate(able[:percent * len(able) // 100])}
    return [(i, n, weight, score, drawn.get(i)) for i, _, n, weight, score in rows]


@pytest.mark.parametrize("order, buckets", [(1, 10_000), (2, 100_000), (3, 70)])
def test_equals_a_plain_computation(spark, documents, prose, order, buckets):
    texts = [prose(5 + 3 * k) for k in range(120)]
    texts += [None, "", " \n", "A a ÀB àb", "x1-y2_z3", texts[3], "word " * 40_000, prose(30_000)]
    docs = [(i * 7 % 1000, text) for i, text in enumerate(texts)]
    target = [texts[40], texts[41], None, ""]
    table = spark.createDataFrame([(k, text) for k, text in enumerate(target)], "item_id long, text string")
    got = resample(documents(docs).repartition(6), table, percent=30, buckets=buckets, order=order)
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain(docs, target, 30, 20, buckets, order))


def test_gains_of_any_size_are_summed_exactly():
    rng = np.random.default_rng(1)
    for top in (1, 5, 30_000, 2**33):
        gains = rng.integers(-top, top + 1, 130)
        sizes = np.array([0, 3, 500, 1, 0, 70_000])
        found = rng.integers(0, 130, sizes.sum()) % rng.integers(1, 131)
        wanted = [int(gains[x].sum()) for x in np.split(found, np.cumsum(sizes)[:-1])]
        assert summed_gains(found, sizes, gains).tolist() == wanted


def test_repeated_rows_and_missing_ids(spark, documents, prose):
    text = prose(50)
    docs = documents([(1, text), (1, text), (1, text), (None, text), (2, prose(50)), (3, "a b")])
    got = resample(docs, docs, percent=100).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4]
    assert all(r.rank is None for r in got if r.doc_id in (None, 3))
    empty = documents([])
    assert resample(empty, empty).count() == 0
    assert resample(docs, empty).count() == 6
