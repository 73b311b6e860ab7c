"""Quality counts against plain Python, and the likelihood ratio on held-out documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterforge.llm.quality import Ratios, fit_ratios, keep_good, score_documents
from tests.conftest import snapshot

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


@pytest.mark.parametrize("order", [1, 2])
def test_counts_match_plain_python(documents, prose, order):
    texts = [None, "", " ", "a", "a b", "a a a a", "a b c a b c", "\n\na\n a\na\n\t\n", "é# <|> x",
             prose(60), prose(60) + " " + prose(3), " ".join([prose(10)] * 9), "a b\x0bc\x0cd\re",
             (prose(30) + "\n") * 2 + prose(70), prose(30000) + " a a a a", "x " * 5000]
    docs = documents(list(enumerate(texts)))
    ratios = fit_ratios(docs, docs.where("doc_id = 9"), order=order, most_ngrams=64, least_documents=1)
    got = score_documents(docs, ratios).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] + (r.base_failed,) for r in got] == [counts(t) for t in texts]
    assert not any(r.kept for r in got if r.base_failed)


def test_scores_equal_a_plain_computation(spark, documents, prose):
    texts = [prose(40) for _ in range(30)] + ["z z z y " * 20, None]
    docs = documents(list(enumerate(texts)))
    model = fit_ratios(docs, docs.where("doc_id < 20"), least_documents=2)
    words = [WORD.findall(t or "") for t in texts]
    held = Counter(n for w in words[:20] for n in set(w) | set(zip(w, w[1:])))
    known = {n for n, times in held.items() if times >= 2}

    def events(w):
        return [pair if pair in known else pair[0] if pair[0] in known else None for pair in zip(w, w[1:] + [None])]
    every, good = Counter(e for w in words for e in events(w)), Counter(e for w in words[:20] for e in events(w))
    rate = sum(good.values()) / sum(every.values())
    ratio = {e: math.log((good[e] + 4) / (every[e] * rate + 4)) for e in every}
    wanted = [sum(ratio[e] for e in events(w)) / max(len(w), 1) for w in words]
    got = [r.score for r in score_documents(docs, model).orderBy("doc_id").collect()]
    assert got == pytest.approx(wanted, abs=1e-5)


def test_empty_table_and_no_trusted_documents(documents, prose):
    empty = documents([])
    model = fit_ratios(empty, empty)
    assert set(model.ratios) == {0.0} and score_documents(empty, model).count() == 0
    docs = documents([(1, prose(80)), (1, prose(80)), (None, prose(80)), (2, None)])
    assert [r.kept for r in score_documents(docs, fit_ratios(docs, empty)).collect()] == [True] * 3 + [False]


def test_kept_rows_stay_as_they_are(spark, prose):
    good = prose(80)
    rows = [(1, good, "x", 5), (2, "short", "y", 6), (1, good, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, kept int")
    kept = keep_good(docs, Ratios(1, [0], [0.0, 0.0]))
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [rows[0], rows[2]]


@pytest.mark.parametrize("snap", ["sf0.01", "sf0.1"])
def test_tells_good_from_bad_on_held_out_labels(spark, snap):
    docs = spark.read.parquet(snapshot(snap) + "/documents.parquet")
    labels = spark.read.parquet(snapshot(snap) + "/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    model = fit_ratios(docs, labels.where("quality = 1").where(~held_out), "lang")
    judged = score_documents(docs, model).where("not base_failed").join(labels.where(held_out), "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(
        F.avg(F.col("kept").cast("double")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.05
