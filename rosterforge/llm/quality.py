"""Quality rules for documents: fixed counts and a likelihood ratio of hashed word n-grams.

Two multinomials are counted, one on all documents and one on those trusted to be good. Their events
are the n-grams that many trusted documents hold; each word counts as the longest one that starts
there, or as unknown. A document's score is the mean log ratio of its events' shares in the two.
Text like the trusted documents scores near or above zero and odd text far below. Everything is
built from DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Separators of words, and the characters that count as symbols.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _once(value: Column) -> Column:
    """``value``, but never copied into later expressions. Spark would otherwise move a filter on
    the result below the arrays and build them anew for every word."""
    return F.when(F.monotonically_increasing_id() >= 0, value)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


@dataclass(frozen=True)
class Ratios:
    """A fitted model. An n-gram's hash gives its slot, where ``marks`` holds the upper half of the
    hash of the n-gram known there and ``ratios`` its log ratio. The last ratio is that of unknown
    words."""

    order: int
    marks: list[int]
    ratios: list[float]


def _literal(values: list, kind: str) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _join_next(runs: str):
    return lambda h, i: F.xxhash64(h, F.get(runs, i + 1))


def _with_runs(texts: DataFrame, longest: int) -> DataFrame:
    """``texts`` with ``runs1``, ``runs2`` and so on: hashes of the runs of so many ``words``, indexed
    by first word. A longer run's hash is made of those of the two shorter ones in it."""
    texts = texts.withColumn("runs1", _once(F.transform("words", lambda w: F.xxhash64(w))))
    for length in range(2, longest + 1):
        shorter = f"runs{length - 1}"
        joined = F.transform(shorter, _join_next(shorter))
        texts = texts.withColumn(f"runs{length}", _once(
            F.slice(joined, F.lit(1), F.greatest(F.size(shorter) - 1, F.lit(0)))))
    return texts


def _with_events(texts: DataFrame, order: int, marks: list[int]) -> DataFrame:
    """``texts``, which have their runs, with ``events``: for each word the slot of the longest known
    n-gram that starts there, or the number of slots, a power of two."""
    slots, known_marks = len(marks), _literal(marks, "int")
    slot = lambda h: h.bitwiseAND(F.lit(slots - 1)).cast("int")
    known_here = lambda h: F.get(known_marks, slot(h)) == F.shiftright(h, 32).cast("int")
    known = lambda h: F.when(known_here(h), slot(h))
    # The first word of a known n-gram is in at least as many documents, so it is known as well.
    longest = lambda h, i: F.when(known_here(h), F.coalesce(
        *[known(F.get(f"runs{length}", i)) for length in range(order, 1, -1)], slot(h))).otherwise(F.lit(slots))
    return texts.withColumn("events", _once(F.transform("runs1", longest)))


def fit_ratios(docs: DataFrame, trusted: DataFrame, stratum: str | None = None, order: int = 2,
               most_trusted: int = 5000, most_ngrams: int = 1 << 14, least_documents: int = 5,
               prior: float = 4.0) -> Ratios:
    """Count the n-grams of all ``docs`` and of those whose ``doc_id`` is in ``trusted``.

    At most ``most_trusted`` trusted documents are used, drawn by a hash of their ids, so their ids
    fit on every executor. Known n-grams are the up to ``most_ngrams`` that most of these hold, and
    ``least_documents`` at least. What they are doesn't depend on the corpus, so its growth makes
    their counts surer and leaves the ratios as they are. Trusted documents may be of other kinds than
    the corpus: with the column ``stratum``, such as a language, each kind weighs as much as it
    does in the corpus. Counts are raised by ``prior`` so that rare n-grams say little.
    """
    ids = F.broadcast(trusted.select("doc_id").distinct()
                      .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted))
    with_runs = lambda df: _with_runs(df.withColumn("words", _once(_words(F.col("text")))), order)
    texts = docs.select("doc_id", (F.col(stratum) if stratum else F.lit(0)).alias("stratum"), "text")
    held = F.array_distinct(F.concat(*[f"runs{length}" for length in range(1, order + 1)]))
    common = with_runs(texts.join(ids, "doc_id", "left_semi")).select(F.explode(held).alias("ngram")) \
        .groupBy("ngram").count().where(F.col("count") >= least_documents) \
        .orderBy(F.desc("count"), "ngram").limit(most_ngrams).collect()
    slots = 8 * most_ngrams
    marks = [0] * slots
    for row in reversed(common):
        marks[row["ngram"] % slots] = row["ngram"] >> 32

    counts = _with_events(with_runs(texts.join(ids.withColumn("good", F.lit(1)), "doc_id", "left")), order, marks) \
        .select("stratum", "good", F.explode("events").alias("event")) \
        .groupBy("stratum", "event").agg(F.count("*").alias("all"), F.count("good").alias("good"))
    per_stratum = Window.partitionBy("stratum")
    weight = F.sum("all").over(per_stratum) / F.sum("good").over(per_stratum)
    weighed = counts.withColumn("weighed", F.when(F.col("good") > 0, F.col("good") * weight).otherwise(0.0)) \
        .groupBy("event").agg(*[F.sum(c).alias(c) for c in ("all", "good", "weighed")]).collect()
    rate = sum(r["good"] for r in weighed) / max(sum(r["all"] for r in weighed), 1)
    ratios = [0.0] * (slots + 1)
    for r in weighed:
        ratios[r["event"]] = round(math.log((r["weighed"] * rate + prior) / (r["all"] * rate + prior)), 6)
    return Ratios(order, marks, ratios)


def _with_repeats(texts: DataFrame) -> DataFrame:
    """``texts`` with ``repeats``: in order, where the runs of three words start that a text holds at
    least twice; NULL if there are none.

    Hashes are sorted with their places in the lower bits, as many as the text needs. Of runs that
    become neighbours the whole hashes are compared.
    """
    bits = F.length(F.bin(F.size("runs3")))
    packed = lambda h, i: F.call_function("shiftleft", h, F.col("bits")).bitwiseOR(i.cast("long"))
    place = lambda x: x.bitwiseAND(F.col("mask")).cast("int")
    same = lambda a, b: F.coalesce((a.bitwiseXOR(b).between(F.lit(0), F.col("mask")))
                                   & (F.get("runs3", place(a)) == F.get("runs3", place(b))), F.lit(False))
    return texts.withColumn("bits", bits) \
        .withColumn("mask", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1) \
        .withColumn("sorted", _once(F.when(F.size(F.array_distinct("runs3")) < F.size("runs3"),
                                           F.sort_array(F.transform("runs3", packed))))) \
        .withColumn("repeats", _once(F.sort_array(F.transform(F.filter(
            "sorted", lambda x, i: same(x, F.get("sorted", i + 1)) | same(x, F.get("sorted", i - 1))), place))))


VERDICT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept")


def judge(docs: DataFrame, model: Ratios, least_score: float = -0.08, least_words: int = 50,
          most_repeated: float = 0.5) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its counts, ``base_failed``, ``score`` and
    ``kept``.

    A document (``text``) fails the base rules if it has fewer than ``least_words`` words or if more
    than ``most_repeated`` of them lie in repeated runs of three. Others are kept if their score is
    at least ``least_score``. A NULL text has no words and fails. Every row is judged on its own and
    in place, so repeated rows get equal results.
    """
    weights = _literal(model.ratios, "double")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    total = F.aggregate("events", F.lit(0.0), lambda a, x: a + F.get(weights, x))
    texts = docs.select(F.expr("struct(*)").alias("row"), text.alias("text"), _once(_words(text)).alias("words"))
    counted = _with_events(_with_runs(texts, max(model.order, 3)), model.order, model.marks) \
        .select("row", F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
                lines.alias("lines"), (total / F.greatest(F.size("words"), F.lit(1))).alias("score"), "runs3")
    covered = F.aggregate("repeats", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                          lambda a, x: F.struct((a["n"] + F.least(F.lit(3), x - a["last"])).alias("n"),
                                                x.alias("last")), lambda a: a["n"])
    judged = _with_repeats(counted).select(
        "row", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "score")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return judged.select("*", failed.alias("base_failed"),
                         (~failed & (F.col("score") >= least_score)).alias("kept"))


def score_documents(docs: DataFrame, model: Ratios, **rules) -> DataFrame:
    """``doc_id`` of every row with its counts and verdict, as ``judge`` gives them."""
    return judge(docs.select("doc_id", "text"), model, **rules).select("row.doc_id", *VERDICT)


def keep_good(docs: DataFrame, model: Ratios, **rules) -> DataFrame:
    """The rows of ``docs`` that are kept, as they are."""
    return judge(docs, model, **rules).where("kept").select("row.*")
