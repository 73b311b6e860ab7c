"""Group near-duplicate documents with Order MinHash.

A document is the set of its runs of five words, the k-th occurrence of a run labelled k. Each of
several sketches keeps the few runs with the smallest hashes, in text order, so that texts with the
same runs in another order differ. Texts that share a sketch are candidates, and a banded alignment
of their runs gives their similarity: aligned runs over all different runs of the two.

Exact copies are first reduced to one text each. In a small group of texts with the same sketch all
pairs are compared. In a large one each text is compared with three members, which links most groups
of true copies. Where a large group still holds several classes, as texts built on one template do,
all pairs of different classes are compared, block by block: a matrix product counts the runs that two
texts share, and those that share enough are aligned. So every pair with a common sketch is judged or
in one class already. Classes are connected components, so no group is held in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.llm.words import Words, mix, ngrams, small_batches, words_of
from rosterforge.operators.components import connected_components
from rosterforge.session import job_folder, stored

SHINGLE = 5
#: Groups of up to this many texts are compared pair by pair.
SMALL = 64
#: Texts of a larger group that are compared at once with as many others, about.
BLOCK = 512
#: Runs that are looked up at once in the texts of two blocks.
WIDTH = 4096
SIGNATURE = "doc_id long, digest binary, sketches array<long>, words binary"
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


def _occurrences(values: np.ndarray) -> np.ndarray:
    """For each value how often it occurred before."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    out = np.empty(len(values), np.uint64)
    out[order] = np.arange(len(values)) - np.repeat(starts, np.diff([*starts, len(values)]))
    return out


def _sketches(runs: np.ndarray, sketches: int, kept: int) -> list[int]:
    """Order MinHash sketches of one text's runs."""
    runs = mix(runs + _occurrences(runs) * _FACTORS[-1])
    kept = min(kept, len(runs))
    out = []
    step = max(1, (1 << 20) // len(runs))
    for at in range(0, sketches, step):
        order = runs * _FACTORS[at:min(at + step, sketches), None]
        places = np.sort(np.argpartition(order, kept - 1, axis=1)[:, :kept], axis=1)
        total = (runs[places] * _FACTORS[100:100 + kept]).sum(axis=1, dtype=np.uint64)
        out.extend(mix(total + np.arange(at, at + len(places), dtype=np.uint64)).view(np.int64).tolist())
    return out


def _signatures(sketches: int, kept: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = words_of(batch.column("text"))
            runs, whole = ngrams(words, SHINGLE)
            short = words.hash.astype(np.uint16)
            ends = list(zip(words.first[:-1], words.first[1:]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("digest"),
                pa.array([_sketches(runs[a:b][whole[a:b]], sketches, kept) if b - a >= SHINGLE else []
                          for a, b in ends], pa.list_(pa.int64())),
                pa.array([short[a:b].tobytes() for a, b in ends], pa.binary())],
                ["doc_id", "digest", "sketches", "words"])
    return run


def _runs(words: np.ndarray) -> np.ndarray:
    """Hashes of the labelled runs of one text, given its short word hashes."""
    ends = np.array([0, len(words)])
    own = ngrams(Words(words, ends, ends, ends, mix(words.astype(np.uint64) + _FACTORS[0]), ends),
                 SHINGLE)[0][:len(words) - SHINGLE + 1]
    return mix(own + _occurrences(own))


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Aligned runs over different runs of two word sequences, or 0 where that is below ``least``.

    Only runs in a band are aligned: two that lie further apart than the texts may differ cannot
    both belong to an alignment that reaches ``least``.
    """
    return _aligned_share(_runs(a), _runs(b), least)


def _aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """``similarity`` of two texts, given their labelled runs."""
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    size = len(a) + len(b)
    near = np.abs(left - right) <= size * (1 - least) / (1 + least) + 1
    right = right[near][np.argsort(left[near])]
    aligned = len(right)
    if aligned < least * (size - aligned):
        return 0.0
    if np.any(np.diff(right) < 0):
        # The longest increasing chain; tails[k] is the smallest end of a chain of k + 1 runs.
        tails: list[int] = []
        for place in right.tolist():
            at = int(np.searchsorted(tails, place)) if tails and place < tails[-1] else len(tails)
            tails[at:at + 1] = [place]
        aligned = len(tails)
    share = aligned / (size - aligned)
    return share if share >= least else 0.0


def _verified(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("words"), batch.column("other_words"))
            good = pa.array([similarity(np.frombuffer(a.as_buffer(), np.uint16),
                                        np.frombuffer(b.as_buffer(), np.uint16), least) > 0
                             for a, b in pairs], pa.bool_())
            yield batch.select(["u_class", "v_class"]).filter(good).rename_columns(["u", "v"])
    return run


def _shared(runs: list[np.ndarray], left: int, right: int) -> np.ndarray:
    """How many runs each of the first ``left`` texts shares with each of the last ``right`` ones."""
    _, column, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(len(runs)), [len(own) for own in runs])
    common = times[column] > 1
    text, column = text[common], (np.cumsum(times > 1) - 1)[column[common]]
    order = np.argsort(column)
    text, column = text[order], column[order]
    shared = np.zeros((left, right), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, WIDTH):
        a, b = np.searchsorted(column, [at, at + WIDTH])
        holds = np.zeros((len(runs), WIDTH), np.float32)
        holds[text[a:b], column[a:b] - at] = 1
        shared += holds[:left] @ holds[-right:].T
    return shared


def _links(least: float):
    """Links between the classes of two blocks of texts, or within one block."""
    def run(blocks: pa.Table) -> pa.Table:
        texts = [t.values for t in blocks.column("texts")]
        classes = [t.field("component").to_numpy() for t in texts]
        runs = [_runs(np.frombuffer(w.as_buffer(), np.uint16)) for t in texts for w in t.field("words")]
        left, right = classes[0], classes[-1]
        sizes = np.array([len(own) for own in runs])
        first = len(runs) - len(right)
        # No more runs can be aligned than are shared.
        enough = (sizes[:len(left), None] + sizes[first:]) * (least / (1 + least)) - 0.01
        close = (_shared(runs, len(left), len(right)) >= enough) & (left[:, None] != right)
        joined = {c: c for c in np.concatenate(classes).tolist()}

        def top(c: int) -> int:
            while joined[c] != c:
                joined[c] = c = joined[joined[c]]
            return c

        found = []
        for i, j in np.argwhere(close).tolist():
            u, v = int(left[i]), int(right[j])
            if top(u) != top(v) and _aligned_share(runs[i], runs[first + j], least):
                joined[top(u)] = top(v)
                found.append((u, v))
        return pa.table({"u": pa.array([u for u, _ in found], pa.int64()),
                         "v": pa.array([v for _, v in found], pa.int64())})
    return run


def _candidates(groups: DataFrame) -> DataFrame:
    """Pairs ``u`` > ``v`` to compare, with the class of each: all of small groups, up to three for each
    text of large ones. Texts of one class aren't compared."""
    text = F.struct("doc_id", "component")
    texts = groups.select("part", "members", text.alias("u"))
    small = texts.where(F.col("members") <= SMALL).drop("members")
    every = small.join(small.withColumnRenamed("u", "v"), "part").where("u.doc_id > v.doc_id").select("u", "v")
    large = groups.where(F.col("members") > SMALL)
    leaders = large.groupBy("part").agg(
        F.min(text).alias("least"), F.max(text).alias("most"),
        F.min_by(text, F.xxhash64("doc_id", "part")).alias("drawn"))
    few = large.select("part", text.alias("own")).join(leaders, "part") \
        .select("own", F.explode(F.array("least", "most", "drawn")).alias("leader")) \
        .select(F.greatest("own", "leader").alias("u"), F.least("own", "leader").alias("v"))
    return every.unionByName(few).where("u.component != v.component") \
        .select(F.col("u.doc_id").alias("u"), F.col("v.doc_id").alias("v"),
                F.col("u.component").alias("u_class"), F.col("v.component").alias("v_class")).distinct()


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``node``, ``component``) after joining those that ``links`` connect."""
    found = stored(connected_components(links), "near-duplicates")
    moved = found.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return classes.join(moved, "component", "left") \
        .select("node", F.coalesce("joined", "component").alias("component")) \
        .unionByName(found.join(classes, "node", "left_anti"))


def _blocks(large: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of blocks of texts that together hold every pair of different classes in each ``part`` of
    ``large`` (``doc_id``, ``component``, ``part``); one row for each block of a pair.

    The largest class of a part has blocks of its own, which aren't paired with each other.
    """
    sizes = large.groupBy("part", "component").agg(F.count("*").alias("size")) \
        .groupBy("part").agg(F.sum("size").alias("members"), F.max(F.struct("size", "component")).alias("main")) \
        .where("members > main.size") \
        .select("part", F.col("main.component").alias("main"),
                F.ceil(F.col("main.size") / BLOCK).alias("main_blocks"),
                F.ceil((F.col("members") - F.col("main.size")) / BLOCK).alias("blocks"))
    place, in_main = F.xxhash64("doc_id"), F.col("component") == F.col("main")
    return large.join(sizes, "part").select(
        "doc_id", "component", "part",
        F.when(in_main, F.col("blocks") + F.pmod(place, "main_blocks")).otherwise(F.pmod(place, "blocks")).alias("block"),
        F.when(in_main, F.col("blocks")).otherwise(F.col("blocks") + F.col("main_blocks")).alias("partners")) \
        .join(texts, "doc_id").groupBy("part", "block", "partners") \
        .agg(F.collect_list(F.struct("component", "words")).alias("texts")) \
        .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("partners") - 1))) \
        .select("part", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "texts")


def _classes(groups: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Connected components of the similar texts among those that share a ``part`` of ``groups``
    (``doc_id``, ``component``, ``part``)."""
    several = groups.groupBy("part").agg(F.count("*").alias("members")).where("members > 1")
    groups = stored(groups.join(several, "part"), "near-duplicates")
    links = _candidates(groups).join(texts.withColumnRenamed("doc_id", "u"), "u") \
        .join(texts.select(F.col("doc_id").alias("v"), F.col("words").alias("other_words")), "v") \
        .select("u_class", "v_class", "words", "other_words").mapInArrow(_verified(least), "u long, v long")
    classes = stored(connected_components(stored(links, "near-duplicates")), "near-duplicates")

    # Large groups with the same smallest text are mostly one family.
    large = groups.where(F.col("members") > SMALL).select("part", "doc_id")
    large = large.join(large.groupBy("part").agg(F.min("doc_id").alias("family")), "part") \
        .select("doc_id", F.col("family").alias("part")).distinct() \
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    links = stored(_blocks(stored(large, "near-duplicates"), texts).groupBy("part", "low", "high")
                   .applyInArrow(_links(least), "u long, v long"), "near-duplicates")
    return classes if links.isEmpty() else _joined(classes, links)


def near_duplicates(docs: DataFrame, least: float = 0.8, sketches: int = 24, kept: int = 4
                    ) -> DataFrame:
    """``doc_id`` and ``class_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``class_id`` is the smallest id of the texts linked, directly or through others, by a similarity
    of at least ``least``. Texts of fewer than five words link only to exact copies. NULL texts and
    texts without words are classes of their own. Rows with a NULL id keep a NULL class.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "near-duplicates")
    docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2("text", 256)).alias("digest"), "text") \
        .mapInArrow(_signatures(sketches, kept), SIGNATURE).write.parquet(folder)
    signed = spark.read.parquet(folder)
    full = signed.where("doc_id is not null and length(words) > 0")
    copies = full.groupBy("digest").agg(F.min("doc_id").alias("first_id"))

    texts = full.select("doc_id", "words").dropDuplicates(["doc_id"])
    groups = full.join(copies.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi") \
        .select("doc_id", F.col("doc_id").alias("component"), F.explode("sketches").alias("part"))
    classes = _classes(groups, texts, least)

    return signed.select("doc_id", F.when(F.length("words") > 0, F.col("digest")).alias("digest")) \
        .join(copies, "digest", "left") \
        .join(classes.withColumnRenamed("node", "first_id"), "first_id", "left") \
        .select("doc_id", F.coalesce("component", "first_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that give their class its id. Rows with a NULL id stay."""
    others = near_duplicates(docs, **options).where("class_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
