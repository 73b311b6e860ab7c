"""Draw documents that look like a target collection, by importance resampling.

Features, runs of words, are hashed into buckets. A bucket's gain tells how much more often the
target has it than the corpus. A document weighs the sum of its features' gains, and a random
number made from its id turns the highest weights into a weighted draw without replacement.

Weights are summed on bits: bit i of all bucket counts of a document is one plane, bit j of all
gains another, and the buckets set in both count 2 ** (i + j) each. That needs no rounding.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.llm.words import small_batches
from rosterforge.session import job_folder

#: Bytes of words: digits, letters in lower case, and all of UTF-8 beyond ASCII. Others part words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))
#: Words whose bucket a task keeps. Later new ones are hashed each time.
KEPT_WORDS = 500_000
#: Documents whose bit planes are held at once.
BLOCK = 1024


class _Buckets(dict):
    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.buckets
        if len(self) < KEPT_WORDS:
            self[feature] = bucket
        return bucket


def _features(buckets: int, order: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(buckets)
        for batch in small_batches(batches, "text"):
            sizes, out = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").translate(WORD_BYTES).split()
                found = list(map(known.__getitem__, words))
                for length in range(2, order + 1):
                    runs = zip(*[words[k:] for k in range(length)])
                    found.extend(zlib.crc32(b" ".join(run)) % buckets for run in runs)
                sizes.append(len(words))
                out.append(np.array(found, "<u4").tobytes() if buckets > 1 << 16
                           else np.array(found, "<u2").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(out, pa.binary())], ["doc_id", "n_words", "features"])
    return run


def hashed_features(docs: DataFrame, buckets: int, order: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``features``' buckets, packed, of every row of ``docs``."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _features(buckets, order), "doc_id long, n_words long, features binary")


def _unpacked(batch: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all features of a batch, and how many each document has."""
    width = 4 if buckets > 1 << 16 else 2
    column = batch.column("features")
    return np.frombuffer(b"".join(x.as_buffer() for x in column), f"<u{width}").astype(np.int64), \
        pc.binary_length(column).to_numpy(False).astype(np.int64) // width


def _counts(buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["bucket", "n"])
    return run


def bucket_counts(features: DataFrame, buckets: int) -> list[int]:
    """How many features of a whole table fall into each bucket."""
    out = [0] * buckets
    for bucket, n in features.select("features").mapInArrow(_counts(buckets), "bucket int, n long") \
            .groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def log_gains(target: list[int], corpus: list[int], scale: int = 1000) -> np.ndarray:
    """For each bucket the log of its share in the target over its share in the corpus, times
    ``scale`` and rounded down. Every bucket counts once more than it was seen."""
    t, s, buckets = sum(target) + len(target), sum(corpus) + len(corpus), len(corpus)
    return np.array([math.floor(scale * math.log((target[b] + 1) * s / ((corpus[b] + 1) * t)))
                     for b in range(buckets)], np.int64)


def _planes(key: np.ndarray, size: int) -> np.ndarray:
    """``size`` words with the bits set that ``key``, ascending, names."""
    out = np.zeros(size, np.uint64)
    if len(key):
        word = key >> 6
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        out[word[first]] = np.bitwise_or.reduceat(np.uint64(1) << (key & 63).astype(np.uint64), first)
    return out


def summed_gains(features: np.ndarray, sizes: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """For each document the sum of its features' gains. ``features`` holds the buckets of all
    documents in turn, ``sizes`` how many each has."""
    words = -(-len(gains) // 64)
    low = max(int(np.abs(gains).max()).bit_length(), 1)
    # Two's complement: the highest plane counts as negative.
    signed = [(-(1 << j) if j == low else 1 << j, _planes(np.flatnonzero(gains >> j & 1), words))
              for j in range(low + 1)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    key, times = np.unique(owner * (words * 64) + features, return_counts=True)
    out = np.zeros(len(sizes), np.int64)
    for i in range(int(times.max(initial=0)).bit_length()):
        plane = _planes(key[times >> i & 1 == 1], len(sizes) * words).reshape(len(sizes), words)
        rows = np.flatnonzero(plane.any(axis=1))
        plane = plane[rows]
        for weight, gain in signed:
            out[rows] += (weight << i) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
    return out


def _weights(gains: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                features, sizes = _unpacked(part, len(gains))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_words"), pa.array(sizes),
                     pa.array(summed_gains(features, sizes, gains))],
                    ["doc_id", "n_words", "n_features", "weight"])
    return run


def _noise(seed: int, scale: int) -> Column:
    """A Gumbel-distributed number that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-scale * F.log(-F.log(even)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             buckets: int = 10_000, order: int = 1, seed: int = 2024, scale: int = 1000) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Both tables have a ``text``, ``docs`` a ``doc_id``. Features are runs of 1 to ``order`` words.
    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn: those
    with the highest scores, numbered from 1. Others have a NULL ``rank``. Ties go to the smaller
    id. A NULL text has no words. A row without an id has no score and is not drawn. Repeated rows
    are drawn each on its own, one after the other.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "resampling")
    hashed_features(docs, buckets, order).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), buckets, order)
    gains = log_gains(bucket_counts(wanted, buckets), bucket_counts(features, buckets), scale)

    scored = features.mapInArrow(_weights(gains), "doc_id long, n_words long, n_features long, weight long") \
        .withColumn("score", F.col("weight") + _noise(seed, scale)) \
        .withColumn("eligible", (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    order_by = [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("weight"), F.asc("n_features")]
    # Written once: a second computation could draw other borders between partitions.
    scored.repartitionByRange(*order_by).sortWithinPartitions(*order_by) \
        .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    ranked = spark.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("place", 33))
    parts = ranked.groupBy("part").agg(F.count("*").alias("n"), F.count_if("eligible").alias("able"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
                          F.floor(F.sum("able").over(every) * percent / 100).alias("drawn"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ranked.join(F.broadcast(starts), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
