"""Find benchmark items that leaked into training documents.

The n-grams of an item are its seeds, but for phrases that it has in common with many other items.
Wherever a document holds a rare one, or two others close together, item and passage are compared by
Smith-Waterman alignment, which also scores edited copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.llm.passages import (
    References, Seeds, find_passages, piece_ngrams, seed_hits, sorted_seeds)
from rosterforge.llm.words import small_batches, words_of

#: An n-gram held by this many times as many items as an item's median n-gram is no seed of the item.
COMMON = 4


def _count(hashes: np.ndarray, n: int):
    """How many documents of a batch hold each hash, by its place in ``hashes``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(hashes), np.int64)
        for batch in small_batches(batches, "text"):
            words = words_of(batch.column("text"))
            _, at, low, _ = seed_hits(words, hashes, n)
            pairs = np.unique(words.text_of_word()[at] * len(hashes) + low)
            total += np.bincount(pairs % max(len(hashes), 1), minlength=len(hashes))
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit, pa.int64()), pa.array(total[hit])],
                                         ["gram", "documents"])
    return run


def _own_places(held: np.ndarray) -> np.ndarray:
    """Places of a piece's n-grams, given how many pieces hold each, without those that far more
    pieces hold than its median one. At least half of the places stay."""
    return np.flatnonzero(held <= COMMON * np.median(held)) if len(held) else np.zeros(0, np.int64)


def rare_seeds(n: int):
    """Chooses the n-grams of each piece that aren't common among the pieces. The half that fewer
    documents hold is strong: the ranks stay useful where a leak in many documents makes all of an
    item's n-grams frequent."""
    def choose(docs: DataFrame, block: References) -> Seeds:
        grams = [piece_ngrams(words, n) for words in block.words]
        every, held = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, grams)]),
                                return_counts=True)
        places = [_own_places(held[np.searchsorted(every, g)]) for g in grams]
        grams = [g[own] for g, own in zip(grams, places)]
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]))
        frequency = np.zeros(len(known), np.int64)
        for row in docs.mapInArrow(_count(known, n), "gram long, documents long") \
                .groupBy("gram").agg(F.sum("documents").alias("documents")).toLocalIterator():
            frequency[row["gram"]] = row["documents"]
        ranks = [np.argsort(np.argsort(frequency[np.searchsorted(known, g)], kind="stable"))
                 for g in grams]
        return sorted_seeds(grams, places,
                            [2 * rank <= len(rank) for rank in ranks])
    return choose


def find_leaks(docs: DataFrame, benchmark: DataFrame, n: int = 4, least: float = 0.5) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that copy an item of ``benchmark`` (``item_id``,
    ``text``), edited or not, so that at least the share ``least`` of its words align.

    Items of over 400 words are compared in equal pieces, and a copy of one piece is a leak.
    Items of fewer than ``n`` words are never found. NULL texts hold and match nothing. Repeated
    rows are reported once each.
    """
    return find_passages(docs, benchmark, "item_id", n, least, rare_seeds(n)) \
        .withColumn("item_id", F.col("reference").cast("long")).drop("reference")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without a leak. Rows with a NULL ``doc_id`` stay."""
    leaks = find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
