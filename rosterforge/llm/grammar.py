"""Store token ids as Re-Pair grammars that can be read from any place.

Documents are written in ascending order of id. A shard holds whole documents, one symbol stream
and the rules of its grammar: symbol ``FIRST_RULE + k`` stands for the k-th pair of symbols. Each
rule's expanded length is stored with it, so that a reader finds a token without decoding what
comes before.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterforge.llm.tokens import crc32, encode_all

#: Symbols below are token ids.
FIRST_RULE = 1 << 20
SLOT_BITS = 18
SHARD = ("part int, shard int, doc_ids array<long>, lengths array<long>, n_tokens long, "
         "left array<int>, right array<int>, sizes array<int>, symbols array<int>")


def _slots(pairs: np.ndarray, turn: int) -> np.ndarray:
    """Hash-table slots of pairs; every turn hashes otherwise."""
    factor = np.uint64(0x9E3779B97F4A7C15 + 0x3C6EF372FE94F82A * turn & 2**64 - 1)
    return (pairs.view(np.uint64) * factor >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def compress(ids: np.ndarray, rounds: int = 12, least: int = 8
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the remaining symbols, the rules (pairs of symbols) and their expanded lengths.

    A round replaces every pair that occurs at least ``least`` times. Where two overlap, the more
    frequent one wins. Rounds end early when one removes less than a hundredth of the symbols.
    Frequent pairs are looked up in a hash table; where two fall on one slot, the rarer one waits
    for the next round, which hashes otherwise.
    """
    symbols = ids.astype(np.int64)
    rules, sizes = [np.zeros((0, 2), np.int64)], np.zeros(0, np.int64)
    for turn in range(rounds):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1] << 32 | symbols[1:]
        ranked = np.sort(pairs)
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        counts = np.diff(first, append=len(ranked))
        frequent = np.flatnonzero(counts >= least)
        slot = _slots(ranked[first[frequent]], turn)
        # The slot breaks ties, else only the first pair of a repeated phrase would win.
        order = np.argsort(counts[frequent] << SLOT_BITS | slot, kind="stable")
        distinct, slot = ranked[first[frequent[order]]], slot[order]
        # Ranks by frequency; 0 stands for pairs that stay.
        held, ranks = np.zeros(1 << SLOT_BITS, np.int64), np.zeros(1 << SLOT_BITS, np.int32)
        held[slot], ranks[slot] = distinct, np.arange(1, len(slot) + 1)
        slot = _slots(pairs, turn)
        rank = np.append(ranks[slot] * (held[slot] == pairs), 0)
        wins = (rank[:-1] > 0) & (rank[:-1] >= rank[1:])
        wins[1:] &= rank[1:-1] > rank[:-2]
        # In a run of one symbol every second pair is taken.
        later = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
        place = np.arange(len(later))
        start = np.maximum.accumulate(np.where(np.diff(later, prepend=-1) != 1, place, 0))
        second = later[(place - start) % 2 == 1]
        wins[second] = (rank[second] > 0) & (rank[second] >= rank[second + 1])
        at = np.flatnonzero(wins)
        which = rank[at] - 1
        used = np.bincount(which, minlength=len(distinct)) > 2
        kept = used[which]
        at, which = at[kept], which[kept]
        if len(at) * 100 < len(symbols):
            break
        number = FIRST_RULE + len(sizes) + np.cumsum(used) - 1
        distinct = distinct[used]
        new = np.stack([distinct >> 32, distinct & 0xFFFFFFFF], axis=1)
        length = np.where(new < FIRST_RULE, 1, np.append(sizes, 1)[np.maximum(new - FIRST_RULE, 0)
                                                                   .clip(max=len(sizes))])
        rules.append(new)
        sizes = np.concatenate([sizes, length.sum(axis=1)])
        symbols[at] = number[which]
        symbols = np.delete(symbols, at + 1)
    return symbols, np.concatenate(rules), sizes


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    while (inner := symbols >= FIRST_RULE).any():
        place = np.cumsum(1 + inner) - 1 - inner
        out = np.empty(len(symbols) + inner.sum(), symbols.dtype)
        out[place] = symbols
        pair = rules[symbols[inner] - FIRST_RULE]
        out[place[inner]], out[place[inner] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols.astype(np.uint32)


def read_range(symbols: np.ndarray, rules: np.ndarray, sizes: np.ndarray, start: int, end: int
               ) -> np.ndarray:
    """Tokens ``start`` to ``end`` of a shard; only symbols that overlap them are expanded."""
    width = np.ones(len(symbols), np.int64)
    inner = symbols >= FIRST_RULE
    width[inner] = sizes[symbols[inner] - FIRST_RULE]
    ends = np.cumsum(width)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end) + 1
    skipped = ends[low - 1] if low else 0
    return expand(symbols[low:high], rules)[start - skipped:end - skipped]


def expand_all(symbols: np.ndarray, rules: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``expand`` for a whole shard: every rule is expanded once and then copied."""
    tokens = np.append(expand(np.arange(FIRST_RULE, FIRST_RULE + len(rules)), rules), symbols.astype(np.uint32))
    starts = np.arange(len(tokens) - len(symbols), len(tokens))
    width = np.ones(len(symbols), np.int64)
    inner = np.flatnonzero(symbols >= FIRST_RULE)
    which = symbols[inner] - FIRST_RULE
    width[inner], starts[inner] = sizes[which], (np.cumsum(sizes, dtype=np.int64) - sizes)[which]
    ends = np.cumsum(width)
    return tokens[np.repeat(starts - ends + width, width) + np.arange(width.sum())]


def _shards(tokenizer: str, end_id: int, shard_tokens: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, names, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def shard() -> pa.RecordBatch:
            symbols, rules, sizes = compress(np.concatenate(texts))
            arrays = [pa.array([x], k) for x, k in (
                (part, pa.int32()), (number, pa.int32()), (names, pa.list_(pa.int64())),
                ([len(t) for t in texts], pa.list_(pa.int64())), (size, pa.int64()),
                (rules[:, 0].astype(np.int32), pa.list_(pa.int32())),
                (rules[:, 1].astype(np.int32), pa.list_(pa.int32())),
                (sizes.astype(np.int32), pa.list_(pa.int32())),
                (symbols.astype(np.int32), pa.list_(pa.int32())))]
            return pa.RecordBatch.from_arrays(arrays, ["part", "shard", "doc_ids", "lengths", "n_tokens",
                                                       "left", "right", "sizes", "symbols"])
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_all(tokenizer, batch.column("text"))):
                names.append(doc_id)
                texts.append(np.append(ids, np.uint32(end_id)))
                size += len(texts[-1])
                if size >= shard_tokens:
                    yield shard()
                    number, names, texts, size = number + 1, [], [], 0
        if texts:
            yield shard()
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 1,
                 shard_tokens: int = 1 << 20) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to the new folder ``folder``.

    A document is its ids under the tokenizer file (by default ``word_bpe_49k.json`` in
    ``$TOKENIZER_DIR``) and ``end_id``; a NULL text has the end alone. NULL ids come first. A shard
    ends with the document that fills it.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id").mapInArrow(_shards(tokenizer, end_id, shard_tokens), SHARD) \
        .write.option("compression", "zstd").parquet(folder)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            value = lambda name: batch.column(name)[row].values.to_numpy()
            ids = expand_all(value("symbols"), np.stack([value("left"), value("right")], axis=1), value("sizes"))
            ends = np.cumsum(value("lengths"))
            count = len(ends)
            yield pa.RecordBatch.from_arrays([
                batch.column("part")[row:row + 1].take(pa.array([0] * count)),
                batch.column("shard")[row:row + 1].take(pa.array([0] * count)),
                batch.column("doc_ids")[row].values,
                pa.array(ends - value("lengths")), pa.array(value("lengths")),
                pa.array([crc32(x) for x in np.split(ids, ends[:-1])], pa.int64())],
                ["part", "shard", "doc_id", "place", "n_tokens", "ids_crc32"])


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all earlier documents), ``n_tokens`` and ``ids_crc32`` of
    every stored document, from its decoded ids."""
    stored = spark.read.parquet(folder)
    sizes = stored.select("part", "shard", "n_tokens")
    earlier = lambda w: F.coalesce(F.sum("n_tokens").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")) \
        .select("part", earlier(Window.orderBy("part")).alias("part_start"))
    starts = sizes.select("part", "shard", earlier(Window.partitionBy("part").orderBy("shard"))
                          .alias("shard_start")).join(parts, "part")
    documents = stored.mapInArrow(_documents, "part int, shard int, doc_id long, place long, "
                                              "n_tokens long, ids_crc32 long")
    return documents.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("place")).alias("start"),
        "n_tokens", "ids_crc32")
