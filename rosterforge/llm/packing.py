"""Pack documents into as few token sequences of a fixed length as possible.

Only the number of pieces of each length matters for packing, so the plan is made from that
histogram, whose size the sequence length bounds:

1. Martello and Toth's reduction fixes bins that some best packing surely has: a piece with the
   partner that fills the rest exactly, or with the largest that fits if no two others fit.
2. Best-fit decreasing packs the remainder.

The plan lists bins by pattern. Pieces find their place by their rank among those of equal length,
which is counted in salted groups, so that a very common length does not meet in one task.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.llm.tokens import crc32, encode
from rosterforge.session import job_folder

Pattern = tuple[int, ...]


def reduce_dominated(counts: Counter, capacity: int) -> tuple[Counter, Counter]:
    """Bins (patterns with their number) that some best packing has, and the pieces left."""
    left, fixed = Counter({s: n for s, n in counts.items() if n > 0}), Counter()
    sizes = sorted(left)
    for large in sorted(left, reverse=True):
        while left[large]:
            room = capacity - large
            there = sizes[:bisect_left(sizes, room + 1)]
            while there and not left[there[-1]] - (there[-1] == large):
                there.pop()
            if not there:
                pattern, number = (large,), left[large]
                if 2 * large <= capacity:
                    number = 1
            else:
                partner = there[-1]
                smallest = [s for s in there if left[s] - (s == large)][:2]
                pair = 2 * smallest[0] if left[smallest[0]] - (smallest[0] == large) > 1 \
                    else sum(smallest) if len(smallest) > 1 else capacity + 1
                if partner != room and pair <= room:
                    break
                pattern = (large, partner)
                number = left[large] // 2 if partner == large else min(left[large], left[partner])
                if partner != room:
                    number = 1  # what fits beside it can change with every bin
            fixed[pattern] += number
            for size in pattern:
                left[size] -= number
    return fixed, +left


def best_fit(counts: Counter, capacity: int) -> Counter:
    """Best-fit decreasing on a histogram: equal bins are filled together."""
    rooms: dict[int, Counter] = defaultdict(Counter)
    free: list[int] = []

    def put(pattern: Pattern, number: int) -> None:
        room = capacity - sum(pattern)
        if not rooms[room]:
            insort(free, room)
        rooms[room][pattern] += number

    for size in sorted(counts, reverse=True):
        waiting = counts[size]
        while waiting:
            at = bisect_left(free, size)
            if at == len(free):
                each = min(capacity // size, waiting)
                put((size,) * each, waiting // each)
                waiting %= each
                continue
            room = free[at]
            pattern, number = rooms[room].popitem()
            if not rooms[room]:
                free.pop(at)
            each = min(room // size, waiting)
            used = min(number, waiting // each)
            if number > used:
                put(pattern, number - used)
            put(pattern + (size,) * each, used)
            waiting -= used * each
    return sum((Counter(bins) for bins in rooms.values()), Counter())


def plan_bins(counts: Counter, capacity: int) -> Counter:
    """Patterns of piece lengths with the number of sequences that follow each."""
    fixed, left = reduce_dominated(counts, capacity)
    return fixed + best_fit(left, capacity)


def _slots(plan: Counter) -> dict[int, np.ndarray]:
    """For each length its ranges of ranks: first rank, first sequence, pieces of that length in a
    sequence, and the first one's offset."""
    out, taken, sequence = defaultdict(list), Counter(), 0
    for pattern, number in plan.items():
        offset = 0
        for size, each in Counter(pattern).items():
            out[size].append((taken[size], sequence, each, offset))
            taken[size] += each * number
            offset += each * size
        sequence += number
    return {size: np.array(rows, np.int64) for size, rows in out.items()}


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(tokenizer, text.as_py()), np.uint32(end_id))
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, crc32(ids[a:b]))
                         for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _placed(slots: dict[int, np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for size in np.unique(length):
                own = np.flatnonzero(length == size)
                ranges = slots[int(size)]
                first, base, each, start = ranges[
                    np.searchsorted(ranges[:, 0], rank[own], side="right") - 1].T
                sequence[own] = base + (rank[own] - first) // each
                offset[own] = start + (rank[own] - first) % each * size
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Where every piece of ``docs`` (``doc_id``, ``text``) goes in the packed sequences.

    A document is its ids under the tokenizer file (by default ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``) and ``end_id``; a NULL text has the end alone. Only longer documents than
    ``capacity`` are cut, into full pieces after a first one that may be shorter. Returns ``doc_id``,
    ``piece``, ``start`` and ``length`` in the document, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = job_folder(spark, "packing")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(tokenizer, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long").write.parquet(folder)
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = spark.read.parquet(folder) \
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = Counter({r["length"]: r["n"] for r in
                      sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()})
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("place", F.row_number().over(within)).join(offsets, ["length", "salt"]) \
        .select("doc_id", "piece", "start", "length", "ids_crc32",
                (F.col("before") + F.col("place") - 1).alias("rank"))
    return ranked.mapInArrow(
        _placed(_slots(plan_bins(counts, capacity))),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
