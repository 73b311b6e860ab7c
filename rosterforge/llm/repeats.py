"""Remove long passages that repeat word for word across documents.

A window of ``window`` consecutive words is a repeat if the same words also start somewhere in a
document with a smaller id. The search works with fixed-block anchors:

1. Each document is cut into non-overlapping blocks of ``(window + 1) // 2`` words, so that every
   window holds one whole block. All rolling runs of that length probe the index of blocks. Both
   travel as packed 32-bit fingerprints.
2. Around the hits, whole windows are compared by 64-bit hash, which gives the smallest document
   that holds each. Consecutive repeated windows join into maximal repeats.

Documents are handled in parts of bounded size, and a part sends each fingerprint once. A passage
in a third of all documents therefore costs one entry per part, not one per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.llm.words import Words, ngrams, words_of

#: Text bytes in a part. A task needs about 20 times as much memory.
PART_BYTES = 8 << 20

U32 = np.uint64(32)
LOW = np.uint64(0xFFFFFFFF)


def _bucket(h: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of a hash from its upper half; grows with the hash."""
    return ((h >> U32) * np.uint64(buckets)) >> U32


def _located(h: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32-bit fingerprint in one number."""
    return (_bucket(h, buckets) << U32) | (h & LOW)


def _order(table: pa.Table) -> np.ndarray:
    """Document ids to compare; a NULL id counts as the largest."""
    ids = table.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max)
    return ids.to_numpy()


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])) \
        if len(sorted_values) else np.zeros(0, np.int64)


def _anchors(buckets: int, block: int):
    """Fingerprints of a part: each run of ``block`` words once, blocks apart from the rest."""
    def of_part(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        words = words_of(table.column("text"))
        grams, whole = ngrams(words, block)
        place = np.arange(len(grams)) - np.repeat(words.first[:-1], np.diff(words.first))
        # The lowest bit tells blocks (0) from other runs, so that a block sorts first.
        one = np.uint64(1)
        grams = np.sort((grams << one | (place % block != 0).astype(np.uint64))[whole])
        grams = grams[_runs(grams >> one)]
        is_block, grams = grams & one == 0, grams >> one << one
        bucket, fingerprint = _bucket(grams, buckets), (grams & LOW).astype(np.uint32)
        starts = _runs(bucket)
        ends = [*starts[1:], len(grams)]
        return pa.table({
            "part": pa.array([key[0].as_py()] * len(starts), pa.int64()),
            "bucket": pa.array(bucket[starts].astype(np.int64), pa.int64()),
            **{name: pa.array([fingerprint[a:b][chosen[a:b]].tobytes()
                               for a, b in zip(starts, ends)], pa.binary())
               for name, chosen in (("blocks", is_block), ("others", ~is_block))}})
    return of_part


def _shared_anchors(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
    """Fingerprints of one bucket that two parts hold, in one of them as a block."""
    parts = table.column("part").to_numpy()
    found = []
    for flag, name in enumerate(("blocks", "others")):
        for row, cell in enumerate(table.column(name)):
            own = np.frombuffer(cell.as_buffer(), np.uint32).astype(np.uint64)
            found.append(own << U32 | np.uint64(2 * row + flag))
    entries = np.sort(np.concatenate(found))
    starts = _runs(entries >> U32)
    sizes = np.diff([*starts, len(entries)])
    hit = (sizes > 1) & (np.minimum.reduceat(_flag(entries), starts) == 0) \
        if len(starts) else np.zeros(0, bool)
    entries = entries[np.repeat(hit, sizes)]
    row = ((entries & LOW) >> np.uint64(1)).astype(np.int64)
    by_row = np.argsort(row, kind="stable")
    row, fingerprint = row[by_row], (entries >> U32).astype(np.uint32)[by_row]
    starts = _runs(row)
    return pa.table({
        "part": pa.array(parts[row[starts]], pa.int64()),
        "bucket": pa.array([key[0].as_py()] * len(starts), pa.int64()),
        "shared": pa.array([fingerprint[a:b].tobytes()
                            for a, b in zip(starts, [*starts[1:], len(row)])], pa.binary())})


def _flag(entries: np.ndarray) -> np.ndarray:
    return (entries & np.uint64(1)).astype(np.uint8)


def _windows(buckets: int, block: int, window: int):
    """Hashes of a part's windows around shared anchors, with the smallest document of each."""
    def of_part(key: tuple[pa.Scalar], table: pa.Table, shared: pa.Table) -> pa.Table:
        words, ids = words_of(table.column("text")), _order(table)
        grams, whole = ngrams(words, block)
        grams = grams << np.uint64(1)
        known = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [
            np.frombuffer(cell.as_buffer(), np.uint32).astype(np.uint64) | np.uint64(b) << U32
            for b, cell in zip(shared.column("bucket").to_pylist(), shared.column("shared"))]))
        hit = whole & _isin(_located(grams, buckets), known)
        before = np.concatenate([[0], np.cumsum(hit)])
        hashes, whole = ngrams(words, window)
        reach = np.minimum(np.arange(len(hit)) + window - block + 1, len(hit))
        near = np.flatnonzero(whole & (before[reach] > before[:-1]))
        hashes, owner = hashes[near], ids[words.text_of_word()[near]]
        bucket = _bucket(grams[near], buckets)
        order = np.lexsort((owner, hashes, bucket))
        hashes, owner, bucket = hashes[order], owner[order], bucket[order]
        first = _runs(hashes)
        hashes, owner, bucket = hashes[first], owner[first], bucket[first]
        starts = _runs(bucket)
        ends = [*starts[1:], len(hashes)]
        return pa.table({
            "part": pa.array([key[0].as_py()] * len(starts), pa.int64()),
            "bucket": pa.array(bucket[starts].astype(np.int64), pa.int64()),
            "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            "owners": pa.array([owner[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})
    return of_part


def _isin(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _joined(table: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All packed values of a column, and the row that each comes from."""
    cells = [np.frombuffer(cell.as_buffer(), kind) for cell in table.column(name)]
    rows = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    return np.concatenate([np.zeros(0, kind), *cells]), rows


def _first_owners(table: pa.Table) -> pa.Table:
    """For each part the windows that another part holds in a smaller document."""
    hashes, row = _joined(table, "hashes", np.uint64)
    owners, _ = _joined(table, "owners", np.int64)
    order = np.lexsort((owners, hashes))
    hashes, owners, row = hashes[order], owners[order], row[order]
    starts = _runs(hashes)
    least = np.repeat(owners[starts], np.diff([*starts, len(hashes)]))
    later = owners > least
    hashes, least, row = hashes[later], least[later], row[later]
    by_row = np.argsort(row, kind="stable")
    hashes, least, row = hashes[by_row], least[by_row], row[by_row]
    starts = _runs(row)
    ends = [*starts[1:], len(row)]
    return pa.table({
        "part": pa.array(table.column("part").to_numpy()[row[starts]], pa.int64()),
        "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        "owners": pa.array([least[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})


def _covered(flag: np.ndarray, length: int) -> np.ndarray:
    """Positions that lie in a run of ``length`` starting at a flagged position."""
    total = np.concatenate([[0], np.cumsum(flag)])
    at = np.arange(len(flag))
    return total[1:] > total[np.maximum(at - length + 1, 0)]


def kept_text(words: Words, drop: np.ndarray) -> pa.Array:
    """Each text's words that are not in ``drop``, joined by one space."""
    stay = np.flatnonzero(~drop)
    text = words.text_of_word()[stay]
    data = words.data.copy()
    change = np.zeros(len(data) + 1, np.int8)
    change[words.start[stay]] += 1
    change[words.end[stay]] -= 1
    mask = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    gaps = words.end[stay[:-1]][text[1:] == text[:-1]]
    data[gaps], mask[gaps] = 32, True
    ends = np.concatenate([[0], np.cumsum(mask)])[words.offsets]
    return pa.LargeStringArray.from_buffers(
        len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[mask])).cast(pa.string())


def _cleaned(window: int):
    def of_part(table: pa.Table, earlier: pa.Table) -> pa.Table:
        words, ids = words_of(table.column("text")), _order(table)
        hashes, whole = ngrams(words, window)
        at = np.flatnonzero(whole)
        hashes, owner = hashes[at], ids[words.text_of_word()[at]]
        known, _ = _joined(earlier, "hashes", np.uint64)
        first, _ = _joined(earlier, "owners", np.int64)
        every = np.concatenate([hashes, known])
        order = np.argsort(every)
        starts = _runs(every[order])
        least = np.minimum.reduceat(np.concatenate([owner, first])[order], starts) \
            if len(starts) else first
        repeat = np.zeros(len(every), bool)
        repeat[order] = np.repeat(least, np.diff([*starts, len(every)])) < \
            np.concatenate([owner, first])[order]
        flag = np.zeros(len(words.hash), bool)
        flag[at] = repeat[:len(at)]
        drop = _covered(flag, window)
        text = words.text_of_word()
        edge = np.concatenate([[True], text[1:] != text[:-1]]) if len(text) else drop
        begins = drop & (edge | ~np.concatenate([[False], drop[:-1]])[:len(drop)])
        ends = drop & np.concatenate([(edge | ~drop)[1:], [True]])[:len(drop)]
        low, high = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        spans = pa.StructArray.from_arrays(
            [pa.array(x - words.first[text[low]], pa.int64()) for x in (low, high)],
            names=["start", "end"])
        removed = np.concatenate([[0], np.cumsum(drop)])[words.first]
        return pa.table({
            "doc_id": table.column("doc_id"),
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()),
            "removed": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(low, words.first), pa.int32()), spans),
            "kept": kept_text(words, drop)})
    return of_part


def remove_repeats(docs: DataFrame, window: int = 13, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (word spans of the maximal
    repeats, end exclusive) and ``kept`` (the other words joined by one space). A NULL text has
    no words. A NULL id counts as larger than any other. Rows with equal ids never remove each
    other's words. Texts shorter than the window stay whole.
    """
    block = (window + 1) // 2
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    placed = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"), "doc_id", "text")
    anchors = placed.groupBy("part").applyInArrow(
        _anchors(parts, block), "part long, bucket long, blocks binary, others binary")
    shared = anchors.groupBy("bucket").applyInArrow(
        _shared_anchors, "part long, bucket long, shared binary")
    windows = placed.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        _windows(parts, block, window), "part long, bucket long, hashes binary, owners binary")
    earlier = windows.groupBy("bucket").applyInArrow(
        _first_owners, "part long, hashes binary, owners binary")
    return placed.groupBy("part").cogroup(earlier.groupBy("part")).applyInArrow(
        _cleaned(window), "doc_id long, n_words long, n_removed long, "
                          "removed array<struct<start: long, end: long>>, kept string")
