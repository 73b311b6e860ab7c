"""Find passages of documents that resemble given reference texts.

References are shipped to the tasks in blocks of bounded size. Chosen n-grams of a block (seeds)
are looked up at every position of every document, and each group of hits is checked by a local
alignment of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.llm.words import Words, ngrams, small_batches, words_of

#: Text bytes of references that are shipped together.
BLOCK_BYTES = 8 << 20
#: Longer references are compared in equal pieces of up to this many words. A short rest would match
#: any text that shares a phrase with it.
PIECE_WORDS = 400

MATCH, MISMATCH, GAP = 2, -1, -1
FILTER_BITS = 22


@dataclass
class References:
    """Pieces of reference texts: their id, first word and word hashes."""

    ids: list
    first: list[int]
    words: list[np.ndarray]


def reference_blocks(references: DataFrame, id_column: str) -> Iterator[References]:
    """``references`` as blocks. NULL and empty texts have no pieces."""
    block, size = References([], [], []), 0
    for row in references.select(id_column, "text").where("text is not null").toLocalIterator():
        hashes = words_of(pa.array([row["text"]], pa.string())).hash
        cuts = np.linspace(0, len(hashes), -(-len(hashes) // PIECE_WORDS) + 1).astype(int).tolist()
        for at, end in zip(cuts, cuts[1:]):
            block.ids.append(row[id_column])
            block.first.append(at)
            block.words.append(hashes[at:end])
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield block
            block, size = References([], [], []), 0
    yield block


def piece_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of a piece's n-grams, as ``ngrams`` gives them for documents."""
    ends = np.array([0, len(words)])
    return ngrams(Words(words, ends, ends, ends, words, ends), n)[0][:max(len(words) - n + 1, 0)]


def align(a: np.ndarray, b: np.ndarray, band: tuple[int, int] | None = None
          ) -> tuple[int, int, int, int]:
    """Smith-Waterman alignment of two word sequences: score, equal words, and the aligned part of
    ``b`` as start and end. ``band`` limits the diagonals (place in ``b`` less place in ``a``)."""
    table = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    slope = -GAP * np.arange(len(b) + 1, dtype=np.int32)
    for i, word in enumerate(a, 1):
        row = np.maximum(table[i - 1] + GAP, 0)
        row[1:] = np.maximum(row[1:], table[i - 1][:-1] + np.where(b == word, MATCH, MISMATCH))
        # A gap in ``a`` carries a score to the right, one GAP for each word.
        row = np.maximum(np.maximum.accumulate(row + slope) - slope, 0)
        if band:
            row[:max(i + band[0], 0)] = 0
            row[max(i + band[1] + 1, 0):] = 0
        table[i] = row
    i, j = np.unravel_index(np.argmax(table), table.shape)
    score, end, equal = int(table[i, j]), int(j), 0
    while i and j and table[i, j] > 0:
        same = a[i - 1] == b[j - 1]
        if table[i, j] == table[i - 1, j - 1] + (MATCH if same else MISMATCH):
            equal, i, j = equal + int(same), i - 1, j - 1
        elif table[i, j] == table[i - 1, j] + GAP:
            i -= 1
        else:
            j -= 1
    return score, equal, int(j), end


@dataclass
class Seeds:
    """Sorted n-gram hashes with the piece and place of each. A strong seed makes a candidate on its
    own; a weak one needs a second hit nearby."""

    hashes: np.ndarray
    piece: np.ndarray
    place: np.ndarray
    strong: np.ndarray


def _search(pieces: References, seeds: Seeds, n: int, least: float, band: int | None):
    """Finds matches in Arrow batches."""
    sizes = np.array([len(w) for w in pieces.words], np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = words_of(batch.column("text"))
            _, at, low, high = seed_hits(words, seeds.hashes, n)
            many = high - low
            seed = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
            at = np.repeat(at, many)
            text, which = words.text_of_word()[at], seeds.piece[seed]
            start = at - seeds.place[seed]
            order = np.lexsort((start, which, text))
            text, which, start = text[order], which[order], start[order]
            strong = seeds.strong[seed[order]]
            new = np.ones(len(start), bool)
            new[1:] = (text[1:] != text[:-1]) | (which[1:] != which[:-1]) | (
                np.diff(start) > np.maximum(sizes[which[1:]] // 4, 4))
            groups = np.flatnonzero(new)
            rows = []
            for a, b in zip(groups, [*groups[1:], len(start)]):
                if b - a == 1 and not strong[a]:
                    continue
                own, size, t = pieces.words[which[a]], int(sizes[which[a]]), text[a]
                margin = size // 4 + 2
                left = max(start[a] - margin, words.first[t])
                right = min(start[b - 1] + size + margin, words.first[t + 1])
                limits = band and (int(start[a] - left) - band, int(start[b - 1] - left) + band)
                score, equal, s, e = align(own, words.hash[left:right], limits)
                if equal >= least * size:
                    rows.append((int(t), int(which[a]), score / (MATCH * size), equal / size,
                                 int(left + s - words.first[t]), int(left + e - words.first[t])))
            found = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(found[0], pa.int64())),
                 pa.array([str(pieces.ids[i]) for i in found[1]], pa.string()),
                 pa.array([pieces.first[i] for i in found[1]], pa.int64()),
                 *(pa.array(c, k) for c, k in zip(found[2:], (pa.float64(),) * 2 + (pa.int64(),) * 2))],
                ["doc_id", "reference", "piece", "score", "coverage", "start", "end"])
    return run


def seed_hits(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Places of ``words`` whose n-gram is among the sorted ``hashes``: the n-gram, the place, and
    the range of equal hashes."""
    grams, whole = ngrams(words, n)
    seen = np.zeros(1 << FILTER_BITS, bool)
    low_bits = np.uint64((1 << FILTER_BITS) - 1)
    seen[hashes & low_bits] = True
    at = np.flatnonzero(whole & seen[grams & low_bits])
    low, high = np.searchsorted(hashes, grams[at]), np.searchsorted(hashes, grams[at], "right")
    real = high > low
    return grams[at][real], at[real], low[real], high[real]


def find_passages(docs: DataFrame, references: DataFrame, id_column: str, n: int, least: float,
                  choose: Callable[[DataFrame, References], Seeds], band: int | None = None
                  ) -> DataFrame:
    """Passages of ``docs`` in which at least the share ``least`` of a reference's words align.

    ``choose`` picks the seeds of each block of references. Returns ``doc_id``, ``reference`` (its
    id as text), ``piece`` (the piece's first word), ``score`` and ``coverage`` (1 for an exact
    copy) and the passage's words ``start`` to ``end`` (exclusive).
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return reduce(DataFrame.unionByName, [
        docs.mapInArrow(_search(block, choose(docs, block), n, least, band),
                        "doc_id long, reference string, piece long, score double, coverage double, "
                        "start long, end long")
        for block in reference_blocks(references, id_column)])


def sorted_seeds(hashes: list[np.ndarray], places: list[np.ndarray],
                 strong: list[np.ndarray]) -> Seeds:
    """The seeds of all pieces, given piece by piece."""
    piece = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    every = np.concatenate([np.zeros(0, np.uint64), *hashes])
    order = np.argsort(every, kind="stable")
    return Seeds(every[order], piece[order],
                 np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int64)[order],
                 np.concatenate([np.zeros(0, bool), *strong])[order])
