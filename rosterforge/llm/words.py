"""Words of Arrow text columns as flat numpy arrays: byte spans and 64-bit hashes.

A word is a run of bytes other than space and the controls 9 to 13. Those are single bytes in
UTF-8, so words are found on the encoded text without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, 9, 10, 11, 12, 13]] = True

#: Words are hashed in stretches of about this many bytes, which bounds the working arrays.
STRETCH = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] | None = None


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        _powers = tuple(
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64),
                                                   np.full(n - 1, base, np.uint64)]))
            for base in (_BASE, pow(_BASE, -1, 2**64)))
    return _powers


@dataclass
class Words:
    """Words of several texts. Text ``i`` has the bytes ``offsets[i]:offsets[i + 1]`` of ``data``
    and the words ``first[i]:first[i + 1]``; ``start`` and ``end`` are byte positions."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offsets in them; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + STRETCH)))
        low, high = start[at], end[to - 1]
        power, inverse = _power_tables(max(STRETCH, high - low) + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE[data[low:high]] * power[:high - low], out=total[1:])
        s, e = start[at:to] - low, end[at:to] - low
        out[at:to] = (total[e] - total[s]) * inverse[s]
        at = to
    return mix(out)


def words_of(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split and hash the words of every text."""
    data, offsets = text_bytes(texts)
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, _hashes(data, start, end), np.searchsorted(start, offsets))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words, indexed by first word, and which of them lie in one
    text. Both have one entry per word."""
    total = len(words.hash)
    out, whole = np.zeros(total, np.uint64), np.zeros(total, bool)
    if total >= n:
        part = out[:total - n + 1]
        for k in range(n):
            part += words.hash[k:total - n + 1 + k] * _PLACE[k]
        left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(total)
        whole = left >= n
    return mix(out), whole


def small_batches(batches: Iterable[pa.RecordBatch], column: str,
                  most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text, or a single row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        group = np.cumsum(size.astype(np.int64)) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
