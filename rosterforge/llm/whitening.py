"""Whiten embeddings along their principal components, fitted on exact sums.

Entries become whole numbers. Every block of rows packs each bit of each dimension into 64-bit
words, one bit a row. The rows in which two such planes are both set, counted and weighted by the
planes' powers of two, give the sums of products of two dimensions without rounding. Sums of all
blocks are added as decimals and centred as integers, so the covariance is rounded only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of this size or more count as not finite.
LARGEST = float(1 << 32)
#: Entries that one block of rows holds at most.
BLOCK = 1 << 19


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns of ``x``, whole numbers from 0 on, as a matrix
    of Python integers."""
    rows, dims = x.shape
    bits = max(1, int(x.max(initial=0)).bit_length())
    planes = np.zeros((bits, dims, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        planes[bit, :, :-(-rows // 8)] = np.packbits((x.T >> bit & 1).astype(np.uint8), axis=1)
    planes = planes.view(np.uint64)
    kind = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    powers = np.array([1 << bit for bit in range(bits)], kind)
    out = np.zeros((dims, dims), object)
    for i in range(dims):
        for bit in range(bits):
            both = np.bitwise_count(planes[:, i:] & planes[bit, i]).sum(axis=2, dtype=np.int64)
            out[i, i:] += powers[bit] * (powers @ both.astype(kind))
    return np.triu(out) + np.triu(out, 1).T


def _blocks(batch: pa.RecordBatch, dims: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number entries of the usable rows of ``batch``, block by block."""
    vectors = batch.column("embedding")
    batch = batch.filter(pc.equal(pc.list_value_length(vectors), dims))
    step = max(1, BLOCK // dims)
    for at in range(0, batch.num_rows, step):
        part = batch.slice(at, step)
        entries = part.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        entries = entries.reshape(part.num_rows, dims)
        # NULL entries are NaN here, which compares as False.
        good = (np.abs(entries) < LARGEST).all(axis=1)
        if good.any():
            yield part.column("vec_id").filter(pa.array(good)), \
                np.floor(entries[good] * scale).astype(np.int64)


def _sums(dims: int, scale: int):
    """One row for each two dimensions: the sum of their products. Dimension 0 is a constant 1."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            for _, x in _blocks(batch, dims, scale):
                x = np.column_stack([np.ones(len(x), np.int64), x])
                low = x.min(axis=0)
                low[0] = 0
                shifted = cross_products(x - low)
                # Undo the shift: sum (a + l)(b + m) = sum ab + l sum b + m sum a + n l m.
                low, one = low.astype(object), shifted[0]
                total += shifted + np.outer(low, one) + np.outer(one, low) + one[0] * np.outer(low, low)
        i, j = np.triu_indices(dims + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])
    return run


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` vectors with ``sums`` by dimension, and unit ``components`` (one a
    column) with their ``variances`` and shares of the whole variance, largest first."""

    scale: int
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame, components: int = 8, scale: int = 1024) -> Whitening:
    """Fit on all usable rows of ``vectors`` (``vec_id``, ``embedding``).

    An entry c counts as floor(``scale`` * c). Rows are left out if the vector is NULL or empty, is
    not of the most common length (of two, the greater), or holds a NULL, non-finite or huge entry.
    Components without variance are left out, so a single vector has none. The driver receives one
    number for each two dimensions, however many vectors there are.
    """
    sizes = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("dims")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common["dims"] if common else 0
    total = np.zeros((dims + 1, dims + 1), object)
    if dims:
        for i, j, value in vectors.select("vec_id", "embedding") \
                .mapInArrow(_sums(dims, scale), "i int, j int, total decimal(38,0)") \
                .groupBy("i", "j").agg(F.sum("total")).collect():
            total[i, j] = total[j, i] = int(value)
    n, sums = int(total[0, 0]), total[0, 1:]
    centred = n * total[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / max(n * n, 1)).astype(float)
    variances, axes = np.linalg.eigh(covariance) if dims else (np.zeros(0), np.zeros((0, 0)))
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > variances.max(initial=0) * dims * np.finfo(float).eps]
    return Whitening(scale, n, tuple(map(int, sums)), axes[:, order], variances[order],
                     variances[order] / np.trace(covariance))


def _whitened(model: Whitening):
    n, dims = model.n, len(model.sums)
    middle, rest = np.array([divmod(s, n) for s in model.sums], np.int64).T if n else (0, 0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in _blocks(batch, dims, model.scale):
                x -= middle
                exact = x
                if dims * (n * (int(np.abs(x).max()) + 1)) ** 2 >= 1 << 63:
                    exact = x.astype(object)
                deviation = ((n * exact - rest) ** 2).sum(axis=1)
                values = (x - rest / n) @ model.components / np.sqrt(model.variances)
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(pa.int64()), pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)),
                     pa.array(list(values), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of every usable row of ``vectors``.

    ``deviation`` is the exact squared distance from the mean, times n squared. ``whitened`` has one
    number for each component. Repeated rows and rows without an id are kept as they are.
    """
    columns = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if not model.n:
        return vectors.sparkSession.createDataFrame([], columns)
    return vectors.select("vec_id", "embedding").mapInArrow(_whitened(model), columns)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` vectors and the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return 0.0
    item = lambda i: F.get("whitened", F.lit(i))
    found = whitened.agg(*[F.covar_pop(item(i), item(j)).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
