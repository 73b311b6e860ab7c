"""Count the tokens of each document in flat token files that have no index.

A file is nothing but token ids of a fixed width, each document closed by a separator id. Files are
read in blocks by many tasks. A block reports where its separators are, and a running scan over the
blocks of a file joins documents that cross their borders.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _scan(separator: int, width: int, block_tokens: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # Spark writes local paths with one slash, Arrow wants three.
                store, path = FileSystem.from_uri(re.sub("^file:/(?=[^/])", "file:///", row["file"]))
                first = row["block"] * block_tokens
                with store.open_input_file(path) as source:
                    data = source.read_at(block_tokens * width, first * width)
                ids = np.frombuffer(data, f"<u{width}", len(data) // width)
                ends = first + np.flatnonzero(ids == separator)
                if first + len(ids) == row["n_tokens"] and len(ids) and ids[-1] != separator:
                    ends = np.append(ends, row["n_tokens"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]]), pa.array([row["block"]], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "ends"])
    return run


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2,
                 block_tokens: int = 1 << 22) -> DataFrame:
    """``file``, ``document`` (its number in the file, from 0), ``start`` and ``n_tokens`` (without
    the separator) of every document in the files of ``folder``.

    ``width`` is the bytes of an id, little-endian. Two separators in a row enclose an empty
    document. Tokens after the last separator are a document too. Empty files have none.
    """
    size = F.floor(F.col("length") / width)
    blocks = spark.read.format("binaryFile").load(folder).where(F.col("length") >= width) \
        .select(F.col("path").alias("file"), size.alias("n_tokens"), F.explode(F.sequence(
            F.lit(0).cast("long"), F.floor((size - 1) / block_tokens))).alias("block")) \
        .repartition("file", "block")
    scanned = blocks.mapInArrow(_scan(separator, width, block_tokens),
                                "file string, block long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = scanned.select(
        "file", "ends",
        F.coalesce(F.last(F.get("ends", F.size("ends") - 1), True).over(earlier), F.lit(-1)).alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"))
    return stitched.select("file", "before", "last", "ends", F.posexplode("ends").alias("k", "end")) \
        .select("file", (F.col("before") + F.col("k")).alias("document"),
                (F.coalesce(F.get("ends", F.col("k") - 1), "last") + 1).alias("start"), "end") \
        .select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
