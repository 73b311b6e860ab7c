"""Persisted tables that are updated by key.

A ``KeyedTable`` is a Parquet folder partitioned by a hash bucket of its key columns. Updating
some keys rewrites only the buckets that hold them, through Spark's dynamic partition
overwrite: the new content of those buckets is first written to a staging folder under the
shared checkpoint folder, then swapped in bucket by bucket. Every written bucket carries one
marker row, so a bucket whose keys all disappear is still rewritten (empty of data) rather
than left stale. The markers also tell how many buckets a stored table has. Rows are brought together
by bucket before they are written, else every task would add a small file to every bucket.

A log beside the table (``<path>.swaps``) names each staged copy before its swap begins. A swap
that a stop cut short is finished from that copy by the next reader or writer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rosterforge.session import job_folder

BUCKET, MARKER = "_bucket", "_marker"


def default_buckets(spark: SparkSession) -> int:
    """One bucket per shuffle partition of the session: buckets then match the parallelism
    the cluster is configured for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition treating NULL key parts as equal to each other."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class KeyedTable:
    """A Parquet table at ``path`` keyed by ``keys`` and split into ``buckets`` hash buckets
    (by default one per shuffle partition). A stored table keeps the number it was written with."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.new_buckets = buckets or default_buckets(spark)

    def _bucket_of(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(buckets)).cast("int")

    def exists(self) -> bool:
        """Whether the table has been written."""
        return is_written(self.spark, self.path)

    def _log_swap(self, staging: str, state: str) -> None:
        self.spark.createDataFrame([(staging, state)], "staging string, state string") \
            .coalesce(1).write.mode("append").parquet(f"{self.path}.swaps")

    def _pending_swaps(self) -> list[str]:
        if not is_written(self.spark, f"{self.path}.swaps"):
            return []
        log = self.spark.read.parquet(f"{self.path}.swaps")
        done = log.where("state = 'done'").select("staging")
        return [r[0] for r in log.join(done, "staging", "left_anti").select("staging").collect()]

    def _swap(self, staging: str) -> None:
        self.spark.read.parquet(staging).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path)
        self._log_swap(staging, "done")

    def _stored(self) -> DataFrame:
        for staging in self._pending_swaps():
            self._swap(staging)
        return self.spark.read.parquet(self.path)

    def read(self) -> DataFrame:
        """The table's rows, without bucket and marker columns."""
        stored = self._stored()
        return stored.where(~F.col(MARKER)).drop(BUCKET, MARKER)

    def _markers(self, buckets: list[int], columns: DataFrame) -> DataFrame:
        ids = self.spark.createDataFrame([(b,) for b in buckets], f"{BUCKET} int")
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in columns.schema.fields]
        return ids.select(*nulls, F.lit(True).alias(MARKER), F.col(BUCKET))

    def _with_helpers(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.select(*rows.columns, F.lit(False).alias(MARKER),
                           self._bucket_of(buckets).alias(BUCKET))

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table by ``rows``."""
        for staging in self._pending_swaps():
            self._log_swap(staging, "done")  # its content is about to be replaced
        content = self._with_helpers(rows, self.new_buckets).unionByName(
            self._markers(list(range(self.new_buckets)), rows))
        content.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(self.path)

    def replace_keys(self, updates: DataFrame, touched: DataFrame) -> list[int]:
        """Remove the rows of every key in ``touched`` and add ``updates``.

        ``touched`` holds key columns only and must include the keys of ``updates``; touched
        keys without updates are deleted. Returns the rewritten buckets.
        """
        touched = touched.select(*self.keys).distinct()
        everything = self._stored()
        buckets = everything.where(MARKER).agg(F.max(BUCKET)).first()[0] + 1
        affected = sorted(r[0] for r in touched.select(self._bucket_of(buckets).alias("b"))
                          .distinct().collect())
        if not affected:
            return []
        stored = everything.where(F.col(BUCKET).isin(affected) & ~F.col(MARKER)) \
            .drop(BUCKET, MARKER)
        kept = stored.join(touched, null_safe_keys(stored, touched, self.keys), "left_anti")
        content = self._with_helpers(kept.unionByName(updates.select(*kept.columns)), buckets) \
            .unionByName(self._markers(affected, kept))
        staging = job_folder(self.spark, "staging")
        content.repartition(BUCKET).write.parquet(staging)
        self._log_swap(staging, "staged")
        self._swap(staging)
        return affected
