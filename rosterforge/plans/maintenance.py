"""Keeping persisted rosters and lake copies current.

- ``merge_roster``: bring a persisted all-advisor roster table to the newly computed rosters,
  rewriting only the hash buckets whose (advisor, person, programme, campus) groups changed.
- ``refresh_roster``: recompute rosters only for persons whose history changed since the last
  run, and replace their rows.
- ``ingest_snapshot``: copy the registrar source tables into the lake with declared schemas.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterforge.functions.columns import is_unset
from rosterforge.plans import roster
from rosterforge.rules import RosterOptions
from rosterforge.sinks.tables import KeyedTable, null_safe_keys
from rosterforge.sources.schemas import CHANGE_TIMESTAMPS, TABLE_NAMES
from rosterforge.sources.tables import SourceTables

ROSTER_KEY = ("advisor_id", "person_id", "program", "campus")


def _changed_keys(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose rows differ between ``old`` and ``new``, by their number and an order-insensitive
    sum of row hashes. Both sides meet in one aggregation, where NULL key parts are equal."""
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        # The hash skips NULLs, so each column also says whether it holds one.
        row_hash = F.xxhash64(*[x for c in others for x in (F.col(c), F.col(c).isNull())])
        return rows.select(*keys, F.lit(sign).alias("_rows"),
                           (row_hash.cast("decimal(20,0)") * sign).cast("decimal(28,0)").alias("_digest"))

    return signed(old, -1).unionByName(signed(new, 1)).groupBy(*keys) \
        .agg(F.sum("_rows").alias("_rows"), F.sum("_digest").alias("_digest")) \
        .where("_rows != 0 or _digest != 0").select(*keys)


def merge_roster(spark: SparkSession, new_rows: DataFrame, table_path: str,
                 buckets: int | None = None) -> KeyedTable:
    """Merge ``new_rows`` (an all-advisor roster) into the table at ``table_path``.

    Groups of a new key are inserted, changed groups replaced, vanished keys deleted; unchanged
    buckets are not rewritten. Afterwards the table holds exactly ``new_rows``; a second merge
    of the same rows changes nothing.
    """
    keys = list(ROSTER_KEY)
    table = KeyedTable(spark, table_path, keys, buckets)
    fresh = new_rows.persist()
    if not table.exists():
        table.overwrite(fresh)
        fresh.unpersist()
        return table
    changed = _changed_keys(table.read(), fresh, keys).persist()
    updates = fresh.join(changed, null_safe_keys(fresh, changed, keys), "left_semi")
    table.replace_keys(updates, changed)
    changed.unpersist()
    fresh.unpersist()
    return table


# --------------------------------------------------------------------------- incremental refresh

def touched_persons(t: SourceTables, since: dt.datetime) -> DataFrame:
    """Persons with a row changed after ``since``, plus every person sharing a current
    student id with one of them."""
    changed = []
    for name, column in CHANGE_TIMESTAMPS.items():
        ids = ["person_id", "advisor_id"] if name == "advisor_assignment" else ["person_id"]
        rows = t.read(name, [*ids, column],
                      where=F.col(column) > F.lit(since).cast("timestamp_ntz"))
        changed.extend(rows.select(F.col(i).alias("person_id")) for i in ids)
    direct = reduce(DataFrame.unionByName, changed).where(F.col("person_id").isNotNull()).distinct()
    ids = t.read("person", ["person_id", "student_id"], where=is_unset("change_ind")) \
        .where(F.col("student_id").isNotNull())
    shared = ids.join(direct, "person_id", "left_semi").select("student_id").distinct()
    neighbours = ids.join(shared, "student_id", "left_semi").select("person_id")
    return direct.unionByName(neighbours).distinct()


def high_water_mark(t: SourceTables) -> DataFrame:
    """One row: the greatest change timestamp over all timestamped tables."""
    maxima = [t.read(name, [column]).agg(F.max(column).alias("ts"))
              for name, column in CHANGE_TIMESTAMPS.items()]
    return reduce(DataFrame.unionByName, maxima).agg(F.max("ts").alias("high_water"))


def refresh_roster(t: SourceTables, table_path: str, since: dt.datetime, state_path: str,
                   options: RosterOptions = RosterOptions(),
                   buckets: int | None = None) -> KeyedTable:
    """Replace the persisted roster rows of persons touched since ``since``.

    Their rosters are recomputed on the full tables, but only over the cohort pairs of the
    touched persons and of every person sharing a student id with them, so the programme
    de-duplication sees all competitors. Every branch of the roster reads only their rows. The
    high-water timestamp is taken before anything else is read, so rows that arrive meanwhile
    count as new next time. It is added to ``state_path`` after the table is updated, so a
    rerun after a stop touches the same persons and writes the same rows.
    """
    spark = t.spark
    table = KeyedTable(spark, table_path, ["person_id"], buckets)
    mark = spark.createDataFrame(high_water_mark(t).collect(), "high_water timestamp_ntz")
    touched = touched_persons(t, since).persist()
    ids = t.read("person", ["person_id", "student_id"], where=is_unset("change_ind")) \
        .where(F.col("student_id").isNotNull())
    rivals = ids.join(ids.join(touched, "person_id", "left_semi").select("student_id").distinct(),
                      "student_id", "left_semi").select("person_id").unionByName(touched).distinct()
    pairs = roster.advisor_cohorts(t).join(rivals, "person_id", "left_semi")
    rosters = roster.all_advisor_rosters(t, options, cohorts=pairs, persons=rivals)
    rows = rosters.join(touched, "person_id", "left_semi").select(*rosters.columns)
    table.replace_keys(rows, touched)
    mark.write.mode("append").json(state_path)
    touched.unpersist()
    return table


def recorded_high_water(spark: SparkSession, state_path: str) -> dt.datetime | None:
    """The high-water timestamp recorded by the last refresh, if any."""
    return spark.read.schema("high_water timestamp_ntz").json(state_path).agg(F.max("high_water")).first()[0]


# --------------------------------------------------------------------------- lake ingest

def ingest_snapshot(spark: SparkSession, read_table: Callable[[str, StructType], DataFrame],
                    lake: str, names=TABLE_NAMES) -> DataFrame:
    """Copy each source table to ``<lake>/<name>`` with its declared schema, '' as NULL.

    ``read_table`` reads one table from the source in parallel (a partitioned JDBC read or a
    Parquet scan). ``lake`` must be a new folder, also for a rerun after a stop, so nothing
    stored is replaced. Returns (table_name, rows), the rows being counted while writing.
    """
    counts = []
    for name in names:
        source = SourceTables(spark, read_table)
        observed = Observation(f"ingest_{name}")
        copy = source.read(name).observe(observed, F.count(F.lit(1)).alias("rows"))
        copy.write.parquet(f"{lake.rstrip('/')}/{name}")
        counts.append((name, int(observed.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def lake_tables(spark: SparkSession, lake: str) -> SourceTables:
    """Source tables as ingested into ``lake`` (already cleaned; read as stored)."""
    base = lake.rstrip("/")
    return SourceTables(spark, lambda name, schema: spark.read.schema(schema)
                        .parquet(f"{base}/{name}"))
