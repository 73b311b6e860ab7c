"""Structured Streaming jobs over append-only source extracts.

Each source table is read as a file stream of Parquet extracts with its declared schema. Two
kinds of state are kept:

- Spark's own state store, for streaming aggregations (attribute categories per path and term,
  distinct advisees, changes per day). Results are merged into a ``KeyedTable`` by key in
  ``foreachBatch``.
- A history store of the rows received, partitioned by a hash bucket of the person id and by
  batch id, for outputs that need a person's whole history (packed contact strings, rosters).
  Each batch overwrites only its own partitions, so a batch replayed after a stop is written
  once; the outputs of the persons it touches are then recomputed with the batch jobs and
  replaced by key.

No watermark is set: late rows are never dropped, and state grows with the number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rosterforge.functions.columns import blank_to_null, is_unset
from rosterforge.operators.latest import latest_per_key
from rosterforge.operators.pivot import category_columns
from rosterforge.plans import roster
from rosterforge.rules import ATTRIBUTE_CATEGORIES, YES
from rosterforge.sinks.tables import KeyedTable, is_written, null_safe_keys
from rosterforge.sources.schemas import SCHEMAS, TABLE_NAMES
from rosterforge.sources.tables import SourceTables


def read_extract_stream(spark: SparkSession, folder: str, name: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet extracts of table ``name`` arriving in ``folder``.

    Files and folders named ``<name>.parquet`` or ``<name>-*.parquet`` belong to the table.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{{{name}.parquet,{name}-*.parquet}}")


def _clean(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f.name) for f in SCHEMAS[name].fields])


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append", available_now: bool = True) -> None:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def _ensure(table: KeyedTable, schema_of: DataFrame) -> None:
    if not table.exists():
        table.overwrite(schema_of.limit(0))


# --------------------------------------------------------------------------- history store

class HistoryStore:
    """Rows received per table, partitioned by batch id, so that a batch that runs again replaces
    its own rows under any session settings."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, name: str, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SCHEMAS[name].fieldNames(), F.lit(batch_id).cast("bigint").alias("_batch"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("_batch").parquet(f"{self.root}/{name}")

    def has(self, name: str) -> bool:
        """Whether any batch of ``name`` has been received."""
        return is_written(self.spark, f"{self.root}/{name}")

    def load(self, name: str, schema) -> DataFrame:
        if not self.has(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/{name}").select(*schema.fieldNames())

    def tables(self, static: dict[str, DataFrame] | None = None) -> SourceTables:
        return SourceTables(self.spark, self.load, static)


# --------------------------------------------------------------------------- contact strings

def contact_stream_rollup(spark: SparkSession, contacts: DataFrame, contact_types: DataFrame,
                          output: str, history: str, checkpoint: str,
                          available_now: bool = True) -> KeyedTable:
    """Keep one row per person with current e-mail and phone strings as contacts arrive."""
    table = KeyedTable(spark, output, ["person_id"])
    store = HistoryStore(spark, history)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append("contact", batch, batch_id)
        touched = batch.select("person_id").where(F.col("person_id").isNotNull()).distinct()
        known = store.tables({"contact_type": contact_types})
        mine = known.raw("contact").join(touched, "person_id", "left_semi")
        t = known.replace(contact=mine)
        rows = roster.contact_strings(t)
        _ensure(table, rows)
        table.replace_keys(rows, touched)

    _run(contacts, handle, checkpoint, available_now=available_now)
    return table


# --------------------------------------------------------------------------- attribute categories

def attribute_stream_latest(spark: SparkSession, attributes: DataFrame, output: str,
                            checkpoint: str, available_now: bool = True) -> KeyedTable:
    """Keep each study path's categories of its latest attribute term as rows arrive.

    The state store keeps the running category maxima per (person, path, term); each batch
    of updated groups is merged with the stored row of its path, the latest term winning.
    """
    keys = ["person_id", "path_no"]
    table = KeyedTable(spark, output, keys)
    groups = _clean(attributes, "attribute").groupBy("person_id", "path_no", "term") \
        .agg(*category_columns("code", ATTRIBUTE_CATEGORIES))

    def handle(updated: DataFrame, batch_id: int) -> None:
        _ensure(table, updated)
        touched = updated.select(*keys).distinct()
        current = table.read()
        stored = current.join(touched, null_safe_keys(current, touched, keys), "left_semi")
        # For the same term the updated group holds the newer running maxima, so it wins.
        candidates = stored.withColumn("_stale", F.lit(1)) \
            .unionByName(updated.withColumn("_stale", F.lit(0)))
        latest = latest_per_key(candidates, keys,
                                [F.col("term").desc_nulls_first(), F.col("_stale")])
        table.replace_keys(latest.drop("_stale"), touched)

    _run(groups, handle, checkpoint, output_mode="update", available_now=available_now)
    return table


# --------------------------------------------------------------------------- advisee counts

def assignment_stream_cohorts(spark: SparkSession, assignments: DataFrame, output: str,
                              checkpoint: str, available_now: bool = True) -> KeyedTable:
    """Keep each advisor's number of distinct primary advisees as links arrive."""
    table = KeyedTable(spark, output, ["advisor_id"])
    counts = assignments.where(F.col("primary_ind") == YES) \
        .dropDuplicates(["advisor_id", "person_id"]) \
        .groupBy("advisor_id").agg(F.count(F.lit(1)).alias("advisees"))

    def handle(updated: DataFrame, batch_id: int) -> None:
        _ensure(table, updated)
        table.replace_keys(updated, updated.select("advisor_id"))

    _run(counts, handle, checkpoint, output_mode="update", available_now=available_now)
    return table


# --------------------------------------------------------------------------- changes per day

def contact_changes_per_day(spark: SparkSession, contacts: DataFrame, output: str,
                            checkpoint: str, available_now: bool = True) -> KeyedTable:
    """Keep contact changes per (day, kind), windowing rows by the day of ``activity_ts``.

    Without a watermark every row counts, however late it arrives.
    """
    table = KeyedTable(spark, output, ["day", "kind"])
    counts = contacts.groupBy(F.window("activity_ts", "1 day").alias("w"), "kind") \
        .agg(F.count(F.lit(1)).alias("changes")) \
        .select(F.col("w.start").cast("date").alias("day"), "kind", "changes")

    def handle(updated: DataFrame, batch_id: int) -> None:
        _ensure(table, updated)
        table.replace_keys(updated, updated.select("day", "kind"))

    _run(counts, handle, checkpoint, output_mode="update", available_now=available_now)
    return table


# --------------------------------------------------------------------------- rosters

def _refresh_rosters(spark: SparkSession, known: SourceTables, direct: DataFrame,
                     table: KeyedTable) -> None:
    """Recompute and replace the rosters of ``direct`` persons and their student-id sharers."""
    ids = known.read("person", ["person_id", "student_id"], where=is_unset("change_ind")) \
        .where(F.col("student_id").isNotNull())
    shared = ids.join(direct, "person_id", "left_semi").select("student_id").distinct()
    touched = direct.unionByName(ids.join(shared, "student_id", "left_semi").select("person_id")) \
        .distinct().persist()
    rivals = ids.join(ids.join(touched, "person_id", "left_semi").select("student_id").distinct(),
                      "student_id", "left_semi").select("person_id").unionByName(touched).distinct()
    pairs = roster.advisor_cohorts(known).join(rivals, "person_id", "left_semi")
    rosters = roster.all_advisor_rosters(known, cohorts=pairs, persons=rivals)
    rows = rosters.join(touched, "person_id", "left_semi").select(*rosters.columns)
    _ensure(table, rows)
    table.replace_keys(rows, touched)
    touched.unpersist()


def roster_stream_refresh(spark: SparkSession, streams: dict[str, DataFrame], output: str,
                          history: str, checkpoint: str,
                          order: Sequence[str] = TABLE_NAMES) -> KeyedTable:
    """Maintain all advisors' rosters as rows of every input table arrive.

    One round runs every table's stream to the end of what has arrived: each batch is added
    to the history store and the persons it touches are logged by (table, batch). The round
    then recomputes, over the history received so far, the rosters of all persons in batches
    not yet applied (and of persons sharing a student id with them), replaces their rows by
    person, and records those batches as applied. A round stopped anywhere and run again
    resumes each stream from its checkpoint and refreshes every logged batch not yet applied,
    so no row is lost or doubled.
    """
    root = checkpoint.rstrip("/")
    table = KeyedTable(spark, output, ["person_id"])
    store = HistoryStore(spark, history)
    log_path, applied_path = f"{root}/_touched", f"{root}/_applied"

    def handler(name: str) -> Callable[[DataFrame, int], None]:
        ids = ["person_id", "advisor_id"] if name == "advisor_assignment" else \
            ["person_id"] if "person_id" in SCHEMAS[name].fieldNames() else []

        def handle(batch: DataFrame, batch_id: int) -> None:
            store.append(name, batch, batch_id)
            persons = [batch.select(F.col(i).alias("person_id")) for i in ids] or \
                [batch.limit(1).select(F.lit(None).cast("bigint").alias("person_id"))]
            log = reduce(DataFrame.unionByName, persons).distinct() \
                .select("person_id", F.lit(name).alias("table_name"),
                        F.lit(batch_id).cast("bigint").alias("batch_id"))
            log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("table_name", "batch_id").parquet(log_path)
        return handle

    for name in order:
        if name in streams:
            _run(streams[name], handler(name), f"{root}/{name}")

    if not is_written(spark, log_path):
        return table
    log = spark.read.parquet(log_path)
    if is_written(spark, applied_path):
        log = log.join(spark.read.parquet(applied_path), ["table_name", "batch_id"], "left_anti")
    pending = log.persist()
    known = store.tables()
    direct = pending.where(F.col("person_id").isNotNull()).select("person_id")
    type_batches = pending.where(F.col("table_name") == "contact_type") \
        .select(F.col("batch_id").alias("_batch")).distinct()
    new_types = spark.read.parquet(f"{store.root}/contact_type") \
        .join(type_batches, "_batch", "left_semi").select("kind", "type_code") \
        if store.has("contact_type") else None
    if new_types is not None:
        direct = direct.unionByName(known.raw("contact").join(new_types, ["kind", "type_code"],
                                                              "left_semi").select("person_id"))
    _refresh_rosters(spark, known, direct.distinct(), table)
    pending.select("table_name", "batch_id").distinct().write.mode("append").parquet(applied_path)
    pending.unpersist()
    return table
