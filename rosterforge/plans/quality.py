"""Source checks: column profiles, missing fields, dangling references and rows a roster cannot
use.

These jobs read stored values as they are ('' is counted as its own case, not as NULL) unless
a job says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rosterforge.functions.columns import is_blank, is_valid_term
from rosterforge.sources.schemas import SCHEMAS, TABLE_NAMES
from rosterforge.sources.tables import SourceTables

#: Required text fields of a person row, in the order they are reported.
PERSON_REQUIRED = ("student_id", "first_name", "last_name")

#: Tables validated before they feed a roster.
VALIDATED_TABLES = ("advisor_assignment", "student_status", "study_path", "enrolment", "attribute")


def missing_fields(t: SourceTables, required=PERSON_REQUIRED) -> DataFrame:
    """Person rows missing a required field (NULL or exactly ''), with the missing names."""
    person = t.raw("person")
    names = F.array_compact(F.array(*[F.when(is_blank(c), F.lit(c)) for c in required]))
    return person.select("person_id", "change_ind", F.array_join(names, ", ").alias("missing")) \
        .where(F.col("missing") != "")


def table_preview(t: SourceTables, name: str = "person", n: int = 5) -> DataFrame:
    """At most ``n`` rows of a table, all columns in stored order."""
    return t.raw(name).limit(n)


def _profile(t: SourceTables, name: str) -> DataFrame:
    """One pass per table: group identical rows (combined map-side, so a large group of
    copies crosses the shuffle as one partial count per task), then derive every count from
    the distinct rows and their multiplicities."""
    fields = SCHEMAS[name].fields
    copies = t.raw(name).groupBy(*[f.name for f in fields]).agg(F.count(F.lit(1)).alias("_n"))
    sums = ["sum(_n) AS rows", "count(1) AS distinct_rows"]
    for f in fields:
        sums.append(f"sum(CASE WHEN `{f.name}` IS NULL THEN _n ELSE 0 END) AS `n__{f.name}`")
        empty = f"sum(CASE WHEN `{f.name}` = '' THEN _n ELSE 0 END)" \
            if isinstance(f.dataType, StringType) else "0"
        sums.append(f"CAST({empty} AS BIGINT) AS `e__{f.name}`")
    stack = "stack({n}, {items}) AS (column_name, nulls, empties)".format(
        n=len(fields), items=", ".join(f"'{f.name}', `n__{f.name}`, `e__{f.name}`" for f in fields))
    return copies.agg(*[F.expr(e) for e in sums]).selectExpr(
        f"'{name}' AS table_name", "coalesce(rows, 0) AS rows",
        "coalesce(rows, 0) - distinct_rows AS repeated_rows", stack).selectExpr(
        "table_name", "column_name", "rows", "CAST(coalesce(nulls, 0) AS BIGINT) AS nulls",
        "CAST(coalesce(empties, 0) AS BIGINT) AS empties", "repeated_rows")


def table_quality_report(t: SourceTables, names=TABLE_NAMES) -> DataFrame:
    """Rows, NULLs, empty strings and exactly repeated rows of every column of every table."""
    return reduce(DataFrame.unionByName, [_profile(t, name) for name in names])


def quarantine_reason(columns: list[str]):
    """The first reason a history row cannot take part in a roster, else NULL."""
    reason = F.when(F.col("person_id").isNull(), "null_person")
    if "path_no" in columns:
        reason = reason.when(F.col("path_no").isNull(), "null_path")
    return reason.when(F.col("term").isNotNull() & ~is_valid_term("term"), "bad_term")


def split_bad_rows(t: SourceTables, name: str) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, bad rows with a ``reason`` column) of one table."""
    df = t.raw(name)
    tagged = df.withColumn("reason", quarantine_reason(df.columns))
    return tagged.where(F.col("reason").isNull()).drop("reason"), \
        tagged.where(F.col("reason").isNotNull())


def quarantine_bad_rows(t: SourceTables, clean_folder: str, quarantine_folder: str,
                        names=VALIDATED_TABLES) -> DataFrame:
    """Write good rows to ``<clean_folder>/<table>`` and bad rows with their reason to
    ``<quarantine_folder>/<table>``; return bad-row counts per (table_name, reason).

    Both folders must be new, also for a rerun after a stop: nothing stored is replaced.
    """
    for name in names:
        good, bad = split_bad_rows(t, name)
        good.write.parquet(f"{clean_folder}/{name}")
        bad.write.parquet(f"{quarantine_folder}/{name}")
    spark = t.spark
    counts = [spark.read.parquet(f"{quarantine_folder}/{name}").groupBy("reason")
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"),
                                                           "reason", "rows")
              for name in names]
    return reduce(DataFrame.unionByName, counts)


def bad_row_counts(t: SourceTables, names=VALIDATED_TABLES) -> DataFrame:
    """Bad-row counts per (table_name, reason) without writing anything."""
    counts = []
    for name in names:
        _, bad = split_bad_rows(t, name)
        counts.append(bad.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "reason", "rows"))
    return reduce(DataFrame.unionByName, counts)


#: (table, column) pairs that must name an existing person.
PERSON_REFERENCES = tuple((name, "person_id") for name in TABLE_NAMES
                          if name != "contact_type") + (("advisor_assignment", "advisor_id"),)


def orphan_references(t: SourceTables) -> DataFrame:
    """Rows whose person id (or audit request) does not exist, per (table, column).

    References of all tables are first counted per distinct id in one aggregate, so a hot id crosses
    the shuffle as one partial count per map task and no task holds an aggregate for each table. The
    counts are then joined with the person ids in one outer join. Spark would push an anti join below
    the aggregate, which makes a join and an aggregate for each table again.
    """
    refs = reduce(DataFrame.unionByName, [
        t.read(name, [column]).select(F.lit(number).alias("reference"), F.col(column).alias("id"))
        for number, (name, column) in enumerate(PERSON_REFERENCES)]) \
        .groupBy("id", "reference").agg(F.count(F.lit(1)).alias("n"))
    persons = t.read("person", ["person_id"]).distinct() \
        .select(F.col("person_id").alias("id"), F.lit(True).alias("known"))
    person_orphans = refs.join(persons, "id", "left").where(F.col("known").isNull()) \
        .groupBy("reference").agg(F.sum("n").alias("orphans"))
    requests = t.read("audit_request", ["person_id", "request_no"]).distinct()
    grade_orphans = t.read("audit_gpa", ["person_id", "request_no"]) \
        .groupBy("person_id", "request_no").agg(F.count(F.lit(1)).alias("n")) \
        .join(requests, ["person_id", "request_no"], "left_anti") \
        .agg(F.sum("n").alias("orphans")) \
        .select(F.lit(len(PERSON_REFERENCES)).alias("reference"), "orphans")
    checked = t.spark.createDataFrame(
        [(number, *names) for number, names in enumerate([*PERSON_REFERENCES, ("audit_gpa", "request_no")])],
        "reference int, table_name string, column_name string")
    found = person_orphans.unionByName(grade_orphans)
    return checked.join(found, "reference", "left") \
        .select("table_name", "column_name",
                F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint").alias("orphans"))


def grade_duplicates(t: SourceTables) -> DataFrame:
    """Audit requests with two or more grade rows."""
    return t.read("audit_gpa").groupBy("person_id", "request_no").agg(
        F.count(F.lit(1)).alias("grade_rows"),
        F.countDistinct("gpa").alias("distinct_grades")).where(F.col("grade_rows") >= 2)


def contact_type_misses(t: SourceTables) -> DataFrame:
    """Contact rows per (kind, type_code) whose type has no contact_type row."""
    types = t.read("contact_type", ["kind", "type_code"]).distinct()
    return t.read("contact", ["kind", "type_code"]) \
        .groupBy("kind", "type_code").agg(F.count(F.lit(1)).alias("rows")) \
        .join(types, ["kind", "type_code"], "left_anti")
