"""Reading the registrar source database over JDBC, and running bound statements.

Each table is read in parallel ranges of a numeric split column (the person id by default):
the range bounds come from one MIN/MAX query pushed to the database, and Spark issues one
range query per partition. Rows whose split column is NULL are read by the first partition,
so none are lost. Column types are declared, not inferred from the database.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Split column per table; tables not listed are split on ``person_id``.
SPLIT_COLUMNS = {"contact_type": None}


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def jdbc_source(spark: SparkSession, url: str, table: str, schema: StructType,
                properties: Mapping[str, str] | None = None, split: str | None = "person_id",
                num_partitions: int = 64, fetch_size: int = 10000) -> DataFrame:
    """One source table over JDBC, split into ``num_partitions`` ranges of ``split``."""
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size)) \
        .option("customSchema", _ddl(schema))
    for key, value in props.items():
        reader = reader.option(key, value)
    if split is None or num_partitions <= 1:
        return reader.option("dbtable", table).load().select(*schema.fieldNames())
    bounds = spark.read.format("jdbc").option("url", url).options(**props).option(
        "query", f"SELECT MIN({split}) AS lo, MAX({split}) AS hi FROM {table}").load().first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return reader.option("dbtable", table).load().select(*schema.fieldNames())
    return reader.option("dbtable", table).option("partitionColumn", split) \
        .option("lowerBound", str(lo)).option("upperBound", str(int(hi) + 1)) \
        .option("numPartitions", str(num_partitions)).load().select(*schema.fieldNames())


def jdbc_table_reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                      source_names: Mapping[str, str] | None = None,
                      num_partitions: int = 64) -> Callable[[str, StructType], DataFrame]:
    """A table loader for ``SourceTables`` that reads each table from the database.

    ``source_names`` maps our table names to the database's qualified names.
    """
    names = dict(source_names or {})

    def load(name: str, schema: StructType) -> DataFrame:
        split = SPLIT_COLUMNS.get(name, "person_id")
        return jdbc_source(spark, url, names.get(name, name), schema, properties, split,
                           num_partitions)

    return load


def bound_query(spark: SparkSession, sql: str, params: Mapping[str, object]) -> DataFrame:
    """Run a statement with named ``:name`` parameters bound to values."""
    return spark.sql(sql, args=dict(params))
