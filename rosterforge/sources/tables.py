"""The source tables of one registrar snapshot, read with declared schemas.

``SourceTables.raw`` gives a table exactly as stored. ``SourceTables.read`` applies the source's
convention that '' is NULL. A predicate passed to ``read`` is applied to the stored values
*before* that conversion, so Spark can push it into the Parquet scan; it must therefore give
the same answer for '' and NULL (equality with a non-empty literal, ``isin`` of non-empty
literals, comparisons on non-string columns).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rosterforge.sources.schemas import SCHEMAS


class SourceTables:
    """Named source tables of one snapshot.

    ``loader`` maps a table name and its declared schema to the stored rows; ``override``
    replaces individual tables by DataFrames (already stored form), for example a streamed
    batch or a table restricted to an earlier state.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str, StructType], DataFrame],
                 override: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self._loader = loader
        self._override = dict(override or {})
        self._raw: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> SourceTables:
        """Tables stored as ``<folder>/<name>.parquet``."""
        base = folder.rstrip("/")

        def load(name: str, schema: StructType) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{base}/{name}.parquet")

        return cls(spark, load)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> SourceTables:
        """Tables given as DataFrames in stored form."""
        def load(name: str, schema: StructType) -> DataFrame:
            raise KeyError(f"table {name!r} was not given")

        return cls(spark, load, frames)

    @property
    def loader(self) -> Callable[[str, StructType], DataFrame]:
        """The function reading one stored table given its declared schema."""
        return self._loader

    def replace(self, **frames: DataFrame) -> SourceTables:
        """A copy in which the named tables are replaced by the given DataFrames."""
        return SourceTables(self.spark, self._loader, {**self._override, **frames})

    def raw(self, name: str) -> DataFrame:
        """The table as stored, with its declared column order and types.

        Each table is resolved once per ``SourceTables``; every branch of a job then starts
        from the same scan, which also lets Spark reuse identical exchanges.
        """
        cached = self._raw.get(name)
        if cached is not None:
            return cached
        schema = SCHEMAS[name]
        df = self._override.get(name)
        if df is None:
            df = self._loader(name, schema)
        if [(f.name, f.dataType) for f in df.schema.fields] != \
                [(f.name, f.dataType) for f in schema.fields]:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        self._raw[name] = df
        return df

    def read(self, name: str, columns: Iterable[str] | None = None,
             where: Column | None = None) -> DataFrame:
        """The table with '' read as NULL in string columns.

        ``columns`` prunes the projection; ``where`` is an empty-safe predicate on the stored
        values, pushed to the scan.
        """
        df = self.raw(name)
        if where is not None:
            df = df.where(where)
        schema = SCHEMAS[name]
        wanted = list(columns) if columns is not None else schema.fieldNames()
        kinds = {f.name: f.dataType for f in schema.fields}
        # One SQL projection keeps the plan identical to blank_to_null and costs one call.
        return df.selectExpr(*[
            f"CASE WHEN `{c}` != '' THEN `{c}` END AS `{c}`" if isinstance(kinds[c], StringType)
            else f"`{c}`" for c in wanted
        ])
