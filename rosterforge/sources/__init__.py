"""Readers of the registrar source: declared schemas over Parquet files or a JDBC database."""

from rosterforge.sources.schemas import SCHEMAS, TABLE_NAMES
from rosterforge.sources.tables import SourceTables

__all__ = ["SCHEMAS", "TABLE_NAMES", "SourceTables"]
