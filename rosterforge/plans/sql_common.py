"""Shared text of the SQL statements that state, independently of the DataFrame code, what
the jobs return.

The statements are written for DuckDB over views named after the stored source tables. Each
starts with ``CLEAN_TABLES``: one CTE per table, ``<name>_c``, that reads '' as NULL in every
string column, as the jobs do at load.
"""

from __future__ import annotations

from pyspark.sql.types import StringType

from rosterforge.sources.schemas import SCHEMAS


def _clean_cte(name: str, where: str | None = None) -> str:
    cols = ", ".join(
        f"nullif({f.name}, '') AS {f.name}" if isinstance(f.dataType, StringType) else f.name
        for f in SCHEMAS[name].fields)
    condition = f" WHERE {where}" if where else ""
    return f"{name}_c AS (SELECT {cols} FROM {name}{condition})"


def clean_tables(where: dict[str, str] | None = None) -> str:
    """``WITH`` clause defining the cleaned tables, optionally filtering stored rows."""
    where = where or {}
    return "WITH " + ",\n".join(_clean_cte(name, where.get(name)) for name in SCHEMAS)


#: ``WITH`` clause defining the cleaned tables; statements continue with ``, ...`` or SELECT.
CLEAN_TABLES = clean_tables()
