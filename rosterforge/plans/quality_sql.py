"""SQL statements of what the source checks return, for DuckDB over the stored tables."""

from __future__ import annotations

from pyspark.sql.types import StringType

from rosterforge.plans.sql_common import CLEAN_TABLES
from rosterforge.sources.schemas import SCHEMAS

MISSING_FIELDS_SQL = """
SELECT person_id, change_ind, missing FROM (
  SELECT person_id, change_ind,
         concat_ws(', ',
           CASE WHEN student_id IS NULL OR student_id = '' THEN 'student_id' END,
           CASE WHEN first_name IS NULL OR first_name = '' THEN 'first_name' END,
           CASE WHEN last_name IS NULL OR last_name = '' THEN 'last_name' END) AS missing
  FROM person) WHERE missing <> ''
"""


def _profile_sql(name: str) -> str:
    parts = []
    for f in SCHEMAS[name].fields:
        empties = (f"count(*) FILTER (WHERE {f.name} = '')"
                   if isinstance(f.dataType, StringType) else "0")
        parts.append(
            f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, CAST({empties} AS BIGINT) AS empties, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows "
            f"FROM {name}")
    return "\nUNION ALL\n".join(parts)


TABLE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_profile_sql(name) for name in SCHEMAS)

_TERM_OK = "regexp_full_match(term, '[0-9]{4}(00|10|20)')"


def _bad_rows_sql(name: str) -> str:
    path = "WHEN path_no IS NULL THEN 'null_path' " if "path_no" in SCHEMAS[name].fieldNames() else ""
    return (f"SELECT '{name}' AS table_name, reason, count(*) AS rows FROM ("
            f"SELECT CASE WHEN person_id IS NULL THEN 'null_person' {path}"
            f"WHEN term IS NOT NULL AND NOT {_TERM_OK} THEN 'bad_term' END AS reason "
            f"FROM {name}_c) WHERE reason IS NOT NULL GROUP BY reason")


QUARANTINE_BAD_ROWS_SQL = CLEAN_TABLES + "\n" + "\nUNION ALL\n".join(
    _bad_rows_sql(name) for name in
    ("advisor_assignment", "student_status", "study_path", "enrolment", "attribute"))

_REFERENCES = [(name, "person_id") for name in SCHEMAS if name != "contact_type"] + \
    [("advisor_assignment", "advisor_id")]

ORPHAN_REFERENCES_SQL = CLEAN_TABLES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) AS orphans FROM {name}_c x "
    f"WHERE NOT EXISTS (SELECT 1 FROM person_c p WHERE p.person_id = x.{col})"
    for name, col in _REFERENCES) + """
UNION ALL
SELECT 'audit_gpa', 'request_no', count(*) FROM audit_gpa_c g
WHERE NOT EXISTS (SELECT 1 FROM audit_request_c r
                  WHERE r.person_id = g.person_id AND r.request_no = g.request_no)
"""

GRADE_DUPLICATES_SQL = CLEAN_TABLES + """
SELECT person_id, request_no, count(*) AS grade_rows, count(DISTINCT gpa) AS distinct_grades
FROM audit_gpa_c GROUP BY person_id, request_no HAVING count(*) >= 2
"""

CONTACT_TYPE_MISSES_SQL = CLEAN_TABLES + """
SELECT kind, type_code, count(*) AS rows FROM contact_c c
WHERE NOT EXISTS (SELECT 1 FROM contact_type_c t WHERE t.kind = c.kind AND t.type_code = c.type_code)
GROUP BY kind, type_code
"""
