"""SQL statements of what the maintenance and streaming jobs leave in their output tables,
for DuckDB over the stored tables."""

from __future__ import annotations

from rosterforge.plans.roster_sql import _EMAILS, _PHONES
from rosterforge.plans.sql_common import CLEAN_TABLES
from rosterforge.sources.schemas import SCHEMAS

SOURCE_SNAPSHOT_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in SCHEMAS)

CONTACT_STREAM_ROLLUP_SQL = CLEAN_TABLES + ", " + _EMAILS + ",\n" + \
    _PHONES.format(primary_only="") + """
SELECT coalesce(e.person_id, p.person_id) AS person_id, e.emails, p.phones
FROM emails e FULL OUTER JOIN phones p ON p.person_id = e.person_id
"""

ASSIGNMENT_STREAM_COHORTS_SQL = CLEAN_TABLES + """
SELECT advisor_id, count(DISTINCT person_id) AS advisees FROM advisor_assignment_c
WHERE primary_ind = 'Y' GROUP BY advisor_id
"""

CONTACT_CHANGES_PER_DAY_SQL = CLEAN_TABLES + """
SELECT CAST(activity_ts AS DATE) AS day, kind, count(*) AS changes FROM contact_c
GROUP BY CAST(activity_ts AS DATE), kind
"""
