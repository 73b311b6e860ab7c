"""SQL statements of what the identity jobs return, for DuckDB over the stored tables."""

from __future__ import annotations

from rosterforge.plans.sql_common import CLEAN_TABLES

EXAMPLE_ADDRESS = "asesoria.general@uni.example.edu"

_IDENTITIES = """
identities AS (
  SELECT e.value AS address, e.person_id, b.legal_name
  FROM contact_c e JOIN person_bio_c b ON b.person_id = e.person_id
  WHERE e.kind = 'EMAIL' AND e.main_ind = 'Y' AND e.value IS NOT NULL),
directory AS (
  SELECT address, person_id, legal_name FROM (
    SELECT *, row_number() OVER (PARTITION BY address
                                 ORDER BY person_id ASC NULLS LAST, legal_name ASC NULLS LAST) AS rn
    FROM identities) WHERE rn = 1)
"""

RESOLVE_IDENTITY_SQL = CLEAN_TABLES + ", " + _IDENTITIES + f"""
SELECT person_id, legal_name FROM directory WHERE address = '{EXAMPLE_ADDRESS}'
"""

IDENTITY_DIRECTORY_SQL = CLEAN_TABLES + ", " + _IDENTITIES + """
SELECT address, person_id, legal_name FROM directory
"""

# White space stripped from sign-in addresses: the characters for which Python's str.isspace
# is true, given as code points.
_SPACE_CODES = (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195,
                8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288)
_SPACES = " || ".join(f"chr({c})" for c in _SPACE_CODES)

SCREEN_IDENTITIES_SQL = CLEAN_TABLES + ", " + _IDENTITIES + f""",
requests AS (
  SELECT contact_id AS request_id, value AS address,
         trim(coalesce(value, ''), {_SPACES}) AS typed
  FROM contact_c WHERE kind = 'EMAIL'),
labelled AS (
  SELECT r.request_id, r.address, d.person_id, d.legal_name,
         CASE WHEN r.typed = '' THEN 'blank'
              WHEN NOT ends_with(r.typed, '@uni.example.edu') THEN 'wrong_domain'
              WHEN d.person_id IS NULL THEN 'not_found'
              ELSE 'ok' END AS status
  FROM requests r LEFT JOIN directory d ON d.address = r.typed)
SELECT request_id, address, status,
       CASE WHEN status = 'ok' THEN person_id END AS person_id,
       CASE WHEN status = 'ok' THEN legal_name END AS legal_name
FROM labelled
"""

PREFERRED_ADDRESS_CONFLICTS_SQL = CLEAN_TABLES + """
SELECT value AS address, count(DISTINCT person_id) AS persons,
       list(DISTINCT person_id ORDER BY person_id) AS person_ids
FROM contact_c WHERE kind = 'EMAIL' AND main_ind = 'Y' AND value IS NOT NULL
GROUP BY value HAVING count(DISTINCT person_id) >= 2
"""

ADVISOR_DIRECTORY_SQL = CLEAN_TABLES + """
SELECT a.advisor_id,
       (SELECT min(legal_name) FROM person_bio_c b WHERE b.person_id = a.advisor_id) AS legal_name,
       (SELECT min(value) FROM contact_c c
        WHERE c.person_id = a.advisor_id AND c.kind = 'EMAIL' AND c.main_ind = 'Y'
          AND c.status_ind = 'A' AND ends_with(c.value, '@uni.example.edu')) AS address
FROM (SELECT DISTINCT advisor_id FROM advisor_assignment_c WHERE primary_ind = 'Y') a
"""
