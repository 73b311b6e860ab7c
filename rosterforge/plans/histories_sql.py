"""SQL statements of what the history jobs return, for DuckDB over the stored tables.

They work out the state at every term of the calendar, also where nothing changes.
"""

from __future__ import annotations

from rosterforge.plans.sql_common import CLEAN_TABLES

_GROUPS = """
, path_groups AS (
  SELECT person_id, path_no, term,
         coalesce(list(DISTINCT status ORDER BY status) FILTER (WHERE status IS NOT NULL), []::VARCHAR[]) AS path_statuses
  FROM study_path_c WHERE term IS NOT NULL AND path_no IS NOT NULL GROUP BY ALL),
enrolment_groups AS (
  SELECT person_id, path_no, term, min(cycle) AS cycle
  FROM enrolment_c WHERE term IS NOT NULL AND path_no IS NOT NULL GROUP BY ALL),
attribute_groups AS (
  SELECT person_id, path_no, term,
         max(code) FILTER (WHERE code NOT IN ('TSUP', 'SREN', 'QSUP', 'DSUP', 'PROB', 'AUED', 'AUDP', 'AEXT', 'PREP')) AS scholarship,
         max(code) FILTER (WHERE code IN ('TSUP', 'SREN', 'QSUP', 'DSUP')) AS standing,
         max(code) FILTER (WHERE code = 'PROB') AS grant_code,
         max(code) FILTER (WHERE code IN ('AUED', 'AUDP', 'AEXT')) AS accounting,
         max(code) FILTER (WHERE code = 'PREP') AS grant_shortlist
  FROM attribute_c WHERE term IS NOT NULL AND path_no IS NOT NULL GROUP BY person_id, path_no, term),
paths AS (
  SELECT person_id, path_no, min(term) AS first_term
  FROM (SELECT person_id, path_no, term FROM path_groups UNION ALL SELECT person_id, path_no, term FROM enrolment_groups
        UNION ALL SELECT person_id, path_no, term FROM attribute_groups) GROUP BY ALL)
"""

STUDY_PATH_TIMELINE_SQL = CLEAN_TABLES + _GROUPS + """
, student_groups AS (
  SELECT person_id, term,
         coalesce(list(DISTINCT status ORDER BY status) FILTER (WHERE status IS NOT NULL), []::VARCHAR[]) AS student_statuses
  FROM student_status_c WHERE term IS NOT NULL GROUP BY ALL),
links AS (SELECT DISTINCT person_id, advisor_id, term FROM advisor_assignment_c
          WHERE primary_ind = 'Y' AND term IS NOT NULL),
terms AS (SELECT term FROM path_groups UNION SELECT term FROM enrolment_groups UNION SELECT term FROM attribute_groups
          UNION SELECT term FROM student_groups UNION SELECT term FROM links),
grid AS (SELECT p.person_id, p.path_no, t.term FROM paths p JOIN terms t ON t.term >= p.first_term),
advisors AS (SELECT g.person_id, g.path_no, g.term, list(DISTINCT l.advisor_id ORDER BY l.advisor_id) AS advisor_ids
             FROM grid g JOIN links l ON l.person_id = g.person_id AND l.term <= g.term GROUP BY ALL),
states AS (
  SELECT g.person_id, g.path_no, g.term,
         {'path_statuses': s.path_statuses, 'student_statuses': st.student_statuses, 'cycle': e.cycle,
          'scholarship': a.scholarship, 'standing': a.standing, 'grant_code': a.grant_code,
          'accounting': a.accounting, 'grant_shortlist': a.grant_shortlist, 'advisor_ids': l.advisor_ids} AS state
  FROM grid g
  ASOF LEFT JOIN path_groups s ON s.person_id = g.person_id AND s.path_no = g.path_no AND s.term <= g.term
  ASOF LEFT JOIN enrolment_groups e ON e.person_id = g.person_id AND e.path_no = g.path_no AND e.term <= g.term
  ASOF LEFT JOIN attribute_groups a ON a.person_id = g.person_id AND a.path_no = g.path_no AND a.term <= g.term
  ASOF LEFT JOIN student_groups st ON st.person_id = g.person_id AND st.term <= g.term
  LEFT JOIN advisors l ON l.person_id = g.person_id AND l.path_no = g.path_no AND l.term = g.term),
changes AS (
  SELECT * FROM (SELECT *, row_number() OVER w AS place, lag(state) OVER w AS before
                 FROM states WINDOW w AS (PARTITION BY person_id, path_no ORDER BY term))
  WHERE place = 1 OR state IS DISTINCT FROM before)
SELECT person_id, path_no, term AS from_term,
       lead(term) OVER (PARTITION BY person_id, path_no ORDER BY term) AS to_term,
       state.path_statuses, state.student_statuses, state.cycle, state.scholarship, state.standing,
       state.grant_code, state.accounting, state.grant_shortlist, state.advisor_ids
FROM changes
"""

ROSTER_AT_REQUESTS_SQL = CLEAN_TABLES + _GROUPS + """
, requests AS (SELECT DISTINCT person_id, term FROM advisor_assignment_c),
found AS (
  SELECT r.person_id, r.term AS request_term, p.path_no, e.term AS enrolment_term, e.cycle,
         CAST(ceil(e.cycle / 2) AS BIGINT) AS year_level, a.term AS attribute_term, a.scholarship, a.standing,
         a.grant_code, a.accounting, a.grant_shortlist
  FROM requests r JOIN paths p ON p.person_id = r.person_id
  ASOF LEFT JOIN enrolment_groups e ON e.person_id = r.person_id AND e.path_no = p.path_no AND e.term <= r.term
  ASOF LEFT JOIN attribute_groups a ON a.person_id = r.person_id AND a.path_no = p.path_no AND a.term <= r.term
  WHERE e.term IS NOT NULL OR a.term IS NOT NULL)
SELECT r.person_id, r.term AS request_term, f.* EXCLUDE (person_id, request_term)
FROM requests r LEFT JOIN found f ON f.person_id = r.person_id AND f.request_term = r.term
"""

COHORT_RETENTION_SQL = CLEAN_TABLES + """
, members AS (
  SELECT person_id, path_no, admit_term, coalesce(program, '-') AS program FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, path_no ORDER BY seq_no ASC NULLS LAST,
                                 program ASC NULLS LAST, admit_term ASC NULLS LAST) AS rn
    FROM curriculum_c) WHERE rn = 1 AND admit_term IS NOT NULL),
terms AS (SELECT DISTINCT term FROM enrolment_c WHERE right(term, 2) IN ('10', '20')),
persons AS (
  SELECT m.admit_term, m.program, t.term, m.person_id,
         bool_or(EXISTS (SELECT 1 FROM enrolment_c e WHERE e.person_id = m.person_id
                         AND e.path_no = m.path_no AND e.term = t.term)) AS enrolled,
         bool_or(EXISTS (SELECT 1 FROM student_status_c s WHERE s.person_id = m.person_id
                         AND s.status = 'GR' AND s.term <= t.term)) AS degree
  FROM members m JOIN terms t ON t.term >= m.admit_term GROUP BY ALL)
SELECT admit_term, nullif(program, '-') AS program, term,
       (SELECT count(*) FROM terms x WHERE x.term >= admit_term AND x.term < p.term) AS semester,
       count(*) AS students, count_if(enrolled) AS enrolled, count_if(degree AND NOT enrolled) AS graduated,
       count_if(enrolled) / count(*) AS retention
FROM persons p GROUP BY admit_term, program, term
"""
