"""SQL statements of what the summaries return, for DuckDB over the stored tables."""

from __future__ import annotations

from rosterforge.plans.roster_sql import STUDENT_PROFILES_SQL
from rosterforge.plans.sql_common import CLEAN_TABLES

SHARED_ADVISEES_SQL = CLEAN_TABLES + """
SELECT person_id, count(DISTINCT advisor_id) AS advisors,
       list(DISTINCT advisor_id ORDER BY advisor_id) AS advisor_ids
FROM advisor_assignment_c WHERE primary_ind = 'Y'
GROUP BY person_id HAVING count(DISTINCT advisor_id) >= 2
"""

SHARED_STUDENT_IDS_SQL = CLEAN_TABLES + """
SELECT student_id, count(DISTINCT person_id) AS persons,
       list(DISTINCT person_id ORDER BY person_id) AS person_ids
FROM person_c WHERE change_ind IS NULL AND student_id IS NOT NULL
GROUP BY student_id HAVING count(DISTINCT person_id) >= 2
"""

CURRENT_PERSON_NAMES_SQL = CLEAN_TABLES + """
SELECT DISTINCT person_id, student_id, first_name, last_name FROM person_c WHERE change_ind IS NULL
"""

NAME_CHANGE_HISTORY_SQL = CLEAN_TABLES + """
, rows AS (SELECT DISTINCT * FROM person_c)
SELECT person_id, current_rows, former_ids, former_names FROM (
  SELECT person_id,
         count(*) FILTER (WHERE change_ind IS NULL) AS current_rows,
         count(DISTINCT student_id) FILTER (WHERE change_ind = 'I') AS former_ids,
         count(DISTINCT (first_name, last_name)) FILTER (WHERE change_ind = 'N'
             AND first_name IS NOT NULL AND last_name IS NOT NULL) AS former_names,
         count(*) FILTER (WHERE change_ind IS NOT NULL) AS former_rows
  FROM rows GROUP BY person_id)
WHERE former_rows > 0 OR current_rows > 1
"""

ADVISOR_CHANGE_HISTORY_SQL = CLEAN_TABLES + """
, links AS (
  SELECT person_id, term, advisor_id, min(activity_ts) AS first_seen
  FROM advisor_assignment_c WHERE primary_ind = 'Y' GROUP BY person_id, term, advisor_id)
SELECT person_id, term, advisor_id,
       count(*) OVER (PARTITION BY person_id, term) AS advisors_in_term, first_seen
FROM links
"""

CURRENT_PATH_STATUS_SQL = CLEAN_TABLES + """
, latest AS (
  SELECT person_id, path_no, term FROM (
    SELECT person_id, path_no, term, row_number() OVER (PARTITION BY person_id, path_no
                                                        ORDER BY term DESC NULLS FIRST) AS rn
    FROM study_path_c) WHERE rn = 1)
SELECT l.person_id, l.path_no, l.term,
       list(DISTINCT s.status ORDER BY s.status) FILTER (WHERE s.status IS NOT NULL) AS statuses
FROM latest l JOIN study_path_c s
  ON s.person_id = l.person_id AND s.path_no IS NOT DISTINCT FROM l.path_no
 AND s.term IS NOT DISTINCT FROM l.term
GROUP BY l.person_id, l.path_no, l.term
"""

LATEST_STUDENT_STATUS_SQL = CLEAN_TABLES + """
, latest AS (
  SELECT person_id, term FROM (
    SELECT person_id, term, row_number() OVER (PARTITION BY person_id ORDER BY term DESC NULLS FIRST) AS rn
    FROM student_status_c) WHERE rn = 1)
SELECT l.person_id, l.term,
       coalesce(list(DISTINCT s.status ORDER BY s.status) FILTER (WHERE s.status IS NOT NULL),
                []::VARCHAR[]) AS statuses
FROM latest l JOIN student_status_c s
  ON s.person_id = l.person_id AND s.term IS NOT DISTINCT FROM l.term
GROUP BY l.person_id, l.term
"""

CYCLE_PROGRESSION_SQL = CLEAN_TABLES + """
SELECT person_id, path_no, count(DISTINCT term) AS terms, min(term) AS first_term,
       max(term) AS last_term, min(cycle) AS min_cycle, max(cycle) AS max_cycle
FROM enrolment_c GROUP BY person_id, path_no
"""

ENROLMENT_BY_TERM_SQL = CLEAN_TABLES + """
, programmes AS (
  SELECT person_id, path_no, program FROM (
    SELECT person_id, path_no, program,
           row_number() OVER (PARTITION BY person_id, path_no
                              ORDER BY seq_no DESC NULLS FIRST, program ASC NULLS LAST) AS rn
    FROM curriculum_c) WHERE rn = 1)
SELECT e.term, p.program, count(DISTINCT (e.person_id, e.path_no)) AS paths,
       count(DISTINCT e.person_id) AS persons, avg(e.cycle) AS mean_cycle
FROM enrolment_c e LEFT JOIN programmes p ON p.person_id = e.person_id AND p.path_no = e.path_no
WHERE e.term IS NOT NULL
GROUP BY e.term, p.program
"""

PROGRAM_CHANGES_SQL = CLEAN_TABLES + """
, ranked AS (
  SELECT person_id, path_no, program,
         row_number() OVER (PARTITION BY person_id, path_no
                            ORDER BY seq_no ASC NULLS LAST, program ASC NULLS LAST) AS first_rn,
         row_number() OVER (PARTITION BY person_id, path_no
                            ORDER BY seq_no DESC NULLS FIRST, program ASC NULLS LAST) AS last_rn
  FROM curriculum_c)
SELECT person_id, path_no, count(DISTINCT program) AS programs,
       max(CASE WHEN first_rn = 1 THEN program END) AS first_program,
       max(CASE WHEN last_rn = 1 THEN program END) AS last_program
FROM ranked GROUP BY person_id, path_no HAVING count(DISTINCT program) >= 2
"""

ADMISSION_COHORT_SIZES_SQL = CLEAN_TABLES + """
, firsts AS (
  SELECT * FROM (
    SELECT person_id, path_no, program, admit_term,
           row_number() OVER (PARTITION BY person_id, path_no
                              ORDER BY seq_no ASC NULLS LAST, program ASC NULLS LAST,
                                       admit_term ASC NULLS LAST) AS rn
    FROM curriculum_c) WHERE rn = 1)
SELECT admit_term, program, count(DISTINCT person_id) AS students FROM firsts
GROUP BY admit_term, program
"""

_CURRENT_GRADES = """
, audit AS (
  SELECT person_id, program, request_no FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, program ORDER BY request_no DESC NULLS FIRST) AS rn
    FROM audit_request_c) WHERE rn = 1),
grades AS (
  SELECT a.person_id, a.program, g.gpa FROM audit a
  JOIN audit_gpa_c g ON g.person_id = a.person_id AND g.request_no = a.request_no
  WHERE g.gpa IS NOT NULL)
"""

GPA_BY_PROGRAM_SQL = CLEAN_TABLES + _CURRENT_GRADES + """
SELECT program, count(DISTINCT person_id) AS students, count(gpa) AS grades, avg(gpa) AS mean_gpa,
       min(gpa) AS min_gpa, max(gpa) AS max_gpa
FROM grades GROUP BY program
"""

ATTRIBUTE_CATEGORY_COUNTS_SQL = CLEAN_TABLES + """
, groups AS (
  SELECT person_id, path_no, term,
    max(CASE WHEN code NOT IN ('TSUP', 'SREN', 'QSUP', 'DSUP', 'PROB', 'AUED', 'AUDP', 'AEXT', 'PREP')
             THEN code END) AS scholarship,
    max(CASE WHEN code IN ('TSUP', 'SREN', 'QSUP', 'DSUP') THEN code END) AS standing,
    max(CASE WHEN code = 'PROB' THEN code END) AS grant_code,
    max(CASE WHEN code IN ('AUED', 'AUDP', 'AEXT') THEN code END) AS accounting,
    max(CASE WHEN code = 'PREP' THEN code END) AS grant_shortlist
  FROM attribute_c GROUP BY person_id, path_no, term),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id, path_no
                                                       ORDER BY term DESC NULLS FIRST) AS rn
                          FROM groups) WHERE rn = 1),
cells AS (
  SELECT 'scholarship' AS category, scholarship AS code FROM latest
  UNION ALL SELECT 'standing', standing FROM latest
  UNION ALL SELECT 'grant_code', grant_code FROM latest
  UNION ALL SELECT 'accounting', accounting FROM latest
  UNION ALL SELECT 'grant_shortlist', grant_shortlist FROM latest)
SELECT category, code, count(*) AS paths FROM cells WHERE code IS NOT NULL GROUP BY category, code
"""

REPEATED_EMAIL_ITEMS_SQL = CLEAN_TABLES + """
SELECT e.person_id, e.value AS address, count(*) AS copies
FROM contact_c e JOIN contact_type_c t ON t.kind = e.kind AND t.type_code = e.type_code
WHERE e.kind = 'EMAIL' AND e.status_ind = 'A' AND e.value IS NOT NULL
GROUP BY e.person_id, e.value HAVING count(*) >= 2
"""

YEAR_LEVEL_DISTRIBUTION_SQL = "WITH profiles AS (" + STUDENT_PROFILES_SQL + """)
SELECT program, campus, year_level, count(DISTINCT person_id) AS students FROM profiles
GROUP BY program, campus, year_level
"""

ADVISOR_CASELOAD_BY_TERM_SQL = CLEAN_TABLES + """
SELECT advisor_id, term, count(DISTINCT person_id) AS advisees FROM advisor_assignment_c
WHERE primary_ind = 'Y' GROUP BY advisor_id, term
"""
