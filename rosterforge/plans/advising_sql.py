"""SQL statements of what the advising views return, for DuckDB over the stored tables."""

from __future__ import annotations

from rosterforge.plans.roster_sql import ACTIVE_STUDENTS_SQL, ALL_ADVISOR_ROSTERS_SQL, _roster_sql
from rosterforge.plans.sql_common import CLEAN_TABLES, clean_tables

EXAMPLE_AS_OF = "202220"
EXAMPLE_FROM_TERM, EXAMPLE_TO_TERM = "202120", "202220"

_TERMED = ("advisor_assignment", "student_status", "study_path", "enrolment", "attribute")


def _as_of_prefix(as_of: str) -> str:
    return clean_tables({name: f"(term IS NULL OR term <= '{as_of}')" for name in _TERMED})


def roster_as_of_sql(as_of: str) -> str:
    return _roster_sql(advisor_id=None, all_advisors=True, prefix=_as_of_prefix(as_of))


ROSTER_AS_OF_TERM_SQL = roster_as_of_sql(EXAMPLE_AS_OF)

ADVISOR_ROSTER_CHANGES_SQL = f"""
WITH before AS (SELECT DISTINCT advisor_id, person_id, program, campus
                FROM ({roster_as_of_sql(EXAMPLE_FROM_TERM)})),
after AS (SELECT DISTINCT advisor_id, person_id, program, campus
          FROM ({roster_as_of_sql(EXAMPLE_TO_TERM)}))
SELECT *, 'added' AS change FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
"""

ADVISOR_LOAD_SQL = CLEAN_TABLES + f"""
, roster AS ({ALL_ADVISOR_ROSTERS_SQL}),
cohorts AS (SELECT advisor_id, count(DISTINCT person_id) AS advisees
            FROM advisor_assignment_c WHERE primary_ind = 'Y' GROUP BY advisor_id),
counts AS (SELECT advisor_id, count(DISTINCT person_id) AS students, count(*) AS roster_rows
           FROM roster GROUP BY advisor_id)
SELECT c.advisor_id, c.advisees, coalesce(r.students, 0) AS students,
       coalesce(r.roster_rows, 0) AS roster_rows
FROM cohorts c LEFT JOIN counts r ON r.advisor_id = c.advisor_id
"""

STUDENTS_WITHOUT_ADVISOR_SQL = CLEAN_TABLES + f"""
, students AS ({ACTIVE_STUDENTS_SQL})
SELECT DISTINCT person_id, student_id FROM students s
WHERE NOT EXISTS (SELECT 1 FROM advisor_assignment_c a
                  WHERE a.person_id = s.person_id AND a.primary_ind = 'Y')
"""

CONTACT_COVERAGE_SQL = f"""
WITH roster AS ({ALL_ADVISOR_ROSTERS_SQL})
SELECT advisor_id, count(DISTINCT person_id) AS students,
       count(DISTINCT person_id) FILTER (WHERE emails IS NULL) AS without_email,
       count(DISTINCT person_id) FILTER (WHERE phones IS NULL) AS without_phone
FROM roster GROUP BY advisor_id
"""

INACTIVE_PATH_ADVISEES_SQL = CLEAN_TABLES + f"""
, roster AS ({ALL_ADVISOR_ROSTERS_SQL}),
last_active AS (SELECT person_id, path_no, max(term) FILTER (WHERE status = 'AS') AS last_active
                FROM study_path_c GROUP BY person_id, path_no),
later AS (SELECT s.person_id, s.path_no, max(s.term) AS latest_status_term
          FROM study_path_c s JOIN last_active l ON l.person_id = s.person_id AND l.path_no = s.path_no
          WHERE s.term > l.last_active AND s.status <> 'AS'
          GROUP BY s.person_id, s.path_no)
SELECT DISTINCT r.advisor_id, r.person_id, r.path_no, l.latest_status_term
FROM roster r JOIN later l ON l.person_id = r.person_id AND l.path_no = r.path_no
"""

ROSTER_EXCLUSIONS_SQL = CLEAN_TABLES + f"""
, roster AS ({ALL_ADVISOR_ROSTERS_SQL}),
cohorts AS (SELECT DISTINCT advisor_id, person_id FROM advisor_assignment_c WHERE primary_ind = 'Y'),
missing AS (SELECT * FROM cohorts c WHERE NOT EXISTS (
              SELECT 1 FROM roster r WHERE r.advisor_id = c.advisor_id AND r.person_id = c.person_id)),
step1 AS (
  SELECT p.person_id, p.student_id, p.first_name, p.last_name, s.path_no, s.term
  FROM study_path_c s JOIN person_c p ON p.person_id = s.person_id
  WHERE s.status = 'AS' AND p.change_ind IS NULL AND p.student_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM student_status_c st WHERE st.person_id = p.person_id AND st.status = 'AS')),
step2 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id, person_id, path_no
                                              ORDER BY term DESC NULLS FIRST, last_name ASC NULLS LAST,
                                                       first_name ASC NULLS LAST) AS rn
                 FROM step1) WHERE rn = 1),
step3 AS (
  SELECT * FROM (
    SELECT a.student_id, a.person_id, a.path_no, c.seq_no, c.program, c.campus, c.level,
           row_number() OVER (PARTITION BY a.student_id, a.person_id, a.path_no
                              ORDER BY c.seq_no DESC NULLS FIRST, c.program ASC NULLS LAST,
                                       c.campus ASC NULLS LAST, c.level ASC NULLS LAST,
                                       c.admit_term ASC NULLS LAST) AS rn
    FROM step2 a JOIN curriculum_c c ON c.person_id = a.person_id AND c.path_no = a.path_no
    WHERE c.roll_ind = 'Y' AND c.module = 'LEARNER') WHERE rn = 1),
step4 AS (
  SELECT * FROM (
    SELECT k.advisor_id, s.*, row_number() OVER (
             PARTITION BY k.advisor_id, s.student_id, s.program, s.campus
             ORDER BY s.seq_no DESC NULLS FIRST, s.path_no DESC NULLS FIRST, s.person_id ASC) AS rn4
    FROM step3 s JOIN cohorts k ON k.person_id = s.person_id
    WHERE s.level IN ('PR', 'PP')) WHERE rn4 = 1)
SELECT m.advisor_id, m.person_id,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM study_path_c x WHERE x.person_id = m.person_id AND x.status = 'AS')
      THEN 'no_active_path'
    WHEN NOT EXISTS (SELECT 1 FROM person_c x WHERE x.person_id = m.person_id
                     AND x.change_ind IS NULL AND x.student_id IS NOT NULL) THEN 'no_current_person'
    WHEN NOT EXISTS (SELECT 1 FROM student_status_c x WHERE x.person_id = m.person_id
                     AND x.status = 'AS') THEN 'no_active_status'
    WHEN NOT EXISTS (SELECT 1 FROM step3 x WHERE x.person_id = m.person_id) THEN 'no_learner_curriculum'
    WHEN NOT EXISTS (SELECT 1 FROM step3 x WHERE x.person_id = m.person_id
                     AND x.level IN ('PR', 'PP')) THEN 'level'
    WHEN NOT EXISTS (SELECT 1 FROM step4 x WHERE x.person_id = m.person_id
                     AND x.advisor_id = m.advisor_id) THEN 'displaced'
    ELSE 'no_enrolment' END AS reason
FROM missing m
"""
