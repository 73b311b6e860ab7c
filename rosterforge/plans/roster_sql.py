"""SQL statements of what the roster jobs return, for DuckDB over the stored tables.

They state the semantics independently of the DataFrame plans in ``roster.py`` and serve as
their test. Parameters take the job defaults.
"""

from __future__ import annotations

from rosterforge.plans.sql_common import CLEAN_TABLES

EXAMPLE_ADVISOR_ID = 4000000002

ADVISOR_COHORTS_SQL = CLEAN_TABLES + """
SELECT DISTINCT advisor_id, person_id FROM advisor_assignment_c WHERE primary_ind = 'Y'
"""

ADVISEE_COHORT_SQL = CLEAN_TABLES + f"""
SELECT DISTINCT person_id FROM advisor_assignment_c
WHERE primary_ind = 'Y' AND advisor_id = {EXAMPLE_ADVISOR_ID}
"""

CURRENT_AUDIT_SQL = CLEAN_TABLES + """
SELECT person_id, program, request_no FROM (
  SELECT person_id, program, request_no,
         row_number() OVER (PARTITION BY person_id, program ORDER BY request_no DESC NULLS FIRST) AS rn
  FROM audit_request_c) WHERE rn = 1
"""

CURRENT_CYCLE_SQL = CLEAN_TABLES + """
SELECT person_id, path_no, term, cycle, CAST(ceil(cycle / 2) AS BIGINT) AS year_level FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id, path_no
      ORDER BY term DESC NULLS FIRST, cycle ASC NULLS LAST, merit_rank ASC NULLS LAST,
               merit_total ASC NULLS LAST) AS rn
  FROM enrolment_c) WHERE rn = 1
"""

_CATEGORY_SELECT = """
  max(CASE WHEN code NOT IN ('TSUP', 'SREN', 'QSUP', 'DSUP', 'PROB', 'AUED', 'AUDP', 'AEXT', 'PREP')
           THEN code END) AS scholarship,
  max(CASE WHEN code IN ('TSUP', 'SREN', 'QSUP', 'DSUP') THEN code END) AS standing,
  max(CASE WHEN code = 'PROB' THEN code END) AS grant_code,
  max(CASE WHEN code IN ('AUED', 'AUDP', 'AEXT') THEN code END) AS accounting,
  max(CASE WHEN code = 'PREP' THEN code END) AS grant_shortlist
"""

ATTRIBUTE_CATEGORY_HISTORY_SQL = CLEAN_TABLES + f"""
SELECT person_id, path_no, term, {_CATEGORY_SELECT}
FROM attribute_c GROUP BY person_id, path_no, term
"""

CURRENT_ATTRIBUTES_SQL = CLEAN_TABLES + f"""
, groups AS (SELECT person_id, path_no, term, {_CATEGORY_SELECT}
             FROM attribute_c GROUP BY person_id, path_no, term)
SELECT person_id, path_no, term, scholarship, standing, grant_code, accounting, grant_shortlist
FROM (SELECT *, row_number() OVER (PARTITION BY person_id, path_no ORDER BY term DESC NULLS FIRST) AS rn
      FROM groups) WHERE rn = 1
"""

_EMAILS = """
emails AS (
  SELECT person_id,
         string_agg(item, ' // ' ORDER BY main_ind DESC NULLS FIRST, value ASC NULLS LAST, item ASC) AS emails
  FROM (SELECT e.person_id, e.main_ind, e.value,
               coalesce(e.value, '') || ' || ' || coalesce(t.description, '') || ' || ' ||
               CASE WHEN e.main_ind = 'Y' THEN 'PREFERIDO' ELSE 'OTROS' END AS item
        FROM contact_c e JOIN contact_type_c t ON t.kind = e.kind AND t.type_code = e.type_code
        WHERE e.kind = 'EMAIL' AND e.status_ind = 'A')
  GROUP BY person_id)
"""

_PHONE_VERSIONS = """
phone_versions AS (
  SELECT person_id, value, type_code, seq_no, main_ind FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, value, type_code
                                 ORDER BY seq_no DESC NULLS FIRST, main_ind ASC NULLS LAST) AS rn
    FROM contact_c WHERE kind = 'PHONE' AND status_ind IS NULL {primary_only}) WHERE rn = 1)
"""

_PHONES = _PHONE_VERSIONS + """,
phones AS (
  SELECT person_id,
         string_agg(item, ' // ' ORDER BY main_ind ASC NULLS LAST, description ASC NULLS LAST, item ASC) AS phones
  FROM (SELECT v.person_id, v.main_ind, t.description,
               coalesce(v.value, '') || ' || ' || coalesce(t.description, '') || ' || ' ||
               CASE WHEN v.main_ind = 'Y' THEN 'PRIMARIO' ELSE 'OTROS' END AS item
        FROM phone_versions v JOIN contact_type_c t ON t.kind = 'PHONE' AND t.type_code = v.type_code)
  GROUP BY person_id)
"""

EMAIL_ROLLUP_SQL = CLEAN_TABLES + ", " + _EMAILS + "SELECT person_id, emails FROM emails"

PHONE_ROLLUP_SQL = CLEAN_TABLES + ", " + _PHONES.format(primary_only="") + \
    "SELECT person_id, phones FROM phones"

LATEST_PHONE_VERSIONS_SQL = CLEAN_TABLES + ", " + _PHONE_VERSIONS.format(primary_only="") + \
    "SELECT person_id, value AS number, type_code, seq_no, main_ind FROM phone_versions"

# Steps 1-3 of the active-student logic; {cohort} restricts persons, {curriculum_filter} and
# {seq_order} select the variant.
_STUDENT_PATHS = """
step1 AS (
  SELECT p.person_id, p.student_id, p.first_name, p.last_name, s.path_no, s.term
  FROM study_path_c s JOIN person_c p ON p.person_id = s.person_id
  WHERE s.status = 'AS' AND p.change_ind IS NULL AND p.student_id IS NOT NULL {cohort}
    AND EXISTS (SELECT 1 FROM student_status_c st WHERE st.person_id = p.person_id AND st.status = 'AS')),
step2 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id, person_id, path_no
                                 ORDER BY term DESC NULLS FIRST, last_name ASC NULLS LAST,
                                          first_name ASC NULLS LAST) AS rn
    FROM step1) WHERE rn = 1),
step3 AS (
  SELECT * FROM (
    SELECT a.student_id, a.person_id, a.path_no, a.first_name, a.last_name,
           c.seq_no, c.admit_term, c.program, c.campus, c.level,
           row_number() OVER (PARTITION BY a.student_id, a.person_id, a.path_no
                              ORDER BY c.seq_no {seq_order}, c.program ASC NULLS LAST,
                                       c.campus ASC NULLS LAST, c.level ASC NULLS LAST,
                                       c.admit_term ASC NULLS LAST) AS rn
    FROM step2 a JOIN curriculum_c c ON c.person_id = a.person_id AND c.path_no = a.path_no
    WHERE c.roll_ind = 'Y' AND c.module = 'LEARNER' {curriculum_filter})
  WHERE rn = 1 AND level IN ('PR', 'PP'))
"""

_STEP4 = """,
step4 AS (
  SELECT * FROM (
    SELECT {scope_cols} s.*,
           row_number() OVER (PARTITION BY {scope_cols} s.student_id, s.program, s.campus
                              ORDER BY s.seq_no DESC NULLS FIRST, s.path_no DESC NULLS FIRST,
                                       s.person_id ASC) AS rn4,
           row_number() OVER (PARTITION BY {scope_cols} s.student_id, s.person_id
                              ORDER BY s.program DESC NULLS FIRST, s.seq_no DESC NULLS FIRST,
                                       s.path_no DESC NULLS FIRST) AS rn_prog
    FROM step3 s {scope_join})
  WHERE rn4 = 1 {programme_filter})
"""

_BRANCHES = """,
cycle AS (
  SELECT person_id, path_no, term, cycle, merit_rank, merit_total,
         CAST(ceil(cycle / 2) AS BIGINT) AS year_level FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, path_no
        ORDER BY term DESC NULLS FIRST, cycle ASC NULLS LAST, merit_rank ASC NULLS LAST,
                 merit_total ASC NULLS LAST) AS rn
    FROM enrolment_c) WHERE rn = 1),
audit AS (
  SELECT person_id, program, request_no FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, program ORDER BY request_no DESC NULLS FIRST) AS rn
    FROM audit_request_c) WHERE rn = 1),
attr_groups AS (SELECT person_id, path_no, term, """ + _CATEGORY_SELECT + """
                FROM attribute_c GROUP BY person_id, path_no, term),
attrs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id, path_no
                                                      ORDER BY term DESC NULLS FIRST) AS rn
                         FROM attr_groups) WHERE rn = 1),
""" + _EMAILS + ",\n" + _PHONES

_ROSTER_SELECT = """
SELECT {scope_cols} s.person_id, s.student_id, s.first_name, s.last_name, s.admit_term, s.path_no,
       s.program, s.campus, s.seq_no, a.request_no, y.term AS enrolment_term,
       y.path_no AS enrolment_path_no, g.gpa, y.cycle, y.year_level, t.term AS attribute_term,
       t.scholarship, t.standing, t.grant_code, t.accounting, t.grant_shortlist, e.emails,
       ph.phones {merit_cols}
FROM step4 s
JOIN cycle y ON y.person_id = s.person_id AND y.path_no = s.path_no
LEFT JOIN audit a ON a.person_id = s.person_id AND a.program = s.program
LEFT JOIN audit_gpa_c g ON g.person_id = a.person_id AND g.request_no = a.request_no
LEFT JOIN attrs t ON t.person_id = s.person_id AND t.path_no = s.path_no
LEFT JOIN emails e ON e.person_id = s.person_id
LEFT JOIN phones ph ON ph.person_id = s.person_id
"""

_ROSTER_ORDER = """
ORDER BY s.last_name ASC NULLS LAST, s.first_name ASC NULLS LAST, s.student_id ASC NULLS LAST,
         s.program ASC NULLS LAST, s.campus ASC NULLS LAST, g.gpa ASC NULLS LAST
"""


def _roster_sql(advisor_id: int | None = EXAMPLE_ADVISOR_ID, all_advisors: bool = False,
                earliest: bool = False, active_only: bool = False, merit: bool = False,
                primary_phones: bool = False, additional: bool = False,
                prefix: str = CLEAN_TABLES) -> str:
    if advisor_id is not None:
        cohort = ("AND s.person_id IN (SELECT person_id FROM advisor_assignment_c "
                  f"WHERE primary_ind = 'Y' AND advisor_id = {advisor_id})")
    else:
        cohort = ""
    scope_cols = "pairs.advisor_id," if all_advisors else ""
    scope_join = ("JOIN (SELECT DISTINCT advisor_id, person_id FROM advisor_assignment_c "
                  "WHERE primary_ind = 'Y') pairs ON pairs.person_id = s.person_id"
                  if all_advisors else "")
    text = prefix + ",\n" + _STUDENT_PATHS.format(
        cohort=cohort,
        seq_order="ASC NULLS LAST" if earliest else "DESC NULLS FIRST",
        curriculum_filter="AND c.activity = 'ACTIVE'" if active_only else "")
    text += _STEP4.format(scope_cols=scope_cols, scope_join=scope_join,
                          programme_filter="AND rn_prog <> 1" if additional else "")
    text += _BRANCHES.format(primary_only="AND main_ind = 'Y'" if primary_phones else "")
    text += _ROSTER_SELECT.format(
        scope_cols="s.advisor_id," if all_advisors else "",
        merit_cols=", y.merit_rank, y.merit_total" if merit else "")
    if advisor_id is not None and not all_advisors:
        text += _ROSTER_ORDER
    return text


ACTIVE_STUDENTS_SQL = CLEAN_TABLES + ",\n" + _STUDENT_PATHS.format(
    cohort="", seq_order="DESC NULLS FIRST", curriculum_filter="") + """
SELECT person_id, student_id, first_name, last_name, admit_term, path_no, program, campus, seq_no
FROM (SELECT *, row_number() OVER (PARTITION BY student_id, program, campus
                                   ORDER BY seq_no DESC NULLS FIRST, path_no DESC NULLS FIRST,
                                            person_id ASC) AS rn4
      FROM step3) WHERE rn4 = 1
"""

ADVISOR_ROSTER_SQL = _roster_sql()
ALL_ADVISOR_ROSTERS_SQL = _roster_sql(advisor_id=None, all_advisors=True)
STUDENT_PROFILES_SQL = _roster_sql(advisor_id=None)
ADDITIONAL_PROGRAMS_SQL = _roster_sql(additional=True)
FIRST_ADMISSION_SQL = _roster_sql(earliest=True)
ACTIVE_CURRICULUM_ONLY_SQL = _roster_sql(active_only=True)
MERIT_STANDING_SQL = _roster_sql(merit=True)
PRIMARY_PHONES_ONLY_SQL = _roster_sql(primary_phones=True)
