"""Declared schemas of the registrar source tables.

Every column is nullable and no key is assumed unique: history tables carry repeated rows and
repeated keys with different values.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


_LONG, _INT, _STR, _DBL = LongType(), IntegerType(), StringType(), DoubleType()
_TS, _DATE = TimestampNTZType(), DateType()

SCHEMAS: dict[str, StructType] = {
    "advisor_assignment": _schema(
        ("person_id", _LONG), ("advisor_id", _LONG), ("term", _STR), ("primary_ind", _STR),
        ("activity_ts", _TS)),
    "person": _schema(
        ("person_id", _LONG), ("student_id", _STR), ("first_name", _STR), ("last_name", _STR),
        ("change_ind", _STR), ("activity_ts", _TS)),
    "person_bio": _schema(
        ("person_id", _LONG), ("legal_name", _STR), ("birth_date", _DATE)),
    "student_status": _schema(
        ("person_id", _LONG), ("term", _STR), ("status", _STR)),
    "study_path": _schema(
        ("person_id", _LONG), ("path_no", _INT), ("term", _STR), ("status", _STR)),
    "curriculum": _schema(
        ("person_id", _LONG), ("path_no", _INT), ("seq_no", _LONG), ("admit_term", _STR),
        ("program", _STR), ("campus", _STR), ("level", _STR), ("roll_ind", _STR),
        ("module", _STR), ("activity", _STR), ("activity_ts", _TS)),
    "audit_request": _schema(
        ("person_id", _LONG), ("request_no", _LONG), ("program", _STR), ("request_ts", _TS)),
    "audit_gpa": _schema(
        ("person_id", _LONG), ("request_no", _LONG), ("gpa", _DBL)),
    "enrolment": _schema(
        ("person_id", _LONG), ("path_no", _INT), ("term", _STR), ("cycle", _INT),
        ("merit_rank", _INT), ("merit_total", _INT)),
    "attribute": _schema(
        ("person_id", _LONG), ("path_no", _INT), ("term", _STR), ("code", _STR),
        ("activity_ts", _TS)),
    "contact": _schema(
        ("contact_id", _LONG), ("person_id", _LONG), ("kind", _STR), ("seq_no", _LONG),
        ("value", _STR), ("type_code", _STR), ("main_ind", _STR), ("status_ind", _STR),
        ("activity_ts", _TS)),
    "contact_type": _schema(
        ("kind", _STR), ("type_code", _STR), ("description", _STR)),
}

#: Tables in the order the source lists them.
TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

#: The change timestamp of each table that has one; the other tables carry no timestamp.
CHANGE_TIMESTAMPS: dict[str, str] = {
    "advisor_assignment": "activity_ts",
    "person": "activity_ts",
    "curriculum": "activity_ts",
    "audit_request": "request_ts",
    "attribute": "activity_ts",
    "contact": "activity_ts",
}

#: A batch of sign-in requests to screen.
REQUEST_SCHEMA = _schema(("request_id", _LONG), ("address", _STR))
