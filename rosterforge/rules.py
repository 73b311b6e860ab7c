"""Codes, categories, labels and separators that decide roster content.

These values follow the registrar's coding scheme and the roster's packed-contact format. They
are configuration: jobs take them as defaults and accept replacements.
"""

from __future__ import annotations

from dataclasses import dataclass, field

#: Status code of an active student and of an active study path.
ACTIVE_STATUS = "AS"

#: Status code of a student who holds a degree.
GRADUATED_STATUS = "GR"

#: The flag value meaning "yes" in primary, preferred and roll indicators.
YES = "Y"

#: Curriculum rows that count: rolled, in the learner module, at these levels.
LEARNER_MODULE = "LEARNER"
ROSTER_LEVELS = ("PR", "PP")
ACTIVE_CURRICULUM = "ACTIVE"

#: Contact kinds and their status codes.
EMAIL, PHONE = "EMAIL", "PHONE"
ACTIVE_EMAIL_STATUS = "A"

#: Attribute categories: output column -> codes it collects. ``None`` marks the category that
#: holds every other non-NULL code.
ATTRIBUTE_CATEGORIES: dict[str, tuple[str, ...] | None] = {
    "scholarship": None,
    "standing": ("TSUP", "SREN", "QSUP", "DSUP"),
    "grant_code": ("PROB",),
    "accounting": ("AUED", "AUDP", "AEXT"),
    "grant_shortlist": ("PREP",),
}

#: Packed contact strings: parts of an item, items of a person, and the item labels.
PART_SEPARATOR = " || "
ITEM_SEPARATOR = " // "
EMAIL_MAIN_LABEL, PHONE_MAIN_LABEL, OTHER_LABEL = "PREFERIDO", "PRIMARIO", "OTROS"

#: Institutional e-mail domain that sign-in accepts.
INSTITUTIONAL_SUFFIX = "@uni.example.edu"

#: Characters stripped from both ends of a sign-in address: every character for which
#: Python's ``str.isspace`` is true.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

#: Valid term suffixes: summer, first and second semester.
TERM_SUFFIXES = ("00", "10", "20")


@dataclass(frozen=True)
class RosterOptions:
    """Switches for the roster variants; all off gives the standard roster.

    ``earliest_curriculum`` ranks each path's curriculum versions oldest first;
    ``active_curriculum_only`` ignores versions whose activity is not ACTIVE;
    ``merit`` adds the class rank and size of the enrolment row that gives the cycle;
    ``primary_phones_only`` packs only phones flagged primary;
    ``additional_programs_only`` keeps students' second and further programmes.
    """

    earliest_curriculum: bool = False
    active_curriculum_only: bool = False
    merit: bool = False
    primary_phones_only: bool = False
    additional_programs_only: bool = False
    categories: dict[str, tuple[str, ...] | None] = field(
        default_factory=lambda: dict(ATTRIBUTE_CATEGORIES))
