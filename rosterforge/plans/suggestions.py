"""Stored addresses for sign-in addresses that aren't found, so that mistyped ones can be put right.

An edit inserts, deletes or replaces one character. As an address that isn't found always ends in the
institutional suffix, only the part before it (the stem) is searched for. A stored stem is cut into four
pieces, and two edits leave at least two of them whole. So it is filed under the hash of every two
pieces, and only stems that share such a hash are compared. The number of hashes is the same for every
length.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge import rules
from rosterforge.functions.columns import strip_text
from rosterforge.plans.identity import identity_directory, screen_identities
from rosterforge.sources.tables import SourceTables

EDITS = 2
PIECES = 4
#: Characters in the last two pieces together. Addresses of people with the same name differ in a number
#: at the end. Short pieces there keep the stems that share any two pieces few.
TAIL = 6


def _key(stem: Column, size: Column, edited: tuple[int, int], between: int = 0, longer: int = 0) -> Column:
    """Hash of the pieces of a stored stem of ``size`` characters other than the two ``edited`` ones.

    They are read from ``stem``, which is ``longer`` by some characters; pieces between the edited ones
    start ``between`` places further on in it.
    """
    tail = F.least(size, F.lit(TAIL))
    front = size - tail
    cuts = [F.lit(0), F.shiftright(front, 1), front, size - F.shiftright(tail, 1), size]
    kept = []
    for piece in (p for p in range(PIECES) if p not in edited):
        moved = 0 if piece < edited[0] else between if piece < edited[1] else longer
        kept.append(stem.substr(cuts[piece] + moved + 1, cuts[piece + 1] - cuts[piece]))
    return F.xxhash64(size, F.lit(edited[0] * PIECES + edited[1]), *kept)


def _filed(stems: DataFrame) -> DataFrame:
    """Stored ``stems`` with each ``key`` that they are filed under."""
    keys = [_key(F.col("stem"), F.length("stem"), edited) for edited in combinations(range(PIECES), EDITS)]
    return stems.withColumn("key", F.explode(F.array(*keys))).drop("stem", "edits")


def _looked_up(stems: DataFrame) -> DataFrame:
    """``stems`` with each ``key`` under which stems within two edits are filed.

    Between two edited pieces the first edit has moved the text by one place at most, and the second
    one makes up the difference in length. Two edits in one piece count as edits of neighbours.
    """
    def moves(edited: tuple[int, int], longer: int) -> list[int]:
        neighbours = edited[1] - edited[0] == 1
        return [0] if neighbours else [places for places in (-1, 0, 1) if abs(longer - places) <= 1]

    keys = [_key(F.col("stem"), F.length("stem") - longer, edited, between, longer)
            for longer in range(-EDITS, EDITS + 1) for edited in combinations(range(PIECES), EDITS)
            for between in moves(edited, longer)]
    return stems.withColumn("key", F.explode(F.array(*keys))).drop("stem")


def _stems(address: Column, suffix: str) -> Column:
    """The stems of a stored address, each with the edits left after those that turn the rest into
    ``suffix``. Addresses of other domains have none."""
    def cut(length: int) -> Column:
        at = F.length(address) - length
        rest = address.substr(at + 1, F.lit(length))
        return F.struct(address.substr(F.lit(1), at).alias("stem"),
                        (F.lit(EDITS) - F.levenshtein(rest, F.lit(suffix))).alias("edits"))

    lengths = range(max(len(suffix) - EDITS, 0), len(suffix) + EDITS + 1)
    return F.when(address.endswith(suffix), F.array(cut(len(suffix)))) \
        .otherwise(F.filter(F.array(*map(cut, lengths)), lambda c: c["edits"] >= 0))


def address_suggestions(t: SourceTables, requests: DataFrame | None = None,
                        suffix: str = rules.INSTITUTIONAL_SUFFIX) -> DataFrame:
    """Every stored preferred address within two edits of a sign-in address that isn't found.

    ``requests`` are those of ``screen_identities``. Returns the ``address`` without white space at its
    ends, the ``suggestion`` as stored, the ``edits`` between them and the ``person_id`` it signs in.
    """
    missing = screen_identities(t, requests, suffix).where("status = 'not_found'") \
        .select(strip_text("address").alias("address")).distinct()
    stem = F.col("address").substr(F.lit(1), F.length("address") - len(suffix))
    lookups = _looked_up(missing.withColumn("stem", stem))
    filed = _filed(identity_directory(t).select(F.col("address").alias("suggestion"), "person_id")
                   .select("*", F.inline(_stems(F.col("suggestion"), suffix))))
    return lookups.join(filed, "key") \
        .select("address", "suggestion", F.levenshtein("address", "suggestion", EDITS).alias("edits"), "person_id") \
        .where(F.col("edits").between(1, EDITS)).distinct()
