"""Sign-in identities: from a preferred e-mail address to a person and legal name.

Sign-in strips white space from the typed address, requires the institutional domain, and
looks the address up among stored preferred e-mail rows, ignoring their status, among persons
who have a legal-name record. When several persons hold the address, the smallest person id
wins, then the smallest legal name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge import rules
from rosterforge.functions.columns import has_suffix, strip_text
from rosterforge.operators.latest import latest_per_key
from rosterforge.operators.relational import first_match
from rosterforge.sources.tables import SourceTables


def _identity_order():
    """Smallest person id first, then smallest legal name with NULL last."""
    return [F.col("person_id").asc_nulls_last(), F.col("legal_name").asc_nulls_last()]


def _preferred_addresses(t: SourceTables) -> DataFrame:
    return t.read("contact", ["person_id", "value"],
                  where=(F.col("kind") == rules.EMAIL) & (F.col("main_ind") == rules.YES)) \
        .where(F.col("value").isNotNull())


def _identities(t: SourceTables) -> DataFrame:
    """Every (address, person_id, legal_name) sign-in could return."""
    bios = t.read("person_bio", ["person_id", "legal_name"])
    return _preferred_addresses(t).join(bios, "person_id") \
        .select(F.col("value").alias("address"), "person_id", "legal_name")


def resolve_identity(t: SourceTables, address: str | None) -> DataFrame:
    """At most one (person_id, legal_name) for a typed address; no row when none matches."""
    typed = (address or "").strip()
    matches = _identities(t).where(F.col("address") == F.lit(typed)) if typed \
        else _identities(t).where(F.lit(False))
    return first_match(matches.select("person_id", "legal_name"), _identity_order())


def identity_directory(t: SourceTables) -> DataFrame:
    """Every stored preferred address, as stored, with the identity sign-in gives it."""
    return latest_per_key(_identities(t), ["address"], _identity_order())


def screen_identities(t: SourceTables, requests: DataFrame | None = None,
                      suffix: str = rules.INSTITUTIONAL_SUFFIX) -> DataFrame:
    """Label each sign-in request ``blank``, ``wrong_domain``, ``not_found`` or ``ok``.

    ``requests`` has (request_id, address); by default every stored e-mail row is screened,
    with its contact id as request id. Identities come from one join with the directory, not
    one lookup per request.
    """
    if requests is None:
        requests = t.read("contact", ["contact_id", "value"], where=F.col("kind") == rules.EMAIL) \
            .select(F.col("contact_id").alias("request_id"), F.col("value").alias("address"))
    typed = requests.withColumn("__typed", strip_text("address"))
    # Only well-formed institutional addresses are looked up; blank and foreign ones are
    # labelled without a join, so a mass of identical blank requests never meets in one task.
    lookup = (F.col("__typed") != "") & has_suffix("__typed", suffix)
    directory = identity_directory(t).withColumnRenamed("address", "__typed")
    found = typed.where(lookup).join(directory, "__typed", "left") \
        .select("request_id", "address", F.when(F.col("person_id").isNull(), "not_found")
                .otherwise("ok").alias("status"), "person_id", "legal_name")
    rejected = typed.where(~lookup).select(
        "request_id", "address",
        F.when(F.col("__typed") == "", "blank").otherwise("wrong_domain").alias("status"),
        F.lit(None).cast("bigint").alias("person_id"),
        F.lit(None).cast("string").alias("legal_name"))
    return found.unionByName(rejected)


def preferred_address_conflicts(t: SourceTables) -> DataFrame:
    """Preferred addresses held by two or more persons, which make sign-in ambiguous."""
    pairs = _preferred_addresses(t).select(F.col("value").alias("address"), "person_id").distinct()
    return pairs.groupBy("address").agg(
        F.count("person_id").alias("persons"),
        F.array_sort(F.collect_list("person_id")).alias("person_ids")) \
        .where(F.col("persons") >= 2)


def advisor_directory(t: SourceTables, suffix: str = rules.INSTITUTIONAL_SUFFIX) -> DataFrame:
    """Every advisor with legal name and active preferred institutional address."""
    from rosterforge.plans.roster import advisor_cohorts

    advisors = advisor_cohorts(t).select("advisor_id").distinct()
    names = t.read("person_bio", ["person_id", "legal_name"]).groupBy("person_id") \
        .agg(F.min("legal_name").alias("legal_name"))
    addresses = t.read("contact", ["person_id", "value"],
                       where=(F.col("kind") == rules.EMAIL) & (F.col("main_ind") == rules.YES)
                       & (F.col("status_ind") == rules.ACTIVE_EMAIL_STATUS)) \
        .where(has_suffix("value", suffix)) \
        .groupBy("person_id").agg(F.min("value").alias("address"))
    return advisors \
        .join(names.withColumnRenamed("person_id", "advisor_id"), "advisor_id", "left") \
        .join(addresses.withColumnRenamed("person_id", "advisor_id"), "advisor_id", "left") \
        .select("advisor_id", "legal_name", "address")
