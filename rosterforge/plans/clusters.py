"""Person records that probably describe the same individual.

Two persons are linked when current person rows of each carry the same student id, or contact
rows of each carry the same value of the same kind. Each shared value links its holders to the
smallest of them (a star), which yields the same components as linking every pair without
emitting all pairs of a large group. Clusters are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.columns import is_unset
from rosterforge.operators.components import connected_components
from rosterforge.sources.tables import SourceTables


def _star_links(holders: DataFrame, value_cols: list[str]) -> DataFrame:
    """Edges from each holder of a shared value to the value's smallest holder."""
    pairs = holders.select(*value_cols, "person_id").distinct()
    smallest = pairs.groupBy(*value_cols).agg(F.min("person_id").alias("hub"))
    return pairs.join(smallest, value_cols).where(F.col("person_id") != F.col("hub")) \
        .select(F.col("person_id").alias("u"), F.col("hub").alias("v"))


def identity_links(t: SourceTables) -> DataFrame:
    """Edges (u, v) between persons sharing a current student id or a contact value."""
    ids = t.read("person", ["person_id", "student_id"], where=is_unset("change_ind")) \
        .where(F.col("student_id").isNotNull())
    contacts = t.read("contact", ["person_id", "kind", "value"]).where(F.col("value").isNotNull())
    return _star_links(ids, ["student_id"]).unionByName(_star_links(contacts, ["kind", "value"]))


def person_identity_clusters(t: SourceTables) -> DataFrame:
    """(person_id, cluster_id, size) for persons in clusters of two or more."""
    components = connected_components(identity_links(t))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").where(F.col("size") >= 2).select(
        F.col("node").alias("person_id"), F.col("component").alias("cluster_id"), "size")
