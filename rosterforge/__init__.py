"""Current-state student profiles and advising rosters from registrar history tables, on Spark.

The package turns append-only history tables (study paths, curriculum versions, enrolments,
attributes, contacts) into current-state views: the latest row per key, coded attributes
pivoted into categories, contact details packed in a fixed order, and the advising roster that
joins them for one advisor or for every advisor in one job.

Layout:

- ``sources``: declared schemas, Parquet and JDBC readers, bound SQL statements.
- ``functions``: column expressions (empty-to-NULL, NULL-safe concatenation, term checks).
- ``operators``: reusable DataFrame operators (latest row per key, category pivot, ordered lists,
  connected components).
- ``plans``: the jobs themselves, grouped by subject.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``sinks``: JSON records, delimited text and persisted tables.
"""

__version__ = "0.1.0"
