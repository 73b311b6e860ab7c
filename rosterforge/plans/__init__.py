"""The jobs: DataFrame plans over ``SourceTables``, grouped by subject."""
