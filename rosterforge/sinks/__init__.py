"""Writers: JSON records, delimited text and persisted tables."""
