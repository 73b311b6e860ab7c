"""Record and delimited-text output of result DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe_columns(df: DataFrame) -> list[tuple[int, str]]:
    """(position, name) of each result column, in order."""
    return list(enumerate(df.columns, start=1))


def delimited_lines(df: DataFrame, sep: str = " | ", null_text: str = "None") -> DataFrame:
    """One text line per row: values as text joined by ``sep``, NULL printed as ``null_text``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns]
    return df.select(F.concat_ws(sep, *parts).alias("line"))


def print_delimited(df: DataFrame, sep: str = " | ", null_text: str = "None",
                    max_rows: int = 5) -> int:
    """Print a header, at most ``max_rows`` delimited lines and the count of lines shown.

    Only a bounded number of rows reaches the driver. An empty result prints a notice.
    """
    lines = [r.line for r in delimited_lines(df.limit(max_rows), sep, null_text).collect()]
    if not lines:
        print("No rows.")
        return 0
    print(sep.join(df.columns))
    for line in lines:
        print(line)
    print(f"{len(lines)} row(s)")
    return len(lines)


def json_records(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per row to the new folder ``path``, keeping NULL fields, and return a one-row
    summary with the column list and the total written.

    The total is observed while writing, so the rows are not read a second time.
    """
    from pyspark.sql import Observation

    observed = Observation("records")
    counted = df.observe(observed, F.count(F.lit(1)).alias("total"))
    counted.write.option("ignoreNullFields", "false").json(path)
    total = observed.get["total"]
    return df.sparkSession.createDataFrame(
        [(list(df.columns), int(total))], "columns array<string>, total bigint")


def delimited_file(df: DataFrame, path: str, sep: str = "|", null_text: str = "None") -> None:
    """Write ``df`` to the new folder ``path`` as delimited text with a header, NULL written as ``null_text``."""
    df.write.option("header", "true").option("sep", sep) \
        .option("nullValue", null_text).csv(path)


def row_total(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df``, counted map-side."""
    return df.agg(F.count(F.lit(1)).alias("total"))
