"""Column expressions agree with plain Python on small built rows, odd ones included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from rosterforge.functions import (
    blank_to_null,
    ceil_divide,
    concat_fields,
    has_suffix,
    is_blank,
    is_valid_term,
    strip_text,
)

SPACES = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_strip_text_matches_python_strip(spark):
    values = [None, "", "  a b  ", "\t　x ", " y ", "z", " ​ ", SPACES]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.s for r in df.select(strip_text("v").alias("s")).collect()]
    assert got == [(v or "").strip() for v in values]
    assert len(SPACES) == 29


def test_small_expressions(spark):
    rows = [("", 1, "202410", "a@uni.example.edu"), (None, 2, "2024AB", "a@UNI.EXAMPLE.EDU"),
            ("x", 5, "20241", None), (" ", None, "202400", "b@uni.example.edu ")]
    df = spark.createDataFrame(rows, "s string, n int, term string, mail string")
    out = df.select(blank_to_null("s").alias("b"), is_blank("s").alias("blank"),
                    ceil_divide("n").alias("level"), is_valid_term("term").alias("ok"),
                    has_suffix("mail", "@uni.example.edu").alias("inst"),
                    concat_fields([F.col("s"), F.col("mail")], " || ").alias("item")).collect()
    assert [r.b for r in out] == [None, None, "x", " "]
    assert [r.blank for r in out] == [True, True, False, False]
    assert [r.level for r in out] == [None if n is None else math.ceil(n / 2)
                                      for n in (1, 2, 5, None)]
    assert [r.ok for r in out] == [True, False, False, True]
    assert [r.inst for r in out] == [True, False, None, False]
    assert [r.item for r in out] == [" || a@uni.example.edu", " || a@UNI.EXAMPLE.EDU", "x || ",
                                     "  || b@uni.example.edu "]
