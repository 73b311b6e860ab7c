"""Find license notices and full license texts in documents.

Winnowing keeps the smallest n-gram hash of every window of a template as its fingerprints. A
document that holds one is aligned with the template in a narrow band around the hit.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.llm.passages import References, Seeds, find_passages, piece_ngrams, sorted_seeds
from rosterforge.session import job_folder

#: Usual notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


_GNU = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
        "Software Foundation; either version {} of the License, or (at your option) any later version.")
#: Usual headers of source files, by SPDX identifier.
HEADERS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                  "except in compliance with the License. You may obtain a copy of the License at",
    **{f"{short}-{version if '.' in version else version + '.0'}": _GNU.format(name, version)
       for short, name, versions in (
           ("GPL", "General Public License", ("1", "2", "3")),
           ("LGPL", "Library General Public License", ("2",)),
           ("LGPL", "Lesser General Public License", ("2.1", "3")),
           ("AGPL", "Affero General Public License", ("3",))) for version in versions},
}
#: Full texts, one file for each SPDX identifier.
TEXTS = Path(__file__).parent / "license_texts"


def winnowed_seeds(n: int, window: int):
    """Chooses each piece's fingerprints: the smallest hash of every ``window`` n-grams in a row."""
    def choose(_: DataFrame, block: References) -> Seeds:
        grams = [piece_ngrams(words, n) for words in block.words]
        places = [np.unique([at + np.argmin(g[at:at + window])
                             for at in range(max(len(g) - window + 1, min(len(g), 1)))]).astype(np.int64)
                  for g in grams]
        return sorted_seeds([g[p] for g, p in zip(grams, places)], places,
                            [np.ones(len(p), bool) for p in places])
    return choose


def notices(spark: SparkSession) -> DataFrame:
    """``NOTICES`` as a table of templates."""
    return spark.createDataFrame(list(NOTICES.items()), "license string, text string")


def full_texts(spark: SparkSession) -> DataFrame:
    """``HEADERS`` and the files of ``TEXTS`` as a table of templates."""
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame([*HEADERS.items(), *texts], "license string, text string")


def find_all_licenses(docs: DataFrame) -> DataFrame:
    """Notices, headers and full license texts in ``docs``, as ``find_licenses`` gives them.

    Versions of a license resemble each other. Where several match the same passage, those with the
    highest score stay; a passage that licenses have in common is listed for each of them.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "licenses")
    # Long texts need longer fingerprints, as any legal prose shares a few words with them.
    find_licenses(docs, notices(spark)).unionByName(
        find_licenses(docs, full_texts(spark), n=6, window=4, band=32)).write.parquet(folder)
    found = spark.read.parquet(folder)
    a, b = found.alias("a"), found.alias("b")
    shared = F.least("a.end", "b.end") - F.greatest("a.start", "b.start")
    longer = F.greatest(F.col("a.end") - F.col("a.start"), F.col("b.end") - F.col("b.start"))
    return a.join(b, (F.col("a.doc_id") == F.col("b.doc_id")) & (2 * shared > longer)
                  & (F.col("b.score") > F.col("a.score")), "left_anti")


def find_licenses(docs: DataFrame, templates: DataFrame, n: int = 3, window: int = 2,
                  least: float = 0.8, band: int = 8) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that match a template (``license``, ``text``),
    upper and lower case alike, with ``coverage`` of at least ``least``.

    Templates of fewer than ``n`` words are never found. NULL texts hold and match nothing.
    """
    lower = lambda table, key: table.select(key, F.lower("text").alias("text"))
    return find_passages(lower(docs, "doc_id"), lower(templates, "license"), "license", n, least,
                         winnowed_seeds(n, window), band).withColumnRenamed("reference", "license")
