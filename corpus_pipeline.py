"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder). Its result is written as Parquet and read again
as the next stage's documents, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterforge.llm import jobs
from rosterforge.session import job_folder

STAGES = [
    ("quality_rules", jobs.keep_good_documents),
    ("near_duplicates", jobs.keep_one_near_duplicate),
    ("benchmark_leaks", jobs.drop_benchmark_leaks),
    ("secrets", jobs.redact_secrets),
    ("packing", jobs.pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; returns the last one's result."""
    target = job_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
