"""Corpus jobs as functions of (spark, folder), over the tables in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.llm import (
    contamination, grammar, licenses, near_duplicates, packing, quality, repeats, resampling, secrets, warc,
    whitening)
from rosterforge.session import job_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and lists the records read back."""
    target = job_folder(spark, "web-archive")
    warc.write_archive(_table(spark, folder, "pages"), target)
    return warc.read_index(spark, target)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that copy benchmark items."""
    return contamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans, and a digest of the pattern spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
                        F.sha2(secrets.written(base), 256).alias("base_sha256"),
                        secrets.written(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document without passages repeated from earlier ones."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _ratios(spark: SparkSession, folder: str, docs: DataFrame) -> quality.Ratios:
    return quality.fit_ratios(docs, _table(spark, folder, "labels").where("quality = 1"), "lang")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document; those labelled good are trusted."""
    docs = _table(spark, folder, "documents")
    return quality.score_documents(docs, _ratios(spark, folder, docs))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and texts in documents, with coverage and place."""
    return licenses.find_all_licenses(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in packed training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as compressed token ids and lists them as read back."""
    target = job_folder(spark, "stored-tokens")
    grammar.write_tokens(_table(spark, folder, "documents"), target)
    return grammar.read_index(spark, target)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings whitened: a row for each vector and component, with the fit's figures."""
    vectors = _table(spark, folder, "embeddings")
    model = whitening.fit(vectors)
    target = job_folder(spark, "whitened-embeddings")
    whitening.whiten(vectors, model).write.parquet(target)
    whitened = spark.read.parquet(target)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    error = whitening.identity_error(whitened, len(model.explained))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")) \
        .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents drawn to look like the benchmark, with the weight of each."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that the quality rules reject. Repeated rows share their verdict."""
    return quality.keep_good(docs, _ratios(spark, folder, docs))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that copy benchmark items."""
    return contamination.drop_leaks(docs, _table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with secrets replaced by a mark."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of ``docs`` in packed training sequences."""
    return packing.pack_documents(docs)
