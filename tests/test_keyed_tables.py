"""Keyed tables under changed settings and after a stop in the middle of an update."""

from __future__ import annotations

import pytest

from rosterforge.sinks.tables import KeyedTable


def rows_of(table):
    return sorted(tuple(r) for r in table.read().select("k", "v").collect())


@pytest.fixture()
def partitions(spark):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    yield lambda n: spark.conf.set(setting, str(n))
    spark.conf.set(setting, before)


def test_update_under_another_partition_setting_keeps_other_rows(spark, scratch_dir, partitions):
    path = scratch_dir + "/table"
    partitions(4)
    KeyedTable(spark, path, ["k"]).overwrite(spark.range(20).selectExpr("id AS k", "'old' AS v"))
    partitions(6)
    new = spark.range(3).selectExpr("id AS k", "'new' AS v")
    KeyedTable(spark, path, ["k"]).replace_keys(new, new.select("k"))
    assert rows_of(KeyedTable(spark, path, ["k"])) == \
        [(k, "new" if k < 3 else "old") for k in range(20)]


def test_a_swap_that_was_cut_short_is_finished_on_the_next_read(spark, scratch_dir, monkeypatch):
    path = scratch_dir + "/table"
    KeyedTable(spark, path, ["k"], 1).overwrite(spark.range(9).selectExpr("id AS k", "'old' AS v"))

    def stopped(table, staging):
        # The old bucket is gone and the new one has not arrived.
        spark.createDataFrame([], "k long, v string, _marker boolean, _bucket int") \
            .write.mode("overwrite").partitionBy("_bucket").parquet(path)
        raise KeyboardInterrupt
    new = spark.range(1).selectExpr("id AS k", "'new' AS v")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(KeyedTable, "_swap", stopped)
        KeyedTable(spark, path, ["k"]).replace_keys(new, new.select("k"))
    assert rows_of(KeyedTable(spark, path, ["k"])) == [(0, "new"), *((k, "old") for k in range(1, 9))]


def test_each_bucket_is_written_as_one_file(spark, scratch_dir):
    path = scratch_dir + "/table"

    def buckets_and_files() -> tuple[int, int]:
        files = [row[0] for row in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()]
        return len({file.rsplit("/", 1)[0] for file in files}), len(files)
    table = KeyedTable(spark, path, ["k"], 3)
    table.overwrite(spark.range(0, 90, 1, 6).selectExpr("id AS k", "'old' AS v"))
    assert buckets_and_files() == (3, 3)
    new = spark.range(0, 90, 1, 6).selectExpr("id AS k", "'new' AS v")
    table.replace_keys(new, new.select("k"))
    assert buckets_and_files() == (3, 3)
