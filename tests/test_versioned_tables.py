"""Merged tables rewrite only what changes, and the manifest log stays short to read."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrameWriter

from statlake.plans.series import merge_series_revisions
from statlake.sinks.tables import complete_versions, merge_latest, read_newest_version, write_version
from statlake.sources.listing import MANIFEST_SCHEMA, newest_manifest, read_manifest_store, save_manifest

SCHEMA = "k string, n long, v string"


def rows_of(table):
    return sorted(map(tuple, table.collect()), key=repr)


def bucket_folders(version):
    return [name for name in os.listdir(version) if name.startswith("bucket=")]


def test_one_key_rewrites_one_bucket(spark, scratch):
    table = os.path.join(scratch, "merged")
    rows = [(f"k{i}", 1, "old") for i in range(200)] + [(None, 1, None)]
    first = merge_latest(spark, spark.createDataFrame(rows, SCHEMA), table, ["k"], "n", buckets=16)
    assert len(bucket_folders(first)) == 16
    second = merge_latest(spark, spark.createDataFrame([("k7", 2, "new"), ("k7", 0, "late")], SCHEMA), table, ["k"], "n")
    assert len(bucket_folders(second)) == 1
    expected = [("k7", 2, "new") if k == "k7" else (k, n, v) for k, n, v in rows]
    assert rows_of(read_newest_version(spark, table)) == sorted(expected, key=repr)
    third = merge_latest(spark, spark.createDataFrame([], SCHEMA), table, ["k"], "n")
    assert bucket_folders(third) == []
    os.remove(os.path.join(third, "_SUCCESS"))  # as if that write had not ended
    assert rows_of(read_newest_version(spark, table)) == sorted(expected, key=repr)


def test_current_lines_are_shuffled_once_to_group_and_once_to_write(spark, scratch, monkeypatch):
    rows = [("A ", 2013, "Q01", "1", None, 1), ("A", 2013, "Q01", None, "R", 4), ("A", 2013, "Q01", "3", None, 2),
            (None, 2013, "Q01", "1", None, 5), ("B", None, "Q01", "1", None, 6), ("B", 2013, " ", "1", None, 7),
            ("B", 2013, "Q02", "6", None, 8), ("B", 2013, "Q02", "6", None, 8)]
    schema = "series_id string, year bigint, period string, value string, footnote_codes string, line_no bigint"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "series_rows.parquet"))
    written, write = [], DataFrameWriter.parquet

    def noted(self, path, *options, **named):
        written.append(self._df)
        write(self, path, *options, **named)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    table = os.path.join(scratch, "curated")
    expected = [("A", 2013, "Q01", None, "R", 4), ("B", 2013, "Q02", 6.0, None, 8)]
    assert rows_of(merge_series_revisions(spark, scratch, table)) == expected
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2 and "rangepartitioning" not in plan
    assert rows_of(merge_series_revisions(spark, scratch, table)) == expected


def test_a_large_bucket_is_written_by_several_tasks(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 40000, numPartitions=8).selectExpr("uuid() AS k", "id AS n", "'v' AS v")
        version = merge_latest(spark, rows, os.path.join(scratch, "one"), ["k"], "n", buckets=1, unique=True)
    finally:
        spark.conf.set(size, before)
    assert bucket_folders(version) == ["bucket=0"]
    assert len([name for name in os.listdir(os.path.join(version, "bucket=0")) if name.startswith("part-")]) > 4
    assert spark.read.parquet(version).count() == 40000


def test_tables_written_whole_or_empty_can_be_merged_into(spark, scratch):
    whole, empty = os.path.join(scratch, "whole"), os.path.join(scratch, "empty")
    write_version(spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], SCHEMA), whole)
    merge_latest(spark, spark.createDataFrame([("b", 2, "z")], SCHEMA), whole, ["k"], "n")
    assert rows_of(read_newest_version(spark, whole)) == [("a", 1, "x"), ("b", 2, "z")]
    merge_latest(spark, spark.createDataFrame([], SCHEMA), empty, ["k"], "n")
    assert rows_of(read_newest_version(spark, empty)) == []
    merge_latest(spark, spark.createDataFrame([("a", 1, "x")], SCHEMA), empty, ["k"], "n")
    assert rows_of(read_newest_version(spark, empty)) == [("a", 1, "x")]


def test_files_of_the_manifest_log_do_not_grow_with_syncs(spark, scratch):
    store = os.path.join(scratch, "manifests")
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    read = []
    for day in range(7):
        saved = start + dt.timedelta(days=day)
        changed = [(f"d{day % 2}/", saved, f"f{day}", None, "i")]
        if day == 5:
            changed = [("d1/", saved, None, None, None)]  # the directory has become empty
        save_manifest(spark.createDataFrame(changed, MANIFEST_SCHEMA).coalesce(1), store, summarise_after=3)
        folders = {os.path.dirname(name) for name in read_manifest_store(spark, store).inputFiles()}
        read.append(len(folders))
    assert len(complete_versions(store)) == 7 and max(read) <= 3
    assert [(r.dir_url, r.name) for r in newest_manifest(read_manifest_store(spark, store)).collect()] == [("d0/", "f6")]
