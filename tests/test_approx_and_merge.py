"""Approximate reports against exact brute force, the upsert law, and profile clusters."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from statlake.operators import series as ops
from statlake.functions.text import strip_ws
from statlake.operators.clusters import cluster_profiles
from statlake.sinks.tables import merge_latest, read_newest_version
from statlake.sources.tables import read_table

SCHEMA = ("series_id string, year bigint, period string, value string, "
          "footnote_codes string, line_no bigint")


def test_distinct_series_estimate_within_five_percent(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "series_rows")
    approx = {r.year: r.approx_series for r in ops.approx_distinct_series_per_year(lines).collect()}
    exact = {r.year: r.n for r in
             lines.select(strip_ws("series_id").alias("s"), "year")
             .filter((F.col("s") != "") & F.col("year").isNotNull())
             .groupBy("year").agg(F.count_distinct("s").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_quantiles_within_rank_tolerance(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "odd"), "series_rows")
    sums = {}
    for r in ops.yearly_sums(lines).collect():
        if r.series_id and r.year is not None:
            sums.setdefault(r.year, []).append(r.value)
    for row in ops.approx_yearly_sum_quantiles(lines).collect():
        values = sorted(sums[row.year])
        n = len(values)
        assert row.n_series == n
        slack = max(1, 0.01 * n)
        for got, q in ((row.p50, 0.5), (row.p90, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack


def test_merge_in_batches_equals_one_merge(spark, scratch):
    rows = [("A", 2013, "Q01", "1", None, 1), ("A", 2013, "Q01", "2", "R", 4),
            ("B", 2013, "Q02", "5", None, 2), ("A", 2013, "Q01", None, "P", 9),
            ("B", 2013, "Q02", "6", None, 7), ("", 2013, "Q01", "1", None, 3)]
    lines = spark.createDataFrame(rows, SCHEMA)
    once = os.path.join(scratch, "once")
    merge_latest(spark, ops.current_lines(lines), once, ["series_id", "year", "period"], "line_no")
    batched = os.path.join(scratch, "batched")
    for lo, hi in ((0, 3), (3, 6), (6, 10)):
        part = lines.filter((F.col("line_no") > lo) & (F.col("line_no") <= hi))
        merge_latest(spark, ops.current_lines(part), batched, ["series_id", "year", "period"],
                     "line_no")
    merge_latest(spark, ops.current_lines(lines), batched, ["series_id", "year", "period"],
                 "line_no")
    a = sorted(map(tuple, read_newest_version(spark, once).collect()), key=repr)
    b = sorted(map(tuple, read_newest_version(spark, batched).collect()), key=repr)
    assert a == b == [("A", 2013, "Q01", None, "P", 9), ("B", 2013, "Q02", 6.0, None, 7)]


def test_similar_profiles_share_a_cluster(spark):
    rows = []
    line = 0
    for k in range(6):
        for y in range(1990, 2000):
            rising, falling = float(y - 1990) * (k + 1), float(2000 - y) * (k + 1)
            for sid, value in ((f"UP{k}", rising), (f"DOWN{k}", falling)):
                line += 1
                rows.append((sid, y, "Q01", str(value + 100 * k), None, line))
    lines = spark.createDataFrame(rows, SCHEMA)
    got = {r.series_id: r.cluster for r in
           cluster_profiles(ops.series_profiles(lines, 1990, 1999), k=2, seed=3).collect()}
    assert len({got[f"UP{k}"] for k in range(6)}) == 1
    assert len({got[f"DOWN{k}"] for k in range(6)}) == 1
    assert got["UP0"] != got["DOWN0"]
