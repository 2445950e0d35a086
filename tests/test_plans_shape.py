"""Physical plan checks: one scan and no join for best_year, broadcast lookups, no Python."""

from __future__ import annotations

from statlake.plans import population as population_plans
from statlake.plans import series as series_plans


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_best_year_scans_once_without_join(spark, small):
    text = plan_text(series_plans.best_year(spark, small))
    assert text.count("FileScan parquet") == 1
    assert "Join" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_best_year_prunes_columns(spark, small):
    text = plan_text(series_plans.best_year(spark, small))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "footnote_codes" not in scan and "line_no" not in scan


def test_lookup_join_is_broadcast(spark, small):
    for job in (population_plans.series_with_lookup, population_plans.series_population_join,
                population_plans.best_year_with_population):
        text = plan_text(job(spark, small))
        assert "BroadcastHashJoin" in text or "BroadcastExchange" in text, job.__name__
        assert "SortMergeJoin" not in text, job.__name__


def test_series_filter_reaches_the_scan(spark, small):
    text = plan_text(population_plans.series_with_lookup(spark, small))
    assert "StringContains(series_id,PRS30006032)" in text


def test_reports_stay_in_the_jvm(spark, small):
    for job in (series_plans.yearly_sum, series_plans.series_coverage,
                population_plans.range_stats, population_plans.range_stats_history):
        text = plan_text(job(spark, small))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_one_series_report_filters_at_the_staged_scan(spark, small, scratch):
    import os

    from statlake.plans import reports
    from statlake.sources.population import nation_snapshot
    from statlake.sources.tables import read_table

    series = reports.stage_series(read_table(spark, small, "series_rows"),
                                  os.path.join(scratch, "staged"))
    snapshot = nation_snapshot(read_table(spark, small, "population_docs"))
    report = reports.snapshot_reports(series, snapshot)[reports.REPORT_3][0]
    text = plan_text(report)
    assert "EqualTo(series_id,PRS30006032)" in text and "EqualTo(period,Q01)" in text
    assert "BroadcastExchange" in text


def test_checked_join_broadcasts_only_under_its_bound(spark):
    from statlake.operators.joins import join_checked

    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 1000, 7).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        under = join_checked(big, small, ["k"], "left_semi", max_rows=1000)
        over = join_checked(big, small, ["k"], "left_semi", max_rows=10)
        assert "BroadcastHashJoin" in plan_text(under)
        assert "BroadcastHashJoin" not in plan_text(over)
        assert sorted(r.k for r in under.collect()) == sorted(r.k for r in over.collect())
        assert under.count() == len(range(0, 1000, 7))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_the_bytes_of_wanted_urls_are_exchanged(spark):
    from statlake.sources.web import TableWeb

    responses = spark.createDataFrame([(f"u{k}", 200, bytearray(b"x")) for k in range(50)],
                                      "url string, status int, content binary")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = TableWeb(responses).fetch(spark.createDataFrame([("u1",), ("none",), ("u1",)], "url string"))
        text = plan_text(found)
        assert text.index("SortMergeJoin") < text.rindex("Exchange hashpartitioning") < text.index("LeftSemi")
        assert sorted((r.url, r.status) for r in found.filter("status = 200").collect()) == [("u1", 200)] * 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
