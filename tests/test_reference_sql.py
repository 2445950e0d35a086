"""Each job against its DuckDB statement over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from statlake.plans import listing as listing_plans
from statlake.plans import population as population_plans
from statlake.plans import series as series_plans

TABLES = ["series_rows", "population_docs", "listing_pages", "manifests", "remote_files"]

CASES = [
    (series_plans.best_year, series_plans.BEST_YEAR_SQL),
    (series_plans.yearly_sum, series_plans.YEARLY_SUM_SQL),
    (series_plans.partition_max, series_plans.PARTITION_MAX_SQL),
    (series_plans.best_year_quarters, series_plans.BEST_YEAR_QUARTERS_SQL),
    (series_plans.series_range_stats, series_plans.SERIES_RANGE_STATS_SQL),
    (series_plans.duplicate_series_keys, series_plans.DUPLICATE_SERIES_KEYS_SQL),
    (series_plans.series_quality_report, series_plans.SERIES_QUALITY_REPORT_SQL),
    (series_plans.series_coverage, series_plans.SERIES_COVERAGE_SQL),
    (series_plans.strip_whitespace, series_plans.STRIP_WHITESPACE_SQL),
    (series_plans.cast_double, series_plans.CAST_DOUBLE_SQL),
    (series_plans.first_seen_order, series_plans.FIRST_SEEN_ORDER_SQL),
    (series_plans.merge_series_revisions, series_plans.MERGE_SERIES_REVISIONS_SQL),
    (series_plans.best_year_latest_values, series_plans.BEST_YEAR_LATEST_VALUES_SQL),
    (series_plans.series_trend_forecast, series_plans.SERIES_TREND_FORECAST_SQL),
    (series_plans.approx_heavy_series, series_plans.APPROX_HEAVY_SERIES_SQL),
    (series_plans.series_yoy_change, series_plans.SERIES_YOY_CHANGE_SQL),
    (population_plans.range_stats, population_plans.RANGE_STATS_SQL),
    (population_plans.read_json_records, population_plans.READ_JSON_RECORDS_SQL),
    (population_plans.json_field, population_plans.JSON_FIELD_SQL),
    (population_plans.latest_population, population_plans.LATEST_POPULATION_SQL),
    (population_plans.range_stats_per_endpoint, population_plans.RANGE_STATS_PER_ENDPOINT_SQL),
    (population_plans.range_stats_history, population_plans.RANGE_STATS_HISTORY_SQL),
    (population_plans.population_duplicate_years,
     population_plans.POPULATION_DUPLICATE_YEARS_SQL),
    (population_plans.repeated_fetches, population_plans.REPEATED_FETCHES_SQL),
    (population_plans.series_with_lookup, population_plans.SERIES_WITH_LOOKUP_SQL),
    (population_plans.series_population_join, population_plans.SERIES_POPULATION_JOIN_SQL),
    (population_plans.lookup_miss_years, population_plans.LOOKUP_MISS_YEARS_SQL),
    (population_plans.best_year_with_population, population_plans.BEST_YEAR_WITH_POPULATION_SQL),
    (population_plans.query_string, population_plans.QUERY_STRING_SQL),
    (population_plans.load_population_history, population_plans.LOAD_POPULATION_HISTORY_SQL),
    (population_plans.population_revisions, population_plans.POPULATION_REVISIONS_SQL),
    (population_plans.population_trend_forecast, population_plans.POPULATION_TREND_FORECAST_SQL),
    (listing_plans.read_manifest, listing_plans.READ_MANIFEST_SQL),
]


def _norm(value):
    if hasattr(value, "timestamp"):
        return value.timestamp()
    return value


def _sort_key(row):
    return repr(tuple(f"{v:.6g}" if isinstance(v, float) else v for v in row))


def _rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    got = job(spark, folder).collect()
    want = con.execute(sql).fetchall()
    got_rows, want_rows = _rows(got), _rows(want)
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)
