"""Jobs over the series lines of a folder of landed tables.

Each function takes ``(spark, tables_dir)`` and returns the job's DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the landed
tables (registered as views under their table names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statlake.functions.text import strip_ws
from statlake.operators import series as ops
from statlake.operators.sequence import number_rows
from statlake.session import fresh_dir
from statlake.sinks.tables import merge_latest, read_newest_version
from statlake.sources.series import clean_series
from statlake.sources.tables import SERIES_ROWS, read_table, spread


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SERIES_ROWS)


def best_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series' best year or years by exact yearly sum."""
    return ops.best_year(_lines(spark, tables_dir))


def yearly_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact yearly sums per (series, year) with line counts."""
    return ops.yearly_sums(_lines(spark, tables_dir))


def partition_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest yearly sum per series."""
    return ops.partition_max(_lines(spark, tables_dir))


def best_year_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best year counting the four quarters only."""
    return ops.best_year_quarters(_lines(spark, tables_dir))


def best_year_double_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best year with binary floating-point sums."""
    return ops.best_year_double_sum(_lines(spark, tables_dir))


def series_range_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of yearly sums, 2013 to 2018."""
    return ops.series_range_stats(_lines(spark, tables_dir))


def duplicate_series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys published on several lines."""
    return ops.duplicate_series_keys(_lines(spark, tables_dir))


def series_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a missing id, year or value."""
    return ops.series_quality_report(_lines(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year span, gaps and annual flag per series."""
    return ops.series_coverage(_lines(spark, tables_dir))


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_no with series_id and period trimmed of Unicode white space."""
    return _lines(spark, tables_dir).select(
        "line_no", strip_ws("series_id").alias("series_id"), strip_ws("period").alias("period"))


def cast_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_no with value read strictly as a double."""
    return clean_series(_lines(spark, tables_dir)).select("line_no", "value")


def load_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the series lines, write them as Parquet, and return the written table.

    The write is one job: an unreadable value fails it and nothing is committed.
    """
    target = out_dir or fresh_dir(spark, "series-clean")
    (clean_series(spread(_lines(spark, tables_dir)))
     .select("series_id", "year", "period", "value", "footnote_codes", "line_no")
     .write.mode("errorifexists").parquet(target))
    return spark.read.parquet(target)


def first_seen_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series in order of first appearance, with a gap-free rank."""
    firsts = ops.first_seen(_lines(spark, tables_dir))
    return number_rows(firsts, ["first_line_no"], "seen_rank").select(
        "series_id", "first_line_no", "seen_rank")


def merge_series_revisions(spark: SparkSession, tables_dir: str,
                           table_dir: str | None = None) -> DataFrame:
    """Upsert all series lines into a curated table and return its current version."""
    target = table_dir or fresh_dir(spark, "series-curated")
    merge_latest(spark, ops.current_lines(_lines(spark, tables_dir)), target,
                 keys=["series_id", "year", "period"], order="line_no", unique=True)
    return read_newest_version(spark, target)


def best_year_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best year per series over current (revised) values only."""
    return ops.best_year_of_current(ops.current_values(_lines(spark, tables_dir)))


def approx_distinct_series_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct series per year."""
    return ops.approx_distinct_series_per_year(_lines(spark, tables_dir))


def approx_yearly_sum_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of yearly sums per year."""
    return ops.approx_yearly_sum_quantiles(_lines(spark, tables_dir))


def approx_heavy_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series holding at least 1% of all lines."""
    return ops.heavy_series(_lines(spark, tables_dir))


def series_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear trend per series over 1990-2023 and its 2024 forecast."""
    return ops.series_trend_forecast(_lines(spark, tables_dir))


def series_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 8,
                            seed: int = 7) -> DataFrame:
    """Cluster series by the shape of their yearly profiles (k-means on z-scores)."""
    from statlake.operators.clusters import cluster_profiles

    return cluster_profiles(ops.series_profiles(_lines(spark, tables_dir)), k=k, seed=seed)


def series_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of every series' yearly sum."""
    return ops.year_over_year(_lines(spark, tables_dir))


# Leading or trailing Unicode white space, in DuckDB's RE2 syntax.
_TRIM = r"'^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$'"

_CLEAN_LINES_SQL = f"""
lines AS (
  SELECT regexp_replace(series_id, {_TRIM}, '', 'g') AS series_id, year,
         regexp_replace(period, {_TRIM}, '', 'g') AS period,
         CAST(regexp_replace(value, {_TRIM}, '', 'g') AS DECIMAL(28,6)) AS value,
         footnote_codes, line_no
  FROM series_rows)"""

YEARLY_SUM_SQL = f"""
WITH {_CLEAN_LINES_SQL}
SELECT series_id, year, CAST(coalesce(sum(value), 0) AS DOUBLE) AS value, count(*) AS n_lines
FROM lines GROUP BY series_id, year
"""

_BEST_OF = """
best AS (
  SELECT series_id, year, value, max(value) OVER (PARTITION BY series_id) AS top
  FROM sums WHERE series_id IS NOT NULL AND series_id <> '')
SELECT series_id, year, CAST(value AS DOUBLE) AS value FROM best
WHERE value = top AND year IS NOT NULL
"""

BEST_YEAR_SQL = f"""
WITH {_CLEAN_LINES_SQL},
sums AS (SELECT series_id, year, coalesce(sum(value), 0) AS value FROM lines GROUP BY ALL),
{_BEST_OF}"""

BEST_YEAR_QUARTERS_SQL = f"""
WITH {_CLEAN_LINES_SQL},
sums AS (SELECT series_id, year, coalesce(sum(value), 0) AS value FROM lines
         WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') GROUP BY ALL),
{_BEST_OF}"""

PARTITION_MAX_SQL = f"""
WITH {_CLEAN_LINES_SQL},
sums AS (SELECT series_id, year, coalesce(sum(value), 0) AS value FROM lines GROUP BY ALL)
SELECT series_id, CAST(max(value) AS DOUBLE) AS max_value, count(*) AS n_years
FROM sums WHERE series_id IS NOT NULL AND series_id <> '' GROUP BY series_id
"""

SERIES_RANGE_STATS_SQL = f"""
WITH {_CLEAN_LINES_SQL},
sums AS (SELECT series_id, year, CAST(coalesce(sum(value), 0) AS DOUBLE) AS value
         FROM lines GROUP BY ALL)
SELECT series_id, count(*) AS n_years, avg(value) AS mean, stddev_samp(value) AS stddev
FROM sums WHERE series_id IS NOT NULL AND series_id <> '' AND year BETWEEN 2013 AND 2018
GROUP BY series_id
"""

DUPLICATE_SERIES_KEYS_SQL = f"""
WITH {_CLEAN_LINES_SQL}
SELECT series_id, year, period, count(*) AS n_lines,
       count(DISTINCT CAST(value AS DOUBLE)) AS n_values,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM lines
WHERE series_id <> '' AND year IS NOT NULL AND period <> ''
GROUP BY series_id, year, period HAVING count(*) >= 2
"""

SERIES_QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT line_no, regexp_replace(series_id, {_TRIM}, '', 'g') AS sid, year,
         regexp_replace(value, {_TRIM}, '', 'g') AS v
  FROM series_rows)
SELECT line_no, 'no_series' AS issue FROM t WHERE sid IS NULL OR sid = ''
UNION ALL SELECT line_no, 'no_year' FROM t WHERE year IS NULL
UNION ALL SELECT line_no, 'no_value' FROM t WHERE v IS NULL OR v = ''
"""

SERIES_COVERAGE_SQL = f"""
WITH {_CLEAN_LINES_SQL}
SELECT series_id, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS n_years,
       max(year) - min(year) + 1 - count(DISTINCT year) AS missing_years,
       count(*) AS n_lines, coalesce(bool_or(period = 'Q05'), false) AS has_annual
FROM lines WHERE series_id <> '' AND year IS NOT NULL
GROUP BY series_id
"""

STRIP_WHITESPACE_SQL = f"""
SELECT line_no, regexp_replace(series_id, {_TRIM}, '', 'g') AS series_id,
       regexp_replace(period, {_TRIM}, '', 'g') AS period
FROM series_rows
"""

CAST_DOUBLE_SQL = f"""
SELECT line_no, CAST(regexp_replace(value, {_TRIM}, '', 'g') AS DOUBLE) AS value FROM series_rows
"""

LOAD_SERIES_SQL = f"""
SELECT regexp_replace(series_id, {_TRIM}, '', 'g') AS series_id, year,
       regexp_replace(period, {_TRIM}, '', 'g') AS period,
       CAST(regexp_replace(value, {_TRIM}, '', 'g') AS DOUBLE) AS value,
       footnote_codes, line_no
FROM series_rows
"""

FIRST_SEEN_ORDER_SQL = f"""
WITH {_CLEAN_LINES_SQL},
firsts AS (SELECT series_id, min(line_no) AS first_line_no FROM lines
           WHERE series_id <> '' GROUP BY series_id)
SELECT series_id, first_line_no, row_number() OVER (ORDER BY first_line_no) AS seen_rank
FROM firsts
"""

_CURRENT_SQL = f"""
{_CLEAN_LINES_SQL},
current AS (
  SELECT * FROM lines WHERE series_id <> '' AND year IS NOT NULL AND period <> ''
  QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY line_no DESC) = 1)"""

MERGE_SERIES_REVISIONS_SQL = f"""
WITH {_CURRENT_SQL}
SELECT series_id, year, period, CAST(value AS DOUBLE) AS value, footnote_codes, line_no
FROM current
"""

BEST_YEAR_LATEST_VALUES_SQL = f"""
WITH {_CURRENT_SQL},
sums AS (SELECT series_id, year, coalesce(sum(value), 0) AS value FROM current GROUP BY ALL),
{_BEST_OF}"""

SERIES_TREND_FORECAST_SQL = f"""
WITH {_CLEAN_LINES_SQL},
sums AS (SELECT series_id, year, CAST(coalesce(sum(value), 0) AS DOUBLE) AS value
         FROM lines WHERE series_id <> '' AND year BETWEEN 1990 AND 2023 GROUP BY ALL),
fit AS (SELECT series_id, count(*) AS n_years,
               regr_slope(value, CAST(year AS DOUBLE)) AS slope,
               regr_intercept(value, CAST(year AS DOUBLE)) AS intercept
        FROM sums GROUP BY series_id HAVING count(*) >= 3)
SELECT series_id, n_years, slope, intercept, intercept + slope * 2024 AS forecast_2024 FROM fit
"""

# Used as a test of the heavy-series threshold: exact counts of series with
# at least 1% of all lines.
APPROX_HEAVY_SERIES_SQL = f"""
WITH {_CLEAN_LINES_SQL},
counts AS (SELECT series_id, count(*) AS c FROM lines WHERE series_id <> '' GROUP BY series_id)
SELECT series_id, CAST(c AS DOUBLE) AS approx_lines FROM counts
WHERE c >= 0.01 * (SELECT count(*) FROM series_rows)
"""

SERIES_YOY_CHANGE_SQL = f"""
WITH {_CLEAN_LINES_SQL},
sums AS (SELECT series_id, year, coalesce(sum(value), 0) AS exact FROM lines
         WHERE series_id <> '' AND year IS NOT NULL GROUP BY ALL),
prev AS (SELECT series_id, year, exact,
                lag(exact) OVER (PARTITION BY series_id ORDER BY year) AS prev_exact,
                lag(year) OVER (PARTITION BY series_id ORDER BY year) AS prev_year
         FROM sums)
SELECT series_id, year, CAST(exact AS DOUBLE) AS value, prev_year,
       CAST(prev_exact AS DOUBLE) AS prev_value, CAST(exact - prev_exact AS DOUBLE) AS change,
       CASE WHEN prev_exact <> 0
            THEN CAST(exact - prev_exact AS DOUBLE) / CAST(abs(prev_exact) AS DOUBLE) END
         AS pct_change
FROM prev
"""
