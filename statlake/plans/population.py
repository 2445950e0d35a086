"""Jobs over landed population snapshots (and their joins with the series lines).

Each function takes ``(spark, tables_dir)``; the ``*_SQL`` constants state the
same results in DuckDB SQL over the landed tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statlake.operators import population as ops
from statlake.session import fresh_dir
from statlake.sources.population import NATION_ENDPOINT
from statlake.sources.tables import POPULATION_DOCS, SERIES_ROWS, read_table


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POPULATION_DOCS)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SERIES_ROWS)


def range_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population mean and sample deviation, 2013-2018, newest nation snapshot."""
    return ops.range_stats(_docs(spark, tables_dir))


def read_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the newest nation snapshot, in array order."""
    return ops.read_json_records(_docs(spark, tables_dir))


def json_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed body has a data array, and its length."""
    return ops.json_field(_docs(spark, tables_dir))


def snapshot_api(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store each endpoint's latest body at its fixed key (and every body under a unique key)."""
    from statlake.plans.mirror import store_snapshots

    store = store_dir or fresh_dir(spark, "mirror")
    return store_snapshots(_docs(spark, tables_dir), store)


def load_population_history(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write all snapshot records and a quarantine of bodies without data; return the records."""
    target = out_dir or fresh_dir(spark, "population-history")
    good, rejected = ops.population_history(_docs(spark, tables_dir))
    good.write.mode("errorifexists").parquet(f"{target}/records")
    rejected.write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/records")


def latest_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each endpoint's newest usable snapshot."""
    return ops.latest_population(_docs(spark, tables_dir))


def range_stats_per_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range statistics for every endpoint's newest usable snapshot."""
    return ops.range_stats_per_endpoint(_docs(spark, tables_dir))


def range_stats_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range statistics of every landed snapshot with a data array."""
    return ops.range_stats_history(_docs(spark, tables_dir))


def population_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years added, removed or revised between consecutive snapshots."""
    return ops.population_revisions(_docs(spark, tables_dir))


def population_duplicate_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots repeating a year across records."""
    return ops.population_duplicate_years(_docs(spark, tables_dir))


def population_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear population trend per endpoint on years without a record."""
    return ops.population_trend_forecast(_docs(spark, tables_dir))


def repeated_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches repeating the previous body of their endpoint."""
    return ops.repeated_fetches(_docs(spark, tables_dir))


def query_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint URLs rebuilt from base and parameters."""
    return ops.query_string(_docs(spark, tables_dir))


def series_with_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRS30006032 / Q01 lines with the population of their year."""
    return ops.series_with_lookup(_lines(spark, tables_dir), _docs(spark, tables_dir))


def series_population_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series line with the population of its year."""
    return ops.series_population_join(_lines(spark, tables_dir), _docs(spark, tables_dir))


def best_year_with_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best years with the population of that year."""
    return ops.best_year_with_population(_lines(spark, tables_dir), _docs(spark, tables_dir))


def lookup_miss_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series years that the population lookup lacks."""
    return ops.lookup_miss_years(_lines(spark, tables_dir), _docs(spark, tables_dir))


# Leading or trailing Unicode white space, in DuckDB's RE2 syntax.
_TRIM = r"'^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$'"

_RECORD_TYPE = ('\'[{"ID Nation": "VARCHAR", "Nation": "VARCHAR", "ID Year": "BIGINT", '
                '"Year": "VARCHAR", "Population": "BIGINT", "Slug Nation": "VARCHAR"}]\'')

# Parsed data arrays (null when absent or not an array) of every landed body.
_PARSED_SQL = f"""
parsed AS (
  SELECT doc_id, endpoint, fetched_at, body,
         CASE WHEN json_type(body, '$.data') = 'ARRAY'
              THEN from_json(json_extract(body, '$.data'), {_RECORD_TYPE}) END AS data
  FROM population_docs)"""

_RECORDS_SQL = """
idx AS (SELECT doc_id, endpoint, fetched_at, data, unnest(range(len(data))) AS pos
        FROM usable),
recs AS (SELECT doc_id, endpoint, fetched_at, CAST(pos AS INTEGER) AS pos,
                data[pos + 1]."ID Nation" AS "ID_Nation", data[pos + 1]."Nation" AS "Nation",
                data[pos + 1]."ID Year" AS "ID_Year", data[pos + 1]."Year" AS "Year",
                data[pos + 1]."Population" AS "Population",
                data[pos + 1]."Slug Nation" AS "Slug_Nation"
         FROM idx)"""

_NEWEST_NATION_SQL = f"""
{_PARSED_SQL},
usable AS (SELECT * FROM parsed WHERE endpoint = '{NATION_ENDPOINT}'
           ORDER BY fetched_at DESC, doc_id DESC LIMIT 1),
{_RECORDS_SQL}"""

_LATEST_USABLE_SQL = f"""
{_PARSED_SQL},
usable AS (SELECT * FROM parsed WHERE data IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY endpoint
                                      ORDER BY fetched_at DESC, doc_id DESC) = 1),
{_RECORDS_SQL}"""

_RANGE_AGGS = """
first("Nation" ORDER BY pos) FILTER (WHERE "ID_Year" BETWEEN 2013 AND 2018) AS "Nation",
avg("Population") FILTER (WHERE "ID_Year" BETWEEN 2013 AND 2018) AS "Average_Population",
stddev_samp("Population") FILTER (WHERE "ID_Year" BETWEEN 2013 AND 2018) AS "Standard_Deviation"
"""

RANGE_STATS_SQL = f"""
WITH {_NEWEST_NATION_SQL}
SELECT {_RANGE_AGGS} FROM recs
"""

READ_JSON_RECORDS_SQL = f"""
WITH {_NEWEST_NATION_SQL}
SELECT doc_id, pos, "ID_Nation", "Nation", "ID_Year", "Year", "Population", "Slug_Nation"
FROM recs
"""

JSON_FIELD_SQL = f"""
WITH {_PARSED_SQL}
SELECT doc_id, data IS NOT NULL AS has_data, CAST(len(data) AS INTEGER) AS n_records FROM parsed
"""

SNAPSHOT_API_SQL = """
SELECT endpoint, doc_id, body FROM population_docs
QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, doc_id DESC) = 1
"""

LATEST_POPULATION_SQL = f"""
WITH {_LATEST_USABLE_SQL}
SELECT endpoint, doc_id, pos, "Nation", "ID_Year", "Population" FROM recs
"""

RANGE_STATS_PER_ENDPOINT_SQL = f"""
WITH {_LATEST_USABLE_SQL}
SELECT u.endpoint, {_RANGE_AGGS.replace('"ID_Year"', 'r."ID_Year"')}
FROM usable u LEFT JOIN (SELECT endpoint, pos, "Nation", "ID_Year", "Population" FROM recs) r
  ON r.endpoint = u.endpoint
GROUP BY u.endpoint
"""

RANGE_STATS_HISTORY_SQL = f"""
WITH {_PARSED_SQL},
usable AS (SELECT * FROM parsed WHERE data IS NOT NULL),
{_RECORDS_SQL}
SELECT u.doc_id, u.endpoint, timezone('UTC', u.fetched_at) AS fetched_at,
       {_RANGE_AGGS.replace('"ID_Year"', 'r."ID_Year"')}
FROM usable u LEFT JOIN (SELECT doc_id, pos, "Nation", "ID_Year", "Population" FROM recs) r
  ON r.doc_id = u.doc_id
GROUP BY u.doc_id, u.endpoint, u.fetched_at
"""

POPULATION_DUPLICATE_YEARS_SQL = f"""
WITH {_PARSED_SQL},
usable AS (SELECT * FROM parsed WHERE data IS NOT NULL),
{_RECORDS_SQL}
SELECT doc_id, endpoint, "ID_Year" AS year, count(*) AS n_records,
       count(DISTINCT "Population") AS n_values
FROM recs WHERE "ID_Year" IS NOT NULL
GROUP BY doc_id, endpoint, "ID_Year" HAVING count(*) >= 2
"""

REPEATED_FETCHES_SQL = """
WITH ordered AS (
  SELECT endpoint, doc_id, fetched_at, body,
         lag(doc_id) OVER w AS prev_doc_id, lag(fetched_at) OVER w AS prev_fetched_at,
         lag(body) OVER w AS prev_body
  FROM population_docs
  WINDOW w AS (PARTITION BY endpoint ORDER BY fetched_at, doc_id))
SELECT endpoint, doc_id, prev_doc_id,
       CAST(floor(epoch_us(fetched_at) - epoch_us(prev_fetched_at)) // 1000000 AS BIGINT)
         AS seconds_apart
FROM ordered WHERE body = prev_body
"""

_CLEAN_SERIES = f"""
series AS (
  SELECT line_no, regexp_replace(series_id, {_TRIM}, '', 'g') AS series_id, year,
         regexp_replace(period, {_TRIM}, '', 'g') AS period,
         CAST(regexp_replace(value, {_TRIM}, '', 'g') AS DOUBLE) AS value
  FROM series_rows)"""

SERIES_WITH_LOOKUP_SQL = f"""
WITH {_NEWEST_NATION_SQL}, {_CLEAN_SERIES}
SELECT s.series_id, s.year, s.period, s.value, r."Population"
FROM series s LEFT JOIN recs r ON s.year = r."ID_Year"
WHERE s.series_id = 'PRS30006032' AND s.period = 'Q01'
"""

SERIES_POPULATION_JOIN_SQL = f"""
WITH {_NEWEST_NATION_SQL}, {_CLEAN_SERIES}
SELECT s.line_no, s.series_id, s.year, s.period, s.value, r."Population"
FROM series s LEFT JOIN recs r ON s.year = r."ID_Year"
"""

LOOKUP_MISS_YEARS_SQL = f"""
WITH {_NEWEST_NATION_SQL}
SELECT year, count(*) AS n_lines FROM series_rows
WHERE year IS NOT NULL AND year NOT IN (SELECT "ID_Year" FROM recs WHERE "ID_Year" IS NOT NULL)
GROUP BY year
"""

QUERY_STRING_SQL = """
SELECT DISTINCT endpoint, endpoint AS url FROM population_docs
"""

LOAD_POPULATION_HISTORY_SQL = f"""
WITH {_PARSED_SQL},
usable AS (SELECT * FROM parsed WHERE data IS NOT NULL),
{_RECORDS_SQL}
SELECT doc_id, endpoint, timezone('UTC', fetched_at) AS fetched_at, pos, "ID_Nation", "Nation",
       "ID_Year", "Year", "Population", "Slug_Nation"
FROM recs
"""

_YEAR_VALUES_SQL = """
vals AS (
  SELECT doc_id, "ID_Year" AS year, "Population" AS pop FROM recs
  WHERE "ID_Year" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id, "ID_Year" ORDER BY pos DESC) = 1)"""

POPULATION_REVISIONS_SQL = f"""
WITH {_PARSED_SQL},
usable AS (SELECT * FROM parsed WHERE data IS NOT NULL),
{_RECORDS_SQL},
{_YEAR_VALUES_SQL},
seq AS (SELECT endpoint, doc_id,
               lag(doc_id) OVER (PARTITION BY endpoint ORDER BY fetched_at, doc_id) AS prev_doc_id
        FROM usable),
pairs AS (SELECT * FROM seq WHERE prev_doc_id IS NOT NULL),
new AS (SELECT p.endpoint, p.doc_id, p.prev_doc_id, v.year, v.pop
        FROM pairs p JOIN vals v ON v.doc_id = p.doc_id),
old AS (SELECT p.endpoint, p.doc_id, p.prev_doc_id, v.year, v.pop
        FROM pairs p JOIN vals v ON v.doc_id = p.prev_doc_id)
SELECT coalesce(n.endpoint, o.endpoint) AS endpoint, coalesce(n.doc_id, o.doc_id) AS doc_id,
       coalesce(n.prev_doc_id, o.prev_doc_id) AS prev_doc_id, coalesce(n.year, o.year) AS year,
       CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       o.pop AS old_population, n.pop AS new_population
FROM new n FULL OUTER JOIN old o ON n.doc_id = o.doc_id AND n.year = o.year
WHERE o.year IS NULL OR n.year IS NULL OR o.pop IS DISTINCT FROM n.pop
"""

POPULATION_TREND_FORECAST_SQL = f"""
WITH {_LATEST_USABLE_SQL},
pts AS (SELECT endpoint, "ID_Year" AS year, "Population" AS pop FROM recs
        WHERE "ID_Year" IS NOT NULL AND "Population" IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY endpoint, "ID_Year" ORDER BY pos DESC) = 1),
fit AS (SELECT endpoint, regr_slope(pop, CAST(year AS DOUBLE)) AS slope,
               regr_intercept(pop, CAST(year AS DOUBLE)) AS intercept
        FROM pts GROUP BY endpoint HAVING count(*) >= 3),
years AS (SELECT CAST(range AS BIGINT) AS year FROM range(1990, 2025))
SELECT f.endpoint, y.year, f.intercept + f.slope * y.year AS estimate
FROM fit f, years y
WHERE NOT EXISTS (SELECT 1 FROM pts p WHERE p.endpoint = f.endpoint AND p.year = y.year)
"""


BEST_YEAR_WITH_POPULATION_SQL = f"""
WITH {_NEWEST_NATION_SQL},
lines AS (
  SELECT regexp_replace(series_id, {_TRIM}, '', 'g') AS series_id, year,
         CAST(regexp_replace(value, {_TRIM}, '', 'g') AS DECIMAL(28,6)) AS value
  FROM series_rows),
sums AS (SELECT series_id, year, coalesce(sum(value), 0) AS value FROM lines GROUP BY ALL),
best AS (SELECT series_id, year, value, max(value) OVER (PARTITION BY series_id) AS top
         FROM sums WHERE series_id IS NOT NULL AND series_id <> '')
SELECT b.series_id, b.year, CAST(b.value AS DOUBLE) AS value, r."Population"
FROM best b LEFT JOIN recs r ON b.year = r."ID_Year"
WHERE b.value = b.top AND b.year IS NOT NULL
"""
