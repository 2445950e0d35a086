"""Reports and audits on population snapshots, and the series-to-population joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.text import query_string_url
from statlake.operators import series as series_ops
from statlake.sources.population import (
    NATION_ENDPOINT, latest_usable, lookup_records, nation_snapshot, newest, range_summary,
    records, with_data,
)
from statlake.sources.series import clean_series

RANGE_START = 2013
RANGE_END = 2018


def range_stats(docs: DataFrame, endpoint: str = NATION_ENDPOINT,
                start: int = RANGE_START, end: int = RANGE_END) -> DataFrame:
    """One row: Nation, Average_Population, Standard_Deviation of the newest snapshot.

    No grouping by nation.  A newest body without a data array fails the job;
    an empty range gives one row of nulls.
    """
    summary = nation_snapshot(docs, endpoint).select(range_summary(F.col("data"), start, end)
                                                     .alias("s"))
    return summary.groupBy().agg(
        F.first("s.Nation").alias("Nation"),
        F.first("s.Average_Population").alias("Average_Population"),
        F.first("s.Standard_Deviation").alias("Standard_Deviation"))


def read_json_records(docs: DataFrame, endpoint: str = NATION_ENDPOINT) -> DataFrame:
    """The newest snapshot of one endpoint as typed record rows, in array order."""
    return records(nation_snapshot(docs, endpoint), ["doc_id"])


def json_field(docs: DataFrame) -> DataFrame:
    """Per landed body: whether it holds a data array, and the array's length."""
    parsed = with_data(docs.select("doc_id", "body"))
    return parsed.select("doc_id", "has_data",
                         F.when(F.col("has_data"), F.size("data")).alias("n_records"))


def stored_snapshots(docs: DataFrame) -> DataFrame:
    """Per endpoint, its latest fetch whatever the body holds: endpoint, doc_id, body."""
    return newest(docs, ["endpoint"], ["doc_id", "body"])


def population_history(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All landed snapshots as record rows, and the bodies set aside (no data array)."""
    parsed = with_data(docs)
    good = records(parsed.filter("has_data"), ["doc_id", "endpoint", "fetched_at"])
    rejected = parsed.filter(~F.col("has_data")).select("doc_id", "endpoint")
    return good, rejected


def latest_population(docs: DataFrame) -> DataFrame:
    """Records of every endpoint's newest usable snapshot (error bodies skipped)."""
    recs = records(latest_usable(docs), ["endpoint", "doc_id"])
    return recs.select("endpoint", "doc_id", "pos", "Nation", "ID_Year", "Population")


def range_stats_per_endpoint(docs: DataFrame, start: int = RANGE_START,
                             end: int = RANGE_END) -> DataFrame:
    """Range statistics of every endpoint's newest usable snapshot."""
    return (latest_usable(docs)
            .select("endpoint", range_summary(F.col("data"), start, end).alias("s"))
            .select("endpoint", "s.*"))


def range_stats_history(docs: DataFrame, start: int = RANGE_START,
                        end: int = RANGE_END) -> DataFrame:
    """The range statistics each landed snapshot with a data array would publish.

    Computed row by row on the parsed array: no explode and no shuffle.
    """
    return (with_data(docs).filter("has_data")
            .select("doc_id", "endpoint", "fetched_at",
                    range_summary(F.col("data"), start, end).alias("s"))
            .select("doc_id", "endpoint", "fetched_at", "s.*"))


def _year_values(parsed: DataFrame) -> DataFrame:
    """Per snapshot and year: the Population of the last record of that year."""
    recs = records(parsed, ["doc_id"]).filter(F.col("ID_Year").isNotNull())
    return (recs.groupBy("doc_id", F.col("ID_Year").alias("year"))
            .agg(F.max_by("Population", "pos").alias("population")))


def population_revisions(docs: DataFrame) -> DataFrame:
    """Years added, removed or revised between consecutive usable snapshots of an endpoint.

    The snapshot order is a window over one narrow row per document; the
    comparison is a full outer join of each snapshot's year values with its
    predecessor's, keyed by (later doc_id, year).  Bodies are parsed once: the
    year values and the snapshot pairs are kept in reliable checkpoints and
    reused by both sides of the comparison.
    """
    parsed = with_data(docs.select("endpoint", "doc_id", "fetched_at", "body")).filter("has_data")
    values = _year_values(parsed.select("doc_id", "data")).checkpoint(eager=True)
    order = Window.partitionBy("endpoint").orderBy("fetched_at", "doc_id")
    pairs = (parsed.select("endpoint", "doc_id", F.lag("doc_id").over(order).alias("prev_doc_id"))
             .filter(F.col("prev_doc_id").isNotNull())
             .checkpoint(eager=True))
    new = (values.join(pairs.select("doc_id"), "doc_id")
           .select("doc_id", "year", F.col("population").alias("new_population"),
                   F.lit(True).alias("in_new")))
    old = (values.join(pairs.select(F.col("prev_doc_id").alias("doc_id"),
                                    F.col("doc_id").alias("later")), "doc_id")
           .select(F.col("later").alias("doc_id"), "year",
                   F.col("population").alias("old_population"), F.lit(True).alias("in_old")))
    both = new.join(old, ["doc_id", "year"], "full_outer")
    change = (F.when(F.col("in_old").isNull(), F.lit("added"))
              .when(F.col("in_new").isNull(), F.lit("removed"))
              .when(~F.col("old_population").eqNullSafe(F.col("new_population")), F.lit("revised")))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .join(pairs, "doc_id")
            .select("endpoint", "doc_id", "prev_doc_id", "year", "change",
                    "old_population", "new_population"))


def population_duplicate_years(docs: DataFrame) -> DataFrame:
    """(snapshot, year) pairs that appear in two or more records."""
    recs = records(with_data(docs).filter("has_data"), ["doc_id", "endpoint"])
    return (recs.filter(F.col("ID_Year").isNotNull())
            .groupBy("doc_id", "endpoint", F.col("ID_Year").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("Population").alias("n_values"))
            .filter(F.col("n_records") >= 2))


def population_trend_forecast(docs: DataFrame, first_year: int = 1990, last_year: int = 2024,
                              min_points: int = 3) -> DataFrame:
    """Least-squares population trend per endpoint, evaluated on years without a point."""
    recs = (records(latest_usable(docs), ["endpoint"])
            .filter(F.col("ID_Year").isNotNull() & F.col("Population").isNotNull()))
    points = (recs.groupBy("endpoint", F.col("ID_Year").alias("year"))
              .agg(F.max_by("Population", "pos").alias("population")))
    fit = (points.withColumn("x", F.col("year").cast("double"))
           .groupBy("endpoint")
           .agg(F.count(F.lit(1)).alias("n"),
                F.regr_slope("population", "x").alias("slope"),
                F.regr_intercept("population", "x").alias("intercept"),
                F.collect_set("year").alias("known"))
           .filter(F.col("n") >= min_points))
    years = F.sequence(F.lit(first_year).cast("bigint"), F.lit(last_year).cast("bigint"))
    missing = F.array_except(years, F.col("known"))
    return (fit.select("endpoint", "slope", "intercept", F.explode(missing).alias("year"))
            .select("endpoint", "year",
                    (F.col("intercept") + F.col("slope") * F.col("year").cast("double"))
                    .alias("estimate")))


def repeated_fetches(docs: DataFrame) -> DataFrame:
    """Fetches whose body equals the previous fetch of the same endpoint.

    Bodies are compared through their SHA-256 digests (and lengths), so only
    fixed-size values travel through the window's shuffle.
    """
    order = Window.partitionBy("endpoint").orderBy("fetched_at", "doc_id")
    digested = docs.select("endpoint", "doc_id", "fetched_at",
                           F.sha2(F.col("body"), 256).alias("digest"),
                           F.octet_length("body").alias("n_bytes"))
    with_prev = digested.select(
        "endpoint", "doc_id", "fetched_at", "digest", "n_bytes",
        F.lag("doc_id").over(order).alias("prev_doc_id"),
        F.lag("fetched_at").over(order).alias("prev_fetched_at"),
        F.lag("digest").over(order).alias("prev_digest"),
        F.lag("n_bytes").over(order).alias("prev_n_bytes"))
    seconds = F.floor((F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")) / 1_000_000)
    return (with_prev.filter((F.col("digest") == F.col("prev_digest"))
                             & (F.col("n_bytes") == F.col("prev_n_bytes")))
            .select("endpoint", "doc_id", "prev_doc_id", seconds.cast("bigint").alias("seconds_apart")))


def query_string(docs: DataFrame) -> DataFrame:
    """Rebuild each distinct endpoint URL from its base and decoded parameters.

    A parameter that is not valid percent-encoding is kept as written.
    """
    endpoints = docs.select("endpoint").distinct()
    query = F.when(F.col("endpoint").contains("?"), F.regexp_extract("endpoint", r"(?s)\?(.*)$", 1))
    pairs = F.filter(F.split(query, "&"), lambda p: p != "")
    def decoded(text):
        return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)

    params = F.transform(pairs, lambda p: F.struct(
        decoded(F.substring_index(p, "=", 1)).alias("key"),
        decoded(F.regexp_extract(p, r"^[^=]*=(.*)$", 1)).alias("value")))
    base = F.substring_index("endpoint", "?", 1)
    return endpoints.select("endpoint", query_string_url(base, F.coalesce(params, F.array()))
                            .alias("url"))


def _lookup(docs: DataFrame, endpoint: str) -> DataFrame:
    """Year → Population rows of the newest snapshot, marked for broadcast.

    Broadcasting is safe: the rows come from one landed body, a single cell.
    """
    return F.broadcast(lookup_records(docs, endpoint)
                       .select(F.col("ID_Year").alias("year"), "Population"))


def series_with_lookup(raw: DataFrame, docs: DataFrame, series_id: str = "PRS30006032",
                       period: str = "Q01", endpoint: str = NATION_ENDPOINT) -> DataFrame:
    """Every line of one series and period with the population of its year.

    A trimmed id equal to ``series_id`` contains it, so the raw columns are
    first filtered with ``contains``, a predicate the Parquet scan accepts;
    the exact comparison on trimmed text follows.
    """
    candidates = raw.filter(F.col("series_id").contains(series_id)
                            & F.col("period").contains(period))
    lines = (clean_series(candidates)
             .filter((F.col("series_id") == series_id) & (F.col("period") == period))
             .select("series_id", "year", "period", "value"))
    return (lines.join(_lookup(docs, endpoint), "year", "left")
            .select("series_id", "year", "period", "value", "Population"))


def series_population_join(raw: DataFrame, docs: DataFrame,
                           endpoint: str = NATION_ENDPOINT) -> DataFrame:
    """Every series line with the population of its year (broadcast hash join)."""
    lines = clean_series(raw).select("line_no", "series_id", "year", "period", "value")
    return (lines.join(_lookup(docs, endpoint), "year", "left")
            .select("line_no", "series_id", "year", "period", "value", "Population"))


def best_year_with_population(raw: DataFrame, docs: DataFrame,
                              endpoint: str = NATION_ENDPOINT) -> DataFrame:
    """Each series' best year or years with the population of that year."""
    return (series_ops.best_year(raw).join(_lookup(docs, endpoint), "year", "left")
            .select("series_id", "year", "value", "Population"))


def lookup_miss_years(raw: DataFrame, docs: DataFrame,
                      endpoint: str = NATION_ENDPOINT) -> DataFrame:
    """Series years without a population record, with their number of lines."""
    years = (raw.filter(F.col("year").isNotNull())
             .groupBy("year").agg(F.count(F.lit(1)).alias("n_lines")))
    return years.join(_lookup(docs, endpoint).select("year"), "year", "left_anti")
