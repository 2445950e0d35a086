"""Relational work on series lines: yearly sums, best years and series profiles.

Inputs are raw ``series_rows``-shaped DataFrames (text ids and values); each
operator trims and parses what it needs.  Aggregations group on
``(series_id, year)`` first: partial aggregation collapses a hot series to one
row per year and map task before the shuffle, so a series holding a large share
of all lines does not overload one reducer.  Whatever runs per series afterwards
works on those few rows per series only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.text import (
    DECIMAL_TYPE, nonblank, strict_decimal, strict_double, strip_ws,
)
from statlake.sources.series import clean_series, keyed_lines

QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
ANNUAL_PERIOD = "Q05"
LINE_KEYS = ["series_id", "year", "period"]


def yearly_sums(raw: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Sum of value per (trimmed series_id, year) over all periods, and line count.

    Sums are exact decimal sums of values rounded to six places, returned as
    doubles; a group without a non-null value sums to 0.  Null ids and null years
    form groups of their own.
    """
    return sum_years(keyed_lines(raw, periods))


def exact_sums(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group exact-decimal lines by (series_id, year): decimal value sum (0 when all null), n_lines.

    Columns named in ``by`` are further keys, for series of several files or sources.

    With a column ``used``, only lines where it is true count.  The keys returned
    depend on the line count, so Spark cannot move a later filter on them below
    the strict reading of values: an unreadable value fails the job on any line.
    """
    used = F.col("used") if "used" in lines.columns else F.lit(True)
    keys = [*by, "series_id", "year"]
    sums = (lines.groupBy(*keys)
            .agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"),
                 F.count_if(used).alias("n_lines")))
    counted = F.col("n_lines") > 0
    return sums.filter(counted).select(
        *(F.when(counted, F.col(key)).alias(key) for key in keys), "value", "n_lines")


def sum_years(lines: DataFrame) -> DataFrame:
    """:func:`exact_sums` with the sum returned as a double."""
    return exact_sums(lines).withColumn("value", F.col("value").cast("double"))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Lines with trimmed keys, ``value`` as a double and ``value_exact`` as a decimal.

    Years may be text, as in a series file; ``line_no`` is kept where there is one.
    """
    number = [c for c in raw.columns if c == "line_no"]
    trimmed = raw.select(*number, strip_ws("series_id").alias("series_id"), F.col("year").cast("long").alias("year"),
                         strip_ws("period").alias("period"), strip_ws("value").alias("_text"))
    return trimmed.select(*number, "series_id", "year", "period",
                          strict_double("_text", trimmed=True).alias("value"),
                          strict_decimal("_text", trimmed=True).alias("value_exact"))


def best_year_of_exact(lines: DataFrame) -> DataFrame:
    """Best year per series over :func:`clean_lines` output."""
    sums = exact_sums(lines.select("series_id", "year", F.col("value_exact").alias("value")))
    return best_of_sums(sums.select("series_id", "year", "value"))


def best_of_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose value equals their series' largest value; null years dropped after.

    The comparison runs on the sums as given (exact decimals for the exact
    reports), and the value is returned as a double.
    """
    top = F.max("value").over(Window.partitionBy(*by, "series_id"))
    return (sums.filter(nonblank("series_id"))
            .withColumn("_top", top)
            .filter((F.col("value") == F.col("_top")) & F.col("year").isNotNull())
            .select(*by, "series_id", "year", F.col("value").cast("double").alias("value")))


def best_year(raw: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Every year whose summed value is its series' largest; ties give several rows.

    A null year competes for the largest sum but is never output; null or empty
    ids give no rows.  One scan, the aggregate's shuffle and a small shuffle of
    the yearly sums for the per-series maximum; no self-join.
    """
    return best_of_sums(exact_sums(keyed_lines(raw, periods)).select("series_id", "year", "value"))


def best_year_quarters(raw: DataFrame) -> DataFrame:
    """Best year counting only the four quarters, not the annual figure."""
    return best_year(raw, periods=QUARTERS)


def best_year_double_sum(raw: DataFrame) -> DataFrame:
    """Best year with sums taken in binary floating point and compared exactly.

    This mirrors a plain float sum: 0.1 + 0.2 does not tie with 0.3, and a tie
    between two float sums may depend on the order of addition.
    """
    lines = clean_series(raw).select("series_id", "year", "value")
    sums = (lines.groupBy("series_id", "year")
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")))
    return best_of_sums(sums)


def partition_max(raw: DataFrame) -> DataFrame:
    """Largest yearly sum of every non-empty series and its number of year groups."""
    return (yearly_sums(raw)
            .filter(nonblank("series_id"))
            .groupBy("series_id")
            .agg(F.max("value").alias("max_value"), F.count(F.lit(1)).alias("n_years")))


def series_range_stats(raw: DataFrame, start: int = 2013, end: int = 2018) -> DataFrame:
    """Per series, mean and sample standard deviation of its yearly sums in a year range."""
    return (yearly_sums(raw)
            .filter(nonblank("series_id") & F.col("year").between(start, end))
            .groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("n_years"),
                 F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("stddev")))


def _trimmed_keys(raw: DataFrame) -> DataFrame:
    return raw.select(strip_ws("series_id").alias("series_id"), "year",
                      strip_ws("period").alias("period"), "value", "footnote_codes", "line_no")


def duplicate_series_keys(raw: DataFrame) -> DataFrame:
    """(series, year, period) keys published on two or more lines.

    ``n_values`` counts distinct numbers, so '1.50' equals '1.5'.  The distinct
    count runs as a second aggregation level keyed by (key, value), which the
    first level's partial aggregation keeps small even for a hot key.
    """
    lines = (_trimmed_keys(raw)
             .filter(nonblank("series_id") & F.col("year").isNotNull() & nonblank("period"))
             .withColumn("value", strip_ws("value"))
             .withColumn("value", strict_double("value", trimmed=True)))
    keys = ["series_id", "year", "period"]
    per_value = (lines.groupBy(*keys, "value")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"),
                      F.max("line_no").alias("last_line_no")))
    return (per_value.groupBy(*keys)
            .agg(F.sum("n").alias("n_lines"), F.count("value").alias("n_values"),
                 F.min("first_line_no").alias("first_line_no"),
                 F.max("last_line_no").alias("last_line_no"))
            .filter(F.col("n_lines") >= 2)
            .select(*keys, "n_lines", "n_values", "first_line_no", "last_line_no"))


def series_quality_report(raw: DataFrame) -> DataFrame:
    """One row per line and issue: 'no_series', 'no_year' or 'no_value'.

    A narrow transformation: no shuffle, one pass over the lines.
    """
    sid = strip_ws("series_id")
    value = strip_ws("value")
    issues = F.array(
        F.when(~nonblank(sid), F.lit("no_series")),
        F.when(F.col("year").isNull(), F.lit("no_year")),
        F.when(~nonblank(value), F.lit("no_value")),
    )
    return (raw.select("line_no", F.explode(F.array_compact(issues)).alias("issue")))


def series_coverage(raw: DataFrame) -> DataFrame:
    """Per series: first and last year, distinct years, gaps, lines and annual flag."""
    lines = (raw.select(strip_ws("series_id").alias("series_id"), "year",
                        (strip_ws("period") == ANNUAL_PERIOD).alias("annual"))
             .filter(nonblank("series_id") & F.col("year").isNotNull()))
    per_year = (lines.groupBy("series_id", "year")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.coalesce(F.max("annual"), F.lit(False)).alias("annual")))
    return (per_year.groupBy("series_id")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count(F.lit(1)).alias("n_years"), F.sum("n").alias("n_lines"),
                 F.max("annual").alias("has_annual"))
            .select("series_id", "first_year", "last_year", "n_years",
                    (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years"))
                    .alias("missing_years"),
                    "n_lines", "has_annual"))


def first_seen(raw: DataFrame) -> DataFrame:
    """Each non-empty series with the smallest line number among its lines."""
    return (raw.select(strip_ws("series_id").alias("series_id"), "line_no")
            .filter(nonblank("series_id"))
            .groupBy("series_id").agg(F.min("line_no").alias("first_line_no")))


def current_lines(raw: DataFrame) -> DataFrame:
    """One current line per (series_id, year, period): the one with the greatest line_no.

    Lines with a null or empty id, null year or empty period are not merged.
    The winner keeps its value even when that value is null.  ``max_by`` is
    computed partially on the map side, so repeated keys collapse before the
    shuffle.
    """
    return latest_by_key(clean_series(raw))


def latest_by_key(lines: DataFrame) -> DataFrame:
    """Keep the greatest ``line_no`` per (series_id, year, period)."""
    winner = F.max_by(F.struct("value", "footnote_codes", "line_no"), F.col("line_no"))
    return _whole_keys(lines, winner.alias("w")).select(*LINE_KEYS, "w.value", "w.footnote_codes", "w.line_no")


def _whole_keys(lines: DataFrame, winner: Column) -> DataFrame:
    """``winner`` for each (series_id, year, period) without an empty part.

    The keys returned depend on a count of values, so Spark reads the value of every line, and
    fails on an unreadable one, before it leaves out any key.
    """
    found = lines.groupBy(*LINE_KEYS).agg(winner, F.count(F.lit(1)).alias("_n"), F.count("value").alias("_values"))
    counted = F.col("_n") >= F.col("_values")
    kept = found.filter(counted).select(*(F.when(counted, F.col(k)).alias(k) for k in LINE_KEYS),
                                        *(c for c in found.columns if c not in (*LINE_KEYS, "_n", "_values")))
    return kept.filter(nonblank("series_id") & F.col("year").isNotNull() & nonblank("period"))


def current_values(raw: DataFrame) -> DataFrame:
    """The current value per (series_id, year, period): that of the greatest line_no.

    Only the value is kept, so the aggregation buffer is fixed-width (a double
    and a long) and Spark uses a hash aggregate; ``current_lines`` keeps the
    whole winning line.
    """
    return _whole_keys(clean_series(raw), F.max_by("value", "line_no").alias("value"))


def best_year_of_current(curated: DataFrame) -> DataFrame:
    """Best year per series over curated current lines (one per key)."""
    lines = curated.select("series_id", "year", F.col("value").cast(DECIMAL_TYPE).alias("value"))
    return best_of_sums(exact_sums(lines).select("series_id", "year", "value"))


def approx_distinct_series_per_year(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct series per year (one aggregation pass)."""
    return (raw.select(strip_ws("series_id").alias("series_id"), "year")
            .filter(nonblank("series_id") & F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.approx_count_distinct("series_id", rsd).cast("double").alias("approx_series")))


def approx_yearly_sum_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the yearly sums of each year.

    ``percentile_approx`` keeps a bounded quantile sketch per year and map task,
    so a year with millions of series needs no sort of its values.
    """
    sums = yearly_sums(raw).filter(F.col("series_id").isNotNull() & F.col("year").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (sums.groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_series"), q.alias("q"))
            .select("year", "n_series", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def heavy_series(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Series holding at least ``share`` of all lines, with their line counts.

    One scan: lines are counted per trimmed id (null and empty ids in groups of
    their own, partial counts before the shuffle); the counts, one row per
    series, are kept in a reliable checkpoint, and the total of all lines is
    their sum.
    """
    counts = (raw.select(strip_ws("series_id").alias("series_id"))
              .groupBy("series_id").agg(F.count(F.lit(1)).alias("n_lines"))
              .checkpoint(eager=True))
    total = counts.agg(F.sum("n_lines")).first()[0] or 0
    return (counts.filter(nonblank("series_id") & (F.col("n_lines") >= F.lit(share * total)))
            .select("series_id", F.col("n_lines").cast("double").alias("approx_lines")))


def series_trend_forecast(raw: DataFrame, first_year: int = 1990, last_year: int = 2023,
                          min_years: int = 3) -> DataFrame:
    """Least-squares line through each series' yearly sums, and next year's forecast."""
    target = last_year + 1
    sums = (yearly_sums(raw)
            .filter(nonblank("series_id") & F.col("year").between(first_year, last_year))
            .withColumn("x", F.col("year").cast("double")))
    fit = (sums.groupBy("series_id")
           .agg(F.count(F.lit(1)).alias("n_years"),
                F.regr_slope("value", "x").alias("slope"),
                F.regr_intercept("value", "x").alias("intercept"))
           .filter(F.col("n_years") >= min_years))
    return fit.select("series_id", "n_years", "slope", "intercept",
                      (F.col("intercept") + F.col("slope") * F.lit(float(target)))
                      .alias(f"forecast_{target}"))


def series_profiles(raw: DataFrame, first_year: int = 1990, last_year: int = 2023,
                    min_years: int = 3) -> DataFrame:
    """Per series, its yearly sums as a z-scored vector over a fixed year range.

    Missing years score 0 (the series' mean), so series of different lengths
    compare on shape rather than level.
    """
    years = list(range(first_year, last_year + 1))
    sums = (yearly_sums(raw)
            .filter(nonblank("series_id") & F.col("year").between(first_year, last_year)))
    stats = Window.partitionBy("series_id")
    scored = (sums
              .withColumn("n_years", F.count(F.lit(1)).over(stats))
              .withColumn("mu", F.avg("value").over(stats))
              .withColumn("sd", F.stddev_pop("value").over(stats))
              .filter(F.col("n_years") >= min_years)
              .withColumn("z", F.when(F.col("sd") > 0, (F.col("value") - F.col("mu")) / F.col("sd"))
                          .otherwise(F.lit(0.0))))
    wide = (scored.groupBy("series_id", "n_years")
            .pivot("year", years).agg(F.first("z")))
    return wide.select("series_id", "n_years",
                       F.array(*[F.coalesce(F.col(str(y)), F.lit(0.0)) for y in years])
                       .alias("profile"))


def year_over_year(raw: DataFrame) -> DataFrame:
    """Per series and year, the change of the yearly sum from the series' previous year.

    ``prev_year`` is the series' previous year with lines (a gap shows as a
    difference of more than one); ``change`` is exact (decimal sums);
    ``pct_change`` is the change relative to the absolute previous sum, null
    when that is 0 or missing.  The window holds one series' years only.
    """
    lines = keyed_lines(raw).filter(nonblank("series_id") & F.col("year").isNotNull())
    sums = (lines.groupBy("series_id", "year")
            .agg(F.coalesce(F.sum("value"), F.lit(0)).alias("exact")))
    order = Window.partitionBy("series_id").orderBy("year")
    prev = F.lag("exact").over(order)
    with_prev = sums.select("series_id", "year", "exact", prev.alias("prev_exact"),
                            F.lag("year").over(order).alias("prev_year"))
    change = F.col("exact") - F.col("prev_exact")
    pct = F.when(F.col("prev_exact") != 0,
                 change.cast("double") / F.abs(F.col("prev_exact")).cast("double"))
    return with_prev.select("series_id", "year", F.col("exact").cast("double").alias("value"),
                            "prev_year", F.col("prev_exact").cast("double").alias("prev_value"),
                            change.cast("double").alias("change"), pct.alias("pct_change"))
