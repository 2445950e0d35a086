"""Series lines: cleaning the landed table and reading tab-separated series files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.text import strict_decimal, strict_double, strip_ws

SERIES_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", "line_no"]


def clean_series(raw: DataFrame) -> DataFrame:
    """Typed series lines: keys trimmed, ``value`` read strictly as a double.

    One row per input line, repeats included.  Any non-null value that is not a
    number fails the job when the value column is evaluated.  Columns other than
    the known ones pass through unchanged.
    """
    trimmed = raw.withColumns({
        "series_id": strip_ws("series_id"),
        "period": strip_ws("period"),
        "value": strip_ws("value"),
    })
    return trimmed.withColumn("value", strict_double("value", trimmed=True))


def keyed_lines(raw: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Lines reduced to what the yearly sums need: trimmed id, year, exact value.

    ``value`` is a ``DECIMAL(28, 6)`` so that sums do not depend on the order
    of addition, which in Spark depends on the partitioning.  With ``periods``,
    ``used`` tells whether the line's trimmed period is one of them, and other lines
    lose their value, but only after it was read.
    """
    trimmed = raw.select(strip_ws("series_id").alias("series_id"), F.col("year").cast("long").alias("year"),
                         strip_ws("period").alias("period"), strip_ws("value").alias("_text"))
    lines = trimmed.select("series_id", "year", "period",
                           strict_decimal("_text", trimmed=True).alias("value"))
    if periods is not None:
        used = F.coalesce(F.col("period").isin(periods), F.lit(False))
        lines = lines.withColumn("used", used).withColumn(
            "value", F.when(F.col("value").isNotNull() & F.col("used"), F.col("value")))
    return lines


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated series files with a header line into text columns.

    Column names come from the header with surrounding white space removed;
    cells are kept as written, an empty cell is null, and a line whose number of
    cells differs from the header fails the read.  The files are split into
    lines by Spark's text source and into cells with ``split``, so the check runs
    on every line whatever columns a later step keeps.
    """
    lines = spark.read.text(path)
    header_line = lines.limit(1).collect()[0]["value"]
    raw_names = header_line.split("\t")
    names = [name.strip() for name in raw_names]
    cells = F.split(F.col("value"), "\t", -1)
    checked = F.when(F.size(cells) == len(names), cells).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed line: expected {len(names)} cells, got "),
                               F.size(cells).cast("string"), F.lit(": "), F.col("value"))))
    rows = (lines.filter(F.col("value") != header_line)
            .select(checked.alias("cells")))
    return rows.select(*[
        F.nullif(F.col("cells")[i], F.lit("")).alias(name) for i, name in enumerate(names)
    ])


def trim_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its name without surrounding white space."""
    return df.toDF(*[name.strip() for name in df.columns])

