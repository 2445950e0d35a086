"""Population API snapshots: parsing landed JSON bodies into typed records.

A landed body is normally an object whose ``data`` key holds an array of
records.  Bodies are parsed once with an explicit schema (no inference pass);
key order, indentation and escaped Unicode do not matter.  A body whose ``data``
is missing or not an array parses to a null ``data``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The unfiltered nation endpoint the reports read.
NATION_ENDPOINT = "https://api.popfacts.example/api/data?drilldowns=Nation&measures=Population"

RECORD_TYPE = T.StructType([
    T.StructField("ID Nation", T.StringType()),
    T.StructField("Nation", T.StringType()),
    T.StructField("ID Year", T.LongType()),
    T.StructField("Year", T.StringType()),
    T.StructField("Population", T.LongType()),
    T.StructField("Slug Nation", T.StringType()),
])
TEXT_RECORD = T.StructType([T.StructField(f.name, T.StringType()) for f in RECORD_TYPE])

RECORD_FIELDS = ["ID Nation", "Nation", "ID Year", "Year", "Population", "Slug Nation"]


def column_name(field: str) -> str:
    """Record field name as a column name: spaces become underscores."""
    return field.replace(" ", "_")


def _whole(number: Column) -> Column:
    """JSON text of a number as a whole one: ``5``, ``5.0`` or ``"5"``; others are null."""
    exact = number.try_cast("decimal(38,6)")
    return F.when(exact == F.floor(exact), exact.cast("long"))


def data_array(body: Column | str) -> Column:
    """The ``data`` array of a JSON body, or null when there is none.

    Elements are read each on its own, so one that is not an object gives a record of
    nulls and leaves the others as they are.
    """
    c = F.col(body) if isinstance(body, str) else body
    texts = F.transform(F.from_json(c, "data array<string>")["data"], lambda e: F.from_json(e, TEXT_RECORD))
    return F.transform(texts, lambda r: F.struct(*[
        (_whole(r[f.name]) if f.dataType == T.LongType() else r[f.name]).alias(f.name) for f in RECORD_TYPE]))


def with_data(docs: DataFrame) -> DataFrame:
    """Add ``data`` (the parsed array) and ``has_data`` to landed documents."""
    return (docs.withColumn("data", data_array("body"))
            .withColumn("has_data", F.col("data").isNotNull()))


def newest(docs: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per ``keys``, the ``payload`` columns of the row with the greatest
    ``(fetched_at, doc_id)``.

    A single aggregation with ``max_by``: each map task keeps one candidate per
    key before the shuffle, so only that many payloads cross the network.
    """
    pick = F.max_by(F.struct(*payload), F.struct("fetched_at", "doc_id"))
    return docs.groupBy(*keys).agg(pick.alias("_w")).select(*keys, "_w.*")


def require_data(data: Column, doc_id: Column) -> Column:
    """``data``, failing the job when it is null (a body without a data array)."""
    message = F.concat(F.lit("population snapshot "), doc_id.cast("string"),
                       F.lit(" has no data array"))
    return F.when(data.isNull(), F.raise_error(message)).otherwise(data)


def records(snapshots: DataFrame, keep: list[str], outer: bool = False) -> DataFrame:
    """One row per element of ``data``: the ``keep`` columns, ``pos`` and the fields.

    With ``outer``, a snapshot with an empty array still gives one row of nulls.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = snapshots.select(*keep, explode("data").alias("pos", "r"))
    return exploded.select(*keep, "pos", *[F.col("r")[f].alias(column_name(f))
                                           for f in RECORD_FIELDS])


def nation_snapshot(docs: DataFrame, endpoint: str = NATION_ENDPOINT) -> DataFrame:
    """The newest landed row of one endpoint (greatest fetched_at, then doc_id).

    The result has at most one row with ``doc_id`` and ``data``; evaluating
    ``data`` fails the job when that newest body has no data array.
    """
    picked = newest(docs.filter(F.col("endpoint") == endpoint), [], ["doc_id", "body"])
    return picked.select("doc_id", require_data(data_array("body"), F.col("doc_id")).alias("data"))


def lookup_records(docs: DataFrame, endpoint: str = NATION_ENDPOINT) -> DataFrame:
    """Records of the endpoint's newest snapshot: ``pos``, ``ID_Year``, ``Population`` ...

    This is the yearly lookup the reports join to.  Its size is bounded by one
    landed body (one cell), which is what makes broadcasting it safe.
    """
    return records(nation_snapshot(docs, endpoint), ["doc_id"])


def latest_usable(docs: DataFrame) -> DataFrame:
    """Per endpoint, the newest row whose body has a data array: endpoint, doc_id, data.

    The winners are chosen on narrow columns (endpoint, fetched_at, doc_id) of
    the usable rows, the winning bodies kept with a size-checked semi-join and
    only they are parsed into records; no record array is sorted or shuffled.
    """
    from statlake.operators.joins import join_checked

    usable = (docs.select("endpoint", "doc_id", "fetched_at", data_array("body").alias("data"))
              .filter(F.col("data").isNotNull()))
    winners = (usable.groupBy("endpoint")
               .agg(F.max(F.struct("fetched_at", "doc_id")).alias("_w"))
               .select(F.col("_w.doc_id").alias("doc_id")))
    chosen = join_checked(docs.select("endpoint", "doc_id", "body"), winners, ["doc_id"],
                          "left_semi")
    return chosen.select("endpoint", "doc_id", data_array("body").alias("data"))


def range_summary(data: Column, start: int, end: int) -> Column:
    """Year-range statistics of one data array, computed inside the row.

    Keeps records with ``start <= ID Year <= end`` (repeats all count) and
    returns a struct: ``Nation`` of the first kept record, the mean of the
    non-null populations and their sample standard deviation (null below two).
    Higher-order functions do this without exploding or shuffling.
    """
    kept = F.filter(data, lambda r: r["ID Year"].between(start, end))
    pops = F.filter(F.transform(kept, lambda r: r["Population"]), lambda p: p.isNotNull())
    n = F.size(pops)
    total = F.aggregate(pops, F.lit(0).cast("decimal(38,0)"), lambda acc, p: acc + p)
    mean = F.when(n > 0, total.cast("double") / n)
    squares = F.aggregate(pops, F.lit(0.0),
                          lambda acc, p: acc + (p.cast("double") - mean) * (p.cast("double") - mean))
    std = F.when(n > 1, F.sqrt(squares / (n - 1)))
    return F.struct(F.get(kept, 0)["Nation"].alias("Nation"),
                    mean.alias("Average_Population"),
                    std.alias("Standard_Deviation"))
