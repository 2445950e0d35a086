"""Access to the landed tables of a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SERIES_ROWS = "series_rows"
POPULATION_DOCS = "population_docs"
LISTING_PAGES = "listing_pages"
MANIFESTS = "manifests"
REMOTE_FILES = "remote_files"
REMOTE_PAGES = "remote_pages"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all of them.

    A large table arrives in many files and row groups and is already read by
    many tasks; this only changes small inputs held in one or two row groups.
    It is worth a shuffle only before heavy per-row work such as parsing
    pages in Python.  The check is made when the plan is built and reads no
    data; sessions without partition information leave the scan as it is.
    The batches of a stream are always spread, as their splits are not known yet.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = 0 if df.isStreaming else df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if splits < cores else df
