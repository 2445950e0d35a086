"""Consecutive numbering of a whole DataFrame in a given order, without one task.

``row_number()`` over a window with no ``partitionBy`` moves every row into a
single partition.  Instead the rows are range-partitioned and sorted, the
partitioned result is checkpointed (so that both passes below see exactly the
same partitions), the rows of each partition are counted, and every row gets
``offset of its partition + its place in the partition``.  The per-partition
counts have one row per partition, a bound fixed by the plan, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[str], name: str = "row_no",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... following ``order`` (ascending); ties broken arbitrarily.

    Uses ``spark.checkpoint.dir``: the sorted rows are written there once.
    """
    spark = df.sparkSession
    from statlake.session import checkpoint_root

    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_pid", "_offset")
    numbered = ordered.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(
        name, F.col("_offset") + F.expr(f"_mid & {_LOW_BITS}") + 1
    ).drop("_pid", "_mid", "_offset")
