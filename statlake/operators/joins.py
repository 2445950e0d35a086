"""Joins against a side that is usually small, with its size checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast by join_checked (narrow key rows).
BROADCAST_MAX_ROWS = 1_000_000


def join_checked(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is measured small.

    ``small`` is materialized once in a reliable checkpoint and counted; up to
    ``max_rows`` rows it is broadcast, so ``big`` is neither shuffled nor
    sorted.  Beyond that the join is left to the planner (a shuffle join,
    with AQE splitting skewed keys).
    """
    materialized = small.checkpoint(eager=True)
    if materialized.count() <= max_rows:
        return big.join(F.broadcast(materialized), on, how)
    return big.join(materialized, on, how)
