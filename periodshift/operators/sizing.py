"""Size checks before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a small dimension-like table is shipped to every task.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting runs a small job. Beyond the bound the table is left to the
    planner, which shuffles both sides of the join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
