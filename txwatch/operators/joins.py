"""Joins against small derived tables, broadcast only behind a measured size.

Per-day threshold tables have one row per rule and day, so they are tiny next
to the transactions they are joined with. Broadcasting them keeps the large
side from being shuffled by ``day``, which would also concentrate each day's
rows in one task. The small side is first materialized with ``checkpoint()``
into the session's shared checkpoint folder (so its lineage, a scan of history,
is not recomputed and survives the loss of executors), its rows are counted,
and it is broadcast only when the count is within ``max_rows``; otherwise the
join is left to the planner, with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.sources.sinks import shared_dir

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def materialize(small: DataFrame) -> DataFrame:
    """Write a small derived table to the shared checkpoint folder and read it from there."""
    shared_dir(small.sparkSession)  # makes sure a checkpoint folder is set
    return small.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a derived ``small`` table, broadcasting it when its measured size allows."""
    small = materialize(small)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
