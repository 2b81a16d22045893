"""Join helpers that keep broadcasts behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.session import materialize

# Default row bound for per-date side tables (one row per trading day): about four centuries.
DATE_TABLE_MAX_ROWS = 100_000


def broadcast_if_bounded(side: DataFrame, max_rows: int = DATE_TABLE_MAX_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast when it holds at most ``max_rows`` rows.

    The side is first written to the shared work folder, so the size check and the join read one
    computed copy instead of computing the side's lineage twice. Beyond the bound the side is
    returned unmarked, so the planner falls back to a shuffled join instead of shipping an
    unbounded table to every executor.
    """
    side = materialize(side, "broadcast-side")
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side


def broadcast_if_bounded_by(side: DataFrame, bound_by: DataFrame, max_rows: int = DATE_TABLE_MAX_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast when ``bound_by``, which has at least as many rows, is small.

    For a side built by left-joining a cheap table to one-row-per-key lookups, counting the cheap
    table bounds the side without computing the lookups twice.
    """
    if bound_by.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side
