"""Join helpers that keep the size of a broadcast side checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a code list (masters) may have to be broadcast to every executor.
MASTER_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MASTER_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave the join to a
    shuffle.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for the small code lists it
    is meant for, and a master that has grown past the bound silently falls back to a
    sort-merge join instead of exhausting executor memory.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def has_at_most(df: DataFrame, max_rows: int = MASTER_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has no more than ``max_rows`` rows; reads one row beyond them at most."""
    return df.limit(max_rows + 1).count() <= max_rows
