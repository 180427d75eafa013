"""Reshaping results for display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_empty_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove the columns that are NULL in every row (``keep`` columns always stay).

    One aggregation counts the non-NULL values of every column in a single pass; only that one
    row of counts reaches the driver.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    filled = [c for i, c in enumerate(df.columns) if c in keep or (counts is not None and counts[i] > 0)]
    return df.select(*[F.col(f"`{c}`") for c in filled])
