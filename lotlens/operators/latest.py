"""Top-1 per group as an aggregation.

``groupBy(keys).agg(max(struct(order, row)))`` is combined map-side before the shuffle, so each map task
sends at most one row per group.  A hot group (one lot holding a large share of all visits) then
costs no more shuffle than any other, unlike a window that must bring the whole group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.operators.ordering import Key, order_struct


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Key]) -> DataFrame:
    """One row per ``keys``: the row that is greatest under ``order`` (ties must be broken by it).

    All columns of ``df`` are kept with their names and types.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max(_keyed(order, payload)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.v.{c}").alias(c) for c in payload])


def _keyed(order: Sequence[Key], payload: Sequence[str]) -> Column:
    """``struct(k: order, v: payload)``: compares by the order first, and the order is total, so
    the payload never decides (cheaper than ``max_by`` with a struct key)."""
    return F.struct(order_struct(order).alias("k"), F.struct(*[F.col(c) for c in payload]).alias("v"))
