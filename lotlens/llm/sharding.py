"""Sharding along a Hilbert curve, so that files can be skipped by any of several columns.

Each metadata column is quantised to a few levels that hold like numbers of rows.  The levels are
coordinates of a point, and rows are sorted by the point's place on a Hilbert curve, whose
neighbours are near in every dimension.  Cutting the sorted rows into runs gives shards with narrow value
ranges in all columns at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lotlens.operators.joins import broadcast_if_small
from lotlens.sources.storage import storage_dir

LEVEL_BITS = 5


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with coordinates of ``bits`` bits, one row each."""
    x = points.T.astype(np.int64)
    sides = [1 << k for k in range(bits - 1, 0, -1)]
    for side in sides:  # turn every cube's inner curve so that it starts where the last one ended
        for k in range(len(x)):
            upper = (x[k] & side) != 0
            swap = np.where(upper, 0, (x[0] ^ x[k]) & (side - 1))
            x[0] ^= np.where(upper, side - 1, swap)
            if k:
                x[k] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    x ^= np.bitwise_xor.reduce([np.where(x[-1] & side, side - 1, 0) for side in sides] or [0 * x[0]], axis=0)
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for value in x:
            place = (place << 1) | ((value >> bit) & 1)
    return place


def _number_levels(rows: DataFrame, name: str) -> Column:
    """Level of a numeric column by its approximate quantiles; null gets level 0."""
    cuts = [k / (1 << LEVEL_BITS) for k in range(1, 1 << LEVEL_BITS)]
    bounds = rows.agg(F.percentile_approx(name, cuts, 1000)).first()[0] or []
    value = F.col(name)
    above = [F.when(value > F.lit(b), 1).otherwise(0) for b in dict.fromkeys(bounds)]
    return sum(above, F.lit(0))


def _with_category_levels(rows: DataFrame, name: str, level: str) -> DataFrame:
    """Level of a text column by the share of rows with an earlier value; null comes first."""
    values = rows.groupBy(F.col(name).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    every = W.partitionBy(F.lit(0))
    before = F.coalesce(F.sum("_n").over(every.orderBy("_value").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    values = values.select("_value", F.floor(before * (1 << LEVEL_BITS) / F.sum("_n").over(every)).cast("int").alias(level))
    # The rows may hold whole texts and a few values most of them, so rows are not shuffled by value.
    return rows.join(broadcast_if_small(values), F.col(name).eqNullSafe(F.col("_value"))).drop("_value")


def _curve(*levels: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack(levels, axis=1), LEVEL_BITS))


def _written(rows: DataFrame) -> DataFrame:
    """Continue from a copy in the shared storage: compressed, since rows may hold whole texts."""
    path = f"{storage_dir(rows.sparkSession)}/ordered/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def shard_by_metadata(docs: DataFrame, dimensions: Sequence[str], shards: int, id_col: str = "doc_id") -> DataFrame:
    """Cut all rows into ``shards`` runs along the Hilbert curve of ``dimensions``.

    Adds ``shard`` (from 0) and ``slot`` (place within the shard, from 0 without gaps) to the
    columns of ``docs``, replacing columns of these names.  Row counts of shards differ by one at
    most.  Text dimensions are quantised as categories, numbers by quantiles; null is the lowest value.
    Rows at the same place, repeated rows included, are ordered by a hash of the id, so a value that
    a large part of the rows share is spread over many tasks.  Reruns agree.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*names).alias("row"), *(F.col(d).alias(f"dim{k}") for k, d in enumerate(dimensions)))
    levels = [f"level{k}" for k in range(len(dimensions))]
    kinds = dict(docs.dtypes)
    for k, dimension in enumerate(dimensions):
        if kinds[dimension] == "string":
            rows = _with_category_levels(rows, f"dim{k}", levels[k])
        else:
            rows = rows.withColumn(levels[k], _number_levels(rows, f"dim{k}"))
    rows = rows.select("row", F.pandas_udf(_curve, "long")(*levels).alias("place"), F.xxhash64(f"row.{id_col}").alias("spread"))
    order = ["place", "spread", f"row.{id_col}"]
    # The ids that Spark gives hold the partition above bit 33 and the row's number in it below.
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = _written(ordered.select("row", F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    every = W.partitionBy(F.lit(0))
    before = F.coalesce(F.sum("n").over(every.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"), F.sum("n").over(every).alias("total"))
    placed = ordered.withColumn("part", part).join(F.broadcast(parts), "part")  # a row for each shuffle partition
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    placed = placed.select("row", "total", rank.alias("rank")).withColumn("shard", F.expr(f"rank * {shards} div total"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.select("row.*", F.col("shard").cast("int"), (F.col("rank") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` as Parquet, each shard in order and in a file of its own
    where the number of shuffle partitions allows."""
    sharded.repartitionByRange("shard").sortWithinPartitions("shard", "slot").write.mode("errorifexists").parquet(path)
