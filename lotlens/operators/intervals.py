"""Intervals in time: their sums at a point, the points in them, and their union, without pairing whole groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.timecalc import epoch_micros, floor_div, ts_literal
from lotlens.operators.sequence import HOUR_MICROS, time_bucket


def sums_of_open_intervals(
    probes: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    probe_time: str,
    begin: str,
    end: str,
    values: Sequence[str],
    bucket_micros: int = 24 * HOUR_MICROS,
) -> DataFrame:
    """Add to each probe the sums of ``values`` over its group's intervals with
    ``begin < probe_time <= end``; 0 when there is none.

    Each interval adds its values after ``begin`` and takes them back after ``end``, so a probe's
    sum is a running total.  Running totals are taken per (group, time bucket) and stitched with the
    totals of earlier buckets, so a busy group is spread over many tasks.  ``values`` are longs.
    """
    by, values = list(by), list(values)
    started = F.struct(F.col(begin).alias("_t"), *[F.col(v).cast("long").alias(v) for v in values])
    ended = F.struct(F.col(end).alias("_t"), *[(-F.col(v)).cast("long").alias(v) for v in values])
    lasting = intervals.where(F.col(begin) < F.col(end))
    changes = lasting.select(*by, F.explode(F.array(started, ended)).alias("_change")).select(*by, "_change.*")

    asked = probes.select(
        *by,
        F.col(probe_time).alias("_t"),
        *[F.lit(0).cast("long").alias(v) for v in values],
        F.struct(*[F.col(c) for c in probes.columns]).alias("_probe"),
    )
    stream = changes.withColumn("_probe", F.lit(None).cast(asked.schema["_probe"].dataType)).unionByName(asked)
    stream = stream.withColumn("_at", epoch_micros("_t")).withColumn("_bucket", floor_div(F.col("_at"), bucket_micros))

    earlier = Window.partitionBy(*by, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    inside = stream.select(*by, "_bucket", "_probe", *[F.sum(v).over(earlier).alias(f"_in_{v}") for v in values])

    per_bucket = stream.groupBy(*by, "_bucket").agg(*[F.sum(v).alias(v) for v in values])
    earlier_buckets = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*by, "_bucket", *[F.sum(v).over(earlier_buckets).alias(f"_before_{v}") for v in values])

    both = inside.where(F.col("_probe").isNotNull()).join(carried, [*by, "_bucket"], "left")
    return both.select(
        "_probe.*",
        *[(F.coalesce(f"_in_{v}", F.lit(0)) + F.coalesce(f"_before_{v}", F.lit(0))).alias(v) for v in values],
    )


def points_in_intervals(
    points: DataFrame, intervals: DataFrame, by: Sequence[str], time: str, begin: str, end: str, bucket_micros: int = HOUR_MICROS
) -> DataFrame:
    """Pairs of a point and an interval of the same ``by`` group with ``begin <= time <= end``.

    Each interval is spread over the time buckets that it covers, and a point meets only the intervals of its own bucket.
    Intervals are first cut to the points' range of time, so one that ends in a far future costs no more than that range.
    The two sides may share no other column name than those of ``by``.
    """
    by = list(by)
    found = points.agg(F.min(time), F.max(time)).first()  # two values, as literals that reach the intervals' scan
    first, last = (F.lit(None).cast("timestamp_ntz") if t is None else ts_literal(t) for t in found)
    near = intervals.where((F.col(begin) <= F.col(end)) & (F.col(end) >= first) & (F.col(begin) <= last))
    covered = F.sequence(time_bucket(F.greatest(F.col(begin), first), bucket_micros), time_bucket(F.least(F.col(end), last), bucket_micros))
    spread = near.withColumn("_bucket", F.explode(covered))
    met = points.withColumn("_bucket", time_bucket(time, bucket_micros)).join(spread, [*by, "_bucket"])
    return met.where((F.col(begin) <= F.col(time)) & (F.col(time) <= F.col(end))).drop("_bucket")


def merge_spans(
    spans: DataFrame, by: Sequence[str], begin: str, end: str, gap: int = 0, sums: Sequence[str] = (), bucket_micros: int = 24 * HOUR_MICROS
) -> DataFrame:
    """Join the spans of each ``by`` group that overlap, touch or lie at most ``gap`` apart.

    ``begin`` and ``end`` are longs (microseconds), and no span ends before it begins.  Returns ``by``, ``begin``, ``end`` and the totals of
    ``sums``.  Spans are joined within time buckets first, so a busy group is spread over many tasks, and only what is left is
    joined per group.
    """

    def joined(rows: DataFrame, parts: list[str]) -> DataFrame:
        ordered = Window.partitionBy(*parts).orderBy(begin, end)
        latest = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
        apart = rows.withColumn("_new", F.when(F.col(begin) - latest <= F.lit(gap), 0).otherwise(1))
        numbered = apart.withColumn("_span", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        totals = [F.sum(c).alias(c) for c in sums]
        return numbered.groupBy(*parts, "_span").agg(F.min(begin).alias(begin), F.max(end).alias(end), *totals).drop("_span")

    by = list(by)
    in_buckets = joined(spans.withColumn("_bucket", floor_div(F.col(begin), bucket_micros)), [*by, "_bucket"])
    return joined(in_buckets.drop("_bucket"), by)
