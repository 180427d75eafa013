"""Ordered-sequence operators that stay parallel when one sequence is very long.

A window partitioned only by (department, process) or by an operator puts the whole sequence into
one task, and one process or one operator may hold a large share of all visits.  These operators
split every sequence into time buckets (one hour by default): the window runs per
(sequence, bucket), and the first row of a bucket takes its predecessor from a small per-bucket
summary (the last row of the previous non-empty bucket).  The summary has one row per non-empty
bucket, so it stays small even when the detail rows are many.

* ``previous_in_sequence``: the values of the row just before each row (``lag``).
* ``asof_last``: for each probe row, the last event row strictly (or not) before it in the same
  sequence, an as-of join that never forms pairs.
* ``running_count_before``: number of earlier rows of the same sequence (prefix counts stitched
  across buckets).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.timecalc import epoch_micros, floor_div
from lotlens.operators.ordering import Key, order_struct, window_order

HOUR_MICROS = 3_600_000_000


def time_bucket(ts: str | Column, bucket_micros: int = HOUR_MICROS) -> Column:
    """Bucket number of a timestamp: whole ``bucket_micros`` intervals since the epoch."""
    return floor_div(epoch_micros(ts), bucket_micros)


def previous_in_sequence(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Key],
    carry_cols: Sequence[str],
    out_col: str = "previous",
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add ``out_col``: a struct of ``carry_cols`` from the row just before, NULL for the first.

    ``order[0]`` must be a non-NULL timestamp; it decides the bucket, so bucket order agrees with
    the full order.
    """
    ts = order[0].name
    b = "_bucket"
    parts = list(partition_cols)
    carried = F.struct(*[F.col(c) for c in carry_cols])
    data = df.withColumn(b, time_bucket(ts, bucket_micros))

    w = Window.partitionBy(*parts, b).orderBy(*window_order(order))
    with_prev = data.withColumn(out_col, F.lag(carried).over(w))

    last_in_bucket = data.groupBy(*parts, b).agg(
        F.max(F.struct(order_struct(order).alias("k"), carried.alias("v"))).alias("_last")
    )
    wb = Window.partitionBy(*parts).orderBy(b)
    carry = last_in_bucket.select(*parts, b, F.lag("_last.v").over(wb).alias("_carry"))

    # A bucket's first row has no predecessor inside the bucket; it takes the carry.  The carry
    # table has one row per non-empty bucket and joins on the keys the window is partitioned by.
    joined = with_prev.join(carry, [*parts, b], "left")
    return joined.withColumn(out_col, F.coalesce(F.col(out_col), F.col("_carry"))).drop("_carry", b)


def asof_last(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    probe_time: str,
    event_order: Sequence[Key],
    event_cols: Sequence[str],
    out_col: str = "match",
    strict: bool = True,
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """As-of join: add ``out_col`` to each probe, the struct of ``event_cols`` of the last event of
    the same ``by`` group at or before (``strict``: strictly before) ``probe_time``.

    ``event_order[0]`` is the event timestamp.  Probes and events are interleaved in one ordered
    sequence per ``by`` group and the last event is carried forward, so the cost is linear in the
    rows instead of one row per (probe, earlier event) pair.
    """
    ts = event_order[0].name
    rest_keys = list(event_order[1:])
    b = "_bucket"
    by = list(by)
    probe_cols = [c for c in probes.columns]
    payload = F.struct(*[F.col(c) for c in event_cols])

    # One interleaved stream: probes carry their own columns, events carry the payload.
    # At equal time a strict probe sorts before the events, a non-strict one after them.
    probe_kind, event_kind = (0, 1) if strict else (1, 0)
    ev = events.select(
        *[F.col(c) for c in by],
        F.col(ts).alias("_t"),
        F.lit(event_kind).alias("_kind"),
        order_struct(rest_keys).alias("_ord") if rest_keys else F.lit(None).alias("_ord"),
        payload.alias("_payload"),
        F.lit(None).cast(probes.select(F.struct(*probe_cols).alias("p")).schema["p"].dataType).alias("_probe"),
    )
    pr = probes.select(
        *[F.col(c) for c in by],
        F.col(probe_time).alias("_t"),
        F.lit(probe_kind).alias("_kind"),
        F.lit(None).cast(ev.schema["_ord"].dataType).alias("_ord"),
        F.lit(None).cast(ev.schema["_payload"].dataType).alias("_payload"),
        F.struct(*probe_cols).alias("_probe"),
    )
    stream = ev.unionByName(pr).withColumn(b, time_bucket("_t", bucket_micros))

    w = (
        Window.partitionBy(*by, b)
        .orderBy("_t", "_kind", F.col("_ord").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = stream.withColumn("_in_bucket", F.last("_payload", ignorenulls=True).over(w)).where(
        F.col("_kind") == probe_kind
    )

    # Last event of every earlier non-empty bucket, for probes with no event before them in
    # their own bucket.  One row per non-empty bucket of either side.
    ev_b = ev.withColumn(b, time_bucket("_t", bucket_micros))
    bucket_last = ev_b.groupBy(*by, b).agg(
        F.max(F.struct(F.struct("_t", "_ord").alias("k"), F.col("_payload").alias("v"))).alias("_m")
    ).select(*by, b, F.col("_m.v").alias("_last"))
    probe_buckets = pr.select(*by, time_bucket("_t", bucket_micros).alias(b)).distinct()
    buckets = bucket_last.unionByName(
        probe_buckets.withColumn("_last", F.lit(None).cast(bucket_last.schema["_last"].dataType))
    )
    wb = Window.partitionBy(*by).orderBy(b, F.col("_last").isNull().desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = (
        buckets.withColumn("_carry", F.last("_last", ignorenulls=True).over(wb))
        .where(F.col("_last").isNull())
        .select(*by, b, "_carry")
    )
    both = filled.join(carry, [*by, b], "left").select(
        "_probe", F.coalesce(F.col("_in_bucket"), F.col("_carry")).alias(out_col)
    )
    return both.select(*[F.col(f"_probe.{c}").alias(c) for c in probe_cols], out_col)


def running_count_before(
    df: DataFrame,
    partition_cols: Sequence[str],
    ts: str,
    out_count: str = "earlier_rows",
    out_last: str = "last_earlier_ts",
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add the number of rows of the same partition with a strictly earlier ``ts`` and the latest
    such ``ts`` (NULL when none).

    Within a bucket a range window counts earlier rows; rows of earlier buckets are added from
    per-bucket counts summed in a small window over buckets.
    """
    b = "_bucket"
    parts = list(partition_cols)
    micros = "_micros"
    data = df.withColumn(micros, epoch_micros(ts)).withColumn(b, floor_div(F.col(micros), bucket_micros))

    w = Window.partitionBy(*parts, b).orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    local = data.withColumn("_n_local", F.count(F.lit(1)).over(w)).withColumn("_last_local", F.max(ts).over(w))

    per_bucket = data.groupBy(*parts, b).agg(F.count(F.lit(1)).alias("_n"), F.max(ts).alias("_mx"))
    wb = Window.partitionBy(*parts).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *parts,
        b,
        F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_n_before"),
        F.max("_mx").over(wb).alias("_mx_before"),
    )
    out = local.join(offsets, [*parts, b], "left")
    return out.select(
        *df.columns,
        (F.col("_n_local") + F.col("_n_before")).cast("long").alias(out_count),
        F.coalesce(F.col("_last_local"), F.col("_mx_before")).alias(out_last),
    )


def running_before(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[Key], sums: Sequence[str] = (), xors: Sequence[str] = (), bucket_micros: int = 24 * HOUR_MICROS
) -> DataFrame:
    """Replace each of the long columns ``sums`` and ``xors`` by its sum, or its exclusive or, over all earlier rows of the sequence.

    ``order`` is total, and ``order[0]`` is a non-NULL timestamp.  Totals are taken within time buckets and stitched with those of earlier
    buckets.
    """
    parts, b = list(partition_cols), "_bucket"
    totals = {**{c: F.sum for c in sums}, **{c: F.bit_xor for c in xors}}
    data = df.withColumn(b, time_bucket(order[0].name, bucket_micros))
    earlier = Window.partitionBy(*parts, b).orderBy(*window_order(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = data.select(*[c for c in data.columns if c not in totals], *[f(c).over(earlier).alias(c) for c, f in totals.items()])
    per_bucket = data.groupBy(*parts, b).agg(*[f(c).alias(c) for c, f in totals.items()])
    buckets = Window.partitionBy(*parts).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*parts, b, *[f(c).over(buckets).alias(f"_before_{c}") for c, f in totals.items()])
    joined = local.join(carried, [*parts, b], "left")

    def both(c: str) -> Column:
        here, before = F.coalesce(c, F.lit(0)), F.coalesce(f"_before_{c}", F.lit(0))
        return (here + before if c in sums else here.bitwiseXOR(before)).cast("long").alias(c)

    return joined.select(*[both(c) if c in totals else c for c in df.columns])


def rows_before(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[Key], places: int, columns: Sequence[str], out_col: str = "before", block_rows: int = 10_000
) -> DataFrame:
    """Add ``out_col``: an array of structs of ``columns`` from the up to ``places`` rows before, nearest first; empty for the first row.

    ``order`` is total, and ``order[0]`` is a non-NULL timestamp.  Rows are numbered along the sequence and cut into blocks of equal
    size; each block also receives the last ``places`` rows of the block before it, so no task holds a whole partition.
    """
    if not 0 < places <= block_rows:
        raise ValueError(f"places must lie between 1 and block_rows={block_rows}")
    parts, b, at = list(partition_cols), "_row_block", "_place"
    numbered = running_before(df.withColumn(at, F.lit(1).cast("long")), parts, order, sums=[at])
    numbered = numbered.withColumn(b, floor_div(F.col(at), block_rows))
    near_end = F.col(at) >= (F.col(b) + 1) * block_rows - places
    # The second copy is context for the next block only.
    copies = F.when(near_end, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    spread = numbered.withColumn("_own", F.explode(copies)).withColumn(b, F.when(F.col("_own"), F.col(b)).otherwise(F.col(b) + 1))
    earlier = Window.partitionBy(*parts, b).orderBy(at).rowsBetween(-places, -1)
    found = F.reverse(F.collect_list(F.struct(*columns)).over(earlier))
    return spread.withColumn(out_col, found).where("_own").select(*df.columns, out_col)


def trailing_sum(
    df: DataFrame,
    partition_cols: Sequence[str],
    ts: str,
    value: str,
    window_micros: int,
    out_col: str,
    bucket_micros: int | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over rows of the same partition whose ``ts`` lies in
    ``[ts - window, ts]`` (both ends included, the row itself included); NULL without a value.

    Rows are split into buckets at least as wide as the window; each bucket also receives copies
    of the previous bucket's rows that can fall inside a window, so every window is complete
    while no task has to hold a whole partition.  A sum is the running total up to the row less the
    running total of what has left the window, so each row is added twice however many share a
    window.  ``value`` is a long or a decimal, for which that difference is exact.
    """
    bucket_micros = bucket_micros or max(window_micros, 24 * HOUR_MICROS)
    if bucket_micros < window_micros:
        raise ValueError("bucket must be at least as wide as the window")
    b = "_bucket"
    parts = list(partition_cols)
    micros = "_micros"
    data = df.withColumn(micros, epoch_micros(ts)).withColumn(b, floor_div(F.col(micros), bucket_micros))
    # Halo: rows near the end of a bucket are copied into the next bucket as context only.
    near_end = F.col(micros) >= (F.col(b) + 1) * F.lit(bucket_micros) - F.lit(window_micros)
    copies = F.when(near_end, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    spread = data.withColumn("_own", F.explode(copies)).withColumn(b, F.when(F.col("_own"), F.col(b)).otherwise(F.col(b) + 1))

    ordered = Window.partitionBy(*parts, b).orderBy(micros)
    so_far = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    left = ordered.rangeBetween(Window.unboundedPreceding, -window_micros - 1)
    total = F.sum(value).over(so_far) - F.coalesce(F.sum(value).over(left), F.lit(0).cast(df.schema[value].dataType))
    any_value = F.count(value).over(so_far) > F.count(value).over(left)
    summed = spread.withColumn(out_col, F.when(any_value, total))
    return summed.where("_own").drop("_own", micros, b)


def in_blocks(df: DataFrame, order_col: str, block_rows: int, out_col: str) -> DataFrame:
    """Add the number of each row's block: successive blocks of about ``block_rows`` rows by ``order_col``, a long.

    The bounds are quantiles of the stored values, so blocks are even however densely the values lie.  Rows
    without a value belong to no block (NULL).
    """
    blocks = -(-df.count() // block_rows)
    inner = [i / blocks for i in range(1, blocks)]
    bounds = sorted(set(df.approxQuantile(order_col, inner, 1 / (4 * blocks)))) if inner else []
    if not bounds:
        return df.withColumn(out_col, F.when(F.col(order_col).isNotNull(), 0.0))
    # Doubles keep the order of longs, and longs that become the same double share a block.
    cut = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_place", outputCol=out_col, handleInvalid="keep")
    placed = cut.transform(df.withColumn("_place", F.col(order_col).cast("double")))
    return placed.withColumn(out_col, F.when(F.col(order_col).isNotNull(), F.col(out_col))).drop("_place")


def position_in_group(
    df: DataFrame, keys: Sequence[str], order_col: str, out_col: str = "position", block_ids: int = 1_000_000
) -> DataFrame:
    """Add the 1-based position of each row within ``keys`` by ``order_col``, a unique long.

    Rows are numbered inside blocks of about ``block_ids`` rows that follow each other by ``order_col``, and each block adds
    the rows of the group's earlier blocks.  So no task numbers more than one block of a group, however
    large the group is, and only groups that reach into several blocks have anything to add.
    """
    keys = list(keys)
    b = "_block"
    data = in_blocks(df, order_col, block_ids, b)
    local = data.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, b).orderBy(order_col)))
    counts = data.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.sum("_c").over(earlier).alias("_before")).where(F.col("_before").isNotNull())
    return (
        local.join(offsets, [*keys, b], "left")
        .withColumn(out_col, (F.col("_local") + F.coalesce("_before", F.lit(0))).cast("int"))
        .select(*df.columns, out_col)
    )


def asof_with_predecessor(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    probe_time: str,
    event_order: Sequence[Key],
    event_cols: Sequence[str],
    out_col: str = "match",
    strict: bool = True,
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """As-of join that also returns the matched event's predecessor.

    Adds ``out_col`` to each probe: the struct of ``event_cols`` of the last event of the same
    ``by`` group before (``strict``) or at ``probe_time``, plus ``previous_ts``, the time of the
    event just before that one in the same group (NULL for the group's first event); NULL when no
    event precedes the probe.

    Probes and events form one ordered stream per (group, time bucket); a single pass computes
    each event's in-bucket predecessor and each probe's in-bucket match.  Bucket boundaries are
    stitched from one row per non-empty bucket, which takes the events alone.
    """
    ts = event_order[0].name
    rest_keys = list(event_order[1:])
    b = "_bucket"
    by = list(by)
    probe_cols = list(probes.columns)
    probe_kind, event_kind = (0, 1) if strict else (1, 0)
    probe_type = probes.select(F.struct(*probe_cols).alias("p")).schema["p"].dataType

    ev = events.select(
        *[F.col(c) for c in by],
        F.col(ts).alias("_t"),
        F.lit(event_kind).alias("_kind"),
        order_struct(rest_keys).alias("_ord"),
        F.struct(*[F.col(c) for c in event_cols]).alias("_payload"),
        F.lit(None).cast(probe_type).alias("_probe"),
    )
    pr = probes.select(
        *[F.col(c) for c in by],
        F.col(probe_time).alias("_t"),
        F.lit(probe_kind).alias("_kind"),
        F.lit(None).cast(ev.schema["_ord"].dataType).alias("_ord"),
        F.lit(None).cast(ev.schema["_payload"].dataType).alias("_payload"),
        F.struct(*probe_cols).alias("_probe"),
    )
    stream = ev.unionByName(pr).withColumn(b, time_bucket("_t", bucket_micros))
    order = [F.col("_t"), F.col("_kind"), F.col("_ord").asc_nulls_last()]
    before = Window.partitionBy(*by, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*by, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    is_event = F.col("_kind") == F.lit(event_kind)
    event_t = F.when(is_event, F.col("_t"))
    # For an event: the time of the event before it in the bucket (probes carry no time here).
    stepped = stream.withColumn("_prev_t", F.last(event_t, ignorenulls=True).over(before))
    stepped = stepped.withColumn(
        "_ev",
        F.when(
            is_event,
            F.struct(
                F.col("_payload").alias("p"), F.col("_prev_t").alias("prev"), F.col("_t").alias("t"), F.col("_ord").alias("o")
            ),
        ),
    ).withColumn("_in_bucket", F.last("_ev", ignorenulls=True).over(upto))

    # One row per non-empty event bucket: its last event, with the predecessor filled from the
    # previous non-empty bucket when the last event was also the bucket's first.  Probes have no part in it.
    in_order = Window.partitionBy(*by, b).orderBy("_t", F.col("_ord").asc_nulls_last())
    event = F.struct(F.col("_payload").alias("p"), F.col("_prev_t").alias("prev"), F.col("_t").alias("t"))
    last_in_bucket = (
        ev.withColumn(b, time_bucket("_t", bucket_micros))
        .withColumn("_prev_t", F.lag("_t").over(in_order))
        .groupBy(*by, b)
        .agg(F.max(F.struct(F.struct(F.col("_t"), F.col("_ord")).alias("k"), event.alias("e"))).alias("_m"))
        .select(*by, b, F.col("_m.e").alias("_e"))
    )
    wb = Window.partitionBy(*by).orderBy(b)
    event_buckets = last_in_bucket.select(
        *by,
        b,
        F.struct(
            F.col("_e.p").alias("p"),
            F.coalesce(F.col("_e.prev"), F.lag("_e.t").over(wb)).alias("prev"),
            F.col("_e.t").alias("t"),
        ).alias("_last"),
    )
    probe_buckets = pr.select(*by, time_bucket("_t", bucket_micros).alias(b)).distinct()
    buckets = event_buckets.unionByName(
        probe_buckets.withColumn("_last", F.lit(None).cast(event_buckets.schema["_last"].dataType))
    )
    wc = Window.partitionBy(*by).orderBy(b, F.col("_last").isNull().desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        buckets.withColumn("_carry", F.last("_last", ignorenulls=True).over(wc))
        .where(F.col("_last").isNull())
        .select(*by, b, "_carry")
    )

    probed = stepped.where(~is_event).join(carry, [*by, b], "left")
    matched = F.when(
        F.col("_in_bucket").isNotNull(),
        F.struct(
            *[F.col(f"_in_bucket.p.{c}").alias(c) for c in event_cols],
            F.coalesce(F.col("_in_bucket.prev"), F.col("_carry.t")).alias("previous_ts"),
        ),
    ).otherwise(
        F.when(
            F.col("_carry").isNotNull(),
            F.struct(
                *[F.col(f"_carry.p.{c}").alias(c) for c in event_cols],
                F.col("_carry.prev").alias("previous_ts"),
            ),
        )
    )
    return probed.select(*[F.col(f"_probe.{c}").alias(c) for c in probe_cols], matched.alias(out_col))
