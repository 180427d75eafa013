"""Machine and maintenance reports: breakdowns, line downtime and what they touched.

A visit reaches a maintenance line through the machine master (department, machine name and
process).  Line figures are aggregated per line first, and only then joined to visits, so the
maintenance log is reduced before it meets the large history table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.expressions import NO_MAINTENANCE_TEXT, as_text
from lotlens.functions.timecalc import hours_between_literal, instant_cutoff, outage_minutes, since, ts_literal
from lotlens.operators.intervals import points_in_intervals
from lotlens.operators.joins import broadcast_if_small, has_at_most
from lotlens.operators.sequence import HOUR_MICROS

BREAKDOWN_CODE = "WR"
DOWNTIME_LOOKBACK_DAYS = 30
MACHINE_KEY = ["department", "machine_name", "process_code"]


def breakdowns(maintenance: DataFrame) -> DataFrame:
    """Breakdown repairs: loss code exactly ``WR`` with a lot and a recovery time, plus their
    outage in whole minutes."""
    return maintenance.where(
        (F.col("loss_code") == BREAKDOWN_CODE) & F.col("lot_no").isNotNull() & F.col("recovered_ts").isNotNull()
    ).withColumn("minutes", outage_minutes("requested_ts", "recovered_ts"))


def breakdown_event_minutes(maintenance: DataFrame) -> DataFrame:
    """Every breakdown repair with its outage in whole minutes (no time limit)."""
    return breakdowns(maintenance).select("row_id", "lineinfo_id", "lot_no", "requested_ts", "minutes")


def line_downtime(
    maintenance: DataFrame, as_of: dt.datetime, lookback_days: int = DOWNTIME_LOOKBACK_DAYS
) -> DataFrame:
    """Per line with breakdowns requested since ``as_of`` minus ``lookback_days`` (exact instant):
    total minutes, count and the average rounded half away from zero."""
    recent = breakdowns(maintenance).where(since("requested_ts", instant_cutoff(as_of, lookback_days)))
    totals = recent.groupBy("lineinfo_id").agg(
        F.sum("minutes").alias("bm_time_sum_min"), F.count(F.lit(1)).alias("bm_count")
    )
    avg = F.round(F.col("bm_time_sum_min").cast("decimal(20,0)") / F.col("bm_count").cast("decimal(20,0)"), 0)
    return totals.withColumn("bm_avg_min", avg.cast("long"))


def machine_lines(machines: DataFrame) -> DataFrame:
    """(department, machine_name, process_code) to line; a key listed twice gives two lines.

    The machine master is a plant inventory, broadcast to the visits when its size allows.
    """
    return broadcast_if_small(machines.select(*MACHINE_KEY, "lineinfo_id"))


def machine_downtime(
    history: DataFrame,
    machines: DataFrame,
    maintenance: DataFrame,
    as_of: dt.datetime,
    lookback_days: int = DOWNTIME_LOOKBACK_DAYS,
    distinct_steps: bool = False,
    lots: DataFrame | None = None,
) -> DataFrame:
    """Per visit (every visit, no deduplication, no time limit): its machine's line and that
    line's breakdown figures over the look-back.  A machine missing from the master gives one
    row with NULL line and figures; a line without breakdowns gets NULL figures, not zero.

    With ``distinct_steps`` visits are first reduced to distinct (lot step, machine).  With
    ``lots`` (department, lot_no) only those lots' visits are reported, and the maintenance log is
    first cut to the lines of their machines, so only those lines are aggregated.
    """
    if lots is not None:
        history = history.join(lots.select("department", "lot_no").distinct(), ["department", "lot_no"], "left_semi")
    if distinct_steps:
        visits = history.select("department", "lot_no", "process_code", "machine_name").distinct()
    else:
        visits = history.select("row_id", "department", "lot_no", "process_code", "machine_name")
    lines = machine_lines(machines)
    if lots is not None:
        their_lines = visits.join(lines, MACHINE_KEY).select("lineinfo_id").distinct()
        maintenance = maintenance.join(their_lines, "lineinfo_id", "left_semi")
    stats = line_downtime(maintenance, as_of, lookback_days)
    # A line's figures go to its machines first, so visits are never shuffled by line.
    figures = lines.join(stats, "lineinfo_id", "left")
    if has_at_most(machines):
        figures = F.broadcast(figures)
    joined = visits.join(figures, MACHINE_KEY, "left")
    head = [] if distinct_steps else ["row_id"]
    return joined.select(
        *head,
        "department",
        "lot_no",
        "process_code",
        "machine_name",
        "lineinfo_id",
        "bm_time_sum_min",
        "bm_count",
        "bm_avg_min",
    )


def machine_downtime_display(downtime: DataFrame) -> DataFrame:
    """The machine downtime report as text: every column but ``row_id`` becomes a string and NULL
    shows the no-maintenance notice."""
    return downtime.select(
        "row_id",
        *[as_text(c, NO_MAINTENANCE_TEXT).alias(c) for c in downtime.columns if c != "row_id"],
    )


def downtime_trend(
    maintenance: DataFrame,
    as_of: dt.datetime,
    recent_days: int = 7,
    lookback_days: int = DOWNTIME_LOOKBACK_DAYS,
) -> DataFrame:
    """Per line: breakdown minutes per day in the last ``recent_days`` against the rest of the
    look-back, with counts per period and a flag when the recent rate is higher."""
    recent_start = ts_literal(instant_cutoff(as_of, recent_days))
    b = breakdowns(maintenance).where(since("requested_ts", instant_cutoff(as_of, lookback_days)))
    is_recent = F.col("requested_ts") >= recent_start
    earlier_days = lookback_days - recent_days
    agg = b.groupBy("lineinfo_id").agg(
        F.count(F.when(is_recent, 1)).alias("recent_count"),
        F.count(F.when(~is_recent, 1)).alias("earlier_count"),
        F.coalesce(F.sum(F.when(is_recent, F.col("minutes"))), F.lit(0)).alias("_recent_min"),
        F.coalesce(F.sum(F.when(~is_recent, F.col("minutes"))), F.lit(0)).alias("_earlier_min"),
    )
    return agg.select(
        "lineinfo_id",
        "recent_count",
        "earlier_count",
        (F.col("_recent_min") / F.lit(float(recent_days))).alias("recent_min_per_day"),
        (F.col("_earlier_min") / F.lit(float(earlier_days))).alias("earlier_min_per_day"),
        (F.col("_recent_min") / F.lit(float(recent_days)) > F.col("_earlier_min") / F.lit(float(earlier_days))).alias(
            "increasing"
        ),
    )


def maintenance_open_requests(maintenance: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per line: requests open at ``as_of`` (requested by then, not recovered by then), those that
    are breakdowns, the oldest request and its age in hours."""
    at = ts_literal(as_of)
    open_ = maintenance.where(
        (F.col("requested_ts") <= at) & (F.col("recovered_ts").isNull() | (F.col("recovered_ts") > at))
    )
    agg = open_.groupBy("lineinfo_id").agg(
        F.count(F.lit(1)).alias("open_requests"),
        F.count(F.when(F.col("loss_code") == BREAKDOWN_CODE, 1)).alias("open_breakdowns"),
        F.min("requested_ts").alias("oldest_requested_ts"),
    )
    return agg.withColumn("oldest_age_hr", hours_between_literal("oldest_requested_ts", as_of))


def visits_during_breakdowns(
    history: DataFrame, machines: DataFrame, maintenance: DataFrame, bucket_micros: int = HOUR_MICROS
) -> DataFrame:
    """Visits that started on a line while it was down: requested_ts <= start_ts <= recovered_ts.

    A range join over time buckets (see ``points_in_intervals``), so a visit only meets the outages of its own hour.
    """
    lines = broadcast_if_small(machines.select(*MACHINE_KEY, "lineinfo_id").distinct())
    visits = history.select("row_id", "department", "lot_no", "process_code", "machine_name", "start_ts").join(
        lines, MACHINE_KEY
    )
    outages = breakdowns(maintenance).select(F.col("row_id").alias("breakdown_row_id"), "lineinfo_id", "requested_ts", "recovered_ts")
    hits = points_in_intervals(visits, outages, ["lineinfo_id"], "start_ts", "requested_ts", "recovered_ts", bucket_micros)
    return hits.select(
        F.col("row_id").alias("visit_row_id"),
        "breakdown_row_id",
        "department",
        "lot_no",
        "process_code",
        "lineinfo_id",
        "start_ts",
        "requested_ts",
        "recovered_ts",
    )
