"""Operator reports: handovers between lots, experience at a process and trailing workload.

The handover report is an as-of join (the operator's last run before the lot).  Written as an
inequality join it would pair every visit with every earlier visit of the same process; here it
is an interleaved sequence per (department, process, operator) with the last run carried forward,
split into weeks so a busy operator does not end up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.expressions import days_to_hours_exact
from lotlens.functions.timecalc import calendar_cutoff, day_of, days_to_micros, epoch_micros, from_micros, hours_between, micros_to_hours, since
from lotlens.operators.intervals import merge_spans
from lotlens.operators.ordering import Key
from lotlens.operators.sequence import HOUR_MICROS, asof_with_predecessor, running_count_before, trailing_sum
from lotlens.plans.history import HISTORY_LOOKBACK_DAYS, recent_visits
from lotlens.sources.schemas import STEP

RUN_ORDER = (Key("start_ts", nullable=False), Key("row_id", nullable=False))
#: An operator runs one process a few times a day at most, but for the busiest; shorter buckets would hold single runs.
HANDOVER_BUCKET = 7 * 24 * HOUR_MICROS


def operator_handover(
    history: DataFrame,
    as_of: dt.datetime,
    lookback_days: int = HISTORY_LOOKBACK_DAYS,
    aligned_gap: bool = False,
    reported: DataFrame | None = None,
) -> DataFrame:
    """Per lot step: what the step's operators last ran at that process before the lot.

    For a step, T is its latest start.  Candidates are recent visits (calendar cutoff) of any lot
    at the same process by an operator who ran some visit of the step, started strictly before T.
    The latest candidate wins (ties to the highest row_id); it may be an earlier visit of the same
    lot.  ``previous_op_date`` is the start of that operator's run just before the winner and the
    gap runs from it to T; with ``aligned_gap`` both are measured from the winner itself.
    Steps without a candidate give no row.  With ``reported``, all visits of some lots, only those
    lots' steps are reported; candidates still come from ``history``.
    """
    by = ["department", "process_code", "emp_code"]
    # Visits without an operator still count for the step's last start.
    steps = (history if reported is None else reported).groupBy(*STEP).agg(
        F.max("start_ts").alias("step_ts"), F.collect_set("emp_code").alias("operators")
    )
    # A step that last started before the oldest candidate has none.
    probes = steps.where(since("step_ts", calendar_cutoff(as_of, lookback_days))).select(
        *STEP, "step_ts", F.explode("operators").alias("emp_code")
    )
    runs = recent_visits(history, as_of, lookback_days).where(F.col("emp_code").isNotNull())
    runs = runs.select("row_id", *by, F.col("lot_no").alias("run_lot_no"), "start_ts")
    matched = asof_with_predecessor(
        probes,
        runs,
        by=by,
        probe_time="step_ts",
        event_order=RUN_ORDER,
        event_cols=["start_ts", "row_id", "run_lot_no"],
        out_col="run",
        strict=True,
        bucket_micros=HANDOVER_BUCKET,
    ).where(F.col("run").isNotNull())
    winner = matched.groupBy(*STEP).agg(
        F.max(
            F.struct(
                F.struct(F.col("run.start_ts"), F.col("run.row_id")).alias("k"),
                F.struct("emp_code", "run", "step_ts").alias("w"),
            )
        ).alias("_best")
    ).select(*STEP, "_best.w")
    previous_date = F.col("w.run.start_ts") if aligned_gap else F.col("w.run.previous_ts")
    out = winner.select(
        "department",
        F.col("lot_no").alias("current_op_lotno"),
        "process_code",
        F.col("w.emp_code").alias("emp_code"),
        F.col("w.run.run_lot_no").alias("previous_op_lotno"),
        F.col("w.step_ts").alias("current_op_date"),
        previous_date.alias("previous_op_date"),
    )
    return out.withColumn("previous_op_date_gap_hr", hours_between("previous_op_date", "current_op_date"))


def operator_experience(
    history: DataFrame,
    as_of: dt.datetime,
    lookback_days: int = HISTORY_LOOKBACK_DAYS,
    gap_hr: float = 168.0,
) -> DataFrame:
    """Per recent visit with an operator: the operator's strictly earlier runs of the process in
    the period, hours since the last one, and a flag for a first run or a gap over ``gap_hr``."""
    by = ["department", "process_code", "emp_code"]
    visits = (
        recent_visits(history, as_of, lookback_days)
        .where(F.col("emp_code").isNotNull())
        .select("row_id", "department", "lot_no", "process_code", "emp_code", "start_ts")
    )
    counted = running_count_before(visits, by, "start_ts", out_count="prior_runs", out_last="_last_ts")
    hours = hours_between("_last_ts", "start_ts")
    return counted.select(
        "row_id",
        "department",
        "lot_no",
        "process_code",
        "emp_code",
        "prior_runs",
        hours.alias("hours_since_last"),
        ((F.col("prior_runs") == 0) | (hours > F.lit(gap_hr))).alias("flagged"),
    )


def operator_workload(history: DataFrame, window_hr: int = 12, limit_hr: float = 8.0) -> DataFrame:
    """Per visit with an operator: exact processing hours of the operator's visits (any process)
    started within the trailing ``window_hr`` hours, both ends included, and an overload flag."""
    visits = history.where(F.col("emp_code").isNotNull()).select(
        "row_id", "department", "emp_code", "start_ts", days_to_hours_exact("actual_days").alias("_hr")
    )
    summed = trailing_sum(
        visits,
        ["department", "emp_code"],
        "start_ts",
        "_hr",
        window_micros=window_hr * HOUR_MICROS,
        out_col="workload_hr",
    )
    return summed.select(
        "row_id",
        "department",
        "emp_code",
        "start_ts",
        F.col("workload_hr").cast("decimal(38,6)").alias("workload_hr"),
        (F.col("workload_hr") > F.lit(limit_hr)).alias("overloaded"),
    )


def operator_process_matrix(history: DataFrame) -> DataFrame:
    """Per operator and calendar month: the distinct processes the operator ran, sorted as text, and
    their number.  Shows who is out of practice where."""
    month = F.trunc(day_of("start_ts"), "month").alias("month")
    ran = history.where(F.col("emp_code").isNotNull()).groupBy("department", "emp_code", month).agg(
        F.array_sort(F.collect_set("process_code")).alias("process_codes")
    )
    return ran.select(
        "department", "emp_code", "month", F.size("process_codes").cast("long").alias("processes"), "process_codes"
    )


#: A break of so many microseconds ends a shift, and so many hours of work are too many in one.
SHIFT_BREAK = 8 * HOUR_MICROS
SHIFT_HOURS = 8


def operator_shifts(history: DataFrame) -> DataFrame:
    """Per operator and real shift: begin, end, visits, hours at work and the rest before it.

    A visit lasts for its processing time, and visits may overlap.  A shift ends with a break of at least 8 hours in which no visit starts or
    runs.  ``busy_hr`` counts overlapping visits once.
    """
    operator = ["department", "emp_code"]
    visits = history.where(F.col("emp_code").isNotNull()).select(*operator, epoch_micros("start_ts").alias("begin"), days_to_micros("actual_days").alias("busy"))
    spans = visits.select(*operator, "begin", (F.col("begin") + F.col("busy")).alias("end"), F.lit(1).alias("visits"))
    at_work = merge_spans(spans, operator, "begin", "end", sums=["visits"]).withColumn("busy", F.col("end") - F.col("begin"))
    shifts = merge_spans(at_work, operator, "begin", "end", gap=SHIFT_BREAK - 1, sums=["visits", "busy"])
    before = F.lag("end").over(Window.partitionBy(*operator).orderBy("begin"))
    return shifts.select(
        *operator,
        from_micros("begin").alias("shift_start"),
        from_micros("end").alias("shift_end"),
        "visits",
        micros_to_hours("busy").alias("busy_hr"),
        micros_to_hours(F.col("begin") - before).alias("rest_before_hr"),
        (F.col("busy") > F.lit(SHIFT_HOURS * HOUR_MICROS)).alias("overloaded"),
    )
