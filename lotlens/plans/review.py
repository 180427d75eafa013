"""The monthly review of every department: production, quality and downtime side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.expressions import days_to_hours_exact, safe_ratio
from lotlens.functions.timecalc import day_of
from lotlens.operators.joins import broadcast_if_small
from lotlens.plans.defects import RUN_KEYS, normalized_defects
from lotlens.plans.machines import breakdowns

_COUNTS = {"visits": "long", "lots": "long", "actual_hr": "decimal(38,6)", "runs": "long", "input_qty": "long", "def_qty": "long", "breakdowns": "long", "bm_time_sum_min": "long"}


def _month(ts: str) -> Column:
    return F.trunc(day_of(ts), "month").cast("date").alias("month")


def monthly_plant_review(history: DataFrame, defects: DataFrame, machines: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per department and month with a visit, run or breakdown: what was made, with which defects, and how long its lines were down.

    A run counts in the month of its start, a breakdown in that of its request, once for each department with a machine on the line.  Each
    table is reduced to months by itself, and only the months are put together.
    """
    month = ["department", "month"]
    made = history.groupBy("department", _month("start_ts")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("lot_no").alias("lots"), F.sum(days_to_hours_exact("actual_days")).alias("actual_hr")
    )
    runs = normalized_defects(defects).dropna(subset=RUN_KEYS).groupBy(*RUN_KEYS).agg(
        F.min("process_start_ts").alias("run_ts"), F.sum(F.when(F.col("is_defect"), F.col("def_qty"))).alias("def_qty")
    )
    judged = runs.groupBy("department", _month("run_ts")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("input_qty").alias("input_qty"), F.sum("def_qty").alias("def_qty")
    )
    lines = broadcast_if_small(machines.select("department", "lineinfo_id").distinct())
    down = breakdowns(maintenance).join(lines, "lineinfo_id").groupBy("department", _month("requested_ts")).agg(
        F.count(F.lit(1)).alias("breakdowns"), F.sum("minutes").alias("bm_time_sum_min")
    )
    parts = made.unionByName(judged, allowMissingColumns=True).unionByName(down, allowMissingColumns=True)
    totals = parts.groupBy(*month).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in _COUNTS.items()])
    return totals.select(
        *month, "visits", "lots", "actual_hr", "runs", "input_qty", "def_qty", safe_ratio("def_qty", "input_qty").alias("def_ratio"), "breakdowns", "bm_time_sum_min"
    )
