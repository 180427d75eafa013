"""Defect reports: per-run breakdowns, ratios, rankings and rates per batch, operator, machine,
customer, process and line.

A *run* is a group of recent defect rows with the same department, lot, process, customer group,
model, machine and run quantities (``RUN_KEYS``).  Every rate report first reduces the defect log
to runs (one small aggregation), then joins runs to whatever it relates them to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.expressions import (
    NO_DEFECT_TEXT,
    default_machine,
    is_defect,
    normalize_mode,
    null_if_empty,
    safe_ratio,
)
from lotlens.functions.timecalc import instant_cutoff, since
from lotlens.operators.joins import broadcast_if_small
from lotlens.sources.schemas import LOT, STEP

DEFECT_LOOKBACK_DAYS = 100
RUN_KEYS = [
    "department",
    "lot_no",
    "process_code",
    "group_customer",
    "model",
    "machine_no",
    "input_qty",
    "output_qty",
]


def normalized_defects(defects: DataFrame) -> DataFrame:
    """Every record with the no-defect mode normalised, a missing machine defaulted and a flag for
    real defects."""
    mode = normalize_mode("def_mode")
    return defects.withColumn("def_mode", mode).withColumn("machine_no", default_machine("machine_no")).withColumn(
        "is_defect", is_defect(mode)
    )


def defect_normalize(defects: DataFrame) -> DataFrame:
    """Cleaned defect records, one per input record, no time limit."""
    return normalized_defects(defects).select(
        "row_id",
        "department",
        "lot_no",
        "process_code",
        "process_start_ts",
        "machine_no",
        "def_mode",
        "def_qty",
        "is_defect",
    )


def recent_defects(
    defects: DataFrame, as_of: dt.datetime, lookback_days: int = DEFECT_LOOKBACK_DAYS, keep_null_keys: bool = False
) -> DataFrame:
    """Normalised rows of runs started since ``as_of`` minus ``lookback_days`` (exact instant).

    Rows with a NULL run key are dropped unless ``keep_null_keys``.
    """
    rows = normalized_defects(defects.where(since("process_start_ts", instant_cutoff(as_of, lookback_days))))
    if keep_null_keys:
        return rows
    return rows.dropna(subset=RUN_KEYS)


def defect_breakdown(
    defects: DataFrame,
    as_of: dt.datetime,
    lookback_days: int = DEFECT_LOOKBACK_DAYS,
    own_quantity: bool = False,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Per recent run: its defect modes as a list of one-entry maps ``{mode: qty}`` in row_id
    order, NULL when the run had no defect.

    By default a mode listed twice in a run repeats the quantity of its first row and runs with a
    NULL key are dropped; ``own_quantity`` and ``keep_null_keys`` correct both.
    """
    rows = recent_defects(defects, as_of, lookback_days, keep_null_keys)
    if own_quantity:
        qty = F.col("def_qty")
    else:
        first = Window.partitionBy(*RUN_KEYS, "def_mode").orderBy("row_id").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        qty = F.first("def_qty").over(first)
    rows = rows.withColumn("_qty", qty)
    entries = F.collect_list(F.when(F.col("is_defect"), F.struct("row_id", "def_mode", "_qty")))
    grouped = rows.groupBy(*RUN_KEYS).agg(F.array_sort(entries).alias("_entries"))
    modes = F.transform("_entries", lambda e: F.create_map(e["def_mode"], e["_qty"]))
    return grouped.select(*RUN_KEYS, null_if_empty(modes).alias("def_mode"))


def defect_breakdown_display(breakdown: DataFrame) -> DataFrame:
    """The defect breakdown with its mode list as compact JSON text, or the no-defect notice."""
    return breakdown.withColumn("def_mode", F.coalesce(F.to_json("def_mode"), F.lit(NO_DEFECT_TEXT)))


def defect_ratio(defects: DataFrame, as_of: dt.datetime, lookback_days: int = DEFECT_LOOKBACK_DAYS) -> DataFrame:
    """Per recent run: total defect quantity (each row its own quantity), defect ratio and yield,
    as unrounded doubles, NULL when the input is 0."""
    return runs_from_rows(recent_defects(defects, as_of, lookback_days))


def runs_from_rows(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy(*RUN_KEYS).agg(
        F.coalesce(F.sum(F.when(F.col("is_defect"), F.col("def_qty"))), F.lit(0)).cast("long").alias("total_def_qty")
    )
    return totals.select(
        *RUN_KEYS,
        "total_def_qty",
        safe_ratio("total_def_qty", "input_qty").alias("def_ratio"),
        safe_ratio("output_qty", "input_qty").alias("yield_ratio"),
    )


def defect_rows(defects: DataFrame, as_of: dt.datetime, lookback_days: int = DEFECT_LOOKBACK_DAYS) -> DataFrame:
    """The recent defect rows that feed the run totals: real defects of runs without NULL keys."""
    return recent_defects(defects, as_of, lookback_days).where(F.col("is_defect"))


def defect_mode_ranking(defects: DataFrame, as_of: dt.datetime, lookback_days: int = DEFECT_LOOKBACK_DAYS) -> DataFrame:
    """Per lot: its recent defect modes ranked by total quantity (ties by mode text), with each
    mode's share of the lot's defect quantity."""
    per_mode = defect_rows(defects, as_of, lookback_days).groupBy(*LOT, "def_mode").agg(
        F.sum("def_qty").alias("total_qty")
    )
    w_rank = Window.partitionBy(*LOT).orderBy(F.col("total_qty").desc(), F.col("def_mode").asc())
    w_lot = Window.partitionBy(*LOT)
    return per_mode.select(
        *LOT,
        "def_mode",
        "total_qty",
        F.row_number().over(w_rank).cast("int").alias("mode_rank"),
        safe_ratio(F.col("total_qty"), F.sum("total_qty").over(w_lot)).alias("share"),
    )


def _rate(runs: DataFrame, keys: list[str]) -> DataFrame:
    agg = runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("input_qty").alias("input_qty"),
        F.sum("total_def_qty").alias("def_qty"),
    )
    return agg.withColumn("def_ratio", safe_ratio("def_qty", "input_qty"))


def _top_mode(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the mode with the largest summed quantity, ties to the lowest mode text."""
    per_mode = rows.groupBy(*keys, "def_mode").agg(F.sum("def_qty").alias("_q"))
    w = Window.partitionBy(*keys).orderBy(F.col("_q").desc(), F.col("def_mode").asc())
    return per_mode.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        *keys, F.col("def_mode").alias("top_mode")
    )


def machine_defect_rate(defects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per department and machine of the defect system: runs, input, defects and ratio."""
    return _rate(defect_ratio(defects, as_of), ["department", "machine_no"]).select(
        "department", "machine_no", "runs", "input_qty", "def_qty", "def_ratio"
    )


def customer_defect_rate(defects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per department, customer group and model: runs, input, defects, ratio and top mode."""
    keys = ["department", "group_customer", "model"]
    rate = _rate(defect_ratio(defects, as_of), keys)
    top = _top_mode(defect_rows(defects, as_of), keys)
    return rate.join(top, keys, "left").select(*keys, "runs", "input_qty", "def_qty", "def_ratio", "top_mode")


def process_defect_summary(defects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per department and process: runs, lots, input, defects, ratio and top mode."""
    keys = ["department", "process_code"]
    runs = defect_ratio(defects, as_of)
    rate = runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("lot_no").alias("lots"),
        F.sum("input_qty").alias("input_qty"),
        F.sum("total_def_qty").alias("def_qty"),
    ).withColumn("def_ratio", safe_ratio("def_qty", "input_qty"))
    top = _top_mode(defect_rows(defects, as_of), keys)
    return rate.join(top, keys, "left").select(
        *keys, "runs", "lots", "input_qty", "def_qty", "def_ratio", "top_mode"
    )


def step_operators(history: DataFrame) -> DataFrame:
    """The operator of each step's overview visit, where it has one."""
    from lotlens.plans.history import latest_visits

    latest = latest_visits(history.select(*STEP, "row_id", "recency_key", "emp_code"))
    return latest.select(*STEP, "emp_code").where(F.col("emp_code").isNotNull())


def operator_defect_rate(history: DataFrame, defects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per department and operator of the step's overview visit: runs, input, defects, ratio."""
    runs = defect_ratio(defects, as_of).join(step_operators(history), STEP)
    return _rate(runs, ["department", "emp_code"]).select(
        "department", "emp_code", "runs", "input_qty", "def_qty", "def_ratio"
    )


def batch_defect_rate(materials: DataFrame, defects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per supplier batch used by recent runs: runs (each once), input, defects and ratio."""
    from lotlens.plans.materials import batch_uses

    step_batches = batch_uses(materials).select(*STEP, "batch").distinct()
    runs = defect_ratio(defects, as_of).join(step_batches, STEP)
    return _rate(runs, ["batch"]).select("batch", "runs", "input_qty", "def_qty", "def_ratio")


def step_defect_totals(defects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Total defect quantity of recent runs per (department, process_code, lot_no)."""
    return defect_ratio(defects, as_of).groupBy("department", "process_code", "lot_no").agg(
        F.sum("total_def_qty").alias("def_qty")
    )


def previous_lot_defect_link(history: DataFrame, defects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per recent visit (as in the previous-lot report): the defect totals of its own lot and of
    the lot that ran just before it at the same process."""
    from lotlens.plans.history import previous_lot

    prev = previous_lot(history, as_of)
    totals = step_defect_totals(defects, as_of)
    own = totals.select(
        "department", "process_code", F.col("lot_no").alias("current_lotno"), F.col("def_qty").alias("own_def_qty")
    )
    before = totals.select(
        "department",
        "process_code",
        F.col("lot_no").alias("previous_lotno"),
        F.col("def_qty").alias("previous_def_qty"),
    )
    out = prev.join(own, ["department", "process_code", "current_lotno"], "left").join(
        before, ["department", "process_code", "previous_lotno"], "left"
    )
    return out.select(
        "row_id", "department", "process_code", "current_lotno", "previous_lotno", "own_def_qty", "previous_def_qty"
    )


def line_downtime_defect_link(
    history: DataFrame, machines: DataFrame, maintenance: DataFrame, defects: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Per maintenance line with recent runs: runs made on its machines, their input, defects and
    ratio, beside the line's breakdown minutes and count of the last 30 days."""
    from lotlens.plans.machines import MACHINE_KEY, line_downtime

    lines = broadcast_if_small(machines.select(*MACHINE_KEY, "lineinfo_id").distinct())
    step_lines = history.select(*STEP, "machine_name").join(lines, MACHINE_KEY).select(*STEP, "lineinfo_id").distinct()
    runs = defect_ratio(defects, as_of).join(step_lines, STEP)
    rate = _rate(runs, ["lineinfo_id"])
    stats = line_downtime(maintenance, as_of)
    return rate.join(stats, "lineinfo_id", "left").select(
        "lineinfo_id", "runs", "input_qty", "def_qty", "def_ratio", "bm_time_sum_min", "bm_count"
    )


def heavy_defect_modes(defects: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per department: defect modes holding at least ``min_share`` of all defect quantity.

    Mode totals are summed exactly: the number of distinct (department, mode) keys is small, so
    the map-side partial sums already make this a tiny shuffle and no sketch is needed.
    """
    rows = normalized_defects(defects).where(F.col("is_defect"))
    per_mode = rows.groupBy("department", "def_mode").agg(F.sum("def_qty").alias("_q"))
    w = Window.partitionBy("department")
    with_total = per_mode.withColumn("_total", F.sum("_q").over(w))
    return with_total.where(F.col("_q") >= F.col("_total") * F.lit(min_share)).select(
        "department", "def_mode", F.col("_q").cast("double").alias("est_qty")
    )
