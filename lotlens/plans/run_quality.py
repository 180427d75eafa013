"""What stands behind defects: daily control limits, shared causes, streaks and breakdowns before a run.

All reports start from runs (see ``lotlens.plans.defects``), which are far fewer than defect rows.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.expressions import NO_MACHINE, safe_ratio
from lotlens.functions.timecalc import day_of
from lotlens.operators.intervals import sums_of_open_intervals
from lotlens.operators.joins import broadcast_if_small
from lotlens.operators.ordering import Key
from lotlens.operators.sequence import HOUR_MICROS, previous_in_sequence, running_before
from lotlens.plans.defects import RUN_KEYS, defect_ratio, normalized_defects, recent_defects, step_operators
from lotlens.plans.machines import breakdowns
from lotlens.plans.materials import batch_uses
from lotlens.sources.schemas import STEP

PROCESS = ["department", "process_code"]
#: Width of control limits in mean day-to-day changes (3 standard deviations of an individuals chart).
LIMIT_WIDTH = 2.66
DOWNTIME_DAYS = 30


def process_control_chart(defects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per process and day: the defect ratio of the day's recent runs against control limits.

    Limits lie ``LIMIT_WIDTH`` mean day-to-day changes around the mean of the process's daily
    ratios.  Days without input have no ratio and are skipped; with fewer than two other days there
    are no limits.
    """
    runs = recent_defects(defects, as_of).groupBy(*RUN_KEYS).agg(
        F.min("process_start_ts").alias("run_ts"),
        F.coalesce(F.sum(F.when(F.col("is_defect"), F.col("def_qty"))), F.lit(0)).alias("def_qty"),
    )
    days = runs.groupBy(*PROCESS, day_of("run_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("input_qty").alias("input_qty"), F.sum("def_qty").alias("def_qty")
    ).withColumn("def_ratio", safe_ratio("def_qty", "input_qty"))

    by_day = Window.partitionBy(*PROCESS).orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    step = F.abs(F.col("def_ratio") - F.last("def_ratio", ignorenulls=True).over(before))
    judged = days.withColumn("_step", step).select(
        *days.columns, F.avg("def_ratio").over(all_days).alias("center"), F.avg("_step").over(all_days).alias("change")
    )
    width = F.lit(LIMIT_WIDTH) * F.col("change")
    lower = F.when(F.col("change").isNotNull(), F.greatest(F.col("center") - width, F.lit(0.0)))
    outside = (F.col("def_ratio") < F.col("lower")) | (F.col("def_ratio") > F.col("upper"))
    return judged.withColumn("lower", lower).withColumn("upper", F.col("center") + width).withColumn(
        "out_of_control",
        F.when(F.col("def_ratio").isNotNull() & F.col("change").isNotNull(), (F.col("change") != 0) & outside),
    )


def defect_root_causes(history: DataFrame, materials: DataFrame, defects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per process, defect mode and operator, machine or supplier batch: the mode's defect ratio in
    the recent runs that share it, beside the ratio in the process's other runs.

    A run carries its modes as a short list, so runs meet operators and batches once, not once
    for each mode.  ``lift`` above 1 marks a likely cause.
    """
    mode = F.when(F.col("is_defect"), F.col("def_mode")).alias("def_mode")
    per_mode = recent_defects(defects, as_of).groupBy(*RUN_KEYS, mode).agg(
        F.coalesce(F.sum("def_qty"), F.lit(0)).alias("def_qty")
    )
    with_mode = F.when(F.col("def_mode").isNotNull(), F.struct("def_mode", "def_qty"))
    runs = per_mode.groupBy(*RUN_KEYS).agg(F.collect_list(with_mode).alias("modes"))

    def sharing(factor: str, of_runs: DataFrame, value: str) -> DataFrame:
        return of_runs.select(*PROCESS, "input_qty", "modes", F.lit(factor).alias("factor"), F.col(value).alias("factor_value"))

    batches = batch_uses(materials).select(*STEP, "batch").distinct()
    shared = (
        sharing("operator", runs.join(step_operators(history), STEP), "emp_code")
        .unionByName(sharing("machine", runs, "machine_no"))
        .unionByName(sharing("batch", runs.join(batches, STEP), "batch"))
    )
    value = [*PROCESS, "factor", "factor_value"]
    totals = shared.groupBy(*value).agg(F.count(F.lit(1)).alias("runs"), F.sum("input_qty").alias("input_qty"))
    of_mode = shared.select(*value, F.inline("modes")).groupBy(*value, "def_mode").agg(F.sum("def_qty").alias("def_qty"))
    all_input = runs.groupBy(*PROCESS).agg(F.sum("input_qty").alias("_all_input"))
    all_of_mode = runs.select(*PROCESS, F.inline("modes")).groupBy(*PROCESS, "def_mode").agg(F.sum("def_qty").alias("_all_def"))

    joined = of_mode.join(totals, value).join(all_of_mode, [*PROCESS, "def_mode"]).join(all_input, PROCESS)
    other = safe_ratio(F.col("_all_def") - F.col("def_qty"), F.col("_all_input") - F.col("input_qty"))
    return joined.select(
        *PROCESS,
        "def_mode",
        "factor",
        "factor_value",
        "runs",
        "input_qty",
        "def_qty",
        safe_ratio("def_qty", "input_qty").alias("def_ratio"),
        other.alias("other_ratio"),
    ).withColumn("lift", safe_ratio("def_ratio", "other_ratio"))


def line_downtime_before_run(
    defects: DataFrame, machines: DataFrame, maintenance: DataFrame, days: int = DOWNTIME_DAYS
) -> DataFrame:
    """Per run of any time and maintenance line of its machine: minutes and number of breakdowns
    requested in the ``days`` days before the run and over by its start.

    Nothing later than the run's start counts, so the figures can serve as features of the run.  A
    machine missing from the master gives one row without a line; figures are NULL without a breakdown.
    """
    runs = normalized_defects(defects).dropna(subset=RUN_KEYS).groupBy(*RUN_KEYS).agg(
        F.min("process_start_ts").alias("run_ts")
    )
    return downtime_before(runs, machines, maintenance, days)


def downtime_before(runs: DataFrame, machines: DataFrame, maintenance: DataFrame, days: int = DOWNTIME_DAYS) -> DataFrame:
    """The figures of ``line_downtime_before_run`` for given runs: rows with ``department``, ``process_code``,
    ``machine_no`` and ``run_ts``, whose columns are all kept."""
    lines = machines.select("department", F.col("machine_name").alias("machine_no"), "process_code", "lineinfo_id").distinct()
    probes = runs.join(broadcast_if_small(lines), ["department", "machine_no", "process_code"], "left")
    # A breakdown counts for runs after it was both requested and over, until ``days`` days after the request.
    counted = breakdowns(maintenance).select(
        "lineinfo_id",
        F.greatest("requested_ts", "recovered_ts").alias("over_ts"),
        (F.col("requested_ts") + F.make_dt_interval(F.lit(days))).alias("until_ts"),
        F.col("minutes").alias("bm_time_sum_min"),
        F.lit(1).alias("bm_count"),
    )
    summed = sums_of_open_intervals(
        probes, counted, ["lineinfo_id"], "run_ts", "over_ts", "until_ts", ["bm_time_sum_min", "bm_count"]
    )
    any_breakdown = F.col("bm_count") > 0
    return summed.select(
        *runs.columns,
        "lineinfo_id",
        F.when(any_breakdown, F.col("bm_time_sum_min")).alias("bm_time_sum_min"),
        F.when(any_breakdown, F.col("bm_count")).alias("bm_count"),
    )


#: Fewest successive runs with a defect mode that make a streak.
STREAK_RUNS = 3


def defect_streaks(defects: DataFrame, min_runs: int = STREAK_RUNS) -> DataFrame:
    """Per machine, process and defect mode: unbroken series of at least ``min_runs`` runs that all have the mode.

    Runs of any time count, in order of their start, but for those without a machine.  A streak is known by the place of its runs among
    the machine's less their place among those with the mode, which stays the same as long as none is left out.
    """
    machine = [*PROCESS, "machine_no"]
    rows = normalized_defects(defects).dropna(subset=RUN_KEYS).where(F.col("machine_no") != NO_MACHINE)
    of_mode = F.when(F.col("is_defect"), F.col("def_mode")).alias("def_mode")
    per_mode = rows.groupBy(*RUN_KEYS, of_mode).agg(
        F.min("process_start_ts").alias("run_ts"), F.min("row_id").alias("row_id"), F.coalesce(F.sum("def_qty"), F.lit(0)).alias("def_qty")
    )
    with_mode = F.when(F.col("def_mode").isNotNull(), F.struct("def_mode", "def_qty"))
    runs = per_mode.groupBy(*RUN_KEYS).agg(F.min("run_ts").alias("run_ts"), F.min("row_id").alias("row_id"), F.collect_list(with_mode).alias("modes"))

    order, bucket = [Key("run_ts", nullable=False), Key("row_id", nullable=False)], 7 * 24 * HOUR_MICROS
    ordered = runs.select(*machine, "lot_no", "run_ts", "row_id", "modes", F.lit(1).cast("long").alias("place"))
    placed = running_before(previous_in_sequence(ordered, machine, order, ["lot_no"], "before", bucket), machine, order, sums=["place"], bucket_micros=bucket)
    having = placed.select(*machine, "lot_no", "run_ts", "row_id", "before", "place", F.inline("modes"), F.lit(1).cast("long").alias("earlier"))
    ranked = running_before(having, [*machine, "def_mode"], order, sums=["earlier"], bucket_micros=bucket)
    streaks = ranked.groupBy(*machine, "def_mode", (F.col("place") - F.col("earlier")).alias("_streak")).agg(
        F.min(F.struct("place", "row_id", "lot_no", "run_ts", F.col("before.lot_no").alias("lot_before"))).alias("first"),
        F.max(F.struct("place", "lot_no", "run_ts")).alias("last"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("def_qty").alias("def_qty"),
    )
    all_runs = runs.groupBy(*machine).agg(F.count(F.lit(1)).alias("_all"))
    first, last = (lambda k: F.col("first").getField(k)), (lambda k: F.col("last").getField(k))
    return streaks.where(F.col("runs") >= min_runs).join(all_runs, machine).select(
        first("row_id").alias("first_row_id"),
        *machine,
        "def_mode",
        first("lot_no").alias("first_lot_no"),
        first("run_ts").alias("first_ts"),
        last("lot_no").alias("last_lot_no"),
        last("run_ts").alias("last_ts"),
        "runs",
        "def_qty",
        first("lot_before").alias("lot_before"),
        (last("place") == F.col("_all") - 1).alias("ongoing"),
    )


#: Fewest runs that show a combination of factors.
PATTERN_RUNS = 5


def defect_factor_patterns(
    history: DataFrame, materials: DataFrame, defects: DataFrame, as_of: dt.datetime, min_runs: int = PATTERN_RUNS
) -> DataFrame:
    """Per process: combinations of operator, machine and supplier batch whose runs have a higher defect ratio than any part of
    the combination.

    A run adds itself to the combinations that it shows, which are a few for each batch that it used, so
    totals are combined before the shuffle.  Each combination is then compared with its parts.
    """
    factors = ["operator", "machine", "batch"]
    runs = defect_ratio(defects, as_of).join(step_operators(history), STEP, "left")
    batches = batch_uses(materials).select(*STEP, "batch").distinct()
    plain = runs.select(*STEP, F.col("emp_code").alias("operator"), F.col("machine_no").alias("machine"), "input_qty", "total_def_qty")
    none = F.lit(None).cast("string")

    def shown(of_runs: DataFrame, batch: Column) -> DataFrame:
        sets = [
            F.when((F.lit(not operator) | F.col("operator").isNotNull()), F.struct(
                (F.col("operator") if operator else none).alias("operator"), (F.col("machine") if machine else none).alias("machine"), batch.alias("batch")
            ))
            for operator in (False, True) for machine in (False, True)
        ]
        return of_runs.select(*PROCESS, "input_qty", "total_def_qty", F.inline(F.array_compact(F.array(*sets))))

    every = shown(plain, none).unionByName(shown(plain.join(batches, STEP), F.col("batch")))
    totals = every.groupBy(*PROCESS, *factors).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("input_qty").alias("input_qty"), F.sum("total_def_qty").alias("def_qty")
    ).withColumn("def_ratio", safe_ratio("def_qty", "input_qty"))
    size = sum((F.col(c).isNotNull().cast("int") for c in factors), F.lit(0))
    patterns = totals.where((size >= 2) & (F.col("runs") >= min_runs) & F.col("def_ratio").isNotNull())

    keeps = [k for k in itertools.product((True, False), repeat=3) if 0 < sum(k) < 3]
    part = F.explode(F.array(*[F.struct(*[(F.col(c) if keep else none).alias(c) for c, keep in zip(factors, k, strict=True)]) for k in keeps]))
    parts = patterns.select(*PROCESS, F.struct(*factors).alias("pattern"), size.alias("_size"), part.alias("part")).select("*", "part.*").withColumn("_of", size)
    parts = parts.where((F.col("_of") > 0) & (F.col("_of") < F.col("_size"))).select(*PROCESS, "pattern", "part").distinct()
    # Parts and totals meet on one text key, in which a missing value differs from every value.
    key = F.to_json(F.struct(*factors)).alias("_key")
    ratios = totals.select(*PROCESS, key, F.col("def_ratio").alias("part_ratio"))
    highest = parts.select(*PROCESS, "pattern", F.to_json("part").alias("_key")).join(ratios, [*PROCESS, "_key"]).groupBy(*PROCESS, "pattern").agg(
        F.max("part_ratio").alias("part_ratio")
    )
    of_process = totals.where(size == 0).select(*PROCESS, F.col("def_ratio").alias("process_ratio"))
    compared = patterns.select("*", key).join(highest.select(*PROCESS, F.to_json("pattern").alias("_key"), "part_ratio"), [*PROCESS, "_key"])
    return compared.where(F.col("def_ratio") > F.col("part_ratio")).join(of_process, PROCESS).select(
        *PROCESS, *factors, "runs", "input_qty", "def_qty", "def_ratio", "part_ratio", "process_ratio"
    )
