"""The lot scorecard: one row per lot over route, hours, bottleneck, operators, machines,
materials and defects.

Each factor is reduced to one row per lot (department, lot_no) before anything is joined, so
the final joins are between tables of at most one row per lot, all hash-partitioned on the same
key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.expressions import days_to_hours
from lotlens.operators.joins import has_at_most
from lotlens.plans import defects as defect_reports
from lotlens.plans import history as history_reports
from lotlens.plans import machines as machine_reports
from lotlens.plans import materials as material_reports
from lotlens.plans import workforce
from lotlens.sources.schemas import LOT

SCORECARD_COLUMNS = [
    "department",
    "lot_no",
    "steps",
    "total_actual_hr",
    "bottleneck_process",
    "flagged_operator_visits",
    "downtime_min",
    "mixed_batch_parts",
    "defect_total",
    "top_mode",
]


def lot_scorecard(
    history: DataFrame,
    machines: DataFrame,
    maintenance: DataFrame,
    materials: DataFrame,
    defects: DataFrame,
    as_of: dt.datetime,
    all_visits: DataFrame | None = None,
) -> DataFrame:
    """One row per lot of the history, combining all factors at ``as_of``.

    When ``history``, ``materials`` and ``defects`` hold the rows of some lots only, ``all_visits`` gives the visits
    of all lots, from which an operator's experience is counted.
    """
    # One top-1 aggregation serves both the hours and the bottleneck.
    latest = history_reports.latest_visits(history, ["actual_days", "waiting_days"])
    route = latest.groupBy(*LOT).agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum(days_to_hours("actual_days")).cast("decimal(30,2)").alias("total_actual_hr"),
    )

    bottleneck = history_reports.bottleneck_of(latest).select(
        *LOT, F.col("process_code").alias("bottleneck_process")
    )

    if all_visits is None:
        experience = workforce.operator_experience(history, as_of)
    else:
        experience = history_reports.select_lots(workforce.operator_experience(all_visits, as_of), history)
    flagged = experience.where("flagged").groupBy(*LOT).agg(F.count(F.lit(1)).alias("flagged_operator_visits"))

    stats = machine_reports.line_downtime(maintenance, as_of)
    lines = machines.select(*machine_reports.MACHINE_KEY, "lineinfo_id").distinct().join(stats, "lineinfo_id")
    if has_at_most(machines):
        lines = F.broadcast(lines)
    lot_lines = history.select(*LOT, "process_code", "machine_name").join(lines, machine_reports.MACHINE_KEY)
    downtime = (
        lot_lines.select(*LOT, "lineinfo_id", "bm_time_sum_min")
        .distinct()
        .groupBy(*LOT)
        .agg(F.sum("bm_time_sum_min").alias("downtime_min"))
    )

    mixed = (
        material_reports.batch_consistency(materials)
        .where("mixed")
        .groupBy(*LOT)
        .agg(F.count(F.lit(1)).alias("mixed_batch_parts"))
    )

    defect_total = defect_reports.defect_ratio(defects, as_of).groupBy(*LOT).agg(
        F.sum("total_def_qty").alias("defect_total")
    )
    top_mode = (
        defect_reports.defect_mode_ranking(defects, as_of)
        .where(F.col("mode_rank") == 1)
        .select(*LOT, F.col("def_mode").alias("top_mode"))
    )

    card = route
    for factor in (bottleneck, flagged, downtime, mixed, defect_total, top_mode):
        card = card.join(factor, LOT, "left")
    return card.select(
        *LOT,
        "steps",
        "total_actual_hr",
        "bottleneck_process",
        F.coalesce("flagged_operator_visits", F.lit(0)).cast("long").alias("flagged_operator_visits"),
        "downtime_min",
        F.coalesce("mixed_batch_parts", F.lit(0)).cast("long").alias("mixed_batch_parts"),
        "defect_total",
        "top_mode",
    )


#: Factors of a lot's stability, in the order that decides ties, with the value that stands for each; a high one is bad.
STABILITY_FACTORS = {
    "common": "time_waiting_hr",
    "man": "flagged_operator_visits",
    "machine": "downtime_min",
    "material": "mixed_batch_parts",
    "defective": "defect_total",
}


def lot_stability_rating(scorecard: DataFrame, bottlenecks: DataFrame) -> DataFrame:
    """Per lot: its standing on five factors among the lots of its department with as many steps, and its weakest factor.

    A standing is the share of the other lots with a value that have a smaller one, NULL without a value on either side.  Lots are
    counted by value first, so a large group of like lots is never ranked as a whole.
    """
    waits = bottlenecks.select(*LOT, "time_waiting_hr")
    lots = scorecard.join(waits, LOT, "left").withColumn("time_waiting_hr", F.coalesce("time_waiting_hr", F.lit(0)))
    group = ["department", "steps"]
    named = [F.struct(F.lit(factor).alias("factor"), F.col(value).cast("double").alias("value")) for factor, value in STABILITY_FACTORS.items()]
    values = lots.select(*LOT, "steps", F.inline(F.array(*named)))

    counts = values.where("value is not null").groupBy(*group, "factor", "value").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group, "factor")
    smaller = F.coalesce(F.sum("_n").over(whole.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    standings = counts.select(*group, "factor", "value", F.try_divide(smaller, F.sum("_n").over(whole) - 1).alias("standing"))
    rated = values.join(standings, [*group, "factor", "value"], "left").groupBy(*LOT, "steps").agg(
        *[F.max(F.when(F.col("factor") == factor, F.col("standing"))).alias(factor) for factor in STABILITY_FACTORS]
    )
    peers = lots.groupBy(*group).agg((F.count(F.lit(1)) - 1).alias("peers"))
    highest = F.greatest(*STABILITY_FACTORS)
    weakest = F.coalesce(*[F.when((F.col(factor) == highest) & (highest > 0), F.lit(factor)) for factor in STABILITY_FACTORS])
    return rated.join(peers, group).select(*LOT, "steps", "peers", *STABILITY_FACTORS, weakest.alias("weakest_factor"))
