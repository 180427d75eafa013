"""How reliable each maintenance line is: when it began to fail more, how long it will run, and whether its service is due.

All reports reduce the maintenance log to one small series for each line before they judge it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.timecalc import day_of, epoch_micros, micros_between, micros_to_hours, ts_literal
from lotlens.operators.intervals import merge_spans
from lotlens.operators.joins import broadcast_if_small
from lotlens.operators.ordering import Key
from lotlens.operators.sequence import HOUR_MICROS, previous_in_sequence
from lotlens.plans.machines import breakdowns

DAY_MICROS = 24 * HOUR_MICROS
#: Fewest days on each side of a change.
SIDE_DAYS = 7
SERVICE_CODE = "PM"


def downtime_change_points(maintenance: DataFrame, as_of: dt.datetime, side_days: int = SIDE_DAYS) -> DataFrame:
    """Per line: the day from which its daily breakdown minutes are higher than before, if there is one.

    Days run from the first breakdown of any line to the day before ``as_of``; a day without breakdowns has 0 minutes.  The change
    is the split into two parts of at least ``side_days`` days, the later with the higher mean, that leaves the smallest squared
    differences from the parts' means; the earliest of equal ones.  ``explained`` is the share of the squared differences that it removes.
    """
    last = as_of.date() - dt.timedelta(days=1)
    daily = breakdowns(maintenance).groupBy("lineinfo_id", day_of("requested_ts").alias("day")).agg(F.sum("minutes").alias("minutes"))
    daily = daily.where(F.col("day") <= F.lit(last))
    days = F.explode(F.sequence(daily.select(F.min("day")).scalar(), F.lit(last))).alias("day")
    every_day = daily.select("lineinfo_id").distinct().select("lineinfo_id", days).join(daily, ["lineinfo_id", "day"], "left")
    filled = every_day.select("lineinfo_id", "day", F.coalesce("minutes", F.lit(0)).cast("decimal(19,0)").alias("x"))

    line = Window.partitionBy("lineinfo_id")
    before = line.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    split = filled.select(
        "lineinfo_id",
        "day",
        F.count("x").over(before).cast("decimal(9,0)").alias("n1"),
        F.coalesce(F.sum("x").over(before), F.lit(0)).cast("decimal(19,0)").alias("s1"),
        F.count("x").over(line).cast("decimal(9,0)").alias("n"),
        F.sum("x").over(line).cast("decimal(19,0)").alias("s"),
        F.sum(F.col("x").cast("double") * F.col("x")).over(line).alias("squares"),
    )
    n1, n2 = F.col("n1"), F.col("n") - F.col("n1")
    # A split removes rise^2 / (n * n1 * n2).  It is compared exactly, as a whole number and a fraction, so ties stay ties.
    split = split.withColumn("rise", (n1 * (F.col("s") - F.col("s1")) - n2 * F.col("s1")).cast("decimal(19,0)"))
    split = split.withColumn("square", (F.col("rise") * F.col("rise")).cast("decimal(38,0)")).withColumn("sides", (n1 * n2).cast("decimal(18,0)"))
    rest = F.col("square") % F.col("sides")
    fits = (F.col("rise") > 0) & (n1 >= side_days) & (n2 >= side_days)
    gain = F.struct(
        ((F.col("square") - rest) / F.col("sides")).alias("whole"),
        (rest.cast("double") / F.col("sides").cast("double")).alias("fraction"),
        (-F.unix_date("day")).alias("earliest"),
        "day",
        (F.col("s1").cast("double") / n1.cast("double")).alias("before"),
        ((F.col("s") - F.col("s1")).cast("double") / n2.cast("double")).alias("after"),
    )
    best = split.groupBy("lineinfo_id").agg(
        F.max(F.when(fits, gain)).alias("b"), F.first("n").cast("double").alias("n"), F.first("s").cast("double").alias("s"), F.first("squares").alias("squares")
    )
    removed = (F.col("b.whole").cast("double") + F.col("b.fraction")) / F.col("n")
    return best.select(
        "lineinfo_id",
        F.col("b.day").alias("change_day"),
        F.col("b.before").alias("before_min_per_day"),
        F.col("b.after").alias("after_min_per_day"),
        (removed / (F.col("squares") - F.col("s") * F.col("s") / F.col("n"))).alias("explained"),
    )


def breakdown_survival(maintenance: DataFrame, as_of: dt.datetime, days_ahead: int = 30) -> DataFrame:
    """Per line and number of days: the chance that it runs so long from ``as_of`` without a breakdown.

    Overlapping outages are one.  A run lasts from an outage's end to the next outage; the last one, of length ``age``, is not over.  The chance
    is the product-limit estimate for a run that has lasted ``age`` already.  The only unfinished run has just that length, so
    all longer runs are finished, and the estimate is the share of them that lasted long enough; 1 if there is none.
    """
    outages = breakdowns(maintenance).where((F.col("requested_ts") < ts_literal(as_of)) & (F.col("recovered_ts") >= F.col("requested_ts")))
    down = outages.select("lineinfo_id", epoch_micros("requested_ts").alias("begin"), epoch_micros("recovered_ts").alias("end"))
    line = Window.partitionBy("lineinfo_id")
    now = epoch_micros(ts_literal(as_of))
    runs = merge_spans(down, ["lineinfo_id"], "begin", "end").select(
        "lineinfo_id",
        (F.lead("begin").over(line.orderBy("begin")) - F.col("end")).alias("run"),
        F.greatest(now - F.max("end").over(line), F.lit(0)).alias("age"),
    )
    longer = [F.count(F.when(F.col("run") > F.col("age") + F.lit(d * DAY_MICROS), 1)) for d in range(days_ahead + 1)]
    counted = runs.groupBy("lineinfo_id", "age").agg(F.count("run").alias("finished_runs"), F.array(*longer).alias("longer"))
    ahead = counted.select("*", F.explode(F.sequence(F.lit(1), F.lit(days_ahead))).alias("days_ahead"))
    share = F.element_at("longer", F.col("days_ahead") + 1) / F.nullif(F.element_at("longer", F.lit(1)), F.lit(0))
    return ahead.select("lineinfo_id", "days_ahead", "finished_runs", micros_to_hours("age").alias("age_hr"), F.coalesce(share, F.lit(1.0)).alias("chance"))


def maintenance_schedule(maintenance: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per line with any request before ``as_of``: its planned services, their median interval, whether the next is overdue, and
    the breakdowns since the last one (all of them if there was none)."""
    known = maintenance.where(F.col("requested_ts") < ts_literal(as_of))
    services = known.where(F.col("loss_code") == SERVICE_CODE).select("lineinfo_id", "requested_ts").distinct()
    spaced = previous_in_sequence(services, ["lineinfo_id"], [Key("requested_ts", nullable=False)], ["requested_ts"], bucket_micros=30 * DAY_MICROS)
    interval = micros_to_hours(micros_between("previous.requested_ts", "requested_ts"))
    of_line = spaced.groupBy("lineinfo_id").agg(
        F.count(F.lit(1)).alias("services"), F.max("requested_ts").alias("last_service_ts"), F.percentile(interval, F.lit(0.5)).alias("interval_hr")
    )
    lines = known.select("lineinfo_id").distinct().join(of_line, "lineinfo_id", "left")
    last = broadcast_if_small(lines.select("lineinfo_id", "last_service_ts"))
    later = breakdowns(known).join(last, "lineinfo_id").where(F.col("last_service_ts").isNull() | (F.col("requested_ts") > F.col("last_service_ts")))
    since = later.groupBy("lineinfo_id").agg(F.count(F.lit(1)).alias("breakdowns_since"), F.sum("minutes").alias("bm_time_since_min"))
    none = F.lit(0).cast("long")
    since_hr = micros_to_hours(micros_between(F.col("last_service_ts"), ts_literal(as_of)))
    return lines.join(since, "lineinfo_id", "left").select(
        "lineinfo_id",
        F.coalesce("services", none).alias("services"),
        "last_service_ts",
        "interval_hr",
        since_hr.alias("since_hr"),
        (since_hr > F.col("interval_hr")).alias("overdue"),
        F.coalesce("breakdowns_since", none).alias("breakdowns_since"),
        F.coalesce("bm_time_since_min", none).alias("bm_time_since_min"),
    )
