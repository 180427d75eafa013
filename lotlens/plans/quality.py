"""Data-quality checks of the plant tables against their masters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.operators.joins import broadcast_if_small
from lotlens.sources.schemas import LOT, STEP


def master_coverage_check(
    history: DataFrame, processes: DataFrame, lot_types: DataFrame, machines: DataFrame
) -> DataFrame:
    """Codes used by visits that a master does not resolve, or resolves more than once.

    One row per (department, kind, code) with the number of visit records affected.  Kinds:
    ``process`` and ``process_duplicate`` (process master), ``lot_type`` (lot-type master),
    ``machine`` and ``machine_duplicate`` (machine master; code ``machine@process``).

    Visits are first reduced to counts per code, so the masters only meet a small table.
    """
    proc_use = history.groupBy("department", "process_code").agg(F.count(F.lit(1)).alias("visits"))
    proc_master = processes.groupBy("department", "process_code").agg(F.count(F.lit(1)).alias("_n"))
    proc = proc_use.join(broadcast_if_small(proc_master), ["department", "process_code"], "left")
    proc_rows = proc.where(F.col("_n").isNull() | (F.col("_n") >= 2)).select(
        "department",
        F.when(F.col("_n").isNull(), F.lit("process")).otherwise(F.lit("process_duplicate")).alias("kind"),
        F.col("process_code").alias("code"),
        "visits",
    )

    type_use = (
        history.where(F.col("lot_type_code").isNotNull())
        .groupBy("department", "lot_type_code")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    type_master = lot_types.select("department", "lot_type_code").distinct()
    type_rows = type_use.join(broadcast_if_small(type_master), ["department", "lot_type_code"], "left_anti").select(
        "department",
        F.lit("lot_type").alias("kind"),
        F.col("lot_type_code").cast("string").alias("code"),
        "visits",
    )

    key = ["department", "machine_name", "process_code"]
    mach_use = (
        history.where(F.col("machine_name").isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("visits"))
    )
    mach_master = machines.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    mach = mach_use.join(broadcast_if_small(mach_master), key, "left")
    mach_rows = mach.where(F.col("_n").isNull() | (F.col("_n") >= 2)).select(
        "department",
        F.when(F.col("_n").isNull(), F.lit("machine")).otherwise(F.lit("machine_duplicate")).alias("kind"),
        F.concat(F.col("machine_name"), F.lit("@"), F.col("process_code")).alias("code"),
        "visits",
    )
    return proc_rows.unionByName(type_rows).unionByName(mach_rows)


def unmatched_lot_records(history: DataFrame, materials: DataFrame, defects: DataFrame) -> DataFrame:
    """Defect and material records whose lot step no visit has, with the lot probably meant.

    ``reason`` is ``process`` when the lot was visited but never at that process, ``padding`` when a
    lot of the department differs only by spaces around it (the lowest such number is named), else
    ``unknown``.
    """
    records = defects.select(F.lit("defect_log").alias("source"), "row_id", *STEP).unionByName(
        materials.select(F.lit("material_usage").alias("source"), "row_id", *STEP)
    )
    steps = history.select(*STEP).distinct()
    lots = steps.select(*LOT).distinct()
    known = lots.withColumn("_known", F.lit(True))
    trimmed = lots.groupBy("department", F.trim("lot_no").alias("_trimmed")).agg(F.min("lot_no").alias("_meant"))

    unmatched = records.join(steps, STEP, "left_anti").withColumn("_trimmed", F.trim("lot_no"))
    named = unmatched.join(known, LOT, "left").join(trimmed, ["department", "_trimmed"], "left")
    return named.select(
        "source",
        "row_id",
        *STEP,
        F.when(F.col("_known"), "process").when(F.col("_meant").isNotNull(), "padding").otherwise("unknown").alias("reason"),
        F.when(F.col("_known"), F.col("lot_no")).otherwise(F.col("_meant")).alias("probable_lot_no"),
    )
