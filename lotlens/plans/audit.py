"""Answering lot requests with every lot report and one summary row per requested lot."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.plans import defects, history, machines, materials, workforce
from lotlens.plans.requests import VALID
from lotlens.plans.scorecard import SCORECARD_COLUMNS, lot_scorecard
from lotlens.sources.schemas import LOT
from lotlens.sources.sinks import read_table, write_and_reload, write_table

#: Each report's column of lot numbers and the summary's column for its rows.
REPORTS = {
    "lot_overview": ("lot_no", "overview_rows"),
    "previous_lot": ("current_lotno", "previous_rows"),
    "operator_handover": ("current_op_lotno", "handover_rows"),
    "machine_downtime": ("lot_no", "machine_rows"),
    "material_trace": ("lot_no", "material_rows"),
    "defect_breakdown": ("lot_no", "defect_rows"),
}

#: Tables with rows of single lots.
LOT_TABLES = ("lot_history", "material_usage", "defect_log")


def rows_of_lots(tables: dict[str, DataFrame], lots: DataFrame, root: str) -> dict[str, DataFrame]:
    """The rows of ``lots`` (department, lot_no) in each of ``LOT_TABLES``, written under ``root`` and read back.

    The reports and the scorecard read these rows many times, but the whole tables are searched for them once.
    """
    return {
        name: write_and_reload(history.select_lots(tables[name], lots), f"{root}/{name}", partition_by=())
        for name in LOT_TABLES
    }


def reports_of_lots(
    tables: dict[str, DataFrame], of_lots: dict[str, DataFrame], lots: DataFrame, as_of: dt.datetime
) -> dict[str, DataFrame]:
    """The lot reports' rows of ``lots`` (department, lot_no), exactly as in the full reports.

    Previous lots and handovers are found among the visits of all lots; the other reports only read
    ``of_lots``, the rows of ``lots``.
    """
    visits = tables["lot_history"]
    own = of_lots["lot_history"]
    return {
        "lot_overview": history.lot_overview(own, tables["process_master"], tables["lot_type_master"]),
        "previous_lot": history.select_lots(history.previous_lot(visits, as_of), lots, "current_lotno"),
        "operator_handover": workforce.operator_handover(visits, as_of, reported=own),
        "machine_downtime": machines.machine_downtime(
            own, tables["machine_master"], tables["maintenance_log"], as_of, lots=lots
        ),
        "material_trace": materials.material_trace(own, of_lots["material_usage"]),
        "defect_breakdown": defects.defect_breakdown(of_lots["defect_log"], as_of),
    }


def write_reports(reports: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each report as its own dataset under ``root``, each lot's rows by process code, and
    return the written tables."""
    written = {}
    for name, report in reports.items():
        write_table(history.order_by_process(report), f"{root}/{name}", partition_by=())
        written[name] = read_table(report.sparkSession, f"{root}/{name}", report.schema)
    return written


def requested_lot_audit(
    validated: DataFrame,
    tables: dict[str, DataFrame],
    of_lots: dict[str, DataFrame],
    written: dict[str, DataFrame],
    as_of: dt.datetime,
) -> DataFrame:
    """One row per validly requested lot: how often it was requested, whether it exists, its
    scorecard and its number of rows in each written report.  ``of_lots`` holds the requested lots' rows."""
    asked = (
        validated.where(F.col("verdict") == F.lit(VALID))
        .groupBy(F.col("department_key").alias("department"), F.col("lot_key").alias("lot_no"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    card = lot_scorecard(
        of_lots["lot_history"],
        tables["machine_master"],
        tables["maintenance_log"],
        of_lots["material_usage"],
        of_lots["defect_log"],
        as_of,
        all_visits=tables["lot_history"],
    )
    audit = asked.join(card.withColumn("found", F.lit(True)), LOT, "left")
    lot_of_row = [written[name].select("department", F.col(lot).alias("lot_no"), F.lit(name).alias("report")) for name, (lot, _) in REPORTS.items()]
    counts = functools.reduce(DataFrame.unionByName, lot_of_row).groupBy(*LOT).agg(
        *[F.count(F.when(F.col("report") == name, 1)).alias(rows) for name, (_, rows) in REPORTS.items()]
    )
    return audit.join(counts, LOT, "left").select(
        *LOT,
        "requests",
        F.coalesce("found", F.lit(False)).alias("found"),
        *[c for c in SCORECARD_COLUMNS if c not in LOT],
        *[F.coalesce(rows, F.lit(0)).alias(rows) for _, rows in REPORTS.values()],
    )
