"""Exporting the seven lot reports for all lots, partitioned by department."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lotlens.plans import defects, history, machines, materials, workforce
from lotlens.sources.sinks import rows_per_partition, write_table

LOT_REPORTS = (
    "process_route",
    "previous_lot",
    "lot_overview",
    "operator_handover",
    "machine_downtime",
    "material_trace",
    "defect_breakdown",
)


def lot_reports(tables: dict[str, DataFrame], as_of: dt.datetime) -> dict[str, DataFrame]:
    """The seven lot reports over all lots with their default look-backs."""
    h = tables["lot_history"]
    return {
        "process_route": history.process_route(h),
        "previous_lot": history.previous_lot(h, as_of),
        "lot_overview": history.lot_overview(h, tables["process_master"], tables["lot_type_master"]),
        "operator_handover": workforce.operator_handover(h, as_of),
        "machine_downtime": machines.machine_downtime(
            h, tables["machine_master"], tables["maintenance_log"], as_of
        ),
        "material_trace": materials.material_trace(h, tables["material_usage"]),
        "defect_breakdown": defects.defect_breakdown(tables["defect_log"], as_of),
    }


def report_export(spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.datetime, root: str) -> DataFrame:
    """Write every lot report as its own dataset under ``root``, partitioned by department, and
    return the manifest (report, department, rows) read back from the written files.

    A rerun replaces each dataset as a whole, and a stopped run leaves the last complete one.
    """
    manifest = None
    for name, df in lot_reports(tables, as_of).items():
        path = f"{root}/{name}"
        write_table(df, path)
        part = rows_per_partition(spark, path, name)
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest
