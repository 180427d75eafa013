"""Properties every report keeps, and what the executed plans must (not) contain."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from lotlens import jobs
from lotlens.plans import history, workforce
from lotlens.sources.schemas import LOT_HISTORY
from lotlens.sources.tables import ParquetSource

AS_OF = jobs.DEFAULT_AS_OF


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_selecting_a_lot_equals_filtering_the_all_lots_result(spark, sf_small):
    src = ParquetSource(base_path=sf_small)
    h, p, t = (src.read(spark, n) for n in ("lot_history", "process_master", "lot_type_master"))
    lot = h.select("department", "lot_no").orderBy("department", "lot_no").limit(1)
    dept, lot_no = lot.first()
    before = history.lot_overview(history.select_lots(h, lot), p, t)
    after = history.lot_overview(h, p, t).where((F.col("department") == dept) & (F.col("lot_no") == lot_no))
    assert _rows(before) == _rows(after) and _rows(after)


def test_repartitioned_input_gives_the_same_result(spark, sf_small):
    src = ParquetSource(base_path=sf_small)
    h = src.read(spark, "lot_history")
    shuffled = h.repartition(7, "row_id")
    assert _rows(history.previous_lot(h, AS_OF)) == _rows(history.previous_lot(shuffled, AS_OF))
    assert _rows(workforce.operator_handover(h, AS_OF)) == _rows(workforce.operator_handover(shuffled, AS_OF))


def test_same_lot_number_in_two_departments_never_mixes(spark):
    # Made-up visits: lot L1 exists in two departments at the same process.
    t0 = dt.datetime(2025, 11, 1, 8)
    rows = [
        (1, "MT600", "L1", "10", "E1", t0),
        (2, "MT700", "L1", "10", "E1", t0 + dt.timedelta(hours=1)),
        (3, "MT600", "L2", "10", "E1", t0 + dt.timedelta(hours=2)),
    ]
    names = LOT_HISTORY.fieldNames()
    h = spark.createDataFrame(
        [tuple({"row_id": r[0], "department": r[1], "lot_no": r[2], "process_code": r[3], "emp_code": r[4],
                "start_ts": r[5]}.get(n) for n in names) for r in rows],
        LOT_HISTORY,
    )
    assert _rows(history.process_route(h)) == [("MT600", "L1", "10"), ("MT600", "L2", "10"), ("MT700", "L1", "10")]
    prev = {r["row_id"]: r["previous_lotno"] for r in history.previous_lot(h, AS_OF).collect()}
    assert prev == {1: None, 2: None, 3: "L1"}
    handover = {(r["department"], r["current_op_lotno"]): r["previous_op_lotno"]
                for r in workforce.operator_handover(h, AS_OF).collect()}
    assert handover == {("MT600", "L2"): "L1"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


# A report over all lots must not evaluate Python per row, pair every row with every row, or pull
# everything through one partition.  The late-visit report's only single-partition step is a window
# over per-block maxima (one row per hundred thousand records).
SINGLE_PARTITION_ALLOWED = {"late_visit_report"}
PURE_REPORTS = [
    "process_route", "previous_lot", "process_sequence", "wait_bottleneck", "step_status_summary",
    "rework_steps", "lot_lead_time", "process_time_profile", "wip_aging", "late_visit_report",
    "operator_daily_load", "machine_daily_load", "operator_handover", "operator_experience",
    "operator_workload", "breakdown_event_minutes", "line_downtime", "machine_downtime",
    "step_machine_downtime", "downtime_trend", "maintenance_open_requests", "visits_during_breakdowns",
    "material_trace", "material_trace_per_step", "batch_consistency", "batch_where_used",
    "defect_normalize", "defect_breakdown", "defect_ratio", "defect_mode_ranking", "machine_defect_rate",
    "customer_defect_rate", "process_defect_summary", "operator_defect_rate", "batch_defect_rate",
    "previous_lot_defect_link", "line_downtime_defect_link", "approx_heavy_defect_modes",
    "table_routing", "master_coverage_check", "approx_lots_per_process_day", "wait_time_quantiles",
]


@pytest.mark.parametrize("name", PURE_REPORTS)
def test_plan_has_no_python_pairs_or_single_partition(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"
    if name not in SINGLE_PARTITION_ALLOWED:
        assert "SinglePartition" not in plan, name


def test_cutoff_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.previous_lot(spark, sf_small))
    assert "GreaterThanOrEqual(start_ts,2025-09-01T00:00)" in plan
    scan = plan[plan.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "emp_code" not in read_schema and "waiting_days" not in read_schema


@pytest.mark.parametrize("name,unused", [("step_status_summary", "emp_code"), ("wait_bottleneck", "machine_name")])
def test_latest_visit_reports_read_only_their_columns(spark, sf_small, name, unused):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    read_schema = plan[plan.index("ReadSchema"):].splitlines()[0]
    assert unused not in read_schema and "order_key3" not in read_schema


def test_workload_adds_each_visit_a_fixed_number_of_times(spark, sf_small):
    # A frame that starts at a moving bound is added up anew for every row.
    starts = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", _plan(jobs.operator_workload(spark, sf_small)))
    assert starts and {s.strip("$()") for s in starts} == {"unboundedpreceding"}


def test_risk_scores_come_from_stored_features(spark, sf_small):
    # Scoring must not work out again what fitting has used.
    plan = _plan(jobs.defect_risk_scoring(spark, sf_small))
    assert "Window" not in plan and "defect_log" not in plan
