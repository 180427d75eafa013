"""The answer to lot requests holds exactly the full reports' rows of the requested lots."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotlens import jobs
from lotlens.operators.intervals import sums_of_open_intervals
from lotlens.plans import audit, history, requests, workforce
from lotlens.plans.export import lot_reports
from lotlens.plans.scorecard import lot_scorecard
from lotlens.sources.schemas import DEFECT_LOG, LOT, LOT_HISTORY, MACHINE_MASTER, MAINTENANCE_LOG, MATERIAL_USAGE
from lotlens.sources.sinks import read_table


@pytest.fixture(scope="module")
def answered(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("audit"))
    return root, jobs.requested_lot_audit(spark, sf_small, output=root).collect()


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_written_reports_equal_the_filtered_full_reports(spark, sf_small, answered):
    root, _ = answered
    tables = jobs._all_tables(spark, sf_small)
    lots = requests.requested_lots(jobs.request_validation(spark, sf_small, quarantine=f"{root}/other"))
    wanted = {tuple(r) for r in lots.collect()}
    full = lot_reports(tables, jobs.DEFAULT_AS_OF)
    for name, (lot, _) in audit.REPORTS.items():
        key = F.concat_ws("|", "department", lot)
        expected = full[name].where(key.isin(*["|".join(k) for k in wanted]))
        assert _rows(read_table(spark, f"{root}/{name}", full[name].schema)) == _rows(expected), name


def test_summary_counts_requests_and_report_rows(spark, sf_small, answered):
    root, summary = answered
    validated = requests.validate_requests(spark.read.parquet(f"{sf_small}/lot_requests.parquet")).collect()
    asked = [(r["department_key"], r["lot_key"]) for r in validated if r["verdict"] == "valid"]
    assert {(r["department"], r["lot_no"]): r["requests"] for r in summary} == {k: asked.count(k) for k in asked}
    card = {(r["department"], r["lot_no"]): r for r in jobs.lot_scorecard(spark, sf_small, output=f"{root}/card").collect()}
    for row in summary:
        own = card.get((row["department"], row["lot_no"]))
        assert row["found"] == (own is not None)
        assert (row["steps"], row["top_mode"]) == ((own["steps"], own["top_mode"]) if own else (None, None))
    assert any(r["found"] for r in summary)
    for name, (lot, rows) in audit.REPORTS.items():
        written = [(r["department"], r[lot]) for r in read_table(spark, f"{root}/{name}").collect()]
        assert {(r["department"], r["lot_no"]): r[rows] for r in summary} == {k: written.count(k) for k in asked}, name


def test_rejected_requests_are_quarantined_and_reports_ordered(spark, answered):
    root, _ = answered
    rejected = spark.read.parquet(f"{root}/quarantine")
    assert rejected.count() > 0 and rejected.where("verdict = 'valid'").count() == 0
    rows = [(r["department"], r["lot_no"], r["process_code"]) for r in read_table(spark, f"{root}/lot_overview").collect()]
    last = {}
    for department, lot, process in rows:
        assert last.get((department, lot), "") <= process
        last[department, lot] = process


def test_summary_searches_whole_tables_only_for_operator_experience(spark, sf_small, tmp_path):
    summary = jobs.requested_lot_audit(spark, sf_small, output=str(tmp_path))
    leaves = summary._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [leaves.apply(i).relation().location().rootPaths().mkString() for i in range(leaves.size())]
    assert not [path for path in read if path.endswith((f"{sf_small}/material_usage.parquet", f"{sf_small}/defect_log.parquet"))]
    assert 1 <= len([path for path in read if path.endswith(f"{sf_small}/lot_history.parquet")]) <= 2


def test_reports_from_the_rows_of_some_lots_equal_the_selected_full_reports(spark):
    # Made-up visits: one posted twice, missing operators, lots, processes and machines, a lot that is asked for but unknown.
    names = [*LOT, "process_code", "emp_code", "machine_name"]
    posted = [("A", "L1", "10", "E1", "M1"), ("A", "L2", "10", "E1", None), ("A", "L2", "10", "E1", None), ("A", "L1", "10", None, "M1"),
              ("A", None, "10", "E1", "M1"), (None, "L1", "10", "E1", "M1"), ("A", "L3", None, "E1", "M1"), ("B", "L1", "10", "E2", "M1"),
              ("A", "L3", "10", "E1", "M1"), ("A", "L1", "20", "E1", "M1"), ("A", "L2", "20", "E1", "M1"), ("A", "L2", "10", "E2", "")]
    start = jobs.DEFAULT_AS_OF - dt.timedelta(days=60)
    rows = [dict(zip(names, v, strict=True)) | {"row_id": min(i, 2) if i < 3 else i, "start_ts": start + dt.timedelta(days=5 * (i // 2))} for i, v in enumerate(posted, 1)]
    visits = spark.createDataFrame([tuple(r.get(c) for c in LOT_HISTORY.fieldNames()) for r in rows], LOT_HISTORY)
    lots = spark.createDataFrame([("A", "L1"), ("A", "L2"), ("A", "none")], "department string, lot_no string")
    own = history.select_lots(visits, lots)
    others = [spark.createDataFrame([], schema) for schema in (MACHINE_MASTER, MAINTENANCE_LOG, MATERIAL_USAGE, DEFECT_LOG)]

    full = lot_scorecard(visits, *others, jobs.DEFAULT_AS_OF)
    of_lots = lot_scorecard(own, *others, jobs.DEFAULT_AS_OF, all_visits=visits)
    assert _rows(of_lots) == _rows(history.select_lots(full, lots)) and of_lots.count() == 2
    assert any(r["flagged_operator_visits"] for r in of_lots.collect())
    handovers = workforce.operator_handover(visits, jobs.DEFAULT_AS_OF)
    of_lots = workforce.operator_handover(visits, jobs.DEFAULT_AS_OF, reported=own)
    assert _rows(of_lots) == _rows(history.select_lots(handovers, lots, "current_op_lotno")) and of_lots.count() > 1


def test_open_interval_sums_match_brute_force(spark):
    # Made-up hours: touching ends, equal starts, an interval that ends before it begins, a group without intervals.
    spans = [("a", 0, 30, 5), ("a", 0, 3, 7), ("a", 3, 60, -2), ("a", 50, 49, 9), ("b", 10, 11, 1)]
    points = [(g, h) for g in ("a", "b", "c", None) for h in (0, 1, 3, 4, 30, 31, 49, 50, 60, 61)]
    at = "timestamp_ntz'2025-06-01 00:00:00' + make_dt_interval(0, {})"
    intervals = spark.createDataFrame(spans, "g string, b int, e int, v long").withColumns(
        {"begin": F.expr(at.format("b")), "end": F.expr(at.format("e"))}
    )
    probes = spark.createDataFrame(points, "g string, h int").withColumn("at", F.expr(at.format("h")))
    summed = sums_of_open_intervals(probes, intervals, ["g"], "at", "begin", "end", ["v"])
    got = {(r["g"], r["h"]): r["v"] for r in summed.collect()}
    assert got == {(g, h): sum(v for k, b, e, v in spans if k == g and b < h <= e) for g, h in points}
