"""Hand-made cases for the decisions a report has to get exactly right.

All rows here are made up for the test; unless said otherwise they share one department, process
and day inside the look-back.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from lotlens.plans import defects, history, machines, materials, requests, run_quality, workforce
from lotlens.sources.schemas import (
    DEFECT_LOG,
    LOT_HISTORY,
    LOT_REQUESTS,
    LOT_TYPE_MASTER,
    MACHINE_MASTER,
    MAINTENANCE_LOG,
    MATERIAL_USAGE,
    PROCESS_MASTER,
)

AS_OF = dt.datetime(2024, 1, 31, 12, 0, 0)
DAY = dt.datetime(2024, 1, 20)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 20, hour)


def frame(spark, schema, rows):
    """Rows given as dicts; missing columns are NULL."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def visit(row_id, lot="L1", proc="0010", start=None, **kw):
    base = {
        "row_id": row_id,
        "department": "MT600",
        "lot_no": lot,
        "process_code": proc,
        "start_ts": start or DAY,
        "status_code": 1,
        "actual_days": Decimal("0.010000"),
    }
    base.update(kw)
    return base


def test_latest_visit_null_recency_wins_then_highest(spark):
    rows = [
        visit(1, recency_key=dt.datetime(2024, 1, 10)),
        visit(2, recency_key=None, emp_code="NULLWINS"),
        visit(3, recency_key=dt.datetime(2024, 1, 11)),
    ]
    got = history.latest_visits(frame(spark, LOT_HISTORY, rows)).collect()
    assert [r["row_id"] for r in got] == [2]
    got = history.latest_visits(frame(spark, LOT_HISTORY, [rows[0], rows[2]])).collect()
    assert [r["row_id"] for r in got] == [3]


def test_latest_visit_tie_goes_to_highest_row_id(spark):
    same = dt.datetime(2024, 1, 10)
    rows = [visit(5, recency_key=same), visit(9, recency_key=same), visit(7, recency_key=same)]
    got = history.latest_visits(frame(spark, LOT_HISTORY, rows)).collect()
    assert [r["row_id"] for r in got] == [9]


def test_overview_decodes_status_hours_and_time(spark):
    codes = [0, 1, 8, 9, 5, None]
    rows = [
        visit(i + 1, proc=f"00{i}0", status_code=c, waiting_days=Decimal("0.010625") * (1 if i % 2 else -1),
              start=dt.datetime(2024, 1, 5, 0 if i == 0 else 13, 7))
        for i, c in enumerate(codes)
    ]
    empty_masters = (frame(spark, PROCESS_MASTER, []), frame(spark, LOT_TYPE_MASTER, []))
    got = {r["process_code"]: r for r in history.lot_overview(frame(spark, LOT_HISTORY, rows), *empty_masters).collect()}
    assert [got[f"00{i}0"]["lot_status"] for i in range(6)] == [
        "WIP", "Completed", "Lot Out", "Lot Remove", "---Error---", "---Error---",
    ]
    assert got["0000"]["time_waiting_hr"] == Decimal("-0.26")
    assert got["0010"]["time_waiting_hr"] == Decimal("0.26")
    assert got["0000"]["start_date"] == "05-01-24 12:07 AM"
    assert got["0010"]["start_date"] == "05-01-24 01:07 PM"


def test_master_duplicates_multiply_and_missing_gives_null(spark):
    procs = frame(spark, PROCESS_MASTER, [
        {"department": "MT600", "process_code": "0010", "process_name": "A"},
        {"department": "MT600", "process_code": "0010", "process_name": "B"},
    ])
    types = frame(spark, LOT_TYPE_MASTER, [])
    h = frame(spark, LOT_HISTORY, [visit(1, proc="0010"), visit(2, proc="0020")])
    got = sorted((r["process_code"], r["process_name"]) for r in history.lot_overview(h, procs, types).collect())
    assert got == [("0010", "A"), ("0010", "B"), ("0020", None)]


def test_calendar_and_instant_cutoffs(spark):
    times = [
        dt.datetime(2023, 10, 22, 23, 59),
        dt.datetime(2023, 10, 23, 0, 0),
        dt.datetime(2023, 10, 23, 12, 0),
        dt.datetime(2024, 2, 5),
    ]
    h = frame(spark, LOT_HISTORY, [visit(i + 1, start=t) for i, t in enumerate(times)])
    kept = sorted(r["row_id"] for r in history.recent_visits(h, AS_OF, 100).collect())
    assert kept == [2, 3, 4]
    d = frame(spark, DEFECT_LOG, [
        {"row_id": i + 1, "department": "MT600", "lot_no": "L1", "process_code": "0010", "process_start_ts": t,
         "group_customer": "G", "model": "M", "input_qty": 10, "output_qty": 9, "def_qty": 0, "def_mode": "N/A"}
        for i, t in enumerate(times)
    ])
    kept = sorted(r["row_id"] for r in defects.recent_defects(d, AS_OF, 100).collect())
    assert kept == [3, 4]


def test_previous_lot_selects_after_ordering(spark):
    h = frame(spark, LOT_HISTORY, [
        visit(1, lot="A", start=dt.datetime(2024, 1, 20, 8)),
        visit(2, lot="B", start=dt.datetime(2024, 1, 20, 9)),
        visit(3, lot="B", start=dt.datetime(2024, 1, 20, 10)),
    ])
    got = history.previous_lot(h, AS_OF).where("current_lotno = 'B'").collect()
    assert sorted((r["row_id"], r["previous_lotno"]) for r in got) == [(2, "A"), (3, "B")]


def test_previous_lot_crosses_hour_and_day_buckets(spark):
    starts = [dt.datetime(2024, 1, 10, 23, 59), dt.datetime(2024, 1, 12, 0, 1), dt.datetime(2024, 1, 12, 0, 2)]
    h = frame(spark, LOT_HISTORY, [visit(i + 1, lot=f"L{i}", start=s) for i, s in enumerate(starts)])
    got = {r["row_id"]: r["previous_lotno"] for r in history.previous_lot(h, AS_OF).collect()}
    assert got == {1: None, 2: "L0", 3: "L1"}
    seq = {r["row_id"]: r["recency_rank"] for r in history.process_sequence(h, AS_OF).collect()}
    assert seq == {1: 3, 2: 2, 3: 1}


def test_handover_previous_date_comes_from_the_operator_run_before_the_winner(spark):
    h = frame(spark, LOT_HISTORY, [
        visit(1, lot="X", start=at(6), emp_code="E1"),
        visit(2, lot="Y", start=at(8), emp_code="E1"),
        visit(3, lot="L", start=at(10), emp_code="E1"),
        visit(4, lot="Z", start=at(9), emp_code="E2"),
    ])
    got = workforce.operator_handover(h, AS_OF).where("current_op_lotno = 'L'").collect()
    assert len(got) == 1
    r = got[0]
    assert (r["emp_code"], r["previous_op_lotno"]) == ("E1", "Y")
    assert r["previous_op_date"] == at(6) and r["previous_op_date_gap_hr"] == Decimal("4.00")
    aligned = workforce.operator_handover(h, AS_OF, aligned_gap=True).where("current_op_lotno = 'L'").collect()[0]
    assert aligned["previous_op_date"] == at(8) and aligned["previous_op_date_gap_hr"] == Decimal("2.00")


def test_handover_repeat_visit_can_win_and_short_history_has_no_row(spark):
    h = frame(spark, LOT_HISTORY, [
        visit(1, lot="X", start=at(6), emp_code="E1"),
        visit(2, lot="L", start=at(10), emp_code="E1"),
        visit(3, lot="Z", start=at(9), emp_code="E2"),
        visit(4, lot="L", start=at(12), emp_code="E2"),
    ])
    r = workforce.operator_handover(h, AS_OF).where("current_op_lotno = 'L'").collect()[0]
    assert (r["emp_code"], r["previous_op_lotno"], r["current_op_date"]) == ("E1", "L", at(12))
    assert r["previous_op_date"] == at(6) and r["previous_op_date_gap_hr"] == Decimal("6.00")

    short = frame(spark, LOT_HISTORY, [visit(1, lot="Y", start=at(8), emp_code="E1"),
                                       visit(2, lot="L", start=at(10), emp_code="E1")])
    got = {r["current_op_lotno"]: r for r in workforce.operator_handover(short, AS_OF).collect()}
    assert set(got) == {"L"}
    assert got["L"]["previous_op_lotno"] == "Y" and got["L"]["previous_op_date"] is None


def test_outage_minutes_drop_fractions_then_round(spark):
    base = dt.datetime(2024, 1, 30, 10, 0, 0)
    m = frame(spark, MAINTENANCE_LOG, [
        {"row_id": 1, "lineinfo_id": 7, "loss_code": "WR", "lot_no": "L1",
         "requested_ts": base.replace(microsecond=900000), "recovered_ts": base.replace(minute=1, second=30, microsecond=100000)},
        {"row_id": 2, "lineinfo_id": 7, "loss_code": "WR", "lot_no": "L1",
         "requested_ts": base.replace(hour=11), "recovered_ts": base.replace(hour=11, minute=2, second=30)},
        {"row_id": 3, "lineinfo_id": 7, "loss_code": "wr", "lot_no": "L1",
         "requested_ts": base, "recovered_ts": base.replace(hour=12)},
        {"row_id": 4, "lineinfo_id": 7, "loss_code": "WR", "lot_no": None,
         "requested_ts": base, "recovered_ts": base.replace(hour=12)},
        {"row_id": 5, "lineinfo_id": 7, "loss_code": "WR", "lot_no": "L1", "requested_ts": base, "recovered_ts": None},
        {"row_id": 6, "lineinfo_id": 7, "loss_code": "WR", "lot_no": "L1",
         "requested_ts": base - dt.timedelta(days=31), "recovered_ts": base - dt.timedelta(days=31) + dt.timedelta(hours=1)},
    ])
    minutes = {r["row_id"]: r["minutes"] for r in machines.breakdown_event_minutes(m).collect()}
    assert minutes == {1: 2, 2: 3, 6: 60}
    line = machines.line_downtime(m, AS_OF).collect()[0]
    assert (line["bm_time_sum_min"], line["bm_count"], line["bm_avg_min"]) == (5, 2, 3)


def test_machine_missing_from_master_keeps_row_with_nulls(spark):
    h = frame(spark, LOT_HISTORY, [visit(1, machine_name="M1"), visit(2, machine_name="M9"), visit(3, machine_name=None)])
    mm = frame(spark, MACHINE_MASTER, [
        {"machine_id": 1, "machine_name": "M1", "lineinfo_id": 7, "process_code": "0010", "department": "MT600"}
    ])
    m = frame(spark, MAINTENANCE_LOG, [])
    got = {r["row_id"]: r["lineinfo_id"] for r in machines.machine_downtime(h, mm, m, AS_OF).collect()}
    assert got == {1: 7, 2: None, 3: None}
    shown = machines.machine_downtime_display(machines.machine_downtime(h, mm, m, AS_OF)).collect()
    assert {r["row_id"]: r["bm_count"] for r in shown} == {1: "--- No maintenance data ---", 2: "--- No maintenance data ---", 3: "--- No maintenance data ---"}


def _mat(row_id, part, lots=("a", "b", "c", "d"), kind="Material", proc="0010"):
    return {"row_id": row_id, "department": "MT600", "lot_no": "L1", "process_code": proc, "item_kind": kind,
            "material_part": part, "material_desc": f"desc {part}", "material_lot_1": lots[0],
            "material_lot_2": lots[1], "material_lot_3": lots[2], "material_lot_4": lots[3]}


def test_material_slots_multiply_by_visits_in_order(spark):
    h = frame(spark, LOT_HISTORY, [visit(10), visit(20)])
    mu = frame(spark, MATERIAL_USAGE, [_mat(1, "P1"), _mat(2, "P2"), _mat(3, "T1", kind="Tool")])
    got = [(r["slot"], r["mat_part"]) for r in materials.material_trace(h, mu).orderBy("slot").collect()]
    assert got == [(1, "P1"), (2, "P2"), (3, "P1"), (4, "P2")]


def test_material_empty_part_takes_a_slot_and_two_batches_are_reported(spark):
    h = frame(spark, LOT_HISTORY, [visit(10), visit(11, proc="0020")])
    mu = frame(spark, MATERIAL_USAGE, [_mat(1, None), _mat(2, "P1", ("a", "b", "c", "d"))])
    rows = {(r["process_code"], r["slot"]): r for r in materials.material_trace(h, mu).collect()}
    assert rows[("0010", 1)]["mat_part"] is None and rows[("0010", 1)]["mat_lot"] is None
    assert rows[("0010", 2)]["mat_lot"] == ["a", "b"]
    assert rows[("0020", 1)]["mat_part"] is None  # a step without materials keeps one empty slot
    arrays = {r["process_code"]: r["materials"] for r in materials.material_trace_arrays(materials.material_trace(h, mu)).collect()}
    assert arrays["0010"][0] is None and arrays["0010"][1]["mat_part"] == "P1"
    shown = {r["slot"]: r["mat_object"] for r in materials.material_trace_display(materials.material_trace(h, mu)).where("process_code = '0010'").collect()}
    assert shown[1] == "--- No Material data ---"
    assert shown[2] == '{"mat_part":"P1","mat_desc":"desc P1","mat_lot":["a","b"]}'


def test_material_json_keeps_nulls_and_non_ascii(spark):
    h = frame(spark, LOT_HISTORY, [visit(10)])
    mu = frame(spark, MATERIAL_USAGE, [_mat(1, "Pé", ("カ", None, None, None))])
    shown = materials.material_trace_display(materials.material_trace(h, mu)).collect()[0]["mat_object"]
    assert shown == '{"mat_part":"Pé","mat_desc":"desc Pé","mat_lot":["カ",null]}'


def _defect(row_id, mode, qty, **kw):
    base = {"row_id": row_id, "department": "MT600", "lot_no": "L1", "process_code": "0010",
            "process_start_ts": DAY, "group_customer": "G", "model": "M", "machine_no": "MC1",
            "input_qty": 100, "output_qty": 90, "def_qty": qty, "def_mode": mode}
    base.update(kw)
    return base


def test_defect_list_repeats_first_quantity_and_ratio_uses_own(spark):
    d = frame(spark, DEFECT_LOG, [_defect(1, "D1", 5), _defect(2, "D1", 7), _defect(3, "D2", 1), _defect(4, "N/A", 0)])
    got = defects.defect_breakdown(d, AS_OF).collect()[0]["def_mode"]
    assert got == [{"D1": 5}, {"D1": 5}, {"D2": 1}]
    own = defects.defect_breakdown(d, AS_OF, own_quantity=True).collect()[0]["def_mode"]
    assert own == [{"D1": 5}, {"D1": 7}, {"D2": 1}]
    r = defects.defect_ratio(d, AS_OF).collect()[0]
    assert r["total_def_qty"] == 13 and r["def_ratio"] == pytest.approx(0.13)
    shown = defects.defect_breakdown_display(defects.defect_breakdown(d, AS_OF)).collect()[0]["def_mode"]
    assert shown == '[{"D1":5},{"D1":5},{"D2":1}]'


def test_defect_no_defect_run_null_machine_and_variants(spark):
    d = frame(spark, DEFECT_LOG, [_defect(1, "N/A", 0, machine_no=None)])
    r = defects.defect_breakdown(d, AS_OF).collect()[0]
    assert r["machine_no"] == "No M/C" and r["def_mode"] is None
    assert defects.defect_breakdown_display(defects.defect_breakdown(d, AS_OF)).collect()[0]["def_mode"] == "--- No Defective ---"
    x = frame(spark, DEFECT_LOG, [_defect(1, "N/A-X", 2), _defect(2, "n/a", 1), _defect(3, None, 3), _defect(4, "D1", 5)])
    assert defects.defect_breakdown(x, AS_OF).collect()[0]["def_mode"] == [{"No Defective-X": 2}, {"n/a": 1}, {"D1": 5}]


def test_defect_null_group_key_dropped_or_kept(spark):
    d = frame(spark, DEFECT_LOG, [_defect(1, "D1", 5, group_customer=None), _defect(2, "D1", 3)])
    assert defects.defect_breakdown(d, AS_OF).count() == 1
    assert defects.defect_breakdown(d, AS_OF, keep_null_keys=True).count() == 2


def test_zero_input_gives_null_ratios(spark):
    d = frame(spark, DEFECT_LOG, [_defect(1, "D1", 5, input_qty=0)])
    r = defects.defect_ratio(d, AS_OF).collect()[0]
    assert r["def_ratio"] is None and r["yield_ratio"] is None


def test_bottleneck_ignores_negative_waits_and_ties_to_lowest_code(spark):
    h = frame(spark, LOT_HISTORY, [
        visit(1, lot="A", proc="30", waiting_days=Decimal("-3")),
        visit(2, lot="A", proc="200", waiting_days=Decimal("2")),
        visit(3, lot="A", proc="1000", waiting_days=Decimal("2")),
        visit(4, lot="B", proc="30", waiting_days=Decimal("-1")),
        visit(5, lot="B", proc="200", waiting_days=Decimal("-2")),
    ])
    got = [(r["lot_no"], r["process_code"]) for r in history.wait_bottleneck(h).collect()]
    assert got == [("A", "1000")]  # text order: "1000" < "200"


def test_request_verdicts(spark):
    rows = [
        ("12AB3", "mt900", "valid"),
        (None, "MT900", "missing"),
        ("", "MT900", "missing"),
        ("12AB3", "XX1", "malformed"),
        ("1' OR 1=1", "MT900", "malformed"),
        ("ABC", "MT600", "malformed"),
        ("12AB3", " MT600", "malformed"),
        ("ＫＣ１２３", "MT600", "malformed"),
        ("12AB3\n", "MT600", "malformed"),
    ]
    # Made-up requests, including an injection attempt and full-width text.
    df = frame(spark, LOT_REQUESTS, [
        {"request_ts": DAY, "requester": "u", "lot_text": lot, "department_text": dept} for lot, dept, _ in rows
    ])
    got = [r["verdict"] for r in requests.validate_requests(df).collect()]
    assert got == [v for _, _, v in rows]


def test_unknown_lot_gives_empty_typed_results(spark):
    h = frame(spark, LOT_HISTORY, [visit(1)])
    lots = spark.createDataFrame([("MT600", "NOPE")], "department string, lot_no string")
    empty = (frame(spark, PROCESS_MASTER, []), frame(spark, LOT_TYPE_MASTER, []))
    out = history.select_lots(history.lot_overview(h, *empty), lots)
    assert out.count() == 0 and out.columns == history.OVERVIEW_COLUMNS


def test_department_tables_are_read_as_one(spark, tmp_path):
    from lotlens.sources.tables import DepartmentTables, ParquetSource, history_prefix

    # Made-up per-department process masters stored under coded column names.
    for dept, name in (("MT600", "STEP_A"), ("MT300", "STEP_B")):
        spark.createDataFrame([("0010", name)], "step_code string, step_title string").write.parquet(
            str(tmp_path / f"{history_prefix(dept)}_steps.parquet")
        )
    inner = ParquetSource(
        base_path=str(tmp_path),
        column_maps={"process_master": {"process_code": "step_code", "process_name": "step_title"}},
    )
    src = DepartmentTables(
        inner=inner,
        names={("process_master", d): f"{history_prefix(d)}_steps" for d in ("MT600", "MT300")},
        departments=("mt600", "MT300"),
    )
    got = sorted(tuple(r) for r in src.read(spark, "process_master").collect())
    assert got == [("MT300", "0010", "STEP_B"), ("MT600", "0010", "STEP_A")]
    assert history_prefix("mt700") == "MT700A" and history_prefix("MT810") == "MT810"


def test_machine_downtime_for_selected_lots_equals_filtered(spark, sf_small):
    from lotlens import jobs
    from lotlens.sources.tables import ParquetSource

    src = ParquetSource(base_path=sf_small)
    h, mm, m = (src.read(spark, t) for t in ("lot_history", "machine_master", "maintenance_log"))
    lots = h.select("department", "lot_no").distinct().orderBy("department", "lot_no").limit(3)
    picked = machines.machine_downtime(h, mm, m, jobs.DEFAULT_AS_OF, lots=lots)
    full = machines.machine_downtime(h, mm, m, jobs.DEFAULT_AS_OF).join(lots, ["department", "lot_no"], "left_semi")
    full = full.select(*picked.columns)
    assert sorted(map(tuple, picked.collect())) == sorted(map(tuple, full.collect()))


def test_placeholder_filter_keeps_nulls(spark):
    df = spark.createDataFrame([("x",), (None,), ("--- No Material data ---",)], "p string")
    assert sorted(r["p"] or "" for r in history.drop_placeholder_rows(df, "p", "--- No Material data ---").collect()) == ["", "x"]


def test_positions_of_hot_groups_match_a_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from lotlens.operators.sequence import position_in_group

    # Made-up rows: one group of 500 rows with scattered ids, and many groups of one to three.
    rows = [("HOT", i * 7919 % 100_003) for i in range(500)] + [(f"G{i}", i * 13 + j) for i in range(60) for j in range(i % 3 + 1)]
    df = spark.createDataFrame(rows, "k string, id long")
    plain = df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    split = position_in_group(df, ["k"], "id", out_col="p", block_ids=5_000)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    in_many_blocks = position_in_group(df, ["k"], "id", out_col="p", block_ids=40)
    assert sorted(map(tuple, in_many_blocks.collect())) == sorted(map(tuple, plain.collect()))


def test_rows_before_cross_blocks(spark):
    from lotlens.operators.ordering import Key
    from lotlens.operators.sequence import rows_before

    # Made-up sequences: a long one over many blocks and days, a short one, and a lone row.
    counts = {"LONG": 97, "SHORT": 3, "LONE": 1}
    rows = [(k, i, DAY + dt.timedelta(hours=7 * (i // 2))) for k, n in counts.items() for i in range(n)]
    df = spark.createDataFrame(rows, "k string, id long, at timestamp_ntz").repartition(5)
    order = (Key("at", nullable=False), Key("id", nullable=False))
    for places in (1, 4, 10):
        got = {(r.k, r.id): [x.id for x in r.before] for r in rows_before(df, ["k"], order, places, ["id"], block_rows=10).collect()}
        assert got == {(k, i): list(range(i - 1, max(i - places, 0) - 1, -1)) for k, i, _ in rows}
    with pytest.raises(ValueError):
        rows_before(df, ["k"], order, 11, ["id"], block_rows=10)


def test_upstream_chain_of_one_process_equals_its_part_of_the_whole(spark, sf_small):
    from lotlens import jobs

    whole = jobs.upstream_lot_chain(spark, sf_small)
    first = whole.orderBy("department", "process_code").first()
    part = jobs.upstream_lot_chain(spark, sf_small, department=first.department.lower(), processes=[first.process_code])
    wanted = whole.where((whole.department == first.department) & (whole.process_code == first.process_code))
    assert part.count() and sorted(map(tuple, part.collect())) == sorted(map(tuple, wanted.collect()))


def test_material_slots_without_notices(spark, sf_small):
    from lotlens import jobs

    shown = jobs.material_trace_display(spark, sf_small)
    kept = jobs.material_trace_display(spark, sf_small, with_notices=False)
    assert sorted(map(tuple, kept.collect())) == sorted(tuple(r) for r in shown.collect() if r.mat_object != materials.NO_MATERIAL_TEXT)


def test_trailing_sums_at_window_ends_and_without_values(spark):
    from lotlens.operators.sequence import HOUR_MICROS, trailing_sum

    # Made-up visits: many starts share a window, some at its very ends, and one operator has no values at all.
    rows = [("A", i, DAY + dt.timedelta(hours=i * 5 % 80), None if i % 7 == 0 else Decimal(i - 20)) for i in range(60)]
    rows += [("B", 100 + i, DAY + dt.timedelta(hours=i), None) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, id long, at timestamp_ntz, v decimal(38,6)")
    expected = {}
    for k, i, at, _ in rows:
        inside = [v for k2, _, at2, v in rows if k2 == k and v is not None and at - dt.timedelta(hours=12) <= at2 <= at]
        expected[i] = sum(inside) if inside else None
    summed = trailing_sum(df, ["k"], "at", "v", 12 * HOUR_MICROS, "total")
    assert {r.id: r.total for r in summed.collect()} == expected
    assert summed.schema["total"].dataType == df.schema["v"].dataType


def test_late_visits_with_scattered_record_ids(spark):
    from lotlens.operators.sequence import in_blocks

    # Made-up visits: ids lie far apart, with a dense run among them; every ninth visit is posted late.
    ids = [i * 10**13 for i in range(1, 200)] + [10**15 + i for i in range(1, 100)]
    starts = {r: DAY + dt.timedelta(minutes=7 * n - (500 if n % 9 == 0 else 0)) for n, r in enumerate(sorted(ids))}
    df = spark.createDataFrame([(r, "MT300", "L", t) for r, t in starts.items()], "row_id long, department string, lot_no string, start_ts timestamp_ntz")
    sizes = [r["count"] for r in in_blocks(df, "row_id", 30, "block").groupBy("block").count().collect()]
    assert 5 <= len(sizes) <= 20 and max(sizes) <= 60
    expected, seen = {}, None
    for r, t in sorted(starts.items()):
        if seen and seen - t > dt.timedelta(hours=1):
            expected[r] = seen
        seen = max(seen or t, t)
    for rows in (30, 1_000):
        assert {r.row_id: r.seen_max for r in history.late_visit_report(df, bucket_rows=rows).collect()} == expected


def test_handover_matches_brute_force_over_several_weeks(spark):
    # Made-up visits: missing operators, equal starts, a visit posted twice, operators who pause for weeks.
    rng = random.Random(3)
    rows = [visit(i, lot=f"L{rng.randrange(25)}", emp_code=rng.choice(["E1", "E2", "E3", None]), start=DAY - dt.timedelta(days=rng.choice([0, 1, 9, 30, 31]), hours=rng.randrange(4)))
            for i in range(90)]
    rows.append(rows[40])
    ran = [(r["start_ts"], r["row_id"], r["emp_code"], r["lot_no"]) for r in rows if r["emp_code"]]
    expected = {}
    for lot in {r["lot_no"] for r in rows}:
        own = [r for r in rows if r["lot_no"] == lot]
        last = max(r["start_ts"] for r in own)
        if before := [v for v in ran if v[0] < last and v[2] in {r["emp_code"] for r in own}]:
            won = max(before)
            earlier = sorted(v for v in ran if v[2] == won[2])
            place = len(earlier) - 1 - earlier[::-1].index(won)
            expected[lot] = (won[2], won[3], last, earlier[place - 1][0] if place else None)
    handovers = workforce.operator_handover(frame(spark, LOT_HISTORY, rows), AS_OF)
    got = {r["current_op_lotno"]: (r["emp_code"], r["previous_op_lotno"], r["current_op_date"], r["previous_op_date"]) for r in handovers.collect()}
    assert len(got) > 15 and got == expected
    # A step's last start and its operators come from one aggregation, so no window goes over steps.
    windows = [line for line in handovers._jdf.queryExecution().optimizedPlan().toString().splitlines() if " Window " in line or "- Window" in line]
    assert windows and not [line for line in windows if "lot_no#" in line.split("windowspecdefinition(")[1].split("specifiedwindowframe")[0]]
