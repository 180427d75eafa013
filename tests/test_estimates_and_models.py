"""Reports whose result SQL cannot state exactly: estimates, lot families, learned reports and
reshaping, each checked against its allowed error, a brute-force answer or its quality bar."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lotlens import jobs
from lotlens.operators.components import linked_components
from lotlens.operators.reshape import drop_empty_columns
from lotlens.plans import materials, models
from lotlens.sources.tables import ParquetSource

from test_support import duckdb_for


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_lots_per_process_day_within_bounds(spark, request, which):
    source = request.getfixturevalue(which)
    est = {(r[0], r[1], r[2]): r[3] for r in jobs.approx_lots_per_process_day(spark, source).collect()}
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in duckdb_for(source).execute(
            "SELECT department, process_code, CAST(start_ts AS DATE), count(DISTINCT lot_no) FROM lot_history GROUP BY ALL"
        ).fetchall()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n <= 10:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_wait_quantiles_within_rank_bounds(spark, request, which):
    source = request.getfixturevalue(which)
    con = duckdb_for(source)
    values = {}
    for dept, proc, v in con.execute(
        "SELECT department, process_code, CAST(waiting_days AS DOUBLE) * 24 FROM lot_history WHERE waiting_days IS NOT NULL"
    ).fetchall():
        values.setdefault((dept, proc), []).append(v)
    got = {(r["department"], r["process_code"]): r for r in jobs.wait_time_quantiles(spark, source).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] - 1e-9 <= got[key][col] <= vs[hi - 1] + 1e-9


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_heavy_defect_modes_within_bounds(spark, request, which):
    source = request.getfixturevalue(which)
    rows = duckdb_for(source).execute(
        """SELECT department, replace(def_mode, 'N/A', 'No Defective') AS m, sum(def_qty)
           FROM defect_log
           WHERE def_mode IS NOT NULL AND replace(def_mode, 'N/A', 'No Defective') <> 'No Defective'
           GROUP BY ALL"""
    ).fetchall()
    totals: dict[str, float] = {}
    for dept, _, q in rows:
        totals[dept] = totals.get(dept, 0) + float(q)
    got = {(r[0], r[1]): r[2] for r in jobs.approx_heavy_defect_modes(spark, source).collect()}
    for dept, mode, q in rows:
        share = float(q) / totals[dept] if totals[dept] else 0
        if share >= 0.011:
            assert (dept, mode) in got
            assert abs(got[(dept, mode)] - float(q)) <= 0.001 * totals[dept]
        if share < 0.009:
            assert (dept, mode) not in got


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for item, hub in edges:
        find(item)
        if hub in by_hub:
            a, b = find(item), find(by_hub[hub])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_hub[hub] = item
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_on_a_long_chain_and_a_hub(spark):
    # Made-up links: a chain L0-L1-...-L39 through batches, a star on one hub, and a loner.
    edges = [(f"L{i:02d}", f"B{i}") for i in range(40)] + [(f"L{i + 1:02d}", f"B{i}") for i in range(39)]
    edges += [(f"S{i}", "HUB") for i in range(25)] + [("Z9", "ONLY")]
    df = spark.createDataFrame(edges, "item string, hub string")
    got = {r["item"]: r["component"] for r in linked_components(df, "item", "hub").collect()}
    expected = _union_find(edges)
    assert got == {k: v[0] for k, v in expected.items()}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_lot_families_match_union_find(spark, request, which):
    source = request.getfixturevalue(which)
    uses = duckdb_for(source).execute(
        """SELECT department, lot_no, batch FROM material_usage,
                  unnest([material_lot_1, material_lot_2, material_lot_3, material_lot_4]) AS u(batch)
           WHERE item_kind = 'Material' AND coalesce(material_part, '') <> '' AND batch IS NOT NULL"""
    ).fetchall()
    expected = _union_find([((d, lot), b) for d, lot, b in uses])
    got = {
        (r["department"], r["lot_no"]): ((r["group_department"], r["group_lot_no"]), r["group_size"])
        for r in jobs.batch_linked_lot_groups(spark, source).collect()
    }
    assert got == expected


def test_risk_scores_are_probabilities_one_per_run(spark, sf_small):
    risk = jobs.defect_risk_scoring(spark, sf_small).collect()
    assert risk and all(0.0 <= r["risk"] <= 1.0 for r in risk)
    assert len({tuple(r[:8]) for r in risk}) == len(risk)


def test_forecast_uses_only_the_past_and_beats_naive_error_bar(spark, sf_small):
    src = ParquetSource(base_path=sf_small)
    m = src.read(spark, "maintenance_log")
    as_of = jobs.DEFAULT_AS_OF
    fc = {r["lineinfo_id"]: r["forecast_min"] for r in models.line_breakdown_forecast(m, as_of).collect()}
    assert all(v >= 0 for v in fc.values())
    # Rows at or after as_of must not change the forecast.
    past = m.where(F.col("requested_ts") < F.lit(as_of).cast("timestamp_ntz"))
    assert {r["lineinfo_id"]: r["forecast_min"] for r in models.line_breakdown_forecast(past, as_of).collect()} == fc
    end = as_of + dt.timedelta(days=7)
    b = models.breakdowns(m)
    actual = {r[0]: r[1] for r in b.where(
        (F.col("requested_ts") >= F.lit(as_of).cast("timestamp_ntz")) & (F.col("requested_ts") < F.lit(end).cast("timestamp_ntz"))
    ).groupBy("lineinfo_id").agg(F.sum("minutes")).collect()}
    naive = {r[0]: r[1] for r in b.where(
        (F.col("requested_ts") >= F.lit(as_of - dt.timedelta(days=7)).cast("timestamp_ntz"))
        & (F.col("requested_ts") < F.lit(as_of).cast("timestamp_ntz"))
    ).groupBy("lineinfo_id").agg(F.sum("minutes")).collect()}
    err = sum(abs(v - actual.get(k, 0)) for k, v in fc.items())
    naive_err = sum(abs(naive.get(k, 0) - actual.get(k, 0)) for k in fc)
    assert err <= 1.1 * naive_err + 1e-9


def test_drop_empty_columns_keeps_filled_ones(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "a int, b string, c string")
    assert drop_empty_columns(df).columns == ["a", "c"]


def test_material_wide_has_one_column_per_slot(spark, sf_small):
    src = ParquetSource(base_path=sf_small)
    trace = materials.material_trace(src.read(spark, "lot_history"), src.read(spark, "material_usage"))
    width = trace.agg(F.max("slot")).first()[0]
    wide = materials.material_trace_wide(trace)
    assert wide.columns[3:] == [f"mat_part_{i}" for i in range(1, width + 1)]
    assert wide.count() == trace.select("department", "lot_no", "process_code").distinct().count()
    with pytest.raises(ValueError):
        materials.material_trace_wide(trace, max_slots=width - 1)


def test_risk_quality_bars_on_a_thousand_runs(spark):
    from conftest import data_root

    from lotlens.plans import defects

    source = str(data_root() / "sf0.01")
    src = ParquetSource(base_path=source)
    risk = jobs.defect_risk_scoring(spark, source)
    runs = defects.runs_from_rows(defects.normalized_defects(src.read(spark, "defect_log")).dropna(subset=defects.RUN_KEYS))
    scored = risk.join(runs, defects.RUN_KEYS).select("risk", (F.col("total_def_qty") > 0).cast("int").alias("y")).collect()
    assert len(scored) >= 1000
    mean_risk = sum(r["risk"] for r in scored) / len(scored)
    rate = sum(r["y"] for r in scored) / len(scored)
    assert abs(mean_risk - rate) <= 0.05
    pos = [r["risk"] for r in scored if r["y"] == 1]
    neg = [r["risk"] for r in scored if r["y"] == 0]
    ordered = sorted([(v, 1) for v in pos] + [(v, 0) for v in neg])
    # Rank-sum AUC with average ranks for ties.
    i = 0
    rank_sum = 0.0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j][0] == ordered[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ordered[k][1] == 1)
        i = j
    auc = (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.45
