"""Streams that match and withdraw, spans, routes and ratings, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotlens import jobs
from lotlens.operators.intervals import merge_spans, points_in_intervals
from lotlens.operators.ordering import Key
from lotlens.operators.sequence import running_before
from lotlens.plans import routes, scorecard
from lotlens.sources.schemas import LOT_HISTORY, MACHINE_MASTER, MAINTENANCE_LOG
from lotlens.sources.tables import CatalogSource, ParquetSource
from lotlens.streaming import alerts

from test_cases import frame, visit
from test_support import rows_of_spark

NOON = dt.datetime(2024, 1, 20, 12)
MACHINES = [{"machine_id": k, "machine_name": "M", "lineinfo_id": k, "process_code": "0010", "department": "MT600"} for k in (1, 2)]


def hours(n: float) -> dt.timedelta:
    return dt.timedelta(hours=n)


def request(row_id: int, line: int, at: dt.datetime, minutes: int = 30) -> dict:
    return {"row_id": row_id, "lineinfo_id": line, "loss_code": "WR", "lot_no": "L1", "requested_ts": at, "recovered_ts": at + dt.timedelta(minutes=minutes)}


def arrive(spark, landing, table: str, schema, number: int, rows: list[dict]) -> None:
    """Put one file of records into the landing folder, as a plant system would."""
    frame(spark, schema, rows).toPandas()  # fails here if a row does not fit the schema
    frame(spark, schema, rows).coalesce(1).write.parquet(str(landing / f"made-{table}-{number}"))
    (part,) = (landing / f"made-{table}-{number}").glob("*.parquet")
    part.rename(landing / f"{table}-{number:04d}.parquet")


def test_hits_are_reported_whichever_side_comes_first(spark, tmp_path):
    machines, day = frame(spark, MACHINE_MASTER, MACHINES), Decimal("0.250000")  # visits of six hours
    landing = tmp_path / "landing"
    landing.mkdir()

    def run() -> set:
        found = alerts.live_breakdown_hits(spark, str(landing), str(tmp_path / "state"), machines).collect()
        assert len(found) == len({tuple(r) for r in found})
        return {(r.visit_row_id, r.breakdown_row_id, r.lineinfo_id, r.into_visit_min) for r in found}

    arrive(spark, landing, "lot_history", LOT_HISTORY, 1, [visit(1, machine_name="M", start=NOON, actual_days=day), visit(2, machine_name="M", start=NOON, actual_days=None)])
    arrive(spark, landing, "maintenance_log", MAINTENANCE_LOG, 1, [request(10, 1, NOON), request(11, 1, NOON + hours(1)), request(12, 3, NOON + hours(1))])
    first = {(1, 11, 1, 60.0)}  # a request at the very start is none
    assert run() == first
    # A late request for the first visit, and a late visit that the earlier request hit.
    arrive(spark, landing, "maintenance_log", MAINTENANCE_LOG, 2, [request(13, 2, NOON + hours(2)), request(14, 2, NOON + hours(6))])
    arrive(spark, landing, "lot_history", LOT_HISTORY, 2, [visit(3, machine_name="M", start=NOON + hours(0.5), actual_days=day)])
    later = first | {(1, 13, 2, 120.0), (3, 11, 1, 30.0), (3, 13, 2, 90.0), (3, 14, 2, 330.0)}
    assert run() == later
    assert run() == later  # nothing new has arrived


def test_late_record_withdraws_an_alert(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def run() -> dict:
        found = alerts.stalled_step_alerts(spark, str(landing), str(tmp_path / "state"), NOON, buckets=4).collect()
        return {r.row_id: (r.resumed_ts, float(r.stalled_hr)) for r in found}

    arrive(spark, landing, "lot_history", LOT_HISTORY, 1, [visit(1, start=NOON - hours(30), status_code=0), visit(2, lot="L2", start=NOON - hours(30))])
    assert run() == {1: (None, 30.0)}
    arrive(spark, landing, "lot_history", LOT_HISTORY, 2, [visit(3, start=NOON - hours(20), status_code=0), visit(4, lot="L2", start=NOON - hours(60)), visit(5, lot="L3", start=NOON + hours(1), status_code=0)])
    assert run() == {4: (NOON - hours(30), 30.0)}


def test_spans_join_as_in_a_plain_loop(spark):
    rng = random.Random(2)
    day = 86_400_000_000
    rows = [(rng.randrange(3), b := rng.randrange(40 * day), b + rng.choice([0, day // 9, day, 5 * day])) for _ in range(200)]
    for gap in (0, day // 3):
        expected = []
        for key in range(3):
            until = None
            for _, b, e in sorted(r for r in rows if r[0] == key):
                if until is not None and b - until <= gap:
                    k, first, _, n = expected.pop()
                    until = max(until, e)
                    expected.append((k, first, until, n + 1))
                else:
                    until = e
                    expected.append((key, b, e, 1))
        spans = spark.createDataFrame(rows, "k int, b long, e long").withColumn("n", F.lit(1))
        assert sorted(tuple(r) for r in merge_spans(spans, ["k"], "b", "e", gap, ["n"]).collect()) == sorted(expected)


def test_interval_that_never_ends_costs_no_more_than_the_points(spark):
    points = spark.createDataFrame([(1, NOON), (1, NOON + hours(30)), (2, NOON)], "k int, t timestamp_ntz")
    spans = spark.createDataFrame([(1, dt.datetime(1, 1, 1), dt.datetime(9999, 1, 1)), (1, NOON + hours(1), NOON)], "k int, b timestamp_ntz, e timestamp_ntz")
    assert points_in_intervals(points, spans, ["k"], "t", "b", "e").count() == 2


def test_running_totals_of_earlier_rows(spark):
    rng = random.Random(3)
    rows = [(k % 2, NOON + hours(rng.randrange(2000)), k, rng.randrange(-9, 9), rng.randrange(1 << 60)) for k in range(100)]
    found = running_before(spark.createDataFrame(rows, "g int, t timestamp_ntz, id int, s long, x long"), ["g"], [Key("t", False), Key("id", False)], ["s"], ["x"]).collect()
    totals = {0: (0, 0), 1: (0, 0)}
    expected = {}
    for g, _, k, s, x in sorted(rows, key=lambda r: (r[1], r[2])):
        expected[k] = totals[g]
        totals[g] = totals[g][0] + s, totals[g][1] ^ x
    assert {r.id: (r.s, r.x) for r in found} == expected


def test_lot_leaves_the_usual_route(spark):
    common, rare = ["10", "20", "30"], ["10", "25", "30"]
    rows = [visit(100 * lot + k, lot=f"L{lot:02d}", proc=p, start=NOON + hours(30 * k)) for lot in range(41) for k, p in enumerate(rare if lot == 7 else common)]
    rows += [visit(9000, lot="L07", proc="25", start=NOON + hours(31)), visit(9001, lot="L03", proc="10", start=NOON + hours(100))]
    found = {r.lot_no: r for r in routes.route_patterns(frame(spark, LOT_HISTORY, rows)).collect()}
    assert len(found) == 41
    assert tuple(found["L07"])[2:] == (3, 2, "25", "20", 41)  # the second visit to 25 is no new step
    assert tuple(found["L03"])[2:] == (4, None, None, None, None)  # alone at the fourth place


def test_rating_equals_comparing_all_pairs(spark, sf_small):
    card = jobs.lot_scorecard(spark, sf_small).persist()
    waits = jobs.wait_bottleneck(spark, sf_small)
    waiting = {(r.department, r.lot_no): float(r.time_waiting_hr) for r in waits.collect()}
    lots = {(r.department, r.lot_no): (r.steps, [waiting.get((r.department, r.lot_no), 0.0), *[None if v is None else float(v) for v in (
        r.flagged_operator_visits, r.downtime_min, r.mixed_batch_parts, r.defect_total)]]) for r in card.collect()}
    names = list(scorecard.STABILITY_FACTORS)
    found = scorecard.lot_stability_rating(card, waits).collect()
    assert len(found) == len(lots)
    for r in found:
        key = r.department, r.lot_no
        steps, own = lots[key]
        peers = [v for k, (s, v) in lots.items() if k != key and k[0] == key[0] and s == steps]
        standings = []
        for k, value in enumerate(own):
            others = [p[k] for p in peers if p[k] is not None]
            standings.append(None if value is None or not others else sum(o < value for o in others) / len(others))
        best = max((s for s in standings if s), default=None)
        assert (r.peers, [r[n] for n in names]) == (len(peers), pytest.approx(standings))
        assert r.weakest_factor == (names[standings.index(best)] if best else None)


def test_downtime_reads_machines_from_their_own_store(spark, sf_small, tmp_path):
    plant = ParquetSource(base_path=sf_small)
    for table in ("machine_master", "maintenance_log"):
        plant.read(spark, table).write.parquet(str(tmp_path / "maintenance" / f"{table}.parquet"))
    plant.read(spark, "lot_history").write.parquet(str(tmp_path / "plant" / "lot_history.parquet"))
    apart = jobs.machine_downtime(spark, str(tmp_path / "plant"), maintenance_dir=str(tmp_path / "maintenance"))
    expected = rows_of_spark(jobs.machine_downtime(spark, sf_small))
    assert rows_of_spark(apart) == expected
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/shop'")
    for table in ("machine_master", "maintenance_log"):
        plant.read(spark, table).withColumnRenamed("lineinfo_id", "LINE").write.saveAsTable(f"shop.{table}")
    maps = {t: {"lineinfo_id": "LINE"} for t in ("machine_master", "maintenance_log")}
    assert rows_of_spark(jobs.second_store_downtime(spark, plant, CatalogSource(database="shop", column_maps=maps))) == expected
