"""Streams fed file by file, stopped and restarted, end equal to the batch reports.

The landing files are copies of the stored tables cut into row_id ranges (written by the test).
"""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from lotlens.streaming import maintained


def _cut(source_dir: str, table: str, out: Path, pieces: int, reverse: bool = False) -> list[Path]:
    data = pq.read_table(f"{source_dir}/{table}.parquet")
    order = "descending" if reverse else "ascending"
    data = data.take(pc.sort_indices(data, sort_keys=[(data.column_names[0], order)]))
    step = -(-data.num_rows // pieces)
    files = []
    for i in range(pieces):
        f = out / f"{table}-{i:04d}.parquet"
        pq.write_table(data.slice(i * step, step), f)
        files.append(f)
    return files


def _arrive(files: list[Path], landing: Path) -> None:
    for f in files:
        shutil.copy(f, landing / f.name)


def test_watermark_drops_rows_for_closed_hours(spark, tmp_path):
    # Made-up maintenance requests: the third arrives after its hour was closed by the watermark.
    import datetime as dt

    landing, state = tmp_path / "landing", tmp_path / "state"
    landing.mkdir()
    from lotlens.sources.schemas import MAINTENANCE_LOG

    arrivals = []

    def arrive(name, rows):
        spark.createDataFrame(rows, MAINTENANCE_LOG).coalesce(1).write.parquet(str(tmp_path / name))
        part = next((tmp_path / name).glob("part-*.parquet"))
        target = landing / f"maintenance_log-{name}.parquet"
        shutil.copy(part, target)
        # Arrival order is file modification order; space the files apart explicitly.
        stamp = 1_700_000_000 + 60 * len(arrivals)
        os.utime(target, (stamp, stamp))
        arrivals.append(target)

    t0 = dt.datetime(2025, 12, 1, 8, 10)
    arrive("a", [(1, 7, "WR", "L1", t0, t0 + dt.timedelta(minutes=5))])
    arrive("b", [(2, 7, "WR", "L2", t0 + dt.timedelta(hours=5), t0 + dt.timedelta(hours=5, minutes=3))])
    arrive("c", [(3, 7, "WR", "L3", t0 + dt.timedelta(hours=5, minutes=10), t0 + dt.timedelta(hours=5, minutes=12))])
    # Late: 08:30 arrives after the watermark (newest 13:20 minus 2 hours) passed its hour.
    arrive("d", [(4, 7, "WR", "L4", t0 + dt.timedelta(minutes=20), t0 + dt.timedelta(minutes=30))])
    arrive("e", [(5, 7, "WR", "L5", t0 + dt.timedelta(hours=9), t0 + dt.timedelta(hours=9, minutes=1))])
    out = maintained.breakdown_stream_watermarked(spark, str(landing), str(state))
    rows = {(r["hour_start"], r["breakdowns"]) for r in out.collect()}
    assert (dt.datetime(2025, 12, 1, 8, 0), 1) in rows
    assert (dt.datetime(2025, 12, 1, 13, 0), 2) in rows
