"""Comparison of Spark results with DuckDB over the stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

TABLES = [
    "lot_history",
    "process_master",
    "lot_type_master",
    "machine_master",
    "maintenance_log",
    "material_usage",
    "defect_log",
    "lot_requests",
]


def duckdb_for(source_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = Path(source_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted(zip(map(_norm, v["key"]), map(_norm, v["value"])), key=repr))
        return tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duckdb(con, sql):
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql, label=""):
    duck = con.execute(sql)
    duck_cols = [d[0] for d in duck.description]
    assert df.columns == duck_cols, f"{label}: columns {df.columns} != {duck_cols}"
    expected = Counter(tuple(_norm(x) for x in r) for r in duck.fetchall())
    got = rows_of_spark(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
