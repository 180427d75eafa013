"""Wall-clock arithmetic equals exact integer arithmetic, in any session time zone."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from lotlens.functions.timecalc import epoch_micros, floor_div, hours_between, outage_minutes

EPOCH = dt.datetime(1970, 1, 1)
stamps = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))


def _micros(t: dt.datetime) -> int:
    d = t - EPOCH
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def _half_away(n: int, d: int) -> int:
    q = (Decimal(abs(n)) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return int(q) if n >= 0 else -int(q)


@settings(max_examples=1, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.integers(-(2**62), 2**62), st.sampled_from([2**62 - 1, -(2**62) + 3, 2**53 + 1, -(2**53) - 1])),
            st.sampled_from([7, 60, 1024, 4096, 1_000_000, 3_600_000_000, 86_400_000_000]),
        ),
        min_size=80,
        max_size=80,
    )
)
def test_floor_div_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "v long, d long")
    got = []
    for divisor in sorted({d for _, d in pairs}):
        sub = df.where(f"d = {divisor}")
        got += [(r["v"], divisor, r["q"]) for r in sub.select("v", floor_div(sub["v"], divisor).alias("q")).collect()]
    assert sorted(got) == sorted((v, d, v // d) for v, d in pairs)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=60, max_size=60))
def test_hours_and_minutes_match_exact_arithmetic(spark, pairs):
    # Add the exact halfway and sub-second cases a random draw rarely hits.
    base = dt.datetime(2025, 3, 9, 1, 59, 59, 900000)
    pairs = pairs + [
        (base, base + dt.timedelta(seconds=18)),
        (base, base - dt.timedelta(seconds=18)),
        (base, base + dt.timedelta(seconds=90, microseconds=200000)),
        (base.replace(microsecond=0), base.replace(microsecond=0) - dt.timedelta(seconds=90)),
    ]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    rows = df.select("a", "b", hours_between("a", "b").alias("h"), outage_minutes("a", "b").alias("m"),
                     epoch_micros("a").alias("ea")).collect()
    for r in rows:
        micros = _micros(r["b"]) - _micros(r["a"])
        assert r["h"] == Decimal(_half_away(micros, 36_000_000)) / 100
        secs = _micros(r["b"]) // 1_000_000 - _micros(r["a"]) // 1_000_000
        assert r["m"] == _half_away(secs, 60)
        assert r["ea"] == _micros(r["a"])


def test_results_do_not_depend_on_the_session_time_zone(spark):
    # Across the 2025 daylight-saving change in New York, wall-clock hours stay wall-clock hours.
    pairs = [(dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 3, 30)),
             (dt.datetime(2025, 11, 2, 0, 30), dt.datetime(2025, 11, 2, 2, 30))]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r["h"] for r in df.select(hours_between("a", "b").alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [Decimal("2.00"), Decimal("2.00")]
