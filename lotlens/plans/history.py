"""Reports on the production history: route, sequence, overview and the figures built on them.

Every function takes DataFrames (read with the declared schemas) and returns a lazy DataFrame over
all lots at once.  To look at some lots only, filter the result with ``select_lots``; for reports
whose figures depend on other lots (the predecessor at a process) the selection is applied after
the computation, never before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.expressions import days_to_hours, days_to_hours_exact, display_time, status_label
from lotlens.functions.timecalc import (
    calendar_cutoff,
    day_of,
    hours_between,
    hours_between_literal,
    micros_between,
    since,
    ts_literal,
)
from lotlens.operators.joins import broadcast_if_small
from lotlens.operators.latest import latest_per_group
from lotlens.operators.ordering import VISIT_RECENCY, VISIT_SEQUENCE, Key, order_struct, window_order
from lotlens.operators.sequence import in_blocks, previous_in_sequence, rows_before, time_bucket
from lotlens.sources.schemas import LOT, STEP

HISTORY_LOOKBACK_DAYS = 100
#: How many visits before a lot's own can have left something behind at a process.
UPSTREAM_PLACES = 5

OVERVIEW_COLUMNS = [
    "department",
    "lot_no",
    "process_code",
    "process_name",
    "lot_type",
    "product_type",
    "machine_name",
    "line_name",
    "emp_code",
    "lot_status",
    "time_waiting_hr",
    "time_actual_hr",
    "start_date",
]


def select_lots(df: DataFrame, lots: DataFrame | None = None, lot_col: str = "lot_no") -> DataFrame:
    """Keep the rows of the lots in ``lots`` (columns ``department`` and ``lot_no``).

    A left-semi join: each input row is kept at most once, however often a lot is listed.
    """
    if lots is None:
        return df
    wanted = lots.select("department", F.col("lot_no").alias(lot_col)).distinct()
    return df.join(wanted, ["department", lot_col], "left_semi")


def recent_visits(history: DataFrame, as_of: dt.datetime, lookback_days: int = HISTORY_LOOKBACK_DAYS) -> DataFrame:
    """Visits started at or after midnight of ``as_of`` minus ``lookback_days``; later rows stay."""
    return history.where(since("start_ts", calendar_cutoff(as_of, lookback_days)))


def process_route(history: DataFrame) -> DataFrame:
    """Processes each lot has visited: one row per (department, lot_no, process_code).

    No time limit; repeat visits and double posts give one row.  Present by ``process_code`` as
    text.
    """
    return history.select(*STEP).distinct()


def previous_lot(history: DataFrame, as_of: dt.datetime, lookback_days: int = HISTORY_LOOKBACK_DAYS) -> DataFrame:
    """For every recent visit, the lot that ran just before it at the same process.

    Visits of all lots and machines of a (department, process) form one sequence, ordered by
    start, update time and the source's sort keys (NULLs last) and row_id.  The first visit of the
    period has no predecessor, and a lot can be its own predecessor.
    """
    seq = process_sequence(history, as_of, lookback_days, with_rank=False)
    return seq.select(
        "row_id",
        "department",
        "process_code",
        F.col("lot_no").alias("current_lotno"),
        F.col("previous_lot_no").alias("previous_lotno"),
    )


def process_sequence(
    history: DataFrame,
    as_of: dt.datetime,
    lookback_days: int = HISTORY_LOOKBACK_DAYS,
    with_rank: bool = True,
) -> DataFrame:
    """Per recent visit: the preceding visit's lot and start at its process, the gap in hours and
    the visit's newest-first rank in the process.

    The predecessor is found per hour bucket with a carry from the previous bucket, so a busy
    process is spread over many tasks.  The rank counts later visits of the process (rows per
    bucket summed over later buckets, plus the position inside the bucket).
    """
    keys = ["department", "process_code"]
    visits = recent_visits(history, as_of, lookback_days).select(
        "row_id", *keys, "lot_no", "start_ts", "recency_key", "order_key3", "order_key4"
    )
    with_prev = previous_in_sequence(
        visits, keys, VISIT_SEQUENCE, ["lot_no", "start_ts"], out_col="_prev"
    )
    out = with_prev.select(
        "row_id",
        *keys,
        "lot_no",
        "start_ts",
        F.col("_prev.lot_no").alias("previous_lot_no"),
        F.col("_prev.start_ts").alias("previous_start_ts"),
        "recency_key",
        "order_key3",
        "order_key4",
    ).withColumn("gap_hr", hours_between("previous_start_ts", "start_ts"))
    if not with_rank:
        return out.drop("recency_key", "order_key3", "order_key4", "start_ts", "gap_hr", "previous_start_ts")
    return _with_recency_rank(out, keys).select(
        "row_id",
        *keys,
        "lot_no",
        "start_ts",
        "previous_lot_no",
        "previous_start_ts",
        "gap_hr",
        "recency_rank",
    )


def upstream_lot_chain(
    history: DataFrame, as_of: dt.datetime, places: int = UPSTREAM_PLACES, lookback_days: int = HISTORY_LOOKBACK_DAYS
) -> DataFrame:
    """For every recent visit, the lots of the up to ``places`` visits before it at the same process, nearest first.

    A fault that a lot leaves behind at a process can reach several lots after it, so a faulty lot is traced back along
    this chain.  The sequence is that of ``previous_lot``, whose answer is the first lot of the chain.  A lot with several of these
    visits is listed once for each; ``other_lots`` counts the different lots apart from the visit's own, and ``reach_hr`` is the time from
    the farthest visit's start to this one's (NULL for the period's first visit).
    """
    visits = recent_visits(history, as_of, lookback_days).select(
        "row_id", "department", "process_code", "lot_no", "start_ts", "recency_key", "order_key3", "order_key4"
    )
    chained = rows_before(visits, ["department", "process_code"], VISIT_SEQUENCE, places, ["lot_no", "start_ts"])
    farthest = F.get("before", F.size("before") - 1)["start_ts"]
    return chained.withColumn("farthest_ts", farthest).select(
        "row_id",
        "department",
        "process_code",
        "lot_no",
        F.col("before.lot_no").alias("upstream_lots"),
        F.size(F.array_except("before.lot_no", F.array("lot_no"))).alias("other_lots"),
        hours_between("farthest_ts", "start_ts").alias("reach_hr"),
    )


def _with_recency_rank(visits: DataFrame, keys: list[str]) -> DataFrame:
    """Newest-first position in the visit sequence of each (department, process_code)."""
    b = "_bucket"
    data = visits.withColumn(b, time_bucket("start_ts"))
    w = Window.partitionBy(*keys, b).orderBy(*window_order(VISIT_SEQUENCE, descending=True))
    local = data.withColumn("_pos", F.row_number().over(w))
    per_bucket = data.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(*keys).orderBy(F.col(b).desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, b, F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_after"))
    return (
        local.join(offsets, [*keys, b], "left")
        .withColumn("recency_rank", (F.col("_pos") + F.col("_after")).cast("int"))
        .drop("_pos", "_after", b)
    )


OVERVIEW_SOURCE_COLUMNS = [
    "lot_type_code",
    "product_type",
    "machine_name",
    "line_name",
    "emp_code",
    "status_code",
    "waiting_days",
    "actual_days",
    "start_ts",
]


def latest_visits(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest visit of every step: highest ``recency_key`` (NULL highest), then highest
    ``row_id``.  No time limit.  Partial aggregation keeps a hot lot from landing on one task.

    Only ``columns`` (default: all) are carried along, so the scan reads just those.
    """
    if columns is not None:
        keep = [*STEP, "recency_key", "row_id", *[c for c in columns if c not in ("recency_key", "row_id")]]
        history = history.select(*keep)
    return latest_per_group(history, STEP, VISIT_RECENCY)


def overview_rows(latest: DataFrame) -> DataFrame:
    """Decode status, hours and start text of chosen visits (before joining the masters)."""
    return latest.select(
        *STEP,
        "lot_type_code",
        "product_type",
        "machine_name",
        "line_name",
        "emp_code",
        status_label("status_code").alias("lot_status"),
        days_to_hours("waiting_days").alias("time_waiting_hr"),
        days_to_hours("actual_days").alias("time_actual_hr"),
        display_time("start_ts").alias("start_date"),
    )


def with_process_name(df: DataFrame, processes: DataFrame) -> DataFrame:
    """Left join the process master on (department, process_code).

    The master is a small code list, so it is broadcast (size checked): no shuffle of the visits.  A code
    listed twice gives one row per master row; a missing code gives NULL.
    """
    m = broadcast_if_small(processes.select("department", "process_code", "process_name"))
    return df.join(m, ["department", "process_code"], "left")


def with_lot_type(df: DataFrame, lot_types: DataFrame) -> DataFrame:
    """Left join the lot-type master on (department, lot_type_code), broadcast when small."""
    m = broadcast_if_small(lot_types.select("department", "lot_type_code", "lot_type"))
    return df.join(m, ["department", "lot_type_code"], "left")


def lot_overview(history: DataFrame, processes: DataFrame, lot_types: DataFrame) -> DataFrame:
    """Per lot and process, the latest visit decoded and named.

    One shuffle (the top-1 aggregation on the step); both masters are broadcast.
    """
    rows = overview_rows(latest_visits(history, OVERVIEW_SOURCE_COLUMNS))
    return with_lot_type(with_process_name(rows, processes), lot_types).select(*OVERVIEW_COLUMNS)


def wait_bottleneck(history: DataFrame) -> DataFrame:
    """Per lot, the step of its overview with the longest positive waiting time.

    Ties go to the lowest process code as text.  Zero and negative waits (early starts) are never
    flagged and lots without a positive wait give no row.
    """
    return bottleneck_of(latest_visits(history, ["waiting_days"]))


def bottleneck_of(latest: DataFrame) -> DataFrame:
    """The bottleneck step per lot from already chosen latest visits (with ``waiting_days``)."""
    waits = latest.select(*STEP, days_to_hours("waiting_days").alias("time_waiting_hr")).where(
        F.col("time_waiting_hr") > 0
    )
    w = Window.partitionBy(*LOT).orderBy(F.col("time_waiting_hr").desc(), F.col("process_code").asc())
    return (
        waits.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*LOT, "process_code", "time_waiting_hr")
    )


def step_status_summary(history: DataFrame) -> DataFrame:
    """Steps and lots per (department, process_code, status of the step's latest visit)."""
    latest = latest_visits(history, ["status_code"]).select(*STEP, status_label("status_code").alias("lot_status"))
    return latest.groupBy("department", "process_code", "lot_status").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("lot_no").alias("lots")
    )


def rework_steps(history: DataFrame) -> DataFrame:
    """Lot steps visited more than once, with visits, distinct starts and first and last start."""
    return (
        history.groupBy(*STEP)
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("start_ts").alias("distinct_starts"),
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
        )
        .where(F.col("visits") > 1)
    )


def lot_lead_time(history: DataFrame) -> DataFrame:
    """Per lot: first and last start, lead time in hours, steps, visits and the status of the
    record with the latest start (ties to the highest row_id)."""
    agg = history.groupBy(*LOT).agg(
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
        F.count_distinct("process_code").alias("steps"),
        F.count(F.lit(1)).alias("visits"),
        F.max(F.struct(order_struct([Key("start_ts", False), Key("row_id", False)]), F.col("status_code"))).alias("_last"),
    )
    return agg.select(
        *LOT,
        "first_start",
        "last_start",
        hours_between("first_start", "last_start").alias("lead_time_hr"),
        "steps",
        "visits",
        status_label(F.col("_last.status_code")).alias("status_last"),
    )


def process_time_profile(
    history: DataFrame, as_of: dt.datetime, lookback_days: int = HISTORY_LOOKBACK_DAYS
) -> DataFrame:
    """Per (department, process): recent visits, lots, average and maximum waiting hours, average
    processing hours (doubles, unrounded) and early starts (negative waits)."""
    v = recent_visits(history, as_of, lookback_days)
    wait_hr = F.col("waiting_days").cast("double") * 24
    act_hr = F.col("actual_days").cast("double") * 24
    return v.groupBy("department", "process_code").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("lot_no").alias("lots"),
        F.avg(wait_hr).alias("avg_wait_hr"),
        F.max(wait_hr).alias("max_wait_hr"),
        F.avg(act_hr).alias("avg_actual_hr"),
        F.count(F.when(F.col("waiting_days") < 0, 1)).alias("early_starts"),
    )


def wip_aging(history: DataFrame, processes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Steps whose latest visit is work in progress and started by ``as_of``, with age in hours
    and the sorted distinct process names the master gives the step (empty when none)."""
    wip = (
        latest_visits(history, ["status_code", "start_ts"])
        .where((F.col("status_code") == 0) & (F.col("start_ts") <= ts_literal(as_of)))
        .select(*STEP, "start_ts", hours_between_literal("start_ts", as_of).alias("age_hr"))
    )
    names = processes.groupBy("department", "process_code").agg(
        F.array_sort(F.collect_set("process_name")).alias("process_names")
    )
    out = wip.join(broadcast_if_small(names), ["department", "process_code"], "left")
    return out.select(
        *STEP,
        "start_ts",
        "age_hr",
        F.coalesce("process_names", F.array().cast("array<string>")).alias("process_names"),
    )


def late_visit_report(history: DataFrame, threshold_hr: float = 1.0, bucket_rows: int = 100_000) -> DataFrame:
    """Records posted late: start more than ``threshold_hr`` before the latest start already
    posted (smaller row_id).

    The running maximum over posting order is computed per block of about ``bucket_rows`` records
    and stitched with the maximum of all earlier blocks, so no single task scans the whole table in order.
    """
    blk = "_block"
    data = in_blocks(history.select("row_id", "department", "lot_no", "start_ts"), "row_id", bucket_rows, blk)
    w = Window.partitionBy(blk).orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    local = data.withColumn("_seen_local", F.max("start_ts").over(w))
    per_block = data.groupBy(blk).agg(F.max("start_ts").alias("_mx"))
    wb = Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: the only global window here runs over a table of block maxima.
    before = per_block.select(blk, F.max("_mx").over(wb).alias("_seen_before"))
    seen = local.join(F.broadcast(before), blk, "left").withColumn(
        "seen_max", F.greatest("_seen_local", "_seen_before")
    )
    threshold_micros = int(threshold_hr * 3_600_000_000)
    late = seen.where(
        micros_between("start_ts", "seen_max") > F.lit(threshold_micros)
    )
    return late.select(
        "row_id",
        "department",
        "lot_no",
        "start_ts",
        "seen_max",
        hours_between("start_ts", "seen_max").alias("lateness_hr"),
    )


def operator_daily_load(history: DataFrame) -> DataFrame:
    """Per operator and day: visits, distinct lots and processes, exact processing hours."""
    v = history.where(F.col("emp_code").isNotNull())
    return v.groupBy("department", "emp_code", day_of("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("lot_no").alias("lots"),
        F.count_distinct("process_code").alias("processes"),
        F.sum(days_to_hours_exact("actual_days")).cast("decimal(38,6)").alias("actual_hr"),
    )


def machine_daily_load(history: DataFrame) -> DataFrame:
    """Per machine, process and day: visits, distinct lots and exact processing hours."""
    v = history.where(F.col("machine_name").isNotNull())
    return v.groupBy("department", "machine_name", "process_code", day_of("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("lot_no").alias("lots"),
        F.sum(days_to_hours_exact("actual_days")).cast("decimal(38,6)").alias("actual_hr"),
    )


def select_processes(df: DataFrame, codes: list[str]) -> DataFrame:
    """Keep rows of the given process codes, compared as text."""
    return df.where(F.col("process_code").isin(*codes))


def select_department(df: DataFrame, department: str) -> DataFrame:
    """Keep rows of one department, given in any case."""
    return df.where(F.col("department") == F.upper(F.lit(department)))


def drop_placeholder_rows(df: DataFrame, column: str, text: str) -> DataFrame:
    """Drop rows whose ``column`` equals ``text``; NULLs are kept (a plain ``!=`` would drop them)."""
    return df.where(~F.col(column).eqNullSafe(F.lit(text)))


def order_by_process(df: DataFrame) -> DataFrame:
    """Presentation order of a lot report: lot, then process code as text."""
    keys = [c for c in ("department", "lot_no", "current_lotno", "current_op_lotno") if c in df.columns]
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys], F.col("process_code").asc_nulls_last())
