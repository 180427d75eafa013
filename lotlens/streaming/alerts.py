"""Alerts raised while visits and maintenance requests arrive.

Records may be days late, so none is ever dropped and no stream holds open state in memory: what has arrived is kept in tables under the
state folder, by the micro-batch that brought it.  Every write replaces the output of its own micro-batch only, so one that is
repeated after a stop neither loses nor doubles anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.functions.timecalc import days_to_micros, epoch_micros, from_micros, hours_between, micros_between, ts_literal
from lotlens.operators.intervals import points_in_intervals
from lotlens.operators.joins import broadcast_if_small
from lotlens.operators.latest import latest_per_group
from lotlens.operators.ordering import Key
from lotlens.operators.sequence import HOUR_MICROS, previous_in_sequence
from lotlens.plans.machines import MACHINE_KEY, breakdowns
from lotlens.sources.schemas import LOT
from lotlens.streaming.maintained import FILES_PER_TRIGGER, _read_or_empty, lot_bucket, read_arrivals, read_result, run_partials

# ---------------------------------------------------------------- visits hit by a breakdown

_VISIT = "visit_row_id long, department string, lot_no string, process_code string, machine_name string, start_ts timestamp_ntz, end_ts timestamp_ntz"
_BREAKDOWN = "breakdown_row_id long, lineinfo_id long, requested_ts timestamp_ntz, minutes long"
_HIT = [
    "visit_row_id", "breakdown_row_id", "department", "lot_no", "process_code", "machine_name", "lineinfo_id", "start_ts", "requested_ts",
    "into_visit_min", "minutes",
]


def breakdown_hits(visits: DataFrame, requests: DataFrame, machines: DataFrame) -> DataFrame:
    """Visits and the breakdowns that were requested on one of their machine's lines after their start and before their end."""
    lines = broadcast_if_small(machines.select(*MACHINE_KEY, "lineinfo_id").distinct())
    met = points_in_intervals(requests, visits.join(lines, MACHINE_KEY), ["lineinfo_id"], "requested_ts", "start_ts", "end_ts")
    inside = met.where((F.col("requested_ts") > F.col("start_ts")) & (F.col("requested_ts") < F.col("end_ts")))
    minutes = micros_between("start_ts", "requested_ts").cast("double") / F.lit(60e6)
    return inside.withColumn("into_visit_min", minutes).select(*_HIT)


def live_breakdown_hits(
    spark: SparkSession, landing_dir: str, state_dir: str, machines: DataFrame, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Visits during which a breakdown hit their machine's line, reported as soon as both records have arrived.

    One stream reads both tables.  Each micro-batch matches its visits with all breakdowns that have arrived, and its breakdowns with
    all earlier visits, of which the range of time of the other side leaves the files to be read.
    """
    started = read_arrivals(spark, landing_dir, "lot_history", max_files_per_trigger)
    end = from_micros(epoch_micros("start_ts") + days_to_micros("actual_days")).alias("end_ts")
    running = started.where("actual_days > 0").select(F.col("row_id").alias("visit_row_id"), *LOT, "process_code", "machine_name", "start_ts", end)
    requested = breakdowns(read_arrivals(spark, landing_dir, "maintenance_log", max_files_per_trigger))
    down = requested.select(F.col("row_id").alias("breakdown_row_id"), "lineinfo_id", "requested_ts", "minutes")
    arrivals = running.unionByName(down, allowMissingColumns=True)

    def match(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        for kind, schema in (("visits", _VISIT), ("breakdowns", _BREAKDOWN)):
            columns = T.StructType.fromDDL(schema).fieldNames()
            batch.where(F.col(columns[0]).isNotNull()).select(*columns).write.mode("overwrite").parquet(f"{state_dir}/{kind}/batch_id={batch_id}")

        def arrived(kind: str, schema: str, condition) -> DataFrame:
            return _read_or_empty(session, f"{state_dir}/{kind}", f"{schema}, batch_id long").where(condition)

        here, before, so_far = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id, F.col("batch_id") <= batch_id
        new_visits, new_requests = arrived("visits", _VISIT, here).drop("batch_id"), arrived("breakdowns", _BREAKDOWN, here).drop("batch_id")
        begin, until = new_visits.agg(F.min("start_ts"), F.max("end_ts")).first()
        first, last = new_requests.agg(F.min("requested_ts"), F.max("requested_ts")).first()
        hits = []
        if begin is not None:
            known = arrived("breakdowns", _BREAKDOWN, so_far & F.col("requested_ts").between(ts_literal(begin), ts_literal(until)))
            hits.append(breakdown_hits(new_visits, known.drop("batch_id"), machines))
        if first is not None:
            known = arrived("visits", _VISIT, before & (F.col("start_ts") <= ts_literal(last)) & (F.col("end_ts") >= ts_literal(first)))
            hits.append(breakdown_hits(known.drop("batch_id"), new_requests, machines))
        for part, found in enumerate(hits):
            found.write.mode("overwrite").parquet(f"{state_dir}/hits/batch_id={batch_id}/part={part}")

    (
        arrivals.writeStream.queryName("live_breakdown_hits")
        .foreachBatch(match)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    kinds = {f.name: f.dataType for f in T.StructType.fromDDL(f"{_VISIT}, {_BREAKDOWN}, into_visit_min double").fields}
    return _read_or_empty(spark, f"{state_dir}/hits", T.StructType([T.StructField(c, kinds[c]) for c in _HIT]))


# ---------------------------------------------------------------- lots that do not move

_STALL_COLUMNS = ["row_id", *LOT, "process_code", "start_ts", "resumed_ts", "stalled_hr"]
_STALL = "row_id long, department string, lot_no string, process_code string, start_ts timestamp_ntz, resumed_ts timestamp_ntz, stalled_hr decimal(20,2), lot_bucket int"
_STEP = "row_id long, department string, lot_no string, process_code string, start_ts timestamp_ntz, status_code int, lot_bucket int"
_BY_TIME = [Key("start_ts", nullable=False)]
WORK_IN_PROGRESS = 0
#: The result is kept in so many parts for each department; the number must stay the same for the life of a state folder.
ALERT_BUCKETS = 64


def stalls(visits: DataFrame, as_of: dt.datetime, stall_hr: int = 24) -> DataFrame:
    """Visits after which their lot had no other for more than ``stall_hr`` hours.

    Of a lot's visits with the same start, the one with the highest ``row_id`` counts.  A lot's last visit is a stall while it is in
    progress; then ``resumed_ts`` is NULL and the hours run to ``as_of``.  Other columns of ``visits`` are kept out.
    """
    limit, now = F.lit(stall_hr * HOUR_MICROS), ts_literal(as_of)
    columns = ["row_id", *LOT, "process_code", "start_ts", "status_code"]
    single = latest_per_group(visits.where(F.col("start_ts") <= now).select(*columns), [*LOT, "start_ts"], [Key("row_id", nullable=False)])
    carried = ["row_id", "process_code", "start_ts"]
    moved = previous_in_sequence(single, LOT, _BY_TIME, carried, bucket_micros=24 * HOUR_MICROS).where("previous is not null")
    ended = moved.select(*LOT, *[F.col(f"previous.{c}").alias(c) for c in carried], F.col("start_ts").alias("resumed_ts"))
    last = latest_per_group(single, LOT, _BY_TIME).where(F.col("status_code") == WORK_IN_PROGRESS)
    standing = last.select(*LOT, *carried, F.lit(None).cast("timestamp_ntz").alias("resumed_ts"))
    until = F.coalesce("resumed_ts", now)
    long = ended.unionByName(standing).where(micros_between(F.col("start_ts"), until) > limit)
    return long.withColumn("stalled_hr", hours_between(F.col("start_ts"), until)).select(*_STALL_COLUMNS)


def stalled_step_alerts(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    as_of: dt.datetime,
    stall_hr: int = 24,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    buckets: int = ALERT_BUCKETS,
) -> DataFrame:
    """Stalls of all lots at ``as_of``, kept current as visit records arrive in any order.

    Each micro-batch judges the lots of the parts that it touched anew, from all their visits so far.  An alert therefore stands from the
    moment that a lot is overdue, and a late record withdraws or changes it.
    """

    def reduce(batch: DataFrame) -> DataFrame:
        of_time = batch.where(F.col("start_ts") <= ts_literal(as_of))
        single = latest_per_group(of_time.select("row_id", *LOT, "process_code", "start_ts", "status_code"), [*LOT, "start_ts"], [Key("row_id", nullable=False)])
        return single.withColumn("lot_bucket", lot_bucket(buckets))

    def judge(visits: DataFrame) -> DataFrame:
        found = stalls(visits, as_of, stall_hr).withColumn("lot_bucket", lot_bucket(buckets))
        # A row without an id keeps a part in the table when its last alert is withdrawn.
        return found.unionByName(visits.select("department", "lot_bucket").distinct(), allowMissingColumns=True)

    stream = read_arrivals(spark, landing_dir, "lot_history", max_files_per_trigger)
    run_partials(stream, state_dir, reduce, "stalled_step_alerts", ["department", "lot_bucket"], judge, _STEP)
    return read_result(spark, state_dir, _STALL).where("row_id is not null").select(*_STALL_COLUMNS)
