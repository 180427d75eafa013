"""Reports kept current while records arrive, with Structured Streaming.

Records arrive as parquet files in a landing folder (one folder per table, or files named after
the table).  Each job reads them with ``readStream`` (declared schema, ``maxFilesPerTrigger``) and
keeps its progress in a checkpoint under its state folder, so a stopped job restarts where it
left off.

Late records are never dropped, so instead of keeping an ever-growing aggregation state, every
micro-batch is reduced to a small partial result and written under ``partials/batch_id=N``,
partitioned like the result table (by month, or by department and lot bucket for the overview).
The batch then recomputes only the result partitions it
touched from all partials of those partitions (sums add up, the latest visit is a maximum) and
swaps them in with dynamic partition overwrite.  Both writes are keyed by the batch, so a
micro-batch replayed after a stop rewrites its own output instead of being counted twice.

The watermarked job is the exception: it closes each hour two hours after the newest request
seen and drops requests for hours already closed, so its state stays bounded.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.functions.timecalc import day_of, epoch_micros
from lotlens.operators.latest import latest_per_group
from lotlens.operators.ordering import VISIT_RECENCY
from lotlens.plans import history as history_reports
from lotlens.plans.defects import normalized_defects
from lotlens.plans.machines import breakdowns
from lotlens.plans.requests import VALID, validate_requests
from lotlens.sources.schemas import STEP, TABLE_SCHEMAS


#: Files that one micro-batch takes at most.
FILES_PER_TRIGGER = 1000


def read_arrivals(
    spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int = FILES_PER_TRIGGER, folder_at_once: bool = False
) -> DataFrame:
    """Stream of ``table`` records that arrive in ``landing_dir``.

    Records come either as part files in a folder ``<table>.parquet``, or as files whose names
    start with the table name (``lot_history.parquet``, ``lot_history-0001.parquet``).  Raises
    if there is neither, since a stream over nothing would end without a word.  With ``folder_at_once``
    one micro-batch takes all part files that are in the folder, however many.
    """
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{landing_dir}/{table}.parquet")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = spark.readStream.schema(TABLE_SCHEMAS[table])
    is_folder = fs.exists(folder) and fs.getFileStatus(folder).isDirectory()
    if not (is_folder and folder_at_once):
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder:
        return stream.parquet(folder.toString())
    if not fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{landing_dir}/{table}*.parquet")):
        raise FileNotFoundError(f"no {table} records in {landing_dir}")
    return stream.option("pathGlobFilter", f"{table}*.parquet").parquet(landing_dir)


def reduce_or(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions)


def reduce_and(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions)


def run_partials(
    stream: DataFrame,
    state_dir: str,
    reduce: Callable[[DataFrame], DataFrame],
    name: str,
    partition_cols: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    partial_schema,
) -> None:
    """Run ``stream`` over everything that has arrived, then stop.

    Every micro-batch is reduced with ``reduce`` and stored under ``partials/batch_id=N``,
    partitioned by ``partition_cols``.  Then the result table (same partitioning) is recomputed
    for exactly the partitions this batch touched: ``merge`` over all partials of those
    partitions, written with dynamic partition overwrite.  Replaying a batch after a stop rewrites
    the same partial and the same result partitions, so nothing is counted twice.
    """
    parts = list(partition_cols)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = reduce(batch).persist()
        # One file per partition: rows of a partition are brought together before writing.
        partial.repartition(*parts).write.mode("overwrite").partitionBy(*parts).parquet(
            f"{state_dir}/partials/batch_id={batch_id}"
        )
        # As literals, the touched partitions (a few months, or departments times buckets) prune the read.
        touched = partial.select(*parts).distinct().collect()
        if not touched:
            partial.unpersist()
            return
        of_batch = reduce_or(
            reduce_and(F.col(c).isNull() if row[c] is None else F.col(c) == F.lit(row[c]) for c in parts) for row in touched
        )
        merged = merge(read_partials(spark, state_dir, partial_schema).where(of_batch))
        (
            merged.repartition(*parts)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(f"{state_dir}/result")
        )
        partial.unpersist()

    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_partials(spark: SparkSession, state_dir: str, schema) -> DataFrame:
    """All partial results written so far (empty with ``schema`` before the first batch)."""
    return _read_or_empty(spark, f"{state_dir}/partials", schema)


def read_result(spark: SparkSession, state_dir: str, schema) -> DataFrame:
    """The maintained result table, columns in ``schema`` order."""
    return _read_or_empty(spark, f"{state_dir}/result", schema)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except Exception as err:  # nothing has been written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- breakdown totals

# Result tables of daily totals are partitioned by month: a late row touches one or two months,
# and a month of totals stays small however large the record tables grow.
def _month(day: Column) -> Column:
    return F.trunc(day, "month")


_BREAKDOWN_COLUMNS = ["lineinfo_id", "day", "breakdowns", "minutes"]
_BREAKDOWN_PARTIAL = "lineinfo_id long, day date, breakdowns long, minutes long, month date"


def breakdown_partial(batch: DataFrame) -> DataFrame:
    totals = (
        breakdowns(batch)
        .groupBy("lineinfo_id", day_of("requested_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("breakdowns"), F.sum("minutes").alias("minutes"))
    )
    return totals.withColumn("month", _month(F.col("day")))


def breakdown_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("lineinfo_id", "day", "month").agg(
        F.sum("breakdowns").cast("long").alias("breakdowns"), F.sum("minutes").cast("long").alias("minutes")
    )


def breakdown_stream_totals(spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Per line and day: breakdown count and minutes, kept current as maintenance requests arrive.

    The result table is partitioned by month; each micro-batch rewrites the months it touched."""
    stream = read_arrivals(spark, landing_dir, "maintenance_log", max_files_per_trigger)
    run_partials(
        stream, state_dir, breakdown_partial, "breakdown_stream_totals", ["month"], breakdown_merge, _BREAKDOWN_PARTIAL
    )
    return read_result(spark, state_dir, _BREAKDOWN_PARTIAL).select(*_BREAKDOWN_COLUMNS)


# ---------------------------------------------------------------- defect totals

_DEFECT_COLUMNS = ["department", "process_code", "day", "records", "defect_rows", "def_qty"]
_DEFECT_PARTIAL = (
    "department string, process_code string, day date, records long, defect_rows long, def_qty long, month date"
)


def defect_partial(batch: DataFrame) -> DataFrame:
    rows = normalized_defects(batch)
    totals = rows.groupBy("department", "process_code", day_of("process_start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_defect"), 1)).alias("defect_rows"),
        F.coalesce(F.sum(F.when(F.col("is_defect"), F.col("def_qty"))), F.lit(0)).cast("long").alias("def_qty"),
    )
    return totals.withColumn("month", _month(F.col("day")))


def defect_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("department", "process_code", "day", "month").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum("defect_rows").cast("long").alias("defect_rows"),
        F.sum("def_qty").cast("long").alias("def_qty"),
    )


def defect_stream_totals(spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Per department, process and day: records, defect rows and defect quantity, kept current as
    defect records arrive.  The result table is partitioned by month."""
    stream = read_arrivals(spark, landing_dir, "defect_log", max_files_per_trigger)
    run_partials(stream, state_dir, defect_partial, "defect_stream_totals", ["month"], defect_merge, _DEFECT_PARTIAL)
    return read_result(spark, state_dir, _DEFECT_PARTIAL).select(*_DEFECT_COLUMNS)


# ---------------------------------------------------------------- overview upsert


# Overview partitions: department and a hash bucket of the lot, so a micro-batch rewrites only the
# buckets of the lots it brought.  The count must stay the same for the life of a state folder.
LOT_BUCKETS = 16


def lot_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("lot_no"), F.lit(buckets)).cast("int")


def overview_partial(batch: DataFrame, buckets: int = LOT_BUCKETS) -> DataFrame:
    """The best visit per step among the batch's records, with its lot bucket."""
    best = latest_per_group(batch, STEP, VISIT_RECENCY)
    return best.withColumn("lot_bucket", lot_bucket(buckets))


def overview_stream_upsert(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    processes: DataFrame,
    lot_types: DataFrame,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    buckets: int = LOT_BUCKETS,
) -> DataFrame:
    """The lot overview, kept current as visit records arrive in any order.

    Each micro-batch keeps its best visit per step; the overview table (partitioned by department
    and lot bucket) is upserted by recomputing the touched buckets from the best candidates, so a
    late record replaces the chosen visit of its step exactly when it ranks higher.
    """
    history_schema = TABLE_SCHEMAS["lot_history"]
    partial_schema = T.StructType([*history_schema.fields, T.StructField("lot_bucket", T.IntegerType())])

    def merge(candidates: DataFrame) -> DataFrame:
        best = latest_per_group(candidates, [*STEP, "lot_bucket"], VISIT_RECENCY)
        rows = history_reports.lot_overview(best.drop("lot_bucket"), processes, lot_types)
        return rows.withColumn("lot_bucket", lot_bucket(buckets))

    stream = read_arrivals(spark, landing_dir, "lot_history", max_files_per_trigger)
    run_partials(
        stream,
        state_dir,
        lambda batch: overview_partial(batch, buckets),
        "overview_stream_upsert",
        ["department", "lot_bucket"],
        merge,
        partial_schema,
    )
    overview_schema = history_reports.lot_overview(
        spark.createDataFrame([], history_schema), processes, lot_types
    ).schema
    with_bucket = T.StructType([*overview_schema.fields, T.StructField("lot_bucket", T.IntegerType())])
    return read_result(spark, state_dir, with_bucket).select(*overview_schema.fieldNames())


# ---------------------------------------------------------------- request validation


def request_stream_validation(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Labels requests as they arrive: valid ones are appended to the request table, missing and
    malformed ones to quarantine.  Returns both, which together equal the batch validation."""
    stream = read_arrivals(spark, landing_dir, "lot_requests", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        labelled = validate_requests(batch).persist()
        labelled.where(F.col("verdict") == VALID).write.mode("overwrite").parquet(
            f"{state_dir}/requests/batch_id={batch_id}"
        )
        labelled.where(F.col("verdict") != VALID).write.mode("overwrite").parquet(
            f"{state_dir}/quarantine/batch_id={batch_id}"
        )
        labelled.unpersist()

    (
        stream.writeStream.queryName("request_stream_validation")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    schema = validate_requests(spark.createDataFrame([], TABLE_SCHEMAS["lot_requests"])).schema
    parts = []
    for folder in ("requests", "quarantine"):
        try:
            parts.append(spark.read.schema(schema).parquet(f"{state_dir}/{folder}").select(*schema.fieldNames()))
        except Exception as err:  # nothing of this kind has arrived yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- watermarked hourly counts


def breakdown_stream_watermarked(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    watermark: str = "2 hours",
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Per line and hour: breakdown count, each hour closed once the newest request seen is two
    hours past it; requests for hours already closed are dropped.

    Requests are late only against earlier arrivals.  The part files of a stored table are in no order of time,
    so all that are in its folder are one arrival; ``max_files_per_trigger`` holds for single files."""
    stream = read_arrivals(spark, landing_dir, "maintenance_log", max_files_per_trigger, folder_at_once=True)
    hourly = (
        breakdowns(stream)
        # The wall-clock value read as UTC, so hours are whole whatever the session's time zone.
        .withColumn("event_ts", F.timestamp_micros(epoch_micros("requested_ts")))
        .withWatermark("event_ts", watermark)
        .groupBy(F.window("event_ts", "1 hour"), "lineinfo_id")
        .agg(F.count(F.lit(1)).alias("breakdowns"))
        .select(
            "lineinfo_id",
            F.expr("timestamp_ntz'1970-01-01' + make_dt_interval(0, int(unix_seconds(window.start) div 3600))").alias("hour_start"),
            "breakdowns",
        )
    )
    (
        hourly.writeStream.queryName("breakdown_stream_watermarked")
        .outputMode("append")
        .format("parquet")
        .option("path", f"{state_dir}/hours")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema("lineinfo_id long, hour_start timestamp_ntz, breakdowns long").parquet(
        f"{state_dir}/hours"
    )
