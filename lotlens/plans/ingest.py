"""Curating raw visit records: drop double posts, quarantine unusable records, merge increments.

A double post is a record equal to another in every column except ``row_id``; the one with the
lowest ``row_id`` is kept.  Unusable records (no lot, no process or no start) go to quarantine
with a reason instead of the curated table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.functions.timecalc import ts_literal
from lotlens.sources.schemas import LOT_HISTORY

DATA_COLUMNS = [c for c in LOT_HISTORY.fieldNames() if c != "row_id"]


def unusable_reason() -> Column:
    """Why a visit record cannot be curated, or NULL when it can."""
    return (
        F.when(F.col("lot_no").isNull() | (F.col("lot_no") == ""), F.lit("missing lot_no"))
        .when(F.col("process_code").isNull() | (F.col("process_code") == ""), F.lit("missing process_code"))
        .when(F.col("start_ts").isNull(), F.lit("missing start_ts"))
    )


def split_usable(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable records, quarantined records with a ``reason`` column)."""
    tagged = records.withColumn("_reason", unusable_reason())
    usable = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return usable, quarantined


def drop_double_posts(records: DataFrame) -> DataFrame:
    """One record per distinct set of data values, the one with the lowest row_id.

    Grouping treats NULLs as equal, which is what "posted twice" means here.
    """
    kept = records.groupBy(*DATA_COLUMNS).agg(F.min("row_id").alias("row_id"))
    return kept.select(*LOT_HISTORY.fieldNames())


def visit_ingest(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated visits, quarantine) from raw visit records."""
    usable, quarantined = split_usable(records)
    return drop_double_posts(usable), quarantined


def month_spans(records: DataFrame) -> list[tuple[dt.datetime, dt.datetime]]:
    """The calendar months in which ``records`` start, successive ones joined, as (first moment, last moment).

    The months are collected: there are twelve a year, however many records there are.
    """
    month = (F.year("start_ts") * 12 + F.month("start_ts") - 1).alias("month")
    spans: list[list[int]] = []
    for at in sorted(r["month"] for r in records.where("start_ts is not null").select(month).distinct().collect()):
        if spans and spans[-1][1] == at:
            spans[-1][1] = at + 1
        else:
            spans.append([at, at + 1])

    def first_moment(month: int) -> dt.datetime:
        return dt.datetime(month // 12, month % 12 + 1, 1)

    def last_moment(month: int) -> dt.datetime:  # open ends are often dated December 9999, which no month follows
        return dt.datetime.max if month == 9999 * 12 + 11 else first_moment(month + 1) - dt.timedelta(microseconds=1)

    return [(first_moment(a), last_moment(b - 1)) for a, b in spans]


def within_spans(kept: DataFrame, spans: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Records of ``kept`` that start in one of ``spans``.

    The limits are literals on the bare column, so the reader skips files and row groups of other months.
    """
    inside = [(F.col("start_ts") >= ts_literal(a)) & (F.col("start_ts") <= ts_literal(b)) for a, b in spans]
    return kept.where(reduce(Column.__or__, inside, F.lit(False)))


def not_yet_kept(batch: DataFrame, kept: DataFrame) -> DataFrame:
    """Records of ``batch`` whose data values match no record of ``kept`` (NULL-safe)."""
    cond = [batch[c].eqNullSafe(kept[c]) for c in DATA_COLUMNS]
    return batch.join(kept.select(*DATA_COLUMNS), cond, "left_anti")


def history_incremental_upsert(
    spark: SparkSession, records: DataFrame, state_dir: str, batches: int = 8
) -> DataFrame:
    """Merge the records of ``records`` above the remembered high-water mark into the curated
    table under ``state_dir``, in ``batches`` successive row_id ranges.

    Each batch is deduplicated, stripped of records already kept by earlier batches, and written
    as its own partition (``batch=k``); only then is the batch recorded in the commit log with
    the highest row_id it covers (the new high-water mark).  Of the curated table a batch reads only the
    months of its own records, since equal records start at the same time.  A rerun starts after the last
    committed batch; a batch that was written but not committed is simply written again.  The
    result equals curating all records at once, whatever the batch boundaries.
    """
    curated_path = f"{state_dir}/curated"
    commits_path = f"{state_dir}/commits"
    quarantine_path = f"{state_dir}/quarantine"

    committed = _committed(spark, commits_path)
    done = {k for k, _ in committed}
    high_water = max((hi for _, hi in committed), default=None)
    pending = records if high_water is None else records.where(F.col("row_id") > high_water)

    bounds = pending.agg(F.min("row_id").alias("lo"), F.max("row_id").alias("hi")).first()
    if bounds is not None and bounds["lo"] is not None:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        width = max(1, (hi - lo) // batches + 1)
        next_id = max(done, default=-1) + 1
        for i in range(batches):
            lower, upper = lo + i * width, min(hi, lo + (i + 1) * width - 1)
            if lower > hi:
                break
            k = next_id + i
            batch = pending.where((F.col("row_id") >= lower) & (F.col("row_id") <= upper))
            usable, quarantined = split_usable(batch)
            fresh = drop_double_posts(usable)
            if done:
                kept = spark.read.parquet(curated_path).where(F.col("batch").isin(sorted(done)))
                fresh = not_yet_kept(fresh, within_spans(kept, month_spans(usable)))
            # In order of start, row groups cover short times and can be skipped.
            fresh = fresh.sortWithinPartitions("department", "start_ts")
            fresh.write.mode("overwrite").partitionBy("department").parquet(f"{curated_path}/batch={k}")
            quarantined.write.mode("overwrite").parquet(f"{quarantine_path}/batch={k}")
            spark.createDataFrame([(k, upper)], "batch int, max_row_id long").write.mode("append").json(commits_path)
            done.add(k)
    if not done:
        return spark.createDataFrame([], LOT_HISTORY)
    with_batch = T.StructType([*LOT_HISTORY.fields, T.StructField("batch", T.IntegerType())])
    table = spark.read.schema(with_batch).parquet(curated_path)
    return table.where(F.col("batch").isin(sorted(done))).select(*LOT_HISTORY.fieldNames())


def _committed(spark: SparkSession, commits_path: str) -> list[tuple[int, int]]:
    """Committed (batch, max_row_id) pairs; empty before the first commit."""
    try:
        rows = spark.read.schema("batch int, max_row_id long").json(commits_path).collect()
    except Exception as err:  # the commit log does not exist before the first batch
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    return [(r["batch"], r["max_row_id"]) for r in rows]
