"""Estimated figures from mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each map task builds a small sketch
per group and only sketches are shuffled, however many visits a group has.  Quantiles use
``percentile_approx`` (a mergeable quantile summary with a bounded rank error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.timecalc import day_of

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8% relative standard error,
# and small sets are counted from exact coupon lists.
HLL_LG_K = 14
# Accuracy of the quantile summaries: rank error at most 1/QUANTILE_ACCURACY of the values.
QUANTILE_ACCURACY = 10_000


def approx_lots_per_process_day(history: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per department, process and calendar day: estimated number of distinct lots."""
    return history.groupBy("department", "process_code", day_of("start_ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("lot_no", lg_k)).cast("double").alias("est_lots")
    )


def wait_time_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per department and process: number of waiting times and estimated 50th, 90th and 99th
    percentiles of waiting hours (negatives included)."""
    hours = F.col("waiting_days").cast("double") * 24
    waits = history.where(F.col("waiting_days").isNotNull())
    agg = waits.groupBy("department", "process_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "department",
        "process_code",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
