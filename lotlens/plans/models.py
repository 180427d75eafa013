"""Learned reports: defect risk of recent runs and next week's breakdown minutes per line.

Both train on history strictly before a cutoff and use Spark ML or plain aggregations, so
training and scoring run on the executors over all runs and lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.timecalc import floor_div, instant_cutoff, micros_between, ts_literal
from lotlens.operators.ordering import Key
from lotlens.operators.sequence import asof_last
from lotlens.plans.defects import RUN_KEYS, normalized_defects
from lotlens.plans.machines import breakdowns
from lotlens.plans.run_quality import downtime_before
from lotlens.sources.schemas import STEP
from lotlens.sources.sinks import write_and_reload

CATEGORICAL = ["department", "process_code", "model", "group_customer", "machine_no", "emp_code", "product_type"]
NUMERIC = ["log_input", "wait_hr", "log_down"]


def labelled_runs(defects: DataFrame) -> DataFrame:
    """All runs (no cutoff, NULL keys dropped) with a number of their own, their start and their defect quantity."""
    runs = normalized_defects(defects).dropna(subset=RUN_KEYS).groupBy(*RUN_KEYS).agg(
        F.min("process_start_ts").alias("run_ts"),
        F.coalesce(F.sum(F.when(F.col("is_defect"), F.col("def_qty"))), F.lit(0)).alias("total_def_qty"),
    )
    return runs.withColumn("run_no", F.monotonically_increasing_id())


def run_features(runs: DataFrame, history: DataFrame, machines: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Stored ``labelled_runs`` with their label and features known when the run started: product attributes, input,
    the operator and waiting time of the step's last visit started by then (an as-of join), and the breakdown minutes
    of the machine's lines before the run.

    Only a run's number and the columns that a feature is found by go through the as-of join and the running totals."""
    visits = history.select(
        *STEP, "row_id", "start_ts", "emp_code", "product_type",
        (F.col("waiting_days").cast("double") * 24).alias("wait_hr"),
    )
    with_visit = asof_last(
        runs.select("run_no", *STEP, "run_ts"),
        visits,
        by=STEP,
        probe_time="run_ts",
        event_order=[Key("start_ts", nullable=False), Key("row_id", nullable=False)],
        event_cols=["emp_code", "product_type", "wait_hr"],
        out_col="visit",
        strict=False,
    ).select("run_no", "visit")
    placed = runs.select("run_no", "department", "process_code", "machine_no", "run_ts")
    down = downtime_before(placed, machines, maintenance).groupBy("run_no").agg(
        F.sum("bm_time_sum_min").cast("double").alias("down_min")
    )
    feats = runs.join(with_visit, "run_no").join(down, "run_no", "left")
    return feats.select(
        *RUN_KEYS,
        "run_ts",
        (F.col("total_def_qty") > 0).cast("double").alias("label"),
        F.coalesce(F.col("visit.emp_code"), F.lit("?")).alias("emp_code"),
        F.coalesce(F.col("visit.product_type"), F.lit("?")).alias("product_type"),
        F.coalesce(F.col("visit.wait_hr"), F.lit(0.0)).alias("wait_hr"),
        F.log1p(F.greatest(F.col("input_qty").cast("double"), F.lit(0.0))).alias("log_input"),
        F.log1p(F.greatest(F.col("down_min"), F.lit(0.0))).alias("log_down"),
    )


def risk_pipeline() -> Pipeline:
    """Indexed and one-hot categorical features plus numeric ones, into a regularised logistic
    regression (calibrated probabilities, so the mean risk tracks the defect rate)."""
    indexer = StringIndexer(
        inputCols=CATEGORICAL,
        outputCols=[f"{c}_idx" for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def defect_risk_scoring(
    history: DataFrame,
    machines: DataFrame,
    maintenance: DataFrame,
    defects: DataFrame,
    as_of: dt.datetime,
    tables_path: str,
    recent_days: int = 30,
    model_path: str | None = None,
) -> DataFrame:
    """Risk (probability of any defect) of every run started at or after ``as_of`` minus
    ``recent_days``, from a model trained only on earlier runs.  The trained model is saved at
    ``model_path`` when given.

    Runs and their features are written under ``tables_path`` and read back: fitting goes over them
    many times and scoring once more, but each is worked out once."""
    split = ts_literal(instant_cutoff(as_of, recent_days))
    runs = write_and_reload(labelled_runs(defects), f"{tables_path}/runs")
    features = run_features(runs, history, machines, maintenance).withColumn("recent", F.col("run_ts") >= split)
    stored = write_and_reload(features, f"{tables_path}/features", ["recent"])
    model = risk_pipeline().fit(stored.where(~F.col("recent")))
    if model_path:
        model.write().overwrite().save(model_path)
    return score_runs(model, stored.where("recent"))


def score_runs(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """Apply a trained risk model to runs with features."""
    out = model.transform(runs)
    return out.select(*RUN_KEYS, vector_to_array("probability")[1].alias("risk"))


# ---------------------------------------------------------------- breakdown forecast

WEEK_MICROS = 7 * 24 * 3_600_000_000


def weekly_minutes(maintenance: DataFrame, as_of: dt.datetime, weeks: int) -> DataFrame:
    """Per line with a breakdown before ``as_of``: ``w`` = array of breakdown minutes per week
    before ``as_of`` (index 0 is the last 7 days), ``weeks`` entries, zero for empty weeks."""
    past = breakdowns(maintenance).where(F.col("requested_ts") < ts_literal(as_of))
    week = floor_div(micros_between("requested_ts", ts_literal(as_of)), WEEK_MICROS).cast("int")
    per_week = past.groupBy("lineinfo_id", week.alias("wk")).agg(F.sum("minutes").alias("m"))
    per_line = per_week.groupBy("lineinfo_id").agg(F.map_from_entries(F.collect_list(F.struct("wk", "m"))).alias("_m"))
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(weeks - 1)), lambda i: F.coalesce(F.element_at("_m", i), F.lit(0)).cast("double")
    )
    return per_line.select("lineinfo_id", grid.alias("w"))


def _candidate(w: F.Column, start: int, kind: str, k: int) -> F.Column:
    """Forecast from the ``k`` weeks ``w[start .. start+k-1]``: their mean, median or the first."""
    window = F.slice(w, start + 1, k)
    if kind == "last":
        return F.element_at(w, start + 1)
    if kind == "mean":
        return F.aggregate(window, F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(k))
    s = F.array_sort(window)
    if k % 2:
        return F.element_at(s, k // 2 + 1)
    return (F.element_at(s, k // 2) + F.element_at(s, k // 2 + 1)) / 2


CANDIDATES = [("last", 1), ("mean", 4), ("mean", 8), ("median", 4), ("median", 8), ("median", 12)]


def line_breakdown_forecast(
    maintenance: DataFrame, as_of: dt.datetime, backtest_weeks: int = 8
) -> DataFrame:
    """Per line with breakdowns before ``as_of``: forecast minutes of breakdowns requested in the
    seven days from ``as_of``.

    Candidate forecasters (last week, mean or median of recent weeks) are backtested on the
    ``backtest_weeks`` weeks before ``as_of`` using only data before each backtest origin; the one
    with the lowest total absolute error over all lines forecasts the next week.
    """
    longest = max(k for _, k in CANDIDATES)
    hist = weekly_minutes(maintenance, as_of, longest + backtest_weeks + 1)
    errors = []
    for idx, (kind, k) in enumerate(CANDIDATES):
        err = None
        for origin in range(1, backtest_weeks + 1):
            e = F.abs(_candidate(F.col("w"), origin, kind, k) - F.element_at("w", origin))
            err = e if err is None else err + e
        errors.append(F.sum(err).alias(f"c{idx}"))
    totals = hist.agg(*errors).first()
    best = 0
    if totals is not None and totals[0] is not None:
        best = min(range(len(CANDIDATES)), key=lambda i: (totals[i], i))
    kind, k = CANDIDATES[best]
    forecast = F.greatest(_candidate(F.col("w"), 0, kind, k), F.lit(0.0))
    return hist.select("lineinfo_id", forecast.cast("double").alias("forecast_min"))
