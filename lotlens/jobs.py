"""Runnable jobs: each reads the plant tables stored under ``source_dir`` and returns a report.

Every job has the signature ``job(spark, source_dir, **parameters) -> DataFrame``.  Reports are
lazy; jobs whose purpose is to maintain a table (ingest, export, streams) write it under the
session's storage folder (see ``lotlens.sources.storage``) and return the written table.

The reporting date ``as_of`` defaults to ``DEFAULT_AS_OF``; pass it explicitly in production.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lotlens.plans import (
    audit,
    defects,
    estimates,
    export,
    history,
    ingest,
    machines,
    materials,
    models,
    quality,
    reliability,
    requests,
    review,
    routes,
    run_quality,
    scorecard,
    workforce,
)
from lotlens.operators import reshape
from lotlens.sources.sinks import write_and_reload, write_table
from lotlens.streaming import alerts, maintained
from lotlens.sources.storage import job_dir
from lotlens.sources.tables import ParquetSource, TableSource, plant_sources

DEFAULT_AS_OF = dt.datetime(2025, 12, 10, 12, 0, 0)


def _read(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    src = ParquetSource(base_path=source_dir)
    return [src.read(spark, t) for t in tables]


# ---------------------------------------------------------------- history


def process_route(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return history.process_route(h)


def previous_lot(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return history.previous_lot(h, as_of)


def process_sequence(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return history.process_sequence(h, as_of)


def upstream_lot_chain(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    places: int = history.UPSTREAM_PLACES,
    department: str | None = None,
    processes: list[str] | None = None,
) -> DataFrame:
    """``department`` and ``processes`` limit the report to some processes, of which alone it then reads the visits."""
    (h,) = _read(spark, source_dir, "lot_history")
    if department is not None:
        h = history.select_department(h, department)
    if processes is not None:
        h = history.select_processes(h, processes)
    return history.upstream_lot_chain(h, as_of, places)


def lot_overview(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Writes the overview table (partitioned by department, replaced on rerun) and returns it."""
    h, p, t = _read(spark, source_dir, "lot_history", "process_master", "lot_type_master")
    path = output or job_dir(spark, "lot_overview", source_dir)
    return write_and_reload(history.lot_overview(h, p, t), path)


def wait_bottleneck(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return history.wait_bottleneck(h)


def step_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return history.step_status_summary(h)


def rework_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return history.rework_steps(h)


def lot_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return history.lot_lead_time(h)


def process_time_profile(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return history.process_time_profile(h, as_of)


def wip_aging(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    h, p = _read(spark, source_dir, "lot_history", "process_master")
    return history.wip_aging(h, p, as_of)


def late_visit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return history.late_visit_report(h)


def operator_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return history.operator_daily_load(h)


def machine_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return history.machine_daily_load(h)


# ---------------------------------------------------------------- operators


def operator_handover(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return workforce.operator_handover(h, as_of)


def operator_handover_aligned(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return workforce.operator_handover(h, as_of, aligned_gap=True)


def operator_experience(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return workforce.operator_experience(h, as_of)


def operator_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return workforce.operator_workload(h)


def operator_process_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return workforce.operator_process_matrix(h)


def operator_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return workforce.operator_shifts(h)


def route_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return routes.route_patterns(h)


# ---------------------------------------------------------------- machines and maintenance


def _maintenance(spark: SparkSession, source_dir: str, *tables: str, maintenance_dir: str | None = None) -> list[DataFrame]:
    """Tables of the maintenance system, read through their own source."""
    _, maintenance_store = plant_sources(source_dir, maintenance_dir)
    return [maintenance_store.read(spark, t) for t in tables]


def breakdown_event_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    (m,) = _maintenance(spark, source_dir, "maintenance_log")
    return machines.breakdown_event_minutes(m)


def line_downtime(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (m,) = _maintenance(spark, source_dir, "maintenance_log")
    return machines.line_downtime(m, as_of)


def machine_downtime(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, maintenance_dir: str | None = None
) -> DataFrame:
    """``maintenance_dir`` is the maintenance system's own store, if its tables do not lie beside the others."""
    (h,) = _read(spark, source_dir, "lot_history")
    mm, m = _maintenance(spark, source_dir, "machine_master", "maintenance_log", maintenance_dir=maintenance_dir)
    return machines.machine_downtime(h, mm, m, as_of)


def step_machine_downtime(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    mm, m = _maintenance(spark, source_dir, "machine_master", "maintenance_log")
    return machines.machine_downtime(h, mm, m, as_of, distinct_steps=True)


def machine_downtime_display(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return machines.machine_downtime_display(machine_downtime(spark, source_dir, as_of))


def downtime_trend(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (m,) = _maintenance(spark, source_dir, "maintenance_log")
    return machines.downtime_trend(m, as_of)


def maintenance_open_requests(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (m,) = _maintenance(spark, source_dir, "maintenance_log")
    return machines.maintenance_open_requests(m, as_of)


def visits_during_breakdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    mm, m = _maintenance(spark, source_dir, "machine_master", "maintenance_log")
    return machines.visits_during_breakdowns(h, mm, m)


def downtime_change_points(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (m,) = _maintenance(spark, source_dir, "maintenance_log")
    return reliability.downtime_change_points(m, as_of)


def breakdown_survival(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (m,) = _maintenance(spark, source_dir, "maintenance_log")
    return reliability.breakdown_survival(m, as_of)


def maintenance_schedule(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (m,) = _maintenance(spark, source_dir, "maintenance_log")
    return reliability.maintenance_schedule(m, as_of)


# ---------------------------------------------------------------- materials


def material_trace(spark: SparkSession, source_dir: str, arrays_output: str | None = None) -> DataFrame:
    """Returns one row per slot and delivers, as a table partitioned by department, the per-step
    arrays of slot objects in slot order (NULL elements kept)."""
    h, mu = _read(spark, source_dir, "lot_history", "material_usage")
    root = arrays_output or job_dir(spark, "material_trace", source_dir)
    slots = write_and_reload(materials.material_trace(h, mu), f"{root}/slots")
    write_table(materials.material_trace_arrays(slots), f"{root}/arrays")
    return slots


def _material_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    h, mu = _read(spark, source_dir, "lot_history", "material_usage")
    return materials.material_trace(h, mu)


def material_trace_display(spark: SparkSession, source_dir: str, with_notices: bool = True) -> DataFrame:
    """Without notices, slots that hold no material are left out."""
    shown = materials.material_trace_display(_material_slots(spark, source_dir))
    return shown if with_notices else history.drop_placeholder_rows(shown, "mat_object", materials.NO_MATERIAL_TEXT)


def material_trace_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return materials.material_trace_wide(_material_slots(spark, source_dir))


def material_trace_per_step(spark: SparkSession, source_dir: str) -> DataFrame:
    (mu,) = _read(spark, source_dir, "material_usage")
    return materials.material_trace_per_step(mu)


def batch_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    (mu,) = _read(spark, source_dir, "material_usage")
    return materials.batch_consistency(mu)


def batch_where_used(spark: SparkSession, source_dir: str) -> DataFrame:
    (mu,) = _read(spark, source_dir, "material_usage")
    return materials.batch_where_used(mu)


# ---------------------------------------------------------------- defects


def defect_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    return defects.defect_normalize(d)


def defect_breakdown(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    return defects.defect_breakdown(d, as_of)


def defect_breakdown_corrected(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    return defects.defect_breakdown(d, as_of, own_quantity=True, keep_null_keys=True)


def defect_breakdown_display(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return defects.defect_breakdown_display(defect_breakdown(spark, source_dir, as_of))


def defect_ratio(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    return defects.defect_ratio(d, as_of)


def defect_mode_ranking(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    return defects.defect_mode_ranking(d, as_of)


def machine_defect_rate(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    return defects.machine_defect_rate(d, as_of)


def customer_defect_rate(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    return defects.customer_defect_rate(d, as_of)


def process_defect_summary(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    return defects.process_defect_summary(d, as_of)


def operator_defect_rate(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    h, d = _read(spark, source_dir, "lot_history", "defect_log")
    return defects.operator_defect_rate(h, d, as_of)


def batch_defect_rate(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    mu, d = _read(spark, source_dir, "material_usage", "defect_log")
    return defects.batch_defect_rate(mu, d, as_of)


def previous_lot_defect_link(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    h, d = _read(spark, source_dir, "lot_history", "defect_log")
    return defects.previous_lot_defect_link(h, d, as_of)


def line_downtime_defect_link(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    h, d = _read(spark, source_dir, "lot_history", "defect_log")
    mm, m = _maintenance(spark, source_dir, "machine_master", "maintenance_log")
    return defects.line_downtime_defect_link(h, mm, m, d, as_of)


def process_control_chart(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    return run_quality.process_control_chart(d, as_of)


def defect_root_causes(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    h, mu, d = _read(spark, source_dir, "lot_history", "material_usage", "defect_log")
    return run_quality.defect_root_causes(h, mu, d, as_of)


def defect_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    return run_quality.defect_streaks(d)


def defect_factor_patterns(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    h, mu, d = _read(spark, source_dir, "lot_history", "material_usage", "defect_log")
    return run_quality.defect_factor_patterns(h, mu, d, as_of)


def line_downtime_before_run(spark: SparkSession, source_dir: str) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    mm, m = _maintenance(spark, source_dir, "machine_master", "maintenance_log")
    return run_quality.line_downtime_before_run(d, mm, m)


def approx_heavy_defect_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    (d,) = _read(spark, source_dir, "defect_log")
    return defects.heavy_defect_modes(d)


# ---------------------------------------------------------------- requests and checks


def request_validation(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Labels every request; missing and malformed ones are also written to a quarantine table."""
    (r,) = _read(spark, source_dir, "lot_requests")
    validated = requests.validate_requests(r)
    path = quarantine or job_dir(spark, "request_quarantine", source_dir)
    requests.rejected(validated).write.mode("overwrite").parquet(path)
    return validated


def table_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    (r,) = _read(spark, source_dir, "lot_requests")
    return requests.table_routing(r)


def requested_lot_overview(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Validates requests, quarantines rejected ones, logs per request whether its lot was found,
    and returns the overview rows of the requested lots."""
    r, h, p, t = _read(spark, source_dir, "lot_requests", "lot_history", "process_master", "lot_type_master")
    root = output or job_dir(spark, "requested_lot_overview", source_dir)
    validated = requests.validate_requests(r)
    requests.rejected(validated).write.mode("overwrite").parquet(f"{root}/quarantine")
    overview, log = requests.requested_lot_overview(validated, h, p, t)
    log.write.mode("overwrite").parquet(f"{root}/request_log")
    return overview


def requested_lot_audit(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Validates requests, quarantines rejected ones, writes every lot report for the requested lots
    and returns one summary row per lot."""
    (r,) = _read(spark, source_dir, "lot_requests")
    tables = _all_tables(spark, source_dir)
    root = output or job_dir(spark, "requested_lot_audit", source_dir)
    validated = requests.validate_requests(r)
    requests.rejected(validated).write.mode("overwrite").parquet(f"{root}/quarantine")
    lots = requests.requested_lots(validated)
    of_lots = audit.rows_of_lots(tables, lots, f"{root}/requested")
    written = audit.write_reports(audit.reports_of_lots(tables, of_lots, lots, as_of), root)
    return audit.requested_lot_audit(validated, tables, of_lots, written, as_of)


def unmatched_lot_records(spark: SparkSession, source_dir: str) -> DataFrame:
    h, mu, d = _read(spark, source_dir, "lot_history", "material_usage", "defect_log")
    return quality.unmatched_lot_records(h, mu, d)


def master_coverage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    h, p, t = _read(spark, source_dir, "lot_history", "process_master", "lot_type_master")
    (mm,) = _maintenance(spark, source_dir, "machine_master")
    return quality.master_coverage_check(h, p, t, mm)


# ---------------------------------------------------------------- scorecard


def lot_scorecard(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Writes the scorecard table (partitioned by department) and returns it."""
    h, mu, d = _read(spark, source_dir, "lot_history", "material_usage", "defect_log")
    mm, m = _maintenance(spark, source_dir, "machine_master", "maintenance_log")
    card = scorecard.lot_scorecard(h, mm, m, mu, d, as_of)
    path = output or job_dir(spark, "lot_scorecard", source_dir)
    return write_and_reload(card, path)


def lot_stability_rating(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Writes the scorecard table and rates each of its lots against its like."""
    (h,) = _read(spark, source_dir, "lot_history")
    return scorecard.lot_stability_rating(lot_scorecard(spark, source_dir, as_of, output), history.wait_bottleneck(h))


# ---------------------------------------------------------------- estimates


def approx_lots_per_process_day(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return estimates.approx_lots_per_process_day(h)


def wait_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    (h,) = _read(spark, source_dir, "lot_history")
    return estimates.wait_time_quantiles(h)


def batch_linked_lot_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    (mu,) = _read(spark, source_dir, "material_usage")
    return materials.batch_linked_lot_groups(mu)


# ---------------------------------------------------------------- curated tables and export

ALL_TABLES = (
    "lot_history",
    "process_master",
    "lot_type_master",
    "material_usage",
    "defect_log",
)
MAINTENANCE_TABLES = ("machine_master", "maintenance_log")


def _all_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All tables that lot reports read, by name."""
    tables = dict(zip(ALL_TABLES, _read(spark, source_dir, *ALL_TABLES)))
    return tables | dict(zip(MAINTENANCE_TABLES, _maintenance(spark, source_dir, *MAINTENANCE_TABLES)))


def visit_ingest(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Writes the curated history (partitioned by department) and its quarantine; returns the
    curated table."""
    (h,) = _read(spark, source_dir, "lot_history")
    root = output or job_dir(spark, "visit_ingest", source_dir)
    curated, quarantined = ingest.visit_ingest(h)
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    return write_and_reload(curated, f"{root}/curated")


def history_incremental_upsert(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, batches: int = 8
) -> DataFrame:
    """Merges lot_history into the curated table batch by batch, resuming after the last
    committed batch; returns the curated table."""
    (h,) = _read(spark, source_dir, "lot_history")
    state = state_dir or job_dir(spark, "history_incremental_upsert", source_dir)
    return ingest.history_incremental_upsert(spark, h, state, batches)


def report_export(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Writes the seven lot reports under ``output`` and returns the manifest of rows written."""
    tables = _all_tables(spark, source_dir)
    root = output or job_dir(spark, "report_export", source_dir)
    return export.report_export(spark, tables, as_of, root)


def monthly_plant_review(spark: SparkSession, production: TableSource, maintenance: TableSource) -> DataFrame:
    """The review over any two stores; departments may keep tables of their own (``department_tables``)."""
    h, d = (production.read(spark, t) for t in ("lot_history", "defect_log"))
    mm, m = (maintenance.read(spark, t) for t in ("machine_master", "maintenance_log"))
    return review.monthly_plant_review(h, d, mm, m)


def second_store_downtime(
    spark: SparkSession, production: TableSource, maintenance: TableSource, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Machine downtime with machines and maintenance from any store of their own."""
    mm, m = (maintenance.read(spark, t) for t in ("machine_master", "maintenance_log"))
    return machines.machine_downtime(production.read(spark, "lot_history"), mm, m, as_of)


# ---------------------------------------------------------------- streams
# ``source_dir`` is the landing folder; files named after the table arrive there.


def breakdown_stream_totals(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or job_dir(spark, "breakdown_stream_totals", source_dir)
    return maintained.breakdown_stream_totals(spark, source_dir, state)


def defect_stream_totals(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or job_dir(spark, "defect_stream_totals", source_dir)
    return maintained.defect_stream_totals(spark, source_dir, state)


def overview_stream_upsert(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    p, t = _read(spark, source_dir, "process_master", "lot_type_master")
    state = state_dir or job_dir(spark, "overview_stream_upsert", source_dir)
    return maintained.overview_stream_upsert(spark, source_dir, state, p, t)


def request_stream_validation(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or job_dir(spark, "request_stream_validation", source_dir)
    return maintained.request_stream_validation(spark, source_dir, state)


def breakdown_stream_watermarked(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or job_dir(spark, "breakdown_stream_watermarked", source_dir)
    return maintained.breakdown_stream_watermarked(spark, source_dir, state)


def live_breakdown_hits(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    (mm,) = _maintenance(spark, source_dir, "machine_master")
    state = state_dir or job_dir(spark, "live_breakdown_hits", source_dir)
    return alerts.live_breakdown_hits(spark, source_dir, state, mm)


def stalled_step_alerts(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, state_dir: str | None = None
) -> DataFrame:
    state = state_dir or f"{job_dir(spark, 'stalled_step_alerts', source_dir)}/{as_of:%Y%m%dT%H%M%S}"
    return alerts.stalled_step_alerts(spark, source_dir, state, as_of)


# ---------------------------------------------------------------- learned reports


def defect_risk_scoring(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, model_path: str | None = None
) -> DataFrame:
    """Trains on runs before ``as_of`` minus 30 days, saves the model and scores later runs."""
    h, d = _read(spark, source_dir, "lot_history", "defect_log")
    mm, m = _maintenance(spark, source_dir, "machine_master", "maintenance_log")
    path = model_path or job_dir(spark, "defect_risk_model", source_dir)
    return models.defect_risk_scoring(h, mm, m, d, as_of, job_dir(spark, "defect_risk_tables", source_dir), model_path=path)


def line_breakdown_forecast(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    (m,) = _maintenance(spark, source_dir, "maintenance_log")
    return models.line_breakdown_forecast(m, as_of)


def drop_empty_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-visit material rows without the columns that are NULL in every row."""
    h, mu = _read(spark, source_dir, "lot_history", "material_usage")
    return reshape.drop_empty_columns(materials.material_rows_per_visit(h, mu))
