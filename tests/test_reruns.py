"""Tables stored as folders feed the streams, and a rerun replaces a written table as a whole."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from lotlens.plans import ingest
from lotlens.sources.schemas import LOT_HISTORY
from lotlens.sources.sinks import read_table, write_table
from lotlens.sources.tables import ParquetSource
from lotlens.streaming import maintained

from test_cases import frame, visit
from test_support import rows_of_spark


@pytest.mark.parametrize(
    "job,table",
    [
        ("breakdown_stream_totals", "maintenance_log"),
        ("request_stream_validation", "lot_requests"),
        ("breakdown_stream_watermarked", "maintenance_log"),
    ],
)
def test_stream_reads_a_folder_of_part_files(spark, sf_small, tmp_path, job, table):
    rows = ParquetSource(base_path=sf_small).read(spark, table)
    rows.repartition(3).write.parquet(str(tmp_path / "landing" / f"{table}.parquet"))
    run = getattr(maintained, job)
    folder = run(spark, str(tmp_path / "landing"), str(tmp_path / "a"), max_files_per_trigger=1)
    file = run(spark, sf_small, str(tmp_path / "b"))
    assert folder.count() > 0
    assert sorted(map(repr, rows_of_spark(folder))) == sorted(map(repr, rows_of_spark(file)))


def test_stream_over_a_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        maintained.defect_stream_totals(spark, str(tmp_path), str(tmp_path / "state"))


def test_rerun_replaces_the_whole_table(spark, tmp_path):
    path = str(tmp_path / "table")
    both = spark.createDataFrame([("MT300", 1), ("MT600", 2)], "department string, n int")
    write_table(both, path)
    write_table(both.where("department = 'MT600'"), path)
    assert [tuple(r) for r in read_table(spark, path, both.schema).collect()] == [("MT600", 2)]


def test_stopped_run_leaves_the_last_complete_version(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("MT300", 1)], "department string, n int")
    write_table(rows, path)
    with pytest.raises(Exception, match="stopped"):
        write_table(rows.selectExpr("department", "int(raise_error('stopped')) AS n"), path)
    assert read_table(spark, path, rows.schema).count() == 1


def test_history_merge_resumes_after_a_stop(spark, sf_small, tmp_path):
    visits = ParquetSource(base_path=sf_small).read(spark, "lot_history")
    low, high = visits.agg(F.min("row_id"), F.max("row_id")).first()
    # Made-up double posts: every seventh record comes again at the end, under a new row_id.
    again = visits.where("row_id % 7 = 0").withColumn("row_id", F.col("row_id") + (high - low + 1))
    visits = visits.unionByName(again.select(*visits.columns))
    state = tmp_path / "state"
    ingest.history_incremental_upsert(spark, visits.where(F.col("row_id") <= (low + high) // 2), str(state), batches=3)
    # A batch that was written when the job stopped, but never committed.
    shutil.copytree(state / "curated" / "batch=0", state / "curated" / "batch=3")
    merged = ingest.history_incremental_upsert(spark, visits, str(state), batches=4)
    whole, _ = ingest.visit_ingest(visits)
    assert rows_of_spark(merged) == rows_of_spark(whole)
    assert rows_of_spark(ingest.history_incremental_upsert(spark, visits, str(state))) == rows_of_spark(whole)


def test_history_merge_reads_only_the_months_of_a_batch(spark, tmp_path):
    # Made-up visits of four months, two of them successive.
    end_of_year = dt.datetime(2024, 12, 31, 23, 59, 59, 999999)
    starts = [dt.datetime(2023, 12, 31, 23, 59), dt.datetime(2024, 11, 1), end_of_year, dt.datetime(9999, 12, 31)]
    visits = frame(spark, LOT_HISTORY, [visit(i, start=at) for i, at in enumerate(starts)])
    spans = ingest.month_spans(visits)
    assert [a for a, _ in spans] == [dt.datetime(2023, 12, 1), dt.datetime(2024, 11, 1), dt.datetime(9999, 12, 1)]
    assert [b for _, b in spans] == [dt.datetime(2023, 12, 31, 23, 59, 59, 999999), end_of_year, dt.datetime.max]
    visits.write.parquet(str(tmp_path / "kept"))
    kept = spark.read.parquet(str(tmp_path / "kept"))
    last = ingest.within_spans(kept, spans[1:2])
    assert [r.row_id for r in last.orderBy("row_id").collect()] == [1, 2]
    assert "GreaterThanOrEqual(start_ts" in last._jdf.queryExecution().executedPlan().toString()
    assert ingest.within_spans(kept, []).count() == 0
