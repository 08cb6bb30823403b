"""Jobs keep their tables consistent across reruns, stops and arrival orders."""

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from benchlake.operators import merge
from benchlake.plans import jobs
from benchlake.plans.pipeline import Pipeline

from .conftest import data_dir
from .frames import assert_same_rows, spark_rows

CELL_COLS = ["valuation_id", "sub_vertical", "ev_bracket", "metric_type", "p25", "median_multiple", "p75",
             "deal_count", "source_year", "source_file", "ingestion_date"]


def test_backfill_resumes_after_a_stop(spark):
    root = data_dir("sf0.01")
    job = jobs.Job(spark, root, name="test-backfill")
    job.replay(until=job.landed_dates()[9])
    first = job.merged_through()
    job.replay()
    assert job.merged_through() > first
    p = Pipeline(spark, root)
    assert_same_rows(spark_rows(job.wh.current("canonical"), CELL_COLS), spark_rows(p.canonical, CELL_COLS))
    history = job.wh.read("history/merge_metrics")
    closed = merge.merge_metrics(p.valid, p.staged)
    mcols = closed.columns
    assert_same_rows(spark_rows(history.join(closed.select("ingestion_date"), "ingestion_date", "left_semi"), mcols),
                     spark_rows(closed, mcols))
    reports = job.wh.read("history/quality")
    assert reports.count() == reports.select("ingestion_date").distinct().count() == len(job.landed_dates())


def test_merge_rejects_repeated_keys_and_keeps_old_state(spark):
    root = data_dir("sf0.001")
    job = jobs.Job(spark, root, name="test-reject")
    last = job.last_landed_date()
    job.replay(until=last - dt.timedelta(days=1))
    before = spark_rows(job.wh.current("canonical"), CELL_COLS)
    job.bronze_to_silver(last)
    validated = job.data_quality(last, "r")
    one = validated.where("is_valid").limit(1)
    job.wh.publish(validated.unionByName(one), "silver/validated")
    with pytest.raises(merge.DuplicateKeyError):
        job.merge_valid(last)
    assert_same_rows(spark_rows(job.wh.current("canonical"), CELL_COLS), before)


def _split(table_path: str, folder: str, parts: int, seed: int, repeat: float = 0.0) -> list[str]:
    """Write the table's rows in shuffled order, some repeated, as several files; returns their names."""
    table = pq.read_table(table_path)
    order = list(range(table.num_rows))
    rng = random.Random(seed)
    rng.shuffle(order)
    order += [i for i in order if rng.random() < repeat]
    names = []
    size = -(-len(order) // parts)
    for k in range(parts):
        chunk = order[k * size:(k + 1) * size]
        if chunk:
            name = f"part-{k:04d}.parquet"
            pq.write_table(table.take(chunk), os.path.join(folder, name))
            names.append(name)
    return names


def test_a_stop_before_the_commit_loses_no_date(spark, monkeypatch):
    root = data_dir("sf0.001")
    job = jobs.Job(spark, root, name="test-stop")
    real = type(job.wh).publish

    def stop(self, df, table, **more):
        if table == "canonical":
            raise RuntimeError("stopped")
        return real(self, df, table, **more)

    monkeypatch.setattr(type(job.wh), "publish", stop)
    with pytest.raises(RuntimeError):
        job.replay()
    monkeypatch.setattr(type(job.wh), "publish", real)
    assert job.merged_through() is None
    job.replay()
    p = Pipeline(spark, root)
    assert_same_rows(spark_rows(job.wh.current("canonical"), CELL_COLS), spark_rows(p.canonical, CELL_COLS))
    first = job.wh.read("history/merge_metrics").orderBy("ingestion_date").first()
    assert first.inserted_rows == first.source_rows


def test_merging_an_old_date_again_changes_nothing(spark):
    root = data_dir("sf0.001")
    job = jobs.Job(spark, root, name="test-old-date")
    job.replay()
    before = spark_rows(job.wh.current("canonical"), CELL_COLS)
    jobs.run_daily(job, job.landed_dates()[0], run_id="again")
    assert_same_rows(spark_rows(job.wh.current("canonical"), CELL_COLS), before)


def test_star_refresh_publishes_and_registers_views(spark):
    fact = jobs.star_schema_refresh(spark, data_dir("sf0.001"))
    assert fact.count() > 0
    for view in ("vw_industry_valuation", "vw_company_size_valuation", "vw_valuation_trend", "vw_data_reliability"):
        assert spark.table(view).count() > 0


def test_daily_run_restarts_after_a_failed_step(spark, monkeypatch):
    root = data_dir("sf0.001")
    job = jobs.Job(spark, root, name="test-restart")
    last = job.last_landed_date()
    job.replay(until=last - dt.timedelta(days=1))
    real = jobs.Job.merge_valid

    def stop(self, run_date):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(jobs.Job, "merge_valid", stop)
    with pytest.raises(RuntimeError):
        jobs.run_daily(job, last, run_id="first-try")
    monkeypatch.setattr(jobs.Job, "merge_valid", real)
    jobs.run_daily(job, last, run_id="second-try")
    assert_same_rows(spark_rows(job.wh.current("canonical"), CELL_COLS),
                     spark_rows(Pipeline(spark, root).snapshot(last), CELL_COLS))
    assert job.wh.read("history/quality").where(F.col("ingestion_date") == last).count() == 1
    assert job.wh.read("history/merge_metrics").where(F.col("ingestion_date") == last).count() == 1
    ends = {(r.run_id, r.activity): r.status for r in job.run_history().where("event_type = 'END'").collect()}
    assert ends[("first-try", "delta_merge")] == "FAILED" and ends[("first-try", "pipeline")] == "FAILED"
    assert ends[("second-try", "pipeline")] == "SUCCEEDED"


def test_a_late_file_for_a_merged_date_is_merged(spark):
    root, copy = data_dir("sf0.001"), tempfile.mkdtemp(prefix="late-")
    for name in os.listdir(root):
        if name != "landed_files.parquet":
            os.symlink(os.path.join(root, name), os.path.join(copy, name))
    files = pq.read_table(f"{root}/landed_files.parquet")
    days = files.column("ingestion_date").to_pylist()
    late = days.index(min(days))
    os.mkdir(os.path.join(copy, "landed_files.parquet"))
    pq.write_table(files.take([i for i in range(len(days)) if i != late]), f"{copy}/landed_files.parquet/a.parquet")
    workspace = "file://" + tempfile.mkdtemp(prefix="late-job-")
    jobs.Job(spark, copy, workspace).replay()
    pq.write_table(files.take([late]), f"{copy}/landed_files.parquet/b.parquet")
    job = jobs.Job(spark, copy, workspace)
    assert job.pending_dates() == [min(days)]
    job.replay()
    p = Pipeline(spark, root)
    assert_same_rows(spark_rows(job.wh.current("canonical"), CELL_COLS), spark_rows(p.canonical, CELL_COLS))
    closed = merge.merge_metrics(p.valid, p.staged)
    got = job.wh.read("history/merge_metrics").join(closed.select("ingestion_date"), "ingestion_date", "left_semi")
    assert_same_rows(spark_rows(got, closed.columns), spark_rows(closed, closed.columns))


def test_a_replay_stopped_between_periods_resumes(spark, monkeypatch):
    root = data_dir("sf0.001")
    job = jobs.Job(spark, root, name="test-periods")
    real, calls = jobs.Job._store_cells, []

    def stop(self, dates):
        calls.append(dates)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        real(self, dates)

    monkeypatch.setattr(jobs.Job, "_store_cells", stop)
    with pytest.raises(RuntimeError):
        job.replay(period="%Y-%m-%d")
    monkeypatch.setattr(jobs.Job, "_store_cells", real)
    assert job.merged_through() is None
    job.replay()
    assert job.merged_through() == job.landed_dates()[-1] and job.pending_dates() == []
    assert_same_rows(spark_rows(job.wh.current("canonical"), CELL_COLS),
                     spark_rows(Pipeline(spark, root).canonical, CELL_COLS))


def test_replay_stores_each_date_in_one_file(spark):
    job = jobs.Job(spark, data_dir("sf0.001"), name="test-replay-files")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # as with many cells, which fill many tasks
    try:
        job.replay()
    finally:
        spark.conf.set(coalesce, before)
    cells = job.wh.read(jobs.CELLS).select("ingestion_date", F.input_file_name())
    assert cells.distinct().count() == cells.select("ingestion_date").distinct().count()
