"""Queries over many cells keep them out of broadcasts, which pass through the driver's memory."""

import datetime as dt
import json
import os
import random

import pytest

from benchlake import session
from benchlake.plans import jobs, queries
from benchlake.sources.store import Warehouse

from .conftest import data_dir

LANDED = "path string, source_name string, metadata_id bigint, ingestion_date date, modification_time timestamp, length bigint, content string"
THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


def _document(rng, shard):
    """A made-up yearly document with 1,200 cells."""
    cell = lambda: {"n": rng.randint(10, 99), "p25": rng.uniform(1, 2), "p50": rng.uniform(2, 3), "p75": rng.uniform(3, 4)}
    years = lambda: {str(y): {"ev_ebitda": cell(), "ev_revenue": cell()} for y in range(2013, 2025)}
    return json.dumps({"data": {f"industry-{i}-r{shard:04d}": years() for i in range(50)}})


@pytest.fixture(scope="module")
def many_cells(spark, tmp_path_factory):
    """A dataset folder whose cells take far more room than the threshold for broadcasts."""
    root, rng, rows = str(tmp_path_factory.mktemp("many-cells")), random.Random(5), []
    for i in range(24):
        day = dt.date(2024, 11, 1) + dt.timedelta(days=30 * (i % 6))
        landed = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=i % 2)
        text = _document(rng, i)
        source = ("ma_multiples_by_year", 2) if i < 18 else ("ma_multiples_by_year_archive", 3)
        rows.append((f"raw/{i}.json", *source, day, landed, len(text), text))
    spark.createDataFrame(rows, LANDED).coalesce(2).write.parquet(f"{root}/landed_files.parquet")
    for name in ("source_registry", "bracket_spec", "industry_rules", "run_events"):
        os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", f"{root}/{name}.parquet")
    return root


@pytest.fixture(autouse=True)
def low_threshold(spark):
    before = spark.conf.get(THRESHOLD)
    spark.conf.set(THRESHOLD, "20k")
    yield
    spark.conf.set(THRESHOLD, before)


def _broadcasts(df):
    return "Broadcast" in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def validated(monkeypatch):
    """For each table of validated cells that a job stores: whether a broadcast was planned for it."""
    seen, put, materialize = [], Warehouse.put_partitions, session.materialize

    def watch_put(self, df, table, *args, **kwargs):
        seen.extend([_broadcasts(df)] if table == jobs.CELLS else [])
        return put(self, df, table, *args, **kwargs)

    def watch_materialize(df, name="stage"):
        seen.extend([_broadcasts(df)] if name == "onboarded" else [])
        return materialize(df, name)

    monkeypatch.setattr(Warehouse, "put_partitions", watch_put)
    monkeypatch.setattr(session, "materialize", watch_materialize)
    return seen


def test_ranking_as_of_a_date(spark, many_cells):
    ranking = queries.ranking_as_of(spark, many_cells, dt.date(2025, 6, 30))
    assert not _broadcasts(ranking) and ranking.count() == 18 * 50 * 12


def test_snapshot_as_of_a_date(spark, many_cells):
    snapshot = queries.snapshot_as_of(spark, many_cells, dt.date(2025, 6, 30))
    assert not _broadcasts(snapshot) and snapshot.count() == 18 * 50 * 24


def test_difference_of_two_snapshots(spark, many_cells):
    diff = queries.snapshot_diff(spark, many_cells)
    assert not _broadcasts(diff)
    assert dict(map(tuple, diff.groupBy("change").count().collect())) == {"unchanged": 9 * 50 * 24, "added": 9 * 50 * 24}


def test_merge_of_the_last_date(spark, many_cells, validated):
    assert jobs.canonical_merge_run(spark, many_cells).count() == 18 * 50 * 24
    assert validated and not any(validated)


def test_daily_run(spark, many_cells, validated):
    assert jobs.daily_valuation_run(spark, many_cells).count() == 18 * 50 * 24
    assert validated and not any(validated)


def test_backfill(spark, many_cells, validated):
    assert jobs.history_backfill(spark, many_cells).count() == 18 * 50 * 24
    assert validated and not any(validated)


def test_late_files(spark, many_cells, validated):
    report = jobs.late_file_catchup(spark, many_cells).collect()
    assert [(r.late_files, r.cells_gained, r.cells_lost) for r in report] == [(3, 3 * 50 * 24, 0)] * 3
    assert validated and not any(validated)


def test_rows_of_each_layer(spark, many_cells, validated):
    rows = dict(map(tuple, jobs.layer_row_counts(spark, many_cells).collect()))
    assert (rows["staging"], rows["canonical"]) == (3 * 50 * 24, 18 * 50 * 24)
    assert validated and not any(validated)


def test_benchmarks_from_all_dates(spark, many_cells, validated):
    assert jobs.silver_to_gold_run(spark, many_cells).count() == 0  # yearly cells have no bracket
    assert validated and not any(validated)


def test_further_sources(spark, many_cells, validated):
    assert jobs.source_onboarding_run(spark, many_cells).count() == 24 * 50 * 24
    assert validated and not any(validated)


def test_rows_of_named_tables(spark, many_cells, validated):
    rows = dict(map(tuple, jobs.table_counts(spark, many_cells).collect()))
    assert rows["gold_industry_ranking"] == 18 * 50 * 12
    assert validated and not any(validated)
