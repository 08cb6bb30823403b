"""As-of comparisons, late files, schema drift and run planning, on rows worked out by hand."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from benchlake.operators import flatten, gold, merge
from benchlake.plans import jobs, queries
from benchlake.plans.pipeline import Pipeline
from benchlake.sources import documents, manifest

from .cells import cell, frame
from .conftest import data_dir
from .frames import assert_same_rows, spark_rows
from .test_jobs import CELL_COLS

DAY = lambda d, m=1: dt.date(2024, m, d)
AT = lambda d, h=0, m=1: dt.datetime(2024, m, d, h)


def test_cells_are_compared_with_the_state_of_their_own_date(spark):
    valid = frame(spark, [cell(med=2.0, date=DAY(3)), cell(med=4.0, date=DAY(10)), cell(sv="gone", bracket="b", year=None, date=DAY(1))])
    schema = ("source_name string, path string, ingestion_date date, sub_vertical string, ev_bracket string, metric_type string, "
              "p25 double, median_multiple double, p75 double, deal_count int, source_year int")
    row = lambda path, day, med=2.0, sv="saas", year=2020, p25=1.0: ("archive", path, DAY(day), sv, None, "ev_ebitda", p25, med, 3.0, 20, year)
    cells = spark.createDataFrame([
        row("before", 2), row("same", 3), row("same", 3), row("between", 9, med=3.0), row("after", 10, med=None), row("null", 12, year=None),
        row("p25", 4, p25=None)], schema)
    got = sorted((r.path, r.status, r.canonical_median, r.canonical_date, r.difference_pct) for r in merge.reconcile(cells, valid).collect())
    assert got == [
        ("after", "different", 4.0, DAY(10), None), ("before", "absent", None, None, None), ("between", "different", 2.0, DAY(3), 50.0),
        ("null", "absent", None, None, None), ("p25", "different", 2.0, DAY(3), 0.0), ("same", "same", 2.0, DAY(3), 0.0), ("same", "same", 2.0, DAY(3), 0.0)]


def test_reconciliation_equals_a_snapshot_of_each_date(spark):
    root = data_dir("sf0.1")
    got = queries.source_reconciliation(spark, root)
    dates = [r[0] for r in got.select("ingestion_date").distinct().orderBy("ingestion_date").collect()]
    assert len(dates) > 1
    for day in (dates[0], dates[-1]):
        snapshot = Pipeline(spark, root).snapshot(day).where("ev_bracket is null").select(
            "sub_vertical", "metric_type", "source_year", F.col("median_multiple").alias("canonical_median"), F.col("ingestion_date").alias("canonical_date"))
        rows = got.where((F.col("ingestion_date") == F.lit(day)) & F.col("source_year").isNotNull())
        want = rows.drop("canonical_median", "canonical_date").join(snapshot, ["sub_vertical", "metric_type", "source_year"], "left")
        columns = ["path", "sub_vertical", "metric_type", "source_year", "canonical_median", "canonical_date"]
        assert_same_rows(spark_rows(rows, columns), spark_rows(want, columns))


def test_rejected_duplicates_keep_the_latest_earlier_value(spark):
    staged = frame(spark, [
        cell(date=DAY(5)), cell(date=DAY(5)), cell(sv="b", med=2.0, date=DAY(5)), cell(sv="b", med=None, date=DAY(5)), cell(sv="b", med=5.0, date=DAY(5)),
        cell(sv="c", year=None, med=None, date=DAY(5)), cell(sv="c", year=None, med=None, date=DAY(5)), cell(sv="once", date=DAY(5))])
    valid = frame(spark, [cell(date=DAY(1)), cell(date=DAY(4)), cell(date=DAY(6)), cell(sv="b", date=DAY(7))])
    got = sorted(tuple(r)[1:2] + tuple(r)[5:] for r in merge.rejected_duplicates(staged, valid).collect())
    assert got == [("b", 3, 3, True, 2.0, 5.0, None), ("c", 2, 1, False, None, None, None), ("saas", 2, 1, False, 2.0, 2.0, DAY(4))]


def test_groups_count_industries_where_they_belonged(spark):
    b = dict(bracket="b", year=None)
    valid = frame(spark, [
        cell(med=1.0, n=10, date=DAY(2), **b), cell(med=3.0, n=11, date=DAY(20), **b), cell(sv="x", med=5.0, n=12, date=DAY(3), **b),
        cell(med=7.0, n=13, date=DAY(1, 2), **b), cell(med=9.0, date=DAY(3))])
    history = spark.createDataFrame(
        [("saas", "Old", DAY(2), DAY(1, 2)), ("saas", "New", DAY(1, 2), None), ("x", "Old", DAY(1), None)],
        "sub_vertical string, industry_group string, effective_from date, effective_to date")
    got = sorted(tuple(r) for r in gold.group_valuation_history(valid, history).collect())
    assert got == [(DAY(1), "Old", "ev_ebitda", 2, 2, 4.0, 23), (DAY(1, 2), "New", "ev_ebitda", 1, 1, 7.0, 13)]


def _files(spark, rows):
    """rows: path, source, ingestion date, landing time, document."""
    text = [(p, s, d, t, doc if isinstance(doc, str) else json.dumps(doc)) for p, s, d, t, doc in rows]
    return spark.createDataFrame(
        [(*r, len(r[4])) for r in text], "path string, source_name string, ingestion_date date, modification_time timestamp, content string, length bigint")


def test_deals_come_from_the_newest_document(spark):
    year = lambda n, m=1.5: {"n_deals": n, "median_deal_value_m": m}
    y = "ma_multiples_by_year"
    landed = _files(spark, [
        ("a", y, DAY(1), AT(1), {"data": {"saas": {"2019": year(10), "2020": year(20), "2022": year(5)}, "other-x": {"2019": year(1)}}}),
        ("b", y, DAY(2), AT(2), {"data": {"saas": {"2020": year(30), "20": year(3), "2021": 7}}}),
        ("c", y, DAY(2), AT(2), {"data": {"saas": {"2020": year("31", None)}, "zero": {"2019": year(0), "2020": year(4)}}}),
        ("d", "ma_multiples", DAY(3), AT(3), {"data": {"saas": {"2020": year(99)}}}), ("e", y, DAY(4), AT(4), "{"),
    ])
    got = sorted(tuple(r) for r in gold.deal_activity(flatten.yearly_deals(landed)).collect())
    assert got == [
        ("saas", 2019, 10, 1.5, DAY(1), None, None), ("saas", 2020, None, None, DAY(2), 10, None), ("saas", 2022, 5, 1.5, DAY(1), None, None),
        ("zero", 2019, 0, 1.5, DAY(2), None, None), ("zero", 2020, 4, 1.5, DAY(2), 0, None)]


def test_document_structure_reaches_every_depth(spark):
    deep = {"x": 1}
    for _ in range(12):
        deep = {"d": deep}
    landed = _files(spark, [
        ("a", "s", DAY(2), AT(2), {"v": None, "data": {"saas": {"2019": {"n": 1, "p": [{"in": 1}]}, "2020": {"n": "1"}}, "it": 5}}),
        ("b", "s", DAY(1), AT(1), '{"v": 1.5, "v": true, "data": {"a": {"b": {"n": 2}}}, "data.x": {"own": {"name": 1}}}'), ("c", "t", DAY(1), AT(1), deep), ("d", "t", DAY(1), AT(1), "[1]"),
    ])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in documents.document_structure(landed).collect()}
    both, one = (DAY(1), DAY(2)), (DAY(2), DAY(2))
    want = {
        ("s", "v", "null"): (1, 1, *one), ("s", "v", "boolean"): (1, 1, DAY(1), DAY(1)), ("s", "data", "object"): (2, 2, *both),
        ("s", "data.*", "object"): (2, 2, *both), ("s", "data.*", "number"): (1, 1, *one), ("s", "data.*.*", "object"): (2, 3, *both),
        ("s", "data.*.*.n", "number"): (2, 2, *both), ("s", "data.*.*.n", "string"): (1, 1, *one), ("s", "data.*.*.p", "array"): (1, 1, *one),
        ("s", "data.x", "object"): (1, 1, DAY(1), DAY(1)), ("s", "data.x.own", "object"): (1, 1, DAY(1), DAY(1)),
        ("s", "data.x.own.name", "number"): (1, 1, DAY(1), DAY(1)),
    }
    for k in range(1, 13):
        want["t", ".".join("d" * k), "object"] = (1, 1, DAY(1), DAY(1))
    want["t", ".".join("d" * 12) + ".x", "number"] = (1, 1, DAY(1), DAY(1))
    assert got == want


def test_dates_are_planned_again_after_late_files(spark):
    landed = _files(spark, [("a", "s", DAY(1), AT(1), ""), ("b", "s", DAY(1), AT(3), "{}"), ("c", "s", DAY(2), AT(2), "{}"), ("d", "s", DAY(3), AT(3), "{}")])
    runs = spark.createDataFrame(
        [(DAY(1), AT(2), "SUCCEEDED"), (DAY(1), AT(1), "SUCCEEDED"), (DAY(1), AT(9), "FAILED"), (DAY(2), AT(2), "SUCCEEDED"), (DAY(3), AT(4), "RUNNING"), (DAY(9), AT(9), "SUCCEEDED")],
        "run_date date, start_time timestamp, status string")
    got = sorted(tuple(r) for r in manifest.backfill_plan(landed, runs).collect())
    assert got == [(DAY(1), 2, AT(3), AT(2), 1, "stale"), (DAY(2), 1, AT(2), AT(2), 0, "current"), (DAY(3), 1, AT(3), None, 1, "never_loaded")]


def _late_folder(landed):
    folder = tempfile.mkdtemp(prefix="late-files-")
    root = data_dir("sf0.001")
    for name in os.listdir(root):
        if name != "landed_files.parquet":
            os.symlink(os.path.join(root, name), os.path.join(folder, name))
    landed.write.parquet(f"{folder}/landed_files.parquet")
    return folder


def test_late_files_add_replace_and_withdraw_values(spark, monkeypatch):
    stats = lambda p: {"n": 20, "p25": p - 1, "p50": p, "p75": p + 1}
    doc = lambda **years: {"data": {"saas": {k[1:]: {"ev_ebitda": stats(v)} for k, v in years.items()}}}
    y = "ma_multiples_by_year"
    root = _late_folder(_files(spark, [
        ("a", y, DAY(1), AT(1), doc(y2019=5, y2020=5)), ("b", y, DAY(5), AT(5), doc(y2019=7, y2021=7)),
        ("c", y, DAY(5), AT(9), doc(y2019=8, y2022=8)),  # repeats 2019, which falls back to the first date
        ("d", y, DAY(1), AT(2, 1), doc(y2021=3)),  # an old date doesn't replace the value of the fifth
        ("e", y, DAY(7), AT(8), ""), ("f", y, DAY(6), AT(6, 23), doc(y2018=4)),
    ]))
    real = jobs.Job._store_cells
    got = jobs.late_file_catchup(spark, root)
    want = [(DAY(1), 1, 1, 1, 0, 2), (DAY(5), 1, 1, 1, 1, 2), (DAY(7), 0, 1, 0, 0, 0)]
    assert sorted(tuple(r) for r in got.collect()) == want

    # Stopped in the middle of the late dates, and run again in the same workspace.
    files = spark.read.parquet(f"{root}/landed_files.parquet")
    late = manifest.landed_late()
    first = jobs.Job(spark, root, name="late-stop", landed=files.where(~late))
    first.replay()
    job = jobs.Job(spark, root, first.wh.root, landed=files)

    def stop(self, dates):
        real(self, dates[:1])
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs.Job, "_store_cells", stop)
    try:
        job.catch_up(late)
    except RuntimeError:
        pass
    monkeypatch.setattr(jobs.Job, "_store_cells", real)
    for _ in range(2):
        assert sorted(tuple(r) for r in job.catch_up(late).collect()) == want
        assert_same_rows(spark_rows(job.wh.current("canonical"), CELL_COLS), spark_rows(Pipeline(spark, root).canonical, CELL_COLS))


def test_a_date_merged_twice_after_a_stopped_replay_stays_the_same(spark, monkeypatch):
    job = jobs.Job(spark, data_dir("sf0.001"), name="stopped-replay")
    monkeypatch.setattr(jobs.Job, "_derive_canonical", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
    try:
        job.replay()
    except RuntimeError:
        pass
    monkeypatch.undo()
    first, *_, last = job.landed_dates()
    counts = []
    for _ in range(2):
        job.bronze_to_silver(first)
        job.data_quality(first, "r")
        merged = job.merge_valid(first)
        counts.append((merged.count(), merged.agg(F.max("ingestion_date")).first()[0]))
    assert counts[0] == counts[1] and counts[0][1] == first < last


def test_a_day_without_files_has_a_manifest(spark):
    job = jobs.Job(spark, data_dir("sf0.001"), name="no-files")
    day = dt.date(1999, 1, 1)
    assert [r.status for r in job.validate_input(day).collect()] == ["FAILED"]
    rows = job.wh.read("ingestion/manifest").where(F.col("ingestion_date") == F.lit(day)).collect()
    assert len(rows) >= 2 and not any(r.file_exists for r in rows)
