"""Origins of benchmarks, doubtful values, re-issued documents, company values and further sources, on rows worked out by hand."""

import datetime as dt
import json
import os
import tempfile

from benchlake.operators import companies, tracing
from benchlake.plans import jobs
from benchlake.plans.pipeline import Pipeline

from .cells import STAGED_SCHEMA, cell
from .conftest import data_dir
from .frames import assert_same_rows, spark_rows
from .test_jobs import CELL_COLS

DAY = lambda d: dt.date(2024, 1, d)
AT = lambda d, h=0: dt.datetime(2024, 1, d, h)


def _traced(spark, rows):
    return spark.createDataFrame([(*c, path) for path, c in rows], STAGED_SCHEMA + ", path string")


def _landed(spark, rows):
    return spark.createDataFrame(rows, "path string, ingestion_date date, modification_time timestamp")


def test_benchmarks_are_traced_to_file_and_run(spark):
    valid = _traced(spark, [("a", cell(date=DAY(1))), ("b", cell(med=5.0, date=DAY(2))), ("a", cell(year=2021, date=DAY(1))), ("c", cell(sv="x", bracket="b", year=None, date=DAY(3)))])
    landed = _landed(spark, [("a", DAY(1), AT(1, 5)), ("b", DAY(2), AT(4)), ("c", DAY(3), AT(3)), ("unused", DAY(3), AT(3))])
    metadata = spark.createDataFrame([(p, f"g{p}", "1") for p in ("a", "b", "c", "unused")], "path string, generated_at string, schema_version string")
    runs = spark.createDataFrame(
        [("early", DAY(1), AT(1, 4), "SUCCEEDED"), ("r2", DAY(1), AT(1, 5), "SUCCEEDED"), ("r10", DAY(1), AT(1, 5), "SUCCEEDED"), ("later", DAY(1), AT(1, 6), "SUCCEEDED"),
         ("before", DAY(2), AT(3), "SUCCEEDED"), ("failed", DAY(3), AT(3), "FAILED"), ("open", DAY(3), AT(3), "RUNNING"), ("other day", DAY(4), AT(9), "SUCCEEDED")],
        "run_id string, run_date date, start_time timestamp, status string")
    got = sorted(tuple(r)[0:1] + tuple(r)[3:] for r in tracing.benchmark_lineage(valid, landed, metadata, runs).collect() if r.source_year or r.ev_bracket)
    want = [("saas", 2020, 5.0, DAY(2), "b", AT(4), "gb", "1", None), ("saas", 2021, 2.0, DAY(1), "a", AT(1, 5), "ga", "1", "r10"),
            ("x", None, 2.0, DAY(3), "c", AT(3), "gc", "1", None)]
    assert got == want


def test_doubtful_benchmarks_are_far_from_the_median_of_all_dates(spark):
    series = lambda sv, *medians: [(f"{sv}{i}", cell(sv=sv, year=None, bracket="b", med=m, date=DAY(i + 1))) for i, m in enumerate(medians)]
    valid = _traced(spark, series("odd", 2.0, 2.0, 5.0) + series("even", 1.0, 3.0, 5.0, 9.0) + series("two", 1.0, 50.0) + series("edge", 2.0, 4.0, 8.0))
    got = sorted((r.path, r.typical_multiple, r.ratio, r.valid_dates, r.in_use) for r in tracing.suspicious_benchmarks(valid).collect())
    assert got == [("even0", 4.0, 0.25, 4, False), ("even3", 4.0, 2.25, 4, True), ("odd2", 2.0, 2.5, 3, True)]
    assert not tracing.suspicious_benchmarks(valid, factor=5.0).count()


def test_the_last_issue_gives_back_rejected_benchmarks(spark):
    day = dict(date=DAY(5))
    staged = _traced(spark, [
        ("a", cell(**day)), ("b", cell(med=2.5, **day)), ("a", cell(sv="once", **day)),
        ("a", cell(sv="last is bad", **day)), ("b", cell(sv="last is bad", n=3, **day)), ("a", cell(sv="null", **day)), ("b", cell(sv="null", med=None, **day)),
        ("a", cell(sv="twice in last", **day)), ("b", cell(sv="twice in last", **day)), ("b", cell(sv="twice in last", **day)),
        ("a", cell(sv="tie", **day)), ("a2", cell(sv="tie", med=2.2, **day)), ("a", cell(sv="newer", **day)), ("b", cell(sv="newer", **day)),
        ("a", cell(sv="bracket", bracket="b", year=None, **day)), ("a", cell(sv="bracket", bracket="b", year=None, **day)), ("b", cell(sv="bracket", bracket="b", year=None, **day))])
    landed = _landed(spark, [("a", DAY(5), AT(5)), ("a2", DAY(5), AT(5)), ("b", DAY(5), AT(6))])
    valid = _traced(spark, [("z", cell(date=DAY(4))), ("z", cell(sv="newer", date=DAY(6))), ("z", cell(sv="newer", date=DAY(1)))])
    found = tracing.recovered_reissues(staged, landed, valid)
    assert set(staged.columns) <= set(found.columns)
    got = sorted((r.sub_vertical, r.path, r.median_multiple, r.copies, r.would_update) for r in found.collect())
    assert got == [("bracket", "b", 2.0, 3, True), ("newer", "b", 2.0, 2, False), ("saas", "b", 2.5, 2, True), ("tie", "a2", 2.2, 2, True)]


def test_companies_are_valued_by_benchmarks_of_their_size(spark):
    book = spark.createDataFrame(
        [(1, "saas", 100.0), (2, "saas", 1000.0), (3, "saas", 10.0), (4, "none", 5.0), (5, "none", None), (6, "saas", float("nan")), (7, "saas", -1.0), (8, None, 1.0)],
        "company_id long, sub_vertical string, revenue double")
    revenue = dict(metric="ev_revenue", year=None)
    cells = _traced(spark, [("", cell(bracket="small", **revenue)), ("", cell(bracket="large", p25=2.0, med=4.0, p75=6.0, **revenue)),
                            ("", cell(bracket="unknown", **revenue)), ("", cell(sv="none", bracket="small", year=None))])
    spec = spark.createDataFrame(
        [("small", 0, 10**9, DAY(1)), ("small", 100, 400, DAY(9)), ("large", 400, None, DAY(1))], "ev_bracket string, min_ev long, max_ev long, valid_from date"
    ).selectExpr("*", "'' ev_bracket_label", "1 bracket_order")
    got = sorted((tuple(r)[0], *tuple(r)[3:]) for r in companies.company_valuation(book, cells, spec).collect() if r.company_id != 1)
    gone = (None,) * 4
    assert got == [(2, "large", 2000.0, 4000.0, 6000.0, "valued"), (3, *gone, "no_fit"), (4, *gone, "no_benchmark"), (5, *gone, "no_revenue"),
                   (6, *gone, "no_revenue"), (7, *gone, "no_revenue"), (8, *gone, "no_benchmark")]
    both = [(r.ev_bracket, r.mid_ev) for r in companies.company_valuation(book.where("company_id = 1"), cells, spec).collect()]
    assert sorted(both) == [("large", 400.0), ("small", 200.0)]


def test_further_sources_only_fill_gaps(spark):
    # A folder with documents made up for this test.
    stats = lambda p, n=20: {"n": n, "p25": p - 1, "p50": p, "p75": p + 1}
    doc = lambda **years: json.dumps({"data": {"saas": {k[1:]: {"ev_ebitda": v} for k, v in years.items()}, "other-x": {"2020": {"ev_ebitda": stats(9)}}}})
    files = [("main", "ma_multiples_by_year", DAY(1), doc(y2020=stats(5))), ("a1", "b_source", DAY(2), doc(y2020=stats(6), y2021=stats(6), y2022=stats(6))),
             ("a2", "a_source", DAY(2), doc(y2021=stats(7))), ("a3", "a_source", DAY(1), doc(y2022=stats(8), y2023=stats(8, n=2))), ("off", "off", DAY(3), doc(y2024=stats(8)))]
    folder = tempfile.mkdtemp(prefix="onboarding-")
    root = data_dir("sf0.001")
    for name in os.listdir(root):
        if name not in ("landed_files.parquet", "source_registry.parquet"):
            os.symlink(os.path.join(root, name), os.path.join(folder, name))
    schema = "path string, source_name string, ingestion_date date, modification_time timestamp, content string, length bigint"
    spark.createDataFrame([(p, s, d, AT(d.day), text, len(text)) for p, s, d, text in files], schema).write.parquet(f"{folder}/landed_files.parquet")
    known = spark.read.parquet(f"{root}/source_registry.parquet")
    sources = [(s, s != "off") for s in ("ma_multiples", "ma_multiples_by_year", "a_source", "b_source", "off")]
    rows = [(i, s, "", "", "JSON", None, on, AT(1), AT(1)) for i, (s, on) in enumerate(sources)]
    spark.createDataFrame(rows, known.schema).write.parquet(f"{folder}/source_registry.parquet")

    job = jobs.Job(spark, folder, name="onboarding-test")
    job.replay()
    for _ in range(2):
        got = sorted((r.source_year, r.median_multiple, r.source_file, r.ingestion_date) for r in job.onboard_sources().collect())
        assert got == [(2020, 5.0, "ma_multiples_by_year", DAY(1)), (2021, 7.0, "a_source", DAY(2)), (2022, 6.0, "b_source", DAY(2))]
    report = {(r.source_name, r.ingestion_date): (r.total_records, r.valid_records) for r in job.wh.read("onboarding/quality").collect()}
    assert report == {("b_source", DAY(2)): (3, 3), ("a_source", DAY(2)): (1, 1), ("a_source", DAY(1)): (2, 1)}
    assert job.wh.current("onboarding/gold/gold_valuation_trend").count() == 3
    assert_same_rows(spark_rows(job.wh.current("canonical"), CELL_COLS), spark_rows(Pipeline(spark, folder).canonical, CELL_COLS))
