"""The stored star: keys and reports across loads and restarts, published as a whole, and answers from it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from benchlake import preset
from benchlake.operators import dimensions, merge, star, views
from benchlake.plans import jobs, queries
from benchlake.plans.pipeline import Pipeline
from benchlake.sources.store import Warehouse

from .conftest import data_dir
from .frames import assert_same_rows, spark_rows

DIMENSIONS = ("dim_industry", "dim_ev_bracket", "dim_year", "star_loads")


def _tables(job):
    return {n: sorted(map(repr, df.collect())) for n, df in job.wh.members(jobs.STAR, DIMENSIONS).items()}


def test_loads_in_steps_and_after_restarts_end_in_the_same_star(spark):
    root = data_dir("sf0.01")
    whole = jobs.Job(spark, root, name="star-whole")
    whole.load_star()
    steps = jobs.Job(spark, root, name="star-steps")
    dates = steps.landed_dates()
    seen = {}
    for through in (dates[4], dates[17], dates[17], dates[-1]):
        job = jobs.Job(spark, root, workspace=steps.wh.root)  # a restart knows only what is stored
        job.load_star(through)
        dim = job.wh.members(jobs.STAR, ["dim_industry"])["dim_industry"]
        keys = {(r.sub_vertical, r.effective_from): r.industry_key for r in dim.collect()}
        assert keys.items() >= seen.items()
        seen = keys
    assert _tables(steps) == _tables(whole)
    columns = [c for c in star.FACT_FEED] + ["industry_key", "ev_bracket_key", "year_key"]
    assert_same_rows(spark_rows(steps.star().fact, columns), spark_rows(whole.star().fact, columns))


def test_load_report_equals_merges_date_by_date(spark):
    """Each date is merged on its own with the one-date merges, and what changed is counted from the tables."""
    root = data_dir("sf0.001")
    got = {(r.load_date, r.table_name): tuple(r)[2:] for r in jobs.star_history_load(spark, root).collect()}
    p = Pipeline(spark, root)
    rules, spec = p.tables.industry_rules, p.tables.bracket_spec
    industries = spark.createDataFrame(
        [], "industry_key int, sub_vertical string, industry_group string, effective_from date, effective_to date, is_current boolean")
    want, brackets, years = {}, {}, set()
    dates = sorted(r[0] for r in p.staged.select("ingestion_date").distinct().collect())
    for d in dates:
        names = p.staged.where(F.col("ingestion_date") == F.lit(d)).select("sub_vertical").distinct()
        staged = dimensions.classify_keywords(names, "sub_vertical", rules, F.lit(d))
        before = {r.sub_vertical for r in industries.collect()}
        after = merge.merge_type2(industries, staged, "sub_vertical", "industry_group", d, "industry_key").checkpoint(eager=True)
        opened = {r.sub_vertical for r in after.where(F.col("effective_from") == F.lit(d)).collect()}
        want[d, "dim_industry"] = (len(opened - before), len(opened & before), after.count())
        industries = after
        now = {r.ev_bracket: (r.min_ev, r.max_ev, r.bracket_order) for r in dimensions.bracket_dimension(spec, d).collect()}
        changed = sum(b in brackets and brackets[b] != a for b, a in now.items())
        want[d, "dim_ev_bracket"] = (len(now.keys() - brackets.keys()), changed, len(brackets | now))
        brackets |= now
        snapshot = merge.snapshot_as_of(p.valid, d)
        found = {r.source_year for r in snapshot.where("source_year is not null").select("source_year").distinct().collect()}
        want[d, "dim_year"] = (len(found - years), 0, len(years | found))
        years |= found
    assert got == want


def test_revised_brackets_keep_their_keys(spark):
    day = lambda m: dt.date(2025, m, 1)
    spec = spark.createDataFrame(
        [("a", 0, 5, 1, day(1)), ("b", 5, None, 2, day(1)), ("a", 1, 5, 1, day(6)), ("c", 9, None, 3, day(6))],
        "ev_bracket string, min_ev bigint, max_ev bigint, bracket_order int, valid_from date")
    loads = lambda *months: spark.createDataFrame([(day(m),) for m in months], "ingestion_date date")
    first = dimensions.bracket_dim_type1(loads(2, 3), spec)
    assert sorted(tuple(r)[:2] for r in first.collect()) == [(1, "a"), (2, "b")]
    second = {r.ev_bracket: (r.ev_bracket_key, int(r.min_ev)) for r in dimensions.bracket_dim_type1(loads(7), spec, first).collect()}
    assert second == {"a": (1, 1), "b": (2, 5), "c": (3, 9)}


def test_a_star_with_reference_errors_is_not_published(spark, monkeypatch):
    job = jobs.Job(spark, data_dir("sf0.001"), name="star-errors")
    job.load_star(job.landed_dates()[0])
    before = _tables(job)
    real = star.load_fact
    monkeypatch.setattr(star, "load_fact", lambda *a: real(*a).withColumn("industry_key", F.lit(-1)))
    with pytest.raises(ValueError):
        job.load_star()
    assert _tables(job) == before
    monkeypatch.setattr(star, "load_fact", real)
    job.load_star()
    assert len(_tables(job)["star_loads"]) > len(before["star_loads"])


VALUES = {
    "highest_multiples": "avg_median_ev_ebitda", "lowest_multiples": "avg_median_ev_ebitda", "widest_spread": "valuation_spread",
    "multiple_by_size": "overall_avg", "strongest_size_premium": "valuation_premium_pct", "trend_since": "yoy_change_pct",
    "largest_increase": "yoy_change_pct", "largest_decline": "yoy_change_pct", "best_supported": "deal_count", "thinnest_samples": "deal_count",
}


def test_answers_equal_the_single_questions_and_survive_a_failed_refresh(spark, monkeypatch):
    job = jobs.Job(spark, data_dir("sf0.001"), name="report-test")
    job.refresh_report()
    answers = job.wh.table("report_answers")
    assert {r.question for r in answers.select("question").distinct().collect()} == set(VALUES)
    stored = job.star()
    summaries = {"avg": views.industry_summary(stored), "size": views.size_summary(stored), "yoy": views.trend_summary(stored),
                 "deal": views.reliability_summary(stored)}
    of = {"multiple_by_size": "size", "strongest_size_premium": "size", "widest_spread": "avg"}
    for question, value in VALUES.items():
        rows = getattr(views, question)(summaries[of.get(question, value.split("_")[0])])
        labels = [F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in ("sub_vertical", "ev_bracket", "year")]
        metric = F.col("metric_name") if "metric_name" in rows.columns else F.lit("EV/EBITDA")
        want = rows.select("position", *labels, metric.alias("metric_name"), F.col(value).cast("double").alias("value"))
        assert_same_rows(spark_rows(answers.where(F.col("question") == question), want.columns), spark_rows(want, want.columns))
    before = spark_rows(answers, answers.columns)
    monkeypatch.setattr(jobs.views, "all_answers", lambda star: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        job.refresh_report()
    assert_same_rows(spark_rows(job.wh.table("report_answers"), answers.columns), before)
    for name in ("dim_industry", "fact_valuation"):
        assert job.wh.table(name).count() > 0
    assert all("/star/v=" in path for path in spark.table("vw_industry_valuation").inputFiles())


def test_tables_of_the_daily_run_are_readable_by_name(spark):
    root = data_dir("sf0.001")
    job = jobs.Job(spark, root, name="names-test")
    dates = job.landed_dates()
    job.replay(until=dates[-1] - dt.timedelta(days=1))
    jobs.run_daily(job, dates[-1])
    gold = {preset.GOLD_VALUATION, preset.GOLD_TREND, preset.GOLD_RANKING, preset.GOLD_PREMIUM, "gold_data_quality"}
    counts = {r.table_name: r.row_count for r in job.wh.table_counts("gold_*").collect()}
    assert counts.keys() == gold and counts["gold_data_quality"] == len(dates)
    assert counts[preset.GOLD_VALUATION] == queries.industry_valuation(spark, root).count()
    silver = {r.table_name: r.row_count for r in job.wh.table_counts("SILVER_valuation*|silver_industry|nothing").collect()}
    assert silver.keys() == {"silver_valuation_multiple_staging", "silver_valuation_multiple_validated", "silver_valuation_multiple", "silver_industry"}
    assert silver["silver_valuation_multiple"] == queries.canonical_state(spark, root).count()
    assert job.wh.table_counts("gold").count() == 0
    job.wh.publish(job.wh.table("silver_industry").limit(1), "silver/industry")
    job.register()
    assert job.wh.table("silver_industry").count() == 1  # the name follows the committed version
    for name in set(preset.HISTORY_NAMES.values()) - {"late_files"}:  # written by the catch-up alone
        assert job.wh.table(name).count() > 0, name


def test_a_load_validates_its_cells_once(spark, monkeypatch):
    """No table of the star is planned from cells that still have to be validated."""
    again, stage = [], Warehouse.stage

    def watch(self, df, *args):
        again.append("_uk_" in df._jdf.queryExecution().optimizedPlan().toString())
        return stage(self, df, *args)

    monkeypatch.setattr(Warehouse, "stage", watch)
    jobs.Job(spark, data_dir("sf0.001"), name="star-once").load_star()
    assert again and not any(again)
