"""Dimensions, the fact table, constraint checks and the reporting views."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from benchlake.operators import dimensions, star, views
from benchlake.plans.pipeline import Pipeline

from .conftest import data_dir
from .frames import assert_same_rows, spark_rows
from .test_documents import BRACKET_DOC, YEAR_DOC, _landed

RULE_SCHEMA = ("rule_id bigint, industry_group string, keyword string, group_order int, keyword_order int, "
               "valid_from date, valid_to date")
FIRST = dt.date(2024, 1, 1)
SECOND = dt.date(2025, 7, 1)


def _rules(spark, root):
    return spark.read.parquet(f"{root}/industry_rules.parquet")


@pytest.mark.parametrize("on, expected", [
    (dt.date(2024, 6, 1), {"environmental-services": "Healthcare", "food-packaging": "Industrial",
                           "SaaS-Analytics": "Other", "healthtech": "Technology", "consumer-electronics": "Industrial"}),
    (dt.date(2025, 8, 1), {"environmental-services": "Healthcare", "food-packaging": "Consumer",
                           "SaaS-Analytics": "Other", "healthtech": "Technology", "consumer-electronics": "Technology"}),
])
def test_keyword_rules_in_force(spark, on, expected):
    names = spark.createDataFrame([(n,) for n in expected], "sub_vertical string")
    out = dimensions.classify_keywords(names, "sub_vertical", _rules(spark, data_dir("sf0.01")), F.lit(on))
    assert {r.sub_vertical: r.industry_group for r in out.collect()} == expected


def test_bracket_spec_in_force(spark):
    spec = spark.read.parquet(f"{data_dir('sf0.01')}/bracket_spec.parquet")
    early = {r.ev_bracket: (r.min_ev, r.ev_bracket_label) for r in dimensions.bracket_dimension(spec, FIRST).collect()}
    late = {r.ev_bracket: (r.min_ev, r.ev_bracket_label) for r in dimensions.bracket_dimension(spec, SECOND).collect()}
    assert early["under_5m_ev"][0] == 0 and late["under_5m_ev"][0] == 500000
    assert late["over_500m_ev"][1] == "$500M+" and len(early) == len(late) == 5
    assert dimensions.bracket_dimension(spec, dt.date(2023, 1, 1)).count() == 0


def test_domain_check_labels(spark):
    staged = spark.createDataFrame(
        [(FIRST, "a"), (FIRST, "x"), (FIRST, None)], "ingestion_date date, ev_bracket string")
    spec = spark.createDataFrame([("a",), ("b",)], "ev_bracket string")
    got = {r.ev_bracket: r.status for r in dimensions.bracket_domain_check(staged, spec).collect()}
    assert got == {"a": "ok", "b": "missing", "x": "unexpected"}


def _fan_out(spark):
    landed = _landed(spark, [("ma_multiples", BRACKET_DOC), ("ma_multiples_by_year", YEAR_DOC)])
    return Pipeline(spark, data_dir("sf0.01"), landed=landed)


def test_fan_out_facts_and_views(spark):
    p = _fan_out(spark)
    fact = p.fact(dt.date(2024, 6, 2))
    assert fact.count() == 9
    rev = fact.where((F.col("metric_code") == "ev_revenue") & F.col("ev_bracket").isNotNull()).collect()
    assert {r.deal_count for r in rev} == {20}
    s = p.star
    v1 = views.industry_summary(s).first()
    assert (v1.avg_median_ev_ebitda, v1.min_median_ev_ebitda, v1.max_median_ev_ebitda) == (10.0, 8.0, 12.0)
    assert (v1.valuation_spread, v1.total_deal_count) == (4.0, 88)
    assert views.industry_summary(s, distinct_cells=True).first().total_deal_count == 44
    v3 = sorted((r.year, r.prior_year_median or 0, r.yoy_change_pct or 0) for r in views.trend_summary(s).collect())
    assert v3 == [(2019, 0, 0), (2019, 10.0, 0), (2020, 10.0, 20.0), (2020, 12.0, 0)]


def test_unknown_industry_dropped_unknown_bracket_kept(spark):
    p = _fan_out(spark)
    feed = spark.createDataFrame(
        [("nobody", "5m_25m_ev", None, "ev_ebitda", 8.0, "gold_industry_valuation"),
         ("saas", "micro_ev", None, "ev_ebitda", 8.0, "gold_industry_valuation")],
        "sub_vertical string, ev_bracket string, year int, metric_code string, median double, source_gold_table string",
    ).select("sub_vertical", "ev_bracket", "year", "metric_code",
             F.lit(None).cast("decimal(10,4)").alias("p25"), F.col("median").cast("decimal(10,4)").alias("median_value"),
             F.lit(None).cast("decimal(10,4)").alias("p75"), F.lit(10).alias("deal_count"), "source_gold_table")
    fact = star.load_fact(feed, p.industries, p.metrics, p.brackets, p.years, FIRST).collect()
    assert [(r.sub_vertical, r.ev_bracket_key) for r in fact] == [("saas", None)]


def test_constraints_catch_each_rule(spark):
    ind = spark.createDataFrame(
        [(1, "a" * 101, "g", FIRST, None, True), (1, "b", "g", FIRST, None, True), (3, "b", "h", FIRST, None, True)],
        "industry_key int, sub_vertical string, industry_group string, effective_from date, effective_to date, is_current boolean")
    brk = spark.createDataFrame([(1, "x"), (2, "x")], "ev_bracket_key int, ev_bracket string")
    yrs = spark.createDataFrame([(1, 2020)], "year_key int, year int")
    met = spark.createDataFrame([(1, "EV/EBITDA", "ev_ebitda")], "metric_key int, metric_name string, metric_code string")
    fact = spark.createDataFrame(
        [(1, 1, 9, None, 1, "b", "x", None, "ev_ebitda", None, "t")],
        "valuation_key bigint, industry_key int, ev_bracket_key int, year_key int, metric_key int, sub_vertical string, "
        "ev_bracket string, year int, metric_code string, median_value decimal(10,4), source_gold_table string")
    got = {(r.table_name, r.rule) for r in star.constraint_violations(ind, brk, yrs, met, fact).collect()}
    assert got == {("dim_industry", "primary_key"), ("dim_industry", "one_current"), ("dim_industry", "length"),
                   ("dim_ev_bracket", "unique"), ("fact_valuation", "foreign_key"), ("fact_valuation", "not_null")}


def test_published_star_has_no_key_errors(spark):
    p = Pipeline(spark, data_dir("sf0.01"))
    bad = star.constraint_violations(p.industries, p.brackets, p.years, p.metrics, p.fact())
    assert bad.where(F.col("rule") != "length").count() == 0


def test_positions_follow_the_order(spark):
    p = Pipeline(spark, data_dir("sf0.01"))
    v1 = views.industry_summary(p.star)
    ranked = views.highest_multiples(v1).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    values = [r.avg_median_ev_ebitda for r in ranked]
    assert values == sorted(values, reverse=True)
    decl = views.largest_decline(views.trend_summary(p.star)).orderBy("position").collect()
    changes = [r.yoy_change_pct for r in decl]
    nulls = sum(c is None for c in changes)
    assert all(c is None for c in changes[:nulls]) and changes[nulls:] == sorted(changes[nulls:])
