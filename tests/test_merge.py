"""Upserts, replay counts, snapshots and dimension merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from benchlake.operators import dimensions, merge, quality
from benchlake.plans.pipeline import Pipeline

from .cells import D1, D2, cell, frame
from .conftest import data_dir
from .frames import assert_same_rows, spark_rows


def test_upsert_keeps_old_id_and_inserts_new(spark):
    target = frame(spark, [cell("A", year=None, vid=1), cell("B", year=None, vid=2, med=5.0)])
    source = frame(spark, [cell("B", year=None, vid=99, med=6.0, date=D2), cell("C", year=None, vid=3, date=D2)])
    merged = merge.upsert(target, source).collect()
    got = {r.sub_vertical: (r.valuation_id, r.median_multiple, r._merge) for r in merged}
    assert got == {"A": (1, 2.0, "copied"), "B": (2, 6.0, "updated"), "C": (3, 2.0, "inserted")}
    again = merge.upsert(merge.upsert(target, source).drop("_merge"), source)
    counts = merge.upsert_counts(again, D2).first()
    assert (counts.inserted_rows, counts.updated_rows, counts.output_rows) == (0, 2, 3)


def test_upsert_rejects_repeated_source_keys(spark):
    with pytest.raises(merge.DuplicateKeyError):
        merge.assert_unique(frame(spark, [cell(year=None), cell(year=None)]), merge.KEY)


def test_replay_equals_date_ordered_upserts(spark):
    p = Pipeline(spark, data_dir("sf0.001"))
    valid = p.valid
    dates = sorted(r[0] for r in valid.select("ingestion_date").distinct().collect())
    state = frame(spark, [])
    metrics = []
    for d in dates:
        src = valid.where(F.col("ingestion_date") == d)
        merged = merge.upsert(state, src).checkpoint(eager=True)
        metrics.append(merge.upsert_counts(merged, d))
        state = merged.drop("_merge")
    cols = list(state.columns)
    assert_same_rows(spark_rows(merge.canonical_from_valid(valid), cols), spark_rows(state, cols))
    closed = merge.merge_metrics(valid, p.staged)
    replayed = metrics[0]
    for m in metrics[1:]:
        replayed = replayed.unionByName(m)
    mcols = list(closed.columns)
    assert_same_rows(spark_rows(closed, mcols), spark_rows(replayed, mcols))


def test_snapshot_diff_labels(spark):
    a = frame(spark, [cell("A", year=1, med=2.0), cell("B", year=1, med=3.0)])
    b = frame(spark, [cell("A", year=1, med=2.0), cell("B", year=1, med=4.0, date=D2), cell("C", year=1, date=D2)])
    got = {r.sub_vertical: (r.change, r.old_median) for r in merge.snapshot_diff(a, b).collect()}
    assert got == {"A": ("unchanged", 2.0), "B": ("changed", 3.0), "C": ("added", None)}


def test_type2_merge_closes_and_opens(spark):
    dim = spark.createDataFrame(
        [(1, "A", "g1", D1, None, True), (2, "B", "g1", D1, None, True), (3, "C", "g2", D1, None, True)],
        "industry_key int, sub_vertical string, industry_group string, effective_from date, effective_to date, is_current boolean",
    )
    staged = spark.createDataFrame([("A", "g1"), ("B", "g3"), ("D", "g4")], "sub_vertical string, industry_group string")
    out = merge.merge_type2(dim, staged, "sub_vertical", "industry_group", D2, "industry_key").collect()
    assert len(out) == 5 and sum(r.is_current for r in out) == 4
    old_b = [r for r in out if r.sub_vertical == "B" and not r.is_current][0]
    assert old_b.effective_to == D2
    assert [r.is_current for r in out if r.sub_vertical == "C"] == [True]
    assert len({r.industry_key for r in out}) == 5


def test_type2_fold_equals_history(spark):
    p = Pipeline(spark, data_dir("sf0.01"))
    rules = p.tables.industry_rules
    dates = sorted(r[0] for r in p.staged.select("ingestion_date").distinct().collect())
    dim = spark.createDataFrame(
        [], "industry_key int, sub_vertical string, industry_group string, effective_from date, effective_to date, is_current boolean"
    )
    for d in dates:
        names = p.staged.where(F.col("ingestion_date") == d).select("sub_vertical").distinct()
        staged = dimensions.classify_keywords(names, "sub_vertical", rules, F.lit(d))
        dim = merge.merge_type2(dim, staged, "sub_vertical", "industry_group", d, "industry_key").checkpoint(eager=True)
    cols = ["sub_vertical", "industry_group", "effective_from", "effective_to", "is_current"]
    assert_same_rows(spark_rows(p.industries, cols), spark_rows(dim, cols))


def test_type1_and_insert_only_merges(spark):
    dim = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "k int, name string, attr int")
    staged = spark.createDataFrame([("b", 5), ("c", 7)], "name string, attr int")
    got = sorted(tuple(r) for r in merge.merge_type1(dim, staged, "name", ["attr"], "k").collect())
    assert got == [(1, "a", 1), (2, "b", 5), (3, "c", 7)]
    years = spark.createDataFrame([(1, 2019)], "year_key int, year int")
    new = spark.createDataFrame([(2019,), (2020,), (2020,)], "year int")
    got = sorted(tuple(r) for r in merge.merge_insert_only(years, new, "year", "year_key").collect())
    assert got == [(1, 2019), (2, 2020)]


def test_canonical_history_versions_only_on_change(spark):
    d3 = dt.date(2024, 3, 1)
    rows = [
        cell(year=2020, med=2.0, date=D1, vid=7),
        cell(year=2020, med=2.0, date=D2, vid=7),
        cell(year=2020, med=2.5, date=d3, vid=7),
        cell(sv=None, year=2020, med=2.0, date=D2, vid=9),
    ]
    got = sorted(merge.canonical_history(frame(spark, rows)).collect(),
                 key=lambda r: (r.sub_vertical or "", r.version))
    assert [(r.sub_vertical, r.median_multiple, r.valid_from, r.valid_to, r.is_current, r.version) for r in got] == [
        (None, 2.0, D2, None, True, 1),
        ("saas", 2.0, D1, d3, False, 1),
        ("saas", 2.5, d3, None, True, 2),
    ]
    assert {r.valuation_id for r in got if r.sub_vertical == "saas"} == {7}


def test_canonical_history_in_force_equals_each_snapshot(spark):
    p = Pipeline(spark, data_dir("sf0.001"))
    history = merge.canonical_history(p.valid)
    dates = sorted(r[0] for r in p.valid.select("ingestion_date").distinct().collect())
    cols = ["valuation_id", "sub_vertical", "ev_bracket", "metric_type", "p25", "median_multiple", "p75",
            "deal_count", "source_year", "source_file"]
    for day in (dates[0], dates[len(dates) // 2], dates[-1]):
        d = F.lit(day).cast("date")
        in_force = history.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))
        assert_same_rows(spark_rows(in_force, cols), spark_rows(merge.snapshot_as_of(p.valid, day), cols))
    current = history.where("is_current")
    assert_same_rows(spark_rows(current, cols), spark_rows(p.canonical, cols))
