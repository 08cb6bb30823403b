"""Physical plans stay in the JVM, push filters to the scan and never form Cartesian products."""

import pytest

from benchlake.plans import queries

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "staged_cells", "validated_cells", "canonical_state", "industry_ranking", "valuation_trend",
    "bracket_premium", "merge_metrics", "industry_summary", "reliability_summary",
    "ingestion_summary", "ingest_plan", "file_manifest",
])
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_keywords_are_matched_without_comparing_all_pairs(spark):
    assert "BroadcastNestedLoopJoin" not in _plan(queries.industry_scd2_history(spark, data_dir("sf0.001")))


def test_source_filter_and_columns_reach_the_scan(spark):
    df = queries.flatten_year_cells(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(source_name), EqualTo(source_name,ma_multiples_by_year)]" in plan
    assert "modification_time" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_snapshot_date_filter_reaches_the_scan(spark):
    plan = _plan(queries.snapshot_as_of(spark, data_dir("sf0.001")))
    assert "LessThanOrEqual(ingestion_date" in plan


def test_fixed_dimensions_are_broadcast(spark):
    plan = _plan(queries.reliability_summary(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 3
