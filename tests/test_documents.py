"""Parsing and flattening snapshot documents."""

import datetime as dt

import duckdb
import pytest

from benchlake.operators import flatten
from benchlake.sources import documents

from . import brute
from .conftest import data_dir
from .frames import assert_same_rows, spark_rows

D = dt.date(2024, 6, 1)

# Invented documents in the two published layouts.
BRACKET_DOC = """{"min_cell_n": 10, "data": {"saas": {"5m_25m_ev": {
  "ev_ebitda":  {"n": 20, "p25": 6.0, "p50": 8.0, "p75": 9.5},
  "ev_revenue": {"n": 30, "p25": 1.5, "p50": 2.0, "p75": 2.5}}}}}"""
YEAR_DOC = """{"year_range": [2019, 2020], "data": {
  "saas": {
    "2019": {"ev_ebitda":  {"n": 11, "p25": 9.0,  "p50": 10.0, "p75": 11.0}, "n_deals": 15},
    "2020": {"ev_ebitda":  {"n": 13, "p25": 10.0, "p50": 12.0, "p75": 14.0},
             "ev_revenue": {"n": 40, "p25": 2.0,  "p50": 3.0,  "p75": 4.0}, "n_deals": 44}},
  "other-services": {"2020": {"ev_ebitda": {"n": 12, "p25": 4.0, "p50": 5.0, "p75": 6.0}}}}}"""

# Invented dirty documents: mistyped leaves, null objects, odd keys, repeated members.
DIRTY_BRACKET = """{"data": {
  "a": {"under_5m_ev": {"ev_ebitda": {"n": "12", "p25": "1.0", "p50": 2, "p75": true},
                        "ev_ebit": {"n": 12.5, "p25": 1e1, "p50": null},
                        "ev_revenue": null, "odd": 5},
        "micro_ev": {"ev_ebitda": {"n": 15, "n": 16, "p50": 3.0, "p50": 4.0}}},
  " Other-x ": {"over_500m_ev": {"ev_ebitda": {}}},
  "b": [1, 2], "c": null}}"""
DIRTY_YEAR = """{"data": {"a": {"FY2019": {"ev_ebitda": {"n": 10, "p50": 5}},
  "2019e": {"ev_revenue": {"n": 10, "p50": 1}}, "0123": {"ev_ebitda": {"n": 10, "p50": 5}},
  "2020": {"ev_ebitda": null, "ev_ebit": {"n": 1}, "n_deals": 4}, "2021": 7}}}"""


def _landed(spark, docs):
    rows = [(f"f{i}.json", src, D, text, len(text.encode())) for i, (src, text) in enumerate(docs)]
    return spark.createDataFrame(rows, "path string, source_name string, ingestion_date date, content string, length bigint")


def test_published_layouts_give_five_staged_cells(spark):
    landed = _landed(spark, [("ma_multiples", BRACKET_DOC), ("ma_multiples_by_year", YEAR_DOC)])
    staged = flatten.staged_cells(landed).collect()
    assert len(staged) == 5
    assert {r.sub_vertical for r in staged} == {"saas"}
    by = {(r.ev_bracket, r.source_year, r.metric_type): r for r in staged}
    assert by[("5m_25m_ev", None, "ev_revenue")].deal_count == 30
    assert by[(None, 2020, "ev_revenue")].median_multiple == 3.0
    assert {r.source_file for r in staged} == {"ma_multiples", "ma_multiples_by_year"}


def test_mistyped_leaves_are_null_and_rows_stay(spark):
    cells = flatten.flatten_brackets(_landed(spark, [("ma_multiples", DIRTY_BRACKET)])).collect()
    got = {(r.sub_vertical, r.ev_bracket, r.metric_type): (r.p25, r.median_multiple, r.p75, r.deal_count) for r in cells}
    assert got[("a", "under_5m_ev", "ev_ebitda")] == (None, 2.0, None, None)
    assert got[("a", "under_5m_ev", "ev_ebit")] == (10.0, None, None, None)
    assert got[("a", "micro_ev", "ev_ebitda")] == (None, 4.0, None, 16)
    assert got[(" Other-x ", "over_500m_ev", "ev_ebitda")] == (None, None, None, None)
    assert len(got) == 4


def test_year_keys_and_unknown_metrics(spark):
    cells = flatten.flatten_years(_landed(spark, [("ma_multiples_by_year", DIRTY_YEAR)])).collect()
    got = sorted((r.source_year or -1, r.metric_type) for r in cells)
    assert got == sorted([(-1, "ev_ebitda"), (-1, "ev_revenue"), (123, "ev_ebitda")])


@pytest.mark.parametrize(
    "text, ok",
    [
        ('  \n{"a": 1, "data": {}}\t ', True),
        ('{"a": 1', False),
        ("", False),
        ('{"a": 1} x', False),
        ('{"a": 1} {"b": 2}', False),
        ('{"a": 1}}', False),
        ('{"a": 1}]', False),
        ('{"a": 1}, {"b": 2}', False),
        ('{"a": NaN}', False),
        ('{"a": 1,}', False),
        ("[1, 2]", False),
        ('{"a": "tab\there"}', False),
    ],
)
def test_parse_ok_is_one_strict_json_object(spark, text, ok):
    prof = documents.parse_profile(_landed(spark, [("ma_multiples", text)])).first()
    assert prof.parse_ok is ok
    if ok:
        assert (prof.top_level_fields, prof.data_keys) == (2, 0)


def test_catch_all_filter_is_exact_and_case_sensitive(spark):
    names = ["other", "other-services", "Other-Services", " other-x", "otherwise-classified", "others"]
    df = spark.createDataFrame([(n,) for n in names], "sub_vertical string")
    kept = {r.sub_vertical for r in flatten.exclude_catch_all(df).collect()}
    assert kept == {"Other-Services", " other-x", "otherwise-classified", "others"}


def test_business_key_id_distinguishes_nulls(spark):
    rows = [("a", None, "m", 1), (None, "a", "m", 1), ("a", "", "m", 1), ("a", None, "m", 1)]
    df = spark.createDataFrame(rows, "sub_vertical string, ev_bracket string, metric_type string, source_year int")
    ids = [r[0] for r in df.select(flatten.business_key_id()).collect()]
    assert ids[0] == ids[3] and len(set(ids[:3])) == 3


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_flatten_matches_plain_python(spark, scale):
    root = data_dir(scale)
    rows = duckdb.connect().execute(
        f"select path, source_name, ingestion_date, content from '{root}/landed_files.parquet'"
    ).fetchall()
    landed = spark.read.parquet(f"{root}/landed_files.parquet")
    cols = list(flatten.CELL_COLUMNS)
    for spark_df, want in (
        (flatten.flatten_brackets(landed), brute.bracket_cells(rows)),
        (flatten.flatten_years(landed), brute.year_cells(rows)),
    ):
        from .frames import _norm

        assert_same_rows(spark_rows(spark_df, cols), [tuple(_norm(v) for v in r) for r in want])


def test_document_metadata_headers(spark):
    # Invented header values of each kind.
    doc = ('{"generated_at": "2024-01-01", "schema_version": 3, "min_cell_n": "10", "year_range": [2019, 2020],'
           ' "data": {"b": {}, "a": 1, "other": {}}}')
    doc2 = '{"min_n_per_cell": 12, "data": []}'
    meta = documents.document_metadata(_landed(spark, [("ma_multiples", doc), ("ma_multiples_by_year", doc2)]))
    got = {r.path: r for r in meta.collect()}
    a, b = got["f0.json"], got["f1.json"]
    assert (a.generated_at, a.schema_version, a.min_sample, a.year_range) == ("2024-01-01", None, None, [2019, 2020])
    assert (a.data_keys, a.data_key_count) == (["a", "b", "other"], 3)
    assert (b.min_sample, b.data_keys, b.data_key_count, b.year_range) == (12, None, None, None)
