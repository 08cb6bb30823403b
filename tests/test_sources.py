"""Registry, copy plan, manifest and ingestion verdicts."""

import datetime as dt

from benchlake.sources import manifest, registry

from .test_documents import BRACKET_DOC, YEAR_DOC

REG = ("metadata_id bigint, source_name string, source_url string, target_path string, file_type string, "
       "load_type string, is_active boolean")
LANDED = "path string, source_name string, ingestion_date date, content string, length bigint"
D = dt.date(2024, 3, 1)


def _registry(spark):
    # Invented registry rows covering each load type and activity flag.
    return spark.createDataFrame([
        (1, "full", "u", "t", "JSON", "FULL", True),
        (2, "inc_landed", "u", "t", "JSON", "INCREMENTAL", None),
        (3, "inc_missing", "u", "t", "JSON", "INCREMENTAL", True),
        (4, "default", "u", "t", "CSV", None, True),
        (5, "off", "u", "t", "JSON", "FULL", False),
        (6, "weird", "u", "t", "JSON", "WEEKLY", True),
    ], REG)


def test_defaults_and_actions(spark):
    src = registry.active_sources(_registry(spark))
    assert {r.source_name: r.load_type for r in src.collect()} == {
        "full": "FULL", "inc_landed": "INCREMENTAL", "inc_missing": "INCREMENTAL", "default": "FULL", "weird": "WEEKLY"}
    landed = spark.createDataFrame([("p1", "inc_landed", D, "", 0), ("p2", "full", D, "{}", 2)], LANDED)
    dates = spark.createDataFrame([(D,)], "run_date date")
    plan = {r.source_name: r.action for r in registry.ingest_plan(src, landed, dates).collect()}
    assert plan == {"full": "COPY", "inc_landed": "SKIP", "inc_missing": "COPY", "default": "COPY", "weird": "SKIP"}


def test_manifest_counts_empty_files_as_missing(spark):
    src = registry.active_sources(_registry(spark))
    landed = spark.createDataFrame([("p1", "full", D, "", 0), ("p2", "inc_landed", D, "{}", 2),
                                    ("p3", "inc_landed", D, "{}", 2)], LANDED)
    got = {r.source_name: (r.files, r.size_bytes, r.file_exists) for r in manifest.file_manifest(src, landed).collect()}
    assert got == {"full": (0, 0, False), "inc_landed": (2, 4, True), "inc_missing": (0, 0, False),
                   "weird": (0, 0, False)}


def test_summary_fails_on_missing_or_corrupt_file(spark):
    rows = [("a", "ma_multiples", D, BRACKET_DOC, 1), ("b", "ma_multiples_by_year", D, YEAR_DOC, 1),
            ("c", "ma_multiples", dt.date(2024, 3, 2), BRACKET_DOC, 1),
            ("d", "ma_multiples", dt.date(2024, 3, 3), BRACKET_DOC, 1),
            ("e", "ma_multiples_by_year", dt.date(2024, 3, 3), '{"data": {', 10)]
    got = {r.ingestion_date.day: (r.status, r.parse_failures, r.industry_keys)
           for r in manifest.ingestion_summary(spark.createDataFrame(rows, LANDED)).collect()}
    assert got == {1: ("PASSED", 0, 2), 2: ("FAILED", 0, 1), 3: ("FAILED", 1, 1)}
