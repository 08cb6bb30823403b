"""Row rules and the quality report."""

import datetime as dt

from pyspark.sql import functions as F

from benchlake import preset
from benchlake.operators import quality

from .cells import D1, D2, cell, frame


def _flags(spark, rows):
    return quality.validate(frame(spark, rows)).collect()


def test_range_edges_per_metric(spark):
    rows = [cell(med=m, p25=0.01, p75=100.0, year=i) for i, m in enumerate([0.5, 60.0, 60.01])]
    rows += [cell(metric="ev_revenue", med=m, p25=0.01, p75=100.0, year=10 + i) for i, m in enumerate([0.05, 25.0, 0.04])]
    rows += [cell(metric="ev_ebit", year=20)]
    got = {(r.metric_type, r.median_multiple): r.is_range_valid for r in _flags(spark, rows)}
    assert got == {
        ("ev_ebitda", 0.5): True, ("ev_ebitda", 60.0): True, ("ev_ebitda", 60.01): False,
        ("ev_revenue", 0.05): True, ("ev_revenue", 25.0): True, ("ev_revenue", 0.04): False,
        ("ev_ebit", 2.0): False,
    }


def test_sample_edge_and_null(spark):
    rows = [cell(n=9, year=1), cell(n=10, year=2), cell(n=None, year=3)]
    got = {r.source_year: r.is_deal_count_valid for r in _flags(spark, rows)}
    assert got == {1: False, 2: True, 3: None}


def test_duplicates_all_fail_with_null_keys(spark):
    rows = [cell(year=None), cell(year=None), cell(year=2020)]
    flags = _flags(spark, rows)
    dup = [r for r in flags if r.source_year is None]
    assert [r.key_count for r in dup] == [2, 2] and not any(r.is_unique_valid for r in dup)
    report = quality.quality_report(quality.validate(frame(spark, rows)), "r1", F.current_timestamp()).first()
    assert (report.duplicate_records, report.null_records) == (2, 2)


def test_null_statistic_makes_verdict_unknown(spark):
    validated = quality.validate(frame(spark, [cell(p25=None)]))
    r = validated.first()
    assert (r.is_positive_valid, r.is_percentile_valid, r.is_valid) == (None, None, None)
    rep = quality.quality_report(validated, "r1", F.current_timestamp()).first()
    assert (rep.valid_records, rep.invalid_records, rep.null_records) == (0, 1, 0)


def test_null_rule_per_source(spark):
    rows = [cell(bracket=None, source="ma_multiples", year=None), cell(year=None), cell(source="other_source", year=5),
            cell(bracket="5m_25m_ev", year=None)]
    got = [(r.source_file, r.ev_bracket, r.source_year, r.is_null_valid) for r in _flags(spark, rows)]
    assert sorted(got, key=str) == sorted([
        ("ma_multiples", None, None, False), ("ma_multiples_by_year", None, None, False),
        ("other_source", None, 5, False), ("ma_multiples", "5m_25m_ev", None, True)], key=str)


def test_gate_rounds_before_comparing(spark):
    def score(valid, total):
        rows = [cell(year=i) for i in range(valid)] + [cell(year=1000 + i, n=1) for i in range(total - valid)]
        r = quality.quality_report(quality.validate(frame(spark, rows)), "r", F.current_timestamp()).first()
        return r.quality_score, r.pipeline_status

    assert score(19, 20) == (95.0, "PASSED")
    assert score(18, 20) == (90.0, "FAILED")


def test_empty_report_has_null_score(spark):
    r = spark.range(1).select(*quality.empty_report(F.lit(D1), "r", F.current_timestamp())).first()
    assert (r.total_records, r.quality_score, r.pipeline_status) == (0, None, "FAILED")


def test_violations_and_counts(spark):
    rows = [cell(n=9, year=1), cell(n=None, year=2), cell(year=3)]
    validated = quality.validate(frame(spark, rows))
    assert [r.source_year for r in quality.rule_violations(validated, "is_deal_count_valid").collect()] == [1]
    counts = {r.rule: (r.passed, r.failed, r.unknown) for r in quality.rule_violation_counts(validated).collect()}
    assert counts["is_deal_count_valid"] == (1, 1, 1)
    assert all(sum(v) == 3 for v in counts.values())


def test_quality_trend_matches_a_direct_computation(spark):
    base = dt.date(2024, 3, 1)
    plan = {0: (4, 0), 10: (3, 2), 29: (0, 2), 30: (5, 1), 75: (2, 0)}  # day offset: (valid, invalid)
    rows = []
    for off, (good, bad) in plan.items():
        day = base + dt.timedelta(days=off)
        rows += [cell(year=2000 + i, date=day) for i in range(good)]
        # Invalid cells: too few deals, and one pair of duplicates.
        rows += [cell(year=1900 + i, n=1, date=day) for i in range(bad)]
    rows.append(cell(year=1800, date=base + dt.timedelta(days=30)))
    rows.append(cell(year=1800, date=base + dt.timedelta(days=30)))
    validated = quality.validate(frame(spark, rows))
    got = {r.ingestion_date: r for r in quality.quality_trend(validated).collect()}

    flags = validated.collect()
    expected = {}
    for day in sorted({r.ingestion_date for r in flags}):
        cells = [r for r in flags if r.ingestion_date == day]
        valid = sum(1 for r in cells if r.is_valid)
        score = round(valid / len(cells) * 100, 2)
        expected[day] = (len(cells), valid, score, {rule: sum(1 for r in cells if getattr(r, rule) is False) / len(cells)
                                                    for rule in preset.RULES})
    assert set(got) == set(expected)
    for day, (total, valid, score, rates) in expected.items():
        r = got[day]
        assert (r.total_records, r.valid_records) == (total, valid)
        assert r.quality_score == score
        for rule, rate in rates.items():
            assert abs(getattr(r, f"{rule}_failure_rate") - rate) < 1e-12
        window = [expected[d][2] for d in expected if 0 <= (day - d).days < 30]
        assert r.dates_in_window == len(window)
        assert abs(r.trailing_30d_score - sum(window) / len(window)) < 1e-9
    assert got[base + dt.timedelta(days=29)].quality_score == 0.0
    assert got[base + dt.timedelta(days=30)].dates_in_window == 3
    assert got[base + dt.timedelta(days=30)].is_unique_valid_failure_rate == 2 / 8


def test_industry_coverage_counts_dates_kinds_and_valid_share(spark):
    rows = [
        cell(sv="saas", year=2020, date=D1),
        cell(sv="saas", year=2021, n=1, date=D1),
        cell(sv="saas", bracket="$10M-$50M", year=None, date=D2),
        cell(sv="saas", bracket="$10M-$50M", year=None, date=D2),
        cell(sv="fintech", year=2020, date=D2),
        cell(sv=None, year=2020, date=D1),
    ]
    got = {r.sub_vertical: r for r in quality.industry_coverage(quality.validate(frame(spark, rows))).collect()}
    saas = got["saas"]
    assert (saas.first_date, saas.last_date, saas.dates) == (D1, D2, 2)
    assert saas.source_files == ["ma_multiples", "ma_multiples_by_year"]
    # One of four passes: one has too few deals and the bracket pair are duplicates.
    assert (saas.total_cells, saas.valid_cells, saas.valid_share) == (4, 1, 0.25)
    assert (got["fintech"].dates, got["fintech"].valid_share) == (1, 1.0)
    assert (got[None].total_cells, got[None].valid_cells) == (1, 0)
