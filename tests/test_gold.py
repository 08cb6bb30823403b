"""Benchmark tables."""

from benchlake.operators import gold

from .cells import cell, frame


def _yearly(spark, rows):
    return gold.yearly_multiples(frame(spark, rows))


def test_trend_gaps_and_metric_switch(spark):
    rows = [cell(med=10.0, year=2018), cell(med=12.0, year=2019), cell(med=9.0, year=2021),
            cell(metric="ev_revenue", med=3.0, year=2022)]
    got = {r.year: r.yoy_change for r in gold.valuation_trend(_yearly(spark, rows)).collect()}
    assert got == {2018: None, 2019: 20.0, 2021: None, 2022: -66.67}
    same = {r.year: r.yoy_change for r in gold.valuation_trend(_yearly(spark, rows), same_metric=True).collect()}
    assert same[2022] is None and same[2019] == 20.0


def test_ranking_ties_gaps_and_lone_rows(spark):
    rows = [cell(sv=s, med=m, year=2020) for s, m in zip("abcd", [12.0, 12.0, 9.0, 6.0])]
    rows += [cell(sv="e", med=5.0, year=2021), cell(sv="f", med=None, year=2021), cell(sv="g", metric="ev_revenue", year=2021)]
    got = {(r.year, r.industry): (r.rank, r.percentile) for r in gold.industry_ranking(frame(spark, rows)).collect()}
    assert got == {
        (2020, "a"): (1, 100.0), (2020, "b"): (1, 100.0), (2020, "c"): (3, 33.33), (2020, "d"): (4, 0.0),
        (2021, "e"): (1, 100.0),
    }


def test_premium_against_unweighted_mean(spark):
    rows = [cell(bracket=b, med=m, year=None) for b, m in zip(["b1", "b2", "b3"], [4.0, 6.0, 8.0])]
    rows += [cell(bracket="b4", metric="ev_revenue", med=1.0, year=None)]
    val = gold.industry_valuation(frame(spark, rows))
    got = {r.ev_bracket: r.valuation_premium for r in gold.bracket_premium(val).collect()}
    assert got == {"b1": -33.33, "b2": 0.0, "b3": 33.33, "b4": None}


def test_valuation_deal_count_prefers_ebitda_cell(spark):
    rows = [cell(bracket="b1", n=20, year=None), cell(bracket="b1", metric="ev_revenue", n=30, year=None),
            cell(bracket="b2", metric="ev_revenue", n=30, year=None), cell(bracket="b3", metric="ev_ebit", year=None)]
    got = {r.ev_bracket: (r.deal_count, r.median_ev_ebitda) for r in gold.industry_valuation(frame(spark, rows)).collect()}
    assert got == {"b1": (20, 2.0), "b2": (30, None)}
