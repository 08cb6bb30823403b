"""Reporting views over the star schema and the business questions they answer.

Measures are decimal(10,4); sums are exact and averages divide as doubles. Each
question numbers its rows with ``position`` in a total order, computed with a
distributed sort rather than a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions.sequence import number_rows, number_within
from .star import current_industries


class Star:
    """The published star: dimensions and fact table."""

    def __init__(self, fact: DataFrame, industries: DataFrame, brackets: DataFrame, years: DataFrame,
                 metrics: DataFrame):
        self.fact = fact
        self.industries = industries
        self.brackets = brackets
        self.years = years
        self.metrics = metrics

    def with_industry(self, facts: DataFrame) -> DataFrame:
        cur = current_industries(self.industries).select(F.col("sub_vertical").alias("_sv"), "industry_group")
        return facts.join(cur, F.col("sub_vertical") == F.col("_sv")).drop("_sv")


def _mean(col: str) -> Column:
    """Exact decimal sum divided as a double."""
    return F.sum(col).cast("double") / F.count(col)


def benchmark_by_metric(star: Star, metric: str = preset.EBITDA, distinct_cells: bool = False) -> DataFrame:
    """Per industry, over facts of ``metric``: mean, min, max and spread of medians and summed deals."""
    facts = star.fact.where((F.col("metric_code") == metric) & F.col("median_value").isNotNull())
    if distinct_cells:
        facts = facts.where(F.col("source_gold_table").isin(preset.GOLD_VALUATION, preset.GOLD_TREND))
    rows = star.with_industry(facts)
    return rows.groupBy("sub_vertical", "industry_group").agg(
        _mean("median_value").alias("avg_median"),
        F.min("median_value").cast("double").alias("min_median"),
        F.max("median_value").cast("double").alias("max_median"),
        (F.max("median_value") - F.min("median_value")).cast("double").alias("spread"),
        F.sum("deal_count").cast("bigint").alias("total_deal_count"),
    )


def industry_summary(star: Star, distinct_cells: bool = False) -> DataFrame:
    """The EV/EBITDA summary per industry; copies across source tables count unless ``distinct_cells``."""
    out = benchmark_by_metric(star, preset.EBITDA, distinct_cells)
    return out.select(
        "sub_vertical",
        "industry_group",
        F.col("avg_median").alias("avg_median_ev_ebitda"),
        F.col("min_median").alias("min_median_ev_ebitda"),
        F.col("max_median").alias("max_median_ev_ebitda"),
        F.col("spread").alias("valuation_spread"),
        "total_deal_count",
    )


def size_summary(star: Star) -> DataFrame:
    """Mean EBITDA median per industry and bracket, the industry's cross-bracket mean and the premium."""
    facts = star.fact.where((F.col("metric_code") == preset.EBITDA) & F.col("median_value").isNotNull())
    brk = F.broadcast(star.brackets.select(
        F.col("ev_bracket_key").alias("_bk"), F.col("ev_bracket").alias("_bracket"), "bracket_order"
    ))
    rows = star.with_industry(facts.join(brk, F.col("ev_bracket_key") == F.col("_bk")))
    per = rows.groupBy("sub_vertical", "industry_group", F.col("_bracket").alias("ev_bracket"), "bracket_order").agg(
        _mean("median_value").alias("avg_median_ev_ebitda")
    )
    mean = F.avg("avg_median_ev_ebitda").over(Window.partitionBy("sub_vertical"))
    out = per.withColumn("industry_cross_bracket_avg", mean)
    premium = F.when(
        F.col("industry_cross_bracket_avg") != 0,
        (F.col("avg_median_ev_ebitda") - F.col("industry_cross_bracket_avg"))
        / F.col("industry_cross_bracket_avg") * 100,
    )
    return out.select(
        "sub_vertical", "industry_group", "ev_bracket", F.col("bracket_order").cast("int"),
        "avg_median_ev_ebitda", "industry_cross_bracket_avg", premium.alias("valuation_premium_pct"),
    )


def trend_summary(star: Star) -> DataFrame:
    """Yearly EBITDA facts with the previous row's median and the change between consecutive years."""
    facts = star.fact.where((F.col("metric_code") == preset.EBITDA) & F.col("median_value").isNotNull())
    yrs = F.broadcast(star.years.select(F.col("year_key").alias("_yk"), F.col("year").alias("_year")))
    rows = star.with_industry(facts.join(yrs, F.col("year_key") == F.col("_yk")))
    w = Window.partitionBy("sub_vertical").orderBy("_year", "source_gold_table")
    median = F.col("median_value").cast("double")
    prior = F.lag(median).over(w)
    prior_year = F.lag("_year").over(w)
    change = F.when((prior_year == F.col("_year") - 1) & (prior != 0), (median - prior) / prior * 100)
    return rows.select(
        "sub_vertical",
        "industry_group",
        F.col("_year").cast("int").alias("year"),
        median.alias("median_ev_ebitda"),
        prior.alias("prior_year_median"),
        change.alias("yoy_change_pct"),
    )


def reliability_summary(star: Star) -> DataFrame:
    """Every fact with a deal count, with its labels, percentiles and source table."""
    facts = star.fact.where(F.col("deal_count").isNotNull())
    brk = F.broadcast(star.brackets.select(F.col("ev_bracket_key").alias("_bk"), F.col("ev_bracket").alias("_b")))
    yrs = F.broadcast(star.years.select(F.col("year_key").alias("_yk"), F.col("year").alias("_y")))
    met = F.broadcast(star.metrics.select(F.col("metric_key").alias("_mk"), "metric_name"))
    rows = star.with_industry(
        facts.join(met, F.col("metric_key") == F.col("_mk"))
        .join(brk, F.col("ev_bracket_key") == F.col("_bk"), "left")
        .join(yrs, F.col("year_key") == F.col("_yk"), "left")
    )
    return rows.select(
        "sub_vertical",
        "industry_group",
        F.col("_b").alias("ev_bracket"),
        F.col("_y").cast("int").alias("year"),
        "metric_name",
        F.col("deal_count").cast("int"),
        "p25",
        "median_value",
        "p75",
        "source_gold_table",
    )


def ranked(view: DataFrame, order: Sequence[Column], limit: int | None = None) -> DataFrame:
    """The view's rows numbered by ``position`` in ``order``, optionally only the first ``limit``."""
    out = number_rows(view, "position", order=order)
    if limit is not None:
        out = out.where(F.col("position") <= limit)
    return out.select("position", *view.columns).orderBy("position")


def highest_multiples(v1: DataFrame, limit: int | None = None) -> DataFrame:
    return ranked(v1, [F.desc("avg_median_ev_ebitda"), F.asc("sub_vertical")], limit)


def lowest_multiples(v1: DataFrame, limit: int | None = None) -> DataFrame:
    return ranked(v1, [F.asc("avg_median_ev_ebitda"), F.asc("sub_vertical")], limit)


def widest_spread(v1: DataFrame, limit: int | None = None) -> DataFrame:
    return ranked(v1, [F.desc("valuation_spread"), F.asc("sub_vertical")], limit)


def multiple_by_size(v2: DataFrame) -> DataFrame:
    """Unweighted mean over industries per bracket, smallest bracket first."""
    per = v2.groupBy("ev_bracket", "bracket_order").agg(F.avg("avg_median_ev_ebitda").alias("overall_avg"))
    return ranked(per, [F.asc("bracket_order"), F.asc("ev_bracket")])


def strongest_size_premium(v2: DataFrame, limit: int | None = None) -> DataFrame:
    return ranked(v2, [F.desc_nulls_last("valuation_premium_pct"), F.asc("sub_vertical"), F.asc("bracket_order")], limit)


def _trend_ties() -> list[Column]:
    return [F.asc("sub_vertical"), F.asc("year"), F.asc_nulls_first("prior_year_median")]


def trend_since(v3: DataFrame, since_year: int = 2018) -> DataFrame:
    """Trend rows from ``since_year`` on; the change was computed over all years first."""
    rows = v3.where(F.col("year") >= since_year)
    return ranked(rows, [*_trend_ties(), F.asc_nulls_first("yoy_change_pct")])


def largest_increase(v3: DataFrame, limit: int | None = None) -> DataFrame:
    return ranked(v3, [F.desc_nulls_last("yoy_change_pct"), *_trend_ties()], limit)


def largest_decline(v3: DataFrame, limit: int | None = None, drop_nulls: bool = False) -> DataFrame:
    rows = v3.where(F.col("yoy_change_pct").isNotNull()) if drop_nulls else v3
    return ranked(rows, [F.asc_nulls_first("yoy_change_pct"), *_trend_ties()], limit)


def _reliability_ties() -> list[Column]:
    return [F.asc_nulls_first(c) for c in ("sub_vertical", "ev_bracket", "year", "metric_name", "source_gold_table")]


def best_supported(v4: DataFrame, limit: int | None = None) -> DataFrame:
    return ranked(v4, [F.desc("deal_count"), *_reliability_ties()], limit)


def thinnest_samples(v4: DataFrame, limit: int | None = None) -> DataFrame:
    return ranked(v4, [F.asc("deal_count"), *_reliability_ties()], limit)


def all_answers(star: Star, since_year: int = 2018) -> DataFrame:
    """The rows of all ten questions with their positions, in one result.

    The questions differ in what they sort by, but all of that fits one order:
    a number (NULLs first or last), then labels and years, then the value. So
    one distributed sort numbers every answer.
    """
    v1, v2, v3, v4 = industry_summary(star), size_summary(star), trend_summary(star), reliability_summary(star)
    sizes = v2.groupBy("ev_bracket", "bracket_order").agg(F.avg("avg_median_ev_ebitda").alias("overall_avg"))
    mean, change, deals = F.col("avg_median_ev_ebitda"), F.col("yoy_change_pct"), F.col("deal_count")
    nothing = F.lit(None).cast("double")
    questions = [  # name, rows, value, what they are sorted by first, whether its NULLs come last
        ("highest_multiples", v1, mean, -mean, False),
        ("lowest_multiples", v1, mean, mean, False),
        ("widest_spread", v1, F.col("valuation_spread"), -F.col("valuation_spread"), False),
        ("multiple_by_size", sizes, F.col("overall_avg"), F.col("bracket_order"), False),
        ("strongest_size_premium", v2, F.col("valuation_premium_pct"), -F.col("valuation_premium_pct"), True),
        ("trend_since", v3.where(F.col("year") >= since_year), change, nothing, False),
        ("largest_increase", v3, change, -change, True),
        ("largest_decline", v3, change, change, False),
        ("best_supported", v4, deals, -deals, False),
        ("thinnest_samples", v4, deals, deals, False),
    ]
    types = {"sub_vertical": "string", "bracket_order": "int", "ev_bracket": "string", "year": "int", "prior_year_median": "double",
             "metric_name": "string", "source_gold_table": "string"}
    parts = None
    for name, rows, value, first, nulls_last in questions:
        labels = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        part = rows.select(
            F.lit(name).alias("question"), (first.isNull() & F.lit(nulls_last)).alias("_last"),
            first.cast("double").alias("_first"), *labels, value.cast("double").alias("value"))
        parts = part if parts is None else parts.unionByName(part)
    numbered = number_within(parts, "position", ["question"], ["_last", "_first", *types, "value"])
    return numbered.select(
        "question", "position", "sub_vertical", "ev_bracket", "year",
        F.coalesce("metric_name", F.lit(preset.METRICS[0][0])).alias("metric_name"), "value")
