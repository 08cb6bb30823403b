"""The four benchmark tables built from canonical cells.

Long cells are pivoted with one conditional aggregation per key instead of a
self-join per metric; yearly changes and size premiums use windows over one
industry, which holds at most a handful of years or brackets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset

E, R = preset.EBITDA, preset.REVENUE


def _of(metric: str, col: str) -> Column:
    return F.max(F.when(F.col("metric_type") == metric, F.col(col)))


def _has(metric: str) -> Column:
    return F.max(F.col("metric_type") == metric)


def _deal_count() -> Column:
    """EBITDA's deal count when the key has an EBITDA cell, else revenue's."""
    return F.when(_has(E), _of(E, "deal_count")).otherwise(_of(R, "deal_count"))


def industry_valuation(cells: DataFrame) -> DataFrame:
    """Per industry and bracket: both medians, EBITDA's quartiles and the deal count."""
    rows = cells.where(F.col("ev_bracket").isNotNull() & F.col("metric_type").isin(E, R))
    out = rows.groupBy("sub_vertical", "ev_bracket").agg(
        _of(E, "median_multiple").alias("median_ev_ebitda"),
        _of(R, "median_multiple").alias("median_ev_revenue"),
        _of(E, "p25").alias("p25_ev_ebitda"),
        _of(E, "p75").alias("p75_ev_ebitda"),
        _deal_count().cast("int").alias("deal_count"),
    )
    return out


def yearly_multiples(cells: DataFrame) -> DataFrame:
    """Per industry and year: both medians, the deal count and the primary multiple."""
    rows = cells.where(F.col("source_year").isNotNull() & F.col("metric_type").isin(E, R))
    out = rows.groupBy("sub_vertical", F.col("source_year").alias("year")).agg(
        _of(E, "median_multiple").alias("median_ev_ebitda"),
        _of(R, "median_multiple").alias("median_ev_revenue"),
        _deal_count().cast("int").alias("deal_count"),
    )
    return out.select(
        F.col("year").cast("int"),
        "sub_vertical",
        "median_ev_ebitda",
        "median_ev_revenue",
        "deal_count",
        F.coalesce("median_ev_ebitda", "median_ev_revenue").alias("primary_multiple"),
    )


def valuation_trend(yearly: DataFrame, same_metric: bool = False) -> DataFrame:
    """Year-over-year percent change of the primary multiple, rounded half away from zero.

    NULL at an industry's first year, after a gap, or when the previous value is
    NULL or 0. With ``same_metric`` it is also NULL when the primary multiple
    switches between EBITDA and revenue.
    """
    w = Window.partitionBy("sub_vertical").orderBy("year")
    prev = F.lag("primary_multiple").over(w)
    prev_year = F.lag("year").over(w)
    is_ebitda = F.col("median_ev_ebitda").isNotNull()
    prev_ebitda = F.lag(is_ebitda).over(w)
    comparable = (prev_year == F.col("year") - 1) & prev.isNotNull() & (prev != 0)
    if same_metric:
        comparable = comparable & (prev_ebitda == is_ebitda)
    change = F.when(comparable, F.round((F.col("primary_multiple") - prev) / prev * 100, 2))
    return yearly.select(
        "year",
        "sub_vertical",
        "median_ev_ebitda",
        "median_ev_revenue",
        "deal_count",
        change.cast("double").alias("yoy_change"),
    )


def industry_ranking(cells: DataFrame) -> DataFrame:
    """Per year, industries by EBITDA median, highest first: rank with gaps and a percentile.

    rank is 1 plus the number of the year's rows with a greater median. The rank is
    computed over distinct (year, median) values with their counts, so a year with
    very many industries sorts only its distinct medians; the rows then take
    their rank through an equi-join on (year, median).
    """
    rows = cells.where(
        F.col("source_year").isNotNull()
        & (F.col("metric_type") == E)
        & F.col("median_multiple").isNotNull()
    ).select(
        F.col("source_year").alias("year"),
        F.col("sub_vertical").alias("industry"),
        F.col("median_multiple").alias("median_ev_ebitda"),
        "deal_count",
    )
    values = rows.groupBy("year", "median_ev_ebitda").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("year").orderBy(F.desc("median_ev_ebitda")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy("year")
    ranked = values.select(
        F.col("year").alias("_r_year"),
        F.col("median_ev_ebitda").alias("_r_median"),
        (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).alias("rank"),
        F.sum("_n").over(whole).alias("_year_rows"),
    )
    joined = rows.join(
        ranked, (rows["year"] == ranked["_r_year"]) & (rows["median_ev_ebitda"] == ranked["_r_median"])
    )
    pct = F.when(
        F.col("_year_rows") == 1, F.lit(100.0)
    ).otherwise(F.round(100 - 100 * (F.col("rank") - 1) / (F.col("_year_rows") - 1), 2))
    return joined.select(
        F.col("year").cast("int"),
        "industry",
        "median_ev_ebitda",
        F.col("rank").cast("int"),
        pct.cast("double").alias("percentile"),
        F.col("deal_count").cast("int"),
    )


def bracket_premium(valuation: DataFrame) -> DataFrame:
    """Percent difference of each bracket's EBITDA median from its industry's unweighted mean."""
    mean = F.avg("median_ev_ebitda").over(Window.partitionBy("sub_vertical"))
    premium = F.round(F.try_divide(F.col("median_ev_ebitda") - mean, mean) * 100, 2)
    premium = F.when(F.col("median_ev_ebitda").isNotNull() & (mean != 0), premium)
    return valuation.select(
        "ev_bracket",
        "sub_vertical",
        "median_ev_ebitda",
        "median_ev_revenue",
        "deal_count",
        premium.cast("double").alias("valuation_premium"),
    )


def deal_activity(deals: DataFrame) -> DataFrame:
    """Per industry and year, the deals that the newest document with that year reports, and the change on the year before.

    An industry's window holds one row a year.
    """
    newest = F.struct("ingestion_date", "modification_time", "path")
    latest = deals.groupBy("sub_vertical", "year").agg(
        F.max_by(F.struct("n_deals", "median_deal_value_m", "ingestion_date"), newest).alias("d")).select("sub_vertical", "year", "d.*")
    w = Window.partitionBy("sub_vertical").orderBy("year")
    out = latest.withColumn("prior_n_deals", F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("n_deals").over(w)))
    change = F.when(F.col("prior_n_deals") != 0, (F.col("n_deals") - F.col("prior_n_deals")) / F.col("prior_n_deals") * 100)
    return out.withColumn("change_pct", change)


def group_valuation_history(valid: DataFrame, industries: DataFrame) -> DataFrame:
    """Per month, industry group and metric: industries, cells, mean median and deals of the bracket benchmarks.

    Of each business key, a month's latest cell counts, in the group that its
    industry belonged to on that cell's date. ``industries`` is the type-2
    history; an industry has few versions, of which one holds on any date.
    """
    month = F.trunc("ingestion_date", "month").alias("month")
    cells = valid.where(F.col("ev_bracket").isNotNull()).groupBy(month, *preset.BUSINESS_KEY).agg(
        F.max_by(F.struct("median_multiple", "deal_count", "ingestion_date"), "ingestion_date").alias("c"))
    day = F.col("c.ingestion_date")
    versions = industries.select(F.col("sub_vertical").alias("_sv"), "industry_group", "effective_from", "effective_to")
    grouped = cells.join(versions, (F.col("sub_vertical") == F.col("_sv")) & (F.col("effective_from") <= day)
                         & (F.col("effective_to").isNull() | (day < F.col("effective_to"))))
    return grouped.groupBy("month", "industry_group", "metric_type").agg(
        F.count_distinct("sub_vertical").alias("industries"), F.count(F.lit(1)).alias("cells"),
        F.avg("c.median_multiple").alias("avg_median"), F.sum("c.deal_count").alias("total_deal_count"))
