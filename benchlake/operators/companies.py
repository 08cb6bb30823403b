"""Valuing companies by the revenue multiples of their industry and size."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import preset
from .dimensions import spec_in_force


def company_valuation(companies: DataFrame, canonical: DataFrame, spec: DataFrame) -> DataFrame:
    """The enterprise value range that each fitting benchmark implies for a company.

    ``companies`` has company_id, sub_vertical and revenue. A benchmark fits when
    the middle value lies in its own size bracket, as the bracket is defined
    last. Several may fit; a company without any gives one row whose status says
    why: no_revenue (missing, not finite or not positive), no_benchmark, no_fit.
    An industry has one benchmark a bracket, so they travel as one short list.
    """
    brackets = spec_in_force(spec, F.lit(dt.date.max)).select("ev_bracket", "min_ev", "max_ev")
    cells = canonical.where(F.col("metric_type") == preset.REVENUE).join(F.broadcast(brackets), "ev_bracket")
    entry = F.struct("ev_bracket", "p25", "median_multiple", "p75", "min_ev", "max_ev")
    known = cells.groupBy("sub_vertical").agg(F.collect_list(entry).alias("benchmarks"))
    amount = F.col("revenue").cast("double")
    revenue = F.when((amount > 0) & (amount < float("inf")), amount)
    rows = companies.select("company_id", "sub_vertical", revenue.alias("revenue")).join(known, "sub_vertical", "left")
    implied = F.transform("benchmarks", lambda b: F.struct(
        b.ev_bracket.alias("ev_bracket"), (F.col("revenue") * b.p25).alias("low_ev"), (F.col("revenue") * b.median_multiple).alias("mid_ev"),
        (F.col("revenue") * b.p75).alias("high_ev"), b.min_ev.alias("min_ev"), b.max_ev.alias("max_ev")))
    fits = F.filter(implied, lambda b: (b.mid_ev >= b.min_ev) & (b.max_ev.isNull() | (b.mid_ev < b.max_ev)))
    status = (F.when(F.col("revenue").isNull(), "no_revenue").when(F.col("benchmarks").isNull(), "no_benchmark")
              .when(F.size("fits") == 0, "no_fit").otherwise("valued"))
    rows = rows.withColumn("fits", fits).select("company_id", "sub_vertical", "revenue", status.alias("status"), F.inline_outer("fits"))
    return rows.select("company_id", "sub_vertical", "revenue", "ev_bracket", "low_ev", "mid_ev", "high_ev", "status")
