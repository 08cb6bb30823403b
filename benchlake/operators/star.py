"""The star schema: fact feed, fact table and constraint checks.

Dimensions are small next to the facts; the fixed ones (metrics, brackets,
years) are broadcast, and the industry dimension, which grows with the data, is
joined as adaptive execution decides from its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions.keys import key_id
from . import dimensions

MEASURE = "decimal(10,4)"
FACT_FEED = (
    "sub_vertical", "ev_bracket", "year", "metric_code", "p25", "median_value", "p75", "deal_count",
    "source_gold_table",
)


def _branch(metric: str, median: str, p25: str | None = None, p75: str | None = None) -> Column:
    nothing = F.lit(None).cast("double")
    return F.struct(
        F.lit(metric).alias("metric_code"),
        (F.col(p25) if p25 else nothing).alias("p25"),
        F.col(median).alias("median_value"),
        (F.col(p75) if p75 else nothing).alias("p75"),
    )


def _unpivot(df: DataFrame, table: str, sv: str, bracket: str | None, year: str | None, branches) -> DataFrame:
    rows = df.select(
        F.col(sv).alias("sub_vertical"),
        (F.col(bracket) if bracket else F.lit(None).cast("string")).alias("ev_bracket"),
        (F.col(year) if year else F.lit(None).cast("int")).alias("year"),
        F.col("deal_count"),
        F.inline(F.array(*branches)),
    )
    return rows.where(F.col("median_value").isNotNull()).withColumn("source_gold_table", F.lit(table))


def fact_feed(valuation: DataFrame, trend: DataFrame, ranking: DataFrame, premium: DataFrame) -> DataFrame:
    """Seven branches of published medians, one scan per benchmark table.

    Only the bracket table's EBITDA branch carries quartiles; a revenue fact
    carries its row's deal count. Measures become decimal(10,4), rounded half up;
    a value beyond that precision becomes NULL rather than failing the load.
    """
    E, R = preset.EBITDA, preset.REVENUE
    parts = [
        _unpivot(valuation, preset.GOLD_VALUATION, "sub_vertical", "ev_bracket", None, [
            _branch(E, "median_ev_ebitda", "p25_ev_ebitda", "p75_ev_ebitda"),
            _branch(R, "median_ev_revenue"),
        ]),
        _unpivot(trend, preset.GOLD_TREND, "sub_vertical", None, "year", [
            _branch(E, "median_ev_ebitda"), _branch(R, "median_ev_revenue"),
        ]),
        _unpivot(ranking, preset.GOLD_RANKING, "industry", None, "year", [_branch(E, "median_ev_ebitda")]),
        _unpivot(premium, preset.GOLD_PREMIUM, "sub_vertical", "ev_bracket", None, [
            _branch(E, "median_ev_ebitda"), _branch(R, "median_ev_revenue"),
        ]),
    ]
    feed = parts[0]
    for p in parts[1:]:
        feed = feed.unionByName(p)
    return feed.select(
        F.col("sub_vertical").cast("string"),
        F.col("ev_bracket").cast("string"),
        F.col("year").cast("int"),
        "metric_code",
        *[F.col(c).try_cast(MEASURE).alias(c) for c in ("p25", "median_value", "p75")],
        F.col("deal_count").cast("int"),
        "source_gold_table",
    )


def current_industries(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current")).select("industry_key", "sub_vertical", "industry_group")


def load_fact(
    feed: DataFrame,
    industries: DataFrame,
    metrics: DataFrame,
    brackets: DataFrame,
    years: DataFrame,
    load_date,
) -> DataFrame:
    """Facts with surrogate keys: unknown industries and metrics are dropped, unknown
    brackets and years get NULL keys. ``valuation_key`` hashes the natural key and source.
    """
    ind = current_industries(industries).select(F.col("sub_vertical").alias("_sv"), "industry_key")
    met = F.broadcast(metrics.select(F.col("metric_code").alias("_mc"), "metric_key"))
    brk = F.broadcast(brackets.select(F.col("ev_bracket").alias("_eb"), "ev_bracket_key"))
    yrs = F.broadcast(years.select(F.col("year").alias("_yr"), "year_key"))
    facts = (
        feed.join(ind, F.col("sub_vertical") == F.col("_sv"))
        .join(met, F.col("metric_code") == F.col("_mc"))
        .join(brk, F.col("ev_bracket") == F.col("_eb"), "left")
        .join(yrs, F.col("year") == F.col("_yr"), "left")
    )
    vkey = key_id("sub_vertical", "ev_bracket", "year", "metric_code", "source_gold_table")
    return facts.select(
        vkey.alias("valuation_key"),
        F.col("industry_key").cast("int"),
        F.col("ev_bracket_key").cast("int"),
        F.col("year_key").cast("int"),
        F.col("metric_key").cast("int"),
        *FACT_FEED,
        F.lit(load_date).cast("date").alias("load_date"),
    )


def _dupes(df: DataFrame, table: str, rule: str, key: str, ref: Column) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col(key).alias("_dk"))
    hit = df.join(counts, df[key].eqNullSafe(counts["_dk"]))
    return hit.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), ref.cast("string").alias("row_ref"))


def _rows(df: DataFrame, table: str, rule: str, cond: Column, ref: Column) -> DataFrame:
    return df.where(cond).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), ref.cast("string").alias("row_ref")
    )


def _orphans(fact: DataFrame, dim: DataFrame, key: str, ref: Column, allow_null: bool) -> DataFrame:
    known = dim.select(F.col(key).alias("_known")).distinct()
    cand = fact.where(F.col(key).isNotNull()) if allow_null else fact
    miss = cand.join(known, cand[key] == known["_known"], "left_anti")
    if not allow_null:
        miss = miss.where(F.col(key).isNotNull())
    return miss.select(
        F.lit("fact_valuation").alias("table_name"), F.lit("foreign_key").alias("rule"), ref.cast("string").alias("row_ref")
    )


def constraint_violations(
    industries: DataFrame, brackets: DataFrame, years: DataFrame, metrics: DataFrame, fact: DataFrame
) -> DataFrame:
    """Every row that breaks a key, uniqueness, current-row, reference, not-null or length rule."""
    ind_ref = F.concat_ws("|", "sub_vertical", F.col("effective_from").cast("string"))
    fact_ref = F.concat_ws(
        "|", "sub_vertical", F.coalesce("ev_bracket", F.lit("")), F.coalesce(F.col("year").cast("string"), F.lit("")),
        "metric_code", "source_gold_table",
    )
    lim = preset.LENGTH_LIMITS
    checks = [
        _dupes(industries, "dim_industry", "primary_key", "industry_key", ind_ref),
        _dupes(industries.where("is_current"), "dim_industry", "one_current", "sub_vertical", ind_ref),
        _dupes(brackets, "dim_ev_bracket", "primary_key", "ev_bracket_key", F.col("ev_bracket")),
        _dupes(brackets, "dim_ev_bracket", "unique", "ev_bracket", F.col("ev_bracket")),
        _dupes(years, "dim_year", "primary_key", "year_key", F.col("year")),
        _dupes(years, "dim_year", "unique", "year", F.col("year")),
        _dupes(metrics, "dim_metric", "primary_key", "metric_key", F.col("metric_code")),
        _dupes(metrics, "dim_metric", "unique", "metric_code", F.col("metric_code")),
        _dupes(fact, "fact_valuation", "primary_key", "valuation_key", fact_ref),
        _orphans(fact, industries, "industry_key", fact_ref, allow_null=False),
        _orphans(fact, brackets, "ev_bracket_key", fact_ref, allow_null=True),
        _orphans(fact, years, "year_key", fact_ref, allow_null=True),
        _orphans(fact, metrics, "metric_key", fact_ref, allow_null=False),
        _rows(fact, "fact_valuation", "not_null",
              F.col("industry_key").isNull() | F.col("metric_key").isNull() | F.col("median_value").isNull(), fact_ref),
    ]
    for table, df, ref in (
        ("dim_industry", industries, ind_ref),
        ("dim_ev_bracket", brackets, F.col("ev_bracket")),
        ("dim_metric", metrics, F.col("metric_code")),
    ):
        too_long = None
        for col, limit in lim[table].items():
            cond = F.length(col) > limit
            too_long = cond if too_long is None else (too_long | cond)
        checks.append(_rows(df, table, "length", too_long, ref))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def load_report(
    staged: DataFrame, valid: DataFrame, spec: DataFrame, industries: DataFrame,
    brackets: DataFrame | None, years: DataFrame | None, earlier: DataFrame | None,
) -> DataFrame:
    """Per load date and dimension: rows inserted and changed, and the table's rows afterwards.

    ``staged`` and ``valid`` hold the cells of the new load dates, ``industries``
    the history after them, and ``brackets``, ``years`` and ``earlier`` the
    dimensions and the report that earlier loads left.
    """
    dates = staged.select(F.col("ingestion_date").alias("load_date")).distinct()
    # Versions: the first of an industry inserts it, a later one changes it. One industry has few versions.
    first = F.row_number().over(Window.partitionBy("sub_vertical").orderBy("effective_from")) == 1
    versions = industries.select(F.col("effective_from").alias("load_date"), first.alias("is_new"), (~first).alias("is_change"))
    # Brackets: attributes are compared with those of the load before.
    merged = dimensions.bracket_loads(dates, spec)
    by_date = Window.partitionBy("ev_bracket").orderBy("load_date")
    before = F.lag("attributes").over(by_date)
    if brackets is not None:
        old = brackets.select("ev_bracket", F.struct(
            F.col("min_ev").cast("bigint").alias("min_ev"), F.col("max_ev").cast("bigint").alias("max_ev"), "bracket_order").alias("_stored"))
        merged, before = merged.join(F.broadcast(old), "ev_bracket", "left"), F.coalesce(before, "_stored")
    changes = merged.select("load_date", before.isNull().alias("is_new"), (before.isNotNull() & (before != F.col("attributes"))).alias("is_change"))
    new_years = dimensions.year_loads(valid)
    if years is not None:
        new_years = new_years.join(years.select("year"), "year", "left_anti")
    new_years = new_years.select("load_date", F.lit(True).alias("is_new"), F.lit(False).alias("is_change"))
    parts = []
    for table, events, versioned in (("dim_industry", versions, True), ("dim_ev_bracket", changes, False), ("dim_year", new_years, False)):
        per = events.groupBy("load_date").agg(F.count_if("is_new").alias("inserted_rows"), F.count_if("is_change").alias("changed_rows"))
        rows = dates.join(per, "load_date", "left").fillna(0, ["inserted_rows", "changed_rows"])
        added = F.col("inserted_rows") + (F.col("changed_rows") if versioned else F.lit(0))
        parts.append(rows.select("load_date", F.lit(table).alias("table_name"), "inserted_rows", "changed_rows", added.alias("_added")))
    new = parts[0].unionByName(parts[1]).unionByName(parts[2])
    if earlier is not None:
        last = earlier.groupBy("table_name").agg(F.max_by("total_rows", "load_date").alias("_before"))
        new = new.join(F.broadcast(last), "table_name", "left")
    else:
        new = new.withColumn("_before", F.lit(0))
    upto = Window.partitionBy("table_name").orderBy("load_date")
    out = new.select(
        "load_date", "table_name", "inserted_rows", "changed_rows", (F.coalesce("_before", F.lit(0)) + F.sum("_added").over(upto)).cast("bigint").alias("total_rows"))
    return out if earlier is None else earlier.unionByName(out)
