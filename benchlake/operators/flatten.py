"""Flattening snapshot documents into long cells, and staging them.

A by-bracket document nests ``data.<industry>.<bracket>.<metric>.{n,p25,p50,p75}``;
a by-year document nests ``data.<industry>.<year>.{ev_ebitda, ev_revenue, ...}``.
Keys carry data, so each level is exploded as a map; the work stays on the
executors and grows with the number of documents, not with a driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset
from ..functions import json_values as jv
from ..functions.keys import key_id
from ..sources.documents import parse_documents

CELL_COLUMNS = (
    "path",
    "ingestion_date",
    "sub_vertical",
    "ev_bracket",
    "metric_type",
    "p25",
    "median_multiple",
    "p75",
    "deal_count",
    "source_year",
)

STAGED_COLUMNS = (
    "valuation_id",
    "sub_vertical",
    "ev_bracket",
    "metric_type",
    "p25",
    "median_multiple",
    "p75",
    "deal_count",
    "source_year",
    "source_file",
    "ingestion_date",
)


def _statistics(stats: Column) -> list[Column]:
    """The four statistics of a cell; a value of the wrong JSON kind is NULL."""
    return [
        jv.number(stats["p25"]).alias("p25"),
        jv.number(stats["p50"]).alias("median_multiple"),
        jv.number(stats["p75"]).alias("p75"),
        jv.integer(stats["n"]).alias("deal_count"),
    ]


BASE = ("path", "ingestion_date")


def _parsed(docs: DataFrame, source: str | None, keep: Sequence[str] = BASE) -> DataFrame:
    if "data" not in docs.columns:
        docs = parse_documents(docs)
    return (docs if source is None else docs.where(F.col("source_name") == source)).select(*keep, "data")


def _members(df: DataFrame, keep: list[str], obj: Column, key: str, value: str) -> DataFrame:
    """One row per member of ``obj``; rows whose ``obj`` is NULL or empty give none.

    The outer explode adds no inferred filter, so ``obj`` is computed once per row.
    """
    return df.select(*keep, F.explode_outer(obj).alias(key, value)).where(F.col(key).isNotNull())


def _as_stats(members: Column) -> Column:
    """Each member read as a statistics object; NULL where a member is not an object."""
    return F.transform_values(members, lambda _, v: jv.as_struct(v, jv.STATS))


def flatten_brackets(docs: DataFrame, source: str = preset.SOURCE_BRACKETS) -> DataFrame:
    """One cell per document, industry, bracket and metric, for every metric key.

    ``docs`` are landed rows (parsed here if needed). A level that is not an
    object gives no cells; a metric value must be a non-null object.
    """
    base = ["path", "ingestion_date"]
    industries = _members(_parsed(docs, source), base, F.col("data"), "sub_vertical", "industry")
    brackets = _members(
        industries, [*base, "sub_vertical"], jv.as_object(F.col("industry")), "ev_bracket", "bracket"
    )
    metrics = _members(
        brackets, [*base, "sub_vertical", "ev_bracket"], _as_stats(jv.as_object(F.col("bracket"))),
        "metric_type", "stats",
    ).where(F.col("stats").isNotNull())
    return metrics.select(
        "path",
        "ingestion_date",
        "sub_vertical",
        "ev_bracket",
        "metric_type",
        *_statistics(F.col("stats")),
        F.lit(None).cast("int").alias("source_year"),
    )


def year_value(key: Column) -> Column:
    """A year key as an integer when it is one to four ASCII digits, else NULL."""
    return F.when(key.rlike(r"^[0-9]{1,4}\z"), key.cast("int"))


def flatten_years(
    docs: DataFrame,
    metrics: tuple[str, ...] = preset.KNOWN_METRICS,
    source: str | None = preset.SOURCE_YEARS,
    keep: Sequence[str] = BASE,
) -> DataFrame:
    """One cell per document, industry, year and known metric present as an object.

    With ``source`` None all documents count. ``keep`` names the columns of the
    landed rows that the cells carry.
    """
    base = list(keep)
    industries = _members(_parsed(docs, source, keep), base, F.col("data"), "sub_vertical", "industry")
    fields = ", ".join(f"`{m}`: variant" for m in metrics)
    per_year = F.transform_values(
        jv.as_object(F.col("industry")), lambda _, v: jv.as_struct(v, f"struct<{fields}>")
    )
    years = _members(industries, [*base, "sub_vertical"], per_year, "year_key", "metrics").where(
        F.col("metrics").isNotNull()
    )
    entries = F.array(
        *[F.struct(F.lit(m).alias("metric_type"), jv.as_struct(F.col("metrics")[m], jv.STATS).alias("stats"))
          for m in metrics]
    )
    cells = years.select(*base, "sub_vertical", "year_key", F.inline_outer(entries)).where(
        F.col("stats").isNotNull()
    )
    return cells.select(
        *base,
        "sub_vertical",
        F.lit(None).cast("string").alias("ev_bracket"),
        "metric_type",
        *_statistics(F.col("stats")),
        year_value(F.col("year_key")).alias("source_year"),
    )


def yearly_deals(docs: DataFrame) -> DataFrame:
    """One row per document, industry and year object of four digits, with its deal count and median deal value."""
    base = ["path", "ingestion_date", "modification_time"]
    industries = _members(_parsed(docs, preset.SOURCE_YEARS, base), base, F.col("data"), "sub_vertical", "industry")
    fields = F.transform_values(
        jv.as_object(F.col("industry")), lambda _, v: jv.as_struct(v, "struct<n_deals: variant, median_deal_value_m: variant>"))
    years = _members(exclude_catch_all(industries), [*base, "sub_vertical"], fields, "year_key", "deals")
    return years.where(F.col("deals").isNotNull() & F.col("year_key").rlike(r"^[0-9]{4}\z")).select(
        *base, "sub_vertical", F.col("year_key").cast("int").alias("year"),
        jv.integer(F.col("deals.n_deals")).alias("n_deals"), jv.number(F.col("deals.median_deal_value_m")).alias("median_deal_value_m"))


def is_catch_all(col: Column) -> Column:
    """True for the catch-all industries: exactly 'other' or starting with 'other-'."""
    return (col == preset.CATCH_ALL_EXACT) | col.startswith(preset.CATCH_ALL_PREFIX)


def exclude_catch_all(df: DataFrame, col: str = "sub_vertical") -> DataFrame:
    """Drop catch-all industries; the test is exact and case-sensitive, NULLs stay."""
    c = F.col(col)
    return df.where(c.isNull() | ~is_catch_all(c))


def business_key_id() -> Column:
    return key_id(*preset.BUSINESS_KEY)


def stage_cells(bracket_cells: DataFrame, year_cells: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bag union of both cell kinds with source tag and business-key id, catch-alls removed; ``keep`` names further columns."""
    tagged = bracket_cells.withColumn("source_file", F.lit(preset.SOURCE_BRACKETS)).unionByName(
        year_cells.withColumn("source_file", F.lit(preset.SOURCE_YEARS))
    )
    staged = exclude_catch_all(tagged).withColumn("valuation_id", business_key_id())
    return staged.select(
        F.col("valuation_id").cast("bigint"),
        F.col("sub_vertical").cast("string"),
        F.col("ev_bracket").cast("string"),
        F.col("metric_type").cast("string"),
        F.col("p25").cast("double"),
        F.col("median_multiple").cast("double"),
        F.col("p75").cast("double"),
        F.col("deal_count").cast("int"),
        F.col("source_year").cast("int"),
        F.col("source_file").cast("string"),
        F.col("ingestion_date").cast("date"),
        *keep,
    )


def staged_cells(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """All staged cells of the landed documents; with ``keep`` ("path",) they name the file they are from."""
    docs = parse_documents(landed.where(F.col("source_name").isin(preset.SOURCE_BRACKETS, preset.SOURCE_YEARS)))
    return stage_cells(flatten_brackets(docs), flatten_years(docs), keep)
