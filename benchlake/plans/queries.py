"""Named queries over a dataset folder: each takes (spark, root) and returns a DataFrame.

``root`` holds the input tables as ``<name>.parquet``. Parameters default to
values that make sense for any folder: dates default to points inside the
landed history, the load date to the last ingestion date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset, session
from ..operators import dimensions, flatten, gold, merge, quality, star, tracing, views
from ..sources import documents, manifest, registry
from ..sources.tables import Tables
from .pipeline import Pipeline

# Default points in time for the point-in-time queries.
AS_OF = dt.date(2025, 6, 30)
DIFF_FROM = dt.date(2024, 12, 31)
DIFF_TO = dt.date(2025, 6, 30)
SINCE_YEAR = 2018


def _executed_at():
    return F.current_timestamp()


def _run_id():
    return F.date_format(F.current_timestamp(), "yyyyMMdd_HHmmss")


# Sources and landing ---------------------------------------------------------------


def active_sources(spark: SparkSession, root: str) -> DataFrame:
    return registry.active_sources(Tables(spark, root).source_registry)


def ingest_plan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.ingest_plan(registry.active_sources(t.source_registry), t.landed_files, t.run_events)


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return manifest.file_manifest(registry.active_sources(t.source_registry), t.landed_files)


def parse_profile(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return documents.parse_profile(Tables(spark, root).landed_files)


def document_metadata(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return documents.document_metadata(Tables(spark, root).landed_files)


def ingestion_summary(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return manifest.ingestion_summary(Tables(spark, root).landed_files)


def landing_delays(spark: SparkSession, root: str) -> DataFrame:
    return manifest.landing_delays(Tables(spark, root).landed_files)


def repeated_landings(spark: SparkSession, root: str) -> DataFrame:
    return manifest.repeated_landings(Tables(spark, root).landed_files)


def document_structure(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types of every source's documents, to see when their structure changes."""
    session.configure(spark)
    return documents.document_structure(Tables(spark, root).landed_files)


# Flattening and staging --------------------------------------------------------------


def flatten_bracket_cells(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return flatten.flatten_brackets(Tables(spark, root).landed_files)


def flatten_year_cells(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return flatten.flatten_years(Tables(spark, root).landed_files)


def staged_cells(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return flatten.staged_cells(Tables(spark, root).landed_files)


def bracket_dimension(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return dimensions.bracket_dimension(Tables(spark, root).bracket_spec, as_of)


def bracket_domain_check(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return dimensions.bracket_domain_check(p.staged, p.tables.bracket_spec)


def industry_dimension(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    p = Pipeline(spark, root)
    return dimensions.industry_dimension(p.staged, p.tables.industry_rules, as_of)


# Quality -----------------------------------------------------------------------------


def validated_cells(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).validated


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(Pipeline(spark, root).validated, _run_id(), _executed_at())


def rule_violations(spark: SparkSession, root: str, rule: str = "is_null_valid") -> DataFrame:
    return quality.rule_violations(Pipeline(spark, root).validated, rule)


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and rule failure rates per ingestion date, with a trailing 30-day mean score."""
    return quality.quality_trend(Pipeline(spark, root).validated)


def industry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per industry: dates and document kinds it appears in, and the share of its cells that pass."""
    return quality.industry_coverage(Pipeline(spark, root).validated)


def rule_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.rule_violation_counts(Pipeline(spark, root).validated)


def valid_cells(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).valid


# Canonical table and history ------------------------------------------------------------


def canonical_state(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).canonical


def merge_metrics(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return merge.merge_metrics(p.valid, p.staged)


def canonical_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of the canonical cells: one row per key and stretch of unchanged statistics."""
    return merge.canonical_history(Pipeline(spark, root).valid)


def snapshot_as_of(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return Pipeline(spark, root).snapshot(as_of)


def snapshot_diff(spark: SparkSession, root: str, from_date=DIFF_FROM, to_date=DIFF_TO) -> DataFrame:
    p = Pipeline(spark, root)
    return merge.snapshot_diff(*p.snapshots(from_date, to_date))


def source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Yearly benchmarks of further active sources against the canonical table on the same date."""
    p = Pipeline(spark, root)
    files = p.landed.join(registry.further_sources(p.tables.source_registry), "source_name", "left_semi")
    cells = flatten.flatten_years(files, source=None, keep=("source_name", *flatten.BASE))
    return merge.reconcile(flatten.exclude_catch_all(cells), p.valid)


def rejected_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Benchmarks that the uniqueness rule rejects, and the older value that stays in use."""
    p = Pipeline(spark, root)
    return merge.rejected_duplicates(p.staged, p.valid)


def suspicious_benchmarks(spark: SparkSession, root: str, factor: float = 2.0) -> DataFrame:
    """Accepted benchmarks that lie far from what their key showed on other dates."""
    return tracing.suspicious_benchmarks(Pipeline(spark, root).traced_valid, factor)


def reissue_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Benchmarks rejected as repeated that the last issue of their day can give back; stored ready to merge."""
    p = Pipeline(spark, root)
    stored = session.materialize(tracing.recovered_reissues(p.traced, p.landed, p.traced_valid), "recovered")
    return stored.select(
        "ingestion_date", *preset.BUSINESS_KEY, "p25", "median_multiple", "p75", "deal_count", "path", "copies", "would_update")


# Benchmarks ----------------------------------------------------------------------------


def industry_valuation(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).valuation


def yearly_multiples(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).yearly


def valuation_trend(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).trend


def valuation_trend_same_metric(spark: SparkSession, root: str) -> DataFrame:
    return gold.valuation_trend(Pipeline(spark, root).yearly, same_metric=True)


def industry_ranking(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).ranking


def ranking_as_of(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return gold.industry_ranking(Pipeline(spark, root).snapshot(as_of))


def bracket_premium(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).premium


def deal_activity(spark: SparkSession, root: str) -> DataFrame:
    """Deals per industry and year with their median value and the change on the year before."""
    session.configure(spark)
    return gold.deal_activity(flatten.yearly_deals(Tables(spark, root).landed_files))


def group_valuation_history(spark: SparkSession, root: str) -> DataFrame:
    """Each industry group's multiples per month, industries counted in their group of the time."""
    p = Pipeline(spark, root)
    return gold.group_valuation_history(p.valid, p.industries)


# Star schema ---------------------------------------------------------------------------


def bracket_dim_type1(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).brackets


def year_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).years


def industry_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).industries


def reclassified_industries(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.reclassifications(Pipeline(spark, root).industries)


def fact_staging(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).feed


def fact_valuation(spark: SparkSession, root: str, load_date=None) -> DataFrame:
    return Pipeline(spark, root).fact(load_date)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every key, reference, not-null and length violation of the star tables.

    The fact table and the industry dimension feed most of the checks, so each is
    stored once and every check reads the stored copy.
    """
    p = Pipeline(spark, root)
    fact = session.materialize(p.fact(), "fact")
    industries = session.materialize(p.industries, "dim_industry")
    return star.constraint_violations(industries, p.brackets, p.years, p.metrics, fact)


# Views and business questions ------------------------------------------------------------


def industry_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.industry_summary(Pipeline(spark, root).star)


def industry_summary_distinct(spark: SparkSession, root: str) -> DataFrame:
    return views.industry_summary(Pipeline(spark, root).star, distinct_cells=True)


def size_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.size_summary(Pipeline(spark, root).star)


def trend_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.trend_summary(Pipeline(spark, root).star)


def reliability_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.reliability_summary(Pipeline(spark, root).star)


def highest_multiples(spark: SparkSession, root: str) -> DataFrame:
    return views.highest_multiples(industry_summary(spark, root))


def lowest_multiples(spark: SparkSession, root: str) -> DataFrame:
    return views.lowest_multiples(industry_summary(spark, root))


def widest_spread(spark: SparkSession, root: str) -> DataFrame:
    return views.widest_spread(industry_summary(spark, root))


def benchmark_by_metric(spark: SparkSession, root: str, metric_code: str = preset.EBITDA) -> DataFrame:
    out = views.benchmark_by_metric(Pipeline(spark, root).star, metric_code)
    return out.select(F.lit(metric_code).alias("metric_code"), *out.columns)


def multiple_by_size(spark: SparkSession, root: str) -> DataFrame:
    return views.multiple_by_size(size_summary(spark, root))


def strongest_size_premium(spark: SparkSession, root: str) -> DataFrame:
    return views.strongest_size_premium(size_summary(spark, root))


def trend_since(spark: SparkSession, root: str, since_year: int = SINCE_YEAR) -> DataFrame:
    return views.trend_since(trend_summary(spark, root), since_year)


def largest_increase(spark: SparkSession, root: str) -> DataFrame:
    return views.largest_increase(trend_summary(spark, root))


def largest_decline(spark: SparkSession, root: str) -> DataFrame:
    return views.largest_decline(trend_summary(spark, root))


def best_supported(spark: SparkSession, root: str) -> DataFrame:
    return views.best_supported(reliability_summary(spark, root))


def thinnest_samples(spark: SparkSession, root: str) -> DataFrame:
    return views.thinnest_samples(reliability_summary(spark, root))


# Run history ---------------------------------------------------------------------------
