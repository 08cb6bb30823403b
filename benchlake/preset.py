"""Business constants of the valuation benchmark pipeline.

These values define the published benchmark's semantics and must stay as they
are for results to agree with the documented rules.
"""

# Source names of the two snapshot document kinds.
SOURCE_BRACKETS = "ma_multiples"
SOURCE_YEARS = "ma_multiples_by_year"

# The business key of a cell; NULL equals NULL when keys are compared.
BUSINESS_KEY = ("sub_vertical", "ev_bracket", "metric_type", "source_year")

# The two multiples that benchmarks are built from, and their range rule on the median.
EBITDA = "ev_ebitda"
REVENUE = "ev_revenue"
KNOWN_METRICS = (EBITDA, REVENUE)
MEDIAN_RANGES = {EBITDA: (0.5, 60.0), REVENUE: (0.05, 25.0)}

# Minimum supporting deals per cell and the quality score needed to pass.
MIN_DEAL_COUNT = 10
PASS_SCORE = 95.0
QUALITY_DATASET = "silver_valuation_multiple_staging"

# Catch-all industries removed before staging: exactly "other", or starting with "other-".
CATCH_ALL_EXACT = "other"
CATCH_ALL_PREFIX = "other-"

# Metric dimension rows: display name and code, in key order.
METRICS = (("EV/EBITDA", EBITDA), ("EV/Revenue", REVENUE))

# Names of the benchmark tables, as carried in the fact table's source_gold_table.
GOLD_VALUATION = "gold_industry_valuation"
GOLD_TREND = "gold_valuation_trend"
GOLD_RANKING = "gold_industry_ranking"
GOLD_PREMIUM = "gold_ev_bracket_analysis"

# Catalog names of the tables that the daily run keeps; the benchmark tables have theirs above.
TABLE_NAMES = {
    "silver/staging": "silver_valuation_multiple_staging",
    "silver/validated": "silver_valuation_multiple_validated",
    "canonical": "silver_valuation_multiple",
    "silver/ev_bracket": "silver_ev_bracket",
    "silver/industry": "silver_industry",
    "gold/gold_industry_valuation": GOLD_VALUATION,
    "gold/gold_valuation_trend": GOLD_TREND,
    "gold/gold_industry_ranking": GOLD_RANKING,
    "gold/gold_ev_bracket_analysis": GOLD_PREMIUM,
}
# Tables with one partition a date (documents: a date and source), or rows that are only added.
HISTORY_NAMES = {
    "history/quality": "gold_data_quality",
    "history/cells": "merged_cells",
    "history/merge_metrics": "merge_metrics",
    "history/merged_files": "merged_files",
    "history/late_files": "late_files",
    "history/ingestion": "ingestion_history",
    "history/run_events": "run_events",
    "ingestion/manifest": "ingestion_manifest",
    "ingestion/profile": "ingestion_profile",
    "ingestion/metadata": "ingestion_metadata",
    "silver/domain_check": "bracket_domain_check",
    "bronze": "bronze_documents",
}
# The tables of the star, which are committed together.
STAR_TABLES = ("dim_industry", "dim_ev_bracket", "dim_year", "dim_metric", "fact_valuation", "star_loads")

# Group given to an industry that matches no keyword, and the status of a staged industry.
DEFAULT_GROUP = "Other"
INDUSTRY_STATUS = "Active"

# Load type defaults of the source registry.
DEFAULT_LOAD_TYPE = "FULL"
INCREMENTAL = "INCREMENTAL"

# Length limits of the serving schema's text columns, in code points.
LENGTH_LIMITS = {
    "dim_industry": {"sub_vertical": 100, "industry_group": 50},
    "dim_ev_bracket": {"ev_bracket": 50},
    "dim_metric": {"metric_code": 20},
}

# The six row rules, in report order.
RULES = (
    "is_null_valid",
    "is_positive_valid",
    "is_percentile_valid",
    "is_deal_count_valid",
    "is_unique_valid",
    "is_range_valid",
)
