"""Row rules, the per-date quality report and rule inspection.

Each rule adds a flag and drops no row. Flags follow SQL three-valued logic: a
comparison with NULL is NULL, and so is the overall verdict unless another rule
fails.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions.keys import all_of

REQUIRED_BY_SOURCE = {
    preset.SOURCE_BRACKETS: ("sub_vertical", "ev_bracket"),
    preset.SOURCE_YEARS: ("sub_vertical", "source_year"),
}


def check_required(
    df: DataFrame, by: str = "source_file", required: Mapping[str, Sequence[str]] = REQUIRED_BY_SOURCE
) -> DataFrame:
    """``is_null_valid``: the source's required key columns are present; false for other sources."""
    flag: Column | None = None
    for source, cols in required.items():
        cond = all_of([F.col(c).isNotNull() for c in cols])
        flag = F.when(F.col(by) == source, cond) if flag is None else flag.when(F.col(by) == source, cond)
    return df.withColumn("is_null_valid", flag.otherwise(F.lit(False)))


def check_positive(df: DataFrame, cols: Sequence[str] = ("p25", "median_multiple", "p75")) -> DataFrame:
    """``is_positive_valid``: every percentile is above zero."""
    return df.withColumn("is_positive_valid", all_of([F.col(c) > 0 for c in cols]))


def check_ordered(df: DataFrame, cols: Sequence[str] = ("p25", "median_multiple", "p75")) -> DataFrame:
    """``is_percentile_valid``: the percentiles do not decrease."""
    pairs = [F.col(a) <= F.col(b) for a, b in zip(cols, cols[1:])]
    return df.withColumn("is_percentile_valid", all_of(pairs))


def check_min_sample(df: DataFrame, col: str = "deal_count", minimum: int = preset.MIN_DEAL_COUNT) -> DataFrame:
    """``is_deal_count_valid``: enough supporting deals."""
    return df.withColumn("is_deal_count_valid", F.col(col) >= F.lit(minimum))


def check_unique(
    df: DataFrame, key: Sequence[str] = ("ingestion_date", *preset.BUSINESS_KEY)
) -> DataFrame:
    """``key_count`` rows share the row's key (NULL equal to NULL); unique when it is 1.

    Counts are aggregated map-side first, so a key with very many copies becomes
    one row per task before the shuffle; joining the counts back lets adaptive
    execution split a skewed key across tasks. There are about as many counts as
    rows, so neither side is ever broadcast, however small it is estimated.
    """
    renamed = [f"_uk_{c}" for c in key]
    counts = df.groupBy(*[F.col(c).alias(r) for c, r in zip(key, renamed)]).agg(
        F.count(F.lit(1)).alias("key_count")
    )
    cond = all_of([F.col(c).eqNullSafe(F.col(r)) for c, r in zip(key, renamed)])
    out = df.join(counts.hint("merge"), cond, "left").drop(*renamed)
    return out.withColumn("is_unique_valid", F.col("key_count") == 1)


def check_range(
    df: DataFrame,
    by: str = "metric_type",
    col: str = "median_multiple",
    bounds: Mapping[str, tuple[float, float]] = preset.MEDIAN_RANGES,
) -> DataFrame:
    """``is_range_valid``: the median lies within its metric's inclusive bounds; false for other metrics."""
    flag: Column | None = None
    for metric, (lo, hi) in bounds.items():
        cond = F.col(col).between(F.lit(lo), F.lit(hi))
        flag = F.when(F.col(by) == metric, cond) if flag is None else flag.when(F.col(by) == metric, cond)
    return df.withColumn("is_range_valid", flag.otherwise(F.lit(False)))


def check_rows(staged: DataFrame) -> DataFrame:
    """The five flags that a row decides by itself: all but uniqueness."""
    return check_range(check_min_sample(check_ordered(check_positive(check_required(staged)))))


def validate(staged: DataFrame, unique: Sequence[str] = ("ingestion_date", *preset.BUSINESS_KEY)) -> DataFrame:
    """All six flags, ``key_count`` and ``is_valid``, the SQL AND of the flags; ``unique`` names the key that may not repeat."""
    out = check_unique(check_rows(staged), unique)
    out = out.withColumn("is_valid", all_of([F.col(r) for r in preset.RULES]))
    cols = [c for c in staged.columns] + ["key_count", *preset.RULES, "is_valid"]
    return out.select(*cols)


def valid_rows(validated: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose verdict is true, cut back to the canonical columns."""
    from .flatten import STAGED_COLUMNS

    return validated.where(F.col("is_valid")).select(*(columns or STAGED_COLUMNS))


def quality_report(
    validated: DataFrame,
    run_id: str | Column,
    executed_at: Column,
    dataset: str = preset.QUALITY_DATASET,
    threshold: float = preset.PASS_SCORE,
    by: Sequence[str] = ("ingestion_date",),
) -> DataFrame:
    """One report per ingestion date, or per value of ``by``: counts, score rounded half-to-even, and the gate verdict."""
    report = validated.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_valid")).alias("valid_records"),
        F.count_if(~F.col("is_unique_valid")).alias("duplicate_records"),
        F.count_if(~F.col("is_null_valid")).alias("null_records"),
    )
    score = F.bround(F.try_divide(F.col("valid_records"), F.col("total_records")) * 100, 2)
    run = run_id if isinstance(run_id, Column) else F.lit(run_id)
    return report.select(
        *by,
        run.cast("string").alias("run_id"),
        F.lit(dataset).alias("dataset_name"),
        executed_at.cast("timestamp").alias("execution_timestamp"),
        F.col("total_records").cast("bigint"),
        F.col("valid_records").cast("bigint"),
        (F.col("total_records") - F.col("valid_records")).cast("bigint").alias("invalid_records"),
        F.col("duplicate_records").cast("bigint"),
        F.col("null_records").cast("bigint"),
        score.cast("double").alias("quality_score"),
        F.when(score >= F.lit(threshold), "PASSED").otherwise("FAILED").alias("pipeline_status"),
    )


def empty_report(ingestion_date: Column, run_id: str, executed_at: Column, dataset: str = preset.QUALITY_DATASET):
    """Columns of the report for a date without rows: zero counts, NULL score, FAILED."""
    zero = F.lit(0).cast("bigint")
    return [
        ingestion_date.cast("date").alias("ingestion_date"),
        F.lit(run_id).alias("run_id"),
        F.lit(dataset).alias("dataset_name"),
        executed_at.cast("timestamp").alias("execution_timestamp"),
        zero.alias("total_records"),
        zero.alias("valid_records"),
        zero.alias("invalid_records"),
        zero.alias("duplicate_records"),
        zero.alias("null_records"),
        F.lit(None).cast("double").alias("quality_score"),
        F.lit("FAILED").alias("pipeline_status"),
    ]


def rule_violations(validated: DataFrame, rule: str, limit: int | None = None) -> DataFrame:
    """Rows whose flag for ``rule`` is false (a NULL flag is not a violation)."""
    if rule not in preset.RULES:
        raise ValueError(f"unknown rule {rule!r}; expected one of {preset.RULES}")
    out = validated.where(~F.col(rule)).select(
        F.lit(rule).alias("rule"),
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
        "key_count",
    )
    if limit is not None:
        out = out.orderBy("ingestion_date", *preset.BUSINESS_KEY).limit(limit)
    return out


def rule_violation_counts(validated: DataFrame) -> DataFrame:
    """Per date and rule: rows passing, failing and with an unknown flag."""
    aggs = []
    for r in preset.RULES:
        aggs += [
            F.count_if(F.col(r)).alias(f"{r}__passed"),
            F.count_if(~F.col(r)).alias(f"{r}__failed"),
            F.count_if(F.col(r).isNull()).alias(f"{r}__unknown"),
        ]
    per_date = validated.groupBy("ingestion_date").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(r).alias("rule"),
                F.col(f"{r}__passed").alias("passed"),
                F.col(f"{r}__failed").alias("failed"),
                F.col(f"{r}__unknown").alias("unknown"),
            )
            for r in preset.RULES
        ]
    )
    out = per_date.select("ingestion_date", F.inline(entries))
    return out.select(
        "ingestion_date",
        "rule",
        F.col("passed").cast("bigint"),
        F.col("failed").cast("bigint"),
        F.col("unknown").cast("bigint"),
    )


def quality_trend(validated: DataFrame, days: int = 30) -> DataFrame:
    """Per ingestion date: score, failure rate of each rule, and the trailing ``days``-day mean score.

    A rule fails a row when its flag is false; a NULL flag is not a failure. The
    trailing mean covers the dates within ``days`` calendar days ending on the
    row's date that have cells. Cells are first reduced to one row per date
    (partially on the map side), so the trailing window orders one row per
    calendar day, however many cells a date holds.
    """
    per_date = validated.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_valid")).alias("valid_records"),
        *[F.count_if(~F.col(r)).alias(f"_failed_{r}") for r in preset.RULES],
    )
    total = F.col("total_records")
    score = F.bround(F.try_divide(F.col("valid_records"), total) * 100, 2)
    scored = per_date.select(
        "ingestion_date",
        total.cast("bigint").alias("total_records"),
        F.col("valid_records").cast("bigint"),
        score.cast("double").alias("quality_score"),
        *[F.try_divide(F.col(f"_failed_{r}"), total).cast("double").alias(f"{r}_failure_rate")
          for r in preset.RULES],
    )
    trailing = Window.orderBy(F.unix_date("ingestion_date")).rangeBetween(-(days - 1), 0)
    return scored.select(
        "*",
        F.avg("quality_score").over(trailing).alias(f"trailing_{days}d_score"),
        F.count(F.lit(1)).over(trailing).cast("bigint").alias("dates_in_window"),
    )


def industry_coverage(validated: DataFrame) -> DataFrame:
    """Per industry: the dates and document kinds it appears in and the share of its cells that pass.

    Cells are reduced to one row per industry, date and kind before the final
    grouping, so an industry holding most of the cells still becomes one row per
    date there.
    """
    per_day = validated.groupBy("sub_vertical", "ingestion_date", "source_file").agg(
        F.count(F.lit(1)).alias("_cells"),
        F.count_if(F.col("is_valid")).alias("_valid"),
    )
    out = per_day.groupBy("sub_vertical").agg(
        F.min("ingestion_date").alias("first_date"),
        F.max("ingestion_date").alias("last_date"),
        F.count_distinct("ingestion_date").alias("dates"),
        F.array_sort(F.collect_set("source_file")).alias("source_files"),
        F.sum("_cells").alias("total_cells"),
        F.sum("_valid").alias("valid_cells"),
    )
    return out.select(
        "sub_vertical",
        "first_date",
        "last_date",
        F.col("dates").cast("bigint"),
        "source_files",
        F.col("total_cells").cast("bigint"),
        F.col("valid_cells").cast("bigint"),
        F.try_divide(F.col("valid_cells"), F.col("total_cells")).cast("double").alias("valid_share"),
    )
