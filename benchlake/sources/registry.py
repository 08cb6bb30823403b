"""The source registry: which sources a run ingests, and whether it copies them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset


def active_sources(registry: DataFrame) -> DataFrame:
    """Registry rows to ingest: ``is_active`` true or NULL; a NULL load type means FULL."""
    return registry.where(F.coalesce(F.col("is_active"), F.lit(True))).select(
        "metadata_id",
        "source_name",
        "source_url",
        "target_path",
        "file_type",
        F.coalesce(F.col("load_type"), F.lit(preset.DEFAULT_LOAD_TYPE)).alias("load_type"),
    )


def further_sources(registry: DataFrame) -> DataFrame:
    """Names of the active JSON sources besides the two main ones."""
    rows = active_sources(registry).where(F.col("file_type") == "JSON")
    return rows.where(~F.col("source_name").isin(preset.SOURCE_BRACKETS, preset.SOURCE_YEARS)).select("source_name").distinct()


def copy_action(load_type: Column, already_landed: Column) -> Column:
    """FULL always copies; INCREMENTAL copies only when that date's file is missing."""
    return (
        F.when(load_type == preset.DEFAULT_LOAD_TYPE, "COPY")
        .when(load_type == preset.INCREMENTAL, F.when(already_landed, "SKIP").otherwise("COPY"))
        .otherwise("SKIP")
    )


def ingest_plan(sources: DataFrame, landed: DataFrame, run_dates: DataFrame) -> DataFrame:
    """COPY or SKIP per run date and active source.

    Active sources form a small list that travels with each run date
    as one array value (a scalar subquery), so no join multiplies the tables.
    """
    src = sources.select(F.collect_list(F.struct("metadata_id", "source_name", "load_type"))).scalar()
    dates = run_dates.where(F.col("run_date").isNotNull()).select("run_date").distinct()
    plan = dates.select("run_date", F.inline(src))
    seen = landed.select(
        F.col("source_name").alias("_src"), F.col("ingestion_date").alias("_date"), F.lit(True).alias("_landed")
    ).distinct()
    joined = plan.join(
        seen, (F.col("source_name") == F.col("_src")) & (F.col("run_date") == F.col("_date")), "left"
    )
    landed_flag = F.coalesce(F.col("_landed"), F.lit(False))
    return joined.select(
        "run_date",
        "metadata_id",
        "source_name",
        "load_type",
        copy_action(F.col("load_type"), landed_flag).alias("action"),
    )


def snapshot_ingest(plan: DataFrame, landed: DataFrame) -> DataFrame:
    """Files and bytes each planned source stores on its run date; 0 for SKIP."""
    per = landed.groupBy(
        F.col("source_name").alias("_src"), F.col("ingestion_date").alias("_date")
    ).agg(F.count(F.lit(1)).alias("_files"), F.sum("length").alias("_bytes"))
    joined = plan.join(per, (F.col("source_name") == F.col("_src")) & (F.col("run_date") == F.col("_date")), "left")
    copy = F.col("action") == "COPY"
    return joined.select(
        "run_date",
        "source_name",
        "load_type",
        "action",
        F.when(copy, F.coalesce("_files", F.lit(0))).otherwise(0).cast("bigint").alias("files_stored"),
        F.when(copy, F.coalesce("_bytes", F.lit(0))).otherwise(0).cast("bigint").alias("bytes_stored"),
    )
