"""File manifest and the per-date ingestion verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import preset
from .documents import parse_documents, parse_ok


def file_manifest(sources: DataFrame, landed: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per ingestion date and active JSON source: non-empty files, their bytes, and presence.

    The dates are those of ``landed`` unless given, so that a day without any file is reported too.
    """
    names = sources.where(F.col("file_type") == "JSON").select(F.collect_set("source_name")).scalar()
    grid = (landed if dates is None else dates).select("ingestion_date").distinct().select("ingestion_date", F.explode(names).alias("source_name"))
    per = (
        landed.where(F.col("length") > 0)
        .groupBy("ingestion_date", "source_name")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("size_bytes"))
    )
    out = grid.join(per, ["ingestion_date", "source_name"], "left")
    return out.select(
        "ingestion_date",
        "source_name",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"),
        (F.coalesce("files", F.lit(0)) > 0).alias("file_exists"),
    )


def ingestion_summary(landed: DataFrame) -> DataFrame:
    """One verdict per ingestion date: both document kinds present and parseable."""
    kinds = (preset.SOURCE_BRACKETS, preset.SOURCE_YEARS)
    dates = landed.select("ingestion_date").distinct()
    docs = parse_documents(landed.where(F.col("source_name").isin(*kinds)))
    src = F.col("source_name")
    nonempty = F.col("length") > 0
    counts = docs.groupBy("ingestion_date").agg(
        F.count_if((src == preset.SOURCE_BRACKETS) & nonempty).alias("files_bracket"),
        F.count_if((src == preset.SOURCE_YEARS) & nonempty).alias("files_year"),
        F.count_if(~parse_ok()).alias("parse_failures"),
    )
    keys = (
        docs.where(F.col("data").isNotNull())
        .select("ingestion_date", F.explode(F.map_keys("data")).alias("k"))
        .groupBy("ingestion_date")
        .agg(F.count_distinct("k").alias("industry_keys"))
    )
    out = dates.join(counts, "ingestion_date", "left").join(keys, "ingestion_date", "left")
    zero = F.lit(0)
    fb = F.coalesce("files_bracket", zero)
    fy = F.coalesce("files_year", zero)
    pf = F.coalesce("parse_failures", zero)
    present = (fb > 0) & (fy > 0)
    return out.select(
        "ingestion_date",
        fb.cast("bigint").alias("files_bracket"),
        fy.cast("bigint").alias("files_year"),
        pf.cast("bigint").alias("parse_failures"),
        F.coalesce("industry_keys", zero).cast("bigint").alias("industry_keys"),
        present.alias("all_files_present"),
        F.when(present & (pf == 0), "PASSED").otherwise("FAILED").alias("status"),
    )


def _landed_day(ts) -> "F.Column":
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def landed_late() -> "F.Column":
    """Whether a file landed on a later UTC day than the date it belongs to."""
    return F.coalesce(_landed_day(F.col("modification_time")) > F.col("ingestion_date"), F.lit(False))


def landing_delays(landed: DataFrame) -> DataFrame:
    """Per ingestion date and source: files landed, how many landed after their date, the longest delay.

    A late file still belongs to its ingestion date, so replays and the stream
    must pick it up there; this shows how far back they reach.
    """
    delay = F.datediff(_landed_day(F.col("modification_time")), F.col("ingestion_date"))
    return landed.groupBy("ingestion_date", "source_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(delay > 0).cast("bigint").alias("late_files"),
        F.greatest(F.max(delay), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def repeated_landings(landed: DataFrame) -> DataFrame:
    """Every landed file whose exact content landed more than once for its source and date.

    Files are grouped by a SHA-256 digest and the byte length of their content, so
    no document text is shuffled; ``original_path`` is the copy that landed first.
    """
    digest = landed.select(
        "path", "source_name", "ingestion_date", "modification_time", "length",
        F.sha2(F.col("content"), 256).alias("_digest"),
    )
    key = ["source_name", "ingestion_date", "_digest", "length"]
    groups = digest.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("path", F.struct("modification_time", "path")).alias("original_path"),
    ).where(F.col("copies") > 1)
    return digest.join(groups, key).select(
        "ingestion_date", "source_name", "path", F.col("copies").cast("bigint"), "original_path"
    )


def backfill_plan(landed: DataFrame, audit: DataFrame) -> DataFrame:
    """Per landed date, whether it must be run again: never loaded, stale or current.

    ``audit`` holds one row per run. A date is stale when files landed after its
    last successful run began. Runs shrink to one row a date before the join.
    """
    runs = audit.where(F.col("status") == "SUCCEEDED").groupBy(F.col("run_date").alias("ingestion_date")).agg(
        F.max("start_time").alias("last_success_start"))
    start = F.col("last_success_start")
    dates = landed.select("ingestion_date", "modification_time").join(runs, "ingestion_date", "left").groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("modification_time").alias("last_landed"),
        F.max(start).alias("last_success_start"),
        F.count_if(start.isNull() | (F.col("modification_time") > start)).alias("late_files"),
    )
    state = F.when(start.isNull(), "never_loaded").when(F.col("late_files") > 0, "stale").otherwise("current")
    return dates.withColumn("state", state)
