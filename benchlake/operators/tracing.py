"""Where benchmarks come from, which are doubtful, and what repeated landings still hold.

The cells here carry ``path``, the landed file they were read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions.keys import all_of
from .quality import check_rows

KEY = preset.BUSINESS_KEY


def benchmark_lineage(valid: DataFrame, landed: DataFrame, metadata: DataFrame, runs: DataFrame) -> DataFrame:
    """Per current benchmark: the file that supplied it, its document's header, and the run that loaded it.

    The run is the first successful one for the file's date that began once the
    file had landed; NULL where none is recorded. A date's runs travel as one
    sorted list, so files and runs of a busy date are not multiplied.
    """
    current = valid.groupBy(*KEY).agg(F.max(F.struct("ingestion_date", "median_multiple", "path")).alias("cell"))
    start = F.struct("start_time", "run_id")
    loads = runs.where("status = 'SUCCEEDED'").groupBy("run_date").agg(F.array_sort(F.collect_list(start)).alias("loads"))
    files = landed.select("path", "ingestion_date", F.col("modification_time").alias("landed_at"))
    files = files.join(loads, F.col("ingestion_date") == F.col("run_date"), "left").select(
        "path", "landed_at", F.get(F.filter("loads", lambda run: run.start_time >= F.col("landed_at")), F.lit(0)).run_id.alias("run_id"))
    files = files.join(metadata.select("path", "generated_at", "schema_version"), "path")
    cells = current.select(*KEY, "cell.median_multiple", "cell.ingestion_date", "cell.path")
    return cells.join(files, "path").select(
        *KEY, "median_multiple", "ingestion_date", "path", "landed_at", "generated_at", "schema_version", "run_id")


def suspicious_benchmarks(valid: DataFrame, factor: float = 2.0, least_dates: int = 3) -> DataFrame:
    """Valid cells whose median is over ``factor`` times the key's exact median over all dates, or under its ``factor``-th part.

    Keys with fewer than ``least_dates`` dates are left out. A key is valid at
    most once a date, so its window is no longer than the calendar.
    """
    by_key = Window.partitionBy(*KEY)
    median, typical = F.col("median_multiple"), F.col("typical_multiple")
    rows = valid.select(
        "ingestion_date", *KEY, "median_multiple", F.median("median_multiple").over(by_key).alias("typical_multiple"),
        F.count(F.lit(1)).over(by_key).alias("valid_dates"), "path",
        (F.col("ingestion_date") == F.max("ingestion_date").over(by_key)).alias("in_use"))
    far = (median > typical * factor) | (median < typical / factor)
    return rows.where((F.col("valid_dates") >= least_dates) & far).select(
        "ingestion_date", *KEY, "median_multiple", "typical_multiple", (median / typical).alias("ratio"), "valid_dates", "path", "in_use")


def recovered_reissues(staged: DataFrame, landed: DataFrame, valid: DataFrame) -> DataFrame:
    """Cells of keys staged more than once on a date, taken from the file that landed last.

    That file must hold the key once, and the cell must pass every rule but
    uniqueness; earlier copies are never tried. Rows have all columns of
    ``staged``, so they can be merged, with ``copies`` and ``would_update``
    (the canonical table has no row of that date or a later one).
    """
    cells = check_rows(staged).withColumn("_passes", F.coalesce(all_of([F.col(r) for r in preset.RULES if r != "is_unique_valid"]), F.lit(False)))
    cells = cells.join(landed.select("path", "modification_time"), "path")
    rest = [c for c in staged.columns if c not in (*KEY, "ingestion_date", "path")]
    per_file = cells.groupBy("ingestion_date", *KEY, "modification_time", "path").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("_passes", *rest)).alias("cell"))
    last = per_file.groupBy("ingestion_date", *KEY).agg(
        F.sum("n").alias("copies"), F.max(F.struct("modification_time", "path", "n", "cell")).alias("last"))
    found = last.where("copies > 1 and last.n = 1 and last.cell._passes")
    known = valid.groupBy(*[F.col(c).alias(f"_{c}") for c in KEY]).agg(F.max("ingestion_date").alias("_date"))
    joined = found.join(known, all_of([F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]), "left")
    newer = F.coalesce(F.col("_date") < F.col("ingestion_date"), F.lit(True))
    return joined.select("ingestion_date", *KEY, "last.path", *[F.col(f"last.cell.{c}").alias(c) for c in rest], "copies", newer.alias("would_update"))
