"""Upserts, merge counts, point-in-time snapshots and dimension merges.

Parquet tables have no MERGE, so every merge returns the table's next state as a
DataFrame; jobs publish that state as a new table version. For a replay of many
dates the result has a closed form (each key keeps the values of its latest
valid date), which one aggregation computes instead of a loop over dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions.keys import all_of, key_id
from ..functions.sequence import number_by_key
from .flatten import STAGED_COLUMNS

KEY = preset.BUSINESS_KEY
UPDATED = ("p25", "median_multiple", "p75", "deal_count", "ingestion_date")
KEPT = ("valuation_id", "source_file")


def _null_safe(left_cols: Sequence[str], right_cols: Sequence[str]) -> Column:
    return all_of([F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left_cols, right_cols)])


def canonical_from_valid(valid: DataFrame) -> DataFrame:
    """The canonical table after upserting every date's valid cells in date order.

    Each business key keeps its first id and source and takes the statistics of
    its latest valid date (a key is valid at most once per date). A valid key
    fixes its source (a bracket cell has a bracket, a yearly cell a year and no
    bracket), so the source is grouped on; every other aggregate has a
    fixed-width buffer, which keeps the aggregation hash-based and partial on
    the map side.
    """
    day = "ingestion_date"
    per_key = valid.groupBy(*KEY, "source_file").agg(
        F.min_by("valuation_id", day).alias("valuation_id"),
        F.max_by("p25", day).alias("p25"),
        F.max_by("median_multiple", day).alias("median_multiple"),
        F.max_by("p75", day).alias("p75"),
        F.max_by("deal_count", day).alias("deal_count"),
        F.max(day).alias(day),
    )
    return per_key.select(*STAGED_COLUMNS)


def snapshot_as_of(valid: DataFrame, as_of) -> DataFrame:
    """The canonical table as it stood after merging ``as_of``'s cells."""
    return canonical_from_valid(valid.where(F.col("ingestion_date") <= F.lit(as_of).cast("date")))


HISTORY_COLUMNS = (
    "valuation_id", *KEY, "source_file", "p25", "median_multiple", "p75", "deal_count",
    "valid_from", "valid_to", "is_current", "version",
)


def canonical_history(valid: DataFrame) -> DataFrame:
    """Every stretch of unchanged statistics of every canonical cell (a type-2 history).

    A row holds from ``valid_from``, the ingestion date whose merge set those
    statistics, up to but excluding ``valid_to``, the next date that changed
    them (NULL for the current row). A date that repeats the same statistics
    starts no new row. The row in force on a date equals that date's snapshot.

    A key is valid at most once per date, so each key's window holds at most
    one row per calendar day, however the cells spread over keys.
    """
    stats = ["p25", "median_multiple", "p75", "deal_count"]
    by_key = Window.partitionBy(*KEY).orderBy("ingestion_date")
    current = F.struct(*stats)
    marked = valid.select(
        F.first("valuation_id").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("valuation_id"),
        *KEY, "source_file", *stats, "ingestion_date",
        (~F.lag(current).over(by_key).eqNullSafe(current)).alias("_changed"),
    )
    starts = marked.where(F.coalesce(F.col("_changed"), F.lit(True)))
    after = F.lead("ingestion_date").over(by_key)
    return starts.select(
        "valuation_id", *KEY, "source_file", *stats,
        F.col("ingestion_date").alias("valid_from"),
        after.alias("valid_to"),
        after.isNull().alias("is_current"),
        F.row_number().over(by_key).cast("int").alias("version"),
    ).select(*HISTORY_COLUMNS)


def merge_metrics(valid: DataFrame, dates: DataFrame) -> DataFrame:
    """Counts of each merge in the date-ordered replay, one row per date of ``dates``.

    A key is inserted on its first valid date and updated on every later one, so
    the counts follow from each key's first date; running sums over the dates
    (a table as long as the calendar) give the table sizes.
    """
    source = valid.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("source_rows"))
    firsts = (
        valid.groupBy(*KEY)
        .agg(F.min("ingestion_date").alias("ingestion_date"))
        .groupBy("ingestion_date")
        .agg(F.count(F.lit(1)).alias("inserted_rows"))
    )
    per_date = (
        dates.select("ingestion_date").distinct()
        .join(source, "ingestion_date", "left")
        .join(firsts, "ingestion_date", "left")
        .fillna(0, ["source_rows", "inserted_rows"])
    )
    upto = Window.orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_date.withColumn("output_rows", F.sum("inserted_rows").over(upto))
    out = out.withColumn("updated_rows", F.col("source_rows") - F.col("inserted_rows"))
    out = out.withColumn(
        "copied_rows", F.col("output_rows") - F.col("inserted_rows") - F.col("updated_rows")
    )
    return out.select(
        "ingestion_date",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("source_rows", "updated_rows", "inserted_rows", "copied_rows", "output_rows")],
    )


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per key of ``after``: added, changed or unchanged relative to ``before``."""
    compared = ("p25", "median_multiple", "p75", "deal_count")
    old = before.select(
        *[F.col(c).alias(f"_old_{c}") for c in KEY],
        *[F.col(c).alias(f"_old_{c}") for c in compared],
        F.col("ingestion_date").alias("old_date"),
        F.lit(True).alias("_in_old"),
    )
    joined = after.join(old, _null_safe(KEY, [f"_old_{c}" for c in KEY]), "left")
    same = all_of([F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in compared])
    change = (
        F.when(F.col("_in_old").isNull(), "added").when(same, "unchanged").otherwise("changed")
    )
    return joined.select(
        *KEY,
        change.alias("change"),
        F.col("_old_median_multiple").alias("old_median"),
        F.col("median_multiple").alias("new_median"),
        "old_date",
        F.col("ingestion_date").alias("new_date"),
    )


def with_canonical(rows: DataFrame, valid: DataFrame, same_day: bool) -> DataFrame:
    """Add ``canonical``, the valid cell of each row's business key that the canonical table holds on the row's own date.

    An as-of join: rows and valid cells of a key are put in date order together,
    and each row takes the last valid cell before it, that of its own date only
    with ``same_day``. NULL where there is none. A key is valid at most once a
    date, so its window stays as short as the calendar and its own rows.
    """
    fields = ("p25", "median_multiple", "p75", "deal_count", "ingestion_date")
    row, cell = F.struct(*rows.columns), F.struct(*fields)
    asked = rows.select(*KEY, "ingestion_date", F.lit(1).alias("_order"), row.alias("_row"))
    known = valid.select(*KEY, "ingestion_date", F.lit(0 if same_day else 2).alias("_order"), cell.alias("_cell"))
    by_date = Window.partitionBy(*KEY).orderBy("ingestion_date", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("canonical", F.last("_cell", ignorenulls=True).over(by_date))
    return both.where(F.col("_row").isNotNull()).select("_row.*", "canonical")


def reconcile(cells: DataFrame, valid: DataFrame) -> DataFrame:
    """Compare cells of further sources with what the canonical table held on their dates: absent, same or different."""
    was = lambda c: F.col(f"canonical.{c}")
    same = all_of([F.col(c).eqNullSafe(was(c)) for c in ("p25", "median_multiple", "p75", "deal_count")])
    median = was("median_multiple")
    return with_canonical(cells, valid, same_day=True).select(
        "source_name", "path", "ingestion_date", "sub_vertical", "metric_type", "source_year", "median_multiple",
        F.when(F.col("canonical").isNull(), "absent").when(same, "same").otherwise("different").alias("status"),
        median.alias("canonical_median"), was("ingestion_date").alias("canonical_date"),
        F.when(median != 0, (F.col("median_multiple") - median) / median * 100).alias("difference_pct"))


def rejected_duplicates(staged: DataFrame, valid: DataFrame) -> DataFrame:
    """Per date and key that was staged more than once: whether the copies agree, and since when an older value is kept."""
    copies = staged.groupBy("ingestion_date", *KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("p25", "median_multiple", "p75", "deal_count")).alias("distinct_values"),
        F.min("median_multiple").alias("lowest_median"),
        F.max("median_multiple").alias("highest_median"),
    ).where("copies > 1")
    return with_canonical(copies, valid, same_day=False).select(
        "ingestion_date", *KEY, "copies", "distinct_values", (F.col("distinct_values") > 1).alias("conflict"),
        "lowest_median", "highest_median", F.col("canonical.ingestion_date").alias("kept_date"))


def fill_gaps(canonical: DataFrame, valid: DataFrame) -> DataFrame:
    """The canonical table and, for business keys that it lacks, the newest valid cell of further sources.

    ``valid`` names its source in ``source_name``; of several on one date, the
    first in code-point order wins. Rows of the canonical table stay as they are.
    """
    newest = F.struct(-F.unix_date("ingestion_date"), "source_name", "p25", "median_multiple", "p75", "deal_count", "ingestion_date")
    cells = valid.groupBy(*KEY).agg(F.min(newest).alias("cell")).select(*KEY, "cell.*").withColumn("valuation_id", key_id(*KEY))
    known = canonical.select(*[F.col(c).alias(f"_{c}") for c in KEY])
    new = cells.join(known, _null_safe(KEY, [f"_{c}" for c in KEY]), "left_anti").withColumnRenamed("source_name", "source_file")
    return canonical.select(*STAGED_COLUMNS).unionByName(new.select(*STAGED_COLUMNS))


class DuplicateKeyError(ValueError):
    """A merge source holds a business key more than once."""


def assert_unique(source: DataFrame, key: Sequence[str]) -> None:
    """Reject a merge source with a repeated key (one small aggregate job)."""
    repeated = source.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateKeyError(f"merge source repeats key {repeated[0].asDict()}")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str] = KEY,
    update: Sequence[str] = UPDATED,
) -> DataFrame:
    """Null-safe upsert: a match takes ``update`` from the source and keeps the other
    target columns, unless the target row has a later ``ingestion_date``, which
    stays as it is; new keys are inserted; nothing is deleted. ``_merge`` tells
    ``updated``, ``inserted`` or ``copied`` for each output row.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_t"))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_s"))
    joined = t.join(s, _null_safe([f"_t_{c}" for c in key], [f"_s_{c}" for c in key]), "full_outer")
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    newer = F.lit(True)
    if "ingestion_date" in cols:
        newer = F.coalesce(F.col("_t_ingestion_date") <= F.col("_s_ingestion_date"), F.lit(True))
    out = []
    for c in cols:
        if c in update:
            value = F.when(F.col("_s").isNotNull() & newer, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
        else:
            value = F.when(F.col("_t").isNotNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}"))
        out.append(value.alias(c))
    kind = F.when(matched, "updated").when(F.col("_s").isNotNull(), "inserted").otherwise("copied")
    return joined.select(*out, kind.alias("_merge"))


def upsert_counts(merged: DataFrame, ingestion_date) -> DataFrame:
    """One merge-metrics row from an ``upsert`` result."""
    return merged.agg(
        F.count_if(F.col("_merge") != "copied").alias("source_rows"),
        F.count_if(F.col("_merge") == "updated").alias("updated_rows"),
        F.count_if(F.col("_merge") == "inserted").alias("inserted_rows"),
        F.count_if(F.col("_merge") == "copied").alias("copied_rows"),
        F.count(F.lit(1)).alias("output_rows"),
    ).select(F.lit(ingestion_date).cast("date").alias("ingestion_date"), "*")


def _with_new_keys(new_rows: DataFrame, existing: DataFrame, key_col: str, key: Sequence[str]) -> DataFrame:
    """Give new dimension rows keys after the existing maximum."""
    top = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("_top"))
    start = top.scalar() + F.lit(1)
    return number_by_key(new_rows, key_col, key, start=start)


def merge_type1(dim: DataFrame, staged: DataFrame, key: str, attrs: Sequence[str], key_col: str) -> DataFrame:
    """Overwrite attributes of known members, insert new ones with fresh keys, delete nothing."""
    s = staged.select(F.col(key).alias("_s_key"), *[F.col(a).alias(f"_s_{a}") for a in attrs])
    joined = dim.join(s, dim[key] == s["_s_key"], "left")
    updated = joined.select(
        key_col,
        key,
        *[F.when(F.col("_s_key").isNotNull(), F.col(f"_s_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
    )
    new = staged.join(dim.select(key), key, "left_anti").select(key, *attrs)
    return updated.unionByName(_with_new_keys(new, dim, key_col, [key]).select(key_col, key, *attrs))


def merge_insert_only(dim: DataFrame, staged: DataFrame, key: str, key_col: str) -> DataFrame:
    """Add unseen members with fresh keys; existing rows are untouched."""
    new = staged.select(key).distinct().join(dim.select(key), key, "left_anti")
    return dim.select(key_col, key).unionByName(_with_new_keys(new, dim, key_col, [key]).select(key_col, key))


def merge_type2(
    dim: DataFrame, staged: DataFrame, key: str, tracked: str, load_date, key_col: str
) -> DataFrame:
    """Type-2 merge: close a current version whose ``tracked`` value changed and open
    a version from ``load_date`` for changed and new members; absent members stay.
    """
    d = F.lit(load_date).cast("date")
    s = staged.select(F.col(key).alias("_s_key"), F.col(tracked).alias("_s_val"))
    joined = dim.join(s, (dim[key] == s["_s_key"]) & dim["is_current"], "left")
    changed = F.col("_s_key").isNotNull() & ~F.col(tracked).eqNullSafe(F.col("_s_val"))
    closed = joined.select(
        key_col,
        key,
        tracked,
        "effective_from",
        F.when(changed, d).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(changed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    still_current = closed.where("is_current").select(key, tracked)
    opened = staged.select(key, tracked).join(still_current, [key, tracked], "left_anti").select(
        key, tracked, d.alias("effective_from"), F.lit(None).cast("date").alias("effective_to"),
        F.lit(True).alias("is_current"),
    )
    keyed = _with_new_keys(opened, dim, key_col, [key])
    return closed.unionByName(keyed.select(*closed.columns))
