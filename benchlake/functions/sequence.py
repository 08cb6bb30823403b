"""Consecutive integer numbering without funnelling rows through one task.

Rows are tagged with ``monotonically_increasing_id`` (partition index in the
upper bits, position in the lower 33 bits), the tagged rows are written once to
the shared folder so the tags cannot change on recomputation, and each
partition's offset is the count of rows in the partitions before it. The
offsets table has one row per partition, so broadcasting it is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    name: str,
    order: Sequence[str | Column] | None = None,
    start: int | Column = 1,
) -> DataFrame:
    """Add column ``name`` numbering the rows start, start+1, ...

    With ``order``, numbers follow that total order (a distributed range sort);
    without it, every row still gets a distinct consecutive number. ``start`` may
    be a column, such as an existing maximum key plus one.
    """
    if order:
        df = df.orderBy(*order)
    from ..session import materialize

    tagged = materialize(df.withColumn("_seq_tag", F.monotonically_increasing_id()), "numbered")
    part = F.shiftrightunsigned("_seq_tag", 33)
    sizes = tagged.groupBy(part.alias("_seq_part")).agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_seq_part", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), part == offsets["_seq_part"], "left").withColumn(
        name,
        (start_col + offsets["_seq_off"] + F.col("_seq_tag").bitwiseAND(F.lit(_LOW_BITS))).cast("int"),
    )
    return numbered.drop("_seq_tag", "_seq_part", "_seq_off")


def number_within(df: DataFrame, name: str, group: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Add column ``name`` numbering each group's rows 1, 2, ... in ``order``.

    One distributed sort numbers all rows; each group's first number is taken
    off again, so no task has to hold a whole group.
    """
    numbered = number_rows(df, "_seq_n", order=[*group, *order])
    starts = numbered.groupBy(*[F.col(g).alias(f"_seq_{g}") for g in group]).agg(F.min("_seq_n").alias("_seq_start"))
    same = [F.col(g).eqNullSafe(F.col(f"_seq_{g}")) for g in group]
    out = numbered.join(starts, same).withColumn(name, (F.col("_seq_n") - F.col("_seq_start") + 1).cast("int"))
    return out.select(*df.columns, name)


def number_by_key(
    df: DataFrame,
    name: str,
    key: Sequence[str],
    start: int | Column = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Add column ``name`` with distinct consecutive integers from ``start``, one per row.

    Rows must be unique on ``key``. Rows are spread over hash buckets of the key
    and numbered within their bucket in key order; each bucket's offset is the
    number of rows in the buckets before it. The result depends only on the
    data, so it can be recomputed at any time, and no task sees more than one
    bucket.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(n))
    tagged = df.withColumn("_seq_bucket", bucket)
    local = F.row_number().over(Window.partitionBy("_seq_bucket").orderBy(*[F.col(k) for k in key]))
    sizes = tagged.groupBy("_seq_bucket").agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_seq_bucket").alias("_seq_b"), F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.withColumn("_seq_local", local).join(
        F.broadcast(offsets), F.col("_seq_bucket") == F.col("_seq_b")
    )
    return numbered.withColumn(
        name, (start_col + F.col("_seq_off") + F.col("_seq_local") - 1).cast("int")
    ).drop("_seq_bucket", "_seq_b", "_seq_off", "_seq_local")
