"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end; the stream is cut
into blocks of equal word counts. A schedule of slots says which source comes
next: the points of the golden-ratio sequence fall into the sources' shares of
the unit interval, so any stretch of the schedule holds every source close to
its share. The k-th slot of a source takes the k-th block of its stream, which
starts again when it ends.

Running totals come in two steps, totals of small cells and then sums inside
each cell, so that a source with a third of all documents is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORDS, documents, store

BLOCK_WORDS = 4096
REPEATS = 3
_GOLDEN = 0.6180339887498949  # the fractional part of the golden ratio
_CELLS = 1024


def _before(df: DataFrame, group: str, cell: Column, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the rows before each row in its group, by cell and then ``order``."""
    df = df.withColumn("_cell", cell).withColumn("_amount", amount)
    totals = df.groupBy(group, "_cell").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col(group).alias("_group"), F.col("_cell").alias("_at"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    df = df.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_at")))
    return df.withColumn(name, F.col("_start") + F.col("_inside")).drop("_cell", "_amount", "_sum", "_start", "_inside", "_group", "_at")


def source_targets(sizes: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Words each source should give: source, source_size, target, low, high (its share of the unit interval).

    ``sizes`` has source and source_size. Sources in code-point order, null last,
    weigh 1, 2, 3, 1, ... and share the total size by weight. No target exceeds
    ``repeats`` times its source; what is over goes to the others by weight. The
    level per unit of weight at which everything is given out is the largest of
    the levels found by filling the sources up in the order in which they fill.
    """
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    rows = sizes.withColumn("_weight", (n - 1) % 3 + 1).withColumn("_most", F.col("source_size") * repeats)
    fill = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = Window.partitionBy(F.lit(0))
    rows = rows.withColumn("_total", F.sum("source_size").over(everything))
    rows = rows.withColumn("_level", (F.col("_total") - full) / F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("_level", F.max("_level").over(everything))
    rows = rows.withColumn("target", F.least(F.col("_most").cast("double"), F.col("_level") * F.col("_weight")))
    share = F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last()))
    total = F.greatest(F.col("_total"), F.lit(1))
    rows = rows.withColumn("high", share / total).withColumn("low", F.col("high") - F.col("target") / total)
    return rows.select("source", "source_size", "target", "low", "high")


def schedule(targets: DataFrame, total: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The order of the mix: ``slot``, its source and ``rank``, the slot's number among those of its source."""
    cells = F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS))))
    shares = targets.where("target > 0").select("source", "low", "high", cells.alias("_part"))
    slots = targets.sparkSession.range(-(-total // block_words)).withColumnRenamed("id", "slot")
    slots = slots.withColumn("_point", (F.col("slot") + 0.5) * _GOLDEN % 1.0).withColumn("_part", F.floor(F.col("_point") * _CELLS))
    slots = slots.join(shares, "_part").where("_point >= low and _point < high").select("slot", "source")
    return _before(slots, "source", F.floor(F.col("slot") / 65536), ["slot"], F.lit(1), "rank")


def measured(docs: DataFrame, seed: int = 7) -> DataFrame:
    """doc_id, source, size in words, ``key``, a seeded hash that shuffles the documents, and ``row``, which tells repeated rows apart."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("key"), F.monotonically_increasing_id().alias("row"))


def pieces(rows: DataFrame, block_words: int = BLOCK_WORDS, repeats: int = REPEATS) -> DataFrame:
    """The mix of ``measured`` documents: one row for every piece that a slot takes.

    Adds source_size, target, ``start`` (where the document begins in its
    source's shuffled stream), ``pass`` (how often the stream had ended before),
    slot, and ``words`` taken by that slot. Documents
    of which nothing is taken have one row with null slot and 0 words. A null
    text has size 0, and null is a source of its own. The blocks of a source too
    small for a slot of the schedule have a null slot and come last.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(sizes, repeats), "targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    slots = store(schedule(targets, total, block_words), "slots")
    counts = slots.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    plan = targets.select("source", "source_size", "target", F.round("target").cast("long").alias("_want")).alias("t")
    plan = plan.join(counts.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
    plan = plan.select(
        F.col("source").alias("_source"), "source_size", "target", "_want",
        F.greatest(F.ceil(F.col("_want") / F.coalesce("_n", F.lit(1))), F.lit(1)).alias("_block"),
    )
    placed = _before(rows, "source", F.shiftright("key", 48), ["key", "size"], F.col("size"), "start")
    placed = placed.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # Each pass over the stream offers the document again; what lies below the source's target is taken.
    begin = F.col("start") + F.col("_pass") * F.col("source_size")
    end = F.least(begin + F.col("size"), F.col("_want"))
    passes = placed.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    passes = passes.withColumn("_from", begin).withColumn("_to", end).where("_pass = 0 or _to > _from")
    blocks = F.when(F.col("_to") > F.col("_from"), F.sequence(F.floor(F.col("_from") / F.col("_block")), F.floor((F.col("_to") - 1) / F.col("_block"))))
    cut = passes.withColumn("_rank", F.explode_outer(blocks))
    words = F.least("_to", (F.col("_rank") + 1) * F.col("_block")) - F.greatest("_from", F.col("_rank") * F.col("_block"))
    cut = cut.withColumn("words", F.when(F.col("_rank").isNull(), 0).otherwise(words))
    slots = slots.select(F.col("source").alias("_source"), F.col("rank").alias("_slot_rank"), "slot")
    cut = cut.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_rank") == F.col("_slot_rank")), "left")
    return cut.select("doc_id", "key", "row", "source", "size", "source_size", "target", "start", F.col("_pass").alias("pass"), "slot", "words")


def documents_taken(cut: DataFrame) -> DataFrame:
    """Sum the pieces of each document to ``taken``, and list the ``slots`` of the mix that take them, in order."""
    keys = ["doc_id", "key", "row", "source", "size", "source_size", "target", "start"]
    return cut.groupBy(*keys).agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list("slot")).alias("slots"))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents as the mix takes them, with all their columns, in the order of the schedule.

    A document comes once for each pass that takes words of it, where the first
    slot of that pass stands; the document at the edge of a source's target is
    kept whole. Any stretch of the rows so holds every source close to its
    share. Texts that are null or have no words are left out; rows without
    doc_id are mixed like all others.
    """
    taken = pieces(store(measured(docs), "sizes"), block_words).where("words > 0")
    copies = taken.groupBy("doc_id", "key", "row", "pass").agg(F.min("slot").alias("__mix_slot"), F.min("start").alias("__mix_start"))
    copies = copies.select(F.col("doc_id").alias("__mix_id"), F.col("key").alias("__mix_key"), "__mix_slot", "__mix_start")
    rows = docs.withColumn("__mix_mix_key", F.xxhash64("doc_id", "text", F.lit(7))).dropDuplicates(["doc_id", "__mix_mix_key"])
    rows = rows.join(copies, F.col("doc_id").eqNullSafe(F.col("__mix_id")) & (F.col("__mix_mix_key") == F.col("__mix_key")))
    return rows.orderBy(F.col("__mix_slot").asc_nulls_last(), "__mix_start", "__mix_key").select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document and in which slots, with its source's size and target."""
    rows = store(measured(documents(spark, root)), "sizes")
    return documents_taken(pieces(rows)).select("doc_id", "size", "source_size", "target", "taken", "slots")
