"""Exact duplicates by naming: texts are equal when their names are.

A text without its white space is cut into blocks of fixed size. Every distinct
block gets an integer name, then every distinct pair of adjacent names gets one,
and so on until one name is left for each document. A name is a hash cell and
the value's rank among the sorted values of that cell, so two different values
never share one. Only the first level moves text, and each task merges equal
blocks before the shuffle, so a block that stands in a third of all documents
is sent once a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import BLANKS, documents, once, release, store

BLOCK_CHARS = 4096
_KEY = ["row", "doc_id", "text_sha256"]


def _stripped(docs: DataFrame) -> DataFrame:
    """row number, doc_id, length of the original text, the text without white space and its digest."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.char_length(text).alias("n_chars"), F.regexp_replace(text, BLANKS, "").alias("_raw"))
    rows = once(rows.select("row", "doc_id", "n_chars", "_raw"), "body", F.col("_raw")).drop("_raw")
    return rows.withColumn("text_sha256", F.sha2(F.encode("body", "UTF-8"), 256))


def _named(rows: DataFrame, value: str) -> DataFrame:
    """Replace column ``value`` by ``name``: equal values get equal names, different ones different names."""
    rows = rows.withColumn("_cell", F.xxhash64(value))
    shared = store(
        rows.groupBy("_cell").agg(F.array_sort(F.collect_set(value)).alias("_values")).where(F.size("_values") > 1),
        "shared-cells",
    )  # hash cells that hold several values: none in most corpora, so the join below is a small broadcast
    rank = F.coalesce(F.array_position("_values", F.col(value)), F.lit(0)).cast("int")
    named = rows.join(shared, "_cell", "left").withColumn("name", F.struct(F.col("_cell").alias("cell"), rank.alias("rank")))
    out = store(named.drop("_cell", "_values", value), "names")
    release(shared)
    return out


def text_names(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs`` with ``n_blocks`` and ``name``; texts are equal exactly when both are."""
    cut = F.regexp_extract_all("body", F.lit("(?s).{1,%d}" % block_chars), F.lit(0))
    rows = once(_stripped(docs), "blocks", cut).select(
        *_KEY, "n_chars", F.size("blocks").alias("n_blocks"), F.posexplode_outer("blocks").alias("pos", "value")
    )
    rows = rows.withColumn("pos", F.coalesce("pos", F.lit(0)))
    level, done, width = _named(rows, "value"), [], 1
    while True:
        done.append(level.where(F.col("n_blocks") <= width).drop("pos"))
        rest = level.where(F.col("n_blocks") > width)
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)
        even = F.col("pos") % 2 == 0
        pairs = rest.groupBy(*_KEY, "n_chars", "n_blocks", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.struct(F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right")).alias("value")
        )
        level, width = _named(pairs, "value"), width * 2


def duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For each document the one that stays of all with its text.

    Texts are equal when they are the same without white space. The longest
    original text stays, then the smallest doc_id. A null text counts as empty;
    a null doc_id comes after all others. Rows repeated whole all carry the mark
    of the row that stays; ``drop_duplicates`` keeps one of them.
    """
    names = store(text_names(docs, block_chars), "text-names")
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("none"), "doc_id"))
    groups = store(names.groupBy("n_blocks", "name").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")), "groups")
    return names.join(groups, ["n_blocks", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("n_chars") == -F.col("best.n"))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns."""
    stay = duplicates(docs).where("kept").select(F.col("doc_id").alias("__keep_id"), F.col("text_sha256").alias("__keep_sha")).distinct()
    body = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, "")
    keyed = docs.withColumn("__text_sha", F.sha2(F.encode(body, "UTF-8"), 256))
    kept = keyed.join(stay, F.col("doc_id").eqNullSafe(F.col("__keep_id")) & (F.col("__text_sha") == F.col("__keep_sha")), "left_semi")
    return kept.dropDuplicates(["doc_id", "__text_sha"]).select(*docs.columns)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return duplicates(documents(spark, root))
