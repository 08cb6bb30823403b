"""Secrets in texts, with corpus-wide ownership of what they hold.

Fixed patterns find assignments, access keys and hex strings. Looser candidates,
long strings that mix letters and digits, are judged by who owns them: their
hashes are counted by distinct documents and distinct sources over the whole
corpus. A string that several sources carry is a copied example; one that a
single source owns looks live and is reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, once, store

#: Kind, pattern, the group whose length decides, and its least length; kinds are listed in this order.
KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
OWNED = ("owned", r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{20,}", 0, 20)


def _spans(kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind as kind, start, end and value; places count code points, the end excluded.

    The text between the matches gives their places: a match starts behind all
    earlier gaps and matches.
    """
    gaps, found, values = (f(F.col("text"), F.lit(pattern), *rest) for f, rest in (
        (F.split, (-1,)), (F.regexp_extract_all, (F.lit(0),)), (F.regexp_extract_all, (F.lit(group),))
    ))
    state = "struct<at:int,spans:array<struct<kind:string,start:int,end:int,value:string>>>"
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("match"), values.alias("value"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"))
        keep = F.coalesce(F.char_length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans")).cast(state)

    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans")).cast(state)
    spans = F.aggregate(parts, start, step, lambda acc: acc["spans"])
    return F.when(F.col("text").rlike(pattern), spans).otherwise(empty)


def _listed(spans: Column) -> Column:
    """kind:start:end, comma-joined, by start and then in the order of the kinds."""
    order = F.create_map(*[F.lit(x) for i, k in enumerate([*KINDS, OWNED]) for x in (k[0], i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]], s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per span: doc_id, key, kind, start, end, value, and who owns the value.

    ``key`` tells rows with the same doc_id apart. n_documents and n_sources are
    counted over the whole corpus; ``copied`` marks values that more than one
    source carries. Null texts and null sources are allowed; a null source owns
    nothing and adds none to n_sources.
    """
    found = scan(docs).select("doc_id", "key", "source", F.explode("spans").alias("span"))
    return owned(found).select("doc_id", "key", "span.*", "n_documents", "n_sources", (F.col("n_sources") > 1).alias("copied"))


def scan(docs: DataFrame) -> DataFrame:
    """Every document with the spans of all patterns, looser candidates included."""
    rows = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text", "source").alias("key"))
    rows = once(rows, "spans", F.concat(*[_spans(*kind) for kind in [*KINDS, OWNED]]))
    return store(rows.select("doc_id", "key", "source", "spans"), "secret-spans")


def owned(found: DataFrame) -> DataFrame:
    """Add how many documents and how many sources hold each span's value.

    Values are counted by source first, so a string copied all over the corpus
    arrives as one row for each task and source.
    """
    found = found.withColumn("hash", F.xxhash64(F.col("span.value")))
    by_source = found.groupBy("hash", "source").agg(F.approx_count_distinct("key", 0.02).alias("n"))
    owners = by_source.groupBy("hash").agg(F.sum("n").alias("n_documents"), F.count("source").alias("n_sources"))
    return found.join(store(owners, "owners"), "hash")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    ``spans`` adds candidates that a single source owns to those of the fixed
    patterns; n_copied counts the spans whose value several sources carry.
    """
    rows = scan(documents(spark, root))
    found = owned(rows.select("doc_id", "key", "source", F.explode("spans").alias("span")))
    fixed = [k for k, *_ in KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(fixed))
    copied = F.sum(F.when(F.col("span.kind").isin(fixed) & (F.col("n_sources") > 1), 1).otherwise(0))
    live = found.groupBy("doc_id", "key").agg(
        F.collect_set(F.when((F.col("span.kind") == OWNED[0]) & (F.col("n_sources") <= 1), F.col("span"))).alias("live"), copied.alias("n_copied")
    )
    live = live.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "live", "n_copied")
    rows = rows.join(live, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    alone = F.filter(F.coalesce("live", F.slice("spans", 1, 0)), lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return rows.select(
        "doc_id", *[count(k) for k in fixed],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.concat(base, alone)).alias("spans"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )
