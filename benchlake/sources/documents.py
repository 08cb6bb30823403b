"""Parsing landed snapshot documents and profiling them.

A landed file is one row of ``landed_files`` whose ``content`` holds the
document text. Parsing is a column expression, so documents are parsed where
they are stored, in parallel, and no document passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_values as jv
from ..session import materialize


def parse_documents(landed: DataFrame) -> DataFrame:
    """Add ``top`` (the members of the document) and ``data`` (the members of its data member).

    ``top`` is NULL unless the content is exactly one JSON object; ``data`` is NULL
    unless ``data`` is an object. The parsed value comes out of a generator, so
    filters on it further up the plan read the parsed column instead of parsing
    the text again.
    """
    # The parser stops after the first value. Read as the first of two array members, of which
    # the second is the content's own hash, a text passes only if it is one whole value.
    mark = F.xxhash64("content")
    doc = jv.parse(F.concat(F.lit("["), F.col("content"), F.lit(","), mark.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(doc, "$[1]", "bigint") == mark) & F.try_variant_get(doc, "$[2]", "string").isNull()
    top = F.when(whole, F.try_variant_get(doc, "$[0]", jv.OBJECT))
    parsed = landed.select("*", F.inline_outer(F.array(F.struct(top.alias("top")))))
    return parsed.withColumn("data", jv.as_object(jv.member(F.col("top"), "data")))


def parse_ok(col: str = "top") -> Column:
    return F.col(col).isNotNull()


def parse_profile(landed: DataFrame) -> DataFrame:
    """Per landed file: whether it is one JSON object, its member and data-key counts."""
    docs = parse_documents(landed)
    ok = parse_ok()
    return docs.select(
        "path",
        "source_name",
        "ingestion_date",
        ok.alias("parse_ok"),
        F.when(ok, F.size("top")).cast("int").alias("top_level_fields"),
        F.when(F.col("data").isNotNull(), F.size("data")).cast("int").alias("data_keys"),
    )


def document_metadata(landed: DataFrame) -> DataFrame:
    """Header fields and the sorted industry keys of every parsed document."""
    docs = parse_documents(landed).where(parse_ok())
    top = F.col("top")
    cell_n = jv.member(top, "min_cell_n")
    min_sample = F.when(cell_n.isNotNull(), jv.integer(cell_n)).otherwise(
        jv.integer(jv.member(top, "min_n_per_cell"))
    )
    keys = F.when(F.col("data").isNotNull(), F.array_sort(F.map_keys("data")))
    return docs.select(
        "path",
        "source_name",
        "ingestion_date",
        jv.text(jv.member(top, "generated_at")).alias("generated_at"),
        jv.text(jv.member(top, "schema_version")).alias("schema_version"),
        min_sample.alias("min_sample"),
        jv.integer_list(jv.member(top, "year_range")).alias("year_range"),
        F.when(keys.isNotNull(), F.size(keys)).cast("int").alias("data_key_count"),
        keys.alias("data_keys"),
    )


def document_structure(landed: DataFrame) -> DataFrame:
    """Per source, field path and JSON type: files that have it, occurrences, first and last date.

    Objects are opened level by level until none is left, so any depth counts. Of
    each level only the members' places and the objects among them are stored.
    The two levels below ``data`` are named by data and count as ``*``.
    """
    value = F.col("value")
    is_object, is_array = jv.as_object(value).isNotNull(), F.try_variant_get(value, "$", "array<variant>").isNotNull()
    scalar = F.when(jv.kind(value) == "STRING", "string").when(jv.kind(value) == "BOOLEAN", "boolean").otherwise("number")
    json_type = F.when(F.is_variant_null(value), "null").when(is_object, "object").when(is_array, "array").otherwise(scalar)
    base = ["source_name", "path", "ingestion_date"]
    level = parse_documents(landed).where(parse_ok()).select(*base, F.lit(None).cast("string").alias("field_path"), F.lit(False).alias("in_data"), F.col("top").alias("members"))
    depth, out = 0, None
    while True:
        name = F.when(F.col("in_data") & F.lit(depth in (1, 2)), "*").otherwise(F.col("key"))
        in_data = F.col("key") == "data" if depth == 0 else F.col("in_data")
        each = level.select(*base, "field_path", "in_data", F.explode_outer("members").alias("key", "value")).where("key is not null")
        named = each.select(*base, F.concat_ws(".", "field_path", name).alias("field_path"), in_data.alias("in_data"), json_type.alias("json_type"), F.when(json_type == "object", value).alias("value"))
        stored = materialize(named, "members")
        found = stored.select(*base, "field_path", "json_type")
        out = found if out is None else out.unionByName(found)
        level = stored.where("json_type = 'object'").select(*base, "field_path", "in_data", jv.as_object(value).alias("members"))
        depth += 1
        if not level.limit(1).count():
            break
    per_file = out.groupBy(*base, "field_path", "json_type").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("source_name", "field_path", "json_type").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("occurrences"),
        F.min("ingestion_date").alias("first_date"), F.max("ingestion_date").alias("last_date"))
