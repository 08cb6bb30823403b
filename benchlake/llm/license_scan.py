"""Licence notices in texts: MinHash bands retrieve templates, containment verifies them.

A notice is known by its runs of five words, or by all its words where it has
fewer. Templates fall into scales by length, the powers of two. Each scale has
overlapping windows of twice its length, so that every notice lies whole in one
of them. A window's sketch is taken over the runs that templates of its scale
know, as no other run can count for them. A template is a candidate where one
of the sketch's minima is its own; then the exact share of its runs that stand
in the window decides.

A template that a window holds to four fifths makes up at least 0.19 of the
window's and its own runs together, so all 64 bands miss it with a probability of at most 2 in a million.
A short notice with nothing else around it is never missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, once

_GNU = [
    ("GPL-2.0", "GNU General Public License", "GPL", "2"),
    ("GPL-3.0", "GNU General Public License", "GPL", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "LGPL", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "LGPL", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "AGPL", "3"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Common licence notices, by SPDX identifier.
NOTICES = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "under the MIT License"),
    ("MIT", "terms of the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-2-Clause", "BSD 2-Clause"),
    ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSL-1.0", "Boost Software License 1.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License v. 2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("OFL-1.1", "SIL Open Font License, Version 1.1"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    *((f"CC-{kind}-{v}", text) for kind, name in _CREATIVE_COMMONS.items() for v in ("2.0", "2.5", "3.0", "4.0") for text in (
        f"CC {kind} {v}", f"Creative Commons {name} {v}", f"creativecommons.org/licenses/{kind}/{v}",
    )),
    *((licence, text) for licence, name, short, v in _GNU for text in (
        f"{name} version {v}", f"{name} v{v}", f"under the {short}v{v}", f"under the {short} v{v}", f"SPDX-License-Identifier: {short}-{v}",
        f"under the terms of the {name} as published by the Free Software Foundation, either version {v} of the License",
    )),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in (
        "Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib", "Unlicense", "BSL-1.0", "MPL-2.0", "EPL-2.0", "OFL-1.1", "CC0-1.0",
    )),
]
SHINGLE = 5
CONTAINED = 0.8
#: Sketches have so many minima, each a band by itself.
BANDS = 64


def _worded(df: DataFrame) -> DataFrame:
    """Add ``words``, the hashes of the words of the column text, in order."""
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return once(df, "words", F.transform(found, lambda w: F.xxhash64(w)))


def _run(at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get("words", at + k) for k in range(width)])


def _starts(width: int) -> Column:
    """Where the runs of ``width`` words begin; none in shorter texts."""
    return F.when(F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width)).otherwise(F.array().cast("array<int>"))


def _hits(width: int, keys: list[int]) -> Column:
    """Where runs of ``width`` words with a hash among ``keys`` begin, and the hashes."""
    at = F.filter(_starts(width), lambda i: _run(i, width).isin(keys))
    return F.transform(at, lambda i: F.struct(i.alias("at"), _run(i, width).alias("shingle")))


def _bands(shingles: Column) -> Column:
    """The MinHash sketch of an array of hashes."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda i: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, i))))


def templates(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """template number, licence, width, scale and distinct shingles of each notice, from a few words to a whole licence.

    A notice shorter than a shingle is one shingle of its own width. The scale
    is the least power of two that is not below the number of its word runs.
    """
    rows = _worded(spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "template int, licence string, text string"))
    if rows.where(F.size("words") == 0).count():
        raise ValueError("a notice needs words")
    shingles = F.transform(_starts(SHINGLE), lambda i: _run(i, SHINGLE))
    for width in range(1, SHINGLE):
        shingles = F.when(F.size("words") == width, F.array(_run(F.lit(0), width))).otherwise(shingles)
    scale = F.pow(F.lit(2), F.ceil(F.log2(F.size(shingles).cast("double")))).cast("int")
    return rows.select("template", "licence", F.least(F.size("words"), F.lit(SHINGLE)).alias("width"), scale.alias("scale"), F.array_distinct(shingles).alias("shingles"))


def _windows(docs: DataFrame, known: DataFrame, keys: dict[int, set[int]]) -> DataFrame:
    """row, doc_id, scale, start and hits (at, shingle) of every window with a run that templates of its scale know."""
    hits = F.concat(*[_hits(width, sorted(keys[width])) for width in sorted(keys)])
    rows = _worded(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()))
    rows = rows.select("row", "doc_id", F.explode(hits).alias("hit")).select("row", "doc_id", "hit.at", "hit.shingle")
    rows = rows.join(F.broadcast(known.select("shingle", "scale").distinct()), "shingle")
    last = F.floor(F.col("at") / F.col("scale")) * F.col("scale")
    rows = rows.withColumn("start", F.explode(F.array_distinct(F.array(last, F.greatest(last - F.col("scale"), F.lit(0))))))
    return rows.groupBy("row", "doc_id", "scale", "start").agg(F.collect_list(F.struct("at", "shingle")).alias("hits"))


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document and licence: doc_id, licence, containment and first_word.

    containment is the share of the best-matching notice's shingles that stand
    together in the text, at least 0.8; first_word is the number of the first
    word, from 0, of the first match. Case and punctuation don't count. Null texts match
    nothing; rows that repeat a doc_id are reported together.
    """
    spark = docs.sparkSession
    rows = templates(spark, notices or NOTICES).collect()  # as many as there are notices
    keys: dict[int, set[int]] = {}
    for row in rows:
        keys.setdefault(row.width, set()).update(row.shingles)
    known = spark.createDataFrame(rows, "template int, licence string, width int, scale int, shingles array<long>")
    held = known.select("template", "licence", "scale", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    bands = known.select("template", "scale", F.posexplode(_bands(F.col("shingles"))).alias("band", "low"))
    place = ["row", "doc_id", "scale", "start"]
    windows = _windows(docs, held, keys)
    lows = windows.select(*place, "hits", F.posexplode(_bands(F.col("hits.shingle"))).alias("band", "low"))
    candidates = lows.join(F.broadcast(bands), ["scale", "band", "low"]).groupBy(*place, "template").agg(F.first("hits").alias("hits"))
    runs = candidates.select(*place, "template", F.explode("hits").alias("hit")).select(*place, "template", "hit.at", "hit.shingle")
    together = runs.join(F.broadcast(held.drop("scale")), ["template", "shingle"]).groupBy(*place, "template", "licence", "size")
    found = together.agg((F.size(F.collect_set("shingle")) / F.col("size")).alias("containment"), F.min("at").alias("at"))
    found = found.where(F.col("containment") >= CONTAINED)
    return found.groupBy("doc_id", "licence").agg(F.max("containment").alias("containment"), F.min("at").alias("first_word"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return find_notices(documents(spark, root))
