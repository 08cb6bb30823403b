"""Near duplicates: fast similarity sketches, banding, exact verification.

A sketch is filled in rounds: every shingle is thrown into one bin a round, and
a bin keeps the smallest value of the first round that reached it. After as many
rounds as there are bins, each bin left empty takes its minimum over all
shingles, so every coordinate fills, and two sketches agree in a share of their
coordinates that is concentrated around the texts' similarity. Documents whose
sketches agree in a whole band become candidates; families of candidates are
then compared on their full shingle sets. Copies are compared once, and large
families in blocks of bounded size, of which only links that join components
are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, release, store
from .components import components

SHINGLE = 5
PERCENT = 85
ROWS = 8
#: Share of the pairs at the least similarity that may have no band in common.
MISSED = 3e-6
#: Most shingles of one block in a comparison of blocks.
BLOCK_SHINGLES = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier, 2 ** 64 over the golden ratio


def bands_for(percent: int) -> int:
    """How many bands find pairs of this similarity but for a share of ``MISSED``: 40 at 85 %, 70 at 80 %."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a multiply-and-shift finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a whole text as sorted 64-bit hashes.

    A text with fewer words than ``width`` is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = _mixed(rolled * _STEP + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(rolled)


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of hashes: one number for each bin."""
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    low = np.uint64((1 << 50) - 1)
    for turn in range(2 * bins):
        thrown = _mixed(items + np.uint64((turn + 1) * int(_STEP) % 2**64))
        if turn < bins:
            value = (thrown & low) | (np.uint64(turn) << np.uint64(50))
            np.minimum.at(out, ((thrown >> np.uint64(50)) * np.uint64(bins) >> np.uint64(14)).astype(np.int64), value)
        else:
            out[turn - bins] = min(out[turn - bins], (thrown & low).min() | np.uint64(turn) << np.uint64(50))
        if out.max() != np.iinfo(np.uint64).max:
            return out
    return out


def _bands(batches: Iterator[pd.DataFrame], bands: int) -> Iterator[pd.DataFrame]:
    places = np.arange(bands, dtype=np.uint64)
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            for doc_id, text in zip(batch.doc_id[at : at + 500], batch.text[at : at + 500]):
                items = shingles(text)
                same = xxhash.xxh3_128_digest(b" ".join((text or "").encode().lower().split()))
                keys = None
                if len(items):
                    folded = places
                    for part in sketch(items, bands * ROWS).reshape(bands, ROWS).T:
                        folded = _mixed(folded * _STEP + part)
                    keys = folded.view(np.int64)
                rows.append((doc_id, len(items), same, keys))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "same", "bands"])


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch.text]
        yield pd.DataFrame({"doc_id": batch.doc_id, "family": batch.family, "n": [len(s) for s in sets], "items": [s.tobytes() for s in sets]})


def joined(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect: one for each set reached from another.

    Walks outwards from one set after the other. Each is counted against all
    sets through the shingles they share, never pair by pair.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    names, number = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(number, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(number, minlength=len(names)))
    starts, first = ends - np.diff(ends, prepend=0), np.cumsum(size) - size
    shared = (ends - starts) > 1
    waiting, links = np.ones(len(sets), bool), []
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        edge = [seed]
        while edge and waiting.any():  # once all are reached, nothing is left to link
            at = edge.pop()
            mine = number[first[at] : first[at] + size[at]]
            mine = mine[shared[mine]]
            if len(mine) * 100 < percent * size[at]:
                continue  # too few of its shingles occur elsewhere
            common = np.zeros(len(sets), np.int64)
            for name in mine:
                common[holders[starts[name] : ends[name]]] += 1
            near = np.flatnonzero(waiting & (100 * common >= percent * (size + size[at] - common)))
            waiting[near] = False
            links += [(int(ids[at]), int(ids[other])) for other in near]
            edge += near.tolist()
    return links


def _link_family(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    rows = rows.sort_values("doc_id")
    links = joined(rows.doc_id.to_numpy(), [np.frombuffer(x, np.uint64) for x in rows["items"]], percent)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def classes(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when their sets of five-word shingles, without case,
    are at least ``percent`` % alike. component_id is the smallest doc_id that links
    reach. Texts without words are linked with nothing. doc_id should be unique:
    rows that repeat one stand for one document with several texts, and what is
    like any of them joins its group. Rows without doc_id are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rows = store(texts.mapInPandas(lambda b: _bands(b, bands_for(percent)), "doc_id long, n_shingles long, same binary, bands array<long>"), "sketches")
    found = rows.where("n_shingles > 0")
    copies = store(found.groupBy("same").agg(F.min("doc_id").alias("first")), "copies")
    same = found.select("doc_id", "same").join(copies, "same").where("doc_id > first").select("first", "doc_id")
    # One document of each text takes part; every member of a band is tied to the band's first one.
    singles = found.join(copies.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    banded = singles.select("doc_id", F.explode("bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    ties = components(banded.join(firsts, "band").select("first", "doc_id"))
    family = ties.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    family = store(family.union(family.select("family", "family").distinct()), "families")
    # Families are cut into blocks by size; every two blocks of a family meet in one task.
    weight = found.select("doc_id", "n_shingles").join(family, "doc_id").groupBy("family").agg(F.sum("n_shingles").alias("total"))
    parts = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("parts")
    sets = texts.join(family, "doc_id").mapInPandas(_blocks, "doc_id long, family long, n long, items binary")
    placed = sets.join(weight.select("family", parts), "family").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.withColumn("pair", F.struct("family", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")))
    links = met.select("pair", "doc_id", "items").groupBy("pair").applyInPandas(lambda rows: _link_family(rows, percent), "a long, b long")
    reached = components(links.union(same)).withColumnRenamed("node", "_node")
    out = rows.join(reached, rows.doc_id == reached["_node"], "left")
    root = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", root.alias("component_id"), (root == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows without doc_id can't be compared by id and stay.
    """
    gone = classes(docs, percent).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return classes(documents(spark, root))
