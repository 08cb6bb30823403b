"""Near duplicates by similarity fingerprints of 64 bits.

Two fingerprints that differ in at most 4 bits agree in at least 4 of 8 blocks
of 8 bits, so all pairs to compare share one of 70 keys, each made of 4 blocks.
Among the fingerprints of a key, a table of their distances to fixed reference
fingerprints discards pairs: where two distances to one reference differ by more
than 4, so do the fingerprints themselves. What survives is compared bit by bit.
Only distinct fingerprints take part, however many documents share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, store
from .components import components

SHINGLE = 4
SEED = 42
#: Most bits in which linked fingerprints differ, and the blocks that they are cut into.
BITS = 4
BLOCKS = 8
#: Fixed reference fingerprints; their bits have no pattern.
REFERENCES = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(16)], np.uint64)
#: Keys with up to this many fingerprints are compared side by side, larger ones by walking outwards.
FEW = 8
#: Shingles whose bits are counted at a time.
PORTION = 1 << 16


def fingerprint(text: str | None) -> int:
    """The bits set in over half of the hashes of all shingles of a whole text; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(SHINGLE, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    line, starts = b" ".join(words), np.concatenate([[0], ends[:-1]])
    places = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in places), "<u8", len(words) - width + 1)
    count = np.zeros(64, np.int64)
    for at in range(0, len(hashes), PORTION):
        part = hashes[at : at + PORTION].view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = np.array([fingerprint(t) for t in batch.text], np.uint64).view(np.int64)
        yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64").array, "fingerprint": found})


def block_masks(bits: int = BITS, blocks: int = BLOCKS) -> list[int]:
    """Masks of all choices of blocks of which one must be equal in fingerprints that differ in ``bits`` bits."""
    width = 64 // blocks
    masks = [sum(((1 << width) - 1) << (width * b) for b in kept) for kept in combinations(range(blocks), blocks - bits)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def similar(prints: np.ndarray, table: np.ndarray, a, b, bits: int) -> np.ndarray:
    """Which pairs of positions are linked: pivot distances discard most, the rest is compared bit by bit."""
    near = np.flatnonzero((np.abs(table[a] - table[b]) <= bits).all(axis=-1))
    a, b = np.broadcast_arrays(a, b)
    return near[np.bitwise_count(prints[a[near]] ^ prints[b[near]]) <= bits]


def _walk(prints: np.ndarray, table: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect what similar pairs connect, one for each fingerprint reached from another."""
    links, waiting = [], np.arange(len(prints))
    while len(waiting):
        edge, waiting = [waiting[0]], waiting[1:]
        while edge and len(waiting):
            at = edge.pop()
            near = similar(prints, table, at, waiting, bits)
            links += [(at, other) for other in waiting[near]]
            edge += waiting[near].tolist()
            waiting = np.delete(waiting, near)
    return links


def linked(keys: np.ndarray, prints: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Pairs of fingerprints, in rows, that connect all similar ones among those with equal keys; keys are sorted."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.diff(np.r_[first, len(keys)])
    run = np.repeat(np.arange(len(first)), size)
    table = np.bitwise_count(prints[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    out = [np.zeros((0, 2), np.uint64)]
    few = (size > 1) & (size <= FEW)
    for step in range(1, FEW):
        a = np.flatnonzero(few[run[:-step]] & (run[:-step] == run[step:])) if step < len(run) else np.zeros(0, np.int64)
        a = a[similar(prints, table, a, a + step, bits)] if len(a) else a
        out.append(np.stack([prints[a], prints[a + step]], axis=1))
    for r in np.flatnonzero(size > FEW):
        part = slice(first[r], first[r] + size[r])
        pairs = np.array(_walk(prints[part], table[part], bits), np.int64).reshape(-1, 2)
        out.append(prints[part][pairs])
    return np.concatenate(out)


def _links(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Link fingerprints that come sorted by key; a key may go on in the next batch."""
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def frame(done: int) -> pd.DataFrame:
        pairs = linked(keys[:done], prints[:done], bits).view(np.int64) if done else np.zeros((0, 2), np.int64)
        return pd.DataFrame(pairs, columns=["a", "b"]).drop_duplicates()

    for batch in batches:
        keys = np.concatenate([keys, batch.key.to_numpy()])
        prints = np.concatenate([prints, batch.fingerprint.to_numpy().view(np.uint64)])
        done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        yield frame(done)
        keys, prints = keys[done:], prints[done:]
    yield frame(len(keys))


def similar_fingerprints(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of column ``fingerprint`` differing in at most ``bits`` bits."""
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m")) for i, m in enumerate(block_masks(bits))])
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(masks).alias("mask"))
    keyed = keyed.select(F.xxhash64("mask.i", F.col("fingerprint").bitwiseAND(F.col("mask.m"))).alias("key"), "fingerprint")
    dealt = keyed.repartition("key").sortWithinPartitions("key")
    return dealt.mapInPandas(lambda b: _links(b, bits), "a long, b long")


def classes(docs: DataFrame, bits: int = BITS) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents are linked when their fingerprints differ in at most ``bits``
    bits; component_id is the smallest doc_id that links reach. Null and empty
    texts have the fingerprint zero and are linked like others. Every row
    counts, also repeated ones and those without doc_id; a component without
    any doc_id has none either.
    """
    prints = store(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    reached = components(similar_fingerprints(prints, bits)).select(F.col("node").alias("fingerprint"), "component")
    grouped = firsts.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and the group of near duplicates of every document."""
    return classes(documents(spark, root))
