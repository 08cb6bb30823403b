"""Document fingerprints from spot signatures.

Common words such as articles and prepositions are spread evenly over running
text. Each of them, with the two content words that follow, makes a signature,
and a document's fingerprint is the set of its signatures. Where common words
are far apart, the words between them are signatures themselves. Two fingerprints are
compared by their Jaccard similarity, which the smaller set's size over the
larger's bounds from above: fingerprints fall into classes of length, and those
more than one class apart need no comparison.
The class is given for such searches; this module itself compares neighbours only.

To see how a fingerprint reacts to an edit, every document is also compared
with itself after half of it was replaced by the next document's text.
"""

from __future__ import annotations

import base64
import hashlib
import math
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents

#: Words that start a signature: frequent function words of English, German, French and Spanish.
ANCHORS = frozenset(
    "a an and are as at be by for from in is it of on that the this to was with "
    "das dem den der des die ein eine er ist mit nicht sich und von zu "
    "au aux de des du en est et la le les par pas que qui un une "
    "al con del el los las no por se su y".split()
)
CHAIN = 2
#: A signature's common word speaks for so many words behind it.
REACH = 8
#: Least similarity at which a comparison matters; it sets the width of the length classes.
LEAST = 0.8
#: Neighbouring documents meet in chunks of about this many, in at most MOST_CHUNKS.
CHUNK_DOCS, MOST_CHUNKS = 4096, 16384


class WordHashes(dict):
    """Hashes of words without outer punctuation: odd for common words, 0 for mere punctuation."""

    room = 1_000_000

    def __missing__(self, raw: str) -> int:
        if len(self) >= self.room:
            self.clear()
        word = raw.lower().strip(string.punctuation)
        self[raw] = value = (xxhash.xxh3_64_intdigest(word) >> 2 << 2) + (1 if word in ANCHORS else 2) if word else 0
        return value


def signatures(text: str, hashes_of: WordHashes) -> np.ndarray:
    """The sorted distinct signatures of a whole text as 32-bit numbers.

    A common word makes a signature if two content words follow. Every word
    without such a common word among the last eight before it is a signature
    by itself. A text without words has none.
    """
    words = text.split()
    hashes = np.fromiter(map(hashes_of.__getitem__, words), np.uint64, len(words))
    hashes = hashes[hashes > 0]
    common = hashes % np.uint64(2) == 1
    content, anchors = np.flatnonzero(~common), np.flatnonzero(common)
    follow = np.searchsorted(content, anchors)
    whole = follow + CHAIN <= len(content)
    anchors, follow = anchors[whole], follow[whole]
    places = np.arange(len(hashes))
    last = np.concatenate([[-REACH - 1], anchors])[np.searchsorted(anchors, places, side="right")]
    alone = hashes[places - last > REACH]
    chain = hashes[anchors]
    for k in range(CHAIN):
        chain = (chain ^ (chain >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + hashes[content[follow + k]]
    marks = np.concatenate([chain * np.uint64(0xD6E8FEB86659FD93), alone])
    return np.unique((marks >> np.uint64(32)).astype("<u4"))


def length_class(size: int) -> int:
    """Sets whose classes differ by more than one are less than LEAST alike."""
    return int(math.log(size) / -math.log(LEAST)) if size else -2


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints, or 0 where their sizes alone keep it below ``least``."""
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def encoded(marks: np.ndarray) -> str:
    """A fingerprint as text: its signatures in order, in base 64."""
    return base64.b64encode(marks.tobytes()).decode()


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the one behind it in its chunk; rows come in order."""
    held, known = None, WordHashes()
    for batch in batches:
        rows = []
        for chunk, guest, doc_id, text in zip(batch.chunk, batch.guest, batch.doc_id, batch.text):
            now = (chunk, guest, doc_id, text, signatures(text, known))
            if held and held[0] == chunk and not held[1]:
                _, _, own_id, own, marks = held
                half = len(own) // 2
                edited = own[: len(own) - half] + text[:half]
                after = signatures(edited, known)
                rows.append((
                    own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), encoded(marks), encoded(after),
                    likeness(marks, after), likeness(marks, now[4]), length_class(len(marks)),
                ))
            held = now
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in _SCHEMA.split(", ")])
        yield out.astype({"doc_id": "Int64"})


_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, length_class int"
)


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare both and the next document's.

    Documents follow each other by descending doc_id, the first after the last;
    null ids come last and rows with equal ids follow by text. A null text
    counts as empty. The rows are cut into chunks of neighbouring ids, and each
    chunk also gets the first document of the next one.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("at"))
    chunks = min(MOST_CHUNKS, -(-rows.count() // CHUNK_DOCS))
    cuts = docs.select(F.col("doc_id").cast("long")).approxQuantile("doc_id", [i / chunks for i in range(1, chunks)], 0.2 / chunks) if chunks > 1 else []
    bounds = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def chunk_of(at: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, at.to_numpy(), side="left")).astype("int32")

    heads = rows.select("at").withColumn("chunk", chunk_of("at")).groupBy("chunk").agg(F.max("at").alias("head")).orderBy("chunk").collect()
    before = {row.head: heads[i - 1].chunk for i, row in enumerate(heads)}

    @F.pandas_udf("int")
    def also_in(at: pd.Series) -> pd.Series:
        return at.map(before).astype("Int32")

    own = F.struct(chunk_of("at").alias("chunk"), F.lit(False).alias("guest"))
    guest = F.struct(also_in("at").alias("chunk"), F.lit(True).alias("guest"))
    placed = rows.select("doc_id", "text", "at", F.explode(F.array(own, guest)).alias("place")).where("place.chunk is not null")
    placed = placed.select("place.chunk", "place.guest", "doc_id", "at", "text").repartition(max(1, len(heads)), "chunk")
    ordered = placed.sortWithinPartitions("chunk", "guest", F.desc("at"), "text")
    return ordered.select("chunk", "guest", "doc_id", "text").mapInPandas(_compare, _SCHEMA)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and how they react to edits."""
    return compare_neighbours(documents(spark, root))
