"""Packing tokenised documents into training sequences of fixed length.

Documents are tokenised on the executors and spread over random groups of
bounded size. Stretches that fill a whole sequence are done at once; the rests
are packed by first-fit decreasing, where a tournament tree over the bins'
free room finds the first bin that fits. Gaps that remain are filled with
pieces of the emptiest bins, and the last bin of a group is cut into lengths
that are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents

LENGTH = 2048
END_ID = 1
GROUP_DOCS = 8192
#: Text that a task splits into words at a time.
PORTION_CHARS = 1 << 20
#: New words that are encoded at a time.
AT_ONCE = 5_000
TOKENIZER = "word_bpe_49k.json"
#: Where the tokenizer cuts a word in lower case: endings after an apostrophe, letters, single digits, and other signs.
_PARTS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9]+")
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers that drop white space and case, so that a text's ids are those of its
    words one after the other. Words with digits or signs are put together from
    their parts. About ``room`` words are remembered.
    """

    def __init__(self, path: str, room: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.room = Tokenizer.from_file(path), room
        vocabulary = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_special = re.compile(b"|".join(special) or b"(?!)").search
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, words: set[bytes]) -> None:
        new = words.difference(self.number)
        if len(self.number) + len(new) > self.room:
            self.forget()
            new = words
        single, other, cut = [], [], {}
        for word in new:
            if word.isalpha() and word.islower():
                single.append(word)
            elif word.isascii() and not self.has_special(word):
                cut[word] = _PARTS.findall(word.lower())
            else:
                (single if word.decode().lower().isalpha() else other).append(word)
        parts = set(chain.from_iterable(cut.values())).difference(self.number, single)
        single += parts
        found = [self._single(single[at : at + AT_ONCE]) for at in range(0, len(single), AT_ONCE)]
        found += [self._each(other[at : at + AT_ONCE]) for at in range(0, len(other), AT_ONCE)]
        self._add(single + other, found)
        cut = {word: found for word, found in cut.items() if word not in parts}
        if cut:
            at = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut.values())), np.int64)
            starts = np.cumsum([0, *map(len, cut.values())])[:-1]
            self._add(list(cut), [(np.add.reduceat(self.size[at], starts), self._ids(at))])

    def _add(self, words: list[bytes], found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.number.update(zip(words, range(len(self.size), len(self.size) + len(words))))
        self.size = np.concatenate([self.size, *(size for size, _ in found)])
        self.first = np.cumsum(self.size) - self.size
        self.ids = np.concatenate([self.ids, *(ids for _, ids in found)])

    def _single(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all ids. Words that aren't cut are encoded as one text: each ends with its only end-of-word id."""
        ids = np.array(self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.is_end[ids])
        # A letter that the tokenizer doesn't know as one only adds ends, so equal numbers mean one for each word.
        return (np.diff(ends, prepend=-1), ids) if len(ends) == len(words) else self._each(words)

    def _each(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return size, np.fromiter(chain.from_iterable(found), np.uint32, size.sum())

    def encode(self, words: list[bytes]) -> np.ndarray:
        return self._ids(np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)))

    def _ids(self, at: np.ndarray) -> np.ndarray:
        size = self.size[at]
        shift = np.repeat(self.first[at] - (np.cumsum(size) - size), size)
        return self.ids[shift + np.arange(len(shift))]


@lru_cache(maxsize=1)
def _encoder(path: str, changed: int) -> WordEncoder:
    """The encoder of a process, so that its later tasks know the words of earlier ones; ``changed`` is the file's time."""
    return WordEncoder(path)


class FirstFit:
    """Bins of equal capacity; a tournament tree holds the most free room below each node."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def put(self, length: int) -> int:
        """Place an item in the first bin with room and return the bin's number."""
        node, free = 1, self.free
        while node < self.leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bin_, free[node] = node - self.leaves, free[node] - length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return bin_


def arrange(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, first id, ids) that hold every id of every item once, with next to no padding."""
    tree = FirstFit(len(lengths), capacity)
    bins: list[list[tuple[int, int, int]]] = [[] for _ in lengths]
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        bins[tree.put(lengths[item])].append((item, 0, lengths[item]))
    room = {b: capacity - sum(n for *_, n in bins[b]) for b in range(len(bins)) if bins[b]}
    order = sorted(room, key=lambda b: (room[b], b))  # fullest first; the emptiest give their pieces away
    loose: list[tuple[int, int, int]] = []
    sequences = []

    def take(amount: int) -> list[tuple[int, int, int]]:
        out = []
        while amount:
            item, start, n = loose.pop()
            if n > amount:
                loose.append((item, start + amount, n - amount))
            out.append((item, start, min(n, amount)))
            amount -= out[-1][2]
        return out

    low, high, held = 0, len(order) - 1, 0
    while low <= high:
        gap = room[order[low]]
        if gap > held and high > low:
            loose += bins[order[high]]
            held += capacity - room[order[high]]
            high -= 1
        elif gap > held:  # the last bin can't be filled: it goes with what is loose
            loose += bins[order[low]]
            held += capacity - gap
            low += 1
        else:
            sequences.append(bins[order[low]] + take(gap))
            held -= gap
            low += 1
    while held:
        part = min(capacity, 1 << (held.bit_length() - 1))
        sequences.append(take(part))
        held -= part
    return sequences


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut batches into runs of rows with about PORTION_CHARS of text, which bounds the words held at once."""
    for batch in batches:
        behind = np.cumsum([len(t or "") for t in batch.text])
        for _, rows in batch.groupby(behind // PORTION_CHARS):
            yield rows


def _rests(batches: Iterator[pd.DataFrame], path: str, length: int, end_id: int) -> Iterator[pd.DataFrame]:
    encoder = _encoder(path, os.stat(path).st_mtime_ns)
    for batch in _portions(batches):
        texts = [(t or "").encode().split() for t in batch.text]
        encoder.learn(set().union(*texts))
        rows = []
        for doc_id, words in zip(batch.doc_id, texts):
            ids = np.append(encoder.encode(words), np.uint32(end_id)).astype("<u4")
            for start in range(0, len(ids), length):
                part = ids[start : start + length].tobytes()
                rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), len(ids), part if len(part) < 4 * length else None))
        out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])
        yield out.astype({"doc_id": "Int64"})


def _pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Sequences of one group, numbered from its own range."""
    rows = rows.sort_values(["doc_id", "start", "ids_crc32", "length"], ignore_index=True)
    first = int(rows["group"].iloc[0]) << 32
    whole = rows.ids.isna()
    full = rows[whole].assign(sequence_id=first + np.arange(whole.sum()), offset=0)
    rest = rows[~whole].reset_index(drop=True)
    out = []
    for k, sequence in enumerate(arrange(rest.length.tolist(), capacity)):
        offset = 0
        for item, start, n in sequence:
            crc = zlib.crc32(rest.ids[item][4 * start : 4 * (start + n)])
            out.append((rest.doc_id[item], rest.start[item] + start, n, crc, rest.doc_tokens[item], first + len(full) + k, offset))
            offset += n
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    packed = pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})
    return pd.concat([full[names], packed], ignore_index=True) if len(full) else packed


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Where every token id of every document lies: one row per piece.

    ``tokenizer`` is the path of a tokenizer file that drops white space. Each
    document ends with ``end_id``; a null or empty text has that id alone. Rows
    that repeat a doc_id are packed as documents of their own.
    """
    groups = max(1, -(-docs.count() // group_docs))
    ids = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        lambda batches: _rests(batches, tokenizer, length, end_id), f"{_PIECE}, ids binary"
    )
    grouped = ids.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return grouped.groupBy("group").applyInPandas(
        lambda rows: _pack_group(rows, length), f"{_PIECE}, sequence_id long, offset long"
    )


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack(documents(spark, root), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
