"""Alignment of two tokenizers: which tokens of one stand for which of the other.

Both tokenizers cut a text ahead of a blank that follows other characters, so a
text falls into chunks that are aligned apart, each distinct one once a task.
The tokens of all new chunks are laid on one line of bytes and sorted by their
start; a running maximum of the ends shows where a group of overlapping tokens
is complete. Tokens of the two kinds in one group are linked.

How many documents hold a link is counted over the whole corpus. Documents are
handled in parts of bounded length; a part sends each of its links once, gets
back the link's count, and sums up its documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, store

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Text of one part, and most text of distinct chunks that a task remembers.
PART_CHARS = 2 << 20
ROOM_CHARS = 2 << 20
#: Chunks that are tokenised at a time.
AT_ONCE = 5_000
_CHUNK_END = re.compile(r"(?<=\S) ")
_BLANKS = re.compile(r"\s ")
_BLANK = "▁"  # how the piece tokenizer writes a space
_DOC = "part long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, times binary"


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval: groups break where a start reaches the largest end before it."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.r_[False, starts[order][1:] >= reached[:-1]])[: len(order)]
    return group


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of every range, one after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for.

    Printable bytes stand for themselves; the others follow from code point 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Chunks:
    """Tokens, groups and links of every distinct chunk met so far.

    ``links`` holds a chunk's distinct pairs of ids, the first tokenizer's in
    the upper half, and ``times`` how many pairs of tokens each stands for.
    """

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str, room: int = ROOM_CHARS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b, self.room = Tokenizer.from_file(byte_tokenizer), SentencePieceProcessor(model_file=piece_tokenizer), room
        self.a.encode_special_tokens = True
        value = _byte_values()
        ids = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = {i: bytes(map(value.get, token)) for token, i in ids.items() if all(c in value for c in token)}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = {i: bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(_BLANK, " ").encode() for i, n in enumerate(names)}
        self.blank = self.b.piece_to_id(_BLANK)
        self.a_size, self.b_size = (np.array([len(t.get(i, b"")) for i in range(max(t) + 1)]) for t in (self.a_bytes, self.b_bytes))
        # An id as text, before another one of its side, at its side's end, and at its group's end.
        self.names = np.array([[f"{i}{mark}" for i in range(max(len(self.a_size), len(self.b_size)))] for mark in ",|;"], object)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.chars = 0
        self.text: list[str | None] = []
        self.counts = np.zeros((0, 4), np.int64)  # tokens of a and b, groups, links
        self.first = self.size = self.links = self.times = np.zeros(0, np.int64)

    def learn(self, chunks: set[str]) -> None:
        """Align the chunks that are new; all of ``chunks`` are known afterwards."""
        if self.chars + sum(map(len, chunks)) > self.room:
            self.forget()
        new = [c for c in chunks if c not in self.number]
        closed = [c for c in new if c and not c[-1].isspace()]  # the next chunk's blank changes nothing in these
        new = closed + [c for c in new if not c or c[-1].isspace()]
        self.chars += sum(map(len, new))
        self.number.update(zip(new, range(len(self.text), len(self.text) + len(new))))
        lines = [closed[at : at + AT_ONCE] for at in range(0, len(closed), AT_ONCE)] + [[c] for c in new[len(closed) :]]
        found = [part for line in lines for part in self._aligned(line)]
        if found:
            counts, size, links, times, text = zip(*found)
            self.size = np.concatenate([self.size, *size])
            self.first = np.cumsum(self.size) - self.size
            self.counts, self.links, self.times = (np.concatenate([a, *b]) for a, b in ((self.counts, counts), (self.links, links), (self.times, times)))
            self.text += chain.from_iterable(text)

    def _aligned(self, chunks: list[str]) -> list[tuple]:
        """Counts, number of links, links, their times and written groups of chunks laid on one line.

        A chunk that a tokenizer doesn't restore has no tokens; it is found by halving the line.
        """
        line = " " + " ".join(chunks)
        a_ids = np.array(self.a.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.int64)
        b_ids = np.array(self.b.encode(line[1:]) or [self.blank], np.int64)
        if any(b"".join(map(value.__getitem__, ids.tolist())) != line.encode() for ids, value in ((a_ids, self.a_bytes), (b_ids, self.b_bytes))):
            half = len(chunks) // 2
            if half:
                return self._aligned(chunks[:half]) + self._aligned(chunks[half:])
            none = np.zeros(1, np.int64)
            return [(np.zeros((1, 4), np.int64), none, none[:0], none[:0], [None])]
        a_ends, b_ends = np.cumsum(self.a_size[a_ids]), np.cumsum(self.b_size[b_ids])
        chunk_ends = np.cumsum(np.fromiter((len(c.encode()) + 1 for c in chunks), np.int64, len(chunks)))
        n_a, n_b = (np.diff(np.searchsorted(ends, chunk_ends, "right"), prepend=0) for ends in (a_ends, b_ends))
        group = coalesce(np.r_[a_ends - self.a_size[a_ids], b_ends - self.b_size[b_ids]], np.r_[a_ends, b_ends])
        a_group, b_group = group[: len(a_ids)], group[len(a_ids) :]
        groups = int(group.max()) + 1
        chunk_of = np.zeros(groups, np.int64)  # a chunk's end is the end of a group
        chunk_of[a_group] = np.repeat(np.arange(len(chunks)), n_a)
        in_a, in_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        counts = np.stack([n_a, n_b, np.bincount(chunk_of, minlength=len(chunks)), np.bincount(chunk_of, in_a * in_b, len(chunks)).astype(np.int64)], axis=1)
        # Groups as text: a group's tokens of one kind, then those of the other.
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        mark = np.zeros(len(order), np.int64)
        mark[np.cumsum(in_a + in_b) - in_b - 1], mark[np.cumsum(in_a + in_b) - 1] = 1, 2
        written, ends = self.names[mark, np.r_[a_ids, b_ids][order]].tolist(), np.cumsum(n_a + n_b).tolist()
        text = ["".join(written[x:y]) for x, y in zip([0, *ends], ends)]
        # Distinct ids of each group and how often they occur in it, then all pairs of these.
        (a_key, a_times), (b_key, b_times) = (np.unique(g << 32 | i, return_counts=True) for g, i in ((a_group, a_ids), (b_group, b_ids)))
        a_each, b_each = np.bincount(a_key >> 32, minlength=groups), np.bincount(b_key >> 32, minlength=groups)
        of_a = np.repeat(np.arange(len(a_key)), b_each[a_key >> 32])
        of_b = ranges((np.cumsum(b_each) - b_each)[a_key >> 32], b_each[a_key >> 32])
        low = (1 << 32) - 1
        size = np.bincount(chunk_of, a_each * b_each, len(chunks)).astype(np.int64)
        return [(counts, size, (a_key[of_a] & low) << 32 | b_key[of_b] & low, a_times[of_a] * b_times[of_b], text)]


def chunks_of(text: str | None) -> list[str]:
    """A text cut at each blank after another character; both tokenizers put such a blank, left out here, before the text too."""
    if not text:
        return []
    return _CHUNK_END.split(text) if text[0] == " " or _BLANKS.search(text) else text.split(" ")


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def _part(known: Chunks, part: int, ids: pd.Series, texts: list[str | None]) -> pd.DataFrame:
    """A row for each document, and one with the part's links and the number of documents that hold them."""
    cut = [chunks_of(t) for t in texts]
    known.learn(set().union(*cut))
    rows, used = [], []
    for k, chunks in enumerate(cut):
        numbers = np.fromiter(map(known.number.__getitem__, chunks), np.int64, len(chunks))
        written = [known.text[n] for n in numbers.tolist()]
        if not written or None in written:  # without tokens
            rows.append((0, 0, 0, 0, ""))
            continue
        rows.append((*known.counts[numbers].sum(axis=0).tolist(), hashlib.sha256("".join(written)[:-1].encode()).hexdigest()))
        numbers, often = np.unique(numbers, return_counts=True)
        used.append((np.full(len(numbers), k), numbers, often))
    doc, chunk, often = map(np.concatenate, zip(*used)) if used else [np.zeros(0, np.int64)] * 3
    size = known.size[chunk]
    at = ranges(known.first[chunk], size)
    pairs, place = np.unique(known.links[at], return_inverse=True)
    key, times = _summed(np.repeat(doc, size) * max(1, len(pairs)) + place, np.repeat(often, size) * known.times[at])
    doc, place = np.divmod(key, max(1, len(pairs)))
    ends = np.searchsorted(doc, np.arange(len(cut) + 1))
    out = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    out["doc_id"], out["part"] = ids.astype("Int64").array, part
    out["links"] = [place[x:y].astype("<u4").tobytes() for x, y in zip(ends, ends[1:])]
    out["times"] = [times[x:y].astype("<i8").tobytes() for x, y in zip(ends, ends[1:])]
    out["pairs"] = out["held"] = None
    total = {"part": part, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "pairs": pairs, "held": np.bincount(place, minlength=len(pairs))}
    return pd.concat([out, pd.DataFrame([total])], ignore_index=True)


def _parts(batches: Iterator[pd.DataFrame], a: str, b: str, part_chars: int) -> Iterator[pd.DataFrame]:
    known, part = Chunks(a, b), TaskContext.get().partitionId() << 32
    for batch in batches:
        behind = np.cumsum([len(t or "") for t in batch.text]) // part_chars
        for _, rows in batch.groupby(behind):
            yield _part(known, part, rows.doc_id, rows.text.tolist())
            part += 1


def linked_parts(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, part_chars: int = PART_CHARS) -> DataFrame:
    """The stored parts of a corpus, from which ``pair_counts`` and ``aligned`` work."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return store(
        texts.mapInPandas(lambda b: _parts(b, byte_tokenizer, piece_tokenizer, part_chars), f"{_DOC}, pairs array<long>, held array<long>"), "alignment")


def _pairs(parts: DataFrame) -> DataFrame:
    each = parts.where("pairs is not null").select(F.col("part").alias("home"), F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "x"))
    return each.select("home", "place", F.col("x.pairs").alias("pair"), F.col("x.held").alias("held"))


def pair_counts(parts: DataFrame) -> DataFrame:
    """a_id, b_id, documents that hold them linked, and whether that is the most for the a_id.

    A pair is counted within its part first. A window holds the partners of one
    token, at most the other vocabulary.
    """
    counts = _pairs(parts).groupBy("pair").agg(F.sum("held").alias("documents"))
    counts = counts.withColumn("a_id", F.shiftright("pair", 32))
    most = F.max("documents").over(Window.partitionBy("a_id"))
    return counts.select("pair", "a_id", F.col("pair").bitwiseAND((1 << 32) - 1).alias("b_id"), "documents", (F.col("documents") == most).alias("best"))


def _sum_up(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    counts = counts.sort_values("place")
    held, best = counts.documents.to_numpy(), counts.best.to_numpy(bool)
    sums = []
    for links, times in zip(docs.links, docs.times):
        at, n = np.frombuffer(links, "<u4"), np.frombuffer(times, "<i8")
        sums.append((n[best[at]].sum(), n @ held[at]))
    out = docs[["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]].copy()
    out["doc_id"] = out.doc_id.astype("Int64")
    out["n_best"], out["count_sum"] = np.array(sums, np.int64).reshape(-1, 2).T
    return out


def aligned(parts: DataFrame) -> DataFrame:
    """Per document: tokens of both kinds, groups, links, and how common its links are in the corpus."""
    found = _pairs(parts).select("home", "place", "pair").join(pair_counts(parts).select("pair", "documents", "best"), "pair").drop("pair")
    docs = parts.where("pairs is null").drop("pairs", "held")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return docs.groupBy("part").cogroup(found.groupBy("home")).applyInPandas(_sum_up, schema)


def align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    The arguments are the paths of a byte-level BPE file and of a sentencepiece
    BPE model that puts a blank before a text and keeps blanks at the start of
    its pieces. Texts that are null, empty or not restored by either tokenizer
    have no tokens: their counts are 0 and groups_sha256 is ''. Repeated rows
    count as documents of their own; a null doc_id stays null.
    """
    return aligned(linked_parts(docs, byte_tokenizer, piece_tokenizer))


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of all documents of a dataset folder."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align(documents(spark, root), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
