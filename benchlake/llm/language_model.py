"""Language-model scores from a hashed maximum-entropy model.

A word's probability is that of its class, given what stands before it, times
its share of the class. Classes are the most frequent words, one each, and word
endings. The class softmax sees hashed features of the history: the class
before, the last two frequent words however far back (skips), and their
combinations. Its statistics, how often each class follows each history, come
from all training texts; the gradient is computed over them on the executors,
round by round.

Counts of words, of neighbouring words and of words one apart cover the whole
vocabulary and grow with the corpus. Texts are split into words once and kept as
numbers, in parts of bounded size. Each part sends the hashed pairs it holds as
sorted, packed blocks, one for each range of hashes, and gets back how often they
occur in all training texts. The pairs seen after a history are then mixed with
what the class model expects, so that the probabilities of all words still sum to
one. How much the class model weighs is chosen by leaving every training token out
of its own counts once.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, held_out_part, release, store

CLASSES, FREQUENT = 64, 32  # class 0 is the end of a text, 1 to 31 are words, then endings; 63 is the rest
CONTEXTS = CLASSES * FREQUENT * FREQUENT
FEATURES = 1 << 12
#: Characters of the texts that are scored together.
PART_CHARS = 4_000_000
#: How many sightings of a history the class model may weigh as much as; at the last it stands alone.
WEIGHTS = np.array([30.0, 300.0, 3e3, 3e4, 3e5, 1e15])
#: Hashes that one task adds up, counted once for each part that has them.
RANGE_KEYS = 2_000_000
_END = 0  # stands for the end of a text where others have a word's hash
_NO_ENDING = 1 << 16
_PARTS = 8


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) >> 1


def _ending(word: bytes) -> int:
    return int.from_bytes(word[-2:], "big")


def words_of(text: str | None) -> list[bytes]:
    """The words of a whole text, A-Z in lower case."""
    return (text or "").encode().lower().split()


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on in few bytes: first all lowest bytes, then all next ones, as many as are needed."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    squeeze = zlib.compressobj(1, strategy=zlib.Z_RLE)  # only runs repeat here; looking for other matches costs room
    return bytes([width]) + squeeze.compress(planes.tobytes()) + squeeze.flush()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that were ``packed``."""
    planes = np.frombuffer(zlib.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view("<i8").ravel()


def _tokenised(part: int, ids: list, held_out: list, texts: list[list[bytes]]) -> pd.DataFrame:
    """One part of the texts as a row: words are numbered by their frequency, and b"" is the end of a text."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(t) + 1 for t in texts])
    tokens = np.fromiter(map(number.__getitem__, chain.from_iterable(chain(t, (b"",)) for t in texts)), np.int64, sizes.sum())
    order = np.argsort(-np.bincount(tokens), kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    hashes = np.fromiter((_hash(w) if w else _END for w in number), np.int64, len(number))[order]
    endings = np.fromiter((_ending(w) if w else _NO_ENDING for w in number), np.int64, len(number))[order]
    row = (part, ids, held_out, packed(sizes), packed(rank[tokens]), hashes.tobytes(), packed(endings))
    return pd.DataFrame([row], columns=[c.split()[0] for c in _PART.split(", ")])


_PART = "part long, ids array<long>, held_out array<boolean>, sizes binary, tokens binary, hashes binary, endings binary"


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split texts into words, in parts of about PART_CHARS characters."""
    part, chars = TaskContext.get().partitionId() << 32, 0
    ids, held_out, texts = [], [], []
    for batch in batches:
        for doc_id, text, held in zip(batch.doc_id.astype("Int64"), batch.text, batch.held_out):
            ids.append(None if doc_id is pd.NA else int(doc_id))
            held_out.append(bool(held))
            texts.append(words_of(text))
            chars += len(text or "")
            if chars >= PART_CHARS:
                yield _tokenised(part, ids, held_out, texts)
                part, chars = part + 1, 0
                ids, held_out, texts = [], [], []
    if ids:
        yield _tokenised(part, ids, held_out, texts)


class Part:
    """The texts of one row of the tokenised table."""

    def __init__(self, row):
        self.number, self.ids, self.held_out = int(row.part), row.ids, np.array(row.held_out, bool)
        self.sizes, self.tokens = unpacked(row.sizes), unpacked(row.tokens)
        self.words, self.endings = np.frombuffer(row.hashes, np.int64), unpacked(row.endings)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.learnt = np.repeat(~self.held_out, self.sizes)

    def word_counts(self) -> np.ndarray:
        """How often each word occurs in the part's training texts."""
        return np.bincount(self.tokens[self.learnt], minlength=len(self.words))


def _each(batches: Iterator[pd.DataFrame]) -> Iterator[Part]:
    for batch in batches:
        yield from map(Part, batch.itertuples())


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in _each(batches):
        n = part.word_counts()
        yield pd.DataFrame({"word": part.words, "ending": part.endings, "n": n})[n > 0]


@dataclass
class Lexicon:
    """The classes of all words."""

    singles: np.ndarray  # hashes of the words that are classes of their own, in the classes' order from 1 on
    endings: np.ndarray  # by ending: its class
    sizes: np.ndarray  # by class: the sum of count + 0.5 over its words, and 0.5 for unseen ones
    total: int
    distinct: int

    def kinds(self, part: Part) -> np.ndarray:
        """The class of every token of a part."""
        kinds = self.endings[part.endings]
        for kind, word in enumerate(self.singles.tolist(), 1):
            kinds[part.words == word] = kind
        return kinds[part.tokens]


def histories(kinds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The context number of each token: the class before it and the last two frequent words before it."""
    at, n = np.arange(len(kinds)), len(kinds)
    begin = np.repeat(starts, np.diff(np.append(starts, n)))
    frequent = (kinds > 0) & (kinds < FREQUENT)
    seen = np.maximum.accumulate(np.where(frequent, at, -1))
    last = np.concatenate([[-1], seen[:-1]])
    older = np.where(last > 0, seen[last - 1], -1)
    kind = lambda where: np.where(where >= begin, kinds[where], 0)
    return (kind(at - 1) * FREQUENT + kind(last)) * FREQUENT + kind(older)


def _follow(batches: Iterator[pd.DataFrame], lexicon: Lexicon) -> Iterator[pd.DataFrame]:
    table = np.zeros(CONTEXTS * CLASSES, np.int64)
    for part in _each(batches):
        kinds = lexicon.kinds(part)
        cells, n = np.unique((histories(kinds, part.starts) * CLASSES + kinds)[part.learnt], return_counts=True)
        table[cells] += n
    used = np.flatnonzero(table)
    yield pd.DataFrame({"cell": used, "n": table[used]})


def _features(contexts: np.ndarray) -> np.ndarray:
    """Hashed features of contexts, one row each: nothing, the parts, and their combinations."""
    before, last, older = contexts // FREQUENT**2, contexts // FREQUENT % FREQUENT, contexts % FREQUENT
    parts = [0 * before, before, last, older, before * FREQUENT + last, last * FREQUENT + older, before * FREQUENT + older]
    return np.stack([(p * 7 + i + 1) * 2654435761 % 2**32 * FEATURES >> 32 for i, p in enumerate(parts)], axis=1)


def class_logs(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural logarithms of the class probabilities in each context."""
    logits = weights[_features(contexts)].sum(axis=1)
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _gradient(batches: Iterator[pd.DataFrame], weights: np.ndarray) -> Iterator[pd.DataFrame]:
    total = np.zeros((FEATURES, CLASSES))
    for batch in batches:
        contexts, row = np.unique(batch.cell.to_numpy() // CLASSES, return_inverse=True)
        seen = np.zeros((len(contexts), CLASSES))
        np.add.at(seen, (row, batch.cell.to_numpy() % CLASSES), batch.n.to_numpy())
        seen -= seen.sum(axis=1, keepdims=True) * np.exp(class_logs(weights, contexts))
        for feature in _features(contexts).T:
            np.add.at(total, feature, seen)
    yield pd.DataFrame({"gradient": [total.astype(np.float32).tobytes()]})


def fit(cells: DataFrame, rounds: int = 30, rate: float = 0.3) -> np.ndarray:
    """Train the class softmax on how often each class follows each context."""
    tokens = cells.agg(F.sum("n")).first()[0] or 1
    weights = np.zeros((FEATURES, CLASSES))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        now = weights.astype(np.float32)
        parts = cells.mapInPandas(lambda batches, now=now: _gradient(batches, now), "gradient binary").collect()
        gradient = sum((np.frombuffer(p.gradient, np.float32) for p in parts), np.zeros(weights.size)).reshape(weights.shape) / tokens
        mean, square = 0.8 * mean + 0.2 * gradient, 0.95 * square + 0.05 * gradient**2
        size = rate * (1 - step / (rounds + 1)) / (1 - 0.8**step)
        weights += size * mean / (np.sqrt(square / (1 - 0.95**step)) + 1e-7)
    return weights.astype(np.float32)


def _key(first: np.ndarray, second: np.ndarray | int, kind: int) -> np.ndarray:
    """Hashes of pairs of hashes."""
    x = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(kind)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + np.asarray(second).astype(np.uint64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


def gram_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Three keys of each token: it after the word before, it after the word before that, and the latter alone."""
    before, older = np.roll(hashes, 1), np.roll(hashes, 2)  # a text's first word follows the end of another
    older[starts] = _END - 1
    return np.stack([_key(before, hashes, 1), _key(older, hashes, 2), _key(older, 0, 3)])


def _tables(part: Part, bits: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Of the words, and of the pairs: sorted distinct keys, each one's count in training texts, the key number of each word or token, bits of a key."""
    words, word = np.unique(part.words, return_inverse=True)
    word_n = np.bincount(word, part.word_counts(), len(words)).astype(np.int64)
    keys = gram_keys(part.words[part.tokens], part.starts).view(np.uint64) >> np.uint64(64 - bits)
    pairs, pair = np.unique(keys.view(np.int64), return_inverse=True)
    pair = pair.reshape(3, -1)
    return [(words, word_n, word, 63), (pairs, np.bincount(pair[:, part.learnt].ravel(), minlength=len(pairs)), pair, bits)]


def _blocks(batches: Iterator[pd.DataFrame], bits: int, ranges: int) -> Iterator[pd.DataFrame]:
    """The keys of each part and their counts, one row for each range of keys; pairs have ranges of their own."""
    for part in _each(batches):
        rows = []
        for first, (keys, n, _, width) in zip((0, ranges), _tables(part, bits)):
            cuts = np.searchsorted(keys, [(i << width) // ranges for i in range(1, ranges)])
            for i, (some, counts) in enumerate(zip(np.split(keys, cuts), np.split(n, cuts))):
                if len(some):
                    rows.append((part.number, first + i, packed(np.diff(some, prepend=0)), packed(counts)))
        yield pd.DataFrame(rows, columns=["part", "range", "keys", "n"])


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Answer each block of a range with the counts of its keys in all parts."""
    keys = [np.cumsum(unpacked(k)) for k in rows["keys"]]
    names, number = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(number, np.concatenate([unpacked(n) for n in rows.n]), len(names)).astype(np.int64)[number]
    answers = np.split(total, np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame({"part": rows.part, "range": rows["range"], "totals": [packed(a) for a in answers]})


def mixed(expected: np.ndarray, counts: np.ndarray, weight: float) -> np.ndarray:
    """Probabilities from those of the class model and the counts of pairs and their histories.

    ``counts`` has rows for the pair with the word before, that word, the pair
    with the word before that, and that one.
    """
    pair, before, apart, older = counts
    return (pair + weight * (apart + weight * expected) / (older + weight)) / (before + weight)


def _score(rows: pd.DataFrame, totals: pd.DataFrame, lexicon: Lexicon, table: np.ndarray, bits: int) -> pd.DataFrame:
    """Score the texts of one part; ``totals`` has the counts of its keys in all training texts."""
    part = Part(next(rows.itertuples()))
    (words, _, word, _), (_, _, pair, _) = _tables(part, bits)
    known = np.concatenate([unpacked(t) for t in totals.sort_values("range").totals])
    word = known[: len(words)][word][part.tokens]
    pair, apart, older = known[len(words) :][pair]
    kinds, starts, learnt = lexicon.kinds(part), part.starts, part.learnt
    share = np.exp(table[histories(kinds, starts), kinds].astype(float))
    counts = np.stack([pair, np.roll(word, 1), apart, older])
    scores = [np.add.reduceat(np.log10(mixed(share * (word + 0.5), counts, w)), starts) for w in WEIGHTS]
    # Each training token as if it had not been counted.
    rest, left = share[learnt] * (word[learnt] - 0.5), counts[:, learnt] - 1
    trials = [float(np.log10(mixed(rest, left, w)).sum()) for w in WEIGHTS]
    return pd.DataFrame({
        "doc_id": pd.array(part.ids, "Int64"), "held_out": part.held_out, "n_tokens": part.sizes,
        "n_known": np.add.reduceat((word > 0).astype(np.int64), starts), "logs": np.add.reduceat(np.log10(word + 0.5), starts),
        "scores": list(np.stack(scores, axis=1)), "trials": [trials] + [None] * (len(part.ids) - 1),
    })


def lexicon_of(counts: DataFrame) -> Lexicon:
    """Classes from the counts of all words."""
    words = counts.where(F.col("word") != _END)
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT - 1).toPandas()
    ends = counts.where(F.col("word") == _END).agg(F.sum("n")).first()[0] or 0
    endings = words.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()  # at most 65,536
    total, distinct = int(endings.n.sum()), int(endings.words.sum())
    for ending, n in zip(top.ending, top.n):
        endings.loc[endings.ending == ending, ["n", "words"]] -= [n, 1]
    endings = endings.sort_values(["n", "ending"], ascending=[False, True], ignore_index=True)
    kinds = np.minimum(np.arange(len(endings)) + FREQUENT, CLASSES - 1)
    sizes = np.full(CLASSES, 0.5)
    sizes[0] += ends + 0.5
    sizes[1 : len(top) + 1] += top.n.to_numpy() + 0.5
    np.add.at(sizes, kinds, endings.n.to_numpy() + 0.5 * endings.words.to_numpy())
    named = np.full(_NO_ENDING + 1, CLASSES - 1)
    named[endings.ending.to_numpy(np.int64)] = kinds
    named[_NO_ENDING] = 0
    return Lexicon(top.word.to_numpy(np.int64), named, sizes, total + ends, distinct + (ends > 0))


def score_texts(docs: DataFrame, folds: int = 5, held_out: int = 1) -> DataFrame:
    """Score every whole text with a model learnt from the documents outside the held-out fold.

    Both scores are base-10 logarithms of the text's probability, its end
    included: base_score from word counts alone, score from the model. A null
    text counts as empty and consists of its end. Repeated rows are scored each
    for itself. Without any training text all words count as unseen.
    """
    part = held_out_part(F.col("doc_id"), folds, held_out)
    rows = docs.select(F.col("doc_id").cast("long"), "text", part.alias("held_out"))
    parts = store(rows.mapInPandas(_parts, _PART), "tokenised")
    counts = store(parts.mapInPandas(_count, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    lexicon = lexicon_of(counts)
    release(counts)
    follow = parts.mapInPandas(lambda b: _follow(b, lexicon), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = store(follow.repartition(_PARTS, F.floor(F.col("cell") / CLASSES)), "histories")
    weights = fit(cells)
    release(cells)
    # Keys grow with the corpus, so that few pairs share one.
    bits = min(63, lexicon.total.bit_length() + 7)
    ranges = 1 + 2 * lexicon.total // RANGE_KEYS
    blocks = parts.mapInPandas(lambda b: _blocks(b, bits, ranges), "part long, range long, keys binary, n binary")
    totals = blocks.groupBy("range").applyInPandas(_add_up, "part long, range long, totals binary")
    table = np.concatenate([class_logs(weights, some) for some in np.array_split(np.arange(CONTEXTS), 16)]) - np.log(lexicon.sizes)
    table = table.astype(np.float32)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, scores array<double>, trials array<double>"
    together = parts.groupBy("part").cogroup(totals.groupBy("part"))
    scored = store(together.applyInPandas(lambda rows, totals: _score(rows, totals, lexicon, table, bits), schema), "scored")
    release(parts)
    trials = scored.agg(*[F.sum(F.get("trials", F.lit(i))) for i in range(len(WEIGHTS))]).first()
    best = max(range(len(WEIGHTS)), key=lambda i: (trials[i] or 0.0, i))
    level = float(np.log10(lexicon.total + 0.5 * (lexicon.distinct + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * level).alias("base_score"), F.get("scores", F.lit(best)).alias("score"),
    )


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents."""
    return score_texts(documents(spark, root))
