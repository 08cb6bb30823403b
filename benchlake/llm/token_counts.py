"""Token counts of whole texts without their ids.

The tokenizer never joins a character to a blank that follows it, so a text
falls into pre-tokens, each a run of blanks with the word behind it, whose
pieces can be counted apart. Each task counts the pieces of every distinct
pre-token once, joins them to the documents' pre-token frequencies and sums.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from .common import documents

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
_BLANK = "▁"  # how the tokenizer writes a space
_PRE_TOKEN = re.compile(" *[^ ]+| +")


def pre_tokens(text: str) -> Counter[str]:
    """How often each pre-token occurs, without its first blank."""
    if not text:
        return Counter()
    text = text.replace(_BLANK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return Counter(p[1:] for p in _PRE_TOKEN.findall(" " + text))
    return Counter(text.split(" "))


class PieceCounts(dict):
    """Pieces of each pre-token met so far, at most ``room`` of them."""

    def __init__(self, path: str, room: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        self.pieces, self.room = SentencePieceProcessor(model_file=path), room

    def learn(self, found: set[str]) -> None:
        if len(self) + len(found) > self.room:
            self.clear()
        new = [p for p in found if p not in self]
        self.update(zip(new, map(len, self.pieces.encode(new, num_threads=1))))
        self[""] = 1  # a blank with nothing behind it

    def total(self, frequencies: Counter[str]) -> int:
        return sum(n * self[p] for p, n in frequencies.items())


def _count(batches: Iterator[pd.DataFrame], path: str, limit: int) -> Iterator[pd.DataFrame]:
    counts = PieceCounts(path)
    for batch in batches:
        texts = [t or "" for t in batch.text]
        frequencies = [pre_tokens(t) for t in texts]
        counts.learn(set().union(*frequencies))
        tokens = pd.Series([counts.total(f) for f in frequencies], dtype="int64")
        yield pd.DataFrame({
            "doc_id": batch.doc_id.astype("Int64").array,
            "n_bytes": [len(t.encode()) for t in texts],
            "n_tokens": tokens,
            "over_limit": tokens > limit,
        })


def count_tokens(docs: DataFrame, model: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    ``model`` is the path of a sentencepiece BPE model whose pieces hold blanks
    only at their start. A null text counts as empty and has no tokens; repeated
    rows are counted each for itself.
    """
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(docs.doc_id.cast("long"), docs.text).mapInPandas(lambda b: _count(b, model, limit), schema)


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(documents(spark, root), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL))
