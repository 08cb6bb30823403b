"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

A linear classifier over the words of a text is trained with non-negative
positive-unlabelled learning: the loss that unlabelled texts would have as clean
ones, less the share of it that toxic texts among them cause, never counts below
zero. No text has to be known to be clean. The share of toxic texts, the class
prior, comes from the labels.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, held_out_part, training_part

#: Most confirmed toxic texts and most unlabelled texts that the classifier is fitted on.
POSITIVES, UNLABELLED = 3000, 8000
FEATURES = 1 << 18
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def features_of(word: bytes) -> list[int]:
    """Feature numbers of a word without its outer punctuation: itself and its beginning, which inflected forms share."""
    word = word.strip(_MARKS)
    return [zlib.crc32(part) % FEATURES for part in (word, word[:6] + b"*")] if word else []


def text_features(text: str | None) -> np.ndarray:
    """The distinct features of a whole text."""
    found = {f for w in set((text or "").encode().lower().split()) for f in features_of(w)}
    return np.sort(np.fromiter(found, np.int32, len(found)))


@dataclass
class Classifier:
    """Weights of the words that matter, by feature number."""

    bias: float
    weights: dict[int, float]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; an empty text gets that of the bias alone."""
        known: dict[bytes, list[int]] = {}
        sums = np.empty(len(texts))
        for i, text in enumerate(texts):
            words = set((text or "").encode().lower().split())
            for word in words:
                if word not in known:
                    known[word] = [f for f in features_of(word) if f in self.weights]
            sums[i] = sum(self.weights[f] for f in sorted({f for w in words for f in known[w]}))
        return 1 / (1 + np.exp(-np.clip(self.bias + sums, -500, 500)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 200, rate: float = 0.04, sparsity: float = 4e-4) -> Classifier:
    """Train the classifier with the non-negative risk estimator for the given class prior."""
    n_toxic, n_other = len(toxic), len(unlabelled)
    if not n_toxic or not n_other:
        return Classifier(float(np.log((prior + 1e-6) / (1 - prior + 1e-6))), {})
    texts = toxic + unlabelled
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    names, column = np.unique(np.concatenate(texts), return_inverse=True)
    common = np.bincount(column)[column] >= 5  # rarer words can't tell anything about other texts
    row, column = row[common], column[common]
    positive = np.arange(len(texts)) < n_toxic
    share = np.where(positive, prior / n_toxic, 1 / n_other)
    weights, bias = np.zeros(len(names)), float(np.log(prior / (1 - prior)))
    mean, square, mean_b, square_b = np.zeros_like(weights), np.zeros_like(weights), 0.0, 0.0
    for step in range(1, rounds + 1):
        margin = bias + np.bincount(row, weights[column], len(texts))
        p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        as_clean = np.logaddexp(0, margin) * share
        clean_risk = as_clean[~positive].sum() - as_clean[positive].sum()
        if clean_risk >= 0:  # toxic texts as toxic, unlabelled ones as clean, less the toxic share
            slope = np.where(positive, (p - 1) - p, p) * share
        else:  # the estimate of the clean texts' loss fell below zero, a sign of overfitting: step back
            slope = np.where(positive, p, -p) * share
        gradient, gradient_b = np.bincount(column, slope[row], len(names)), slope.sum()
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        mean_b, square_b = 0.9 * mean_b + 0.1 * gradient_b, 0.99 * square_b + 0.01 * gradient_b**2
        size = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        weights -= size * mean / (1 - 0.9**step)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - size * sparsity, 0)
        bias -= rate * mean_b / (1 - 0.9**step) / (np.sqrt(square_b / (1 - 0.99**step)) + 1e-4)
    used = np.flatnonzero(weights)
    return Classifier(bias, dict(zip(names[used].tolist(), weights[used].tolist())))


def train(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> Classifier:
    """Fit the classifier on documents outside the held-out fold.

    ``labels`` has doc_id and toxic. Texts come in the order of a hash of their
    ids, at most POSITIVES and UNLABELLED of them; the prior comes from all
    labels outside the fold.
    """
    usable = labels.where(training_part(F.col("doc_id"), folds, held_out)).where("toxic is not null")
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.0
    mixed = F.xxhash64("doc_id")
    toxic = usable.where("toxic = 1").select("doc_id").distinct().orderBy(mixed).limit(POSITIVES)
    others = docs.where(training_part(F.col("doc_id"), folds, held_out)).select("doc_id").orderBy(mixed).limit(UNLABELLED)
    picked = toxic.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False)))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", "text")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "toxic": batch.toxic, "found": [text_features(t).tobytes() for t in batch.text]})

    rows = texts.mapInPandas(features, "doc_id long, toxic boolean, found binary").collect()
    found: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for row in sorted(rows):
        found[row.toxic].append(np.frombuffer(row.found, np.int32))
    return fit(found[True], found[False], min(max(float(prior), 1e-6), 1 - 1e-6))


def scorer(classifier: Classifier) -> Callable[[Column], Column]:
    """A column function that gives a text's probability of being toxic."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(classifier.score(list(text)))

    return score


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not judged toxic, with all their columns.

    A null text is scored like an empty one; doc_id only ties labels to the
    texts that are learnt from, so rows without one are judged like all others.
    """
    return docs.where(scorer(train(docs, labels))(F.col("text")) < 0.5)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; labels of the held-out fold are not learnt from."""
    docs = documents(spark, root)
    classifier = train(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    scored = docs.select("doc_id", held_out_part(F.col("doc_id"), 5, 0).alias("held_out"), scorer(classifier)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
