"""Toxicity by a classifier chain over word features.

One linear model per category, in a given order. Each later model also sees the probabilities of the earlier
categories. In training those come from models that were fitted without the document (out-of-fold
predictions), so that a later model learns to trust them as much as they deserve on new text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.samples import labelled_sample

#: Labelled documents that the chain is fitted on, at most; all texts are scored whole.
TRAINING_ROWS = 6000
FEATURES = 400
FOLDS = 5
BUCKETS = 1 << 22
#: Log-likelihood that a feature must add; by chance about one in a hundred thousand does.
LEAST_GAIN = 10
WORDS_REMEMBERED = 200_000
#: Lengths of the word beginnings that are features beside whole words, for inflected and compound forms.
BEGINNINGS = (3, 4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


def _bucket(feature: str) -> int:
    """A feature as a number below ``BUCKETS``, for counting; those of rare features may coincide."""
    return zlib.crc32(feature.encode()) % BUCKETS


def _words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's features, and how many of its words have each."""
    return np.unique(np.array([_bucket(x) for word in _words(text) for x in _features(word)], np.int64), return_counts=True)


def _table(counts: list[tuple[np.ndarray, np.ndarray]], buckets: list[int]) -> np.ndarray:
    """Feature values of texts for the chosen buckets."""
    column = np.full(BUCKETS, -1, np.int32)
    column[buckets] = np.arange(len(buckets))
    table = np.zeros((len(counts), len(buckets)), np.float32)
    for row, (found, n) in zip(table, counts):
        at = column[found]
        row[at[at >= 0]] = np.sqrt(n[at >= 0])
    return table


def _told_apart(counts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, most: int) -> list[list[int]]:
    """For each column of labels, the features whose presence goes with one of the labels most strongly.

    Counting in fixed arrays keeps the memory independent of how many different words there are.
    """
    everywhere = np.zeros(BUCKETS, np.int32)
    positive = np.zeros((labels.shape[1], BUCKETS), np.int32)
    for (found, _), marks in zip(counts, labels):
        everywhere[found] += 1
        for k in np.flatnonzero(marks):
            positive[k, found] += 1
    often = np.flatnonzero(everywhere >= 3)
    chosen = []
    for k, share in enumerate(labels.mean(0) if len(labels) else ()):
        if not 0 < share < 1:
            chosen.append([])
            continue
        a, n = positive[k, often].astype(float), everywhere[often].astype(float)
        gain = a * np.log(np.maximum(a, 1e-9) / (n * share)) + (n - a) * np.log(np.maximum(n - a, 1e-9) / (n * (1 - share)))
        order = np.argsort(-gain, kind="stable")[:most]
        chosen.append(often[order[gain[order] > LEAST_GAIN]].tolist())
    return chosen or [[] for _ in range(labels.shape[1])]


def _fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.03) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the last weight is the constant.

    Without a positive example, the model never predicts one.
    """
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    if not y.any():
        w[-1] = -10
        return w
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass
class ClassifierChain:
    """Linear models of several categories in order, each fed with the probabilities of those before it."""

    categories: Sequence[str]
    width: int = 0
    places: dict[str, int] = field(default_factory=dict)
    weights: list[np.ndarray] = field(default_factory=list)
    columns: list[np.ndarray] = field(default_factory=list)
    met: dict[str, list[int]] = field(default_factory=dict)

    def _row(self, text: str) -> np.ndarray:
        """The text's features, the last being its length; words met before are looked up in a bounded memory."""
        if len(self.met) > WORDS_REMEMBERED:
            self.met.clear()
        found: list[int] = []
        words = _words(text)
        for word in words:
            known = self.met.get(word)
            if known is None:
                known = self.met[word] = [self.places[x] for x in _features(word) if x in self.places]
            found += known
        return np.append(np.sqrt(np.bincount(np.array(found, np.int64), minlength=self.width)), np.log1p(len(words))).astype(np.float32)

    def fit(self, texts: list[str], labels: np.ndarray, features: int = FEATURES) -> ClassifierChain:
        """``labels`` has a column of 0 and 1 for each category, rows in an order that does not depend on them.

        Each category has features of its own, and its model sees those and the earlier probabilities. The models
        behind out-of-fold predictions choose their features without the fold's labels too.
        """
        counts = [_counted(text) for text in texts]
        chosen = _told_apart(counts, labels, features)
        self.met.clear()
        column = {bucket: i for i, bucket in enumerate(dict.fromkeys(x for found in chosen for x in found))}
        self.width = len(column)
        self.places = {x: column[_bucket(x)] for text in texts for word in _words(text) for x in _features(word) if _bucket(x) in column}
        rows = np.array([self._row(text) for text in texts], np.float32).reshape(len(texts), self.width + 1)
        earlier = np.zeros((len(texts), 0))
        fold = np.arange(len(texts)) % FOLDS
        of_fold = [_told_apart([x for x, f in zip(counts, fold) if f != k], labels[fold != k, :-1], features) for k in range(FOLDS)]
        for place, (y, found) in enumerate(zip(labels.T, chosen)):
            self.columns.append(np.array([*(column[x] for x in found), self.width]))
            x = np.column_stack([rows[:, self.columns[-1]], earlier])
            self.weights.append(_fit_linear(x, y))
            if place == labels.shape[1] - 1:
                break
            unseen = np.zeros(len(texts))
            for k in range(FOLDS):
                x = np.column_stack([_table(counts, of_fold[k][place]), rows[:, -1], earlier])
                unseen[fold == k] = _probability(x[fold == k], _fit_linear(x[fold != k], y[fold != k]))
            earlier = np.column_stack([earlier, unseen])
        return self

    def score(self, text: str | None) -> list[float]:
        """Probability of each category, in order. Null counts as empty text."""
        row, earlier = self._row(text or ""), []
        for columns, w in zip(self.columns, self.weights):
            earlier.append(float(_probability(np.append(row[columns], earlier)[None], w)[0]))
        return earlier


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int = TRAINING_ROWS) -> ClassifierChain:
    """Fit the chain on up to ``rows`` documents, none held out; ``labels`` has a 0/1 column per category."""
    sample = labelled_sample(docs, labels, categories, rows)
    texts = [bytes(text).decode("utf-8", "replace") for text in sample["text"]]
    return ClassifierChain(list(categories)).fit(texts, sample[list(categories)].to_numpy(float).reshape(len(sample), len(categories)))


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """(``doc_id``, ``scores``) of every row: the probabilities of the chain's categories from the whole text.

    Null and empty texts are scored as text without words. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.list_(pa.float64()))], names=["doc_id", "scores"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, scores array<double>")


def without_toxic(docs: DataFrame, chain: ClassifierChain, category: str = "toxic", threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose probability of ``category`` is below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    at, text_at = list(chain.categories).index(category), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (shared.value.score(text.as_py())[at] for text in batch.column(text_at))
            yield batch.filter(pa.array([score < threshold for score in scores], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
