"""Document quality from a small byte-level convolutional network.

A text is cut into chunks of ``CHUNK`` bytes that overlap by half and cover all of it. Every byte has a learned
vector; learned filters read each chunk, each filter keeps its largest response in the text, and those maxima
are combined into one probability. One extra input per byte says whether its word repeats the one before it,
which filters of fixed width cannot see for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.samples import labelled_sample

CHUNK = 16
HALF = CHUNK // 2
#: Labelled documents that the network is fitted on, at most; all texts are scored whole.
TRAINING_ROWS = 4000
_PIECE = 1 << 19
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _repeats(data: np.ndarray) -> np.ndarray:
    """1 for each byte of a word that equals the word before it, else 0."""
    space = _SPACE[data]
    starts = np.flatnonzero(np.diff(space, prepend=True) & ~space)
    if len(starts) < 2:
        return np.zeros(len(data), np.float32)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    # Multiplying by an odd power per place makes the sum depend on the order of a word's bytes.
    mixed = np.where(space, 0, (data + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)))
    words = np.add.reduceat(mixed, starts)
    same = np.append(False, words[1:] == words[:-1])
    flags = np.repeat(np.append(False, same), np.diff(np.concatenate([[0], starts, [len(data)]])))
    return (flags & ~space).astype(np.float32)


class ByteNetwork:
    """The network's weights, its scores, and its training by Adam on single documents in small batches."""

    def __init__(self, width: int = 7, filters: int = 24, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.rng, self.width, self.filters = rng, width, filters
        self.vectors = rng.normal(0, 0.5, (257, width)).astype(np.float32)  # the last one stands for "no byte"
        self.kernel = rng.normal(0, 0.15, (CHUNK * (width + 1), filters)).astype(np.float32)
        self.bias = np.zeros(filters, np.float32)
        self.out = rng.normal(0, 0.3, filters).astype(np.float32)
        self.base = np.zeros(1, np.float32)

    def halves(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Byte values and repeat flags in rows of half a chunk, the end filled up with "no byte"."""
        data = np.frombuffer(text, np.uint8)
        rows = max(2, -(-len(data) // HALF))
        values, flags = np.full(rows * HALF, 256, np.uint16), np.zeros(rows * HALF, bool)
        values[: len(data)], flags[: len(data)] = data, _repeats(data)
        return values.reshape(rows, HALF), flags.reshape(rows, HALF)

    def _inputs(self, values: np.ndarray, flags: np.ndarray) -> np.ndarray:
        return np.concatenate([self.vectors[values], flags[..., None]], 2).reshape(len(values), -1)

    def pooled(self, values: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response over the overlapping chunks, and the chunk that gave it."""
        inputs = self._inputs(values, flags)
        cut = HALF * (self.width + 1)
        responses = (inputs @ self.kernel[:cut])[:-1] + (inputs @ self.kernel[cut:])[1:]
        best = responses.argmax(0)
        return responses[best, np.arange(self.filters)], best

    def score(self, text: bytes | None) -> float:
        """Probability of label 1 for the whole text; long texts are read in overlapping pieces."""
        text = text or b""
        most = np.full(self.filters, -np.inf, np.float32)
        for start in range(0, max(1, len(text)), _PIECE):
            most = np.maximum(most, self.pooled(*self.halves(text[max(0, start - 2 * CHUNK) : start + _PIECE]))[0])
        return float(1 / (1 + np.exp(-(np.tanh(most + self.bias) @ self.out + self.base[0]))))

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 16, rate: float = 0.01) -> ByteNetwork:
        """Fit to labels of 0 and 1. Both labels weigh in by their frequency; fixed seeds make reruns agree."""
        read = [self.halves(text) for text in texts]
        weights = [self.vectors, self.kernel, self.bias, self.out, self.base]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        steps = epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = self.rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                slopes = [np.zeros_like(w) for w in weights]
                for i in order[start : start + batch]:
                    self._add_slopes(*read[i], float(labels[i]), slopes)
                step += 1
                for w, slope, m, v in zip(weights, slopes, first, second):
                    slope /= batch
                    m += 0.1 * (slope - m)
                    v += 0.01 * (slope * slope - v)
                    w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        return self

    def _add_slopes(self, values: np.ndarray, flags: np.ndarray, label: float, slopes: list[np.ndarray]) -> None:
        """Add one document's gradient; only the chunks that gave a maximum take part."""
        most, best = self.pooled(values, flags)
        hidden = np.tanh(most + self.bias)
        error = np.float32(1 / (1 + np.exp(-(hidden @ self.out + self.base[0]))) - label)
        back = error * self.out * (1 - hidden**2)
        chunk = np.concatenate([values[best], values[best + 1]], 1)
        inputs = np.concatenate([self.vectors[chunk], np.concatenate([flags[best], flags[best + 1]], 1)[..., None]], 2)
        slopes[1] += (inputs.reshape(self.filters, -1) * back[:, None]).T
        to_bytes = (self.kernel.T * back[:, None]).reshape(self.filters, CHUNK, self.width + 1)[..., : self.width]
        np.add.at(slopes[0], chunk, to_bytes)
        slopes[2] += back
        slopes[3] += error * hidden
        slopes[4] += error


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> ByteNetwork:
    """Fit the network on up to ``rows`` labelled documents, none of them held out.

    Without labelled rows, or with one label only, every text gets the same score.
    """
    sample: pd.DataFrame = labelled_sample(docs, labels, [label], rows)
    network = ByteNetwork()
    if sample[label].nunique() < 2:
        network.out[:] = 0
        network.base[:] = 4 * float(sample[label].mean() if len(sample) else 0.5) - 2
        return network
    return network.fit(list(sample["text"]), sample[label].to_numpy(np.float32))


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(``doc_id``, ``score``) of every row; null counts as empty text. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")
