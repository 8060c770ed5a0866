"""Draw documents that resemble a target collection, by importance weights over hashed word features.

A regular-expression split, which needs no training, gives each text's words with their places. Every window of
one or two neighbouring words falls into a bucket by its CRC-32. A bucket's gain says how much more often the
target's features fall there than the corpus's; a document's weight is the mean gain of its features. Adding a
fixed Gumbel draw per document to the weights and keeping the highest sums is sampling without replacement in
proportion to the exponential of the weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from feedkeeper.llm.storage import saved
from feedkeeper.llm.texts import blocks, lower_ascii
from feedkeeper.operators.ranking import global_row_number

BUCKETS = 10_000
#: Everything in ASCII that is neither a digit nor a lower-case letter parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATOR = re.compile(BETWEEN_WORDS)
_SPLIT = Split(Regex(BETWEEN_WORDS), behavior="removed")


def word_places(text: str) -> Iterator[list[tuple[str, tuple[int, int]]]]:
    """The words of a lower-cased text with the (start, end) of each, block by block."""
    passed = 0
    for block in blocks(text, _SEPARATOR):
        yield [(word, (passed + start, passed + end)) for word, (start, end) in _SPLIT.pre_tokenize_str(block)]
        passed += len(block)


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of one or two consecutive words."""
    words, found, last = 0, [], None
    for places in word_places(lower_ascii(text or b"")):
        ahead = [word.encode() for word, _ in places]
        sums = list(map(crc32, ahead))
        words += len(ahead)
        found += sums
        if last is not None and ahead:
            found.append(crc32(b" " + ahead[0], last))
        # The sum of "a b" continues that of "a".
        found += [crc32(b" " + second, before) for before, (_, second) in zip(sums, pairwise(ahead))]
        last = sums[-1] if sums else last
    return words, (np.array(found, np.uint32) % BUCKETS).astype(np.uint16)


def bucketed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``buckets`` of every text's features as 16-bit numbers; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_buckets(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([x.tobytes() for _, x in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, n_words long, buckets binary")


def histogram(features: DataFrame) -> np.ndarray:
    """How many features fall into each bucket; tasks count their own, and one sum per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_py(), np.uint16), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counts = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():
        total[bucket] = n
    return total


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed shares in the target and the corpus, rounded down."""
    wanted, held = float(target.sum() + BUCKETS), float(corpus.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * held / ((s + 1) * wanted))) for t, s in zip(target.tolist(), corpus.tolist())])


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``: the mean gain of the features, rounded down, 0 without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = [np.frombuffer(buckets.as_py(), np.uint16) for buckets in batch.column(2)]
            weights = [int(gains[x].sum()) // len(x) if len(x) else 0 for x in of]
            columns = [batch.column(0), batch.column(1), pa.array([len(x) for x in of], pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel(seed: int):
    """A thousand times a draw from the Gumbel distribution, rounded down, fixed by ``seed`` and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words so that they resemble the ``target`` texts.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``: 1 for the
    document drawn first, null for one not drawn. Ties go to the smaller id; a null id comes before all others and
    draws like an empty one. Rows that repeat an id draw alike and have neighbouring ranks. Null and empty texts have
    no features and weight 0. An empty target only smooths; an empty table gives an empty result. Other columns are
    ignored.
    """
    features = saved(bucketed(docs), "resampling-features")
    wanted = histogram(bucketed(target.select(F.lit(0).alias("doc_id"), "text")))
    weighed = weigh(features, bucket_gains(wanted, histogram(features)))
    scored = saved(weighed.withColumn("score", F.col("weight") + gumbel(seed)), "resampling-scores")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    candidates = scored.where(long_enough).withColumn("descending", -F.col("score"))
    ranked = global_row_number(candidates, ["descending", "doc_id"], name="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank").cast("long")))
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest, allowMissingColumns=True).select("doc_id", "n_features", "weight", "score", "rank")
