"""Find training documents that hold passages of benchmark items, edited copies included.

The benchmark's word n-grams, which leave a gap for one changed word, are counted over the whole corpus, and each item is looked up by all that occur there,
save those far too common to mark a copy. Where a document shares one, the item is aligned with the words around it
(Smith-Waterman), which finds the best matching stretch although words were changed, added or left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places of an n-gram's words. With the gap, n-grams survive where as much as every third word was changed.
SEED_PLACES = (0, 1, 3)
SEED_WORDS = SEED_PLACES[-1] + 1
#: An n-gram is too common when it alone would have more than so many items looked at per document of the corpus.
MOST_LOOKS = 1.0
#: Of so many n-grams in a row, the rarest is kept however common it is, so that every part of an item can be found.
NEIGHBOURS = 8
#: Alignment score from which a passage counts as a copy: 1 is the whole item, word for word.
LEAST_SCORE = 0.45
#: A passage that scores as much as so many words quoted word for word counts whatever share of its item it is.
#: Unrelated texts share phrases of a few words at most.
QUOTED_WORDS = 13
#: Items of more words are aligned only where two n-grams match close by: one alone is mostly chance there, and no quote.
LONG_ITEM = 100
MATCH, MISMATCH, GAP = 2, -1, -1
#: Benchmark text that is searched for at once; a larger benchmark is searched for in several passes.
BLOCK_BYTES = 8 << 20

_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """Words without regard to case in any script, cut at everything that is neither a letter nor a digit in ASCII."""
    text = text or b""
    folded = text.lower() if text.isascii() else text.decode(errors="surrogateescape").casefold().encode(errors="surrogateescape")
    return folded.translate(_LETTERS_ONLY).split()


def _seeds(words: list[bytes]) -> Iterator[bytes]:
    return map(b" ".join, zip(*(words[i:] for i in SEED_PLACES)))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two sequences of word numbers: its score and where it ends in the passage."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        fresh = np.maximum(row + GAP, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(fresh + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


@dataclass
class Benchmark:
    """Benchmark items and the n-grams that they are looked up by."""

    items: dict[int, list[bytes]]

    def __post_init__(self) -> None:
        self.at: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for item, words in self.items.items():
            for place, seed in enumerate(_seeds(words)):
                self.at[seed].append((item, place))

    def leave_out_common(self, found: dict[bytes, int], docs: int) -> None:
        """Drop n-grams that are too common, ``found`` being the number of the ``docs`` documents that hold each.

        N-grams that no document holds go as well: an edit may have destroyed them, and they can't find anything.
        """
        looks = {seed: found[seed] * len(places) for seed, places in self.at.items() if seed in found}
        kept = {seed for seed, n in looks.items() if n <= MOST_LOOKS * docs}
        if len(kept) < len(looks):
            for words in self.items.values():
                seeds = [seed for seed in _seeds(words) if seed in looks]
                kept.update(min(seeds[k : k + NEIGHBOURS], key=looks.get) for k in range(max(1, len(seeds) - NEIGHBOURS + 1)) if seeds)
        self.at = {seed: places for seed, places in self.at.items() if seed in kept}

    def matches(self, text: bytes | None, least: float) -> list[tuple[int, float, int]]:
        """Items that a text holds a copy of: item, score, and the number of the word that the copy ends at."""
        words = split_words(text)
        shared = self.at.keys() & set(_seeds(words)) if len(words) >= SEED_WORDS else ()
        if not shared:
            return []
        where: dict[int, list[int]] = defaultdict(list)
        for place, seed in enumerate(_seeds(words)):
            if seed in shared:
                for item, offset in self.at[seed]:
                    where[item].append(place - offset)  # where the item would begin
        found = []
        for item, begins in where.items():
            wanted = self.items[item]
            numbers = {word: k for k, word in enumerate(dict.fromkeys(wanted))}
            query = np.array([numbers[word] for word in wanted])
            slack, best, best_end = len(wanted) // 2 + 1, 0, 0
            enough = min(least * len(wanted), QUOTED_WORDS)
            begins.sort()
            cuts = [0, *(k for k in range(1, len(begins)) if begins[k] - begins[k - 1] > slack), len(begins)]
            for a, b in zip(cuts, cuts[1:]):
                if len(wanted) > LONG_ITEM and b - a < 2:
                    continue
                start = max(0, begins[a] - slack)
                stretch = words[start : begins[b - 1] + len(wanted) + slack]
                # No alignment scores more than the item's words that occur here at all.
                if sum(map(set(stretch).__contains__, wanted)) < enough:
                    continue
                score, end = align(query, np.array([numbers.get(word, -1) for word in stretch]))
                if score > best:
                    best, best_end = score, start + end
            if best >= MATCH * enough:
                found.append((item, best / (MATCH * len(wanted)), best_end))
        return found


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size. Items with fewer words than a seed have nothing to look up."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).dropna()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        yield Benchmark({row["item_id"]: words for row in rows if len(words := split_words(bytes(row["text"]))) >= SEED_WORDS})


def searchable(docs: DataFrame, benchmark: DataFrame) -> Iterator[Benchmark]:
    """Each block of the benchmark with the n-grams to look it up by, which one pass over the whole corpus counts."""
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(set(block.at))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[bytes] = Counter()
            for batch in batches:
                found[b""] += batch.num_rows  # no n-gram is empty: this counts the documents
                for text in batch.column(0):
                    found.update(shared.value.intersection(_seeds(split_words(text.as_py()))))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["seed", "n"])

        counts = texts.mapInArrow(count, "seed binary, n long").groupBy("seed").agg(F.sum("n").alias("n")).collect()
        found = {bytes(row["seed"]): row["n"] for row in counts}
        block.leave_out_common(found, found.pop(b"", 0))
        yield block


def find_copies(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """One row per document and benchmark item that it holds a copy of: ``doc_id``, ``item_id``, ``score``, ``end_word``.

    ``score`` is the alignment score as a share of the item's own (1: whole and unchanged). Copies score
    ``least`` or quote at least ``QUOTED_WORDS`` words. Items of fewer than ``SEED_WORDS`` words are not searched for.
    Repeated rows come back repeated. Null and empty texts hold nothing; an empty benchmark gives an empty result.
    """
    out = "doc_id long, item_id long, score double, end_word long"
    found = docs.sparkSession.createDataFrame([], out)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    for block in searchable(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i.as_py(), *m) for i, text in zip(*batch.columns) for m in shared.value.matches(text.as_py(), least)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "score", "end_word"), row)) for row in rows],
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("end_word", pa.int64())]),
                )

        found = found.union(texts.mapInArrow(search, out))
    return found


def without_copies(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The documents, with all their columns, that hold no copy of a benchmark item. Nothing is shuffled."""
    kept = docs
    for block in searchable(docs, benchmark):
        shared, place = docs.sparkSession.sparkContext.broadcast(block), docs.columns.index("text")

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(place).cast(pa.binary())
                yield batch.filter(pa.array([not shared.value.matches(text.as_py(), least) for text in texts], pa.bool_()))

        kept = kept.mapInArrow(clean, docs.schema)
    return kept
