"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. A text's code length under a language is the
number of bits that its bytes take when each is predicted from the longest known context, with an escape to
the next shorter one where the byte has not followed it. The language of the shortest code wins. The trees
are counted once and then frozen, so a gram's cost per language is fixed and can be looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.samples import held_out

ORDER = 3
#: Documents that each language's tree is counted on, about; all texts are scored whole.
DOCS_PER_LANGUAGE = 1500
UNDETERMINED = "und"
_CHUNK = 1 << 20


def grams(text: bytes) -> Iterator[np.ndarray]:
    """Every byte of a text with the three before it as one number, in pieces of bounded size; A-Z in lower case."""
    for start in range(0, len(text), _CHUNK):
        piece = text[max(0, start - ORDER) : start + _CHUNK].lower()
        data = np.frombuffer(b"\n" * max(0, ORDER - start) + piece, np.uint8).astype(np.uint32)
        code = data[ORDER:].copy()
        for back in range(1, ORDER + 1):
            code |= data[ORDER - back : len(data) - back] << np.uint32(8 * back)
        yield code


class ContextTrees:
    """Frozen trees of several languages as sorted tables of grams with their cost in bits per language."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """``counts`` holds, for each language, four-byte grams and how often each occurs."""
        self.languages = languages
        self.known: list[np.ndarray] = []
        self.costs: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        self.escapes: list[np.ndarray] = []
        for order in range(ORDER + 1) if languages else ():
            keep = np.uint32((1 << (8 * (order + 1))) - 1)
            of = [self._summed(codes & keep, n) for codes, n in counts]
            known = np.unique(np.concatenate([codes for codes, _ in of]))
            contexts = np.unique(known >> np.uint32(8))
            cost, escape = np.zeros((len(known), len(of)), np.float32), np.zeros((len(contexts), len(of)), np.float32)
            shorter = self._shorter(known, order)
            for k, (codes, n) in enumerate(of):
                at = np.searchsorted(contexts, codes >> np.uint32(8))
                total = np.bincount(at, n, len(contexts))
                distinct = np.bincount(at, minlength=len(contexts))
                seen = total > 0
                escape[seen, k] = np.log2((total + distinct)[seen] / distinct[seen])
                cost[:, k] = escape[np.searchsorted(contexts, known >> np.uint32(8)), k] + shorter[:, k]
                cost[np.searchsorted(known, codes), k] = np.log2((total + distinct)[at] / n)
            self.known.append(known)
            self.costs.append(cost)
            self.contexts.append(contexts)
            self.escapes.append(escape)

    @staticmethod
    def _summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, at = np.unique(codes, return_inverse=True)
        return distinct, np.bincount(at, n, len(distinct))

    def _shorter(self, codes: np.ndarray, order: int) -> np.ndarray:
        """Cost of grams in the next shorter context; without context, any byte takes eight bits."""
        if not order:
            return np.full((len(codes), len(self.languages)), 8, np.float32)
        return self.code_lengths(codes & np.uint32((1 << (8 * order)) - 1), order - 1)

    def code_lengths(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits that the last byte of each gram takes under each language."""
        known, contexts = self.known[order], self.contexts[order]
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        costs = self.costs[order][at]
        new = np.flatnonzero(known[at] != codes)
        if len(new):
            context = codes[new] >> np.uint32(8)
            place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            escape = self.escapes[order][place] * (contexts[place] == context)[:, None]
            costs[new] = escape + self._shorter(codes[new], order)
        return costs

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The most likely language and its probability if all were equally likely before."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        bits = sum(self.code_lengths(codes).sum(0, dtype=np.float64) for codes in grams(text))
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def train(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> ContextTrees:
    """Count the context trees on about ``per_language`` documents of each ``lang``, none of them held out.

    Documents are chosen by id hash, so reruns agree. Grams are counted where the texts are; only the sums,
    bounded by the sample, reach the driver.
    """
    usable = docs.select("doc_id", "lang", "text").where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return ContextTrees([], [])
    languages = sorted(sizes)
    rate = F.create_map(*(F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])))
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = usable.where(draw < F.element_at(rate, F.col("lang"))).select("lang", F.col("text").cast("binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).extend(grams(text))
            for lang, found in texts.items():
                codes, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint32)]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"]
                )

    counted = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    of = {lang: rows for lang, rows in counted.groupby("lang")}
    languages = [lang for lang in languages if lang in of]
    return ContextTrees(languages, [(of[x]["gram"].to_numpy(np.uint32), of[x]["n"].to_numpy(np.float64)) for x in languages])


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``) of every row, from the whole text.

    Null texts and texts without a letter are ``und`` with score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by the training sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")
