"""Near-duplicate documents by SimHash fingerprints within a small bit distance of each other.

Fingerprints are indexed by the generalised pigeonhole principle. Their 64 bits are cut into parts that
keep correlated bits together, and each part gets its own threshold: two fingerprints within
``max_distance`` bits must be within the threshold on at least one part, if the thresholds add up to
``max_distance - parts + 1``. Dynamic programming picks the thresholds of least estimated work. Only
fingerprints that share a part with another one are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.components import connected_components
from feedkeeper.llm.storage import saved, temporary_tables

BITS = 64
SEED = 42
#: Fingerprints that the index layout is fitted on; every fingerprint is indexed and probed.
LAYOUT_SAMPLE = 20_000
#: Fingerprints with one index entry in common that are compared in pairs.
MOST_PAIRED = 64
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for null and for text without words.

    A-Z count as lower case; words are runs without ASCII white space. A text with fewer words than a
    shingle is one shingle. A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(n)))), repeat(SEED))
    ones = np.zeros(BITS, np.int64)
    while (chunk := np.fromiter(islice(hashes, _CHUNK), "<u8")).size:
        ones += np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    over_half = 2 * ones > len(words) - n + 1
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``fp``) of every row, ``fp`` being the fingerprint's bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fp long")


def _verifying(values: np.ndarray, scale: float) -> float:
    """Estimated work of verifying fingerprints that share a value, if there are ``scale`` times as many."""
    counts = np.unique(values, return_counts=True)[1].astype(float)
    crowded = counts * scale > MOST_PAIRED
    return float(np.where(crowded, (BITS + 1) * counts * scale, counts * (counts - 1) / 2 * scale**2).sum())


def _grouped_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bit positions into parts of near equal width, keeping strongly correlated ones together."""
    spread = bits.std(0) > 0
    related = np.zeros((BITS, BITS))
    if spread.any():
        related[np.ix_(spread, spread)] = np.abs(np.corrcoef(bits[:, spread].T)).reshape(spread.sum(), -1)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(free, key=lambda i: related[i, list(free)].sum())]
        free.discard(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(max(free, key=lambda i: related[i, group].sum()))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _mask(group: list[int]) -> int:
    return sum(1 << i for i in group)


def plan_parts(sample: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Choose (bit positions, threshold) of each part, for ``total`` fingerprints of which ``sample`` are known.

    A threshold of -1 leaves a part out. Thresholds always add up to ``max_distance - parts + 1``, so any
    choice finds every pair within ``max_distance``; the sample only decides how much work that takes.
    """
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    scale = total / max(1, len(sample))
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(max(1, max_distance), max_distance + 3):
        groups = _grouped_bits(bits, parts)
        reach: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # thresholds so far, by their sum
        for group in groups:
            same = _verifying(sample & np.uint64(_mask(group)), scale)
            close = sum(_verifying(sample & np.uint64(_mask(group) & ~(1 << i)), scale) for i in group)
            costs = {-1: 0.0, 0: total + same, 1: total * len(group) + close}
            step: dict[int, tuple[float, list[int]]] = {}
            for so_far, (cost, chosen) in reach.items():
                for threshold, more in costs.items():
                    if cost + more < step.get(so_far + threshold, (float("inf"),))[0]:
                        step[so_far + threshold] = (cost + more, [*chosen, threshold])
            reach = step
        cost, chosen = reach.get(max_distance - parts + 1, (float("inf"), []))
        if cost < best[0]:
            best = (cost, list(zip(groups, chosen)))
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _signatures(fp: Column, layout: list[tuple[list[int], int]]) -> Column:
    """Index entries of a fingerprint: equal entries mean that two are within a part's threshold on it."""
    masks = [
        F.struct(F.lit(k).alias("part"), F.lit(_signed(mask)).alias("mask"))
        for k, (group, threshold) in enumerate(layout)
        for mask in ([_mask(group)] if threshold == 0 else [_mask(group) & ~(1 << i) for i in group] if threshold == 1 else [])
    ]
    return F.transform(F.array(*masks), lambda m: F.xxhash64(m["part"], m["mask"], fp.bitwiseAND(m["mask"])))


def _links_in_bucket(fps: Column, max_distance: int) -> Column:
    """All pairs of a short list of fingerprints that are within ``max_distance`` bits."""

    def with_later(a: Column, i: Column) -> Column:
        later = F.slice(fps, i + 2, F.size(fps))
        return F.transform(F.filter(later, lambda b: F.bit_count(a.bitwiseXOR(b)) <= max_distance), lambda b: F.struct(a.alias("a"), b.alias("b")))

    return F.flatten(F.transform(fps, with_later))


def _links_by_flips(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links of fingerprints from large buckets, without comparing all with all.

    Two fingerprints are within two bits of each other exactly if flipping one bit or none turns both into the same
    value (within one bit: if they agree once some bit is blanked). At most 65 distinct fingerprints can meet at one
    value, however large a group of near copies is, and they are linked in order.
    """
    flips = [_signed(1 << i) for i in range(BITS)]
    if max_distance == 2:
        meet = F.transform(F.array(*map(F.lit, [0, *flips])), lambda m: F.struct(F.lit(0).alias("bit"), F.col("fp").bitwiseXOR(m).alias("value")))
    else:
        meet = F.transform(F.array(*map(F.lit, flips)), lambda m: F.struct(m.alias("bit"), F.col("fp").bitwiseOR(m).alias("value")))
    met = prints.select("fp", F.explode(meet).alias("at")).select("fp", "at.bit", "at.value")
    return met.selectExpr("fp AS a", "lag(fp) OVER (PARTITION BY bit, value ORDER BY fp) AS b").where("b IS NOT NULL")


def linked_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all pairs within ``max_distance`` (0 to 2) bits.

    ``prints`` has distinct fingerprints in ``fp``. Probing: fingerprints with an index entry in common are
    candidates. Verifying: they are compared bit by bit, in pairs where few share the entry, and through flipped
    bits where more than ``MOST_PAIRED`` do.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    total = prints.count() if max_distance else 0
    if not total:
        return prints.selectExpr("fp AS a", "fp AS b").where("false")
    sample = prints.select("fp").orderBy(F.xxhash64("fp")).limit(LAYOUT_SAMPLE).toPandas()["fp"].to_numpy(np.int64)
    layout = plan_parts(sample.view(np.uint64), total, max_distance)
    entries = prints.select("fp", F.explode(_signatures(F.col("fp"), layout)).alias("entry"))
    shared = entries.groupBy("entry").agg(F.count("*").alias("sharing")).where("sharing > 1")
    candidates = saved(entries.join(shared, "entry"), "fingerprint-candidates")
    buckets = candidates.where(F.col("sharing") <= MOST_PAIRED).groupBy("entry").agg(F.collect_set("fp").alias("fps"))
    paired = buckets.select(F.explode(_links_in_bucket(F.col("fps"), max_distance)).alias("link")).select("link.a", "link.b")
    crowded = candidates.where(F.col("sharing") > MOST_PAIRED).select("fp").distinct()
    return paired.union(_links_by_flips(crowded, max_distance))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked; ``component_id`` is the
    smallest id reachable over links, the document itself included. Copies share one fingerprint and are
    linked once. Texts without words have fingerprint 0 and are linked like any other. Repeated rows come
    back repeated; other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    known = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    with temporary_tables(docs.sparkSession):
        prints = saved(known.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
        roots = connected_components(linked_fingerprints(prints, max_distance)).withColumnRenamed("node", "fp")
        members = saved(prints.join(roots, "fp"), "linked-fingerprints")
        groups = members.join(members.groupBy("root").agg(F.min("first_id").alias("group_id")), "root").select("fp", "group_id")
        classes = prints.join(groups, "fp", "left").select("fp", F.coalesce("group_id", "first_id").alias("component_id"))
        groups = saved(classes, "fingerprint-groups", keep=True)
    return known.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, the one of smallest ``doc_id``, with all its columns.

    Rows that repeat an id are one document. Rows without an id go by a number made from their text, greater than
    other ids, so that they stay unless a document with an id is close to them.
    """
    by_text = F.xxhash64("text").bitwiseOR(F.lit(1 << 62)).bitwiseAND(F.lit((1 << 63) - 1))
    named = docs.withColumn("_document", F.coalesce(F.col("doc_id").cast("long"), by_text))
    with temporary_tables(docs.sparkSession):
        groups = near_duplicates(named, shingle_words, max_distance, id_col="_document")
        kept = saved(groups.where("doc_id = component_id").select(F.col("doc_id").alias("_document")).distinct(), "kept-documents", keep=True)
    return named.join(kept, "_document", "left_semi").dropDuplicates(["_document"]).select(*docs.columns)
