"""Remove long passages that occur more than once in a corpus, byte by byte.

A passage is any string of ``length`` bytes that also begins somewhere else, in another document or the same one.
Comparing every such string with all others would shuffle the corpus many times over. Instead, the 16-byte gram of
smallest hash is each string's anchor. Equal strings have equal anchors at equal places, so consecutive strings with
one anchor form a segment, and only segments whose key, the ``KEY_BYTES`` from the anchor on, occurs again are
compared. Copies of a segment are counted, not compared. Different segments with one key are put into suffix order,
where equal strings are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.storage import saved, temporary_tables
from feedkeeper.llm.suffixes import repeated_starts

LENGTH = 400
KEY_BYTES = 128
#: Different segments with one key that are compared in one task; larger groups are counted string by string.
MOST_COMPARED = 2000
#: Bytes of segments that are put into suffix order at a time.
SORTED_BYTES = 1 << 20
_PIECE = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)

Segment = tuple[int, int, int, int]


def segments(text: bytes, length: int = LENGTH) -> Iterator[Segment]:
    """Cut a text's strings of ``length`` bytes into segments: key, hash, first byte, and the byte after the last."""
    key_bytes = min(KEY_BYTES, length)
    for start in range(0, len(text) - length + 1, _PIECE):
        piece = text[start : start + _PIECE + length - 1]
        width = length - key_bytes + 1  # places in a string where its anchor can be
        padded = np.frombuffer(piece + bytes(16), np.uint8)
        eight = np.ndarray(len(piece) + 8, "<u8", padded, strides=(1,)).copy()
        mixed = eight[: len(piece)] * np.uint64(0x9E3779B97F4A7C15) ^ eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed & ~_PLACE | np.arange(len(piece), dtype=np.uint64))[: len(piece) - key_bytes + 1]
        # Smallest of every `width` neighbours: the end of one block of that size and the beginning of the next.
        blocks = np.append(mixed, np.full(-len(mixed) % width, ~np.uint64(0))).reshape(-1, width)
        onwards = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        so_far = np.minimum.accumulate(blocks, 1).ravel()
        count = len(mixed) - width + 1
        anchors = (np.minimum(onwards[:count], so_far[width - 1 : width - 1 + count]) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        for a, b, anchor in zip(first.tolist(), [*first[1:].tolist(), count], anchors[first].tolist()):
            key = xxhash.xxh3_64_intdigest(piece[anchor : anchor + key_bytes])
            yield key, xxhash.xxh3_64_intdigest(piece[a : b + length - 1]), start + a, start + b + length - 1


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _texts(docs: DataFrame) -> DataFrame:
    """Whole texts as bytes with two checksums that tell rows apart, whatever their ids are."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64("doc_id", "text").alias("row"), F.crc32(text).alias("crc"))


def _all_segments(texts: DataFrame, length: int) -> DataFrame:
    """(``row``, ``crc``, ``key``, ``segment``, ``n``): the different segments of each text and how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, keys, hashes, times = [], [], [], []
            for place, text in enumerate(batch.column(0)):
                counts: dict[tuple[int, int], int] = {}
                for key, segment, _, _ in segments(text.as_py(), length):
                    counts[key, segment] = counts.get((key, segment), 0) + 1
                places += [place] * len(counts)
                keys += [key for key, _ in counts]
                hashes += [segment for _, segment in counts]
                times += counts.values()
            rows = pa.array(places, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(rows), batch.column(2).take(rows), _signed(keys), _signed(hashes), pa.array(times, pa.int64())],
                names=["row", "crc", "key", "segment", "n"],
            )

    long_enough = texts.where(F.octet_length("text") >= length).select("text", "row", "crc")
    return long_enough.mapInArrow(run, "row long, crc long, key long, segment long, n long")


def _segment_texts(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(``key``, ``segment``, ``text``) of wanted segments, each read from one document that has it."""
    per_text = wanted.groupBy("at.row", "at.crc").agg(F.collect_list(F.struct("key", "segment")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes, found = [], [], []
            for text, listed in zip(batch.column(0), batch.column(1)):
                left = {(x["key"] % 2**64, x["segment"] % 2**64) for x in listed.as_py()}
                whole = text.as_py()
                for key, segment, start, end in segments(whole, length):
                    if (key, segment) in left:
                        left.discard((key, segment))
                        keys.append(key), hashes.append(segment), found.append(whole[start:end])
            yield pa.RecordBatch.from_arrays([_signed(keys), _signed(hashes), pa.array(found, pa.binary())], names=["key", "segment", "text"])

    joined = texts.select("row", "crc", "text").join(per_text, ["row", "crc"]).select("text", "wanted")
    return joined.mapInArrow(run, "key long, segment long, text binary")


def _runs(starts: np.ndarray, length: int) -> list[dict[str, int]]:
    """The bytes covered by strings that begin at ``starts``, as spans."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length)
    return [{"start": int(a), "end": int(b) + length} for a, b in zip(starts[np.append(0, cuts + 1)], starts[np.append(cuts, -1)])]


_SPANS = "array<struct<start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _compared(variants: DataFrame, length: int) -> DataFrame:
    """(``key``, ``segment``, ``spans``): what segments share with others of their key, found in suffix order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            spans = [_runs(starts, length) for starts in repeated_starts([text for _, _, text in held], length)]
            columns = [pa.array([x[0] for x in held], pa.int64()), pa.array([x[1] for x in held], pa.int64()), pa.array(spans, _SPANS_ARROW)]
            return pa.RecordBatch.from_arrays(columns, names=["key", "segment", "spans"])

        held, size = [], 0
        for batch in batches:
            for key, segment, text in zip(*(column.to_pylist() for column in batch.columns)):
                if size > SORTED_BYTES and key != held[-1][0]:
                    yield flush()
                    held, size = [], 0
                held.append((key, segment, text))
                size += len(text)
        if held:
            yield flush()

    together = variants.select("key", "segment", "text").repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(run, f"key long, segment long, spans {_SPANS}")


def _counted(variants: DataFrame, length: int) -> DataFrame:
    """The same for keys with very many different segments: every string's hash is counted across all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, segment, text in zip(*(column.to_pylist() for column in batch.columns)):
                n = len(text) - length + 1
                hashes = [xxhash.xxh3_128_digest(text[i : i + length]) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * n), pa.array([segment] * n), pa.array(range(n), pa.int32()), pa.array(hashes, pa.binary())],
                    names=["key", "segment", "start", "string"],
                )

    strings = saved(variants.select("key", "segment", "text").mapInArrow(run, "key long, segment long, start int, string binary"), "counted-strings")
    again = saved(strings.groupBy("string").count().where("count > 1").select("string"), "repeated-strings")
    spans = F.transform(F.collect_list("start"), lambda start: F.struct(start.alias("start"), (start + length).alias("end")))
    return strings.join(again, "string").groupBy("key", "segment").agg(spans.cast(_SPANS).alias("spans"))


def repeated_segments(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(``row``, ``crc``, ``segments``): for each text, its segments that hold repeated strings, with their spans."""
    with temporary_tables(texts.sparkSession):
        found = saved(_all_segments(texts, length), "segments")
        again = saved(found.groupBy("key").agg(F.sum("n").alias("times")).where("times > 1").select("key"), "repeated-keys")
        shared = saved(found.join(again, "key"), "shared-segments", keep=True)
        variants = saved(shared.groupBy("key", "segment").agg(F.sum("n").alias("n"), F.min(F.struct("row", "crc")).alias("at")), "segment-variants")
        several = saved(variants.groupBy("key").agg(F.count("*").alias("variants")).where("variants > 1"), "keys-with-variants")
        different = saved(_segment_texts(texts, variants.join(several, "key"), length), "segment-texts").join(several, "key")
        compared = _compared(different.where(F.col("variants") <= MOST_COMPARED), length)
        counted = _counted(different.where(F.col("variants") > MOST_COMPARED), length)
        copies = variants.where("n > 1").select("key", "segment", F.lit(None).cast(_SPANS).alias("spans"))  # null: all of it
        partly = compared.union(counted).where(F.size("spans") > 0).join(copies, ["key", "segment"], "left_anti")
        spans = saved(copies.union(partly), "segment-spans", keep=True)
    return shared.join(spans, ["key", "segment"]).groupBy("row", "crc").agg(F.collect_set(F.struct("key", "segment", "spans")).alias("segments"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row's text without repeated passages: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed``, ``kept``.

    ``removed`` lists the spans of bytes (``start``, ``end``) that were covered by a string of ``length`` bytes that
    begins anywhere else too, all copies alike; ``kept`` holds the other bytes. Texts count as UTF-8; null is empty.
    Repeated rows are copies of each other. Other columns are ignored.
    """
    texts = _texts(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, left = [], [], []
            for text, listed in zip(batch.column(1), batch.column(2)):
                whole, spans = text.as_py(), []
                known = {(x["key"] % 2**64, x["segment"] % 2**64): x["spans"] for x in listed.as_py() or ()}
                for key, segment, start, end in segments(whole, length) if known else ():
                    if (key, segment) in known:
                        within = known[key, segment]
                        spans += [(start, end)] if within is None else [(start + x["start"], start + x["end"]) for x in within]
                merged: list[list[int]] = []
                for start, end in sorted(spans):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(edge for span in merged for edge in span), len(whole)]
                sizes.append(len(whole))
                gone.append([{"start": a, "end": b} for a, b in merged])
                left.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(gone, spans_type), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    joined = texts.join(repeated_segments(texts, length), ["row", "crc"], "left").select("doc_id", "text", "segments")
    cleaned = joined.mapInArrow(run, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "removed", "kept")
