"""The tracker: one row per key holding the newest document written under it.

A tracker row is ``(ID, kind, payload, version)``: the key text, the
constant ``metadata``, the document as JSON, and its version.  On files the
tracker is append-only: each write adds one batch of (already reduced) rows,
and a read resolves the newest row per key.  Replayed or stale writes
therefore never change what is read, and no table format with MERGE is
needed.  ``compact`` rewrites the resolved view to a new location;
``compact_new_batches`` keeps a view beside the batches of a tracker that is
still being written, and reads start from it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper.functions.payloads import MISSING_KEY, parse_object, string_member, to_payload
from feedkeeper.functions.query import payload_predicate
from feedkeeper.functions.timestamps import normalize_instant, parse_bound
from feedkeeper.operators.latest import latest_per_key
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import batch_labels, create_table, read_batches, read_labelled, write_batch

TRACKER_COLUMNS = [f.name for f in schemas.TRACKER.fields]
COVERED = T.StructType([T.StructField("label", T.StringType())])
# Newest version wins; among equal versions the greater payload text.
TRACKER_ORDER = ("version", "payload")


def tracker_rows(
    df: DataFrame,
    fields: Sequence[str] = schemas.DOC_FIELDS,
    key: str = schemas.DEFAULT_KEY,
    kind: str = schemas.TRACKER_KIND,
) -> DataFrame:
    """Shape documents as tracker rows keyed by ``key``; rows with a null key are left out."""
    return df.where(F.col(key).isNotNull()).select(
        F.col(key).cast("string").alias("ID"),
        F.lit(kind).alias("kind"),
        to_payload(fields).alias("payload"),
        F.col("version").cast("bigint").alias("version"),
    )


def missing_key_rows(df: DataFrame, fields: Sequence[str] = schemas.DOC_FIELDS, key: str = schemas.DEFAULT_KEY) -> DataFrame:
    """Documents that cannot be tracked because ``key`` is null, in the rejects layout."""
    return df.where(F.col(key).isNull()).select(
        F.col("id").cast("string").alias("id") if "id" in df.columns else F.lit(None).cast("string").alias("id"),
        F.col("version").cast("bigint").alias("version"),
        to_payload(fields).alias("payload"),
        F.lit(MISSING_KEY).alias("reason"),
    )


def resolve(rows: DataFrame) -> DataFrame:
    """The current tracker: per ``ID`` the row of greatest version, then greatest payload."""
    return latest_per_key(rows.select(*TRACKER_COLUMNS), "ID", TRACKER_ORDER)


def create(spark: SparkSession, path: str) -> None:
    """Make an empty tracker at ``path``."""
    create_table(spark, path, schemas.TRACKER)


def append(rows: DataFrame, path: str, label: str | None = None) -> None:
    """Upsert: reduce the rows to one per key and add them to the tracker at ``path`` as one batch.

    Writing the same ``label`` twice replaces that batch; a new label (the
    default) adds one.
    """
    write_batch(resolve(rows), path, label or f"w{uuid.uuid4().hex}")


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the tracker at ``path``, superseded ones included: its compacted view, if any, and later batches."""
    view, covered = _compacted(spark, path)
    if view is None:
        return read_batches(spark, path, schemas.TRACKER)
    later = [label for label in batch_labels(spark, path) if label not in covered]
    return read_labelled(spark, _views(path), schemas.TRACKER, [view]).union(read_labelled(spark, path, schemas.TRACKER, later))


def read_made_of(spark: SparkSession, path: str, labels: Iterable[str]) -> DataFrame:
    """The tracker as the given batches alone make it.

    It starts from the newest compacted view that holds no other batch, so reading a past state opens few files too.
    """
    wanted = set(labels)
    for view in reversed(batch_labels(spark, _covers(path), finished=True)):
        covered = _covered_by(spark, path, view)
        if covered <= wanted:
            rows = read_labelled(spark, _views(path), schemas.TRACKER, [view])
            return resolve(rows.union(read_labelled(spark, path, schemas.TRACKER, sorted(wanted - covered))))
    return resolve(read_labelled(spark, path, schemas.TRACKER, sorted(wanted)))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The tracker at ``path`` as read back: one current row per key."""
    return resolve(read_rows(spark, path))


def compact(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the resolved tracker at ``source`` to the new location ``target``; the source is untouched."""
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction must write to a new location")
    write_batch(read(spark, source), target, "compacted")
    return read_rows(spark, target)


def _views(path: str) -> str:
    return f"{path.rstrip('/')}/compacted"


def _covers(path: str) -> str:
    return f"{path.rstrip('/')}/covered"


def _covered_by(spark: SparkSession, path: str, view: str) -> set[str]:
    return {row["label"] for row in read_labelled(spark, _covers(path), COVERED, [view]).collect()}


def _compacted(spark: SparkSession, path: str) -> tuple[str | None, set[str]]:
    """The label of the newest finished view of a tracker, and the labels of the batches in it (one per write)."""
    views = batch_labels(spark, _covers(path), finished=True)
    if not views:
        return None, set()
    return views[-1], _covered_by(spark, path, views[-1])


def compact_new_batches(spark: SparkSession, path: str) -> list[str]:
    """Fold the batches written since the last compaction into the tracker's compacted view.

    Returns the labels of those batches. The new view combines the last one with them only; earlier batches are
    not opened again. Which batches a view covers is written after the view, and only then do reads use it, so an
    interrupted compaction changes nothing. Batches that are still being written, or arrive meanwhile, stay for
    the next one. Nothing is deleted: covered batches and older views may be removed once no reader uses them.
    A covered batch may be rewritten only with the same rows, as a stream does when it repeats an epoch.
    """
    last, covered = _compacted(spark, path)
    new = [label for label in batch_labels(spark, path, finished=True) if label not in covered]
    if not new:
        return []
    rows = read_labelled(spark, path, schemas.TRACKER, new)
    if last is not None:
        rows = rows.union(read_labelled(spark, _views(path), schemas.TRACKER, [last]))
    label = f"{int(last.split('-')[0]) + 1 if last else 1:09d}-{uuid.uuid4().hex}"
    write_batch(resolve(rows), _views(path), label)
    labels = spark.createDataFrame([(x,) for x in sorted(covered | set(new))], COVERED)
    write_batch(labels.coalesce(1), _covers(path), label)
    return new


def lookup(tracker: DataFrame, key: str) -> DataFrame:
    """The current entry for one key, compared exactly; the key is a value, never SQL text."""
    return resolve(tracker.where(F.col("ID") == F.lit(key))).select("ID", "payload", "version")


def key_instant(id_col: Column | None = None) -> Column:
    """The instant a tracker key denotes, or null (see ``normalize_instant``)."""
    return normalize_instant(F.col("ID") if id_col is None else id_col)


def range_replay(tracker: DataFrame, start, end) -> DataFrame:
    """Current entries whose key denotes an instant strictly between ``start`` and ``end``.

    The key filter commutes with resolving per key (it only looks at the key),
    so filtering first is exact and shrinks the shuffle.
    """
    lo, hi = parse_bound(start), parse_bound(end)
    instant = key_instant()
    return resolve(tracker.where((instant > lo) & (instant < hi))).select("ID", "payload", "version")


def bad_keys(tracker: DataFrame) -> DataFrame:
    """Current entries whose key denotes no instant: no date-range replay can return them."""
    return resolve(tracker.where(key_instant().isNull())).select("ID", "version")


def merge(tracker: DataFrame, rows: DataFrame) -> DataFrame:
    """The tracker after upserting ``rows``: newest per key over both."""
    return resolve(tracker.select(*TRACKER_COLUMNS).unionByName(rows.select(*TRACKER_COLUMNS)))


def changes(tracker: DataFrame, rows: DataFrame) -> DataFrame:
    """Keys a merge of ``rows`` would add or overwrite: ``ID, old_version, new_version``.

    Only versions travel through the shuffle, with partial aggregation.
    """
    both = tracker.select("ID", "version", F.lit(True).alias("__old")).unionByName(
        rows.select("ID", "version", F.lit(False).alias("__old"))
    )
    agg = both.groupBy("ID").agg(
        F.max(F.when(F.col("__old"), F.col("version"))).alias("old_version"),
        F.max("version").alias("new_version"),
    )
    return agg.where(F.col("old_version").isNull() | (F.col("old_version") != F.col("new_version")))


def stale(tracker: DataFrame, docs: DataFrame, key: str = schemas.DEFAULT_KEY) -> DataFrame:
    """Distinct documents whose key already holds an equal or newer version in the tracker."""
    held = tracker.groupBy(F.col("ID").alias("__key")).agg(F.max("version").alias("tracker_version"))
    cand = docs.where(F.col(key).isNotNull()).select("id", "version", key).distinct()
    joined = cand.join(held, cand[key] == held["__key"], "inner")
    return joined.where(F.col("tracker_version") >= F.col("version")).select(
        "id", "version", key, "tracker_version"
    )


def without_documents(rows: DataFrame, q: str) -> DataFrame:
    """Tracker rows, superseded ones included, without any version of the documents that topic query ``q`` matches.

    Where a document is left out, the newest other one under its key shows again.
    """
    tagged = rows.withColumn("__erased", payload_predicate(q, F.col("payload")))
    doc_id = string_member(parse_object(F.col("payload")), "id").alias("__id")
    erased = tagged.where("__erased").select(doc_id).where("__id IS NOT NULL").distinct()
    return tagged.where("NOT __erased").withColumn("__id", doc_id).join(erased, "__id", "left_anti").select(*TRACKER_COLUMNS)
