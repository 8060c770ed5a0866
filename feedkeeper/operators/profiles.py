"""Profiles of a feed and its snapshot: collisions, spellings, overlaps, late lines.

Each is a grouping or a join on narrow projections: ids, versions and key
texts travel through shuffles, message bodies do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.timestamps import normalize_instant, parse_iso_z_fraction, text_form, whole_seconds_between
from feedkeeper.operators.latest import latest_per_key
from feedkeeper.operators.ranking import max_before


def current_view(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """The collection now: per id, the newest row over the snapshot and the feed.

    A feed row at the version the snapshot already holds changes nothing, so
    on equal versions the snapshot's row stays; any remaining tie (copies
    that should be identical but are not) goes to the greatest field values,
    so the result never depends on partitioning.
    """
    columns = snapshot.columns
    both = snapshot.withColumn("__snap", F.lit(True)).unionByName(feed.withColumn("__snap", F.lit(False)))
    rest = [c for c in columns if c not in ("id", "version")]
    return latest_per_key(both, "id", ["version", "__snap", *rest]).select(*columns)


def changed_since(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Ids that are new or have a newer version than the snapshot's, with both versions."""
    both = snapshot.select("id", "version", F.lit(True).alias("__snap")).unionByName(
        feed.select("id", "version", F.lit(False).alias("__snap"))
    )
    agg = both.groupBy("id").agg(
        F.max(F.when(F.col("__snap"), F.col("version"))).alias("snapshot_version"),
        F.max("version").alias("current_version"),
    )
    changed = agg.where(F.col("snapshot_version").isNull() | (F.col("snapshot_version") != F.col("current_version")))
    return changed.select(
        "id",
        "snapshot_version",
        "current_version",
        F.when(F.col("snapshot_version").isNull(), F.lit("new")).otherwise(F.lit("updated")).alias("change"),
    )


def overlap(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """(id, version) pairs both in the snapshot and the feed, with the number of feed copies."""
    counts = feed.groupBy("id", "version").agg(F.count(F.lit(1)).alias("feed_rows"))
    return snapshot.select("id", "version").join(counts, ["id", "version"], "inner")


def redelivered(feed: DataFrame) -> DataFrame:
    """Document versions delivered more than once."""
    counts = feed.groupBy("id", "version").agg(F.count(F.lit(1)).alias("deliveries"))
    return counts.where(F.col("deliveries") >= 2)


def key_collisions(feed: DataFrame, key: str = "timeStamp") -> DataFrame:
    """Key texts shared by at least two distinct documents, with document and version counts.

    Two partial-aggregated groupings instead of two distinct counts: first
    per (key, id) count its versions, then per key.  A hot key reaches the
    second shuffle as one partial row per task.
    """
    per_doc = (
        feed.where(F.col(key).isNotNull())
        .select(key, "id", "version")
        .distinct()
        .groupBy(key, "id")
        .agg(F.count(F.lit(1)).alias("__v"))
    )
    per_key = per_doc.groupBy(key).agg(F.count(F.lit(1)).alias("n_docs"), F.sum("__v").alias("n_versions"))
    return per_key.where(F.col("n_docs") >= 2).select(key, "n_docs", F.col("n_versions").cast("bigint"))


def spelling_variants(feed: DataFrame, key: str = "timeStamp") -> DataFrame:
    """Instants written in two or more different texts, with those texts sorted by code point.

    The distinct texts are found first, so each instant's list holds only
    distinct spellings (a handful of formats), not one entry per row.
    """
    texts = feed.where(F.col(key).isNotNull()).select(F.col(key).alias("text")).distinct()
    timed = texts.select("text", normalize_instant(F.col("text")).alias("instant")).where(F.col("instant").isNotNull())
    grouped = timed.groupBy("instant").agg(F.array_sort(F.collect_list("text")).alias("spellings"))
    return grouped.where(F.size("spellings") >= 2)


def format_profile(feed: DataFrame, key: str = "timeStamp") -> DataFrame:
    """Row counts per shape of the key text (every row counted, copies included)."""
    return feed.groupBy(text_form(F.col(key)).alias("form")).agg(F.count(F.lit(1)).alias("n"))


def shadowed(feed: DataFrame, key: str = "timeStamp") -> DataFrame:
    """Documents whose newest row's key is held by another document's newer (or tied, greater-id) row."""
    newest = latest_per_key(feed.select("id", "version", key), "id", ["version"]).where(F.col(key).isNotNull())
    holders = latest_per_key(feed.where(F.col(key).isNotNull()).select("id", "version", key), key, ["version", "id"])
    holders = holders.select(
        F.col(key).alias("__key"), F.col("id").alias("holder_id"), F.col("version").alias("holder_version")
    )
    joined = newest.join(holders, newest[key] == holders["__key"], "inner")
    return joined.where(F.col("holder_id") != F.col("id")).select("id", "version", key, "holder_id", "holder_version")


def late_arrivals(feed: DataFrame, lateness_seconds: int = 3600, key: str = "timeStamp") -> DataFrame:
    """Lines whose event time is more than ``lateness_seconds`` behind lines indexed before them.

    The mark of a line is the greatest event time over lines with a smaller
    version; it is computed by ``max_before`` without a global window.
    """
    timed = (
        feed.select("id", "version", parse_iso_z_fraction(F.col(key)).alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .distinct()
    )
    marked = max_before(timed, "version", "event_time", "__mark")
    late = marked.where(F.col("event_time") < F.col("__mark") - F.make_dt_interval(secs=F.lit(lateness_seconds)))
    return late.select(
        "id", "version", "event_time", whole_seconds_between(F.col("event_time"), F.col("__mark")).alias("behind_seconds")
    )


def normalized(feed: DataFrame, key: str = "timeStamp") -> DataFrame:
    """One row per distinct (id, version) with the UTC instant its key text denotes."""
    return feed.select("id", "version", key).distinct().select(
        "id", "version", normalize_instant(F.col(key)).alias("event_time")
    )


def hot_keys(feed: DataFrame, n: int = 20, key: str = "timeStamp") -> DataFrame:
    """The ``n`` key texts shared by the most distinct documents, with their share of all keyed documents.

    A top-k report for sizing: these are the keys whose documents overwrite
    each other most, and the groups that would be hot in any shuffle on the
    key.  Ties are broken by the key text so the report is fixed.
    """
    docs = feed.where(F.col(key).isNotNull()).select(key, "id").distinct()
    per_key = docs.groupBy(key).agg(F.count(F.lit(1)).alias("n_docs"))
    # One number: the keyed documents in all, by a partial-aggregated distinct count.
    total = docs.select("id").distinct().count()
    top = per_key.orderBy(F.col("n_docs").desc(), F.col(key)).limit(n)
    return top.select(key, "n_docs", (F.col("n_docs") / F.lit(total)).alias("doc_share")).orderBy(
        F.col("n_docs").desc(), F.col(key)
    )
