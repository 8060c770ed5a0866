"""Find where two copies of a keyed table differ, without comparing equal parts row by row.

Keys are cut into ranges of their hash, and each copy is summed up to one digest per range. Only ranges whose digests
differ are cut further and summed up again; the rows of the ranges that remain are joined. Between two copies that
are nearly equal, almost nothing but digests is exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.operators.latest import latest_per_key
from feedkeeper.operators.topics import Topic

#: Bits of the key's hash that name a range, level by level.
LEVELS = (8, 18)


def _key_range(keys: Sequence[str], bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - bits)


def range_digests(copy: DataFrame, keys: Sequence[str], bits: int) -> DataFrame:
    """``key_range`` and the ``digest`` of its rows, which doesn't depend on their order."""
    row = F.xxhash64(F.lit(1), *copy.columns)
    digest = F.struct(F.count("*"), F.bit_xor(row), F.sum(F.shiftright(row, 32)))
    return copy.groupBy(_key_range(keys, bits).alias("key_range")).agg(digest.alias("digest"))


def differing_parts(ours: DataFrame, theirs: DataFrame, keys: Sequence[str], levels: Sequence[int] = LEVELS) -> tuple[DataFrame, DataFrame]:
    """The rows of both copies in the key ranges whose digests differ at every level."""
    for bits in levels:
        one, other = range_digests(ours, keys, bits), range_digests(theirs, keys, bits).withColumnRenamed("digest", "other")
        differ = one.join(other, "key_range", "full").where("NOT digest <=> other").select("key_range")
        ours, theirs = (
            copy.withColumn("key_range", _key_range(keys, bits)).join(differ, "key_range", "left_semi").drop("key_range") for copy in (ours, theirs)
        )
    return ours, theirs


def differences(ours: DataFrame, theirs: DataFrame, keys: Sequence[str], levels: Sequence[int] = LEVELS) -> DataFrame:
    """The keys whose values differ, with both values; a key that a copy lacks has null there.

    Both copies have ``keys``, which are unique and not null, and one more column each, of different names. Read the
    copies from storage: every level reads them again.
    """
    (value,), (other,) = ([c for c in copy.columns if c not in keys] for copy in (ours, theirs))
    ours, theirs = differing_parts(ours, theirs, keys, levels)
    return ours.join(theirs, list(keys), "full").where(~F.col(value).eqNullSafe(F.col(other))).select(*keys, value, other)


def due_documents(feed: DataFrame, topics: Sequence[Topic], positions: Mapping[str, int | None]) -> DataFrame:
    """What each topic's consumer should hold at its saved position: ``topic_id, id, due_version``.

    That is the newest version of each document up to the position, if the topic's query matches it.
    """
    known = [
        F.when(
            F.col("version") <= F.lit(positions[t.topic_id]),
            F.struct(F.lit(t.topic_id).alias("topic_id"), F.coalesce(t.predicate(feed.columns), F.lit(False)).alias("due")),
        )
        for t in topics
        if positions.get(t.topic_id) is not None
    ]
    topic = F.array_compact(F.array(*known)).cast("array<struct<topic_id: string, due: boolean>>")
    seen = feed.select("id", "version", F.inline(topic))
    return latest_per_key(seen, ["topic_id", "id"], ["version", "due"]).where("due").selectExpr("topic_id", "id", "version AS due_version")


def held_documents(arrivals: DataFrame, positions: DataFrame) -> DataFrame:
    """What each consumer holds at the topic's saved ``position``: ``topic_id, id, held_version``, the newest of each.

    Positions are broadcast, one row per topic, so that a topic's arrivals are spread over tasks by document.
    """
    passed = arrivals.join(F.broadcast(positions), "topic_id").where(F.col("version") <= F.col("position"))
    return passed.groupBy("topic_id", "id").agg(F.max("version").alias("held_version"))
