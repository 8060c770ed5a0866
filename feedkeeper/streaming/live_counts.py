"""Counts of documents per file and hour for feeds that arrive in very many small runs.

Where each document was last counted is held in the stream's state store. Documents are divided into groups by a hash of
their id, and a run calls Python and reads state once for each group that it touches, however many documents that brings.
So a large run takes few calls, and a small one leaves most of the state alone. ``volumes`` keeps the same counts without
state, but reads what all earlier runs counted.

The numbers of groups and of shuffle partitions are fixed when a checkpoint is first used. With very many documents, keep
the state on disk: set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider before the first run.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedkeeper.functions.timestamps import normalize_instant, start_of_hour
from feedkeeper.sources.batches import write_batch
from feedkeeper.streaming.topic import AVAILABLE_NOW, Trigger, read_feed, stream_batch_label
from feedkeeper.streaming.volumes import VolumeTables

#: Groups that documents are divided into. More of them suit smaller runs, fewer suit larger ones.
GROUPS = 4096
COUNTED = "documents binary"
MOVES = "file string, hour string, documents long"

#: Version, file and hour under which each document of a group is counted.
Places = dict[str, tuple[int, str | None, str | None]]


def _packed(places: Places) -> bytes:
    return zlib.compress(json.dumps([(doc, *place) for doc, place in places.items()]).encode(), 1)


def _unpacked(state: bytes) -> Places:
    return {doc: (version, file, hour) for doc, version, file, hour in json.loads(zlib.decompress(state))}


def _moves(key: tuple, arrived: Iterator[pd.DataFrame], counted: GroupState) -> Iterator[pd.DataFrame]:
    """What new versions of a group's documents add to the counts and take from them."""
    places = _unpacked(counted.get[0]) if counted.exists else {}
    before = {}
    for rows in arrived:
        for doc, version, file, hour in zip(*(rows[c].tolist() for c in ("id", "version", "file", "hour"))):
            place = places.get(doc)
            if place is None or version > place[0]:
                before.setdefault(doc, place)
                places[doc] = (version, file, hour)
    if not before:
        return
    counted.update((_packed(places),))
    moves = Counter(places[doc][1:] for doc in before)
    moves.subtract(place[1:] for place in before.values() if place is not None)
    moved = [(*place, documents) for place, documents in moves.items() if documents]
    if moved:
        yield pd.DataFrame(moved, columns=["file", "hour", "documents"])


def follow_documents(
    spark: SparkSession,
    sources: Sequence[str],
    tables: VolumeTables,
    trigger: Trigger = AVAILABLE_NOW,
    max_bytes_per_trigger: int | None = None,
    groups: int = GROUPS,
) -> StreamingQuery:
    """Start keeping the counts current with the document files that land at ``sources``; ``volumes.read_counts`` reads them.

    A document counts under its greatest version, whichever source and run brought it. Each run adds one small batch of
    summed changes; a repeated run replaces its own. A restart needs the same sources in the same
    order and the same number of ``groups``.
    """
    docs = None
    for source in sources:
        arriving = read_feed(spark, source, max_bytes_per_trigger=max_bytes_per_trigger)
        docs = arriving if docs is None else docs.union(arriving)
    hour = start_of_hour(normalize_instant(F.col("timeStamp"))).cast("string")
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")
    moves = docs.select(group, "id", "version", "file", hour.alias("hour")).groupBy("group").applyInPandasWithState(
        _moves, MOVES, COUNTED, "update", GroupStateTimeout.NoTimeout
    )

    def add(batch: DataFrame, epoch: int) -> None:
        summed = batch.groupBy("file", F.col("hour").cast("timestamp_ntz").alias("hour")).agg(F.sum("documents").alias("documents"))
        write_batch(summed.where("documents != 0"), tables.changes, stream_batch_label(batch, epoch))

    writer = moves.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", tables.checkpoint)
    return trigger.apply(writer).start()
