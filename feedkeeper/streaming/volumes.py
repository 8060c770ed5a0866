"""Counts of documents per file and hour that stay current while documents are added and changed.

Two tables are kept, a batch folder per run. ``versions`` remembers where each document was last counted.
``changes`` holds what each run adds to and takes from the counts, already summed, so dashboards read a small
table. A document counts under its greatest version only: when that moves, the old place loses one and the new
one gains one. A run that is repeated leaves its own earlier output out of account and replaces it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.functions.timestamps import normalize_instant, start_of_hour
from feedkeeper.operators.latest import latest_per_key
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import batch_labels, read_batches, read_labelled, write_batch
from feedkeeper.streaming.topic import AVAILABLE_NOW, Trigger, read_feed, stream_batch_label

PLACE = T.StructType([T.StructField("file", T.StringType()), T.StructField("hour", T.TimestampNTZType())])
VERSIONS = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("version", T.LongType()), T.StructField("place", PLACE), T.StructField("place_before", PLACE)]
)
CHANGES = T.StructType([*PLACE.fields, T.StructField("documents", T.LongType())])


@dataclass(frozen=True)
class VolumeTables:
    versions: str
    changes: str
    checkpoint: str


def tables_under(root: str) -> VolumeTables:
    return VolumeTables(f"{root}/versions", f"{root}/changes", f"{root}/checkpoint")


def count_documents(docs: DataFrame, tables: VolumeTables, label: str) -> None:
    """Bring the counts up to date with ``docs``, as the batch ``label``."""
    spark = docs.sparkSession
    hour = start_of_hour(normalize_instant(F.col("timeStamp")))
    newest = latest_per_key(docs.select("id", "version", F.struct("file", hour.alias("hour")).alias("place")), "id", ["version"])
    newest.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        earlier = read_labelled(spark, tables.versions, VERSIONS, [x for x in batch_labels(spark, tables.versions) if x != label])
        known = latest_per_key(earlier.join(newest.select("id"), "id", "left_semi").drop("place_before"), "id", ["version"])
        known = known.select("id", F.col("version").alias("known"), F.col("place").alias("place_before"))
        moved = newest.join(known, "id", "left").where("known IS NULL OR version > known")
        write_batch(moved.select("id", "version", "place", "place_before"), tables.versions, label)
    finally:
        newest.unpersist()
    moved = read_labelled(spark, tables.versions, VERSIONS, [label])
    gained = moved.select("place.*", F.lit(1).alias("n"))
    lost = moved.where("place_before IS NOT NULL").select("place_before.*", F.lit(-1).alias("n"))
    write_batch(gained.union(lost).groupBy("file", "hour").agg(F.sum("n").alias("documents")), tables.changes, label)


def follow_feed(
    spark: SparkSession, source: str, tables: VolumeTables, trigger: Trigger = AVAILABLE_NOW, max_bytes_per_trigger: int | None = None
) -> StreamingQuery:
    """Start keeping the counts current with the feed at ``source``; a restart resumes from the checkpoint."""
    stream = read_feed(spark, source, schemas.DOCS, max_bytes_per_trigger=max_bytes_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: count_documents(batch, tables, stream_batch_label(batch, epoch)))
    return trigger.apply(writer.option("checkpointLocation", tables.checkpoint)).start()


def read_counts(spark: SparkSession, tables: VolumeTables) -> DataFrame:
    """``file, hour, documents`` as they stand. ``hour`` is in UTC and null where a document's time is unreadable."""
    changes = read_batches(spark, tables.changes, CHANGES)
    return changes.groupBy("file", "hour").agg(F.sum("documents").alias("documents")).where("documents > 0")
