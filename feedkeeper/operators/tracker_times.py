"""Read a tracker as it stood at a past moment.

A list beside the tracker says when each of its batches was written. A past state is what the batches written by then
make together. Compacting the tracker deletes no batch, so past states stay readable as long as the batches are kept.
"""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper.functions.timestamps import parse_bound, utc_now
from feedkeeper.operators import tracker
from feedkeeper.sources.batches import batch_labels, read_batches, write_batch

WRITTEN = T.StructType([T.StructField("label", T.StringType()), T.StructField("written_at", T.TimestampNTZType())])


def _times(path: str) -> str:
    return f"{path.rstrip('/')}/written"


def note_time(spark: SparkSession, path: str, label: str, written_at: str | datetime.datetime | None = None) -> None:
    """List when batch ``label`` of the tracker at ``path`` was written: now, or at a given UTC time.

    A batch that is written again, as after a failure, keeps its first time.
    """
    if label not in batch_labels(spark, _times(path), finished=True):
        at = utc_now(spark) if written_at is None else parse_bound(written_at)
        write_batch(spark.range(1).select(F.lit(label).alias("label"), at.alias("written_at")), _times(path), label)


def append_at(rows: DataFrame, path: str, label: str, written_at: str | datetime.datetime | None = None) -> None:
    """Upsert ``rows`` as one batch of the tracker and list its time once the batch is complete."""
    tracker.append(rows, path, label)
    note_time(rows.sparkSession, path, label, written_at)


def _note_batch(batch: DataFrame, label: str, path: str) -> None:
    note_time(batch.sparkSession, path, label)


def timed(path: str):
    """For the ``written`` argument of the ingest jobs: lists the time of every batch that a stream writes."""
    return partial(_note_batch, path=path)


def read_as_of(spark: SparkSession, path: str, as_of: str | datetime.datetime) -> DataFrame:
    """The tracker as it stood at ``as_of`` (UTC): the newest row per key among the batches written by then."""
    by_then = read_batches(spark, _times(path), WRITTEN).where(F.col("written_at") <= parse_bound(as_of))
    return tracker.read_made_of(spark, path, [row["label"] for row in by_then.collect()])  # a row per write
