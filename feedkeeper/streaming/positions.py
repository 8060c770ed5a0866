"""Topic positions kept as a table of saves ``(topic_id, checkpoint_version, saved_at)``.

This is the position a search-service topic keeps in its checkpoint
collection: every document version at or below it was delivered.  A resumed
topic starts after its latest save; each run appends a new save after its
deliveries are written, never before.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.functions.timestamps import utc_now
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import batch_labels, read_batches, read_labelled, write_batch
from feedkeeper.streaming.topic import AVAILABLE_NOW, Trigger, finish, read_feed, stream_batch_label, topic_documents
from feedkeeper.workspace import safe_name

START = T.StructType([T.StructField("start", T.LongType())])


def save_positions(positions: DataFrame, table: str, label: str) -> None:
    """Append ``(topic_id, checkpoint_version)`` rows to the saves table, stamped with the save time."""
    stamped = positions.select(
        "topic_id",
        F.col("checkpoint_version").cast("bigint").alias("checkpoint_version"),
        utc_now(positions.sparkSession).alias("saved_at"),
    )
    write_batch(stamped, table, label)


def read_positions(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, schemas.TOPIC_CHECKPOINTS)


def last_position(spark: SparkSession, table: str, topic_id: str) -> int | None:
    """The greatest version saved for a topic; null if it has no save."""
    saved = read_positions(spark, table).where(F.col("topic_id") == F.lit(topic_id))
    return saved.agg(F.max("checkpoint_version")).first()[0]


def save_progress(batch: DataFrame, label: str, topic_id: str, saves: str, start: int | None = None) -> None:
    """Save the greatest version of a written batch as its topic's position, unless an earlier one is greater."""
    newest = batch.agg(F.max("version")).first()[0]
    if newest is not None:
        before = last_position(batch.sparkSession, saves, topic_id)
        reached = max(v for v in (newest, before, start) if v is not None)
        saved = batch.sparkSession.createDataFrame([(topic_id, reached)], "topic_id string, checkpoint_version bigint")
        save_positions(saved, saves, f"{safe_name(topic_id)}-{label}")


def finish_catch_up(query: StreamingQuery, spark: SparkSession, topic_id: str, reached: str, saves: str) -> None:
    """Let a topic use up its backlog in bounded runs, then save how far they came as the topic's position.

    ``reached`` is the table that ``save_progress`` fills run by run. The files of a backlog are not in order of
    version, so the greatest version of some of them is no position yet: starting there would skip older versions
    in the others. After a stop on the way, the old position still holds.
    """
    finish(query)
    position = last_position(spark, reached, topic_id)
    if position is not None:
        saved = spark.createDataFrame([(topic_id, position)], "topic_id string, checkpoint_version bigint")
        save_positions(saved, saves, f"{safe_name(topic_id)}-{query.runId}")


def start_of_checkpoint(spark: SparkSession, checkpoint: str, saves: str, topic_id: str, start: int | None) -> int | None:
    """The version behind which a stream checkpoint began, fixed when it is first used.

    A new checkpoint begins at the topic's saved position, or at ``start`` without one. A run that stopped between
    saving its position and committing its batch repeats that batch, so it must see the same start again.
    """
    kept = f"{checkpoint.rstrip('/')}/start"
    first = batch_labels(spark, kept, finished=True)
    if first:
        return read_labelled(spark, kept, START, first).first()["start"]
    saved = last_position(spark, saves, topic_id)
    start = start if saved is None else saved
    write_batch(spark.createDataFrame([(start,)], START).coalesce(1), kept, "first")
    return start


class _ResumeBatchWriter:
    """Writes a run's deliveries, then the topic's position, which late documents never set back."""

    def __init__(self, topic_id: str, sink: str, saves: str, start: int | None):
        self.topic_id, self.sink, self.saves, self.start = topic_id, sink, saves, start

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            label = stream_batch_label(batch, epoch)
            write_batch(batch, self.sink, label)
            save_progress(batch, label, self.topic_id, self.saves, self.start)
        finally:
            batch.unpersist()


def resume(
    spark: SparkSession,
    source: str,
    topic_id: str,
    q: str | None,
    start: int | None,
    sink: str,
    saves: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Deliver every matching document after the topic's position to ``sink``, saving the new position per run.

    A new ``checkpoint`` begins behind the greatest position in ``saves``, or behind ``start`` where the topic has no
    save. After that the checkpoint itself knows which files are still to be read.
    """
    start = start_of_checkpoint(spark, checkpoint, saves, topic_id, start)
    stream = topic_documents(read_feed(spark, source, schemas.DOCS, file_glob), q, start)
    writer = stream.writeStream.foreachBatch(_ResumeBatchWriter(topic_id, sink, saves, start)).option(
        "checkpointLocation", checkpoint
    )
    return trigger.apply(writer).start()
