"""The ingest jobs: follow a topic and keep a tracker of the newest document per key.

Each micro-batch is written by ``foreachBatch`` as one batch folder of the
tracker and one of the rejects table, labelled by the stream and the epoch.  A replayed
epoch rewrites its own folders, so recovery neither loses nor doubles rows,
and the stream's commit (its saved position) happens only after both writes.
The batch is persisted because it feeds two outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.functions.fields import require_key
from feedkeeper.functions.payloads import to_payload
from feedkeeper.operators import documents, tracker
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import create_table, read_batches, write_batch
from feedkeeper.sources.jdbc import DEFAULT_COLUMN_TYPES, upsert_jdbc
from feedkeeper.operators.latest import latest_per_key
from feedkeeper.streaming.topic import AVAILABLE_NOW, Trigger, read_feed, stream_batch_label, topic_documents


@dataclass(frozen=True)
class TrackerSink:
    """Where an ingest job keeps its state: tracker, rejects table and stream checkpoint."""

    tracker: str
    rejects: str
    checkpoint: str

    def create(self, spark: SparkSession) -> None:
        create_table(spark, self.tracker, schemas.TRACKER)
        create_table(spark, self.rejects, schemas.REJECTS)

    def read_tracker(self, spark: SparkSession) -> DataFrame:
        return tracker.read(spark, self.tracker)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        """Rejected rows, each distinct row once (a document may be delivered more than once)."""
        return read_batches(spark, self.rejects, schemas.REJECTS).distinct()


def sink_under(root: str) -> TrackerSink:
    root = root.rstrip("/")
    return TrackerSink(f"{root}/tracker", f"{root}/rejects", f"{root}/checkpoint")


class _DocBatchWriter:
    """foreachBatch body for typed documents: missing keys to rejects, the rest upserted."""

    def __init__(self, sink: TrackerSink, fields: Sequence[str], key: str, written: Callable[[DataFrame, str], None] | None = None):
        self.sink, self.fields, self.key, self.written = sink, list(fields), key, written

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            label = stream_batch_label(batch, epoch)
            write_batch(tracker.missing_key_rows(batch, self.fields, self.key), self.sink.rejects, label)
            tracker.append(tracker.tracker_rows(batch, self.fields, self.key), self.sink.tracker, label)
            if self.written:
                self.written(batch, label)
        finally:
            batch.unpersist()


class _RawBatchWriter:
    """foreachBatch body for schemaless JSON documents: classify, set aside, upsert."""

    def __init__(self, sink: TrackerSink, key: str):
        self.sink, self.key = sink, key

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        classified = documents.classify(batch, self.key).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            label = stream_batch_label(batch, epoch)
            write_batch(documents.rejects(classified).distinct(), self.sink.rejects, label)
            tracker.append(documents.accepted_tracker_rows(classified), self.sink.tracker, label)
        finally:
            classified.unpersist()


def ingest_topic(
    spark: SparkSession,
    source: str,
    sink: TrackerSink,
    q: str | None,
    fields: Sequence[str],
    key: str = schemas.DEFAULT_KEY,
    trigger: Trigger = AVAILABLE_NOW,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    after: int | None = None,
    name: str | None = None,
    written: Callable[[DataFrame, str], None] | None = None,
) -> StreamingQuery:
    """Start following topic ``q`` over the feed at ``source`` into the tracker ``sink``.

    A field list without the key is refused before the stream starts.
    ``after`` starts the topic behind a version. ``written`` is called with each
    batch and its label once both tables hold it. Returns the running query;
    ``finish`` waits for it.
    """
    require_key(fields, key)
    sink.create(spark)
    stream = topic_documents(read_feed(spark, source, schemas.DOCS, file_glob, max_files_per_trigger, max_bytes_per_trigger), q, after)
    writer = stream.writeStream.foreachBatch(_DocBatchWriter(sink, fields, key, written)).option(
        "checkpointLocation", sink.checkpoint
    )
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def ingest_raw(
    spark: SparkSession,
    source: str,
    sink: TrackerSink,
    key: str = schemas.DEFAULT_KEY,
    trigger: Trigger = AVAILABLE_NOW,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting schemaless JSON documents ``(id, version, payload)`` into ``sink``."""
    sink.create(spark)
    stream = read_feed(spark, source, schemas.RAW_DOCS, file_glob, max_files_per_trigger, max_bytes_per_trigger)
    writer = stream.writeStream.foreachBatch(_RawBatchWriter(sink, key)).option("checkpointLocation", sink.checkpoint)
    return trigger.apply(writer).start()


# The mirror keeps, beside the five document columns, the batch that applied each row:
# the snapshot is batch -1, stream epochs count up from 0.
MIRROR = T.StructType(schemas.DOCS.fields + [T.StructField("applied_batch", T.LongType())])
SNAPSHOT_BATCH = -1


class _MirrorBatchWriter:
    def __init__(self, mirror: str):
        self.mirror = mirror

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        write_batch(_applied(newest_per_id(batch), epoch), self.mirror, stream_batch_label(batch, epoch))


def _applied(df: DataFrame, batch: int) -> DataFrame:
    return df.withColumn("applied_batch", F.lit(batch).cast("bigint"))


def newest_per_id(df: DataFrame) -> DataFrame:
    """Per document id, its row of greatest version; ties (copies) go to the greatest field values."""
    return latest_per_key(df.select(*schemas.DOCS.fieldNames()), "id", ["version", "file", "message", "timeStamp"])


def seed_mirror(snapshot: DataFrame, mirror: str) -> None:
    """Write the initial mirror from the collection snapshot."""
    write_batch(_applied(newest_per_id(snapshot), SNAPSHOT_BATCH), mirror, "snapshot")


def mirror_feed(
    spark: SparkSession,
    source: str,
    mirror: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start applying the feed to the mirror, upserting by document id."""
    stream = read_feed(spark, source, schemas.DOCS, file_glob, max_files_per_trigger, max_bytes_per_trigger)
    writer = stream.writeStream.foreachBatch(_MirrorBatchWriter(mirror)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_mirror(spark: SparkSession, mirror: str) -> DataFrame:
    """The mirror as it stands: per id the row of greatest version.

    A row at the version already mirrored changes nothing, so among equal
    versions the one applied first (the snapshot's, then the earliest epoch)
    stays; rows of one epoch that tie go to the greatest field values.
    """
    rows = read_batches(spark, mirror, MIRROR).withColumn("__first", -F.col("applied_batch"))
    order = ["version", "__first", "file", "message", "timeStamp"]
    return latest_per_key(rows, "id", order).select(*schemas.DOCS.fieldNames())


class _ConsoleBatchWriter:
    """Prints what each run delivered, as JSON and as the table it parses back to."""

    def __init__(self, sink: str, fields: Sequence[str], show_rows: int):
        self.sink, self.fields, self.show_rows = sink, list(fields), show_rows

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        delivered = batch.select("id", "version", to_payload(self.fields).alias("payload")).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            print(f"-- run {epoch}: delivered documents")
            delivered.select("payload").show(self.show_rows, truncate=120)
            print(f"-- run {epoch}: as a table")
            delivered.select(F.from_json("payload", schemas.DOCS).alias("doc")).select("doc.*").show(self.show_rows, truncate=60)
            write_batch(delivered, self.sink, stream_batch_label(batch, epoch))
        finally:
            delivered.unpersist()


def console(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    fields: Sequence[str] = schemas.DOC_FIELDS,
    trigger: Trigger = Trigger(1000),
    file_glob: str | None = None,
    show_rows: int = 20,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow a match-all topic, print every run's first ``show_rows`` documents, and keep all of them at ``sink``."""
    stream = read_feed(spark, source, schemas.DOCS, file_glob, max_files_per_trigger, max_bytes_per_trigger)
    writer = stream.writeStream.foreachBatch(_ConsoleBatchWriter(sink, fields, show_rows)).option(
        "checkpointLocation", checkpoint
    )
    return trigger.apply(writer).start()


class _StoreBatchWriter:
    """foreachBatch body with the tracker in another store; rejects stay on files."""

    def __init__(self, rejects: str, fields: Sequence[str], key: str, upsert: Callable[[DataFrame], None]):
        self.rejects, self.fields, self.key, self.upsert = rejects, list(fields), key, upsert

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(tracker.missing_key_rows(batch, self.fields, self.key), self.rejects, stream_batch_label(batch, epoch))
            self.upsert(tracker.tracker_rows(batch, self.fields, self.key))
        finally:
            batch.unpersist()


def ingest_topic_into(
    spark: SparkSession,
    source: str,
    rejects: str,
    checkpoint: str,
    q: str | None,
    fields: Sequence[str],
    upsert: Callable[[DataFrame], None],
    key: str = schemas.DEFAULT_KEY,
    trigger: Trigger = AVAILABLE_NOW,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    after: int | None = None,
) -> StreamingQuery:
    """Follow topic ``q`` into any store: ``upsert`` gets the tracker rows of each batch, again if the batch is repeated.

    ``after`` starts the topic behind a version; the two limits bound what one run takes in.
    """
    require_key(fields, key)
    create_table(spark, rejects, schemas.REJECTS)
    stream = topic_documents(read_feed(spark, source, schemas.DOCS, file_glob, max_files_per_trigger, max_bytes_per_trigger), q, after)
    writer = stream.writeStream.foreachBatch(_StoreBatchWriter(rejects, fields, key, upsert)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def ingest_topic_jdbc(
    spark: SparkSession,
    source: str,
    rejects: str,
    checkpoint: str,
    q: str | None,
    fields: Sequence[str],
    url: str,
    table: str,
    driver: str,
    properties: dict | None = None,
    column_types: str = DEFAULT_COLUMN_TYPES,
    merge_sql: str | None = None,
    **options,
) -> StreamingQuery:
    """Follow topic ``q`` into a tracker table in a SQL database.

    See ``sources.jdbc`` for ``column_types`` and ``merge_sql``, and ``ingest_topic_into`` for the other options.
    """
    def upsert(rows: DataFrame) -> None:
        upsert_jdbc(rows, url, table, driver, properties, column_types, merge_sql)

    return ingest_topic_into(spark, source, rejects, checkpoint, q, fields, upsert, **options)
