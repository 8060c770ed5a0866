"""Subscribe to a feed of document files as a stream, filtered and projected by a topic.

The feed is a folder that new Parquet files land in; a file-name glob picks
the feed's files out of it.  Spark's checkpoint at ``checkpointLocation``
is the topic's saved position: a restarted query reads only files it has
not committed, so each topic id gets its own checkpoint folder and two
topics over one feed never share progress.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedkeeper.functions.query import topic_predicate
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import batch_label
from feedkeeper.workspace import safe_name


@dataclass(frozen=True)
class Trigger:
    """How often a topic runs: every ``interval_ms``, or once over what is available now."""

    interval_ms: int | None = None

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.interval_ms is None:
            return writer.trigger(availableNow=True)
        if self.interval_ms < 1:
            raise ValueError("a polling interval must be at least 1 ms")
        return writer.trigger(processingTime=f"{int(self.interval_ms)} milliseconds")


AVAILABLE_NOW = Trigger()


def read_feed(
    spark: SparkSession,
    source: str,
    schema: T.StructType = schemas.DOCS,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The feed at folder ``source`` as a stream with a declared schema.

    Intake per run is bounded by files or by bytes (whole files either way:
    a file source cannot stop inside a file).
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(source)


def select_topic(
    df: DataFrame,
    where: str | Column | None = None,
    fields: Sequence[str] | None = None,
    after: int | None = None,
    sql: str | None = None,
) -> DataFrame:
    """Keep documents matching ``where`` (a topic query or a Column) after version ``after``.

    ``sql`` adds a Spark SQL condition (``level = 'ERROR' AND file RLIKE ...``)
    for filters a topic query cannot state.  ``fields`` chooses the columns;
    ``version`` is always kept beside them, because it orders upserts and
    positions.  Works on batch and stream.
    """
    if where is not None:
        df = df.where(topic_predicate(where, df.columns) if isinstance(where, str) else where)
    if sql is not None:
        df = df.where(F.expr(sql))
    if after is not None:
        df = df.where(F.col("version") > F.lit(after))
    if fields is not None:
        keep = list(fields) + ([] if "version" in fields else ["version"])
        df = df.select(*keep)
    return df


def topic_documents(df: DataFrame, q: str | None, after: int | None = None) -> DataFrame:
    """The documents of a configured topic after version ``after``; a topic without a query has none."""
    return select_topic(df, F.lit(False) if q is None else q, after=after)


def stream_batch_label(batch: DataFrame, epoch: int) -> str:
    """A label for a micro-batch inside ``foreachBatch``, the same whenever the epoch is replayed.

    Epochs start again with every new checkpoint, so the stream's id, which the checkpoint holds, is part of it.
    """
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{stream}-{batch_label(epoch)}"


def subscribe(
    spark: SparkSession,
    source: str,
    where: str | Column | None = None,
    fields: Sequence[str] | None = None,
    after: int | None = None,
    schema: T.StructType = schemas.DOCS,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic over the feed: the matching documents as they arrive, from a starting version."""
    stream = read_feed(spark, source, schema, file_glob, max_files_per_trigger)
    return select_topic(stream, where, fields, after)


def checkpoint_location(root: str, topic_id: str) -> str:
    """The checkpoint folder of one topic id under ``root``."""
    return f"{root.rstrip('/')}/{safe_name(topic_id)}"


def deliver(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    name: str | None = None,
) -> StreamingQuery:
    """Write a topic's deliveries to a Parquet sink, exactly once across restarts."""
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def console_preview(stream: DataFrame, rows: int = 20, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Print each run's first ``rows`` documents with Spark's console sink (for inspection only)."""
    writer = stream.writeStream.format("console").option("numRows", rows).option("truncate", "true")
    return trigger.apply(writer).start()


def finish(query: StreamingQuery) -> StreamingQuery:
    """Let a query process everything available now, then stop it cleanly.

    Works for ``availableNow`` queries and for polling ones alike; an error
    inside the query is raised here.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query


def run_topic(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint_root: str,
    topic_id: str,
    q: str | None,
    fields: Sequence[str] | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """One run of a topic: deliver what arrived since its saved position, then stop.

    The topic's position lives in its own checkpoint folder under
    ``checkpoint_root``, so calling this again later resumes after it.
    """
    stream = subscribe(spark, source, where=F.lit(False) if q is None else q, fields=fields, file_glob=file_glob)
    return finish(deliver(stream, sink, checkpoint_location(checkpoint_root, topic_id)))


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """What a Parquet stream sink holds (committed files only); empty if nothing was written."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
