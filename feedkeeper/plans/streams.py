"""Streaming jobs over the feed as it lands: topics, restarts, polling and the ingest jobs.

Each job reads its table's files out of the data folder as a stream with a
declared schema, keeps its checkpoints and sinks in a fresh run folder under
the session's shared state root, runs until the available input is used up,
and returns what its sink holds.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper.functions.fields import parse_field_list, require_key
from feedkeeper.operators import topics, tracker
from feedkeeper.plans.raw import CLASSIFIED_SQL
from feedkeeper.plans.sql import DOC_PAYLOAD, duck_instant, duck_match
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import read_batches
from feedkeeper.sources.tables import read_table, stream_path
from feedkeeper.streaming import followups, ingest, live_counts, positions, volumes
from feedkeeper.streaming.topic import (
    AVAILABLE_NOW,
    Trigger,
    checkpoint_location,
    deliver,
    finish,
    read_sink,
    run_topic,
    subscribe,
)
from feedkeeper.workspace import new_run_dir, safe_name

FEED = "doc_feed"
ERRORS = "file:*/error.log"
#: Feed files that one run of an ingest job takes in, in bytes; a larger backlog takes several runs.
INTAKE_BYTES = 4 << 30


def _feed_stream(spark, data_dir, **kw) -> DataFrame:
    return subscribe(spark, stream_path(data_dir, FEED), **kw)


def _schema_of(fields) -> T.StructType:
    by_name = {f.name: f for f in schemas.DOCS.fields}
    return T.StructType([by_name[f] for f in fields])


def topic_subscribe(spark: SparkSession, data_dir: str, q: str = ERRORS, start: int | None = None) -> DataFrame:
    """Deliver the matching feed documents after version ``start``: id, file, timeStamp, version."""
    run = new_run_dir(spark, "topic_subscribe")
    fields = ("id", "file", "timeStamp")
    stream = _feed_stream(spark, data_dir, where=q, fields=fields, after=start)
    finish(deliver(stream, f"{run}/sink", f"{run}/checkpoint"))
    return read_sink(spark, f"{run}/sink", _schema_of(("id", "file", "timeStamp", "version")))


TOPIC_SUBSCRIBE_SQL = """SELECT id, file, "timeStamp", version FROM doc_feed WHERE file LIKE '%/error.log'"""


def topic_checkpoint(spark: SparkSession, data_dir: str, topic_id: str = "errors", q: str = ERRORS, restarts: int = 1) -> DataFrame:
    """Follow a topic with its own saved position; restarting (here ``restarts`` times) delivers nothing twice."""
    run = new_run_dir(spark, "topic_checkpoint")
    for _ in range(1 + restarts):
        run_topic(spark, stream_path(data_dir, FEED), f"{run}/sink", f"{run}/checkpoints", topic_id, q, ("id",))
    return read_sink(spark, f"{run}/sink", _schema_of(("id", "version")))


TOPIC_CHECKPOINT_SQL = "SELECT id, version FROM doc_feed WHERE file LIKE '%/error.log'"


def topic_poll(spark: SparkSession, data_dir: str, interval_ms: int = 10_000, max_files_per_trigger: int = 1) -> DataFrame:
    """Rerun the topic every ``interval_ms`` taking at most ``max_files_per_trigger`` files a run, until stopped.

    What waits at the start is worked off first, in runs of the same size that follow each other at once.
    """
    run = new_run_dir(spark, "topic_poll")
    stream = _feed_stream(spark, data_dir, fields=("id",), max_files_per_trigger=max_files_per_trigger)
    for trigger in (AVAILABLE_NOW, Trigger(interval_ms)):
        finish(deliver(stream, f"{run}/sink", f"{run}/checkpoint", trigger))
    return read_sink(spark, f"{run}/sink", _schema_of(("id", "version")))


TOPIC_POLL_SQL = "SELECT id, version FROM doc_feed"


def topic_restart(spark: SparkSession, data_dir: str, topic_id: str = "errors") -> DataFrame:
    """Resume a topic from its latest saved position, deliver everything after it, save the new position."""
    topic = topics.find_topic(read_table(spark, data_dir, "topics"), topic_id)
    start = topics.load_positions(read_table(spark, data_dir, "topic_checkpoints"), [topic_id])[topic_id]
    run = new_run_dir(spark, "topic_restart")
    query = positions.resume(
        spark, stream_path(data_dir, FEED), topic_id, topic.q, start, f"{run}/sink", f"{run}/saves",
        checkpoint_location(f"{run}/checkpoints", topic_id),
    )
    finish(query)
    return read_batches(spark, f"{run}/sink", schemas.DOCS)


TOPIC_RESTART_SQL = f"""
WITH p AS (SELECT checkpoint_version AS position FROM topic_checkpoints WHERE topic_id = 'errors'
           QUALIFY row_number() OVER (ORDER BY saved_at DESC, checkpoint_version DESC) = 1)
SELECT d.id, d.version, d.file, d.message, d."timeStamp"
FROM doc_feed d, topics t WHERE t.topic_id = 'errors' AND {duck_match('t.q', 'd')}
  AND (NOT EXISTS (SELECT 1 FROM p) OR d.version > (SELECT position FROM p))
"""


def topic_console(spark: SparkSession, data_dir: str, interval_ms: int = 1000, show_rows: int = 20) -> DataFrame:
    """The match-all topic with every field: ``show_rows`` of each run's documents printed, all of them returned."""
    run = new_run_dir(spark, "topic_console")
    query = ingest.console(
        spark, stream_path(data_dir, FEED), f"{run}/sink", f"{run}/checkpoint", trigger=Trigger(interval_ms), show_rows=show_rows,
        max_bytes_per_trigger=INTAKE_BYTES,
    )
    finish(query)
    schema = T.StructType([schemas.DOCS["id"], schemas.DOCS["version"], T.StructField("payload", T.StringType())])
    return read_batches(spark, f"{run}/sink", schema)


TOPIC_CONSOLE_SQL = f"SELECT id, version, {DOC_PAYLOAD} AS payload FROM doc_feed"


def _ingest_one(spark, data_dir, topic: topics.Topic, root: str, available_now: bool, after: int | None = None) -> tuple:
    fields = topic.fields(schemas.DOC_FIELDS)
    sink = ingest.sink_under(root)
    trigger = Trigger() if available_now else Trigger(topic.interval_ms)
    query = ingest.ingest_topic(
        spark, stream_path(data_dir, FEED), sink, topic.q, fields, trigger=trigger, max_bytes_per_trigger=INTAKE_BYTES, after=after
    )
    return sink, query


def ingest_topic(spark: SparkSession, data_dir: str, topic_id: str = "errors", available_now: bool = False, after: int | None = None) -> DataFrame:
    """The main job: follow one topic into a tracker of the newest document per timeStamp key.

    ``after`` starts behind a version; each run takes in whole files of about ``INTAKE_BYTES`` together.

    The topic's field list is checked first (it must carry the key), then the
    stream polls at the topic's interval until the available feed is used up.
    """
    topic = topics.find_topic(read_table(spark, data_dir, "topics"), topic_id)
    require_key(topic.fields(schemas.DOC_FIELDS), schemas.DEFAULT_KEY, topic.fl)
    root = f"{new_run_dir(spark, 'ingest_topic')}/{safe_name(topic_id)}"
    sink, query = _ingest_one(spark, data_dir, topic, root, available_now, after)
    finish(query)
    return sink.read_tracker(spark)


INGEST_TOPIC_SQL = f"""SELECT * FROM (
  SELECT "timeStamp" AS ID, 'metadata' AS kind, {DOC_PAYLOAD} AS payload, version
  FROM doc_feed WHERE file LIKE '%/error.log' AND "timeStamp" IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY version DESC, payload DESC) = 1"""


def ingest_catch_up(
    spark: SparkSession, data_dir: str, topic_id: str = "errors", start: int | None = None, max_files_per_trigger: int = 1
) -> DataFrame:
    """Bring an existing tracker up to date after an outage, in bounded runs from the topic's saved position.

    The tracker starts as ``tracker_log``. ``start`` replaces the saved position; a topic with neither starts at the
    beginning. The new position is saved once the rows of all runs are written.
    """
    topic = topics.find_topic(read_table(spark, data_dir, "topics"), topic_id)
    fields = topic.fields(schemas.DOC_FIELDS)
    require_key(fields, schemas.DEFAULT_KEY, topic.fl)
    if start is None:
        start = topics.load_positions(read_table(spark, data_dir, "topic_checkpoints"), [topic_id])[topic_id]
    run = new_run_dir(spark, "ingest_catch_up")
    sink = ingest.sink_under(run)
    tracker.append(read_table(spark, data_dir, "tracker_log"), sink.tracker, "before-outage")
    note = partial(positions.save_progress, topic_id=topic_id, saves=f"{run}/reached", start=start)
    query = ingest.ingest_topic(
        spark, stream_path(data_dir, FEED), sink, topic.q, fields, max_files_per_trigger=max_files_per_trigger, after=start, written=note
    )
    positions.finish_catch_up(query, spark, topic_id, f"{run}/reached", f"{run}/saves")
    return sink.read_tracker(spark)


INGEST_CATCH_UP_SQL = f"""
WITH p AS (SELECT checkpoint_version AS position FROM topic_checkpoints WHERE topic_id = 'errors'
           QUALIFY row_number() OVER (ORDER BY saved_at DESC, checkpoint_version DESC) = 1)
SELECT * FROM (
  SELECT ID, kind, payload, version FROM tracker_log UNION ALL
  SELECT "timeStamp", 'metadata', {DOC_PAYLOAD}, version FROM doc_feed
  WHERE file LIKE '%/error.log' AND "timeStamp" IS NOT NULL AND version > coalesce((SELECT position FROM p), -1))
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY version DESC, payload DESC) = 1
"""


def refused_topics(configured: list[topics.Topic]) -> list[tuple[str, str]]:
    """Topics whose field list is invalid or lacks the key, with the reason."""
    refused = []
    for t in configured:
        try:
            require_key(parse_field_list(t.fl, schemas.DOC_FIELDS), schemas.DEFAULT_KEY, t.fl)
        except ValueError as err:
            refused.append((t.topic_id, str(err)))
    return refused


def ingest_all_topics(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Run the ingest job for every configured topic at once, each with its own tracker and position.

    Topics whose field list lacks the key are reported and not started.
    """
    configured = topics.load_topics(read_table(spark, data_dir, "topics"))
    refused = dict(refused_topics(configured))
    for topic_id, reason in refused.items():
        print(f"refused topic {topic_id!r}: {reason}")
    run = new_run_dir(spark, "ingest_all_topics")
    started = []
    try:
        for t in configured:
            if t.topic_id not in refused:
                sink, query = _ingest_one(spark, data_dir, t, f"{run}/{safe_name(t.topic_id)}", available_now)
                started.append((t.topic_id, sink, query))
        for _, _, query in started:
            finish(query)
    finally:
        for _, _, query in started:  # none goes on alone if another fails
            query.stop()
    empty = spark.createDataFrame([], T.StructType([T.StructField("topic_id", T.StringType())] + schemas.TRACKER.fields))
    result = empty
    for topic_id, sink, _ in started:
        result = result.unionByName(sink.read_tracker(spark).select(F.lit(topic_id).alias("topic_id"), "*"))
    return result


def ingest_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job on schemaless documents: classify, set aside with a reason, upsert the rest."""
    run = new_run_dir(spark, "ingest_raw_topic")
    sink = ingest.sink_under(run)
    finish(ingest.ingest_raw(spark, stream_path(data_dir, "raw_docs"), sink, max_bytes_per_trigger=INTAKE_BYTES))
    return sink.read_tracker(spark)


INGEST_RAW_TOPIC_SQL = f"""SELECT doc_key AS ID, kind, payload, version FROM (
  SELECT json_extract_string(payload, '$.timeStamp') AS doc_key, 'metadata' AS kind, payload, version
  FROM ({CLASSIFIED_SQL}) WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY version DESC, payload DESC) = 1"""


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rejected raw documents per reason, counted over what the stream set aside."""
    run = new_run_dir(spark, "reject_summary")
    sink = ingest.sink_under(run)
    finish(ingest.ingest_raw(spark, stream_path(data_dir, "raw_docs"), sink, max_bytes_per_trigger=INTAKE_BYTES))
    return sink.read_rejects(spark).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


REJECT_SUMMARY_SQL = f"""SELECT reason, count(*) AS n FROM (SELECT DISTINCT id, version, payload, reason FROM ({CLASSIFIED_SQL}))
WHERE reason IS NOT NULL GROUP BY reason"""


def collection_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a mirror of the collection: seed it from the snapshot, then apply the feed as a stream by id."""
    run = new_run_dir(spark, "collection_mirror")
    mirror = f"{run}/mirror"
    ingest.seed_mirror(read_table(spark, data_dir, "log_docs"), mirror)
    finish(ingest.mirror_feed(spark, stream_path(data_dir, FEED), mirror, f"{run}/checkpoint", max_bytes_per_trigger=INTAKE_BYTES))
    return ingest.read_mirror(spark, mirror)


COLLECTION_MIRROR_SQL = (
    'SELECT id, version, file, message, "timeStamp" FROM '
    "(SELECT *, true AS snap FROM log_docs UNION ALL SELECT *, false FROM doc_feed) "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, snap DESC, "
    'file DESC NULLS LAST, message DESC NULLS LAST, "timeStamp" DESC NULLS LAST) = 1'
)


def log_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per file and hour: counted once over the snapshot, then kept current as the feed streams in."""
    tables = volumes.tables_under(new_run_dir(spark, "log_volume_hourly"))
    volumes.count_documents(read_table(spark, data_dir, "log_docs"), tables, "snapshot")
    finish(volumes.follow_feed(spark, stream_path(data_dir, FEED), tables, max_bytes_per_trigger=INTAKE_BYTES))
    return volumes.read_counts(spark, tables)


LOG_VOLUME_HOURLY_SQL = f"""
SELECT file, date_trunc('hour', {duck_instant('"timeStamp"')}) AS hour, count(*) AS documents
FROM (SELECT * FROM (SELECT *, true AS snap FROM log_docs UNION ALL SELECT *, false FROM doc_feed)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, snap DESC, file DESC NULLS LAST) = 1)
GROUP BY ALL
"""


def live_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per file and hour, kept current from the stream's own state: no run reads what earlier ones counted."""
    tables = volumes.tables_under(new_run_dir(spark, "live_document_counts"))
    sources = [stream_path(data_dir, "log_docs"), stream_path(data_dir, FEED)]
    finish(live_counts.follow_documents(spark, sources, tables, max_bytes_per_trigger=INTAKE_BYTES))
    return volumes.read_counts(spark, tables)


LIVE_DOCUMENT_COUNTS_SQL = LOG_VOLUME_HOURLY_SQL


def reject_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents once rejected for a missing key, with the newer version that settled them, if any."""
    run = new_run_dir(spark, "reject_retry")
    finish(followups.follow_rejects(spark, stream_path(data_dir, FEED), ingest.sink_under(run), f"{run}/versions", max_bytes_per_trigger=INTAKE_BYTES))
    return followups.read_followups(spark, f"{run}/versions")


REJECT_RETRY_SQL = """
WITH rejected AS (SELECT id, count(DISTINCT version) AS rejections, max(version) AS last_rejected
                  FROM doc_feed WHERE "timeStamp" IS NULL GROUP BY id)
SELECT id, rejections, last_rejected, (SELECT min(version) FROM doc_feed d WHERE d.id = r.id AND d.version > r.last_rejected) AS settled_by
FROM rejected r
"""
