"""Jobs over the collection snapshot (``log_docs``) and the feed (``doc_feed``) as tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions.fields import parse_field_list
from feedkeeper.functions.payloads import to_payload
from feedkeeper.functions.query import topic_predicate
from feedkeeper.operators import history, log_files, profiles, topics
from feedkeeper.operators.documents import union_snapshot
from feedkeeper.operators.latest import latest_per_key
from feedkeeper.operators.silences import silences
from feedkeeper.plans.sql import duck_instant, duck_payload
from feedkeeper.sources import schemas
from feedkeeper.sources.collection import preview as show_preview
from feedkeeper.sources.collection import read_collection
from feedkeeper.sources.tables import read_table, table_path
from feedkeeper.streaming.topic import select_topic
from feedkeeper.workspace import new_run_dir

ALL_FIELDS = tuple(schemas.DOCS.fieldNames())


def collection_scan(spark: SparkSession, data_dir: str, fields: str = "file,message,timeStamp") -> DataFrame:
    """Every document of the collection with the chosen fields (``*`` for all), unchanged."""
    return read_collection(spark, table_path(data_dir, "log_docs"), fields=fields, schema=schemas.DOCS)


COLLECTION_SCAN_SQL = 'SELECT file, message, "timeStamp" FROM log_docs'


def collection_scan_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Start of the main job: scan file, message, timeStamp, print the schema and show ``n`` rows."""
    docs = collection_scan(spark, data_dir)
    return show_preview(docs, n)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` feed rows of smallest version (ties by id), printed with the schema."""
    return show_preview(read_table(spark, data_dir, "doc_feed"), n, order_by=("version", "id"))


PREVIEW_SQL = "SELECT * FROM doc_feed ORDER BY version, id LIMIT 20"


def field_list(spark: SparkSession, data_dir: str, fl: str = " id , file ") -> DataFrame:
    """The feed with only the fields a topic's comma-separated list asks for."""
    feed = read_table(spark, data_dir, "doc_feed")
    return feed.select(*parse_field_list(fl, ALL_FIELDS))


FIELD_LIST_SQL = "SELECT id, file FROM doc_feed"


def doc_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each collection document's non-null fields as one JSON object."""
    docs = read_table(spark, data_dir, "log_docs")
    return docs.select("id", to_payload(ALL_FIELDS).alias("payload"))


DOC_TO_JSON_SQL = f"SELECT id, {duck_payload(ALL_FIELDS)} AS payload FROM log_docs"


def snapshot_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows followed by feed rows, by column name, nothing removed."""
    return union_snapshot(read_table(spark, data_dir, "log_docs"), read_table(spark, data_dir, "doc_feed"))


SNAPSHOT_UNION_SQL = (
    'SELECT id, version, file, message, "timeStamp" FROM log_docs '
    'UNION ALL SELECT id, version, file, message, "timeStamp" FROM doc_feed'
)


def current_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection now: newest row per id over the snapshot and everything delivered after."""
    return profiles.current_view(read_table(spark, data_dir, "log_docs"), read_table(spark, data_dir, "doc_feed"))


CURRENT_COLLECTION_SQL = (
    'SELECT id, version, file, message, "timeStamp" FROM '
    "(SELECT *, true AS snap FROM log_docs UNION ALL SELECT *, false FROM doc_feed) "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, snap DESC, "
    'file DESC NULLS LAST, message DESC NULLS LAST, "timeStamp" DESC NULLS LAST) = 1'
)


def changed_since_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents new or changed since the snapshot, with the snapshot's and the current version."""
    return profiles.changed_since(read_table(spark, data_dir, "log_docs"), read_table(spark, data_dir, "doc_feed"))


CHANGED_SINCE_SNAPSHOT_SQL = """
WITH v AS (
  SELECT id, max(CASE WHEN snap THEN version END) AS snapshot_version, max(version) AS current_version
  FROM (SELECT id, version, true AS snap FROM log_docs UNION ALL SELECT id, version, false FROM doc_feed)
  GROUP BY id)
SELECT id, snapshot_version, current_version,
       CASE WHEN snapshot_version IS NULL THEN 'new' ELSE 'updated' END AS change
FROM v WHERE snapshot_version IS NULL OR snapshot_version <> current_version
"""


def snapshot_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, version) pairs delivered by both the scan and the topic, with the feed's copy count."""
    return profiles.overlap(read_table(spark, data_dir, "log_docs"), read_table(spark, data_dir, "doc_feed"))


SNAPSHOT_FEED_OVERLAP_SQL = """
SELECT l.id, l.version, f.feed_rows
FROM log_docs l JOIN (SELECT id, version, count(*) AS feed_rows FROM doc_feed GROUP BY id, version) f
  ON l.id = f.id AND l.version = f.version
"""


def topic_filter(spark: SparkSession, data_dir: str, files=("*/error.log", "*/signup.log"), absent: str = "7") -> DataFrame:
    """Feed documents from error or signup logs whose message lacks ``absent``."""
    feed = read_table(spark, data_dir, "doc_feed")
    any_file = None
    for pattern in files:
        p = topic_predicate(f"file:{pattern}", feed.columns)
        any_file = p if any_file is None else any_file | p
    return select_topic(feed, any_file & ~F.col("message").contains(absent))


TOPIC_FILTER_SQL = (
    "SELECT * FROM doc_feed WHERE (file LIKE '%/error.log' OR file LIKE '%/signup.log') "
    "AND NOT contains(message, '7')"
)


def topic_page(spark: SparkSession, data_dir: str, after: int | None = None, rows: int = 500) -> DataFrame:
    """The next page of distinct feed documents after cursor ``after``, in version order."""
    return topics.page(read_table(spark, data_dir, "doc_feed"), after, rows)


TOPIC_PAGE_SQL = "SELECT DISTINCT * FROM doc_feed ORDER BY version, id LIMIT 500"


def topic_page_all(spark: SparkSession, data_dir: str, q: str = "file:gateway/*", size: int = 500) -> DataFrame:
    """Every matching distinct document with its page number, pages of ``size``."""
    return topics.pages(read_table(spark, data_dir, "doc_feed"), q, size)


TOPIC_PAGE_ALL_SQL = """
SELECT id, version, CAST((row_number() OVER (ORDER BY version, id) - 1) // 500 + 1 AS INTEGER) AS page
FROM (SELECT DISTINCT id, version FROM doc_feed WHERE file LIKE 'gateway/%')
"""


def latest_per_key_job(spark: SparkSession, data_dir: str, key: str = "timeStamp") -> DataFrame:
    """The newest feed row per timeStamp text (ties to the greater id), as the tracker's upsert implies."""
    feed = read_table(spark, data_dir, "doc_feed")
    return latest_per_key(feed.where(F.col(key).isNotNull()), key, ["version", "id"])


LATEST_PER_KEY_SQL = """
SELECT * FROM doc_feed WHERE "timeStamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "timeStamp" ORDER BY version DESC, id DESC) = 1
"""


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known version of each document, what changed in it and which version replaced it."""
    return history.document_history(union_snapshot(read_table(spark, data_dir, "log_docs"), read_table(spark, data_dir, "doc_feed")))


DOCUMENT_HISTORY_SQL = """
WITH v AS (SELECT id, version, file, message, "timeStamp" FROM (SELECT * FROM log_docs UNION ALL SELECT * FROM doc_feed)
           QUALIFY row_number() OVER (PARTITION BY id, version
             ORDER BY file DESC NULLS LAST, message DESC NULLS LAST, "timeStamp" DESC NULLS LAST) = 1),
n AS (SELECT *, lead(version) OVER w AS next_version, lag(version) OVER w AS earlier,
        lag(file) OVER w AS f, lag(message) OVER w AS m, lag("timeStamp") OVER w AS t
      FROM v WINDOW w AS (PARTITION BY id ORDER BY version))
SELECT id, version, file, message, "timeStamp", next_version,
  CASE WHEN earlier IS NOT NULL THEN list_filter([
    CASE WHEN file IS DISTINCT FROM f THEN 'file' END, CASE WHEN message IS DISTINCT FROM m THEN 'message' END,
    CASE WHEN "timeStamp" IS DISTINCT FROM t THEN 'timeStamp' END], lambda x: x IS NOT NULL) END AS changed
FROM n
"""


def silent_sources(spark: SparkSession, data_dir: str, min_gap: datetime.timedelta = datetime.timedelta(hours=24)) -> DataFrame:
    """The stretches in which a log file sent nothing for longer than ``min_gap``, to notice senders that stopped."""
    return silences(union_snapshot(read_table(spark, data_dir, "log_docs"), read_table(spark, data_dir, "doc_feed")), min_gap)


SILENT_SOURCES_SQL = f"""
WITH newest AS (SELECT * FROM (SELECT * FROM log_docs UNION ALL SELECT * FROM doc_feed)
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, file DESC NULLS LAST, "timeStamp" DESC NULLS LAST) = 1),
events AS (SELECT DISTINCT file, {duck_instant('"timeStamp"')} AS happened FROM newest WHERE file IS NOT NULL),
following AS (SELECT file, happened AS silent_from, lead(happened) OVER (PARTITION BY file ORDER BY happened) AS silent_until
              FROM events WHERE happened IS NOT NULL)
SELECT * FROM following WHERE coalesce(silent_until, (SELECT max(happened) FROM events)) > silent_from + INTERVAL 24 HOUR
"""


def archive_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put each source log file together again, day by day, to archive it or hand it to tools that read files."""
    docs = union_snapshot(read_table(spark, data_dir, "log_docs"), read_table(spark, data_dir, "doc_feed"))
    written = log_files.archive_log_files(docs, new_run_dir(spark, "archive_log_files"))
    return written.select("file", "day", "lines", "bytes", "sha256")


ARCHIVE_LOG_FILES_SQL = f"""
WITH newest AS (SELECT * FROM (SELECT * FROM log_docs UNION ALL SELECT * FROM doc_feed)
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC,
                  file DESC NULLS LAST, message DESC NULLS LAST, "timeStamp" DESC NULLS LAST) = 1),
lines AS (SELECT *, {duck_instant('"timeStamp"')} AS happened FROM newest WHERE file IS NOT NULL AND message IS NOT NULL),
texts AS (SELECT file, CAST(happened AS DATE) AS day, count(*) AS lines,
            string_agg(message || chr(10), '' ORDER BY happened, version, id) AS content
          FROM lines GROUP BY file, day)
SELECT file, day, lines, strlen(content) AS bytes, sha256(content) AS sha256 FROM texts
"""
