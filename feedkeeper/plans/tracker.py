"""Jobs that shape, write, merge and query the keyed tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.operators import documents, history, profiles, tracker
from feedkeeper.plans.sql import DOC_PAYLOAD, duck_instant
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import write_batch
from feedkeeper.sources.tables import read_table
from feedkeeper.workspace import new_run_dir

FIELDS = schemas.DOC_FIELDS

_SHAPED = f"""SELECT "timeStamp" AS ID, 'metadata' AS kind, {DOC_PAYLOAD} AS payload, version
  FROM doc_feed WHERE "timeStamp" IS NOT NULL"""
_CURRENT_LOG = "SELECT * FROM tracker_log QUALIFY row_number() OVER (PARTITION BY ID ORDER BY version DESC, payload DESC) = 1"


def _feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracker.tracker_rows(read_table(spark, data_dir, "doc_feed"), FIELDS)


def tracker_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed feed document as a tracker row: key, ``metadata``, JSON, version."""
    return _feed_rows(spark, data_dir)


TRACKER_ROWS_SQL = _SHAPED


def tracker_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a new file-backed tracker and read it back: newest document per key."""
    path = f"{new_run_dir(spark, 'tracker_upsert')}/tracker"
    tracker.create(spark, path)
    tracker.append(_feed_rows(spark, data_dir), path)
    return tracker.read(spark, path)


TRACKER_UPSERT_SQL = f"SELECT * FROM ({_SHAPED}) QUALIFY row_number() OVER (PARTITION BY ID ORDER BY version DESC, payload DESC) = 1"


def tracker_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the append-only tracker log to one current row per key, written to a new location."""
    target = f"{new_run_dir(spark, 'tracker_compact')}/tracker"
    write_batch(tracker.resolve(read_table(spark, data_dir, "tracker_log")), target, "compacted")
    return tracker.read_rows(spark, target)


TRACKER_COMPACT_SQL = _CURRENT_LOG


def tracker_merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the existing tracker; older versions never replace newer ones."""
    run = new_run_dir(spark, "tracker_merge_feed")
    feed = read_table(spark, data_dir, "doc_feed")
    write_batch(tracker.missing_key_rows(feed, FIELDS), f"{run}/rejects", "merge")
    merged = tracker.merge(read_table(spark, data_dir, "tracker_log"), tracker.tracker_rows(feed, FIELDS))
    write_batch(merged, f"{run}/tracker", "merged")
    return tracker.read_rows(spark, f"{run}/tracker")


TRACKER_MERGE_FEED_SQL = f"""SELECT * FROM (SELECT ID, kind, payload, version FROM tracker_log UNION ALL {_SHAPED})
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY version DESC, payload DESC) = 1"""


def tracker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the feed would add or overwrite, with the version before and after the merge."""
    feed_keys = read_table(spark, data_dir, "doc_feed").where(F.col("timeStamp").isNotNull()).select(
        F.col("timeStamp").alias("ID"), "version"
    )
    return tracker.changes(read_table(spark, data_dir, "tracker_log"), feed_keys)


TRACKER_CHANGES_SQL = """
WITH v AS (
  SELECT ID, max(CASE WHEN old THEN version END) AS old_version, max(version) AS new_version
  FROM (SELECT ID, version, true AS old FROM tracker_log
        UNION ALL SELECT "timeStamp", version, false FROM doc_feed WHERE "timeStamp" IS NOT NULL)
  GROUP BY ID)
SELECT * FROM v WHERE old_version IS NULL OR old_version <> new_version
"""


def stale_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed documents an upsert would ignore: their key already holds an equal or newer version."""
    return tracker.stale(read_table(spark, data_dir, "tracker_log"), read_table(spark, data_dir, "doc_feed"))


STALE_UPSERTS_SQL = """
SELECT f.id, f.version, f."timeStamp", t.tracker_version
FROM (SELECT DISTINCT id, version, "timeStamp" FROM doc_feed WHERE "timeStamp" IS NOT NULL) f
JOIN (SELECT ID, max(version) AS tracker_version FROM tracker_log GROUP BY ID) t ON f."timeStamp" = t.ID
WHERE t.tracker_version >= f.version
"""


def tracker_lookup(spark: SparkSession, data_dir: str, key: str = "2024-03-13T01:00:00Z") -> DataFrame:
    """The current tracker entry for one key, compared exactly."""
    return tracker.lookup(read_table(spark, data_dir, "tracker_log"), key)


TRACKER_LOOKUP_SQL = f"SELECT ID, payload, version FROM ({_CURRENT_LOG}) WHERE ID = '2024-03-13T01:00:00Z'"


def tracker_range_replay(
    spark: SparkSession, data_dir: str, start="2024-03-10T00:00:00", end="2024-03-12T00:00:00"
) -> DataFrame:
    """Current entries whose key denotes an instant strictly inside (start, end)."""
    return tracker.range_replay(read_table(spark, data_dir, "tracker_log"), start, end)


TRACKER_RANGE_REPLAY_SQL = f"""SELECT ID, payload, version FROM ({_CURRENT_LOG})
WHERE {duck_instant('ID')} > TIMESTAMP '2024-03-10 00:00:00' AND {duck_instant('ID')} < TIMESTAMP '2024-03-12 00:00:00'"""


def tracker_bad_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entries whose key denotes no instant, which no range replay can return."""
    return tracker.bad_keys(read_table(spark, data_dir, "tracker_log"))


TRACKER_BAD_KEYS_SQL = f"SELECT ID, version FROM ({_CURRENT_LOG}) WHERE {duck_instant('ID')} IS NULL"


def tracker_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new tracker from the collection snapshot (newest per key); keyless rows to rejects."""
    run = new_run_dir(spark, "tracker_bootstrap")
    docs = read_table(spark, data_dir, "log_docs")
    write_batch(tracker.missing_key_rows(docs, FIELDS), f"{run}/rejects", "seed")
    tracker.append(tracker.tracker_rows(docs, FIELDS), f"{run}/tracker", "seed")
    return tracker.read(spark, f"{run}/tracker")


TRACKER_BOOTSTRAP_SQL = f"""SELECT * FROM (SELECT "timeStamp" AS ID, 'metadata' AS kind, {DOC_PAYLOAD} AS payload, version
  FROM log_docs WHERE "timeStamp" IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY version DESC, payload DESC) = 1"""


def tracker_by_doc_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tracker keyed by document id, so documents sharing a timeStamp keep their own rows."""
    path = f"{new_run_dir(spark, 'tracker_by_doc_id')}/tracker"
    feed = read_table(spark, data_dir, "doc_feed")
    tracker.append(tracker.tracker_rows(feed, FIELDS, key="id"), path)
    return tracker.read(spark, path)


TRACKER_BY_DOC_ID_SQL = f"""SELECT id AS ID, 'metadata' AS kind, {DOC_PAYLOAD} AS payload, version FROM doc_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1"""


def json_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker payloads parsed back into document fields, with a schema inferred over all of them.

    The member ``id`` becomes ``doc_id``, as a table can't hold ``ID`` and ``id``.
    """
    log = read_table(spark, data_dir, "tracker_log")
    return documents.json_to_table(log, "payload", keep=("ID", "version"), order=FIELDS, rename={"id": "doc_id"})


JSON_TO_TABLE_SQL = """SELECT ID, version, payload->>'$.id' AS doc_id, payload->>'$.file' AS file,
  payload->>'$.message' AS message, payload->>'$.timeStamp' AS "timeStamp" FROM tracker_log"""


def shadowed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose tracker entry is lost to another document holding the same timeStamp key."""
    return profiles.shadowed(read_table(spark, data_dir, "doc_feed"))


SHADOWED_DOCUMENTS_SQL = """
WITH newest AS (SELECT id, version, "timeStamp" FROM doc_feed
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1),
holder AS (SELECT "timeStamp", id AS holder_id, version AS holder_version FROM doc_feed WHERE "timeStamp" IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY "timeStamp" ORDER BY version DESC, id DESC) = 1)
SELECT n.id, n.version, n."timeStamp", h.holder_id, h.holder_version
FROM newest n JOIN holder h ON n."timeStamp" = h."timeStamp" WHERE h.holder_id <> n.id
"""


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timeStamp text shared by two or more documents: how many documents and versions."""
    return profiles.key_collisions(read_table(spark, data_dir, "doc_feed"))


KEY_COLLISIONS_SQL = """
SELECT "timeStamp", count(DISTINCT id) AS n_docs, count(DISTINCT (id, version)) AS n_versions
FROM doc_feed WHERE "timeStamp" IS NOT NULL GROUP BY "timeStamp" HAVING count(DISTINCT id) >= 2
"""


def hot_keys(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The 20 timeStamp keys shared by the most distinct documents, with their share of keyed documents."""
    return profiles.hot_keys(read_table(spark, data_dir, "doc_feed"), n)


HOT_KEYS_SQL = """
WITH d AS (SELECT DISTINCT "timeStamp", id FROM doc_feed WHERE "timeStamp" IS NOT NULL)
SELECT "timeStamp", count(*) AS n_docs, count(*) / (SELECT count(DISTINCT id) FROM d) AS doc_share
FROM d GROUP BY "timeStamp" ORDER BY n_docs DESC, "timeStamp" LIMIT 20
"""


def tracker_outdated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker entries that still show an old version of a document, as its newer one went under another key."""
    return history.outdated_entries(read_table(spark, data_dir, "doc_feed"))


TRACKER_OUTDATED_ENTRIES_SQL = """
WITH held AS (SELECT "timeStamp", id, version FROM doc_feed WHERE "timeStamp" IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY "timeStamp" ORDER BY version DESC, id DESC) = 1),
newest AS (SELECT id, version, "timeStamp" FROM doc_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1)
SELECT h."timeStamp", h.id, h.version, n.version AS current_version, n."timeStamp" AS "current_timeStamp"
FROM held h JOIN newest n ON n.id = h.id WHERE n.version > h.version
"""


def tracker_erase(spark: SparkSession, data_dir: str, q: str = "file:gateway/*") -> DataFrame:
    """Erase the documents that match ``q`` from the tracker; the entries that they had overwritten come back.

    The cleaned tracker is written to a new location, with no trace of the documents in superseded rows either.
    """
    target = f"{new_run_dir(spark, 'tracker_erase')}/tracker"
    write_batch(tracker.without_documents(read_table(spark, data_dir, "tracker_log"), q), target, "cleaned")
    return tracker.read(spark, target)


TRACKER_ERASE_SQL = """
WITH members AS (SELECT *, CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc->>'$.id' END AS doc_id,
                   coalesce(json_type(doc, '$.file') = 'VARCHAR' AND starts_with(doc->>'$.file', 'gateway/'), false) AS erased
                 FROM (SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
                       FROM tracker_log))
SELECT ID, kind, payload, version FROM members m
WHERE NOT erased AND NOT EXISTS (SELECT 1 FROM members e WHERE e.erased AND e.doc_id = m.doc_id)
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY version DESC, payload DESC) = 1
"""
