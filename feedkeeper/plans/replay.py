"""Replay jobs over the per-file status table ``replay_status``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedkeeper.functions.timestamps import format_wall_clock
from feedkeeper.operators import replay, tracker
from feedkeeper.operators.documents import union_snapshot
from feedkeeper.operators.ranking import materialize
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import read_batches, write_batch
from feedkeeper.sources.tables import read_table
from feedkeeper.workspace import new_run_dir


def _status(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replay_status")


def replay_lookup(spark: SparkSession, data_dir: str, file_id: str = "x' OR '1'='1") -> DataFrame:
    """``ID, replay`` of one file id, matched exactly (quotes and SQL in the id are only text)."""
    return replay.lookup(_status(spark, data_dir), file_id)


REPLAY_LOOKUP_SQL = "SELECT ID, replay FROM replay_status WHERE ID = 'x'' OR ''1''=''1'"

_PENDING = "(indexing IN ('0', '') OR persistence IN ('0', ''))"
_RANGE = "Created_DATE > TIMESTAMP '2024-03-10 00:00:00' AND Created_DATE < TIMESTAMP '2024-03-20 00:00:00'"


def replay_pending(spark: SparkSession, data_dir: str, start="2024-03-10 00:00:00", end="2024-03-20 00:00:00") -> DataFrame:
    """Entries created strictly inside (start, end) that are not yet indexed or not yet persisted."""
    return replay.pending(_status(spark, data_dir), start, end)


REPLAY_PENDING_SQL = f"SELECT ID, replay FROM replay_status WHERE {_RANGE} AND {_PENDING}"


def replay_pending_null_unset(
    spark: SparkSession, data_dir: str, start="2024-03-10 00:00:00", end="2024-03-20 00:00:00"
) -> DataFrame:
    """The pending range query for stores that do not tell empty text from NULL: NULL counts as not done."""
    return replay.pending(_status(spark, data_dir), start, end, null_is_pending=True)


REPLAY_PENDING_NULL_UNSET_SQL = (
    f"SELECT ID, replay FROM replay_status WHERE {_RANGE} AND "
    "(indexing IN ('0', '') OR indexing IS NULL OR persistence IN ('0', '') OR persistence IS NULL)"
)


def replay_pending_daily(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """The range query for each day of a month, every pending entry labelled with its day."""
    return replay.pending_by_day(_status(spark, data_dir), year, month)


REPLAY_PENDING_DAILY_SQL = f"""
SELECT CAST(Created_DATE AS DATE) AS day, ID, replay FROM replay_status
WHERE Created_DATE > TIMESTAMP '2024-03-01 00:00:00' AND Created_DATE < TIMESTAMP '2024-04-01 00:00:00'
  AND Created_DATE <> CAST(CAST(Created_DATE AS DATE) AS TIMESTAMP) AND {_PENDING}
"""


def replay_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry counts per exact combination of indexing and persistence flags."""
    return replay.flag_profile(_status(spark, data_dir))


REPLAY_FLAG_PROFILE_SQL = "SELECT indexing, persistence, count(*) AS n FROM replay_status GROUP BY ALL"


def replay_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay description of each entry read into source, dest and attempts."""
    return replay.payload_fields(_status(spark, data_dir))


REPLAY_PAYLOAD_FIELDS_SQL = """
SELECT ID,
  CASE WHEN ok AND json_type(replay, '$.source') = 'VARCHAR' THEN replay->>'$.source' END AS source,
  CASE WHEN ok AND json_type(replay, '$.dest') = 'VARCHAR' THEN replay->>'$.dest' END AS dest,
  CASE WHEN ok AND json_type(replay, '$.attempts') IN ('BIGINT', 'UBIGINT') THEN CAST(replay->>'$.attempts' AS BIGINT) END AS attempts
FROM (SELECT ID, CASE WHEN ok THEN replay END AS replay, ok
      FROM (SELECT *, CASE WHEN json_valid(replay) THEN json_type(replay) = 'OBJECT' ELSE false END AS ok FROM replay_status))
"""


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's creation time as ``yyyy-MM-dd HH:mm:ss`` of its stored wall clock."""
    status = _status(spark, data_dir)
    return status.select("ID", format_wall_clock(status["Created_DATE"]).alias("formatted"))


FORMAT_TIMESTAMP_SQL = "SELECT ID, strftime(Created_DATE, '%Y-%m-%d %H:%M:%S') AS formatted FROM replay_status"


def replay_backlog_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, status entries and how many still wait for indexing, persistence or either."""
    return replay.backlog_by_service(_status(spark, data_dir))


REPLAY_BACKLOG_BY_SERVICE_SQL = """
SELECT split_part(ID, '/', 1) AS service, count(*) AS entries,
  count_if(coalesce(indexing IN ('0', ''), false)) AS pending_indexing,
  count_if(coalesce(persistence IN ('0', ''), false)) AS pending_persistence,
  count_if(coalesce(indexing IN ('0', ''), false) OR coalesce(persistence IN ('0', ''), false)) AS pending_any
FROM replay_status GROUP BY 1
"""


def replay_documents(spark: SparkSession, data_dir: str, start="2024-03-01 00:00:00", end="2024-04-01 00:00:00") -> DataFrame:
    """The documents of every log file still pending in a date range, newest versions, to be sent again.

    Pending entries that name no source can't be replayed; they are listed in the run folder's ``unsourced`` table.
    """
    wanted = replay.pending_sources(_status(spark, data_dir), start, end)
    write_batch(wanted.where("source IS NULL").select("ID", "day"), f"{new_run_dir(spark, 'replay_documents')}/unsourced", "pending")
    docs = union_snapshot(read_table(spark, data_dir, "log_docs"), read_table(spark, data_dir, "doc_feed"))
    return replay.documents_to_resend(docs, wanted)


REPLAY_DOCUMENTS_SQL = f"""
WITH wanted AS (
  SELECT DISTINCT CASE WHEN json_type(replay, '$.source') = 'VARCHAR' THEN replay->>'$.source' END AS source,
    strftime(Created_DATE, '%Y-%m-%d') AS day
  FROM (SELECT CASE WHEN json_valid(replay) THEN CASE WHEN json_type(replay) = 'OBJECT' THEN replay END END AS replay, Created_DATE
        FROM replay_status WHERE Created_DATE > TIMESTAMP '2024-03-01 00:00:00' AND Created_DATE < TIMESTAMP '2024-04-01 00:00:00'
          AND {_PENDING})),
newest AS (SELECT * FROM (SELECT * FROM log_docs UNION ALL SELECT * FROM doc_feed)
           QUALIFY row_number() OVER (PARTITION BY id
             ORDER BY version DESC, file DESC NULLS LAST, message DESC NULLS LAST, "timeStamp" DESC NULLS LAST) = 1)
SELECT id, version, file, message, "timeStamp" FROM newest n
WHERE EXISTS (SELECT 1 FROM wanted w WHERE w.source = n.file AND starts_with(n."timeStamp", w.day))
"""


def replay_run(spark: SparkSession, data_dir: str, start="2024-03-01 00:00:00", end="2024-04-01 00:00:00") -> DataFrame:
    """Replay the unfinished files of a date range into the tracker and return the status table with them done.

    Entries are marked only after their documents are in the tracker. Pending entries without any document are listed
    in the run folder's ``without_documents``.
    """
    run, status = new_run_dir(spark, "replay_run"), _status(spark, data_dir)
    wanted = materialize(replay.pending_sources(status, start, end))
    docs = union_snapshot(read_table(spark, data_dir, "log_docs"), read_table(spark, data_dir, "doc_feed"))
    write_batch(replay.documents_to_resend(docs, wanted), f"{run}/sent", "replay")
    sent = read_batches(spark, f"{run}/sent", schemas.DOCS)
    tracker.append(read_table(spark, data_dir, "tracker_log"), f"{run}/tracker", "before")
    tracker.append(tracker.tracker_rows(sent), f"{run}/tracker", "replay")
    done = materialize(replay.entries_with_documents(wanted, sent))
    write_batch(wanted.join(done, "ID", "left_anti"), f"{run}/without_documents", "replay")
    write_batch(replay.mark_done(status, done), f"{run}/status", "replay")
    return read_batches(spark, f"{run}/status", schemas.STATUS)


REPLAY_RUN_SQL = f"""
WITH newest AS (SELECT * FROM (SELECT * FROM log_docs UNION ALL SELECT * FROM doc_feed)
                QUALIFY row_number() OVER (PARTITION BY id
                  ORDER BY version DESC, file DESC NULLS LAST, message DESC NULLS LAST, "timeStamp" DESC NULLS LAST) = 1),
days AS (SELECT DISTINCT file, left("timeStamp", 10) AS day FROM newest),
pending AS (SELECT ID, strftime(Created_DATE, '%Y-%m-%d') AS day,
              CASE WHEN json_valid(replay) THEN CASE WHEN json_type(replay) = 'OBJECT' AND json_type(replay, '$.source') = 'VARCHAR'
                THEN replay->>'$.source' END END AS source
            FROM replay_status WHERE Created_DATE > TIMESTAMP '2024-03-01 00:00:00'
              AND Created_DATE < TIMESTAMP '2024-04-01 00:00:00' AND {_PENDING}),
done AS (SELECT ID FROM pending p SEMI JOIN days d ON d.file = p.source AND d.day = p.day)
SELECT s.ID, replay, Created_DATE, CASE WHEN d.ID IS NULL THEN indexing ELSE '1' END AS indexing,
  CASE WHEN d.ID IS NULL THEN persistence ELSE '1' END AS persistence
FROM replay_status s LEFT JOIN done d ON d.ID = s.ID
"""
