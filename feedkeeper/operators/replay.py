"""Replay queries over a status table ``(ID, replay, Created_DATE, indexing, persistence)``.

Values are always passed as literals, never pasted into SQL text, so an id
like ``x' OR '1'='1`` is only a value.  Every predicate here is a plain
comparison on a column and reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.payloads import integer_member, parse_object, string_member
from feedkeeper.functions.timestamps import parse_bound
from feedkeeper.operators.latest import latest_per_key

# Flag texts that mean "not done yet"; ' 0', '0 ', 'N' and NULL do not.
UNFINISHED = ("0", "")


def lookup(status: DataFrame, file_id: str) -> DataFrame:
    """``ID, replay`` of the entry whose ID equals ``file_id`` exactly: zero or one row."""
    return status.where(F.col("ID") == F.lit(file_id)).select("ID", "replay")


def unfinished(flag: Column, null_is_pending: bool = False) -> Column:
    """True when a flag says the step is not done; NULL counts only with ``null_is_pending``."""
    cond = flag.isin(*UNFINISHED)
    return (cond | flag.isNull()) if null_is_pending else cond


def pending_condition(null_is_pending: bool = False) -> Column:
    return unfinished(F.col("indexing"), null_is_pending) | unfinished(F.col("persistence"), null_is_pending)


def _created_between(created: str, start, end) -> Column:
    return (F.col(created) > parse_bound(start)) & (F.col(created) < parse_bound(end))


def pending(status: DataFrame, start, end, null_is_pending: bool = False, created: str = "Created_DATE") -> DataFrame:
    """Entries created strictly between ``start`` and ``end`` that are not indexed or not persisted.

    Both bounds are exclusive, a null creation time never qualifies, and an
    invalid bound raises before the job runs.
    """
    return status.where(_created_between(created, start, end) & pending_condition(null_is_pending)).select("ID", "replay")


def pending_sources(status: DataFrame, start, end) -> DataFrame:
    """``ID``, ``source`` and ``day`` of the pending entries: the log file to send again and when it was created.

    ``source`` is null where the entry's description names none.
    """
    source = string_member(parse_object(F.col("replay")), "source")
    day = F.col("Created_DATE").cast("date").cast("string")
    return status.where(_created_between("Created_DATE", start, end) & pending_condition()).select(
        "ID", source.alias("source"), day.alias("day")
    )


def documents_to_resend(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The newest version of each document whose file and event day some row of ``wanted`` (``source``, ``day``) asks for.

    The day is compared with the beginning of the ``timeStamp`` text. A document is returned once, however many
    entries ask for it.
    """
    newest = latest_per_key(docs, "id", ["version"])
    asked = wanted.select(F.col("source").alias("file"), F.col("day").alias("__day")).dropna().distinct()
    return newest.withColumn("__day", F.substring("timeStamp", 1, 10)).join(asked, ["file", "__day"], "left_semi").select(*docs.columns)


def entries_with_documents(wanted: DataFrame, sent: DataFrame) -> DataFrame:
    """``ID`` of the pending entries (``ID, source, day``) that some document among ``sent`` belongs to."""
    days = sent.select(F.col("file").alias("source"), F.substring("timeStamp", 1, 10).alias("day")).distinct()
    return wanted.join(days, ["source", "day"], "left_semi").select("ID")


def mark_done(status: DataFrame, ids: DataFrame) -> DataFrame:
    """The status table with both flags of the entries in ``ids`` set to done; all else stays as it is."""
    done = F.col("__done").isNotNull()
    flags = {flag: F.when(done, F.lit("1")).otherwise(F.col(flag)) for flag in ("indexing", "persistence")}
    return status.join(ids.distinct().withColumn("__done", F.lit(True)), "ID", "left").withColumns(flags).select(*status.columns)


def pending_by_day(status: DataFrame, year: int, month: int, null_is_pending: bool = False) -> DataFrame:
    """The range query for every day of a month at once, labelled with its day.

    Day D covers the open interval (D 00:00, D+1 00:00), so an entry made
    exactly at midnight belongs to no day.  One scan answers all days.
    """
    first = _dt.datetime(year, month, 1)
    after = _dt.datetime(year + (month == 12), month % 12 + 1, 1)
    ts = F.col("Created_DATE")
    day = ts.cast("date")
    midnight = day.cast("timestamp_ntz") == ts
    return status.where(
        (ts > parse_bound(first)) & (ts < parse_bound(after)) & ~midnight & pending_condition(null_is_pending)
    ).select(day.alias("day"), "ID", "replay")


def flag_profile(status: DataFrame) -> DataFrame:
    """Entry counts per exact (indexing, persistence) pair; NULL is its own value."""
    return status.groupBy("indexing", "persistence").agg(F.count(F.lit(1)).alias("n"))


def payload_fields(status: DataFrame) -> DataFrame:
    """The replay description read into ``source``, ``dest`` and ``attempts`` columns."""
    parsed = status.select("ID", parse_object(F.col("replay")).alias("__obj"))
    obj = F.col("__obj")
    return parsed.select(
        "ID",
        string_member(obj, "source").alias("source"),
        string_member(obj, "dest").alias("dest"),
        integer_member(obj, "attempts").alias("attempts"),
    )


def backlog_by_service(status: DataFrame) -> DataFrame:
    """Per service (the first path segment of the file id): entries and how many wait on each step.

    One partial-aggregated grouping over the whole table; a service holding
    most entries reaches the shuffle as one row per task.
    """
    service = F.substring_index(F.col("ID"), "/", 1)
    idx, per = unfinished(F.col("indexing")), unfinished(F.col("persistence"))
    return status.groupBy(service.alias("service")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.coalesce(idx, F.lit(False))).alias("pending_indexing"),
        F.count_if(F.coalesce(per, F.lit(False))).alias("pending_persistence"),
        F.count_if(F.coalesce(idx | per, F.lit(False))).alias("pending_any"),
    )
