"""Stretches in which a log file sent nothing."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.timestamps import normalize_instant, whole_millis_between
from feedkeeper.operators.latest import latest_per_key
from feedkeeper.operators.ranking import materialize


def silences(docs: DataFrame, min_gap: datetime.timedelta = datetime.timedelta(hours=24)) -> DataFrame:
    """``file, silent_from, silent_until`` for every gap of more than ``min_gap`` between a file's event times.

    ``silent_until`` is null where a file's last event lies that far before the latest event of all files. Each
    document counts with its newest version; those without a file or a readable event time are left out.

    Inside a stretch of time as long as ``min_gap`` there can be no such gap, so only the first and the last event of
    each stretch are compared. A file that writes most of the log is as quick to check as any other.
    """
    length = min_gap // datetime.timedelta(milliseconds=1)
    if length < 1:
        raise ValueError("min_gap must be at least a millisecond")
    newest = latest_per_key(docs.select("id", "version", "file", "timeStamp"), "id", ["version"])
    events = newest.select("file", normalize_instant(F.col("timeStamp")).alias("at")).where("file IS NOT NULL AND at IS NOT NULL")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    stretch = F.floor(whole_millis_between(epoch, F.col("at")) / length)
    stretches = materialize(events.groupBy("file", stretch.alias("stretch")).agg(F.min("at").alias("first"), F.max("at").alias("last")))
    latest = stretches.agg(F.max("last").alias("latest"))  # one row
    following = stretches.withColumn("silent_until", F.expr("lead(first) OVER (PARTITION BY file ORDER BY stretch)"))
    gap = F.make_dt_interval(secs=F.lit(length).cast("decimal(18, 0)") / 1000)
    silent = F.coalesce("silent_until", "latest") > F.col("last") + gap
    return following.crossJoin(F.broadcast(latest)).where(silent).select("file", F.col("last").alias("silent_from"), "silent_until")
