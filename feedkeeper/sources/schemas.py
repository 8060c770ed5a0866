"""Declared schemas of the datasets the jobs read and write.

Streams always need a declared schema, and batch reads use the same ones so
that a drifting file fails loudly instead of changing a column's type.
"""

from pyspark.sql import types as T

# The fields a log document carries, in payload order.
DOC_FIELDS = ("id", "file", "message", "timeStamp")
# The key field of the tracker: the document's timeStamp text, verbatim.
DEFAULT_KEY = "timeStamp"
# The constant second column of every tracker row.
TRACKER_KIND = "metadata"

DOCS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timeStamp", T.StringType()),
    ]
)

RAW_DOCS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)

TRACKER = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

STATUS = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("replay", T.StringType()),
        T.StructField("Created_DATE", T.TimestampNTZType()),
        T.StructField("indexing", T.StringType()),
        T.StructField("persistence", T.StringType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

TOPICS = T.StructType(
    [
        T.StructField("topic_id", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("q", T.StringType()),
        T.StructField("fl", T.StringType()),
        T.StructField("rows", T.IntegerType()),
        T.StructField("interval_ms", T.LongType()),
        T.StructField("checkpoint_collection", T.StringType()),
    ]
)

TOPIC_CHECKPOINTS = T.StructType(
    [
        T.StructField("topic_id", T.StringType()),
        T.StructField("checkpoint_version", T.LongType()),
        T.StructField("saved_at", T.TimestampNTZType()),
    ]
)

TOPIC_ARRIVALS = T.StructType(
    [
        T.StructField("topic_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

# Table name -> declared schema, for the readers in ``tables``.
BY_TABLE = {
    "log_docs": DOCS,
    "doc_feed": DOCS,
    "raw_docs": RAW_DOCS,
    "tracker_log": TRACKER,
    "replay_status": STATUS,
    "topics": TOPICS,
    "topic_checkpoints": TOPIC_CHECKPOINTS,
    "topic_arrivals": TOPIC_ARRIVALS,
}
