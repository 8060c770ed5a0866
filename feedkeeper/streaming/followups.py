"""Follow up rejected documents until a newer version brings what was missing.

Beside the tracker, a table keeps which versions of each document came with a key and which without, a batch folder
per run. What is open and what is settled follows from all versions known so far, so that late, repeated or replayed
deliveries in any order give the same answer.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.sources import schemas
from feedkeeper.sources.batches import create_table, read_batches, write_batch
from feedkeeper.streaming import ingest

VERSIONS = T.StructType([schemas.DOCS["id"], schemas.DOCS["version"], T.StructField("rejected", T.BooleanType())])


def note_versions(batch: DataFrame, label: str, table: str, key: str = schemas.DEFAULT_KEY) -> None:
    """Remember for each document version of a batch whether it was rejected for lack of a key."""
    write_batch(batch.select("id", "version", F.col(key).isNull().alias("rejected")).distinct(), table, label)


def follow_rejects(
    spark: SparkSession, source: str, sink: ingest.TrackerSink, table: str, key: str = schemas.DEFAULT_KEY, q: str = "*", **limits
) -> StreamingQuery:
    """Start ingesting a topic whose rejected documents are followed up in ``table``.

    A version that settles a document goes into the tracker like every keyed one. ``limits`` bound the intake of a
    run (see ``ingest.ingest_topic``). A restart resumes from the sink's checkpoint.
    """
    create_table(spark, table, VERSIONS)
    return ingest.ingest_topic(spark, source, sink, q, schemas.DOC_FIELDS, key=key, written=partial(note_versions, table=table, key=key), **limits)


def read_followups(spark: SparkSession, table: str) -> DataFrame:
    """Every document that was ever rejected: ``id, rejections, last_rejected, settled_by``.

    ``settled_by`` is the document's first version after its last rejection; it is null while the document is open.
    """
    versions = read_batches(spark, table, VERSIONS)
    rejected = versions.where("rejected").groupBy("id").agg(
        F.count_distinct("version").alias("rejections"), F.max("version").alias("last_rejected")
    )
    later = versions.where("NOT rejected").join(rejected, "id").where("version > last_rejected")
    settled = later.groupBy("id").agg(F.min("version").alias("settled_by"))
    return rejected.join(settled, "id", "left").select("id", "rejections", "last_rejected", "settled_by")


def open_documents(spark: SparkSession, table: str) -> DataFrame:
    """The rejected documents that still wait for a version with a key."""
    return read_followups(spark, table).where("settled_by IS NULL")
