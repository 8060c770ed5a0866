"""A topic's position as the ranges of versions that really arrived.

One greatest version says nothing about what was lost or came late below it. Ranges do: between two ranges of a topic
there is always a document that hasn't arrived. A range also counts its documents, so a restart can tell from the
count alone that nothing was added inside it, and looks at single documents only outside complete ranges.

``due`` is what a topic should deliver (``topic_id, id, version``, each once); ``arrivals`` is what reached its
consumer, in the same columns, in any order and with any repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper.operators.ranking import running_total
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import batch_labels, read_labelled, write_batch

DOCUMENT = ["topic_id", "id", "version"]
RANGES = T.StructType(
    [
        T.StructField("topic_id", T.StringType()),
        T.StructField("first_version", T.LongType()),
        T.StructField("last_version", T.LongType()),
        T.StructField("documents", T.LongType()),
    ]
)
SENT = T.StructType([RANGES["topic_id"], *schemas.DOCS.fields])
#: Ranges are looked up by the part of the version span that they touch; the span is cut into this many.
CELLS = 4096


def arrived_ranges(due: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per topic, each longest unbroken series of due versions that arrived: ``RANGES``.

    A version has arrived when all its documents have. All arrived versions with the same number of gaps before them
    form a range; gaps are counted along all topics at once, so that a topic with most documents is spread over tasks.
    """
    here = arrivals.select(*DOCUMENT).distinct().withColumn("here", F.lit(1))
    versions = due.join(here, DOCUMENT, "left").groupBy("topic_id", "version").agg(
        F.count("*").alias("documents"), F.max(F.when(F.col("here").isNull(), 1).otherwise(0)).alias("gap")
    )
    series = running_total(versions, ["topic_id", "version"], "gap", "gaps").where("gap = 0").groupBy("topic_id", "gaps")
    return series.agg(
        F.min("version").alias("first_version"), F.max("version").alias("last_version"), F.sum("documents").alias("documents")
    ).drop("gaps")


def undelivered(due: DataFrame, arrivals: DataFrame, ranges: DataFrame) -> DataFrame:
    """The due documents that haven't arrived, given the topics' saved ranges.

    Documents in a range that still holds as many as when it was saved are not looked up in ``arrivals``.
    """
    span = ranges.agg(F.max("last_version") - F.min("first_version")).first()[0]
    width = F.lit((span or 0) // CELLS + 1)
    cell = lambda version: F.floor(F.col(version) / width)
    touched = ranges.withColumn("cell", F.explode(F.sequence(cell("first_version"), cell("last_version"))))
    placed = due.withColumn("cell", cell("version")).alias("d").join(
        touched.alias("r"),
        F.expr("d.topic_id = r.topic_id AND d.cell = r.cell AND d.version BETWEEN r.first_version AND r.last_version"),
        "left",
    )
    placed = placed.select(*(f"d.{name}" for name in DOCUMENT), "r.first_version", "r.documents")
    in_range = placed.where("first_version IS NOT NULL").groupBy("topic_id", "first_version", "documents").count()
    complete = in_range.where("count = documents").select("topic_id", "first_version")
    return placed.join(complete, ["topic_id", "first_version"], "left_anti").select(*DOCUMENT).join(arrivals, DOCUMENT, "left_anti")


@dataclass(frozen=True)
class RangeTables:
    """Where a consumer keeps the ranges of its topics, and the documents that restarts sent it."""

    ranges: str
    sent: str


def save_ranges(ranges: DataFrame, tables: RangeTables) -> None:
    """Make ``ranges`` the topics' saved position; earlier ones stay until removed."""
    saves = batch_labels(ranges.sparkSession, tables.ranges, finished=True)
    write_batch(ranges, tables.ranges, f"{len(saves):09d}")


def read_ranges(spark: SparkSession, tables: RangeTables) -> DataFrame:
    """The ranges saved last; none before the first save."""
    return read_labelled(spark, tables.ranges, RANGES, batch_labels(spark, tables.ranges, finished=True)[-1:])


def read_sent(spark: SparkSession, tables: RangeTables) -> DataFrame:
    """All documents that restarts sent, with the topic of each."""
    return read_labelled(spark, tables.sent, SENT, batch_labels(spark, tables.sent, finished=True))


def restart(feed: DataFrame, due: DataFrame, arrivals: DataFrame, tables: RangeTables) -> None:
    """Send every due document that hasn't arrived, once, then save the new ranges.

    What was sent counts as arrived only when it is written to the end, and ranges are saved only after that. So a
    restart that stops on the way is repeated without losing or doubling a document.
    """
    spark = feed.sparkSession
    arrived = arrivals.select(*DOCUMENT).unionByName(read_sent(spark, tables).select(*DOCUMENT))
    missing = undelivered(due, arrived, read_ranges(spark, tables))
    documents = feed.join(missing, ["id", "version"]).dropDuplicates(DOCUMENT).select(*SENT.fieldNames())
    write_batch(documents, tables.sent, f"{len(batch_labels(spark, tables.sent, finished=True)):09d}")
    arrived = arrivals.select(*DOCUMENT).unionByName(read_sent(spark, tables).select(*DOCUMENT))
    save_ranges(arrived_ranges(due, arrived), tables)
