"""Find the topics of every document when there are very many topics.

Instead of one condition per topic, the topics' patterns are a table. Each pattern has one anchor, a piece of literal
text that every matching value must have in a known place: the whole value, its beginning, its end, or anywhere. A
document looks up the anchors that its own values offer and is then compared only with the patterns found. The plan
is the same for ten topics and for a hundred thousand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.query import MATCH_ALL

#: Anchors at the beginning or end of a value are cut to one of these lengths, so that a value offers few of them.
LENGTHS = (1, 2, 4, 8, 16, 32, 64)
#: Length of an anchor that may stand anywhere in a value.
GRAM = 3


def _cut(length: Column) -> Column:
    return F.greatest(*(F.when(length >= n, n).otherwise(0) for n in LENGTHS))


def topic_index(topics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per topic that can match documents with ``columns``: ``topic_id, field, place, size, anchor, pattern``.

    ``pattern`` is the topic's pattern for SQL's ``LIKE``. Topics whose query is null, malformed or about another
    field are left out. Patterns made of wildcards only match every non-null value.
    """
    q, (first, *more) = F.col("q"), (F.lit(c) for c in columns)
    everything = q.isin(*MATCH_ALL)
    split = topics.where(everything | (F.instr(q, ":") > 0)).select(
        "topic_id",
        F.when(~everything, F.substring_index(q, ":", 1)).alias("field"),
        F.when(~everything, F.expr("substring(q, instr(q, ':') + 1)")).alias("wanted"),
    )
    split = split.where(F.col("field").isNull() | F.col("field").isin(first, *more))
    pieces = split.withColumn("pieces", F.split("wanted", r"\*", -1)).select(
        "*", F.col("pieces")[0].alias("head"), F.element_at("pieces", -1).alias("tail"), F.array_max(F.transform("pieces", lambda p: F.struct(F.length(p), p.alias("piece"))))["piece"].alias("longest")
    )
    head, tail = _cut(F.length("head")), _cut(F.length("tail"))
    place = (
        F.when(F.col("field").isNull(), "all")
        .when(F.size("pieces") == 1, "whole")
        .when((head >= tail) & (head > 0), "start")
        .when(tail > 0, "end")
        .when(F.length("longest") >= GRAM, "inside")
        .otherwise("any")
    )
    size = F.when(F.col("place") == "start", head).when(F.col("place") == "end", tail).otherwise(0)
    anchor = (
        F.when(F.col("place") == "whole", F.col("wanted"))
        .when(F.col("place") == "start", F.left("head", "size"))
        .when(F.col("place") == "end", F.right("tail", "size"))
        .when(F.col("place") == "inside", F.left("longest", F.lit(GRAM)))
        .otherwise("")
    )
    pattern = F.replace(F.regexp_replace("wanted", r"([\\%_])", r"\\$1"), F.lit("*"), F.lit("%"))
    indexed = pieces.withColumn("place", place).withColumn("size", size).withColumn("anchor", anchor)
    return indexed.select("topic_id", F.coalesce("field", F.lit("")).alias("field"), "place", "size", "anchor", pattern.alias("pattern"))


def _offered(field: str, place: str, size: int) -> Column:
    """The anchors that a document offers in one place of a field."""
    value = F.col(field).cast("string") if field else F.lit("")
    if place == "inside":
        anchors = F.array_distinct(F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{{GRAM}}}))"), 1))
    elif place in ("start", "end"):
        anchors = F.array((F.left if place == "start" else F.right)(value, F.lit(size)))
    else:
        anchors = F.array(value if place == "whole" else F.lit(""))
    known = (F.lit(field).alias("field"), F.lit(place).alias("place"), F.lit(size).alias("size"))
    described = F.transform(anchors, lambda anchor: F.struct(*known, anchor.alias("anchor")))
    return F.when(value.isNotNull(), described).otherwise(F.array().cast("array<struct<field: string, place: string, size: int, anchor: string>>"))


def dispatch(feed: DataFrame, topics: DataFrame) -> DataFrame:
    """``topic_id, id, version`` for every distinct document version that each topic matches.

    The same rows as ``topics.fanout``, which is faster for a few topics. Only the places where patterns have anchors
    reach the driver: at most a handful per column.
    """
    index = topic_index(topics, feed.columns)
    places = sorted(tuple(row) for row in index.select("field", "place", "size").distinct().collect())
    if not places:
        return feed.select(F.lit("").alias("topic_id"), "id", "version").limit(0)
    values = {field: f"value of {field}" for field, _, _ in places if field}
    # The values stand beside the exploded anchors, not among them: a long text offers very many.
    carried = [F.col(field).cast("string").alias(name) for field, name in values.items()]
    offers = feed.select("id", "version", *carried, F.inline(F.concat(*(_offered(*place) for place in places))))
    value = F.coalesce(*(F.when(F.col("field") == field, F.col(name)) for field, name in values.items()), F.lit(None).cast("string"))
    found = offers.join(index, ["field", "place", "size", "anchor"]).where((F.col("place") == "all") | F.like(value, F.col("pattern")))
    return found.select("topic_id", "id", "version").distinct()
