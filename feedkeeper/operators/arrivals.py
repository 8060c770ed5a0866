"""What arrived at each topic's consumer: how late it came, and what never did."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.timestamps import normalize_instant, whole_millis_between
from feedkeeper.operators.ranking import materialize
from feedkeeper.operators.topics import Topic, deliveries

#: Lags are first counted in steps of this many milliseconds, so that no percentile needs all lags in one place.
STEP_MS = 60_000


def losses(feed: DataFrame, arrivals: DataFrame, topics: Sequence[Topic], positions: Mapping[str, int | None]) -> DataFrame:
    """``topic_id, id, version`` of documents at or below a topic's saved position that never arrived there.

    An arrival without a time is an arrival. Topics without a saved position have no losses.
    """
    passed = {
        t.topic_id: t.predicate(feed.columns) & (F.col("version") <= F.lit(positions[t.topic_id]))
        for t in topics
        if positions.get(t.topic_id) is not None
    }
    return deliveries(feed, passed).join(arrivals, ["topic_id", "id", "version"], "left_anti")


def lags(feed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``topic_id, lag_ms``: from each document version's event time to its first arrival at a topic.

    Versions without an arrival time, a feed row or a valid event time are left out. Repeats in either table fall
    together in the aggregate, which needs no shuffle after the join.
    """
    events = feed.select("id", "version", normalize_instant(F.col("timeStamp")).alias("happened")).where("happened IS NOT NULL")
    met = arrivals.where("arrived_at IS NOT NULL").join(events, ["id", "version"])
    first = met.groupBy("topic_id", "id", "version").agg(F.min("arrived_at").alias("arrived"), F.min("happened").alias("happened"))
    return first.select("topic_id", whole_millis_between(F.col("happened"), F.col("arrived")).alias("lag_ms"))


def lag_report(topics: DataFrame, feed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per configured topic: its interval, the number of lags, and their median, 95th percentile and maximum.

    A percentile is the smallest lag that at least that share of the topic's lags do not exceed. Lags are counted
    by minute first; only the minute that holds a percentile is then looked at lag by lag.
    """
    counts = lags(feed, arrivals).groupBy("topic_id", "lag_ms").count()
    counts = materialize(counts.withColumn("step", F.floor(F.col("lag_ms") / STEP_MS)))
    steps = counts.groupBy("topic_id", "step").agg(F.sum("count").alias("n")).selectExpr(
        "*", "sum(n) OVER (PARTITION BY topic_id ORDER BY step) - n AS below", "sum(n) OVER (PARTITION BY topic_id) AS documents"
    )
    wanted = steps.select("*", F.explode(F.array(F.lit(50), F.lit(95))).alias("percent")).selectExpr(
        "topic_id", "step", "percent", "n", "(documents * percent + 99) DIV 100 - below AS rank"
    )
    inside = counts.join(wanted.where("rank BETWEEN 1 AND n"), ["topic_id", "step"]).selectExpr(
        "topic_id", "percent", "lag_ms", "rank", "sum(count) OVER (PARTITION BY topic_id, percent ORDER BY lag_ms) AS reached"
    )
    percentiles = inside.where("reached >= rank").groupBy("topic_id").agg(
        F.min(F.when(F.col("percent") == 50, F.col("lag_ms"))).alias("median_ms"),
        F.min(F.when(F.col("percent") == 95, F.col("lag_ms"))).alias("p95_ms"),
    )
    totals = counts.groupBy("topic_id").agg(F.sum("count").alias("documents"), F.max("lag_ms").alias("max_ms"))
    return topics.join(totals, "topic_id", "left").join(percentiles, "topic_id", "left").select(
        "topic_id", "interval_ms", F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"), "median_ms", "p95_ms", "max_ms"
    )
