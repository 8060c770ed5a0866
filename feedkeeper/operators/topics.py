"""Topics: standing queries over a document feed, each with its own position.

The topic settings table is configuration (a handful of rows), so it is read
to the driver once and each topic becomes a column
predicate.  All topics are then answered in a single scan of the feed: each
document gets an array of matching topic ids, which is exploded, instead of
one scan per topic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.functions.fields import parse_field_list
from feedkeeper.functions.query import MATCH_ALL, topic_predicate
from feedkeeper.operators.latest import distinct_versions
from feedkeeper.operators.ranking import global_row_number
from feedkeeper.sources import schemas


@dataclass(frozen=True)
class Topic:
    topic_id: str
    q: str | None
    fl: str | None
    rows: int | None = None
    interval_ms: int | None = None

    def predicate(self, columns: Sequence[str]) -> Column:
        return topic_predicate(self.q, columns)

    def fields(self, available: Sequence[str] = schemas.DOC_FIELDS) -> list[str]:
        return parse_field_list(self.fl, available)


def load_topics(topics: DataFrame) -> list[Topic]:
    """The topic settings as a list: configuration that people write, a row per topic."""
    rows = topics.select("topic_id", "q", "fl", "rows", "interval_ms").collect()
    return [Topic(r["topic_id"], r["q"], r["fl"], r["rows"], r["interval_ms"]) for r in rows]


def find_topic(topics: DataFrame, topic_id: str) -> Topic:
    rows = topics.where(F.col("topic_id") == F.lit(topic_id)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"topic {topic_id!r} is {'not configured' if not rows else 'configured twice'}")
    r = rows[0]
    return Topic(r["topic_id"], r["q"], r["fl"], r["rows"], r["interval_ms"])


def positions(checkpoints: DataFrame) -> DataFrame:
    """Saved position per topic: the save with the latest ``saved_at``, ties to the greatest version."""
    w = Window.partitionBy("topic_id").orderBy(F.col("saved_at").desc(), F.col("checkpoint_version").desc())
    return (
        checkpoints.withColumn("__r", F.row_number().over(w))
        .where("__r = 1")
        .select("topic_id", F.col("checkpoint_version").alias("position"))
    )


def load_positions(checkpoints: DataFrame, topic_ids: Sequence[str]) -> dict[str, int | None]:
    """Positions of the given topics on the driver (one value per configured topic)."""
    found = {
        r["topic_id"]: r["position"]
        for r in positions(checkpoints.where(F.col("topic_id").isin(list(topic_ids)))).collect()
    }
    return {t: found.get(t) for t in topic_ids}


def after_position(position: int | None) -> Column:
    return F.lit(True) if position is None else F.col("version") > F.lit(position)


def deliveries(feed: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """``topic_id, id, version`` for every distinct document version that a topic's condition holds for.

    The conditions are evaluated before repeats are removed, so the shuffle carries one row per document
    version with the ids of its topics, never the messages. Rows equal in (id, version) are copies, so their
    topics agree.
    """
    takers = F.array_compact(F.array(*[F.when(hit, F.lit(topic_id)) for topic_id, hit in conditions.items()]).cast("array<string>"))
    taken = feed.select("id", "version", takers.alias("topic_ids")).where(F.size("topic_ids") > 0).distinct()
    return taken.select(F.explode("topic_ids").alias("topic_id"), "id", "version")


def fanout(feed: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """``topic_id, id, version`` for every distinct document version each topic matches."""
    return deliveries(feed, {t.topic_id: t.predicate(feed.columns) for t in topics})


def _waiting(feed: DataFrame, topics: Sequence[Topic], pos: dict[str, int | None]) -> DataFrame:
    """Per topic with anything new: the greatest version after its position and the number of document versions."""
    after = {t.topic_id: t.predicate(feed.columns) & after_position(pos.get(t.topic_id)) for t in topics}
    return deliveries(feed, after).groupBy("topic_id").agg(F.max("version").alias("checkpoint_version"), F.count("*").alias("delivered"))


def backlog(feed: DataFrame, topics: Sequence[Topic], pos: dict[str, int | None]) -> DataFrame:
    """Per topic: its saved position and how many distinct matching versions come after it."""
    # One row per configured topic on both sides: configuration, not data.
    configured = feed.sparkSession.createDataFrame([(t.topic_id, pos.get(t.topic_id)) for t in topics], "topic_id string, position long")
    return configured.join(F.broadcast(_waiting(feed, topics, pos)), "topic_id", "left").select(
        "topic_id", "position", F.coalesce("delivered", F.lit(0)).cast("bigint").alias("backlog")
    )


def advance(feed: DataFrame, topics: Sequence[Topic], pos: dict[str, int | None]) -> DataFrame:
    """New position per topic after delivering its backlog; topics with nothing new give no row."""
    return _waiting(feed, topics, pos)


def approx_keys(feed: DataFrame, topics: Sequence[Topic], key: str = schemas.DEFAULT_KEY, rsd: float = 0.01) -> DataFrame:
    """Per topic, an estimate of its distinct non-null keys (HyperLogLog++, relative standard error ``rsd``).

    Each document is tagged with the topics it matches and the sketch is
    grouped by topic: map tasks build partial sketches, so only one sketch
    per topic and task crosses the shuffle, whatever the data size.  (One
    aggregate column per topic would instead make a single very wide
    aggregation buffer, which Spark cannot code-generate.)  Topics that
    match nothing get 0.
    """
    cols = feed.columns
    hits = F.array(*[F.when(t.predicate(cols), F.lit(t.topic_id)) for t in topics])
    tagged = feed.select(F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("topic_id"), key)
    sketched = tagged.groupBy("topic_id").agg(F.approx_count_distinct(key, rsd).alias("approx_keys"))
    # One row per configured topic: configuration, not data.
    configured = feed.sparkSession.createDataFrame([(t.topic_id,) for t in topics], "topic_id string")
    return configured.join(F.broadcast(sketched), "topic_id", "left").select(
        "topic_id", F.coalesce(F.col("approx_keys"), F.lit(0)).cast("double").alias("approx_keys")
    )


def page(feed: DataFrame, after: int | None = None, rows: int = 500) -> DataFrame:
    """The next ``rows`` distinct documents after the cursor ``after``, in (version, id) order.

    The page's keys come from the smallest ``2 * rows`` rows, which takes no shuffle. Only where those are
    repeats for the most part are the keys made distinct over the whole feed. The full rows are then picked by a
    semi join against at most ``rows`` broadcast keys. The next cursor is the greatest version returned.
    """
    if rows < 1:
        raise ValueError("rows must be at least 1")
    fresh = feed.where(after_position(after))
    keys = fresh.select("version", "id")
    first = keys.orderBy("version", "id").limit(2 * rows).collect()  # bounded by the page size
    found = list(dict.fromkeys(first))
    if len(found) >= rows or len(first) < 2 * rows:
        keys = feed.sparkSession.createDataFrame(found[:rows], keys.schema)
    else:
        keys = keys.distinct().orderBy("version", "id").limit(rows)
    chosen = fresh.join(F.broadcast(keys), ["version", "id"], "left_semi").select(*feed.columns)
    return distinct_versions(chosen).orderBy("version", "id")


def next_cursor(page_rows: DataFrame) -> int | None:
    """The cursor after a page: its greatest version (``None`` for an empty page, which keeps the old cursor).

    A version cursor is exact when no two documents share a version across a
    page boundary; ``pages`` orders by (version, id) and has no such limit.
    """
    return page_rows.agg(F.max("version")).first()[0]


def pages(feed: DataFrame, q: str | None, size: int = 500) -> DataFrame:
    """Every matching distinct document with its page number, pages of ``size`` in (version, id) order.

    Equivalent to repeated ``page`` calls, each after the last row of the
    previous page, computed in one distributed pass (see ``global_row_number``).
    """
    if size < 1:
        raise ValueError("page size must be at least 1")
    docs = feed.where(topic_predicate(q, feed.columns)).select("id", "version").distinct()
    ranked = global_row_number(docs, ["version", "id"], name="__pos")
    return ranked.select("id", "version", (F.floor((F.col("__pos") - 1) / size) + 1).cast("int").alias("page"))


def config_problems(topics: DataFrame, fields: Sequence[str] = schemas.DOC_FIELDS, key: str = schemas.DEFAULT_KEY) -> DataFrame:
    """Every problem of each topic's settings, as a sorted list; empty when none."""
    known = F.array(*[F.lit(f) for f in fields])
    names = F.transform(F.split(F.col("fl"), ",", -1), lambda n: F.trim(n))
    star = (F.size(names) == 1) & (F.element_at(names, 1) == "*")
    q = F.col("q")
    field = F.substring_index(q, ":", 1)
    pattern = F.expr("substring(q, instr(q, ':') + 1)")
    good_query = q.isin(*MATCH_ALL) | (
        (F.instr(q, ":") > 0) & F.array_contains(known, field) & (F.length(pattern) > 0)
    )
    unknown = ~star & F.exists(names, lambda n: (n == "") | ~F.array_contains(known, n))
    problems = F.array(
        F.when(~F.coalesce(good_query, F.lit(False)), F.lit("bad_query")),
        F.when(F.coalesce(unknown, F.col("fl").isNull()), F.lit("unknown_field")),
        F.when(F.coalesce(~star & ~F.array_contains(names, key), F.col("fl").isNull()), F.lit("missing_key")),
        F.when(F.coalesce(F.col("rows") < 1, F.lit(True)), F.lit("bad_rows")),
        F.when(F.coalesce(F.col("interval_ms") < 1, F.lit(True)), F.lit("bad_interval")),
    )
    return topics.select(
        "topic_id", F.array_sort(F.array_distinct(F.filter(problems, lambda p: p.isNotNull()))).alias("problems")
    )


def orphan_checkpoints(checkpoints: DataFrame, topics: DataFrame) -> DataFrame:
    """Saved positions of topics that are no longer configured."""
    orphans = checkpoints.join(topics.select("topic_id"), "topic_id", "left_anti")
    return orphans.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("saves"), F.max("saved_at").alias("last_saved")
    )
