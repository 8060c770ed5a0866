"""Jobs over the topic settings, their saved positions and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.operators import arrivals, dispatch, profiles, reconcile, topics, version_ranges
from feedkeeper.operators.ranking import materialize
from feedkeeper.plans.sql import duck_instant, duck_match
from feedkeeper.sources.batches import write_batch
from feedkeeper.sources.tables import read_table
from feedkeeper.streaming.positions import save_positions
from feedkeeper.workspace import new_run_dir


def _topics(spark: SparkSession, data_dir: str) -> list[topics.Topic]:
    return topics.load_topics(read_table(spark, data_dir, "topics"))


def _positions(spark: SparkSession, data_dir: str, configured: list[topics.Topic]) -> dict:
    return topics.load_positions(read_table(spark, data_dir, "topic_checkpoints"), [t.topic_id for t in configured])


_POSITION_SQL = """SELECT topic_id, checkpoint_version AS position FROM topic_checkpoints
  QUALIFY row_number() OVER (PARTITION BY topic_id ORDER BY saved_at DESC, checkpoint_version DESC) = 1"""


def topic_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which distinct document versions each configured topic delivers, all topics in one scan."""
    return topics.fanout(read_table(spark, data_dir, "doc_feed"), _topics(spark, data_dir))


TOPIC_FANOUT_SQL = f"""SELECT DISTINCT t.topic_id, d.id, d.version FROM topics t, doc_feed d WHERE {duck_match('t.q', 'd')}"""


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: saved position and how many matching document versions wait after it."""
    configured = _topics(spark, data_dir)
    pos = _positions(spark, data_dir, configured)
    return topics.backlog(read_table(spark, data_dir, "doc_feed"), configured, pos)


TOPIC_BACKLOG_SQL = f"""
WITH p AS ({_POSITION_SQL})
SELECT t.topic_id, p.position,
  (SELECT count(*) FROM (SELECT DISTINCT id, version, file, message, "timeStamp" FROM doc_feed) d
   WHERE {duck_match('t.q', 'd')} AND (p.position IS NULL OR d.version > p.position)) AS backlog
FROM topics t LEFT JOIN p ON p.topic_id = t.topic_id
"""


def checkpoint_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """New position per topic after delivering its backlog, appended to the saves table with the save time.

    The given saves table is input only; this run appends to its own copy.
    """
    configured = _topics(spark, data_dir)
    earlier = read_table(spark, data_dir, "topic_checkpoints")
    pos = topics.load_positions(earlier, [t.topic_id for t in configured])
    run = new_run_dir(spark, "checkpoint_advance")
    saves = f"{run}/topic_checkpoints"
    write_batch(earlier, saves, "earlier")
    topics.advance(read_table(spark, data_dir, "doc_feed"), configured, pos).write.parquet(f"{run}/advanced")
    advanced = spark.read.parquet(f"{run}/advanced")
    save_positions(advanced, saves, "advanced")
    return advanced


CHECKPOINT_ADVANCE_SQL = f"""
WITH p AS ({_POSITION_SQL}),
d AS (SELECT DISTINCT id, version, file, message, "timeStamp" FROM doc_feed)
SELECT t.topic_id, max(d.version) AS checkpoint_version, count(*) AS delivered
FROM topics t LEFT JOIN p ON p.topic_id = t.topic_id
JOIN d ON {duck_match('t.q', 'd')} AND (p.position IS NULL OR d.version > p.position)
GROUP BY t.topic_id
"""


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, an estimate of the distinct tracker keys its documents would create."""
    return topics.approx_keys(read_table(spark, data_dir, "doc_feed"), _topics(spark, data_dir))


APPROX_DISTINCT_KEYS_EXACT_SQL = f"""
SELECT t.topic_id, CAST(count(DISTINCT d."timeStamp") AS DOUBLE) AS approx_keys
FROM topics t LEFT JOIN doc_feed d ON {duck_match('t.q', 'd')} GROUP BY t.topic_id
"""


def topic_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem in each topic's settings, found before any stream starts."""
    return topics.config_problems(read_table(spark, data_dir, "topics"))


TOPIC_CONFIG_CHECK_SQL = """
WITH t AS (SELECT *, list_transform(string_split(fl, ','), lambda x: trim(x)) AS names FROM topics),
c AS (SELECT *, names = ['*'] AS star FROM t)
SELECT topic_id, list_sort(list_distinct(list_filter([
  CASE WHEN NOT (q IN ('*', '*:*') OR (instr(q, ':') > 0 AND split_part(q, ':', 1) IN ('id', 'file', 'message', 'timeStamp')
                 AND length(substr(q, instr(q, ':') + 1)) > 0)) THEN 'bad_query' END,
  CASE WHEN NOT star AND len(list_filter(names, lambda x: x = '' OR x NOT IN ('id', 'file', 'message', 'timeStamp'))) > 0 THEN 'unknown_field' END,
  CASE WHEN NOT star AND NOT list_contains(names, 'timeStamp') THEN 'missing_key' END,
  CASE WHEN "rows" < 1 THEN 'bad_rows' END,
  CASE WHEN interval_ms < 1 THEN 'bad_interval' END], lambda x: x IS NOT NULL))) AS problems
FROM c
"""


def checkpoint_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved positions of topics no longer configured, which no restart would read."""
    return topics.orphan_checkpoints(read_table(spark, data_dir, "topic_checkpoints"), read_table(spark, data_dir, "topics"))


CHECKPOINT_ORPHANS_SQL = """
SELECT topic_id, count(*) AS saves, max(saved_at) AS last_saved FROM topic_checkpoints
WHERE topic_id NOT IN (SELECT topic_id FROM topics) GROUP BY topic_id
"""


def redelivered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document versions the topic delivered more than once."""
    return profiles.redelivered(read_table(spark, data_dir, "doc_feed"))


REDELIVERED_DOCUMENTS_SQL = "SELECT id, version, count(*) AS deliveries FROM doc_feed GROUP BY id, version HAVING count(*) >= 2"


def topic_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that a topic's saved position has passed but that never arrived, to be delivered again."""
    configured = _topics(spark, data_dir)
    pos = _positions(spark, data_dir, configured)
    return arrivals.losses(read_table(spark, data_dir, "doc_feed"), read_table(spark, data_dir, "topic_arrivals"), configured, pos)


TOPIC_LOSSES_SQL = f"""
WITH p AS ({_POSITION_SQL})
SELECT DISTINCT t.topic_id, d.id, d.version FROM topics t JOIN p ON p.topic_id = t.topic_id
JOIN doc_feed d ON {duck_match('t.q', 'd')} AND d.version <= p.position
WHERE NOT EXISTS (SELECT 1 FROM topic_arrivals a WHERE a.topic_id = t.topic_id AND a.id = d.id AND a.version = d.version)
"""


def topic_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, how long after their event time documents arrived: median, 95th percentile and maximum."""
    tables = (read_table(spark, data_dir, name) for name in ("topics", "doc_feed", "topic_arrivals"))
    return arrivals.lag_report(*tables)


TOPIC_LAG_SQL = f"""
WITH a AS (SELECT topic_id, id, version, min(arrived_at) AS arrived FROM topic_arrivals GROUP BY ALL),
e AS (SELECT DISTINCT id, version, {duck_instant('"timeStamp"')} AS happened FROM doc_feed),
lags AS (SELECT topic_id, CAST(floor((epoch_us(arrived) - epoch_us(happened)) / 1000.0) AS BIGINT) AS ms
         FROM a JOIN e USING (id, version) WHERE arrived IS NOT NULL AND happened IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic_id ORDER BY ms) AS r, count(*) OVER (PARTITION BY topic_id) AS n FROM lags)
SELECT t.topic_id, t.interval_ms, count(ms) AS documents, min(ms) FILTER (r * 100 >= n * 50) AS median_ms,
  min(ms) FILTER (r * 100 >= n * 95) AS p95_ms, max(ms) AS max_ms
FROM topics t LEFT JOIN ranked USING (topic_id) GROUP BY t.topic_id, t.interval_ms
"""


def position_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's position as the version ranges that arrived; what is missing is sent and the new ranges are saved."""
    feed, arrived = read_table(spark, data_dir, "doc_feed"), read_table(spark, data_dir, "topic_arrivals")
    run = new_run_dir(spark, "position_ranges")
    due = materialize(topics.fanout(feed, _topics(spark, data_dir)))
    tables = version_ranges.RangeTables(f"{run}/ranges", f"{run}/sent")
    version_ranges.save_ranges(version_ranges.arrived_ranges(due, arrived), tables)
    before = version_ranges.read_ranges(spark, tables)
    version_ranges.restart(feed, due, arrived, tables)
    return before


POSITION_RANGES_SQL = f"""
WITH due AS (SELECT DISTINCT t.topic_id, d.id, d.version FROM topics t JOIN doc_feed d ON {duck_match('t.q', 'd')}),
here AS (SELECT DISTINCT topic_id, id, version, 1 AS here FROM topic_arrivals),
versions AS (SELECT topic_id, version, count(*) AS documents, count(*) > count(here) AS gap
             FROM due LEFT JOIN here USING (topic_id, id, version) GROUP BY ALL),
series AS (SELECT *, count_if(gap) OVER (PARTITION BY topic_id ORDER BY version) AS gaps FROM versions)
SELECT topic_id, min(version) AS first_version, max(version) AS last_version, sum(documents)::BIGINT AS documents
FROM series WHERE NOT gap GROUP BY topic_id, gaps
"""


def mirror_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that a topic's consumer holds at another version than it should, or should not hold at all.

    The run folder gets the documents to ``send`` again and the ids to ``remove``.
    """
    configured = _topics(spark, data_dir)
    feed, run = read_table(spark, data_dir, "doc_feed"), new_run_dir(spark, "mirror_reconcile")
    pos = _positions(spark, data_dir, configured)
    places = spark.createDataFrame([(t, p) for t, p in pos.items() if p is not None], "topic_id string, position long")
    reconcile.held_documents(read_table(spark, data_dir, "topic_arrivals"), places).write.parquet(f"{run}/held")
    reconcile.due_documents(feed, configured, pos).write.parquet(f"{run}/due")
    held, due = spark.read.parquet(f"{run}/held"), spark.read.parquet(f"{run}/due")
    reconcile.differences(held, due, ["topic_id", "id"]).write.parquet(f"{run}/differences")
    found = spark.read.parquet(f"{run}/differences")
    again = found.where("due_version IS NOT NULL").select("topic_id", "id", F.col("due_version").alias("version"))
    feed.join(again, ["id", "version"]).dropDuplicates(["topic_id", "id"]).write.parquet(f"{run}/send")
    found.where("due_version IS NULL").select("topic_id", "id").write.parquet(f"{run}/remove")
    return found


MIRROR_RECONCILE_SQL = f"""
WITH p AS ({_POSITION_SQL}),
newest AS (SELECT DISTINCT t.topic_id, d.id, d.version AS due_version, {duck_match('t.q', 'd')} AS matches
           FROM topics t JOIN p USING (topic_id) JOIN doc_feed d ON d.version <= p.position
           QUALIFY rank() OVER (PARTITION BY t.topic_id, d.id ORDER BY d.version DESC) = 1),
held AS (SELECT topic_id, id, max(version) AS held_version FROM topic_arrivals JOIN p USING (topic_id) JOIN topics USING (topic_id)
         WHERE version <= position GROUP BY ALL)
SELECT topic_id, id, held_version, due_version
FROM held FULL JOIN (SELECT topic_id, id, due_version FROM newest WHERE matches) USING (topic_id, id)
WHERE held_version IS DISTINCT FROM due_version
"""


def topic_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document versions of each topic, found through an index of the topics' patterns, however many there are."""
    return dispatch.dispatch(read_table(spark, data_dir, "doc_feed"), read_table(spark, data_dir, "topics"))


TOPIC_DISPATCH_SQL = TOPIC_FANOUT_SQL
