"""The physical plans are the ones we want: pushed filters, one exchange, no Python in the hot path."""

import os

import pytest

from feedkeeper.operators import tracker
from feedkeeper.plans import collection, raw, replay, timestamps, topics
from feedkeeper.plans import tracker as tracker_jobs
from feedkeeper.sources.tables import read_table
from feedkeeper.streaming.topic import select_topic


def plan(df):
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_replay_range_reaches_the_scan(spark, sf):
    text = plan(replay.replay_pending(spark, sf))
    assert "PushedFilters: [IsNotNull(Created_DATE), GreaterThan(Created_DATE" in text


def test_lookup_is_a_pushed_equality(spark, sf):
    assert "EqualTo(ID," in plan(tracker_jobs.tracker_lookup(spark, sf))


def test_topic_prefix_reaches_the_scan(spark, sf):
    text = plan(select_topic(read_table(spark, sf, "doc_feed"), "file:gateway/*", ["id"]))
    assert "StringStartsWith(file,gateway/)" in text
    assert "ReadSchema: struct<id:string,version:bigint,file:string>" in text


def test_field_list_prunes_columns(spark, sf):
    assert "ReadSchema: struct<id:string,file:string>" in plan(collection.field_list(spark, sf))


def test_latest_per_key_has_one_exchange_after_partial_aggregation(spark, sf):
    text = plan(tracker.resolve(read_table(spark, sf, "tracker_log")))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_max(struct(version" in text


@pytest.mark.parametrize(
    "job",
    [collection.topic_filter, tracker_jobs.json_to_table, raw.extract_key, raw.raw_payload_flatten,
     timestamps.timestamp_normalize, topics.topic_fanout, tracker_jobs.tracker_rows],
)
def test_no_python_udf(spark, sf, job):
    text = plan(job(spark, sf))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("job", [topics.topic_fanout, topics.topic_backlog, topics.approx_distinct_keys])
def test_all_topics_in_one_scan_of_the_feed(spark, sf, job):
    text = plan(job(spark, sf))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "doc_feed.parquet" in line]
    assert len(scans) == 1
