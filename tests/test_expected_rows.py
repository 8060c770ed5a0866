"""Results of small hand-written tables, with the expected rows written out."""

import datetime

import pytest

from feedkeeper.operators import arrivals, history, profiles, replay, topics, tracker
from feedkeeper.sources import schemas

T1, T2, T3 = "2024-01-01T10:00:00Z", "2024-01-01T11:00:00Z", "2024-01-01T14:00:00Z"


@pytest.fixture
def docs(spark):
    return lambda *rows: spark.createDataFrame([(i, v, f, m, t) for i, v, f, m, t in rows], schemas.DOCS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_history_names_what_changed(docs):
    table = docs(
        ("a", 1, "f", "m", T1), ("a", 1, "f", "m", T1), ("a", 3, "f", None, T2), ("a", 2, "f", "m", T1), ("b", 5, None, "", None)
    )
    assert rows(history.document_history(table)) == [
        ("a", 1, "f", "m", T1, 2, None),
        ("a", 2, "f", "m", T1, 3, []),
        ("a", 3, "f", None, T2, None, ["message", "timeStamp"]),
        ("b", 5, None, "", None, None, None),
    ]


def test_outdated_entries_name_the_current_key(docs):
    table = docs(("a", 1, "f", "m", T1), ("a", 2, "f", "m", T2), ("b", 3, "f", "m", T3), ("b", 4, "f", "m", None), ("c", 5, "f", "m", T2))
    assert rows(history.outdated_entries(table)) == [(T1, "a", 1, 2, T2), (T3, "b", 3, 4, None)]


def test_shadowed_and_colliding_documents(docs):
    table = docs(("a", 1, "f", "m", T1), ("b", 2, "f", "m", T1), ("b", 2, "f", "m", T1), ("c", 3, "f", "m", T2), ("c", 4, "f", "m", None))
    assert rows(profiles.shadowed(table)) == [("a", 1, T1, "b", 2)]
    assert rows(profiles.key_collisions(table)) == [(T1, 2, 2)]


def test_changes_since_the_snapshot(docs):
    snapshot = docs(("a", 1, "f", "m", T1), ("b", 2, "f", "m", T1), ("c", 9, "f", "m", T1))
    feed = docs(("a", 1, "f", "m", T1), ("b", 3, "f", "m", T1), ("c", 4, "f", "m", T1), ("d", 5, "f", "m", T1))
    assert rows(profiles.changed_since(snapshot, feed)) == [("b", 2, 3, "updated"), ("d", None, 5, "new")]


def test_merge_changes_and_stale_upserts(spark, docs):
    held = spark.createDataFrame([(T1, "metadata", "{}", 5), (T2, "metadata", "{}", 5)], schemas.TRACKER)
    feed = docs(("a", 4, "f", "m", T1), ("b", 6, "f", "m", T2), ("c", 7, "f", "m", T3), ("d", 5, "f", "m", T1))
    shaped = tracker.tracker_rows(feed)
    assert rows(tracker.changes(held, shaped)) == [(T2, 5, 6), (T3, None, 7)]
    assert rows(tracker.stale(held, feed)) == [("a", 4, T1, 5), ("d", 5, T1, 5)]


def test_late_arrivals_are_behind_earlier_versions(docs):
    table = docs(("a", 1, "f", "m", T3), ("b", 2, "f", "m", T1), ("c", 3, "f", "m", "2024-01-01T13:00:00Z"), ("d", 4, "f", "m", "junk"))
    assert rows(profiles.late_arrivals(table)) == [("b", 2, datetime.datetime(2024, 1, 1, 10), 4 * 3600)]


def test_backlog_and_new_positions_count_versions_once(docs):
    feed = docs(("a", 1, "x", "m", T1), ("a", 2, "x", "m", T1), ("a", 2, "x", "m", T1), ("b", 3, "y", "m", T1))
    configured = [topics.Topic("all", "*", "*"), topics.Topic("x", "file:x", "*"), topics.Topic("none", "level:x", "*")]
    saved = {"all": 1, "x": 2}
    assert rows(topics.backlog(feed, configured, saved)) == [("all", 1, 2), ("none", None, 0), ("x", 2, 0)]
    assert rows(topics.advance(feed, configured, saved)) == [("all", 3, 2)]
    assert rows(topics.backlog(feed, [], {})) == []


def test_page_fills_up_behind_many_repeats(docs):
    feed = docs(*[("a", 1, "f", "m", T1)] * 9, ("b", 2, "f", "m", T1), ("c", 3, "f", "m", T1))
    assert [r["id"] for r in topics.page(feed, rows=2).collect()] == ["a", "b"]
    assert [r["id"] for r in topics.page(feed, after=1, rows=5).collect()] == ["b", "c"]


def test_losses_and_lags_of_topics(spark, docs):
    feed = docs(("a", 1, "x", "m", T1), ("b", 2, "x", "m", T1), ("b", 2, "x", "m", T1), ("c", 3, "x", "m", "junk"), ("d", 9, "x", "m", T1))
    at = datetime.datetime(2024, 1, 1, 10)
    second = datetime.timedelta(seconds=1)
    arrived = spark.createDataFrame(
        [("t", "a", 1, at + 90 * second), ("t", "a", 1, at + 5 * second), ("t", "a", 1, None), ("t", "c", 3, None), ("u", "b", 2, at - second)]
        + [("t", "d", 9, at + 100 * second)],
        schemas.TOPIC_ARRIVALS,
    )
    configured = [topics.Topic(name, "*", "*") for name in ("t", "u", "v")]
    assert rows(arrivals.losses(feed, arrived, configured, {"t": 3, "u": 2})) == [("t", "b", 2), ("u", "a", 1)]
    settings = spark.createDataFrame([(name, "c", "*", "*", 1, 10, "p") for name in ("t", "u", "v")], schemas.TOPICS)
    assert rows(arrivals.lag_report(settings, feed, arrived)) == [
        ("t", 10, 2, 5_000, 100_000, 100_000), ("u", 10, 1, -1_000, -1_000, -1_000), ("v", 10, 0, None, None, None)
    ]


def test_documents_of_pending_files(spark, docs):
    made = datetime.datetime(2024, 1, 1, 5)
    entries = [
        ("e1", '{"source": "x"}', made, "0", "1"), ("e2", '{"source": "x"}', made, "", None), ("e3", '{"source": "y"}', made, "1", "1"),
        ("e4", "not JSON", made, "0", "0"),
    ]
    wanted = replay.pending_sources(spark.createDataFrame(entries, schemas.STATUS), "2024-01-01", "2024-01-02")
    assert rows(wanted) == [("e1", "x", "2024-01-01"), ("e2", "x", "2024-01-01"), ("e4", None, "2024-01-01")]
    table = docs(
        ("a", 1, "x", "m", T1), ("b", 1, "x", "m", T1), ("b", 2, "y", "m", T1), ("c", 1, "x", "m", "2024-01-02T00:00:00Z"), ("d", 1, None, "m", T1)
    )
    assert rows(replay.documents_to_resend(table, wanted)) == [("a", 1, "x", "m", T1)]
