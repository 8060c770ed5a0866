"""Positions as version ranges: plain versions of the ranges, and restarts that stop on the way."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedkeeper.operators import version_ranges
from feedkeeper.operators.version_ranges import RangeTables, arrived_ranges, read_ranges, read_sent, restart, save_ranges, undelivered
from feedkeeper.sources import schemas

KEYS = "topic_id string, id string, version long"


def plain_ranges(due, arrivals):
    """Walk along each topic's versions one by one."""
    out = set()
    for topic in {t for t, _, _ in due}:
        versions = {}
        for t, i, v in due:
            if t == topic:
                versions.setdefault(v, set()).add(i)
        run = []
        for v in [*sorted(versions), None]:
            if v is not None and all((topic, i, v) in arrivals for i in versions[v]):
                run.append(v)
            elif run:
                out.add((topic, run[0], run[-1], sum(len(versions[x]) for x in run)))
                run = []
    return out


documents = st.sets(st.tuples(st.sampled_from("ab"), st.sampled_from("xyz"), st.integers(1, 12)), max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(due=documents, arrived=documents, later=documents)
def test_ranges_and_what_is_missing(spark, due, arrived, later):
    frame = lambda rows: spark.createDataFrame(sorted(rows), KEYS)
    ranges = arrived_ranges(frame(due), frame(arrived).union(frame(arrived)))
    assert {tuple(r) for r in ranges.collect()} == plain_ranges(due, arrived)
    # Documents that the feed gets later may lie inside ranges saved before.
    more = due | later
    missing = [tuple(r) for r in undelivered(frame(more), frame(arrived), ranges).collect()]
    assert sorted(missing) == sorted(more - arrived)


def feed_of(spark, versions):
    return spark.createDataFrame([(f"d{v}", v, "f", "m", "t") for v in versions] * 2, schemas.DOCS)


def test_restarts_send_late_and_lost_documents_once(spark, scratch, monkeypatch):
    tables = RangeTables(f"{scratch}/ranges", f"{scratch}/sent")
    due = lambda versions: spark.createDataFrame([("t", f"d{v}", v) for v in versions], KEYS)
    arrivals = due([10, 20, 40])
    save_ranges(arrived_ranges(due([10, 20, 30, 40]), arrivals), tables)
    assert [tuple(r)[1:] for r in read_ranges(spark, tables).orderBy("first_version").collect()] == [(10, 20, 2), (40, 40, 1)]

    def stop(*_):
        raise RuntimeError("made-up failure for the test, after the documents were written")

    with monkeypatch.context() as patch:
        patch.setattr(version_ranges, "save_ranges", stop)
        with pytest.raises(RuntimeError):
            restart(feed_of(spark, [10, 20, 30, 40]), due([10, 20, 30, 40]), arrivals, tables)
    known = [10, 15, 20, 30, 40]  # 15 is indexed late, inside a saved range
    for _ in range(2):
        restart(feed_of(spark, known), due(known), arrivals, tables)
    assert sorted(r["version"] for r in read_sent(spark, tables).collect()) == [15, 30]
    assert [tuple(r) for r in read_ranges(spark, tables).collect()] == [("t", 10, 40, 5)]
