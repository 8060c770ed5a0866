"""Topics looked up in an index match the same documents as their patterns one by one."""

import re

from feedkeeper.operators.dispatch import dispatch
from feedkeeper.sources import schemas

DOCS = [
    ("d1", 1, "gateway/node-01/access.log", "FATAL disk 100% full", "2024"),
    ("d2", 2, "gateway/node-02/error.log", "a_b\\c\n(timeout) 💥 after", None),
    ("d3", 3, "pay/error.log", "", ""),
    ("d4", 4, None, None, "x*y"),
    ("d4", 4, None, None, "x*y"),
]
QUERIES = [
    "*", "*:*", None, "no colon", "level:ERROR", "file:*", "file:**", "message:", "timeStamp:x*y", "version:3", "version:*", "id:d*",
    "file:gateway/*", "file:*/error.log", "file:gateway/*/error.log", "file:pay/error.log", "file:g*g", "message:*100%*", "message:*100_*",
    "message:*a_b*", "message:*\\c*", "message:*💥*", "message:*💥 af*", "message:*)*(*", "message:*(time*after", "message:FATAL *full", "message:*LL*",
]


def matches(q, doc):
    if q in ("*", "*:*"):
        return True
    field, colon, pattern = (q or "").partition(":")
    value = dict(zip(schemas.DOCS.fieldNames(), doc)).get(field) if colon else None
    return value is not None and re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), str(value), re.S) is not None


def topics_of(spark, queries):
    return spark.createDataFrame([(f"t{k}", q) for k, q in enumerate(queries)], "topic_id string, q string")


def test_every_kind_of_pattern(spark):
    found = [tuple(r) for r in dispatch(spark.createDataFrame(DOCS, schemas.DOCS), topics_of(spark, QUERIES)).collect()]
    expected = {(f"t{k}", doc[0], doc[1]) for k, q in enumerate(QUERIES) for doc in DOCS if matches(q, doc)}
    assert set(found) == expected and len(found) == len(expected)


def test_very_many_topics_need_no_larger_plan(spark):
    many = [f"file:svc{k}/*" if k % 2 else f"message:*job {k} done*" for k in range(100_000)] + ["*"]
    docs = spark.createDataFrame([(f"d{k}", k, f"svc{k}/a.log", f"the job {k + 1} done.", None) for k in range(1, 2000, 97)], schemas.DOCS)
    found = dispatch(docs, topics_of(spark, many))
    names = {(r["topic_id"], r["version"]) for r in found.collect()}
    expected = {("t100000", k) for k in range(1, 2000, 97)}
    expected |= {(f"t{t}", k) for k in range(1, 2000, 97) for t in (k, k + 1) if (t == k) == bool(t % 2)}
    assert names == expected
    few = dispatch(docs, topics_of(spark, many[:2] + ["*"]))
    size = lambda df: len(df._jdf.queryExecution().optimizedPlan().treeString().splitlines())
    assert size(found) == size(few)


def test_no_topic_matches_nothing(spark):
    assert dispatch(spark.createDataFrame(DOCS, schemas.DOCS), topics_of(spark, [None])).count() == 0
