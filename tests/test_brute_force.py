"""Jobs without expected-result SQL, checked against plain-Python statements of the same result."""

import json
import os
import re

import duckdb
import pytest

from feedkeeper.functions.fields import parse_field_list
from feedkeeper.plans import raw, streams
from feedkeeper.sources import schemas


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _objects(path):
    rows = duckdb.sql(f"SELECT id, version, payload FROM read_parquet('{path}/raw_docs.parquet')").fetchall()
    out = []
    for rid, version, payload in rows:
        try:
            doc = json.loads(payload)
        except ValueError:
            doc = None
        out.append((rid, version, doc if isinstance(doc, dict) else None))
    return out


def test_raw_schema_inference_has_every_member_of_every_document(spark, folder):
    df = raw.raw_schema_inference(spark, folder)
    # Members that differ from another only in case have a number after their name.
    names = sorted(re.sub(r"_\d+$", "", name).lower() for name in df.columns[2:])
    expected = set()
    for _, _, doc in _objects(folder):
        if doc is not None:
            expected |= set(doc)
    assert names == sorted(name.lower() for name in expected)
    assert df.count() == len(_objects(folder))


def test_per_document_table_lists_each_document_members(spark, folder):
    got = {(r["id"], r["version"], r["doc_schema"]) for r in raw.per_document_table(spark, folder, n=1).collect()}
    by_doc = {}
    for rid, version, doc in _objects(folder):
        by_doc[(rid, version)] = doc
    for rid, version, doc_schema in got:
        doc = by_doc[(rid, version)]
        if doc is None:
            assert doc_schema is None
        else:
            inner = doc_schema[len("OBJECT<"):-1]
            assert all((f"{k}:" in inner or f"`{k}`:" in inner) for k in doc)


def _topic_matches(q, row):
    if q in ("*", "*:*"):
        return True
    if q is None or ":" not in q:
        return False
    field, pattern = q.split(":", 1)
    if field not in row or row[field] is None:
        return False
    regex = "".join(".*" if ch == "*" else re.escape(ch) for ch in pattern)
    return re.fullmatch(regex, str(row[field]), flags=re.S) is not None


def test_ingest_all_topics_matches_a_python_tracker_per_topic(spark, folder):
    got = {(r["topic_id"], r["ID"]): (r["version"], json.loads(r["payload"])) for r in streams.ingest_all_topics(spark, folder).collect()}
    con = duckdb.connect()
    topics = con.execute(f"SELECT topic_id, q, fl FROM read_parquet('{folder}/topics.parquet')").fetchall()
    cols = ["id", "version", "file", "message", "timeStamp"]
    select = ", ".join(f'"{c}"' for c in cols)
    feed = [dict(zip(cols, r)) for r in con.execute(f"SELECT {select} FROM read_parquet('{folder}/doc_feed.parquet')").fetchall()]
    expected = {}
    for topic_id, q, fl in topics:
        try:
            fields = parse_field_list(fl, schemas.DOC_FIELDS)
        except ValueError:
            continue
        if "timeStamp" not in fields:
            continue
        for row in feed:
            if row["timeStamp"] is None or not _topic_matches(q, row):
                continue
            payload = {f: row[f] for f in fields if row[f] is not None}
            text = json.dumps(payload, ensure_ascii=False, separators=(",", ":"))
            key = (topic_id, row["timeStamp"])
            cand = (row["version"], text, payload)
            if key not in expected or cand[:2] > expected[key][:2]:
                expected[key] = cand
    assert got == {k: (v[0], v[2]) for k, v in expected.items()}
