"""Comparison helpers: results as multisets of normalised rows."""

import datetime
import decimal
import json
from collections import Counter

import duckdb

TABLES = ("log_docs", "doc_feed", "raw_docs", "tracker_log", "replay_status", "topics", "topic_checkpoints", "topic_arrivals")


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, str) and value.startswith("{"):
        try:
            return ("json", json.dumps(json.loads(value), sort_keys=True))
        except ValueError:
            return value
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df):
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql):
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(ours: Counter, expected: Counter):
    missing = list((expected - ours).elements())[:3]
    extra = list((ours - expected).elements())[:3]
    assert ours == expected, f"{sum(ours.values())} rows vs {sum(expected.values())}; missing {missing}; extra {extra}"


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
