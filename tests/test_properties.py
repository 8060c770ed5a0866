"""Properties checked against brute-force statements of the same result on small random inputs."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedkeeper.operators import topics, tracker
from feedkeeper.operators.ranking import global_row_number, max_before
from feedkeeper.sources import schemas

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

tracker_row = st.tuples(st.sampled_from(["k1", "k2", "k3", " k1", ""]), st.integers(0, 5), st.sampled_from(['{"a":1}', '{"a":2}', '{"b":"x"}']))


def brute_resolve(rows):
    best = {}
    for key, version, payload in rows:
        cur = best.get(key)
        if cur is None or (version, payload) > cur:
            best[key] = (version, payload)
    return sorted((k, v, p) for k, (v, p) in best.items())


@SETTINGS
@given(st.lists(tracker_row, min_size=1, max_size=30), st.integers(1, 4), st.randoms())
def test_any_split_order_or_repetition_gives_the_same_tracker(spark, rows, splits, rnd):
    import tempfile

    path = tempfile.mkdtemp(prefix="feedkeeper-prop-")
    shuffled = rows + rnd.sample(rows, k=len(rows) // 2)
    rnd.shuffle(shuffled)
    size = max(1, len(shuffled) // splits)
    for start in range(0, len(shuffled), size):
        part = [(k, "metadata", p, v) for k, v, p in shuffled[start:start + size]]
        tracker.append(spark.createDataFrame(part, schemas.TRACKER), path)
    got = sorted((r["ID"], r["version"], r["payload"]) for r in tracker.read(spark, path).collect())
    assert got == brute_resolve(rows)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 3)), min_size=0, max_size=60, unique=True), st.integers(1, 7))
def test_pages_cover_every_row_once_in_order(spark, keys, size):
    rows = [(f"id{i}", v, "gateway/x", "m", "t") for v, i in keys]
    feed = spark.createDataFrame(rows + rows[:5], schemas.DOCS)
    got = {(r["id"], r["version"]): r["page"] for r in topics.pages(feed, "file:gateway/*", size).collect()}
    ordered = sorted({(v, f"id{i}") for v, i in keys})
    assert got == {(i, v): n // size + 1 for n, (v, i) in enumerate(ordered)}


@SETTINGS
@given(st.lists(st.tuples(st.integers(-5, 30), st.one_of(st.none(), st.integers(0, 100))), min_size=0, max_size=50))
def test_max_before_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(i, o, v) for i, (o, v) in enumerate(rows)], "rid int, o bigint, v bigint")
    got = {r["rid"]: r["m"] for r in max_before(df, "o", "v", "m", num_ranges=3).collect()}
    for i, (o, _) in enumerate(rows):
        seen = [v for (o2, v) in rows if o2 < o and v is not None]
        assert got[i] == (max(seen) if seen else None)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 9)), unique=True, max_size=50), st.integers(1, 5))
def test_global_row_number_matches_sorting(spark, keys, ranges):
    df = spark.createDataFrame(keys, "a bigint, b bigint")
    got = {(r["a"], r["b"]): r["n"] for r in global_row_number(df, ["a", "b"], "n", num_ranges=ranges).collect()}
    assert got == {k: n + 1 for n, k in enumerate(sorted(keys))}


@SETTINGS
@given(st.lists(st.sampled_from(["svc/a/error.log", "svc/b/app.log", "gateway/x", None]), max_size=30))
def test_fanout_agrees_with_each_topic_alone(spark, files):
    rows = [(f"id{i}", i, f, "m", "t") for i, f in enumerate(files)]
    feed = spark.createDataFrame(rows + rows[:3], schemas.DOCS)
    conf = [topics.Topic("e", "file:*/error.log", "*"), topics.Topic("all", "*:*", "*"), topics.Topic("g", "file:gateway/*", "*")]
    got = defaultdict(set)
    for r in topics.fanout(feed, conf).collect():
        got[r["topic_id"]].add(r["id"])
    assert got["all"] == {r[0] for r in rows}
    assert got["e"] == {r[0] for r in rows if r[2] and r[2].endswith("/error.log")}
    assert got["g"] == {r[0] for r in rows if r[2] and r[2].startswith("gateway/")}


def test_a_hot_leading_value_is_split_across_ranges(spark):
    """Two thirds of the rows share one version; ranges still cut them apart by id, and ranks stay exact."""
    from feedkeeper.operators.ranking import with_range_block

    keys = [(5, f"id{i:04d}") for i in range(400)] + [(v, "x") for v in range(200)]
    df = spark.createDataFrame(keys, "version bigint, id string")
    blocks = with_range_block(df, ["version", "id"], num_ranges=8)
    hot_blocks = blocks.where("version = 5").select("__block").distinct().count()
    assert hot_blocks >= 4
    got = {(r["version"], r["id"]): r["n"] for r in global_row_number(df, ["version", "id"], "n", num_ranges=8).collect()}
    assert got == {k: n + 1 for n, k in enumerate(sorted(set(keys)))}


json_value = st.recursive(
    st.none() | st.booleans() | st.integers(-10**12, 10**12) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=5), inner, max_size=3),
    max_leaves=6,
)


def python_reason(text):
    import json

    try:
        doc = json.loads(text)
    except ValueError:
        return "malformed_json", None
    if not isinstance(doc, dict):
        return "malformed_json", None
    if doc.get("timeStamp") is None:
        return "missing_key", None
    if not isinstance(doc["timeStamp"], str):
        return "non_string_key", None
    return None, doc["timeStamp"]


@SETTINGS
@given(st.lists(st.one_of(
    st.dictionaries(st.sampled_from(["timeStamp", "timestamp", "file", "x"]), json_value, max_size=4),
    json_value,
), min_size=1, max_size=25), st.booleans())
def test_classification_agrees_with_python_json(spark, docs, cut):
    import json

    from feedkeeper.operators import documents

    texts = [json.dumps(d, ensure_ascii=bool(i % 2)) for i, d in enumerate(docs)]
    if cut:
        texts = [t[:-1] if i % 3 == 0 and len(t) > 1 else t for i, t in enumerate(texts)]
    raw = spark.createDataFrame([(f"r{i}", i, t) for i, t in enumerate(texts)], schemas.RAW_DOCS)
    got = {r["id"]: (r["reason"], r["doc_key"]) for r in documents.classify(raw).collect()}
    assert got == {f"r{i}": python_reason(t) for i, t in enumerate(texts)}


def python_instant(text):
    """Plain-Python reading of the accepted timestamp spellings, as UTC wall clock."""
    import re

    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})", t, flags=re.A)
    if m:
        y, mo, d, h, mi, s, frac, zone = m.groups()
        try:
            base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
        except ValueError:
            return None
        if zone == "Z":
            return base
        sign = -1 if zone[0] == "-" else 1
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 23 or om > 59:
            return None
        return base - sign * dt.timedelta(hours=oh, minutes=om)
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", t, flags=re.A)
    if m:
        try:
            return dt.datetime(*map(int, m.groups()))
        except ValueError:
            return None
    if re.fullmatch(r"\d{13}", t, flags=re.A):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(t))
    return None


spelling = st.builds(
    lambda d, frac, zone, form, pad: (
        (" " * pad)
        + (
            d.strftime("%Y-%m-%dT%H:%M:%S") + (("." + frac) if frac else "") + zone
            if form == 0
            else d.strftime("%Y-%m-%d %H:%M:%S") if form == 1 else str(int((d - dt.datetime(1970, 1, 1)).total_seconds() * 1000)).zfill(13)
        )
        + (" " * pad)
    ),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2200, 1, 1)),
    st.sampled_from(["", "1", "12", "123456", "1234567"]),
    st.sampled_from(["Z", "+05:30", "-01:00", "+23:59", "+24:00", ""]),
    st.integers(0, 2),
    st.integers(0, 1),
)


@SETTINGS
@given(st.lists(st.one_of(spelling, st.text(max_size=12)), min_size=1, max_size=30))
def test_normalize_instant_agrees_with_python(spark, texts):
    from pyspark.sql import functions as F

    from feedkeeper.functions.timestamps import normalize_instant

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", normalize_instant(F.col("t")).alias("v")).collect()}
    assert got == {i: python_instant(t) for i, t in enumerate(texts)}
