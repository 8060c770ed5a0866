"""Hand-built rows for the cases where a wrong reading of the semantics shows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedkeeper.functions import payloads, query, timestamps
from feedkeeper.functions.fields import parse_field_list
from feedkeeper.operators import documents, replay, topics, tracker
from feedkeeper.operators.latest import latest_per_key
from feedkeeper.sources import schemas


def docs(spark, rows):
    return spark.createDataFrame(rows, schemas.DOCS)


def test_newer_version_survives_a_later_stale_write(spark, scratch):
    path = f"{scratch}/tracker"
    tracker.create(spark, path)
    tracker.append(tracker.tracker_rows(docs(spark, [("a", 2, "f", "new", "k")])), path)
    tracker.append(tracker.tracker_rows(docs(spark, [("a", 1, "f", "old", "k")])), path)
    (row,) = tracker.read(spark, path).collect()
    assert row["version"] == 2 and json.loads(row["payload"])["message"] == "new"


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_tie_on_version_goes_to_greater_payload_under_any_partitioning(spark, parts):
    rows = spark.createDataFrame(
        [("k", "metadata", '{"a":"x"}', 5), ("k", "metadata", '{"a":"y"}', 5), ("k", "metadata", '{"a":"z"}', 4)],
        schemas.TRACKER,
    ).repartition(parts)
    (row,) = tracker.resolve(rows).collect()
    assert row["payload"] == '{"a":"y"}'


def test_two_spellings_of_one_instant_are_two_keys(spark):
    feed = docs(spark, [("a", 1, None, None, "2024-01-01T00:00:00Z"), ("b", 2, None, None, "2024-01-01T00:00:00.000Z")])
    assert tracker.resolve(tracker.tracker_rows(feed)).count() == 2


def test_special_characters_survive_the_json_round_trip(spark):
    # Made-up message for the test, mixing quoting and escaping hazards.
    message = "it's \"quoted\" \\ back\\slash\nnew line\ttab é 中文 😀"
    feed = docs(spark, [("a", 1, "f'ile", message, "")])
    (row,) = tracker.tracker_rows(feed).collect()
    assert json.loads(row["payload"]) == {"id": "a", "file": "f'ile", "message": message, "timeStamp": ""}
    back = documents.json_to_table(tracker.tracker_rows(feed), "payload", keep=("ID",), order=schemas.DOC_FIELDS)
    assert back.collect()[0]["message"] == message


def test_null_fields_are_left_out_of_the_payload(spark):
    (row,) = docs(spark, [("a", 1, None, "m", "t")]).select(payloads.to_payload(schemas.DOC_FIELDS)).collect()
    assert json.loads(row[0]) == {"id": "a", "message": "m", "timeStamp": "t"}


# Made-up schemaless documents for the test; several are deliberately malformed JSON.
RAW = [
    ("r1", 1, '{"timeStamp": "k1", "file": "f"}', None),
    ("r2", 2, '{"timestamp": "k2"}', "missing_key"),  # case matters
    ("r3", 3, '{"timeStamp": null}', "missing_key"),
    ("r4", 4, '{"timeStamp": 17}', "non_string_key"),
    ("r5", 5, '{"timeStamp": ["a"]}', "non_string_key"),
    ("r6", 6, '{"timeStamp": {"a": 1}}', "non_string_key"),
    ("r7", 7, '{"timeStamp": true}', "non_string_key"),
    ("r8", 8, "{'timeStamp': 'k'}", "malformed_json"),
    ("r9", 9, '{"timeStamp": "k", "message": "cut', "malformed_json"),
    ("r10", 10, '["timeStamp"]', "malformed_json"),
    ("r11", 11, '{"timeStamp": "k"} trailing', "malformed_json"),
    ("r12", 12, '{"timeStamp": "\\u00e9t\\u00e9"}', None),
    ("r13", 13, '  {"timeStamp": ""}\n', None),
    ("r14", 14, "", "malformed_json"),
]


def test_classify_reasons_and_keys(spark):
    raw = spark.createDataFrame([r[:3] for r in RAW], schemas.RAW_DOCS)
    got = {r["id"]: (r["reason"], r["doc_key"]) for r in documents.classify(raw).collect()}
    for rid, _, _, reason in RAW:
        assert got[rid][0] == reason, rid
    assert got["r1"][1] == "k1" and got["r12"][1] == "été" and got["r13"][1] == ""
    assert all(got[r[0]][1] is None for r in RAW if r[3] is not None)


def test_accepted_plus_rejected_is_the_input(spark):
    raw = spark.createDataFrame([r[:3] for r in RAW], schemas.RAW_DOCS)
    c = documents.classify(raw)
    assert documents.rejects(c).count() + documents.accepted_tracker_rows(c).count() == len(RAW)


def test_field_list_parsing():
    assert parse_field_list(" id , file ", schemas.DOC_FIELDS) == ["id", "file"]
    assert parse_field_list("*", schemas.DOC_FIELDS) == list(schemas.DOC_FIELDS)
    for bad in ("id,,file", "id,timestamp", "id,*"):
        with pytest.raises(ValueError):
            parse_field_list(bad, schemas.DOC_FIELDS)


def test_lookup_value_is_never_sql(spark):
    status = spark.createDataFrame([("a", "r", None, "0", "0"), ("x' OR '1'='1", "hit", None, "1", "1")], schemas.STATUS)
    assert replay.lookup(status, "x' OR '1'='1").collect()[0]["replay"] == "hit"
    assert replay.lookup(status, "b' OR '1'='1").count() == 0


def _status(spark, rows):
    return spark.createDataFrame(rows, schemas.STATUS)


def test_pending_bounds_are_exclusive_and_null_dates_never_qualify(spark):
    lo, hi = dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 20)
    status = _status(
        spark,
        [("on_lo", None, lo, "0", "0"), ("on_hi", None, hi, "0", "0"), ("null", None, None, "0", "0"),
         ("in", None, dt.datetime(2024, 1, 15), "0", "1")],
    )
    assert {r["ID"] for r in replay.pending(status, lo, hi).collect()} == {"in"}
    assert replay.pending(status, hi, lo).count() == 0
    assert replay.pending(status, lo, lo).count() == 0
    with pytest.raises(ValueError):
        replay.pending(status, "not a date", hi)


def test_pending_flag_combinations(spark):
    t = dt.datetime(2024, 1, 15)
    rows = [
        ("zero_null", None, t, "0", None), ("one_empty", None, t, "1", ""), ("one_null", None, t, "1", None),
        ("null_null", None, t, None, None), ("padded", None, t, " 0", "0 "), ("n", None, t, "N", "1"),
    ]
    status = _status(spark, rows)
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    assert {r["ID"] for r in replay.pending(status, lo, hi).collect()} == {"zero_null", "one_empty"}
    assert {r["ID"] for r in replay.pending(status, lo, hi, null_is_pending=True).collect()} == {
        "zero_null", "one_empty", "one_null", "null_null"}


def test_daily_pending_skips_midnight(spark):
    status = _status(
        spark,
        [("midnight", None, dt.datetime(2024, 3, 5), "0", "0"), ("noon", None, dt.datetime(2024, 3, 5, 12), "0", "0"),
         ("april", None, dt.datetime(2024, 4, 1, 1), "0", "0"), ("last", None, dt.datetime(2024, 3, 31, 23, 59), "", "1")],
    )
    got = {(r["day"], r["ID"]) for r in replay.pending_by_day(status, 2024, 3).collect()}
    assert got == {(dt.date(2024, 3, 5), "noon"), (dt.date(2024, 3, 31), "last")}


def test_union_type_clash_names_the_column(spark):
    a = spark.createDataFrame([("x",)], "tags string")
    b = spark.createDataFrame([(["x"],)], "tags array<string>")
    with pytest.raises(ValueError, match="tags"):
        documents.union_snapshot(a, b)


def test_union_fills_missing_columns_with_null(spark):
    a = spark.createDataFrame([("1", "f")], "id string, file string")
    b = spark.createDataFrame([("2", 5)], "id string, version bigint")
    rows = sorted(documents.union_snapshot(a, b).collect(), key=lambda r: r["id"])
    assert rows[0]["version"] is None and rows[1]["file"] is None


def test_empty_input_keeps_the_full_schema(spark):
    empty = docs(spark, [])
    out = tracker.resolve(tracker.tracker_rows(empty))
    assert out.count() == 0 and out.schema.fieldNames() == ["ID", "kind", "payload", "version"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-10T02:30:00Z", dt.datetime(2024, 3, 10, 2, 30)),  # inside a daylight-saving gap
        ("2024-03-10T02:30:00.5Z", dt.datetime(2024, 3, 10, 2, 30, 0, 500000)),
        ("2024-03-10T02:30:00.123456Z", dt.datetime(2024, 3, 10, 2, 30, 0, 123456)),
        ("2024-03-10T02:30:00+05:30", dt.datetime(2024, 3, 9, 21, 0)),
        ("2024-03-10T02:30:00.25-01:00", dt.datetime(2024, 3, 10, 3, 30, 0, 250000)),
        ("  2024-03-10 02:30:00 ", dt.datetime(2024, 3, 10, 2, 30)),
        ("1710037800000", dt.datetime(2024, 3, 10, 2, 30)),
        ("1710037800123", dt.datetime(2024, 3, 10, 2, 30, 0, 123000)),
        ("2024-02-30T00:00:00Z", None),
        ("2024-03-10T24:00:00Z", None),
        ("2024-03-10T10:00:60Z", None),
        ("2024-03-10T10:00:00.1234567Z", None),
        ("2024-03-10 10:00:00Z", None),
        ("2024-03-10T10:00:00", None),
        ("0000-00-00T00:00:00Z", None),
        ("171003780000", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_normalize_instant(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(timestamps.normalize_instant(F.col("t"))).collect()[0][0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-16T10:50:55Z", dt.datetime(2024, 3, 16, 10, 50, 55)),
        ("2024-03-16T10:50:55.000Z", None),
        (" 2024-03-16T10:50:55Z", None),
        ("2024-03-16 10:50:55", None),
        ("2024-03-16T10:50:55+00:00", None),
        ("2023-02-29T00:00:00Z", None),
        ("yesterday", None),
    ],
)
def test_parse_iso_z_is_strict(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(timestamps.parse_iso_z(F.col("t"))).collect()[0][0] == expected


def test_format_wall_clock_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5, 999999),), (dt.datetime(1970, 1, 1),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(timestamps.format_wall_clock(F.col("t"))).collect()] == [
        "2024-03-10 02:30:05", "1970-01-01 00:00:00"]


def test_text_forms(spark):
    cases = {None: "null", "": "empty", " 2024-01-01T00:00:00Z": "padded", "2024-01-01T00:00:00Z": "iso_z",
             "9999-99-99T99:99:99.1Z": "iso_fraction", "2024-01-01T00:00:00+02:00": "iso_offset",
             "2024-01-01 00:00:00": "space_no_zone", "1710037800000": "epoch_millis", "null": "other"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", timestamps.text_form(F.col("t"))).collect()}
    assert got == cases


def test_topic_queries(spark):
    df = docs(spark, [
        ("a", 1, "svc/h/error.log", "x", "t"), ("b", 2, "svc/h/error.log ", "x", "t"), ("c", 3, "Svc/h/error.log", "x", "t"),
        ("d", 4, None, "x", "t"), ("e", 5, "100%_done", "x", "t"), ("f", 6, "100xydone", "x", "t")])

    def ids(q):
        return sorted(r["id"] for r in df.where(query.topic_predicate(q, df.columns)).collect())

    assert ids("*") == ids("*:*") == ["a", "b", "c", "d", "e", "f"]
    assert ids("file:svc/*") == ["a", "b"]
    assert ids("file:*/error.log") == ["a", "c"]
    assert ids("file:100%_done") == ["e"]
    assert ids("file:100*done") == ["e", "f"]
    assert ids("level:ERROR") == [] and ids("nonsense") == [] and ids(None) == []


def test_config_problems(spark):
    t = spark.createDataFrame(
        [("ok", "c", "file:*/x", "id,timeStamp", 5, 10, "k"), ("star", "c", "*", "*", 1, 1, "k"),
         ("bad", "c", "level:ERROR", "id,,timestamp", 0, 0, "k"), ("empty_pattern", "c", "file:", "timeStamp", 1, 1, "k"),
         ("mixed_star", "c", "*:*", "*,id", 1, 1, "k")],
        schemas.TOPICS,
    )
    got = {r["topic_id"]: r["problems"] for r in topics.config_problems(t).collect()}
    assert got == {"ok": [], "star": [], "bad": ["bad_interval", "bad_query", "bad_rows", "missing_key", "unknown_field"],
                   "empty_pattern": ["bad_query"], "mixed_star": ["missing_key", "unknown_field"]}


def test_positions_take_latest_save_then_greatest_version(spark):
    cp = spark.createDataFrame(
        [("t", 5, dt.datetime(2024, 1, 2)), ("t", 9, dt.datetime(2024, 1, 1)), ("t", 7, dt.datetime(2024, 1, 2))],
        schemas.TOPIC_CHECKPOINTS,
    )
    assert topics.load_positions(cp, ["t", "none"]) == {"t": 7, "none": None}


def test_latest_per_key_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "b"), ("k", 3, "c"), ("j", 2, "d")], "key string, v bigint, p string")
    got = {r["key"]: r["p"] for r in latest_per_key(df, "key", ["v", "p"]).collect()}
    assert got == {"k": "c", "j": "d"}


def test_lookup_and_range_replay_never_return_superseded_rows(spark):
    log = spark.createDataFrame(
        [("2024-03-11T00:00:00Z", "metadata", '{"v":1}', 1), ("2024-03-11T00:00:00Z", "metadata", '{"v":2}', 2),
         ("junk", "metadata", '{"v":3}', 3), ("2024-03-12T00:00:00Z", "metadata", '{"v":4}', 4)],
        schemas.TRACKER,
    )
    assert [r["version"] for r in tracker.lookup(log, "2024-03-11T00:00:00Z").collect()] == [2]
    got = tracker.range_replay(log, "2024-03-10T00:00:00", "2024-03-12T00:00:00").collect()
    assert [(r["ID"], r["version"]) for r in got] == [("2024-03-11T00:00:00Z", 2)]
    assert [r["ID"] for r in tracker.bad_keys(log).collect()] == ["junk"]


def test_jdbc_merge_statement_refuses_odd_names():
    from feedkeeper.sources import jdbc

    sql = jdbc.merge_statement("TRACKER", "TRACKER_STAGE_1")
    assert sql.startswith("MERGE INTO TRACKER t USING TRACKER_STAGE_1 s ON t.ID = s.ID")
    assert "s.VERSION > t.VERSION" in sql
    for bad in ("t; DROP TABLE x", "a-b", "x' OR '1'='1", ""):
        with pytest.raises(ValueError):
            jdbc.check_identifier(bad)


def test_variant_schema_translation(spark):
    from pyspark.sql import types as T

    got = documents.variant_schema_to_spark(
        "OBJECT<`a OBJECT<`: STRING, line: BIGINT, meta: OBJECT<ratio: DECIMAL(4,4)>, tags: ARRAY<STRING>, ts: VARIANT, z: VOID>"
    )
    assert got == T.StructType([
        T.StructField("a OBJECT<", T.StringType()), T.StructField("line", T.LongType()),
        T.StructField("meta", T.StructType([T.StructField("ratio", T.DoubleType())])),
        T.StructField("tags", T.ArrayType(T.StringType())), T.StructField("ts", T.StringType()),
        T.StructField("z", T.StringType())])


def test_inferred_schema_reads_every_member(spark):
    raw = spark.createDataFrame(
        [("a", 1, '{"f": "x", "n": 1, "m": {"k": 1.5}}'), ("b", 2, '{"f": 2, "t": ["u"]}'), ("c", 3, "{bad")], schemas.RAW_DOCS)
    out = {r["id"]: r for r in documents.json_to_table(raw, "payload", keep=("id",)).collect()}
    assert out["a"]["f"] == "x" and out["b"]["f"] == "2" and out["a"]["m"]["k"] == 1.5
    assert out["b"]["t"] == ["u"] and out["c"]["f"] is None


def test_positions_are_saved_in_utc(spark, scratch):
    import datetime as _dt

    from feedkeeper.streaming.positions import read_positions, save_positions

    save_positions(spark.createDataFrame([("t", 5)], "topic_id string, checkpoint_version bigint"), f"{scratch}/s", "x")
    (row,) = read_positions(spark, f"{scratch}/s").collect()
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    assert abs((now - row["saved_at"]).total_seconds()) < 120 and row["checkpoint_version"] == 5


def test_paging_with_cursors_walks_the_whole_feed_once(spark):
    rows = [(f"d{i % 9}", v, "f", "m", "t") for i, v in enumerate([5, 1, 9, 3, 3, 7, 2, 8, 6, 4, 10, 11])]
    feed = spark.createDataFrame(rows + rows[:4], schemas.DOCS)
    seen, cursor = [], None
    while True:
        page = topics.page(feed, cursor, rows=5)
        got = [(r["version"], r["id"]) for r in page.collect()]
        if not got:
            break
        seen += got
        cursor = topics.next_cursor(page)
    assert seen == sorted({(v, i) for i, v, *_ in rows})


def test_collection_from_json_lines_with_declared_schema(spark, scratch):
    from feedkeeper.sources.collection import read_collection

    rows = [{"id": "a", "version": 1, "file": "f", "message": "m", "timeStamp": "t"}, {"id": "b", "version": 2}]
    with open(f"{scratch}/docs.json", "w") as out:
        out.write("\n".join(json.dumps(r) for r in rows))
    df = read_collection(spark, f"{scratch}/docs.json", fields=" file , id ", schema=schemas.DOCS, fmt="json")
    assert df.columns == ["file", "id"] and sorted(df.collect(), key=lambda r: r["id"]) == [("f", "a"), (None, "b")]
    with pytest.raises(ValueError):
        read_collection(spark, f"{scratch}/docs.json", fields="id,nope", schema=schemas.DOCS, fmt="json")


def test_compaction_writes_one_row_per_key_and_leaves_the_source(spark, scratch):
    src, dst = f"{scratch}/tracker", f"{scratch}/compacted"
    for version in (1, 3, 2):
        rows = [("k", "metadata", f'{{"v":{version}}}', version), (f"k{version}", "metadata", "{}", version)]
        tracker.append(spark.createDataFrame(rows, schemas.TRACKER), src)
    before = tracker.read_rows(spark, src).count()
    compacted = tracker.compact(spark, src, dst)
    assert sorted((r["ID"], r["version"]) for r in compacted.collect()) == [("k", 3), ("k1", 1), ("k2", 2), ("k3", 3)]
    assert tracker.read_rows(spark, src).count() == before == 6
    with pytest.raises(ValueError):
        tracker.compact(spark, src, src)


def test_member_names_of_any_spelling_are_read(spark):
    # Made-up document whose member names hold spaces, dots and both quote characters.
    both = "it's \"q\""
    doc = {"a b": 1, "x.y": "dot", both: "both", "m": {"in ner": [1.5]}}
    raw = spark.createDataFrame([("r", 1, json.dumps(doc))], schemas.RAW_DOCS)
    row = documents.json_to_table(raw, "payload", keep=("id",)).collect()[0].asDict()
    assert row["a b"] == 1 and row["x.y"] == "dot" and row[both] == "both"
    assert row["m"]["in ner"] == [1.5]
