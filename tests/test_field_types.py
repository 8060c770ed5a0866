"""The field catalogue equals one made with Python's JSON reader, document by document."""

import json
import os

from feedkeeper.operators.field_types import field_types
from feedkeeper.plans import raw
from feedkeeper.sources import schemas
from feedkeeper.sources.tables import read_table


def rows(df):
    return {tuple(r)[:2]: tuple(r)[2:] for r in df.collect()}


def test_every_type_at_every_depth(spark):
    payloads = [
        (1, '{"a": 1, "b": {"c": 1.0, "d": {"e": null}}, "l": [{"x": 1}]}'),
        (1, '{"a": 1, "b": {"c": 1.0, "d": {"e": null}}, "l": [{"x": 1}]}'),
        (2, '{"a": -0, "b.c": 1e5, "b": {"c": 2.50}, "é\\ud800": true}'),
        (3, '{"a": 123456789012345678901234567890, "b": "x", "A": ""}'),
        (4, "[1]"), (5, '{"a": '), (6, '{"a": 1} tail'), (7, "{}"),
    ]
    docs = spark.createDataFrame([("d", v, p) for v, p in payloads], schemas.RAW_DOCS)
    assert rows(field_types(docs)) == {
        ("a", "integer"): (3, 1, 3), ("b", "object"): (2, 1, 2), ("b.c", "decimal"): (2, 1, 2), ("b.d", "object"): (1, 1, 1),
        ("b.d.e", "null"): (1, 1, 1), ("l", "list"): (1, 1, 1), ("é?", "boolean"): (1, 2, 2), ("b", "string"): (1, 3, 3), ("A", "string"): (1, 3, 3),
    }


def test_whole_table_against_plain_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    documents = {(r["id"], r["version"]): r["payload"] for r in read_table(spark, folder, "raw_docs").collect()}
    kinds = {str: "string", bool: "boolean", int: "integer", float: "decimal", dict: "object", list: "list", type(None): "null"}
    expected = {}

    def walk(members, above, version):
        for name, value in members.items():
            seen = expected.setdefault((above + name, kinds[type(value)]), set())
            seen.add(version)
            if isinstance(value, dict):
                walk(value, f"{above}{name}.", version)

    for key, payload in documents.items():
        try:
            parsed = json.loads(payload)
        except ValueError:
            continue
        if isinstance(parsed, dict):
            walk(parsed, "", key)
    ours = rows(raw.raw_field_types(spark, folder))
    assert ours == {field: (len(of), min(v for _, v in of), max(v for _, v in of)) for field, of in expected.items()}
