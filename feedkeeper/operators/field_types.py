"""Catalogue the fields of schemaless documents with every JSON type they take.

Objects may be nested to any depth, which no fixed plan of column expressions can follow, so tasks walk through the
parsed documents in Python and pass on one row per field and type.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.payloads import parse_object
from feedkeeper.operators.latest import distinct_versions

TYPES = {str: "string", bool: "boolean", int: "integer", float: "decimal", dict: "object", list: "list", type(None): "null"}
#: Fields and types that a task holds before it passes them on.
_HELD = 100_000


def typed_paths(payload: str) -> set[tuple[str, str]]:
    """(path, type) of all members of a JSON object and of the objects in it; lists are not looked into."""
    # Only the spelling tells integers from other numbers, so their values are not needed.
    open_objects = [("", json.loads(payload, parse_int=lambda _: 0, parse_float=lambda _: 0.5))]
    found = set()
    while open_objects:
        above, members = open_objects.pop()
        for name, value in members.items():
            path = above + name.encode("utf-8", "replace").decode()
            found.add((path, TYPES[type(value)]))
            if isinstance(value, dict):
                open_objects.append((f"{path}.", value))
    return found


def field_types(docs: DataFrame) -> DataFrame:
    """``path, type, documents, first_version, last_version`` over schemaless documents ``id, version, payload``.

    ``path`` joins member names from the outermost inwards with dots. Payloads that are not one valid JSON object are
    left out, and so are repeats of a document version.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], list[int]] = {}

        def passed_on() -> pa.RecordBatch:
            columns = [[path for path, _ in seen], [kind for _, kind in seen], *([x[k] for x in seen.values()] for k in range(3))]
            types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=["path", "type", "n", "first", "last"])
            seen.clear()
            return batch

        for batch in batches:
            for version, payload in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for field in typed_paths(payload):
                    n, first, last = seen.get(field, (0, version, version))
                    seen[field] = [n + 1, min(first, version), max(last, version)]
                if len(seen) > _HELD:
                    yield passed_on()
        yield passed_on()

    objects = distinct_versions(docs.where(parse_object(F.col("payload")).isNotNull())).select("version", "payload")
    partial = objects.mapInArrow(walk, "path string, type string, n long, first long, last long")
    return partial.groupBy("path", "type").agg(
        F.sum("n").alias("documents"), F.min("first").alias("first_version"), F.max("last").alias("last_version")
    )
