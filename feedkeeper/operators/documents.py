"""Documents: unions, JSON text in and out, and setting aside what cannot be keyed."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper.functions.payloads import (
    get_member,
    integer_member,
    key_reason,
    parse_object,
    string_list_member,
    string_member,
    to_payload,
    type_ddl,
)
from feedkeeper.sources import schemas


def union_snapshot(snapshot: DataFrame, fresh: DataFrame) -> DataFrame:
    """All rows of both sides by column name, duplicates kept; a missing column is null.

    A column whose type differs between the sides raises ``ValueError``
    naming it, before Spark would fail (or silently cast) at run time.
    """
    left = {f.name.lower(): f for f in snapshot.schema.fields}
    for f in fresh.schema.fields:
        other = left.get(f.name.lower())
        if other is not None and other.dataType != f.dataType:
            raise ValueError(
                f"column {f.name!r} is {other.dataType.simpleString()} in the snapshot "
                f"but {f.dataType.simpleString()} in the fresh rows"
            )
    return snapshot.unionByName(fresh, allowMissingColumns=True)


def with_payload(df: DataFrame, fields: Sequence[str], name: str = "payload") -> DataFrame:
    """Add one JSON object of the non-null ``fields`` per row."""
    return df.withColumn(name, to_payload(fields))


def classify(raw: DataFrame, key: str = schemas.DEFAULT_KEY, text: str = "payload") -> DataFrame:
    """Add ``reason`` (null when the document can be keyed) and ``doc_key`` to schemaless documents.

    ``reason`` is ``malformed_json`` (not one JSON object), ``missing_key``
    (member absent or JSON null; names are case-sensitive) or
    ``non_string_key`` (a number, boolean, list or object).  ``doc_key`` is
    the key string, unescaped, when there is no reason.
    """
    parsed = raw.withColumn("__obj", parse_object(F.col(text)))
    obj = F.col("__obj")
    reason = key_reason(obj, key)
    return parsed.withColumn("reason", reason).withColumn(
        "doc_key", F.when(F.col("reason").isNull(), string_member(obj, key))
    ).drop("__obj")


def rejects(classified: DataFrame, text: str = "payload") -> DataFrame:
    """Rejected rows in the rejects layout ``id, version, payload, reason``."""
    return classified.where(F.col("reason").isNotNull()).select("id", "version", F.col(text).alias("payload"), "reason")


def accepted_tracker_rows(classified: DataFrame, text: str = "payload", kind: str = schemas.TRACKER_KIND) -> DataFrame:
    """Keyed documents as tracker rows; the payload is the document text as delivered."""
    return classified.where(F.col("reason").isNull()).select(
        F.col("doc_key").alias("ID"), F.lit(kind).alias("kind"), F.col(text).alias("payload"), "version"
    )


# Typed members of a log document as delivered with all its fields.
RAW_MEMBERS = (
    ("file", "string"),
    ("message", "string"),
    ("timeStamp", "string"),
    ("level", "string"),
    ("host", "string"),
    ("tags", "array<string>"),
    ("line", "bigint"),
)


def flatten(raw: DataFrame, members: Sequence[tuple[str, str]] = RAW_MEMBERS, text: str = "payload") -> DataFrame:
    """Valid JSON objects flattened into typed columns of a declared schema.

    A member gives a value only when its JSON type fits the declared one
    (a string for ``string``, an integer for ``bigint``, a list of strings
    for ``array<string>``); otherwise, or when absent or JSON null, null.
    """
    getters = {"string": string_member, "bigint": integer_member, "array<string>": string_list_member}
    parsed = raw.select("id", "version", parse_object(F.col(text)).alias("__obj")).where(F.col("__obj").isNotNull())
    obj = F.col("__obj")
    return parsed.select("id", "version", *[getters[t](obj, name).alias(name) for name, t in members])


# --- schema inference -----------------------------------------------------------------

_QUOTED = re.compile(r"(`(?:[^`]|``)*`)")


def variant_schema_to_spark(text: str) -> T.DataType:
    """Translate ``schema_of_variant`` output into a Spark type.

    The output is DDL except that objects are spelled ``OBJECT<...>``; after
    renaming those (outside back-quoted field names) Spark's own DDL parser
    reads it.  Then numbers with a fraction become ``double`` and null-only or
    conflicting (``VARIANT``) members become ``string``, as Spark's JSON
    reader infers them.
    """
    parts = _QUOTED.split(text)
    ddl = "".join(p if p.startswith("`") else re.sub(r"\bOBJECT<", "STRUCT<", p) for p in parts)
    return _json_reader_types(T.DataType.fromDDL(ddl))


def _json_reader_types(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _json_reader_types(f.dataType)) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_json_reader_types(t.elementType))
    if isinstance(t, (T.DecimalType, T.FloatType)):
        return T.DoubleType()
    if isinstance(t, (T.NullType, T.VariantType)):
        return T.StringType()
    return t


def infer_schema(df: DataFrame, text: str) -> T.StructType:
    """One struct type for all JSON objects in a column, inferred in a distributed aggregate."""
    objects = df.select(parse_object(F.col(text)).alias("__obj")).where(F.col("__obj").isNotNull())
    found = objects.agg(F.schema_of_variant_agg("__obj")).first()[0]
    if found is None:
        return T.StructType([])
    inferred = variant_schema_to_spark(found)
    if not isinstance(inferred, T.StructType):
        return T.StructType([])
    return inferred


def json_to_table(
    df: DataFrame,
    text: str,
    keep: Sequence[str] = (),
    schema: T.StructType | None = None,
    order: Sequence[str] = (),
    distinct_names: bool = False,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse a JSON column into one column per top-level member.

    The schema is inferred over the whole column unless given.  Members named
    in ``order`` come first in that order, the rest follow as inferred.
    Values are taken with the inferred type (JSON null and absent members
    give null).  Member names are kept exactly, so the result may hold names
    that differ only in case (``ID`` and ``id``); Spark resolves names
    case-insensitively, so select such columns by position downstream, or set
    ``distinct_names``: then a name that differs from an earlier column's only
    in case gets a number (``timestamp_2``), and the result can be written.
    ``rename`` gives members other column names.
    """
    if schema is None:
        schema = infer_schema(df, text)
    rank = {name: i for i, name in enumerate(order)}
    fields = sorted(schema.fields, key=lambda f: rank.get(f.name, len(rank)))
    parsed = df.select(*keep, parse_object(F.col(text)).alias("__obj"))
    names = [(rename or {}).get(f.name, f.name) for f in fields]
    if distinct_names:
        taken = {name.lower() for name in keep}
        for i, name in enumerate(names):
            n = 1
            while names[i].lower() in taken:
                n += 1
                names[i] = f"{name}_{n}"
            taken.add(names[i].lower())
    cols = [get_member(F.col("__obj"), f.name, type_ddl(f.dataType)).alias(name) for f, name in zip(fields, names)]
    return parsed.select(*keep, *cols)


def per_document_schema(raw: DataFrame, text: str = "payload") -> DataFrame:
    """Each document's own one-row table: its inferred schema and its members as parsed.

    This is the per-document view of the feed for inspection; it is one
    column expression per row, not one Spark job per document.
    """
    parsed = raw.select("id", "version", parse_object(F.col(text)).alias("__obj"))
    return parsed.select(
        "id",
        "version",
        F.schema_of_variant("__obj").alias("doc_schema"),
        F.to_json("__obj").alias("fields"),
    )


def reject_rate(raw: DataFrame, key: str = schemas.DEFAULT_KEY, text: str = "payload") -> DataFrame:
    """Per source service, how many distinct schemaless documents arrive and how many are rejected.

    The service is the first path segment of the document's ``file`` member
    (null when the text is not a JSON object or ``file`` is not a string).
    """
    parsed = raw.select("id", "version", text).distinct().select(parse_object(F.col(text)).alias("__obj"))
    obj = F.col("__obj")
    service = F.substring_index(string_member(obj, "file"), "/", 1)
    counted = parsed.groupBy(service.alias("service")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(key_reason(obj, key).isNotNull()).alias("rejected"),
    )
    return counted.withColumn("reject_share", F.col("rejected") / F.col("documents"))
