"""Topic queries as Spark predicates.

A topic query is ``*`` or ``*:*`` (every document) or ``FIELD:PATTERN``,
split at the first colon.  The pattern must match the field's whole value,
case-sensitively, with ``*`` standing for any text.  The pattern becomes a
SQL ``LIKE`` so that the filter stays a JVM expression, is code-generated,
and a plain prefix or exact pattern can reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedkeeper.functions.payloads import parse_object, string_member

MATCH_ALL = ("*", "*:*")


def glob_to_like(pattern: str) -> str:
    """Turn a ``*`` wildcard pattern into a LIKE pattern with ``\\`` as escape."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch in ("%", "_", "\\"):
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def split_query(q: str) -> tuple[str, str] | None:
    """``(field, pattern)`` of a ``FIELD:PATTERN`` query; ``None`` for match-all."""
    if q in MATCH_ALL:
        return None
    if q is None or ":" not in q:
        raise ValueError(f"topic query {q!r} is neither '*', '*:*' nor FIELD:PATTERN")
    field, pattern = q.split(":", 1)
    return field, pattern


def topic_predicate(q: str | None, columns: Sequence[str]) -> Column:
    """Boolean column that is true exactly for documents matching ``q``.

    A null query, a query naming a field that is not among ``columns``, or a
    malformed query matches nothing.  A null field value gives a null
    predicate, which a filter drops like false; it is left null rather than
    wrapped in ``coalesce`` so that Catalyst can push it to the Parquet scan.
    """
    if q is None:
        return F.lit(False)
    if q in MATCH_ALL:
        return F.lit(True)
    if ":" not in q:
        return F.lit(False)
    field, pattern = q.split(":", 1)
    if field not in columns:
        return F.lit(False)
    value = F.col(field).cast("string")
    if "*" not in pattern:
        return value == F.lit(pattern)
    return value.like(glob_to_like(pattern))


def payload_predicate(q: str | None, payload: Column) -> Column:
    """``topic_predicate`` for a document in JSON text: fields are the string members of the object, null is no match."""
    if q is None or q in MATCH_ALL or ":" not in q:
        return F.lit(q in MATCH_ALL)
    field, pattern = q.split(":", 1)
    return F.coalesce(string_member(parse_object(payload), field).like(glob_to_like(pattern)), F.lit(False))
