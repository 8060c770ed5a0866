"""JSON payloads: building them from columns and reading schemaless ones.

Building uses ``to_json(struct(...))``, which omits null fields.  Reading
uses Spark's VARIANT type: ``try_parse_json`` parses each text once, in the
JVM, and the member type can be checked before a value is taken, so a number
is never mistaken for a string key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a schemaless document is set aside instead of tracked.
MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"
NON_STRING_KEY = "non_string_key"

_JSON_SPACE = " \t\r\n"


def to_payload(fields: Sequence[str]) -> Column:
    """One JSON object with the non-null ones of ``fields``, in list order."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "true"})


def member_path(name: str) -> str | None:
    """Variant path of a top-level member, exact and case-sensitive.

    ``None`` when the name holds both quote characters, which a path cannot
    spell; ``get_member`` then looks the member up through a map instead.
    """
    if "'" not in name:
        return f"$['{name}']"
    if '"' not in name:
        return f'$["{name}"]'
    return None


def get_member(obj: Column, name: str, type_ddl: str) -> Column:
    """A top-level member of a parsed object read as ``type_ddl`` (null if absent or not convertible)."""
    path = member_path(name)
    if path is not None:
        return F.try_variant_get(obj, path, type_ddl)
    members = F.try_variant_get(obj, "$", "map<string, variant>")
    return F.try_variant_get(F.element_at(members, F.lit(name)), "$", type_ddl)


def type_ddl(t) -> str:
    """DDL text of a Spark type, with struct field names back-quoted so any name survives."""
    from pyspark.sql import types as T

    if isinstance(t, T.StructType):
        fields = ", ".join("`" + f.name.replace("`", "``") + "`: " + type_ddl(f.dataType) for f in t.fields)
        return f"STRUCT<{fields}>"
    if isinstance(t, T.ArrayType):
        return f"ARRAY<{type_ddl(t.elementType)}>"
    if isinstance(t, T.MapType):
        return f"MAP<{type_ddl(t.keyType)}, {type_ddl(t.valueType)}>"
    return t.simpleString()


def parse_object(text: Column) -> Column:
    """The text parsed as a VARIANT when it is one JSON object, else null.

    ``try_parse_json`` stops after the first complete value and ignores what
    follows.  Inside brackets and as a member, anything that follows is an
    error, and no text can close both early.  A document that repeats a
    member name is refused, as its value would be ambiguous.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    is_object = F.startswith(F.btrim(text, F.lit(_JSON_SPACE)), F.lit("{"))
    return F.when(is_object & alone, get_member(member, "v", "variant"))


def member_type(obj: Column, name: str) -> Column:
    """Type name of a member (``STRING``, ``BIGINT``, ``VOID`` for JSON null, ...); null if absent."""
    return F.schema_of_variant(get_member(obj, name, "variant"))


def string_member(obj: Column, name: str) -> Column:
    """The member's value when it is a JSON string, else null."""
    return F.when(member_type(obj, name) == "STRING", get_member(obj, name, "string"))


def integer_member(obj: Column, name: str) -> Column:
    """The member's value when it is a JSON integer that fits a bigint, else null."""
    return F.when(member_type(obj, name) == "BIGINT", get_member(obj, name, "bigint"))


def string_list_member(obj: Column, name: str) -> Column:
    """The member as ``array<string>`` when it is a list of strings (or empty), else null."""
    t, found = member_type(obj, name), get_member(obj, name, "array<string>")
    return F.when(t.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(found, lambda x: x.isNull()), found)


def key_reason(obj: Column, key: str) -> Column:
    """Why a parsed document cannot be keyed by ``key``; null when it can."""
    t = member_type(obj, key)
    return (
        F.when(obj.isNull(), F.lit(MALFORMED_JSON))
        .when(t.isNull() | (t == "VOID"), F.lit(MISSING_KEY))
        .when(t != "STRING", F.lit(NON_STRING_KEY))
    )
