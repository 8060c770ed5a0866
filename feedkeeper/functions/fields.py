"""Field lists as topics state them: ``"id, file , timeStamp"`` or ``"*"``."""

from __future__ import annotations

from collections.abc import Sequence


def parse_field_list(fl: str, available: Sequence[str]) -> list[str]:
    """Split a comma-separated field list, trimming each name.

    ``*`` alone stands for every available field, in their order.  An empty
    name or one that is not available raises ``ValueError``, so a bad list
    fails before any data is read.
    """
    if fl is None:
        raise ValueError("field list is null")
    names = [name.strip() for name in fl.split(",")]
    if names == ["*"]:
        return list(available)
    for name in names:
        if not name:
            raise ValueError(f"empty field name in field list {fl!r}")
        if name not in available:
            raise ValueError(f"unknown field {name!r} in field list {fl!r}; fields are {list(available)}")
    return names


def require_key(fields: Sequence[str], key: str, fl: str | None = None) -> None:
    """Refuse a field list that does not carry the tracker key."""
    if key not in fields:
        raise ValueError(f"field list {fl if fl is not None else list(fields)!r} lacks the key field {key!r}")
