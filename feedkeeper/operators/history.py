"""Versions of documents over time: what changed in each, and what still shows an old one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.operators.latest import latest_per_key
from feedkeeper.sources import schemas

COMPARED = ("file", "message", "timeStamp")


def document_history(docs: DataFrame) -> DataFrame:
    """Every known version of each document, with ``next_version`` and the names of the fields that ``changed``.

    ``next_version`` is null for the current version; ``changed`` is null for the first known one and empty where
    nothing differs. Rows equal in (id, version) count once; should they differ, the one of greatest field values
    does. One shuffle on the id serves both that and the comparison of neighbours.
    """
    versions = latest_per_key(docs.repartition("id"), ["id", "version"], COMPARED)
    order = Window.partitionBy("id").orderBy("version")
    before = F.lag(F.struct("version", *COMPARED)).over(order)
    neighbours = versions.select("*", F.lead("version").over(order).alias("next_version"), before.alias("__before"))
    differs = [F.when(~F.col(name).eqNullSafe(F.col("__before")[name]), F.lit(name)) for name in COMPARED]
    changed = F.when(F.col("__before").isNotNull(), F.array_compact(F.array(*differs)))
    return neighbours.select("id", "version", *COMPARED, "next_version", changed.alias("changed"))


def outdated_entries(docs: DataFrame, key: str = schemas.DEFAULT_KEY) -> DataFrame:
    """Tracker entries that hold an old version of a document whose newer version went under another key.

    The tracker holds the newest document of each non-null ``key``, ties to the greater id. Only ids, versions and
    keys are shuffled.
    """
    narrow = docs.select("id", "version", key)
    held = latest_per_key(narrow.where(F.col(key).isNotNull()), key, ["version", "id"])
    current = latest_per_key(narrow, "id", ["version"]).select(
        "id", F.col("version").alias("current_version"), F.col(key).alias(f"current_{key}")
    )
    return held.join(current, "id").where("current_version > version").select(key, "id", "version", "current_version", f"current_{key}")
