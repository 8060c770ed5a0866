"""Keep one row per key: the newest, as an upsert leaves it.

The newest row is the maximum of a struct that leads with the ordering
columns and carries the rest of the row; structs compare field by field, so
this is "greatest version, then greatest payload".  It is an ordinary
aggregate: every map task first reduces its own rows to one per key
(partial aggregation), so a hot key that holds a third of the input crosses
the shuffle as one row per task, and no window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """For each key, the row greatest in ``order_by`` (compared left to right, each descending, nulls last).

    ``order_by`` must make the winner unique (for example version, then the
    payload), so the result does not depend on partitioning or arrival order.
    The columns come back in their input order.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    carried = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in carried])).alias("__best")
    reduced = df.groupBy(*keys).agg(best)
    return reduced.select(*[F.col(c) if c in keys else F.col("__best")[c].alias(c) for c in df.columns])


def distinct_versions(df: DataFrame) -> DataFrame:
    """One row per ``(id, version)``, for inputs where such rows are copies of each other."""
    return df.dropDuplicates(["id", "version"])
