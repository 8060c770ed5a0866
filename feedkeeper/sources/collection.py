"""Read a document collection as a DataFrame, and preview one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedkeeper.functions.fields import parse_field_list


def read_collection(
    spark: SparkSession,
    source: str,
    fields: str | Sequence[str] | None = "*",
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Load every document of a collection, with all fields or a chosen list.

    ``fmt`` and ``options`` pass through to ``spark.read``, so any Spark data
    source can stand for the collection.  With a declared ``schema`` no
    inference runs and a drifting file fails loudly.  Choosing fields is a
    projection that Catalyst prunes down to the scan.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(source)
    if fields is None:
        return df
    names = parse_field_list(fields, df.columns) if isinstance(fields, str) else list(fields)
    return df.select(*names)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """Print the schema and the first ``n`` rows; return exactly the rows shown.

    With ``order_by`` the rows are the ``n`` smallest (a top-k, planned as
    ``TakeOrderedAndProject``); without, any ``n`` rows.  The chosen rows are
    checkpointed once, so the rows printed and the rows returned are the same.
    """
    from feedkeeper.workspace import state_root

    rows = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    state_root(df.sparkSession)
    rows = rows.checkpoint(eager=True)
    df.printSchema()
    rows.show(n)
    return rows
