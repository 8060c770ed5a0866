"""Read the named Parquet tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedkeeper.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet``; known tables get their declared schema."""
    reader = spark.read
    schema = schemas.BY_TABLE.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet`` for a stream, whether the table is one file or a folder of part files.

    A file stream takes a single file only through a pattern; this one matches exactly that name.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
