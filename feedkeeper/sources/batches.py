"""Tables written one batch at a time, each batch in its own folder.

``<table>/batch=<label>/`` is written with overwrite, so writing the same
batch again (a stream replaying an epoch after a failure) replaces it
instead of adding copies: every sink built on this is exactly-once.  A read
takes all batches and drops the folder column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "batch"


def batch_label(epoch: int) -> str:
    return f"{epoch:012d}"


def write_batch(df: DataFrame, table: str, label: str) -> None:
    """Write (or rewrite) one batch of ``table``."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}={label}")


def create_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Make ``table`` exist with ``schema`` and no rows."""
    write_batch(spark.createDataFrame([], schema), table, "empty")


def batch_labels(spark: SparkSession, table: str, finished: bool = False) -> list[str]:
    """Labels of the batches of ``table``, in order; with ``finished``, only of those written to the end."""
    pattern = f"{table.rstrip('/')}/{BATCH_COLUMN}=*" + ("/_SUCCESS" if finished else "")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in files.globStatus(path) or ()]
    return sorted((p.getParent() if finished else p).getName().removeprefix(f"{BATCH_COLUMN}=") for p in found)


def read_labelled(spark: SparkSession, table: str, schema: T.StructType, labels: Iterable[str]) -> DataFrame:
    """The rows of the given batches of ``table``; no other batch is opened."""
    paths = [f"{table.rstrip('/')}/{BATCH_COLUMN}={label}" for label in labels]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of all batches of ``table``; a table never written reads as empty."""
    try:
        df = spark.read.schema(schema).option("basePath", table).parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}=*")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())
