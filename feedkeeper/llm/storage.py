"""Intermediate tables in shared storage, so that a lost executor never loses work that later steps read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedkeeper.workspace import new_run_dir

# The folders to remove when each open ``temporary_tables`` block ends, outermost block first.
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("temporary_tables", default=())


def saved(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it back from there.

    With ``keep``, the table outlives the innermost ``temporary_tables`` block, for what the block hands on.
    """
    path = new_run_dir(df.sparkSession, name)
    blocks = _blocks.get()[:-1] if keep else _blocks.get()
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are saved within the block when it ends; nothing lazy may read them later."""
    made: list[str] = []
    token = _blocks.set((*_blocks.get(), made))
    try:
        yield
    finally:
        _blocks.reset(token)
        for name in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
