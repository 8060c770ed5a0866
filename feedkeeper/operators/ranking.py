"""Order-dependent operators over a whole dataset without a single-partition window.

A window without ``partitionBy`` moves every row into one task.  These
operators instead cut the order key into ranges of about equal size with
Spark's range partitioner, work inside each range with a partitioned
window, and carry one figure per range (a count or a maximum) across ranges
on a frame with one row per range, joined back by broadcast.  The range of
each row is written out with it once, so every branch of the plan agrees on
it no matter how Spark partitions or coalesces later shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and read it back, cutting its lineage.

    The range operators read their input more than once (the range
    partitioner's sample, then the work); an input that ends in a shuffle is
    cheaper to write once than to recompute, and a reliable checkpoint,
    unlike a cache, survives losing the executors that computed it.
    """
    from feedkeeper.workspace import state_root

    state_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_range_block(
    df: DataFrame, order_cols: str | Sequence[str], name: str = "__block", num_ranges: int | None = None
) -> DataFrame:
    """Add ``name``: which ordered range of ``order_cols`` the row falls in.

    Spark's range partitioner picks the boundaries from a sample of the whole
    key (all order columns), so a leading value shared by a third of the rows
    is still cut into many ranges by the next column; equal keys always
    share a range.  Without ``num_ranges`` adaptive execution sizes the
    ranges from the data (it only merges neighbouring ranges, which keeps
    them ordered).  The range index is taken from the partition and then
    written out with the rows (``materialize``), so it is fixed data: every
    later branch of the plan sees the same ranges, however Spark coalesces.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    ranged = df.repartitionByRange(num_ranges, *cols) if num_ranges else df.repartitionByRange(*cols)
    return materialize(ranged.withColumn(name, F.spark_partition_id()))


def global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str = "row_number", num_ranges: int | None = None
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order_by`` (ascending).

    ``order_by`` must be unique per row and its columns non-null.  The rank
    is the row number inside the row's range plus the number of rows in all
    earlier ranges.
    """
    blocks = with_range_block(df, order_by, num_ranges=num_ranges)
    counts = blocks.groupBy("__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__block", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__block").orderBy(*order_by)
    return (
        blocks.withColumn("__local", F.row_number().over(inside))
        .join(F.broadcast(offsets), "__block")
        .withColumn(name, F.col("__offset") + F.col("__local"))
        .drop("__block", "__local", "__offset")
    )


def max_before(df: DataFrame, order_col: str, value_col: str, name: str, num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = the greatest ``value_col`` over rows whose ``order_col`` is strictly smaller.

    Rows with a null ``value_col`` do not contribute; rows tied on
    ``order_col`` do not see each other.  The running maximum is computed
    over the distinct ``order_col`` values (a partial aggregate first), so a
    value shared by a third of all rows is one row there; the marks are then
    joined back on ``order_col``, where adaptive execution splits a skewed key.
    """
    per_value = df.groupBy(order_col).agg(F.max(value_col).alias("__vmax"))
    blocks = with_range_block(per_value, order_col, num_ranges=num_ranges)
    block_max = blocks.groupBy("__block").agg(F.max("__vmax").alias("__bmax"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("__block", F.max("__bmax").over(earlier).alias("__carry"))
    inside = Window.partitionBy("__block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        blocks.withColumn("__inside", F.max("__vmax").over(inside))
        .join(F.broadcast(carried), "__block")
        .select(order_col, F.greatest(F.col("__carry"), F.col("__inside")).alias(name))
    )
    return df.join(marks, order_col, "left")


def running_total(df: DataFrame, order_by: Sequence[str], value_col: str, name: str, num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = the sum of ``value_col`` over all rows up to this one in the total order ``order_by``.

    ``order_by`` must be unique per row and its columns non-null. Only one sum per range crosses ranges.
    """
    blocks = with_range_block(df, order_by, num_ranges=num_ranges)
    sums = blocks.groupBy("__block").agg(F.sum(value_col).alias("__sum"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("__block", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__carry"))
    inside = Window.partitionBy("__block").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("__carry") + F.sum(value_col).over(inside)
    return blocks.join(F.broadcast(carried), "__block").withColumn(name, total).drop("__block", "__carry")
