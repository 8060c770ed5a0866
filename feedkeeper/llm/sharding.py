"""Cut a corpus into shards of near equal size, keeping documents with equal texts together.

Texts are ordered by hash, and equal texts form one group that is never split. A group larger than a fair share
gets a shard of its own. The other shards are contiguous stretches of that order, cut as evenly as the groups allow
and so that the largest shard is as small as any such cut allows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.storage import saved

#: Ordered blocks of text groups per shard. A block stays whole, so shards of many small groups end up
#: within about one part in this many of each other, and the table of blocks has a fixed size.
BLOCKS_PER_SHARD = 4096
#: Rows of a shard are numbered in this many parts at once.
NUMBERED_PARTS = 1024


def text_size(text: str | Column, overhead: int = 16) -> Column:
    """Bytes that a text takes in a shard: its UTF-8 bytes (null: none) and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")


def _block(text: str | Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(shards * BLOCKS_PER_SHARD))


def _smallest_capacity(ends: np.ndarray, shards: int) -> int:
    """Binary search for the smallest capacity at which ordered blocks fit into ``shards`` shards.

    ``ends`` is where each block ends when all are laid in a row, with a 0 in front.
    """
    largest = int(np.diff(ends).max(initial=0))
    low = max(largest, -(-int(ends[-1]) // shards))
    high = low + largest
    while low < high:
        middle, at = (low + high) // 2, 0
        for _ in range(shards):
            at = np.searchsorted(ends, ends[at] + middle, "right") - 1
        low, high = (low, middle) if at == len(ends) - 1 else (middle + 1, high)
    return high


def _even_cuts(ends: np.ndarray, shards: int) -> list[int]:
    """The first block of every shard but the first: as near to equal shards as the smallest capacity allows."""
    capacity, last = _smallest_capacity(ends, shards), len(ends) - 1
    earliest = [last]  # where the last 0, 1, 2... shards can begin at the earliest
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity)))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        fair = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = int(np.searchsorted(ends, fair))
        near -= near > 0 and fair - ends[near - 1] < ends[near] - fair
        latest = min(int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1, last - left)
        at = max(min(near, latest), earliest[left], at + 1)
        if at >= last:
            break
        cuts.append(at)
    return cuts


def _plan(sizes: np.ndarray, shards: int) -> tuple[list[int], list[int]]:
    """The blocks that get a shard of their own, and the first block of every other shard but the first."""
    alone: list[int] = []
    left = int(sizes.sum())
    for block in np.argsort(-sizes, kind="stable")[: shards - 1]:
        if sizes[block] * (shards - len(alone)) <= left:
            break
        alone.append(int(block))
        left -= int(sizes[block])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    others = np.delete(np.arange(len(sizes)), alone)
    other_ends = np.concatenate([[0], np.cumsum(sizes[others])])
    if alone and _smallest_capacity(other_ends, shards - len(alone)) > _smallest_capacity(ends, shards):
        return [], _even_cuts(ends, shards)  # a few coarse groups that fit better in their order
    return alone, [int(others[cut]) for cut in _even_cuts(other_ends, shards - len(alone))]


def shard_column(docs: DataFrame, shards: int, text_col: str = "text", overhead: int = 16) -> Column:
    """Plan the cut over all of ``docs`` and return the shard (0 to ``shards - 1``) of a row as a column.

    One pass sums sizes by block. Only those sums come to the driver, ``shards * 4096`` at most whatever the corpus holds.
    """
    sizes = docs.select(_block(text_col, shards).alias("block"), text_size(text_col, overhead).alias("size"))
    found = sizes.groupBy("block").agg(F.sum("size").alias("size")).toArrow().sort_by("block")
    blocks = found["block"].to_numpy()
    alone, cuts = _plan(found["size"].to_numpy(), shards)
    block = _block(text_col, shards)
    shard = reduce(lambda n, cut: n + (block >= int(blocks[cut])).cast("int"), cuts, F.lit(0))
    own = {int(blocks[k]): shards - 1 - n for n, k in enumerate(alone)}
    return reduce(lambda other, k: F.when(block == k, own[k]).otherwise(other), own, shard)


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """Put every row into a shard: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps. Null texts are one group of their own, with the
    checksum of no bytes. Repeated rows each get a slot; other columns are ignored; an empty table gives an
    empty result. If one group of equal texts is larger than a shard's share, it fills a
    shard of its own, and the others stay near equal.
    """
    shard = shard_column(docs, shards, text_col, overhead)
    rows = saved(
        docs.select(
            F.col(id_col).alias("doc_id"), text_size(text_col, overhead).alias("size"),
            F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"), shard.alias("shard"),
            F.pmod(F.xxhash64(id_col), F.lit(NUMBERED_PARTS)).alias("part"),
        ),
        "shard-rows",
    )
    # At most shards * NUMBERED_PARTS rows, whatever the corpus holds: small enough to broadcast.
    starts = rows.groupBy("shard", "part").count().selectExpr(
        "shard", "part", "sum(count) OVER (PARTITION BY shard ORDER BY part) - count AS start"
    )
    numbered = rows.withColumn("n", F.expr("row_number() OVER (PARTITION BY shard, part ORDER BY doc_id, text_crc32)"))
    return numbered.join(F.broadcast(starts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("n") - 1).alias("slot")
    )
