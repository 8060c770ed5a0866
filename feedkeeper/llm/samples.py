"""Bounded, repeatable samples of labelled documents, for fitting models on the driver."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are scored like any other, but models are not fitted on them.
LONGEST_SAMPLED = 100_000
#: Bytes of text that a model is fitted on at most, as they pass through the driver.
SAMPLED_BYTES = 48 << 20


def id_remainder(id_col: str | Column = "doc_id", divisor: int = 3) -> Column:
    """A fixed pseudo-random remainder per id: the CRC-32 of the id's text modulo ``divisor``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col), F.lit(divisor))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training, to measure models on: about a third are."""
    return F.coalesce(id_remainder(id_col) == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], rows: int) -> pd.DataFrame:
    """Up to ``rows`` labelled documents that are not held out: ``doc_id``, ``text`` (bytes) and the labels.

    The rows are those of smallest id hash, so that reruns get the same ones, and no more than ``SAMPLED_BYTES``
    together. Rows with a null label and texts that are null or over ``LONGEST_SAMPLED`` bytes are left out.
    """
    known = labels.select("doc_id", *label_cols).dropna().where(~held_out())
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)  # at most `rows` short rows to broadcast
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text") <= LONGEST_SAMPLED)
    sizes = texts.select("doc_id", F.octet_length("text").alias("size")).join(F.broadcast(chosen.select("doc_id")), "doc_id")
    sizes = sizes.select("doc_id", "size", F.xxhash64("doc_id").alias("draw")).toPandas().sort_values(["draw", "doc_id"])
    if sizes["size"].sum() > SAMPLED_BYTES:
        within = sizes["doc_id"][sizes["size"].cumsum() <= SAMPLED_BYTES].unique().tolist()
        chosen = chosen.join(F.broadcast(docs.sparkSession.createDataFrame([(i,) for i in within], "doc_id long")), "doc_id")
    found = texts.join(F.broadcast(chosen), "doc_id").toPandas()
    return found.sort_values("doc_id", kind="stable", ignore_index=True)
