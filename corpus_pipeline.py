"""From raw documents to training shards, stage by stage.

Each stage is a function of (spark, docs, data_dir) whose result is written as Parquet and read again as the next
stage's documents. All but the last return the columns of ``documents``; the last adds each row's ``shard``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedkeeper.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from feedkeeper.llm.storage import saved, temporary_tables
from feedkeeper.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity chain rejects."""
    labels = jobs.toxicity_labels(read_table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.train(docs, labels, ["low_quality", "toxic"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that hold passages of benchmark items."""
    return decontamination.without_copies(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixing.mixed_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the training shard of each row."""
    return docs.withColumn("shard", sharding.shard_column(docs, jobs.SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables.

    The documents after each stage stay under ``spark.checkpoint.dir``; what a stage saved on its way is removed.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = saved(stage(spark, docs, data_dir), name, keep=True)
    return docs
