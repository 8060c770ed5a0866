"""Named jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm import (
    archive, decontamination, divergence, languages, mixing, pages, passages, quality, resampling, rules, samples, sharding,
    simhash, toxicity,
)
from feedkeeper.sources.tables import read_table
from feedkeeper.workspace import new_run_dir

SHARDS = 40


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """The chain's categories in order: documents marked as low in quality, then those marked as toxic."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id that it reaches over near-duplicate links."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = languages.identify(docs, languages.train(docs))
    return found.select("doc_id", samples.held_out().alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, shards being near equal in bytes and equal texts staying together."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each category of the toxicity chain for every document, and whether it counts as toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), toxicity_labels(read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels, ["low_quality", "toxic"]))
    low, toxic = F.col("scores")[0], F.col("scores")[1]
    return scored.select(
        "doc_id", samples.held_out().alias("held_out"), low.alias("low_quality_score"), toxic.alias("toxic_score"), (toxic >= 0.5).alias("toxic")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality.train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", samples.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes and more that occur more than once."""
    found = passages.without_repeats(read_table(spark, data_dir, "documents"))
    spans, digest = F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    return found.select("doc_id", "n_bytes", "n_removed", spans, digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times all words takes of every document, by source weight."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return rules.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, edited or not, with the item and the score."""
    return decontamination.find_copies(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page as a WARC record, read the archive back and list its records."""
    folder = new_run_dir(spark, "page-archive")
    archive.write_archive(read_table(spark, data_dir, "pages"), folder)
    return archive.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


# Of equal payloads of 1,000 bytes and more, the page of largest id holds the payload and the others revisit it.
PAGE_ARCHIVE_SQL = """
SELECT page_id, octet_length(payload) AS payload_bytes, sha1(payload) AS payload_digest,
  CASE WHEN page_id = keeper OR octet_length(payload) < 1000 THEN 'response' ELSE 'revisit' END AS record_type,
  CASE WHEN page_id <> keeper AND octet_length(payload) >= 1000 THEN keeper END AS refers_to
FROM (SELECT page_id, encode(coalesce(html, '')) AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS keeper FROM pages)
"""


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents so that they resemble the benchmark items in their words."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that mark each source."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))


# Shares in parts per billion with exact whole-number arithmetic, over every pair of source and kept term.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
             unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
kept AS (SELECT lang, term, count(*) AS n FROM d GROUP BY ALL HAVING count(DISTINCT row) >= 10),
langs AS (SELECT lang, sum(n)::HUGEINT AS total, count(*) AS terms FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
used AS (SELECT lang, source, term, count(*) AS n FROM d SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, sum(n)::HUGEINT AS total FROM used GROUP BY ALL),
shares AS (
  SELECT s.lang, s.source, k.term, coalesce(u.n, 0) AS n,
    1 + 1000000000::HUGEINT * (coalesce(u.n, 0) + 2) // (coalesce(t.total, 0) + 2 * l.terms) AS p,
    1 + 1000000000::HUGEINT * (k.n + 2) // (l.total + 2 * l.terms) AS q
  FROM sources s JOIN kept k USING (lang) JOIN langs l USING (lang) LEFT JOIN totals t USING (lang, source)
  LEFT JOIN used u ON u.lang = s.lang AND u.source = s.source AND u.term = k.term),
pairs AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
          FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
items AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
