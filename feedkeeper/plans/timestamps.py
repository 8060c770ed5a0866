"""Jobs on the feed's timeStamp text: parsing, normalising and profiling its spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions.timestamps import parse_iso_z
from feedkeeper.operators import profiles
from feedkeeper.plans.sql import duck_instant
from feedkeeper.sources.tables import read_table


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's timeStamp parsed when it is exactly ``yyyy-MM-ddTHH:mm:ssZ``, else null."""
    feed = read_table(spark, data_dir, "doc_feed")
    return feed.select("id", "version", parse_iso_z(F.col("timeStamp")).alias("parsed"))


PARSE_TIMESTAMP_SQL = """
SELECT id, version,
  CASE WHEN regexp_full_match("timeStamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
       THEN try_strptime("timeStamp", '%Y-%m-%dT%H:%M:%SZ') END AS parsed
FROM doc_feed
"""


def timestamp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One UTC instant per distinct feed document version, from whichever spelling it uses."""
    return profiles.normalized(read_table(spark, data_dir, "doc_feed"))


TIMESTAMP_NORMALIZE_SQL = f"""SELECT id, version, {duck_instant('"timeStamp"')} AS event_time
FROM (SELECT DISTINCT id, version, "timeStamp" FROM doc_feed)"""


def timestamp_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per shape of the timeStamp text."""
    return profiles.format_profile(read_table(spark, data_dir, "doc_feed"))


TIMESTAMP_FORMAT_PROFILE_SQL = r"""
SELECT CASE
  WHEN "timeStamp" IS NULL THEN 'null'
  WHEN "timeStamp" = '' THEN 'empty'
  WHEN starts_with("timeStamp", ' ') OR ends_with("timeStamp", ' ') THEN 'padded'
  WHEN regexp_full_match("timeStamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN 'iso_z'
  WHEN regexp_full_match("timeStamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z') THEN 'iso_fraction'
  WHEN regexp_full_match("timeStamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') THEN 'iso_offset'
  WHEN regexp_full_match("timeStamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'space_no_zone'
  WHEN regexp_full_match("timeStamp", '[0-9]{13}') THEN 'epoch_millis'
  ELSE 'other' END AS form, count(*) AS n
FROM doc_feed GROUP BY 1
"""


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants the feed writes in two or more texts, which the tracker keeps as separate keys."""
    return profiles.spelling_variants(read_table(spark, data_dir, "doc_feed"))


KEY_SPELLING_VARIANTS_SQL = f"""
SELECT instant, list_sort(list(text)) AS spellings FROM (
  SELECT text, {duck_instant('text')} AS instant FROM (SELECT DISTINCT "timeStamp" AS text FROM doc_feed WHERE "timeStamp" IS NOT NULL))
WHERE instant IS NOT NULL GROUP BY instant HAVING count(*) >= 2
"""


def late_arrivals(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Lines indexed more than ``lateness_seconds`` after lines with later event times."""
    return profiles.late_arrivals(read_table(spark, data_dir, "doc_feed"), lateness_seconds)


LATE_ARRIVALS_SQL = r"""
WITH t AS (
  SELECT DISTINCT id, version,
    CASE WHEN regexp_full_match("timeStamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
      THEN try_strptime(substr("timeStamp", 1, 19), '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract("timeStamp", '\.([0-9]+)', 1), ''), '0'), 6, '0') AS BIGINT))
    END AS event_time
  FROM doc_feed),
m AS (SELECT *, max(event_time) OVER (ORDER BY version RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM t WHERE event_time IS NOT NULL)
SELECT id, version, event_time, (epoch_us(mark) - epoch_us(event_time)) // 1000000 AS behind_seconds
FROM m WHERE event_time < mark - INTERVAL 1 HOUR
"""
