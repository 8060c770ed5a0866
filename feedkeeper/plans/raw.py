"""Jobs on schemaless JSON documents (``raw_docs``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from feedkeeper.operators import documents
from feedkeeper.operators.field_types import field_types
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import read_batches, write_batch
from feedkeeper.sources.tables import read_table
from feedkeeper.workspace import new_run_dir

# DuckDB classification of raw documents, shared by the expected-result statements below.
CLASSIFIED_SQL = """
SELECT id, version, payload, CASE
    WHEN NOT ok THEN 'malformed_json'
    WHEN coalesce(key_type, 'NULL') = 'NULL' THEN 'missing_key'
    WHEN key_type <> 'VARCHAR' THEN 'non_string_key' END AS reason
FROM (SELECT *, CASE WHEN ok THEN json_type(payload, '$.timeStamp') END AS key_type
      FROM (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM raw_docs))
"""


def extract_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw document's timeStamp member as a string key when it is a JSON string, else null."""
    classified = documents.classify(read_table(spark, data_dir, "raw_docs"))
    return classified.select("id", "version", "doc_key")


EXTRACT_KEY_SQL = f"""SELECT id, version, CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.timeStamp') END AS doc_key
FROM ({CLASSIFIED_SQL})"""


def reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside the raw documents that cannot be keyed, each distinct row once, with the reason.

    Rejects go to their own table; the accepted documents carry on as
    tracker rows into a table of their own.  Returns the rejects table.
    """
    run = new_run_dir(spark, "reject_records")
    classified = documents.classify(read_table(spark, data_dir, "raw_docs")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(documents.rejects(classified).distinct(), f"{run}/rejects", "all")
        write_batch(documents.accepted_tracker_rows(classified), f"{run}/accepted", "all")
    finally:
        classified.unpersist()
    return read_batches(spark, f"{run}/rejects", schemas.REJECTS)


REJECT_RECORDS_SQL = f"SELECT DISTINCT id, version, payload, reason FROM ({CLASSIFIED_SQL}) WHERE reason IS NOT NULL"


def raw_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid raw documents flattened into typed columns of a declared schema."""
    raw = read_table(spark, data_dir, "raw_docs").distinct()
    return documents.flatten(raw)


RAW_PAYLOAD_FLATTEN_SQL = """
SELECT id, version,
  CASE WHEN json_type(payload, '$.file') = 'VARCHAR' THEN payload->>'$.file' END AS file,
  CASE WHEN json_type(payload, '$.message') = 'VARCHAR' THEN payload->>'$.message' END AS message,
  CASE WHEN json_type(payload, '$.timeStamp') = 'VARCHAR' THEN payload->>'$.timeStamp' END AS "timeStamp",
  CASE WHEN json_type(payload, '$.level') = 'VARCHAR' THEN payload->>'$.level' END AS level,
  CASE WHEN json_type(payload, '$.host') = 'VARCHAR' THEN payload->>'$.host' END AS host,
  CASE WHEN json_type(payload, '$.tags') = 'ARRAY'
        AND len(list_filter(json_type(payload, '$.tags[*]'), lambda x: x <> 'VARCHAR')) = 0
       THEN CAST(payload->'$.tags' AS VARCHAR[]) END AS tags,
  CASE WHEN json_type(payload, '$.line') IN ('BIGINT', 'UBIGINT') THEN CAST(payload->>'$.line' AS BIGINT) END AS line
FROM (SELECT DISTINCT id, version, CAST(payload AS JSON) AS payload FROM raw_docs
      WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
"""


def raw_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """One schema inferred over all raw documents (a distributed aggregate), and every document parsed into it."""
    raw = read_table(spark, data_dir, "raw_docs")
    return documents.json_to_table(raw, "payload", keep=("id", "version"), distinct_names=True)


def per_document_table(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Each raw document's own one-row table (its schema and members); the first ``n`` are shown."""
    tables = documents.per_document_schema(read_table(spark, data_dir, "raw_docs"))
    tables.show(n, truncate=False)
    return tables


def reject_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source service, distinct schemaless documents, how many are rejected, and the share."""
    return documents.reject_rate(read_table(spark, data_dir, "raw_docs"))


REJECT_RATE_BY_SERVICE_SQL = f"""
SELECT service, count(*) AS documents, count_if(reason IS NOT NULL) AS rejected,
       count_if(reason IS NOT NULL) / count(*) AS reject_share
FROM (SELECT CASE WHEN reason <> 'malformed_json' OR reason IS NULL THEN
               CASE WHEN json_type(payload, '$.file') = 'VARCHAR' THEN split_part(payload->>'$.file', '/', 1) END END AS service,
             reason
      FROM (SELECT DISTINCT * FROM ({CLASSIFIED_SQL})))
GROUP BY service
"""


def raw_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the schemaless documents with the JSON types that it takes, nested fields included."""
    return field_types(read_table(spark, data_dir, "raw_docs"))
