"""A content-addressed WARC archive of web pages.

The archive is two tables. ``payloads`` holds the bytes of every distinct page once, under their SHA-256. ``records``
holds the exact headers of one WARC record per page and the address of its payload. Joining them gives the original
records back, and every payload is checked against its address whenever it is read. As in any WARC file, a
``revisit`` record stands for a page whose payload another record, its ``response``, already holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal payloads of fewer bytes are recorded in full each time.
LEAST_REVISITED = 1000
CRLF = "\r\n"
_RECORD_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """One header line; null, which joining lines leaves out, if there is no value."""
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def _header_text(value: Column) -> Column:
    """A value that stays on its header line: white space and control characters are percent-encoded."""
    for code in (*range(0x21), 0x7F):
        value = F.replace(value, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return value


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{_RECORD_ID}"), page_id.cast("string"), F.lit(">"))


def record_headers(pages: DataFrame, written_at: str) -> DataFrame:
    """Add ``http_head`` and ``warc_head``, the two header blocks of each page's record.

    ``pages`` has ``page_id``, ``url``, ``response_id`` (the page whose record holds the payload; null for its own),
    ``n_bytes`` and ``sha1``. Each block ends with an empty line.
    """
    revisit = F.col("response_id").isNotNull()
    http = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", _field("Content-Length", F.col("n_bytes"))]
    http_head = F.concat_ws(CRLF, *(F.lit(x) if isinstance(x, str) else x for x in http), F.lit(""), F.lit(""))
    block = F.octet_length("http_head") + F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes"))
    warc_head = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", _record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("none")))),
        _field("WARC-Date", F.lit(written_at)),
        _field("WARC-Target-URI", _header_text(F.col("url"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, _field("WARC-Profile", F.lit(_PROFILE))),
        _field("WARC-Refers-To", _record_id(F.col("response_id"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", block),
        F.lit(""),
        F.lit(""),
    )
    return pages.withColumn("http_head", http_head).withColumn("warc_head", warc_head)


def write_archive(pages: DataFrame, folder: str, written_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``) to the new archive ``folder``.

    Of equal payloads of at least ``LEAST_REVISITED`` bytes, the row of largest id holds the payload and the others
    revisit it; rows that repeat that id hold it too. A null html is an empty payload, a null url is left out of the
    record, and a null id is smaller than all others. ``written_at`` is the date that the records carry.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    addressed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    addressed = addressed.withColumn("address", F.sha2("payload", 256))
    addressed.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{folder}/payloads")
    rows = addressed.select("page_id", "url", "address", F.octet_length("payload").cast("long").alias("n_bytes"), F.sha1("payload").alias("sha1"))
    copied = rows.where(F.col("n_bytes") >= LEAST_REVISITED).groupBy("address").agg(F.max("page_id").alias("largest"), F.count("*").alias("copies"))
    placed = rows.join(copied.where("copies > 1").drop("copies"), "address", "left")
    placed = placed.withColumn("response_id", F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest")))
    record_headers(placed, written_at).select("page_id", "url", "address", "warc_head", "http_head").write.parquet(f"{folder}/records")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``address``, ``payload``, and its ``payload_bytes`` and SHA-1 ``payload_digest``; damaged bytes raise an error."""
    stored = spark.read.schema("address string, payload binary").parquet(f"{folder}/payloads")
    damaged = F.raise_error(F.concat(F.lit("payload does not match its address "), F.col("address")))
    checked = stored.select("address", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(damaged).alias("payload"))
    return checked.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive with its payload, revisits included.

    ``record_type`` and ``refers_to`` (the page id of the response that a revisit stands for) are read from the
    headers. Only the columns that are used later pass through the join.
    """
    schema = "page_id long, url string, address string, warc_head string, http_head string"
    records = spark.read.schema(schema).parquet(f"{folder}/records")
    record_type = F.regexp_extract("warc_head", r"\r\nWARC-Type: (\w+)\r\n", 1)
    refers_to = F.regexp_extract("warc_head", rf"\r\nWARC-Refers-To: <{_RECORD_ID}(-?\d+)>\r\n", 1)
    described = records.withColumn("record_type", record_type).withColumn("refers_to", F.nullif(refers_to, F.lit("")).cast("long"))
    return described.join(read_payloads(spark, folder), "address")


def export_warc(spark: SparkSession, folder: str, target: str, compression: str = "gzip") -> None:
    """Write the records of an archive as WARC files to the new folder ``target``, for tools that read such files."""
    body = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise(F.lit(""))
    records = read_archive(spark, folder).select(F.concat("warc_head", "http_head", body).alias("value"))
    records.write.option("lineSep", CRLF * 2).option("compression", compression).text(target)
