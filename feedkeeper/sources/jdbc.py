"""A tracker held in an external SQL database, upserted from Spark.

Spark's JDBC writer has no upsert mode, so a batch is first reduced to its
newest row per key, written in parallel to a staging table of its own, and
then folded into the tracker by one set-based ``MERGE`` that only lets a
newer version (or, at equal version, a greater payload) replace a row.
Running the same batch again therefore leaves the table unchanged, and
values never enter SQL text: they travel as JDBC parameters of the writer.
The statement is standard SQL; pass ``merge_sql`` for a dialect without it, with
``{table}`` and ``{staging}`` where the names of the two tables belong.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedkeeper.operators.tracker import resolve
from feedkeeper.sources import schemas

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")

# Column types for the staging table; override for the target database.
DEFAULT_COLUMN_TYPES = "ID VARCHAR(1024), KIND VARCHAR(64), PAYLOAD VARCHAR(32000), VERSION BIGINT"


def check_identifier(name: str) -> str:
    """A table name is pasted into SQL, so only plain (optionally schema-qualified) names pass."""
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain SQL table name: {name!r}")
    return name


def merge_statement(table: str, staging: str) -> str:
    """Fold ``staging`` into ``table``: insert new keys, replace only with newer rows."""
    t, s = check_identifier(table), check_identifier(staging)
    return (
        f"MERGE INTO {t} t USING {s} s ON t.ID = s.ID "
        "WHEN MATCHED AND (s.VERSION > t.VERSION OR (s.VERSION = t.VERSION AND s.PAYLOAD > t.PAYLOAD)) "
        "THEN UPDATE SET KIND = s.KIND, PAYLOAD = s.PAYLOAD, VERSION = s.VERSION "
        "WHEN NOT MATCHED THEN INSERT (ID, KIND, PAYLOAD, VERSION) VALUES (s.ID, s.KIND, s.PAYLOAD, s.VERSION)"
    )


def _merge(table: str, staging: str, merge_sql: str | None) -> str:
    if merge_sql is None:
        return merge_statement(table, staging)
    return merge_sql.replace("{table}", check_identifier(table)).replace("{staging}", check_identifier(staging))


def _execute(spark: SparkSession, url: str, props: Mapping[str, str], statements: list[str]) -> None:
    """Run a few statements in one transaction on the driver (set-based work, not per row).

    PySpark has no public call that runs one SQL statement over JDBC, so this
    opens a connection with ``java.sql.DriverManager`` through the JVM gateway.
    """
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    driver: str,
    properties: Mapping[str, str] | None = None,
    column_types: str = DEFAULT_COLUMN_TYPES,
    merge_sql: str | None = None,
    num_partitions: int | None = None,
    batchsize: int = 1000,
) -> None:
    """Upsert tracker rows ``(ID, kind, payload, version)`` into ``table`` at ``url``.

    A failure raises, so a stream's batch fails and is replayed on restart;
    the replay is harmless because the merge never replaces a row with an
    older or equal one.
    """
    check_identifier(table)
    props = {"driver": driver, **(properties or {})}
    staging = f"{table}_STAGE_{uuid.uuid4().hex[:12].upper()}"
    batch = resolve(rows).toDF("ID", "KIND", "PAYLOAD", "VERSION")
    if num_partitions:
        batch = batch.repartition(num_partitions)
    (
        batch.write.mode("overwrite")
        .option("createTableColumnTypes", column_types)
        .option("batchsize", batchsize)
        .jdbc(url, staging, properties=props)
    )
    try:
        _execute(rows.sparkSession, url, props, [_merge(table, staging, merge_sql)])
    finally:
        _execute(rows.sparkSession, url, props, [f"DROP TABLE {staging}"])


def create_tracker_table(spark: SparkSession, url: str, table: str, driver: str, column_types: str = DEFAULT_COLUMN_TYPES,
                         properties: Mapping[str, str] | None = None) -> None:
    """Create the tracker table empty, keyed by ID."""
    props = {"driver": driver, **(properties or {})}
    _execute(spark, url, props, [f"CREATE TABLE {check_identifier(table)} ({column_types}, PRIMARY KEY (ID))"])


def read_tracker_table(spark: SparkSession, url: str, table: str, driver: str,
                       properties: Mapping[str, str] | None = None) -> DataFrame:
    props = {"driver": driver, **(properties or {})}
    df = spark.read.jdbc(url, check_identifier(table), properties=props)
    return df.toDF(*schemas.TRACKER.fieldNames())
