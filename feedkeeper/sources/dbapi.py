"""A tracker in a SQL store with a statement of its own for "insert or replace", such as ``UPSERT INTO``.

Spark's JDBC writer only knows ``INSERT``. Here each task opens one connection of Python's DB-API and sends its rows
as parameters of the store's statement.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row

from feedkeeper.operators.tracker import resolve
from feedkeeper.sources.jdbc import check_identifier


def upsert_statement(table: str) -> str:
    """Insert or replace one tracker row, for stores that know ``UPSERT INTO``."""
    return f"UPSERT INTO {check_identifier(table)} (ID, KIND, PAYLOAD, VERSION) VALUES (?, ?, ?, ?)"


def upsert_rows(rows: DataFrame, connect: Callable[[], Any], statement: str, batch_size: int = 1000) -> None:
    """Send the newest of the tracker rows of each key to the store that ``connect`` opens.

    ``statement`` takes ID, kind, payload and version, in this order. Running it again writes the same rows. If it
    replaces rows whatever their version, the row sent last stays: add the store's own condition where older
    versions may come late. Every ``batch_size`` rows are committed. A failure raises, so that a stream repeats its batch.
    """

    def send(part: Iterator[Row]) -> None:
        values = map(tuple, part)
        batch = list(islice(values, batch_size))
        if not batch:
            return
        connection = connect()
        try:
            cursor = connection.cursor()
            while batch:
                cursor.executemany(statement, batch)
                connection.commit()
                batch = list(islice(values, batch_size))
        finally:
            connection.close()

    resolve(rows).select("ID", "kind", "payload", "version").foreachPartition(send)
