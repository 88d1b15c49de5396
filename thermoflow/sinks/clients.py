"""Delivery of rows to external stores, one connection per task.

Each writer takes a *client factory*: a picklable callable that opens a
connection inside the executor (``redis.Redis``, an Elasticsearch client, a
DB-API ``connect``...). Rows are sent in batches from ``foreachPartition``, so
the driver never holds data and every task holds one connection. All writes
are idempotent (set a field, index by id, upsert by key), so a retried task or
a replayed micro-batch leaves the same state.
"""

from __future__ import annotations

from typing import Any, Callable, Iterable

from pyspark.sql import DataFrame

from thermoflow.workers import ship_by_value


def _batches(rows: Iterable[Any], size: int):
    batch = []
    for r in rows:
        batch.append(r)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def hash_set(df: DataFrame, client_factory: Callable[[], Any], hash_name: str,
             field_col: str = "field", value_col: str = "value", batch_size: int = 1000) -> None:
    """``HSET hash_name field value`` for every row, pipelined per batch. The
    frame should hold one row per field (the job picks the latest value)."""
    ship_by_value()

    def send(rows):
        client = client_factory()
        try:
            for batch in _batches(rows, batch_size):
                pipe = client.pipeline()
                for r in batch:
                    pipe.hset(hash_name, r[field_col], r[value_col])
                pipe.execute()
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.select(field_col, value_col).foreachPartition(send)


def index_documents(df: DataFrame, client_factory: Callable[[], Any], index: str,
                    id_col: str = "doc_id", batch_size: int = 500) -> None:
    """Bulk-index one document per row into ``index`` under the row's id, so a
    retried write replaces the document instead of duplicating it. The client
    needs ``bulk(actions)`` taking a list of (index, id, document) triples."""
    ship_by_value()
    fields = [c for c in df.columns if c != id_col]

    def send(rows):
        client = client_factory()
        try:
            for batch in _batches(rows, batch_size):
                client.bulk([(index, r[id_col], {f: r[f] for f in fields}) for r in batch])
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(send)


def upsert_rows(df: DataFrame, connect: Callable[[], Any], statement: str,
                batch_size: int = 1000) -> None:
    """Run a DB-API upsert ``statement`` (one parameter per column, in column
    order) for every row, batched with ``executemany`` and committed per
    batch; e.g. ``INSERT INTO sensor_temp(id, temp) VALUES (?, ?) ON CONFLICT
    (id) DO UPDATE SET temp = excluded.temp`` or a ``MERGE`` statement."""
    ship_by_value()
    cols = df.columns

    def send(rows):
        conn = connect()
        try:
            cur = conn.cursor()
            for batch in _batches(rows, batch_size):
                cur.executemany(statement, [tuple(r[c] for c in cols) for r in batch])
                conn.commit()
        finally:
            conn.close()

    df.foreachPartition(send)
