"""Key-value and wide-column store sinks, one connection per partition.

``connect`` is called once per task and its connection closed at the end, also
on failure.  Writes go out every ``BATCH`` rows, so a task holds few of them.
All values are absolute: a retried batch writes the same ones again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row

BATCH = 5000


def _write(batch: DataFrame, connect: Callable[[], object], send: Callable[[object, list[Row]], None]) -> None:
    def run(rows: Iterator[Row]) -> None:
        client = connect()
        try:
            while part := list(islice(rows, BATCH)):
                send(client, part)
        finally:
            client.close()

    batch.foreachPartition(run)


def hash_sink(batch: DataFrame, name: str, field: str, value: str, connect: Callable[[], object]) -> None:
    """``HSET name field value`` for every row, through a Redis client."""

    def send(client, rows: list[Row]) -> None:
        pipe = client.pipeline()
        for f, v in rows:
            pipe.hset(name, f, v)
        pipe.execute()

    _write(batch.select(field, value), connect, send)


def kv_sink(batch: DataFrame, key: str, value: str, connect: Callable[[], object]) -> None:
    """``SET key value`` for every row, through a Redis client."""

    def send(client, rows: list[Row]) -> None:
        pipe = client.pipeline()
        for k, v in rows:
            pipe.set(k, v)
        pipe.execute()

    _write(batch.select(key, value), connect, send)


def cell_sink(batch: DataFrame, table: str, connect: Callable[[], object]) -> None:
    """Put ``row_key, family, qualifier, value`` cells, through a HappyBase connection."""

    def send(client, rows: list[Row]) -> None:
        cells = client.table(table).batch()
        for row_key, family, qualifier, value in rows:
            cells.put(row_key.encode(), {f"{family}:{qualifier}".encode(): value.encode()})
        cells.send()

    _write(batch.select("row_key", "family", "qualifier", "value"), connect, send)


def redis_connection(host: str, port: int = 6379, db: int = 0, password: str | None = None) -> Callable[[], object]:
    """Opens clients of a Redis server (needs the ``redis`` package)."""

    def connect():
        import redis

        return redis.Redis(host=host, port=port, db=db, password=password)

    return connect
