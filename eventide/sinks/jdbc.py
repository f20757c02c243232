"""Relational upsert: update by key, insert when no row changed.

Each partition of a micro-batch opens one connection from a caller-supplied
DB-API factory (MySQL, PostgreSQL, ...), runs ``UPDATE`` per row and
``INSERT`` for the rows whose update changed nothing, and commits once.  The
batch holds one row per key with its absolute value, so replaying a batch
writes the same values and a retry leaves the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def upsert_statements(table: str, keys: Sequence[str], values: Sequence[str], style: str = "%s") -> tuple[str, str]:
    """The parameterised UPDATE and INSERT statements for one row."""
    sets = ", ".join(f"{v} = {style}" for v in values)
    where = " AND ".join(f"{k} = {style}" for k in keys)
    cols = [*keys, *values]
    update = f"UPDATE {table} SET {sets} WHERE {where}"
    insert = f"INSERT INTO {table} ({', '.join(cols)}) VALUES ({', '.join([style] * len(cols))})"
    return update, insert


def jdbc_upsert(batch: DataFrame, connect: Callable[[], object], table: str, keys: Sequence[str], style: str = "%s") -> None:
    """Upsert every row of ``batch`` into ``table`` (connection per partition)."""
    values = [c for c in batch.columns if c not in keys]
    update, insert = upsert_statements(table, keys, values, style)

    def run(rows):
        conn = connect()
        try:
            cur = conn.cursor()
            for r in rows:
                cur.execute(update, [r[v] for v in values] + [r[k] for k in keys])
                if cur.rowcount == 0:
                    cur.execute(insert, [r[c] for c in [*keys, *values]])
            conn.commit()
        finally:
            conn.close()

    batch.foreachPartition(run)
