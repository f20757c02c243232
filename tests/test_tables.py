import random

import pytest

from eventide.sinks.tables import KeyedTable

SCHEMA = "k BIGINT, v STRING"


def test_current_rows_come_from_few_parts_after_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MERGED", 3)
    table, draw, known, was = KeyedTable(f"{tmp_path}/t", ["k"]), random.Random(5), {}, {}
    for batch in range(0, 60, 2):  # some numbers may never come
        rows = {draw.randrange(12): draw.choice([None, f"{batch}"]) for _ in range(3)}
        was[batch] = dict(known)
        known |= rows
        for _ in range(2 if batch % 8 == 0 else 1):  # a retried batch
            table.upsert(spark.createDataFrame(list(rows.items()), SCHEMA).coalesce(1), batch)
    assert dict(map(tuple, table.current(spark, SCHEMA).collect())) == known
    assert len(table.parts(spark)) <= 3 * 4
    for batch in (2, 20, 46):
        assert dict(map(tuple, table.current(spark, SCHEMA, before=batch).collect())) == was[batch]
    assert table.batch(spark, 58, SCHEMA).count() == len(rows)


def test_latest_of_a_batch_survives_merging(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MERGED", 2)
    table = KeyedTable(f"{tmp_path}/t", ["k"], order="at")
    for batch in range(5):
        table.upsert(spark.createDataFrame([(1, 9 - batch, f"new {batch}"), (1, 0, "old"), (None, 1, "no key")], "k long, at long, v string"), batch)
    assert sorted(table.current(spark).select("v", "at").collect()) == [("new 4", 5), ("no key", 1)]


def test_a_table_without_batches_is_empty(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/none", ["k"])
    assert table.current(spark, SCHEMA).isEmpty() and table.batch(spark, 1, SCHEMA).isEmpty()
    with pytest.raises(Exception, match="schema"):
        table.current(spark)
