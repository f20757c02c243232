import json

import pyarrow.parquet as pq

from eventide.plans import camera, connectors, lookups, words
from eventide.sinks import jdbc
from eventide.sinks.topic import messages
from eventide.sources import topic as topics
from tests.oracle import assert_same


def test_custom_source_batch(spark, odd):
    df = connectors.custom_source_read(spark, odd, partitions=5)
    assert df.rdd.getNumPartitions() == 5
    assert_same(df, connectors.CUSTOM_SOURCE_READ_SQL, odd)


def test_custom_source_reads_a_folder_with_and_without_statistics(spark, tmp_path):
    folder = tmp_path / "word_lines.parquet"
    lines = spark.range(40).selectExpr("id AS seq", "timestamp_seconds(id) AS received_at", "'w' || id AS line")
    lines.where("seq < 30").repartition(3).write.parquet(str(folder))
    plain = pq.ParquetWriter(folder / "part-plain.parquet", (rest := lines.where("seq >= 30").toArrow()).schema, write_statistics=False)
    plain.write_table(rest)
    plain.close()
    got = connectors.custom_source_read(spark, str(tmp_path), partitions=4)
    assert got.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, lines.collect()))


def test_custom_source_stream(spark, odd, tmp_path):
    from eventide.sources import custom
    from eventide.sources.tables import SCHEMAS, table_path
    from eventide.streaming.runner import run_to_end

    custom.register(spark)
    s = (spark.readStream.format("seq_table").option("path", table_path(odd, "word_lines"))
         .option("schema", SCHEMAS["word_lines"]).option("partitions", 3).load())
    run_to_end(s.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "ck"))
    assert_same(spark.read.parquet(str(tmp_path / "out")), connectors.CUSTOM_SOURCE_READ_SQL, odd)


def test_flow_records_without_a_broker(spark, odd):
    rows = connectors.flow_topic_read(spark, odd).collect()
    assert sorted(r.value for r in rows) == sorted(r.value for r in camera.camera_lines_to_records(spark, odd).collect())
    assert all(r.key == r.value.split("\t")[0] and r.offset is None for r in rows)


def test_empty_last_fields_of_a_line_count(spark):
    lines = ["1,c,'p',d,'t',r,,", "1,c,p,d,t,r,", "1,c,p,d,t,r", "monitor_id,,,,,,,"]
    found = camera.flow_records(spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")).collect()
    assert [tuple(r) for r in found] == [(0, "1\tp\tt\t"), (1, "1\tp\tt\t")]


def test_offsets_lead_from_one_read_to_the_next(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    first = topics.text_pairs(spark.createDataFrame([(b"a", b"1", 0, 5, None), (None, b"2", 0, 6, None), (b"b", "é".encode(), 2, 0, None)], schema))
    assert [(r.key, r.value) for r in first.collect()] == [("a", "1"), (None, "2"), ("b", "é")]
    done = topics.next_offsets(first, {1: 9, 2: 1})
    assert done == {0: 7, 1: 9, 2: 1}
    # Delivered again, new, before what was read, and on a partition that is new.
    again = spark.createDataFrame([(0, 6), (0, 7), (1, 8), (3, 0)], "partition int, offset long")
    assert {tuple(r) for r in again.where(topics.not_before(done)).collect()} == {(0, 7), (3, 0)}
    assert again.where(topics.not_before({})).count() == 4
    assert topics.offsets_option("flow", done) == '{"flow": {"0": 7, "1": 9, "2": 1}}'
    assert topics.offsets_option("flow", "latest") == "latest"
    assert topics.next_offsets(again.limit(0), done) == done


def test_messages_are_bytes(spark):
    rows = spark.createDataFrame([("a", "é"), (None, "")], "key string, value string")
    assert [(r.key, r.value) for r in messages(rows).collect()] == [(bytearray(b"a"), bytearray("é".encode())), (None, bytearray())]
    assert messages(rows.select("value")).where("key IS NULL").count() == 2


def test_labelled_console_print(spark, odd):
    got = connectors.labelled_console_print(spark, odd).collect()
    routed = {r.seq: r.out for r in words.number_side_output(spark, odd).collect()}
    assert len(got) == len(routed)
    for r in got:
        label, payload = r.line.split("> ", 1)
        assert label == r.output == routed[json.loads(payload)["seq"]]


def test_owner_table_upsert(spark, odd, tmp_path):
    run = str(tmp_path / "run")
    first = lookups.owner_table_upsert(spark, odd, run_dir=run)
    assert_same(first, lookups.OWNER_TABLE_UPSERT_SQL, odd)
    again = lookups.owner_table_upsert(spark, odd, run_dir=run)
    assert_same(again, lookups.OWNER_TABLE_UPSERT_SQL, odd)


class FakeCursor:
    """A made-up in-memory table standing in for a database, for the test."""

    def __init__(self, table):
        self.table = table
        self.rowcount = 0

    def execute(self, sql, params):
        if sql.startswith("UPDATE"):
            value, key = params
            self.rowcount = 1 if key in self.table else 0
            if key in self.table:
                self.table[key] = value
        else:
            key, value = params
            self.table[key] = value


def test_upsert_statements_and_update_then_insert():
    update, insert = jdbc.upsert_statements("word_totals", ["word"], ["count"])
    assert update == "UPDATE word_totals SET count = %s WHERE word = %s"
    assert insert == "INSERT INTO word_totals (word, count) VALUES (%s, %s)"
    table = {"a": 1}
    cur = FakeCursor(table)
    for key, value in [("a", 3), ("b", 1)]:
        cur.execute(update, [value, key])
        if cur.rowcount == 0:
            cur.execute(insert, [key, value])
    assert table == {"a": 3, "b": 1}
