import os

from pyspark.sql import functions as F

from eventide.operators import rows, udfs
from eventide.operators.tables import as_table
from eventide.operators.watermarks import with_time
from eventide.sinks.text import write_text
from eventide.sources import files


def test_read_text_and_csv(spark, tmp_path):
    p = tmp_path / "scores.txt"
    p.write_text("1 zs 80.5\n2 ls 59\n3 ww 99\n", encoding="utf-8")
    assert [r.value for r in files.read_text(spark, str(p)).collect()] == ["1 zs 80.5", "2 ls 59", "3 ww 99"]
    df = files.read_csv(spark, str(p), "id INT, name STRING, score DOUBLE", sep=" ")
    view = as_table(df)
    got = spark.sql(f"SELECT id, name FROM {view} WHERE score > 60 ORDER BY id").collect()
    assert [(r.id, r.name) for r in got] == [(1, "zs"), (3, "ww")]


def test_sequence_inclusive(spark):
    got = [r.value for r in files.sequence(spark, 1, 10, 3).collect()]
    assert got == list(range(1, 11))


def test_from_rows_and_watch_files(spark, tmp_path):
    from eventide.streaming.runner import run_to_end

    landing = tmp_path / "in"
    landing.mkdir()
    (landing / "a.txt").write_text("x y\nz\n", encoding="utf-8")
    (landing / "b.txt").write_text("w\n", encoding="utf-8")
    s = files.watch_files(spark, str(landing), files_per_batch=1)
    run_to_end(s.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "ck"))
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["w", "x y", "z"]
    df = files.from_rows(spark, [(1, "a")], "id INT, v STRING")
    assert df.collect()[0].v == "a"


def test_custom_partitioner_golden_layout(spark, tmp_path):
    keys = files.sequence(spark, 1, 10)
    routed = rows.partition_by(keys, 4, "value")
    write_text(routed.withColumn("one", F.lit(1)), str(tmp_path / "out"), ["value", "one"])
    layout = {}
    for name in sorted(os.listdir(tmp_path / "out")):
        if name.startswith("part-"):
            part = int(name.split("-")[1])
            layout[part] = sorted(int(line[1:].split(",")[0]) for line in (tmp_path / "out" / name).read_text().split())
    assert layout == {0: [4, 8], 1: [1, 5, 9], 2: [2, 6, 10], 3: [3, 7]}


def test_side_output_and_split(spark):
    df = spark.createDataFrame([("101",), ("100",), ("x",)], "v string")
    main, side = rows.side_output(df, F.col("v").try_cast("bigint") > 100)
    assert [r.v for r in main.collect()] == ["101"]
    assert sorted(r.v for r in side.collect()) == ["100", "x"]


def test_parse_lines_divert(spark):
    df = spark.createDataFrame([("a,1",), ("b,x",), ("c",)], "line string")
    out = rows.parse_lines(df, "line", ",", [("k", "string"), ("n", "bigint")], on_error="divert")
    got = sorted((r.k, r.n, r._error) for r in out.collect())
    assert got == [("a", 1, False), ("b", None, True), ("c", None, True)]


def test_with_time_units(spark):
    df = spark.createDataFrame([(1000,)], "t bigint")
    r = with_time(df, "event", "t", unit="s").collect()[0]
    assert r.ts.year == 1970 and r.ts.minute == 16


def test_table_function_and_aggregate(spark):
    df = spark.createDataFrame([("  a b a ",), ("",), (None,), ("\t\x00é  \u2003\r",), (" \n ",)], "line string")
    pairs = udfs.table_function(df, udfs.WordPairs)
    got = sorted((r.word, r.one) for r in pairs.collect())
    assert got == [("", 1), ("", 1), ("", 1), ("a", 1), ("a", 1), ("b", 1), ("é", 1), ("\u2003", 1)]
    nums = spark.createDataFrame([("k", 10), ("k", 20), ("j", 5)], "k string, v bigint")
    mean = udfs.aggregate(nums.groupBy("k"), {"total": F.sum("v"), "n": F.count("v")}, F.col("total") / F.col("n"))
    assert {r.k: r.result for r in mean.collect()} == {"k": 15.0, "j": 5.0}


def test_parse_time_millis_and_minute_key(spark):
    from eventide.functions import parse_time_millis, utc_minute_key

    df = spark.createDataFrame([("2026-03-03 18:20:37",), ("2026/03/03 18:20:37",)], "s string")
    got = df.select(parse_time_millis("s").alias("ms")).collect()
    assert got[0].ms == 1772562037000 and got[1].ms is None
    key = df.select(utc_minute_key(F.timestamp_millis(parse_time_millis("s"))).alias("k")).collect()[0].k
    assert key == "202603031820"


def test_to_append_on_table_and_stream(spark, tmp_path):
    from eventide.operators.tables import to_append

    df = spark.createDataFrame([(1,)], "x int")
    assert to_append(df) is df
    (tmp_path / "in").mkdir()
    s = files.watch_files(spark, str(tmp_path / "in"))
    assert to_append(s).__class__.__name__ == "DataStreamWriter"


def test_labelled_lines_on_a_stream(spark, tmp_path):
    from eventide.sinks.text import labelled_lines, print_sink
    from eventide.streaming.runner import run_to_end

    landing = tmp_path / "in"
    landing.mkdir()
    (landing / "a.txt").write_text("101\nx\n", encoding="utf-8")
    s = files.watch_files(spark, str(landing))
    assert print_sink(s, "side").__class__.__name__ == "DataStreamWriter"
    writer = labelled_lines(s, "side").writeStream.format("parquet").option("path", str(tmp_path / "out"))
    run_to_end(writer, str(tmp_path / "ck"))
    got = sorted(r.line for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == ['side> {"value":"101"}', 'side> {"value":"x"}']
