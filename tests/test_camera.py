from eventide.plans import camera
from tests.oracle import assert_same


def test_records_sql(spark, odd):
    assert_same(camera.camera_lines_to_records(spark, odd), camera.CAMERA_LINES_TO_RECORDS_SQL, odd)


def test_ingest_sql(spark, odd):
    assert_same(camera.camera_lines_ingest(spark, odd), camera.CAMERA_LINES_INGEST_SQL, odd)


def test_ingest_partitions_all_lines_and_rerun_is_stable(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/camera_lines.parquet")
    passes, quarantine = str(tmp_path / "p"), str(tmp_path / "q")
    camera.ingest(lines, passes, quarantine, "a")
    good = spark.read.parquet(passes)
    bad = spark.read.parquet(quarantine)
    assert good.count() + bad.count() == lines.count()
    assert bad.where("reason IS NULL").count() == 0
    bad_count = bad.count()
    before = sorted(map(tuple, good.select(*camera.GOOD_COLUMNS).collect()), key=repr)
    camera.ingest(lines, passes, quarantine, "a")
    after = sorted(map(tuple, spark.read.parquet(passes).select(*camera.GOOD_COLUMNS).collect()), key=repr)
    assert before == after
    assert spark.read.parquet(quarantine).count() == bad_count


def test_every_record_has_three_tabs(spark, odd):
    values = [r.value for r in camera.camera_lines_to_records(spark, odd).collect()]
    assert values and all(v.count("\t") == 3 for v in values)
