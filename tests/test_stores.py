from functools import partial

import pyarrow.parquet as pq
import pytest

from eventide.plans import camera, lookups, streams, words
from tests.clients import Database, Files, Redis
from tests.oracle import duckdb_rows
from tests.test_streams import land


@pytest.mark.parametrize("job, name", [(streams.word_count_hash_sink, "wc/"), (streams.word_count_kv_sink, "")])
def test_counts_reach_the_store(spark, odd, tmp_path, job, name):
    land(odd, str(tmp_path / "in"), "word_lines", 3, order="seq")
    got = job(spark, str(tmp_path / "in"), files_per_batch=1, connect=partial(Redis, str(tmp_path / "store")))
    expected = {w: str(c) for w, c in duckdb_rows(words.BATCH_WORD_COUNT_SQL, odd)[1]}
    assert dict(map(tuple, got.collect())) == expected
    assert Files(tmp_path / "store").all() == {name + w: c for w, c in expected.items()}


@pytest.mark.parametrize("job, table, sql", [
    (streams.word_total_upsert, "word_lines", words.BATCH_WORD_COUNT_SQL),
    (streams.monitor_flow_upsert, "car_passes", streams.MONITOR_RUNNING_FLOW_SQL),
])
def test_totals_reach_the_database(spark, odd, tmp_path, job, table, sql):
    land(odd, str(tmp_path / "in"), table, 3, order="seq")
    job(spark, str(tmp_path / "in"), files_per_batch=1, connect=partial(Database, str(tmp_path / "store")))
    assert Files(tmp_path / "store").all() == {k: str(v) for k, v in duckdb_rows(sql, odd)[1]}


@pytest.mark.parametrize("job, table", [
    (streams.word_total_upsert, "word_lines"), (streams.word_count_hash_sink, "word_lines"),
    (streams.resumable_word_count, "word_lines"), (streams.running_word_count, "word_lines"),
    (streams.monitor_running_flow, "car_passes"),
    (camera.camera_lines_ingest, "camera_lines"), (lookups.owner_table_upsert, "car_owners"),
])
def test_empty_table(spark, odd, tmp_path, job, table):
    pq.write_table(pq.read_table(f"{odd}/{table}.parquet").slice(0, 0), str(tmp_path / f"{table}.parquet"))
    assert job(spark, str(tmp_path)).collect() == []
