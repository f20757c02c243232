"""Physical-plan checks: native jobs stay in the JVM; sliding windows are
generated after the shuffle, not before it."""

import contextlib
import io

import pytest

from eventide.plans import calls, event_time, lookups, traffic, words

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow", "FlatMapGroupsInArrow", "PythonUDTF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


NATIVE = [
    traffic.monitor_flow_tumbling,
    traffic.car_speed_avg_sliding,
    traffic.window_speed_sort,
    traffic.segment_travel_times,
    lookups.city_asof_lookup,
    lookups.owner_refreshing_lookup,
    words.running_word_count,
    words.count_window_all_max_word,
    event_time.bounded_watermark_word_count,
    event_time.allowed_lateness_refire,
    calls.hop_call_duration,
]


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_have_no_python_step(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(op in text for op in PYTHON_OPERATORS), text


@pytest.mark.parametrize("job,reads", [(traffic.car_speed_avg_sliding, 1), (traffic.sliding_speed_sort, 2)], ids=["avg", "sort"])
def test_sliding_windows_generated_after_the_shuffle(spark, sf001, job, reads):
    text = plan_text(job(spark, sf001))
    assert "Exchange hashpartitioning(_ev_chunk" in text
    # The plan prints parents first: the window generator sits above every
    # exchange, so only (at most two) copies per row are shuffled.
    assert text.index("Generate explode(sequence(") < text.index("Exchange")
    # One generator makes the windows, and one for each read of the rows their chunks.
    assert text.count("Generate explode(sequence(") == 1 + reads


def test_sliding_ranks_shuffle_the_rows_once(spark, sf001):
    """Counts and ranks read the same shuffled rows, so these are on disk once."""
    df = traffic.sliding_speed_sort(spark, sf001)
    df.tail(1)
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final
    assert "Exchange hashpartitioning(seq" not in final
