"""User code with state, timers and several outputs for every key of a stream.

A process has a ``state`` (the columns it keeps for a key, as a schema string),
``on_row(context, row)`` and ``on_timer(context, time)``.  A key's rows and
timers are handled in order of time, however the stream is cut into batches: a
timer fires before a row at or after its time, and at the latest when the watermark
passes it.

Spark keeps state and a timer for groups of keys.  Each call to its state store costs
about as much as handling a hundred rows, so a call for every key would take most of the time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC
from operator import itemgetter
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from eventide.streaming.runner import use_rocksdb_state

#: Groups that the keys of a stream are divided into.
GROUPS = 1024


class Context:
    """What a process sees and does while it handles one key.

    ``state`` is a tuple or None; setting it to None (or to nulls only) forgets it.
    """

    def __init__(self, key, row: Row, state: tuple = (), timers: Iterable[int] = ()):
        self.key = key
        self.state = tuple(state) if any(v is not None for v in state) else None
        self.timers = set(timers)
        self._row, self._out = row, []

    def set_timer(self, time: int) -> None:
        """Call ``on_timer`` at ``time`` (epoch milliseconds); equal timers fire once."""
        self.timers.add(time)

    def delete_timer(self, time: int) -> None:
        self.timers.discard(time)

    def emit(self, *values, output: str = "main") -> None:
        """Add a row of the key to an output."""
        self._out.append(self._row(output, self.key, *values))

    def take(self) -> list[Row]:
        rows, self._out = self._out, []
        return rows


class Process(Protocol):
    state: str

    def on_row(self, context: Context, row: Row) -> None: ...

    def on_timer(self, context: Context, time: int) -> None: ...


class KeyedProcess(StatefulProcessor):
    """Runs a process for a group of keys, with one read and one write of Spark's state a batch.

    The state lists every key that has a state or timers.  Spark's timer is the
    earliest of all keys; when it fires, so does every other that is due.
    """

    def __init__(self, process: Process, key: tuple[int, str], order: list[int], names: list[str]):
        self.process, (self.key, self.key_type), self.order, self.names = process, key, order, names
        self.width = len(StructType.fromDDL(process.state))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.row = handle, Row(*self.names)
        self.kept = handle.getListState("kept", f"of_key {self.key_type}, {self.process.state}, timers ARRAY<BIGINT>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        contexts, timer = self._load()
        time = self.order[0]
        for row in sorted(rows, key=itemgetter(*self.order)):
            context = contexts.get(row[self.key])
            if context is None:
                context = contexts[row[self.key]] = Context(row[self.key], self.row)
            self._fire(context, row[time])
            self.process.on_row(context, row)
            yield from context.take()
        self._save(contexts, timer)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        contexts, _ = self._load()
        for context in contexts.values():
            self._fire(context, timerValues.getCurrentWatermarkInMs())
            yield from context.take()
        self._save(contexts, None)  # Spark forgets the timer itself

    def _fire(self, context: Context, now: int) -> None:
        while context.timers and (due := min(context.timers)) <= now:
            context.timers.remove(due)
            self.process.on_timer(context, due)

    def _load(self) -> tuple[dict, int | None]:
        """What is kept for each key, and the time of Spark's timer."""
        contexts = {}
        for key, *state, timers in self.kept.get():
            if self.key_type == "timestamp" and key is not None:
                key = key.astimezone(UTC)  # rows have a time zone, the state store gives local time
            contexts[key] = Context(key, self.row, state, timers)
        return contexts, self._earliest(contexts)

    def _earliest(self, contexts: dict) -> int | None:
        return min((t for c in contexts.values() for t in c.timers), default=None)

    def _save(self, contexts: dict, timer: int | None) -> None:
        kept = [(c.key, *(c.state or [None] * self.width), sorted(c.timers)) for c in contexts.values() if c.timers or c.state is not None]
        if kept:
            self.kept.put(kept)
        else:
            self.kept.clear()
        earliest = self._earliest(contexts)
        if earliest != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if earliest is not None:
                self.handle.registerTimer(earliest)

    def close(self) -> None:
        pass


def keyed_process(df: DataFrame, key: str, time: str, order: list[str], process: Process, schema: str, groups: int = GROUPS) -> DataFrame:
    """Run ``process`` for every ``key`` of a stream that has a watermark.

    ``time`` is a column of epoch milliseconds; rows of one time come in the order of
    ``order``, columns without nulls.  Returns the name of the output that each row was
    emitted to (``output``), the key, and the columns of ``schema``.  Keys are the same
    if they are equal in Python, so NaN is a new key in every row.

    A batch reads and writes all that is kept for the ``groups`` of its keys.  More of them suit
    small batches while very many keys have a state; a checkpoint keeps to its number.
    """
    use_rocksdb_state(df.sparkSession)
    key_type = df.schema[key].dataType.simpleString()
    emitted = f"output STRING, `{key}` {key_type}, {schema}"
    columns = df.columns
    processor = KeyedProcess(process, (columns.index(key), key_type), [columns.index(c) for c in (time, *order)], StructType.fromDDL(emitted).names)
    grouped = df.withColumn("_ev_group", F.pmod(F.xxhash64(key), F.lit(groups))).groupBy("_ev_group")
    return grouped.transformWithState(statefulProcessor=processor, outputStructType=emitted, outputMode="Append", timeMode="EventTime")
