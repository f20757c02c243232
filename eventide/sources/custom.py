"""A partitioned, replayable user-defined source over an ordered table.

The source splits a parquet table (one file or a folder) by ranges of an
arrival-order column (``seq``): each range is one input partition, read by one
task with a pushed-down range filter.  As a stream, the offset is the next ``seq`` to
read, so a restarted query replays exactly the ranges it had not
committed.
"""

from __future__ import annotations

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType


class SeqRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        self.lo = lo
        self.hi = hi


def _bounds(path: str, column: str) -> tuple[int, int] | None:
    """Smallest and largest value of ``column`` in a file or a folder of files.

    They come from the footers.  A row group without statistics is read instead,
    that column alone.
    """
    import pyarrow.compute as pc
    import pyarrow.dataset as ds

    found = []
    for file in ds.dataset(path, format="parquet").get_fragments():
        for group in file.split_by_row_group():
            known = group.row_groups[0].statistics.get(column)
            if known:
                found.append((known["min"], known["max"]))
            else:
                ends = (pc.min_max(b.column(0)).as_py() for b in group.to_batches(columns=[column]))
                found += [(e["min"], e["max"]) for e in ends if e["min"] is not None]
    return (min(lo for lo, _ in found), max(hi for _, hi in found)) if found else None


def _ranges(lo: int, hi: int, parts: int) -> list[SeqRange]:
    span = hi - lo
    if span <= 0:
        return []
    step = max(1, -(-span // parts))
    return [SeqRange(a, min(a + step, hi)) for a in range(lo, hi, step)]


def _read(path: str, column: str, part: SeqRange, schema: StructType):
    import pyarrow.dataset as ds
    from pyspark.sql.pandas.types import to_arrow_schema

    # Spark writes times as INT96 by default, which Arrow would read in nanoseconds.
    files = ds.ParquetFileFormat(coerce_int96_timestamp_unit="us")
    inside = (ds.field(column) >= part.lo) & (ds.field(column) < part.hi)
    yield from ds.dataset(path, schema=to_arrow_schema(schema), format=files).to_batches(filter=inside)


class _Reader(DataSourceReader):
    def __init__(self, options, schema):
        self.schema = schema
        self.path = options["path"]
        self.column = options.get("order_column", "seq")
        self.parts = int(options.get("partitions", "8"))

    def partitions(self):
        b = _bounds(self.path, self.column)
        return _ranges(b[0], b[1] + 1, self.parts) if b else []

    def read(self, partition):
        return _read(self.path, self.column, partition, self.schema)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options, schema):
        self.schema = schema
        self.path = options["path"]
        self.column = options.get("order_column", "seq")
        self.parts = int(options.get("partitions", "8"))
        self.per_batch = int(options.get("rows_per_batch", "0"))

    def initialOffset(self):
        b = _bounds(self.path, self.column)
        return {"next": b[0] if b else 0}

    def latestOffset(self):
        b = _bounds(self.path, self.column)
        return {"next": b[1] + 1 if b else 0}

    def partitions(self, start, end):
        lo, hi = start["next"], end["next"]
        return _ranges(lo, hi, self.parts)

    def read(self, partition):
        return _read(self.path, self.column, partition, self.schema)

    def commit(self, end):
        pass


class SeqTableSource(DataSource):
    """``spark.read.format("seq_table")``: options ``path``, ``schema``,
    ``order_column`` (default ``seq``) and ``partitions`` (default 8)."""

    @classmethod
    def name(cls):
        return "seq_table"

    def schema(self):
        return self.options["schema"]

    def reader(self, schema):
        return _Reader(self.options, schema)

    def streamReader(self, schema):
        return _StreamReader(self.options, schema)


def register(spark) -> None:
    spark.dataSource.register(SeqTableSource)
