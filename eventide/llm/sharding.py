"""Deal records to shards through a fixed set of virtual slots.

A record's id decides its slot for ever; only the map from slots to shards
changes.  The map is a small table with a version for each edit, so readers of
an old version keep working and a rebalance moves little more than the bytes
that the change calls for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.scratch import stored
from eventide.sinks.tables import overwrite_partitions

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def record_sizes(records: DataFrame, key: str, text: str, slots: int = SLOTS) -> DataFrame:
    """One row for each record: key, bytes stored, checksum of the text, slot."""
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return records.select(
        F.col(key).alias("key"),
        (F.octet_length(raw) + 8).cast("bigint").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        slot_of(F.col(key), slots).alias("slot"),
    )


def edit_map(weights: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``version, slot, shard, bytes``.

    ``weights`` has ``slot, bytes``.  A slot stays in its shard while the shard
    holds no more than its even share; the others go, heaviest first, to the
    shard that is lightest by then.  Without ``previous`` all slots are dealt.
    Slots without bytes stay where they are or are dealt in turn, for records to
    come.  The fold runs over one row a slot, whatever the number of records.
    """
    total = Window.partitionBy()
    slots = weights.withColumn("share", F.sum("bytes").over(total) / shards)
    if previous is None:
        slots = slots.withColumn("version", F.lit(1)).withColumn("home", F.lit(None).cast("int"))
    else:
        last = previous.groupBy("slot").agg(
            F.max("version").alias("version"), F.max_by("shard", "version").alias("home")
        )
        slots = slots.join(last, "slot", "left")
        slots = slots.withColumn("version", F.coalesce(F.max("version").over(total), F.lit(0)) + 1)
        kept = Window.partitionBy("home").orderBy(F.desc("bytes"), "slot")
        fits = (F.sum("bytes").over(kept) <= F.col("share")) & (F.col("home") < shards)
        slots = slots.withColumn("home", F.when(fits, F.col("home")))
    slots = slots.withColumn("home", F.when(F.col("bytes") > 0, F.col("home")).otherwise(
        F.when(F.col("home") < shards, F.col("home")).otherwise(F.pmod("slot", F.lit(shards)))
    ))
    entry = F.struct((-F.col("bytes")).alias("weight"), "slot", "home")
    one = slots.groupBy("version").agg(F.sort_array(F.collect_list(entry)).alias("todo"))
    held = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate(
            F.filter("todo", lambda t: t["home"] == s), F.lit(0).cast("bigint"), lambda a, t: a - t["weight"]
        ),
    )
    one = one.withColumn("held", held)
    start = F.struct(F.col("held").alias("load"), F.array().cast("array<int>").alias("shards"))

    def deal(state: Column, item: Column) -> Column:
        lightest = (F.array_position(state["load"], F.array_min(state["load"])) - 1).cast("int")
        to = F.coalesce(item["home"], lightest)
        more = F.when(item["home"].isNull(), -item["weight"]).otherwise(F.lit(0))
        load = F.transform(state["load"], lambda x, i: F.when(i == to, x + more).otherwise(x))
        return F.struct(load.alias("load"), F.concat(state["shards"], F.array(to)).alias("shards"))

    dealt = F.aggregate("todo", start, deal, lambda s: s["shards"])
    rows = one.select("version", F.explode(F.arrays_zip(F.col("todo"), dealt.alias("shard"))).alias("row"))
    return rows.select(
        "version", F.col("row.todo.slot").alias("slot"), F.col("row.shard").alias("shard"),
        (-F.col("row.todo.weight")).alias("bytes"),
    )


def keep_version(slot_map: DataFrame, path: str) -> None:
    """Add a version to the table of all versions at ``path``; the same version again replaces itself."""
    overwrite_partitions(slot_map.coalesce(1), path, ["version"])


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The map in its newest version, or as it was in an earlier one."""
    versions = spark.read.schema("version INT, slot INT, shard INT, bytes BIGINT").parquet(path)
    wanted = versions.agg(F.max("version")).first()[0] if version is None else version
    return versions.where(F.col("version") == wanted)


def place(sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its ``position`` there, gapless from 0.

    Records are numbered in their slot, and slots follow each other in their
    shard, so no task sorts more than one slot.
    """
    counts = sizes.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    first = slot_map.select("slot", "shard").join(counts, "slot").select(
        "slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    inside = Window.partitionBy("slot").orderBy("key", "text_crc32", "size")
    return (
        sizes.withColumn("nth", F.row_number().over(inside))
        .join(F.broadcast(first), "slot")  # one row a slot
        .withColumn("position", (F.col("first") + F.col("nth") - 1).cast("bigint"))
        .drop("first", "nth")
    )


def shard_records(
    records: DataFrame, key: str, text: str, shards: int, slots: int = SLOTS, previous: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Place all records in ``shards`` shards of nearly equal bytes.

    Returns the placement (``key, size, text_crc32, slot, shard, position``)
    and the slot map it used.  Null texts count 8 bytes; repeated rows are
    records of their own; an empty table gives an empty placement.
    """
    sizes = stored(record_sizes(records, key, text, slots), "sizes")
    held = sizes.groupBy("slot").agg(F.sum("size").alias("bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    weights = every.join(held, "slot", "left").withColumn("bytes", F.coalesce("bytes", F.lit(0)).cast("bigint"))
    slot_map = stored(edit_map(weights, shards, previous), "slot_map")
    return place(sizes, slot_map), slot_map


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    placed, _ = shard_records(docs, "doc_id", "text", 24)
    return placed.select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )
