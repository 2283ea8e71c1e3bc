"""Shards of nearly equal size through a fixed number of virtual slots.

A record's slot is a hash of its text, so equal texts travel together and a
record's slot never depends on the number of shards.  Only the small map from
slots to shards does.  It is stored in versions; rebalancing edits the latest
version and moves few slots.  Only a text whose copies together outweigh a whole
shard is spread over several slots.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
#: Copies of one text that do not fit in a shard are spread in pieces of about 1/PARTS of a shard.
PARTS = 8
#: Cells per shard in which positions are numbered independently.
CELLS = 1024
#: Bytes that every record takes besides its text.
RECORD_BYTES = 8


def place_slots(loads: dict[int, int], shards: int, previous: list[int] | None = None, slack: float = 0.01) -> list[int]:
    """The shard of every slot, with nearly equal total loads.

    Without ``previous``, the heaviest slots are placed first, each on the
    lightest shard.  With it, slots stay where they are unless their shard is
    more than ``slack`` above the mean or no longer exists.
    """
    mean = sum(loads.values()) / shards
    placed = list(previous) if previous else [-1] * SLOTS
    totals = [0] * shards
    loose = []
    by_load = sorted(range(SLOTS), key=lambda s: (loads.get(s, 0), s))
    for slot in by_load:  # light slots stay first, so that few heavy ones have to move
        shard, load = placed[slot], loads.get(slot, 0)
        if 0 <= shard < shards and totals[shard] + load <= mean * (1 + slack):
            totals[shard] += load
        else:
            loose.append(slot)
    lightest = [(total, shard) for shard, total in enumerate(totals)]
    heapq.heapify(lightest)
    for slot in reversed(loose):
        total, shard = heapq.heappop(lightest)
        placed[slot] = shard
        heapq.heappush(lightest, (total + loads.get(slot, 0), shard))
    return placed


def store_map(spark: SparkSession, root: str, version: int, placed: list[int]) -> None:
    """Writes one version of the slot map; a version is never changed later."""
    shards = F.split(F.lit(",".join(map(str, placed))), ",")
    (
        spark.range(1)
        .select(F.posexplode(shards).alias("virtual_slot", "shard"))
        .select("virtual_slot", F.col("shard").cast("int"))
        .coalesce(1)
        .write.parquet(f"{root}/version={version}")
    )


def read_map(spark: SparkSession, root: str, version: int) -> DataFrame:
    """``SLOTS`` rows: ``virtual_slot`` and its ``shard`` in this version."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{root}/version={version}")


def records(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The narrow rows that sharding works on: id, size, checksum and content hash; a null text has no bytes."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    )


def with_slots(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with their ``virtual_slot``; fewer than ``shards`` texts can outweigh a shard, so that list is broadcast."""
    total = rows.agg(F.sum("size")).first()[0] or 1
    share = F.col("bytes") / total
    spread = (
        rows.groupBy("content")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .where((F.col("rows") > 1) & (share > 1 / shards))
        .select("content", F.ceil(share * PARTS * shards).alias("pieces"))
    )
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0))
    return (
        rows.join(F.broadcast(spread), "content", "left")
        .withColumn("virtual_slot", F.pmod(F.xxhash64("content", piece), F.lit(SLOTS)).cast("int"))
        .drop("pieces")
    )


def slot_loads(slotted: DataFrame) -> dict[int, int]:
    """Bytes per slot: at most ``SLOTS`` rows."""
    return {r["virtual_slot"]: r["load"] for r in slotted.groupBy("virtual_slot").agg(F.sum("size").alias("load")).collect()}


def with_positions(sharded: DataFrame) -> DataFrame:
    """Numbers the rows of every shard from 0 without gaps, as ``slot``.

    Rows are numbered inside hashed cells, and a small table of at most
    ``CELLS`` rows per shard says where each cell begins.
    """
    rows = sharded.withColumn("cell", F.pmod(F.xxhash64("doc_id", "size"), F.lit(CELLS)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        rows.groupBy("shard", "cell")
        .agg(F.count("*").alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    )
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (
        rows.withColumn("inside", inside - 1)
        .join(F.broadcast(begins), ["shard", "cell"])
        .withColumn("slot", F.col("begin") + F.col("inside"))
        .drop("cell", "begin", "inside")
    )


def shard_documents(docs: DataFrame, root: str, shards: int = 24) -> DataFrame:
    """One row per document with its size, checksum, virtual slot, ``shard`` and position in it (``slot``).

    Shards have nearly equal bytes.  ``root`` is a new folder on shared storage;
    the slot map is stored there as version 1.  Null texts have no bytes, rows
    with a null id are placed like any other, repeated rows each get a position,
    and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    records(docs).write.parquet(f"{root}/records")
    slotted = with_slots(spark.read.parquet(f"{root}/records"), shards)
    store_map(spark, f"{root}/map", 1, place_slots(slot_loads(slotted), shards))
    placed = slotted.join(F.broadcast(read_map(spark, f"{root}/map", 1)), "virtual_slot")
    return with_positions(placed).withColumn("map_version", F.lit(1))


def rebalance(placed: DataFrame, root: str, shards: int) -> DataFrame:
    """Edits the stored slot map for ``shards`` shards and today's loads, and places the records by it.

    ``placed`` is the result of an earlier placement, with rows added or gone since:
    it needs ``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot``.  The edited map is
    stored as the next version under ``root``; slots move only where a shard is too
    full, new or gone.
    """
    spark = placed.sparkSession
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(f"{root}/map")
    latest = versions.agg(F.max("version")).first()[0]
    previous = [r["shard"] for r in read_map(spark, f"{root}/map", latest).orderBy("virtual_slot").collect()]
    store_map(spark, f"{root}/map", latest + 1, place_slots(slot_loads(placed), shards, previous))
    slotted = placed.drop("shard", "slot", "map_version")
    moved = slotted.join(F.broadcast(read_map(spark, f"{root}/map", latest + 1)), "virtual_slot")
    return with_positions(moved).withColumn("map_version", F.lit(latest + 1))
