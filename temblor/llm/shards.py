"""Shards of near-equal bytes through a fixed number of virtual slots.

Every record hashes to one of ``SLOTS`` slots for good. A small map says which shard holds
each slot. Balancing shards means editing that map: slots move from the fullest shard to the
emptiest until no move helps. Maps are kept by version, so readers of an older one still find
their records and a new version moves only the slots that it edits.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import configure, run_dir, table_path
from ..sources.storage import folder_names, written

SLOTS = 4096
SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def rebalanced(shard_of: list[int], slot_bytes: list[int], shards: int) -> list[int]:
    """An edited copy of the map ``shard_of`` (shard by slot) that evens out the shards' bytes.

    While some slot of the fullest shard is smaller than its lead over the emptiest, the slot
    nearest to half that lead moves there. Slots on shards from ``shards`` on move as well.
    """
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        held[shard % shards].add(slot)
    total = [sum(slot_bytes[s] for s in slots) for slots in held]
    while True:
        full, empty = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        lead = total[full] - total[empty]
        movable = [s for s in held[full] if 0 < slot_bytes[s] < lead]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(2 * slot_bytes[s] - lead), s))
        held[full].remove(slot)
        held[empty].add(slot)
        total[full] -= slot_bytes[slot]
        total[empty] += slot_bytes[slot]
    edited = {slot: shard for shard, slots in enumerate(held) for slot in slots}
    return [edited[slot] for slot in range(len(shard_of))]


def save_map(spark: SparkSession, folder: str, version: int, shard_of: list[int]) -> None:
    """Keep a map as version ``version`` under ``folder``; writing a version that exists is an error."""
    rows = spark.createDataFrame(list(enumerate(shard_of)), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(os.path.join(folder, f"version={version}"))


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """(virtual_slot, shard) of a kept version."""
    return spark.read.schema("virtual_slot int, shard int").parquet(os.path.join(folder, f"version={version}"))


def latest_version(spark: SparkSession, folder: str) -> int | None:
    """Number of the newest map under ``folder``; None if there is none."""
    return max((int(name.removeprefix("version=")) for name in folder_names(spark, folder) if name.startswith("version=")), default=None)


def sharded(docs: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its size, shard and place in the shard.

    The newest map in ``folder`` is edited for the bytes measured and kept as the next version, so later
    calls move only what has come out of balance. The first map is even in slots (version 0). A null text has no bytes; size always counts ``RECORD_BYTES`` more. ``slot`` numbers
    the rows of a shard from 0 without gaps, ``virtual_slot`` is the hash slot. Rows may repeat or
    lack a doc_id; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    crc = F.crc32(F.coalesce("text", F.lit("")))
    records = docs.select(
        F.col("doc_id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"), crc.alias("text_crc32")
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOTS)).cast("int"))
    records = written(records, "shards")
    measured = {r.virtual_slot: r for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    version = latest_version(spark, folder)
    if version is None:
        version = 0
        save_map(spark, folder, version, [slot % shards for slot in range(SLOTS)])
    last = [r.shard for r in load_map(spark, folder, version).orderBy("virtual_slot").collect()]
    shard_of = rebalanced(last, [measured[s].size if s in measured else 0 for s in range(SLOTS)], shards)
    save_map(spark, folder, version + 1, shard_of)

    # Rows before a virtual slot in its shard: a sum over at most SLOTS rows.
    before, filled = [], [0] * shards
    for slot, shard in enumerate(shard_of):
        before.append((slot, filled[shard]))
        filled[shard] += measured[slot].rows if slot in measured else 0
    places = load_map(spark, folder, version + 1).join(spark.createDataFrame(before, "virtual_slot int, before long"), "virtual_slot")
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (
        records.withColumn("in_slot", in_slot)
        .join(F.broadcast(places), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("in_slot") - 1).alias("slot"), "virtual_slot")
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    configure(spark)
    rows = sharded(spark.read.parquet(table_path(base_dir, "documents")), run_dir(spark, "slot-map"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
