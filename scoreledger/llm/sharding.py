"""Sharding by fixed virtual slots.

Rows hash into a few thousand virtual slots that never change. A small map says which shard holds each
slot. The map is built from the bytes in each slot, stored as a numbered version, and edited when data or
the number of shards changes: slots move one at a time, and rows never change their slot.

The largest table that meets in one task is the map itself, one row per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import saved

SLOTS = 4096


def with_slot(df: DataFrame, key: str, content_crc: str, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``. The content takes part in the hash, so a key that repeats (or is null) on
    many different rows still spreads over the slots."""
    return df.withColumn("virtual_slot", F.pmod(F.xxhash64(key, content_crc), F.lit(slots)).cast("int"))


def slot_sizes(df: DataFrame, size: str) -> DataFrame:
    """Bytes and rows in each occupied slot."""
    return df.groupBy("virtual_slot").agg(F.sum(size).alias("slot_bytes"), F.count(F.lit(1)).alias("slot_rows"))


def place_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.02) -> DataFrame:
    """Give every slot a shard: the largest slots first, each to the shard with the fewest bytes so far.

    With a ``current`` map (virtual_slot, shard), a slot stays where it is while its shard holds no more
    than the mean plus ``slack``; only the surplus moves. Returns virtual_slot, slot_bytes, slot_rows, shard.
    """
    held = sizes.withColumn("held", F.lit(None).cast("int"))
    if current is not None:
        held = sizes.join(current.select("virtual_slot", F.col("shard").cast("int").alias("held")), "virtual_slot", "left")
    # One array of at most as many entries as there are slots.
    row = held.agg(
        F.sort_array(F.collect_list(F.struct("slot_bytes", "virtual_slot", "slot_rows", "held")), asc=False).alias("ordered"),
        (F.sum("slot_bytes") / shards * (1 + slack)).alias("full"),
    )
    step = f"""
        aggregate(ordered,
            named_struct('loads', array_repeat(0L, {shards}), 'placed', cast(array() as array<int>)),
            (acc, s) -> transform(array(
                    if(s.held < {shards} and acc.loads[s.held] + s.slot_bytes <= full,
                       s.held, cast(array_position(acc.loads, array_min(acc.loads)) - 1 as int))),
                k -> named_struct(
                    'loads', transform(acc.loads, (v, i) -> if(i = k, v + s.slot_bytes, v)),
                    'placed', concat(acc.placed, array(k))))[0],
            acc -> acc.placed)
    """
    return (
        row.select("ordered", F.expr(step).alias("placed"))
        .select(F.explode(F.arrays_zip("ordered", "placed")).alias("z"))
        .select("z.ordered.virtual_slot", "z.ordered.slot_bytes", "z.ordered.slot_rows", F.col("z.placed").alias("shard"))
    )


def store_map(placed: DataFrame, path: str, version: int) -> DataFrame:
    """Write a map as ``version`` under ``path`` (earlier versions stay) and read that version back."""
    placed.coalesce(1).write.parquet(f"{path}/version={version}")
    return read_map(placed.sparkSession, path, version)


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of a slot map, with its number as ``map_version``."""
    return spark.read.parquet(f"{path}/version={version}").withColumn("map_version", F.lit(version))


def assign(df: DataFrame, slot_map: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``shard``, ``map_version`` and ``position``: the row's place in its shard, from 0 without gaps.

    Rows are numbered within their virtual slot and slots are laid end to end within their shard, so no
    task sorts a whole shard. The map has one row per slot and is broadcast.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = slot_map.select(
        "virtual_slot", "shard", "map_version", F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("rows_before")
    )
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order_by))
    return (
        df.withColumn("row_in_slot", within)
        .join(F.broadcast(placed), "virtual_slot")
        .withColumn("position", F.col("rows_before") + F.col("row_in_slot") - 1)
        .drop("rows_before", "row_in_slot")
    )


def document_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, size and checksum of each document. The size is its UTF-8 bytes plus one for the separator; a
    null text has size 1 and checksum 0. Saved, so that texts are read only once."""
    return saved(
        docs.select(
            F.col(key),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
            F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("bigint").alias("text_crc32"),
        ),
        "document-sizes",
    )
