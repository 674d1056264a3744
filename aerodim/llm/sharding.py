"""Stable placement of keys on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table.  Shards take turns claiming their next free slot until the table is full,
so each owns an equal share, and adding or removing a shard moves few slots.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodim.llm.common import read_table

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of its shard.  ``slots`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards) or slots < len(shards):
        raise ValueError("shard names must be distinct, and from one up to the number of slots")
    starts = [zlib.crc32(f"start {s}".encode()) % slots for s in shards]
    steps = [zlib.crc32(f"step {s}".encode()) % (slots - 1) + 1 for s in shards]
    table, at = [-1] * slots, starts
    for turn in range(slots):
        i = turn % len(shards)
        while table[at[i]] >= 0:
            at[i] = (at[i] + steps[i]) % slots
        table[at[i]] = i
    return table


def place(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` (the shard's name) added.

    Equal keys share a shard, a null key has one too, and all rows are kept.  The
    table has ``slots`` rows and is broadcast; rows are never shuffled.  Columns
    already called ``slot`` or ``shard`` are replaced.
    """
    spark = rows.sparkSession
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    table = spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot").select(
        *[c for c in rows.columns if c not in ("slot", "shard")], "slot", "shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 256, by ``doc_id``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars")
    return place(docs, "doc_id", [f"shard-{i:04d}" for i in range(256)])
