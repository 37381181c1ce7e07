"""Place rows on shards through a lookup table filled from the shards' preferences.

Each shard has its own order of preference over the slots of a prime-sized table. Shards
take turns, each claiming the first free slot of its order, until every slot has an owner.
Every shard so owns nearly the same number of slots, and adding or removing a shard
leaves most slots where they were. A row's key is hashed to a slot; the broadcast
table gives the slot's shard.

A null key is a key of its own. Rows that repeat go to the same shard. An empty table
gives an empty result. An input column named like the shard column is replaced.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537


def claim_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Owner (position in shards) of each slot. slots must be prime and exceed the shards."""
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("needs distinct shard names, at least one and no more than slots")
    prefer = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        prefer.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    owner, free = [-1] * slots, slots
    while free:
        for k, turn in enumerate(prefer):
            at, skip = turn
            while owner[at] >= 0:
                at = (at + skip) % slots
            owner[at], turn[0] = k, (at + skip) % slots
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table with one row per slot; its size is the fixed number of slots."""
    owners = ",".join(map(str, claim_slots(shards, slots)))
    return spark.range(1, numPartitions=1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")) \
        .select("slot", F.col("owner").cast("int").alias("shard"))


def place_on_shards(df: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """df with the column shard: the position in shards of the row's shard."""
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    rows = df.select(F.struct(*[c for c in df.columns if c != "shard"]).alias("row"), slot.alias("slot"))
    return rows.join(F.broadcast(slot_table(df.sparkSession, shards, slots)), "slot").select("row.*", "shard")
