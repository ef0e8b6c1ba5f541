"""Stable placement of rows on named shards through a lookup table.

Every shard has its own order of preference over the slots of a table whose size is
a prime number. The shards take turns, and in each turn a shard claims its most
preferred free slot, until all are taken. So shards hold equally many slots, and when
a shard is added or removed, few of the other slots change hands. A row's key is
hashed to a slot; the table is broadcast, so placing a row is one lookup.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.corpus import read_documents

SLOTS = 65_537  # prime; with 100 slots or more for each shard, shards differ by a hundredth at most
TRAINING_SHARDS = [f"train-{i:05d}" for i in range(256)]


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of the owner of each slot. ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one and no more than slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be prime, so that every order of preference reaches all slots")
    at = [zlib.crc32(f"first {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def place(rows: DataFrame, keys: Sequence[str | Column], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``, which replace input columns of those names.

    Equal keys share a shard; a null is a key like any other. No rows give no rows.
    """
    spark = rows.sparkSession
    owners = ",".join(map(str, claim_slots(shards, slots)))
    names = F.split(F.lit(",".join(shards)), ",")
    table = (
        spark.range(1)
        .select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
        .select(F.col("slot").cast("long"), F.col("owner").cast("int").alias("owner"))
        .join(F.broadcast(spark.range(1).select(F.posexplode(names).alias("owner", "shard"))), "owner")
        .select("slot", "shard")
    )
    kept = [c for c in rows.columns if c.lower() not in ("slot", "shard")]
    hashed = rows.select(*[rows[c] for c in kept], F.pmod(F.xxhash64(*keys), F.lit(slots)).alias("slot"))
    return hashed.join(F.broadcast(table), "slot").select(*kept, "slot", "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of every document, the same in every run."""
    return place(read_documents(spark, data_dir).select("doc_id"), ["doc_id"], TRAINING_SHARDS)
