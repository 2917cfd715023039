"""Placement of rows in shards by a lookup table that the shards fill in turns.

Each shard has its own order of preference over all slots of a table of prime size, given
by an offset and a step from its name. Shards take turns to claim their next free slot, so
their shares differ by one slot at most, and adding or removing a shard moves few slots.
The table has ``SLOTS`` rows whatever the data, so it is broadcast; a row's shard is one
hash and one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.text import read_table

SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its place in ``shards``) of each slot. ``slots`` is prime, so each step visits all slots."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, one at least and no more than the slots")
    at = [xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard`` (name) from the hash of ``key``; input columns of these names are replaced.

    Equal keys, NULL included, share a shard. An empty table gives an empty result.
    """
    table = [(slot, shards[shard]) for slot, shard in enumerate(fill_slots(shards, slots))]
    lookup = F.broadcast(rows.sparkSession.createDataFrame(table, "slot long, shard string"))
    return rows.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots))).drop("shard").join(lookup, "slot")


def place_documents(spark: SparkSession, source_dir: str, shards: int = 64) -> DataFrame:
    """The shard of every document, by its id and text, so that rows without an id spread too."""
    docs = read_table(spark, source_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    keyed = docs.select("doc_id", size, F.xxhash64("doc_id", "text").alias("key"))
    return place(keyed, F.col("key"), [f"shard-{i:04d}" for i in range(shards)]).select("doc_id", "n_bytes", "slot", "shard")
