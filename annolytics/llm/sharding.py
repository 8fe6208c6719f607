"""Placing documents in shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.
Shards take turns claiming their next free slot until the table is full, so
their shares differ by one slot at most, and adding or removing a shard moves
few documents between the others.  The table is broadcast, and one lookup
places a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime.  It also bounds the table that is broadcast: 65,537 short rows.
TABLE_SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot the position in ``shards`` of the shard that claimed it.

    ``slots`` must be a prime, so that every step size visits all slots.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("give distinct shard names, no more than there are slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    table, free, steps, wanted = [-1] * slots, slots, [], []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        wanted.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:], "big") % (slots - 1) + 1)
    while free:
        for i in range(len(shards)):
            while table[wanted[i]] >= 0:
                wanted[i] = (wanted[i] + steps[i]) % slots
            table[wanted[i]] = i
            free -= 1
            if not free:
                break
    return table


def shard_names(n: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n)]


def placement_table(spark: SparkSession, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """``_slot, _shard`` for every slot of the lookup table."""
    claimed = ",".join(map(str, lookup_table(shards, slots)))
    return spark.range(1).select(F.posexplode(F.split(F.lit(claimed), ",")).alias("_slot", "_shard")).select(
        "_slot", F.col("_shard").cast("int"))


def assign_shards(
    docs: DataFrame, shards: Sequence[str] | int = 256, key: str = "doc_id", slots: int = TABLE_SLOTS
) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``, the position of a shard in ``shards``.

    A document's slot is a hash of ``key``, so the same key always has the same
    shard.  Rows without a key are placed by a hash of all their columns, which
    spreads them over the shards.  Columns of ``docs`` that are named ``slot``
    or ``shard``, in any case, are replaced; all others are kept, whatever their
    names.  An empty table gives an empty result.
    """
    replaced = [c for c in docs.columns if c.lower() in ("slot", "shard")]
    names = shard_names(shards) if isinstance(shards, int) else list(shards)
    hashable = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    slot = F.pmod(F.when(docs[key].isNotNull(), F.xxhash64(docs[key])).otherwise(F.xxhash64(*hashable)), F.lit(slots))
    table = F.broadcast(placement_table(docs.sparkSession, names, slots))
    return (
        docs.select(F.struct("*").alias("doc"), slot.cast("int").alias("slot"))
        .join(table, F.col("slot") == F.col("_slot"))
        .select(F.col("doc").dropFields(*replaced).alias("doc") if replaced else "doc", "slot", F.col("_shard").alias("shard"))
        .select("doc.*", "slot", "shard"))
