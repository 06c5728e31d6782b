"""Sharding with Maglev consistent hashing.

Each shard has a preference order over the slots of a prime-sized lookup table, derived from a hash
of its name. Shards claim their first free slot in round-robin order, so slots are evenly
distributed and adding or removing a shard reassigns few of them. A row's key hashes to a slot,
which the broadcast table maps to a shard. See Eisenbud et al., "Maglev: a fast and reliable
software network load balancer", NSDI 2016.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slot counts differ by at most one, so 100 slots per shard keep the imbalance within 1%.
DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 21


def build_lookup_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard assigned to each slot. Order and duplicates in `shards` are ignored."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime up to {MAX_SLOTS}")
    if not 1 <= len(shards) <= slots:
        raise ValueError("there must be at least one shard, and a slot for each")

    preferences = {shard: _preferences(shard, slots) for shard in shards}
    assignments: dict[int, int] = {}
    for shard in islice(cycle(shards), slots):
        assignments[
            next(slot for slot in preferences[shard] if slot not in assignments)
        ] = shard
    return [assignments[slot] for slot in range(slots)]


def _preferences(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. `slots` is prime, so any stride visits every slot."""
    stride_hash, offset = divmod(
        xxhash.xxh3_128_intdigest(f"shard-{shard}".encode()), slots
    )
    return (slot % slots for slot in count(offset, stride_hash % (slots - 1) + 1))


def assign_shards(
    rows: DataFrame, key: Column, shards: Iterable[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle.

    The assignment depends only on the key and the lookup table. Rows with equal keys, including
    null, share a shard. All rows are preserved, and existing `slot` or `shard` columns are replaced.
    """
    assignments = build_lookup_table(shards, slots)
    table = pa.table({"slot": range(slots), "shard": pa.array(assignments, pa.int32())})
    base_df = rows.drop("slot", "shard")
    hashed_df = base_df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)))
    lookup_df = F.broadcast(rows.sparkSession.createDataFrame(table))
    return hashed_df.join(lookup_df, hashed_df["slot"] == lookup_df["slot"]).drop(
        lookup_df["slot"]
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to new `<path>/shard=<n>` partitions and read it back.

    The rebalance hint splits a large shard across several tasks and files, even if all its rows
    share one key. Rows in each file are sorted by slot, giving a deterministic pseudorandom order.
    """
    sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
