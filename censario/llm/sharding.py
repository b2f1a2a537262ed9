"""Document sharding with Maglev consistent hashing, so few documents move when shards are added or removed.

Each shard has its own permutation of the slots of a prime-sized lookup table, and the shards take turns claiming their
next free slot (Eisenbud et al., 2016, "Maglev: a fast and reliable software network load balancer").
"""

import heapq
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from censario.llm.frames import TEXT_HASH

SLOTS = 65_537
# Limits the size of the broadcast lookup table, which stores two integers per slot.
MAX_SLOTS = 1_000_003


def equal_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards`` - 1."""
    return dict.fromkeys(range(n_shards), 1.0)


def build_lookup_table(
    weights: Mapping[int, float], n_slots: int = SLOTS
) -> np.ndarray:
    """Build the slot-to-shard table. Shards claim slots in proportion to their weights; the lower id wins ties."""
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % divisor == 0 for divisor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(weights) <= n_slots or min(weights.values()) <= 0:
        raise ValueError(
            f"give between 1 and {n_slots} shards, each of positive weight"
        )
    heap = []
    for shard, weight in weights.items():
        offset, stride = (
            xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
        )
        heap.append(
            (1 / weight, shard, 1, offset % n_slots, stride % (n_slots - 1) + 1)
        )
    heapq.heapify(heap)
    table = [None] * n_slots
    for _ in range(n_slots):
        _, shard, turn, slot, stride = heap[0]
        while table[slot] is not None:
            slot = (slot + stride) % n_slots
        table[slot] = shard
        heapq.heapreplace(
            heap, ((turn + 1) / weights[shard], shard, turn + 1, slot, stride)
        )
    return np.array(table, np.int32)


def assign_shards(
    docs: DataFrame, weights: Mapping[int, float], n_slots: int = SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns to ``docs`` without a shuffle, replacing any columns with those names.

    The slot depends only on ``doc_id``, so neither a hot source nor duplicate texts cause skew, and an edited document
    stays in its shard. Rows with the same id are co-located; rows with a null id are hashed by text, treating null
    text as empty. No row is dropped or otherwise modified, regardless of length, and empty input gives empty output.
    """
    table = pa.table(
        {
            "slot": np.arange(n_slots, dtype=np.int32),
            "shard": build_lookup_table(weights, n_slots),
        }
    )
    slot_expr = expr(
        f"int(pmod(if(doc_id IS NULL, {TEXT_HASH}, xxhash64(bigint(doc_id))), {n_slots}))"
    )
    lookup_df = docs.sparkSession.createDataFrame(table)
    return docs.drop("slot", "shard").join(
        broadcast(lookup_df), slot_expr == lookup_df["slot"]
    )


def write_shards(
    docs: DataFrame, folder: str, weights: Mapping[int, float], n_slots: int = SLOTS
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new ``folder``, partitioned as ``shard=<n>``, and read it back.

    Range partitioning spreads a large shard over many tasks while each task opens only a few files.
    Rows are sorted by slot within each shard, which interleaves the sources deterministically.
    """
    sharded_docs = assign_shards(docs, weights, n_slots)
    sort_keys = ["shard", "slot", "doc_id", expr(TEXT_HASH)]
    sharded_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.parquet(folder, partitionBy="shard")
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(folder)
