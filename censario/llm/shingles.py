"""Hashed word shingle sets, and counts of the shingles exclusive to each set."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from censario.llm.batches import (
    Words,
    columns_except,
    lengths_to_offsets,
    slice_batches,
    hash_words,
)
from censario.llm.parcels import PARCELS, Route, unpack_parcels

# Target number of shingles that one task compares at a time.
SHINGLES_PER_BUCKET = 2_000_000

# Sentinel owner tag for a shingle that occurs in multiple sets.
_SEVERAL = 0


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer words forms a single shingle, or none if it has no words.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    hashes = words.window_hashes(hash_words(words.vocabulary), width)
    widths = np.minimum(words.counts, width)
    hashes = hashes[words.remaining() >= np.repeat(widths, words.counts)].view(np.int64)
    offsets = lengths_to_offsets(np.where(widths > 0, words.counts - widths + 1, 0))
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_first)[offsets].astype(np.int32), hashes[is_first[:-1]]
    )


def fingerprints(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size`` and 128-bit fingerprint, split into ``tag`` and ``check``."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            tag, check = _compute_fingerprints(sets)
            size = pc.list_value_length(sets).cast(pa.int64())
            yield pa.record_batch(
                columns_except(batch, "text")
                | {"size": size, "tag": tag, "check": check}
            )

    return texts.mapInArrow(
        fingerprint_batches,
        f"{texts.drop('text').schema.toDDL()}, size bigint, tag bigint, check bigint",
    )


def with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with a ``tokens`` column containing its shingle set."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                columns_except(batch, "text")
                | {"tokens": build_shingle_sets(batch["text"], width)}
            )

    return texts.mapInArrow(
        shingle_batches, f"{texts.drop('text').schema.toDDL()}, tokens array<bigint>"
    )


def count_exclusive_shingles(texts: DataFrame, width: int, total: int) -> DataFrame:
    """For each ``tag``, return a lower bound (``private``) on the number of shingles that occur in no other set.

    All ``total`` shingles are bucketed by one half of their hash, and only the other half is packed and shuffled.
    Hash collisions can only make shingles appear shared. Shingles are deduplicated within each batch slice, so a
    passage that occurs in every document does not become a hot key. The per-bucket counts are then packed the same
    way, partitioned by tag, and summed.
    """
    route = Route.to(
        max(
            total // SHINGLES_PER_BUCKET,
            texts.sparkSession.sparkContext.defaultParallelism,
        )
    )
    shingles = texts.select("text").mapInArrow(
        partial(_partition_shingles, width=width, route=route), PARCELS
    )
    counts = route.deliver(shingles).applyInArrow(
        lambda bucket: _count_exclusive_in_bucket(bucket, route), PARCELS
    )
    return route.deliver(counts).applyInArrow(_add_up, "tag bigint, private bigint")


def _compute_fingerprints(sets: pa.ListArray) -> np.ndarray:
    hashes = sets.values.to_numpy()
    digests = (
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in pairwise(sets.offsets.to_pylist())
    )
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], width: int, route: Route
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        tags, first_indices = np.unique(
            _compute_fingerprints(sets)[0], return_index=True
        )
        sets = sets.take(first_indices)
        codes, hashes = pd.factorize(sets.values.to_numpy())
        owner_tags = np.empty(len(hashes), np.int64)
        owner_tags[codes] = np.repeat(tags, pc.list_value_length(sets).to_numpy())
        owner_tags[np.bincount(codes) > 1] = _SEVERAL
        yield route.pack(hashes >> 32, owner_tags, hashes)


def _count_exclusive_in_bucket(bucket: pa.Table, route: Route) -> pa.Table:
    owner_tags, partial_hashes = unpack_parcels(bucket)
    sorted_keys = np.sort(
        partial_hashes.astype(np.int64) << 31 | np.arange(len(partial_hashes))
    )
    owner_tags = owner_tags[sorted_keys % (1 << 31)]
    group_starts = np.flatnonzero(np.diff(sorted_keys >> 31, prepend=-1))
    min_tags = np.minimum.reduceat(owner_tags, group_starts)
    max_tags = np.maximum.reduceat(owner_tags, group_starts)
    tags, counts = np.unique(
        min_tags[(min_tags == max_tags) & (min_tags != _SEVERAL)], return_counts=True
    )
    return pa.table(route.pack(tags, tags, counts))


def _add_up(bucket: pa.Table) -> pa.Table:
    counts = pa.table(list(unpack_parcels(bucket)), names=["tag", "count"]).group_by(
        "tag", use_threads=False
    )
    totals = counts.aggregate([("count", "sum")])
    return pa.table(
        {"tag": totals["tag"], "private": totals["count_sum"].cast(pa.int64())}
    )
