"""Shuffle many small entries (a 64-bit tag and a 32-bit value) by packing them into one row, or parcel, per destination.

Packing only helps when a task has many entries per destination, which is not the case with millions of buckets. The
shuffle then takes two stages: entries are first sent to a *run* of consecutive buckets, whose tasks repack them by
bucket. The fan-out of each stage is roughly the square root of the bucket count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from censario.llm.batches import split_bytes, lengths_to_offsets

# In a parcel for a run, `bucket` is the run's first bucket and `places` holds each entry's bucket offset.
PARCELS = "bucket int, places binary, tags binary, values binary"

# Maximum bucket count for a single-stage shuffle.
MAX_DIRECT_BUCKETS = 1_024
# With more buckets than this, a task processes several buckets sequentially.
MAX_PARTITIONS = 100_000

_REPACKED_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class Route:
    """Shuffle layout: the number of ``buckets`` in total, per run (``run_length``) and per partition (``per_task``)."""

    buckets: int
    run_length: int
    per_task: int

    @classmethod
    def to(cls, buckets: int) -> "Route":
        return cls(
            buckets,
            isqrt(buckets) if buckets > MAX_DIRECT_BUCKETS else 1,
            ceil(buckets / MAX_PARTITIONS),
        )

    def pack(
        self, keys: np.ndarray, tags: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        """Pack entries into parcels, assigning equal ``keys`` to the same bucket. Values keep only their low 32 bits."""
        return _pack_parcels(keys % self.buckets, tags, values, self.run_length)

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Shuffle the parcels from :meth:`pack` and group them by bucket, ready for :func:`unpack_parcels`."""
        if self.run_length > 1:
            # Any task in a run can repack its entries, so salt by source partition to balance the load.
            salted_bucket_expr = f"bucket + spark_partition_id() % {self.run_length}"
            parcels = self._sent(parcels, salted_bucket_expr).mapInArrow(
                _repack_parcels, PARCELS
            )
        return self._sent(parcels, "bucket").groupBy("task", "bucket")

    def _sent(self, parcels: DataFrame, bucket: str) -> DataFrame:
        parcels_with_task = parcels.selectExpr(
            "*", f"int(({bucket}) DIV {self.per_task}) AS task"
        )
        return parcels_with_task.repartitionById(
            ceil(self.buckets / self.per_task), "task"
        )


def unpack_parcels(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack parcels into flat arrays of tags and values."""
    return _concat_buffers(parcels["tags"], np.int64), _concat_buffers(
        parcels["values"], np.uint32
    )


def _concat_buffers(buffers: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _pack_parcels(
    buckets: np.ndarray, tags: np.ndarray, values: np.ndarray, run_length: int
) -> pa.RecordBatch:
    is_direct = run_length == 1
    run_ids = buckets if is_direct else buckets // run_length
    run_ids = run_ids.astype(np.min_scalar_type(run_ids.max(initial=0)))
    # A stable sort keeps entries with the same tag adjacent, so the tags compress well in the shuffle.
    order, (unique_run_ids, counts) = np.argsort(run_ids, kind="stable"), np.unique(
        run_ids, return_counts=True
    )
    offsets = lengths_to_offsets(counts)
    bucket_offsets = (
        b"" if is_direct else (buckets[order] % run_length).astype(np.uint16)
    )
    return pa.record_batch(
        {
            "bucket": unique_run_ids.astype(np.int32) * run_length,
            "places": split_bytes(bucket_offsets, (0 if is_direct else 2) * offsets),
            "tags": split_bytes(tags[order], 8 * offsets),
            "values": split_bytes(values[order].astype(np.uint32), 4 * offsets),
        }
    )


def _repack_parcels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parcels in _coalesce_batches(batches):
        run_starts = np.repeat(
            parcels["bucket"].to_numpy(),
            pc.binary_length(parcels["places"]).to_numpy() // 2,
        )
        yield _pack_parcels(
            run_starts + _concat_buffers(parcels["places"], np.uint16),
            *unpack_parcels(parcels),
            run_length=1,
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _REPACKED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
