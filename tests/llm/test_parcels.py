from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from censario.llm import parcels, shingles
from censario.llm.parcels import PARCELS, Route, unpack_parcels
from tests.llm.corpora import prose
from tests.support import assert_rows, make_df


@pytest.mark.parametrize(
    "route", [Route(7, 1, 1), Route(50, 7, 4)], ids=["direct", "through runs"]
)
def test_shuffles_each_entry_to_its_bucket_exactly_once(spark, monkeypatch, route):
    monkeypatch.setattr(parcels, "_REPACKED_BYTES", 1_000)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield route.pack(ids, ids << 40, ids + 1_000)

    def unpack_bucket(bucket):
        tags, values = unpack_parcels(bucket)
        min_id = pa.repeat(int(tags.min() >> 40), len(tags))
        return pa.table(
            {"first": min_id, "tag": tags, "value": values.astype(np.int64)}
        )

    packed = spark.range(-1_000, 1_000, numPartitions=5).mapInArrow(
        pack_batches, PARCELS
    )
    unpacked = route.deliver(packed).applyInArrow(
        unpack_bucket, "first bigint, tag bigint, value bigint"
    )
    plan = unpacked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == (1 if route.run_length == 1 else 2)
    assert_rows(
        unpacked,
        [(n % route.buckets - 1_000, (n - 1_000) << 40, n) for n in range(2_000)],
    )


def test_packing_stays_compact_with_millions_of_buckets():
    route = Route.to(9_000_000)
    keys = np.random.default_rng(1).integers(-(2**31), 2**31, 300_000)
    packed = route.pack(keys, keys, keys)
    assert packed.num_rows == 3_000 and packed.nbytes < 15 * len(keys)
    assert route.buckets / route.per_task <= parcels.MAX_PARTITIONS
    assert route.pack(keys[:0], keys[:0], keys[:0]).num_rows == 0


def test_exclusive_shingle_counts_match_reference_with_two_stage_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 50)
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", 4)
    monkeypatch.setattr(parcels, "MAX_PARTITIONS", 8)
    texts = [f"{prose(n % 5, 30)} {prose(100 + n, n)}" for n in range(60)]
    sets = [
        set(zip(*(text.encode().lower().split()[i:] for i in range(3)), strict=False))
        for text in texts
    ]
    doc_freq = Counter(shingle for shingle_set in sets for shingle in shingle_set)
    exclusive_counts = [
        (n, sum(doc_freq[shingle] == 1 for shingle in shingle_set))
        for n, shingle_set in enumerate(sets)
    ]
    docs = make_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(6)
    actual = shingles.count_exclusive_shingles(docs, 3, doc_freq.total()).join(
        shingles.fingerprints(docs, 3), "tag"
    )
    assert_rows(
        actual.select("doc_id", "private"),
        [(n, count) for n, count in exclusive_counts if count],
    )
