from collections import Counter
from itertools import cycle

import numpy as np
import pytest
import xxhash

from censario.llm.queries import shard_placements
from censario.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    build_lookup_table,
    write_shards,
)
from tests.llm.corpora import make_edge_case_rows, documents, sample
from tests.support import assert_rows


def test_slots_are_assigned_round_robin_in_preference_order():
    expected = {}
    for shard, _ in zip(cycle(range(5)), range(101), strict=False):
        offset, stride = (
            xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
        )
        preferences = [(offset + i * (stride % 100 + 1)) % 101 for i in range(101)]
        expected[next(slot for slot in preferences if slot not in expected)] = shard
    assert dict(enumerate(build_lookup_table(equal_shard_weights(5), 101))) == expected


def test_slot_counts_are_proportional_to_weights():
    assert np.ptp(np.bincount(build_lookup_table(equal_shard_weights(64)))) == 1
    assert np.bincount(build_lookup_table({0: 1, 1: 3}, 101)).tolist() == [25, 76]


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(equal_shard_weights(64))
    after = build_lookup_table(equal_shard_weights(63))
    assert (before != after)[before != 63].mean() < 0.01


@pytest.mark.parametrize(
    "weights, slots",
    [({0: 1}, 100), ({}, 101), ({0: 0}, 101), (equal_shard_weights(8), 7)],
)
def test_rejects_invalid_weights_or_slot_count(weights, slots):
    with pytest.raises(ValueError):
        build_lookup_table(weights, slots)


def test_duplicate_texts_are_distributed_evenly(spark):
    sharded_df = assign_shards(
        documents(spark, [(n, "same") for n in range(8_000)]), equal_shard_weights(8)
    )
    assert all(
        880 < size < 1_120
        for size in Counter(row.shard for row in sharded_df.collect()).values()
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    written_df = write_shards(docs_df, f"{tmp_path}/full", equal_shard_weights(4), 101)
    assert_rows(written_df.drop("slot", "shard"), docs_df.drop("slot", "shard"))
    assert written_df.filter("doc_id = 906").select("shard").distinct().count() == 1
    assert (
        write_shards(
            documents(spark, []), f"{tmp_path}/empty", equal_shard_weights(4), 101
        ).collect()
        == []
    )


def test_sample_shard_assignments_match_lookup_table(spark, data_dir):
    rows = shard_placements(spark, data_dir, shards=4).collect()
    lookup_table = build_lookup_table(equal_shard_weights(4))
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    expected = [
        (doc_id, len(text.encode()))
        for doc_id, text in sample(data_dir, "documents", "doc_id", "text")
    ]
    assert_rows([(row.doc_id, row.n_bytes) for row in rows], expected)
