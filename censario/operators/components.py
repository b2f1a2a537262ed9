"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its edges and contracts each to a representative node.
Only edges between components of different tasks remain for the next iteration. Edges are range-partitioned by node
id, so nearby ids merge immediately and the edges of a high-degree node are spread across tasks. Representatives are
chosen by hash, which shrinks even an adversarially numbered path geometrically (Bögeholz, Brand and Todor, 2020,
"In-database connected component analysis").

A node in several local components connects them all to the one with the lowest hash. The hash seed is reused for
several iterations, so that component is chosen again and a star of any degree is contracted in two iterations.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from censario.functions.sql import unpivot_records, exprs
from censario.operators.joins import join_aggregated_lookup
from censario.sources.folders import checkpoint

# Maximum number of edges a task holds in memory at once.
LINKS_PER_CHUNK = 2_000_000

_PASSES_PER_DRAW = 4


def connected_components(
    links: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in an undirected edge list (bigint ``source`` and ``target``).

    ``component`` is the id of an arbitrary member. Self-loops are ignored.
    """
    label_history = []
    for iteration in count():
        merged = checkpoint(
            _shrink(links, iteration // _PASSES_PER_DRAW, links_per_chunk)
        )
        label_history.append(merged.selectExpr("node", "component"))
        links = merged.selectExpr(
            "component AS source", "explode(sets) AS target"
        ).filter("source != target")
        if links.isEmpty():
            break
        links = links.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        ).distinct()

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        component_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        merged = join_aggregated_lookup(
            previous_labels,
            component_mapping,
            ["component"],
            ["min(merged_into) AS merged_into"],
            spread_by="node",
        )
        labels = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _shrink(links: DataFrame, seed: int, links_per_chunk: int) -> DataFrame:
    """Return each node's local components (``sets``, at most one per chunk) and the lowest-hash one (``component``)."""
    bidirectional_expr = unpivot_records(
        [
            {"source": "source", "target": "target"},
            {"source": "target", "target": "source"},
        ]
    )
    return (
        links.filter("source != target")
        .selectExpr(bidirectional_expr)
        .repartitionByRange("source", "target")
        # Sorting keeps a node's edges in one chunk and makes chunk boundaries deterministic across task retries.
        .sortWithinPartitions("source", "target")
        .selectExpr(
            "*",
            f"xxhash64(source, {seed}) AS source_lot",
            f"xxhash64(target, {seed}) AS target_lot",
        )
        .mapInArrow(
            partial(_merge_chunks, size=links_per_chunk), "node bigint, merged bigint"
        )
        .groupBy("node")
        .agg(
            *exprs(
                f"min_by(merged, xxhash64(merged, {seed})) AS component",
                "collect_set(merged) AS sets",
            )
        )
    )


def _merge_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    chunk, buffered_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= size:
            yield _merge_local_components(pa.Table.from_batches(chunk))
            chunk, buffered_rows = [], 0
    if buffered_rows:
        yield _merge_local_components(pa.Table.from_batches(chunk))


def _merge_local_components(links: pa.Table) -> pa.RecordBatch:
    source, target, source_hash, target_hash = (
        column.to_numpy() for column in links.columns
    )
    nodes, first_indices, endpoint_indices = np.unique(
        np.concatenate([source, target]), return_index=True, return_inverse=True
    )
    hash_order = np.argsort(
        np.concatenate([source_hash, target_hash])[first_indices], kind="stable"
    )
    nodes = nodes[hash_order]
    left, right = np.split(np.argsort(hash_order)[endpoint_indices], 2)
    return pa.record_batch(
        {"node": nodes, "merged": nodes[_label_components(left, right, len(nodes))]}
    )


def _label_components(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Label each of ``size`` nodes with the lowest index in its connected component."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return parents
