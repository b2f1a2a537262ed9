"""Exact nearest-neighbour search on the sphere, with no distance limit.

Up to a row count threshold, sites are broadcast and searched within each partition of points, without a shuffle.
Above it, sites are partitioned into compact blocks and only a size-limited index of their bounding boxes is
broadcast. The index routes each point to the few blocks that could contain its nearest site.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from censario.functions.geometry import EARTH_RADIUS_M
from censario.functions.sql import exprs, listed
from censario.operators.ordering import first_per_key
from censario.operators.spatial_joins import add_spatial_order
from censario.operators.vectors import (
    group_into_bounded_blocks,
    split_sites_and_queries,
    to_matrix,
)
from censario.sources.folders import checkpoint

MAX_BROADCAST_SITES = 2**18
SITES_PER_BLOCK = 2**16
_MAX_BLOCK_POINTS = 500_000
_POINTS_PER_BATCH = 10_000
# Unit-sphere chord lengths within this tolerance (under a micrometre on the ground) are treated as equal.
_TIE_TOLERANCE = 1e-13

# Chord distance between unit vectors ranks sites in the same order as great-circle distance.
_UNIT_VECTOR_EXPR = "array(cos(radians(y)) * cos(radians(x)), cos(radians(y)) * sin(radians(x)), sin(radians(y))) AS vector"
_RESULT_SCHEMA = "id bigint, site bigint, chord double"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"id": pa.int64(), "site": pa.int64(), "chord": pa.float64()}
)

# Leaf labels, and for each level the nodes' lower bounds, upper bounds and representative sites.
_KDTree = tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    max_broadcast: int = MAX_BROADCAST_SITES,
    sites_per_block: int = SITES_PER_BLOCK,
) -> DataFrame:
    """Return each point's ``id``, nearest ``site`` and ``distance_m``. Both inputs need ``id``, ``x`` and ``y``.

    Ties are broken by smallest site id. If there are no sites, ``site`` and ``distance_m`` are null.
    """
    sites = checkpoint(sites.groupBy("x", "y").agg(*exprs("min(id) AS id")))
    num_sites = sites.count()
    if not num_sites:
        return points.selectExpr(
            "id", "bigint(NULL) AS site", "double(NULL) AS distance_m"
        )
    points = points.selectExpr("id", _UNIT_VECTOR_EXPR)
    if num_sites <= max_broadcast:
        index = points.sparkSession.sparkContext.broadcast(
            _build_site_tree(sites.selectExpr("id", _UNIT_VECTOR_EXPR).toArrow())
        )
        matches = points.mapInArrow(
            lambda batches: (_search(index.value, batch) for batch in batches),
            _RESULT_SCHEMA,
        )
    else:
        sites_per_entry = 1 << ((num_sites - 1) // max_broadcast).bit_length()
        matches = _search_in_blocks(
            points, sites, sites_per_entry, max(sites_per_block, sites_per_entry)
        )
    return matches.selectExpr(
        "id", "site", f"{2 * EARTH_RADIUS_M} * asin(least(chord / 2, 1)) AS distance_m"
    )


def _search_in_blocks(
    points: DataFrame, sites: DataFrame, sites_per_entry: int, sites_per_block: int
) -> DataFrame:
    ordered_sites = add_spatial_order(sites, "x", "y", "id").selectExpr(
        "id",
        _UNIT_VECTOR_EXPR,
        f"serial DIV {sites_per_block} AS block",
        f"serial DIV {sites_per_entry} AS entry",
    )
    low, high = (
        f"array({listed(f'{agg_func}(vector[{axis}])' for axis in range(3))})"
        for agg_func in ("min", "max")
    )
    bounding_boxes = ordered_sites.groupBy("block", "entry").agg(
        *exprs(f"{low} AS low", f"{high} AS high", "min(vector) AS one")
    )
    entries = bounding_boxes.toArrow()
    tree = _build_kd_tree(
        entries["block"].to_numpy(),
        *(to_matrix(entries[name]) for name in ("low", "high", "one")),
    )
    route = partial(_route, directory=points.sparkSession.sparkContext.broadcast(tree))
    routed_points = points.mapInArrow(
        route, "id bigint, vector array<double>, block bigint"
    )
    combined = routed_points.selectExpr("*", "false AS is_site").union(
        ordered_sites.selectExpr("id", "vector", "block", "true")
    )
    candidates = group_into_bounded_blocks(
        combined, sites_per_block, _MAX_BLOCK_POINTS
    ).applyInArrow(_search_block, _RESULT_SCHEMA)
    return first_per_key(
        candidates, ["id"], [f"round(chord / {_TIE_TOLERANCE})", "site"]
    )


def _build_kd_tree(
    labels: np.ndarray, low: np.ndarray, high: np.ndarray, representatives: np.ndarray
) -> _KDTree:
    """Build a balanced k-d tree over labelled bounding boxes, given a representative site inside each box."""
    depth = (len(labels) - 1).bit_length()
    order = np.arange(2**depth) % len(labels)
    for level in range(depth):
        nodes = order.reshape(2**level, -1)
        split_axes = np.ptp(representatives[nodes], axis=1).argmax(axis=1)
        order = np.take_along_axis(
            nodes, representatives[nodes, split_axes[:, None]].argsort(axis=1), axis=1
        ).ravel()
    levels = (order.reshape(2**level, -1) for level in range(depth + 1))
    return labels[order], [
        (
            low[n].min(axis=1),
            high[n].max(axis=1),
            representatives[n[:, n.shape[1] // 2]],
        )
        for n in levels
    ]


def _find_candidates(
    tree: _KDTree, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return point indices, labels and distances for all leaf boxes no further than the nearest site visited."""
    labels, levels = tree
    node_idx = np.zeros(len(points), dtype=np.int64)
    for low, high, _ in levels[1:]:
        node_idx *= 2
        node_idx += _distance_to_box(
            points, low, high, node_idx + 1
        ) < _distance_to_box(points, low, high, node_idx)
    upper_bound = _vector_norms(points - levels[-1][2].take(node_idx, axis=0))

    point_idx = np.arange(len(points))
    node_idx = np.zeros_like(node_idx)
    for level, (low, high, representatives) in enumerate(levels):
        if level:
            point_idx = point_idx.repeat(2)
            node_idx = (2 * node_idx[:, None] + (0, 1)).ravel()
        query_points = points.take(point_idx, axis=0)
        np.minimum.at(
            upper_bound,
            point_idx,
            _vector_norms(query_points - representatives.take(node_idx, axis=0)),
        )
        distances = _distance_to_box(query_points, low, high, node_idx)
        within_bound = np.flatnonzero(
            distances <= upper_bound[point_idx] + _TIE_TOLERANCE
        )
        point_idx = point_idx[within_bound]
        node_idx = node_idx[within_bound]
        distances = distances[within_bound]
    return point_idx, labels[node_idx], distances


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _distance_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to its node's bounding box."""
    return _vector_norms(
        points
        - np.minimum(
            np.maximum(points, low.take(node_idx, axis=0)), high.take(node_idx, axis=0)
        )
    )


def _build_site_tree(sites: pa.Table) -> _KDTree:
    vectors = to_matrix(sites["vector"])
    return _build_kd_tree(sites["id"].to_numpy(), vectors, vectors, vectors)


def _search(tree: _KDTree, points: pa.RecordBatch) -> pa.RecordBatch:
    point_idx, site_ids, chords = _find_candidates(tree, to_matrix(points["vector"]))
    order = np.lexsort((site_ids, point_idx))
    best_idx = order[np.unique(point_idx[order], return_index=True)[1]]
    return pa.record_batch(
        [points["id"].take(point_idx[best_idx]), site_ids[best_idx], chords[best_idx]],
        _RESULT_ARROW_SCHEMA,
    )


def _route(
    batches: Iterable[pa.RecordBatch], directory: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        point_idx, block_ids = np.unique(
            _find_candidates(directory.value, to_matrix(batch["vector"]))[:2], axis=1
        )
        yield batch.take(point_idx).append_column("block", pa.array(block_ids))


def _search_block(block: pa.Table) -> pa.Table:
    sites, points = split_sites_and_queries(block)
    tree = _build_site_tree(sites)
    batches = points.combine_chunks().to_batches(_POINTS_PER_BATCH)
    return pa.Table.from_batches(
        [_search(tree, batch) for batch in batches if batch.num_rows],
        _RESULT_ARROW_SCHEMA,
    )
