"""Shortest paths over a spatial network.

Edges are partitioned into spatially compact blocks of bounded size. Each task solves a whole block, and only
the distances of boundary nodes (``gates``), which are shared between blocks, are shuffled. The number of
iterations therefore depends on how often a path crosses blocks rather than on its edge count, and each
iteration revisits only the blocks whose boundary distances improved. A chain of edges without a junction is
kept in one block, so it has at most two boundary nodes regardless of its shape.
"""

from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from censario.functions.sql import unpivot_records, exprs, literals
from censario.operators.components import connected_components
from censario.operators.joins import with_group_aggregates
from censario.operators.spatial_joins import add_spatial_order
from censario.sources.folders import checkpoint
from censario.sources.staging import StagingArea

EDGES_PER_BLOCK = 2**18

_ENDS = unpivot_records([{"x": "x1", "y": "y1"}, {"x": "x2", "y": "y2"}])


def distance_to_sources(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each edge's ``id``, ``length`` and shortest ``distance`` from either endpoint to a source edge.

    Edges are undirected and have ``id``, ``length``, ``is_source`` and endpoints ``x1``, ``y1``, ``x2``, ``y2``;
    they connect where endpoints are equal. The distance is null if no source is reachable.
    """
    # Partition the staged edges by block so each iteration can skip reading unchanged blocks.
    edges = StagingArea(edges.sparkSession).stage(
        "edges", _assign_blocks(edges, edges_per_block), ["block"]
    )
    boundary_nodes = checkpoint(
        edges.selectExpr("block", _ENDS)
        .groupBy("x", "y")
        .agg(*exprs("collect_set(block) AS blocks"))
        .filter("size(blocks) > 1")
        .selectExpr("*", "double('inf') AS distance", "blocks AS stale_blocks")
    )
    while (
        stale_blocks := boundary_nodes.selectExpr("explode(stale_blocks) AS block")
        .selectExpr("collect_set(block)")
        .first()[0]
    ):
        distance_updates = _in_blocks(
            edges,
            boundary_nodes,
            stale_blocks,
            _relax_boundary_nodes,
            "x double, y double, offer double, bidder bigint",
        )
        # The block that found a boundary node's best distance does not need recomputing for that update.
        other_blocks = "array_remove(any_value(blocks, true), min_by(bidder, offer))"
        boundary_nodes = checkpoint(
            boundary_nodes.unionByName(distance_updates, allowMissingColumns=True)
            .groupBy("x", "y")
            .agg(
                *exprs(
                    "any_value(blocks, true) AS blocks",
                    "least(min(distance), min(offer)) AS distance",
                    f"if(min(offer) < min(distance), {other_blocks}, NULL) AS stale_blocks",
                )
            )
        )
    return _in_blocks(
        edges,
        boundary_nodes,
        None,
        _edge_distances,
        "id bigint, length double, distance double",
    )


def _assign_blocks(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Assign each edge a ``block`` by location, keeping a chain together if it fits in one block.

    A chain takes the block of a pseudo-randomly chosen member edge, so block sizes stay balanced on average.
    """
    edges = add_spatial_order(edges, "x1", "y1", "id")
    chain_links = (
        edges.selectExpr("serial", _ENDS)
        .groupBy("x", "y")
        .agg(
            *exprs(
                "count(*) AS degree", "min(serial) AS source", "max(serial) AS target"
            )
        )
        .filter("degree = 2")
    )
    chains = with_group_aggregates(
        connected_components(chain_links),
        ["component"],
        ["count(*) AS size"],
        spread_by="node",
    )
    chain_roots = chains.filter(f"size <= {edges_per_block}").selectExpr(
        "node AS serial", "component AS home"
    )
    return edges.join(chain_roots, "serial", "left").selectExpr(
        "* EXCEPT (serial, home)",
        f"coalesce(home, serial) DIV {edges_per_block} AS block",
    )


def _in_blocks(
    edges: DataFrame,
    gates: DataFrame,
    only: list[int] | None,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup edges and boundary nodes by block and apply ``work``, limited to the blocks in ``only`` if given."""
    inputs = [edges, gates.selectExpr("x", "y", "distance", "explode(blocks) AS block")]
    if only is not None:
        inputs = [df.filter(f"block IN ({literals(only)})") for df in inputs]
    return (
        inputs[0]
        .groupBy("block")
        .cogroup(inputs[1].groupBy("block"))
        .applyInArrow(work, schema)
    )


def _relax_boundary_nodes(edges: pa.Table, gates: pa.Table) -> pa.Table:
    distances = _run_dijkstra(edges, gates)[2]
    candidates = pa.table(
        {
            "x": gates["x"],
            "y": gates["y"],
            "offer": distances,
            "bidder": np.full(len(distances), edges["block"][0].as_py()),
        }
    )
    return candidates.filter(distances < gates["distance"].to_numpy())


def _edge_distances(edges: pa.Table, gates: pa.Table) -> pa.Table:
    distances = np.minimum(*_run_dijkstra(edges, gates)[:2])
    return edges.select(["id", "length"]).append_column(
        "distance", pa.array(distances, mask=np.isinf(distances))
    )


def _run_dijkstra(edges: pa.Table, gates: pa.Table) -> list[np.ndarray]:
    """Run Dijkstra's algorithm on one block and return the distances of the start, end and boundary nodes."""
    coord_cols = [
        (edges["x1"], edges["y1"]),
        (edges["x2"], edges["y2"]),
        (gates["x"], gates["y"]),
    ]
    coords = np.concatenate([x.to_numpy() + 1j * y.to_numpy() for x, y in coord_cols])
    nodes, node_ids = np.unique(coords, return_inverse=True)
    start_ids, end_ids, boundary_ids = np.split(
        node_ids, [edges.num_rows, 2 * edges.num_rows]
    )

    initial_distances = np.full(len(nodes), np.inf)
    initial_distances[boundary_ids] = gates["distance"].to_numpy()
    is_source = edges["is_source"].to_numpy()
    initial_distances[start_ids[is_source]] = initial_distances[end_ids[is_source]] = 0
    neighbours = [[] for _ in nodes]
    for start, end, length in zip(
        start_ids.tolist(),
        end_ids.tolist(),
        edges["length"].to_numpy().tolist(),
        strict=True,
    ):
        neighbours[start].append((end, length))
        neighbours[end].append((start, length))

    best_distances = initial_distances.tolist()
    queue = [
        (best_distances[node], node)
        for node in np.flatnonzero(initial_distances < np.inf).tolist()
    ]
    heapify(queue)
    while queue:
        distance, node = heappop(queue)
        if distance > best_distances[node]:
            continue
        for neighbour, length in neighbours[node]:
            if distance + length < best_distances[neighbour]:
                best_distances[neighbour] = distance + length
                heappush(queue, (distance + length, neighbour))
    final_distances = np.array(best_distances)
    return [
        final_distances[start_ids],
        final_distances[end_ids],
        final_distances[boundary_ids],
    ]
