"""Approximate nearest-neighbour search without an all-pairs comparison.

Each vector is indexed under its nearest pivot and compared only with the vectors indexed under the pivots
closest to it (an inverted file index; Jégou, Douze and Schmid, 2011). The number of pivots to probe depends on
the data, so it is calibrated: an exact search on a small audit sample provides the ground truth, and the probe
count is set high enough to reach the target recall.

Only a limited number of pivots can be broadcast, so larger tables use a two-level index. The broadcast pivots define
coarse cells, and a task trains each cell's fine pivots on a sample of it. The fine pivots stay in a table and are
searched per cell. This keeps the inverted list size stable for up to ``MAX_PIVOTS * MAX_CELL_PIVOTS`` lists.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from censario.operators.clustering import closest_centre, refine_centres
from censario.operators.vectors import (
    group_into_bounded_blocks,
    from_matrix,
    split_sites_and_queries,
    squared_distances,
    to_matrix,
)
from censario.sources.folders import checkpoint

ROWS_PER_PIVOT = 256
MAX_PIVOTS = 8192
MAX_CELL_PIVOTS = 8192
SAMPLE_PER_PIVOT = 16
AUDIT_SAMPLE = 256
MAX_BLOCK_SITES = 8192
MAX_BLOCK_QUERIES = 50_000
_QUERIES_AT_ONCE = 1000

_PAIRS = "id bigint, peer bigint, distance double"
_PAIR_TYPES = pa.schema(
    {"id": pa.int64(), "peer": pa.int64(), "distance": pa.float64()}
)
_FILED = "id bigint, vector array<double>, block bigint"


def find_approx_neighbours(
    points: DataFrame, k: int, recall: float = 0.98
) -> DataFrame:
    """Return each ``id``'s ``k`` nearest neighbours by ``vector``, as ``rank_no``, ``peer`` and exact ``distance``.

    ``recall`` is the approximate fraction of results that are true nearest neighbours; 1 makes the search exact.
    Every point gets ``k`` neighbours, provided there are that many other points.
    """
    points = checkpoint(points.select("id", "vector"))
    num_points = points.count()
    if num_points < 2:
        return _rank_top_k(points.sparkSession.createDataFrame([], _PAIRS), k)
    # Ties are broken by the smaller id, so only the first k + 1 duplicates of a vector can ever be selected.
    numbered = points.selectExpr(
        "*", "row_number() OVER (PARTITION BY vector ORDER BY id) AS copy_no"
    )
    sites = numbered.filter(f"copy_no <= {k + 1}").drop("copy_no")

    num_lists = ceil(num_points / ROWS_PER_PIVOT)
    # An exact search probes every list, so it gains nothing from smaller lists.
    is_two_level = num_lists > MAX_PIVOTS and recall < 1
    num_pivots = min(ceil(sqrt(num_lists)) if is_two_level else num_lists, MAX_PIVOTS)
    hash_ordered = sites.selectExpr("*", "xxhash64(id) AS lot").orderBy("lot")
    sample = hash_ordered.limit(AUDIT_SAMPLE + num_pivots * SAMPLE_PER_PIVOT).toArrow()
    audit_sample = sample.select(["id", "vector"])[:AUDIT_SAMPLE]
    train_sample = sample[-num_pivots * SAMPLE_PER_PIVOT :]
    pivots = points.sparkSession.sparkContext.broadcast(
        _select_pivots(to_matrix(train_sample["vector"]), num_pivots, k)
    )
    num_probes = len(pivots.value)
    indexed_sites = _assign_to_pivots(sites, pivots, 1)
    if not is_two_level:
        if recall < 1 and num_probes > 1:
            num_probes = _quantile(
                _find_exact_neighbours(sites, audit_sample, pivots, k)["visits"], recall
            )
        return _search(indexed_sites, _assign_to_pivots(points, pivots, num_probes), k)

    ground_truth = _find_exact_neighbours(sites, audit_sample, pivots, k)
    indexed_sites = checkpoint(indexed_sites)
    # Allocate half of the allowed recall loss to the coarse level.
    assign_to_cells = partial(
        _assign_to_pivots,
        pivots=pivots,
        blocks=_quantile(ground_truth["visits"], (1 + recall) / 2),
    )
    fine_pivots = checkpoint(
        _select_cell_pivots(
            indexed_sites,
            train_sample["lot"][0].as_py(),
            train_sample["lot"][-1].as_py(),
            k,
        )
    )
    indexed_sites = checkpoint(
        _assign_to_cell_pivots(indexed_sites, indexed_sites, fine_pivots, 1)
    )
    num_probes = _estimate_probe_count(
        assign_to_cells(points.sparkSession.createDataFrame(audit_sample)),
        ground_truth,
        indexed_sites,
        fine_pivots,
        recall,
    )
    return _search(
        indexed_sites,
        _assign_to_cell_pivots(
            points, assign_to_cells(points), fine_pivots, num_probes
        ),
        k,
        few_blocks=False,
    )


def _search(
    sites: DataFrame,
    queries: DataFrame,
    keep: int,
    *,
    few_blocks: bool = True,
    others: bool = True,
) -> DataFrame:
    """Return the ``keep`` nearest sites for each query within its blocks. ``others`` excludes self-matches."""
    combined = sites.selectExpr("*", "true AS is_site").unionByName(
        queries.selectExpr("*", "false AS is_site")
    )
    blocks = group_into_bounded_blocks(
        combined, MAX_BLOCK_SITES, MAX_BLOCK_QUERIES, few_blocks
    )
    return _rank_top_k(
        blocks.applyInArrow(lambda block: _search_block(block, keep, others), _PAIRS),
        keep,
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY id ORDER BY distance, peer) AS rank_no"
    return pairs.selectExpr("*", rank_expr).filter(f"rank_no <= {k}")


def _quantile(counts: pa.ChunkedArray, share: float) -> int:
    return int(np.quantile(counts.to_numpy(), share, method="higher"))


def _select_pivots(sample: np.ndarray, num_pivots: int, k: int) -> np.ndarray:
    """Select pivots with more than ``k`` sample vectors each, so any single list can supply ``k`` neighbours."""
    centres = refine_centres(sample, np.unique(sample[:num_pivots], axis=0), steps=5)
    has_enough_vectors = (
        np.bincount(closest_centre(sample, centres), minlength=len(centres)) > k
    )
    return centres[has_enough_vectors] if has_enough_vectors.any() else centres[:1]


def _select_cell_pivots(
    indexed_sites: DataFrame, min_hash: int, max_hash: int, k: int
) -> DataFrame:
    """Select fine pivots for each cell, in proportion to its size.

    All cells are sampled at the same rate. The hash range covers the coarse training sample, so no cell is empty.
    """

    def train_cell_pivots(cell: pa.Table) -> pa.Table:
        sample = to_matrix(cell.sort_by("lot")["vector"])
        block = cell["block"][0].as_py()
        centres = _select_pivots(sample, ceil(len(sample) / SAMPLE_PER_PIVOT), k)
        ids = block * MAX_CELL_PIVOTS + np.arange(len(centres))
        return pa.table(
            {
                "id": ids,
                "vector": from_matrix(centres),
                "block": np.full(len(centres), block),
            }
        )

    max_hash = min(
        max(max_hash, min_hash + 2**64 * SAMPLE_PER_PIVOT // ROWS_PER_PIVOT), 2**63 - 1
    )
    return (
        indexed_sites.selectExpr("*", "xxhash64(id) AS lot")
        .filter(f"lot BETWEEN {min_hash} AND {max_hash}")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY block ORDER BY lot) AS draw_no"
        )
        .filter(f"draw_no <= {MAX_CELL_PIVOTS * SAMPLE_PER_PIVOT}")
        .groupBy("block")
        .applyInArrow(train_cell_pivots, _FILED)
    )


def _assign_to_pivots(rows: DataFrame, pivots: Broadcast, blocks: int) -> DataFrame:
    """Assign each row to its ``blocks`` nearest broadcast pivots, emitting one row per assignment."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_QUERIES_AT_ONCE)
        ):
            distances = squared_distances(to_matrix(chunk["vector"]), pivots.value)
            nearest = distances.argpartition(blocks - 1, axis=1)[:, :blocks]
            yield chunk.take(np.arange(chunk.num_rows).repeat(blocks)).append_column(
                "block", pa.array(nearest.ravel())
            )

    return rows.mapInArrow(assign_batches, _FILED)


def _assign_to_cell_pivots(
    rows: DataFrame, cell_assignments: DataFrame, fine_pivots: DataFrame, blocks: int
) -> DataFrame:
    """Emit each row once for each of the ``blocks`` nearest fine pivots within its ``cell_assignments``."""
    nearest = _search(fine_pivots, cell_assignments, blocks, others=False).selectExpr(
        "id", "peer AS block"
    )
    return rows.select("id", "vector").join(nearest.hint("merge"), "id")


def _find_exact_neighbours(
    sites: DataFrame, audit_sample: pa.Table, pivots: Broadcast, k: int
) -> pa.Table:
    """Return the audit sample's exact neighbours, with the broadcast-pivot probes (``visits``) needed to find each."""
    ids = audit_sample["id"].to_numpy()
    vectors = to_matrix(audit_sample["vector"])

    def exact_search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_ranks = (
            squared_distances(vectors, pivots.value).argsort(axis=1).argsort(axis=1) + 1
        )
        for batch in batches:
            site_ids = batch["id"].to_numpy()
            site_vectors = to_matrix(batch["vector"])
            query_idx, site_idx, distances = _nearest_pairs(
                ids, vectors, site_ids, site_vectors, k, others=True
            )
            probe_counts = pivot_ranks[
                query_idx, closest_centre(site_vectors[site_idx], pivots.value)
            ]
            yield pa.record_batch(
                {
                    "id": ids[query_idx],
                    "peer": site_ids[site_idx],
                    "distance": distances,
                    "visits": probe_counts,
                }
            )

    return _rank_top_k(
        sites.mapInArrow(exact_search, f"{_PAIRS}, visits bigint"), k
    ).toArrow()


def _estimate_probe_count(
    audit_sample: DataFrame,
    ground_truth: pa.Table,
    indexed_sites: DataFrame,
    fine_pivots: DataFrame,
    recall: float,
) -> int:
    """Estimate how many lists a query must probe within its cells to reach ``recall`` on the audit sample."""
    true_pairs = broadcast(
        audit_sample.sparkSession.createDataFrame(ground_truth.select(["id", "peer"]))
    )
    neighbour_lists = (
        indexed_sites.selectExpr("id AS peer", "block")
        .join(true_pairs, "peer")
        .selectExpr("id", "block AS peer")
    )
    ranked_pivots = _search(
        fine_pivots, audit_sample, MAX_PIVOTS * MAX_CELL_PIVOTS, others=False
    )
    probe_counts = (
        ranked_pivots.join(broadcast(neighbour_lists), ["id", "peer"])
        .select("rank_no")
        .toArrow()["rank_no"]
    )
    return _quantile(
        probe_counts, min(recall * ground_truth.num_rows / len(probe_counts), 1)
    )


def _search_block(block: pa.Table, keep: int, others: bool) -> pa.Table:
    sites, queries = split_sites_and_queries(block)
    if not sites.num_rows or not queries.num_rows:
        return _PAIR_TYPES.empty_table()
    site_ids = sites["id"].to_numpy()
    site_vectors = to_matrix(sites["vector"])
    result_batches = []
    for batch in queries.combine_chunks().to_batches(_QUERIES_AT_ONCE):
        ids = batch["id"].to_numpy()
        query_idx, site_idx, distances = _nearest_pairs(
            ids, to_matrix(batch["vector"]), site_ids, site_vectors, keep, others
        )
        result_batches.append(
            pa.record_batch(
                [ids[query_idx], site_ids[site_idx], distances], _PAIR_TYPES
            )
        )
    return pa.Table.from_batches(result_batches)


def _nearest_pairs(
    ids: np.ndarray,
    vectors: np.ndarray,
    site_ids: np.ndarray,
    site_vectors: np.ndarray,
    keep: int,
    others: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the queries and their nearest sites, with the exact distances."""
    keep = min(keep + others, len(site_ids))
    site_idx = (
        squared_distances(vectors, site_vectors)
        .argpartition(keep - 1, axis=1)[:, :keep]
        .ravel()
    )
    query_idx = np.arange(len(ids)).repeat(keep)
    if others:
        is_not_self = ids[query_idx] != site_ids[site_idx]
        query_idx = query_idx[is_not_self]
        site_idx = site_idx[is_not_self]
    return (
        query_idx,
        site_idx,
        np.linalg.norm(vectors[query_idx] - site_vectors[site_idx], axis=1),
    )
