"""Helpers for fixed-length vector columns and for grouping them into size-bounded blocks for comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast

from censario.functions.sql import exprs, listed
from censario.operators.joins import with_group_aggregates
from censario.sources.folders import checkpoint


def vector_sum(vector: str, width: int) -> str:
    """Return a SQL aggregate expression for the element-wise sum of a vector column."""
    return f"array({listed(f'sum({vector}[{index}])' for index in range(width))})"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of :func:`to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a fast formula that is precise enough to select candidates."""
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def group_into_bounded_blocks(
    df: DataFrame, max_sites: int, max_queries: int, broadcast_sizes: bool = True
) -> GroupedData:
    """Group rows (``block``, ``is_site``, ``id``) so each query is paired with every site in its block exactly once.

    A block with too many sites or queries is sharded by a hash of ``id``, and the other side is replicated to
    each shard, so no group is much larger than ``max_sites + max_queries``. With ``broadcast_sizes``, the block
    sizes are broadcast, so the caller must bound the number of blocks.
    """
    df = checkpoint(df)
    shard_counts = [
        f"ceil(count_if(is_site) / {max_sites}) AS _site_shards",
        f"ceil(count_if(NOT is_site) / {max_queries}) AS _query_shards",
    ]
    if broadcast_sizes:
        with_shard_counts = df.join(
            broadcast(df.groupBy("block").agg(*exprs(*shard_counts))), "block"
        )
    else:
        with_shard_counts = with_group_aggregates(
            df, ["block"], shard_counts, spread_by="id"
        )
    return (
        with_shard_counts.filter("_site_shards > 0 AND _query_shards > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(id), if(is_site, _site_shards, _query_shards)) AS _own",
            "explode(sequence(0, if(is_site, _query_shards, _site_shards) - 1)) AS _other",
        )
        .selectExpr(
            *df.columns,
            "if(is_site, _own, _other) AS _sites",
            "if(is_site, _other, _own) AS _queries",
        )
        .groupBy("block", "_sites", "_queries")
    )


def split_sites_and_queries(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split one group from :func:`group_into_bounded_blocks` into its site rows and query rows."""
    return block.filter(block["is_site"]), block.filter(pc.invert(block["is_site"]))
