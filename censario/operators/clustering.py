"""Deterministic k-means, independent of input ordering and partitioning.

MLlib initialises from per-partition samples, so its clusters change with the partitioning. Here the initial centres
come from the distinct vectors with the smallest hashes, and each iteration over the full table is one aggregation.
"""

import numpy as np
from pyspark.sql import DataFrame

from censario.functions.sql import exprs, listed, literals
from censario.operators.vectors import squared_distances, to_matrix, vector_sum
from censario.sources.folders import checkpoint

SEED_SAMPLE = 512
SEED_ATTEMPTS = 30
SEED_STEPS = 50
MAX_STEPS = 1000
# Convergence threshold: stop once at most this fraction of rows would be reassigned.
SETTLED_SHARE = 0.005


class ClusteringError(ArithmeticError):
    """Raised when k-means fails to converge."""


def k_means(points: DataFrame, num_clusters: int) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``points`` by ``vector``. With at most ``num_clusters`` distinct vectors, each is its own cluster.

    Returns the points with a 1-based ``cluster_no`` and the ``distance`` to their centroid, and the centroids.
    """
    points = checkpoint(points)
    sample = (
        points.select("vector")
        .distinct()
        .orderBy(*exprs("xxhash64(vector)"))
        .limit(SEED_SAMPLE)
        .toArrow()
    )
    if not sample.num_rows:
        return points.selectExpr(
            "*", "int(NULL) AS cluster_no", "double(NULL) AS distance"
        ), np.empty((0, 0))
    centres = _best_seeds(to_matrix(sample["vector"]), num_clusters)
    centres, means = _iterate_until_converged(points, centres)
    assignments = points.selectExpr(
        "*", f"{_nearest_centre_expr(centres)} AS cluster_no"
    )
    return (
        assignments.selectExpr(
            "*",
            f"sqrt(element_at({_squared_distances_expr(means)}, cluster_no)) AS distance",
        ),
        means,
    )


def _iterate_until_converged(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence, returning the centres used for assignment and their cluster means.

    An empty cluster is reinitialised at the point furthest from its nearest remaining centre.
    """
    earlier = None
    for _ in range(MAX_STEPS):
        means, reassigned_fraction = _step(
            points, centres, centres if earlier is None else earlier
        )
        if len(means) < len(centres):
            while len(means) < len(centres):
                furthest = points.selectExpr(
                    f"max(struct(array_min({_squared_distances_expr(means)}), vector)).vector"
                ).first()[0]
                means = np.vstack([means, furthest])
            earlier, centres = None, means
        elif earlier is not None and reassigned_fraction <= SETTLED_SHARE:
            return earlier, centres
        else:
            earlier, centres = centres, means
    raise ClusteringError(f"the clusters still change after {MAX_STEPS} steps")


def refine_centres(sample: np.ndarray, centres: np.ndarray, steps: int) -> np.ndarray:
    """Run up to ``steps`` Lloyd iterations in memory, stopping on convergence or before a cluster becomes empty."""
    labels = closest_centre(sample, centres)
    for _ in range(steps):
        sizes = np.bincount(labels, minlength=len(centres))
        means = np.zeros_like(centres)
        np.add.at(means, labels, sample / sizes[labels, None])
        next_labels = closest_centre(sample, means)
        if len(np.unique(next_labels)) < len(centres):
            break
        centres = means
        converged = np.array_equal(labels, next_labels)
        labels = next_labels
        if converged:
            break
    return centres


def closest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre, computed in batches of up to 1,000 vectors."""
    batches = np.array_split(vectors, len(vectors) // 1000 + 1)
    return np.concatenate(
        [squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _best_seeds(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    if len(sample) <= num_clusters:
        return sample
    rng = np.random.default_rng(0)
    candidates = [
        refine_centres(
            sample, _init_kmeans_plus_plus(sample, num_clusters, rng), SEED_STEPS
        )
        for _ in range(SEED_ATTEMPTS)
    ]
    return min(
        candidates,
        key=lambda centres: squared_distances(sample, centres).min(axis=1).sum(),
    )


def _init_kmeans_plus_plus(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ seeds, weighting each point by its squared distance to the nearest existing seed."""
    seeds = [rng.choice(sample)]
    min_sq_distances = np.inf
    while len(seeds) < num_clusters:
        min_sq_distances = np.minimum(
            min_sq_distances, ((sample - seeds[-1]) ** 2).sum(axis=1)
        )
        seeds.append(rng.choice(sample, p=min_sq_distances / min_sq_distances.sum()))
    return np.array(seeds)


def _squared_distances_expr(centres: np.ndarray) -> str:
    """Build a SQL expression for the array of squared distances from ``vector`` to each centre."""
    centre_arrays = listed(f"array({literals(centre)})" for centre in centres.tolist())
    sq_distance_expr = "aggregate(zip_with(vector, centre, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b)"
    return f"transform(array({centre_arrays}), centre -> {sq_distance_expr})"


def _nearest_centre_expr(centres: np.ndarray) -> str:
    return f"array_min(transform({_squared_distances_expr(centres)}, (square, place) -> struct(square, place))).place + 1"


def _step(
    points: DataFrame, centres: np.ndarray, earlier: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the cluster means for ``centres`` and the fraction of rows reassigned since the ``earlier`` centres."""
    clusters = (
        points.selectExpr(
            "vector",
            f"{_nearest_centre_expr(centres)} AS cluster_no",
            f"{_nearest_centre_expr(earlier)} AS earlier_no",
        )
        .groupBy("cluster_no")
        .agg(
            *exprs(
                "count(*) AS size",
                "count_if(cluster_no != earlier_no) AS moved",
                f"{vector_sum('vector', centres.shape[1])} AS total",
            )
        )
        .collect()
    )
    means = np.array(
        [np.array(cluster.total) / cluster.size for cluster in sorted(clusters)]
    )
    return means, sum(cluster.moved for cluster in clusters) / sum(
        cluster.size for cluster in clusters
    )
