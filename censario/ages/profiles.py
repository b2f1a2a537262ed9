"""Similarity search and clustering of municipalities by normalised age distribution."""

from pyspark.sql import DataFrame

from censario.ages.bands import BANDS
from censario.ages.structure import band_count_aggregates, build_municipal_pyramids
from censario.functions.sql import unpivot_records, exprs, listed, literal
from censario.operators.clustering import k_means
from censario.operators.similarity import find_approx_neighbours


def _shares(counts: DataFrame, column: str) -> DataFrame:
    """Return ``id``, ``people`` and a normalised ``vector`` of shares for each municipality with a positive total."""
    return (
        counts.selectExpr(
            "*", f"aggregate({column}, 0L, (so_far, part) -> so_far + part) AS people"
        )
        .filter("people > 0")
        .selectExpr(
            "munic_co AS id",
            "people",
            f"transform({column}, part -> part / people) AS vector",
        )
    )


def find_similar_pyramids(
    tallies: DataFrame, year: int, num_neighbours: int = 5
) -> DataFrame:
    """Find each municipality's approximate nearest neighbours by age-sex distribution."""
    pyramids = _shares(build_municipal_pyramids(tallies, [year]), f"counts{year}")
    return find_approx_neighbours(pyramids, num_neighbours).selectExpr(
        "id AS munic_co", "rank_no", "peer AS peer_co", "distance"
    )


def unexplained_share(assignments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row with the ratio of within-cluster to total variance for the :func:`age_types` clusters."""
    cluster_stats = assignments.groupBy("cluster_no").agg(
        *exprs("count(*) AS size", "sum(distance * distance) AS within")
    )
    between_ss_expr = (
        "sum(size * share * share) - pow(sum(size * share), 2) / sum(size) AS between"
    )
    band_stats = (
        profiles.join(cluster_stats, "cluster_no")
        .groupBy("band")
        .agg(*exprs("sum(within) AS within", between_ss_expr))
    )
    return band_stats.selectExpr(
        "try_divide(max(within), max(within) + sum(between)) AS unexplained_share"
    )


def age_types(
    tallies: DataFrame, year: int, num_clusters: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Cluster municipalities by age distribution with k-means. Return the assignments and centroid profiles."""
    band_counts = (
        tallies.filter(f"ano = {year}")
        .groupBy("munic_co")
        .agg(*exprs(f"array({listed(band_count_aggregates())}) AS counts"))
    )
    assignments, centroids = k_means(_shares(band_counts, "counts"), num_clusters)
    profile_records = [
        {
            "cluster_no": cluster_no,
            "band": literal(band),
            "share": literal(float(share)),
        }
        for cluster_no, centroid in enumerate(centroids, start=1)
        for band, share in zip(BANDS, centroid, strict=True)
    ]
    spark = tallies.sparkSession
    profiles = (
        spark.sql(f"SELECT {unpivot_records(profile_records)}")
        if profile_records
        else spark.createDataFrame([], "cluster_no int, band string, share double")
    )
    return (
        assignments.selectExpr("id AS munic_co", "people", "cluster_no", "distance"),
        profiles,
    )
