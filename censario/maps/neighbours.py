"""Municipal adjacency and spatial clusters of growth or decline."""

from pyspark.sql import DataFrame

from censario.functions.sql import exprs
from censario.maps.layers import with_municipality_code
from censario.operators.joins import join_aggregated_lookup
from censario.sources.folders import checkpoint
from censario.sources.wkb import explode_paths


def find_neighbour_pairs(boundaries: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return (``munic_co``, ``neighbour_co``) pairs, in both directions, for ``municipalities`` sharing a vertex."""
    polygons = (
        with_municipality_code(boundaries)
        .join(municipalities, "munic_co", "left_semi")
        .select("munic_co", "wkb")
    )
    vertices = explode_paths(polygons).selectExpr(
        "munic_co", "inline(arrays_zip(xs, ys)) AS (x, y)"
    )
    vertices = checkpoint(vertices.distinct())
    return (
        vertices.join(
            vertices.withColumnRenamed("munic_co", "neighbour_co"), ["x", "y"]
        )
        .filter("munic_co != neighbour_co")
        .select("munic_co", "neighbour_co")
        .distinct()
    )


def find_hot_spots(rates: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Classify each ``rate`` and its neighbours' mean rate as ``high`` or ``low`` relative to the global mean."""
    rates = checkpoint(rates.select("munic_co", "rate"))
    pairs = checkpoint(find_neighbour_pairs(boundaries, rates))
    neighbour_rates = rates.withColumnRenamed("munic_co", "neighbour_co")
    neighbour_stats = (
        join_aggregated_lookup(
            pairs,
            neighbour_rates,
            ["neighbour_co"],
            ["min(rate) AS rate"],
            spread_by="munic_co",
        )
        .groupBy("munic_co")
        .agg(*exprs("count(*) AS n_neighbours", "avg(rate) AS neighbour_rate"))
    )
    own_class, neighbour_class = (
        f"if(round({column}, 12) > round(mean, 12), 'high', 'low')"
        for column in ("rate", "neighbour_rate")
    )
    return (
        rates.join(neighbour_stats, "munic_co", "left")
        .withColumn("mean", rates.selectExpr("avg(rate)").scalar())
        .selectExpr(
            "munic_co",
            "rate",
            "coalesce(n_neighbours, 0) AS n_neighbours",
            "neighbour_rate",
            f"if(neighbour_rate IS NULL, NULL, concat({own_class}, '-', {neighbour_class})) AS pattern",
        )
    )
