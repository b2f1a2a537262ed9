"""Select the features shown on each region's map."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from censario.functions.geometry import (
    make_envelope,
    bounding_box_aggregates,
    is_complete_envelope,
    padded,
    within,
)
from censario.functions.numbers import whole_number
from censario.functions.sql import exprs, literal
from censario.maps.density import classify_density
from censario.operators.spatial_joins import join_boxes, tile_level_expr
from censario.population.territory import with_region

# The class of the main highways in the road layer.
TRUNK = "trunk"
IS_TRUNK = f"highway = {literal(TRUNK)}"
VIEW_MARGIN = 0.05


def with_municipality_code(boundaries: DataFrame) -> DataFrame:
    """Add the numeric municipality code ``munic_co``, which is null for lakes and other features without a code."""
    return boundaries.selectExpr(
        "*",
        f"{whole_number('trim(muni_code7)', signed=False, max_digits=18)} AS munic_co",
    )


def region_extents(boundaries: DataFrame, territory: DataFrame) -> DataFrame:
    """Compute the bounding box of each region's boundaries, with its feature and municipality counts."""
    municipalities = (
        with_municipality_code(boundaries.filter(is_complete_envelope("bbox")))
        .groupBy("munic_co")
        .agg(*exprs(*bounding_box_aggregates("bbox"), "count(*) AS n_features"))
    )
    aggregates = exprs(
        *bounding_box_aggregates(make_envelope()),
        "sum(n_features) AS n_features",
        "count(*) AS n_municipalities",
    )
    return with_region(municipalities, territory).groupBy("meso_co").agg(*aggregates)


def features_in_view(
    features: DataFrame,
    extents: DataFrame,
    margin: float = 0,
    tile_levels: Collection[int] | None = None,
) -> DataFrame:
    """Join each feature to every region whose extent, padded by ``margin``, intersects the feature's envelope.

    Adds ``meso_co`` and ``wholly_inside``. Geometries are not clipped. Pass the ``tile_levels`` from
    :func:`summarise_coordinate_systems` to scan the features only once.
    """
    views = extents.selectExpr(
        "meso_co",
        f"{padded(make_envelope(), margin) if margin else make_envelope()} AS view",
    )
    pairs = join_boxes(
        features.filter(is_complete_envelope("bbox")),
        views,
        "bbox",
        "view",
        left_levels=tile_levels,
    )
    return pairs.selectExpr(
        "meso_co", *features.columns, f"{within('bbox', 'view')} AS wholly_inside"
    )


def map_features(
    grid: DataFrame,
    roads: DataFrame,
    boundaries: DataFrame,
    territory: DataFrame,
    extents: DataFrame,
    tile_levels: Collection[int] | None = None,
) -> DataFrame:
    """Union each region's own boundaries with the classified cells and trunk roads in its extent."""
    columns = ("meso_co", "layer", "fid", "label", "class_no", "wkb")
    cells = classify_density(grid).selectExpr(
        "'cell' AS layer", "fid", "label", "class_no", "wkb", "bbox"
    )
    trunk_roads = roads.filter(IS_TRUNK).selectExpr(
        "'road' AS layer", "fid", "highway AS label", "wkb", "bbox"
    )
    boundary_features = (
        with_municipality_code(boundaries.filter(is_complete_envelope("bbox")))
        .join(territory, "munic_co")
        .selectExpr("meso_co", "'boundary' AS layer", "fid", "munic_no AS label", "wkb")
    )
    visible_features = features_in_view(
        cells.unionByName(trunk_roads, allowMissingColumns=True),
        extents,
        tile_levels=tile_levels,
    )
    return visible_features.selectExpr(*columns).unionByName(
        boundary_features, allowMissingColumns=True
    )


def summarise_coordinate_systems(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``srid``, with the layers that use it and whether it is ``shared`` by all features.

    The same scan collects the ``tile_levels`` needed for a spatial join of these features.
    """
    level_expr = (
        f"if({is_complete_envelope('bbox')}, {tile_level_expr('bbox')}, NULL) AS level"
    )
    all_features = reduce(
        DataFrame.union,
        (
            df.selectExpr(f"{literal(name)} AS layer", "srid", level_expr)
            for name, df in layers.items()
        ),
    )
    summary = all_features.groupBy("srid").agg(
        *exprs(
            "sort_array(collect_set(layer)) AS layers",
            "count(*) AS n_features",
            "sort_array(collect_set(level)) AS tile_levels",
        )
    )
    return summary.withColumn("shared", summary.selectExpr("count(*) = 1").scalar())
