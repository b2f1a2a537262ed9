"""Map job that ingests overlapping and redelivered GeoPackages from a landing folder."""

from functools import reduce

from pyspark.sql import DataFrame

from censario.functions.geometry import make_envelope
from censario.functions.sql import literal
from censario.jobs.deliveries import get_latest_files
from censario.jobs.maps import stage_density_map
from censario.maps.reprojection import MAP_SRID
from censario.operators.joins import join_null_safe
from censario.sources import geopackages
from censario.sources.folders import checkpoint
from censario.sources.landing import Landing
from censario.sources.staging import StagingArea

# Map each GeoPackage layer name to its source table, and each source table to its feature kind on the map.
LAYER_TABLES = {
    "pop_in_grid12sec": "density_grid",
    "ruas": "roads",
    "munis_sf": "boundaries",
}
_FEATURE_KIND_BY_TABLE = {
    "density_grid": "cell",
    "roads": "road",
    "boundaries": "boundary",
}


def stage_map_sources(landing: Landing, source_area: StagingArea) -> None:
    """Stage the three layers as source tables, and ``features_set_aside`` with what could not be used.

    A place, which is a boundary's code or any other feature's shape, is taken from the newest file that has it.
    Each feature gets a ``fid`` that is unique across files, and keeps its ``file_path`` and ``file_fid``.
    """
    problem_expr = f"""CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN xmin IS NULL OR isnan(xmin) THEN 'no coordinates'
        WHEN NOT srid <=> {MAP_SRID} THEN 'other coordinate system'
    END"""
    features = geopackages.read_layers(landing.files([geopackages.LAYOUT])).selectExpr(
        "* EXCEPT (problem)",
        f"{problem_expr} AS problem",
        "if(layer = 'munis_sf', binary(trim(muni_code7)), wkb) AS place",
    )
    valid_features = features.filter("problem IS NULL")
    dedup_keys = ["layer", "place"]
    latest_files = get_latest_files(
        landing.with_delivery_time(valid_features.select(*dedup_keys, "file_path")),
        dedup_keys,
    )
    latest_features = checkpoint(
        join_null_safe(
            valid_features, latest_files, [*dedup_keys, "file_path"], "left_semi"
        ).drop("place")
    )
    rejected_features = features.filter("problem IS NOT NULL").select(
        "file_path", "layer", "fid", "problem"
    )
    empty_files = landing.without_bytes([geopackages.LAYOUT])
    tables = {
        "features_set_aside": rejected_features.unionByName(
            empty_files, allowMissingColumns=True
        )
    }
    for layer, table in LAYER_TABLES.items():
        tables[table] = latest_features.filter(f"layer = {literal(layer)}").selectExpr(
            "monotonically_increasing_id() AS fid",
            *(geopackages.LAYERS[layer], "wkb", "srid", f"{make_envelope()} AS bbox"),
            *("file_path", "fid AS file_fid"),
        )
    source_area.write_all(tables)


def stage_delivered_map(
    landing: Landing, territory: DataFrame, staged: StagingArea
) -> DataFrame:
    """Stage the layers under ``sources``, then each region's map.

    Return the map features, identified by source file and original feature ID.
    """
    source_area = StagingArea(staged.spark, staged.path("sources"))
    stage_map_sources(landing, source_area)
    layers = {
        kind: source_area.read(table) for table, kind in _FEATURE_KIND_BY_TABLE.items()
    }
    lineage_dfs = (
        df.selectExpr(f"'{kind}' AS layer", "fid", "file_path", "file_fid")
        for kind, df in layers.items()
    )
    return (
        stage_density_map(*layers.values(), territory, staged)
        .join(reduce(DataFrame.union, lineage_dfs), ["layer", "fid"])
        .selectExpr(
            "meso_co",
            "layer",
            "file_path",
            "file_fid AS fid",
            "label",
            "class_no",
            "wkb",
        )
    )
