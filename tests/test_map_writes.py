"""Test that the map job writes layer partitions without sorting, so task memory does not grow with feature count."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from censario.operators import spatial_joins
from censario.plans import maps, maps_sql, report
from tests.support import assert_matches_sql, assert_rows, make_df

LAYER_SOURCES = {
    "layer=cell": "density_grid",
    "layer=road": "roads",
    "layer=boundary": "boundaries",
}


@pytest.fixture
def map_writes(monkeypatch):
    """Record each map_features write: directory name, DataFrame and whether partitionBy forces a sort."""
    writes, original_save = [], DataFrameWriter.save

    def save_spy(writer, path, **options):
        if "map_features" in Path(path).parts:
            writes.append(
                (Path(path).name, writer._df, bool(options.get("partitionBy")))
            )
        original_save(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return writes


def test_study_area_features_are_written_without_sorting(
    spark, data_dir, staged, map_writes
):
    report.study_area_report(spark, data_dir, staged.folder)
    features = staged.read("map_features")
    assert (
        sum(df.count() for _, df, requires_sort in map_writes if not requires_sort)
        == features.count()
        > 0
    )
    area_sql = "SELECT meso_co FROM territory WHERE starts_with(meso_no, 'Litoral')"
    assert_matches_sql(
        features,
        data_dir,
        f"SELECT * FROM ({maps_sql.DENSITY_MAP_LAYERS}) WHERE meso_co IN ({area_sql})",
    )


@pytest.mark.parametrize("broadcast_copies", [spatial_joins.MAX_BROADCAST_COPIES, 0])
def test_layer_write_does_not_scan_other_layers(
    spark, data_dir, map_writes, monkeypatch, broadcast_copies
):
    monkeypatch.setattr(spatial_joins, "MAX_BROADCAST_COPIES", broadcast_copies)
    assert_matches_sql(
        maps.density_map_layers(spark, data_dir), data_dir, maps_sql.DENSITY_MAP_LAYERS
    )
    scans = {
        (folder, Path(path).stem)
        for folder, df, _ in map_writes
        for path in df.inputFiles()
    }
    assert {
        (folder, table) for folder, table in scans if table in LAYER_SOURCES.values()
    } == LAYER_SOURCES.items()


def test_stage_by_keeps_unlisted_partition_values(spark, staged):
    rows = [("cell", 1), ("cell", 1), ("river/lake", 2), (None, 3)]
    result_df = staged.stage_by(
        "features",
        make_df(spark, "layer string, fid int", rows),
        "layer",
        ["cell", "road"],
    )
    assert result_df.columns == ["layer", "fid"]
    assert_rows(result_df, rows)


def test_stage_by_overwrites_all_layers_atomically(spark, staged):
    def stage_features(rows):
        features = (
            make_df(spark, "layer string, fid string", rows)
            .repartition(2)
            .selectExpr("layer", "int(fid) AS fid")
        )
        return staged.stage_by("features", features, "layer", ["cell", "road"])

    stage_features([("cell", "1"), ("road", "2")])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        stage_features([("cell", "3"), ("road", "no number")])
    assert_rows(staged.read("features"), [("cell", 1), ("road", 2)])
    assert_rows(stage_features([("cell", "4")]), [("cell", 4)])
    assert_rows(stage_features([]), [])


def test_replace_by_rejects_bucketed_table(spark, staged):
    with pytest.raises(ValueError, match="buckets"):
        staged.table("features", ["fid"], 4).replace_by(
            make_df(spark, "layer string, fid int", []), "layer", ["cell"]
        )
