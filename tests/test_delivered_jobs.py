"""End-to-end landing folder tests with hand-computed results. All files, including corrupt ones, are synthetic."""

import math
import os
import sqlite3
import struct
from contextlib import closing

import pytest

from censario.plans import census, files, maps
from censario.sources.landing import Landing
from censario.sources.lines import MarkerLine, read_lines
from censario.sources.schemas import SchemaError
from tests.odd_files import make_workbook
from tests.support import (
    assert_rows,
    line_wkb,
    polygon_wkb,
    collect_sorted_rows,
    square,
    write_sources,
)

TERRITORY_ROWS = [{"munic_co": 700001, "munic_no": "Alfa", "meso_co": 71, "uf_co": 7}]


def write_landing_files(folder, deliveries):
    """Write files to a landing folder with modification times in the given order, and return its path."""
    for mtime, (name, content) in enumerate(deliveries.items()):
        path = folder / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    return str(folder / "landing")


def geopackage(**layers):
    attributes = {
        "pop_in_grid12sec": "density",
        "ruas": "highway",
        "munis_sf": "muni_code7",
    }
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(
            "CREATE TABLE gpkg_geometry_columns (table_name, column_name, srs_id)"
        )
        for layer, features in layers.items():
            connection.execute(
                "INSERT INTO gpkg_geometry_columns VALUES (?, 'geom', 4674)", [layer]
            )
            connection.execute(f"CREATE TABLE {layer} (geom, {attributes[layer]})")
            rows = [
                (wkb and b"GP\0\1" + struct.pack("<i", 4674) + wkb, value)
                for wkb, value in features
            ]
            connection.executemany(f"INSERT INTO {layer} VALUES (?, ?)", rows)
        return connection.serialize()


def test_reports_empty_and_hidden_landing_files(spark, tmp_path):
    one_row = b"\n\n\n\n1,A,0 a 4 anos,2010,Homens,5\n"
    contents = {
        "cut.csv": one_row,
        "empty.csv": b"",
        "_late 1%.csv": one_row,
        "sub/.b.csv": one_row,
        "_SUCCESS": b"",
    }
    landing_dir = write_landing_files(
        tmp_path, {f"age_history/{name}": content for name, content in contents.items()}
    )
    result_df = files.scan_marker_line(spark, "", landing_dir).select(
        "file_path", "n_data_lines"
    )
    assert_rows(
        result_df,
        [
            (f"age_history/{name}", int(bool(contents[name])))
            for name in list(contents)[:-1]
        ],
    )


def test_whole_file_and_split_readers_preserve_trailing_carriage_return(
    spark, tmp_path
):
    contents = [
        bom + b"a\r\n57" + ending
        for bom in (b"", b"\xef\xbb\xbf")
        for ending in (b"\r", b"\r\n", b"", b"\n\r")
    ]
    landing_files = Landing.at(
        spark,
        write_landing_files(
            tmp_path, {f"x/{i}": text for i, text in enumerate(contents)}
        ),
    ).files(["x"])
    marker = MarkerLine(lambda line, _: f"{line} = '57'", lambda _, line_no: line_no)
    whole_file_rows, split_rows = (
        collect_sorted_rows(read_lines(landing_files, "UTF-8", marker, limit))
        for limit in (100, 0)
    )
    assert whole_file_rows == split_rows
    assert ("x/0", "x", 2, "57\r", None) in split_rows


def test_age_bands_use_latest_extract(spark, tmp_path, staged):
    def make_extract(*rows):
        return ("\n" * 4 + "".join(f"700001,x,{row}\n" for row in rows)).encode()

    older = make_extract("0 a 4 anos,2010,Homens,1", "5 a 9 anos,2000,Mulheres,7")
    newer = make_extract(
        "80 a 84 anos,2010,Homens,2",
        "100 anos ou mais,2010,Homens,3",
        "Total,2010,Homens,5",
        ",2010,M,9",
    )
    landing_dir = write_landing_files(
        tmp_path,
        {"age_municipal/z": older, "age_municipal/b": newer, "age_municipal/a": newer},
    )
    result_df = files.age_files_to_bands(
        spark,
        write_sources(tmp_path, territory=TERRITORY_ROWS),
        staged.folder,
        landing_dir,
    )
    assert_rows(
        result_df,
        [
            (700001, 2000, 5, "Alfa", "05-09", None, 7),
            (700001, 2010, 80, "Alfa", "80+", 5, None),
        ],
    )
    quarantined_df = staged.read("rows_without_key").select("file_path", "line_no")
    assert_rows(quarantined_df, [("age_municipal/a", 8), ("age_municipal/b", 8)])


def test_workbooks_produce_panel_and_downstream_source_tables(spark, tmp_path, staged):
    sheets = {
        "sheet_territory/a": {
            2: [7, "S", 1, "I", 2, "J", 71, " Sul ", 3, "N", 1, 700001, "Alfa"],
            3: [7] * 6 + [None],
        },
        "sheet_history/a": {
            8: ["MU", 700001, "A", *[100] * 15],
            9: ["UF", 7, "Estado", *[1] * 15],
        },
        "sheet_situation/z": {6: [700001, "A", 1, 1, 1]},
        "sheet_situation/a": {
            6: [700001, "A", 200, 150, None],
            7: [7, "E", 400, 0, 0],
            8: [9, "?", 5, 5, 5],
        },
    }
    landing_dir = write_landing_files(
        tmp_path, {name: make_workbook(rows) for name, rows in sheets.items()}
    )
    expected = [
        ("MU", 700001, 2022, "Alfa", 200, 150, None, math.log(2) / 12),
        ("ME", 71, 2022, "Sul", 200, 150, 0, math.log(2) / 12),
        ("UF", 7, 2022, "Estado", 400, 0, 0, math.log(4) / 12),
    ]
    result_df = files.workbooks_to_panel(spark, "", staged.folder, landing_dir)
    assert_rows(result_df.filter("ano = 2022"), expected)
    assert_rows(
        census.territorial_panel(spark, staged.path("sources")), result_df.drop("rate")
    )


def test_map_uses_latest_geopackage_per_location(spark, tmp_path, staged):
    left_cell, right_cell, distant_cell = (
        polygon_wkb(square(x, 1, 1)) for x in (1, 2, 50)
    )
    road = line_wkb([(0, 0), (3, 3)])
    curve = struct.pack("<BII", 1, 8, 0)
    older = geopackage(
        pop_in_grid12sec=[(left_cell, 2.0), (right_cell, 2.0), (distant_cell, 2.0)],
        munis_sf=[(distant_cell, "700001")],
    )
    newer = geopackage(
        pop_in_grid12sec=[(right_cell, 200.0), (None, 1.0)],
        ruas=[(curve, "trunk"), (road, "trunk"), (road, "trunk")],
        munis_sf=[(polygon_wkb(square(0, 0, 5)), " 700001 ")],
    )
    landing_dir = write_landing_files(
        tmp_path, {"geopackage/z": older, "geopackage/b": newer, "geopackage/a": newer}
    )
    result_df = files.geopackages_to_map(
        spark,
        write_sources(tmp_path, territory=TERRITORY_ROWS),
        staged.folder,
        landing_dir,
    )
    expected = [("boundary", "a", 1, None), ("cell", "a", 1, 8), ("cell", "z", 1, 2)]
    expected += [("road", "a", 2, None), ("road", "a", 3, None)]
    assert_rows(
        result_df.selectExpr("layer", "right(file_path, 1)", "fid", "class_no"),
        expected,
    )
    quarantined_df = (
        staged.read("sources/features_set_aside")
        .filter("file_path = 'geopackage/a'")
        .select("layer", "fid")
    )
    assert_rows(quarantined_df, [("pop_in_grid12sec", 2), ("ruas", 1)])
    assert maps.density_overviews(spark, staged.path("sources")).count() > 0


def test_missing_source_column_raises_schema_error(spark, tmp_path):
    spark.range(1).selectExpr("id AS fid", "1D AS density").write.parquet(
        f"{tmp_path}/density_grid.parquet"
    )
    with pytest.raises(SchemaError, match="column bbox is missing"):
        maps.density_overviews(spark, str(tmp_path))


def test_school_files_and_data_dictionary_produce_geocoded_register(
    spark, tmp_path, staged
):
    header = "CO_ENTIDADE;NU_ANO_CENSO;CO_UF;NO_UF;NO_MUNICIPIO;DS_ENDERECO;NU_ENDERECO;TP_SITUACAO_FUNCIONAMENTO"
    older = f"{header};QT_MAT_BAS\n1;2021;7;Sul;Açu;RUA A;1;1;99\n3;2021;7;Sul;Açu;RUA A;1;1;5\n"
    newer = f"{header};QT_TUR_ESP_CE\n1;2022;7;Sul;Açu;RUA A;S/N;1;4\n2;2022;;Sul;ACU;RUA B;2;1\n3;2022;7;;;;;2\n"
    landing_dir = write_landing_files(
        tmp_path,
        {
            "school_csv/z": older.encode("latin-1"),
            "school_csv/a": newer.encode("latin-1"),
        },
    )
    dictionary_path = tmp_path / "variables.xlsx"
    dictionary_path.write_bytes(
        make_workbook(
            {
                9: [0, "CO_UF", "above the range"],
                11: [5, "CO_UF", "Código da UF", "Num", 2],
            }
        )
    )
    place = {
        "place_id": 1,
        "street": "RUA A, ",
        "city": "Açu",
        "state_name": "Sul",
        "country": "Brazil",
    }
    folder = write_sources(tmp_path, gazetteer=[place | {"lat": -5.0, "lon": -36.0}])
    result_df = files.school_files_to_geocoded_export(
        spark, folder, staged.folder, landing_dir, str(dictionary_path)
    )
    expected = [
        (1, "RUA A, ", -5.0, "exact", f"2022;;7{';' * 46}4"),
        (2, "RUA B, 2", -5.0, "city", "2022" + ";" * 48),
    ]
    assert_rows(
        result_df.select(
            "co_entidade", "endereco", "lat", "match_level", "other_values"
        ),
        expected,
    )
    entries = {
        row.var_name: row
        for row in staged.read("school_register_dictionary_csv").collect()
    }
    assert len(entries) == 67 and entries["co_uf"][1:5] == (5, "Código da UF", "Num", 2)
    assert (
        staged.read("lacking_columns")
        .filter("col_name = 'qt_mat_bas'")
        .first()
        .file_path
        == "school_csv/a"
    )
