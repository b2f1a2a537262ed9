"""Tests for splitting a single file across tasks. All file contents, including the corrupt parts, are synthetic."""

import csv
import io
import math
import random
import sqlite3
import struct
import tracemalloc
from contextlib import closing

import pyarrow as pa
import pytest

from censario.jobs.national import DeliveryError
from censario.plans import files
from censario.sources import byte_ranges, geopackages, school_returns
from censario.sources.geopackages import GeoPackageSource, read_layers
from censario.sources.landing import Landing
from censario.sources.lines import MarkerLine, read_lines
from censario.sources.tables import read_table
from censario.sources.wkb import compute_simple_envelopes
from tests.support import (
    assert_rows,
    bbox,
    line_wkb,
    multipolygon_wkb,
    polygon_wkb,
    collect_sorted_rows,
    square,
)

GEOMETRY_HEADER = b"GP\x00\x01" + struct.pack("<i", 4674)
FIRST_LINE = MarkerLine(lambda _, line_no: f"{line_no} = 1", lambda line, _: line)
# Skewed IDs: contiguous, then sparse, then spread across the 64-bit range.
FEATURE_IDS = [
    -(2**63),
    *range(1, 3_001),
    *range(10**6, 10**6 + 7 * 1_500, 7),
    *range(2**40, 2**63 - 1, 2**53),
    2**63 - 1,
]


def write_geopackage(path, roads, layers=geopackages.LAYERS):
    path.parent.mkdir(parents=True, exist_ok=True)
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute(
            "CREATE TABLE gpkg_geometry_columns (table_name, column_name, srs_id)"
        )
        for layer, attribute in layers.items():
            conn.execute(
                "INSERT INTO gpkg_geometry_columns VALUES (?, 'the shape', 4674)",
                (layer,),
            )
            conn.execute(
                f"CREATE TABLE {layer} (fid INTEGER PRIMARY KEY, {attribute}, `the shape`)"
            )
        if "munis_sf" in layers:
            conn.execute(
                "INSERT INTO munis_sf VALUES (1, ' 7 ', ?)",
                (GEOMETRY_HEADER + polygon_wkb(square(0, 0, 2)),),
            )
        conn.executemany("INSERT INTO ruas VALUES (?, ?, ?)", roads)
    return str(path)


def generate_roads(ids, vertices=2):
    return (
        (
            fid,
            "trunk",
            GEOMETRY_HEADER + line_wkb([(n, step) for step in range(vertices)]),
        )
        for n, fid in enumerate(ids)
    )


def read_landing_files(spark, folder, layout):
    return Landing.at(spark, str(folder)).files([layout])


def test_range_partitions_are_balanced_with_skewed_ids(spark, tmp_path):
    path = write_geopackage(tmp_path / "a 100%?.gpkg", generate_roads(FEATURE_IDS))
    spark.dataSource.register(GeoPackageSource)
    roads = spark.read.load(
        path, format="geopackage", layers="ruas", bytesPerTask=57_000
    )
    actual = collect_sorted_rows(
        roads.selectExpr("fid", "xmin", "spark_partition_id()")
    )
    assert [row[:2] for row in actual] == [
        (fid, n) for n, fid in enumerate(FEATURE_IDS)
    ]
    partition_ids = [partition_id for *_, partition_id in actual]
    assert (
        10 <= len(set(partition_ids)) <= 14
        and max(map(partition_ids.count, set(partition_ids))) <= 510
    )


def test_partition_read_uses_bounded_memory(tmp_path):
    path = write_geopackage(
        tmp_path / "long.gpkg", generate_roads(range(2_000), vertices=1_000)
    )
    reader = GeoPackageSource(
        {"path": path, "layers": "ruas", "bytesPerTask": 2**40}
    ).reader(None)
    (partition,) = reader.partitions()
    # Warm up: Arrow imports pandas on its first batch, which should not count as reader memory.
    next(reader.read(partition))
    tracemalloc.start()
    batch_sizes = [batch.nbytes for batch in reader.read(partition)]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(batch_sizes) > 32e6 and max(batch_sizes) < 3e6 and peak_bytes < 8e6


def test_range_and_whole_file_reads_return_same_rows_and_errors(spark, tmp_path):
    folder = tmp_path / "geopackage"
    edge_cases = [
        (-5, None, None),
        (0, "x", b"no header"),
        (5_000, "y", GEOMETRY_HEADER + b"\x01\x63"),
    ]
    edge_cases += [(5_001, "z", GEOMETRY_HEADER + line_wkb([]))]
    write_geopackage(
        folder / "_sound.gpkg",
        [*generate_roads(FEATURE_IDS), *edge_cases],
        {"ruas": "highway", "munis_sf": "other_name"},
    )
    content = (folder / "_sound.gpkg").read_bytes()
    (folder / "cut_off.gpkg").write_bytes(content[: len(content) // 2])
    (folder / "spoilt_page.gpkg").write_bytes(
        content[: 25 * 4096] + bytes(4096) + content[26 * 4096 :]
    )
    (folder / "text.gpkg").write_text("no database")
    whole_file_df, range_df = (
        read_layers(read_landing_files(spark, tmp_path, "geopackage"), limit)
        for limit in (2**30, 0)
    )
    assert_rows(range_df, whole_file_df)
    assert collect_sorted_rows(
        range_df.selectExpr("file_path", "left(problem, 6)").groupBy(1, 2).count()
    ) == [
        ("geopackage/_sound.gpkg", None, len(FEATURE_IDS) + 3),
        ("geopackage/_sound.gpkg", "absent", 1),
        ("geopackage/_sound.gpkg", "bad ge", 2),
        *(
            (f"geopackage/{name}.gpkg", "unread", 1)
            for name in ("cut_off", "spoilt_page", "text")
        ),
    ]


def test_envelopes_are_correct_in_mixed_geometry_batch(tmp_path):
    rng, geometries = random.Random(5), []
    for _ in range(300):
        points = [
            (rng.uniform(-70, 0), rng.uniform(-30, 5))
            for _ in range(rng.choice([1, 4, 300]))
        ]
        (xs, ys), xy_coords = zip(*points, strict=True), [
            coord for point in points for coord in point
        ]
        xyzm_coords = [coord for point in points for coord in (*point, 900, -900)]
        wkb_variants = [
            line_wkb(points),
            polygon_wkb(points),
            polygon_wkb(points[:1], points),
        ]
        wkb_variants += [
            multipolygon_wkb(polygon_wkb(points)),
            struct.pack(f">BII{len(xy_coords)}d", 0, 2, len(points), *xy_coords),
        ]
        wkb_variants += [
            struct.pack(f"<BII{len(xyzm_coords)}d", 1, 3002, len(points), *xyzm_coords)
        ]
        assert [
            math.isnan(envelope[0])
            for envelope in compute_simple_envelopes(wkb_variants)
        ] == [False] * 2 + [True] * 4
        geometries += [
            (wkb, min(xs), min(ys), max(xs), max(ys), None) for wkb in wkb_variants
        ]
    geometries += [
        (line_wkb([]), *[None] * 5),
        (line_wkb([(math.nan, 1)]), math.nan, 1.0, math.nan, 1.0, None),
    ]
    headers = [
        GEOMETRY_HEADER,
        b"GP\x00\x03" + bytes(36),
        b"GP\x00\x08" + bytes(68),
        b"GP\x01\x21" + bytes(4),
    ]
    blobs = [rng.choice(headers) + wkb for wkb, *_ in geometries]
    corrupt_blobs = [
        GEOMETRY_HEADER + line_wkb([(0, 0), (1, 1)])[:-16],
        b"GP\x00\x0b" + bytes(90),
        "text",
    ]
    path = write_geopackage(
        tmp_path / "mixed.gpkg",
        [(fid, None, blob) for fid, blob in enumerate(blobs + corrupt_blobs)],
    )
    reader = GeoPackageSource({"path": path, "layers": "ruas"}).reader(None)
    table = pa.Table.from_batches(
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    actual = table.select(["fid", "wkb", "xmin", "ymin", "xmax", "ymax", "problem"])
    assert_rows(
        actual[: len(geometries)],
        [(fid, *geometry) for fid, geometry in enumerate(geometries)],
        tolerance=0,
    )
    assert [
        (*row[1:6], row[6][:12])
        for row in collect_sorted_rows(actual[len(geometries) :])
    ] == [(*[None] * 5, "bad geometry")] * 3


def test_national_ingestion_discovers_hidden_data_files(spark, tmp_path):
    names = [
        "2019.csv",
        "_late.csv",
        ".2021.csv",
        "_held/2022.csv",
        "next.csv._COPYING_",
        "_temporary/0/part.csv",
    ]
    for school_id, name in enumerate(names):
        (file := tmp_path / "census" / name).parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            f'NU_ANO_CENSO;CO_ENTIDADE;DS_COMPLEMENTO\n2020;{school_id};"a\nb"\n'
        )
    write_geopackage(tmp_path / "map" / "_country.gpkg", generate_roads([4]))
    for folder in ("census", "map"):
        (tmp_path / folder / ".DS_Store").write_text("no\ndata\n")
    schools = files.national_microdata_to_schools(spark, f"{tmp_path}/census")
    assert collect_sorted_rows(
        schools.select("co_entidade", "ds_complemento", "n_records")
    ) == [(n, "a\nb", 1) for n in range(4)]
    for input_path in ("map", "map/_country.gpkg"):
        features = files.national_geopackage_to_layers(
            spark, f"{tmp_path}/{input_path}"
        )
        assert collect_sorted_rows(features.select("layer", "fid")) == [
            ("munis_sf", 1),
            ("ruas", 4),
        ]


def test_national_geopackage_loads_into_source_tables(spark, tmp_path, staged):
    path = write_geopackage(
        tmp_path / "country.gpkg",
        [*generate_roads([7, 2**62]), (8, " A ", None), (9, "b", b"??")],
    )
    assert files.national_geopackage_to_layers(spark, path, staged.folder).count() == 5
    expected = [
        (7, "trunk", bbox(0, 0, 0, 1)),
        (8, " A ", None),
        (9, "b", None),
        (2**62, "trunk", bbox(1, 0, 1, 1)),
    ]
    assert collect_sorted_rows(
        staged.read("bad_geometries").select("layer", "fid")
    ) == [("ruas", 9)]
    missing_layer_path = write_geopackage(
        tmp_path / "roads.gpkg", generate_roads([1]), {"ruas": "highway"}
    )
    with pytest.raises(DeliveryError, match="absent layer munis_sf"):
        files.national_geopackage_to_layers(spark, missing_layer_path, staged.folder)
    assert (
        collect_sorted_rows(
            read_table(spark, staged.folder, "roads").select("fid", "highway", "bbox")
        )
        == expected
    )


def test_same_named_files_on_hadoop_filesystem_do_not_collide(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.maps.link./in", tmp_path.as_uri()
    )
    for version in (1, 2):
        write_geopackage(
            tmp_path / str(version) / "the country.gpkg", generate_roads([version])
        )
        result_df = files.national_geopackage_to_layers(
            spark, f"viewfs://maps/in/{version}"
        )
        assert collect_sorted_rows(result_df.where("layer = 'ruas'").select("fid")) == [
            (version,)
        ]


def reference_records(text):
    """Parse text one character at a time and return (starting line number, record) pairs."""
    records = []
    start = 0
    pos = 0
    at_field_start = True
    while pos < len(text):
        if text[pos] == '"' and at_field_start:
            end = pos + 1
            while end < len(text) and (text[end] != '"' or text[end : end + 2] == '""'):
                end += 1 + (text[end] == '"')
            pos = end if end < len(text) else pos
        if text[pos] == "\n":
            records.append(
                (text.count("\n", 0, start) + 1, text[start:pos].removesuffix("\r"))
            )
            start = pos + 1
        at_field_start = text[pos] in ";\n" or at_field_start and text[pos] == " "
        pos += 1
    return records + [(text.count("\n", 0, start) + 1, text[start:])] * (
        start < len(text)
    )


@pytest.mark.parametrize(
    ("max_whole_file_bytes", "max_splits"),
    [(10**6, 0), (0, 10**6), (0, 0)],
    ids=["whole", "splits", "many splits"],
)
def test_random_quotes_and_line_breaks_match_reference_parser(
    spark, tmp_path, settings, monkeypatch, max_whole_file_bytes, max_splits
):
    rng = random.Random(3)
    tokens = ['"', '""', ';"', '";', ";", "\n", "\n", "\r\n", "\r", " ", "é", "abc"]
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([1, 5, 30, 250]))) for _ in range(30)
    ]
    texts += [
        'a;"' + "1;2\n" * 200 + '";b\nc',
        'a\n"x\ny";"never closed\n' + '"";2\n' * 150,
        '5" pipe\n3" pipe\n',
    ]
    (tmp_path / "text").mkdir()
    for n, text in enumerate(texts):
        (tmp_path / "text" / str(n)).write_bytes(text.encode("latin-1"))
    landing_files = read_landing_files(spark, tmp_path, "text")
    monkeypatch.setattr("censario.sources.lines.MAX_BROADCAST_SPLITS", max_splits)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "110",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    result_df = read_lines(
        landing_files, "ISO-8859-1", FIRST_LINE, max_whole_file_bytes, separator=";"
    )
    records_by_file = {
        f"text/{n}": reference_records(text) for n, text in enumerate(texts)
    }
    assert_rows(
        result_df,
        [
            (path, "text", *record, records[0][1])
            for path, records in records_by_file.items()
            for record in records
        ],
    )


@pytest.mark.parametrize("separator", [None, ";"], ids=["lines", "records"])
def test_hidden_files_are_read_in_splits(spark, tmp_path, monkeypatch, separator):
    texts = {
        "_late 100%+é.csv": "\ufeffa;b\r\n"
        + '1;"São\nJoão"\r\n\n' * 12
        + "no line end\r",
        ".long.csv": "x" * 200 + "\n" + "é" * 40 + "\n",
        "_held/even.csv": ("y" * 31 + "\n") * 4,
        "_mark.csv": "\ufeff",
        "plain.csv": 'h\n"two\nlines"\n',
    }
    (tmp_path / "text" / "_held").mkdir(parents=True)
    for name, text in texts.items():
        (tmp_path / "text" / name).write_bytes(text.encode())
    whole_file_rows = collect_sorted_rows(
        read_lines(
            read_landing_files(spark, tmp_path, "text"),
            "UTF-8",
            FIRST_LINE,
            separator=separator,
        )
    )
    assert len(whole_file_rows) == (34 if separator else 47)

    def fail_on_whole_file_read(paths):
        raise AssertionError("a file was read whole")

    monkeypatch.setattr("censario.sources.landing._contents", fail_on_whole_file_read)
    monkeypatch.setattr(byte_ranges, "SPLIT_BYTES", 64)
    landing_files = read_landing_files(spark, tmp_path, "text")
    assert_rows(
        read_lines(landing_files, "UTF-8", FIRST_LINE, 0, separator), whole_file_rows
    )
    lines = byte_ranges.read_lines_by_split(
        landing_files.where("contains(file_path, '_late')")
    )
    assert len(set(collect_sorted_rows(lines.selectExpr("spark_partition_id()")))) == 4


def test_both_readers_preserve_multiline_school_records(
    spark, tmp_path, settings, staged
):
    address_details = [
        " fundos ",
        "lado\n2021;99;falso",
        'a "b";\r\n\r\nc\r',
        "\\",
        "Água\n" * 400,
        "007",
    ]
    records = [(2020 + n % 2, n, address_details[n % 6]) for n in range(60)] * 2
    content = io.StringIO()
    csv.writer(content, delimiter=";").writerows(
        [("NU_ANO_CENSO", "CO_ENTIDADE", "DS_COMPLEMENTO"), *records]
    )
    (tmp_path / "in" / "school_csv").mkdir(parents=True)
    (tmp_path / "in" / "school_csv" / "[all].csv").write_bytes(
        content.getvalue().encode("latin-1")
    )
    columns = ("nu_ano_censo", "co_entidade", "ds_complemento")
    whole_file_df = school_returns.read_returns(
        read_landing_files(spark, tmp_path / "in", "school_csv")
    )
    assert_rows(
        whole_file_df.select(*columns),
        [(*key, text.strip(" ")) for *key, text in records],
    )

    settings({"spark.sql.files.maxPartitionBytes": "1500"})
    counts_df = files.national_microdata_to_schools(
        spark, f"{tmp_path}/in/school_csv/[all].csv", staged.folder
    )
    settings({"spark.sql.files.maxPartitionBytes": "128m"})
    assert_rows(
        counts_df.select(*columns, "n_records"),
        [(*record, 2) for record in records[:60]],
    )
    schools = read_table(spark, staged.folder, "schools")
    assert_rows(schools.select(*columns), records)
    assert {path.split("/")[-2] for path in schools.inputFiles()} == {
        "nu_ano_censo=2020",
        "nu_ano_censo=2021",
    }
    assert len(schools.inputFiles()) > 10
