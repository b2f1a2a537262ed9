"""Reference readers that parse the delivered files sequentially with the standard library."""

import csv
import io
import re
import sqlite3
import zipfile
from collections import namedtuple
from contextlib import closing
from xml.dom import minidom

from tests import brute_force
from tests.support import read_source

AgeLine = namedtuple(
    "AgeLine", "file line_no raw fields munic_co munic_no grid ano sex pop"
)
AGE_LAYOUTS = {"age_latest": 3, "age_history": 4, "age_municipal": 4}
NULL_TOKENS = ("", "NA", "...", "-")

_HISTORY_COLUMNS = [
    (year, sit)
    for year in (1970, 1980, 1991, 2000, 2010)
    for sit in ("total", "urb", "rur")
]
SHEET_LAYOUTS = {
    "sheet_history": (range(8, 5604), _HISTORY_COLUMNS),
    "sheet_panel": (range(7, 101), _HISTORY_COLUMNS),
    "sheet_totals": (range(5, 5602), [(2022, "total")]),
    "sheet_situation": (range(6, 38), [(2022, "total"), (2022, "urb"), (2022, "rur")]),
}


def files(folder, layouts):
    """Return the archived files with the given layouts, oldest delivery first."""
    matching_files = [
        file for file in read_source(folder, "raw_files") if file["layout"] in layouts
    ]
    return sorted(
        matching_files, key=lambda file: (file["delivered_at"], file["file_path"])
    )


def lines(file, encoding):
    raw_lines = re.split(r"\r?\n", file["file_bytes"].decode(encoding))
    return list(
        enumerate(raw_lines[:-1] if raw_lines[-1] == "" else raw_lines, start=1)
    )


def fields(line, separator):
    return [field.strip(" ") for field in next(csv.reader([line], delimiter=separator))]


def number(text, bits=64):
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text or "") and abs(int(text)) < 2 ** (bits - 1)
        else None
    )


def split_extract_lines(file):
    """Return an extract's footer marker line numbers and its data lines as (line number, line) pairs."""
    body = lines(file, "utf-8")[AGE_LAYOUTS[file["layout"]] :]
    markers = [line_no for line_no, line in body if "Fonte:" in line]
    return markers, [
        (line_no, line)
        for line_no, line in body
        if line and (not markers or line_no < markers[0])
    ]


def read_age_lines(folder, layouts=AGE_LAYOUTS):
    for file in files(folder, layouts):
        for line_no, line in split_extract_lines(file)[1]:
            raw_fields = fields(line, ",")
            values = [
                None if field in NULL_TOKENS else field
                for field in raw_fields + [""] * 7
            ]
            if file["layout"] == "age_latest":
                del values[2]
            code, name, label, year, sex, count = values[:6]
            yield AgeLine(
                file,
                line_no,
                line,
                raw_fields,
                number(code),
                name,
                label,
                number(year, 32),
                sex,
                number(count),
            )


def school_returns(folder):
    """Yield (file, column names, records) for each school CSV with a header; records are (line number, dict) pairs."""
    for file in files(folder, ["school_csv"]):
        if numbered_lines := lines(file, "latin-1"):
            columns = fields(numbered_lines[0][1].lower(), ";")
            records = [
                (
                    line_no,
                    {
                        name: text
                        for name, text in zip(columns, fields(line, ";"))
                        if text not in ("", "NA")
                    },
                )
                for line_no, line in numbered_lines[1:]
                if line
            ]
            yield file, columns, records


def _extract_text(node, tag):
    return "".join(
        element.firstChild.data
        for element in node.getElementsByTagName(tag)
        if element.firstChild
    )


def read_sheet_rows(file):
    """Map the first worksheet's row numbers to 26 cells (str, float or None); return {} for an invalid ZIP file."""
    if not zipfile.is_zipfile(io.BytesIO(file["file_bytes"])):
        return {}
    with zipfile.ZipFile(io.BytesIO(file["file_bytes"])) as archive:
        documents = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    shared_strings = [
        _extract_text(item, "t")
        for document in documents.values()
        for item in document.getElementsByTagName("si")
    ]
    rows = {}
    sheet = next(
        document for name, document in documents.items() if "worksheets" in name
    )
    for cell in sheet.getElementsByTagName("c"):
        cell_ref = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        value = _extract_text(cell, "v")
        value = (
            shared_strings[int(value)]
            if cell_type == "s"
            else _extract_text(cell, "t") if cell_type else float(value)
        )
        rows.setdefault(int(cell_ref[1:]), [None] * 26)[ord(cell_ref[0]) - 65] = value
    return rows


def parse_sheet_number(value):
    is_integer = (
        value.is_integer()
        if isinstance(value, float)
        else re.fullmatch("[0-9]+", value or "")
    )
    return int(value) if is_integer else None


def read_census_cells(folder, layouts=SHEET_LAYOUTS):
    """Yield (file path, sheet row, year, urban/rural status, level, code, name, count), oldest delivery first."""
    for file in files(folder, layouts):
        row_range, columns = SHEET_LAYOUTS[file["layout"]]
        for row_no, cells in sorted(read_sheet_rows(file).items()):
            level, code, name, *counts = (
                [None, *cells] if file["layout"] == "sheet_situation" else cells
            )
            if row_no in row_range and parse_sheet_number(code) is not None:
                unit = (level, parse_sheet_number(code), name and name.strip())
                for column, count in zip(columns, counts):
                    yield file["file_path"], row_no, *column, *unit, parse_sheet_number(
                        count
                    )


def _read_features(file):
    attributes = {
        "pop_in_grid12sec": "density",
        "ruas": "highway",
        "munis_sf": "muni_code7",
    }
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(file["file_bytes"] or b"?")
        geometry_columns = connection.execute(
            "SELECT table_name, column_name, srs_id FROM gpkg_geometry_columns"
        )
        for layer, column, srid in geometry_columns:
            if layer not in attributes:
                continue
            for fid, value, blob in connection.execute(
                f'SELECT fid, {attributes[layer]}, "{column}" FROM {layer}'
            ):
                wkb, bbox = blob and blob[40 if blob[3] & 2 else 8 :], [None] * 4
                if wkb:
                    geometry = (
                        [[brute_force.parse_line_points(wkb)]]
                        if layer == "ruas"
                        else brute_force.parse_polygons(wkb)
                    )
                    xs, ys = zip(
                        *(
                            point
                            for rings in geometry
                            for ring in rings
                            for point in ring
                        ),
                        strict=True,
                    )
                    bbox = [min(xs), min(ys), max(xs), max(ys)]
                values = [value if name == layer else None for name in attributes]
                yield file["file_path"], layer, fid, *values, srid, wkb, *bbox


def map_features(folder):
    features = []
    for file in files(folder, ["geopackage"]):
        try:
            features += list(_read_features(file))
        except sqlite3.DatabaseError:
            continue
    return features
