"""Edge-case input files for the archive table. All content, including the corrupt data, is synthetic."""

import io
import sqlite3
import struct
import zipfile
from contextlib import closing
from datetime import datetime
from xml.sax.saxutils import escape

from tests.support import line_wkb, multipolygon_wkb, polygon_wkb, square

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'

_AGE_HISTORY_CSV = (
    '\ufeff"Fonte: in the preamble"\r\n\r\n700001,A,0 a 4 anos,2010,Homens,999\r\nheader\r\n'
    '700001,"Água, a ""Velha""",0 a 4 anos,2010,Homens,30\r\n'
    "700001, A ,5 a 9 anos, 2010 ,Homens, 10 \r\n\r\n"
    '"700001","A","Idade ignorada","2010","Homens","2"\r\n'
    "700002,NA,Total,2010,Mulheres,...\r\n700002,-,,2010,Mulheres,5\r\n700002,B,100 anos ou mais,2000,Mulheres,X\r\n"
    "700002,B,0 a 4 anos,2000,Mulheres,-5\r\n700002,B,0 a 4 anos,1999,Homens,1\r\n700002,B,0 a 4 anos\r\n"
    "700002,B,0 a 4 anos,2000,Homens,1,surplus\r\n7OOOO2,B,0 a 4 anos,2000,Homens,1\r\n \r\n"
    "55,C,0 a 4 anos,2000,Homens,99999999999999999999\r\n55,C,0 a 4 anos,2000,Homens,4\r\n"
    "55,C,0 a 4 anos,20000000000,Homens,4\r\nfonte: lower case\r\n"
    "See Fonte: end\r\n700001,A,0 a 4 anos,2010,Homens,999\r\nFonte: again"
).encode()
_SCHOOL_RETURN_CSV = (
    "no_uf;CO_ENTIDADE;EXTRA;DS_ENDERECO;NU_ENDERECO;CO_CEP;TP_SITUACAO_FUNCIONAMENTO;QT_SALAS_UTILIZADAS;"
    "QT_SALAS_UTILIZA_CLIMATIZADAS;NEVER\n"
    'São Tomé;1;1.5;"RUA ""A""; 1º";S/N;01000000;1;4;3;NA\nSul;2;-2; RUA B ;;;1;0;0;\n\nSul;;3\n'
    "NA;3;4;SN;NA;-;1;x;88888;;surplus\nSul;2;5;RUA C;7;2;2;1;1\nSul;4"
).encode("latin-1")


def make_workbook(rows, shared=False):
    """Build an .xlsx with ``rows`` (keyed by row number) in its first sheet, which is not the ``sheet1`` part."""
    shared_strings = []

    def render_cell(address, value):
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text_runs = (
            f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r>"
        )
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text_runs}</is></c>'
        shared_strings.append(f"<si>{text_runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = "".join(
        f'<row r="{n}">{"".join(render_cell(f"{chr(65 + col_index)}{n}", value) for col_index, value in enumerate(values))}</row>'
        for n, values in rows.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        sheets_xml = (
            '<sheets><sheet name="A" r:id="b"/><sheet name="B" r:id="a"/></sheets>'
        )
        targets = {"a": "worksheets/sheet1.xml", "b": "/xl/worksheets/x.xml"}
        rels_xml = "".join(
            f'<Relationship Id="{rel_id}" Target="{target}"/>'
            for rel_id, target in targets.items()
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="urn:links">{sheets_xml}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/worksheets/x.xml",
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        )
        archive.writestr(
            "xl/worksheets/sheet1.xml",
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        )
        if shared:
            archive.writestr(
                "xl/sharedStrings.xml",
                f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>",
            )
    return buffer.getvalue()


def _make_geopackage():
    header = b"GP\x00\x01" + struct.pack("<i", 0)
    header_with_envelope = b"GP\x00\x03" + struct.pack("<i4d", 0, -9, 9, -9, 9)
    multipolygon = multipolygon_wkb(
        polygon_wkb(square(0, 0, 1)), polygon_wkb(square(3, -2, 1))
    )
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript("""
            CREATE TABLE gpkg_geometry_columns (table_name, column_name, srs_id);
            INSERT INTO gpkg_geometry_columns VALUES ('ruas', 'the shape', 4326), ('munis_sf', 'geom', 4674);
            CREATE TABLE ruas (fid INTEGER PRIMARY KEY, "the shape", highway);
            CREATE TABLE munis_sf (fid INTEGER PRIMARY KEY, geom, muni_code7);
        """)
        roads = [(5, header + line_wkb([(1, 2), (0, 5)]), None), (9, None, "x")]
        conn.executemany("INSERT INTO ruas VALUES (?, ?, ?)", roads)
        conn.execute(
            "INSERT INTO munis_sf VALUES (5, ?, ' 700001 ')",
            (header_with_envelope + multipolygon,),
        )
        return conn.serialize()


def make_edge_case_files():
    """Return one archive table row per edge-case file."""
    counts = [10, "7", "-", None, 2.5, 1e3, -4, "-4", " 1", "X", 0, 1, 2, 3, 4]
    history = {
        7: ["MU", 700002, "above"],
        8: ["MU", "700001", "\u00a0A & B\t", *counts, 99],
        9: ["Fonte: note"],
    }
    history |= {
        10: ["MU ", 700002, "padded level"],
        11: ["MU", 55, None],
        5604: ["MU", 700003, "below"],
    }
    hierarchy = {
        1: ["header"] * 13,
        2: [7, "S", 1, "I", 2, "J", 7, "M", 3, "N", 1, "700001", " Vila Nova "],
        3: [7],
    }
    files = [
        ("age_history/a.csv", 1, _AGE_HISTORY_CSV),
        ("age_history/_b 100%+[ç]:.csv", 1, _AGE_HISTORY_CSV),
        (
            "age_history/sub/.newer.csv",
            2,
            b"\n\n\n\n700002,B,0 a 4 anos,2000,Homens,8\n700001,A,,2010,Homens,8\n",
        ),
        ("age_history/empty.csv", 3, b""),
        (
            "age_latest/no_footer.csv",
            1,
            b"1\n2\n3\n700001,A,Total,0 a 4 anos,2022,Homens,6\n700001,A,0-4,2022,M,6",
        ),
        ("age_municipal/short.csv", 1, b"only\nFonte: preamble\n"),
        ("age_municipal/line_end.csv", 1, b"\n"),
        ("school_csv/a.csv", 2, _SCHOOL_RETURN_CSV),
        (
            "school_csv/b.csv",
            1,
            b"TP_SITUACAO_FUNCIONAMENTO;CO_ENTIDADE\r\n2;1\r\n1;4\r\n1;5\r\n",
        ),
        ("school_csv/header_only.csv", 1, b"CO_ENTIDADE;LONELY\r\n"),
        ("school_csv/empty.csv", 1, b""),
        ("sheet_history/a.xlsx", 2, make_workbook(history, shared=True)),
        (
            "sheet_history/older.xlsx",
            1,
            make_workbook({8: ["MU", 700001, "A", *range(15)]}),
        ),
        ("sheet_panel/cut_off.xlsx", 1, make_workbook(history)[:200]),
        (
            "sheet_totals/a.xlsx",
            1,
            make_workbook({5: ["MU", 700002, "B", 1], 6: ["MU", 700002, "B", None]}),
        ),
        (
            "sheet_situation/a.xlsx",
            1,
            make_workbook({6: [7, "S", 3, 2, 1], 38: [8, "below"]}),
        ),
        ("sheet_situation/empty.xlsx", 1, b""),
        (
            "sheet_territory/a.xlsx",
            1,
            make_workbook(
                hierarchy | {4: [None] * 11 + [55], 5: [None] * 11 + [700002]}
            ),
        ),
        ("geopackage/a.gpkg", 1, _make_geopackage()),
        ("geopackage/cut_off.gpkg", 1, _make_geopackage()[:9000]),
        ("geopackage/empty.gpkg", 1, b""),
    ]
    return [
        {
            "file_path": path,
            "layout": path.split("/")[0],
            "file_bytes": content,
            "delivered_at": datetime(2024, 1, day),
        }
        for path, day, content in files
    ]
