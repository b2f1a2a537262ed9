"""Read cell ranges from .xlsx workbooks. Python tasks extract raw cells; Spark SQL names, casts and reshapes them."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from censario.functions.categories import recode
from censario.functions.numbers import whole_number
from censario.functions.sql import listed, literal, record
from censario.functions.text import strip_space
from censario.population.calendar import CALENDAR, get_count_columns
from censario.population.territory import LEVELS
from censario.sources.landing import decode_files
from censario.sources.schemas import SchemaError

_LAST_SHEET_ROW = 1_048_576


@dataclass(frozen=True)
class SheetLayout:
    """A cell range on the first sheet (e.g. ``A8:R5603``) and its column names. ``A2:M`` extends to the last row."""

    cell_range: str
    columns: tuple[str, ...]

    def bounds(self) -> tuple[range, range]:
        """Return the 1-based row and column ranges."""
        match = re.fullmatch(r"([A-Z]+)(\d+):([A-Z]+)(\d*)", self.cell_range)
        if not match:
            raise ValueError(f"{self.cell_range!r} is not a cell range")
        left, top, right, bottom = match.groups()
        columns = range(_column_number(left), _column_number(right) + 1)
        if len(columns) != len(self.columns):
            raise ValueError(
                f"{self.cell_range} has {len(columns)} columns, but {len(self.columns)} are named"
            )
        return range(int(top), int(bottom or _LAST_SHEET_ROW) + 1), columns


_UNIT_COLUMNS = ("ut_level", "ut_co", "ut_no")
_HISTORY_COLUMNS = (*_UNIT_COLUMNS, *get_count_columns(CALENDAR.history_years))
# Cell range and column names for each type of source workbook.
CENSUS_LAYOUTS = {
    "sheet_history": SheetLayout("A8:R5603", _HISTORY_COLUMNS),
    "sheet_panel": SheetLayout("A7:R100", _HISTORY_COLUMNS),
    "sheet_totals": SheetLayout(
        "A5:D5601", (*_UNIT_COLUMNS, f"total{CALENDAR.latest_year}")
    ),
    "sheet_situation": SheetLayout(
        "A6:E37", ("ut_co", "ut_no", *get_count_columns([CALENDAR.latest_year]))
    ),
}
HIERARCHY_LAYOUTS = {
    "sheet_territory": SheetLayout(
        "A2:M",
        (
            *(column for pair in LEVELS.values() for column in pair),
            "munic_co5",
            "munic_co",
            "munic_no",
        ),
    )
}
DICTIONARY_LAYOUT = SheetLayout(
    "A10:F389", ("var_no", "var_name", "descricao", "tipo", "tam", "categorias")
)

_SHEET_ROW_FIELDS = {
    "sheet_row": pa.int32(),
    "texts": pa.list_(pa.string()),
    "numbers": pa.list_(pa.int64()),
}
_DECODE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_sheets(files: DataFrame, layouts: Mapping[str, SheetLayout]) -> DataFrame:
    """Return one row per ``sheet_row`` in each file's range. An unreadable file yields one row with ``problem`` set."""
    bounds = {name: layout.bounds() for name, layout in layouts.items()}
    return decode_files(
        files,
        lambda name, content: _read_rows_in_range(content, *bounds[name]),
        _SHEET_ROW_FIELDS,
        _DECODE_ERRORS,
    )


def _cell_text_expr(index: str | int) -> str:
    return f"coalesce(get(texts, {index}), string(get(numbers, {index})))"


def _cell_number_expr(index: str | int) -> str:
    return f"coalesce(get(numbers, {index}), {whole_number(f'get(texts, {index})', signed=False)})"


def parse_census_rows(
    sheets: DataFrame, layouts: Mapping[str, SheetLayout] = CENSUS_LAYOUTS
) -> DataFrame:
    """Parse rows that have a code into territorial units with a ``counts`` array (``ano``, ``sit``, ``pop``)."""

    def column_index_expr(column: str) -> str:
        indices = {
            name: layout.columns.index(column)
            for name, layout in layouts.items()
            if column in layout.columns
        }
        return recode("layout", indices, otherwise="-1")

    def count_cells_expr(layout: SheetLayout) -> str:
        matches = (
            (index, re.fullmatch(r"([a-z]+)(\d{4})", column))
            for index, column in enumerate(layout.columns)
        )
        cells = (
            {"ano": match[2], "sit": literal(match[1]), "place": index}
            for index, match in matches
            if match
        )
        return listed(map(record, cells))

    cases = " ".join(
        f"WHEN {literal(name)} THEN array({count_cells_expr(layout)})"
        for name, layout in layouts.items()
    )
    count_struct = record(
        {"ano": "cell.ano", "sit": "cell.sit", "pop": _cell_number_expr("cell.place")}
    )
    return sheets.selectExpr(
        "file_path",
        "layout",
        "sheet_row",
        f"{_cell_text_expr(column_index_expr('ut_level'))} AS ut_level",
        f"{_cell_number_expr(column_index_expr('ut_co'))} AS ut_co",
        f"{strip_space(_cell_text_expr(column_index_expr('ut_no')))} AS ut_no",
        f"transform(CASE layout {cases} END, cell -> {count_struct}) AS counts",
    ).filter("ut_co IS NOT NULL")


def parse_hierarchy_rows(sheets: DataFrame) -> DataFrame:
    """Parse rows that have a municipality code into the 13 typed hierarchy columns."""
    (layout,) = HIERARCHY_LAYOUTS.values()
    column_exprs = [
        f"{_cell_number_expr(index) if '_co' in column else strip_space(_cell_text_expr(index))} AS {column}"
        for index, column in enumerate(layout.columns)
    ]
    return sheets.selectExpr("file_path", "sheet_row", *column_exprs).filter(
        "munic_co IS NOT NULL"
    )


def read_dictionary(
    spark: SparkSession, path: str, layout: SheetLayout = DICTIONARY_LAYOUT
) -> DataFrame:
    """Read the school census data dictionary from its workbook. Raise :class:`SchemaError` if it is unreadable."""
    files = spark.read.load(path, format="binaryFile").selectExpr(
        "path AS file_path", "'sheet' AS layout", "content"
    )
    sheet = read_sheets(files, {"sheet": layout})
    if sheet.filter("problem IS NULL").isEmpty():
        raise SchemaError(
            f"{path} has no readable variable sheet in {layout.cell_range}"
        )
    column_exprs = (
        f"{f'int({_cell_number_expr(index)})' if column in ('var_no', 'tam') else _cell_text_expr(index)} AS {column}"
        for index, column in enumerate(layout.columns)
    )
    return sheet.selectExpr("bigint(sheet_row) AS sheet_row", *column_exprs)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Return the element's plain text or its concatenated rich text runs."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    return "".join(
        part.findtext(f"{namespace}t", "")
        for part in (item, *item.findall(f"{namespace}r"))
    )


def _find_first_sheet(workbook: zipfile.ZipFile) -> str:
    """Return the archive path of the first sheet in tab order, which is not always ``sheet1.xml``."""
    sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    relationship_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}[
        "id"
    ]
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    target = {entry.get("Id"): entry.get("Target") for entry in relationships}[
        relationship_id
    ]
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> tuple[str | None, int | None]:
    """Parse a cell into ``(text, number)``, using ``number`` only if the cell stores an integer."""
    cell_type = cell.get("t", "n")
    namespace = cell.tag.removesuffix("c")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall(f"{namespace}is"))), None
    value = cell.findtext(f"{namespace}v")
    if not value or cell_type in ("b", "e"):
        return None, None
    if cell_type == "s":
        return shared_strings[int(value)], None
    if (
        cell_type == "n"
        and (number := Decimal(value)).is_finite()
        and abs(number) < 2**63
        and number == int(number)
    ):
        return None, int(number)
    return value, None


def _read_rows_in_range(content: bytes, rows: range, columns: range) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        shared_strings = []
        if "xl/sharedStrings.xml" in workbook.namelist():
            shared_strings = [
                _extract_text(item)
                for item in ElementTree.fromstring(
                    workbook.read("xl/sharedStrings.xml")
                )
            ]
        row_no = 0
        for _, element in ElementTree.iterparse(
            workbook.open(_find_first_sheet(workbook))
        ):
            if element.tag.rpartition("}")[2] != "row":
                continue
            # A row or cell without an explicit reference defaults to the next position.
            row_no, column_no, cells = int(element.get("r", row_no + 1)), 0, {}
            for cell in (
                element.findall(f"{element.tag.removesuffix('row')}c")
                if row_no in rows
                else ()
            ):
                column_no = (
                    _column_number(cell.get("r", "").rstrip("0123456789"))
                    or column_no + 1
                )
                if column_no in columns:
                    cells[column_no] = _parse_cell_value(cell, shared_strings)
            element.clear()
            if cells:
                texts, numbers = zip(
                    *(cells.get(column, (None, None)) for column in columns),
                    strict=True,
                )
                yield {"sheet_row": row_no, "texts": texts, "numbers": numbers}
