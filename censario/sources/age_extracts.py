"""Reader for age extracts: headerless UTF-8 CSV files with a preamble and a source-note footer."""

from pyspark.sql import DataFrame

from censario.functions.categories import not_among, recode
from censario.functions.delimited import unquote_field, split_fields
from censario.functions.numbers import nullify_tokens, whole_number
from censario.functions.sql import exprs, literal
from censario.population.calendar import CALENDAR, Calendar
from censario.population.territory import with_listed_flag
from censario.sources.lines import MarkerLine, read_lines

# Preamble length and fields per layout, and the text that marks the start of the footer.
PREAMBLE_LINES = {"age_latest": 3, "age_history": 4, "age_municipal": 4}
LAYOUT_FIELDS = {
    "age_latest": ("munic_co", "munic_no", "declaration", "grid", "ano", "sex", "pop"),
    "age_history": ("munic_co", "munic_no", "grid", "ano", "sex", "pop"),
    "age_municipal": ("munic_co", "munic_no", "grid", "ano", "sex", "pop"),
}
FOOTER_MARKER = "Fonte:"

LAYOUTS = tuple(LAYOUT_FIELDS)
SCHEMA = {
    "munic_co": "bigint",
    "munic_no": "string",
    "grid": "string",
    "ano": "int",
    "sex": "string",
    "pop": "bigint",
}
COLUMNS = ("file_path", "line_no", *SCHEMA)

_PREAMBLE_LINES_EXPR = recode("layout", PREAMBLE_LINES)
_FOOTER = MarkerLine(
    test=lambda line, line_no: f"contains({line}, {literal(FOOTER_MARKER)}) AND {line_no} > {_PREAMBLE_LINES_EXPR}",
    value=lambda line, line_no: line_no,
)
_IS_DATA_LINE = f"line != '' AND line_no > {_PREAMBLE_LINES_EXPR} AND (landmark IS NULL OR line_no < landmark)"


def summarise_file_structure(files_df: DataFrame) -> DataFrame:
    """Return the line count, footer line number, marker count and data line count of each non-empty file."""
    return (
        read_lines(files_df, "UTF-8", _FOOTER)
        .groupBy("file_path")
        .agg(
            *exprs(
                "count(*) AS n_lines",
                "min(landmark) AS marker_line",
                f"count_if({_FOOTER.test('line', 'line_no')}) AS n_markers",
                f"count_if({_IS_DATA_LINE}) AS n_data_lines",
            )
        )
    )


def read_extracts(files_df: DataFrame) -> DataFrame:
    """Parse each data line into typed ``COLUMNS`` plus ``layout``, ``raw_line``, ``n_fields`` and ``pop_text``.

    Missing fields, null tokens and unparseable numbers become null.
    """
    extract_exprs, typed_exprs = [], []
    for name, data_type in SCHEMA.items():
        field_index = recode(
            "layout",
            {layout: fields.index(name) for layout, fields in LAYOUT_FIELDS.items()},
        )
        extract_exprs.append(
            f"{unquote_field(f'get(fields, {field_index})')} AS {name}"
        )
        typed_exprs.append(
            f"{nullify_tokens(name) if data_type == 'string' else whole_number(name, data_type)} AS {name}"
        )
    metadata_columns = ("file_path", "line_no", "layout", "raw_line", "n_fields")
    return (
        read_lines(files_df, "UTF-8", _FOOTER)
        .filter(_IS_DATA_LINE)
        .selectExpr("*", "line AS raw_line", f"{split_fields('line', ',')} AS fields")
        .selectExpr(*metadata_columns[:-1], "size(fields) AS n_fields", *extract_exprs)
        .selectExpr(
            *metadata_columns, f"{nullify_tokens('pop')} AS pop_text", *typed_exprs
        )
    )


def with_rejection_reason(
    extracts_df: DataFrame, territory: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Add ``reason`` to the output of :func:`read_extracts`: the first failed validation check, or null if valid."""
    expected_field_count = recode(
        "layout", {layout: len(fields) for layout, fields in LAYOUT_FIELDS.items()}
    )
    reason_expr = f"""CASE
        WHEN n_fields != {expected_field_count} THEN 'field_count'
        WHEN munic_co IS NULL THEN 'bad_code'
        WHEN {not_among("ano", calendar.years)} THEN 'bad_year'
        WHEN pop < 0 OR (pop IS NULL AND pop_text IS NOT NULL) THEN 'bad_count'
        WHEN listed IS NULL THEN 'unknown_code'
    END"""
    return with_listed_flag(extracts_df, territory).selectExpr(
        *extracts_df.columns, f"{reason_expr} AS reason"
    )
