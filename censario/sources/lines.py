"""Read delivered text files as numbered lines or multiline records."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from censario.functions.delimited import split_records
from censario.functions.sql import exprs, literal
from censario.sources import quoted_breaks
from censario.sources.byte_ranges import read_lines_by_split
from censario.sources.folders import checkpoint, escape_glob

# Files up to this size are read whole by a single task, with no shuffle. Larger files are read in input splits.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024
# Up to this many splits, the split metadata is broadcast to avoid shuffling the lines.
MAX_BROADCAST_SPLITS = 250_000


@dataclass(frozen=True)
class MarkerLine:
    """A line that determines how the rest of its file is parsed, such as a header or the start of a footer."""

    # Builds the SQL predicate for the marker from the line and line number expressions. The first match is used.
    test: Callable[[str, str], str]
    # Builds, from the same arguments, the SQL value attached to every line of the file. Evaluated once per file.
    value: Callable[[str, str], str]


def read_lines(
    files: DataFrame,
    encoding: str,
    marker: MarkerLine,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    separator: str | None = None,
) -> DataFrame:
    """Return one row per line with ``file_path``, ``layout``, a 1-based ``line_no``, ``line`` and ``landmark``.

    ``landmark`` holds the file's marker value, or null if the file has no marker line.
    Lines end in LF or CRLF, and a trailing newline does not add an empty line. A byte order mark is stripped.
    If a field ``separator`` is given, line breaks inside quoted fields are preserved: ``line`` is then a whole record,
    and ``line_no`` is the line on which it starts.
    """
    is_large = f"length > {max_whole_file_bytes}"
    lines = _read_whole_file_lines(
        files.filter(f"NOT ({is_large})"), encoding, marker, separator
    )
    hidden_expr = "hidden" if "hidden" in files.columns else "false AS hidden"
    large_files = files.filter(is_large).selectExpr(
        "file_path", "layout", "path", "length", hidden_expr
    )
    if not (scans := _scan_lines(large_files)):
        return lines
    return lines.unionByName(
        _read_split_file_lines(
            large_files, reduce(DataFrame.union, scans), encoding, marker, separator
        )
    )


def _decode_expr(content: str, encoding: str) -> str:
    if encoding.upper() == "UTF-8":
        return f"make_valid_utf8(string({content}))"
    return f"decode({content}, {literal(encoding)})"


def _read_whole_file_lines(
    files: DataFrame, encoding: str, marker: MarkerLine, separator: str | None
) -> DataFrame:
    text_expr = _decode_expr(
        "if(startswith(content, X'EFBBBF'), substr(content, 4), content)", encoding
    )
    marker_position = f"array_position(transform(lines, (line, i) -> {marker.test('line', '(i + 1)')}), true)"
    if separator:
        file_lines = files.selectExpr(
            "file_path", "layout", f"{split_records(text_expr, separator)} AS lines"
        )
    else:
        file_lines = files.selectExpr(
            "file_path",
            "layout",
            rf"split(replace({text_expr}, '\r\n', '\n'), '\n') AS lines",
        )
        file_lines = file_lines.withColumn(
            "lines",
            expr("slice(lines, 1, size(lines) - int(element_at(lines, -1) = ''))"),
        )
    return (
        file_lines.selectExpr("*", f"{marker_position} AS found")
        .selectExpr(
            "*",
            f"if(found > 0, {marker.value('lines[found - 1]', 'found')}, NULL) AS landmark",
        )
        .selectExpr(
            "file_path",
            "layout",
            "landmark",
            "posexplode_outer(lines) AS (place, line)",
        )
        .filter("line IS NOT NULL")
        .selectExpr("file_path", "layout", "place + 1L AS line_no", "line", "landmark")
    )


def _scan_lines(files: DataFrame) -> list[DataFrame]:
    """Return line scans (``uri``, ``split_start``, ``value``) of hidden files, which Spark's reader skips, and the rest."""
    # Only file names are collected to the driver, and no more than Spark's own file listing already holds.
    listing = files.select("path", "hidden").collect()
    scans = (
        [read_lines_by_split(files.filter("hidden"))]
        if any(hidden for _, hidden in listing)
        else []
    )
    if paths := [escape_glob(path) for path, hidden in listing if not hidden]:
        split_columns = (
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split_start",
        )
        scans.append(
            files.sparkSession.read.text(paths, lineSep="\n").selectExpr(
                *split_columns, "binary(value) AS value"
            )
        )
    return scans


def _read_split_file_lines(
    files: DataFrame,
    scanned_lines: DataFrame,
    encoding: str,
    marker: MarkerLine,
    separator: str | None,
) -> DataFrame:
    """Number the lines within each split, then offset them by the line count of the file's preceding splits."""
    raw_lines = scanned_lines.selectExpr(
        "uri",
        "split_start",
        "monotonically_increasing_id() AS serial",
        "octet_length(value) + 1 AS n_bytes",
        f"{_decode_expr('value', encoding)} AS line",
    )
    raw_lines = checkpoint(
        quoted_breaks.track_quote_state(raw_lines, separator)
        if separator
        else raw_lines
    )
    splits = checkpoint(
        _compute_split_offsets(raw_lines, quoted=bool(separator)).join(files, "path")
    )
    join_hint = (
        broadcast
        if splits.count() <= MAX_BROADCAST_SPLITS
        else lambda df: df.hint("merge")
    )

    def number_lines(splits_df: DataFrame, *columns: str) -> DataFrame:
        return _assign_line_numbers(
            raw_lines.join(join_hint(splits_df), ["uri", "split_start"]),
            list(columns),
            quoted=bool(separator),
        )

    marker_values = (
        number_lines(splits, "file_path")
        .filter(marker.test("line", "line_no"))
        .groupBy("file_path")
        .agg(*exprs("min(struct(line_no, line)) AS found"))
        .selectExpr(
            "file_path", f"{marker.value('found.line', 'found.line_no')} AS landmark"
        )
    )
    lines = number_lines(
        checkpoint(splits.join(marker_values, "file_path", "left")),
        "file_path",
        "layout",
        "landmark",
    )
    return lines.select("file_path", "layout", "line_no", "line", "landmark")


def _compute_split_offsets(raw_lines: DataFrame, quoted: bool) -> DataFrame:
    aggs = [
        "count(*) AS n_lines",
        "sum(n_bytes) AS split_bytes",
        "min(serial) AS first_serial",
    ]
    splits = raw_lines.groupBy("uri", "split_start").agg(
        *exprs(*aggs, *(quoted_breaks.SPLIT_SUMMARY_AGGS if quoted else ()))
    )
    file_window = "OVER (PARTITION BY uri)"
    return (
        quoted_breaks.propagate_quote_state(splits) if quoted else splits
    ).selectExpr(
        "*",
        "sum(n_lines) OVER (PARTITION BY uri ORDER BY split_start) - n_lines + 1 - first_serial AS shift",
        f"sum(n_lines) {file_window} AS last_line",
        f"sum(split_bytes) {file_window} AS ended_bytes",
        "url_decode(replace(uri, '+', '%2B')) AS path",
    )


def _assign_line_numbers(
    lines: DataFrame, columns: list[str], quoted: bool
) -> DataFrame:
    """Return the file-level ``columns``, ``line_no`` and ``line`` for lines already joined to their split metadata."""
    # Strip CR only before LF. The last line ends in LF if the byte total matches the file length, allowing for a BOM.
    is_terminated = "(serial + shift < last_line OR length - ended_bytes IN (0, 3))"
    if quoted:
        lines = quoted_breaks.assign_record_numbers(lines)
        is_terminated = f"{is_terminated} AND NOT continued"
    line_expr = rf"if({is_terminated} AND endswith(line, '\r'), left(line, length(line) - 1), line) AS line"
    lines = lines.selectExpr("* EXCEPT (line)", "serial + shift AS line_no", line_expr)
    if not quoted:
        return lines.select(*columns, "line_no", "line")
    single_line_records = lines.filter("NOT (continued OR continuation)").select(
        *columns, "line_no", "line"
    )
    return single_line_records.unionByName(
        quoted_breaks.merge_multiline_records(lines, columns)
    )
