"""Tests that compare the file ingestion jobs with pure-Python reference readers."""

import re
from collections import defaultdict

import pytest

from censario.jobs.deliveries import LineCountMismatchError, reconcile_line_counts
from censario.plans import files
from censario.plans.ages_sql import AGE_SEX_STRUCTURE
from censario.plans.schools_sql import ACTIVE_RECORDS
from censario.sources import school_returns
from censario.sources.landing import Landing
from censario.sources.lines import MarkerLine, read_lines
from censario.sources.tables import read_table
from tests import plain_readers as plain
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    read_source,
    collect_sorted_rows,
    write_sources,
)


def _read_municipalities(folder):
    return {row["munic_co"]: row for row in read_source(folder, "territory")}


def _keep_latest_file_lines(lines, key):
    """Keep only the lines from the latest file for each key. Input must be ordered oldest delivery first."""
    latest_path_by_key = {key(line): line.file["file_path"] for line in lines}
    return [
        line
        for line in lines
        if latest_path_by_key[key(line)] == line.file["file_path"]
    ]


def _read_school_rows(folder):
    bit_widths = {"int": 32, "bigint": 64}
    for file, _, records in plain.school_returns(folder):
        for line_no, record in records:
            typed_record = {
                name: (
                    plain.number(record.get(name), bit_widths[data_type])
                    if data_type in bit_widths
                    else record.get(name)
                )
                for name, data_type in school_returns.SCHEMA.items()
            }
            yield file["file_path"], line_no, typed_record


@pytest.mark.parametrize(
    ("layout", "encoding"), [("age_history", "UTF-8"), ("school_csv", "ISO-8859-1")]
)
def test_split_reads_match_whole_file_reads(spark, odd_dir, settings, layout, encoding):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    landing_files = Landing.unpacked(
        read_table(spark, odd_dir, "raw_files"), [layout]
    ).files([layout])
    marker = MarkerLine(
        lambda line, line_no: f"{line_no} > 2 AND {line} = ''",
        lambda line, line_no: line_no,
    )
    whole_file_rows, split_rows = (
        collect_sorted_rows(read_lines(landing_files, encoding, marker, limit))
        for limit in (10**6, 80)
    )
    assert len(whole_file_rows) > 10
    assert split_rows == whole_file_rows


def test_scans_marker_lines(spark, any_dir):
    expected = []
    for file in plain.files(any_dir, plain.AGE_LAYOUTS):
        markers, data_lines = plain.split_extract_lines(file)
        first_marker = min(markers, default=None)
        expected.append(
            (
                file["file_path"],
                len(plain.lines(file, "utf-8")),
                first_marker,
                len(markers),
                len(data_lines),
            )
        )
    assert_rows(files.scan_marker_line(spark, any_dir), expected)


def test_reads_landing_folder_without_delivery_log(spark, tmp_path):
    (tmp_path / "age_latest").mkdir()
    (tmp_path / "age_latest" / "a b+c.csv").write_text("1\n2\n3\n4\nFonte: x\n")
    assert collect_sorted_rows(files.scan_marker_line(spark, "", str(tmp_path))) == [
        ("age_latest/a b+c.csv", 5, 5, 1, 1)
    ]


def test_ingests_age_extracts(spark, any_dir):
    expected = [
        (line.file["file_path"], line.line_no, *line[4:])
        for line in plain.read_age_lines(any_dir)
    ]
    assert_rows(files.ingest_age_extracts(spark, any_dir), expected)


def test_files_can_be_read_without_staging(spark, odd_dir):
    lines = list(plain.read_age_lines(odd_dir))
    expected_age_rows = [
        (line.file["file_path"], line.line_no, *line[4:]) for line in lines
    ]
    assert_rows(files.extract_rows(spark, odd_dir), expected_age_rows)
    assert_rows(
        files.extract_data_lines(spark, odd_dir),
        [(line.file["file_path"], *line[1:3]) for line in lines],
    )
    expected_school_rows = [
        (path, line_no, *row.values())
        for path, line_no, row in _read_school_rows(odd_dir)
    ]
    assert_rows(files.school_return_rows(spark, odd_dir), expected_school_rows)


def test_quarantines_invalid_lines(spark, any_dir, staged):
    municipalities = _read_municipalities(any_dir)
    lines = list(plain.read_age_lines(any_dir))
    expected = []
    for line in lines:
        checks = {
            "field_count": len(line.fields)
            != (7 if line.file["layout"] == "age_latest" else 6),
            "bad_code": line.munic_co is None,
            "bad_year": line.ano not in (1970, 1980, 1991, 2000, 2010, 2022),
            "bad_count": line.fields[-1] not in plain.NULL_TOKENS
            and (line.pop is None or line.pop < 0),
            "unknown_code": line.munic_co not in municipalities,
        }
        if failed_checks := [reason for reason, failed in checks.items() if failed]:
            expected.append(
                (line.file["file_path"], line.line_no, failed_checks[0], line.raw)
            )
    assert_rows(files.quarantine_extract_lines(spark, any_dir, staged.folder), expected)
    assert staged.read("accepted_rows").count() == len(lines) - len(expected)


def test_line_count_mismatch_raises(spark):
    line_counts_df = make_df(
        spark, "file_path string, n_data_lines bigint", [("a", 1), ("b", 2)]
    )
    with pytest.raises(LineCountMismatchError, match="1 data lines of b"):
        reconcile_line_counts(
            line_counts_df, make_df(spark, "file_path string", [("a",), ("b",)])
        )


def test_builds_age_structure_from_files(spark, any_dir, tmp_path, staged):
    lines = list(plain.read_age_lines(any_dir, ["age_history", "age_latest"]))
    valid_lines = [
        line
        for line in lines
        if None not in (line.munic_co, line.grid, line.ano, line.sex)
    ]
    latest_lines = _keep_latest_file_lines(
        valid_lines, lambda line: (line.munic_co, line.ano)
    )
    counts = [line._asdict() | {"pop": str(line.pop)} for line in latest_lines]
    folder = write_sources(
        tmp_path / "data",
        age_counts=counts,
        territory=read_source(any_dir, "territory"),
    )
    assert_matches_sql(
        files.age_files_to_structure(spark, any_dir, staged.folder),
        folder,
        AGE_SEX_STRUCTURE,
    )
    assert staged.read("rows_without_key").count() == len(lines) - len(valid_lines)


def test_ingests_school_microdata(spark, any_dir):
    expected = [
        (path, line_no, *row.values())
        for path, line_no, row in _read_school_rows(any_dir)
    ]
    assert_rows(files.ingest_school_microdata(spark, any_dir), expected)


def test_infers_microdata_schema(spark, any_dir):
    n_files = defaultdict(int)
    columns = defaultdict(list)
    expected = []
    for _, column_names, records in plain.school_returns(any_dir):
        for name in column_names:
            n_files[name] += 1
            columns[name] += [record.get(name) for _, record in records]
    type_patterns = {
        "empty": "(?!)",
        "whole": "-?(0|[1-9][0-9]*)",
        "decimal": r"-?(0|[1-9][0-9]*)(\.[0-9]+)?",
        "text": ".*",
    }
    for name, cells in columns.items():
        values = [cell for cell in cells if cell is not None]
        inferred_type = next(
            data_type
            for data_type, pattern in type_patterns.items()
            if all(re.fullmatch(pattern, value) for value in values)
        )
        max_length = max(map(len, values), default=None)
        expected.append(
            (
                name,
                n_files[name],
                len(values),
                len(cells) - len(values),
                max_length,
                inferred_type,
            )
        )
    assert_rows(files.infer_microdata_schema(spark, any_dir), expected)


def test_builds_register_from_school_files(spark, any_dir, tmp_path, staged):
    rows = [row for _, _, row in _read_school_rows(any_dir)]
    latest_by_school = {
        row["co_entidade"]: row for row in rows if row["co_entidade"] is not None
    }
    result_df = files.school_files_to_register(spark, any_dir, staged.folder)
    folder = write_sources(tmp_path / "data", schools=list(latest_by_school.values()))
    assert_matches_sql(
        result_df,
        folder,
        f"SELECT {', '.join(result_df.columns)} FROM ({ACTIVE_RECORDS})",
    )
    assert staged.read("rows_without_school_code").count() == sum(
        row["co_entidade"] is None for row in rows
    )


def test_ingests_sheet_ranges(spark, any_dir, staged):
    assert_rows(
        files.ingest_sheet_range(spark, any_dir, staged.folder),
        list(plain.read_census_cells(any_dir)),
    )
    corrupt_files = [
        (file["file_path"],)
        for file in plain.files(any_dir, plain.SHEET_LAYOUTS)
        if not plain.read_sheet_rows(file)
    ]
    assert corrupt_files
    assert_rows(staged.read("unreadable_workbooks").select("file_path"), corrupt_files)


def test_builds_series_from_workbooks(spark, any_dir):
    municipalities = _read_municipalities(any_dir)
    latest_counts = {
        (code, year, sit, code // 100_000): count
        for _, _, year, sit, level, code, _, count in plain.read_census_cells(
            any_dir, ["sheet_history", "sheet_totals"]
        )
        if level == "MU" and code in municipalities
    }
    assert_rows(
        files.workbooks_to_series(spark, any_dir),
        [(*key, count) for key, count in latest_counts.items()],
    )


def test_detects_hierarchy_changes(spark, any_dir):
    old = {
        plain.parse_sheet_number(cells[11]): (
            cells[12] and cells[12].strip(),
            plain.parse_sheet_number(cells[6]),
        )
        for file in plain.files(any_dir, ["sheet_territory"])
        for row_no, cells in sorted(plain.read_sheet_rows(file).items())
        if row_no > 1 and plain.parse_sheet_number(cells[11]) is not None
    }
    new = {
        code: (row["munic_no"], row["meso_co"])
        for code, row in _read_municipalities(any_dir).items()
    }
    expected = []
    for code in old.keys() | new.keys():
        (old_name, old_region), (new_name, new_region) = (
            edition.get(code, (None, None)) for edition in (old, new)
        )
        changes = "_".join(
            ["renamed"] * (old_name != new_name)
            + ["moved"] * (old_region != new_region)
        )
        if change_type := (
            "added" if code not in old else "dropped" if code not in new else changes
        ):
            expected.append(
                (code, change_type, old_name, new_name, old_region, new_region)
            )
    assert_rows(files.hierarchy_edition_changes(spark, any_dir), expected)


def test_ingests_map_layers(spark, any_dir):
    assert_rows(files.ingest_geo_layer(spark, any_dir), plain.map_features(any_dir))


def test_reports_missing_layers_and_unreadable_geopackages(spark, odd_dir, staged):
    files.ingest_geo_layer(spark, odd_dir, staged.folder)
    assert collect_sorted_rows(
        staged.read("geopackage_problems").selectExpr(
            "file_path", "layer", "left(problem, 10)"
        )
    ) == [
        ("geopackage/a.gpkg", "pop_in_grid12sec", "absent lay"),
        ("geopackage/cut_off.gpkg", None, "unreadable"),
        ("geopackage/empty.gpkg", None, "unreadable"),
    ]
