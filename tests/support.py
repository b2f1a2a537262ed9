"""Helpers for building test inputs and comparing results."""

import math
import struct
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from censario.sources.tables import SCHEMAS


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_schema_ddl(table_name):
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table_name].items()
    )


def source(spark, table_name, rows):
    """Create a DataFrame from dicts using the named source table's schema."""
    return make_df(spark, get_schema_ddl(table_name), rows)


def write_sources(folder, **tables):
    """Write all source tables as Parquet and return the folder path. Tables not provided are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        schema = to_arrow_schema(StructType.fromDDL(get_schema_ddl(table_name)))
        pq.write_table(
            pa.Table.from_pylist(tables.get(table_name, []), schema),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def read_source(folder, table_name):
    """Read a source table into a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run a DuckDB query against the source tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples, sorted with nulls first."""
    if not isinstance(result, list):
        table = result if isinstance(result, pa.Table) else result.toArrow()
        result = list(
            zip(*(column.to_pylist() for column in table.columns), strict=True)
        )
    return sorted(
        map(tuple, result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within the given tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, folder, sql):
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    expected = expected.select(actual.column_names)
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


def _path(points):
    return struct.pack("<I", len(points)) + b"".join(
        struct.pack("<dd", *point) for point in points
    )


def line_wkb(points):
    return struct.pack("<BI", 1, 2) + _path(points)


def polygon_wkb(*rings):
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(
        _path([*ring, ring[0]]) for ring in rings
    )


def multipolygon_wkb(*polygons):
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


def bbox(xmin, ymin, xmax, ymax):
    return {"xmin": xmin, "ymin": ymin, "xmax": xmax, "ymax": ymax}
