"""Reader for named layers in GeoPackages of any size. Each file is an SQLite database, opened inside a task.

Small files are read whole, many per task. Large files are split across tasks by :class:`GeoPackageSource`.
"""

import json
import sqlite3
import struct
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from censario.functions.geometry import SIDES
from censario.functions.sql import exprs, quoted
from censario.sources.folders import checkpoint, distribute_file, resolve_local_path
from censario.sources.landing import decode_batches, prepend_constant_columns
from censario.sources.wkb import compute_envelope, read_paths, compute_simple_envelopes

LAYOUT = "geopackage"
# Layer names as they appear in the files, mapped to the attribute column read from each.
LAYERS = {"pop_in_grid12sec": "density", "ruas": "highway", "munis_sf": "muni_code7"}
MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
BYTES_PER_TASK = 32 * 1024 * 1024

_FEATURE_FIELDS = {
    "layer": pa.string(),
    "fid": pa.int64(),
    "density": pa.float64(),
    "highway": pa.string(),
    "muni_code7": pa.string(),
    "srid": pa.int32(),
    "wkb": pa.binary(),
    **dict.fromkeys(SIDES, pa.float64()),
}
FEATURE_COLUMNS = ("file_path", *_FEATURE_FIELDS)

_DECODED_SCHEMA = pa.schema({**_FEATURE_FIELDS, "problem": pa.string()})
_SOURCE_SCHEMA = _DECODED_SCHEMA.insert(0, pa.field("path", pa.string()))
_DECODE_ERRORS = (sqlite3.Error, struct.error, LookupError, TypeError, ValueError)
# These indicate an infrastructure failure rather than a corrupt file, so they fail the task and Spark retries it.
_TRANSIENT_ERROR_CODES = (sqlite3.SQLITE_CANTOPEN, sqlite3.SQLITE_IOERR)
_HEADER_BYTES = 8
# Size of the optional envelope after the header, indexed by the envelope code in the header flags.
_ENVELOPE_BYTES = (0, 32, 48, 48, 64)
# WKB start offset, keyed by the first four bytes of each common header.
_WKB_OFFSETS = {
    b"GP\x00" + bytes([flags]): _HEADER_BYTES + _ENVELOPE_BYTES[flags >> 1]
    for flags in range(10)
}
_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1
_SAMPLE_ROWS = 256
# Estimated size of a feature, excluding its geometry.
_ROW_BYTES = 64
_BATCH_BYTES = 2 * 1024 * 1024


def read_layers(
    files_df: DataFrame, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Return one row per feature, and a row with ``problem`` set per missing layer, bad geometry or unreadable file.

    A file with any corruption yields only its error row. Results are checkpointed so files are decoded only once.
    """
    small_files_df = files_df.where(f"length <= {max_whole_file_bytes}")
    small_features_df = checkpoint(
        decode_batches(
            small_files_df,
            lambda _, content: _decode_whole_file(content),
            _FEATURE_FIELDS,
            _DECODE_ERRORS,
        )
    )
    # Only file metadata is collected to the driver, and no more than Spark's own file listing already holds.
    large_files = (
        files_df.where(f"length > {max_whole_file_bytes}")
        .select("file_path", "layout", "path", "length")
        .toArrow()
    )
    if not large_files.num_rows:
        return small_features_df
    spark = files_df.sparkSession
    paths = [distribute_file(spark, path) for path in large_files["path"].to_pylist()]
    path_lookup_df = spark.createDataFrame(
        large_files.select(["file_path", "layout"]).append_column(
            "path", pa.array(paths)
        )
    )
    bytes_per_core = (
        sum(large_files["length"].to_pylist()) // spark.sparkContext.defaultParallelism
    )
    spark.dataSource.register(GeoPackageSource)
    source_df = spark.read.load(
        paths,
        format=GeoPackageSource.name(),
        bytesPerTask=min(bytes_per_core, BYTES_PER_TASK),
    )
    large_features_df = checkpoint(
        source_df.join(broadcast(path_lookup_df), "path").drop("path")
    )
    corrupt_files_df = (
        large_features_df.where("layer IS NULL")
        .groupBy("file_path", "layout")
        .agg(*exprs("min(problem) AS problem"))
    )
    corrupt_files_df = checkpoint(corrupt_files_df)
    readable_df = large_features_df.join(
        broadcast(corrupt_files_df), "file_path", "left_anti"
    )
    return small_features_df.unionByName(readable_df).unionByName(
        corrupt_files_df, allowMissingColumns=True
    )


class GeoPackageSource(DataSource):
    """The ``geopackage`` data source. Each partition is a rowid range within one layer, read in small batches.

    Input paths must come from :func:`censario.sources.folders.distribute_file`. The ``layers`` option is a
    comma-separated subset of ``LAYERS``, and ``bytesPerTask`` is the target partition size. Read errors are reported
    as rows with ``problem`` set and a null ``layer``.
    """

    @classmethod
    def name(cls) -> str:
        return "geopackage"

    def schema(self) -> StructType:
        return from_arrow_schema(_SOURCE_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        paths = (
            json.loads(self.options["paths"])
            if "paths" in self.options
            else [self.options["path"]]
        )
        layers = self.options.get("layers", ",".join(LAYERS)).split(",")
        if unknown_layers := set(layers) - LAYERS.keys():
            raise ValueError(
                f"the map has no layer {', '.join(sorted(unknown_layers))}"
            )
        return _RangeReader(
            paths, layers, int(self.options.get("bytesPerTask", BYTES_PER_TASK))
        )


class _RangeReader(DataSourceReader):
    def __init__(self, paths: list[str], layers: list[str], bytes_per_task: int):
        self.paths = paths
        self.layers = layers
        self.bytes_per_task = bytes_per_task

    def partitions(self) -> list[InputPartition]:
        splits = []
        for path in self.paths:
            try:
                with closing(_open_database(path)) as conn:
                    ranges = {
                        layer: list(_plan_id_ranges(conn, layer, self.bytes_per_task))
                        for layer in self.layers
                    }
                splits += [
                    {"path": path, "layer": layer, "ids": id_range}
                    for layer in ranges
                    for id_range in ranges[layer]
                ]
            except _DECODE_ERRORS as error:
                splits.append(_build_error_record(path, error))
        return list(map(InputPartition, splits))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        split = partition.value
        return (
            prepend_constant_columns(batch, {"path": split["path"]})
            for batch in self._batches(split)
        )

    def _batches(self, split: dict) -> Iterator[pa.RecordBatch]:
        if "problem" in split:
            yield pa.RecordBatch.from_pylist([split], _DECODED_SCHEMA)
            return
        try:
            with closing(_open_database(split["path"])) as conn:
                yield from _read_features(conn, split["layer"], split["ids"])
        except _DECODE_ERRORS as error:
            yield pa.RecordBatch.from_pylist(
                [_build_error_record(split["path"], error)], _DECODED_SCHEMA
            )


def _open_database(path: str) -> sqlite3.Connection:
    """Open the database as immutable, which disables locking and journaling so tasks can read it concurrently."""
    return sqlite3.connect(
        f"{resolve_local_path(path).as_uri()}?mode=ro&immutable=1", uri=True
    )


def _build_error_record(path: str, error: Exception) -> dict:
    if getattr(error, "sqlite_errorcode", 0) & 0xFF in _TRANSIENT_ERROR_CODES:
        raise OSError(f"{path} cannot be reached from this machine") from error
    return {"path": path, "problem": f"unreadable: {error}"}


def _plan_id_ranges(
    conn: sqlite3.Connection, layer: str, bytes_per_task: int
) -> Iterator[tuple[int, int]]:
    """Split the full rowid space into disjoint ranges of about ``bytes_per_task``, sampling each range's first rows.

    Rowids are unique, so a range's width is an upper bound on its row count. For dense ids, the end of the range is
    computed from the sample alone. For sparse ids, SQLite finds it with ``OFFSET``, without decoding the skipped rows.
    """
    geometry_info = _get_geometry_column(conn, layer)
    start = _LOWEST_ID
    scan_clause = f"FROM {layer} WHERE rowid >= ? ORDER BY rowid"
    while geometry_info:
        sample_sql = f"SELECT rowid AS id, length({geometry_info[0]}) AS size {scan_clause} LIMIT {_SAMPLE_ROWS}"
        stats_sql = f"SELECT count(*), min(id), max(id), total(size), (SELECT max(rowid) FROM {layer}) FROM ({sample_sql})"
        sample_count, sample_min_id, sample_max_id, sample_bytes, max_id = conn.execute(
            stats_sql, (start,)
        ).fetchone()
        if not sample_count:
            break
        rows_per_task = max(
            int(bytes_per_task / (sample_bytes / sample_count + _ROW_BYTES)), 1
        )
        if sample_max_id - sample_min_id < 2 * sample_count:
            next_start = sample_min_id + rows_per_task
        else:
            offset_sql = (
                f"SELECT (SELECT rowid {scan_clause} LIMIT 1 OFFSET {rows_per_task})"
            )
            (next_start,) = conn.execute(offset_sql, (start,)).fetchone()
        if next_start is None or next_start > max_id:
            break
        yield start, next_start - 1
        start = next_start
    yield start, _HIGHEST_ID


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into batches of about ``_BATCH_BYTES``. The last field of each row must be its geometry size."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _ROW_BYTES + (row[-1] or 0)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _decode_whole_file(content: bytes) -> Iterator[pa.RecordBatch]:
    with closing(sqlite3.connect(":memory:")) as conn:
        # SQLite cannot open a WAL-mode image in memory, so reset header bytes 18 and 19 to rollback journal mode.
        conn.deserialize(content[:18] + b"\x01\x01" + content[20:])
        for layer in LAYERS:
            yield from _read_features(conn, layer, (_LOWEST_ID, _HIGHEST_ID))


def _read_features(
    conn: sqlite3.Connection, layer: str, id_range: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    if not (geometry_info := _get_geometry_column(conn, layer)):
        yield pa.RecordBatch.from_pylist(
            [{"layer": layer, "problem": "absent layer"}], _DECODED_SCHEMA
        )
        return
    (geometry_column, srid), attribute = geometry_info, LAYERS[layer]
    select_list = f"rowid, {_attribute_expr(conn, layer, attribute)}, {geometry_column}, length({geometry_column})"
    for rows in _batch_rows(
        conn.execute(
            f"SELECT {select_list} FROM {layer} WHERE rowid BETWEEN ? AND ?", id_range
        )
    ):
        fids, values, blobs, _ = zip(*rows, strict=True)
        constants = dict.fromkeys(LAYERS.values()) | {"layer": layer, "srid": srid}
        columns = {
            name: pa.repeat(pa.scalar(value, _FEATURE_FIELDS[name]), len(rows))
            for name, value in constants.items()
        }
        yield pa.RecordBatch.from_pydict(
            columns | {"fid": fids, attribute: values, **_decode_geometries(blobs)},
            _DECODED_SCHEMA,
        )


def _get_geometry_column(
    conn: sqlite3.Connection, layer: str
) -> tuple[str, int] | None:
    """Return a layer's quoted geometry column name and SRID, or None if the layer does not exist."""
    row = conn.execute(
        "SELECT CAST(column_name AS TEXT), CAST(srs_id AS INTEGER) FROM gpkg_geometry_columns WHERE table_name = ?"
        " AND column_name IS NOT NULL AND table_name IN (SELECT name FROM sqlite_master WHERE type = 'table')",
        (layer,),
    ).fetchone()
    return row and (quoted(row[0]), row[1])


def _attribute_expr(conn: sqlite3.Connection, layer: str, column: str) -> str:
    """Return SQL that casts a column to its schema type, as SQLite is dynamically typed. A missing column is NULL."""
    if not conn.execute(
        "SELECT 1 FROM pragma_table_info(?) WHERE lower(name) = ?", (layer, column)
    ).fetchone():
        return "NULL"
    if _FEATURE_FIELDS[column] == pa.string():
        return f"CAST({column} AS TEXT)"
    return f"CASE WHEN typeof({column}) IN ('integer', 'real') THEN CAST({column} AS REAL) END"


def _decode_geometries(blobs: Sequence[bytes | None]) -> dict[str, Sequence]:
    """Decode blobs into ``wkb``, envelope and ``problem`` columns. Only complex geometries are parsed row by row."""
    wkbs = [
        (
            blob[_WKB_OFFSETS.get(blob[:4], len(blob)) :]
            if isinstance(blob, bytes)
            else b""
        )
        for blob in blobs
    ]
    envelopes = compute_simple_envelopes(wkbs)
    null_mask = np.zeros(len(blobs), bool)
    problems = [None] * len(blobs)
    for i in np.flatnonzero(np.isnan(envelopes).any(axis=1)):
        wkbs[i], envelope, problems[i] = _decode_geometry(blobs[i])
        envelopes[i], null_mask[i] = envelope or np.nan, envelope is None
    columns = {
        side: pa.array(values, mask=null_mask)
        for side, values in zip(SIDES, envelopes.T.copy(), strict=True)
    }
    return {"wkb": wkbs, **columns, "problem": problems}


def _decode_geometry(
    blob: bytes | None,
) -> tuple[bytes | None, tuple[float, ...] | None, str | None]:
    """Decode a GeoPackage geometry blob into ``(wkb, envelope, problem)``."""
    if not blob:
        return None, None, None
    if blob[:2] != b"GP":
        return None, None, "bad geometry: it has no GeoPackage header"
    try:
        wkb = blob[_HEADER_BYTES + _ENVELOPE_BYTES[blob[3] >> 1 & 7] :]
        return wkb, compute_envelope(read_paths(wkb)), None
    except _DECODE_ERRORS as error:
        return None, None, f"bad geometry: {error}"
