"""Extract coordinates from well-known binary (WKB) geometries, which Spark cannot decode natively."""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

_POINT, _LINE, _POLYGON, _COLLECTION = 1, 2, 3, 7
# Coordinates per vertex, indexed by the thousands digit of the ISO type code: XY, XYZ, XYM, XYZM.
_DIMENSIONS = (2, 3, 3, 4)
_PATHS_TYPE = "array<struct<part:int, xs:array<double>, ys:array<double>>>"
_VERTEX_BYTES = 16
_EMPTY_VERTEX = struct.pack("<2d", np.nan, np.nan)


def read_parts(wkb: bytes | bytearray) -> list[list[np.ndarray]]:
    """Parse each point, line or polygon of a geometry into its paths (rings, for a polygon) as arrays of x and y.

    The arrays are views of the input buffer: given a ``bytearray``, assigning to them modifies the geometry in place.
    """
    parts, offset = [], 0
    while offset < len(wkb):
        byte_order = "<" if wkb[offset] else ">"
        dimension_code, geometry_type = divmod(
            struct.unpack_from(f"{byte_order}I", wkb, offset + 1)[0], 1000
        )
        if (
            dimension_code >= len(_DIMENSIONS)
            or not _POINT <= geometry_type <= _COLLECTION
        ):
            raise ValueError(
                f"geometry type {dimension_code * 1000 + geometry_type} is not supported"
            )
        offset += 5
        n_members = 1
        if geometry_type >= _POLYGON:
            (n_members,), offset = (
                struct.unpack_from(f"{byte_order}I", wkb, offset),
                offset + 4,
            )
        if geometry_type > _POLYGON:
            # The members of a collection follow as standalone geometries.
            continue
        parts.append([])
        for _ in range(n_members):
            n_vertices = 1
            if geometry_type != _POINT:
                (n_vertices,), offset = (
                    struct.unpack_from(f"{byte_order}I", wkb, offset),
                    offset + 4,
                )
            coords = np.frombuffer(
                wkb, f"{byte_order}f8", n_vertices * _DIMENSIONS[dimension_code], offset
            )
            offset += coords.nbytes
            if n_vertices:
                parts[-1].append(coords.reshape(n_vertices, -1)[:, :2])
    return parts


def read_paths(wkb: bytes | bytearray) -> list[np.ndarray]:
    """Return the paths of all parts as a flat list."""
    return [path for part in read_parts(wkb) for path in part]


def compute_envelope(
    paths: list[np.ndarray],
) -> tuple[float, float, float, float] | None:
    """Return the bounding box ``(xmin, ymin, xmax, ymax)``, or ``None`` for an empty geometry."""
    if not paths:
        return None
    xs, ys = np.concatenate(paths).T.tolist()
    return min(xs), min(ys), max(xs), max(ys)


def compute_simple_envelopes(geometries: Sequence[bytes]) -> np.ndarray:
    """Return one bounding box row per geometry, as a vectorized fast path for :func:`compute_envelope`.

    Supports the geometries that make up large layers: 2D, little-endian lines and polygons without holes. Their byte
    length determines the expected header, and the remaining bytes are vertices. Any other geometry gets a row of NaN.
    """
    headers_by_size = {
        size: _build_simple_headers(size) for size in set(map(len, geometries))
    }
    vertex_buffers = [
        (
            memoryview(wkb)[len(wkb) % _VERTEX_BYTES :]
            if wkb.startswith(headers_by_size[len(wkb)])
            else _EMPTY_VERTEX
        )
        for wkb in geometries
    ]
    vertices = np.frombuffer(b"".join(vertex_buffers), "<f8").reshape(-1, 2)
    counts = np.fromiter(map(len, vertex_buffers), np.int64) // _VERTEX_BYTES
    return np.hstack(
        [
            ufunc.reduceat(vertices, np.cumsum(counts) - counts)
            for ufunc in (np.minimum, np.maximum)
        ]
    )


def _build_simple_headers(size: int) -> tuple[bytes, ...]:
    n_vertices, header_size = divmod(size, _VERTEX_BYTES)
    headers = struct.pack("<B2I", 1, _LINE, n_vertices), struct.pack(
        "<B3I", 1, _POLYGON, 1, n_vertices
    )
    return tuple(
        header for header in headers if n_vertices and len(header) == header_size
    )


def _decode_paths(geometries: pa.Array) -> pa.Array:
    geometry_offsets, part_indices, paths = [0], [], [np.empty((0, 2))]
    for wkb in geometries.to_pylist():
        for part_index, part in enumerate(read_parts(wkb or b"")):
            part_indices += [part_index] * len(part)
            paths += part
        geometry_offsets.append(len(part_indices))
    path_offsets = np.cumsum([len(path) for path in paths], dtype=np.int32)
    xs, ys = (
        pa.ListArray.from_arrays(path_offsets, axis.astype(float))
        for axis in np.concatenate(paths).T
    )
    path_structs = pa.StructArray.from_arrays(
        [pa.array(part_indices, pa.int32()), xs, ys], ["part", "xs", "ys"]
    )
    return pa.ListArray.from_arrays(
        pa.array(geometry_offsets, pa.int32()), path_structs
    )


def explode_paths(layer: DataFrame) -> DataFrame:
    """Explode the ``wkb`` column into one row per line or ring, with its ``part`` index and ``xs`` and ``ys`` arrays."""
    decoded = layer.filter("wkb IS NOT NULL").withColumn(
        "wkb", arrow_udf(_decode_paths, _PATHS_TYPE)("wkb")
    )
    # Use inline_outer so that Spark does not infer a filter that would decode every geometry twice.
    return decoded.selectExpr("* EXCEPT (wkb)", "inline_outer(wkb)").filter(
        "part IS NOT NULL"
    )


def explode_segments(paths: DataFrame) -> DataFrame:
    """Explode :func:`explode_paths` output into one row per line segment, from (``x1``, ``y1``) to (``x2``, ``y2``)."""
    endpoint_slices = ", ".join(
        f"slice({axis}, {start}, size(xs) - 1)"
        for start in (1, 2)
        for axis in ("xs", "ys")
    )
    return paths.selectExpr(
        "* EXCEPT (xs, ys)",
        f"inline(arrays_zip({endpoint_slices})) AS (x1, y1, x2, y2)",
    )
