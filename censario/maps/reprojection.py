"""Reproject layers to the map's coordinate reference system (CRS), SIRGAS 2000 in degrees (EPSG:4674).

Supports the systems in which Brazilian layers are delivered: geographic coordinates and UTM zones on SIRGAS 2000,
WGS 84, SAD69 and Córrego Alegre, the national polyconic projection and Web Mercator. Formulas and parameters
follow EPSG Guidance Note 7-2.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from censario.functions.geometry import SIDES
from censario.functions.sql import literals
from censario.sources.wkb import compute_envelope, read_paths

MAP_SRID = 4674

Coordinates = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Datum:
    """A reference ellipsoid and its geocentric translation to SIRGAS 2000, in metres."""

    radius: float
    inverse_flattening: float
    shift: tuple[float, float, float] | None = None

    @property
    def e2(self) -> float:
        """The square of the eccentricity."""
        return (2 - 1 / self.inverse_flattening) / self.inverse_flattening

    @property
    def n(self) -> float:
        """The third flattening."""
        return 1 / (2 * self.inverse_flattening - 1)

    @property
    def mean_meridian_radius(self) -> float:
        return self.radius / (1 + self.n) * (1 + self.n**2 / 4 + self.n**4 / 64)

    def normal(self, lat: np.ndarray) -> np.ndarray:
        """Return the prime vertical radius of curvature."""
        return self.radius / np.sqrt(1 - self.e2 * np.sin(lat) ** 2)


SIRGAS_2000 = Datum(6378137, 298.257222101)
WGS_84 = Datum(6378137, 298.257223563)
SAD_69 = Datum(6378160, 298.25, (-67.35, 3.88, -38.22))
CORREGO_ALEGRE = Datum(6378388, 297, (-206.05, 168.28, -3.82))


def _sine_series(angle: np.ndarray, coeffs: Iterable[float]) -> np.ndarray:
    return sum(
        coeff * np.sin(2 * order * angle) for order, coeff in enumerate(coeffs, start=1)
    )


def _from_degrees(datum: Datum, x: np.ndarray, y: np.ndarray) -> Coordinates:
    return np.radians(x), np.radians(y)


def _from_web_mercator(datum: Datum, x: np.ndarray, y: np.ndarray) -> Coordinates:
    return x / datum.radius, np.arctan(np.sinh(y / datum.radius))


def _from_utm(
    datum: Datum, x: np.ndarray, y: np.ndarray, zone: int, south: bool
) -> Coordinates:
    """Invert the UTM projection using the third-order Krüger series, accurate to a millimetre."""
    n = datum.n
    zeta = (y - 10_000_000 * south + 1j * (x - 500_000)) / (
        0.9996 * datum.mean_meridian_radius
    )
    coeffs = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96,
        n**2 / 48 + n**3 / 15,
        17 * n**3 / 480,
    )
    zeta_prime = zeta - _sine_series(zeta, coeffs)
    conformal_lat = np.arcsin(np.sin(zeta_prime.real) / np.cosh(zeta_prime.imag))
    coeffs = (
        2 * n - 2 * n**2 / 3 - 2 * n**3,
        7 * n**2 / 3 - 8 * n**3 / 5,
        56 * n**3 / 15,
    )
    lon = np.radians(6 * zone - 183) + np.arctan2(
        np.sinh(zeta_prime.imag), np.cos(zeta_prime.real)
    )
    return lon, conformal_lat + _sine_series(conformal_lat, coeffs)


def _from_brazil_polyconic(datum: Datum, x: np.ndarray, y: np.ndarray) -> Coordinates:
    """Invert the polyconic projection, refining the latitude until its parallel's circle passes through the point."""
    n = datum.n
    easting = x - 5_000_000
    northing = y - 10_000_000
    coeffs = (-3 * n / 2 + 9 * n**3 / 16, 15 * n**2 / 16, -35 * n**3 / 48)
    lat = northing / datum.mean_meridian_radius
    for _ in range(16):
        dy = northing - datum.mean_meridian_radius * (lat + _sine_series(lat, coeffs))
        lat = (
            lat
            + (dy - (easting**2 + dy**2) * np.tan(lat) / (2 * datum.normal(lat)))
            / datum.mean_meridian_radius
        )
    arc_angle = np.arcsin(easting * np.tan(lat) / datum.normal(lat))
    return (
        np.radians(-54)
        + easting / (datum.normal(lat) * np.cos(lat) * np.sinc(arc_angle / np.pi)),
        lat,
    )


def _utm_zones(
    datum: Datum, base_srid: int, zones: range, south: bool
) -> dict[int, tuple[Datum, Callable]]:
    return {
        base_srid + zone: (datum, partial(_from_utm, zone=zone, south=south))
        for zone in zones
    }


# Datum and inverse projection by EPSG code.
COORDINATE_SYSTEMS = {
    4225: (CORREGO_ALEGRE, _from_degrees),
    4326: (WGS_84, _from_degrees),
    4618: (SAD_69, _from_degrees),
    4674: (SIRGAS_2000, _from_degrees),
    3857: (WGS_84, _from_web_mercator),
    5880: (SIRGAS_2000, _from_brazil_polyconic),
    29101: (SAD_69, _from_brazil_polyconic),
    **_utm_zones(CORREGO_ALEGRE, 22500, range(21, 26), south=True),
    **_utm_zones(SAD_69, 29150, range(18, 23), south=False),
    **_utm_zones(SAD_69, 29170, range(17, 26), south=True),
    **_utm_zones(SIRGAS_2000, 31954, range(11, 23), south=False),
    **_utm_zones(SIRGAS_2000, 31960, range(17, 26), south=True),
    **_utm_zones(WGS_84, 32600, range(1, 61), south=False),
    **_utm_zones(WGS_84, 32700, range(1, 61), south=True),
}


def _shift_datum(datum: Datum, lon: np.ndarray, lat: np.ndarray) -> Coordinates:
    normal, (dx, dy, dz) = datum.normal(lat), datum.shift
    x = normal * np.cos(lat) * np.cos(lon) + dx
    y = normal * np.cos(lat) * np.sin(lon) + dy
    z = normal * (1 - datum.e2) * np.sin(lat) + dz
    for _ in range(4):
        lat = np.arctan2(
            z + SIRGAS_2000.e2 * SIRGAS_2000.normal(lat) * np.sin(lat), np.hypot(x, y)
        )
    return np.arctan2(y, x), lat


def to_map_degrees(srid: int, x: np.ndarray, y: np.ndarray) -> Coordinates:
    """Convert coordinates from ``srid`` to longitude and latitude in the map's CRS."""
    datum, unproject = COORDINATE_SYSTEMS[srid]
    lon, lat = unproject(datum, x, y)
    if datum.shift:
        lon, lat = _shift_datum(datum, lon, lat)
    return np.degrees(lon), np.degrees(lat)


def find_unsupported_features(layer: DataFrame) -> DataFrame:
    """Return the features that :func:`reproject` drops because their SRID is null or unsupported."""
    return layer.filter(f"srid IS NULL OR srid NOT IN ({literals(COORDINATE_SYSTEMS)})")


def reproject(layer: DataFrame) -> DataFrame:
    """Convert ``wkb``, ``bbox`` and ``srid`` to the map's CRS. Features already in that CRS stay in the JVM."""
    to_reproject = layer.filter(
        f"srid != {MAP_SRID} AND srid IN ({literals(COORDINATE_SYSTEMS)})"
    )
    return layer.filter(f"srid = {MAP_SRID}").unionByName(
        to_reproject.mapInArrow(_reproject_batches, layer.schema)
    )


def _reproject_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        srids = batch["srid"].to_numpy()
        for srid in np.unique(srids):
            yield transform_vertices(
                batch.filter(srids == srid), partial(to_map_degrees, srid), MAP_SRID
            )


def transform_vertices(
    features: pa.RecordBatch,
    transform: Callable[[np.ndarray, np.ndarray], Coordinates],
    srid: int,
) -> pa.RecordBatch:
    """Apply ``transform`` to all vertices of a batch in one call, then recompute the envelopes and set ``srid``."""
    geometries = [
        None if wkb is None else bytearray(wkb) for wkb in features["wkb"].to_pylist()
    ]
    shapes = [read_paths(geometry or b"") for geometry in geometries]
    if paths := [path for shape in shapes for path in shape]:
        transformed = np.column_stack(transform(*np.concatenate(paths).T))
        offset = 0
        for path in paths:
            path[:] = transformed[offset : offset + len(path)]
            offset += len(path)
    envelopes = [
        dict(zip(SIDES, compute_envelope(shape), strict=True)) if shape else None
        for shape in shapes
    ]
    updates = {"wkb": geometries, "bbox": envelopes, "srid": [srid] * len(shapes)}
    columns = [
        pa.array(updates[c.name], c.type) if c.name in updates else features[c.name]
        for c in features.schema
    ]
    return pa.record_batch(columns, features.schema)
