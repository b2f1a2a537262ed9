"""Brute-force reference implementations for verifying the library's optimized algorithms."""

import math
import struct
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def haversine_distance(x1, y1, x2, y2):
    x1, y1, x2, y2 = map(np.radians, (x1, y1, x2, y2))
    haversine = (
        np.sin((y2 - y1) / 2) ** 2
        + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def nearest(x, y, sites):
    """Return the id and distance of the nearest (id, x, y) site, breaking ties by smallest id."""
    ids, xs, ys = zip(*sites, strict=True)
    distances = haversine_distance(x, y, np.array(xs), np.array(ys))
    return int(np.array(ids)[distances <= distances.min() + 5e-8].min()), float(
        distances.min()
    )


def distances_to_sources(edges):
    """Compute the distance from each (id, length, is_source, a, b) edge to its nearest source using Bellman-Ford."""
    dist = defaultdict(
        lambda: math.inf, {node: 0.0 for edge in edges if edge[2] for node in edge[3:]}
    )
    changed = True
    while changed:
        changed = False
        for _, length, _, *endpoints in edges:
            for a, b in (endpoints, endpoints[::-1]):
                if dist[a] + length < dist[b]:
                    dist[b], changed = dist[a] + length, True
    return [
        (edge_id, length, min(dist[a], dist[b]) if dist[a] < math.inf else None)
        for edge_id, length, _, a, b in edges
    ]


def neighbour_recall(vectors, rows, k):
    """Validate (id, rank, peer, distance) rows and return the fraction within the true k-th neighbour distance."""
    matrix = np.array(list(vectors.values()))
    neighbours = defaultdict(list)
    hits = 0
    for code, rank, peer, distance in rows:
        neighbours[code].append((rank, distance, peer))
    assert neighbours.keys() == vectors.keys()
    for code, ranked in neighbours.items():
        assert [rank for rank, _, _ in ranked] == list(range(1, k + 1))
        assert ranked == sorted(ranked, key=lambda row: row[1:])
        assert len({code, *(peer for _, _, peer in ranked)}) == k + 1
        kth_distance = np.sort(np.linalg.norm(matrix - vectors[code], axis=1))[k]
        for _, distance, peer in ranked:
            assert math.isclose(
                distance, np.linalg.norm(vectors[code] - vectors[peer]), abs_tol=1e-12
            )
            hits += distance <= kth_distance + 1e-12
    return hits / len(rows)


def _read_linestring(wkb, offset):
    (n_points,) = struct.unpack_from("<I", wkb, offset)
    return (
        list(struct.iter_unpack("<dd", wkb[offset + 4 : offset + 4 + 16 * n_points])),
        offset + 4 + 16 * n_points,
    )


def parse_line_points(wkb):
    return _read_linestring(wkb, 5)[0]


def parse_polygons(wkb):
    """Parse a WKB Polygon or MultiPolygon into a list of rings per polygon."""
    offset, polygons = (9 if wkb[1] == 6 else 0), []
    while offset < len(wkb):
        (n_rings,), offset = struct.unpack_from("<I", wkb, offset + 5), offset + 9
        polygons.append([])
        for _ in range(n_rings):
            ring, offset = _read_linestring(wkb, offset)
            polygons[-1].append(ring)
    return polygons


def contains_point(rings, x, y):
    """Check whether a point is in a polygon or on its boundary, using northward ray casting with exact arithmetic."""
    inside = False
    for (x1, y1), (x2, y2) in (edge for ring in rings for edge in pairwise(ring)):
        if not min(x1, x2) <= x <= max(x1, x2):
            continue
        if x1 == x2:
            if min(y1, y2) <= y <= max(y1, y2):
                return True
            continue
        x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
        intersection_y = y1 + (Fraction(x) - x1) * (y2 - y1) / (x2 - x1)
        if intersection_y == y:
            return True
        inside ^= intersection_y > y and x < max(x1, x2)
    return inside


def holders(boundaries, points):
    """Return the codes of the boundaries that contain each point."""
    codes_by_point, (xs, ys) = [set() for _ in points], np.array(points).T
    for boundary in boundaries:
        code = (boundary["muni_code7"] or "").strip(" ")
        for rings in (
            parse_polygons(boundary["wkb"])
            if boundary["wkb"] and code.isdigit()
            else []
        ):
            (west, south), (east, north) = np.min(rings[0], axis=0), np.max(
                rings[0], axis=0
            )
            for index in np.flatnonzero(
                (west <= xs) & (xs <= east) & (south <= ys) & (ys <= north)
            ):
                if contains_point(rings, *points[index]):
                    codes_by_point[index].add(int(code))
    return codes_by_point
