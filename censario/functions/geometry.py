"""SQL expressions for envelopes and distances, with longitude (x) and latitude (y) in degrees."""

from censario.functions.sql import literal, record

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195
SIDES = ("xmin", "ymin", "xmax", "ymax")


def make_envelope(
    xmin: str = "xmin", ymin: str = "ymin", xmax: str = "xmax", ymax: str = "ymax"
) -> str:
    """Build an envelope struct from its four bounds."""
    return record(dict(zip(SIDES, (xmin, ymin, xmax, ymax), strict=True)))


def is_complete_envelope(envelope: str) -> str:
    """Check whether an envelope and all of its bounds are non-null."""
    return "(" + " AND ".join(f"{envelope}.{side} IS NOT NULL" for side in SIDES) + ")"


def bounding_box_aggregates(envelope: str) -> list[str]:
    """Build the four aggregate expressions for the bounding box of a group's envelopes."""
    return [f"{side[1:]}({envelope}.{side}) AS {side}" for side in SIDES]


def padded(envelope: str, fraction: float) -> str:
    """Expand an envelope on each side by a fraction of its width or height."""
    dx, dy = (
        f"{literal(float(fraction))} * ({envelope}.{axis}max - {envelope}.{axis}min)"
        for axis in "xy"
    )
    xmin, ymin, xmax, ymax = (f"{envelope}.{side}" for side in SIDES)
    return make_envelope(
        f"{xmin} - {dx}", f"{ymin} - {dy}", f"{xmax} + {dx}", f"{ymax} + {dy}"
    )


def envelopes_intersect(left: str, right: str) -> str:
    """Check whether two envelopes overlap or touch."""
    conditions = (
        f"{left}.{axis}min <= {right}.{axis}max AND {right}.{axis}min <= {left}.{axis}max"
        for axis in "xy"
    )
    return "(" + " AND ".join(conditions) + ")"


def within(inner: str, outer: str) -> str:
    """Check whether envelope ``inner`` is contained in ``outer``, boundary included."""
    conditions = (
        f"{outer}.{axis}min <= {inner}.{axis}min AND {inner}.{axis}max <= {outer}.{axis}max"
        for axis in "xy"
    )
    return "(" + " AND ".join(conditions) + ")"


def great_circle_m(x1: str, y1: str, x2: str, y2: str) -> str:
    """Compute the haversine distance between two points, in metres."""
    lat_term = f"pow(sin(radians({y2} - {y1}) / 2), 2)"
    lon_term = f"pow(sin(radians({x2} - {x1}) / 2), 2)"
    return f"{2 * EARTH_RADIUS_M} * asin(sqrt(least({lat_term} + cos(radians({y1})) * cos(radians({y2})) * {lon_term}, 1)))"


def line_length_m(xs: str, ys: str) -> str:
    """Compute a line's great-circle length in metres from its coordinate arrays."""
    segment_length = great_circle_m(
        f"{xs}[greatest(i - 1, 0)]", f"{ys}[greatest(i - 1, 0)]", f"{xs}[i]", f"{ys}[i]"
    )
    return f"aggregate(sequence(0, size({xs}) - 1), 0D, (so_far, i) -> so_far + {segment_length})"


def z_order(x: str, y: str) -> str:
    """Build a Z-order (Morton) sort key that preserves spatial locality, at about one-metre resolution."""

    def spread_bits(degrees: str) -> str:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        return f"bigint(conv(bin(bigint((least(greatest({degrees}, -256), 256) + 256) * 131072)), 4, 10))"

    return f"2 * {spread_bits(x)} + {spread_bits(y)}"
