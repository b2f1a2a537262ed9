"""DuckDB SQL equivalents of the :mod:`censario.plans.maps` queries that only need bounding boxes."""

BOUNDARY_CODE = "CASE WHEN regexp_full_match(muni_code7, ' *[0-9]{1,18} *') THEN trim(muni_code7, ' ')::BIGINT END"

_FULL_BOX = "bbox.xmin IS NOT NULL AND bbox.ymin IS NOT NULL AND bbox.xmax IS NOT NULL AND bbox.ymax IS NOT NULL"
_MEETS_VIEW = "bbox.xmin <= v.xmax AND bbox.xmax >= v.xmin AND bbox.ymin <= v.ymax AND bbox.ymax >= v.ymin"
_AROUND = "min(bbox.xmin) AS xmin, min(bbox.ymin) AS ymin, max(bbox.xmax) AS xmax, max(bbox.ymax) AS ymax"
_OWN_BOUNDARIES = (
    f"FROM boundaries JOIN territory ON munic_co = {BOUNDARY_CODE} WHERE {_FULL_BOX}"
)
_VALID_CELLS = f"""
SELECT *, (bbox.xmin + bbox.xmax) / 2 AS x, (bbox.ymin + bbox.ymax) / 2 AS y,
    (bbox.xmax - bbox.xmin) * (bbox.ymax - bbox.ymin) * cos(radians(y)) * 1236433 AS hectares,
    density * hectares AS people
FROM density_grid WHERE {_FULL_BOX} AND isfinite(density) AND density >= 0
"""


def _density_class_expr(density: str) -> str:
    class_no_expr = " + ".join(
        f"({density} >= {lower_bound})::INT"
        for lower_bound in (0, 1, 5, 10, 25, 50, 100, 150)
    )
    return f"CASE WHEN NOT isnan({density}) THEN nullif({class_no_expr}, 0) END"


LAYER_EXTENT = f"""
SELECT meso_co, {_AROUND}, count(*) AS n_features, count(DISTINCT munic_co) AS n_municipalities
{_OWN_BOUNDARIES} GROUP BY ALL
"""

FEATURES_IN_EXTENT = f"""
WITH views AS (
    SELECT meso_co, xmin - dx AS xmin, xmax + dx AS xmax, ymin - dy AS ymin, ymax + dy AS ymax
    FROM (SELECT *, 0.05 * (xmax - xmin) AS dx, 0.05 * (ymax - ymin) AS dy FROM ({LAYER_EXTENT}))
)
SELECT meso_co, fid, highway,
    bbox.xmin >= v.xmin AND bbox.xmax <= v.xmax AND bbox.ymin >= v.ymin AND bbox.ymax <= v.ymax AS wholly_inside
FROM roads JOIN views v ON {_MEETS_VIEW}
"""

DENSITY_CLASSES = f"""
SELECT fid, {_density_class_expr("density")} AS class_no,
    ['<1', '1-5', '5-10', '10-25', '25-50', '50-100', '100-150', '>150'][class_no] AS label
FROM density_grid
"""

DENSITY_MAP_LAYERS = f"""
WITH views AS ({LAYER_EXTENT})
SELECT meso_co, 'cell' AS layer, fid, label, class_no, wkb
FROM density_grid JOIN ({DENSITY_CLASSES}) USING (fid) JOIN views v ON {_MEETS_VIEW}
UNION ALL SELECT meso_co, 'road', fid, 'trunk', NULL, wkb
FROM roads JOIN views v ON {_MEETS_VIEW} WHERE highway = 'trunk'
UNION ALL SELECT meso_co, 'boundary', fid, munic_no, NULL, wkb {_OWN_BOUNDARIES}
"""

DENSITY_OVERVIEWS = f"""
SELECT *, {_density_class_expr("round(density, 6)")} AS class_no
FROM (
    SELECT tiles_per_degree,
        floor(x * tiles_per_degree)::BIGINT AS tile_x, floor(y * tiles_per_degree)::BIGINT AS tile_y,
        count(*) AS n_cells, sum(people) AS people, sum(people) / nullif(sum(hectares), 0) AS density
    FROM (SELECT *, unnest([50, 10, 2]) AS tiles_per_degree FROM ({_VALID_CELLS})) GROUP BY ALL
)
"""

CONURBATIONS = f"""
WITH RECURSIVE dense AS (
    SELECT *, floor(300 * x) AS east, floor(300 * y) AS north FROM ({_VALID_CELLS}) WHERE density >= 25
),
neighbours AS (
    SELECT a.fid, b.fid AS other
    FROM (
        SELECT fid, east, unnest([north - 1, north, north + 1]) AS north
        FROM (SELECT fid, north, unnest([east - 1, east, east + 1]) AS east FROM dense)
    ) a JOIN dense b USING (east, north)
),
labels (fid, first_fid) USING KEY (fid) AS (
    SELECT fid, fid FROM dense
    UNION ALL
    SELECT n.other, min(l.first_fid)
    FROM labels l JOIN neighbours n USING (fid) JOIN recurring.labels so_far ON so_far.fid = n.other
    WHERE l.first_fid < so_far.first_fid GROUP BY n.other
)
SELECT first_fid, count(*) AS n_cells, sum(people) AS people, {_AROUND} FROM dense JOIN labels USING (fid) GROUP BY ALL
"""
