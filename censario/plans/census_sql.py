"""DuckDB SQL equivalents of the :mod:`censario.plans.census` queries, over views named after the source tables."""

# Unpivot the census tables to one row per published count.
PUBLISHED_COUNTS = r"""
SELECT ut_level, ut_co, ut_no, latest, regexp_extract(name, '\d+')::INT AS ano, regexp_extract(name, '\D+') AS sit, pop
FROM (
    SELECT *, false AS latest
    FROM census_history UNPIVOT INCLUDE NULLS (pop FOR name IN (COLUMNS('\d{4}$')))
    UNION ALL BY NAME
    SELECT *, true AS latest
    FROM census_latest UNPIVOT INCLUDE NULLS (pop FOR name IN (COLUMNS('\d{4}$')))
)
"""

PERIODS = """
SELECT *, ano_from || '-' || ano_to AS period
FROM (VALUES
    (1, 1970, 1980, 10::DOUBLE), (2, 1980, 1991, 11), (3, 1991, 2000, 8 + 335 / 366),
    (4, 2000, 2010, 10), (5, 2010, 2022, 12)
) AS periods (period_no, ano_from, ano_to, span_years)
"""

STAGED_HIERARCHY = "FROM territory"

TERRITORY_SUBSET = """
SELECT munic_co, uf_co, uf_no, inter_co, inter_no, imed_co, imed_nm, meso_co, meso_no, micro_co, micro_no,
    munic_co5, munic_no
FROM territory WHERE starts_with(meso_no, 'Litoral')
"""

CENSUS_LONG_SERIES = f"""
SELECT ut_co AS munic_co, ano, sit, ut_co // 100000 AS uf_co, pop
FROM ({PUBLISHED_COUNTS})
WHERE ut_level = 'MU' AND ut_co IN (SELECT munic_co FROM territory) AND (NOT latest OR sit = 'total')
"""

APPEND_LATEST_CENSUS = f"""
SELECT uf_co, ano, sit, count(*) AS n_rows, count(*) - count(pop) AS n_null, coalesce(sum(pop), 0)::BIGINT AS pop
FROM ({CENSUS_LONG_SERIES}) GROUP BY ALL
"""

_ROLLUP_SUMS = ", ".join(
    f"coalesce(sum({sit}{year}), 0)::BIGINT AS {sit}{year}"
    for sit in ("total", "urb", "rur")
    for year in (1970, 1980, 1991, 2000, 2010, 2022)
)
REGION_ROLLUP = f"""
SELECT replace(level, '_co', '') AS area_level, area_co, count(*) AS n_municipalities, {_ROLLUP_SUMS}
FROM (FROM territory UNPIVOT (area_co FOR level IN (uf_co, inter_co, imed_co, meso_co, micro_co))) t
LEFT JOIN census_history h ON h.ut_co = t.munic_co AND h.ut_level = 'MU'
LEFT JOIN census_latest l ON l.ut_co = t.munic_co AND l.ut_level = 'MU'
GROUP BY ALL
"""

REBUILD_PARENT_TOTAL = f"""
WITH counts AS (FROM ({PUBLISHED_COUNTS}) WHERE NOT latest)
SELECT s.ut_co AS uf_co, s.ano, s.sit, s.pop AS published, coalesce(sum(m.pop), 0)::BIGINT AS pop,
    (s.pop - coalesce(sum(m.pop), 0))::BIGINT AS gap
FROM counts s
LEFT JOIN counts m ON m.ut_level = 'MU' AND m.ut_co // 100000 = s.ut_co AND m.ano = s.ano AND m.sit = s.sit
WHERE s.ut_level = 'UF'
GROUP BY s.ut_co, s.ano, s.sit, s.pop
"""

TERRITORIAL_PANEL = f"""
WITH counts AS ({PUBLISHED_COUNTS}),
in_both AS (FROM counts QUALIFY count(DISTINCT latest) OVER (PARTITION BY ut_level, ut_co) = 2),
members AS (FROM counts JOIN territory ON ut_co = munic_co AND ut_level = 'MU'),
cells AS (
    SELECT ut_level, ut_co, ano, munic_no AS ut, sit, pop
    FROM in_both JOIN territory ON ut_co = munic_co AND ut_level = 'MU'
    UNION ALL
    SELECT ut_level, ut_co, ano, h.ut_no, sit, pop FROM in_both JOIN census_history h USING (ut_level, ut_co)
    WHERE ut_level = 'BR' OR (ut_level = 'UF' AND latest)
    UNION ALL
    SELECT b.ut_level, b.ut_co, b.ano, b.ut_no, b.sit, r.pop
    FROM in_both b JOIN ({REBUILD_PARENT_TOTAL}) r ON r.uf_co = b.ut_co AND r.ano = b.ano AND r.sit = b.sit
    WHERE b.ut_level = 'UF'
    UNION ALL
    SELECT 'ME', meso_co, ano, name, sit, coalesce(sum(pop), 0)::BIGINT
    FROM members JOIN (SELECT meso_co, min(meso_no) AS name FROM territory GROUP BY ALL) USING (meso_co)
    WHERE meso_co IN (SELECT meso_co FROM members GROUP BY ALL HAVING count(DISTINCT latest) = 2)
    GROUP BY meso_co, ano, name, sit
)
SELECT ut_level, ut_co, ano, ut, max(pop) FILTER (sit = 'total') AS total, max(pop) FILTER (sit = 'urb') AS urb,
    max(pop) FILTER (sit = 'rur') AS rur
FROM cells GROUP BY ALL
"""

INTERCENSAL_GROWTH = f"""
WITH panel AS ({TERRITORIAL_PANEL})
SELECT a.ut_level, a.ut_co, ano_from, ano_to, a.ut, span_years,
    CASE WHEN a.total > 0 AND b.total > 0 THEN ln(b.total / a.total) / span_years END AS rate
FROM ({PERIODS})
JOIN panel a ON a.ano = ano_from
JOIN panel b ON b.ano = ano_to AND b.ut_level = a.ut_level AND b.ut_co = a.ut_co
"""

_YEAR_SUMS = ", ".join(
    f"(sum(coalesce(pop, 0)) FILTER (ano = {year}))::BIGINT AS y{year}"
    for year in (1970, 1980, 1991, 2000, 2010, 2022)
)
SITUATION_CROSSTAB = f"""
SELECT meso_co, row_no, label AS sit, {_YEAR_SUMS}
FROM ({CENSUS_LONG_SERIES})
JOIN territory USING (munic_co)
JOIN (VALUES ('urb', 1, 'Urbana'), ('rur', 2, 'Rural'), ('total', 3, 'Total')) labels (sit, row_no, label) USING (sit)
GROUP BY meso_co, row_no, label
"""

ABSOLUTE_CHANGE = f"""
WITH panel AS ({TERRITORIAL_PANEL})
SELECT ut_level, ut_co, a.ano AS ano_from, b.ano AS ano_to,
    b.total - a.total AS total_change, b.urb - a.urb AS urb_change, b.rur - a.rur AS rur_change
FROM panel a JOIN panel b USING (ut_level, ut_co) WHERE a.ano < b.ano
"""

ANNUAL_POPULATION_ESTIMATES = f"""
WITH mid_years AS (
    SELECT ano_from, ano::INT AS ano, if(ano_from < 2000, 9, 8) AS census_month,
        ano - ano_from - 1 + (make_date(ano, 7, 1) - make_date(ano - 1, census_month, 1))
            / (make_date(ano, census_month, 1) - make_date(ano - 1, census_month, 1)) AS elapsed_years
    FROM (SELECT ano_from, unnest(range(ano_from + 1, ano_to + 1)) AS ano FROM ({PERIODS}))
)
SELECT g.ut_level, g.ut_co, y.ano, g.ano_from, elapsed_years, p.total * exp(rate * elapsed_years) AS pop
FROM ({INTERCENSAL_GROWTH}) g
JOIN ({TERRITORIAL_PANEL}) p ON p.ut_level = g.ut_level AND p.ut_co = g.ut_co AND p.ano = g.ano_from
JOIN mid_years y ON y.ano_from = g.ano_from
WHERE rate IS NOT NULL
"""

COMPARABLE_AREAS = """
WITH RECURSIVE splits AS (
    SELECT t.munic_co AS a, o.munic_co AS b
    FROM (SELECT munic_co, unnest([origin1_co, origin2_co]) AS origin FROM territory) t
    JOIN territory o ON o.munic_co = t.origin
),
links AS (SELECT a, b FROM splits UNION SELECT b, a FROM splits),
reach (munic_co, other) AS (
    SELECT munic_co, munic_co FROM territory
    UNION
    SELECT munic_co, b FROM reach JOIN links ON other = a
)
SELECT munic_co, min(other) AS area_co, count(*) AS area_size FROM reach GROUP BY ALL
"""

COMPARABLE_AREA_GROWTH = f"""
SELECT *, CASE WHEN pop_from > 0 AND pop_to > 0 THEN ln(pop_to / pop_from)
    / (SELECT span_years FROM ({PERIODS}) p WHERE p.ano_from = sums.ano_from) END AS rate
FROM (
    SELECT area_co, ano_from, ano_to, (sum(pop) FILTER (ano = ano_from))::BIGINT AS pop_from,
        (sum(pop) FILTER (ano = ano_to))::BIGINT AS pop_to
    FROM ({COMPARABLE_AREAS})
    LEFT JOIN (FROM ({CENSUS_LONG_SERIES}) WHERE sit = 'total') USING (munic_co), ({PERIODS})
    GROUP BY ALL
) sums
"""

COMPARABLE_AREA_SHARES = f"""
SELECT meso_co, area_co, ano, sum(pop)::BIGINT AS pop,
    sum(pop) / nullif(sum(sum(pop)) OVER (PARTITION BY meso_co, ano), 0) AS share
FROM ({CENSUS_LONG_SERIES}) JOIN ({COMPARABLE_AREAS}) USING (munic_co) JOIN territory USING (munic_co)
WHERE sit = 'total' AND pop IS NOT NULL GROUP BY meso_co, area_co, ano
"""

MERGE_COUNT_REVISIONS = f"""
WITH winners AS (
    FROM count_revisions
    WHERE munic_co IN (SELECT munic_co FROM territory) AND ano IN (1970, 1980, 1991, 2000, 2010, 2022)
        AND sit IN ('total', 'urb', 'rur')
    QUALIFY row_number() OVER (PARTITION BY munic_co, ano, sit ORDER BY issued_at DESC, revision_id DESC) = 1
)
SELECT *, NULL::BIGINT AS revision_id FROM ({CENSUS_LONG_SERIES}) ANTI JOIN winners USING (munic_co, ano, sit)
UNION ALL
SELECT munic_co, ano, sit, munic_co // 100000, pop, revision_id FROM winners WHERE NOT withdrawn
"""


def _regional_growth_sql(series: str) -> str:
    return f"""
    SELECT *, CASE WHEN pop_from > 0 AND pop_to > 0 THEN ln(pop_to / pop_from) / span_years END AS rate
    FROM (
        SELECT meso_co, ano_from, ano_to, span_years,
            coalesce(sum(pop) FILTER (ano = ano_from), 0)::BIGINT AS pop_from,
            coalesce(sum(pop) FILTER (ano = ano_to), 0)::BIGINT AS pop_to
        FROM territory LEFT JOIN (FROM ({series}) WHERE sit = 'total') USING (munic_co), ({PERIODS})
        GROUP BY ALL
    )"""


REFRESH_REVISED_GROWTH = f"""
SELECT meso_co, ano_from, ano_to, b.pop_from AS new_pop_from, b.pop_to AS new_pop_to,
    a.rate AS old_rate, b.rate AS new_rate
FROM ({_regional_growth_sql(CENSUS_LONG_SERIES)}) a
JOIN ({_regional_growth_sql(MERGE_COUNT_REVISIONS)}) b USING (meso_co, ano_from, ano_to)
WHERE a.pop_from != b.pop_from OR a.pop_to != b.pop_to
"""
