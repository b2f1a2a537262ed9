"""DuckDB SQL equivalents of the :mod:`censario.plans.report` queries, over views named after the source tables."""

from censario.plans.ages_sql import AGE_BANDS_BY_SEX, AGE_SEX_STRUCTURE
from censario.plans.census_sql import (
    CENSUS_LONG_SERIES,
    INTERCENSAL_GROWTH,
    PERIODS,
    SITUATION_CROSSTAB,
    TERRITORIAL_PANEL,
)

_YEARS = (1970, 1980, 1991, 2000, 2010, 2022)


def printed_count(value: str) -> str:
    """Return SQL that formats an integer with dots as thousands separators."""
    return f"coalesce(if({value} < 0, '-', '') || replace(format('{{:,}}', abs({value})::BIGINT), ',', '.'), '...')"


def format_percent_sql(value: str, decimals: int) -> str:
    """Return SQL that formats a percentage with a decimal comma, using half-even rounding."""
    scale = 10**decimals
    scaled = f"round_even(round(({value}) * {scale}, 9), 0)::BIGINT"
    int_part = printed_count(f"(abs({scaled}) // {scale})")
    frac_part = f"printf('%0{decimals}d', abs({scaled}) % {scale})"
    return f"coalesce(if({scaled} < 0, '-', '') || {int_part} || ',' || {frac_part} || '%', '...')"


_STAGED = {
    "territory": ("FROM territory", "munic_co5"),
    "census_long_series": (CENSUS_LONG_SERIES, "pop"),
    "territorial_panel": (TERRITORIAL_PANEL, "total"),
    "intercensal_growth": (INTERCENSAL_GROWTH, "rate"),
    "age_sex_structure": (AGE_SEX_STRUCTURE, "pop"),
    "situation_crosstab": (SITUATION_CROSSTAB, "y2010"),
    "age_bands_by_sex": (AGE_BANDS_BY_SEX, "homens"),
}
CENSUS_ETL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
        coalesce(sum({column}), 0)::DOUBLE AS value_sum FROM ({query})"""
    for name, (query, column) in _STAGED.items()
)

# Shared CTEs: the panel, and the territorial units in each region's tables with their display section.
_WITH_MEMBERS = f"""
WITH panel AS ({TERRITORIAL_PANEL}),
regions AS (
    SELECT meso_co, min(uf_co) AS uf_co FROM territory
    WHERE meso_co IN (SELECT ut_co FROM panel WHERE ut_level = 'ME') GROUP BY ALL
),
members AS (
    SELECT *, (row_number() OVER (PARTITION BY meso_co ORDER BY section, ut_co))::INT AS row_no
    FROM (
        SELECT meso_co, 0 AS section, 'MU' AS ut_level, munic_co AS ut_co FROM territory
        UNION ALL SELECT meso_co, 1, 'ME', meso_co FROM regions
        UNION ALL SELECT meso_co, 2, 'UF', uf_co FROM regions
        UNION ALL SELECT meso_co, 3, 'BR', (SELECT min(ut_co) FROM panel WHERE ut_level = 'BR') FROM regions
    ) SEMI JOIN panel USING (ut_level, ut_co)
)"""

_BY_YEAR = ", ".join(f"max(cell) FILTER (ano = {year}) AS y{year}" for year in _YEARS)
_BY_PERIOD = ", ".join(
    f"max(cell) FILTER (ano_from = {start}) AS p{start}_{end}"
    for start, end in zip(_YEARS, _YEARS[1:])
)
_RATE = format_percent_sql("100 * rate", 2)

POPULATION_TABLE = f"""{_WITH_MEMBERS}
SELECT meso_co, row_no, ut, {_BY_YEAR}
FROM (SELECT *, {printed_count("total")} AS cell FROM members JOIN panel USING (ut_level, ut_co)) GROUP BY ALL
"""

URBANIZATION_RATE = f"""{_WITH_MEMBERS}
SELECT meso_co, row_no, ut, {_BY_YEAR}
FROM (
    SELECT *, {format_percent_sql("100 * urb / nullif(total, 0)", 1)} AS cell
    FROM members JOIN panel USING (ut_level, ut_co)
) GROUP BY ALL
"""

GROWTH_TABLE = f"""{_WITH_MEMBERS}
SELECT meso_co, row_no, ut, {_BY_PERIOD}
FROM (SELECT *, {_RATE} AS cell FROM members JOIN ({INTERCENSAL_GROWTH}) USING (ut_level, ut_co)) GROUP BY ALL
"""

PARTICIPATION_TABLE = f"""{_WITH_MEMBERS},
shares AS (
    SELECT meso_co, row_no, ut, ano, 100 * total / nullif(sum(total) OVER (PARTITION BY meso_co, ano), 0) AS share
    FROM members JOIN panel USING (ut_level, ut_co) WHERE section = 0
),
with_total AS (
    FROM shares
    UNION ALL SELECT meso_co, max(row_no) + 1, 'Total', ano, coalesce(sum(share), 0) FROM shares GROUP BY meso_co, ano
)
SELECT meso_co, row_no, ut, {_BY_YEAR}
FROM (SELECT *, {format_percent_sql("share", 1)} AS cell FROM with_total) GROUP BY ALL
"""

GROWTH_SERIES = f"""{_WITH_MEMBERS}
SELECT meso_co, ano_from || '-' || ano_to AS period, 4 - section AS unit_no, ut, rate
FROM members JOIN ({INTERCENSAL_GROWTH}) USING (ut_level, ut_co) WHERE section > 0
"""

GROWTH_COMPARISON = f"""
SELECT meso_co, period_no AS row_no, period, max(cell) FILTER (unit_no = 3) AS region_rate,
    coalesce(max(cell) FILTER (unit_no = 2), '...') AS state_rate,
    coalesce(max(cell) FILTER (unit_no = 1), '...') AS country_rate
FROM (SELECT *, {_RATE} AS cell FROM ({GROWTH_SERIES})) JOIN ({PERIODS}) USING (period) GROUP BY ALL
"""

GROWTH_RANKING = f"""
SELECT *, (dense_rank() OVER (PARTITION BY meso_co ORDER BY round(mean_rate, 12), ut, munic_co))::INT AS rank_no
FROM (
    SELECT munic_co, ano_from || '-' || ano_to AS period, meso_co, ut, rate,
        avg(rate) OVER (PARTITION BY munic_co) AS mean_rate
    FROM ({INTERCENSAL_GROWTH}) JOIN territory ON ut_co = munic_co WHERE ut_level = 'MU' AND rate IS NOT NULL
)
"""

SHARE_OF_PARENT = f"""
WITH panel AS ({TERRITORIAL_PANEL}),
places AS (
    SELECT meso_co, ut_level, ut_co, row_number() OVER (PARTITION BY meso_co ORDER BY total DESC, ut_co) AS place
    FROM panel JOIN territory ON ut_co = munic_co WHERE ut_level = 'MU' AND ano = 2022 AND total IS NOT NULL
),
leaders AS (FROM places JOIN panel USING (ut_level, ut_co))
SELECT a.meso_co, a.ano, a.ut_co AS first_co, b.ut_co AS second_co,
    a.total / nullif(r.total, 0) AS first_share, b.total / nullif(r.total, 0) AS second_share,
    if(b.ut_co IS NULL, a.total, a.total + b.total) / nullif(r.total, 0) AS joint_share
FROM leaders a
JOIN panel r ON r.ut_level = 'ME' AND r.ut_co = a.meso_co AND r.ano = a.ano
LEFT JOIN leaders b ON b.meso_co = a.meso_co AND b.ano = a.ano AND b.place = 2
WHERE a.place = 1
"""

HEADLINE_FIGURES = f"""
WITH units AS (
    SELECT ut_level, ut_co, list(total ORDER BY ano) AS t, list(urb ORDER BY ano) AS u, list(rur ORDER BY ano) AS r
    FROM ({TERRITORIAL_PANEL}) GROUP BY ALL
),
focus AS (
    SELECT meso_co, ut_co AS focus_co, t[4] AS earlier, t[5] AS later
    FROM units JOIN territory ON ut_co = munic_co WHERE ut_level = 'MU' AND t[5] - t[4] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meso_co ORDER BY t[5] - t[4] DESC, ut_co) = 1
)
SELECT c.meso_co, {printed_count("t[1]")} AS pop_1970, {printed_count("t[6]")} AS pop_2022,
    {printed_count("t[6] - t[1]")} AS change_1970_2022, {printed_count("t[6] - t[5]")} AS change_2010_2022,
    {printed_count("u[5] - u[4]")} AS urb_change_2000_2010, {printed_count("r[5] - r[4]")} AS rur_change_2000_2010,
    region_rate, state_rate, country_rate, focus_co, {printed_count("earlier")} AS focus_pop_2000,
    {printed_count("later")} AS focus_pop_2010, {printed_count("later - earlier")} AS focus_change
FROM units JOIN ({GROWTH_COMPARISON}) c ON ut_level = 'ME' AND ut_co = c.meso_co AND period = '2010-2022'
LEFT JOIN focus ON focus.meso_co = c.meso_co
"""

_PRINTED_CROSSTAB = f"""
SELECT meso_co, row_no, sit, {", ".join(f"{printed_count(f'y{year}')} AS y{year}" for year in _YEARS)}
FROM ({SITUATION_CROSSTAB})
"""
_DISPLAYED = {
    "situation_crosstab": (_PRINTED_CROSSTAB, "sit"),
    "growth_comparison": (GROWTH_COMPARISON, "period"),
    "population_table": (POPULATION_TABLE, "ut"),
    "participation_table": (PARTICIPATION_TABLE, "ut"),
    "urbanization_rate": (URBANIZATION_RATE, "ut"),
    "growth_table": (GROWTH_TABLE, "ut"),
}
POPULATION_REPORT = " UNION ALL ".join(
    f"""SELECT meso_co, '{name}' AS report_table, row_no, col_name, {label_col} AS row_label, cell
    FROM ({query}) UNPIVOT (cell FOR col_name IN (COLUMNS(* EXCLUDE (meso_co, row_no, {label_col}))))"""
    for name, (query, label_col) in _DISPLAYED.items()
)
