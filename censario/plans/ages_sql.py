"""DuckDB SQL equivalents of the :mod:`censario.plans.ages` queries, over views named after the source tables."""

from censario.plans.census_sql import TERRITORIAL_PANEL

PARSED_COUNT = (
    "CASE WHEN regexp_full_match(pop, '-?[0-9]{1,12}') THEN pop::BIGINT ELSE 0 END"
)
SHORT_LABEL = (
    "replace(replace(replace(grid, ' a ', '-'), ' anos', ''), ' ou mais', '+')"
)
STANDARD_BANDS = """
SELECT n::INT AS band_no, if(n = 17, '80+', (5 * n - 5) || '-' || (5 * n - 1)) AS band FROM range(1, 18) AS numbers (n)
"""


def strip_whitespace(text: str) -> str:
    """Return a SQL expression that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\pZ\x09-\x0d\x85]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


TOP_CODE_AGES = f"""
SELECT munic_co, ano, sex, if(label IN ('80-84', '85-89', '90-94', '95-99', '100+'), '80+', label) AS band,
    sum({PARSED_COUNT})::BIGINT AS pop
FROM (SELECT *, {SHORT_LABEL} AS label FROM age_counts WHERE grid != 'Total')
GROUP BY ALL
"""

REDISTRIBUTE_UNKNOWN = f"""
WITH counts AS (FROM ({TOP_CODE_AGES}) WHERE ano < 2022),
totals AS (
    SELECT munic_co, ano, sex, coalesce(sum(pop) FILTER (band = 'Idade ignorada'), 0) AS ageless,
        sum(pop) FILTER (band != 'Idade ignorada') AS known
    FROM counts GROUP BY ALL
)
SELECT munic_co, ano, sex, band, if(known = 0, pop, pop + ageless * pop / known)::DOUBLE AS pop
FROM counts JOIN totals USING (munic_co, ano, sex) WHERE band != 'Idade ignorada'
"""

AGE_SEX_STRUCTURE = f"""
SELECT meso_co, ano, sex, b.band, b.band_no, sum(pop) AS pop
FROM (FROM ({REDISTRIBUTE_UNKNOWN}) UNION ALL FROM ({TOP_CODE_AGES}) WHERE ano >= 2022) c
JOIN territory USING (munic_co)
LEFT JOIN ({STANDARD_BANDS}) b ON b.band = c.band
GROUP BY ALL
"""

AGE_PYRAMID = f"""
SELECT meso_co, ano, sex, band, band_no,
    if(sex = 'Homens', -1, 1) * pop / nullif(sum(pop) OVER (PARTITION BY meso_co, ano), 0) + 0.0 AS share
FROM ({AGE_SEX_STRUCTURE})
"""

AGE_BANDS_BY_SEX = f"""
WITH bounded AS (
    SELECT *, {strip_whitespace("left(grid, 2)")} AS start,
        CASE WHEN grid = '100 anos ou mais' THEN 80
            WHEN regexp_full_match(start, '[0-9]+') THEN least(start::INT, 80) END AS age_from
    FROM age_counts WHERE sex IN ('Homens', 'Mulheres') AND grid != 'Total'
)
SELECT munic_co, ano, age_from, t.munic_no,
    if(age_from = 80, '80+', printf('%02d-%02d', age_from, age_from + 4)) AS band,
    (sum({PARSED_COUNT}) FILTER (sex = 'Homens'))::BIGINT AS homens,
    (sum({PARSED_COUNT}) FILTER (sex = 'Mulheres'))::BIGINT AS mulheres
FROM bounded JOIN territory t USING (munic_co) GROUP BY ALL
"""

DEPENDENCY_RATIOS = f"""
SELECT meso_co, ano, young, working, old, 100 * (young + old) / nullif(working, 0) AS dependency_ratio,
    100 * old / nullif(young, 0) AS ageing_index, 100 * men / nullif(women, 0) AS sex_ratio
FROM (
    SELECT meso_co, ano, sum(if(band_no <= 3, pop, 0)) AS young, sum(if(band_no BETWEEN 4 AND 13, pop, 0)) AS working,
        sum(if(band_no >= 14, pop, 0)) AS old, sum(if(sex = 'Homens', pop, 0)) AS men,
        sum(if(sex = 'Mulheres', pop, 0)) AS women
    FROM ({AGE_SEX_STRUCTURE}) WHERE band IS NOT NULL GROUP BY ALL
)
"""

_QUARTILES = ", ".join(
    f"arg_min(if(band_no = 17, 80, 5 * (band_no - 1) + 5 * ({quantile}::DOUBLE * people - running + pop) / pop), band_no)"
    f" FILTER (running >= {quantile} * people) AS {name}"
    for name, quantile in (("age_q1", 0.25), ("age_median", 0.5), ("age_q3", 0.75))
)
MEDIAN_AGE = f"""
SELECT munic_co, ano, people::BIGINT AS people, {_QUARTILES}
FROM (
    SELECT *, sum(pop) OVER (PARTITION BY munic_co, ano) AS people,
        sum(pop) OVER (PARTITION BY munic_co, ano ORDER BY band_no) AS running
    FROM (
        SELECT munic_co, ano, band_no, greatest(sum(pop), 0) AS pop
        FROM ({TOP_CODE_AGES}) JOIN ({STANDARD_BANDS}) USING (band) GROUP BY ALL
    )
)
WHERE people > 0 GROUP BY munic_co, ano, people
"""

_CELLS = f"SELECT unnest(['Homens', 'Mulheres']) AS sex, band_no, band FROM ({STANDARD_BANDS})"


def _full_pyramids(*years: int) -> str:
    """Build a query for all 34 age-sex cells of each region present in all ``years``, with one column per year."""
    columns = ", ".join(
        f"coalesce(max(pop) FILTER (ano = {year}), 0) AS pop{year}" for year in years
    )
    return f"""
    WITH cells AS (FROM ({AGE_SEX_STRUCTURE}) SEMI JOIN ({_CELLS}) USING (sex, band_no) WHERE ano IN {years}),
    grid AS (FROM (SELECT meso_co FROM cells GROUP BY ALL HAVING count(DISTINCT ano) = {len(years)}), ({_CELLS}))
    SELECT meso_co, sex, band_no, {columns} FROM grid LEFT JOIN cells USING (meso_co, sex, band_no) GROUP BY ALL"""


def _source_cohorts_sql(table: str, column: str) -> str:
    return f"SELECT meso_co, sex, least(band_no + 2, 17) AS band_no, sum({column}) AS feeder FROM {table} GROUP BY ALL"


COHORT_NET_MIGRATION = f"""
WITH pyramids AS ({_full_pyramids(2000, 2010)})
SELECT *, pop_2010 - expected AS net_migrants
FROM (
    SELECT meso_co, sex, band_no, feeder AS pop_2000, pop2010 AS pop_2010,
        feeder * (sum(pop2010) OVER cohort / nullif(sum(feeder) OVER cohort, 0)) AS expected
    FROM pyramids JOIN ({_source_cohorts_sql("pyramids", "pop2000")}) USING (meso_co, sex, band_no)
    WINDOW cohort AS (PARTITION BY sex, band_no)
)
"""

_CHILDBEARING_AGE_FILTER = "FILTER (sex = 'Mulheres' AND band_no BETWEEN 4 AND 10)"
_PROJECTION_STEPS = "".join(f""",
    aged{year} AS (
        SELECT meso_co, sex, band_no, ratio * feeder AS pop
        FROM ratios JOIN ({_source_cohorts_sql(f"step{year - 10}", "pop")}) USING (meso_co, sex, band_no)
    ),
    step{year} AS (
        FROM aged{year}
        UNION ALL
        SELECT meso_co, sex, band_no, ratio * mothers
        FROM ratios JOIN (SELECT meso_co, sum(pop) {_CHILDBEARING_AGE_FILTER} AS mothers FROM aged{year} GROUP BY ALL) USING (meso_co)
        WHERE band_no <= 2
    )""" for year in (2032, 2042, 2052))
COHORT_PROJECTION = f"""
WITH pyramids AS ({_full_pyramids(2000, 2010, 2022)}),
ratios AS (
    SELECT meso_co, sex, band_no, coalesce(if(band_no > 2, pop2010 / nullif(feeder, 0),
        pop2022 / nullif(sum(pop2022) {_CHILDBEARING_AGE_FILTER} OVER (PARTITION BY meso_co), 0)), 0) AS ratio
    FROM pyramids LEFT JOIN ({_source_cohorts_sql("pyramids", "pop2000")}) USING (meso_co, sex, band_no)
),
step2022 AS (SELECT meso_co, sex, band_no, pop2022 AS pop FROM pyramids){_PROJECTION_STEPS}
SELECT meso_co, 2032 AS ano, sex, band_no, pop FROM step2032
UNION ALL SELECT meso_co, 2042, sex, band_no, pop FROM step2042
UNION ALL SELECT meso_co, 2052, sex, band_no, pop FROM step2052
"""

AGE_SEX_SITUATION_ESTIMATES = f"""
SELECT munic_co, c.ano, sex, band, share * coalesce(urb, 0) AS urb_pop, share * coalesce(rur, 0) AS rur_pop
FROM (
    SELECT *, pop / sum(pop) OVER (PARTITION BY munic_co, ano) AS share
    FROM ({TOP_CODE_AGES}) SEMI JOIN ({_CELLS}) USING (sex, band) WHERE pop > 0
) c
JOIN ({TERRITORIAL_PANEL}) p ON p.ut_level = 'MU' AND p.ut_co = c.munic_co AND p.ano = c.ano
WHERE urb IS NOT NULL OR rur IS NOT NULL
"""
