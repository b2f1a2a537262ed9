"""DuckDB SQL equivalents of the :mod:`censario.plans.quality` queries, over views named after the source tables."""

from censario.plans.ages_sql import PARSED_COUNT, strip_whitespace
from censario.plans.census_sql import PUBLISHED_COUNTS
from censario.plans.maps_sql import BOUNDARY_CODE

CENSUS_COUNT_AUDIT = f"""
SELECT ut_co, ano, ut_level, CASE
        WHEN total < 0 OR urb < 0 OR rur < 0 THEN 'negative'
        WHEN total IS NULL THEN 'no_total'
        WHEN total = 0 THEN 'zero_total'
        WHEN urb IS NULL AND rur IS NULL THEN 'no_parts'
        WHEN total != coalesce(urb, 0) + coalesce(rur, 0) THEN 'parts_differ'
    END AS issue, total, urb, rur
FROM (
    SELECT ut_co, ano, ut_level, max(pop) FILTER (sit = 'total') AS total, max(pop) FILTER (sit = 'urb') AS urb,
        max(pop) FILTER (sit = 'rur') AS rur
    FROM ({PUBLISHED_COUNTS}) GROUP BY ALL HAVING count(pop) > 0
)
WHERE issue IS NOT NULL
"""

AGE_TOTAL_RECONCILIATION = f"""
SELECT munic_co, s.ano, band_sum, printed_total, c.pop AS census_total, n_repeats, CASE
        WHEN n_repeats > 0 THEN 'repeats'
        WHEN printed_total != band_sum THEN 'printed_differs'
        WHEN c.pop != band_sum THEN 'census_differs'
        WHEN printed_total IS NULL AND c.pop IS NULL THEN 'unchecked'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT munic_co, ano, coalesce(sum({PARSED_COUNT}) FILTER (grid != 'Total'), 0)::BIGINT AS band_sum,
        (sum({PARSED_COUNT}) FILTER (grid = 'Total'))::BIGINT AS printed_total,
        count(*) - count(DISTINCT age_counts) AS n_repeats
    FROM age_counts GROUP BY munic_co, ano
) s
LEFT JOIN ({PUBLISHED_COUNTS}) c ON ut_co = munic_co AND c.ano = s.ano AND ut_level = 'MU' AND sit = 'total'
"""

UNMATCHED_CODES = f"""
WITH codes AS (
    SELECT 'census_history' AS table_name, ut_co AS munic_co FROM census_history WHERE ut_level = 'MU'
    UNION ALL SELECT 'census_latest', ut_co FROM census_latest WHERE ut_level = 'MU'
    UNION ALL SELECT 'age_counts', munic_co FROM age_counts
    UNION ALL SELECT 'schools', co_municipio FROM schools
    UNION ALL SELECT 'boundaries', {BOUNDARY_CODE} FROM boundaries
),
expected AS (
    SELECT unnest(['census_history', 'census_latest', 'age_counts', 'schools', 'boundaries']) AS table_name, munic_co
    FROM territory
)
SELECT table_name, munic_co, if(munic_co IS NULL, 'unreadable', 'unknown') AS issue, count(*) AS n_rows
FROM codes ANTI JOIN territory USING (munic_co) GROUP BY ALL
UNION ALL SELECT *, 'absent', 0 FROM expected ANTI JOIN codes USING (table_name, munic_co)
"""

NAME_MISMATCHES = f"""
SELECT munic_co, found_name, listed_name, CASE
        WHEN found_name IS NULL THEN 'missing'
        WHEN a = b THEN 'spacing'
        WHEN nfc_normalize(a) = nfc_normalize(b) THEN 'encoding'
        WHEN upper(nfc_normalize(a)) = upper(nfc_normalize(b)) THEN 'case'
        WHEN strip_accents(upper(a)) = strip_accents(upper(b)) THEN 'accents'
        ELSE 'other'
    END AS difference, count(*) AS n_rows
FROM (
    SELECT munic_co, c.munic_no AS found_name, t.munic_no AS listed_name,
        {strip_whitespace("c.munic_no")} AS a, {strip_whitespace("t.munic_no")} AS b
    FROM age_counts c JOIN territory t USING (munic_co) WHERE c.munic_no IS DISTINCT FROM t.munic_no
) GROUP BY ALL
"""
