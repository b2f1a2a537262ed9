"""DuckDB SQL equivalents of :mod:`censario.plans.values`, run against views named after the source tables."""

from censario.plans.ages_sql import (
    SHORT_LABEL,
    STANDARD_BANDS,
    TOP_CODE_AGES,
    strip_whitespace,
)
from censario.plans.maps_sql import BOUNDARY_CODE
from censario.plans.report_sql import printed_count, format_percent_sql
from censario.plans.schools_sql import ACTIVE_RECORDS
from censario.plans.views_sql import CENSUS_DATE

SHORT_AGE_LABELS = f"SELECT grid, count(*) AS n_rows, {SHORT_LABEL} AS band FROM age_counts GROUP BY grid"

AGE_LABEL_ORDER = f"""
SELECT grid, n_rows, if(band IN ('80-84', '85-89', '90-94', '95-99', '100+'), 17, band_no) AS band_no
FROM ({SHORT_AGE_LABELS}) LEFT JOIN ({STANDARD_BANDS}) USING (band)
"""

AGE_LABEL_BOUNDS = f"""
SELECT grid, count(*) AS n_rows,
    CASE WHEN grid = '100 anos ou mais' THEN 80
        WHEN start SIMILAR TO '[0-9]+' THEN least(start::INT, 80) END AS age_from
FROM (SELECT grid, {strip_whitespace("grid[1:2]")} AS start FROM age_counts) GROUP BY ALL
"""

PRINTED_COUNT_VALUES = """
SELECT pop, count(*) AS n_rows, coalesce(pop, '') IN ('', 'NA', '...', '-') AS is_missing,
    CASE WHEN pop SIMILAR TO '-?[0-9]+' THEN try_cast(pop AS BIGINT) END AS people
FROM age_counts GROUP BY pop
"""

COMPLETE_AGE_BANDS = f"""
SELECT munic_co, ano, b.band, greatest(sum(pop) FILTER (c.band = b.band), 0)::BIGINT AS pop
FROM ({TOP_CODE_AGES}) c, ({STANDARD_BANDS}) b GROUP BY ALL
"""

TRIMMED_UNIT_NAMES = (
    f"SELECT ut_co, {strip_whitespace('ut_no')} AS ut_no FROM census_latest"
)

UNIT_LEVEL_NAMES = """
SELECT ut_co, MAP {'BR': 'País', 'UF': 'Estado', 'MU': 'Município'}[ut_level] AS level_name FROM census_latest
"""

PREVAILING_SITUATION = """
SELECT ut_co, CASE WHEN urb2022 >= rur2022 THEN 'urb' WHEN urb2022 < rur2022 THEN 'rur' END AS sit FROM census_latest
"""

URBAN_BALANCE = """
SELECT ut_co, urb2022 - rur2022 AS surplus, if(share > 1, 1, share) AS urban_share
FROM (SELECT *, urb2022 / nullif(total2022, 0) AS share FROM census_latest)
"""

LOG_POPULATION = "SELECT ut_co, CASE WHEN total2022 > 0 THEN ln(total2022) END AS log_total FROM census_latest"

SIZE_CLASSES = """
SELECT ut_co, CASE WHEN total2022 >= 500000 THEN '>500 mil' WHEN total2022 >= 100000 THEN '100-500 mil'
    WHEN total2022 >= 20000 THEN '20-100 mil' WHEN total2022 >= 5000 THEN '5-20 mil'
    WHEN total2022 >= 0 THEN '<5 mil' END AS size_class
FROM census_latest
"""

PRINTED_TOTALS = (
    f"SELECT ut_co, {printed_count('total2022')} AS total FROM census_latest"
)

PRINTED_RURAL_SHARES = f"""
SELECT ut_co, {format_percent_sql("100 * rur2022 / nullif(total2022, 0)", 2)} AS rural_share FROM census_latest
"""

STATES_FROM_CODES = """
SELECT munic_co, munic_co // 100000 AS uf_co, munic_co // 100000 = t.uf_co AS agrees FROM territory t
"""

PADDED_SHORT_CODES = (
    "SELECT munic_co, printf('%05d', munic_co5) AS short_code FROM territory"
)

BOUNDARY_CODES = f"SELECT fid, muni_code7, {BOUNDARY_CODE} AS munic_co FROM boundaries"

REVISION_KINDS = """
SELECT revision_id,
    CASE WHEN withdrawn THEN 'withdrawal' WHEN pop IS NULL THEN 'blanking' WHEN pop >= 0 THEN 'correction' END AS kind,
    MAP {'urb': 'Urbana', 'rur': 'Rural', 'total': 'Total'}[sit] AS situation
FROM count_revisions
"""

AGE_CENSUS_DATES = f"SELECT ano, count(*) AS n_rows, {CENSUS_DATE} AS census_date FROM age_counts GROUP BY ano"

REVISION_DELAYS = f"""
SELECT revision_id,
    whole + (issued - anniversary) / ((anniversary + INTERVAL 1 YEAR)::DATE - anniversary) AS delay_years
FROM (
    SELECT revision_id, issued_at::DATE AS issued, {CENSUS_DATE} AS census,
        year(issued) - ano - (month(issued) < month(census))::INT AS whole,
        make_date(ano + whole, month(census), 1) AS anniversary
    FROM count_revisions
)
"""

NUMBERED_PLACES = (
    "SELECT place_id, regexp_matches(street, '[0-9]$') AS has_number FROM gazetteer"
)

POSTAL_LABELS = "SELECT place_id, concat_ws(' - ', street, city, state_name, postalcode) AS label FROM gazetteer"

PRINTED_POSTCODES = (
    "SELECT place_id, coalesce(postalcode, '...') AS postcode FROM gazetteer"
)

SPELT_OUT_AVENUES = r"""
SELECT ds_endereco, count(*) AS n_rows, regexp_replace(ds_endereco, 'AV\.', 'AVENIDA') AS street
FROM schools GROUP BY ALL
"""

CLEANED_HOUSE_NUMBERS = """
SELECT nu_endereco, count(*) AS n_rows,
    nu_endereco.replace('S/NO', '').replace('S/N', '').replace('SN', '').replace('º', '') AS cleaned
FROM schools GROUP BY nu_endereco
"""

CLEANED_ADDRESSES = (
    f"SELECT co_entidade, nu_ano_censo, endereco FROM ({ACTIVE_RECORDS})"
)

ROOM_SHARES = f"""
SELECT co_entidade, nu_ano_censo, prop_salas_climatizadas, prop_salas_acessiveis FROM ({ACTIVE_RECORDS})
"""

DEVICE_COUNTS = (
    f"SELECT co_entidade, nu_ano_censo, qt_comp_tablet FROM ({ACTIVE_RECORDS})"
)
