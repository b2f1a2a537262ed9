"""DuckDB SQL equivalents of :mod:`censario.plans.views`, run against views named after the source tables."""

from censario.plans.ages_sql import PARSED_COUNT, TOP_CODE_AGES
from censario.plans.census_sql import CENSUS_LONG_SERIES, PUBLISHED_COUNTS
from censario.plans.schools_sql import ACTIVE_RECORDS

_MUNICIPALITIES = "(SELECT ut_co AS munic_co, total2022, urb2022, rur2022 FROM census_latest WHERE ut_level = 'MU')"

CENSUS_DATE = "CASE WHEN ano IN (1970, 1980, 1991, 2000, 2010, 2022) THEN make_date(ano, if(ano < 2000, 9, 8), 1) END"

MUNICIPALITY_DIRECTORY = "SELECT uf_no, meso_no, munic_no, munic_co FROM territory"

URBAN_AND_RURAL_HISTORY = (
    "SELECT ut_co, COLUMNS('^urb'), COLUMNS('^rur') FROM census_history"
)

RECENT_HISTORY = "SELECT ut_co, ut_level, rur2010, urb2010, total2010, rur2000, urb2000, total2000 FROM census_history"

PLACE_ADDRESSES = """
SELECT place_id, street AS endereco, city AS no_municipio, state_name AS no_uf, postalcode AS co_cep, lat, lon
FROM gazetteer WHERE country = 'Brazil' AND isfinite(lat) AND isfinite(lon)
"""

_RATES = ", ".join(
    f'CASE WHEN total{a} > 0 AND total{b} > 0 THEN ln(total{b} / total{a}) / ({years}) END AS "{a}-{b}"'
    for a, b, years in (
        (1970, 1980, "10"),
        (1980, 1991, "11"),
        (1991, 2000, "8 + 335 / 366"),
        (2000, 2010, "10"),
    )
)
PUBLISHED_GROWTH = f"SELECT ut_co, ut_level, {_RATES} FROM census_history"

UNALLOCATED_POPULATION = """
SELECT ut_co, 2022 AS ano, total2022 - urb2022 - rur2022 AS unallocated,
    100 * unallocated / nullif(total2022, 0) AS unallocated_pct
FROM census_latest
"""

HISTORY_IN_THOUSANDS = r"SELECT ut_co, COLUMNS('\d{4}$') / 1000 FROM census_history"

MOSTLY_RURAL_MUNICIPALITIES = f"""
FROM {_MUNICIPALITIES} WHERE total2022 != 0 AND (rur2022 > urb2022 OR rur2022 = total2022)
"""

NON_LOCAL_ROADS = """
SELECT fid, highway FROM roads WHERE highway IS NULL OR highway NOT IN ('residential', 'service', 'track')
"""

COMPLETE_HISTORIES = "FROM census_history WHERE COLUMNS(*) IS NOT NULL"

LISTED_LATEST_COUNTS = (
    f"SELECT m.*, meso_co FROM {_MUNICIPALITIES} m JOIN territory USING (munic_co)"
)

LATEST_COUNTS_WITH_HIERARCHY = """
SELECT ut_co, ut_level, munic_no, meso_no, total2022
FROM census_latest LEFT JOIN territory ON ut_co = munic_co AND ut_level = 'MU'
"""

ADDRESS_CANDIDATES = f"""
SELECT co_entidade, count(*) AS n_places, max(lat) - min(lat) AS lat_spread, max(lon) - min(lon) AS lon_spread
FROM ({ACTIVE_RECORDS}) s JOIN ({PLACE_ADDRESSES}) p ON s.no_municipio = p.no_municipio AND s.no_uf = p.no_uf
    AND s.endereco IS NOT DISTINCT FROM p.endereco AND s.co_cep IS NOT DISTINCT FROM p.co_cep
WHERE nu_ano_censo = 2021 GROUP BY ALL
"""

BANDS_WITH_UNKNOWN_AGE_COUNTS = f"""
SELECT *, max(pop) FILTER (band = 'Idade ignorada') OVER (PARTITION BY munic_co, ano, sex) AS unknown_age
FROM ({TOP_CODE_AGES}) QUALIFY band != 'Idade ignorada'
"""

ALL_CENSUSES_WIDE = """
SELECT h.*, total2022, urb2022, rur2022 FROM census_history h JOIN census_latest USING (ut_co, ut_level)
"""

LISTED_REVISIONS = """
SELECT revision_id, munic_co, ano, sit, pop FROM count_revisions SEMI JOIN territory USING (munic_co)
"""

SHARE_OF_COUNTRY = """
SELECT ut_co,
    total2022 / nullif((SELECT total2022 FROM census_latest WHERE ut_level = 'BR' ORDER BY ut_co LIMIT 1), 0) AS share
FROM census_latest
"""

DISTRICT_POPULATIONS = f"""
SELECT munic_co, district_co, ano, sex, sum({PARSED_COUNT})::BIGINT AS pop
FROM age_counts WHERE grid != 'Total' GROUP BY ALL
"""

STATE_HISTORIES = r"""
SELECT ut_co // 100000 AS uf_co, sum(coalesce(COLUMNS('\d{4}$'), 0))::BIGINT
FROM census_history WHERE ut_level = 'MU' GROUP BY uf_co
"""

MUNICIPAL_GRAND_TOTAL = (
    f"SELECT coalesce(sum(COLUMNS('2022$')), 0)::BIGINT FROM {_MUNICIPALITIES}"
)

FIRST_SCHOOL_RECORDS = """
SELECT DISTINCT ON (co_entidade) co_entidade, nu_ano_censo, no_entidade, co_municipio, co_cep
FROM schools ORDER BY co_entidade, nu_ano_censo
"""

MUNICIPALITIES_WITH_REGION_TOTAL = f"""
SELECT munic_co, meso_co, total2022, coalesce(sum(total2022) OVER (PARTITION BY meso_co), 0)::BIGINT AS region_total
FROM ({LISTED_LATEST_COUNTS})
"""

NATIONAL_PERCENTAGES = f"""
SELECT munic_co, 100 * COLUMNS('2022$') / nullif(sum(COLUMNS('2022$')) OVER (), 0) FROM {_MUNICIPALITIES}
"""

SCHOOL_SEQUENCE_NUMBERS = "SELECT DISTINCT dense_rank() OVER (ORDER BY co_entidade) AS school_no, co_entidade FROM schools"

MUNICIPALITIES_BY_SIZE = f"""
SELECT munic_co, munic_co // 100000 AS uf_co, total2022,
    row_number() OVER (ORDER BY munic_co // 100000, total2022 NULLS LAST, munic_co) AS position
FROM {_MUNICIPALITIES}
"""

UNITS_IN_REPORT_ORDER = """
SELECT ut_co, ut_level, row_number() OVER (ORDER BY list_position(['MU', 'UF', 'BR'], ut_level), ut_co) AS position
FROM census_latest
"""

REGIONS_BY_MEAN_SIZE = f"""
SELECT meso_co, avg(total2022::DOUBLE) AS mean_size, row_number() OVER (ORDER BY mean_size, meso_co) AS position
FROM ({LISTED_LATEST_COUNTS}) GROUP BY meso_co
"""

LAST_TWO_CENSUSES = f"SELECT ut_co, ano, pop AS total FROM ({PUBLISHED_COUNTS}) WHERE ano >= 2010 AND sit = 'total'"

MUNICIPALITIES_WITH_TOTAL_ROW = (
    f"FROM {_MUNICIPALITIES} UNION ALL BY NAME {MUNICIPAL_GRAND_TOTAL}"
)

UNPIVOTED_HISTORY = f"SELECT ut_co, sit || ano AS measure, pop FROM ({PUBLISHED_COUNTS}) WHERE NOT latest"

HISTORY_BY_YEAR_AND_SITUATION = (
    f"SELECT ut_co, sit, ano, pop FROM ({PUBLISHED_COUNTS}) WHERE NOT latest"
)

SERIES_PIVOTED_BY_SITUATION = f"""
PIVOT ({CENSUS_LONG_SERIES}) ON sit IN ('total', 'urb', 'rur') USING max(pop) GROUP BY munic_co, ano
"""

GROWTH_BY_UNIT = f"""
PIVOT (
    SELECT period, ut_co, rate FROM ({PUBLISHED_GROWTH}) UNPIVOT INCLUDE NULLS (rate FOR period IN (COLUMNS('-')))
    WHERE ut_co IN (
        SELECT ut_co FROM census_history WHERE ut_level IN ('BR', 'UF') ORDER BY total2010 DESC, ut_co LIMIT 3)
) ON ut_co USING max(rate)
"""

DATED_REVISIONS = (
    f"SELECT ano, revision_id, {CENSUS_DATE} AS census_date FROM count_revisions"
)
