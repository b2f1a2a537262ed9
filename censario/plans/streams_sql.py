"""Expected final results of :mod:`censario.plans.streams`, as DuckDB batch queries over the full tables."""

from censario.plans.ages_sql import AGE_SEX_STRUCTURE
from censario.plans.schools_sql import GEOCODED_RECORDS

STREAM_AGE_STRUCTURE = AGE_SEX_STRUCTURE

STREAM_LATEST_COUNTS = """
SELECT munic_co, ano, sit, revision_id, pop, withdrawn, issued_at,
    count(DISTINCT revision_id) OVER (PARTITION BY munic_co, ano, sit) AS n_revisions
FROM count_revisions
QUALIFY row_number() OVER (PARTITION BY munic_co, ano, sit ORDER BY issued_at DESC, revision_id DESC) = 1
"""

STREAM_REVISION_ACTIVITY = """
SELECT munic_co // 100000 AS uf_co, date_trunc('week', issued_at)::DATE AS week_start, count(*) AS n_revisions,
    count(*) FILTER (withdrawn) AS n_withdrawn, count(DISTINCT munic_co) AS n_municipalities,
    max(issued_at) AS last_issued_at
FROM (SELECT DISTINCT * FROM count_revisions) GROUP BY ALL
"""

STREAM_SCHOOL_GEOCODING = (
    f"SELECT co_entidade, nu_ano_censo, endereco, lat, lon FROM ({GEOCODED_RECORDS})"
)
