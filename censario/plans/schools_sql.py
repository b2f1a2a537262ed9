"""DuckDB SQL equivalents of :mod:`censario.plans.schools`, run against views named after the source tables."""

from censario.plans.ages_sql import TOP_CODE_AGES, strip_whitespace

CLEAN_ADDRESS = """replace(replace(replace(replace(
    if(nu_endereco IS NULL, ds_endereco, ds_endereco || ', ' || nu_endereco),
    'S/NO', ''), 'S/N', ''), 'SN', ''), 'º', '')"""
DEVICE_COUNT = " + ".join(
    f"if(qt_{device_type}_aluno = 88888, 0, qt_{device_type}_aluno)::BIGINT"
    for device_type in ("desktop", "comp_portatil", "tablet")
)

ACTIVE_RECORDS = f"""
SELECT DISTINCT *,
    100::DOUBLE * qt_salas_utiliza_climatizadas / nullif(qt_salas_utilizadas, 0) AS prop_salas_climatizadas,
    100::DOUBLE * qt_salas_utilizadas_acessiveis / nullif(qt_salas_utilizadas, 0) AS prop_salas_acessiveis,
    {DEVICE_COUNT} AS qt_comp_tablet, {CLEAN_ADDRESS} AS endereco
FROM schools WHERE tp_situacao_funcionamento = 1
"""

_USABLE_PLACES = (
    "FROM gazetteer WHERE country = 'Brazil' AND isfinite(lat) AND isfinite(lon)"
)

GEOCODED_RECORDS = f"""
SELECT s.*, place_id, lat, lon
FROM ({ACTIVE_RECORDS}) s
LEFT JOIN ({_USABLE_PLACES}) ON street IS NOT DISTINCT FROM endereco AND city = no_municipio AND state_name = no_uf
    AND postalcode IS NOT DISTINCT FROM co_cep
QUALIFY row_number() OVER (PARTITION BY co_entidade, nu_ano_censo ORDER BY place_id) = 1
"""
_GEOCODED_2021 = f"FROM ({GEOCODED_RECORDS}) WHERE nu_ano_censo = 2021"

SCHOOL_FACILITY_INDICATORS = f"""
SELECT co_entidade, nu_ano_censo, prop_salas_climatizadas, prop_salas_acessiveis, qt_comp_tablet FROM ({ACTIVE_RECORDS})
"""

REGISTER_WITH_DICTIONARY = f"""
SELECT COLUMNS(lambda name: NOT regexp_matches(name,
    '^in_item_|_aluno$|^qt_salas_.*_(climatizadas|acessiveis)$|^(no_microrregiao|tp_situacao_funcionamento|place_id)$'))
{_GEOCODED_2021}
"""

_EXPORT_COLUMNS = """co_entidade, co_municipio, no_entidade, no_uf, no_mesorregiao, no_municipio, ds_endereco, nu_endereco,
    ds_complemento, no_bairro, co_cep, prop_salas_climatizadas, prop_salas_acessiveis, qt_comp_tablet, endereco,
    lat, lon"""
SCHOOL_REGISTER_EXPORT = f"""
SELECT {_EXPORT_COLUMNS},
    array_to_string([coalesce(n::VARCHAR, '') FOR n IN [*COLUMNS(* EXCLUDE ({_EXPORT_COLUMNS}))]], ';') AS other_values
FROM ({REGISTER_WITH_DICTIONARY})
"""

SCHOOL_REGISTER = f"SELECT * EXCLUDE (lat, lon) FROM ({REGISTER_WITH_DICTIONARY})"

DICTIONARY_COLUMNS = "SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^in_item_|^no_microrregiao$')) FROM schools"

EXTEND_DICTIONARY = f"""
WITH derived (var_name, descricao, tipo) AS (VALUES
    ('prop_salas_climatizadas', 'Proporção de salas climatizadas (%)', 'Num'),
    ('prop_salas_acessiveis', 'Proporção de salas acessíveis (%)', 'Num'),
    ('qt_comp_tablet', 'Quantidade de computadores ou tablets para uso dos alunos', 'Num'),
    ('lat', 'Latitude', 'Num'), ('lon', 'Longitude', 'Num'), ('endereco', 'Endereço', 'Char')
)
SELECT column_name AS var_name, var_no, descricao, tipo, tam, categorias
FROM (DESCRIBE {REGISTER_WITH_DICTIONARY}) LEFT JOIN school_dictionary d ON lower(d.var_name) = column_name
WHERE column_name NOT IN (SELECT var_name FROM derived)
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY sheet_row) = 1
UNION ALL BY NAME FROM derived
"""

DICTIONARY_CATEGORY_COUNTS = f"""
WITH lines AS (
    SELECT lower(var_name) AS var_name, sheet_row, unnest(parts) AS raw, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(categorias, chr(10)) AS parts FROM school_dictionary)
),
labels AS (
    SELECT var_name, try_cast(split_part(line, ' - ', 1) AS BIGINT) AS code_value,
        line[strpos(line, ' - ') + 3:] AS label
    FROM (SELECT *, {strip_whitespace("raw")} AS line FROM lines) WHERE regexp_matches(line, '^[0-9]+ - ')
    QUALIFY row_number() OVER (PARTITION BY var_name, code_value ORDER BY sheet_row, line_no) = 1
),
counts AS (
    SELECT var_name, ano AS nu_ano_censo, code_value, count(*) AS n_schools
    FROM (
        SELECT DISTINCT nu_ano_censo AS ano,
            COLUMNS(lambda name: NOT regexp_matches(name, '^(no_|ds_|nu_endereco|co_cep)'))::BIGINT
        FROM schools
    ) UNPIVOT INCLUDE NULLS (code_value FOR var_name IN (COLUMNS(* EXCLUDE (ano))))
    WHERE var_name IN (SELECT var_name FROM labels) GROUP BY ALL
)
SELECT var_name, nu_ano_censo, code_value, label, n_schools, code_value IS NULL OR label IS NOT NULL AS allowed
FROM counts LEFT JOIN labels USING (var_name, code_value)
"""

UPSERT_SCHOOL_REGISTER = """
SELECT co_entidade, nu_ano_censo, no_entidade, co_municipio, ds_endereco, nu_endereco, qt_mat_bas,
    min(nu_ano_censo) OVER (PARTITION BY co_entidade) AS active_since
FROM schools s
WHERE tp_situacao_funcionamento = 1 AND NOT EXISTS (
    FROM schools later
    WHERE later.co_entidade = s.co_entidade AND later.nu_ano_censo > s.nu_ano_censo
        AND later.tp_situacao_funcionamento != 1
)
QUALIFY row_number() OVER (PARTITION BY co_entidade ORDER BY nu_ano_censo DESC) = 1
"""

_TRACKED_COLUMNS = (
    "tp_situacao_funcionamento, no_entidade, ds_endereco, nu_endereco, co_cep"
)
SCHOOL_STATUS_HISTORY = f"""
SELECT co_entidade, (row_number() OVER school)::INT AS version_no, nu_ano_censo AS valid_from,
    lead(nu_ano_censo) OVER school AS valid_to, {_TRACKED_COLUMNS}
FROM (
    FROM (SELECT DISTINCT *, struct_pack({_TRACKED_COLUMNS}) AS state FROM schools)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY co_entidade ORDER BY nu_ano_censo)
)
WINDOW school AS (PARTITION BY co_entidade ORDER BY nu_ano_censo)
"""


def _ratio_of_sums(numerator: str, denominator: str) -> str:
    non_null_filter = f"FILTER ({numerator} IS NOT NULL AND {denominator} IS NOT NULL)"
    return f"sum({numerator}) {non_null_filter} / nullif(sum({denominator}) {non_null_filter}, 0)"


SCHOOL_FACILITY_SUMMARY = f"""
SELECT co_municipio, nu_ano_censo, tp_dependencia, count(*) AS n_schools,
    100 * {_ratio_of_sums("qt_salas_utiliza_climatizadas", "qt_salas_utilizadas")} AS pct_air_conditioned,
    100 * {_ratio_of_sums("qt_salas_utilizadas_acessiveis", "qt_salas_utilizadas")} AS pct_accessible,
    count(*) FILTER (qt_comp_tablet = 0) AS n_without_devices,
    {_ratio_of_sums("qt_mat_bas", "qt_comp_tablet")} AS pupils_per_device
FROM ({ACTIVE_RECORDS}) GROUP BY ALL
"""

SCHOOL_COVERAGE = f"""
SELECT *, if(young_people > 0, pupils / young_people, NULL) AS enrolment_ratio,
    if(young_people > 0, 1000 * n_schools / young_people, NULL) AS schools_per_1000
FROM (
    SELECT munic_co, young_people, count(co_entidade) AS n_schools,
        sum(coalesce(qt_mat_inf, 0)::BIGINT + coalesce(qt_mat_fund, 0) + coalesce(qt_mat_med, 0))::BIGINT AS pupils
    FROM territory
    LEFT JOIN (
        SELECT munic_co, sum(pop)::BIGINT AS young_people FROM ({TOP_CODE_AGES})
        WHERE ano = 2022 AND band IN ('0-4', '5-9', '10-14', '15-19') GROUP BY ALL
    ) USING (munic_co)
    LEFT JOIN ({ACTIVE_RECORDS}) ON co_municipio = munic_co AND nu_ano_censo = 2021
    GROUP BY ALL
)
"""

GEOCODE_ADDRESSES = f"SELECT co_entidade, endereco, place_id, lat, lon {_GEOCODED_2021}"

GEOCODE_REQUESTS = f"""
SELECT row_number() OVER (ORDER BY min(co_entidade)) AS request_id, min(co_entidade) AS co_entidade,
    arg_min(no_entidade, co_entidade) AS no_entidade, endereco, no_municipio, no_uf, 'Brazil' AS country, co_cep,
    count(*) AS n_schools
FROM ({ACTIVE_RECORDS}) WHERE nu_ano_censo = 2021
GROUP BY no_uf, no_municipio, ds_endereco, nu_endereco, ds_complemento, no_bairro, co_cep, endereco
"""


def _normalised_address_keys(street: str, city: str, state: str) -> str:
    key_columns = {"street_key": street, "city_key": city, "state_key": state}
    return ", ".join(
        f"regexp_replace(upper(strip_accents({column})), '[^A-Z0-9]', '', 'g') AS {alias}"
        for alias, column in key_columns.items()
    )


GEOCODE_FALLBACK = f"""
WITH wanted AS (SELECT *, {_normalised_address_keys("endereco", "no_municipio", "no_uf")} {_GEOCODED_2021}),
known AS (SELECT *, {_normalised_address_keys("street", "city", "state_name")} {_USABLE_PLACES}),
nearby AS (
    SELECT co_entidade, k.*, w.street_key = k.street_key AND w.street_key != '' AS same_street,
        co_cep = postalcode AS same_postcode
    FROM wanted w JOIN known k USING (city_key, state_key)
),
options AS (
    SELECT co_entidade, 1 AS choice, 'exact' AS match_level, lat, lon FROM wanted WHERE place_id IS NOT NULL
    UNION ALL SELECT co_entidade, 2, 'folded', arg_min(lat, place_id), arg_min(lon, place_id)
        FROM nearby WHERE same_street GROUP BY co_entidade
    UNION ALL SELECT co_entidade, 3, 'postcode', median(lat), median(lon)
        FROM nearby WHERE same_postcode GROUP BY co_entidade
    UNION ALL SELECT co_entidade, 4, 'city', median(lat), median(lon) FROM nearby GROUP BY co_entidade
    UNION ALL SELECT co_entidade, 5, 'none', NULL, NULL FROM wanted
)
SELECT * EXCLUDE (choice) FROM options QUALIFY choice = min(choice) OVER (PARTITION BY co_entidade)
"""


def _words(column: str) -> str:
    return f"list_sort(list_distinct(regexp_extract_all(upper(strip_accents(coalesce({column}, ''))), '[A-Z][A-Z]+')))"


GEOCODE_PARTIAL = f"""
WITH wanted AS (
    SELECT co_entidade, endereco, {_words("ds_endereco")} AS ours, {_normalised_address_keys("endereco", "no_municipio", "no_uf")}
    {_GEOCODED_2021} AND place_id IS NULL
),
known AS (SELECT *, {_words("street")} AS theirs, {_normalised_address_keys("street", "city", "state_name")} {_USABLE_PLACES}),
uses AS (SELECT word, count(*) AS n FROM (SELECT unnest(theirs) AS word FROM known) GROUP BY word),
terms AS (
    SELECT *, ln(1 + (SELECT count(*) FROM known) / coalesce(n, 1)) AS weight
    FROM (
        SELECT co_entidade, ours, theirs, unnest(list_distinct(ours || theirs)) AS word
        FROM wanted JOIN (SELECT DISTINCT city_key, state_key, theirs FROM known) USING (city_key, state_key)
    ) LEFT JOIN uses USING (word)
),
scores AS (
    SELECT co_entidade, theirs, sum(if(word IN ours AND word IN theirs, weight, 0)) / sum(weight) AS alike
    FROM terms GROUP BY ALL
),
verdicts AS (
    SELECT co_entidade, city_key, state_key, endereco, arg_max(theirs, alike) AS winner,
        round(coalesce(max(alike), 0), 9) AS score,
        round(coalesce(max(alike), 0) - coalesce(max(alike, 2)[2], 0), 9) AS margin
    FROM wanted LEFT JOIN scores USING (co_entidade) GROUP BY ALL
)
SELECT co_entidade, if(score < 0.4, 'none', if(margin < 0.1, 'ambiguous', 'matched')) AS verdict, score, margin,
    place_id, lat, lon
FROM verdicts v LEFT JOIN known k
    ON v.city_key = k.city_key AND v.state_key = k.state_key AND winner = theirs AND score >= 0.4 AND margin >= 0.1
QUALIFY 1 = row_number() OVER (
    PARTITION BY co_entidade
    ORDER BY regexp_replace(street, '[^0-9]', '', 'g') != regexp_replace(endereco, '[^0-9]', '', 'g'), place_id
)
"""

# DuckDB's levenshtein operates on bytes, so first remap each pair's code points to single-byte characters.
GEOCODE_FUZZY = f"""
WITH pairs AS (
    SELECT co_entidade, p.place_id, street, p.lat, p.lon,
        string_split(upper(endereco), '') AS ours, string_split(upper(street), '') AS theirs,
        list_distinct(ours || theirs) AS alphabet
    FROM ({_GEOCODED_2021}) s JOIN ({_USABLE_PLACES}) p ON city = no_municipio AND state_name = no_uf
        AND regexp_replace(street, '[^0-9]', '', 'g') = regexp_replace(endereco, '[^0-9]', '', 'g')
    WHERE s.place_id IS NULL
)
SELECT co_entidade, place_id, street, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN ours IF c != ''], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN theirs IF c != ''], '')
    )::INT AS edit_distance, lat, lon
FROM pairs WHERE edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY co_entidade ORDER BY edit_distance, place_id) = 1
"""
