"""Build a register of active schools from school census records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from censario.functions.numbers import percent, sum_without_sentinel
from censario.functions.sql import listed
from censario.functions.text import replace_in_order

# School census codes: the status of an active school, and the sentinel for a refused count.
ACTIVE_STATUS = 1
REFUSED_SENTINEL = 88888
# "No number" variants and the ordinal indicator, in the order they are removed from an address.
ADDRESS_NOISE = ("S/NO", "S/N", "SN", "º")

REGISTER_YEAR = 2021
RECORD_KEY = ("co_entidade", "nu_ano_censo")
IS_ACTIVE = f"tp_situacao_funcionamento = {ACTIVE_STATUS}"

ROOMS = "qt_salas_utilizadas"
AIR_CONDITIONED_ROOMS = "qt_salas_utiliza_climatizadas"
ACCESSIBLE_ROOMS = "qt_salas_utilizadas_acessiveis"
DEVICES = ("qt_desktop_aluno", "qt_comp_portatil_aluno", "qt_tablet_aluno")

ROOM_SHARE_EXPRS = (
    f"{percent(AIR_CONDITIONED_ROOMS, ROOMS)} AS prop_salas_climatizadas",
    f"{percent(ACCESSIBLE_ROOMS, ROOMS)} AS prop_salas_acessiveis",
)
DEVICE_COUNT_EXPR = (
    f"{sum_without_sentinel(DEVICES, REFUSED_SENTINEL)} AS qt_comp_tablet"
)
INDICATOR_EXPRS = (*ROOM_SHARE_EXPRS, DEVICE_COUNT_EXPR)

# Columns no longer needed after computing the indicators and filtering to active schools.
COLUMNS_TO_DROP = (
    AIR_CONDITIONED_ROOMS,
    ACCESSIBLE_ROOMS,
    *DEVICES,
    "tp_situacao_funcionamento",
)

# A change in any of these starts a new version of a school.
TRACKED_COLUMNS = (
    "tp_situacao_funcionamento",
    "no_entidade",
    "ds_endereco",
    "nu_endereco",
    "co_cep",
)


def remove_address_noise(address: str) -> str:
    """Remove all ``ADDRESS_NOISE`` substrings, even inside words. Whitespace is not trimmed, as gazetteers retain it."""
    return replace_in_order(address, ((noise, "") for noise in ADDRESS_NOISE))


CLEAN_ADDRESS_EXPR = (
    remove_address_noise("concat(ds_endereco, coalesce(concat(', ', nu_endereco), ''))")
    + " AS endereco"
)


def select_active_records(
    schools: DataFrame, columns: Sequence[str], year: int | None = None
) -> DataFrame:
    """Select the record key and the ``columns`` expressions for active schools, optionally filtered to one year.

    Records that share a key are exact duplicates, so it is safe to project before deduplicating.
    """
    active_schools = schools.filter(
        IS_ACTIVE if year is None else f"{IS_ACTIVE} AND nu_ano_censo = {year}"
    )
    return active_schools.selectExpr(
        *RECORD_KEY, *(column for column in columns if column not in RECORD_KEY)
    ).distinct()


def compute_facility_indicators(schools: DataFrame) -> DataFrame:
    """Compute air-conditioned and accessible room percentages and the pupil device count per active school and year."""
    return select_active_records(schools, INDICATOR_EXPRS)


def school_register(
    schools: DataFrame, variables: Sequence[str], year: int = REGISTER_YEAR
) -> DataFrame:
    """Return a year's active schools with the selected ``variables``, the three indicators and a cleaned address."""
    selected_columns = [name for name in variables if name not in COLUMNS_TO_DROP]
    records = select_active_records(
        schools, [*selected_columns, *INDICATOR_EXPRS, CLEAN_ADDRESS_EXPR], year
    )
    return records.selectExpr(
        *selected_columns,
        *(name for name in records.columns if name not in selected_columns),
    )


def concat_integer_columns(register: DataFrame) -> DataFrame:
    """Concatenate the register's integer variables into ``;``-delimited ``other_values``, with nulls as empty strings."""
    excluded_columns = ("co_entidade", "co_municipio", "qt_comp_tablet")
    integer_columns = [
        name
        for name, data_type in register.dtypes
        if data_type in ("int", "bigint") and name not in excluded_columns
    ]
    leading_columns = [
        "co_entidade",
        "co_municipio",
        "no_entidade",
        "no_uf",
        "no_mesorregiao",
        "no_municipio",
    ]
    trailing_columns = [name for name in register.columns if name == "match_level"]
    other_columns = [
        name
        for name in register.columns
        if name not in (*integer_columns, *leading_columns, *trailing_columns)
    ]
    values = listed(f"string({name})" for name in integer_columns)
    return register.selectExpr(
        *leading_columns,
        *other_columns,
        f"array_join(array({values}), ';', '') AS other_values",
        *trailing_columns,
    )


def build_status_history(schools: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per school version, valid from its first year until the next version starts.

    Duplicates are dropped first, so each window partition has one row per census year.
    """
    window = "OVER (PARTITION BY co_entidade ORDER BY nu_ano_censo)"
    state = f"struct({listed(TRACKED_COLUMNS)})"
    return (
        schools.selectExpr(*RECORD_KEY, *TRACKED_COLUMNS)
        .distinct()
        .selectExpr("*", f"{state} <=> lag({state}) {window} AS unchanged")
        .filter("NOT unchanged")
        .selectExpr(
            "co_entidade",
            f"row_number() {window} AS version_no",
            "nu_ano_censo AS valid_from",
            f"lead(nu_ano_censo) {window} AS valid_to",
            *TRACKED_COLUMNS,
        )
    )
