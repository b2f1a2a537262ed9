"""Schemas and readers for the source tables, each stored as ``<folder>/<name>.parquet``."""

from collections.abc import Iterable
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from censario.functions.sql import listed
from censario.population.calendar import CALENDAR, get_count_columns
from censario.sources.bucketed import BucketedArea
from censario.sources.folders import FileSystem
from censario.sources.schemas import SchemaError, find_schema_mismatches


def _columns_of_type(data_type: str, names: str | Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names.split() if isinstance(names, str) else names, data_type)


_UNIT_FIELDS = {"ut_co": "bigint", "ut_level": "string", "ut_no": "string"}
_GEOMETRY_FIELDS = {
    "wkb": "binary",
    "srid": "int",
    "bbox": "struct<xmin:double,ymin:double,xmax:double,ymax:double>",
}
_SCHOOL_STAGES = ("bas", "inf", "fund", "med", "eja", "esp", "esp_cc", "esp_ce")

SCHEMAS: dict[str, dict[str, str]] = {
    "territory": {
        "munic_co": "bigint",
        "uf_co": "bigint",
        "uf_no": "string",
        "inter_co": "bigint",
        "inter_no": "string",
        "imed_co": "bigint",
        "imed_nm": "string",
        "meso_co": "bigint",
        "meso_no": "string",
        "micro_co": "bigint",
        "micro_no": "string",
        "munic_co5": "bigint",
        "munic_no": "string",
        "origin1_co": "bigint",
        "origin2_co": "bigint",
    },
    "census_history": {
        **_UNIT_FIELDS,
        **_columns_of_type("bigint", get_count_columns(CALENDAR.history_years)),
    },
    "census_latest": {
        **_UNIT_FIELDS,
        **_columns_of_type("bigint", get_count_columns([CALENDAR.latest_year])),
    },
    "age_counts": {
        "munic_co": "bigint",
        "munic_no": "string",
        "district_co": "bigint",
        "grid": "string",
        "ano": "int",
        "sex": "string",
        "pop": "string",
        "extracted_at": "timestamp_ntz",
    },
    "count_revisions": {
        "revision_id": "bigint",
        "munic_co": "bigint",
        "ano": "int",
        "sit": "string",
        "pop": "bigint",
        "withdrawn": "boolean",
        "issued_at": "timestamp_ntz",
        "note": "string",
    },
    "schools": {
        **{"co_entidade": "bigint", "nu_ano_censo": "int", "co_regiao": "int"},
        **{
            f"{prefix}_{level}": data_type
            for level in ("uf", "municipio", "mesorregiao", "microrregiao")
            for prefix, data_type in (("no", "string"), ("co", "bigint"))
        },
        **{"nu_distrito": "int", "no_entidade": "string"},
        **_columns_of_type(
            "int", "tp_dependencia tp_categoria_privada tp_localizacao tp_predio"
        ),
        **_columns_of_type(
            "string", "ds_endereco nu_endereco ds_complemento no_bairro co_cep"
        ),
        **_columns_of_type("int", "nu_ano_fundacao tp_turno tp_situacao_funcionamento"),
        **_columns_of_type("int", (f"in_item_{item:03d}" for item in range(40, 52))),
        **_columns_of_type(
            "int",
            "in_agua in_biblioteca in_laboratorio in_informatica in_patio in_quadra in_refeitorio",
        ),
        **_columns_of_type(
            "int", "in_leitura in_rampa in_internet in_banda_larga in_rede_local"
        ),
        **_columns_of_type(
            "int",
            "qt_salas_utilizadas qt_salas_utiliza_climatizadas qt_salas_utilizadas_acessiveis",
        ),
        **_columns_of_type(
            "int", "qt_desktop_aluno qt_comp_portatil_aluno qt_tablet_aluno"
        ),
        **_columns_of_type(
            "int",
            (
                f"qt_{measure}_{stage}"
                for measure in ("mat", "doc", "tur")
                for stage in _SCHOOL_STAGES
            ),
        ),
    },
    "school_dictionary": {
        "sheet_row": "bigint",
        "var_no": "int",
        "var_name": "string",
        "descricao": "string",
        "tipo": "string",
        "tam": "int",
        "categorias": "string",
    },
    "gazetteer": {
        "place_id": "bigint",
        **_columns_of_type("string", "street city state_name country postalcode"),
        **_columns_of_type("double", "lat lon"),
    },
    "density_grid": {"fid": "bigint", "density": "double", **_GEOMETRY_FIELDS},
    "roads": {"fid": "bigint", "highway": "string", **_GEOMETRY_FIELDS},
    "boundaries": {"fid": "bigint", "muni_code7": "string", **_GEOMETRY_FIELDS},
    "raw_files": {
        "file_path": "string",
        "layout": "string",
        "file_bytes": "binary",
        "delivered_at": "timestamp_ntz",
    },
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the declared columns of a source table, falling back to a staged table of the same name in ``folder``.

    Raises :class:`SchemaError` if the table does not exist, or if a declared column is missing or has the wrong type.
    """
    path = table_path(folder, name)
    fs = FileSystem(spark, folder)
    if fs.exists(path):
        _check_files(spark, name, path, fs.changed_at(path))
        schema = listed(
            f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
        )
        return spark.read.schema(schema).parquet(path)
    staged_table = BucketedArea(spark, folder).table(name)
    if not staged_table.exists():
        raise SchemaError(f"source table {name} cannot be read at {path}")
    df = staged_table.read()
    _check_columns(df, name, staged_table.folder)
    return df.selectExpr(*SCHEMAS[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several source tables in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_census(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the territory hierarchy, historical counts and latest counts, which most jobs need together."""
    return read_tables(spark, folder, "territory", "census_history", "census_latest")


def _check_columns(df: DataFrame, name: str, path: str) -> None:
    if mismatches := find_schema_mismatches(dict(df.dtypes), SCHEMAS[name]):
        raise SchemaError(f"source table {name} at {path}: {'; '.join(mismatches)}")


@lru_cache(maxsize=256)
def _check_files(spark: SparkSession, name: str, path: str, changed_at: int) -> None:
    """Validate the Parquet schema. Cached until the table changes, since reading a footer triggers a Spark job."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise SchemaError(f"source table {name} cannot be read at {path}") from error
    _check_columns(df, name, path)
